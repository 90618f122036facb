"""Queries that compute the warehouse models directly from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.settings import DEVELOPMENT
from tallylake.sources.inputs import load
from tallylake.sources.lake import Lake
from tallylake.warehouse import gold, silver, tables


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw transactions, typed and pseudonymised, with lineage columns."""
    return silver.transactions(load(spark, data_dir, "raw_transactions"), DEVELOPMENT)


def customer_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup from masked key to real customer ID, as stored in the restricted area."""
    customer_map_df = silver.customer_map(
        load(spark, data_dir, "raw_transactions"), DEVELOPMENT
    )
    return Lake.scratch(spark)[tables.CUSTOMER_MAP].replace(customer_map_df)


def silver_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an FX rate for each calendar day and currency, flagging forward-filled rates."""
    return silver.fx_rates(load(spark, data_dir, "raw_rates"), DEVELOPMENT)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension."""
    return gold.dim_date(silver_transactions(spark, data_dir))


def dim_txn_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction type dimension."""
    return gold.dim_txn_type(load(spark, data_dir, "txn_types"))


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction fact table, with USD amounts and the outcome of the upstream fraud rule."""
    return gold.fact_transactions(
        silver_transactions(spark, data_dir), silver_fx_rates(spark, data_dir)
    )


def agg_daily_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate count, value and fraud rates by day and transaction type."""
    return gold.daily_by_type(fact_transactions(spark, data_dir))


def agg_daily_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempted fraud and fraud losses by day."""
    return gold.daily_fraud(fact_transactions(spark, data_dir))


def agg_rule_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly catch rate (recall) and precision of the upstream fraud rule."""
    return gold.rule_performance(silver_transactions(spark, data_dir)).orderBy(
        "week_start"
    )


def rpt_suspicious_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flagged or fraudulent transactions with unmasked IDs, ranked for next-day review."""
    customer_map_df = silver.customer_map(
        load(spark, data_dir, "raw_transactions"), DEVELOPMENT
    )
    return gold.suspicious_transactions(
        fact_transactions(spark, data_dir), customer_map_df
    )
