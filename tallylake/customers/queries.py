"""Queries that build the customer tables from the CDC feed in a directory of input tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.customers import changes, history
from tallylake.settings import DEVELOPMENT
from tallylake.sources.inputs import load
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import stage
from tallylake.warehouse.queries import silver_transactions


def customer_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's merge outcome after applying the changes committed on or after 15 January 2025."""
    lake = Lake.scratch(spark)
    cdc_feed = load(spark, data_dir, "customer_changes")
    is_new = F.col("committed_at") >= datetime(2025, 1, 15, tzinfo=UTC)
    changes.merge_changes(cdc_feed.filter(~is_new), lake, DEVELOPMENT)
    snapshot = stage(
        changes.get_current_customers(lake).select("customer_key", "last_lsn"),
        "customers",
    )
    changes.merge_changes(cdc_feed.filter(is_new), lake, DEVELOPMENT)
    return changes.classify_merge_outcomes(snapshot, lake)


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 customer dimension: one row per version with its validity period."""
    versions = history.build_scd2_history(
        load(spark, data_dir, "customer_changes"), DEVELOPMENT
    )
    return Lake.scratch(spark)[history.CUSTOMER_HISTORY].replace(versions)


def fraud_by_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and fraud by the sender's segment and risk tier as of transaction time."""
    return history.fraud_by_segment(
        silver_transactions(spark, data_dir), dim_customer_history(spark, data_dir)
    )
