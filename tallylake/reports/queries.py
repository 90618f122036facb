"""Risk and Finance reports computed from a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.dates import ALL_DAYS, DateRange
from tallylake.functions.parsing import MONEY_TYPE
from tallylake.ingest.rates import preview_backfill
from tallylake.operators.reshape import union_with_label
from tallylake.reports import finance, forecast, risk
from tallylake.settings import DEVELOPMENT
from tallylake.sources.csv_exports import export_csv
from tallylake.sources.inputs import load
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import new_scratch_folder
from tallylake.warehouse import gold, silver
from tallylake.warehouse import queries as warehouse

HEADLINE_RANGES = {
    "all": ALL_DAYS,
    "fortnight": DateRange(date(2025, 1, 6), date(2025, 1, 19)),
    "before": DateRange(date(2024, 12, 1), date(2024, 12, 7)),
}


def risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catch rate, precision, fraud count and value lost for each of `HEADLINE_RANGES`."""
    return risk.kpis(warehouse.silver_transactions(spark, data_dir), HEADLINE_RANGES)


def fraud_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate by count and by value for transaction types that can be fraudulent."""
    daily_by_type = gold.daily_by_type(_load_without_usd(spark, data_dir))
    return risk.fraud_rate_by_type(
        daily_by_type, warehouse.dim_txn_type(spark, data_dir)
    )


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily fraud count and value lost in EUR millions, ordered by date."""
    return risk.fraud_trend(gold.daily_fraud(_load_without_usd(spark, data_dir)))


def review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which Risk has transactions to review, latest first."""
    return risk.review_dates(
        gold.select_for_review(warehouse.silver_transactions(spark, data_dir))
    )


def morning_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions for the latest review date, largest first, with unmasked customer IDs."""
    customer_map = silver.customer_map(
        load(spark, data_dir, "raw_transactions"), DEVELOPMENT
    )
    return risk.review_list_from_fact(
        warehouse.fact_transactions(spark, data_dir), customer_map
    )


def finance_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, EUR and USD value, and fraud value lost for each of `HEADLINE_RANGES`."""
    return finance.kpis_from_fact(
        warehouse.fact_transactions(spark, data_dir), HEADLINE_RANGES
    )


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume in long format for charts: one row per day, type and measure, including unknown types."""
    return finance.daily_volume(warehouse.agg_daily_by_type(spark, data_dir))


def daily_volume_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume for all three measures, pivoted to one column per transaction type."""
    return finance.daily_volume_pivot(warehouse.agg_daily_by_type(spark, data_dir))


def monthly_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly summary to CSV and read it back."""
    summary = finance.monthly_summary(warehouse.agg_daily_by_type(spark, data_dir))
    return export_csv(summary, new_scratch_folder(spark, "monthly-summary"))


def monthly_currency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals per currency, with the volume affected by forward-filled or missing rates."""
    transactions = warehouse.silver_transactions(spark, data_dir)
    fx_rates = warehouse.silver_fx_rates(spark, data_dir)
    return finance.currency_totals(transactions, fx_rates, DEVELOPMENT.quote_currencies)


def rate_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each day's USD total if the latest fetched rates replaced the stored ones."""
    backfilled = preview_backfill(
        load(spark, data_dir, "raw_rates"),
        load(spark, data_dir, "rate_responses"),
        ALL_DAYS,
    )
    stored_rates = warehouse.silver_fx_rates(spark, data_dir)
    revised_rates = silver.fx_rates(backfilled, DEVELOPMENT)
    return finance.revision_impact(
        warehouse.silver_transactions(spark, data_dir), stored_rates, revised_rates
    )


def cash_out_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly cash withdrawals for the rest of January 2025, training on its first 20 days."""
    training = DateRange(date(2025, 1, 1), date(2025, 1, 20))
    return forecast.forecast_cash_outs(
        warehouse.silver_transactions(spark, data_dir), training, date(2025, 1, 31)
    )


def _load_without_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transactions with a null `amount_usd`, so reports that use only counts and EUR need no FX rates."""
    return warehouse.silver_transactions(spark, data_dir).withColumn(
        "amount_usd", F.lit(None).cast(MONEY_TYPE)
    )
