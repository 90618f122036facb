"""Ingestion queries that load a directory of input tables into a new lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.ingest import rates, transactions
from tallylake.settings import DEVELOPMENT
from tallylake.sources.inputs import load
from tallylake.sources.lake import Lake
from tallylake.sources.landing import Landing
from tallylake.sources.scratch import new_scratch_folder


def ingest_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files and return the bronze table: raw values with source file and row lineage."""
    lake = Lake.scratch(spark)
    _load_landed_files(spark, data_dir, lake)
    return lake[transactions.BRONZE].read().drop("load_id")


def ingest_file_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status and daily row counts of each landed file."""
    report = _load_landed_files(spark, data_dir, Lake.scratch(spark))
    daily_counts = F.transform(
        "day_rows", lambda entry: F.concat_ws("=", entry.event_date, entry.row_count)
    )
    return report.withColumn("day_rows", F.array_join(daily_counts, ",")).drop(
        "reason", "ingested_at"
    )


def ingest_rate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load through the end of March 2025 and return the bronze rates."""
    lake = Lake.scratch(spark)
    rates.load_rates(
        load(spark, data_dir, "rate_responses"),
        lake,
        DEVELOPMENT,
        end=date(2025, 3, 31),
    )
    return rates.read_rates(lake, DEVELOPMENT.quote_currencies)


def rates_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental loads and return the stored rates. The last load finds no new data.

    `load_no` identifies the load that added each date, and is 0 for pre-existing dates.
    """
    lake = _create_lake_with_rates(spark, data_dir)
    responses = load(spark, data_dir, "rate_responses")
    load_no = F.lit(0)
    for run_number, end in enumerate(
        [date(2025, 2, 14), date(2025, 2, 28), date(2025, 2, 28)], start=1
    ):
        loaded_dates = rates.load_rates(responses, lake, DEVELOPMENT, end=end)
        load_no = F.when(F.col("rate_date").isin(loaded_dates), run_number).otherwise(
            load_no
        )
    return rates.read_rates(lake, DEVELOPMENT.quote_currencies).withColumn(
        "load_no", load_no
    )


def rates_backfill_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 8 to 24 January 2025 and return the stored rates, labeled `replaced`, `inserted` or `kept`."""
    lake = _create_lake_with_rates(spark, data_dir)
    table = lake[rates.BRONZE_RATES]
    is_existing_date = F.col("rate_date").isin(table.partitions_of(table.read()))
    responses = load(spark, data_dir, "rate_responses")
    loaded_dates = rates.load_rates(
        responses, lake, DEVELOPMENT, start=date(2025, 1, 8), end=date(2025, 1, 24)
    )
    outcome = (
        F.when(~F.col("rate_date").isin(loaded_dates), "kept")
        .when(is_existing_date, "replaced")
        .otherwise("inserted")
    )
    return rates.read_rates(lake, DEVELOPMENT.quote_currencies).withColumn(
        "outcome", outcome
    )


def _load_landed_files(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    landing = Landing.unpack(
        load(spark, data_dir, "landing_files"), new_scratch_folder(spark, "landing")
    )
    return transactions.load_files(landing, lake, DEVELOPMENT)


def _create_lake_with_rates(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    rates.bootstrap_rates(load(spark, data_dir, "raw_rates"), lake)
    return lake
