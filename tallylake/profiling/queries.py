"""Queries that compute transaction profiles, estimates and extracts from a directory of input tables."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallylake.profiling import estimates, extracts, profiles
from tallylake.profiling.files import profile_files
from tallylake.settings import DEVELOPMENT
from tallylake.sources.inputs import LINEAGE, load
from tallylake.sources.lake import Lake
from tallylake.sources.landing import Landing
from tallylake.sources.scratch import new_scratch_folder, stage
from tallylake.warehouse.queries import silver_transactions


def profile_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landing file against its declared types and profile its contents."""
    landing = Landing.unpack(
        load(spark, data_dir, "landing_files"), new_scratch_folder(spark, "landing")
    )
    return profile_files(landing, new_scratch_folder(spark, "profiles"), DEVELOPMENT)


def profile_size_and_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source row count, time range and null counts."""
    return profiles.size_and_nulls(_source(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the source."""
    return profiles.duplicates(_source(spark, data_dir))


def profile_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, value and fraud by transaction type, sorted by count descending."""
    return profiles.types(_source(spark, data_dir))


def profile_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and mean amount, with counts of zero and negative amounts."""
    return profiles.amounts(_source(spark, data_dir))


def profile_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with the lowest and highest row counts."""
    return profiles.daily_volume(_source(spark, data_dir), DEVELOPMENT)


def profile_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sender cardinality and frequency."""
    return profiles.senders(_source(spark, data_dir))


def profile_id_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sender and receiver IDs by first character."""
    return profiles.id_prefixes(_source(spark, data_dir))


def profile_account_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts that appear as both sender and receiver."""
    return profiles.account_overlap(_source(spark, data_dir))


def profile_flag_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the upstream flag with its documented rule and with confirmed fraud."""
    return profiles.flag_rule(_source(spark, data_dir), DEVELOPMENT)


def profile_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize flagged transactions by type, including how many were actually blocked."""
    return profiles.flagged_rows(_source(spark, data_dir))


def profile_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sender balance mismatches and zero sender and merchant balances by transaction type."""
    return profiles.balances(_source(spark, data_dir))


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders and receivers per day, per week and overall from persisted daily sketches."""
    sketches = estimates.daily_account_sketches(
        load(spark, data_dir, "raw_transactions"), DEVELOPMENT
    )
    return estimates.estimate_active_accounts(
        Lake.scratch(spark)[estimates.ACCOUNT_SKETCHES].replace(sketches)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the amount for each transaction type."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
    return estimates.estimate_amount_quantiles(
        silver_transactions(spark, data_dir), quantiles
    )


def approx_heavy_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter accounts that receive at least 0.1% of transactions, with estimated counts."""
    transactions = silver_transactions(spark, data_dir)
    return estimates.estimate_heavy_receivers(
        transactions, share=Decimal("0.001"), error=Decimal("0.0002")
    )


def dev_day_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the first day of transactions in the source format and read it back."""
    first_day_df = extracts.filter_first_hours(
        load(spark, data_dir, "raw_transactions")
    )
    return extracts.export_as_source(
        first_day_df, new_scratch_folder(spark, "first-day")
    )


def stratified_test_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small deterministic sample covering every day and type, and export its raw rows as CSV."""
    sample_df = stage(
        extracts.stratified_sample(silver_transactions(spark, data_dir)), "sample"
    )
    raw_sample_df = load(spark, data_dir, "raw_transactions").join(
        sample_df, LINEAGE, "left_semi"
    )
    extracts.export_as_source(raw_sample_df, new_scratch_folder(spark, "sample"))
    return sample_df


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.typed_source(load(spark, data_dir, "raw_transactions"))
