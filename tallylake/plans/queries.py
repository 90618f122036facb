"""Multi-step jobs that read a directory of input tables and write to new lakes."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.ingest.rates import BRONZE_RATES, bootstrap_rates, load_missing_rates
from tallylake.ingest.transactions import (
    BRONZE,
    bootstrap_transactions,
    read_committed_rows,
)
from tallylake.operations.history import RUN_LOG
from tallylake.operators.reshape import is_in_null_safe, union_with_label
from tallylake.plans import build
from tallylake.plans.daily import DailyRun
from tallylake.plans.environments import read_across_environments, set_up_environments
from tallylake.plans.refresh import get_latest_refreshes, refresh_days, restate_labels
from tallylake.plans.repair import repair_conversions
from tallylake.plans.retention import expire_old_days
from tallylake.quality.checks import find_duplicate_candidates
from tallylake.reports.restatement import diff_metrics, read_published_metrics
from tallylake.session import run_concurrently
from tallylake.settings import DEVELOPMENT
from tallylake.sources.inputs import load
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import remove_scratch_path, stage
from tallylake.warehouse.queries import silver_fx_rates
from tallylake.warehouse.tables import (
    ALL_TABLES,
    DAILY_BY_TYPE,
    FACT,
    FX_RATES,
    REPORT_TABLES,
)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all eleven warehouse tables and return the row count and EUR total of each."""
    lake = Lake.scratch(spark)
    build.publish_build(
        "rebuild", build.load_sources(spark, data_dir), lake, DEVELOPMENT
    )
    return build.summarise_tables(lake)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job once in every environment that has landed files, and return the run logs."""
    environments = set_up_environments(spark, data_dir, rates_end=date(2025, 1, 31))
    run_concurrently(
        spark,
        [
            DailyRun(inputs, lake, DEVELOPMENT).execute
            for lake, inputs in environments.items()
        ],
    )
    logs_df = read_across_environments(spark, environments, RUN_LOG)
    return logs_df.select("env", "step", "status", "rows_out", "run_id", "duration_s")


def incremental_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw rows in three batches by ingestion time, replay the last batch, and return the daily report.

    `refreshed_by` is the latest batch that refreshed each day.
    """
    lake = Lake.scratch(spark)
    raw_df = load(spark, data_dir, "raw_transactions")
    fx_rates_df = lake[FX_RATES].replace(silver_fx_rates(spark, data_dir))
    is_early = F.col("ingested_at") < datetime(2025, 1, 15, tzinfo=UTC)
    is_late = F.col("ingested_at") >= datetime(2025, 1, 29, tzinfo=UTC)
    for batch_no, batch_filter in [
        (1, is_early),
        (2, ~is_early & ~is_late),
        (3, is_late),
        (3, is_late),
    ]:
        refresh_days(
            raw_df.filter(batch_filter), fx_rates_df, lake, DEVELOPMENT, batch_no
        )
    refreshes_df = get_latest_refreshes(lake).withColumnRenamed("event_date", "day")
    report_df = (
        lake[DAILY_BY_TYPE]
        .read()
        .join(refreshes_df, F.col("event_date").eqNullSafe(F.col("day")))
    )
    return report_df.select(
        "event_date",
        "txn_type",
        "txn_count",
        "txn_value_eur",
        "txn_value_usd",
        "fraud_count",
        "refreshed_by",
    )


def late_label_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late fraud labels in two batches, replay the first, and return the published metrics that changed."""
    lake = _build_lake_with_reports(spark, data_dir)
    baseline_df = stage(read_published_metrics(lake), "figures")
    labels_df = load(spark, data_dir, "label_updates")
    is_early = F.col("labeled_at") < datetime(2025, 2, 15, tzinfo=UTC)
    for batch_filter in (is_early, ~is_early, is_early):
        restate_labels(labels_df.filter(batch_filter), lake)
    return diff_metrics(baseline_df, read_published_metrics(lake))


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge days over five years old as of 15 January 2030, and return each table's row count before and after."""
    lake = Lake.scratch(spark)
    sources = build.load_sources(spark, data_dir)
    bootstrap_transactions(sources[BRONZE], lake, DEVELOPMENT)
    build.publish_build(
        "rebuild", {**sources, BRONZE: read_committed_rows(lake)}, lake, DEVELOPMENT
    )
    specs = (BRONZE, *ALL_TABLES)
    before_df = stage(
        build.summarise_tables(lake, specs).select(
            "table_name", F.col("row_count").alias("rows_before")
        ),
        "sizes",
    )
    for path in expire_old_days(lake, DEVELOPMENT, as_of=date(2030, 1, 15)):
        remove_scratch_path(spark, path)
    return before_df.join(build.summarise_tables(lake, specs), "table_name")


def _build_lake_with_reports(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    sources = build.load_sources(spark, data_dir, only=[BRONZE, BRONZE_RATES])
    build.build_tables(sources, lake.draft(), DEVELOPMENT, only=REPORT_TABLES)
    lake.draft().publish("reports")
    return lake
