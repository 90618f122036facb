"""Operational views computed from a directory of input tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operations import history, monitors
from tallylake.operations.sweep import run_alert_checks
from tallylake.settings import DEVELOPMENT
from tallylake.sources.inputs import load
from tallylake.sources.lake import Lake
from tallylake.warehouse.queries import silver_transactions


def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run log, close any killed runs, and read back the appended run-level records."""
    lake = Lake.scratch(spark)
    history.append_to_log(load(spark, data_dir, "run_log"), lake)
    closed_runs = history.close_runs(lake)
    stored_runs = (
        lake[history.RUN_LOG].read().filter(F.col("step") == history.PIPELINE_STEP)
    )
    return stored_runs.join(closed_runs, "run_id", "left_semi").drop(
        "step", "rows_in", "rows_out"
    )


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 runs for each job and environment."""
    return history.recent_runs(load(spark, data_dir, "run_log"))


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's latest run status and last success time."""
    return history.run_status(load(spark, data_dir, "run_log"))


def run_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps of each job's latest run, with their row counts and status."""
    return history.run_steps(load(spark, data_dir, "run_log"))


def check_result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per build with its model and check results and whether they block the run."""
    return history.summarize_check_results(load(spark, data_dir, "check_results"))


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each job's repeated failures into incidents, with their recovery times."""
    return monitors.failure_incidents(load(spark, data_dir, "run_log"))


def late_load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a production job had not succeeded by 07:30 UTC."""
    return monitors.late_loads(load(spark, data_dir, "run_log"))


def daily_run_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs started, jobs succeeded, failed runs and rows loaded for each environment and day."""
    return monitors.daily_digest(load(spark, data_dir, "run_log"))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's transaction count with the median of the previous seven days."""
    return monitors.volume_anomalies(silver_transactions(spark, data_dir))


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse's event date range and latest ingestion time."""
    return monitors.freshness(silver_transactions(spark, data_dir))
