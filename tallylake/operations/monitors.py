"""Monitors that span multiple runs and days: repeated failures, late loads and volume anomalies."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import utc_date, utc_midnight
from tallylake.functions.money import total
from tallylake.operations.history import (
    JOB_KEY,
    LOAD_TRANSACTIONS_STEP,
    PIPELINE_STEP,
    succeeded,
)
from tallylake.operators.ordered import OrderedGroups
from tallylake.operators.timeseries import fill_missing_days, trailing_median
from tallylake.sources.scratch import stage


def failure_incidents(run_log: DataFrame) -> DataFrame:
    """Group consecutive runs with the same error into one incident, so retries do not trigger duplicate alerts.

    `run_id` is the incident's first run, and `recovered_at` is the finish time of the job's next successful run.
    """
    # Error messages can be thousands of characters long, so sort and compare their hashes instead.
    error_hash = F.when(succeeded(), "").otherwise(
        F.sha2(F.to_json(F.struct("message", "error_message")), 256)
    )
    runs = run_log.filter(F.col("step") == PIPELINE_STEP).select(
        *JOB_KEY, "run_id", "finished_at", error_hash.alias("symptom")
    )
    is_failure = F.col("symptom") != ""
    is_start = ~F.col("symptom").eqNullSafe(F.col("previous"))
    is_end = ~F.col("symptom").eqNullSafe(F.col("next"))
    end_marker = F.when(is_end, F.struct("runs_before", "finished_at"))
    incident_boundaries = (
        OrderedGroups.of(
            stage(runs.distinct(), "runs"), JOB_KEY, ["finished_at", "run_id"]
        )
        .look_back(
            sums={"runs_before": F.lit(1)}, nearest={"previous": F.col("symptom")}
        )
        .look_ahead(
            nearest={
                "next": F.col("symptom"),
                "recovered_at": F.when(~is_failure, F.col("finished_at")),
            }
        )
        .transform(lambda df: df.filter(is_failure & (is_start | is_end)))
        .look_ahead(nearest={"later_ending": end_marker})
        .rows()
    )
    last_failure = F.coalesce(end_marker, "later_ending")
    return incident_boundaries.filter(is_start).select(
        "run_id",
        *JOB_KEY,
        (last_failure["runs_before"] - F.col("runs_before") + 1).alias("failed_runs"),
        F.col("finished_at").alias("first_failed_at"),
        last_failure["finished_at"].alias("last_failed_at"),
        "recovered_at",
    )


def late_loads(
    run_log: DataFrame,
    env: str = "prod",
    deadline: timedelta = timedelta(hours=7, minutes=30),
) -> DataFrame:
    """Return the days on which a job had not succeeded by `deadline`, an offset from midnight UTC.

    Each job is expected daily from its first run through the last day on which any job ran, so a job that
    silently stops running is still reported. `reason` is `late`, `no_success` or `no_run`.
    """
    records = run_log.filter(F.col("env") == env).withColumn(
        "due_date", utc_date(F.col("started_at"))
    )
    succeeded_at = F.when(
        (F.col("step") == PIPELINE_STEP) & succeeded(), F.col("finished_at")
    )
    active_days = records.groupBy("job_name", "due_date").agg(
        F.min(succeeded_at).alias("ready_at")
    )
    due_days = fill_missing_days(
        active_days,
        ["job_name"],
        "due_date",
        through=records.agg(F.max("due_date")).scalar(),
    )
    reason = (
        F.when(F.col("is_gap"), "no_run")
        .when(F.col("ready_at").isNull(), "no_success")
        .when(
            F.col("ready_at") > utc_midnight(F.col("due_date")) + F.lit(deadline),
            "late",
        )
    )
    return due_days.filter(reason.isNotNull()).select(
        "job_name",
        "due_date",
        F.when(~F.col("is_gap"), F.col("ready_at")).alias("ready_at"),
        reason.alias("reason"),
    )


def daily_digest(run_log: DataFrame) -> DataFrame:
    """Aggregate job outcomes and rows loaded by environment and day, in place of per-run notifications.

    A job counts as successful if any of its runs succeeded that day. Loads log only newly ingested rows,
    so `rows_loaded` counts each file once, even if it is redelivered or retried.
    """
    run_date = utc_date(F.col("started_at")).alias("run_date")
    records = run_log.select(
        *JOB_KEY, run_date, "run_id", "step", "status", "rows_out", "finished_at"
    )
    is_run = F.col("step") == PIPELINE_STEP
    is_load = F.col("step") == LOAD_TRANSACTIONS_STEP
    daily_job_stats = (
        records.distinct()
        .groupBy(*JOB_KEY, "run_date")
        .agg(
            F.count_if(is_run & ~succeeded()).alias("failed_runs"),
            F.min(F.when(is_run & succeeded(), F.col("finished_at"))).alias("ready_at"),
            F.sum(F.when(is_load & succeeded(), F.col("rows_out"))).alias(
                "rows_loaded"
            ),
        )
    )
    return daily_job_stats.groupBy("env", "run_date").agg(
        F.count("*").alias("jobs_started"),
        F.count("ready_at").alias("jobs_succeeded"),
        F.sum("failed_runs").alias("failed_runs"),
        total("rows_loaded").alias("rows_loaded"),
        F.max("ready_at").alias("last_ready_at"),
    )


def volume_anomalies(
    transactions: DataFrame, days: int = 7, low: float = 0.5, high: float = 2.0
) -> DataFrame:
    """Classify daily volume as `low`, `high`, `normal` or `unknown` against the median of the previous `days` days.

    Days with no transactions count as 0. The median prevents one outlier from skewing the next week's baseline.
    """
    daily_counts = (
        transactions.filter(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .count()
    )
    filled_counts = fill_missing_days(daily_counts, [], "event_date").select(
        "event_date",
        F.when(F.col("is_gap"), 0).otherwise(F.col("count")).alias("txn_count"),
    )
    count = F.col("txn_count")
    baseline = F.col("normal_count")
    volume_status = (
        F.when(baseline.isNull(), "unknown")
        .when(count < baseline * low, "low")
        .when(count > baseline * high, "high")
        .otherwise("normal")
    )
    with_baseline = filled_counts.withColumn(
        "normal_count", trailing_median("txn_count", [], "event_date", days)
    )
    return with_baseline.withColumn("verdict", volume_status)


def freshness(transactions: DataFrame) -> DataFrame:
    """Return a single row with the warehouse's event date range and latest ingestion time."""
    return transactions.agg(
        F.min("event_date").alias("first_day"),
        F.max("event_date").alias("last_day"),
        F.max("event_date").alias("data_up_to"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
