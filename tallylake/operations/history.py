"""The run log and the operational views built on it.

The log has one record per step, plus a run-level record that summarises the whole run. Writers may
append duplicates, so every reader in this module deduplicates identical rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.dates import seconds_between
from tallylake.functions.money import total
from tallylake.functions.parsing import empty_as_null
from tallylake.functions.text import ordered_string_agg
from tallylake.operators.ranking import latest_per_key, top_n_per_key
from tallylake.quality.checks import find_null_values
from tallylake.sources.inputs import SCHEMAS
from tallylake.sources.lake import Lake, TableSpec
from tallylake.sources.scratch import stage

RUN_LOG = TableSpec("ops.run_log", SCHEMAS["run_log"])
CHECK_RESULTS = TableSpec("ops.check_results", SCHEMAS["check_results"])

LOAD_TRANSACTIONS_STEP = "transactions_to_bronze"
LOAD_RATES_STEP = "fx_rates_to_bronze"
BUILD_MODELS_STEP = "model_build"
PIPELINE_STEP = "pipeline"

JOB_KEY = ("job_name", "env")
RECENT_RUNS_LIMIT = 50
_REQUIRED_COLUMNS = (
    "run_id",
    "job_name",
    "env",
    "step",
    "status",
    "started_at",
    "finished_at",
)
_MAX_FAILURES_LISTED = 10


def succeeded() -> Column:
    """Return a predicate matching successful log records. Any other status is a failure."""
    return F.col("status") == "success"


def get_run_records(run_log: DataFrame) -> DataFrame:
    """Return the deduplicated run-level records."""
    return run_log.filter(F.col("step") == PIPELINE_STEP).distinct()


def get_step_records(run_log: DataFrame) -> DataFrame:
    """Return the deduplicated step-level records."""
    return run_log.filter(F.col("step") != PIPELINE_STEP).distinct()


def append_to_log(records: DataFrame, lake: Lake) -> None:
    """Write records to the append-only run log. Raises `ValueError` before writing if a required value is null."""
    if (
        invalid_row := find_null_values(records, _REQUIRED_COLUMNS)
        .select("run_id", "column_name")
        .first()
    ):
        raise ValueError(
            f"A run log row of run {invalid_row.run_id} has no {invalid_row.column_name}"
        )
    lake[RUN_LOG].append(records)


def close_runs(lake: Lake) -> DataFrame:
    """Append a run-level record for every logged run that is missing one, and return the new records.

    In-progress runs have no run-level record either, so only call this when no job is running.
    """
    run_log = lake[RUN_LOG].read()
    runs = run_log.groupBy("run_id").agg(
        F.some(F.col("step") == PIPELINE_STEP).alias("is_closed")
    )
    open_runs = stage(runs.filter(~F.col("is_closed")), "runs")
    run_records = stage(
        build_run_records(run_log.distinct().join(open_runs, "run_id", "left_semi")),
        "closing",
    )
    append_to_log(run_records, lake)
    return run_records


def build_run_records(steps: DataFrame) -> DataFrame:
    """Aggregate step records into one run-level record per run.

    A run succeeds only if it reached the model build step and no step failed. A run that was killed
    between two successful steps is therefore marked as failed.
    """
    last_step = F.max_by(
        F.struct("step", *JOB_KEY, "error_message"), F.struct("started_at", "step")
    )
    runs = steps.groupBy("run_id").agg(
        last_step.alias("last"),
        F.collect_set("step").alias("steps"),
        F.every(succeeded()).alias("no_failure"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
    )
    is_successful = F.col("no_failure") & F.array_contains("steps", BUILD_MODELS_STEP)
    message = F.when(is_successful, F.format_string("%d steps", F.size("steps")))
    return runs.select(
        "run_id",
        "last.job_name",
        "last.env",
        F.lit(PIPELINE_STEP).alias("step"),
        F.when(is_successful, "success").otherwise("failed").alias("status"),
        "started_at",
        "finished_at",
        seconds_between(F.col("started_at"), F.col("finished_at")).alias("duration_s"),
        F.lit(None).cast("long").alias("rows_in"),
        F.lit(None).cast("long").alias("rows_out"),
        message.otherwise(F.concat(F.lit("stopped at "), "last.step")).alias("message"),
        "last.error_message",
    )


def recent_runs(
    run_log: DataFrame, limit: int = RECENT_RUNS_LIMIT, with_steps: bool = False
) -> DataFrame:
    """Return the latest runs for each job and environment, ranked by `recency` (1 is the most recent).

    If `with_steps` is set, step records are included and count towards `limit`, and the `step` column is added.
    """
    records = run_log.distinct() if with_steps else get_run_records(run_log)
    latest_first = [F.desc("finished_at"), F.desc("run_id"), "step"]
    return top_n_per_key(records, JOB_KEY, latest_first, limit, "recency").select(
        "run_id",
        *JOB_KEY,
        "recency",
        *(["step"] if with_steps else []),
        "status",
        "started_at",
        "finished_at",
        F.round("duration_s", 1).alias("duration_s"),
        "message",
        "error_message",
    )


def run_status(run_log: DataFrame, limit: int = RECENT_RUNS_LIMIT) -> DataFrame:
    """Return each job's latest run status and its last success time within the latest `limit` runs."""
    run_details = F.struct(
        "run_id", "status", "finished_at", "duration_s", "error_message"
    )
    runs_by_job = recent_runs(run_log, limit).groupBy(*JOB_KEY)
    return runs_by_job.agg(
        F.min_by(run_details, "recency").alias("latest"),
        F.max(F.when(succeeded(), F.col("finished_at"))).alias("last_success_at"),
    ).select(*JOB_KEY, "latest.*", "last_success_at")


def run_steps(run_log: DataFrame, run_id: str | None = None) -> DataFrame:
    """Return the numbered steps of the given run, or of each job's latest run by default."""
    if run_id is None:
        runs = run_log.filter(F.col("step") == PIPELINE_STEP).select(
            *JOB_KEY, "finished_at", "run_id"
        )
        latest_runs = stage(
            latest_per_key(runs, JOB_KEY, ["finished_at", "run_id"]), "runs"
        )
        steps = get_step_records(run_log).join(latest_runs, "run_id", "left_semi")
    else:
        steps = get_step_records(run_log).filter(F.col("run_id") == run_id)
    return steps.select(
        "run_id",
        "step",
        *JOB_KEY,
        F.row_number()
        .over(Window.partitionBy("run_id").orderBy("started_at", "step"))
        .cast("long")
        .alias("step_no"),
        "status",
        "started_at",
        F.round("duration_s", 1).alias("duration_s"),
        "rows_in",
        "rows_out",
        F.coalesce("error_message", "message").alias("detail"),
    )


def check_name() -> Column:
    """Extract the check name from a `unique_id` of the form `kind.package.name`. The name may contain dots."""
    return F.element_at(F.split("unique_id", r"\.", 3), -1)


def format_failure_count() -> Column:
    """Format a check result's failing row count as a string, or `unknown` if it is null."""
    return F.coalesce(F.col("failures").cast("string"), F.lit("unknown"))


def summarize_check_results(check_results: DataFrame) -> DataFrame:
    """Return one row per run with result counts by status, a blocked flag and its first ten failure messages."""
    is_failure = F.col("status").isin("fail", "error")
    status_counts = check_results.groupBy("run_id", "status").count()
    run_counts = status_counts.groupBy("run_id").agg(
        ordered_string_agg(F.concat_ws("=", "status", "count"), ["status"], ", ").alias(
            "status_counts"
        ),
        total("count", where=is_failure).alias("failure_count"),
        total("count", where=F.col("status") == "warn").alias("warning_count"),
        F.some(is_failure).alias("is_blocked"),
    )
    detail = F.coalesce(
        empty_as_null(F.col("message")),
        F.concat(format_failure_count(), F.lit(" failing rows")),
    )
    failures = top_n_per_key(
        check_results.filter(is_failure),
        ["run_id"],
        ["unique_id"],
        _MAX_FAILURES_LISTED,
        "place",
    )
    failure_messages = failures.groupBy("run_id").agg(
        ordered_string_agg(
            F.concat(check_name(), F.lit(": "), detail), ["place"], "\n"
        ).alias("failure_text")
    )
    return run_counts.join(failure_messages, "run_id", "left")
