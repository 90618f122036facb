"""External load monitoring, since a daily run that never starts cannot raise an alert itself."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import utc_date
from tallylake.functions.text import truncate_text
from tallylake.ingest.transactions import raw_event_date
from tallylake.operations import history, monitors
from tallylake.operations.alerts import ALERTS, MAX_MESSAGE_LENGTH
from tallylake.operators.ranking import latest_per_key
from tallylake.operators.reshape import union_all
from tallylake.quality.checks import find_incomplete_loads
from tallylake.settings import Settings
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import stage

# Severity and troubleshooting hint for each alert type.
_ALERT_TYPES = {
    "late_load": (
        "critical",
        "See in ops.run_log whether the job started and where it stopped, then run it again.",
    ),
    "bad_load": (
        "critical",
        "Ask for a new export if the file is empty, or else reload it by force.",
    ),
    "volume": (
        "warning",
        "Compare the day's landed files with the source: one may be missing, or exported twice.",
    ),
}


def run_alert_checks(
    run_log: DataFrame,
    manifests: DataFrame,
    raw: DataFrame,
    lake: Lake,
    settings: Settings,
    sweep_no: int | None = None,
    watch_volume: bool = True,
) -> None:
    """Write alerts for late loads in the lake's environment, incomplete loads and daily volume anomalies.

    Alerts are deduplicated against the table on `kind`, `subject` and `alert_date`. Existing alerts are
    never updated or deleted. `sweep_no` is only recorded as metadata on new alerts.
    """
    alert_dfs = [_late_load_alerts(run_log, lake.env), _bad_load_alerts(manifests, raw)]
    if watch_volume:
        alert_dfs.append(
            _volume_anomaly_alerts(
                raw.select(raw_event_date(settings).alias("event_date"))
            )
        )
    common_columns = {
        "env": F.lit(lake.env),
        "raised_at": F.lit(datetime.now(UTC)),
        "sweep_no": F.lit(sweep_no),
        "title": F.format_string(
            "%s: %s on %s", "kind", "subject", F.col("alert_date").cast("string")
        ),
        "message": truncate_text(F.col("message"), MAX_MESSAGE_LENGTH),
        "month": F.trunc("alert_date", "month"),
    }
    alerts = stage(
        union_all(alert_dfs).withColumns(common_columns).to(lake[ALERTS].schema),
        "alerts",
    )
    lake[ALERTS].append_new(alerts, ["kind", "subject", "alert_date"])


def _alert_columns(
    kind: str, subject: Column, day: Column, reason: str, message: Column
) -> list[Column]:
    severity, hint = _ALERT_TYPES[kind]
    values = {
        "kind": F.lit(kind),
        "subject": subject,
        "alert_date": day,
        "reason": F.col(reason),
        "message": message,
    }
    return [
        value.alias(name)
        for name, value in (
            values | {"severity": F.lit(severity), "hint": F.lit(hint)}
        ).items()
    ]


def _late_load_alerts(run_log: DataFrame, env: str) -> DataFrame:
    """Build late-load alerts that reference the day's last failed step, or its last log entry if none failed."""
    failed_step = (
        ~history.succeeded() & (F.col("step") != history.PIPELINE_STEP)
    ).alias("failed_step")
    entries = run_log.filter(F.col("env") == env).withColumn(
        "due_date", utc_date(F.col("started_at"))
    )
    entries = entries.select(
        "job_name",
        "due_date",
        failed_step,
        "finished_at",
        "run_id",
        "step",
        "error_message",
    )
    last_entries = latest_per_key(
        entries,
        ["job_name", "due_date"],
        ["failed_step", "finished_at", "run_id", "step"],
    )
    late_loads = monitors.late_loads(run_log, env).join(
        last_entries, ["job_name", "due_date"], "left"
    )
    deadline_message = F.format_string(
        "%s was not ready by the deadline (%s).", "job_name", "reason"
    )
    message = F.concat_ws(" Last error: ", deadline_message, "error_message")
    columns = _alert_columns(
        "late_load", F.col("job_name"), F.col("due_date"), "reason", message
    )
    return late_loads.select(*columns, "job_name", "run_id", "step")


def _bad_load_alerts(manifests: DataFrame, raw: DataFrame) -> DataFrame:
    bad_loads = find_incomplete_loads(manifests, raw).join(
        manifests.select("source_sha256", "ingested_at"), "source_sha256"
    )
    message = F.format_string(
        "%s has %d rows, and %d are stored.", "source_file", "total_rows", "stored_rows"
    )
    columns = _alert_columns(
        "bad_load",
        F.col("source_sha256"),
        utc_date(F.col("ingested_at")),
        "reason",
        message,
    )
    return bad_loads.select(
        *columns, F.lit(history.LOAD_TRANSACTIONS_STEP).alias("step")
    )


def _volume_anomaly_alerts(transactions: DataFrame) -> DataFrame:
    anomalies = monitors.volume_anomalies(transactions).filter(
        F.col("verdict").isin("low", "high")
    )
    message = F.format_string(
        "%d transactions, where %d are usual.", "txn_count", "normal_count"
    )
    return anomalies.select(
        *_alert_columns(
            "volume", F.lit("transactions"), F.col("event_date"), "verdict", message
        )
    )
