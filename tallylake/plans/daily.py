"""The daily pipeline: ingest landed files and exchange rates, then build, validate and publish the warehouse.

Runs are stateless. Each step reads its progress from the lake, so to recover from any failure,
fix the cause and rerun.
"""

import logging
import uuid
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from tallylake.functions.money import total
from tallylake.ingest.rates import load_rates
from tallylake.ingest.transactions import (
    discover_landed_files,
    load_files,
    filter_unusable_files,
)
from tallylake.operations import alerts, history
from tallylake.plans.build import BuildResult, load_bronze_sources, publish_build
from tallylake.quality.suites import gold_checks, silver_checks
from tallylake.settings import Settings
from tallylake.sources.inputs import from_records, read_as
from tallylake.sources.lake import Lake
from tallylake.sources.landing import Landing
from tallylake.sources.scratch import stage

logger = logging.getLogger(__name__)

JOB_NAME = "daily_run"
_MAX_REPORTED_PROBLEMS = 10


class StepFailed(RuntimeError):
    """Raised when a step completes but its result fails validation."""


@dataclass(frozen=True)
class DailyInputs:
    """The inputs of a daily run.

    Attributes:
        landing: The transaction files, or the paths to search for them.
        rate_responses: Path to the landed responses from the exchange rate service.
        txn_types: Path to the manually maintained list of transaction types.
        rates_end: Last date to load rates for; today if None.
    """

    landing: Landing | list[str]
    rate_responses: str
    txn_types: str
    rates_end: date | None = None


class DailyRun:
    """A single run of the daily job in a lake's environment."""

    def __init__(self, inputs: DailyInputs, lake: Lake, settings: Settings):
        self.run_id = (
            f"{lake.env}-{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        self._inputs = inputs
        self._lake = lake
        self._settings = settings
        self._log_rows: list[dict] = []
        self._build = BuildResult({})

    def execute(self) -> bool:
        """Run and log each step until one fails, store any alerts, and return whether all steps succeeded."""
        steps = {
            history.LOAD_TRANSACTIONS_STEP: self._load_transactions,
            history.LOAD_RATES_STEP: self._load_rates,
            history.BUILD_MODELS_STEP: self._build_models,
        }
        succeeded = all(self._attempt(name, step) for name, step in steps.items())
        steps_df = from_records(
            self._lake.spark, self._log_rows, history.RUN_LOG.columns
        )
        run_df = stage(history.build_run_records(steps_df), "closing")
        history.append_to_log(run_df, self._lake)
        check_results_df = self._build.result_rows(self._lake.spark, self.run_id)
        alerts.store(
            alerts.run_alerts(steps_df.unionByName(run_df), check_results_df),
            self._lake,
        )
        return succeeded

    def _attempt(self, name: str, step: Callable[[], dict]) -> bool:
        started_at = datetime.now(UTC)
        try:
            outcome = {"status": "success", **step()}
            logger.info("%s finished %s: %s", self.run_id, name, outcome["message"])
        except Exception as error:
            outcome = {
                "status": "failed",
                "error_message": f"{type(error).__name__}: {error}",
            }
            logger.error(
                "%s failed at %s: %s", self.run_id, name, outcome["error_message"]
            )
        finished_at = datetime.now(UTC)
        metadata = {
            "run_id": self.run_id,
            "job_name": JOB_NAME,
            "env": self._lake.env,
            "step": name,
        }
        timings = {
            "started_at": started_at,
            "finished_at": finished_at,
            "duration_s": (finished_at - started_at).total_seconds(),
        }
        log_row = metadata | timings | outcome
        history.append_to_log(
            from_records(self._lake.spark, [log_row], history.RUN_LOG.columns),
            self._lake,
        )
        self._log_rows.append(log_row)
        return outcome["status"] == "success"

    def _load_transactions(self) -> dict:
        landing = self._inputs.landing
        if not isinstance(landing, Landing):
            landing = discover_landed_files(landing, self._lake)
        if not landing.listed:
            raise StepFailed(f"No files have landed in {', '.join(landing.paths)}")
        report_df = stage(load_files(landing, self._lake, self._settings), "report")
        unusable_df = filter_unusable_files(report_df)
        if files_to_report := unusable_df.orderBy("file_name").take(
            _MAX_REPORTED_PROBLEMS
        ):
            problems = [
                f"{file.file_name}: {file.reason or 'no data rows'}"
                for file in files_to_report
            ]
            raise StepFailed(
                "\n".join([f"{unusable_df.count()} unusable files", *problems])
            )
        is_new = F.col("status") == "loaded"
        is_skipped = F.col("status") == "passed_over"
        deduped_df = report_df.groupBy("source_sha256", "total_rows").agg(
            F.some(is_new).alias("is_new"), F.count_if(is_skipped).alias("passed_over")
        )
        counts_df = deduped_df.agg(
            total("total_rows"),
            total("total_rows", where=F.col("is_new")),
            total("passed_over"),
        )
        landed_rows, new_rows, skipped_files = counts_df.first()
        message = f"{new_rows} of {landed_rows} landed rows were new, and {skipped_files} hidden file(s) were passed over"
        return {"rows_in": landed_rows, "rows_out": new_rows, "message": message}

    def _load_rates(self) -> dict:
        responses_df = read_as(
            self._lake.spark, self._inputs.rate_responses, "rate_responses"
        )
        dates = load_rates(
            responses_df, self._lake, self._settings, end=self._inputs.rates_end
        )
        return {
            "rows_out": len(dates),
            "message": f"rates loaded up to {dates[-1]}" if dates else "no new rates",
        }

    def _build_models(self) -> dict:
        sources = load_bronze_sources(
            self._lake, read_as(self._lake.spark, self._inputs.txn_types, "txn_types")
        )
        checks = silver_checks(self._settings) + gold_checks()
        build = self._build = publish_build(
            self.run_id, sources, self._lake, self._settings, checks, strict=True
        )
        if build.failures:
            problems = [
                f"{result['unique_id']}: {result['failures']}"
                for result in build.failures
            ]
            raise StepFailed("\n".join([f"{len(problems)} checks failed", *problems]))
        status_counts = Counter(result["status"] for result in build.results)
        return {
            "message": ", ".join(
                f"{count} {status}" for status, count in status_counts.most_common()
            )
        }
