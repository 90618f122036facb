"""Load, build, check and read a lake of banking transactions.

The exit code is 0 on success, 1 if the job or its data failed, and 2 for a wrong command line.
"""

import logging
import os
import re
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.catalog import discover_queries
from tallylake.customers.changes import merge_changes
from tallylake.functions.dates import DateRange
from tallylake.ingest.rates import load_missing_rates, load_rates
from tallylake.ingest.transactions import (
    IncompleteLoad,
    discover_landed_files,
    load_files,
    read_committed_rows,
    read_retained_manifests,
    filter_unusable_files,
    withdraw_file,
)
from tallylake.operations.history import RUN_LOG, close_runs
from tallylake.operations.sweep import run_alert_checks
from tallylake.plans.build import load_bronze_sources, summarise_tables, publish_build
from tallylake.plans.daily import DailyInputs, DailyRun
from tallylake.plans.refresh import refresh_days, restate_labels
from tallylake.plans.repair import repair_conversions
from tallylake.plans.retention import expire_old_days
from tallylake.profiling.files import profile_files
from tallylake.quality.suites import gold_checks, silver_checks
from tallylake.reports.access import ROLE_VIEWS, sql_as_role
from tallylake.reports.finance import MEASURES
from tallylake.reports.restatement import diff_metrics, read_published_metrics
from tallylake.reports.serving import REPORTS, Request
from tallylake.session import start_session
from tallylake.settings import DEVELOPMENT, Settings
from tallylake.settlement.files import load_settlement_files
from tallylake.settlement.reconcile import BREAKS, reconcile
from tallylake.sources.csv_exports import write_csv
from tallylake.sources.inputs import from_records, read_as
from tallylake.sources.lake import Lake
from tallylake.sources.landing import Landing
from tallylake.sources.scratch import stage, tidy_scratch
from tallylake.streaming.feeds import run_available_now, read_feed
from tallylake.streaming.jobs import JOBS
from tallylake.warehouse.silver import UnreadableNumber
from tallylake.warehouse.tables import FX_RATES

logger = logging.getLogger(__name__)

SALT_ENV_VAR = "TALLYLAKE_SALT"


class Commands:
    """One method per command. Each tells whether it succeeded, and its docstring is its help text."""

    def __init__(self, spark: SparkSession, args: Namespace, settings: Settings):
        self.spark = spark
        self.args = args
        self.settings = settings

    @property
    def lake(self) -> Lake:
        """The chosen environment's lake. Every environment has a folder of its own under the roots."""
        env = self.args.env
        restricted_root = self.args.restricted_root
        return Lake(
            self.spark,
            f"{self.args.root}/{env}",
            env,
            restricted_root and f"{restricted_root}/{env}",
        )

    def daily_run(self) -> bool:
        """Load files and rates, build and check the warehouse, and record the run and its alerts."""
        inputs = DailyInputs(
            self.args.landing,
            self.args.rate_responses,
            self.args.txn_types,
            self.args.rates_end,
        )
        return DailyRun(inputs, self.lake, self.settings).execute()

    def load_transactions(self) -> bool:
        """Load transaction files into bronze. Fails if any of them is broken or has no rows."""
        paths, force = self.args.paths, self.args.force
        landing = (
            Landing.at(self.spark, paths)
            if force
            else discover_landed_files(paths, self.lake)
        )
        report = load_files(landing, self.lake, self.settings, force)
        self._deliver(report.drop("day_rows").orderBy("file_name"))
        return filter_unusable_files(report).isEmpty()

    def withdraw_file(self) -> bool:
        """Keep a loaded file out of all later builds. Fails if no such file is loaded."""
        was_loaded = withdraw_file(self.args.sha256, self.lake)
        logger.info(
            "The file was withdrawn" if was_loaded else "No loaded file has this digest"
        )
        return was_loaded

    def load_rates(self) -> bool:
        """Load new exchange rates into bronze, or with --start backfill a range of dates."""
        responses = read_as(self.spark, self.args.path, "rate_responses")
        dates = load_rates(
            responses, self.lake, self.settings, self.args.start, self.args.end
        )
        logger.info("Rates were written for %d dates", len(dates))
        return True

    def build(self) -> bool:
        """Rebuild the warehouse from bronze, and publish it unless a check fails."""
        guarded = not self.args.unchecked
        checks = silver_checks(self.settings) + gold_checks() if guarded else []
        sources = load_bronze_sources(
            self.lake, read_as(self.spark, self.args.txn_types, "txn_types")
        )
        build_id = f"build-{datetime.now(UTC):%Y%m%d-%H%M%S}"
        failures = publish_build(
            build_id, sources, self.lake, self.settings, checks, strict=guarded
        ).failures
        for result in failures:
            logger.error("%(unique_id)s has %(failures)d failures", result)
        self._deliver(summarise_tables(self.lake))
        return not failures

    def refresh(self) -> bool:
        """Bring the fact table and its reports up to date with a batch of raw rows."""
        batch = read_as(self.spark, self.args.path, "raw_transactions")
        fx_rates = self.lake[FX_RATES].read()
        days = refresh_days(
            batch, fx_rates, self.lake, self.settings, self.args.batch_no
        )
        logger.info("%d days were refreshed", len(days))
        return True

    def close_runs(self) -> bool:
        """Log the runs that were killed as ended. Use this only while no job is running."""
        self._deliver(close_runs(self.lake))
        return True

    def merge_labels(self) -> bool:
        """Carry a batch of late fraud verdicts into the served reports, and show the figures that changed."""
        published = stage(read_published_metrics(self.lake), "figures")
        restate_labels(read_as(self.spark, self.args.path, "label_updates"), self.lake)
        self._deliver(
            diff_metrics(published, read_published_metrics(self.lake)).orderBy(
                "report", "period", "item"
            )
        )
        return True

    def repair_rates(self) -> bool:
        """Load the missing exchange rates, and convert again the stored rows whose rate has changed."""
        load_missing_rates(
            read_as(self.spark, self.args.path, "rate_responses"),
            self.lake,
            self.settings,
        )
        for table, days in repair_conversions(self.lake, self.settings).items():
            logger.info("%d days of %s were converted again", len(days), table)
        return True

    def retire(self) -> bool:
        """Retire the transactions that are past their retention period, and list the folders for you to delete."""
        folders = expire_old_days(
            self.lake, self.settings, self.args.as_of, self.args.years
        )
        logger.info("%d folders are to be deleted, in the order given", len(folders))
        self._deliver(
            from_records(
                self.spark, [{"folder": folder} for folder in folders], "folder string"
            )
        )
        return True

    def monitor(self) -> bool:
        """Store an alert for each late load, bad load and day of unusual volume that has none yet."""
        lake = self.lake
        watched = (
            lake[RUN_LOG].read(),
            read_retained_manifests(lake),
            read_committed_rows(lake, verify=False),
        )
        run_alert_checks(
            *watched, lake, self.settings, watch_volume=not self.args.no_volume
        )
        return True

    def merge_customers(self) -> bool:
        """Merge a batch of captured changes into the customer table."""
        merge_changes(
            read_as(self.spark, self.args.path, "customer_changes"),
            self.lake,
            self.settings,
        )
        return True

    def settle(self) -> bool:
        """Load settlement files and reconcile them with the card payments. Fails if there are breaks."""
        lines = load_settlement_files(self.args.path, self.lake)
        outcomes = reconcile(
            read_as(self.spark, self.args.payments, "card_payments"), lines, self.lake
        )
        self._deliver(
            outcomes.groupBy("outcome").agg(
                F.count("*").alias("count"), F.sum("gap_eur").alias("gap_eur")
            )
        )
        return self.lake[BREAKS].read().isEmpty()

    def stream(self) -> bool:
        """Run a streaming job from its saved progress until it has caught up, or with --every for good."""
        job = JOBS[self.args.name]
        feeds = [
            read_feed(self.spark, f"{self.args.feeds}/{name}", name)
            for name in job.inputs
        ]
        writer = job.writer(*feeds, self.lake, self.settings)
        if self.args.every:
            writer.trigger(
                processingTime=f"{self.args.every} seconds"
            ).start().awaitTermination()
        else:
            run_available_now(writer)
        return True

    def report(self) -> bool:
        """Serve a report from the stored tables, if the role may read them."""
        args = self.args
        days = DateRange(self.args.start, self.args.end)
        request = Request(
            self.lake, args.role, days, args.day, args.run_id, args.measure, args.as_of
        )
        self._deliver(REPORTS[args.name](request))
        return True

    def sql(self) -> bool:
        """Run a SQL statement over the tables that a role may read, named like gold_agg_daily_fraud."""
        self._deliver(
            sql_as_role(
                self.args.role, self.lake, self.args.statement, dict(self.args.bind)
            )
        )
        return True

    def profile(self) -> bool:
        """Profile transaction files without loading them."""
        self._deliver(
            profile_files(
                Landing.at(self.spark, self.args.paths), self.args.target, self.settings
            )
        )
        return True

    def query(self) -> bool:
        """Run a ready-made query on a folder of input tables, with the development settings."""
        self._deliver(
            discover_queries()[self.args.name](self.spark, self.args.data_dir)
        )
        return True

    def _deliver(self, rows: DataFrame) -> None:
        if self.args.export:
            write_csv(rows, self.args.export)
        else:
            rows.show(self.args.show, truncate=False)


# The commands that mask customer IDs.
_MASKING_COMMANDS = (
    Commands.daily_run,
    Commands.build,
    Commands.refresh,
    Commands.retire,
    Commands.merge_customers,
    Commands.stream,
)


def build_parser() -> ArgumentParser:
    """The command line."""
    parser = ArgumentParser(prog="tallylake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    lake = ArgumentParser(add_help=False)
    lake.add_argument(
        "--root", required=True, help="folder that holds one lake per environment"
    )
    lake.add_argument("--env", choices=["dev", "ci", "prod"], default="dev")
    lake.add_argument(
        "--restricted-root",
        help="separate folder for the tables with real customer IDs",
    )
    output = ArgumentParser(add_help=False)
    output.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )
    output.add_argument(
        "--export",
        metavar="FOLDER",
        help="write all rows as CSV to a new folder instead",
    )

    def command(method: Callable, *shared: ArgumentParser) -> Callable:
        name = method.__name__.replace("_", "-")
        summary = method.__doc__
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=shared
        )
        subparser.set_defaults(command=method)
        return subparser.add_argument

    option = command(Commands.daily_run, lake)
    option(
        "--landing",
        required=True,
        nargs="+",
        help="transaction files, folders or patterns",
    )
    option("--rate-responses", required=True, help="landed answers of the rate service")
    option("--txn-types", required=True, help="the list of transaction types")
    option("--rates-end", help="last date to load rates for (default: today)", **day)

    option = command(Commands.load_transactions, lake, output)
    option("paths", nargs="+", help="files, folders or patterns")
    option(
        "--force", action="store_true", help="also reload files that were loaded before"
    )

    command(Commands.withdraw_file, lake)("sha256", help="digest of the file")

    option = command(Commands.load_rates, lake)
    option("path", help="landed answers of the rate service")
    option("--start", help="default: the day after the latest stored date", **day)
    option("--end", help="default: today", **day)

    option = command(Commands.build, lake, output)
    option("--txn-types", required=True, help="the list of transaction types")
    option(
        "--unchecked",
        action="store_true",
        help="run no checks, and keep unreadable numbers as null",
    )

    option = command(Commands.refresh, lake)
    option("path", help="the raw rows")
    option(
        "--batch-no",
        required=True,
        type=int,
        help="number to note on the refreshed days",
    )

    command(Commands.close_runs, lake, output)
    command(Commands.monitor, lake)(
        "--no-volume", action="store_true", help="raise no alerts for unusual volume"
    )
    command(Commands.repair_rates, lake)(
        "path", help="landed answers of the rate service"
    )
    command(Commands.merge_labels, lake, output)("path", help="the verdicts")
    command(Commands.merge_customers, lake)("path", help="the changes")

    option = command(Commands.retire, lake, output)
    option(
        "--as-of",
        required=True,
        help="day from which the retention period counts back",
        **day,
    )
    option("--years", type=int, default=5, help="the retention period")

    option = command(Commands.settle, lake, output)
    option("path", help="settlement files")
    option("--payments", required=True, help="the card payments")

    option = command(Commands.stream, lake)
    option("name", choices=JOBS)
    option(
        "--feeds",
        required=True,
        help="folder with a subfolder of Parquet files per input, such as card_payments",
    )
    option(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running, with a batch at this interval",
    )

    option = command(Commands.report, lake, output)
    option("name", choices=REPORTS)
    option("--role", required=True, choices=ROLE_VIEWS)
    option("--start", help="first day (default: all)", **day)
    option("--end", help="last day (default: all)", **day)
    option("--day", help="morning of the review list (default: the newest)", **day)
    option("--run-id", help="run whose steps to show (default: the latest)")
    option(
        "--measure",
        choices=MEASURES,
        default=MEASURES[0],
        help="measure of the daily volume",
    )
    option(
        "--as-of",
        default=datetime.now(UTC).date(),
        help="decides the provisional days (default: today)",
        **day,
    )

    option = command(Commands.sql, lake, output)
    option("statement", help="SQL, with markers such as :start for values")
    option("--role", required=True, choices=ROLE_VIEWS)
    option(
        "--bind",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="the value of a marker",
    )

    option = command(Commands.profile, output)
    option("paths", nargs="+", help="files, folders or patterns")
    option("--target", required=True, help="new folder for the profiles")

    option = command(Commands.query, output)
    option(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    option("data_dir", help="folder with a NAME.parquet for each input table")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    salt = os.environ.get(SALT_ENV_VAR)
    if args.command in _MASKING_COMMANDS and args.env == "prod" and not salt:
        parser.error(
            f"set {SALT_ENV_VAR}: the development salt is public and must not mask real customers"
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    # The salt is a literal in query plans, which Spark writes to its logs.
    spark = start_session(
        options={"spark.sql.redaction.string.regex": re.escape(salt)} if salt else None
    )
    try:
        with tidy_scratch(spark):
            succeeded = args.command(
                Commands(spark, args, Settings(salt) if salt else DEVELOPMENT)
            )
    except (
        AnalysisException,
        IncompleteLoad,
        PermissionError,
        UnreadableNumber,
    ) as error:
        logger.error("%s", error)
        return 1
    return 0 if succeeded else 1
