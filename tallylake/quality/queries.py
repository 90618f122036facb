"""Queries that run data quality checks, gates and reconciliation on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.ingest.rates import BRONZE_RATES
from tallylake.ingest.transactions import BRONZE
from tallylake.operators.reshape import explode_by_conditions, union_with_label
from tallylake.plans import build
from tallylake.quality import checks, suites
from tallylake.quality.gates import Check, run_gate
from tallylake.quality.reconcile import audit_layers
from tallylake.settings import CARD_STATUSES, DEVELOPMENT, TXN_TYPES
from tallylake.sources.inputs import load
from tallylake.sources.lake import Lake
from tallylake.warehouse import silver
from tallylake.warehouse.queries import silver_fx_rates, silver_transactions


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver checks and return their results. Any `fail` blocks the gold build."""
    sources = build.load_sources(spark, data_dir, only=[BRONZE, BRONZE_RATES])
    return _run_gate_on_preview(
        "silver", suites.silver_checks(DEVELOPMENT), sources, Lake.scratch(spark)
    ).drop("table_name")


def gold_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold checks and return their results. Any `fail` blocks report publication."""
    return _run_gate_on_preview(
        "gold",
        suites.gold_checks(),
        build.load_sources(spark, data_dir),
        Lake.scratch(spark),
    )


def check_readable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable amounts and balances that would fail a strict build, with their source file and row."""
    return silver.find_unreadable_numbers(load(spark, data_dir, "raw_transactions"))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each null in a required transaction column, with its source file and row."""
    violations = checks.find_null_values(
        silver_transactions(spark, data_dir), suites.REQUIRED_IN_SILVER
    )
    return violations.select("txn_id", "column_name", "source_file", "source_row")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate values in columns that must be unique."""
    candidates = checks.find_duplicate_candidates(
        silver_transactions(spark, data_dir), "txn_id"
    )
    violations_by_column = {
        "silver_transactions.txn_id": checks.find_duplicate_values(candidates, "txn_id")
    }
    for table, column in [
        ("load_manifests", "source_file"),
        ("card_payments", "payment_id"),
        ("settlement_lines", "payment_id"),
    ]:
        violations_by_column[f"{table}.{column}"] = checks.find_duplicate_values(
            load(spark, data_dir, table), column
        )
    return union_with_label(violations_by_column, "checked_column")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction types, flags and card statuses that are not among the accepted values."""
    constraints = [
        ("raw_transactions", "txn_type", TXN_TYPES),
        ("raw_transactions", "isfraud", ("0", "1")),
        ("raw_transactions", "isflaggedfraud", ("0", "1")),
        ("card_payments", "status", CARD_STATUSES),
    ]
    violations_by_column = {
        f"{table}.{column}": checks.find_unaccepted_values(
            load(spark, data_dir, table), column, accepted_values
        )
        for table, column, accepted_values in constraints
    }
    return union_with_label(violations_by_column, "checked_column")


def check_amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose amount is negative or above the limit, one row per violated check."""
    violations = explode_by_conditions(
        silver_transactions(spark, data_dir),
        checks.amount_limit_conditions(DEVELOPMENT),
        "check_name",
    )
    return violations.select("check_name", "txn_id", "txn_type", "amount_eur")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan foreign keys: unknown types, stored files with no manifest, and settlements with no card payment."""
    foreign_keys = [
        ("raw_transactions", "txn_type", "txn_types"),
        ("raw_transactions", "source_sha256", "load_manifests"),
        ("settlement_lines", "payment_id", "card_payments"),
    ]
    violations_by_column = {
        f"{child}.{column}": checks.find_orphan_values(
            load(spark, data_dir, child), column, load(spark, data_dir, parent)
        )
        for child, column, parent in foreign_keys
    }
    return union_with_label(violations_by_column, "checked_column")


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (timestamp, sender, receiver, amount) keys, which may be transactions exported twice."""
    keys = ["event_ts", "sender_key", "receiver_key", "amount_eur"]
    candidates = checks.find_duplicate_candidates(
        silver_transactions(spark, data_dir), *keys
    )
    return checks.find_duplicate_keys(
        candidates, keys, F.count_distinct("source_sha256").alias("file_count")
    )


def check_rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction date and currency pairs with no FX rate."""
    transactions = silver_transactions(spark, data_dir)
    fx_rates = silver_fx_rates(spark, data_dir)
    return checks.find_missing_rates(
        transactions, fx_rates, DEVELOPMENT.quote_currencies
    )


def check_flag_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged transactions that do not match the documented upstream rule, suggesting it has changed."""
    violations = silver_transactions(spark, data_dir).filter(
        checks.violates_flag_rule(DEVELOPMENT)
    )
    return violations.select("txn_id", "txn_type", "amount_eur")


def check_load_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads that are empty or whose stored row count differs from the manifest."""
    return checks.find_incomplete_loads(
        load(spark, data_dir, "load_manifests"),
        load(spark, data_dir, "raw_transactions"),
    )


def check_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row ranges expected from each file's manifest but missing from the raw table."""
    return checks.find_missing_row_ranges(
        load(spark, data_dir, "load_manifests"),
        load(spark, data_dir, "raw_transactions"),
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile counts and totals across persisted layers from raw to reports. A mismatch raises a critical alert."""
    lake = Lake.scratch(spark)
    sources = build.load_sources(spark, data_dir, only=[BRONZE, BRONZE_RATES])
    built_tables = build.build_tables(
        sources, lake, DEVELOPMENT, only=suites.SILVER_REQUIRED_COLUMNS
    ).tables
    return audit_layers(
        {
            name: built_tables[table]
            for table, name in suites.SILVER_REQUIRED_COLUMNS.items()
        },
        lake,
    )


def _run_gate_on_preview(
    gate_name: str, gate_checks: list[Check], sources: build.Tables, lake: Lake
) -> DataFrame:
    required_tables = {table for check in gate_checks for table in check.reads}
    return run_gate(
        gate_name,
        gate_checks,
        build.preview_tables(sources, DEVELOPMENT, required_tables),
        lake,
    ).results
