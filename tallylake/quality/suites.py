"""Data quality suites for the warehouse: 22 silver checks and 22 gold checks."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.outcomes import RULE_OUTCOMES
from tallylake.ingest.transactions import BRONZE
from tallylake.quality import checks
from tallylake.quality.gates import Check, Rollup
from tallylake.quality.reconcile import layer_totals
from tallylake.settings import TXN_TYPES, Settings
from tallylake.sources.lake import TableSpec
from tallylake.warehouse.tables import (
    DAILY_BY_TYPE,
    DAILY_FRAUD,
    DIM_DATE,
    DIM_TXN_TYPE,
    FACT,
    FX_RATES,
    LARGE_TABLES,
    RULE_PERFORMANCE,
    SUSPICIOUS,
    TRANSACTIONS,
)

REQUIRED_IN_SILVER = (
    "txn_id",
    "event_ts",
    "event_date",
    "txn_type",
    "amount_eur",
    "sender_key",
    "is_fraud",
    "is_flagged",
)
SILVER_REQUIRED_COLUMNS = {
    BRONZE: "raw_transactions",
    TRANSACTIONS: "silver_transactions",
    FACT: "fact_transactions",
    DAILY_BY_TYPE: "agg_daily_by_type",
    DAILY_FRAUD: "agg_daily_fraud",
    RULE_PERFORMANCE: "agg_rule_performance",
}
# Aggregate each large table once by date and type for its relationship, coverage and reconciliation checks.
_ROLLUPS = (
    Rollup(TRANSACTIONS, ("event_date", "txn_type"), ("amount_eur",)),
    Rollup(FACT, ("event_date", "txn_type", "is_fraud"), ("amount_eur", "amount_usd")),
)


def silver_checks(settings: Settings) -> list[Check]:
    """Return the checks that gate the gold build."""
    currencies = settings.quote_currencies
    return [
        *not_null(TRANSACTIONS, *REQUIRED_IN_SILVER),
        unique(TRANSACTIONS, "txn_id"),
        accepted(TRANSACTIONS, "txn_type", TXN_TYPES),
        accepted(TRANSACTIONS, "receiver_type", ("customer", "merchant")),
        *(
            Check(TRANSACTIONS, name, bad_row=condition)
            for name, condition in checks.amount_limit_conditions(settings).items()
        ),
        Check(
            TRANSACTIONS,
            "flag_rule",
            bad_row=checks.violates_flag_rule(settings),
            warn_only=True,
        ),
        reconciliation_check(TRANSACTIONS, "row_count", BRONZE),
        *not_null(FX_RATES, "rate_date", "rate", "is_filled"),
        accepted(FX_RATES, "quote_currency", currencies),
        Check(
            FX_RATES,
            "fx_rate_positive",
            bad_row=checks.out_of_range("rate", Decimal("0.000001")),
        ),
        Check(
            FX_RATES,
            "rate_grain",
            violations=lambda rates: checks.find_duplicate_keys(
                rates, ["rate_date", "quote_currency"]
            ),
        ),
        Check(
            FX_RATES,
            "rate_coverage",
            violations=lambda rates, transactions: checks.find_missing_rates(
                transactions, rates, currencies
            ),
            also_reads=(TRANSACTIONS,),
            rollups=_ROLLUPS,
        ),
    ]


def gold_checks() -> list[Check]:
    """Return the checks that gate report publication."""
    return [
        *primary_key_checks(DIM_DATE, "date_key"),
        *primary_key_checks(DIM_TXN_TYPE, "txn_type"),
        accepted(DIM_TXN_TYPE, "direction", ("in", "out")),
        *primary_key_checks(FACT, "txn_id"),
        *not_null(FACT, "event_date", "eur_usd_rate", "amount_usd"),
        accepted(FACT, "rule_outcome", RULE_OUTCOMES),
        relationship(FACT, "event_date", DIM_DATE, "date_key"),
        relationship(FACT, "txn_type", DIM_TXN_TYPE, "txn_type"),
        reconciliation_check(FACT, "reconciles_to_silver", TRANSACTIONS),
        reconciliation_check(
            FACT, "reports_reconcile", DAILY_BY_TYPE, DAILY_FRAUD, RULE_PERFORMANCE
        ),
        *primary_key_checks(DAILY_FRAUD, "event_date"),
        *primary_key_checks(RULE_PERFORMANCE, "week_start"),
        *primary_key_checks(SUSPICIOUS, "txn_id"),
        *not_null(SUSPICIOUS, "sender_customer_id"),
    ]


def not_null(table: TableSpec, *columns: str) -> list[Check]:
    """Build one check per column that counts its null values."""
    return [
        Check(table, f"not_null.{column}", bad_row=F.col(column).isNull())
        for column in columns
    ]


def unique(table: TableSpec, column: str) -> Check:
    """Build a uniqueness check that counts the distinct values that are duplicated."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        return checks.find_duplicate_values(
            (
                checks.find_duplicate_candidates(df, column)
                if table in LARGE_TABLES
                else df
            ),
            column,
        )

    return Check(table, f"unique.{column}", violations=find_duplicates)


def primary_key_checks(table: TableSpec, column: str) -> list[Check]:
    """Build the `not_null` and `unique` checks for a primary key column."""
    return [*not_null(table, column), unique(table, column)]


def accepted(table: TableSpec, column: str, values: Sequence[str]) -> Check:
    """Build an accepted-values check that counts the distinct values not in `values`."""
    return Check(
        table,
        f"accepted.{column}",
        bad_value=F.when(~F.col(column).isin(*values), F.col(column)),
    )


def relationship(
    table: TableSpec, column: str, parent: TableSpec, parent_column: str
) -> Check:
    """Build a referential integrity check that counts rows whose foreign key has no parent row."""

    def find_orphans(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
        return checks.find_orphan_values(
            child_df, column, parent_df, parent_column
        ).withColumnRenamed("row_count", "failures")

    rollups = tuple(
        rollup for rollup in _ROLLUPS if rollup.table == table and column in rollup.keys
    )
    return Check(
        table,
        f"relationship.{column}",
        violations=find_orphans,
        also_reads=(parent,),
        rollups=rollups,
    )


def reconciliation_check(
    table: TableSpec, name: str, *other_tables: TableSpec
) -> Check:
    """Build a check that counts the given layers whose totals differ from their upstream layer."""
    layer_names = [SILVER_REQUIRED_COLUMNS[layer] for layer in (table, *other_tables)]

    def find_mismatches(*layers: DataFrame) -> DataFrame:
        return layer_totals(dict(zip(layer_names, layers))).filter(~F.col("agrees"))

    return Check(
        table,
        name,
        violations=find_mismatches,
        also_reads=other_tables,
        rollups=_ROLLUPS,
    )
