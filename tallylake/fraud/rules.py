"""The bank's account-emptied rule, plus utilities for backtesting and tuning rules on historical data."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import DateRange
from tallylake.functions.money import total
from tallylake.functions.outcomes import is_true, outcome_counts, outcome_rates
from tallylake.operators.ordered import OrderedGroups
from tallylake.settings import Settings
from tallylake.sources.lake import Lake, TableSpec
from tallylake.sources.scratch import stage

PREDICTIONS = TableSpec(
    "gold.fraud_predictions",
    "txn_id string, rule_version string, event_date date, is_predicted boolean, predicted_at timestamp",
    partition_by=("rule_version",),
)

# Rules are designed on the earlier period and evaluated on a later holdout period.
PERIODS = {
    "design": DateRange(date(2025, 1, 1), date(2025, 1, 20)),
    "evaluation": DateRange(date(2025, 1, 21), date(2025, 1, 31)),
}


def is_transfer_or_cash_out() -> Column:
    """Return whether a transaction is a transfer or cash-out, the two types in which fraud occurs."""
    return F.col("txn_type").isin("TRANSFER", "CASH_OUT")


def empties_account() -> Column:
    """Return whether a transfer or cash-out leaves the sender with a zero balance."""
    return is_transfer_or_cash_out() & (F.col("sender_balance_after") == 0)


def account_emptied(threshold: int = 100_000) -> Column:
    """Flag transactions that empty an account with an amount strictly above the threshold. Never null."""
    return is_true(empties_account() & (F.col("amount_eur") > threshold))


def store_predictions(
    transactions: DataFrame, rule: Column, rule_version: str, lake: Lake
) -> DataFrame:
    """Apply a rule to every transaction, then store and return the predictions. Other rule versions are preserved."""
    predictions = transactions.withColumns(
        {"is_predicted": rule, "predicted_at": F.current_timestamp()}
    )
    return lake[PREDICTIONS].replace_partition(rule_version, predictions)


def backtest(
    transactions: DataFrame,
    rules: Mapping[str, Column],
    periods: Mapping[str, DateRange] = PERIODS,
) -> DataFrame:
    """Evaluate each named rule per period in a single scan. Dates outside all periods are labeled `other`."""
    predictions = [
        F.struct(F.lit(name).alias("rule_name"), is_true(rule).alias("fired"))
        for name, rule in rules.items()
    ]
    outcomes = transactions.select(
        _period_label(periods),
        "is_fraud",
        "amount_eur",
        F.inline(F.array(*predictions)),
    )
    return (
        outcomes.groupBy("period", "rule_name")
        .agg(
            *outcome_counts(F.col("is_fraud"), F.col("fired")),
            total("amount_eur", where=F.col("is_fraud") & ~F.col("fired")).alias(
                "missed_eur"
            ),
        )
        .withColumns(outcome_rates(places=2))
    )


def compute_threshold_curve(
    transactions: DataFrame, periods: Mapping[str, DateRange] = PERIODS
) -> DataFrame:
    """Compute the account-emptied rule's catch rate (recall) and precision at every candidate threshold.

    The rule fires on all amounts above the threshold, so one cumulative sum over the amounts gives the whole
    curve. Fraud that no threshold can detect is grouped under a null threshold and counts only towards the total.
    """
    is_fraud = is_true(F.col("is_fraud"))
    threshold = F.when(empties_account(), F.col("amount_eur")).alias("threshold_eur")
    counts_by_amount = transactions.groupBy(_period_label(periods), threshold).agg(
        F.count_if(is_fraud).alias("fraud"), F.count_if(~is_fraud).alias("honest")
    )
    counts_by_amount = stage(counts_by_amount, "amounts")
    curve = (
        OrderedGroups.of(
            counts_by_amount.filter(F.col("threshold_eur").isNotNull()),
            ["period"],
            ["threshold_eur"],
        )
        .look_ahead(sums={"caught": F.col("fraud"), "false_alarms": F.col("honest")})
        .rows()
    )
    # Small enough to broadcast: one row per period.
    fraud_totals = F.broadcast(
        counts_by_amount.groupBy("period").agg(F.sum("fraud").alias("all_fraud"))
    )
    outcomes = curve.join(fraud_totals, "period").withColumn(
        "missed", F.col("all_fraud") - F.col("caught")
    )
    return outcomes.withColumns(outcome_rates()).select(
        "period",
        "threshold_eur",
        "caught",
        "false_alarms",
        "catch_rate_pct",
        "precision_pct",
    )


def find_unflagged_blocked_transfers(
    transactions: DataFrame, settings: Settings
) -> DataFrame:
    """Find large, unflagged transfers that appear blocked because the sender's balance is unchanged.

    If these were in fact blocked, the reports overstate losses by counting funds that never left the bank.
    """
    is_balance_unchanged = (
        F.col("sender_balance_before") == F.col("sender_balance_after")
    ) & (F.col("sender_balance_before") > 0)
    is_large_transfer = (F.col("txn_type") == "TRANSFER") & (
        F.col("amount_eur") > settings.flag_threshold
    )
    return transactions.filter(
        is_large_transfer & is_balance_unchanged & ~is_true(F.col("is_flagged"))
    ).select(
        "txn_id",
        "event_ts",
        "amount_eur",
        "sender_balance_before",
        "is_fraud",
        "source_file",
        "source_row",
    )


def _period_label(periods: Mapping[str, DateRange]) -> Column:
    return F.coalesce(
        *(F.when(date_range.holds(), name) for name, date_range in periods.items()),
        F.lit("other"),
    ).alias("period")
