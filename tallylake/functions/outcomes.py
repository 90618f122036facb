"""Fraud rule evaluation metrics: the definitions of caught, missed and false alarm shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.money import percent

RULE_OUTCOMES = ("caught", "missed", "false_alarm", "clean")


def is_true(flag: Column) -> Column:
    """Return whether a flag is true, treating null as false."""
    return flag.eqNullSafe(True)


def rule_outcome(is_fraud: Column, is_predicted: Column) -> Column:
    """Classify a transaction as one of `RULE_OUTCOMES`, treating null as false."""
    return (
        F.when(is_fraud & is_predicted, "caught")
        .when(is_fraud, "missed")
        .when(is_predicted, "false_alarm")
        .otherwise("clean")
    )


def outcome_counts(is_fraud: Column, is_predicted: Column) -> list[Column]:
    """Return the aggregates `caught` (TP), `missed` (FN) and `false_alarms` (FP), treating null as false."""
    is_fraud = is_true(is_fraud)
    is_predicted = is_true(is_predicted)
    return [
        F.count_if(is_fraud & is_predicted).alias("caught"),
        F.count_if(is_fraud & ~is_predicted).alias("missed"),
        F.count_if(~is_fraud & is_predicted).alias("false_alarms"),
    ]


def outcome_rates(places: int | None = None) -> dict[str, Column]:
    """Compute catch rate (recall) and precision as percentages from the `outcome_counts` columns."""
    true_positives = F.col("caught")
    return {
        "catch_rate_pct": percent(
            true_positives, true_positives + F.col("missed"), places
        ),
        "precision_pct": percent(
            true_positives, true_positives + F.col("false_alarms"), places
        ),
    }
