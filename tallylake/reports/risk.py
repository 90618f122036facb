"""Reports for Risk: upstream rule performance, fraud breakdowns and the daily review list."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.dates import ALL_DAYS, DateRange
from tallylake.functions.money import in_millions, percent, total
from tallylake.functions.outcomes import is_true, outcome_counts, outcome_rates
from tallylake.operators.reshape import aggregate_subsets
from tallylake.warehouse import gold


def kpis(transactions: DataFrame, ranges: Mapping[str, DateRange]) -> DataFrame:
    """Return one row of KPIs per named date range, including ranges with no data."""
    is_fraud = F.col("is_fraud")
    is_flagged = F.col("is_flagged")

    def build_aggs(in_range: Column) -> list[Column]:
        return [
            *outcome_counts(in_range & is_fraud, in_range & is_flagged),
            F.count_if(in_range & is_fraud).alias("fraud_total"),
            total("amount_eur", where=in_range & is_fraud & ~is_true(is_flagged)).alias(
                "lost_eur"
            ),
        ]

    range_filters = {name: days.holds() for name, days in ranges.items()}
    totals = aggregate_subsets(
        transactions.filter(is_fraud | is_flagged),
        range_filters,
        "date_range",
        build_aggs,
    )
    return totals.withColumns(outcome_rates())


def fraud_rate_by_type(
    daily_by_type: DataFrame, dim_txn_type: DataFrame, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Return the fraud rate by count and by value for transaction types that can be fraudulent.

    Each rate is a ratio of totals, because averaging daily rates would overweight low-volume days.
    """
    rates = (
        daily_by_type.filter(days.holds())
        .groupBy("txn_type")
        .agg(
            percent(F.sum("fraud_count"), F.sum("txn_count")).alias("By count"),
            percent(F.sum("fraud_value_eur"), F.sum("txn_value_eur")).alias("By value"),
        )
    )
    at_risk_rates = rates.join(
        dim_txn_type.filter("can_be_fraud"), "txn_type", "left_semi"
    )
    return at_risk_rates.unpivot("txn_type", None, "measure", "fraud_rate_pct")


def fraud_trend(daily_fraud: DataFrame, days: DateRange = ALL_DAYS) -> DataFrame:
    """Return the daily fraud count and value lost in EUR millions, ordered by date."""
    lost_eur_m = in_millions(F.col("fraud_value_lost_eur")).alias(
        "fraud_value_lost_eur_m"
    )
    return (
        daily_fraud.filter(days.holds())
        .select("event_date", "fraud_count", lost_eur_m)
        .orderBy("event_date")
    )


def review_dates(suspicious: DataFrame) -> DataFrame:
    """Return the distinct review dates ranked by `recency`, where 1 is the latest."""
    recency_window = Window.orderBy(F.desc_nulls_last("review_date"))
    dates = suspicious.select("review_date").distinct()
    return dates.withColumn(
        "recency", F.row_number().over(recency_window).cast("long")
    ).orderBy("recency")


def get_latest_review_date(suspicious: DataFrame) -> date | None:
    """Return the latest date with transactions to review, or None if there is none."""
    return suspicious.agg(F.max("review_date")).first()[0]


def review_list(suspicious: DataFrame, review_date: date | None = None) -> DataFrame:
    """Return the suspicious transactions for `review_date` in rank order. Defaults to the latest review date."""
    review_df = suspicious.filter(
        F.col("review_date") == F.lit(review_date or get_latest_review_date(suspicious))
    )
    detail_cols = [
        name for name in review_df.columns if name not in ("review_rank", "txn_id")
    ]
    return review_df.select("review_rank", *detail_cols).orderBy("review_rank")


def review_list_from_fact(
    fact: DataFrame, customer_map: DataFrame, review_date: date | None = None
) -> DataFrame:
    """Compute `review_list` directly from the fact table, ranking and unmasking only the selected review date."""
    candidates = gold.select_for_review(fact)
    review_date = review_date or get_latest_review_date(candidates)
    review_df = candidates.filter(F.col("review_date") == F.lit(review_date))
    return review_list(
        gold.suspicious_transactions(review_df, customer_map), review_date
    )
