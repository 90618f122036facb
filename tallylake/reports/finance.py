"""Aggregate reports for Finance. All totals reconcile with the fact table to the cent."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import ALL_DAYS, DateRange, month_label
from tallylake.functions.money import (
    MONEY_TOTAL_TYPE,
    convert,
    in_millions,
    zero_if_null,
    total,
)
from tallylake.operators.reshape import aggregate_subsets
from tallylake.settings import TXN_TYPES
from tallylake.warehouse.gold import is_lost

MEASURES = ("eur_m", "usd_m", "count")


def kpis(
    daily_by_type: DataFrame, daily_fraud: DataFrame, ranges: Mapping[str, DateRange]
) -> DataFrame:
    """Return one row of KPI totals per named date range. Totals are 0 for a range with no data."""
    losses = daily_fraud.select("event_date", "fraud_value_lost_eur")
    return _range_totals(
        daily_by_type.unionByName(losses, allowMissingColumns=True), ranges
    )


def kpis_from_fact(fact: DataFrame, ranges: Mapping[str, DateRange]) -> DataFrame:
    """Compute `kpis` in one scan of the fact table, for use when the daily aggregates are not materialized."""
    daily = fact.groupBy("event_date").agg(
        F.count("*").alias("txn_count"),
        F.sum("amount_eur").alias("txn_value_eur"),
        F.sum("amount_usd").alias("txn_value_usd"),
        total("amount_eur", where=is_lost()).alias("fraud_value_lost_eur"),
    )
    return _range_totals(daily, ranges)


def _range_totals(daily: DataFrame, ranges: Mapping[str, DateRange]) -> DataFrame:
    def build_aggs(in_range: Column) -> list[Column]:
        return [
            total("txn_count", in_range).alias("txn_count"),
            total("txn_value_eur", in_range).cast(MONEY_TOTAL_TYPE).alias("value_eur"),
            total("txn_value_usd", in_range).cast(MONEY_TOTAL_TYPE).alias("value_usd"),
            total("fraud_value_lost_eur", in_range)
            .cast(MONEY_TOTAL_TYPE)
            .alias("lost_eur"),
        ]

    return aggregate_subsets(
        daily,
        {name: days.holds() for name, days in ranges.items()},
        "date_range",
        build_aggs,
    )


def daily_volume(
    daily_by_type: DataFrame,
    measures: Sequence[str] = MEASURES,
    days: DateRange = ALL_DAYS,
) -> DataFrame:
    """Return the `value` of each selected `measure` per day and type: EUR millions, USD millions or count."""
    wide_df = daily_by_type.filter(days.holds()).withColumns(
        {
            "eur_m": in_millions(F.col("txn_value_eur")),
            "usd_m": in_millions(F.col("txn_value_usd")),
            "count": F.col("txn_count").cast("double"),
        }
    )
    return wide_df.unpivot(
        ["event_date", "txn_type"], list(measures), "measure", "value"
    )


def daily_volume_pivot(
    daily_by_type: DataFrame, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Pivot `daily_volume` to one column per known type. A type with no rows on a day is null, not 0."""
    pivot_cols = [
        F.max(F.when(F.col("txn_type") == name, F.col("value"))).alias(name.lower())
        for name in TXN_TYPES
    ]
    return (
        daily_volume(daily_by_type, days=days)
        .groupBy("event_date", "measure")
        .agg(*pivot_cols)
    )


def monthly_summary(daily_by_type: DataFrame, days: DateRange = ALL_DAYS) -> DataFrame:
    """Roll up the daily report by month and type, ordered by month and then by descending EUR value."""
    return (
        daily_by_type.filter(days.holds())
        .groupBy(month_label(F.col("event_date")).alias("month"), "txn_type")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.sum("txn_value_eur").cast(MONEY_TOTAL_TYPE).alias("txn_value_eur"),
            F.sum("txn_value_usd").cast(MONEY_TOTAL_TYPE).alias("txn_value_usd"),
            F.sum("fraud_count").alias("fraud_count"),
            F.sum("fraud_value_eur").cast(MONEY_TOTAL_TYPE).alias("fraud_value_eur"),
        )
        .orderBy("month", F.desc("txn_value_eur"), "txn_type")
    )


def currency_totals(
    transactions: DataFrame, fx_rates: DataFrame, currencies: Sequence[str]
) -> DataFrame:
    """Return monthly totals per currency, with the volume affected by forward-filled or missing rates."""
    join_keys = ["event_date", "quote_currency"]
    amounts = transactions.filter(F.col("event_date").isNotNull()).select(
        "event_date", "amount_eur"
    )
    amounts = amounts.withColumn("quote_currency", F.explode(F.lit(list(currencies))))
    # Safe to broadcast: one row per calendar day and currency, regardless of transaction volume.
    rates = F.broadcast(
        fx_rates.withColumnRenamed("rate_date", "event_date").select(
            *join_keys, "rate", "is_filled"
        )
    )
    has_rate = F.col("rate").isNotNull()
    return (
        amounts.join(rates, join_keys, "left")
        .groupBy(F.trunc("event_date", "month").alias("month"), "quote_currency")
        .agg(
            F.count("*").alias("txn_count"),
            zero_if_null(F.sum(convert(F.col("amount_eur"), F.col("rate")))).alias(
                "converted_value"
            ),
            F.count_if(has_rate & F.col("is_filled")).alias("filled_rate_count"),
            F.count_if(~has_rate).alias("no_rate_count"),
            total("amount_eur", where=~has_rate).alias("no_rate_eur"),
        )
        .withColumn("month", month_label(F.col("month")))
    )


def revision_impact(
    transactions: DataFrame, stored_rates: DataFrame, revised_rates: DataFrame
) -> DataFrame:
    """Return the impact of revised exchange rates on the published USD totals, for days whose rate changed.

    Each transaction is converted individually, so the difference exactly matches what a rebuild would produce.
    """

    def select_usd(fx_rates: DataFrame, alias: str) -> DataFrame:
        return (
            fx_rates.filter(F.col("quote_currency") == "USD")
            .select("rate_date", "rate")
            .toDF("event_date", alias)
        )

    def sum_converted(rate_col: str) -> Column:
        return zero_if_null(F.sum(convert(F.col("amount_eur"), F.col(rate_col))))

    rates = select_usd(stored_rates, "stored_rate").join(
        select_usd(revised_rates, "revised_rate"), "event_date", "full"
    )
    # Safe to broadcast: at most one row per calendar day.
    changed_rates = F.broadcast(
        rates.filter(~F.col("stored_rate").eqNullSafe(F.col("revised_rate")))
    )
    daily = (
        transactions.join(changed_rates, "event_date")
        .groupBy("event_date", "stored_rate", "revised_rate")
        .agg(
            F.count("*").alias("txn_count"),
            sum_converted("stored_rate").alias("stored_usd"),
            sum_converted("revised_rate").alias("revised_usd"),
        )
    )
    return daily.withColumn(
        "change_usd",
        (F.col("revised_usd") - F.col("stored_usd")).cast(MONEY_TOTAL_TYPE),
    )
