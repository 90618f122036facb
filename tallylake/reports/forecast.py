"""Hourly cash withdrawal forecasts for liquidity planning."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.dates import DateRange, step_to_timestamp
from tallylake.functions.money import total


def hourly_cash_outs(transactions: DataFrame, days: DateRange) -> DataFrame:
    """Return the cash-out count and value for every hour of an inclusive date range, filling gaps with 0."""
    hour_steps = transactions.sparkSession.range(
        1, ((days.end - days.start).days + 1) * 24 + 1, numPartitions=1
    )
    hours = hour_steps.select(
        step_to_timestamp(F.col("id"), datetime.combine(days.start, time())).alias(
            "event_ts"
        )
    )
    cash_outs = transactions.filter(
        (F.col("txn_type") == "CASH_OUT") & days.holds()
    ).select("event_ts", "amount_eur")
    return (
        cash_outs.unionByName(hours, allowMissingColumns=True)
        .groupBy(F.col("event_ts").alias("hour_start"))
        .agg(
            F.count("amount_eur").alias("cash_outs"),
            total("amount_eur").alias("actual_eur"),
        )
    )


def forecast_cash_outs(
    transactions: DataFrame, training: DateRange, end_date: date
) -> DataFrame:
    """Return hourly forecasts and actuals from the end of the training period through `end_date`.

    The forecast is the weekday's median cash-out count, times the hour's share of the daily count,
    times the median of the hourly average amounts. Counts are far more stable than sums of heavy-tailed
    amounts, and medians are robust to outliers such as paydays and outages. All three factors are
    estimated from training data only.

    Transactions are aggregated first, so the window functions process only one row per hour.
    """
    day = F.col("hour_start").cast("date")
    hourly = hourly_cash_outs(
        transactions, DateRange(training.start, end_date)
    ).withColumn("day", day)
    training_count = F.when(training.holds("day"), F.col("cash_outs"))
    hourly = hourly.withColumn(
        "seen_that_day", F.sum(training_count).over(Window.partitionBy("day"))
    )

    hour_window = Window.partitionBy(F.hour("hour_start"))
    weekday_hour_window = Window.partitionBy(F.hour("hour_start"), F.weekday("day"))
    # Each weekday has few observations, so add the median across all days as an extra sample.
    count_samples = F.array_append(
        F.collect_list(F.col("seen_that_day").cast("double")).over(weekday_hour_window),
        F.percentile("seen_that_day", 0.5).over(hour_window),
    )
    fitted = hourly.withColumns(
        {
            "votes": F.sort_array(count_samples),
            "share": F.try_divide(
                F.sum(training_count).over(hour_window),
                F.sum("seen_that_day").over(hour_window),
            ),
            "usual_amount": F.percentile(
                F.try_divide("actual_eur", training_count), 0.5
            ).over(Window.partitionBy()),
        }
    )
    midpoint = (F.size("votes") - 1) / 2
    median_count = (
        F.get("votes", F.floor(midpoint).cast("int"))
        + F.get("votes", F.ceil(midpoint).cast("int"))
    ) / 2
    forecast = F.greatest(
        median_count * F.col("share") * F.col("usual_amount"), F.lit(0.0)
    )
    return fitted.filter(F.col("day") > training.end).select(
        "hour_start", "actual_eur", forecast.alias("forecast_eur")
    )
