"""Daily time series operators. Inputs have one row per key and day, so the date range bounds window sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per calendar day from the earliest to the latest value of `date_col`."""
    bounds = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    return bounds.select(F.explode(F.sequence("first", "last")).alias(date_col))


def fill_missing_days(
    df: DataFrame, keys: Sequence[str], date_col: str, through: Column | None = None
) -> DataFrame:
    """Forward-fill missing days with the previous row, flagging the added rows in an `is_gap` column.

    Each key's series ends on its last date, or on `through` if that is later.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    series_end = F.col(date_col) if through is None else F.greatest(date_col, through)
    date_ranges = df.withColumn(
        "_until", F.coalesce(F.date_sub(next_date, 1), series_end)
    )
    filled = date_ranges.withColumn("_day", F.explode(F.sequence(date_col, "_until")))
    return filled.withColumns(
        {"is_gap": F.col("_day") > F.col(date_col), date_col: F.col("_day")}
    ).drop("_until", "_day")


def forward_fill(value_col: str, keys: Sequence[str], date_col: str) -> Column:
    """Return the latest non-null value for each key, up to and including the current row."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.last(value_col, ignorenulls=True).over(window)


def trailing_median(
    value_col: str, keys: Sequence[str], date_col: str, window_days: int
) -> Column:
    """Return the median of the preceding `window_days` rows, or null if fewer values are available.

    Even-sized windows use the lower middle value, so the median is always an observed value.
    """
    window = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(-window_days, -1)
    sorted_values = F.sort_array(F.collect_list(value_col).over(window))
    return F.when(
        F.size(sorted_values) == window_days,
        F.get(sorted_values, (window_days - 1) // 2),
    )
