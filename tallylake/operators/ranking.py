"""Latest, earliest and top-N rows per key. Rows are reduced map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by the `order_by` columns."""
    return _select_one_per_key(df, keys, F.max_by, order_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the `order_by` columns."""
    return _select_one_per_key(df, keys, F.min_by, order_by)


def _select_one_per_key(
    df: DataFrame, keys: Sequence[str], agg_func, order_by: Sequence[str]
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows for each key, with a 1-based row number in `rank_col`.

    Spark applies the limit map-side, so each task shuffles at most `limit` rows per key, even for hot keys.
    For limits above 1,000, raise `spark.sql.optimizer.windowGroupLimitThreshold` to keep this optimisation.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )
