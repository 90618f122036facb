"""Helpers for combining, filtering and aggregating DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column holding the number of source rows aggregated into each rollup row.
ROLLED_UP_ROWS = "rolled_up_rows"


def as_rollup(df: DataFrame) -> DataFrame:
    """Add a `ROLLED_UP_ROWS` count of 1, unless the DataFrame is already a rollup."""
    return (
        df if ROLLED_UP_ROWS in df.columns else df.withColumn(ROLLED_UP_ROWS, F.lit(1))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply `union_all`, prepending a column that names each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions)


def is_in_null_safe(column: str, values: Sequence) -> Column:
    """Check whether a column's value is in `values`, which may include None. The result is never null."""
    non_null_values = [value for value in values if value is not None]
    return F.when(F.col(column).isNull(), None in values).otherwise(
        F.col(column).isin(non_null_values)
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with a matching key in `other`, using null-safe equality."""
    return _null_safe_join(df, other, keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with no matching key in `other`, using null-safe equality."""
    return _null_safe_join(df, other, keys, "left_anti")


def _null_safe_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_conditions = [
        F.col(f"kept.{key}").eqNullSafe(F.col(f"other.{key}")) for key in keys
    ]
    return df.alias("kept").join(other.alias("other"), join_conditions, how)


def explode_by_conditions(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Emit each row once per matching condition, labelled with the condition's name, in a single scan."""
    labels = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    exploded = df.filter(any_of(conditions.values())).withColumn(
        label_col, F.explode(labels)
    )
    return exploded.filter(F.col(label_col).isNotNull())


def aggregate_subsets(
    df: DataFrame,
    subsets: Mapping[str, Column],
    label_col: str,
    build_aggs: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Compute one row of aggregates per named subset in a single scan. Subsets may overlap or be empty.

    `build_aggs` takes a subset's condition and returns named aggregates restricted to that subset.
    """
    results = [
        F.struct(F.lit(name).alias(label_col), *build_aggs(condition))
        for name, condition in subsets.items()
    ]
    return (
        df.filter(any_of(subsets.values()))
        .agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
    )
