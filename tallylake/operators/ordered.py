"""Skew-tolerant row numbering, running sums, previous/next values and as-of joins.

A window function sorts each group in a single task. Here, oversized groups are range-partitioned
into consecutive slices by sort order. The window runs within each slice, which is then joined to
a one-row aggregate of the preceding slices. Normal-sized groups are not split, and a table
without hot keys uses a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallylake.functions.money import zero_if_null
from tallylake.operators.skew import HotKeys
from tallylake.session import get_shuffle_task_count
from tallylake.sources.scratch import stage

_SLICE = "_slice"
_UNSLICED = -1

NamedColumns = Mapping[str, Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and ordered within each group. Create with `of` and get the result with `rows`."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[Column]
    _is_sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Detect hot keys and range-partition their groups into slices.

        `order_by` sorts ascending with nulls first and should produce few ties, as tied rows share a slice.
        The input is read more than once, so stage it first if it is expensive to compute.
        """
        order_by = [
            F.col(column) if isinstance(column, str) else column for column in order_by
        ]
        hot_keys = HotKeys.measure(df, keys)
        if not hot_keys:
            return cls(df, keys, order_by, False)
        partitioned = df.filter(hot_keys.covers(keys)).repartitionByRange(
            get_shuffle_task_count(df.sparkSession), *keys, *order_by
        )
        # Range boundaries vary between executions, so materialise the slices once.
        sliced = stage(partitioned.withColumn(_SLICE, F.spark_partition_id()), "slices")
        unsliced = df.filter(~hot_keys.covers(keys)).withColumn(
            _SLICE, F.lit(_UNSLICED)
        )
        return cls(unsliced.unionByName(sliced), keys, order_by, True)

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self._rows.drop(_SLICE)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        """Apply `func` to filter rows or add columns between passes. It must not modify existing columns."""
        return replace(self, _rows=func(self._rows))

    def numbered(self, output_col: str) -> "OrderedGroups":
        """Add a 1-based row number within each group."""
        counted = self.look_back(sums={output_col: F.lit(1)})
        return counted.transform(
            lambda df: df.withColumn(output_col, F.col(output_col) + 1)
        )

    def look_back(
        self, sums: NamedColumns | None = None, nearest: NamedColumns | None = None
    ) -> "OrderedGroups":
        """Add columns computed over the preceding rows in each group.

        Args:
            sums: Expressions to sum, defaulting to 0 if there are no preceding values.
            nearest: Expressions for which to take the nearest non-null value.
        """
        return self._scan(sums or {}, nearest or {}, F.asc, F.max_by)

    def look_ahead(
        self, sums: NamedColumns | None = None, nearest: NamedColumns | None = None
    ) -> "OrderedGroups":
        """Add columns computed over the following rows in each group. See `look_back`."""
        return self._scan(sums or {}, nearest or {}, F.desc, F.min_by)

    def _scan(
        self,
        sums: NamedColumns,
        nearest: NamedColumns,
        direction: Callable,
        nearest_agg: Callable,
    ):
        order_by = [direction(column) for column in self._order]
        if not self._is_sliced:
            window = Window.partitionBy(*self._keys).orderBy(*order_by)
            return replace(
                self,
                _rows=self._rows.withColumns(_over_preceding(window, sums, nearest)),
            )

        window = Window.partitionBy(*self._keys, _SLICE).orderBy(*order_by)
        slice_results = self._rows.withColumns(
            {**_over_preceding(window, sums, nearest), "_place": self._place()}
        )
        # Safe to broadcast: a range boundary splits at most one group, so there are fewer rows than shuffle tasks.
        carryovers = F.broadcast(self._carries(sums, nearest, direction, nearest_agg))
        combined = slice_results.join(carryovers, "_place", "left").withColumns(
            {name: F.col(name) + zero_if_null(f"_carry.{name}") for name in sums}
            | {name: F.coalesce(name, f"_carry.{name}") for name in nearest}
        )
        return replace(self, _rows=combined.drop("_place", "_carry"))

    def _carries(
        self,
        sums: NamedColumns,
        nearest: NamedColumns,
        direction: Callable,
        nearest_agg: Callable,
    ):
        """Aggregate the preceding slices for each slice except the first in its group."""
        sort_key = F.struct(*self._order)
        slice_aggregates = (
            self._rows.filter(F.col(_SLICE) != _UNSLICED)
            .groupBy(*self._keys, _SLICE)
            .agg(
                *(F.sum(value).alias(name) for name, value in sums.items()),
                *(
                    nearest_agg(value, F.when(value.isNotNull(), sort_key)).alias(name)
                    for name, value in nearest.items()
                ),
            )
        )
        window = Window.partitionBy(*self._keys).orderBy(direction(_SLICE))
        carryover = _over_preceding(
            window,
            {name: F.col(name) for name in sums},
            {name: F.col(name) for name in nearest},
        )
        carryovers = slice_aggregates.select(
            self._place().alias("_place"),
            F.struct(*(value.alias(name) for name, value in carryover.items())).alias(
                "_carry"
            ),
            F.row_number().over(window).alias("_slice_no"),
        )
        return carryovers.filter(F.col("_slice_no") > 1).drop("_slice_no")

    def _place(self) -> Column:
        """Build a composite join key from the group keys and slice ID. The struct makes the join null-safe."""
        return F.struct(*self._keys, _SLICE)


def _over_preceding(
    window: WindowSpec, sums: NamedColumns, nearest: NamedColumns
) -> dict[str, Column]:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    running_sums = {
        name: zero_if_null(F.sum(value).over(preceding)) for name, value in sums.items()
    }
    return running_sums | {
        name: F.last(value, ignorenulls=True).over(preceding)
        for name, value in nearest.items()
    }


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add a `version` struct holding the row of `versions` valid at each event's time, or null if there is none.

    A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive, null if open-ended).
    Versions of the same key must not overlap. `spread_by` names tiebreaker columns for events with
    the same key and time.

    Joining on the key and filtering on time would pair every event of a key with each of its versions.
    Instead, both inputs are unioned into one timeline, where each event takes the latest preceding version.
    """
    version = F.struct(*(name for name in versions.columns if name != key))
    version_starts = versions.filter(F.col(key).isNotNull()).select(
        key, F.col("valid_from").alias(time_col), version.alias("_opens")
    )
    is_event = F.col("_opens").isNull()
    timeline = events.unionByName(version_starts, allowMissingColumns=True)
    matched = (
        OrderedGroups.of(timeline, [key], [time_col, is_event, *spread_by])
        .look_back(nearest={"version": F.col("_opens")})
        .rows()
    )
    is_valid = F.col("version.valid_to").isNull() | (
        F.col("version.valid_to") > F.col(time_col)
    )
    return matched.filter(is_event).select(
        *events.columns, F.when(is_valid, F.col("version")).alias("version")
    )
