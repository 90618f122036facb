"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.session import get_shuffle_task_count

# Spark setting for the row count at or below which a key is not worth splitting, whatever its share of the table.
MIN_HOT_ROWS_SETTING = "spark.tallylake.minHotRows"
_MIN_HOT_ROWS = 10_000
_BUCKETS_PER_TASK = 32
_MAX_JOINED_ROWS = 500_000
MAX_BROADCAST_ROWS = 100_000
SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Keys whose row count exceeds the average per shuffle task. Falsy if there are none.

    Keys are counted by hash bucket, so detection costs one column-pruned scan and a minimal shuffle,
    regardless of cardinality. The few other keys that share a bucket with a hot key are also treated
    as hot, which does not affect results.

    Attributes:
        row_count: Number of rows in the table.
        buckets: Number of hash buckets.
        ways: Salt factor for each hot bucket: the number of tasks to distribute its rows across.
    """

    row_count: int
    buckets: int
    ways: Mapping[int, int]

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Eagerly count rows per bucket to detect hot keys. There are always fewer hot buckets than tasks."""
        spark = rows.sparkSession
        num_tasks = get_shuffle_task_count(spark)
        num_buckets = num_tasks * _BUCKETS_PER_TASK
        counts = (
            rows.select(_hash_bucket(keys, num_buckets).alias("bucket"))
            .rollup("bucket")
            .count()
        )
        top_counts = dict(counts.orderBy(F.desc("count")).take(num_tasks + 1))
        row_count = top_counts.pop(None, 0)
        threshold = max(
            row_count / num_tasks,
            int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_MIN_HOT_ROWS))),
        )
        salt_factors = {
            bucket: math.ceil(count / threshold)
            for bucket, count in top_counts.items()
            if count > threshold
        }
        return cls(row_count, num_buckets, salt_factors)

    def __bool__(self) -> bool:
        return bool(self.ways)

    def covers(self, keys: Sequence[str]) -> Column:
        """Check whether a row's key is hot. The result is never null, even for a null key."""
        return _hash_bucket(keys, self.buckets).isin(list(self.ways))

    def scatter(
        self, rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
    ) -> DataFrame:
        """Add a salt column that distributes each hot key's rows by the `spread_by` columns.

        The salt is a hash rather than a random number, so task retries are deterministic.
        """
        return rows.withColumn(
            SALT, F.pmod(F.xxhash64(*spread_by), self._ways_of(keys)).cast("int")
        )

    def replicate(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each hot key's row for every salt value that `scatter` can assign."""
        return rows.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._ways_of(keys) - 1))
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[str],
        how: str,
    ) -> DataFrame:
        """Join like `skew_join`, reusing the hot keys already detected."""
        if not self:
            return rows.join(lookup, list(keys), how)
        salted = self.scatter(rows, keys, spread_by)
        return salted.join(self.replicate(lookup, keys), [*keys, SALT], how).drop(SALT)

    def join_large(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[str],
        how: str,
    ) -> DataFrame:
        """Like `join`, for a lookup that grows with `rows`. Scales the task count so each sort fits in memory."""
        num_tasks = math.ceil(self.row_count / _MAX_JOINED_ROWS)
        if num_tasks <= get_shuffle_task_count(rows.sparkSession):
            return self.join(rows, lookup, keys, spread_by, how)
        if self:
            rows = self.scatter(rows, keys, spread_by)
            lookup = self.replicate(lookup, keys)
            keys = [*keys, SALT]
        return (
            rows.repartition(num_tasks, *keys)
            .join(lookup.repartition(num_tasks, *keys), list(keys), how)
            .drop(SALT)
        )

    def _ways_of(self, keys: Sequence[str]) -> Column:
        if not self:
            return F.lit(1)
        salt_factors = F.map_from_arrays(
            F.lit(list(self.ways)), F.lit(list(self.ways.values()))
        )
        return F.coalesce(
            F.try_element_at(salt_factors, _hash_bucket(keys, self.buckets)), F.lit(1)
        )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one row per key.

    Only hot keys are salted, so the lookup grows by a few percent at most. Join keys must have the same
    names and types on both sides. `how` may be any inner or left join. `spread_by` names columns that
    vary between rows with the same key.

    Pass `table_rows` if the lookup's row count is known and its rows are narrow. If the count is small
    enough, the lookup is broadcast and hot key detection is skipped.
    """
    if table_rows is not None and table_rows <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return HotKeys.measure(rows, keys).join(rows, lookup, keys, spread_by, how)


def _hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")
