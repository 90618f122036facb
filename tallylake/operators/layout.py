"""Data layout for partitioned writes, shuffling only when needed to avoid small files."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.reshape import union_all

_MIN_FILE_ROWS = 10_000
_MAX_TASK_ROWS = 1_000_000
_MAX_SPLITS = 8


def repartition_for_write(
    rows: DataFrame, partition_by: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Distribute `rows` so that a write partitioned by `partition_by` produces well-sized files.

    One column-pruned scan checks the current distribution, and rows are shuffled only if needed. The writer sorts
    each task's rows, so tasks too large to sort in memory are split by a hash of the `spread_by` columns. The
    input is read once per split, so stage it first if it is expensive to compute.
    """
    file_stats = (
        rows.withColumn("_task", F.spark_partition_id())
        .groupBy("_task", *partition_by)
        .count()
    )
    task_stats = file_stats.groupBy("_task").agg(
        F.sum("count").alias("rows"), F.count("*").alias("files")
    )
    row_count, file_count, largest_task_rows = task_stats.agg(
        F.sum("rows"), F.sum("files"), F.max("rows")
    ).first()
    num_splits = math.ceil((largest_task_rows or 0) / _MAX_TASK_ROWS)
    if (
        not row_count
        or num_splits > _MAX_SPLITS
        or row_count < file_count * num_splits * _MIN_FILE_ROWS
    ):
        return rows.hint("rebalance", *partition_by)
    if num_splits == 1:
        return rows
    return union_all(
        rows.filter(F.pmod(F.xxhash64(*spread_by), F.lit(num_splits)) == i)
        for i in range(num_splits)
    )
