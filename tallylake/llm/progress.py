"""Checkpoint the steps of a long-running job so that it can resume after a failure."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.sources.filesystem import PARQUET_OPTIONS, Location
from tallylake.sources.scratch import tidy_scratch

_COMPLETE = "_COMPLETE"


def load_or_compute(
    spark: SparkSession, checkpoint_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the checkpoint under `checkpoint_dir`, calling `compute` to create it only if none is complete.

    Each attempt writes to its own subdirectory and adds a completion marker. Output from failed attempts is
    never read or deleted. Scratch space used by `compute` is freed once its result is written.
    """
    attempt_paths = (
        f"{checkpoint_dir}/{name}"
        for name in sorted(Location(spark, checkpoint_dir).names())
    )
    path = next(
        (path for path in attempt_paths if Location(spark, path).holds(_COMPLETE)), None
    )
    if path is None:
        path = f"{checkpoint_dir}/{uuid.uuid4().hex}"
        with tidy_scratch(spark):
            compute().write.options(**PARQUET_OPTIONS).parquet(path)
        Location(spark, f"{path}/{_COMPLETE}").touch()
    return spark.read.parquet(path)


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a hash that changes when a file under `paths` is added, removed or modified. Only metadata is read."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    (digest,) = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{(digest or 0) % 2**64:016x}"
