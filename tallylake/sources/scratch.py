"""Scratch space for intermediate results, in the shared folder that `spark.checkpoint.dir` names.

It can hold real customer IDs, so protect that folder like the bronze layer.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallylake.sources.filesystem import PARQUET_OPTIONS, Location

_scratch_folders: set[str] = set()
_pending_cleanup: ContextVar[list[str]] = ContextVar("to_tidy")


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Allocate a unique scratch path that is accessible to all executors."""
    folder = (
        f"{_get_scratch_root(spark).rstrip('/')}/tallylake-{label}-{uuid.uuid4().hex}"
    )
    _scratch_folders.add(folder)
    _pending_cleanup.get([]).append(folder)
    return folder


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame in scratch space and read it back.

    This truncates the lineage and survives executor loss. It also enables column pruning downstream
    and gives the optimizer accurate size statistics for choosing a join strategy.
    """
    return _write_and_read_back(df, new_scratch_folder(df.sparkSession, label))


def make_rolling_stage(label: str, kept: int = 1) -> Callable[[DataFrame], DataFrame]:
    """Return a `stage` function for loop state, whose storage use does not grow with the number of iterations.

    After each write, all but the last `kept` results are deleted. Deleted results must not be read again.
    """
    folders = []

    def stage_next(df: DataFrame) -> DataFrame:
        folders.append(new_scratch_folder(df.sparkSession, label))
        staged_df = _write_and_read_back(df, folders[-1])
        while len(folders) > kept:
            remove_scratch_path(df.sparkSession, folders.pop(0))
        return staged_df

    return stage_next


@contextmanager
def tidy_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that `new_scratch_folder` allocated inside the block.

    A job's result may still depend on scratch data, so write or show it inside the block. Cleanup covers
    jobs that the block starts with `run_concurrently`, but not jobs on other threads.
    """
    allocated_folders = []
    token = _pending_cleanup.set(allocated_folders)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for folder in _scratch_folders.intersection(allocated_folders):
            remove_scratch_path(spark, folder)


def remove_scratch_path(spark: SparkSession, path: str) -> None:
    """Delete a directory allocated by `new_scratch_folder` in this run, or a path under one. Reject any other path."""
    parts = path.split("/")
    if ".." in parts or _scratch_folders.isdisjoint(
        "/".join(parts[:depth]) for depth in range(1, len(parts) + 1)
    ):
        raise PermissionError(f"{path} was not made by this run")
    Location(spark, path).remove()
    _scratch_folders.discard(path)


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    df.write.options(**PARQUET_OPTIONS).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="tallylake-")).as_uri())
    return sc.getCheckpointDir()
