"""SparkSession setup and concurrent execution of independent jobs in one session."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings do not affect results, so the library also works with an externally created session.
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A build exceeds the default of 100 generated classes, and streams reuse theirs in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str = "tallylake",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. On a cluster, resources and shuffle partitions are left to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(options or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        _tune_for_local_mode(spark)
    return spark


def _tune_for_local_mode(spark: SparkSession) -> None:
    cores = str(spark.sparkContext.defaultParallelism)
    local_defaults = {
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.sql.sources.ignoreDataLocality": "true",
    }
    for key, value in local_defaults.items():
        spark.conf.set(key, spark.conf.get(key, None) or value)


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], max_workers: int = 4
) -> list[Result]:
    """Run independent jobs in a thread pool, so small jobs can use capacity that large ones leave idle.

    Results are returned in submission order. Exceptions are raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
