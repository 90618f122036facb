"""Read Parquet directories as streams, and replay historical data through streaming jobs.

Each streaming job takes streaming DataFrames from any source and returns a writer that is ready to start.
The caller chooses the trigger: `run_available_now` for a scheduled run, or a processing-time trigger.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallylake.functions.money import zero_if_null
from tallylake.operators.reshape import union_all
from tallylake.sources.inputs import SCHEMAS, load
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import new_scratch_folder, tidy_scratch


def read_feed(
    spark: SparkSession, folder: str, name: str, max_batch_bytes: int = 256 * 2**30
) -> DataFrame:
    """Stream the Parquet files arriving in a directory, using the schema of the named input."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(folder)
    )


def for_each_batch(
    stream_df: DataFrame,
    name: str,
    lake: Lake,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` on each micro-batch and checkpoints to the lake.

    The last batch may be reprocessed after a restart, so `process_batch` must be idempotent. Any scratch
    space it uses is cleaned up after each batch.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with tidy_scratch(lake.spark):
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.option(
        "checkpointLocation", lake.progress_path(name)
    ).foreachBatch(process_with_cleanup)


def with_cached_batch(
    process_batch: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap `process_batch` to cache each micro-batch, so that multiple actions read the source only once."""

    def process_with_cache(batch_df: DataFrame, batch_id: int) -> None:
        try:
            process_batch(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return process_with_cache


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    spark: SparkSession,
    data_dir: str,
    arrival_times: Mapping[str, Column],
    job: Callable[..., DataStreamWriter],
    num_deliveries: int = 3,
) -> None:
    """Replay stored input tables through a streaming job, for a backfill or a comparison with its batch equivalent.

    `arrival_times` maps each input of `job` to its arrival timestamp expression. The inputs' combined time
    range is split into `num_deliveries` equal intervals, and the job is restarted for each one.
    """
    input_dfs = {
        name: load(spark, data_dir, name).withColumn(
            "_second", F.unix_seconds(arrival_time)
        )
        for name, arrival_time in arrival_times.items()
    }
    seconds_df = union_all(df.select("_second") for df in input_dfs.values())
    min_ts, max_ts = seconds_df.agg(
        zero_if_null(F.min("_second")), zero_if_null(F.max("_second"))
    ).first()
    delivery_id = zero_if_null(
        F.floor((F.col("_second") - min_ts) * num_deliveries / (max_ts - min_ts + 1))
    )

    root = new_scratch_folder(spark, "deliveries")
    for name, df in input_dfs.items():
        df.withColumn("delivery", delivery_id).drop("_second").write.partitionBy(
            "delivery"
        ).parquet(f"{root}/{name}")
    for count in range(1, num_deliveries + 1):
        delivery_glob = "{" + ",".join(map(str, range(count))) + "}"
        run_available_now(
            job(
                *(
                    read_feed(spark, f"{root}/{name}/delivery={delivery_glob}", name)
                    for name in arrival_times
                )
            )
        )
