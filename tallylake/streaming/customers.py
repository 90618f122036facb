"""Streaming ingestion of the core system's change data capture (CDC) feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallylake.customers.changes import merge_changes
from tallylake.settings import Settings
from tallylake.sources.lake import Lake
from tallylake.streaming.feeds import for_each_batch


def follow_changes(
    changes: DataFrame, lake: Lake, settings: Settings
) -> DataStreamWriter:
    """Merge each micro-batch into the customer table, which is the job's only state."""
    return for_each_batch(
        changes,
        "customers",
        lake,
        lambda batch_df, _batch_id: merge_changes(batch_df, lake, settings),
    )
