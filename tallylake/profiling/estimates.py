"""Sketch-based estimates for queries whose exact result would require shuffling or sorting every transaction.

Each task sketches its own partition. The sketches are merged in two stages, first within groups of
partitions, so that no single task has to merge them all.
"""

import math
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import week_start
from tallylake.functions.identity import account_type
from tallylake.functions.parsing import MONEY_TYPE, empty_as_null
from tallylake.ingest.transactions import raw_event_date
from tallylake.operators.reshape import union_with_label
from tallylake.settings import Settings
from tallylake.sources.lake import TableSpec

ACCOUNT_SKETCHES = TableSpec(
    "gold.daily_account_sketches",
    "event_date date, txn_count bigint, senders binary, receivers binary",
)

_MERGE_GROUPS = 256
# HyperLogLog with 2^14 registers: at most 16 kB, with a standard error of 0.8%.
_HLL_BITS = 14
# KLL with this k has a rank error within 0.02%, at 99% confidence.
_KLL_K = 16_384
# The frequent-items sketch overcounts by at most this factor * row count / number of tracked items.
_OVERCOUNT_FACTOR = Decimal("3.5")


def daily_account_sketches(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the exact transaction count and HyperLogLog sketches of senders and receivers for each day."""
    event_date = raw_event_date(settings).alias("event_date")
    grouped = raw_df.withColumn("tasks", _merge_group()).groupBy(event_date, "tasks")
    sketches_df = grouped.agg(
        F.count("*").alias("txn_count"),
        F.hll_sketch_agg(empty_as_null(F.col("nameorig")), _HLL_BITS).alias("senders"),
        F.hll_sketch_agg(empty_as_null(F.col("namedest")), _HLL_BITS).alias(
            "receivers"
        ),
    )
    return (
        sketches_df.filter(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(*_sketch_merge_aggregates())
    )


def estimate_active_accounts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct senders and receivers per day, per week and overall, using only the daily sketches."""
    dfs_by_grain = {
        "day": sketches_df.withColumnRenamed("event_date", "period_start"),
        "week": sketches_df.groupBy(
            week_start(F.col("event_date")).alias("period_start")
        ).agg(*_sketch_merge_aggregates()),
        "all": sketches_df.agg(
            F.min("event_date").alias("period_start"), *_sketch_merge_aggregates()
        ),
    }
    estimates = {name: F.hll_sketch_estimate(name) for name in ("senders", "receivers")}
    return (
        union_with_label(dfs_by_grain, "grain")
        .filter(F.col("txn_count") > 0)
        .withColumns(estimates)
    )


def estimate_amount_quantiles(
    transactions_df: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate named amount quantiles per type. Integer cents are sketched, so each result is an observed amount."""
    cents_df = transactions_df.select(
        "txn_type", (F.col("amount_eur") * 100).cast("long").alias("cents")
    )
    grouped = (
        cents_df.withColumn("tasks", _merge_group())
        .filter(F.col("cents").isNotNull())
        .groupBy("txn_type", "tasks")
    )
    sketches_df = grouped.agg(F.kll_sketch_agg_bigint("cents", _KLL_K).alias("sketch"))
    merged_df = sketches_df.groupBy("txn_type").agg(
        F.kll_merge_agg_bigint("sketch", _KLL_K).alias("sketch")
    )
    return merged_df.select(
        "txn_type",
        F.kll_sketch_get_n_bigint("sketch").alias("amount_count"),
        *(
            (F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)) * Decimal("0.01"))
            .cast(MONEY_TYPE)
            .alias(name)
            for name, rank in quantiles.items()
        ),
    )


def estimate_heavy_receivers(
    transactions_df: DataFrame, share: Decimal, error: Decimal
) -> DataFrame:
    """Find all receivers with at least `share` of the transactions (heavy hitters) in one pass with bounded memory.

    `txn_estimate` never undercounts, and overcounts by at most `error` times the number of transactions.
    Receivers below the threshold by less than that margin may appear as false positives.
    """
    if not 0 < error < share / 2:
        raise ValueError("The error must be positive and below half of the share")
    max_tracked = F.lit(math.ceil(_OVERCOUNT_FACTOR / error))
    receivers_df = transactions_df.select("receiver_key").withColumn(
        "tasks", _merge_group()
    )
    sketches_df = (
        receivers_df.filter(F.col("receiver_key").isNotNull())
        .groupBy("tasks")
        .agg(
            F.count("*").alias("rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col("receiver_key"), max_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would raise an error.
    merged_df = sketches_df.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("rows"),
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
    )
    candidates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(1 / (share - error)))
    )
    heavy_hitters_df = merged_df.select("rows", F.inline(candidates)).filter(
        F.col("count") >= F.col("rows") * share
    )
    return heavy_hitters_df.select(
        F.col("item").alias("receiver_key"),
        account_type(F.col("item")).alias("receiver_type"),
        F.col("count").alias("txn_estimate"),
    )


def _merge_group() -> Column:
    return F.spark_partition_id() % _MERGE_GROUPS


def _sketch_merge_aggregates() -> list[Column]:
    sketch_unions = [
        F.hll_union_agg(name).alias(name) for name in ("senders", "receivers")
    ]
    return [F.sum("txn_count").alias("txn_count"), *sketch_unions]
