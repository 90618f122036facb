"""Incrementally update the published fact table and its four reports between full builds.

Only the affected date partitions are read and written. Each job is idempotent, and the next run completes
an interrupted one: days are marked stale before the fact table changes and cleared once their reports are rewritten.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.fraud import labels
from tallylake.functions.identity import mask_id
from tallylake.operators.key_filter import prefilter_by_keys
from tallylake.operators.reshape import anti_join
from tallylake.session import run_concurrently
from tallylake.settings import Settings
from tallylake.sources.inputs import from_records
from tallylake.sources.lake import Lake, TableSpec
from tallylake.sources.scratch import stage
from tallylake.warehouse import gold, silver
from tallylake.warehouse.tables import (
    CUSTOMER_MAP,
    DAILY_BY_TYPE,
    DAILY_FRAUD,
    FACT,
    RULE_PERFORMANCE,
    SUSPICIOUS,
)

STALE_DAYS = TableSpec("ops.stale_days", "event_date date")
REFRESHES = TableSpec("ops.refreshes", "event_date date, refreshed_by int")

Days = Sequence[date | None]


def refresh_days(
    batch_df: DataFrame,
    fx_rates_df: DataFrame,
    lake: Lake,
    settings: Settings,
    batch_no: int,
) -> Days:
    """Upsert a batch of newly ingested raw rows into the fact table and return the affected days.

    Late-arriving rows are merged into their existing date partition, and replaying a batch changes no metrics.
    """
    lake = lake.pinned()
    incoming_df = gold.fact_transactions(
        silver.transactions(batch_df, settings), fx_rates_df
    )
    days = lake[FACT].partitions_of(incoming_df)
    with revising(days, lake):
        lake[CUSTOMER_MAP].append(
            _find_new_customers(batch_df, lake[CUSTOMER_MAP].read(), settings)
        )
        lake[FACT].upsert(
            labels.with_verdicts(incoming_df, lake[labels.LABELED].read()), ["txn_id"]
        )
    lake[REFRESHES].append(
        _days_to_df(days, lake).withColumn("refreshed_by", F.lit(batch_no))
    )
    return days


def restate_labels(label_batch_df: DataFrame, lake: Lake) -> Days:
    """Apply a batch of late-arriving fraud labels to the fact table and return the days with changed rows.

    The labels are also stored in `labels.LABELED`, so older ones never overwrite newer ones and rebuilds keep them.
    """
    lake = lake.pinned()
    lake[FACT].recover()
    txn_labels_df = labels.verdicts_by_transaction(label_batch_df)
    candidates_df = prefilter_by_keys(lake[FACT].read(), txn_labels_df, ["txn_id"])
    matched_df = stage(
        candidates_df.join(txn_labels_df, "txn_id", "left_semi"), "named"
    )
    labels.track_transactions(matched_df, lake)
    labels.merge_labels(label_batch_df, lake)
    changes_df = stage(
        labels.with_verdicts(matched_df, lake[labels.LABELED].read()).subtract(
            matched_df
        ),
        "changes",
    )
    days = lake[FACT].partitions_of(changes_df)
    with revising(days, lake):
        lake[FACT].merge(changes_df, ["txn_id"])
    return days


def get_latest_refreshes(lake: Lake) -> DataFrame:
    """Return each refreshed `event_date` with its latest batch number as `refreshed_by`."""
    return (
        lake[REFRESHES]
        .read()
        .groupBy("event_date")
        .agg(F.max("refreshed_by").alias("refreshed_by"))
    )


@contextmanager
def revising(days: Days, lake: Lake) -> Iterator[None]:
    """Mark `days` stale while the block updates the fact table, then rewrite the reports for all stale days."""
    stale_table = lake[STALE_DAYS]
    pending_days = [day for (day,) in stale_table.read().distinct().collect()]
    if days:
        stale_table.append(_days_to_df(days, lake))
    yield
    if days_to_refresh := {*days, *pending_days}:
        _rewrite_reports(list(days_to_refresh), lake)
        stale_table.overwrite(stale_table.no_rows())


def _find_new_customers(
    batch_df: DataFrame, customer_map_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return customers missing from the lookup. The ID and salt determine the key, so only IDs are shuffled."""
    key = mask_id(F.col("customer_id"), settings.salt)
    existing_df = (
        customer_map_df.filter(F.col("customer_key").eqNullSafe(key))
        .select("customer_id")
        .hint("merge")
    )
    incoming_df = silver.customer_map(batch_df, settings).select("customer_id")
    return anti_join(incoming_df, existing_df, ["customer_id"]).select(
        key.alias("customer_key"), "customer_id"
    )


def _rewrite_reports(days: Days, lake: Lake) -> None:
    fact_df = lake[FACT].read_partitions(days)
    weeks = {day - timedelta(days=day.weekday()) for day in days if day}
    full_weeks_df = lake[FACT].read_partitions(
        week + timedelta(days=weekday) for week in weeks for weekday in range(7)
    )
    next_days = [day and day + timedelta(days=1) for day in days]
    rewrites = [
        lambda: lake[SUSPICIOUS].replace_named(
            next_days, gold.suspicious_transactions(fact_df, lake[CUSTOMER_MAP].read())
        ),
        lambda: lake[DAILY_BY_TYPE].replace_named(days, gold.daily_by_type(fact_df)),
        lambda: lake[DAILY_FRAUD].replace_named(days, gold.daily_fraud(fact_df)),
        lambda: lake[RULE_PERFORMANCE].replace_named(
            weeks, gold.rule_performance(full_weeks_df)
        ),
    ]
    run_concurrently(lake.spark, rewrites)


def _days_to_df(days: Days, lake: Lake) -> DataFrame:
    return from_records(
        lake.spark, [{"event_date": day} for day in days], STALE_DAYS.columns
    ).coalesce(1)
