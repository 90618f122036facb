"""The current-state customer table, maintained from the CDC feed. It stores no raw IDs or email addresses.

Changes are spread evenly across partitions, so merging any batch would rewrite the whole table. Instead they are
appended to a change log (merge-on-read) and compacted into the base table once enough have accumulated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.identity import mask_id
from tallylake.operators.ranking import latest_per_key
from tallylake.settings import Settings
from tallylake.sources.lake import Lake, TableSpec
from tallylake.sources.scratch import stage

TRACKED_FIELDS = ("segment", "country", "risk_tier")
CUSTOMERS = TableSpec(
    "silver.customers",
    """customer_key string, segment string, country string, risk_tier string, last_lsn bigint,
    changed_at timestamp, is_deleted boolean, bucket int""",
    partition_by=("bucket",),
)
RECENT_CHANGES = TableSpec("silver.recent_customer_changes", CUSTOMERS.columns)
_CHANGE_ORDER_COLUMNS = ("changed_at", "last_lsn")
# Compact when the change log reaches this fraction of the base table, limiting write amplification to a few rows per change.
_COMPACTION_THRESHOLD_RATIO = 0.25


def mask_changes(changes: DataFrame, settings: Settings) -> DataFrame:
    """Convert each CDC event to the resulting customer state, with the ID masked and PII dropped."""
    is_deleted = F.col("op") == "d"
    return changes.select(
        mask_id(F.col("customer_id"), settings.salt).alias("customer_key"),
        *(
            F.when(~is_deleted, F.col("row_after")[name]).alias(name)
            for name in TRACKED_FIELDS
        ),
        F.col("lsn").alias("last_lsn"),
        F.col("committed_at").alias("changed_at"),
        is_deleted.alias("is_deleted"),
    )


def merge_changes(changes: DataFrame, lake: Lake, settings: Settings) -> None:
    """Apply a batch of inserts, updates and deletes idempotently. Batches may arrive out of order.

    Deleted customers are kept as tombstones, so that a late-arriving older change
    cannot restore them. A batch containing only stale changes is a no-op.
    """
    lake[CUSTOMERS].recover()
    latest = latest_per_key(
        mask_changes(changes, settings), ["customer_key"], _CHANGE_ORDER_COLUMNS
    )
    bucket = F.pmod(F.xxhash64("customer_key"), F.lit(settings.customer_buckets)).cast(
        "int"
    )
    batch = stage(latest.withColumn("bucket", bucket), "changes")
    base = lake[CUSTOMERS].read()
    change_log = lake[RECENT_CHANGES].read()

    existing = base.unionByName(change_log).join(batch, "customer_key", "left_semi")
    existing = existing.select(
        F.col("customer_key").alias("known_key"),
        F.struct(*_CHANGE_ORDER_COLUMNS).alias("known_change"),
    )
    is_stale = (F.col("customer_key") == F.col("known_key")) & (
        F.struct(*_CHANGE_ORDER_COLUMNS) <= F.col("known_change")
    )
    new_changes = stage(batch.join(existing, is_stale, "left_anti"), "changes")
    if not (new_count := new_changes.count()):
        return
    if new_count + change_log.count() < _COMPACTION_THRESHOLD_RATIO * base.count():
        lake[RECENT_CHANGES].append(new_changes)
    else:
        upserts = latest_per_key(
            change_log.unionByName(new_changes), ["customer_key"], _CHANGE_ORDER_COLUMNS
        )
        lake[CUSTOMERS].merge(
            upserts, ["customer_key"], newest_by=_CHANGE_ORDER_COLUMNS
        )
        lake[RECENT_CHANGES].overwrite(lake[RECENT_CHANGES].no_rows())


def get_current_customers(lake: Lake) -> DataFrame:
    """Return the latest state of each customer, excluding deleted customers."""
    return (
        _get_latest_states(lake)
        .filter(~F.col("is_deleted"))
        .drop("is_deleted", "bucket")
    )


def classify_merge_outcomes(snapshot: DataFrame, lake: Lake) -> DataFrame:
    """Label each customer as inserted, updated, deleted or kept since an earlier `get_current_customers` snapshot."""
    previous_lsns = snapshot.select(
        "customer_key", F.col("last_lsn").alias("earlier_lsn")
    )
    existed_before = F.col("earlier_lsn").isNotNull()
    exists_now = ~F.col("is_deleted")
    outcome = (
        F.when(~exists_now, "deleted")
        .when(~existed_before, "inserted")
        .when(F.col("last_lsn") != F.col("earlier_lsn"), "updated")
        .otherwise("kept")
    )
    joined = (
        _get_latest_states(lake)
        .join(previous_lsns, "customer_key", "left")
        .filter(existed_before | exists_now)
    )
    return joined.select(
        "customer_key", outcome.alias("outcome"), *TRACKED_FIELDS, "last_lsn"
    )


def _get_latest_states(lake: Lake) -> DataFrame:
    base = lake[CUSTOMERS].read()
    change_log = lake[RECENT_CHANGES].read()
    changed = base.join(change_log, "customer_key", "left_semi").unionByName(change_log)
    unchanged = base.join(change_log, "customer_key", "left_anti")
    return unchanged.unionByName(
        latest_per_key(changed, ["customer_key"], _CHANGE_ORDER_COLUMNS)
    )
