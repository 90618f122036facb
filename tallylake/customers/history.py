"""The SCD Type 2 customer dimension and the point-in-time reports built on it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.customers.changes import TRACKED_FIELDS, mask_changes
from tallylake.functions.dates import utc_instant
from tallylake.functions.money import total
from tallylake.operators.ordered import OrderedGroups, as_of_join
from tallylake.operators.ranking import latest_per_key
from tallylake.settings import Settings
from tallylake.sources.lake import TableSpec
from tallylake.sources.scratch import stage

CUSTOMER_HISTORY = TableSpec(
    "gold.dim_customer_history",
    """customer_key string, version_no bigint, segment string, country string, risk_tier string,
    valid_from timestamp, valid_to timestamp, is_current boolean""",
)


def build_scd2_history(changes: DataFrame, settings: Settings) -> DataFrame:
    """Build one row per period in which a customer existed with the same segment, country and risk tier.

    Changes with the same commit time are deduplicated to the highest LSN, so no version has zero duration.
    Changes to untracked fields do not create a new version.
    """
    states = latest_per_key(
        mask_changes(changes, settings), ["customer_key", "changed_at"], ["last_lsn"]
    )
    state = F.struct("is_deleted", *TRACKED_FIELDS)
    versions = (
        OrderedGroups.of(stage(states, "states"), ["customer_key"], ["changed_at"])
        .look_back(nearest={"previous": state})
        .transform(lambda df: df.filter(~state.eqNullSafe(F.col("previous"))))
        .look_ahead(nearest={"valid_to": F.col("changed_at")})
        .transform(lambda df: df.filter(~F.col("is_deleted")))
        .numbered("version_no")
        .rows()
    )
    return versions.select(
        "customer_key",
        "version_no",
        *TRACKED_FIELDS,
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def fraud_by_segment(transactions: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Aggregate volume and fraud by the sender's segment and risk tier as of transaction time.

    Senders with no valid version at that time are reported with `is_known` set to false.
    """
    events = transactions.select(
        F.col("sender_key").alias("customer_key"),
        utc_instant(F.col("event_ts")).alias("happened_at"),
        F.xxhash64("source_sha256", "source_row").alias("origin"),
        "amount_eur",
        "is_fraud",
    )
    versions = customer_history.select(
        "customer_key", "segment", "risk_tier", "valid_from", "valid_to"
    )
    joined = as_of_join(
        events, versions, "customer_key", "happened_at", spread_by=["origin"]
    )
    return joined.groupBy(
        F.col("version").isNotNull().alias("is_known"),
        "version.segment",
        "version.risk_tier",
    ).agg(
        F.count("*").alias("txn_count"),
        F.count_if("is_fraud").alias("fraud_count"),
        total("amount_eur").alias("txn_value_eur"),
        total("amount_eur", where=F.col("is_fraud")).alias("fraud_value_eur"),
    )
