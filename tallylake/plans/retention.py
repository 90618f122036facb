"""Expire transactions from every layer once they exceed the bank's retention period.

The library never deletes from a caller-provided lake. It separates expired rows from retained rows and
returns their directories for the storage owner to delete.
"""

from datetime import date, timedelta

from pyspark.sql import functions as F

from tallylake.fraud.labels import LABELED
from tallylake.functions.outcomes import is_true
from tallylake.ingest.transactions import (
    BRONZE,
    read_committed_rows,
    remove_days_from_manifests,
)
from tallylake.settings import Settings
from tallylake.sources.filesystem import Location
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import stage
from tallylake.streaming.transactions import LIVE_FACT
from tallylake.warehouse import gold, silver, tables

_DAY_PARTITIONED_TABLES = (
    tables.DAILY_BY_TYPE,
    tables.DAILY_FRAUD,
    LABELED,
    LIVE_FACT,
    tables.FACT,
    tables.TRANSACTIONS,
    BRONZE,
)


def expire_old_days(
    lake: Lake, settings: Settings, as_of: date, retention_years: int = 5
) -> list[str]:
    """Expire days whose date plus `retention_years` is before `as_of`, and return the directories to delete.

    Only data that mixes expired and retained days is rewritten: the date dimension, a partly expired week, the
    customer lookup and the manifests. Rows with a null date are kept. Once the directories are deleted, the warehouse
    matches a fresh build from the retained rows, and no previous build or recovery copy holds an expired row or ID.

    Bronze is listed last, so if deleting the directories in order is interrupted, the next call finds the rest.
    """
    if retention_years < 1:
        raise ValueError("Transactions must be kept for at least one year")
    lake = lake.pinned()
    published_tables = [lake[spec] for spec in (*tables.ALL_TABLES, LABELED, LIVE_FACT)]
    for table in published_tables:
        table.recover()
    has_expired = is_true(F.add_months("event_date", 12 * retention_years) < as_of)
    days = sorted(
        {
            day
            for spec in _DAY_PARTITIONED_TABLES
            for day in lake[spec].partitions_of(lake[spec].read().filter(has_expired))
        }
    )
    if not days:
        return []

    weeks = {day - timedelta(days=day.weekday()) for day in days}
    cutoff_week_df = lake[tables.FACT].read_partitions(
        max(weeks) + timedelta(days=weekday) for weekday in range(7)
    )
    recomputed_df = stage(
        gold.rule_performance(cutoff_week_df.filter(~has_expired)), "weeks"
    )
    weekly_table = lake[tables.RULE_PERFORMANCE]
    weekly_table.replace_partitions(recomputed_df)
    lake[tables.DIM_DATE].replace(
        gold.dim_date(lake[tables.TRANSACTIONS].read().filter(~has_expired))
    )
    retained_df = read_committed_rows(lake, verify=False).filter(~has_expired)
    lake[tables.CUSTOMER_MAP].replace(silver.customer_map(retained_df, settings))
    remove_days_from_manifests(days, lake)

    previous_tables = [lake.draft()[spec] for spec in tables.ALL_TABLES]
    backup_paths = [table.swap_path for table in published_tables + previous_tables] + [
        table.path for table in previous_tables
    ]
    return [
        *(path for path in backup_paths if Location(lake.spark, path).exists()),
        *weekly_table.folders_of(
            sorted(weeks - set(weekly_table.partitions_of(recomputed_df)))
        ),
        *lake[tables.SUSPICIOUS].folders_of(day + timedelta(days=1) for day in days),
        *(
            path
            for spec in _DAY_PARTITIONED_TABLES
            for path in lake[spec].folders_of(days)
        ),
    ]
