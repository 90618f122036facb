"""Restatement reporting for Risk and Finance: published metrics changed by late-arriving fraud labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.money import MONEY_TOTAL_TYPE
from tallylake.operators.reshape import union_with_label, union_all
from tallylake.sources.lake import Lake
from tallylake.warehouse.tables import (
    DAILY_BY_TYPE,
    DAILY_FRAUD,
    RULE_PERFORMANCE,
    SUSPICIOUS,
)

# Per report: the period column, the row key within a period, and the metrics that a label update can change.
_METRICS_BY_REPORT = {
    DAILY_BY_TYPE: ("event_date", "txn_type", ["fraud_count", "fraud_value_eur"]),
    DAILY_FRAUD: (
        "event_date",
        None,
        [
            "fraud_count",
            "fraud_value_attempted_eur",
            "fraud_value_lost_eur",
            "fraud_value_lost_usd",
        ],
    ),
    RULE_PERFORMANCE: ("week_start", None, ["caught", "missed", "false_alarms"]),
    SUSPICIOUS: ("review_date", "txn_id", ["review_rank"]),
}


def read_published_metrics(lake: Lake) -> DataFrame:
    """Read the four published reports' fraud metrics as `report`, `period`, `item`, `measure` and `value`."""
    lake, report_dfs = lake.pinned(), {}
    for table, (period, item, measures) in _METRICS_BY_REPORT.items():
        key_cols = [
            F.col(period).alias("period"),
            (F.col(item) if item else F.lit(None).cast("string")).alias("item"),
        ]
        wide_df = (
            lake[table]
            .read()
            .select(
                *key_cols, *(F.col(name).cast(MONEY_TOTAL_TYPE) for name in measures)
            )
        )
        report_dfs[table.short_name] = wide_df.unpivot(
            ["period", "item"], measures, "measure", "value"
        )
    return union_with_label(report_dfs, "report")


def diff_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return `old_value` and `new_value` for each metric that differs between two `read_published_metrics` results."""
    unioned = union_all(
        [
            before.withColumnRenamed("value", "old_value"),
            after.withColumnRenamed("value", "new_value"),
        ]
    )
    value_aggs = [F.max(name).alias(name) for name in ("old_value", "new_value")]
    compared = unioned.groupBy("report", "period", "item", "measure").agg(*value_aggs)
    return compared.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
