"""Exact reconciliation of row counts and monetary totals across layers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.money import MONEY_TOTAL_TYPE, total
from tallylake.operations.alerts import raise_finding
from tallylake.operators.reshape import ROLLED_UP_ROWS, as_rollup, union_all
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import stage

_MEASURE_TYPES = {
    "txn_count": "bigint",
    "value_eur": MONEY_TOTAL_TYPE,
    "value_usd": MONEY_TOTAL_TYPE,
    "fraud_count": "bigint",
}
_UPSTREAM_LAYERS = {
    "silver_transactions": "raw_transactions",
    "fact_transactions": "silver_transactions",
    "agg_daily_by_type": "fact_transactions",
    "agg_daily_fraud": "fact_transactions",
    "agg_rule_performance": "fact_transactions",
}


def _measures_by_layer() -> dict[str, dict[str, Column]]:
    """Return aggregate expressions for the measures available in each layer."""
    return {
        "raw_transactions": {"txn_count": total(ROLLED_UP_ROWS)},
        "silver_transactions": {
            "txn_count": total(ROLLED_UP_ROWS),
            "value_eur": F.sum("amount_eur"),
        },
        "fact_transactions": {
            "txn_count": total(ROLLED_UP_ROWS),
            "value_eur": F.sum("amount_eur"),
            "value_usd": F.sum("amount_usd"),
            "fraud_count": total(ROLLED_UP_ROWS, where=F.col("is_fraud")),
        },
        "agg_daily_by_type": {
            "txn_count": total("txn_count"),
            "value_eur": F.sum("txn_value_eur"),
            "value_usd": F.sum("txn_value_usd"),
            "fraud_count": total("fraud_count"),
        },
        "agg_daily_fraud": {
            "txn_count": total("txn_count"),
            "fraud_count": total("fraud_count"),
        },
        "agg_rule_performance": {
            "txn_count": total("txn_count"),
            "fraud_count": total("caught") + total("missed"),
        },
    }


def layer_totals(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return each layer's totals, with an `agrees` column showing whether they match its upstream layer.

    Layers are compared on their common measures. The comparison is null-safe, so an empty report
    does not match a populated layer. A layer passes if its upstream layer is not in `layers`.
    """
    measures = _measures_by_layer()

    def build_totals_struct(layer: str) -> Column:
        exprs = dict.fromkeys(_MEASURE_TYPES, F.lit(None)) | measures[layer]
        return F.struct(
            *(
                exprs[name].cast(data_type).alias(name)
                for name, data_type in _MEASURE_TYPES.items()
            )
        )

    def matches_upstream(layer: str) -> Column:
        upstream = _UPSTREAM_LAYERS.get(layer)
        if upstream not in layers:
            return F.lit(True)
        common_measures = [
            name for name in measures[layer] if name in measures[upstream]
        ]
        actual, expected = (
            F.struct(*(F.col(side)[name].alias(name) for name in common_measures))
            for side in (layer, upstream)
        )
        return actual == expected

    totals_df = union_all(
        as_rollup(df).agg(build_totals_struct(layer).alias(layer))
        for layer, df in layers.items()
    )
    wide_df = totals_df.agg(*(F.max(layer).alias(layer) for layer in layers))
    results = [
        F.struct(
            F.lit(layer).alias("layer"),
            f"{layer}.*",
            matches_upstream(layer).alias("agrees"),
        )
        for layer in layers
    ]
    return wide_df.select(F.inline(F.array(*results)))


def audit_layers(layers: Mapping[str, DataFrame], lake: Lake) -> DataFrame:
    """Materialize `layer_totals` and raise a critical alert if any layer fails to reconcile."""
    totals_df = stage(layer_totals(layers), "totals")
    if mismatched_layers := [
        row.layer for row in totals_df.filter(~F.col("agrees")).collect()
    ]:
        raise_finding(
            lake,
            "layer_reconciliation",
            f"Totals differ in {', '.join(mismatched_layers)}",
        )
    return totals_df


def find_report_mismatches(
    daily_by_type: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return the dates and types where the published daily report's count or EUR total differs from the transactions.

    `reason` is `missing` if the group is absent from the report, and `differs` otherwise.
    """
    keys = ["event_date", "txn_type"]
    report_df = daily_by_type.select(
        *keys, F.col("txn_count").alias("report_count"), "txn_value_eur"
    )
    fact_df = transactions.select(*keys, F.lit(1).alias("fact_count"), "amount_eur")
    comparison_df = (
        report_df.unionByName(fact_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            total("report_count").alias("report_count"),
            total("fact_count").alias("fact_count"),
            total("txn_value_eur").cast(MONEY_TOTAL_TYPE).alias("report_eur"),
            total("amount_eur").alias("fact_eur"),
        )
    )
    amount_diff = (F.col("fact_eur") - F.col("report_eur")).cast(MONEY_TOTAL_TYPE)
    return comparison_df.filter(
        (F.col("report_count") != F.col("fact_count")) | (amount_diff != 0)
    ).withColumns(
        {
            "gap_eur": amount_diff,
            "reason": F.when(F.col("report_count") == 0, "missing").otherwise(
                "differs"
            ),
        }
    )
