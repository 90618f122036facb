"""Test the physical plan properties that the jobs need to scale far beyond the test data."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallylake.catalog import discover_queries
from tallylake.functions.dates import DateRange
from tallylake.reports import risk
from tallylake.reports.queries import HEADLINE_RANGES
from tallylake.warehouse import queries, tables


@pytest.fixture
def plan_of(capsys, as_on_a_cluster):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans(spark, awkward_dir, as_on_a_cluster, monkeypatch):
    """Return a function that runs a query and collects the plans of its staging writes, table writes and result."""
    plans = []

    def record_plan(df):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        return df

    def collect_plans(name):
        record_plan(discover_queries()[name](spark, awkward_dir))
        return "\n".join(plans)

    monkeypatch.setattr(
        type(spark.range(0)),
        "write",
        property(lambda df: DataFrameWriter(record_plan(df))),
    )
    return collect_plans


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_silver_uses_single_scan_and_no_shuffle(spark, small_dir, plan_of):
    plan = plan_of(queries.silver_transactions(spark, small_dir))
    assert (count_operators(plan, "Scan"), count_operators(plan, "Exchange")) == (1, 0)


def test_daily_report_prunes_columns_skips_hashing_and_aggregates_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(queries.agg_daily_by_type(spark, small_dir))
    assert (
        "ReadSchema: struct<step:string,txn_type:string,amount:string,isfraud:string>"
        in plan
    )
    assert "sha2" not in plan and "SortMergeJoin" not in plan and "partial_sum" in plan


def test_fraud_and_flag_filter_is_pushed_down_to_raw_scan(spark, small_dir, plan_of):
    plan = plan_of(
        risk.kpis(queries.silver_transactions(spark, small_dir), HEADLINE_RANGES)
    )
    assert "Or(EqualTo(isfraud,1),EqualTo(isflaggedfraud,1))" in plan


def test_date_range_prunes_fact_table_partitions(spark, small_dir, lake, plan_of):
    fact_df = lake[tables.FACT].replace(queries.fact_transactions(spark, small_dir))
    plan = plan_of(
        risk.kpis(
            fact_df, {"selected": DateRange(start=HEADLINE_RANGES["fortnight"].start)}
        )
    )
    assert re.search(r"PartitionFilters: .*event_date#\d+ >= 2025-01-06", plan)


@pytest.mark.parametrize(
    "name",
    [
        "rpt_suspicious_transactions",
        "check_rate_coverage",
        "finance_kpis",
        "monthly_currency_totals",
        "late_load_alerts",
        "failure_incidents",
        "rule_threshold_curve",
        "fraud_by_customer_segment",
        "transaction_anomaly_scores",
        "cash_out_forecast",
        "transfer_networks",
        "fraud_money_trail",
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(all_plans, name):
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|Pandas", all_plans(name))


@pytest.mark.parametrize(
    "name", ["silver_quality_gate", "gold_quality_gate", "finance_kpis"]
)
def test_raw_rows_are_parsed_once(all_plans, name):
    assert (
        len(re.findall(r"ReadSchema: .*\b(step|amount):string", all_plans(name))) == 1
    )


def test_grain_check_prefilters_duplicate_candidates_with_broadcast_semi_join(
    all_plans,
):
    assert re.search(r"BroadcastHashJoin LeftSemi", all_plans("check_grain"))
