"""Test that every data quality check passes on a clean warehouse and detects the defect it targets."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallylake.ingest.rates import BRONZE_RATES
from tallylake.ingest.transactions import BRONZE
from tallylake.plans.build import TYPE_LIST_INPUT, build_tables
from tallylake.quality import checks
from tallylake.quality.gates import GATE_RESULTS, GATE_VERDICTS, evaluate, run_gate
from tallylake.quality.reconcile import find_report_mismatches
from tallylake.quality.suites import SILVER_REQUIRED_COLUMNS, gold_checks, silver_checks
from tallylake.settings import DEVELOPMENT
from tallylake.sources.lake import Lake
from tallylake.warehouse import tables
from tests.support import (
    assert_same_rows,
    make_input_df,
    make_raw_rates_df,
    make_raw_df,
    collect_tuples,
    values,
)

CENT = Decimal("0.01")


@pytest.fixture(scope="module")
def clean(spark):
    sources = {
        BRONZE: make_raw_df(spark, {}, {"step": "25", "isfraud": "1"}),
        BRONZE_RATES: make_raw_rates_df(
            spark,
            dict.fromkeys(["2025-01-01", "2025-01-02"], '{"USD": 1.1, "GBP": 0.8}'),
        ),
        TYPE_LIST_INPUT: make_input_df(
            spark, "txn_types", [{"txn_type": "PAYMENT", "direction": "out"}]
        ),
    }
    return build_tables(sources, Lake.scratch(spark), DEVELOPMENT).tables


def with_bad_rows(rows, **invalid_values):
    """Union the rows with an exact duplicate, a copy with the given invalid values, and an all-null copy."""
    dtypes = dict(rows.dtypes)
    invalid_df = rows.withColumns(
        {
            name: F.lit(value).cast(dtypes[name])
            for name, value in invalid_values.items()
        }
    )
    null_df = rows.withColumns(
        {name: F.lit(None).cast(dtypes[name]) for name in dtypes}
    )
    return rows.union(rows).union(invalid_df).union(null_df)


def test_all_44_checks_pass_on_a_clean_warehouse(clean):
    assert (
        values(evaluate(silver_checks(DEVELOPMENT) + gold_checks(), clean), "status")
        == ["pass"] * 44
    )


def test_every_check_detects_invalid_data(clean):
    invalid_values = {
        tables.TRANSACTIONS: {
            "txn_type": "GIFT",
            "receiver_type": "bank",
            "amount_eur": -1,
            "is_flagged": True,
        },
        tables.FX_RATES: {"quote_currency": "CHF", "rate": 0},
        tables.DIM_TXN_TYPE: {"direction": "up"},
        tables.FACT: {
            "txn_type": "GIFT",
            "event_date": "2031-01-01",
            "rule_outcome": "maybe",
        },
    }
    invalid_tables = {
        table: with_bad_rows(df, **invalid_values.get(table, {}))
        for table, df in clean.items()
    }
    results_df = evaluate(
        silver_checks(DEVELOPMENT) + gold_checks(),
        invalid_tables | {BRONZE: clean[BRONZE]},
    )
    assert [
        row
        for row in collect_tuples(results_df, "check_name", "status")
        if row[1] != "fail"
    ] == [("flag_rule", "warn")]


def test_quality_gate_blocks_on_failure_but_not_on_warning(clean, lake):
    flagged_df = clean[tables.TRANSACTIONS].withColumn("is_flagged", F.lit(True))
    gate_result = run_gate(
        "silver",
        silver_checks(DEVELOPMENT),
        clean | {tables.TRANSACTIONS: flagged_df},
        lake,
    )
    assert (
        gate_result.status_counts == {"pass": 21, "warn": 1}
        and not gate_result.is_blocked
    )

    tables_with_missing_row = clean | {tables.TRANSACTIONS: flagged_df.limit(1)}
    assert run_gate(
        "silver", silver_checks(DEVELOPMENT), tables_with_missing_row, lake
    ).is_blocked
    assert collect_tuples(lake[GATE_VERDICTS].read()) == [("silver", 20, 1, 1, True)]
    assert lake[GATE_RESULTS].read().count() == 22


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_hash_prefilter_retains_all_duplicates(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(checks, "MAX_BROADCAST_ROWS", broadcast_limit)
    df = spark.createDataFrame(
        [(key,) for key in ("a", "A", "a", "a", "", "", None, None, "b")], "key string"
    )
    assert_same_rows(
        checks.find_duplicate_values(
            checks.find_duplicate_candidates(df, "key"), "key"
        ),
        [("a", 3), ("", 2)],
    )


def test_reconciliation_reports_mismatches_by_day_and_type(clean):
    report_df = clean[tables.DAILY_BY_TYPE]
    fact_df = clean[tables.FACT]
    assert find_report_mismatches(report_df, fact_df).isEmpty()
    stale_df = report_df.filter("event_date = '2025-01-01'").withColumn(
        "txn_value_eur", F.col("txn_value_eur") - CENT
    )
    mismatches_df = find_report_mismatches(stale_df, fact_df).orderBy("event_date")
    assert collect_tuples(
        mismatches_df, "report_count", "fact_count", "gap_eur", "reason"
    ) == [
        (1, 1, CENT, "differs"),
        (0, 1, Decimal(10), "missing"),
    ]
