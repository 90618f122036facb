"""Test the warehouse models on small inputs against hand-calculated results."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallylake.settings import DEVELOPMENT
from tallylake.warehouse import gold, queries, silver
from tests.support import (
    assert_same_rows,
    mask_customer_id,
    make_raw_rates_df,
    make_raw_df,
    sha256,
    make_silver_df,
    collect_tuples,
    values,
)


@pytest.fixture
def fx_rates(spark):
    published_rates = {
        "2024-12-31": '{"USD": 1.03}',
        "2025-01-02": '{"USD": 1.5, "GBP": 0.8}',
    }
    return silver.fx_rates(make_raw_rates_df(spark, published_rates), DEVELOPMENT)


def test_rates_are_forward_filled_only_through_last_published_date(fx_rates):
    assert_same_rows(
        fx_rates.select("quote_currency", "rate_date", "rate", "is_filled"),
        [
            ("GBP", date(2024, 12, 31), None, True),
            ("GBP", date(2025, 1, 1), None, True),
            ("GBP", date(2025, 1, 2), Decimal("0.8"), False),
            ("USD", date(2024, 12, 31), Decimal("1.03"), False),
            ("USD", date(2025, 1, 1), Decimal("1.03"), True),
            ("USD", date(2025, 1, 2), Decimal("1.5"), False),
        ],
    )


def test_usd_is_rounded_per_transaction_and_rows_without_rate_are_retained(
    spark, fx_rates
):
    transactions_df = make_silver_df(
        spark, *({"step": step, "amount": "1.50"} for step in ("1", "24", "25", "49"))
    )
    report_df = gold.daily_by_type(
        gold.fact_transactions(transactions_df, fx_rates)
    ).orderBy("event_date")
    assert collect_tuples(report_df, "txn_count", "txn_value_usd") == [
        (2, Decimal("3.10")),
        (1, Decimal("2.25")),
        (1, None),
    ]


def test_salt_and_anchor_are_configurable(spark):
    settings = replace(DEVELOPMENT, salt="pepper", anchor=datetime(2030, 6, 1, 12))
    transactions_df = silver.transactions(make_raw_df(spark, {"step": "13"}), settings)
    assert collect_tuples(
        transactions_df,
        "txn_id",
        "event_ts",
        "event_date",
        "sender_key",
        "receiver_key",
    ) == [
        (
            sha256("f1:1"),
            datetime(2030, 6, 2),
            date(2030, 6, 2),
            sha256("pepperC1"),
            "M1",
        )
    ]


@pytest.mark.parametrize("column", ["amount", "newbalancedest", "step"])
def test_strict_mode_error_identifies_unparseable_value(spark, column):
    with pytest.raises(silver.UnreadableNumber, match=f"f1.csv, row 2: {column} is ''"):
        silver.transactions(
            make_raw_df(spark, {"amount": None}, {column: ""}), DEVELOPMENT, strict=True
        )


def test_dim_date_uses_iso_weeks_and_full_month_and_day_names(spark):
    dim_date_df = gold.dim_date(
        make_silver_df(spark, {"step": "-47"}, {"step": "120"})
    ).orderBy("date_key")
    first, *middle, last = collect_tuples(dim_date_df)
    assert first == (
        date(2024, 12, 30),
        2024,
        12,
        "December",
        1,
        date(2024, 12, 30),
        1,
        "Monday",
        False,
    )
    assert last == (
        date(2025, 1, 5),
        2025,
        1,
        "January",
        1,
        date(2024, 12, 30),
        7,
        "Sunday",
        True,
    )
    assert len(middle) == 5


def test_suspicious_transactions_unmasks_only_ids_in_customer_map(spark, fx_rates):
    raw_df = make_raw_df(
        spark,
        {"isfraud": "1", "amount": "n/a", "nameorig": None, "namedest": "M1"},
        {"isfraud": "1", "amount": "-5", "namedest": "X1"},
        {"isflaggedfraud": "1", "amount": "5", "namedest": "X2"},
        {"isfraud": "true", "amount": "9", "nameorig": "X2"},
    )
    fact_df = gold.fact_transactions(silver.transactions(raw_df, DEVELOPMENT), fx_rates)
    report_df = gold.suspicious_transactions(
        fact_df, silver.customer_map(raw_df, DEVELOPMENT)
    )
    assert_same_rows(
        report_df.select(
            "review_rank", "rule_outcome", "sender_customer_id", "receiver_id"
        ),
        [
            (1, "false_alarm", "C1", "X2"),
            (2, "missed", "C1", mask_customer_id("X1")),
            (3, "missed", None, "M1"),
        ],
    )


def test_rule_performance_is_sorted_by_week(spark, small_dir):
    weeks = values(queries.agg_rule_performance(spark, small_dir), "week_start")
    assert len(weeks) > 1 and weeks == sorted(weeks)
