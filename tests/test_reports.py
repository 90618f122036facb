"""Test report parameters and sort order, forecast accuracy, and role-based access."""

from datetime import date, datetime

import pytest

from tallylake.functions.dates import DateRange
from tallylake.ingest.transactions import BRONZE
from tallylake.reports import finance, forecast, queries, risk
from tallylake.warehouse import queries as warehouse
from tallylake.warehouse import tables
from tests.support import (
    read_input,
    select_from,
    sha256,
    make_silver_df,
    collect_tuples,
    values,
)

TRAINING = DateRange(date(2025, 1, 1), date(2025, 1, 20))


def test_fraud_trend_is_sorted_by_date_with_inclusive_bounds(spark, small_dir):
    trend_df = risk.fraud_trend(
        warehouse.agg_daily_fraud(spark, small_dir),
        DateRange(date(2025, 1, 6), date(2025, 1, 9)),
    )
    assert [day.day for day in values(trend_df, "event_date")] == [6, 7, 8, 9]


def test_review_list_is_filtered_by_date_and_sorted_by_rank(spark, medium_dir):
    review_df = risk.review_list(
        warehouse.rpt_suspicious_transactions(spark, medium_dir), date(2025, 1, 15)
    )
    rows = collect_tuples(review_df, "review_date", "review_rank")
    assert len(rows) > 2 and rows == [
        (date(2025, 1, 15), rank) for rank in range(1, len(rows) + 1)
    ]


def test_daily_volume_supports_single_measure(spark, small_dir):
    volume_df = finance.daily_volume(
        warehouse.agg_daily_by_type(spark, small_dir), ["count"]
    )
    assert collect_tuples(volume_df.groupBy("measure").sum("value")) == [
        ("count", len(read_input(small_dir, "raw_transactions")))
    ]


def test_monthly_export_is_sorted_by_month_and_value(spark, small_dir):
    rows = collect_tuples(
        queries.monthly_summary_export(spark, small_dir), "month", "txn_value_eur"
    )
    assert rows == sorted(
        rows, key=lambda row: (row[0], row[1] is None, -(row[1] or 0))
    )


def test_forecast_outperforms_training_mean_on_holdout_days(spark, medium_dir):
    cash_outs = select_from(
        medium_dir,
        "silver_transactions",
        "event_ts, if(txn_type = 'CASH_OUT', amount_eur, 0)",
    )
    hourly_totals = {}
    for hour, amount in collect_tuples(cash_outs):
        hourly_totals[hour] = hourly_totals.get(hour, 0) + (amount or 0)
    training_mean = (
        float(
            sum(
                value
                for hour, value in hourly_totals.items()
                if hour < datetime(2025, 1, 21)
            )
        )
        / 480
    )

    rows = collect_tuples(queries.cash_out_forecast(spark, medium_dir))
    assert len(rows) == 264 and all(
        actual == hourly_totals.get(hour, 0) for hour, actual, _ in rows
    )
    total_abs_error = sum(
        abs(float(actual) - predicted) for _, actual, predicted in rows
    )
    assert total_abs_error < 0.8 * sum(
        abs(float(actual) - training_mean) for _, actual, _ in rows
    )


def test_forecast_ignores_outlier_days_and_data_after_training_period(spark):
    baseline = [
        {"txn_type": "CASH_OUT", "step": str(day * 24 + 13), "amount": "50"}
        for day in range(20)
    ]
    outliers = [baseline[13] | {"amount": "9e9"}] * 30
    holdout = [
        {"txn_type": "CASH_OUT", "step": str(20 * 24 + 1), "amount": "1e12"}
    ] * 30
    cash_outs_df = make_silver_df(spark, *baseline, *outliers, *holdout)
    rows = collect_tuples(
        forecast.forecast_cash_outs(cash_outs_df, TRAINING, date(2025, 1, 31))
    )
    assert {(hour.hour == 12, predicted) for hour, _, predicted in rows} == {
        (True, 50.0),
        (False, 0.0),
    }


def test_forecast_is_zero_without_history(spark, empty_dir):
    assert (
        values(queries.cash_out_forecast(spark, empty_dir), "forecast_eur")
        == [0.0] * 264
    )
