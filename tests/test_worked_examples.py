"""Test queries on small synthetic inputs against results calculated by hand, independently of any SQL."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallylake.catalog import discover_queries
from tallylake.settlement.files import read_settlement_files
from tallylake.sources.inputs import SCHEMAS
from tests.support import (
    assert_same_rows,
    at,
    mask_customer_id,
    make_raw_records,
    sha256,
    spark_settings,
    collect_tuples,
    write_inputs,
)

NEW_YEAR = date(2025, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *transactions, **tables):
        tables = (
            dict.fromkeys(SCHEMAS, [])
            | {"raw_transactions": make_raw_records(transactions)}
            | tables
        )
        return discover_queries()[name](spark, write_inputs(tmp_path, tables))

    return run_query


def make_draining_transfer(amount, **overrides):
    return {
        "txn_type": "TRANSFER",
        "amount": str(amount),
        "newbalanceorig": "0",
    } | overrides


def make_log_entry(run_id, day_and_time, status, step="pipeline", **overrides):
    timestamp = at(f"2025-01-{day_and_time}")
    base_fields = {
        "run_id": run_id,
        "job_name": "load",
        "env": "prod",
        "step": step,
        "status": status,
    }
    return base_fields | {"started_at": timestamp, "finished_at": timestamp} | overrides


def label(label_id, source_row, is_fraud, labeled_at):
    return {
        "label_id": label_id,
        "source_sha256": "f1",
        "source_row": source_row,
        "is_fraud": is_fraud,
        "labeled_at": at(labeled_at),
    }


def make_manifest(digest, total_rows, ingested_at="2025-01-02"):
    return {
        "source_sha256": digest,
        "source_file": f"{digest}.csv",
        "ingested_at": at(ingested_at),
        "total_rows": total_rows,
    }


def rates(rates_by_date):
    return [
        {"rate_date": rate_date, "rates_json": json.dumps(daily_rates)}
        for rate_date, daily_rates in rates_by_date.items()
    ]


def test_large_settlement_file_is_split_across_partitions(spark, tmp_path):
    lines = [
        f"day.csv,{line_no},2025-01-03,{line_no},M1,2.50,0.1"
        for line_no in range(1, 1_001)
    ]
    header = "settlement_file,line_no,settlement_date,payment_id,merchant_id,amount,fee"
    (tmp_path / "day.csv").write_bytes("\r\n".join([header, *lines]).encode())
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        settlements_df = read_settlement_files(spark, str(tmp_path))
        with_partition_id_df = settlements_df.selectExpr(
            "*", "spark_partition_id() as task"
        )
        summary_df = with_partition_id_df.selectExpr(
            "sum(fee_eur)", "count(distinct task) > 3"
        )
        assert collect_tuples(summary_df) == [(100, True)]


def test_incident_ends_when_error_changes_or_run_succeeds(run):
    errors = ["disk", "disk", "rates", None, "disk"]
    log_entries = [
        make_log_entry(
            f"r{day}", f"0{day}", "failed" if error else "success", error_message=error
        )
        for day, error in enumerate(errors, start=1)
    ]
    assert_same_rows(
        run("failure_incidents", run_log=log_entries * 2).drop("job_name", "env"),
        [
            ("r1", 2, at("2025-01-01"), at("2025-01-02"), at("2025-01-04")),
            ("r3", 1, at("2025-01-03"), at("2025-01-03"), at("2025-01-04")),
            ("r5", 1, at("2025-01-05"), at("2025-01-05"), None),
        ],
    )


def test_threshold_curve_flags_amounts_strictly_above_each_threshold(run):
    candidates = [
        make_draining_transfer(10),
        make_draining_transfer(20),
        make_draining_transfer(20, isfraud="1"),
        *[make_draining_transfer(30, isfraud="1")] * 2,
    ]
    assert_same_rows(
        run("rule_threshold_curve", *candidates, {"isfraud": "1"}),
        [
            ("design", 10, 3, 1, 75.0, 75.0),
            ("design", 20, 2, 0, 50.0, 100.0),
            ("design", 30, 0, 0, 0.0, None),
        ],
    )


def test_backtest_scores_both_rules_in_each_period(run):
    fraud_records = [
        make_draining_transfer(100_001, isfraud="1"),
        make_draining_transfer(100_000, isfraud="1"),
        {"isfraud": "1", "isflaggedfraud": "1"},
    ]
    assert_same_rows(
        run(
            "rule_backtest",
            *fraud_records,
            make_draining_transfer(200_000, step="480"),
            make_draining_transfer(200_000, step="481"),
        ),
        [
            ("design", "current", 1, 2, 0, 200_001, 33.33, 100.0),
            ("design", "account_emptied", 1, 2, 1, 100_010, 33.33, 50.0),
            ("evaluation", "current", 0, 0, 0, 0, None, None),
            ("evaluation", "account_emptied", 0, 0, 1, 0, None, 0.0),
        ],
    )


def test_scd2_customer_versions_open_on_attribute_changes_and_close_on_deletes(run):
    cdc_events = [
        (1, "c", "retail"),
        (2, "u", "retail"),
        (3, "u", "fleeting"),
        (3, "u", "private"),
        (4, "d", None),
    ]
    changes = [
        dict(
            lsn=lsn,
            op=op,
            committed_at=at(f"2025-01-0{day}"),
            customer_id="C1",
            row_after={"segment": segment},
        )
        for lsn, (day, op, segment) in enumerate([*cdc_events, (5, "u", "private")])
    ]
    assert_same_rows(
        run("dim_customer_history", customer_changes=changes).drop(
            "country", "risk_tier"
        ),
        [
            (
                mask_customer_id("C1"),
                1,
                "retail",
                at("2025-01-01"),
                at("2025-01-03"),
                False,
            ),
            (
                mask_customer_id("C1"),
                2,
                "private",
                at("2025-01-03"),
                at("2025-01-04"),
                False,
            ),
            (mask_customer_id("C1"), 3, "private", at("2025-01-05"), None, True),
        ],
    )


def test_currency_totals_distinguish_published_forward_filled_and_missing_rates(run):
    published_rates = rates(
        {"2025-01-01": {"USD": 1.005}, "2025-01-03": {"USD": 2, "GBP": 0.5}}
    )
    daily_transactions = (
        {"step": str(24 * day), "amount": "1"} for day in (1, 2, 3, 4)
    )
    assert_same_rows(
        run("monthly_currency_totals", *daily_transactions, raw_rates=published_rates),
        [
            ("2025-01", "USD", 4, Decimal("4.02"), 1, 1, 1),
            ("2025-01", "GBP", 4, Decimal("0.50"), 0, 3, 3),
        ],
    )


def test_only_large_unflagged_transfers_with_unchanged_balance_are_reported_as_blocked(
    run,
):
    blocked_transfer = {
        "txn_type": "TRANSFER",
        "amount": "200001",
        "oldbalanceorg": "7",
        "newbalanceorig": "7",
    }
    non_matching_overrides = [
        {"amount": "200000"},
        {"isflaggedfraud": "1"},
        {"newbalanceorig": "6"},
        {"txn_type": "CASH_OUT"},
    ]
    assert collect_tuples(
        run(
            "unflagged_blocked_transfers",
            blocked_transfer,
            *(blocked_transfer | override for override in non_matching_overrides),
        )
    ) == [(sha256("f1:1"), datetime(2025, 1, 1), 200_001, 7, False, "f1.csv", 1)]


def test_missing_rows_check_reports_leading_interior_and_trailing_gaps(run):
    loaded_records = ({"source_row": source_row} for source_row in (2, 3, 6))
    gaps_df = run(
        "check_missing_rows",
        *loaded_records,
        load_manifests=[
            make_manifest("f1", 9),
            make_manifest("f2", 2),
            make_manifest("f3", 0),
        ],
    )
    assert_same_rows(
        gaps_df.drop("source_file"),
        [("f1", 1, 1, 1), ("f1", 4, 5, 2), ("f1", 7, 9, 3), ("f2", 1, 2, 2)],
    )


def test_daily_run_digest_sums_new_rows_across_runs(run):
    log_entries = [
        make_log_entry(
            "r1", "01T06:00", "success", "transactions_to_bronze", rows_in=5, rows_out=5
        ),
        make_log_entry("r1", "01T06:01", "failed"),
        make_log_entry(
            "r2", "01T07:00", "success", "transactions_to_bronze", rows_in=6, rows_out=1
        ),
        make_log_entry("r2", "01T07:01", "success"),
        make_log_entry("r3", "01T08:00", "failed", job_name="other"),
    ]
    assert collect_tuples(run("daily_run_digest", run_log=log_entries * 2)) == [
        ("prod", NEW_YEAR, 2, 1, 2, 6, at("2025-01-01T07:01"))
    ]


def test_rate_revision_affects_revised_date_and_forward_filled_dates(run):
    stored_rates = rates({"2025-01-01": {"USD": 1}, "2025-01-03": {"USD": 3}})
    response = {"start_date": NEW_YEAR, "end_date": NEW_YEAR, "http_status": 200}
    response["payload"] = json.dumps({"rates": {"2025-01-01": {"USD": 2}}})
    assert_same_rows(
        run(
            "rate_revision_impact",
            {},
            {},
            {"step": "25"},
            {"step": "49"},
            raw_rates=stored_rates,
            rate_responses=[response],
        ),
        [(NEW_YEAR, 1, 2, 2, 20, 40, 20), (date(2025, 1, 2), 1, 2, 1, 10, 20, 10)],
    )
