"""Tests for CLI commands other than the daily run."""

import csv
from datetime import date
from decimal import Decimal

import pytest

from tallylake.cli import main
from tallylake.customers.changes import get_current_customers
from tallylake.ingest import transactions
from tallylake.operations.history import append_to_log
from tallylake.plans.refresh import get_latest_refreshes
from tallylake.reports.serving import REPORTS
from tallylake.warehouse.tables import DAILY_BY_TYPE, FACT
from tests.installation import FakeDeployment
from tests.support import (
    at,
    make_csv_line,
    make_input_df,
    make_raw_records,
    sha256,
    collect_tuples,
    values,
    write_parquet,
)

PAYMENT = {
    "payment_id": 1,
    "event_ts": at("2025-01-02"),
    "amount_eur": Decimal(4),
    "status": "approved",
}


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    deployment = FakeDeployment(spark, tmp_path_factory.mktemp("site"))
    deployment.land(
        "a.csv",
        make_csv_line(),
        make_csv_line(step="25", amount="3.25", nameorig="C4711", isfraud="1"),
    )
    deployment.land_rates()
    assert deployment.command("load-transactions", deployment.folder / "landing") == 0
    assert deployment.command("load-rates", deployment.folder / "rates.jsonl") == 0
    assert (
        deployment.command("build", "--txn-types", deployment.folder / "types.csv") == 0
    )
    return deployment


@pytest.mark.parametrize("name", REPORTS)
def test_report_command_prints_each_report(site, capsys, name):
    assert site.command("report", name, "--role", "risk") == 0
    assert capsys.readouterr().out.startswith("+--")


def test_only_risk_role_sees_unmasked_customer_ids(site, capsys):
    for role, allowed in [("finance", False), ("engineering", False), ("risk", True)]:
        assert site.command("report", "review-list", "--role", role) == (
            0 if allowed else 1
        )
        assert ("C4711" in capsys.readouterr().out) == allowed


def test_report_export_filters_by_date_range(site, tmp_path):
    export_args = ["--start", "2025-01-02", "--export", tmp_path / "out"]
    assert (
        site.command("report", "monthly-summary", "--role", "finance", *export_args)
        == 0
    )
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    (row,) = csv.DictReader(csv_path.read_text().splitlines())
    assert (row["month"], row["txn_count"], row["txn_value_usd"]) == (
        "2025-01",
        "1",
        "4.88",
    )


def test_missing_input_fails_and_logs_error(site, caplog):
    assert site.command("load-rates", site.folder / "nowhere") == 1
    assert "PATH_NOT_FOUND" in caplog.text


def test_refresh_applies_batch_and_close_runs_marks_interrupted_run_failed(
    spark, tmp_path
):
    deployment = FakeDeployment(spark, tmp_path)
    batch_path = write_parquet(
        tmp_path / "batch", "raw_transactions", make_raw_records([{}, {}])
    )
    assert deployment.command("refresh", batch_path, "--batch-no", 7) == 0
    assert values(deployment.lake[DAILY_BY_TYPE].read(), "txn_count") == [2]
    assert values(get_latest_refreshes(deployment.lake), "refreshed_by") == [7]

    step = dict(
        run_id="r1",
        job_name="daily_run",
        env="dev",
        step="transactions_to_bronze",
        status="success",
    )
    timestamps = dict(
        started_at=at("2025-01-01T06:00"), finished_at=at("2025-01-01T06:01")
    )
    append_to_log(make_input_df(spark, "run_log", [step | timestamps]), deployment.lake)
    assert deployment.command("close-runs") == 0
    assert deployment.log("status") == [("success",), ("failed",)]


def test_withdrawn_file_stays_in_bronze_but_is_excluded_from_committed_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(transactions, "_MANIFEST_BUCKETS", 1)
    deployment = FakeDeployment(spark, tmp_path)
    deployment.land("a.csv", make_csv_line(amount="1"))
    deployment.land("b.csv", make_csv_line(amount="2"))
    checksum_a, checksum_b = (
        sha256((tmp_path / "landing" / name).read_text()) for name in ("a.csv", "b.csv")
    )
    assert deployment.command("load-transactions", tmp_path / "landing") == 0

    assert [deployment.command("withdraw-file", checksum_a) for _ in range(2)] == [0, 1]
    assert values(transactions.read_committed_rows(deployment.lake), "amount") == ["2"]
    assert deployment.command("withdraw-file", checksum_b) == 0
    assert (
        transactions.read_committed_rows(deployment.lake).isEmpty()
        and deployment.lake[transactions.BRONZE].read().count() == 2
    )


def test_profile_aggregates_across_accepted_files(spark, tmp_path):
    deployment = FakeDeployment(spark, tmp_path)
    deployment.land("a.csv", make_csv_line(), make_csv_line(amount="10"))
    deployment.land("b.csv", make_csv_line(amount=""))
    deployment.land("refused.csv", make_csv_line(), make_csv_line(amount="ten"))
    assert (
        main(
            [
                "profile",
                str(tmp_path / "landing"),
                "--target",
                str(tmp_path / "profiles"),
            ]
        )
        == 0
    )
    assert len(list((tmp_path / "profiles").iterdir())) == 11
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "profiles" / "duplicates"))
    ) == [(3, 2, 1)]


def test_query_runs_by_name(spark, small_dir, capsys):
    assert main(["query", "dim_txn_type", small_dir]) == 0
    assert "CASH_OUT" in capsys.readouterr().out
