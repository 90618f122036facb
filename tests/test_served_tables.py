"""Test the published tables after failed builds, refreshes, late-arriving labels and rates, and purges."""

from datetime import date
from pathlib import Path
from shutil import copytree

import pyarrow.parquet as pq
import pytest

from tallylake.ingest.rates import bootstrap_rates
from tallylake.ingest.transactions import (
    BRONZE,
    bootstrap_transactions,
    read_committed_rows,
)
from tallylake.operations.history import CHECK_RESULTS
from tallylake.plans import queries, refresh
from tallylake.plans.build import load_bronze_sources, publish_build
from tallylake.quality.suites import gold_checks
from tallylake.reports.serving import REPORTS, Request
from tallylake.settings import DEVELOPMENT
from tallylake.sources.lake import Lake
from tallylake.warehouse import gold, tables
from tests.installation import FakeDeployment
from tests.support import (
    at,
    make_input_df,
    make_raw_rates_df,
    make_raw_records,
    make_raw_df,
    select_from,
    collect_tuples,
    values,
    write_parquet,
)

# Covers Wednesday 1 to Friday 3 January 2025. Friday has no FX rate yet.
TRANSACTIONS = [
    {"nameorig": "Cgone", "isfraud": "1"},
    {"amount": "4"},
    {"step": "25", "amount": "7"},
    {"step": "49", "amount": "2", "isflaggedfraud": "1"},
]


def rebuild(lake, build_id, checks=(), raw=None):
    sources = load_bronze_sources(
        lake, make_input_df(lake.spark, "txn_types", [{"txn_type": "PAYMENT"}])
    )
    return publish_build(
        build_id,
        sources if raw is None else {**sources, BRONZE: raw},
        lake,
        DEVELOPMENT,
        checks,
    )


def read_published_tables(lake):
    return {
        table.name: sorted(collect_tuples(lake[table].read()), key=repr)
        for table in tables.ALL_TABLES
    }


def get_reported_losses(lake):
    """Return the EUR loss shown in the risk and finance KPI reports."""
    reports = [
        REPORTS[f"{role}-kpis"](Request(lake, role)) for role in ("risk", "finance")
    ]
    return [
        next(value for name, value in report.first().asDict().items() if "lost" in name)
        for report in reports
    ]


def list_stored_files(lake):
    return set(Path(lake.root).rglob("*.parquet"))


@pytest.fixture(scope="module")
def first_build(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    bootstrap_transactions(make_raw_df(spark, *TRANSACTIONS), lake, DEVELOPMENT)
    bootstrap_rates(
        make_raw_rates_df(
            spark, dict.fromkeys(["2024-12-31", "2025-01-02"], '{"USD": 2}')
        ),
        lake,
    )
    rebuild(lake, "first")
    return lake


@pytest.fixture
def site(spark, tmp_path, first_build):
    deployment = FakeDeployment(spark, tmp_path)
    copytree(first_build.root, deployment.lake.root)
    return deployment


def test_failed_check_or_write_keeps_last_good_build_published(site, monkeypatch):
    tables_before = read_published_tables(site.lake)
    unknown_type_df = make_raw_df(
        site.lake.spark, {"txn_type": "GIFT", "amount": "500", "isfraud": "1"}
    )
    assert rebuild(site.lake, "blocked", gold_checks(), unknown_type_df).failures
    failed_checks_df = (
        site.lake[CHECK_RESULTS].read().filter("status = 'fail' and run_id = 'blocked'")
    )
    assert values(failed_checks_df, "unique_id") == [
        "check.tallylake.gold.fact_transactions.relationship.txn_type"
    ]
    assert get_reported_losses(site.lake) == [10, 10]

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(
            gold,
            "daily_fraud",
            lambda fact: fact.selectExpr("int(raise_error('made-up crash')) txn_count"),
        )
        rebuild(site.lake, "dead", raw=unknown_type_df)
    assert (
        read_published_tables(site.lake) == tables_before
        and site.lake.served_build() == "first"
    )

    pinned_lake = site.lake.pinned()
    rebuild(site.lake, "second", raw=unknown_type_df)
    assert (
        get_reported_losses(pinned_lake),
        get_reported_losses(site.lake),
        site.lake.served_build(),
    ) == ([10, 10], [500, 500], "second")


def test_risk_and_finance_report_same_loss_after_refresh(site, tmp_path):
    late_records = make_raw_records(
        [{"source_sha256": "f2", "amount": "70", "isfraud": "1", "nameorig": "Cnew"}]
    )
    assert (
        site.command(
            "refresh",
            write_parquet(tmp_path / "batch", "raw_transactions", late_records),
            "--batch-no",
            1,
        )
        == 0
    )
    assert get_reported_losses(site.lake) == [80, 80]
    review_df = REPORTS["review-list"](
        Request(site.lake, "risk", review_date=date(2025, 1, 2))
    )
    assert values(review_df, "sender_customer_id") == ["Cnew", "Cgone"]


def test_late_labels_update_reports_on_retry_and_persist_after_rebuild(
    site, tmp_path, monkeypatch
):
    label_updates = [
        dict(
            label_id=row,
            source_sha256="f1",
            source_row=row,
            is_fraud=row == 3,
            labeled_at=at("2025-02-01"),
        )
        for row in (1, 3)
    ]
    merge_args = [
        "merge-labels",
        write_parquet(tmp_path / "labels", "label_updates", label_updates),
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "_rewrite_reports", lambda *_: 1 / 0)
        site.command(*merge_args)
    assert site.command(*merge_args) == 0

    assert get_reported_losses(site.lake) == [7, 7]
    daily_df = REPORTS["daily-fraud"](
        Request(site.lake, "finance", as_of=date(2025, 3, 3))
    )
    assert collect_tuples(daily_df, "fraud_count", "is_provisional") == [
        (0, False),
        (1, True),
        (0, True),
    ]
    restated_tables = read_published_tables(site.lake)
    rebuild(site.lake, "second")
    assert read_published_tables(site.lake) == restated_tables


def test_retention_purge_removes_rows_before_cutoff_date(spark, small_dir):
    table_stats = {
        name: stats
        for name, *stats in collect_tuples(queries.retention_purge(spark, small_dir))
    }
    retention_filter = "filter (event_date >= '2025-01-15' or event_date is null)"
    aggregates = (
        f"count(*), count(*) {retention_filter}, sum(amount_eur) {retention_filter}"
    )
    (fact_stats,) = collect_tuples(
        select_from(small_dir, "fact_transactions", aggregates)
    )
    assert len(table_stats) == 12 and table_stats["bronze.transactions"] == [
        *fact_stats[:2],
        None,
    ]
    assert (
        table_stats["gold.fact_transactions"] == list(fact_stats)
        and table_stats["gold.agg_daily_by_type"][2] == fact_stats[2]
    )
