"""End-to-end tests for the daily run and other jobs that write to the warehouse, from the CLI to the stored tables."""

from datetime import date

import pytest

from tallylake.cli import SALT_ENV_VAR
from tallylake.ingest.transactions import BRONZE
from tallylake.operations.history import CHECK_RESULTS, RUN_LOG
from tallylake.operations.monitors import daily_digest
from tallylake.plans import build, queries
from tallylake.plans.refresh import get_latest_refreshes, refresh_days
from tallylake.settings import DEVELOPMENT
from tallylake.warehouse import silver, tables
from tests.installation import FakeDeployment
from tests.support import (
    assert_same_rows,
    make_csv_line,
    list_data_files,
    make_input_df,
    make_raw_rates_df,
    make_raw_df,
    select_from,
    sha256,
    collect_tuples,
    values,
)

STEPS = ["transactions_to_bronze", "fx_rates_to_bronze", "model_build", "pipeline"]


@pytest.fixture
def site(spark, tmp_path):
    return FakeDeployment(spark, tmp_path)


def test_invalid_data_preserves_reports_from_last_successful_run(site):
    site.land_rates()
    site.land("good.csv", make_csv_line())
    assert site.run() == 0
    published_files = list_data_files(site.lake[tables.DAILY_BY_TYPE])

    site.land("negative.csv", make_csv_line(amount="-1"))
    assert site.run() == 1
    skipped_df = (
        site.lake[CHECK_RESULTS]
        .read()
        .filter("status = 'skipped' and unique_id like 'model%'")
    )
    report_tables = [
        tables.DAILY_BY_TYPE,
        tables.DAILY_FRAUD,
        tables.RULE_PERFORMANCE,
        tables.SUSPICIOUS,
    ]
    downstream_tables = [tables.DIM_DATE, tables.FACT, *report_tables]
    assert set(values(skipped_df, "unique_id")) == {
        f"model.tallylake.{table.name}" for table in downstream_tables
    }
    assert "amount_not_negative" in site.log("error_message")[-1][0]

    site.land("unreadable.csv", make_csv_line(oldbalancedest=""))
    assert site.run() == 1
    assert "unreadable.csv, row 1: oldbalancedest" in site.log("error_message")[-1][0]
    assert site.lake[tables.TRANSACTIONS].read().count() == 1
    assert list_data_files(site.lake[tables.DAILY_BY_TYPE]) == published_files


def test_header_only_file_fails_every_run(site):
    assert site.run() == 1
    site.land("bare.csv")
    assert [site.run(), site.run()] == [1, 1]
    errors = [
        error for step, error in site.log("step", "error_message") if step != "pipeline"
    ]
    assert "No files have landed" in errors[0] and all(
        "bare.csv: no data rows" in error for error in errors[1:]
    )


def test_production_requires_salt_env_var(spark, tmp_path, monkeypatch):
    deployment = FakeDeployment(spark, tmp_path, "prod")
    deployment.land("a.csv", make_csv_line())
    monkeypatch.delenv(SALT_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match="2"):
        deployment.run()

    # Dummy salt, not a real secret.
    monkeypatch.setenv(SALT_ENV_VAR, "made-up+salt")
    assert deployment.command("load-transactions", tmp_path / "landing") == 0
    assert (
        deployment.command(
            "build", "--unchecked", "--txn-types", tmp_path / "types.csv"
        )
        == 0
    )
    assert collect_tuples(deployment.lake[tables.CUSTOMER_MAP].read()) == [
        (sha256("made-up+saltC1"), "C1")
    ]


def test_each_environment_processes_only_its_own_files(spark, small_dir):
    log_entries = collect_tuples(
        queries.daily_run(spark, small_dir), "env", "step", "status", "rows_out"
    )
    step_results = {(env, step): result for env, step, *result in log_entries}
    rows_per_file = dict(
        collect_tuples(
            select_from(small_dir, "ingest_file_manifests", "source_sha256, total_rows")
        )
    )
    landed_files = collect_tuples(
        select_from(small_dir, "landed_files", "distinct env, source_sha256")
    )
    prod_row_count = sum(
        rows_per_file[checksum] for env, checksum in landed_files if env == "prod"
    )
    rate_dates = [
        day
        for (day,) in collect_tuples(
            select_from(small_dir, "ingest_rate_responses", "rate_date")
        )
    ]

    expected_counts = [
        prod_row_count,
        sum(day <= date(2025, 1, 31) for day in rate_dates),
        None,
        None,
    ]
    assert [step_results["prod", step] for step in STEPS] == [
        ["success", count] for count in expected_counts
    ]
    assert {
        step: result for (env, step), result in step_results.items() if env == "dev"
    } == {
        STEPS[0]: ["failed", None],
        "pipeline": ["failed", None],
    }


@pytest.mark.parametrize("well_filled, silver_files", [(1, 3), (2, 1)])
def test_build_compacts_small_bronze_files_without_shuffling_large_ones(
    site, monkeypatch, well_filled, silver_files
):
    monkeypatch.setattr(build, "_WELL_FILLED_FOLDER", well_filled)
    for amount in "123":
        site.land(f"{amount}.csv", make_csv_line(amount=amount))
    assert site.command("load-transactions", site.folder / "landing") == 0
    sources = build.load_bronze_sources(
        site.lake, make_input_df(site.lake.spark, "txn_types", [])
    )
    build_result = build.build_tables(
        sources, site.lake, DEVELOPMENT, only=[tables.TRANSACTIONS]
    )
    assert sorted(values(build_result.tables[tables.TRANSACTIONS], "amount_eur")) == [
        1,
        2,
        3,
    ]
    assert len(list_data_files(site.lake[tables.TRANSACTIONS])) == silver_files


def test_refresh_writes_only_date_partitions_in_batch(lake):
    fx_rates_df = silver.fx_rates(
        make_raw_rates_df(lake.spark, {"2025-01-01": '{"USD": 2}'}), DEVELOPMENT
    )
    raw_df = make_raw_df(lake.spark, {}, {"step": "25"}, {"step": "26"})
    refresh_days(raw_df.filter("source_row < 3"), fx_rates_df, lake, DEVELOPMENT, 1)
    fact_files = list_data_files(lake[tables.FACT])
    report_files = list_data_files(lake[tables.DAILY_BY_TYPE])

    assert refresh_days(
        raw_df.filter("source_row = 3"), fx_rates_df, lake, DEVELOPMENT, 2
    ) == [date(2025, 1, 2)]
    report_df = (
        lake[tables.DAILY_BY_TYPE].read().join(get_latest_refreshes(lake), "event_date")
    )
    assert_same_rows(report_df.select("txn_count", "refreshed_by"), [(1, 1), (2, 2)])
    assert fact_files < list_data_files(lake[tables.FACT])
    assert all(
        "2025-01-02" in path for path in list_data_files(lake[tables.FACT]) - fact_files
    )
    unchanged_files = report_files & list_data_files(lake[tables.DAILY_BY_TYPE])
    assert unchanged_files == {path for path in report_files if "2025-01-01" in path}
