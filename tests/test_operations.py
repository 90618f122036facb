"""Test the run log, alerts and monitors."""

from datetime import timedelta

import pytest

from tallylake.operations import history, monitors
from tallylake.sources.inputs import load
from tests.support import (
    at,
    list_data_files,
    make_input_df,
    make_silver_df,
    collect_tuples,
    values,
)


def make_run_log_df(spark, *overrides):
    defaults = {
        "run_id": "r1",
        "job_name": "job",
        "env": "prod",
        "step": "pipeline",
        "status": "success",
        "started_at": at("2025-01-01T06:00"),
        "finished_at": at("2025-01-01T07:00"),
    }
    return make_input_df(
        spark, "run_log", [defaults | override for override in overrides]
    )


def test_close_runs_is_append_only_and_idempotent(lake):
    history.append_to_log(
        make_run_log_df(lake.spark, {"step": "fx_rates_to_bronze"}), lake
    )
    files_before = list_data_files(lake[history.RUN_LOG])
    closed_df = history.close_runs(lake)
    assert collect_tuples(closed_df, "status", "duration_s", "message") == [
        ("failed", 3600.0, "stopped at fx_rates_to_bronze")
    ]
    assert history.close_runs(lake).isEmpty()
    assert lake[history.RUN_LOG].read().count() == 2 and files_before < list_data_files(
        lake[history.RUN_LOG]
    )


def test_nothing_is_logged_if_a_required_value_is_missing(lake):
    with pytest.raises(ValueError, match="run r2 has no status"):
        history.append_to_log(
            make_run_log_df(lake.spark, {}, {"run_id": "r2", "status": None}), lake
        )
    assert not lake[history.RUN_LOG].exists()


def test_run_history_can_include_steps_and_filter_by_run_id(spark):
    log_df = make_run_log_df(spark, {}, {"step": "model_build"}, {"run_id": "r2"})
    assert values(history.recent_runs(log_df, limit=1), "run_id") == ["r2"]
    recent_df = history.recent_runs(log_df, limit=2, with_steps=True)
    assert collect_tuples(recent_df, "run_id", "step") == [
        ("r2", "pipeline"),
        ("r1", "model_build"),
    ]
    assert history.run_steps(log_df).isEmpty()
    assert values(history.run_steps(log_df, "r1"), "step") == ["model_build"]


def test_load_deadline_is_configurable_and_inclusive(spark):
    log_df = make_run_log_df(spark, {})
    assert monitors.late_loads(log_df, deadline=timedelta(hours=7)).isEmpty()
    assert values(
        monitors.late_loads(log_df, deadline=timedelta(hours=7, microseconds=-1)),
        "reason",
    ) == ["late"]


def test_volume_monitor_window_and_thresholds_are_configurable(spark):
    counts = [4, 4, 5, 7, 0, 1]
    silver_df = make_silver_df(
        spark,
        *(
            {"step": str(day * 24 + 1)}
            for day, count in enumerate(counts)
            for _ in range(count)
        )
    )
    daily_df = monitors.volume_anomalies(silver_df, days=1, low=1.0, high=1.25).orderBy(
        "event_date"
    )
    assert values(daily_df, "verdict") == [
        "unknown",
        "normal",
        "normal",
        "high",
        "low",
        "high",
    ]
