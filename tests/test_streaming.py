"""Test that streaming jobs match batch results with out-of-order rows and every micro-batch replayed."""

import random
from pathlib import Path

import pytest

from tallylake.customers.changes import (
    CUSTOMERS,
    RECENT_CHANGES,
    get_current_customers,
    merge_changes,
)
from tallylake.settings import DEVELOPMENT
from tallylake.sources.lake import Table
from tallylake.streaming.feeds import run_available_now, read_feed
from tallylake.streaming.jobs import JOBS
from tallylake.warehouse.queries import silver_fx_rates
from tallylake.warehouse.tables import FX_RATES
from tests.support import (
    at,
    list_data_files,
    make_input_df,
    collect_tuples,
    values,
    write_parquet,
)


def feed_and_run_job(job_name, lake, **records):
    """Add a file to each input feed, then resume the job from its checkpoint and process all available data."""
    job, feeds = JOBS[job_name], []
    for name in job.inputs:
        feed_dir = Path(lake.root).with_name(name)
        write_parquet(
            feed_dir / f"{len(list(feed_dir.glob('*')))}.parquet",
            name,
            records.get(name, []),
        )
        feeds.append(read_feed(lake.spark, str(feed_dir), name))
    run_available_now(job.writer(*feeds, lake, DEVELOPMENT))


def delete_last_commit(lake):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = Path(lake.root, "progress").glob("*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def make_payment(payment_id, event_time):
    return {
        "payment_id": payment_id,
        "event_ts": at(event_time),
        "customer_id": "C1",
        "status": "approved",
    }


@pytest.mark.parametrize(
    "job_name, recomputed",
    [("merchant-hours", 1), ("card-velocity", 2), ("settlement-matches", 1)],
)
def test_late_payment_recomputes_only_affected_rows(
    lake, monkeypatch, job_name, recomputed
):
    feed_and_run_job(
        job_name,
        lake,
        card_payments=[make_payment(i, f"2025-01-01T1{i % 4}:00") for i in range(20)],
    )
    upsert_row_counts = []
    monkeypatch.setattr(
        Table, "upsert", lambda _table, df, _keys: upsert_row_counts.append(df.count())
    )
    feed_and_run_job(
        job_name, lake, card_payments=[make_payment(20, "2025-01-01T10:01")]
    )
    assert upsert_row_counts == [recomputed]


def test_small_cdc_batch_skips_base_table_rewrite_and_replay_writes_no_files(lake):
    def merge_and_list_files(lsn, customer_numbers):
        changes = [
            dict(lsn=lsn, op="u", committed_at=at("2025-01-02"), customer_id=f"C{n}")
            for n in customer_numbers
        ]
        merge_changes(
            make_input_df(lake.spark, "customer_changes", changes), lake, DEVELOPMENT
        )
        return list_data_files(lake[CUSTOMERS]), list_data_files(lake[RECENT_CHANGES])

    (base_files, _), files_after_update = merge_and_list_files(
        1, range(20)
    ), merge_and_list_files(3, range(2))
    assert files_after_update[
        0
    ] == base_files and files_after_update == merge_and_list_files(
        3, range(2)
    ) == merge_and_list_files(
        2, range(2)
    )
    assert sorted(values(get_current_customers(lake), "last_lsn")) == [1] * 18 + [3] * 2
    assert (
        merge_and_list_files(2, range(9))[0] != base_files
        and lake[RECENT_CHANGES].read().isEmpty()
    )
    assert (
        sorted(values(get_current_customers(lake), "last_lsn"))
        == [1] * 11 + [2] * 7 + [3] * 2
    )


def test_late_update_does_not_restore_deleted_customer(lake):
    delete = {
        "lsn": 2,
        "op": "d",
        "committed_at": at("2025-01-02"),
        "customer_id": "C1",
    }
    # The email address is synthetic.
    update = delete | {
        "lsn": 1,
        "op": "u",
        "row_after": {"segment": "retail", "email": "someone@example.com"},
    }
    feed_and_run_job("customers", lake, customer_changes=[delete])
    feed_and_run_job("customers", lake, customer_changes=[update])
    assert get_current_customers(lake).isEmpty()
    assert not {"C1", "retail", "someone@example.com"} & set(
        *collect_tuples(lake[CUSTOMERS].read())
    )
