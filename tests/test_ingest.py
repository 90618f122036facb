"""Tests for ingesting transaction files and FX rates. All files are synthetic, and some are deliberately malformed."""

import csv
import gzip
import io
import json
import os
import re
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tallylake.ingest import queries
from tallylake.ingest.rates import BRONZE_RATES, load_rates
from tallylake.ingest.transactions import (
    BRONZE,
    REJECTED_FILES,
    IncompleteLoad,
    discover_landed_files,
    load_files,
    read_committed_rows,
    read_manifests,
    write_rows,
)
from tallylake.operators import skew
from tallylake.settings import DEVELOPMENT
from tallylake.sources.inputs import SOURCE_COLUMNS
from tallylake.sources.lake import Table
from tallylake.sources.landing import Landing
from tests.support import (
    HEADER,
    assert_same_rows,
    at,
    make_csv_line,
    list_data_files,
    make_input_df,
    read_input,
    sha256,
    spark_settings,
    collect_tuples,
    values,
)

TWO_DAY_CSV = "\n".join(
    [
        HEADER,
        make_csv_line(step="24"),
        make_csv_line(step="24"),
        make_csv_line(step="25"),
    ]
)
SAME_DAY_CSV = "\n".join([HEADER, make_csv_line(amount="7")])


def land(lake, landing_dir, files):
    """Write files with increasing modification times and return a `Landing` with the directory's file checksums."""
    landing_dir.mkdir(exist_ok=True)
    for mtime_offset, (name, text) in enumerate(files.items()):
        (landing_dir / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
        os.utime(landing_dir / name, (1_000 + mtime_offset, 1_000 + mtime_offset))
    return Landing.at(lake.spark, [str(landing_dir)])


def expected_bronze(landed_files):
    """Build the expected bronze rows by parsing valid files with Python's CSV reader, deduplicating files by checksum."""
    rows, seen_checksums = [], set()
    for file in sorted(
        landed_files, key=lambda file: (file["landed_at"], file["file_name"])
    ):
        checksum = sha256(file["csv_text"])
        reader = csv.reader(io.StringIO(file["csv_text"].removeprefix("\ufeff")))
        header, *lines = [line for line in reader if line] or [[]]
        if (
            checksum in seen_checksums
            or not set(header) >= set(SOURCE_COLUMNS)
            or any(len(line) != len(header) for line in lines)
        ):
            continue
        seen_checksums.add(checksum)
        records = [dict(zip(header, line)) for line in lines]
        if all(
            re.fullmatch(r" *[+-]?[0-9]{1,6} *", record["step"]) for record in records
        ):
            for row_number, record in enumerate(records, 1):
                event_date = date(2025, 1, 1) + timedelta(
                    days=(int(record["step"]) - 1) // 24
                )
                rows.append(
                    (
                        checksum,
                        row_number,
                        *(record[name] for name in SOURCE_COLUMNS),
                        file["file_name"],
                        event_date,
                    )
                )
    return rows


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_bronze_preserves_raw_values_from_all_valid_files(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    bronze_df = queries.ingest_transaction_files(spark, data_dir)
    assert_same_rows(
        bronze_df.drop("ingested_at"),
        expected_bronze(read_input(data_dir, "landing_files")),
    )
    assert len(set(values(bronze_df, "ingested_at"))) <= 1


def test_row_numbers_follow_file_order_across_input_splits(
    lake, tmp_path, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    lines = [
        make_csv_line(amount=str(row_number), step=str(row_number % 50))
        + "\r\n" * (row_number % 3)
        for row_number in range(1, 3_001)
    ]
    csv_text = "\n" * 9_000 + "\r\n".join([HEADER, *lines])
    with spark_settings(lake.spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        load_files(
            land(lake, tmp_path / "in", {"large.csv": csv_text}), lake, DEVELOPMENT
        )
    assert_same_rows(
        read_committed_rows(lake).select("source_row", "amount"),
        [(row_number, str(row_number)) for row_number in range(1, 3_001)],
    )


def test_load_preserves_file_names_and_keeps_oldest_duplicate(lake, tmp_path):
    files = {
        "z ü[1]+100%.csv": TWO_DAY_CSV,
        "a copy.csv": TWO_DAY_CSV,
        "packed.csv.gz": SAME_DAY_CSV,
        "bare.csv": HEADER,
    }
    report_df = load_files(land(lake, tmp_path / "in box", files), lake, DEVELOPMENT)
    assert_same_rows(
        report_df.select("file_name", "status", "source_file", "total_rows"),
        [
            ("z ü[1]+100%.csv", "loaded", "z ü[1]+100%.csv", 3),
            ("a copy.csv", "skipped", "z ü[1]+100%.csv", 3),
            ("packed.csv.gz", "loaded", "packed.csv.gz", 1),
            ("bare.csv", "empty", "bare.csv", 0),
        ],
    )
    bronze_files = sorted(list_data_files(lake[BRONZE]))
    assert [path.split("/")[0] for path in bronze_files] == [
        f"event_date=2025-01-0{day}" for day in (1, 1, 2)
    ]
    assert (
        pq.read_metadata(f"{lake[BRONZE].path}/{bronze_files[0]}")
        .row_group(0)
        .column(0)
        .compression
        == "ZSTD"
    )


def test_malformed_files_are_rejected_and_recorded_once_with_reason(lake, tmp_path):
    files = {
        "nothing.csv": "",
        "narrow.csv": TWO_DAY_CSV.replace("amount,", "sum,"),
        "cut.csv": TWO_DAY_CSV + "\n26,PAY",
        "step.csv": "\n".join([HEADER, make_csv_line(step="one"), make_csv_line()]),
    }
    expected_reasons = [
        ("nothing.csv", "the file has no header"),
        ("narrow.csv", "the header lacks amount"),
        ("cut.csv", "row 4: the number of fields differs from the header's"),
        ("step.csv", "row 1: step is not a whole number"),
    ]
    landing = land(lake, tmp_path / "in", files)
    for _ in range(2):
        assert_same_rows(
            load_files(landing, lake, DEVELOPMENT).select("file_name", "reason"),
            expected_reasons,
        )
    assert_same_rows(
        lake[REJECTED_FILES].read().select("source_file", "defect"), expected_reasons
    )
    assert lake[BRONZE].read().isEmpty() and read_manifests(lake).isEmpty()


def test_reload_is_idempotent_and_forced_reload_affects_only_given_file(lake, tmp_path):
    landing = land(
        lake, tmp_path / "both", {"a.csv": TWO_DAY_CSV, "b.csv": SAME_DAY_CSV}
    )
    load_files(landing, lake, DEVELOPMENT)
    initial_files = list_data_files(lake[BRONZE])
    assert values(load_files(landing, lake, DEVELOPMENT), "status") == [
        "skipped",
        "skipped",
    ]
    assert list_data_files(lake[BRONZE]) == initial_files

    load_files(
        land(lake, tmp_path / "one", {"a.csv": TWO_DAY_CSV}),
        lake,
        DEVELOPMENT,
        force=True,
    )
    assert (
        initial_files < list_data_files(lake[BRONZE])
        and read_manifests(lake).count() == 2
    )
    assert values(read_committed_rows(lake).orderBy("ingested_at"), "source_file") == [
        "b.csv",
        "a.csv",
        "a.csv",
        "a.csv",
    ]


def test_load_creates_one_partition_per_day_regardless_of_file_count(lake, tmp_path):
    files = {
        f"{index}.csv": f"{TWO_DAY_CSV}\n{make_csv_line(amount=str(index))}"
        for index in range(20)
    }
    load_files(land(lake, tmp_path / "in", files), lake, DEVELOPMENT)
    assert len({path.rpartition("/")[0] for path in list_data_files(lake[BRONZE])}) == 2


def test_hidden_files_are_ignored_and_reported(lake, tmp_path):
    files = {
        "a.csv": SAME_DAY_CSV,
        "_export.csv": TWO_DAY_CSV,
        ".partial": TWO_DAY_CSV,
        "_SUCCESS": "",
        "nothing.txt": "",
    }
    report_df = load_files(land(lake, tmp_path / "in", files), lake, DEVELOPMENT)
    expected_statuses = {
        "a.csv": "loaded",
        "_export.csv": "passed_over",
        ".partial": "passed_over",
        "nothing.txt": "broken",
    }
    assert dict(collect_tuples(report_df, "file_name", "status")) == expected_statuses
    glob_report_df = load_files(
        Landing.at(lake.spark, [f"{tmp_path}/{{in,out}}/*.csv"]), lake, DEVELOPMENT
    )
    assert dict(collect_tuples(glob_report_df, "file_name", "status")) == {
        "a.csv": "skipped",
        "_export.csv": "passed_over",
    }


def test_checksums_are_computed_only_for_new_and_changed_files(lake, tmp_path):
    def land_and_get_checksums(files):
        land(lake, tmp_path / "in", files)
        return dict(
            collect_tuples(
                discover_landed_files([str(tmp_path / "in")], lake).files,
                "file_name",
                "source_sha256",
            )
        )

    land_and_get_checksums({"a.csv": "one", "b.csv": "two"})
    # The size and mtime of a.csv are unchanged, so getting its cached checksum back shows that it was not reread.
    assert land_and_get_checksums({"a.csv": "ONE", "b.csv": "longer"}) == {
        "a.csv": sha256("one"),
        "b.csv": sha256("longer"),
    }


def test_rows_without_manifest_stay_uncommitted_until_load_is_retried(lake, tmp_path):
    load_files(land(lake, tmp_path / "in", {"b.csv": SAME_DAY_CSV}), lake, DEVELOPMENT)
    landing = land(lake, tmp_path / "in", {"a.csv": TWO_DAY_CSV})
    write_rows(landing, lake, DEVELOPMENT)
    assert lake[BRONZE].read().count() == 4 and read_committed_rows(lake).count() == 1
    load_files(landing, lake, DEVELOPMENT)
    assert read_committed_rows(lake).count() == 4


def test_missing_rows_are_detected_and_restored_by_forced_reload(lake, tmp_path):
    landing = land(lake, tmp_path / "in", {"a.csv": TWO_DAY_CSV})
    load_files(landing, lake, DEVELOPMENT)
    lake[BRONZE].replace_partitions(lake[BRONZE].read().filter("source_row = 1"))
    with pytest.raises(IncompleteLoad, match="a.csv has 3 rows but bronze holds 2"):
        read_committed_rows(lake)
    load_files(landing, lake, DEVELOPMENT, force=True)
    assert read_committed_rows(lake).count() == 3


def test_file_modified_after_discovery_is_not_loaded_with_stale_checksum(
    lake, tmp_path
):
    landing = land(lake, tmp_path / "in", {"a.csv": SAME_DAY_CSV})
    (tmp_path / "in" / "a.csv").write_text(TWO_DAY_CSV)
    with pytest.raises(Exception, match="a.csv has changed or gone"):
        load_files(landing, lake, DEVELOPMENT)
    assert not lake[BRONZE].exists() and read_manifests(lake).isEmpty()


def make_rate_responses_df(spark, rates_by_date):
    response = {
        "response_id": 1,
        "fetched_at": at("2025-01-10"),
        "start_date": date(2024, 12, 1),
        "end_date": date(2025, 1, 9),
        "http_status": 200,
        "payload": json.dumps({"base": "EUR", "rates": rates_by_date}),
    }
    return make_input_df(spark, "rate_responses", [response])


def test_rates_are_stored_with_all_currencies_and_sorted_keys(lake):
    load_rates(
        make_rate_responses_df(
            lake.spark, {"2025-01-02": {"USD": 1.25, "CHF": 0.5, "GBP": None}}
        ),
        lake,
        DEVELOPMENT,
    )
    assert values(lake[BRONZE_RATES].read(), "rates_json") == [
        '{"CHF":0.5,"GBP":null,"USD":1.25}'
    ]


def test_rate_load_retry_fills_gap_after_partial_write(lake, monkeypatch):
    def write_last_date_then_fail(table, df):
        original_replace_partitions(table, df.filter("rate_date = '2025-01-03'"))
        raise OSError("made-up crash")

    responses_df = make_rate_responses_df(
        lake.spark, {"2025-01-02": {"USD": 1}, "2025-01-03": {"USD": 1}}
    )
    original_replace_partitions = Table.replace_partitions
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace_partitions", write_last_date_then_fail)
        load_rates(responses_df, lake, DEVELOPMENT)
    load_rates(responses_df, lake, DEVELOPMENT)
    assert lake[BRONZE_RATES].read().count() == 2


def test_rate_load_is_incremental_and_backfill_overwrites_only_requested_dates(lake):
    rate_dates = [date(2024, 12, 22), date(2025, 1, 2), date(2025, 1, 3)]
    old_df, new_df = (
        make_rate_responses_df(
            lake.spark, {str(day): {"USD": rate} for day in rate_dates}
        )
        for rate in (1, 2)
    )
    assert load_rates(old_df, lake, DEVELOPMENT, end=rate_dates[1]) == [rate_dates[1]]
    assert load_rates(old_df, lake, DEVELOPMENT, end=rate_dates[2]) == [rate_dates[2]]
    initial_files = list_data_files(lake[BRONZE_RATES])
    assert load_rates(new_df, lake, DEVELOPMENT, end=rate_dates[2]) == []
    assert load_rates(
        new_df, lake, DEVELOPMENT, start=rate_dates[1], end=rate_dates[1]
    ) == [rate_dates[1]]
    assert sorted(
        collect_tuples(lake[BRONZE_RATES].read(), "rate_date", "rates_json")
    ) == [
        (rate_dates[1], '{"USD":2}'),
        (rate_dates[2], '{"USD":1}'),
    ]
    assert initial_files & list_data_files(lake[BRONZE_RATES]) == {
        path for path in initial_files if str(rate_dates[2]) in path
    }
