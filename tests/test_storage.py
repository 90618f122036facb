"""Test lake tables, scratch space and CSV exports."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tallylake.sources.csv_exports import export_csv
from tallylake.sources.filesystem import Location
from tallylake.sources.inputs import from_records
from tallylake.sources.lake import Lake, Table, TableSpec
from tallylake.sources.scratch import (
    new_scratch_folder,
    remove_scratch_path,
    stage,
    make_rolling_stage,
    tidy_scratch,
)
from tests.support import assert_same_rows, list_data_files

NOTES = TableSpec("test.notes", "id int, day date, version int", partition_by=("day",))
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def notes(lake, *rows):
    return from_records(
        lake.spark,
        [dict(zip(("id", "day", "version"), row)) for row in rows],
        NOTES.columns,
    )


def test_unwritten_table_reads_as_empty(lake):
    assert (
        lake[NOTES].read().columns == ["id", "day", "version"]
        and lake[NOTES].read().isEmpty()
    )


def test_replace_drops_partitions_absent_from_new_data(lake):
    lake[NOTES].replace(notes(lake, (1, MONDAY, 1)))
    assert_same_rows(
        lake[NOTES].replace(notes(lake, (2, TUESDAY, 1))), [(2, TUESDAY, 1)]
    )


def test_replace_is_atomic_on_failure(lake, monkeypatch):
    def truncate_table_and_fail(table, *_):
        notes(lake).write.mode("overwrite").parquet(table.path)
        raise OSError("made-up crash")

    table = lake[NOTES]
    failing_df = lake.spark.range(1).selectExpr(
        "int(raise_error('made-up crash')) as id"
    )
    table.replace(notes(lake, (1, MONDAY, 1)))
    for write in (table.replace, lambda df: table.replace_partition(MONDAY, df)):
        with pytest.raises(Exception, match="made-up crash"):
            write(failing_df)
        assert_same_rows(table.read(), [(1, MONDAY, 1)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_write_whole", truncate_table_and_fail)
        table.replace(notes(lake, (2, TUESDAY, 1)))
    assert_same_rows(table.read(), [(2, TUESDAY, 1)])


def test_upsert_rewrites_only_affected_partitions(lake):
    table = lake[NOTES]
    table.upsert(notes(lake, (1, MONDAY, 1), (2, None, 1), (3, None, 1)), ["id"])
    files_before = list_data_files(table)
    assert table.upsert(notes(lake, (2, None, 2), (4, None, 2)), ["id"]) == [None]
    assert_same_rows(
        table.read(), [(1, MONDAY, 1), (2, None, 2), (3, None, 1), (4, None, 2)]
    )
    assert [name.split("/")[0] for name in files_before & list_data_files(table)] == [
        f"day={MONDAY}"
    ]


def test_upsert_does_not_rewrite_files_for_new_or_unchanged_rows(lake):
    table = lake[NOTES]
    table.upsert(notes(lake, (1, MONDAY, None)), ["id"])
    initial_files = list_data_files(table)
    table.upsert(notes(lake, (2, MONDAY, 1)), ["id"])
    files_after_insert = list_data_files(table)
    table.upsert(notes(lake, (1, MONDAY, None), (2, MONDAY, 1)), ["id"])
    assert initial_files < files_after_insert == list_data_files(table)


def test_partition_can_be_truncated_and_path_traversal_is_rejected(lake):
    lake[NOTES].replace(notes(lake, (1, MONDAY, 1), (2, TUESDAY, 1)))
    assert lake[NOTES].replace_partition(MONDAY, notes(lake)).isEmpty()
    with pytest.raises(ValueError):
        lake[NOTES].read_partitions(["../other"])
    assert_same_rows(lake[NOTES].read(), [(2, TUESDAY, 1)])


def test_merge_can_keep_latest_version_per_key(lake):
    lake[NOTES].merge(
        notes(lake, (1, MONDAY, 5), (2, MONDAY, 5)), ["id"], newest_by=["version"]
    )
    lake[NOTES].merge(
        notes(lake, (1, MONDAY, 4), (2, MONDAY, 6)), ["id"], newest_by=["version"]
    )
    assert_same_rows(lake[NOTES].read(), [(1, MONDAY, 5), (2, MONDAY, 6)])


def test_merge_retry_recovers_rows_after_failed_partition_overwrite(lake, monkeypatch):
    def truncate_partition_and_fail(table, _df, clustered=False):
        notes(lake).drop("day").write.mode("overwrite").parquet(
            f"{table.path}/day={MONDAY}"
        )
        raise OSError("made-up crash")

    lake[NOTES].upsert(notes(lake, (1, MONDAY, 1)), ["id"])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace_partitions", truncate_partition_and_fail)
        lake[NOTES].merge(notes(lake, (2, MONDAY, 1)), ["id"])
    assert lake[NOTES].read().isEmpty()

    lake[NOTES].merge(notes(lake, (2, MONDAY, 1)), ["id"])
    assert_same_rows(lake[NOTES].read(), [(1, MONDAY, 1), (2, MONDAY, 1)])


def test_append_new_deduplicates_by_key_without_rewriting_files(lake):
    lake[NOTES].append_new(
        notes(lake, (1, MONDAY, 1), (1, MONDAY, 1), (None, None, 1)), ["id"]
    )
    files_before = list_data_files(lake[NOTES])
    lake[NOTES].append_new(
        notes(lake, (1, MONDAY, 1), (2, MONDAY, 1), (None, None, 1)), ["id"]
    )
    assert_same_rows(
        lake[NOTES].read(), [(1, MONDAY, 1), (2, MONDAY, 1), (None, None, 1)]
    )
    assert files_before < list_data_files(lake[NOTES])


def test_append_does_not_commit_orphaned_files_from_aborted_append(lake):
    df = notes(lake, (1, MONDAY, 1))
    orphaned_task_dir = (
        f"{lake[NOTES].path}/_temporary/0/task_202501010000_0001_m_000000"
    )
    df.write.partitionBy("day").parquet(orphaned_task_dir)
    lake[NOTES].append_new(df, ["id"])
    assert_same_rows(lake[NOTES].read(), [(1, MONDAY, 1)])


def test_restricted_tables_use_separate_root(spark):
    restricted_spec = TableSpec("pii.names", "name string", restricted=True)
    assert Lake(spark, "/lake")[restricted_spec].path == "/lake/restricted/pii/names"
    assert (
        Lake(spark, "/lake", restricted_root="/vault")[restricted_spec].path
        == "/vault/pii/names"
    )


def make_fake_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_space_uses_configured_checkpoint_dir(tmp_path):
    session = make_fake_session("yarn", {"spark.checkpoint.dir": f"{tmp_path}/shared/"})
    assert new_scratch_folder(session, "rows").startswith(
        f"{tmp_path}/shared/tallylake-"
    )


def test_scratch_cleanup_removes_only_files_created_inside_context(spark):
    retained_df = stage(spark.range(3), "kept")
    with tidy_scratch(spark):
        (temp_file,) = stage(spark.range(3, numPartitions=1), "passing").inputFiles()
    assert retained_df.count() == 3 and not Location(spark, temp_file).exists()


def test_rolling_stage_keeps_only_latest_state_until_cleanup(spark):
    stage_next, state_df, files = (
        make_rolling_stage("state"),
        spark.range(1, numPartitions=1),
        [],
    )
    with tidy_scratch(spark):
        for _ in range(3):
            state_df = stage_next(state_df.selectExpr("id + 1 as id"))
            files += state_df.inputFiles()
        assert_same_rows(state_df, [(3,)])
        assert [Location(spark, file).exists() for file in files] == [
            False,
            False,
            True,
        ]
    assert not Location(spark, files[-1]).exists()


def test_only_scratch_paths_of_current_run_can_be_removed(spark, tmp_path):
    scratch_dir = new_scratch_folder(spark, "rows")
    for path in (
        str(tmp_path),
        f"{scratch_dir}/..",
        f"{scratch_dir}-other",
        scratch_dir.rpartition("/")[0],
    ):
        with pytest.raises(PermissionError):
            remove_scratch_path(spark, path)
    Location(spark, f"{scratch_dir}/part").make_folder()
    remove_scratch_path(spark, f"{scratch_dir}/part")
    assert Location(spark, scratch_dir).names() == []


def test_scratch_space_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(make_fake_session("yarn", {}), "rows")


def test_csv_export_round_trips_values_exactly(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        "\\",
        'a\\"b',
        "#x",
        "a\nb",
        "a\r\nb",
        "Ü😀",
        "\x00",
    ]
    rows = [
        (text, Decimal("-12345678901234567890.01") if text else None) for text in texts
    ]
    df = spark.createDataFrame(rows, "text string, total decimal(28,2)")
    assert_same_rows(export_csv(df, str(tmp_path / "export")), rows)


def test_csv_export_does_not_overwrite_existing_path(lake, tmp_path):
    Path(tmp_path, "keep.txt").write_text("mine")
    with pytest.raises(AnalysisException):
        export_csv(notes(lake, (1, MONDAY, 1)), str(tmp_path))
    assert Path(tmp_path, "keep.txt").read_text() == "mine"
