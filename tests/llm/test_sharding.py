"""Tests for shard lookup table balance and stability, and for shard write/read round trips."""

import re
import zlib
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from tallylake.llm import queries, sharding
from tallylake.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, make_df, with_extra_columns, write_corpus
from tests.support import assert_same_rows, read_input, collect_tuples


def test_slots_are_assigned_round_robin_in_preference_order(monkeypatch):
    preferences = [[3, 0, 4, 1, 5, 2, 6], [0, 2, 4, 6, 1, 3, 5], [3, 4, 5, 6, 0, 1, 2]]
    monkeypatch.setattr(
        sharding, "_preferences", lambda shard, _slots: iter(preferences[shard])
    )
    assert build_lookup_table(range(3), slots=7) == [1, 0, 1, 0, 2, 2, 0]


def test_slot_counts_per_shard_differ_by_at_most_one():
    assert set(Counter(build_lookup_table(range(100))).values()) == {655, 656}


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_lookup_table(range(50))
    after = build_lookup_table(set(range(50)) - {7})
    assert sum(old not in (7, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, slots",
    [(range(2), 9), (range(2), 1), ([], 7), (range(8), 7), ([0], 15_485_863)],
)
def test_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_edge_case_rows_round_trip_and_equal_keys_are_colocated(spark, tmp_path):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "again"),
        (3, "again"),
        (None, "a"),
        (None, "b"),
    ]
    df = with_extra_columns(
        make_df(spark, "doc_id long, text string", records), "Shard", "slot", "_slot"
    )
    sharded_df = assign_shards(df, "doc_id", [4, 5, 6], slots=101)
    stored_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert_same_rows(
        stored_df.select("doc_id", "text", "_slot"),
        [(*record, "clutter") for record in records],
    )
    assignments = set(collect_tuples(stored_df, "doc_id", "slot", "shard"))
    assert len(assignments) == len(EDGE_CASE_TEXTS) + 1
    assert all(
        build_lookup_table([4, 5, 6], 101)[slot] == shard
        for _, slot, shard in assignments
    )
    with pytest.raises(AnalysisException):
        write_shards(sharded_df, str(tmp_path / "shards"))


def test_shard_assignment_is_balanced_without_shuffle_or_udf(
    spark, as_on_a_cluster, capsys
):
    sharded_df = assign_shards(spark.range(80_000), "id", range(8))
    sharded_df.explain()
    assert not re.search("hashpartitioning|Python|Arrow|RDD", capsys.readouterr().out)
    assert all(
        9_500 < count < 10_500
        for _, count in collect_tuples(sharded_df.groupBy("shard").count())
    )


def test_each_document_is_written_once_with_matching_checksum(spark, small_dir):
    expected = [
        (row["doc_id"], zlib.crc32(row["text"].encode()))
        for row in read_input(small_dir, "documents")
    ]
    assert_same_rows(
        queries.document_shards(spark, small_dir).select("doc_id", "text_crc32"),
        expected,
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.document_shards(spark, write_corpus(tmp_path)).isEmpty()
