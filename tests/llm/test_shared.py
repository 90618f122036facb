"""Tests for word hashing and the DataFrame helpers shared across operators."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallylake.llm import frames
from tallylake.llm.words import Words, distinct_per_segment
from tests.llm.support import ascii_lower, documents, make_df, with_extra_columns
from tests.support import assert_same_rows, collect_tuples, values

TEXTS = st.lists(st.text("aAé\x00 \n\t", max_size=60), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = [
        word for text in texts for word in re.findall(r"[^ \n\t]+", ascii_lower(text))
    ]
    hashes = Words.split(pa.array(texts)).hashes().tolist()
    assert len(hashes) == len(words) and len(set(zip(words, hashes))) == len(
        set(words)
    ) == len(set(hashes))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_match_distinct_ngram_counts(texts, size):
    word_lists = [re.findall(r"[^ \n\t]+", ascii_lower(text)) for text in texts]
    ngrams = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for words in word_lists
    ]
    assert np.diff(
        distinct_per_segment(*Words.split(pa.array(texts)).shingles(size))[1]
    ).tolist() == list(map(len, ngrams))


def test_similar_long_words_have_distinct_hashes():
    words = [
        "a" * 40,
        "a" * 41,
        "a" * 39 + "b",
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
    ]
    assert len(set(Words.split(pa.array(words)).hashes())) == len(words)


def test_normalised_words_ignore_case_and_punctuation_and_preserve_offsets():
    words = Words.normalised(pa.array(["«ÉTÉ»—it’s\u00a0HOT!", "été it s hot"]))
    assert words.hashes()[:4].tolist() == words.hashes()[4:].tolist()
    assert words.characters_before(words.starts).tolist() == [1, 6, 9, 11, 0, 4, 7, 9]


def test_slices_cover_batch_in_order():
    texts = pa.array(["a" * 30, "", "b" * 4, "c" * 4, "d" * 4])
    chunks = [
        texts[batch_slice].to_pylist()
        for batch_slice in frames.slices(texts, max_bytes=10)
    ]
    assert len(chunks) > 1 and sum(chunks, []) == texts.to_pylist()


@pytest.mark.parametrize("chosen, rows_per_batch", [(None, 5), ("64m", 10)])
def test_map_texts_uses_small_arrow_batches_unless_configured(
    spark, chosen, rows_per_batch
):
    def count_rows(batches):
        return (pa.record_batch({"size": [len(batch)]}) for batch in batches)

    session = spark.newSession()
    if chosen:
        session.conf.set(frames.BATCH_BYTES_CONF_KEY, chosen)
    texts_df = session.range(10, numPartitions=1).select(
        F.repeat(F.col("id").cast("string"), 1_000_000).alias("text")
    )
    sizes = values(
        frames.map_texts(texts_df, count_rows, "size long", max_bytes=1 << 30), "size"
    )
    assert (max(sizes), sum(sizes)) == (rows_per_batch, 10)


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    assert collect_tuples(
        spark.sql("select cast(x'61ff' as string) as text").select(
            frames.sanitize_text()
        )
    ) == [("a\ufffd",)]


def test_deduplicate_keeps_one_row_per_id_and_preserves_columns(spark):
    df = make_df(
        spark,
        "doc_id long, text string",
        [(1, "a"), (1, "b"), (2, None), (2, None), (3, "c"), (None, "d")],
    )
    deduplicated_df = frames.deduplicate_by_id(with_extra_columns(df))
    assert deduplicated_df.columns == with_extra_columns(df).columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(1, "b"), (2, None), (3, "c")]
    )


@pytest.mark.parametrize("sources", ["abc", "cba", "bca"])
def test_deduplicate_breaks_ties_independently_of_row_order(spark, sources):
    df = make_df(
        spark,
        "doc_id long, text string, source string",
        [(1, "same", source) for source in sources],
    )
    with_map_df = df.withColumn("tags", F.create_map("source", "text"))
    assert values(frames.deduplicate_by_id(with_map_df), "source") == ["c"]


@pytest.mark.parametrize(
    "limit, join", [(1, "SortMergeJoin"), (2, "BroadcastHashJoin")]
)
def test_ids_are_broadcast_only_within_limit(
    spark, as_on_a_cluster, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", limit)
    df = documents(spark, "abc")
    unmatched_df = frames.filter_by_ids(
        df, df.filter(F.col("text") != "b"), "left_anti"
    )
    unmatched_df.explain()
    assert join in capsys.readouterr().out and values(unmatched_df, "text") == ["b"]


def test_sample_by_hash_matches_naive_top_k(spark):
    df = spark.range(100_000)
    hash_col = F.xxhash64("id")
    assert_same_rows(
        frames.sample_by_hash(df, hash_col, 50),
        collect_tuples(df.orderBy(hash_col).limit(50)),
    )


def test_training_sample_is_bounded_deduplicated_and_unambiguously_labelled(spark):
    df = documents(
        spark,
        [
            "copy",
            "copy",
            "disputed",
            "disputed",
            None,
            "undecided",
            "unlabelled",
            "twice",
        ],
    )
    label_rows = [
        (0, 1),
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 0),
        (5, None),
        (7, 1),
        (7, 1),
        (99, 1),
        (None, 1),
    ]
    labels_df = make_df(spark, "doc_id long, label int", label_rows)
    assert_same_rows(
        frames.sample_labelled_documents(with_extra_columns(df), labels_df, 10),
        [("copy", 1), ("", 0), ("twice", 1)],
    )
    assert frames.sample_labelled_documents(df, labels_df, 2).count() == 2
