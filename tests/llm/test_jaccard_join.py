"""Tests for the R-tree Jaccard join and near-duplicate clustering against a brute-force all-pairs reference."""

import itertools
import random

import duckdb
import numpy as np
import pytest

from tallylake.definitions import get_query_sql
from tallylake.llm import jaccard_join, queries
from tallylake.llm.count_tree import Box, SetList, build_count_vectors
from tallylake.llm.inputs import load
from tallylake.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tallylake.sources.inputs import input_path
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    prose,
    make_df,
    with_extra_columns,
    write_corpus,
)
from tests.support import assert_same_rows


def reference_pairs(data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(input_path(data_dir, "documents")).create_view(
            "documents"
        )
        return connection.sql(get_query_sql(queries.near_duplicates)).to_arrow_table()


def make_set_list(sets):
    return SetList(
        np.array([token for tokens in sets for token in tokens]),
        np.array(list(map(len, sets))),
    )


def make_overlapping_texts():
    """Build a large near-duplicate cluster, a transitive chain, texts with shared passages, and borderline pairs."""
    rng = random.Random(4)
    cluster = [
        replace_words(prose("group", 150), *rng.sample(range(150), rng.randint(0, 5)))
        for _ in range(150)
    ]
    chain_words = prose("chain", 600).split()
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 9)]
    passages = [prose(f"passage {i}", 30 + 10 * i) for i in range(9)]
    composites = ["\n".join(rng.sample(passages, rng.randint(1, 8))) for _ in range(80)]
    shared_suffix = [f"{prose(seed, seed)} {passages[8]}" for seed in range(40)]
    words = [f"w{i}" for i in range(200)]
    borderline = [
        " ".join(words[start:end])
        for start, end in [(0, 54), (0, 44), (60, 114), (60, 103), (120, 125)]
    ]
    texts = [
        *cluster,
        *chain,
        *composites,
        *shared_suffix,
        *borderline,
        *EDGE_CASE_TEXTS * 2,
        replace_words(LONG_TEXT, 5, 39_000).upper(),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("min_percent", [30, 80, 100])
def test_rtree_join_finds_all_similar_pairs(min_percent):
    rng = random.Random(min_percent)
    bases = [rng.sample(range(10**9), rng.randint(1, 700)) for _ in range(6)]
    sets = [
        set(base[: rng.randint(len(base) // 2 + 1, len(base))])
        for base in rng.choices(bases, k=150)
    ]
    pairs = itertools.combinations(enumerate(sets), 2)
    expected = [
        (i, j)
        for (i, left), (j, right) in pairs
        if 100 * len(left & right) >= min_percent * len(left | right)
    ]
    indices = np.arange(len(sets))
    links = make_set_list(sets).links(indices, indices, min_percent)
    assert sorted(pair for endpoints in links for pair in zip(*endpoints)) == expected


def test_similarity_bound_prunes_unrelated_sets():
    sets = make_set_list(
        [random.Random(seed).sample(range(10**9), 200) for seed in range(100)]
    )
    indices = np.arange(100)
    vectors = build_count_vectors(sets.tokens, sets.sizes)
    candidates = Box.around(vectors, sets.sizes, indices).candidates(
        vectors, sets.sizes, indices, 80
    )
    assert sum(len(left) for left, _ in candidates) == 0


def test_clusters_match_reference_on_input_documents(spark, medium_dir):
    assert_same_rows(
        queries.near_duplicates(spark, medium_dir), reference_pairs(medium_dir)
    )


@pytest.mark.parametrize("hot_sets", [2, 1_000])
def test_tiled_join_matches_reference_on_overlapping_and_edge_case_texts(
    spark, tmp_path, as_on_a_cluster, hot_sets
):
    data_dir = write_corpus(
        tmp_path, documents=enumerate(make_overlapping_texts(), start=-100)
    )
    clusters_df = cluster_near_duplicates(
        load(spark, data_dir, "documents"), min_tile_sets=8, hot_sets=hot_sets
    )
    assert_same_rows(clusters_df, reference_pairs(data_dir))


def test_hot_group_skips_self_join_without_losing_matches(spark, tmp_path, monkeypatch):
    template = prose("template", 140)
    footer = prose("footer", 60)
    hot_group = [
        f"ticket{i} {replace_words(template, i % 140)} {footer}" for i in range(300)
    ]
    variants = [
        f"{replace_words(template, *range(i, 140, 35))} {footer}" for i in range(5)
    ]
    unrelated = [f"{prose(seed)} {footer}" for seed in range(300)]
    data_dir = write_corpus(
        tmp_path,
        documents=enumerate([*hot_group, *hot_group[:9], *variants, *unrelated]),
    )
    original_join_tiles = jaccard_join._join_tiles
    input_counts = []

    def spy_join_tiles(tiles, min_percent):
        input_counts.append(tiles.count())
        return original_join_tiles(tiles, min_percent)

    monkeypatch.setattr(jaccard_join, "_join_tiles", spy_join_tiles)
    clusters_df = cluster_near_duplicates(
        load(spark, data_dir, "documents"), min_tile_sets=8, hot_sets=100
    )
    assert_same_rows(clusters_df, reference_pairs(data_dir))
    assert input_counts[0] < 2 * len(hot_group)


def test_shingle_length_and_threshold_are_configurable(spark):
    clusters_df = cluster_near_duplicates(
        documents(spark, ["a b c", "d c b", "d c e", "e f"]),
        shingle_words=1,
        min_percent=50,
    )
    assert_same_rows(
        clusters_df, [(0, 3, 0, 1), (1, 3, 0, 2), (2, 3, 0, 1), (3, 2, 3, 0)]
    )


def test_keeps_one_row_per_cluster_with_duplicates_null_ids_and_column_collisions(
    spark,
):
    text = prose(1)
    records = [
        (5, text),
        (5, text),
        (5, ""),
        (7, replace_words(text, 9)),
        (None, prose(2)),
        (8, None),
        (9, None),
    ]
    df = with_extra_columns(
        make_df(spark, "doc_id long, text string", records), "component_id", "digest"
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(5, text), (8, None), (9, None)]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.near_duplicates(spark, write_corpus(tmp_path)).isEmpty()
