"""Test SimHash and the Hamming index against brute force, and leak detection on injected benchmark items."""

import random

import numpy as np
import pytest

from tallylake.llm import queries
from tallylake.llm.decontamination import (
    LeakSearchConfig,
    build_contamination_report,
    decontaminate,
    find_leaks,
)
from tallylake.llm.simhash import HammingIndex, window_fingerprints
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
from tests.support import assert_same_rows, read_input, collect_tuples, values

BENCHMARK_ITEMS = [
    prose("short item", 12),
    prose("long item", 104),
    prose("unused item", 30),
]


def benchmark(spark, items):
    return make_df(spark, "item_id long, text string", enumerate(items))


def test_window_fingerprints_match_bitwise_majority_of_features():
    features = np.random.default_rng(0).integers(0, 2**64, 150, np.uint64)
    bits = features[:, None] >> np.arange(64, dtype=np.uint64) & 1
    fingerprints_by_size = dict(
        window_fingerprints(features, [1, 2, 3, 7, 8, 9, 64, 131, 150, 151])
    )
    assert list(fingerprints_by_size) == [1, 2, 3, 7, 8, 9, 64, 131, 150]
    for size, fingerprints in fingerprints_by_size.items():
        majority_bits = (
            np.flatnonzero(2 * bits[i : i + size].sum(axis=0) > size)
            for i in range(151 - size)
        )
        assert fingerprints.tolist() == [
            sum(1 << int(bit) for bit in set_bits) for set_bits in majority_bits
        ]


@pytest.mark.parametrize("radius", [0, 2, 3, 7, 10])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    indexed = np.tile(rng.integers(0, 2**64, 40, np.uint64), 2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 14, replace=False))
        for i in range(3_000)
    ]
    probes = rng.choice(indexed, 3_000) ^ np.array(flip_masks, np.uint64)
    expected_pairs = np.argwhere(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert HammingIndex(indexed, radius).search(probes) == set(
        map(tuple, expected_pairs.tolist())
    )


@pytest.mark.parametrize("block_words", [60, 1_000])
def test_finds_exact_and_near_duplicate_spans_and_ignores_clean_texts(
    spark, block_words
):
    short_item, long_item, _ = BENCHMARK_ITEMS
    reformatted = "!, ".join(short_item.upper().split())
    truncated = long_item.rsplit(" ", 2)[0]
    leak_cases = [
        (0, short_item, f"{short_item} {prose(1)} {short_item}", 1.0),
        (0, reformatted, f"Ünï 😀 “{reformatted}”", 1.0),
        (
            1,
            replace_words(long_item, 50),
            f"{prose(2)} {replace_words(long_item, 50)} {prose(3)}",
            95 / 105,
        ),
        (1, truncated, truncated, 98 / 100),
        (1, long_item, f"{LONG_TEXT} {long_item}", 1.0),
    ]
    words = long_item.split()
    clean_texts = [
        " ".join(words[:50]),
        " ".join(words[50:]),
        " ".join(reversed(words)),
        "the answer is yes",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(
        spark, [*(text for _, _, text, _ in leak_cases), *clean_texts]
    ).coalesce(1)
    leaks_df = find_leaks(
        docs_df,
        benchmark(spark, [*BENCHMARK_ITEMS, "yes", "", None]),
        LeakSearchConfig(block_words=block_words),
    )
    expected = [
        (item_id, text.index(span), text.index(span) + len(span), similarity)
        for item_id, span, text, similarity in leak_cases
    ]
    assert_same_rows(
        leaks_df, [(doc_id, *leak) for doc_id, leak in enumerate(expected)]
    )


def best_similarity(text, item):
    def shingles(words):
        return set(zip(*(words[offset:] for offset in range(5))))

    words = text.split()
    size = len(item.split())
    item_shingles = shingles(item.split())
    windows = (
        shingles(words[start : start + size]) for start in range(len(words) - size + 1)
    )
    return max(
        len(window & item_shingles) / len(window | item_shingles) for window in windows
    )


def test_high_recall_on_edited_items_compared_to_brute_force(spark):
    rng = random.Random(0)
    items = [prose(f"item {size}", size) for size in range(20, 120)]
    leak_cases = []
    for item_id, item in enumerate(items):
        words = item.split()
        pos = rng.randrange(len(words))
        variants = [
            words[:pos] + replacement + words[pos + 1 :]
            for replacement in (["other"], [], ["other", words[pos]])
        ]
        for variant in [*variants, words[: -rng.randint(1, len(words) // 8)]]:
            leak_cases.append(
                (
                    f"{prose(len(leak_cases), 9)} {' '.join(variant)} {prose(item_id, 15)}",
                    item_id,
                )
            )
    expected = {
        (doc_id, i)
        for doc_id, (text, i) in enumerate(leak_cases)
        if best_similarity(text, items[i]) >= 0.8
    }
    leaks_df = find_leaks(
        documents(spark, [text for text, _ in leak_cases]), benchmark(spark, items)
    )
    actual = set(collect_tuples(leaks_df, "doc_id", "item_id"))
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 250


def test_finds_item_at_any_offset_across_block_boundaries(spark):
    docs_df = documents(
        spark, [f"{'pad ' * (i % 7)}{BENCHMARK_ITEMS[1]}" for i in range(500)]
    ).coalesce(1)
    assert (
        find_leaks(docs_df, benchmark(spark, BENCHMARK_ITEMS))
        .filter("similarity = 1")
        .count()
        == 500
    )


def test_prompt_shared_by_many_items_is_downweighted(spark):
    prompt = prose("prompt", 200)
    items = [f"{prompt} {prose(seed, 6)}" for seed in range(30)]
    leaks_df = find_leaks(
        documents(spark, [f"{prompt} {prose('other', 6)}", items[4]]),
        benchmark(spark, items),
    )
    assert collect_tuples(leaks_df, "doc_id", "item_id") == [(1, 4)]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    records = [
        (1, BENCHMARK_ITEMS[0]),
        (1, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[0]),
        (2, None),
        (2, None),
    ]
    docs_df = with_extra_columns(
        make_df(spark, "doc_id long, text string", records), "item_id", "similarity"
    )
    items_df = with_extra_columns(
        make_df(
            spark,
            "item_id long, text string",
            [(i, BENCHMARK_ITEMS[0]) for i in (7, 7, 8, None)],
        ),
        "words",
    )
    contaminated = (True, [7, 8], 1.0)
    clean = (False, [], 0.0)
    assert_same_rows(
        build_contamination_report(docs_df, items_df),
        [(1, *contaminated)] * 2 + [(None, *contaminated)] + [(2, *clean)] * 2,
    )
    assert_same_rows(
        decontaminate(docs_df, items_df), docs_df.filter("doc_id = 2").toArrow()
    )


def test_report_keeps_skewed_null_id_rows_and_spreads_them_across_partitions(spark):
    docs_df = spark.range(60_001).selectExpr("bigint(null) as doc_id", "'' as text")
    report_df = build_contamination_report(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    partition_sizes = values(
        report_df.selectExpr("spark_partition_id() as task").groupBy("task").count(),
        "count",
    )
    assert sum(partition_sizes) == 60_001 and len(partition_sizes) > 2


def test_report_matches_brute_force_substring_search(spark, medium_dir):
    items = read_input(medium_dir, "benchmark")
    item_ids_by_doc = {
        row["doc_id"]: [
            item["item_id"] for item in items if item["text"] in row["text"]
        ]
        for row in read_input(medium_dir, "documents")
    }
    report_df = queries.benchmark_leaks(spark, medium_dir).drop("similarity")
    assert_same_rows(
        report_df,
        [
            (doc_id, bool(item_ids), item_ids)
            for doc_id, item_ids in item_ids_by_doc.items()
        ],
    )
    assert any(item_ids_by_doc.values())


@pytest.mark.parametrize(
    "table, expected", [("documents", [(0, False, [], 0.0)]), ("benchmark", [])]
)
def test_handles_empty_documents_or_benchmark(spark, tmp_path, table, expected):
    assert (
        collect_tuples(
            queries.benchmark_leaks(
                spark, write_corpus(tmp_path, **{table: [(0, BENCHMARK_ITEMS[0])]})
            )
        )
        == expected
    )
