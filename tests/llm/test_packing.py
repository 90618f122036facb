"""Tests for bin completion against exhaustive search, and for lossless packing of token IDs into sequences."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallylake.llm import queries
from tallylake.llm.bin_completion import (
    best_fit_decreasing,
    bin_completion,
    count_bins,
    bin_count_lower_bound,
)
from tallylake.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tallylake.llm.tokens import BatchEncoder
from tallylake.sources.scratch import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    make_df,
    with_extra_columns,
    write_corpus,
)
from tests.support import assert_same_rows, read_input, collect_tuples

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x1c",
    "a",
    "Word",
    "'s",
    "7",
    ".",
    "é",
    "😀",
    "<|endoftext|>",
]


@cache
def tokenizers_of(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    return Tokenizer.from_file(str(path)), BatchEncoder(
        path.read_text(encoding="utf-8")
    )


def reference_token_ids(text, name="byte_bpe_50k.json"):
    return tokenizers_of(name)[0].encode(text or "", add_special_tokens=False).ids


def reference_pieces(text, max_tokens):
    ids = [*reference_token_ids(text), 0]
    offsets = [0, *range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)]
    return [
        (start, np.array(ids[start:end], "<u4").tobytes())
        for start, end in zip(offsets, offsets[1:])
    ]


@cache
def fewest_bins(lengths, capacity, free_space=()):
    if not lengths:
        return len(free_space)
    candidates = [
        free_space[:i] + (free - lengths[0],) + free_space[i + 1 :]
        for i, free in enumerate((*free_space, capacity))
    ]
    return min(
        fewest_bins(lengths[1:], capacity, tuple(sorted(remaining)))
        for remaining in candidates
        if min(remaining) >= 0
    )


def assert_all_packed(plan, counts, capacity):
    packed = Counter()
    for pattern, num_bins in plan:
        assert sum(pattern) <= capacity and num_bins > 0
        packed.update(
            {length: count * num_bins for length, count in Counter(pattern).items()}
        )
    assert packed == counts


def sequence_lengths(placements):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, num_improved = np.random.default_rng(0), 0
    for _ in range(600):
        capacity = int(rng.integers(10, 50))
        lengths = tuple(
            sorted(
                rng.integers(
                    capacity // 6, capacity * 0.6, rng.integers(0, 12)
                ).tolist()
            )[::-1]
        )
        counts = Counter(lengths)
        plan = bin_completion(counts, capacity)
        best_fit = best_fit_decreasing(counts, capacity)
        assert_all_packed(plan, counts, capacity)
        assert_all_packed(best_fit, counts, capacity)
        assert (
            bin_count_lower_bound(counts, capacity)
            <= count_bins(plan)
            == fewest_bins(lengths, capacity)
        )
        num_improved += count_bins(plan) < count_bins(best_fit)
    assert num_improved > 10


def test_bin_completion_scales_to_billions_of_items_and_falls_back_to_best_fit_at_step_limit():
    counts = {4: 2 * 10**9, 3: 4 * 10**9}
    assert bin_completion(counts, 10) == [((4, 3, 3), 2 * 10**9)]
    assert bin_completion(counts, 10, max_steps=0) == best_fit_decreasing(counts, 10)
    with pytest.raises(ValueError):
        bin_completion({11: 1}, 10)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=2,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    first, rest = tokenizers_of(name)[1].encode(
        [pa.array(texts)[:1], pa.array(texts)[1:]]
    )
    assert first.to_pylist() + rest.to_pylist() == [
        reference_token_ids(text, name) for text in texts
    ]


def test_packing_preserves_token_ids_of_edge_case_and_duplicate_documents(
    spark, as_on_a_cluster
):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(" a" * count for count in (62, 63, 64, 127)),
                *[prose(1, 7)] * 40,
            ]
        )
    )
    df = make_df(
        spark,
        "doc_id long, text string",
        [*texts.items(), (3, texts[3]), (4, ""), (None, "lost")],
    )
    pieces_df = stage(
        tokenize_into_pieces(
            with_extra_columns(df, "length"), queries.tokenizer_file(), max_tokens=64
        ),
        "pieces",
    )
    packed_df = stage(
        pack_pieces(with_extra_columns(pieces_df, "offset", "rank"), max_tokens=64),
        "placed",
    )
    sequences = dict(
        collect_tuples(assemble_sequences(packed_df), "sequence_id", "token_ids")
    )

    placements = collect_tuples(
        packed_df, "doc_id", "start", "sequence_id", "offset", "length"
    )
    actual = [
        (doc_id, start, sequences[sequence_id][4 * offset : 4 * (offset + length)])
        for doc_id, start, sequence_id, offset, length in placements
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, *piece)
            for doc_id, text in texts.items()
            for piece in reference_pieces(text, 64)
        ],
    )
    assert (
        max(
            sequence_lengths(
                collect_tuples(packed_df, "sequence_id", "offset", "length")
            )
        )
        == 64
    )


def test_packing_is_near_optimal_on_input_documents(spark, small_dir):
    packed = collect_tuples(queries.packed_pieces(spark, small_dir))
    expected = [
        (row["doc_id"], piece_index, start, len(ids) // 4, zlib.crc32(ids))
        for row in read_input(small_dir, "documents")
        for piece_index, (start, ids) in enumerate(reference_pieces(row["text"], 2048))
    ]
    assert_same_rows([row[:5] for row in packed], expected)
    lengths = sequence_lengths(
        (sequence_id, offset, length) for *_, length, _, sequence_id, offset in packed
    )
    assert max(lengths) == 2048 and len(lengths) <= sum(lengths) / 2048 + 2


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.packed_pieces(spark, write_corpus(tmp_path)).isEmpty()
