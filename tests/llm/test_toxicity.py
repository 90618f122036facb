"""Tests for maximal segments against brute force, and for toxicity scoring on synthetic and held-out documents."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylake.llm import queries
from tallylake.llm.segments import find_maximal_segments
from tallylake.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    f1_score,
    prose,
    make_df,
    with_extra_columns,
    write_corpus,
)
from tests.support import read_input, collect_tuples

# Nonsense words used as placeholders for insults.
INSULT = "Grawlix, jarns nittle"


def best_segments(scores, start, end):
    """Find the shortest segment with the maximum positive sum, then recurse on both sides of it."""
    spans = [
        (first, last)
        for first in range(start, end)
        for last in range(first + 1, end + 1)
    ]
    first, last = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if (total := sum(scores[first:last])) <= 0:
        return []
    return [
        *best_segments(scores, start, first),
        (first, last, total),
        *best_segments(scores, last, end),
    ]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert find_maximal_segments(np.array(scores, float)) == best_segments(
        scores, 0, len(scores)
    )


def test_many_non_merging_segments_take_linear_time():
    assert len(find_maximal_segments(np.tile([1.0, -2.0], 200_000))) == 200_000


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{prose(seed)} {INSULT} {prose(-seed)}" if seed % 5 == 0 else prose(seed, 240)
        for seed in range(200)
    ]
    labels_df = make_df(
        spark,
        "doc_id long, label int",
        [(n, int(n % 5 == 0 and n < 200)) for n in range(211)],
    )
    return fit_toxicity_model(
        with_extra_columns(documents(spark, [*texts, *EDGE_CASE_TEXTS])), labels_df
    )


def test_finds_toxic_passage_offsets_at_any_position(spark, model):
    texts = [
        prose("clean"),
        f"Ünï 😀 {INSULT} {prose('between', 3_000)} {INSULT.upper()}.",
        f"{LONG_TEXT} {INSULT}",
    ]
    scored = collect_by_id(score_toxicity(documents(spark, texts), model))
    passages = [
        [text[span["start"] : span["end"]] for span in scored[n]["passages"]]
        for n, text in enumerate(texts)
    ]
    assert passages == [[], [INSULT, INSULT.upper()], [INSULT]]
    assert (
        scored[0]["score"] < 0.01 and 0.3 < scored[2]["score"] < scored[1]["score"] <= 1
    )


def test_detects_unseen_inflection_by_stem(spark, model):
    assert collect_tuples(
        score_toxicity(documents(spark, ["you grawlixes"]), model).selectExpr(
            "passages[0].start"
        )
    ) == [(4,)]


def test_edge_case_and_duplicate_rows_score_at_base_rate(spark, model):
    df = make_df(
        spark,
        "doc_id long, text string",
        [(None, text) for text in EDGE_CASE_TEXTS * 2],
    )
    scored_df = score_toxicity(
        with_extra_columns(df, "score", "Passages", "_scan"), model
    )
    assert collect_tuples(scored_df, "passages", "score", "_scan") == [
        ([], model.base_rate, "clutter")
    ] * 2 * len(EDGE_CASE_TEXTS)


def test_detects_toxic_documents_in_held_out_set(spark, large_dir):
    scored = collect_by_id(queries.toxicity_scores(spark, large_dir))
    labelled = [
        (row["toxic"], scored[row["doc_id"]]) for row in read_input(large_dir, "labels")
    ]
    assert (
        f1_score(
            [(label, row["predicted"]) for label, row in labelled if row["held_out"]]
        )
        >= 0.93
    )
    assert all(0 <= row["score"] <= 1 for row in scored.values())


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.toxicity_scores(spark, write_corpus(tmp_path)).isEmpty()
