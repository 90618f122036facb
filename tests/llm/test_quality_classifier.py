"""Tests for the additive model on known target functions, and for quality scoring on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallylake.llm import queries
from tallylake.llm.additive_model import AdditiveModel
from tallylake.llm.quality_classifier import (
    FEATURES,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    f1_score,
    prose,
    make_df,
    with_extra_columns,
    write_corpus,
)
from tests.support import assert_same_rows, read_input, collect_tuples


def accuracy(target_fn, **fit_kwargs):
    features = np.random.default_rng(1).uniform(-1, 1, (4_000, 3))
    labels = target_fn(*features.T).astype(int)
    model = AdditiveModel.fit(features[:3_000], labels[:3_000], **fit_kwargs)
    return np.mean((model.probabilities(features[3_000:]) > 0.5) == labels[3_000:])


def test_main_effects_learn_nonlinear_function():
    assert accuracy(lambda x, y, z: abs(x) < 0.4, pairs=0) > 0.98


def test_learning_interaction_requires_pairwise_term():
    assert (
        accuracy(lambda x, y, z: x * z > 0, pairs=0)
        < 0.6
        < 0.95
        < accuracy(lambda x, y, z: x * z > 0, pairs=1)
    )


def test_short_text_features_are_independent_of_adjacent_rows():
    features = dict(
        zip(
            FEATURES,
            extract_text_features(pa.array(["cat", "cat cat THE\n#1!", "#1!"]))[1],
        )
    )
    word_ratios = {
        "short_words": 1,
        "stop_words": 1 / 4,
        "doubled_words": 1 / 4,
        "distinct_words": 3 / 4,
    }
    byte_counts = {
        "capitals": 3,
        "digits": 1,
        "stops": 0,
        "exclamations": 1,
        "symbols": 1,
        "blanks": 2,
        "line_feeds": 2,
    }
    word_stats = {
        "words": 4,
        "mean_word_bytes": 3,
        "word_bytes_spread": 0,
        "distinct_triples": 1,
    }
    assert features == word_stats | word_ratios | {
        name: count / 16 for name, count in byte_counts.items()
    }


def test_detects_low_quality_documents_in_held_out_set(spark, medium_dir):
    scored = collect_by_id(queries.quality_scores(spark, medium_dir))
    labelled = [
        (row["quality"], scored[row["doc_id"]])
        for row in read_input(medium_dir, "labels")
    ]
    assert (
        f1_score(
            [
                (1 - label, 1 - row["predicted"])
                for label, row in labelled
                if row["held_out"]
            ]
        )
        >= 0.9
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scored.items()
    )
    assert len(scored) == len(read_input(medium_dir, "documents"))


@pytest.mark.parametrize(
    "query, unlearned", [(queries.quality_scores, 0.5), (queries.toxicity_scores, 0.05)]
)
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, query, unlearned):
    held_out_ids = [
        doc_id for doc_id in range(100) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    texts = [
        (doc_id, prose(doc_id) + " grawlix!!" * 9 * (doc_id % 2))
        for doc_id in held_out_ids
    ]
    labels = [(doc_id, 1 - doc_id % 2, doc_id % 2) for doc_id in held_out_ids]
    data_dir = write_corpus(tmp_path, documents=texts, labels=labels)
    assert set(
        collect_tuples(query(spark, data_dir), "held_out", "score", "predicted")
    ) == {(True, unlearned, 0)}


def test_score_depends_only_on_text_for_edge_case_and_duplicate_rows(spark):
    train_df = documents(
        spark,
        [
            *map(prose, range(20)),
            *(prose(seed).upper() for seed in range(20)),
            *EDGE_CASE_TEXTS,
        ],
    )
    labels_df = make_df(
        spark,
        "doc_id long, label int",
        [(doc_id, int(doc_id < 20)) for doc_id in range(50)],
    )
    model = fit_quality_model(with_extra_columns(train_df, "values"), labels_df)
    df = make_df(
        spark,
        "doc_id long, text string",
        [(None, text) for text in EDGE_CASE_TEXTS * 2],
    )
    expected_scores = [
        model.probabilities(extract_text_features(pa.array([text or ""])))[0]
        for text in EDGE_CASE_TEXTS
    ]
    scored_df = score_quality(with_extra_columns(df, "Score"), model)
    assert_same_rows(
        scored_df.select("text", "score"), [*zip(EDGE_CASE_TEXTS, expected_scores)] * 2
    )
    assert all(0 <= score <= 1 for score in expected_scores)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.quality_scores(spark, write_corpus(tmp_path)).isEmpty()
