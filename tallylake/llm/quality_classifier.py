"""Interpretable quality classifier that sums lookup table scores for each text feature and a few feature pairs."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.additive_model import AdditiveModel
from tallylake.llm.frames import (
    sample_labelled_documents,
    apply_text_udf,
    with_struct_fields,
)
from tallylake.llm.quality_rules import STOP_WORDS
from tallylake.llm.words import Words, distinct_per_segment

# ASCII character classes whose relative frequency in a text is used as a feature.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
    "blanks": " \t",
    "line_feeds": "\n",
}
FEATURES = (
    "words",
    "mean_word_bytes",
    "word_bytes_spread",
    "short_words",
    "stop_words",
    "doubled_words",
    "distinct_words",
    "distinct_triples",
    *_CHARACTER_CLASSES,
)


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_rows: int = 50_000
) -> AdditiveModel:
    """Train on documents (`doc_id`, `text`) and labels (`doc_id`, `label`: 1 for good, 0 for bad).

    At most `max_rows` labelled documents are used, and only their `FEATURES` are collected. Null or
    conflicting labels are ignored, and duplicate IDs count once. Without labels, every score is 0.5.
    """

    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        return pa.array(extract_text_features(texts).tolist(), pa.list_(pa.float64()))

    sample = sample_labelled_documents(documents, labels, max_rows)
    examples = sample.select(
        "label", apply_text_udf(extract_feature_lists, "array<double>").alias("values")
    ).toArrow()
    feature_matrix = (
        examples["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return AdditiveModel.fit(feature_matrix, examples["label"].to_numpy())


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add `score`, the probability that each row's full `text` is high quality. No shuffle is required.

    Null text is scored as an empty string, and identical texts get the same score. Other columns pass through,
    including nulls, and do not affect the result. An existing `score` column is overwritten.
    """
    score = apply_text_udf(
        lambda texts: pa.array(model.probabilities(extract_text_features(texts))),
        "double",
    )
    return with_struct_fields(documents, F.struct(score.alias("score")))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. All but the first three are fractions of its words or bytes."""
    words = Words.split(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    text_indices = np.repeat(np.arange(len(texts)), words.counts)

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, word_values, len(texts)) / np.maximum(
            words.counts, 1
        )

    def distinct_ratio(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(distinct_per_segment(values, offsets)[1]) / np.maximum(
            np.diff(offsets), 1
        )

    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    mean_length = mean_per_text(lengths)
    features = {
        "words": words.counts,
        "mean_word_bytes": mean_length,
        "word_bytes_spread": np.sqrt(
            np.maximum(mean_per_text(lengths**2) - mean_length**2, 0)
        ),
        "short_words": mean_per_text(lengths <= 3),
        "stop_words": mean_per_text(
            np.isin(hashes, Words.split(pa.array(sorted(STOP_WORDS))).hashes())
        ),
        "doubled_words": mean_per_text(repeats_previous),
        "distinct_words": distinct_ratio(hashes, words.bounds),
        "distinct_triples": distinct_ratio(*words.shingles(3)),
    }
    for char_class, characters in _CHARACTER_CLASSES.items():
        class_mask = np.frombuffer(
            words.source.translate(
                bytes(chr(code) in characters for code in range(256))
            ),
            bool,
        )
        class_counts = np.diff(
            np.flatnonzero(class_mask).searchsorted(words.text_bounds)
        )
        features[char_class] = class_counts / np.diff(words.text_bounds)
    return np.column_stack([features[name] for name in FEATURES])
