"""Toxic passage detection using maximal scoring segments.

Each word is scored by its log-odds of appearing in toxic versus clean text, under a Dirichlet prior
(Monroe, Colaresi and Quinn, 2008). Neutral words score slightly below zero, so a passage extends only while
toxic words keep occurring. Passage scores (`height`) in clean text follow an extreme value distribution
(Karlin and Altschul, 1990), which gives the significance of a passage for a given text length.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.additive_model import sigmoid
from tallylake.llm.frames import (
    Batches,
    sample_labelled_documents,
    map_texts,
    apply_text_udf,
    unique_column_name,
    with_struct_fields,
)
from tallylake.llm.segments import find_maximal_segments
from tallylake.llm.words import Words, counts_to_offsets, distinct_per_segment
from tallylake.sources.scratch import stage

# Words are also counted by a fixed-length prefix, so that rare inflections share statistics.
_STEM_BYTES = 6
# Pseudocount added to each token's document frequency, split between the classes in proportion to their size.
_PRIOR_PSEUDOCOUNT = 2.0
# A token's score is its log-odds minus this many standard errors. Tokens below `_MIN_SCORE` are neutral.
_STANDARD_ERRORS = 2.0
_MIN_SCORE = 1.0
_SCAN_SCHEMA = (
    "n_words long, passages array<struct<start: long, end: long, height: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Tokens that indicate toxicity, with their document frequencies.

    Attributes:
        tokens: Hashes of words and stems.
        toxic: Number of toxic training texts containing each token.
        clean: Number of clean training texts containing each token.
        toxic_share: Fraction of the counts over all tokens that comes from toxic texts.
        ordinary_score: Negative default score for all other words.
    """

    tokens: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float
    ordinary_score: float

    def scan(
        self, texts: pa.Array, training_labels: np.ndarray | None = None
    ) -> pa.StructArray:
        """Return each text's word count and maximal segments, with start and end offsets in code points.

        For training texts, pass `training_labels` to score them with leave-one-out counts.
        """
        words = Words.normalised(texts)
        scores = self._word_scores(words, training_labels)
        segments = []
        counts = np.zeros(len(texts), np.int64)
        for text_index in np.unique(words.text_of(np.flatnonzero(scores > 0))):
            first_word = words.bounds[text_index]
            for start, end, segment_score in find_maximal_segments(
                scores[first_word : words.bounds[text_index + 1]]
            ):
                segments.append(
                    (
                        words.starts[first_word + start],
                        words.ends[first_word + end - 1],
                        segment_score,
                    )
                )
                counts[text_index] += 1
        segment_columns = np.array(segments).reshape(-1, 3).T
        starts, ends = words.characters_before(segment_columns[:2].astype(np.int64))
        passages = pa.StructArray.from_arrays(
            [starts, ends, segment_columns[2]], ["start", "end", "height"]
        )
        passages_by_text = pa.ListArray.from_arrays(counts_to_offsets(counts), passages)
        return pa.StructArray.from_arrays(
            [words.counts, passages_by_text], ["n_words", "passages"]
        )

    def _word_scores(
        self, words: Words, training_labels: np.ndarray | None
    ) -> np.ndarray:
        scores = np.full(len(words.starts), self.ordinary_score)
        token_index = pd.Index(self.tokens)
        for tokens in _word_and_stem_tokens(words):
            positions = token_index.get_indexer(tokens)
            matched = np.flatnonzero(positions >= 0)
            toxic = self.toxic[positions[matched]]
            clean = self.clean[positions[matched]]
            if training_labels is not None:
                word_labels = training_labels[words.text_of(matched)]
                toxic = toxic - word_labels
                clean = clean - (1 - word_labels)
            log_odds = _log_odds_lower_bound(toxic, clean, self.toxic_share, np.log)
            scores[matched] = np.maximum(
                scores[matched], np.where(log_odds >= _MIN_SCORE, log_odds, -np.inf)
            )
        return scores


@dataclass(frozen=True)
class ChanceLaw:
    """Null distribution: clean text has `rate * exp(-decay * x)` passages per word scoring above `_MIN_SCORE + x`."""

    rate: float
    decay: float

    def surprise(self, segment_score: Column, n_words: Column) -> Column:
        """Return -ln(E-value), where the E-value is the expected number of such passages in `n_words` of clean text."""
        return self.decay * (segment_score - _MIN_SCORE) - F.ln(self.rate * n_words)


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters learned by `fit_toxicity_model`.

    A text with no significant passage is toxic with probability `base_rate`. Otherwise, the base rate is
    combined with a logistic term whose log-odds are `intercept + slope * ln(1 + evidence)`.
    """

    lexicon: Lexicon
    chance: ChanceLaw
    max_e_value: float
    base_rate: float
    intercept: float
    slope: float


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 200_000,
    max_tokens: int = 200_000,
    max_e_value: float = 0.1,
) -> ToxicityModel:
    """Fit a model on documents (`doc_id`, `text`) and labels (`doc_id`, `label`: 1 for toxic, 0 for clean).

    Null or conflicting labels are ignored. Documents are deduplicated by ID and also by text, since rare words
    in duplicated texts would otherwise look toxic. With no labels, no passages are detected and all scores are low.

    Args:
        max_rows: Maximum number of labelled documents to train on. Word counting runs in Spark.
        max_tokens: Maximum lexicon size. Tokens that appear in the most toxic texts take priority.
        max_e_value: Significance threshold on the expected number of passages scoring at least as high in a
            clean text of the same length.
    """
    sample = sample_labelled_documents(documents, labels, max_rows)
    lexicon = _fit_lexicon(sample, max_tokens)
    scans = stage(_scan_leave_one_out(sample, lexicon), "scans")
    null_dist = _fit_null_distribution(scans.where(F.col("label") == 0))
    evidence = _evidence(
        _filter_significant_passages(
            F.struct("n_words", "passages"), null_dist, max_e_value
        )
    )
    histogram = (
        scans.groupBy(F.round(F.log1p(evidence), 2))
        .agg(F.count("*"), F.sum("label"))
        .collect()
    )
    bins, n_texts, n_toxic = np.reshape(sorted(histogram), (-1, 3)).T
    nonzero = bins > 0
    base_rate = (n_toxic[~nonzero].sum() + 0.1) / (n_texts[~nonzero].sum() + 2)
    return ToxicityModel(
        lexicon,
        null_dist,
        max_e_value,
        base_rate,
        *_fit_logistic(bins, n_texts * nonzero, n_toxic * nonzero),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Scan each row's full `text`, in linear time and without a shuffle, and add three columns.

        passages: Significant passages, with zero-based code point offsets `start` and `end`, `height` and `surprise`.
        evidence: Sum of the passages' `surprise` values.
        score: Probability that the text is toxic.

    Null or empty texts have no passages and get the minimum score. Identical texts get identical scores. Other
    columns pass through, null or not, and do not affect the result. Existing columns with these names are replaced.
    """
    scan_col = unique_column_name(documents, "scan")
    scanned = with_struct_fields(
        documents,
        F.struct(apply_text_udf(model.lexicon.scan, _SCAN_SCHEMA).alias(scan_col)),
    )
    passages = _filter_significant_passages(
        F.col(scan_col), model.chance, model.max_e_value
    )
    evidence = _evidence(passages)
    probability = F.when(
        evidence > 0,
        1 / (1 + F.exp(-model.intercept - model.slope * F.log1p(evidence))),
    )
    score = probability.otherwise(0) * (1 - model.base_rate) + model.base_rate
    result = F.struct(
        passages.alias("passages"), evidence.alias("evidence"), score.alias("score")
    )
    return with_struct_fields(scanned, result).drop(scan_col)


def _word_and_stem_tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return word and stem hashes. Stem hashes are inverted to avoid colliding with an identically spelled word."""
    return words.hashes().view(np.int64), ~words.hashes(_STEM_BYTES).view(np.int64)


def _log_odds_lower_bound(toxic, clean, toxic_share: float, log_fn):
    """Return a lower confidence bound on token log-odds. Counts may be arrays or Columns, with a matching `log_fn`."""
    toxic = toxic + _PRIOR_PSEUDOCOUNT * toxic_share
    clean = clean + _PRIOR_PSEUDOCOUNT * (1 - toxic_share)
    return (
        log_fn(toxic / clean * (1 - toxic_share) / toxic_share)
        - _STANDARD_ERRORS * (1 / toxic + 1 / clean) ** 0.5
    )


def _count_tokens(batches: Batches) -> Batches:
    for batch in batches:
        words = Words.normalised(batch["text"])
        labels = batch["label"].to_numpy()
        for tokens in _word_and_stem_tokens(words):
            text_tokens, offsets = distinct_per_segment(tokens, words.bounds)
            codes, unique_tokens = pd.factorize(text_tokens)
            toxic = np.bincount(
                codes[np.repeat(labels == 1, np.diff(offsets))],
                minlength=len(unique_tokens),
            )
            yield pa.record_batch(
                {
                    "token": unique_tokens,
                    "toxic": toxic,
                    "clean": np.bincount(codes) - toxic,
                }
            )


def _fit_lexicon(sample: DataFrame, max_tokens: int) -> Lexicon:
    partial_counts = map_texts(
        sample, _count_tokens, "token long, toxic long, clean long", max_bytes=8 << 20
    )
    counts = stage(
        partial_counts.groupBy("token")
        .sum("toxic", "clean")
        .toDF(*partial_counts.columns),
        "tokens",
    )
    total_toxic, total_clean = (
        1 + (total or 0) for total in counts.groupBy().sum("toxic", "clean").first()
    )
    toxic_share = total_toxic / (total_toxic + total_clean)
    # Subtract one clean text to include tokens that only reach the threshold under leave-one-out scoring.
    max_score = _log_odds_lower_bound(
        F.col("toxic"), F.greatest(F.col("clean") - 1, F.lit(0)), toxic_share, F.ln
    )
    top_tokens = (
        counts.where(max_score >= _MIN_SCORE)
        .orderBy(F.desc("toxic"), "token")
        .limit(max_tokens)
        .toArrow()
    )
    tokens, toxic, clean = (column.to_numpy() for column in top_tokens.columns)
    # Neutral tokens are slightly rarer in toxic texts, by the probability mass of the tokens that meet the threshold.
    lexicon_mass = (
        toxic[
            _log_odds_lower_bound(toxic, clean, toxic_share, np.log) >= _MIN_SCORE
        ].sum()
        / total_toxic
    )
    return Lexicon(
        tokens, toxic, clean, toxic_share, min(math.log1p(-lexicon_mass), -0.01)
    )


def _scan_leave_one_out(sample: DataFrame, lexicon: Lexicon) -> DataFrame:
    def scan_batches(batches: Batches) -> Batches:
        for batch in batches:
            scans = lexicon.scan(batch["text"], batch["label"].to_numpy())
            yield pa.RecordBatch.from_struct_array(scans).append_column(
                "label", batch["label"]
            )

    return map_texts(sample, scan_batches, f"{_SCAN_SCHEMA}, label int")


def _fit_null_distribution(clean_scans: DataFrame) -> ChanceLaw:
    """Fit the null distribution. The decay uses the median score to resist label noise; true log-odds have decay 1."""
    (n_words,) = clean_scans.agg(F.sum("n_words")).first()
    segment_scores = clean_scans.select(F.explode("passages.height").alias("height"))
    n_passages, median = segment_scores.agg(
        F.count("*"), F.median(F.round("height", 2))
    ).first()
    mean_excess = ((median or _MIN_SCORE) - _MIN_SCORE) / math.log(2)
    return ChanceLaw(
        rate=(n_passages + 1) / ((n_words or 0) + 1), decay=1 / max(mean_excess, 1)
    )


def _filter_significant_passages(
    scan: Column, null_dist: ChanceLaw, max_e_value: float
) -> Column:
    def add_surprise(passage: Column) -> Column:
        return passage.withField(
            "surprise", null_dist.surprise(passage["height"], scan["n_words"])
        )

    min_surprise = max(-math.log(max_e_value), 0)
    return F.filter(
        F.transform(scan["passages"], add_surprise),
        lambda passage: passage["surprise"] >= min_surprise,
    )


def _evidence(passages: Column) -> Column:
    return F.aggregate(
        passages, F.lit(0.0), lambda acc, passage: acc + passage["surprise"]
    )


def _fit_logistic(
    bins: np.ndarray, n_texts: np.ndarray, n_toxic: np.ndarray
) -> list[float]:
    """Fit the intercept and slope with Newton's method. A weak prior keeps them finite under perfect separation."""
    prior, precision = np.array([-6.0, 3.0]), 0.02
    design = np.column_stack([np.ones_like(bins), bins])
    weights = prior.copy()
    for _ in range(100):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (n_toxic - n_texts * probs) - precision * (
            weights - prior
        )
        neg_hessian = (
            design.T * (n_texts * probs * (1 - probs))
        ) @ design + precision * np.eye(2)
        step = np.linalg.solve(neg_hessian, gradient)
        weights += step / max(1.0, 2 * np.abs(step).max())
    return [float(weights[0]), max(float(weights[1]), 0.0)]
