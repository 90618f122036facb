"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

A row's log-odds are a sum of lookup table entries: one main effect per binned feature, plus one interaction
per selected feature pair. The tables are fitted by cyclic gradient boosting of shallow trees.
"""

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

_MAIN_EFFECT_BINS = 256
_INTERACTION_BINS = 32
_LEARNING_RATE = 0.05
# Added to each leaf's Hessian sum, so that leaves with few rows cannot take extreme values.
_L2_PENALTY = 1.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature. `edges` holds each feature's bin edges."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, values: np.ndarray, features: tuple[int, ...], max_bins: int
    ) -> "Term":
        """Create a zero-initialised term with quantile bins."""
        edges = tuple(
            _compute_bin_edges(values[:, feature], max_bins) for feature in features
        )
        return cls(
            features,
            edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bin_indices = [
            edges.searchsorted(values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus a sum of terms."""

    intercept: float
    terms: Sequence[Term]

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        num_rounds: int = 120,
        pairs: int = 6,
    ) -> "AdditiveModel":
        """Fit the main effects, then interactions for the feature pairs that best explain the residuals.

        `values` has a row per example and a column per feature. Without examples, every probability is 0.5.
        """
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(labels):
            return cls(intercept, [])
        log_odds = np.full(len(labels), intercept)
        features = range(values.shape[1])
        main_effects = [
            Term.blank(values, (feature,), _MAIN_EFFECT_BINS) for feature in features
        ]
        _boost(main_effects, _fit_interval_tree, values, labels, log_odds, num_rounds)

        def score_interaction(term: Term) -> float:
            return _compute_quadrant_gains(
                _build_gradient_histogram(term, term.cells(values), labels, log_odds)
            ).max()

        candidates = [
            Term.blank(values, pair, _INTERACTION_BINS)
            for pair in itertools.combinations(features, 2)
        ]
        interactions = sorted(candidates, key=score_interaction, reverse=True)[:pairs]
        _boost(interactions, _fit_quadrant_tree, values, labels, log_odds, num_rounds)
        return cls(intercept, main_effects + interactions)

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return sigmoid(log_odds)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin edges midway between each quantile and the next larger distinct value."""
    distinct = np.unique(values)
    lower_idx = np.unique(
        distinct.searchsorted(
            np.sort(values)[np.arange(max_bins) * len(values) // max_bins]
        )
    )
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _boost(
    terms: Sequence[Term],
    fit_tree: Callable,
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
) -> None:
    """Add one shallow tree to each term per round. The learning rate is low, so term order has little effect."""
    term_cells = [(term, term.cells(values)) for term in terms]
    for _ in range(num_rounds):
        for term, cells in term_cells:
            update = _LEARNING_RATE * fit_tree(
                _build_gradient_histogram(term, cells, labels, log_odds)
            )
            term.table[...] += update
            log_odds += update.take(cells)


def _build_gradient_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the log-likelihood's gradient and negated Hessian per cell, as two arrays shaped like the term's table."""
    probs = sigmoid(log_odds)
    sums = [
        np.bincount(cells, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _L2_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_interval_tree(histogram: np.ndarray, max_depth: int = 2) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    num_bins = histogram.shape[1]
    total = histogram.sum(axis=1, keepdims=True)
    if not max_depth or num_bins == 1:
        return np.full(num_bins, _leaf_value(total))
    left = histogram.cumsum(axis=1)[:, :-1]
    split = 1 + np.argmax(_gain(left) + _gain(total - left))
    return np.concatenate(
        [
            _fit_interval_tree(child, max_depth - 1)
            for child in np.split(histogram, [split], axis=1)
        ]
    )


def _compute_quadrant_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain from splitting both features immediately after each cell."""
    prefix = histogram.cumsum(axis=1).cumsum(axis=2)
    row_sums = prefix[:, :, -1:]
    col_sums = prefix[:, -1:, :]
    total = prefix[:, -1:, -1:]
    return sum(
        map(
            _gain,
            (
                prefix,
                row_sums - prefix,
                col_sums - prefix,
                total - row_sums - col_sums + prefix,
            ),
        )
    )


def _fit_quadrant_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return the leaf value for each cell."""
    values = np.zeros(histogram.shape[1:])
    splits = np.unravel_index(_compute_quadrant_gains(histogram).argmax(), values.shape)
    for rows, columns in itertools.product(
        *((slice(split + 1), slice(split + 1, None)) for split in splits)
    ):
        values[rows, columns] = _leaf_value(
            histogram[:, rows, columns].sum(axis=(1, 2))
        )
    return values
