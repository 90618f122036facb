"""A tree-structured conditional random field. Each node's binary state depends on its features and its parent."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallylake.llm.additive_model import sigmoid

# Log-odds large enough to clamp a node to its observed label.
_CLAMP_LOG_ODDS = 1e4


@dataclass(frozen=True)
class Forest:
    """A batch of trees, with nodes indexed consecutively across all trees.

    Attributes:
        parents: Parent index of each node. Ignored for roots.
        depths: Depth of each node, 0 for roots.
        edge_kinds: Type of the edge from each node to its parent, which selects the pairwise potential.
        feature_nodes: Node index of each sparse (node, feature) pair.
        features: Feature index of each sparse (node, feature) pair.
    """

    parents: np.ndarray
    depths: np.ndarray
    edge_kinds: np.ndarray
    feature_nodes: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by increasing depth, starting at depth 1."""
        return np.split(
            np.argsort(self.depths, kind="stable"), np.cumsum(np.bincount(self.depths))
        )[1:-1]


@dataclass(frozen=True)
class TreeModel:
    """CRF parameters, stored as log-potentials.

    Attributes:
        weights: Each feature's contribution to the log-odds that its node is positive.
        couplings: Pairwise log-potentials, indexed by edge type, parent state and child state.
    """

    weights: np.ndarray
    couplings: np.ndarray

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return the exact marginal probability that each node is positive."""
        return sigmoid(self._sum_product(forest, self._evidence(forest))[0])

    def fitted(
        self,
        forest: Forest,
        labels: np.ndarray,
        n_steps: int = 150,
        l2_penalty: float = 2e-4,
    ) -> "TreeModel":
        """Fit a new model by gradient ascent on the log-likelihood, with a Gaussian prior centred on this model.

        Labels are 1 for positive, -1 for negative, or 0 for unlabelled nodes, which are marginalised out.
        """
        model = self
        n_labelled = max(np.count_nonzero(labels), 1)
        initial_params = np.concatenate([self.weights, self.couplings.ravel()])
        delta = np.zeros_like(initial_params)
        velocity = np.zeros_like(initial_params)
        for _ in range(n_steps):
            evidence = model._evidence(forest)
            gradient = model._expected(
                forest, evidence + _CLAMP_LOG_ODDS * labels
            ) - model._expected(forest, evidence)
            velocity = 0.9 * velocity + 0.5 * (
                gradient / n_labelled - l2_penalty * delta
            )
            delta += velocity
            weights, couplings = np.split(initial_params + delta, [len(self.weights)])
            model = TreeModel(weights, couplings.reshape(self.couplings.shape))
        return model

    def _evidence(self, forest: Forest) -> np.ndarray:
        return np.bincount(
            forest.feature_nodes, self.weights[forest.features], len(forest.parents)
        ).astype(float)

    def _sum_product(
        self, forest: Forest, evidence: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run upward and downward belief propagation, vectorised by tree level. Messages are scalar log-odds.

        Returns three log-odds per node: marginal, inside (given only its subtree) and outside (its parent's,
        excluding that subtree).
        """
        inside = evidence.copy()
        upward = np.zeros_like(evidence)
        for nodes in reversed(forest.levels):
            upward[nodes] = _compute_message(
                self.couplings[forest.edge_kinds[nodes]], inside[nodes]
            )
            np.add.at(inside, forest.parents[nodes], upward[nodes])
        beliefs = inside.copy()
        outside = np.zeros_like(evidence)
        for nodes in forest.levels:
            outside[nodes] = beliefs[forest.parents[nodes]] - upward[nodes]
            beliefs[nodes] += _compute_message(
                self.couplings[forest.edge_kinds[nodes]].swapaxes(1, 2), outside[nodes]
            )
        return beliefs, inside, outside

    def _expected(self, forest: Forest, evidence: np.ndarray) -> np.ndarray:
        """Return the expected sufficient statistics for the feature weights and pairwise potentials."""
        beliefs, inside, outside = self._sum_product(forest, evidence)
        children = np.flatnonzero(forest.depths)
        scores = self.couplings[forest.edge_kinds[children]]
        scores[:, 1, :] += outside[children, None]
        scores[:, :, 1] += inside[children, None]
        pair_beliefs = np.exp(scores - scores.max(axis=(1, 2), keepdims=True))
        edge_weights = np.eye(len(self.couplings))[
            :, forest.edge_kinds[children]
        ] / pair_beliefs.sum(axis=(1, 2))
        feature_counts = np.bincount(
            forest.features, sigmoid(beliefs)[forest.feature_nodes], len(self.weights)
        )
        return np.concatenate(
            [feature_counts, (edge_weights @ pair_beliefs.reshape(-1, 4)).ravel()]
        )


def _compute_message(
    log_potentials: np.ndarray, sender_log_odds: np.ndarray
) -> np.ndarray:
    """Marginalise out the sender's state. `log_potentials` is indexed by edge, receiver state and sender state."""
    log_messages = np.logaddexp(
        log_potentials[:, :, 0], log_potentials[:, :, 1] + sender_log_odds[:, None]
    )
    return log_messages[:, 1] - log_messages[:, 0]
