"""Jaccard similarity join of two bounded lists of sets, using an R-tree over their count vectors.

Tokens are hashed into buckets, and each set is represented by its vector of per-bucket counts (Zhang,
Wu, Wang and Xing, 2020). The overlap of two sets is at most the sum of their element-wise minima. The upper
corner of a bounding box gives this bound for every vector inside it, so whole subtrees can be pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallylake.llm.words import counts_to_offsets

_LEAF_SIZE = 16
_FEWEST_GROUPS, _MOST_GROUPS = 16, 256
_WORDS_PER_BATCH = 1 << 20


def meets_similarity_threshold(overlap, left_size, right_size, min_percent: int):
    """Return whether the Jaccard similarity is at least `min_percent`, using exact integer arithmetic."""
    return 100 * overlap >= min_percent * (left_size + right_size - overlap)


def build_count_vectors(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a count vector per set of hashed tokens. Larger sets get more buckets to keep vectors distinguishable."""
    num_buckets = int(
        np.clip(len(tokens) // len(sizes) // 2, _FEWEST_GROUPS, _MOST_GROUPS)
    )
    flat_indices = (
        np.repeat(np.arange(len(sizes)) * num_buckets, sizes) + tokens % num_buckets
    )
    counts = np.bincount(flat_indices, minlength=len(sizes) * num_buckets)
    return counts.astype(np.min_scalar_type(counts.max())).reshape(-1, num_buckets)


@dataclass(frozen=True)
class Box:
    """An R-tree node. The similarity bound needs only its upper corner and minimum set size."""

    members: np.ndarray
    corner: np.ndarray
    least_size: int
    children: tuple["Box", ...]

    @classmethod
    def around(
        cls, vectors: np.ndarray, sizes: np.ndarray, members: np.ndarray
    ) -> "Box":
        """Bulk-load a tree top-down, halving each node on its highest-variance dimension, including set size."""
        children = ()
        if len(members) > _LEAF_SIZE:
            coords = np.column_stack([vectors[members], sizes[members]])
            sorted_members = members[
                np.argsort(coords[:, coords.var(axis=0).argmax()], kind="stable")
            ]
            children = tuple(
                cls.around(vectors, sizes, half)
                for half in np.array_split(sorted_members, 2)
            )
        return cls(
            members, vectors[members].max(axis=0), int(sizes[members].min()), children
        )

    def candidates(
        self,
        vectors: np.ndarray,
        sizes: np.ndarray,
        queries: np.ndarray,
        min_percent: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per leaf, the (query, member) index pairs with query < member that pass the similarity bound."""
        queries = queries[queries < self.members.max()]
        overlap = np.minimum(vectors[queries], self.corner).sum(axis=1, dtype=np.int64)
        queries = queries[
            meets_similarity_threshold(
                overlap,
                sizes[queries],
                np.maximum(overlap, self.least_size),
                min_percent,
            )
        ]
        if not len(queries):
            return
        for child in self.children:
            yield from child.candidates(vectors, sizes, queries, min_percent)
        if not self.children:
            overlap = np.minimum(vectors[queries, None], vectors[self.members]).sum(
                axis=2, dtype=np.int64
            )
            is_candidate = meets_similarity_threshold(
                overlap, sizes[queries, None], sizes[self.members], min_percent
            )
            rows, columns = np.nonzero(is_candidate & (queries[:, None] < self.members))
            yield queries[rows], self.members[columns]


class SetList:
    """Token sets stored in a flat array, with bit vectors for computing intersection sizes."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        self.tokens = tokens
        self.sizes = sizes.astype(np.int64)
        # Only tokens that occur in more than one set need a bit.
        _, token_ids, frequencies = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = frequencies[token_ids] > 1
        bit_indices = counts_to_offsets(frequencies > 1)[token_ids[is_shared]]
        self._vectors = np.zeros(
            (len(sizes), bit_indices.max(initial=0) // 64 + 1), np.uint64
        )
        set_indices = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
        np.bitwise_or.at(
            self._vectors,
            (set_indices, bit_indices // 64),
            1 << (bit_indices % 64).astype(np.uint64),
        )

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact intersection size for each pair of sets."""
        counts = np.zeros(len(left), np.int64)
        batch_size = max(_WORDS_PER_BATCH // self._vectors.shape[1], 1)
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            counts[batch] = np.bitwise_count(
                self._vectors[left[batch]] & self._vectors[right[batch]]
            ).sum(axis=1)
        return counts

    def links(
        self, queries: np.ndarray, indexed: np.ndarray, min_percent: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, in batches, all similar (query, indexed set) pairs in which the query has the lower index."""
        vectors = build_count_vectors(self.tokens, self.sizes)
        tree = Box.around(vectors, self.sizes, indexed)
        for left, right in tree.candidates(vectors, self.sizes, queries, min_percent):
            is_match = meets_similarity_threshold(
                self.overlaps(left, right),
                self.sizes[left],
                self.sizes[right],
                min_percent,
            )
            yield left[is_match], right[is_match]
