"""SimHash fingerprints of sliding windows (Charikar, 2002), and similarity search by Hamming distance.

Bit i of a fingerprint is set if more than half of the 64-bit features in its window have bit i set.
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np

from tallylake.llm.words import concat_ranges

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
# Bitmask with one byte per fingerprint block, selecting that block's bit in the flags table.
_OWN_FLAGS = np.uint32(0x08040201)

Counters = list[np.ndarray]


def fingerprint(features: np.ndarray) -> np.uint64:
    """Compute the SimHash fingerprint of a single window."""
    bit_counts = np.unpackbits(features.view(np.uint8)).reshape(-1, 64).sum(axis=0)
    return np.packbits(2 * bit_counts > len(features)).view(np.uint64)[0]


def window_fingerprints(
    features: np.ndarray, window_sizes: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size that fits, with the fingerprints at all offsets. `window_sizes` must be ascending.

    A window's 64 counters are bit-sliced: array k holds bit k of every counter, so one machine operation
    updates all 64. The counters for each size are computed incrementally from those of the previous size.
    """
    pow2_counters = [[features]]
    counters, current_size = [features.copy()], 1
    for size in itertools.takewhile(lambda size: size <= len(features), window_sizes):
        while current_size < size:
            exponent = min(size - current_size, current_size).bit_length() - 1
            while len(pow2_counters) <= exponent:
                half_size = 1 << len(pow2_counters) - 1
                pow2_counters.append(
                    _add_counters(
                        [bits.copy() for bits in pow2_counters[-1]],
                        half_size,
                        pow2_counters[-1],
                        half_size,
                    )
                )
            counters = _add_counters(
                counters, current_size, pow2_counters[exponent], 1 << exponent
            )
            current_size += 1 << exponent
        yield size, _at_least(counters, size // 2 + 1)


def _add_counters(
    left: Counters, left_size: int, right: Counters, right_size: int
) -> Counters:
    """Add the following window's counters to each window's, in place. Requires `right_size <= left_size`."""
    addends = [bits[left_size:] for bits in right]
    total = [bits[: len(addends[0])] for bits in left]
    carry = total[0] & addends[0]
    next_carry = np.empty_like(total[0])
    total[0] ^= addends[0]
    for bits, addend in itertools.zip_longest(total[1:], addends[1:]):
        np.bitwise_and(bits, carry, out=next_carry)
        bits ^= carry
        if addend is not None:
            next_carry |= bits & addend
            bits ^= addend
        carry, next_carry = next_carry, carry
    return [*total, carry][: (left_size + right_size).bit_length()]


def _at_least(counters: Counters, minimum: int) -> np.ndarray:
    lowest_set_bit = (minimum & -minimum).bit_length() - 1
    meets_minimum = counters[lowest_set_bit].copy()
    for bit in range(lowest_set_bit + 1, len(counters)):
        if minimum >> bit & 1:
            meets_minimum &= counters[bit]
        else:
            meets_minimum |= counters[bit]
    return meets_minimum


class HammingIndex:
    """Finds all indexed fingerprints within a Hamming radius by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints are split into four 16-bit blocks, each with its own distance threshold. Two fingerprints
    that exceed all four thresholds differ in more than `radius` bits. It is therefore enough to index
    each block under every value within its threshold, and to look up a query's four blocks by exact match.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._flags = np.zeros(_BLOCK_VALUES, np.uint8)
        popcounts = np.bitwise_count(np.arange(_BLOCK_VALUES, dtype=np.uint16))
        keys, members = [], []
        for block, block_values in enumerate(
            fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T
        ):
            flip_masks = np.flatnonzero(popcounts <= (radius - block) // _NUM_BLOCKS)
            neighbours = (block_values[:, None] ^ flip_masks).ravel()
            self._flags[neighbours] |= 1 << block
            keys.append(block * _BLOCK_VALUES + neighbours)
            members.append(
                np.repeat(np.arange(len(block_values), dtype=np.int32), len(flip_masks))
            )
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        self._members = np.concatenate(members)[order]
        self._keys, self._firsts, self._counts = np.unique(
            keys[order], return_index=True, return_counts=True
        )

    def shares_a_block(self, queries: np.ndarray) -> np.ndarray:
        """Return the indices of queries with at least one block in the index. Only these can match in `search`."""
        return np.flatnonzero(self._stored_blocks(queries) != 0)

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, stored fingerprint index) pairs within the Hamming radius."""
        block_values = queries.view(np.uint16)
        hits = np.flatnonzero(self._stored_blocks(queries).view(np.uint8))
        buckets = self._keys.searchsorted(
            hits % _NUM_BLOCKS * _BLOCK_VALUES + block_values[hits]
        )
        counts = self._counts[buckets]
        query_idx = np.repeat(hits // _NUM_BLOCKS, counts)
        candidate_idx = self._members[concat_ranges(self._firsts[buckets], counts)]
        within_radius = (
            np.bitwise_count(queries[query_idx] ^ self._fingerprints[candidate_idx])
            <= self._radius
        )
        return set(
            zip(
                query_idx[within_radius].tolist(), candidate_idx[within_radius].tolist()
            )
        )

    def _stored_blocks(self, queries: np.ndarray) -> np.ndarray:
        """Return four flag bytes per query, indicating which of its blocks are in the index."""
        return (
            self._flags.take(queries.view(np.uint16), mode="wrap").view("<u4")
            & _OWN_FLAGS
        )
