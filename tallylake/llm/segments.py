"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    previous_lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, exclusive end, sum) for the top-scoring segment and, recursively, those on either side of it.

    Segments are ordered by position. Ties are broken in favour of shorter segments.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    positive_idx = np.flatnonzero(scores > 0)
    candidates: list[_Candidate] = []
    for i, start_sum, end_sum in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        start, previous_idx = i, len(candidates) - 1
        while previous_idx >= 0:
            previous = candidates[previous_idx]
            if previous.total_before < start_sum:
                if previous.total_after >= end_sum:
                    break
                start = previous.start
                start_sum = previous.total_before
                del candidates[previous_idx:]
            # Jump to the previous candidate with a lower starting sum. Those in between are never revisited.
            previous_idx = previous.previous_lower
        candidates.append(_Candidate(start, i + 1, start_sum, end_sum, previous_idx))
    return [
        (segment.start, segment.end, segment.total_after - segment.total_before)
        for segment in candidates
    ]
