"""Bin packing by bin completion (Korf, 2003; Fukunaga and Korf, 2007), on a histogram of lengths.

Items of equal length are interchangeable, so a plan lists bin patterns with the number of bins that use each.
Plan size and search time depend on the capacity, not on the number of items.
"""

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping

# The item lengths in one bin, largest first.
BinPattern = tuple[int, ...]
PackingPlan = list[tuple[BinPattern, int]]

# Number of patterns to buffer and sort by waste. A zero-waste pattern flushes the buffer early.
_LOOKAHEAD = 300


def count_bins(plan: PackingPlan) -> int:
    """Return the number of bins in a plan."""
    return sum(num_bins for _, num_bins in plan)


def bin_count_lower_bound(counts: Mapping[int, int], capacity: int) -> int:
    """Return a lower bound on the bin count, from total item size plus unavoidable waste in bins with large items."""
    small_lengths = sorted(
        (length for length in counts if 2 * length <= capacity), reverse=True
    )
    waste = small_total = 0
    for large_length in sorted(counts.keys() - set(small_lengths), reverse=True):
        while small_lengths and small_lengths[-1] <= capacity - large_length:
            small_total += small_lengths[-1] * counts[small_lengths.pop()]
        free_space = (capacity - large_length) * counts[large_length]
        waste = waste + max(free_space - small_total, 0)
        small_total = max(small_total - free_space, 0)
    return -(-(_total_item_size(counts) + waste) // capacity)


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> PackingPlan:
    """Pack each item, largest first, into the fullest bin that can hold it."""
    groups = [(capacity, (), sum(counts.values()))]
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            free_space, pattern, num_bins = groups.pop(
                bisect.bisect_left(groups, (length,))
            )
            items_per_bin = min(free_space // length, remaining)
            bins_used = min(num_bins, remaining // items_per_bin)
            remaining -= bins_used * items_per_bin
            bisect.insort(
                groups,
                (
                    free_space - items_per_bin * length,
                    pattern + (length,) * items_per_bin,
                    bins_used,
                ),
            )
            if num_bins > bins_used:
                bisect.insort(groups, (free_space, pattern, num_bins - bins_used))
    return [(pattern, num_bins) for _, pattern, num_bins in groups if pattern]


def bin_completion(
    counts: Mapping[int, int], capacity: int, max_steps: int = 100_000
) -> PackingPlan:
    """Return the plan with the fewest bins found by branch and bound. The plan always includes every item.

    Best-fit decreasing gives the initial incumbent. Each branch completes the bin of the largest remaining item
    with an undominated pattern, and is pruned once it wastes too much space to beat the incumbent. The result is
    optimal unless the search stops after enumerating `max_steps` patterns.
    """
    counts = {length: count for length, count in counts.items() if count}
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"Every length must be between 1 and {capacity}")
    return _SearchState(counts, capacity, max_steps).run()


def _total_item_size(counts: Mapping[int, int]) -> int:
    return sum(length * count for length, count in counts.items())


class _SearchState:
    """Depth-first search state: the unpacked items and the remaining waste budget."""

    def __init__(self, counts: Mapping[int, int], capacity: int, max_steps: int):
        self._capacity = capacity
        self._steps_left = max_steps
        self._left = Counter(counts)
        # Bit n is set while an item of length n remains unpacked.
        self._available = sum(1 << length for length in counts)
        self._bound = bin_count_lower_bound(counts, capacity)
        self._best = best_fit_decreasing(counts, capacity)
        self._best_bins = count_bins(self._best)
        self._spare = (self._best_bins - 1) * capacity - _total_item_size(counts)

    def run(self) -> PackingPlan:
        path, open_nodes = [], [self._branches()]
        while open_nodes and self._best_bins > self._bound and self._steps_left > 0:
            if branch := next(open_nodes[-1], None):
                path.append(branch)
                self._fill(*branch)
                if self._available:
                    open_nodes.append(self._branches())
                    continue
                self._spare -= (self._best_bins - count_bins(path)) * self._capacity
                self._best, self._best_bins = list(path), count_bins(path)
            else:
                open_nodes.pop()
            if path:
                pattern, num_bins = path.pop()
                self._fill(pattern, -num_bins)
        return self._best

    def _fill(self, pattern: BinPattern, num_bins: int) -> None:
        """Consume the items for `num_bins` bins of this pattern, or restore them if `num_bins` is negative."""
        self._spare -= num_bins * (self._capacity - sum(pattern))
        for length, count in Counter(pattern).items():
            self._left[length] -= num_bins * count
            self._available = (
                self._available & ~(1 << length) | bool(self._left[length]) << length
            )

    def _branches(self) -> Iterator[tuple[BinPattern, int]]:
        """Yield each undominated pattern with its maximum bin count, then with one bin to keep the search complete."""
        for pattern in self._fullest_first():
            waste = self._capacity - sum(pattern)
            if waste <= self._spare and not self._is_dominated(pattern, waste):
                max_bins = min(
                    self._left[length] // count
                    for length, count in Counter(pattern).items()
                )
                max_bins = min(max_bins, self._spare // waste) if waste else max_bins
                yield pattern, max_bins
                if max_bins > 1 and waste <= self._spare:
                    yield pattern, 1

    def _fullest_first(self) -> Iterator[BinPattern]:
        batch = []
        for pattern in self._fillings():
            batch.append(pattern)
            if len(batch) == _LOOKAHEAD or sum(pattern) == self._capacity:
                yield from sorted(batch, key=sum, reverse=True)
                batch = []
        yield from sorted(batch, key=sum, reverse=True)

    def _fillings(self) -> Iterator[BinPattern]:
        """Yield every pattern that contains the largest item and cannot fit another item as small as its last."""
        pattern, used = [], Counter()
        free_space = max_length = self._capacity
        while self._steps_left > 0:
            if length := self._largest_up_to(min(free_space, max_length)):
                count = min(self._left[length] - used[length], free_space // length)
                pattern += [length] * count
                used[length] += count
                free_space = free_space - count * length
                max_length = length - 1
                continue
            self._steps_left -= 1
            yield tuple(pattern)
            # Backtrack until an item can be replaced by a smaller one.
            while not self._largest_up_to(min(free_space, max_length)):
                if len(pattern) == 1:
                    return
                length = pattern.pop()
                used[length] -= 1
                free_space = free_space + length
                max_length = length - 1

    def _largest_up_to(self, max_length: int) -> int:
        return max((self._available & (2 << max_length) - 1).bit_length() - 1, 0)

    def _is_dominated(self, pattern: BinPattern, waste: int) -> bool:
        """Return whether an item outside the pattern can be added, or can replace items whose total is no larger."""
        exhausted = sum(
            1 << length
            for length, count in Counter(pattern).items()
            if count == self._left[length]
        )
        # Subset-sum bitsets, excluding the largest item: bit n is set if one item, or several together, total n.
        single_sums = multi_sums = 0
        for length in pattern[1:]:
            single_sums, multi_sums = (
                single_sums | 1 << length,
                multi_sums | (single_sums | multi_sums) << length,
            )
        larger_lengths, max_shift = (
            ((1 | single_sums | multi_sums) << 1, 1) if waste else (0, 0)
        )
        while max_shift < waste:
            step = min(max_shift, waste - max_shift)
            larger_lengths = larger_lengths | larger_lengths << step
            max_shift = max_shift + step
        return bool((multi_sums | larger_lengths) & self._available & ~exhausted)
