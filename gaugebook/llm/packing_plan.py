"""Plan how to bin-pack chunks into sequences using only a histogram of their lengths.

The histogram has at most ``capacity`` entries, so planning cost is independent of the chunk count.
"""

import bisect
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Maximum number of chunks combined in one subset-sum lookup to fill the remaining capacity.
_MAX_SEARCH_DEPTH = 3


class PackingPattern(NamedTuple):
    """A layout of ordered ``(length, count)`` chunk runs, shared by ``repeats`` sequences."""

    pieces: tuple[tuple[int, int], ...]
    repeats: int


class _ChunkPool:
    """Unassigned chunks, with a subset-sum index over combinations of up to three chunks.

    ``_ways[k, s]`` counts the subsets of ``k`` chunks whose lengths sum to ``s``. The index caps each
    length's count at three, so it only changes when a length is nearly exhausted.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_SEARCH_DEPTH + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in histogram.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        old_count = min(self.counts[length], _MAX_SEARCH_DEPTH)
        self.counts[length] += delta
        new_count = min(self.counts[length], _MAX_SEARCH_DEPTH)
        for _ in range(new_count - old_count):
            for size in range(_MAX_SEARCH_DEPTH, 0, -1):
                self._ways[size, length:] += self._ways[size - 1, :-length]
        for _ in range(old_count - new_count):
            for size in range(1, _MAX_SEARCH_DEPTH + 1):
                self._ways[size, length:] -= self._ways[size - 1, :-length]

    def longest(self, max_length: int) -> int:
        """Return the largest available length up to ``max_length``, or 0 if there is none."""
        lengths = np.flatnonzero(self.counts[: max_length + 1])
        return int(lengths[-1]) if len(lengths) else 0

    def take_complement(self, target: int) -> list[int] | None:
        """Remove the fewest chunks that sum to exactly ``target`` and return their lengths.

        Returns None if no subset of three or fewer chunks has that sum.
        """
        sizes = np.flatnonzero(self._ways[:, target])
        return self._take_set(int(sizes[0]), target) if len(sizes) else None

    def _take_set(self, size: int, target: int) -> list[int]:
        if size == 0:
            return []
        # Try even splits first to save the shortest chunks, which can fill almost any remaining space.
        lengths = np.arange(-(-target // size), target + 1)
        for length in lengths[
            (self.counts[lengths] > 0) & (self._ways[size - 1, target - lengths] > 0)
        ]:
            self.change(length, -1)
            if self._ways[size - 1, target - length]:
                return [int(length), *self._take_set(size - 1, int(target - length))]
            self.change(length, 1)
        raise AssertionError(
            f"the index lists {size} pieces of sum {target} that are not in stock"
        )


def _find_exact_fit(pool: _ChunkPool, capacity: int) -> Counter | None:
    """Return length counts that exactly fill a sequence starting with the longest chunk, or None.

    Greedily adds the longest chunk that fits until the free space can be filled exactly. The pool is
    restored before returning.
    """
    selected, free_space = [], capacity
    while free_space and (length := pool.longest(free_space)):
        pool.change(length, -1)
        added = [length, *(pool.take_complement(free_space - length) or [])]
        selected += added
        free_space -= sum(added)
    length_counts = Counter(selected)
    for length, count in length_counts.items():
        pool.change(length, count)
    return None if free_space else length_counts


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each chunk, longest first, to the sequence with the least free space that fits it.

    Sequences with the same layout are filled in bulk, so the cost does not grow with the counts.
    """
    bins = [(capacity, PackingPattern((), sum(histogram.values())))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, (length_counts, repeats) = bins.pop(
                bisect.bisect_left(bins, (length,))
            )
            per_bin = min(free_space // length, remaining)
            num_bins = min(repeats, remaining // per_bin)
            remaining -= per_bin * num_bins
            bisect.insort(
                bins,
                (
                    free_space - per_bin * length,
                    PackingPattern((*length_counts, (length, per_bin)), num_bins),
                ),
            )
            if num_bins < repeats:
                bisect.insort(
                    bins,
                    (free_space, PackingPattern(length_counts, repeats - num_bins)),
                )
    return [pattern for _, pattern in bins if pattern.pieces]


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover a histogram of lengths between 1 and ``capacity``.

    Each exact-fit combination is repeated as often as the counts allow. Lengths for which no exact
    fit is found fall back to :func:`best_fit_decreasing`.
    """
    pool = _ChunkPool(histogram, capacity)
    patterns = []
    residuals = {}
    while longest := pool.longest(capacity):
        length_counts = _find_exact_fit(pool, capacity)
        if length_counts is None:
            residuals[longest] = int(pool.counts[longest])
            pool.change(longest, -residuals[longest])
            continue
        repeats = min(
            int(pool.counts[length]) // count for length, count in length_counts.items()
        )
        for length, count in length_counts.items():
            pool.change(length, -count * repeats)
        patterns.append(
            PackingPattern(tuple(sorted(length_counts.items(), reverse=True)), repeats)
        )
    return patterns + best_fit_decreasing(residuals, capacity)
