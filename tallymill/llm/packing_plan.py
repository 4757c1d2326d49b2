"""Bin packing over a histogram of chunk lengths, preferring exact fits.

Each sequence starts with the longest remaining chunk. A subset-sum index over one, two and three
available chunks shows in constant time whether the remaining capacity can be filled exactly. The
resulting layout is repeated as often as the counts allow. Chunks for which no exact fit is found
are packed last, using best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENT = 3


class Layout(NamedTuple):
    """A sequence's chunk count per length, and the number of sequences that use this layout."""

    lengths: Counter[int]
    n_sequences: int


def plan_layouts(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Return layouts that together hold exactly ``counts[length]`` chunks of each length."""
    pool = _ChunkPool(counts, capacity)
    layouts, residual_counts = [], {}
    while max_length := pool.longest(capacity):
        if lengths := pool.take_exact_fill(max_length):
            repeats = min(
                int(pool.counts[length]) // n_chunks
                for length, n_chunks in lengths.items()
            )
            for length, n_chunks in lengths.items():
                pool.change(length, -n_chunks * repeats)
            layouts.append(Layout(lengths, 1 + repeats))
        else:
            residual_counts[max_length] = int(pool.counts[max_length])
            pool.change(max_length, -residual_counts[max_length])
    return layouts + _best_fit_decreasing(residual_counts, capacity)


class _ChunkPool:
    """Available chunks. ``ways[n, total]`` counts the n-chunk subsets with that total length."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.ways = np.zeros((_MAX_COMPLEMENT + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, count in counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Add or remove chunks, indexing only as many per length as a complement can use."""
        indexed_before = min(self.counts[length], _MAX_COMPLEMENT)
        self.counts[length] += delta
        indexed_after = min(self.counts[length], _MAX_COMPLEMENT)
        for _ in range(indexed_before, indexed_after):
            self.ways[1:, length:] += self.ways[:-1, :-length].copy()
        for _ in range(indexed_after, indexed_before):
            for n in range(1, _MAX_COMPLEMENT + 1):
                self.ways[n, length:] -= self.ways[n - 1, :-length]

    def longest(self, limit: int) -> int:
        """Return the largest available chunk length up to ``limit``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: limit + 1]).max(initial=0))

    def take_exact_fill(self, first_length: int) -> Counter[int] | None:
        """Remove and return chunks that fill one sequence exactly, or None if no fit is found.

        Long chunks are added greedily until the index has a complement for the remaining capacity.
        """
        selected = []
        remaining = self.capacity
        length = first_length
        while length:
            self.change(length, -1)
            selected.append(length)
            remaining -= length
            if self.ways[:, remaining].any():
                min_chunks = int(np.argmax(self.ways[:, remaining] > 0))
                return Counter(selected + self._take_complement(remaining, min_chunks))
            length = self.longest(remaining)
        for length in selected:
            self.change(length, 1)
        return None

    def _take_complement(self, target_sum: int, n: int) -> list[int]:
        """Remove ``n`` chunks whose lengths add up to ``target_sum``, and return those lengths.

        Prefer frequent lengths, then an even split, which saves short chunks for small gaps.
        """
        if n == 0:
            return []
        lengths = np.flatnonzero(self.counts[: target_sum + 1])
        lengths = lengths[self.ways[n - 1, target_sum - lengths] > 0]
        available = self.counts[lengths]
        if n == 2:
            available = np.minimum(available, self.counts[target_sum - lengths])
        for length in lengths[
            np.lexsort((abs(lengths * n - target_sum), -available))
        ].tolist():
            self.change(length, -1)
            if self.ways[n - 1, target_sum - length]:
                return [length, *self._take_complement(target_sum - length, n - 1)]
            self.change(length, 1)
        raise AssertionError("the index of sums promised a complement")


def _best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Pack chunks by best-fit decreasing, filling all sequences that share a layout in one step."""

    def get_free_space(layout: Layout) -> int:
        return capacity - sum(
            length * n_chunks for length, n_chunks in layout.lengths.items()
        )

    layouts: list[Layout] = []
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            index = bisect_left(layouts, length, key=get_free_space)
            best_fit = (
                layouts.pop(index)
                if index < len(layouts)
                else Layout(Counter(), n_remaining)
            )
            n_chunks = min(get_free_space(best_fit) // length, n_remaining)
            n_filled = min(best_fit.n_sequences, n_remaining // n_chunks)
            n_remaining -= n_chunks * n_filled
            insort(
                layouts,
                Layout(best_fit.lengths + Counter({length: n_chunks}), n_filled),
                key=get_free_space,
            )
            if best_fit.lengths and n_filled < best_fit.n_sequences:
                insort(
                    layouts,
                    Layout(best_fit.lengths, best_fit.n_sequences - n_filled),
                    key=get_free_space,
                )
    return layouts
