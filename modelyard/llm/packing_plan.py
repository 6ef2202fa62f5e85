"""Plan the bin packing of pieces into sequences, using only a histogram of piece lengths.

Identical sequences are planned together, so time and memory depend on the capacity and not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

MAX_FILLERS = 3


class PackingPattern(NamedTuple):
    """``n_sequences`` sequences that each hold the same ``(length, count)`` runs of pieces."""

    runs: tuple[tuple[int, int], ...]
    n_sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack all pieces, using exact fits first and best-fit decreasing for the rest.

    In descending length order, the space left by a piece is looked up among the sums of one, two and three available
    lengths, and a combination that fills it exactly is repeated as often as the remaining counts allow.

    Splitting a gap evenly saves short pieces for small gaps, while splitting it unevenly uses up long pieces early.
    Neither is always better, so both are tried and the plan with fewer sequences is returned.
    """
    plans = [
        _build_plan(counts, capacity, split_evenly) for split_evenly in (True, False)
    ]
    return min(
        plans, key=lambda patterns: sum(pattern.n_sequences for pattern in patterns)
    )


def _build_plan(
    counts: Mapping[int, int], capacity: int, split_evenly: bool
) -> list[PackingPattern]:
    inventory = _PieceInventory(counts, capacity, split_evenly)
    patterns = []
    unmatched = {}
    for length in sorted(counts, reverse=True):
        while inventory.counts[length]:
            match = next(inventory.exact_fills(length), None)
            if match is None:
                unmatched[length] = int(inventory.counts[length])
                inventory.take(length, unmatched[length])
            else:
                patterns.append(match)
                for piece_length, n in match.runs:
                    inventory.take(piece_length, n * match.n_sequences)
    return patterns + best_fit_decreasing(unmatched, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the sequence with the least free space that fits it, or to a new one."""
    by_free_space: list[list[PackingPattern]] = [[] for _ in range(capacity)] + [
        [PackingPattern((), sum(counts.values()))]
    ]
    for length, remaining in sorted(counts.items(), reverse=True):
        free_space = length
        while remaining:
            while not by_free_space[free_space]:
                free_space += 1
            runs, n_open = by_free_space[free_space].pop()
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_open, remaining // per_sequence)
            by_free_space[free_space - per_sequence * length].append(
                PackingPattern((*runs, (length, per_sequence)), n_filled)
            )
            if n_open > n_filled:
                by_free_space[free_space].append(
                    PackingPattern(runs, n_open - n_filled)
                )
            remaining -= per_sequence * n_filled
    return [pattern for patterns in by_free_space[:capacity] for pattern in patterns]


class _PieceInventory:
    """Remaining piece counts, with subset-sum tables counting the ways to reach each sum from 0 to 3 lengths."""

    def __init__(
        self, counts: Mapping[int, int], capacity: int, split_evenly: bool
    ) -> None:
        self.capacity = capacity
        self.evenly = split_evenly
        self.counts = np.array(
            [counts.get(length, 0) for length in range(capacity + 1)], np.int64
        )
        self.ways = np.zeros((MAX_FILLERS + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length in np.flatnonzero(self.counts):
            self._index(length, 1)

    def exact_fills(self, length: int) -> Iterator[PackingPattern]:
        """Yield available patterns that include a piece of ``length`` and fill a sequence, fewest pieces first."""
        for n_fillers in range(MAX_FILLERS + 1):
            for fillers in self._combinations(self.capacity - length, n_fillers):
                needed = Counter((length, *fillers))
                if n_sequences := min(
                    int(self.counts[piece_length]) // n
                    for piece_length, n in needed.items()
                ):
                    yield PackingPattern(tuple(needed.items()), n_sequences)

    def take(self, length: int, n: int) -> None:
        self.counts[length] -= n
        if not self.counts[length]:
            self._index(length, -1)

    def _combinations(self, gap: int, n: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations of ``n`` lengths that sum to ``gap``, pruning the search with the subset-sum tables."""
        if not self.ways[n, gap]:
            return
        if n == 0:
            yield ()
            return
        candidates = np.arange(-(-gap // n), gap + 1)[:: 1 if self.evenly else -1]
        for first in candidates[
            (self.counts[candidates] > 0) & (self.ways[n - 1, gap - candidates] > 0)
        ].tolist():
            for rest in self._combinations(gap - first, n - 1):
                yield (first, *rest)

    def _index(self, length: int, sign: int) -> None:
        """Add a length to the subset-sum tables, or remove it if ``sign`` is negative."""
        sizes = range(1, MAX_FILLERS + 1)
        for n in sizes if sign > 0 else reversed(sizes):
            self.ways[n, length:] += (
                sign * self.ways[n - 1, : self.capacity + 1 - length]
            )
