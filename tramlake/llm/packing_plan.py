"""Build a bin-packing plan for sequences from a histogram of piece lengths.

The cost depends only on the capacity, not on the number of pieces: a combination that fills a
sequence is applied in bulk, as many times as the counts allow.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout of piece `lengths` shared by `repeats` sequences, each with `gap` unused tokens."""

    gap: int
    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns covering all pieces, using exact fits first and best fit for the rest.

    Pieces longer than half the capacity each need their own sequence anyway, so both steps fill
    those sequences before shorter pieces are allowed to start new ones.
    """
    inventory = _PieceInventory(counts, capacity)
    patterns = []
    for min_first_length in (capacity // 2 + 1, 1):
        patterns += _pack_exact_fits(inventory, min_first_length)
        patterns += _pack_best_fit(inventory, min_first_length)
    return patterns


class _PieceInventory:
    """Counts of the remaining pieces by length, with a subset-sum index.

    `_ways[k][s]` counts the ordered choices of k available lengths that sum to s, for k up to 3.
    It gives a constant-time check of whether a gap can be filled, and is updated when a length
    is exhausted.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add pieces of the given length, or remove them if `count` is negative."""
        self.counts[length] += count
        sign = int(self.counts[length] > 0) - int(self._ways[1, length])
        if not sign:
            return
        # Apply the binomial expansion of (available lengths +/- this length) to the power k.
        for k, coefficients in ((3, (3, 3, 1)), (2, (2, 1)), (1, (1,))):
            for power, coeff in enumerate(coefficients, 1):
                if (shift := power * length) <= self.capacity:
                    self._ways[k, shift:] += (
                        coeff * sign**power * self._ways[k - power, :-shift]
                    )

    def longest(self, max_length: int) -> int:
        """Return the longest available length up to `max_length`, or 0 if there is none."""
        lengths = np.flatnonzero(self.counts[: max_length + 1])
        return int(lengths[-1]) if len(lengths) else 0

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """Return the fewest available piece lengths (at most three) that sum to `gap`, or None."""
        return next(
            (lengths for k in range(4) for lengths in self._choices(gap, k, ())), None
        )

    def _choices(
        self, gap: int, k: int, chosen: tuple[int, ...]
    ) -> Iterator[tuple[int, ...]]:
        if not self._ways[k, gap]:
            return
        if not k:
            yield chosen
            return
        # Try even splits first, to save the shortest pieces for the smallest gaps.
        candidates = np.flatnonzero(
            self._ways[1, : gap + 1] * self._ways[k - 1, gap::-1]
        )
        for length in candidates[candidates * k >= gap].tolist():
            if self.counts[length] > chosen.count(length):
                yield from self._choices(gap - length, k - 1, (*chosen, length))


def _pack_exact_fits(
    inventory: _PieceInventory, min_first_length: int
) -> Iterator[PackingPattern]:
    for first_length in range(inventory.capacity, min_first_length - 1, -1):
        while inventory.counts[first_length] and (
            lengths := _find_exact_fit(inventory, first_length)
        ):
            required = Counter(lengths).items()
            repeats = min(
                int(inventory.counts[length]) // count for length, count in required
            )
            for length, count in required:
                inventory.add(length, -count * repeats)
            yield PackingPattern(0, lengths, repeats)


def _find_exact_fit(
    inventory: _PieceInventory, first_length: int
) -> tuple[int, ...] | None:
    """Take the longest pieces until the gap can be filled exactly, then restore the inventory."""
    reserved = []
    gap = inventory.capacity
    complement = None
    length = first_length
    while length and complement is None:
        inventory.add(length, -1)
        reserved.append(length)
        gap -= length
        complement = inventory.complement(gap)
        length = inventory.longest(min(gap, length))
    for length, count in Counter(reserved).items():
        inventory.add(length, count)
    return None if complement is None else (*reserved, *complement)


def _pack_best_fit(
    inventory: _PieceInventory, min_first_length: int
) -> list[PackingPattern]:
    """Pack by best-fit decreasing: use the smallest gap that fits, or start a new sequence."""
    patterns: list[PackingPattern] = []
    for length in range(inventory.capacity, 0, -1):
        while remaining := int(inventory.counts[length]):
            best_index = bisect_left(patterns, (length,))
            if best_index < len(patterns):
                target = patterns.pop(best_index)
            elif length >= min_first_length:
                target = PackingPattern(inventory.capacity, (), remaining)
            else:
                break
            per_sequence = min(target.gap // length, remaining)
            n_sequences = min(target.repeats, remaining // per_sequence)
            inventory.add(length, -per_sequence * n_sequences)
            lengths = target.lengths + (length,) * per_sequence
            insort(
                patterns,
                PackingPattern(
                    target.gap - per_sequence * length, lengths, n_sequences
                ),
            )
            if target.lengths and target.repeats > n_sequences:
                insort(patterns, target._replace(repeats=target.repeats - n_sequences))
    return patterns
