"""Build a bin-packing plan for training sequences from a histogram of piece lengths.

Sequences with the same layout are grouped into one pattern, so the plan's size and cost depend on
the sequence capacity rather than the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple

_get_gap = attrgetter("gap")


class PackingPattern(NamedTuple):
    """A layout of (length, copies) ``runs`` and ``gap`` unused tokens, repeated ``sequences`` times."""

    runs: tuple[tuple[int, int], ...]
    gap: int
    sequences: int

    def adding(self, length: int, copies: int, num_sequences: int) -> PackingPattern:
        runs = (*self.runs, (length, copies)) if copies else self.runs
        return PackingPattern(runs, self.gap - length * copies, num_sequences)


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack all ``counts[length]`` pieces of each length from 1 to ``capacity``.

    Starting with the longest piece, fill the remaining space exactly with up to three available pieces.
    Pieces with no exact fit are then packed with best-fit decreasing.
    """
    inventory = _PieceInventory(counts)
    patterns = []
    for length in sorted(counts, reverse=True):
        while inventory.counts[length] and (
            combination := inventory.complete(length, capacity - length)
        ):
            patterns.append(
                PackingPattern(
                    tuple(combination.items()), 0, inventory.consume(combination)
                )
            )
    return patterns + best_fit_decreasing(+inventory.counts, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence that has room for it."""
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(patterns, length, key=_get_gap)
            best_fit = (
                patterns.pop(index)
                if index < len(patterns)
                else PackingPattern((), capacity, remaining)
            )
            max_copies = best_fit.gap // length
            num_placed = min(remaining, max_copies * best_fit.sequences)
            num_filled, remainder = divmod(num_placed, max_copies)
            num_partial = int(remainder > 0)
            num_unchanged = (
                best_fit.sequences - num_filled - num_partial if best_fit.runs else 0
            )
            for copies, num_sequences in (
                (max_copies, num_filled),
                (remainder, num_partial),
                (0, num_unchanged),
            ):
                if num_sequences:
                    insort(
                        patterns,
                        best_fit.adding(length, copies, num_sequences),
                        key=_get_gap,
                    )
            remaining -= num_placed
    return patterns


class _PieceInventory:
    """Tracks available pieces, with hash indexes from a target sum to the matching pairs and triples of lengths.

    A pair is indexed by its shorter length, and a triple by its shortest, with the other two looked up as
    a pair. The most balanced combination is tried first, which saves short pieces for gaps that only they
    can fill. Counts only decrease, so exhausted entries are permanently removed from their index.
    """

    def __init__(self, counts: Mapping[int, int]):
        self.counts = Counter(counts)
        self._lengths = sorted(counts)
        self._pairs: dict[int, list[int]] = {}
        self._triples: dict[int, list[int]] = {}

    def complete(self, length: int, gap: int) -> Counter[int] | None:
        """Return the copies per length for a full sequence starting with ``length``, or None if none is available."""
        singles = [(gap,) if gap else ()]
        for candidates in (singles, self._pairs_of(gap), self._triples_of(gap)):
            for candidate in candidates:
                combination = Counter((length, *candidate))
                if all(
                    self.counts[piece_length] >= copies
                    for piece_length, copies in combination.items()
                ):
                    return combination
        return None

    def consume(self, combination: Counter[int]) -> int:
        """Subtract the combination as many times as the counts allow, and return the number of sequences filled."""
        num_sequences = min(
            self.counts[length] // copies for length, copies in combination.items()
        )
        self.counts.subtract(
            {length: copies * num_sequences for length, copies in combination.items()}
        )
        return num_sequences

    def _entries(
        self, index: dict[int, list[int]], total: int, num_parts: int
    ) -> list[int]:
        if total not in index:
            index[total] = self._lengths[
                : bisect_left(self._lengths, total // num_parts + 1)
            ]
        return index[total]

    def _pairs_of(self, total: int) -> Iterator[tuple[int, int]]:
        entries = self._entries(self._pairs, total, 2)
        for i in reversed(range(len(entries))):
            shorter = entries[i]
            if self.counts[shorter] and self.counts[total - shorter]:
                yield total - shorter, shorter
            else:
                del entries[i]

    def _triples_of(self, total: int) -> Iterator[tuple[int, int, int]]:
        entries = self._entries(self._triples, total, 3)
        for i in reversed(range(len(entries))):
            shortest, is_exhausted = entries[i], True
            for longest, middle in (
                self._pairs_of(total - shortest) if self.counts[shortest] else ()
            ):
                if middle < shortest:
                    break
                is_exhausted = False
                yield longest, middle, shortest
            if is_exhausted:
                del entries[i]
