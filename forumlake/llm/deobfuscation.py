"""Normalize leetspeak, inserted separators and repeated letters with a noisy-channel model.

The observed text is treated as a corrupted form of the intended text. Each character has a few
candidates, each with a channel cost, which together form a lattice. The Viterbi algorithm finds the
lowest-cost path under these costs and a character language model trained on the corpus.

All paths converge after a few unambiguous characters. The lattice therefore splits into short
independent *segments*, and the segments of a whole batch of texts are decoded in one vectorized pass.
"""

from __future__ import annotations

from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa

from forumlake.llm.arrays import RaggedArray, concat_ranges, run_offsets
from forumlake.llm.letter_model import (
    NUM_CONTEXTS,
    PADDING,
    COST_UNITS_PER_NAT,
    ORDER,
    advance_contexts,
    to_code_points,
    to_letter_codes,
)

# Letters that digits and symbols commonly replace, and separators commonly inserted between letters.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
SEPARATORS = " .-_*~/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
# Homoglyphs that are treated as plain punctuation at the end of a word.
_TRAILING_PUNCTUATION = "!*"

# Channel costs for: replacing or keeping a homoglyph; deleting an in-word separator or a repeated
# letter; and deleting or keeping a gap between spaced-out letters.
_SUBSTITUTED = 2 * COST_UNITS_PER_NAT
_LITERAL = 9 * COST_UNITS_PER_NAT
_INNER_MARK = 2 * COST_UNITS_PER_NAT
_DOUBLED = 6 * COST_UNITS_PER_NAT
_STRETCHED = COST_UNITS_PER_NAT // 2
_INSERTED_GAP = COST_UNITS_PER_NAT // 2
_MEANT_GAP = 5 * COST_UNITS_PER_NAT

_MAX_GAP = 3
# Longer than any real word. Longer segments are split, and each chunk uses the preceding observed text as context.
_SEGMENT_LENGTH = 64
_COST_BITS = 16
_DROPPED = -1


def _build_char_index_table(characters: str) -> np.ndarray:
    """Build a lookup table from code point to 1-based index in ``characters``. Read it with ``mode="clip"``."""
    table = np.zeros(max(map(ord, characters)) + 2, np.uint8)
    table[list(map(ord, characters))] = range(1, len(characters) + 1)
    return table


def _letter_bitmask(character: str) -> int:
    """Return a bitmask of the letters a-z that the character can represent."""
    candidates = HOMOGLYPHS.get(character, character.lower())
    return sum(
        1 << bit for bit, letter in enumerate(ascii_lowercase) if letter in candidates
    )


_LOOKALIKE = _build_char_index_table("".join(HOMOGLYPHS))
_SEPARATOR = _build_char_index_table(SEPARATORS)
_LETTER_BITMASKS = np.int32(
    [_letter_bitmask(chr(code_point)) for code_point in range(len(_LOOKALIKE))]
)
_HOMOGLYPH_CANDIDATES = RaggedArray.of_sizes(
    np.int32(list(map(ord, "".join(HOMOGLYPHS.values())))),
    [0, *map(len, HOMOGLYPHS.values())],
)


def deobfuscate(texts: pa.Array, letter_costs: np.ndarray) -> pa.Array:
    """Return the most likely intended form of each text, given the cost table from ``train_letter_model``."""
    observed, offsets = to_code_points(texts)
    decoded = viterbi(Lattice(observed), letter_costs)
    is_dropped = decoded == _DROPPED
    joined = decoded[~is_dropped].tobytes().decode("utf-32-le")
    offsets = offsets - np.flatnonzero(is_dropped).searchsorted(offsets)
    return pa.array(
        [
            joined[start : end - len(PADDING)]
            for start, end in pairwise(offsets.tolist())
        ],
        pa.large_string(),
    )


class Lattice:
    """Decoding candidates for each character in ``written``: keep it, substitute a similar letter, or delete it."""

    def __init__(self, code_points: np.ndarray):
        self.written = code_points
        self._is_letter = to_letter_codes(code_points) > 0
        self._lookalikes = _LOOKALIKE.take(code_points, mode="clip")
        self._is_wordlike = self._is_letter | (self._lookalikes > 0)
        for punctuation in _TRAILING_PUNCTUATION:
            self._is_wordlike &= code_points != ord(punctuation)
        # A drop cost of 0 means that the character cannot be dropped.
        self._keep_costs, self._drop_costs = np.zeros((2, len(code_points)), np.uint8)
        self._offer_separators()
        self._offer_lookalikes()
        self._offer_repeats()

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each segment."""
        ambiguous = np.flatnonzero((self._lookalikes | self._drop_costs) > 0)
        runs = run_offsets(np.cumsum(np.diff(ambiguous, prepend=0) >= ORDER))
        starts = ambiguous[runs[:-1]]
        ends = ambiguous[runs[1:] - 1] + ORDER
        num_chunks = -((starts - ends) // _SEGMENT_LENGTH)
        starts = np.repeat(starts, num_chunks) + _SEGMENT_LENGTH * concat_ranges(
            0, num_chunks
        )
        return starts, np.minimum(starts + _SEGMENT_LENGTH, np.repeat(ends, num_chunks))

    def readings(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each candidate's index into ``positions``, decoded code point and channel cost."""
        substitutable = np.flatnonzero(self._lookalikes[positions])
        droppable = np.flatnonzero(self._drop_costs[positions])
        letters = _HOMOGLYPH_CANDIDATES.take(self._lookalikes[positions[substitutable]])
        candidates = [
            (
                np.arange(len(positions)),
                self.written[positions],
                self._keep_costs[positions],
            ),
            (
                substitutable[letters.owners],
                letters.values,
                np.full(len(letters.values), _SUBSTITUTED),
            ),
            (
                droppable,
                np.full(len(droppable), _DROPPED),
                self._drop_costs[positions[droppable]],
            ),
        ]
        return tuple(map(np.concatenate, zip(*candidates)))

    def _offer_separators(self) -> None:
        """Allow deleting in-word separators and the gaps between three or more isolated letters."""
        is_symbol = self._is_letter | (self._lookalikes > 0)
        is_separator = _SEPARATOR.take(self.written, mode="clip") > 0
        is_inside_word = np.roll(is_symbol, 1) & np.roll(is_symbol, -1)
        self._drop_costs[is_separator & is_inside_word & (self.written != ord(" "))] = (
            _INNER_MARK
        )
        isolated = np.flatnonzero(
            is_symbol & ~np.roll(self._is_wordlike, 1) & ~np.roll(self._is_wordlike, -1)
        )
        gap_sizes = np.diff(isolated) - 1
        gap_sizes[gap_sizes > _MAX_GAP] = 0
        candidate_gaps = RaggedArray.of_sizes(
            concat_ranges(isolated[:-1] + 1, gap_sizes), gap_sizes
        )
        is_gap = gap_sizes > 0
        is_gap[candidate_gaps.owners[~is_separator[candidate_gaps.values]]] = False
        padded_is_gap = np.pad(is_gap, 1)
        gap_positions = candidate_gaps.take(
            np.flatnonzero(is_gap & (padded_is_gap[:-2] | padded_is_gap[2:]))
        ).values
        self._drop_costs[gap_positions], self._keep_costs[gap_positions] = (
            _INSERTED_GAP,
            _MEANT_GAP,
        )

    def _offer_lookalikes(self) -> None:
        """Restrict edits to symbols adjacent to a letter, directly or via other symbols; the rest cannot be in a word."""
        positions = np.flatnonzero((self._lookalikes | self._drop_costs) > 0)
        runs = run_offsets(positions - np.arange(len(positions)))
        follows_letter, precedes_letter = (
            np.repeat(self._is_letter[neighbors], np.diff(runs))
            for neighbors in (positions[runs[:-1]] - 1, positions[runs[1:] - 1] + 1)
        )
        is_editable = precedes_letter | follows_letter & (
            self._is_wordlike[positions] | self._is_wordlike[positions + 1]
        )
        self._keep_costs[positions[self._lookalikes[positions] > 0]] = _LITERAL
        for array in (self._lookalikes, self._keep_costs, self._drop_costs):
            array[positions[~is_editable]] = 0

    def _offer_repeats(self) -> None:
        """Allow deleting repeated letters. Doubles cost more to delete, as they are common in real words and triples are not."""
        bitmasks = _LETTER_BITMASKS.take(self.written, mode="clip")
        is_repeat = (self._is_letter | (self._lookalikes > 0)) & (self._drop_costs == 0)
        is_repeat[1:] &= (self.written[1:] == self.written[:-1]) | (
            bitmasks[1:] & bitmasks[:-1] > 0
        )
        repeats = np.flatnonzero(is_repeat)
        self._drop_costs[repeats] = np.where(
            is_repeat[repeats - 1] | is_repeat[repeats + 1], _STRETCHED, _DOUBLED
        )


def viterbi(lattice: Lattice, letter_costs: np.ndarray) -> np.ndarray:
    """Decode each character along the lowest-cost path, keeping only the best path per context at each step."""
    starts, ends = lattice.stretches()
    segment_ids, (contexts, costs) = np.arange(len(starts)), np.zeros(
        (2, len(starts)), np.int64
    )
    for lag in range(ORDER - 1, 0, -1):
        contexts = advance_contexts(
            contexts, to_letter_codes(lattice.written[starts - lag])
        )
    backpointers, active = [], segment_ids
    while len(active):
        positions = starts[segment_ids[active]] + len(backpointers)
        path_indices, candidates, channel_costs = lattice.readings(positions)
        parents = active[path_indices]
        positions = positions[path_indices]
        codes = to_letter_codes(candidates)
        is_emitted = candidates != _DROPPED
        segment_ids = segment_ids[parents]
        contexts = contexts[parents]
        costs = (
            costs[parents] + channel_costs + letter_costs[contexts, codes] * is_emitted
        )
        is_last = positions + 1 == ends[segment_ids]
        contexts = (
            np.where(is_emitted, advance_contexts(contexts, codes), contexts) * ~is_last
        )
        states = segment_ids * NUM_CONTEXTS + contexts
        order = np.argsort(states << _COST_BITS | costs, kind="stable")
        best = order[run_offsets(states[order])[:-1]]
        backpointers.append(
            (
                parents[best],
                positions[best],
                candidates[best],
                np.flatnonzero(is_last[best]),
            )
        )
        segment_ids = segment_ids[best]
        contexts = contexts[best]
        costs = costs[best]
        active = np.flatnonzero(~is_last[best])
    decoded, selected = lattice.written.copy(), active
    for parents, positions, candidates, finished in reversed(backpointers):
        selected = np.concatenate([selected, finished])
        decoded[positions[selected]], selected = candidates[selected], parents[selected]
    return decoded
