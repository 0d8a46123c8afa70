"""Byte-pair encoding (BPE) using a table of each prefix's last token, without running merges on the text.

A token sequence is a text's encoding if and only if every adjacent pair is *compatible*: encoding their
concatenation yields the same two tokens. Each prefix therefore has exactly one possible last token: of
the tokens ending at that position, the one compatible with the last token of the preceding prefix.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache, lru_cache
from itertools import pairwise
from math import inf

import ahocorasick

_CACHED_PAIRS = 1 << 18


class PrefixTable:
    """Tokenizes texts identically to BPE that merges the highest-scoring pair first, breaking ties leftmost."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._history = cache(self._merge_history)
        self._compatible = lru_cache(_CACHED_PAIRS)(self._stay_apart)
        self._matcher = ahocorasick.Automaton()
        for piece in scores:
            self._matcher.add_word(piece, (piece, len(piece)))
        self._matcher.make_automaton()

    def split(self, text: str) -> list[str]:
        """Split the text into tokens. An out-of-vocabulary character becomes its own token."""
        # The trailing sentinel is read at index -1 and represents the empty prefix.
        last_token = [*text, ""]
        is_compatible, resolved_end = self._compatible, -1
        # Matches are ordered by end position, longest first; a single character is the fallback.
        for end, (piece, length) in self._matcher.iter(text):
            if end > resolved_end and (
                length == 1 or is_compatible(last_token[end - length], piece)
            ):
                last_token[end], resolved_end = piece, end
        tokens, end = [], len(text) - 1
        while end >= 0:
            tokens.append(last_token[end])
            end -= len(last_token[end])
        return tokens[::-1]

    def _merge_history(self, token: str) -> list[tuple[str, str, float]]:
        """Return (first part, last part, next merge score) for each step of encoding the token in isolation.

        Returns an empty list if the merges never produce the token.
        """
        parts, history = list(token), []
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -inf) for left, right in pairwise(parts)
            ]
            best_score = max(scores)
            if best_score == -inf:
                return []
            history.append((parts[0], parts[-1], best_score))
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*history, (token, token, -inf)]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check compatibility by replaying both tokens' merges in order; no cross-boundary merge may take priority."""
        if not left or not self._history(right):
            return bool(self._history(right))
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (_, left_edge, left_score), (right_edge, _, right_score) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = self._scores.get(left_edge + right_edge, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                _, left_edge, left_score = next(left_steps)
            else:
                right_edge, _, right_score = next(right_steps)
