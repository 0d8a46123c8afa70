"""A word-level generalized suffix automaton."""

from __future__ import annotations

import marshal
import zlib
from collections.abc import Iterable
from dataclasses import dataclass, field


@dataclass
class SuffixAutomaton:
    """Recognizes every word-level substring of the added passages, using at most two states per word.

    For each state, ``edges`` holds its transitions by word, ``longest`` the length of the longest substring
    that reaches it, and ``links`` its suffix link (the state of the longest suffix in a different state).
    """

    edges: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    longest: list[int] = field(default_factory=lambda: [0])

    @classmethod
    def from_bytes(cls, serialized: bytes) -> SuffixAutomaton:
        return cls(*marshal.loads(zlib.decompress(serialized)))

    def to_bytes(self) -> bytes:
        return zlib.compress(marshal.dumps((self.edges, self.links, self.longest)), 1)

    def add(self, words: Iterable[bytes]) -> list[int]:
        """Add a passage and return, for each word, the length of the longest previously seen substring ending there."""
        edges = self.edges
        links = self.links
        longest = self.longest
        last, match_lengths = 0, []
        for word in words:
            if word in edges[last]:
                last = match_state = self._successor(last, word)
            else:
                state, last = last, len(edges)
                edges.append({})
                links.append(0)
                longest.append(longest[state] + 1)
                while state >= 0 and word not in edges[state]:
                    edges[state][word] = last
                    state = links[state]
                links[last] = match_state = (
                    self._successor(state, word) if state >= 0 else 0
                )
            match_lengths.append(longest[match_state])
        return match_lengths

    def matching_statistics(self, words: Iterable[bytes]) -> list[int]:
        """Return, for each word, the length of the longest substring ending there that occurs in an added passage."""
        edges = self.edges
        links = self.links
        longest = self.longest
        state, match_length, match_lengths = 0, 0, []
        for word in words:
            while state and word not in edges[state]:
                state = links[state]
                match_length = longest[state]
            state = edges[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            match_lengths.append(match_length)
        return match_lengths

    def _successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning the target if needed."""
        edges = self.edges
        links = self.links
        longest = self.longest
        target = edges[state][word]
        if longest[target] == longest[state] + 1:
            return target
        clone = len(edges)
        edges.append(edges[target].copy())
        links.append(links[target])
        longest.append(longest[state] + 1)
        while state >= 0 and edges[state][word] == target:
            edges[state][word] = clone
            state = links[state]
        links[target] = clone
        return clone
