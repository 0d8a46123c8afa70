"""Brute-force reference implementations of the corpus operators, for small inputs."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_duplicate_windows(texts, window_size):
    """Return each document's words after removing those covered by a previously seen window."""
    seen_windows, deduplicated = set(), {}
    for doc_id in sorted(texts):
        doc_words, duplicate_positions = words(texts[doc_id]), set()
        for start in range(len(doc_words) - window_size + 1):
            window = tuple(doc_words[start : start + window_size])
            if window in seen_windows:
                duplicate_positions.update(range(start, start + window_size))
            seen_windows.add(window)
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(doc_words)
            if position not in duplicate_positions
        ]
    return deduplicated


def groups(node_ids, edges):
    """Map each node to its degree and the smallest ID in its connected component."""
    neighbours = {node: set() for node in node_ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for root in sorted(node_ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {node: (len(neighbours[node]), component_ids[node]) for node in node_ids}


def jaccard_groups(texts, shingle_size=5, threshold=0.8):
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        doc_words = words(text)
        shingles[doc_id] = {
            tuple(doc_words[start : start + shingle_size])
            for start in range(max(len(doc_words) - shingle_size + 1, bool(doc_words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= threshold
    ]
    return groups(texts, edges)


def is_finite(vector):
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def cosine_groups(rows, threshold=0.98):
    vectors_by_label_and_dim = defaultdict(dict)
    edges = []
    for vec_id, vector, label in rows:
        if label is not None and is_finite(vector) and any(vector):
            vectors_by_label_and_dim[label, len(vector)][vec_id] = np.array(
                vector
            ) / math.hypot(*vector)
    for unit_vectors in vectors_by_label_and_dim.values():
        edges += [
            (a, b)
            for a, b in combinations(unit_vectors, 2)
            if unit_vectors[a] @ unit_vectors[b] >= threshold
        ]
    return groups([row[0] for row in rows], edges)


def top_k(vectors, query_ids, k):
    """Return each query's top-k (query_id, rank, id, score) rows by dot product. Vectors map terms to weights."""
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(
                weight * vector.get(term, 0)
                for term, weight in vectors[query_id].items()
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(rows)


class UnigramModel:
    """A unigram model with add-one smoothing over ASCII-lowercased words. ``None`` is the end-of-text token."""

    def __init__(self, texts):
        self.counts = Counter(token for text in texts for token in self.tokens(text))
        self.total = self.counts.total()

    @staticmethod
    def tokens(text):
        return [*(text or "").encode().lower().split(), None]

    def describe(self, text):
        """Return (token count, in-vocabulary token count, training token count, log10 probability) for the text."""
        counts = [self.counts[token] for token in self.tokens(text)]
        log_probability = math.fsum(
            math.log10((count + 1) / (self.total + len(self.counts) + 1))
            for count in counts
        )
        return len(counts), sum(map(bool, counts)), self.total, log_probability
