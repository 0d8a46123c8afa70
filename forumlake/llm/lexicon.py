"""Sparse linear classifier over whole-word and word-prefix features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forumlake.llm.arrays import RaggedArray, find_sorted_indices
from forumlake.llm.words import Words, to_binary_array, text_bytes

# Prefixes of these byte lengths approximate a word's stem, so that its inflected forms also match.
_STEM_BYTES = (4, 5, 6, 7, 8)
_LETTERS_ONLY = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)],
    np.uint8,
)
_L1_PENALTY, _L2_PENALTY = 0.02, 0.02
_STEPS, _STEP_SIZE = 1000, 1.0


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem, and each text's word count, ignoring case and punctuation."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    words = Words(to_binary_array(RaggedArray(_LETTERS_ONLY[data], offsets)))
    row_indices, lengths = (
        np.repeat(np.arange(len(texts), dtype=np.int32), words.counts),
        words.ends - words.starts,
    )
    feature_groups = [(row_indices, words.hashes())] + [
        (row_indices[lengths >= size], words.heads(size)[lengths >= size])
        for size in _STEM_BYTES
    ]
    row_indices, feature_hashes = map(np.concatenate, zip(*feature_groups))
    return row_indices, feature_hashes.view(np.int64), words.counts


def strength(n_words: np.ndarray) -> np.ndarray:
    """Return the length-normalized value of one feature occurrence. Longer texts have more chance matches, so each counts less."""
    return 10 / np.sqrt(n_words + 50)


@dataclass(frozen=True)
class LexiconClassifier:
    """Logistic regression with non-negative weights. ``cues`` holds the sorted feature hashes."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        row_indices: np.ndarray,
        feature_hashes: np.ndarray,
        values: np.ndarray,
        labels: np.ndarray,
    ) -> LexiconClassifier:
        """Fit to a sparse matrix in coordinate (COO) form, using projected AdaGrad with an elastic-net penalty.

        One pseudo-example per label keeps the bias finite, so an empty training set gives a score of 0.5.
        """
        vocabulary, col_indices = np.unique(feature_hashes, return_inverse=True)
        parameters = np.zeros(len(vocabulary) + 1)
        squared_grad_sum = np.ones(len(vocabulary) + 1)
        weights, bias = parameters[:-1], parameters[-1:]
        bias += np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        for _ in range(_STEPS):
            errors = (
                _sigmoid(
                    bias
                    + np.bincount(
                        row_indices, weights[col_indices] * values, len(labels)
                    )
                )
                - labels
            )
            weight_gradient = (
                np.bincount(col_indices, errors[row_indices] * values, len(vocabulary))
                + _L1_PENALTY
                + _L2_PENALTY * weights
            )
            gradient = np.append(weight_gradient, errors.sum() + 2 * _sigmoid(bias) - 1)
            squared_grad_sum += gradient**2
            parameters -= _STEP_SIZE * gradient / np.sqrt(squared_grad_sum)
            np.maximum(weights, 0, out=weights)
        return cls(vocabulary[weights > 0], weights[weights > 0], float(bias[0]))

    def score(self, texts: pa.Array) -> np.ndarray:
        row_indices, feature_hashes, n_words = extract_features(texts)
        col_indices = find_sorted_indices(self.cues, feature_hashes)
        weight_sums = np.bincount(
            row_indices[col_indices >= 0],
            self.weights[col_indices[col_indices >= 0]],
            len(texts),
        )
        return _sigmoid(self.bias + weight_sums * strength(n_words))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
