"""Maximum-entropy language model with hashed features and a class-factored softmax.

A token is predicted in three stages: its class, its member within that class, and the token among
those that share the member. The most frequent tokens each have a dedicated member; all others are
bucketed by their first and last letters. The first two stages are softmaxes over hashed weights, and
the last uses add-one counts. With all weights at 0, the model reduces to an add-one unigram model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forumlake.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix
from forumlake.llm.words import Words

CLASSES = MEMBERS = 32
NUM_DEDICATED_OUTCOMES = CLASSES * MEMBERS // 2
# Each feature combines the tokens at these distances before the target: a word trigram, plus a bigram and
# two skip-grams over the tokens' outcomes, which generalize to rare words.
_WORD_FEATURES = ((1, 2),)
_OUTCOME_FEATURES = ((1,), (2,), (3,))
_END, _BEFORE_TEXT = mix(np.uint64([1, 2]))
_BATCH_TOKENS = 1024
# Counts are fixed-point integers with this scale, so that sums do not depend on summation order.
_COUNT_UNIT = 64
# All features of a token are updated together, so the step size is divided among them.
_LEARNING_RATE = 1 / len(_WORD_FEATURES + _OUTCOME_FEATURES)
# Pseudo-count added to both observed and expected counts to damp updates to rarely seen weights.
_DAMPING_COUNT = 3


class TokenBatch:
    """Tokenized texts as 64-bit ``hashes``: the ASCII-lowercased words of each text, followed by an end token."""

    def __init__(self, texts: pa.Array):
        words = Words(pc.ascii_lower(texts))
        self.hashes = RaggedArray.of_sizes(
            np.insert(words.hashes(), words.offsets[1:], _END), words.counts + 1
        )

        def hash_byte_pair(
            first: np.ndarray, second: np.ndarray, num_buckets: int
        ) -> np.ndarray:
            return (
                mix(words.data[first].astype(np.uint64) << 8 | words.data[second])
                % num_buckets
            )

        last = words.ends - 1
        prefix_buckets = hash_byte_pair(
            words.starts, np.minimum(words.starts + 1, last), CLASSES // 2
        )
        suffix_buckets = hash_byte_pair(
            np.maximum(last - 1, words.starts), last, MEMBERS
        )
        affix_buckets = (prefix_buckets * MEMBERS + suffix_buckets).astype(np.int64)
        self.shared_outcomes = NUM_DEDICATED_OUTCOMES + np.insert(
            affix_buckets, words.offsets[1:], 0
        )


@dataclass
class MaxEntModel:
    """``masses`` holds the add-one count of each outcome, a (class, member) pair; ``weights`` has one row per hash bucket."""

    masses: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, masses: np.ndarray, hash_bits: int) -> MaxEntModel:
        return cls(masses, np.zeros((1 << hash_bits, MEMBERS), np.float32))

    def log10_per_count(self, tokens: RaggedArray, outcomes: np.ndarray) -> np.ndarray:
        """Return log10(conditional probability / add-one count) for each token."""
        priors = self._priors()
        lifts = np.ones(len(outcomes))
        for softmax_ids, targets, weight_rows in self._decisions(tokens, outcomes):
            for batch in (
                slice(start, start + _BATCH_TOKENS)
                for start in range(0, len(outcomes), _BATCH_TOKENS)
            ):
                logits = self.weights.take(weight_rows[0, batch], axis=0)
                for feature_rows in weight_rows[1:, batch]:
                    logits += self.weights.take(feature_rows, axis=0)
                exp_logits = np.exp(logits, out=logits)
                normalizer = np.einsum(
                    "ij,ij->i", exp_logits, priors.take(softmax_ids[batch], axis=0)
                )
                lifts[batch] *= (
                    exp_logits[np.arange(len(exp_logits)), targets[batch]] / normalizer
                )
        return np.log10(lifts / self.masses.sum())

    def add_gradient(
        self,
        counts: np.ndarray,
        tokens: RaggedArray,
        outcomes: np.ndarray,
        seeds: np.ndarray,
    ) -> None:
        """Accumulate each weight's observed and expected counts into ``counts``; their difference is the gradient.

        Expectations are estimated from one random sample per token and softmax, drawn using the text's
        seed. The softmax normalizers are assumed to be 1, which also trains the model to self-normalize.
        """
        observed, expected = counts
        weights = self.weights.reshape(-1)
        scaled_priors = self._priors() * (MEMBERS * _COUNT_UNIT)
        rng_state = np.repeat(seeds, tokens.sizes) + tokens.places.view(np.uint64)
        for softmax_ids, targets, weight_rows in self._decisions(tokens, outcomes):
            rng_state = mix(rng_state)
            samples = rng_state.view(np.int64) & (MEMBERS - 1)
            rounding_noise = (rng_state >> np.uint64(32)) / 2**32
            target_indices = weight_rows * MEMBERS + targets
            sample_indices = weight_rows * MEMBERS + samples
            exp_logits = np.exp(weights.take(sample_indices).sum(axis=0))
            expected_counts = (
                scaled_priors[softmax_ids, samples] * exp_logits + rounding_noise
            ).astype(np.int64)
            for feature_targets, feature_samples in zip(target_indices, sample_indices):
                np.add.at(observed, feature_targets, _COUNT_UNIT)
                np.add.at(expected, feature_samples, expected_counts)

    def updated(self, counts: np.ndarray) -> MaxEntModel:
        """Return the model after one gradient step, scaled per weight by its counts as in iterative scaling."""
        observed, expected = (counts + _DAMPING_COUNT * _COUNT_UNIT).reshape(
            2, *self.weights.shape
        )
        return MaxEntModel(
            self.masses,
            self.weights
            + (_LEARNING_RATE * np.log(observed / expected)).astype(np.float32),
        )

    def _priors(self) -> np.ndarray:
        """Return the prior of each softmax. Row ``i`` is over the members of class ``i``; the last row is over classes."""
        by_class = self.masses.reshape(CLASSES, MEMBERS)
        masses = np.vstack([by_class, by_class.sum(axis=1)])
        return (masses / masses.sum(axis=1, keepdims=True).clip(min=1)).astype(
            np.float32
        )

    def _decisions(
        self, tokens: RaggedArray, outcomes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each token's softmax id, target and per-feature weight rows, for the class stage and then the member stage."""
        features, (classes, members) = _hash_features(tokens, outcomes), np.divmod(
            outcomes, MEMBERS
        )
        hash_offsets = mix(np.arange(CLASSES + 1, dtype=np.uint64)).view(np.int64)
        for softmax_ids, targets in (
            (np.full_like(classes, CLASSES), classes),
            (classes, members),
        ):
            yield softmax_ids, targets, (features + hash_offsets[softmax_ids]) & (
                len(self.weights) - 1
            )


def _hash_features(tokens: RaggedArray, outcomes: np.ndarray) -> np.ndarray:
    """Return a hash for each feature and token. Features never cross text boundaries."""
    positions, features = tokens.places, []
    for values, templates in (
        (tokens.values, _WORD_FEATURES),
        (outcomes.astype(np.uint64), _OUTCOME_FEATURES),
    ):
        for distances in templates:
            feature = np.full(1, len(features), np.uint64)
            for distance in distances:
                feature = feature * GOLDEN_RATIO_64 + np.where(
                    positions < distance, _BEFORE_TEXT, np.roll(values, distance)
                )
            features.append(mix(feature).view(np.int64))
    return np.stack(features)
