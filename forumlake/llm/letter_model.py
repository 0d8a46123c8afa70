"""Character n-gram language model over the words of a corpus, stored as a dense cost table."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm.arrays import RaggedArray, sizes_to_offsets, to_numpy
from forumlake.llm.inputs import sanitized_text
from forumlake.llm.workers import ColumnArrays, map_partitions

# Code 0 is a word boundary, a-z each have their own code, and all other letters share the remaining codes.
ORDER, CODES = 4, 40
NUM_CONTEXTS = CODES ** (ORDER - 1)
# Costs are negative log probabilities, quantized to this many integer units per nat.
COST_UNITS_PER_NAT = 8
# Inserted between concatenated texts so that no context spans two texts.
PADDING = "\n" * ORDER


def train_letter_model(documents: DataFrame) -> np.ndarray:
    """Return the cost of each letter code in each context, estimated from the ``text`` column.

    Counts are pre-aggregated within each task, and the table size is independent of the corpus.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        counts = np.zeros(CODES**ORDER, np.int64)
        for batch in batches:
            np.add.at(counts, _grams(batch["text"]), 1)
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_partitions(
        documents.select(sanitized_text()), count_ngrams, "gram int, count long"
    )
    ngrams, totals = map(
        to_numpy, partial_counts.groupBy("gram").agg(F.sum("count")).toArrow().columns
    )
    return _witten_bell_costs(
        np.bincount(ngrams, totals, CODES**ORDER).reshape([CODES] * ORDER)
    )


def to_code_points(texts: pa.Array) -> RaggedArray:
    """Return the code points of each text followed by ``PADDING``, which also precedes the first text."""
    code_points = np.frombuffer(
        PADDING.join(["", *texts.to_pylist(), ""]).encode("utf-32-le"), np.int32
    )
    return RaggedArray(
        code_points,
        sizes_to_offsets(to_numpy(pc.utf8_length(texts)) + len(PADDING)) + len(PADDING),
    )


def to_letter_codes(code_points: np.ndarray) -> np.ndarray:
    """Map code points to case-insensitive letter codes. Anything but a Basic Multilingual Plane letter maps to 0."""
    return _build_code_table().take(code_points, mode="clip")


def advance_contexts(contexts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the contexts after appending ``codes``. A context encodes the last letters of the current word."""
    return (contexts * CODES + codes) % NUM_CONTEXTS * (codes > 0)


@cache
def _build_code_table() -> np.ndarray:
    def encode_letter(letter: str) -> int:
        num_shared_codes = CODES - len(ascii_lowercase) - 1
        return (
            ascii_lowercase.find(letter) + 1
            or CODES - 1 - ord(letter) % num_shared_codes
        )

    characters = map(chr, range(0x10000))
    return np.array(
        [
            encode_letter(character.lower()[0]) if character.isalpha() else 0
            for character in characters
        ],
        np.uint8,
    )


def _grams(texts: pa.Array) -> np.ndarray:
    codes = to_letter_codes(to_code_points(texts).values)
    ngrams = codes[: 1 - ORDER].astype(np.int32)
    for shift in range(1, ORDER):
        ngrams *= CODES
        ngrams += codes[shift : shift + len(ngrams)]
    return ngrams


def _witten_bell_costs(counts: np.ndarray) -> np.ndarray:
    # Context resets at a word boundary, and consecutive boundaries have zero cost.
    for boundary_position in range(1, ORDER - 1):
        after_boundary = counts.reshape(CODES**boundary_position, CODES, -1)[:, 0]
        after_boundary[0], after_boundary[1:] = after_boundary.sum(axis=0), 0
    counts.flat[0] = 0
    probs = np.full(CODES, 1 / CODES)
    for backoff_level in reversed(range(ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(backoff_level)))
        num_continuations = np.count_nonzero(ngram_counts, axis=-1, keepdims=True).clip(
            min=1
        )
        probs = (ngram_counts + num_continuations * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_continuations
        )
    probs.flat[0] = 1
    return (
        np.round(-COST_UNITS_PER_NAT * np.log(probs))
        .clip(max=255)
        .astype(np.uint8)
        .reshape(NUM_CONTEXTS, CODES)
    )
