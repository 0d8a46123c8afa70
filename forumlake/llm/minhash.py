"""Jaccard similarity join over the word n-gram sets of documents, using MinHash LSH."""

from __future__ import annotations

import math
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix,
    sizes_to_offsets,
    run_offsets,
)
from forumlake.llm.inputs import deduplicate_by_id
from forumlake.llm.links import BLOCK_SIZE, Signatures, find_similarity_groups
from forumlake.llm.words import Words

# Counting one pair directly costs about as much as computing this many cells of a matrix product.
_CELLS_PER_PAIR = 256
_MAX_CELLS_PER_STEP = 1 << 20


def find_jaccard_groups(
    documents: DataFrame,
    ngram_size: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999999,
    max_hashes: int = 192,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster documents by linking pairs whose n-gram sets have a Jaccard similarity of at least ``threshold``.

    Returns each ``doc_id`` with its link count (``n_links``), the smallest id in its connected component
    (``class_id``), and whether it has that id (``kept``). A pair at the threshold is found with probability
    ``recall``, more similar pairs with higher probability, and pairs below it are never linked. Words are
    not normalized. A text with fewer than ``ngram_size`` words is a single n-gram; a null text or one with
    no words has no links. Input is deduplicated with ``deduplicate_by_id``, and other columns are ignored.
    """
    items = deduplicate_by_id(
        documents.select(F.col("doc_id").alias("id"), "text"), "id"
    )
    lsh = MinHashLSH(
        ngram_size, threshold, *choose_banding(threshold, recall, max_hashes)
    )
    groups = find_similarity_groups(items, lsh, block_size).toDF(
        "doc_id", "n_links", "class_id"
    )
    return groups.select(
        "doc_id",
        "class_id",
        "n_links",
        (F.col("doc_id") == F.col("class_id")).alias("kept"),
    )


def choose_banding(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return (bands, rows) that reach ``recall`` at the threshold, maximizing rows to minimize false positives."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


class MinHashLSH:
    """Buckets texts by MinHash band and verifies candidate pairs by exact Jaccard similarity."""

    def __init__(self, ngram_size: int, threshold: float, bands: int, rows: int):
        self._gram_words = ngram_size
        self._threshold = threshold
        self._multipliers = (
            np.random.default_rng(0).integers(
                2**32, size=(bands, rows), dtype=np.uint32
            )
            | 1
        )

    def sign(self, items: pa.RecordBatch) -> Signatures:
        ngrams = self._grams(items["text"])
        has_ngrams = ngrams.sizes > 0
        odd_hashes = ngrams.values.astype(np.uint32) | 1
        starts = ngrams.offsets[:-1][has_ngrams]
        permuted = np.empty_like(odd_hashes)
        buckets = np.empty((len(starts), len(self._multipliers)), np.uint64)
        for band, multipliers in enumerate(self._multipliers):
            key = np.full(len(starts), band, np.uint64)
            for multiplier in multipliers:
                key = mix(
                    key * GOLDEN_RATIO_64
                    + np.minimum.reduceat(
                        np.multiply(odd_hashes, multiplier, out=permuted), starts
                    )
                )
            buckets[:, band] = key
        digests = [
            (
                blake2b(ngrams.values[start:end], digest_size=16).digest()
                if end > start
                else None
            )
            for start, end in pairwise(ngrams.offsets)
        ]
        bucket_lists = RaggedArray.of_sizes(
            buckets.ravel().view(np.int64), has_ngrams * buckets.shape[1]
        )
        return Signatures(digests, ngrams.sizes, bucket_lists)

    def verify(
        self, left: pa.Table, right: pa.Table, radius_scale: float = 1
    ) -> np.ndarray:
        left_index = _postings(self._grams(left["text"].combine_chunks()))
        right_index = (
            left_index
            if right is left
            else _postings(self._grams(right["text"].combine_chunks()))
        )
        overlap = _count_shared_ngrams(left_index, right_index, (len(left), len(right)))
        union = (
            np.add.outer(
                np.bincount(left_index.holders.values),
                np.bincount(right_index.holders.values),
            )
            - overlap
        )
        return overlap / union >= self._threshold + (1 - radius_scale) * (
            1 - self._threshold
        )

    def _grams(self, texts: pa.Array) -> RaggedArray:
        words = Words(texts)
        ngrams = words.gram_hashes(self._gram_words)
        is_short = (words.counts > 0) & (ngrams.sizes == 0)
        short_texts = words.passages(
            words.offsets[:-1][is_short], words.offsets[1:][is_short]
        ).to_pylist()
        digests = b"".join(
            blake2b(b" ".join(text.split()), digest_size=8).digest()
            for text in short_texts
        )
        values = np.insert(
            ngrams.values,
            ngrams.offsets[:-1][is_short],
            np.frombuffer(digests, np.uint64),
        )
        return RaggedArray.of_sizes(values, ngrams.sizes + is_short)


class _Postings(NamedTuple):
    """Inverted index from sorted, distinct n-gram hashes to the texts that contain them."""

    grams: np.ndarray
    holders: RaggedArray


def _postings(ngrams: RaggedArray) -> _Postings:
    order = np.argsort(ngrams.values, kind="stable")
    hashes = ngrams.values[order]
    text_ids = ngrams.owners[order]
    unique_indices = run_offsets(hashes, text_ids)[:-1]
    offsets = run_offsets(hashes[unique_indices])
    return _Postings(
        hashes[unique_indices][offsets[:-1]],
        RaggedArray(text_ids[unique_indices], offsets),
    )


def _count_shared_ngrams(
    left_index: _Postings, right_index: _Postings, shape: tuple[int, int]
) -> np.ndarray:
    """Count shared n-grams per text pair, using a matrix product for common n-grams and enumeration for rare ones."""
    _, left_ids, right_ids = np.intersect1d(
        left_index.grams, right_index.grams, assume_unique=True, return_indices=True
    )
    left = left_index.holders.take(left_ids)
    right = right_index.holders.take(right_ids)
    pair_counts = left.sizes * right.sizes
    overlap = np.zeros(shape)
    is_common = pair_counts * _CELLS_PER_PAIR > overlap.size
    common = np.flatnonzero(is_common)
    rare = np.flatnonzero(~is_common)
    for batch in np.array_split(
        common, math.ceil(len(common) * max(shape) / _MAX_CELLS_PER_STEP) or 1
    ):
        overlap += (
            _build_incidence_matrix(left.take(batch), shape[0])
            @ _build_incidence_matrix(right.take(batch), shape[1]).T
        )
    for start, end in pairwise(
        run_offsets(sizes_to_offsets(pair_counts[rare])[:-1] // _MAX_CELLS_PER_STEP)
    ):
        left_postings = left.take(rare[start:end])
        right_postings = right.take(rare[start:end][left_postings.owners])
        flat_indices = (
            np.repeat(left_postings.values, right_postings.sizes) * shape[1]
            + right_postings.values
        )
        overlap += np.bincount(flat_indices, minlength=overlap.size).reshape(shape)
    return overlap


def _build_incidence_matrix(postings: RaggedArray, num_texts: int) -> np.ndarray:
    matrix = np.zeros((num_texts, len(postings.sizes)), np.float32)
    matrix[postings.values, postings.owners] = 1
    return matrix
