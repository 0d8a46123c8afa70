"""Exact top-k search by integer inner product, using MaxScore over sharded inverted indexes."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.llm.arrays import RaggedArray, find_sorted_indices, run_offsets, to_numpy
from forumlake.llm.inputs import is_finite_vector, deduplicate_by_id
from forumlake.llm.workers import ColumnArrays, map_cogroups

_INT64_INFO = np.iinfo(np.int64)
# Seed the pruning threshold by fully scoring the top k * _SEEDS_PER_RESULT rows on the highest-impact terms.
_SEEDS_PER_RESULT = 4
_SEED_TERMS = 8


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each ``embedding`` to ``weights`` of floor(scale * x), with the dimension indices as ``terms``.

    Rows keep their ``vec_id``. Vectors that are null or have a null or non-finite component are dropped.
    """
    vector = F.col("embedding").cast("array<double>")
    return embeddings.filter(is_finite_vector(vector)).select(
        "vec_id",
        F.transform(vector, lambda _, i: i).alias("terms"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("weights"),
    )


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 16_384,
    block_queries: int = 4_096,
) -> DataFrame:
    """Return the top ``k`` vectors per ``query_id`` with ``score`` and ``rank``, breaking ties by lowest ``vec_id``.

    Both inputs are sparse vectors: a ``vec_id``, distinct integer ``terms`` and matching signed integer
    ``weights``, with no null elements. Missing terms count as 0, so an empty or null vector scores 0.
    The vector with the query's own id is excluded, and scores that overflow 64 bits are clamped to the
    long range. Inputs are deduplicated with ``deduplicate_by_id``, and other columns are ignored.

    Each task searches one shard of about ``shard_rows`` vectors for up to about ``block_queries`` queries,
    so neither side has to fit in memory, and only ``k`` results per query and shard are merged.
    """
    vectors, queries = (
        deduplicate_by_id(df.select("vec_id", "terms", "weights"), "vec_id")
        for df in (vectors, queries)
    )
    num_shards = vectors.count() // shard_rows + 1
    cores_per_shard = math.ceil(
        vectors.sparkSession.sparkContext.defaultParallelism / num_shards
    )
    num_blocks = max(queries.count() // block_queries + 1, cores_per_shard)

    def hash_partition(num_partitions: int) -> Column:
        return F.pmod(F.hash("vec_id"), F.lit(num_partitions))

    def explode_partitions(num_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))

    candidates = map_cogroups(
        vectors.withColumn("shard", hash_partition(num_shards)).withColumn(
            "block", explode_partitions(num_blocks)
        ),
        queries.withColumn("block", hash_partition(num_blocks)).withColumn(
            "shard", explode_partitions(num_shards)
        ),
        ["shard", "block"],
        partial(_search_shard, k=k),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class InvertedIndex:
    """Maps each term to a posting list of sorted row indices and their weights."""

    def __init__(self, terms: RaggedArray, weights: np.ndarray):
        self._row_count = len(terms.sizes)
        order = np.flatnonzero(weights)
        order = order[np.argsort(terms.values[order], kind="stable")]
        self._offsets = run_offsets(terms.values[order])
        self._terms = terms.values[order][self._offsets[:-1]]
        self._rows = terms.owners[order]
        self._weights = weights[order].astype(np.int64)
        self._lowest = np.minimum.reduceat(self._weights, self._offsets[:-1])
        self._highest = np.maximum.reduceat(self._weights, self._offsets[:-1])
        self._largest = np.maximum(-self._lowest.astype(float), self._highest)
        self.postings_read = 0

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and their scores, breaking ties by lowest row index.

        Terms are sorted by their score upper bound. The lowest-impact terms are *non-essential* while their
        combined bound is below the k-th best known score, so only the essential posting lists are traversed.
        Non-essential lists are then probed only for rows that can still reach that threshold.
        """
        list_ids = find_sorted_indices(self._terms, terms)
        list_ids, weights = list_ids[list_ids >= 0], weights[list_ids >= 0].astype(
            np.int64
        )
        if np.abs(weights.astype(float)) @ self._largest[list_ids] >= 2**62:
            weights = weights.astype(object)
        bounds = np.maximum(
            np.maximum(
                weights * self._lowest[list_ids], weights * self._highest[list_ids]
            ),
            0,
        )
        order = np.argsort(-bounds)
        list_ids, weights = list_ids[order], weights[order, None]
        remaining_bounds = np.cumsum(bounds[order][::-1])[::-1]

        scores = np.zeros(self._row_count, weights.dtype)
        is_matched = np.zeros(self._row_count, bool)
        threshold, num_essential = -math.inf, 0
        while (
            num_essential < len(list_ids)
            and remaining_bounds[num_essential] >= threshold
        ):
            rows, posting_weights = self._postings(list_ids[num_essential])
            scores[rows] += weights[num_essential] * posting_weights
            is_matched[rows] = True
            self.postings_read += len(rows)
            num_essential += 1
            if (
                num_essential == min(_SEED_TERMS, len(list_ids) // 2)
                and self._row_count > k * _SEEDS_PER_RESULT
            ):
                seeds = np.argpartition(-scores, k * _SEEDS_PER_RESULT)[
                    : k * _SEEDS_PER_RESULT
                ]
                residual = sum(
                    weights[i] * self._probe(list_ids[i], seeds)
                    for i in range(num_essential, len(list_ids))
                )
                threshold = np.sort(scores[seeds] + residual)[-k]

        # Rows with no matching term score 0, so they can only be pruned when the threshold is positive.
        rows = (
            np.flatnonzero(is_matched) if threshold > 0 else np.arange(self._row_count)
        )
        scores = scores[rows]
        for i in range(num_essential, len(list_ids)):
            is_competitive = scores >= threshold - remaining_bounds[i]
            rows = rows[is_competitive]
            scores = scores[is_competitive] + weights[i] * self._probe(
                list_ids[i], rows
            )
        top_k = np.argsort(-scores, kind="stable")[:k]
        return rows[top_k], scores[top_k].clip(_INT64_INFO.min, _INT64_INFO.max).astype(
            np.int64
        )

    def _postings(self, list_id: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self._offsets[list_id], self._offsets[list_id + 1])
        return self._rows[span], self._weights[span]

    def _probe(self, list_id: int, rows: np.ndarray) -> np.ndarray:
        """Look up each row's weight in one posting list, returning 0 for absent rows."""
        posting_rows, posting_weights = self._postings(list_id)
        positions = posting_rows.searchsorted(rows)
        self.postings_read += len(rows)
        return posting_weights.take(positions, mode="clip") * (
            posting_rows.take(positions, mode="clip") == rows
        )


def _search_shard(shard: pa.Table, queries: pa.Table, k: int) -> ColumnArrays:
    shard = shard.sort_by("vec_id")
    ids = to_numpy(shard["vec_id"])
    terms, weights = (
        RaggedArray.from_arrow(shard[name].combine_chunks())
        for name in ("terms", "weights")
    )
    index = InvertedIndex(terms, weights.values)
    results = []
    for query in queries.to_pylist():
        rows, scores = index.search(
            *(np.array(query[name] or [], np.int64) for name in ("terms", "weights")),
            k + 1,
        )
        top_k = np.flatnonzero(ids[rows] != query["vec_id"])[:k]
        results.append(
            (np.full(len(top_k), query["vec_id"]), ids[rows[top_k]], scores[top_k])
        )
    return [np.concatenate(column) for column in zip(*results)]
