"""Cluster similar items using locality-sensitive hashing (LSH), without materializing a row per pair.

1. Exact duplicates are collapsed into one representative with a count.
2. Representatives are shuffled by bucket. Those that share no bucket need no further work.
3. Each remaining item is assigned a *leader*, the smallest id in any of its buckets. In large groups,
   the items within half the distance threshold of the leader form its *core*. By the triangle
   inequality they are all linked to each other, so their links are counted without comparing them.
4. Each group is hash-partitioned into *blocks* of bounded size. Two blocks that share a bucket, but
   not a core, form a *tile*, which receives only the items in the shared buckets. Every remaining
   candidate pair belongs to exactly one tile, regardless of how many buckets it shares.
5. Each tile verifies its pairs in one batch and returns a link count and one spanning edge per item.

Cost is linear in the size of a group of exact or very close duplicates. A large group with distances near
the threshold is split into many tiles, so nothing is capped and no task holds more than two blocks at a time.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.measures import row_count, zero_fill
from forumlake.llm.arrays import RaggedArray, to_numpy
from forumlake.llm.workers import ColumnArrays, map_cogroups, map_groups, map_slices
from forumlake.operators.graph import connected_components
from forumlake.operators.joins import skew_safe_join
from forumlake.sources.scratch import (
    few_files_per_step,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release_materialized,
    short_lived_shuffles,
)

# Minimum size an item counts as. This bounds the items per block and therefore the pairs per tile.
_MIN_ITEM_SIZE = 512
BLOCK_SIZE = 512 * _MIN_ITEM_SIZE
_MAX_SHRINKING = 8
# Slightly below 0.5, so that rounding errors cannot link a pair beyond the distance threshold.
_CORE_REACH = 0.4999
_SIGNED_SCHEMA = "id long, digest binary, size long, buckets array<long>"


class Signatures(NamedTuple):
    """Per-item digest (shared only by exact duplicates), size and LSH buckets.

    Items with a null digest are never linked.
    """

    digests: list[bytes | None]
    sizes: np.ndarray
    buckets: RaggedArray


class Similarity(Protocol):
    def sign(self, items: pa.RecordBatch) -> Signatures: ...

    def verify(
        self, left: pa.Table, right: pa.Table, threshold_scale: float = 1
    ) -> np.ndarray:
        """Return a mask of the left-right pairs within the scaled distance threshold. The distance must be a metric."""


def find_similarity_groups(
    items: DataFrame, similarity: Similarity, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each unique ``id`` with its ``n_links`` and ``component_id``, the smallest id in its connected component."""

    def compute_signatures(batch: pa.RecordBatch) -> ColumnArrays:
        digests, sizes, buckets = similarity.sign(batch)
        return batch["id"], digests, sizes.clip(min=_MIN_ITEM_SIZE), buckets.to_arrow()

    signatures, num_items = materialize_with_count(
        map_slices(items, compute_signatures, _SIGNED_SCHEMA)
    )
    with short_lived_shuffles(items.sparkSession), few_files_per_step(
        items.sparkSession, num_items
    ):
        by_digest = signatures.filter(F.col("digest").isNotNull()).groupBy("digest")
        representatives = materialize(
            by_digest.agg(F.min("id").alias("id"), row_count().alias("copies"))
        )
        shared_buckets = materialize(
            _find_shared_buckets(signatures.join(representatives, "id", "left_semi"))
        )
        candidates = shared_buckets.groupBy("id").agg(
            F.min("leader").alias("leader"), F.max("size").alias("size")
        )
        candidates = materialize(
            candidates.join(representatives.drop("digest"), "id").join(items, "id")
        )
        links = _compute_links(candidates, shared_buckets, similarity, block_size)
        release_materialized(shared_buckets, candidates)
        edges = (
            links.filter(F.col("id") != F.col("root"))
            .select("id", "root")
            .toDF("source", "target")
        )
        labels = materialize(connected_components(edges).toDF("id", "label"))
    components = skew_safe_join(
        labels, labels.groupBy("label").agg(F.min("id").alias("smallest")), "label"
    )
    degrees = links.groupBy("id").agg(F.sum("links").alias("links"))
    duplicate_groups = (
        representatives.join(degrees, "id", "left")
        .join(components, "id", "left")
        .withColumnRenamed("id", "first_copy")
    )
    return skew_safe_join(
        signatures.select("id", "digest"),
        duplicate_groups,
        "digest",
        spread_nulls_by="id",
    ).select(
        "id",
        (zero_fill(F.col("copies") - 1) + zero_fill("links")).alias("n_links"),
        F.coalesce("smallest", "first_copy", "id").alias("component_id"),
    )


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return one row per ``id`` and shared ``bucket``, with the bucket's smallest id as ``leader``."""
    members = representatives.select("id", "size", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("id").alias("leader"), row_count().alias("members")
    )
    return skew_safe_join(
        members, buckets.filter(F.col("members") > 1).drop("members"), "bucket", "inner"
    )


def _compute_links(
    candidates: DataFrame,
    shared_buckets: DataFrame,
    similarity: Similarity,
    block_size: int,
) -> DataFrame:
    """Return each ``id``'s number of ``links`` per core or tile, and the smallest id reachable within it as ``root``."""
    group_sizes, metrics = materialize_with_metrics(
        candidates.groupBy("leader").agg(F.sum("size").alias("load")),
        pairs=F.sum(F.col("load") ** 2 / 2),
    )
    # Smaller blocks are replicated to more tiles, so shrink them only as far as needed to keep all tasks busy.
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block_size = min(
        max(
            math.sqrt((metrics["pairs"] or 0) / num_partitions),
            block_size / _MAX_SHRINKING,
        ),
        block_size,
    )
    salt = F.pmod(F.xxhash64("id"), F.ceil(F.col("load") / block_size))
    large_groups = skew_safe_join(
        candidates, group_sizes.filter(F.col("load") > block_size), "leader", "inner"
    ).withColumn("part", salt)
    cores = materialize(_find_cores(large_groups, candidates, similarity))
    blocks = skew_safe_join(candidates, group_sizes, "leader").join(
        cores.select("id", "core"), "id", "left"
    )
    blocks = blocks.select(
        "id", "core", F.xxhash64("leader", F.isnull("core"), salt).alias("block")
    )
    ids = F.sort_array(F.collect_list("id")).alias("ids")
    bucket_blocks = materialize(
        shared_buckets.join(blocks, "id").groupBy("bucket", "core", "block").agg(ids)
    )
    tile_items = _visits(bucket_blocks).join(candidates, "id")
    verify_tile = partial(_verify_tile, similarity)
    tile_links = map_groups(
        tile_items, ["low", "high"], verify_tile, "id long, links long, root long"
    )
    core_stats = cores.groupBy("core").agg(
        F.sum("copies").alias("members"), F.min("id").alias("root")
    )
    core_links = skew_safe_join(cores, core_stats, "core").select(
        "id", F.col("members") - F.col("copies"), "root"
    )
    links = materialize(tile_links.union(core_links))
    release_materialized(group_sizes, cores, bucket_blocks)
    return links


def _find_cores(
    large_groups: DataFrame, items: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``id`` and ``copies`` of each core member, with its leader's id as ``core``."""

    def select_core_members(members: pa.Table, leader: pa.Table) -> ColumnArrays:
        core_members = members.filter(
            similarity.verify(members, leader, _CORE_REACH)[:, 0]
        )
        return [to_numpy(core_members[name]) for name in ("id", "copies", "leader")]

    salted_keys = large_groups.select("leader", "part").distinct()
    leaders = skew_safe_join(
        salted_keys, items.withColumn("leader", F.col("id")), "leader", "inner"
    )
    return map_cogroups(
        large_groups,
        leaders,
        ["leader", "part"],
        select_core_members,
        "id long, copies long, core long",
    )


def _visits(bucket_blocks: DataFrame) -> DataFrame:
    """Return one row per ``id`` and tile in which it has a candidate pair. Tiles are keyed by ``low`` and ``high`` block.

    Each input row holds the ``ids`` of one block in one bucket. It is joined to the bucket's cores before
    expanding them into blocks, so that blocks of the same core are never paired.
    """
    core_key = F.xxhash64("core")
    other_blocks = bucket_blocks.select(
        "bucket", core_key.alias("camp"), F.col("block").alias("other")
    )
    block_core_pairs = skew_safe_join(
        bucket_blocks, other_blocks.drop("other").distinct(), "bucket", "inner"
    )
    block_pairs = skew_safe_join(
        block_core_pairs.filter(F.isnull("core") | (core_key != F.col("camp"))),
        other_blocks,
        ["bucket", "camp"],
        "inner",
    )
    block_pairs = block_pairs.filter(
        (F.col("block") != F.col("other")) | (F.size("ids") > 1)
    )
    tile_sides = block_pairs.groupBy("block", "other").agg(
        F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids")
    )
    return tile_sides.select(
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        (F.col("block") <= F.col("other")).alias("is_left"),
        F.explode("ids").alias("id"),
    )


def _verify_tile(similarity: Similarity, tile: pa.Table) -> ColumnArrays:
    left = tile.filter(tile["is_left"])
    right = tile.filter(pc.invert(tile["is_left"]))
    if len(right):
        src, dst = np.nonzero(similarity.verify(left, right))
        dst = dst + len(left)
    else:
        src, dst = np.nonzero(np.triu(similarity.verify(left, left), 1))
    tile = pa.concat_tables([left, right])
    ids = to_numpy(tile["id"])
    copies = to_numpy(tile["copies"])
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    sorted_ids, rank = np.unique(ids, return_inverse=True)
    roots = sorted_ids[_connected_component_roots(rank[src], rank[dst], len(ids))[rank]]
    return ids[link_counts > 0], link_counts[link_counts > 0], roots[link_counts > 0]


def _connected_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
