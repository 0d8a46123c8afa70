"""Graph algorithms implemented as iterative joins over edge tables with ``source`` and ``target`` columns.

Full adjacency lists are never collected, so a high-degree node costs no more than its edges. Each
iteration is materialized, which keeps query plans short and limits recomputation after an executor is lost.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.measures import row_count
from forumlake.operators.joins import skew_safe_join, hint_shuffle_join
from forumlake.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release_materialized,
)

_BLOCK_EDGES = 500_000
# Node ids are bucketed into ranges of this size. Edges between the same two ranges go to the same block.
_RANGE_IDS = 512


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge together with its reverse."""
    reverse_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    other_columns = [name for name in edges.columns if name not in ("source", "target")]
    return edges.select(
        F.inline(F.array(F.struct("source", "target"), reverse_edge)), *other_columns
    )


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each edge endpoint with the ``label`` of that ``node``."""
    for endpoint in ("source", "target"):
        edges = skew_safe_join(
            edges,
            hint_shuffle_join(labels.select(F.col("node").alias(endpoint), "label")),
            endpoint,
            "inner",
        )
        edges = edges.drop(endpoint).withColumnRenamed("label", endpoint)
    return edges


def resolve_final_labels(levels: list[DataFrame]) -> DataFrame:
    """Return each first-level node's final label, where every level maps the previous level's labels to new ones."""
    labels = levels[-1].select("node", "label")
    for level in reversed(levels[:-1]):
        joined = skew_safe_join(
            level, hint_shuffle_join(labels.toDF("label", "final")), "label"
        )
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` that has an edge a ``label`` identifying its connected component.

    Each iteration contracts every node into the lowest-ranked of itself and its neighbours. Nodes are ranked
    by their own value at first and then by reseeded hashes, so even a long chain converges in a logarithmic
    number of iterations. Each ranking is used for two iterations, the number needed to contract a star graph.
    """
    levels = []
    for iteration in count():
        source_rank, target_rank = (
            (
                F.xxhash64(F.lit(iteration // 2), endpoint)
                if iteration > 1
                else F.col(endpoint)
            )
            for endpoint in ("source", "target")
        )
        min_rank_node = F.when(
            F.min(target_rank) < source_rank, F.min_by("target", target_rank)
        ).otherwise(F.col("source"))
        labels = (
            add_reverse_edges(edges).groupBy("source").agg(min_rank_node.alias("label"))
        )
        levels.append(materialize(labels.withColumnRenamed("source", "node")))
        contracted_edges = relabel_edges(edges, levels[-1]).filter(
            F.col("source") != F.col("target")
        )
        remaining_edges, remaining_count = materialize_with_count(
            to_undirected_edges(contracted_edges)
        )
        if iteration:
            release_materialized(edges)
        if not remaining_count:
            return resolve_final_labels(levels)
        edges = remaining_edges


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges to one row per connected pair of nodes, ignoring direction."""
    endpoints = ("source", "target")
    return edges.select(
        F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
    ).distinct()


def compute_k_core(
    edges: DataFrame, k: int, edges_per_block: int = _BLOCK_EDGES
) -> DataFrame:
    """Compute the k-core of an undirected graph: the largest subgraph where every node has at least ``k`` neighbours.

    Returns each ``node`` with its ``degree`` in the graph and its ``core_degree`` in the core. Each iteration
    removes nodes with degree below ``k`` and cascades the removals within blocks of about ``edges_per_block`` edges.
    """
    remaining_edges, initial_degrees = edges, None
    while True:
        degrees, metrics = materialize_with_metrics(
            add_reverse_edges(remaining_edges)
            .groupBy(F.col("source").alias("node"))
            .agg(row_count().alias("degree")),
            weak=F.count_if(F.col("degree") < k),
            ends=F.sum("degree"),
        )
        initial_degrees = degrees if initial_degrees is None else initial_degrees
        if not metrics["weak"]:
            return initial_degrees.join(degrees.toDF("node", "core_degree"), "node")
        intermediate_dfs = [
            df
            for df in (remaining_edges, degrees)
            if df is not edges and df is not initial_degrees
        ]
        remaining_edges = materialize(
            _peel(
                remaining_edges,
                degrees,
                k,
                blocks=metrics["ends"] // (2 * edges_per_block) + 1,
            )
        )
        release_materialized(*intermediate_dfs)


def _peel(edges: DataFrame, degrees: DataFrame, k: int, blocks: int) -> DataFrame:
    """Remove the edges of nodes whose degree falls below ``k``, processing each block independently.

    A block sees only some of a node's removed edges, so it never underestimates a degree or removes a core node.
    """

    def peel_block(block):
        sources = block["source"].to_pylist()
        targets = block["target"].to_pylist()
        degree_by_node = dict(
            zip(
                sources + targets,
                block["source_degree"].to_pylist() + block["target_degree"].to_pylist(),
            )
        )
        neighbours = defaultdict(list)
        for node, neighbour in zip(sources + targets, targets + sources):
            neighbours[node].append(neighbour)
        nodes_to_remove = [node for node in degree_by_node if degree_by_node[node] < k]
        while nodes_to_remove:
            for neighbour in neighbours[nodes_to_remove.pop()]:
                degree_by_node[neighbour] -= 1
                if degree_by_node[neighbour] == k - 1:
                    nodes_to_remove.append(neighbour)
        keep_mask = [
            degree_by_node[source] >= k and degree_by_node[target] >= k
            for source, target in zip(sources, targets)
        ]
        return block.select(["source", "target"]).filter(pa.array(keep_mask))

    for endpoint in ("source", "target"):
        edges = skew_safe_join(
            edges, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint, "inner"
        )
    range_pair_hash = F.xxhash64(
        *[F.expr(f"{endpoint} div {_RANGE_IDS}") for endpoint in ("source", "target")]
    )
    grouped = edges.withColumn("block", F.pmod(range_pair_hash, F.lit(blocks))).groupBy(
        "block"
    )
    return grouped.applyInArrow(peel_block, "source long, target long")
