"""Modularity-based community detection using a parallel variant of the Louvain method.

Modularity discounts the edge weight expected from a node's weighted degree, so a single hub does not
absorb the whole graph into its community as it does in plain label propagation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.graph import (
    add_reverse_edges,
    resolve_final_labels,
    relabel_edges,
)
from forumlake.operators.joins import skew_safe_join, hint_shuffle_join, union_all
from forumlake.operators.sampling import uniform_hash
from forumlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
    short_lived_shuffles,
)

# If all nodes moved at once, two neighbours could swap communities indefinitely.
_MOVE_PROBABILITY = 0.7


def find_communities(edges: DataFrame, min_gain: float = 0.001) -> DataFrame:
    """Assign a community ``label`` to each ``node`` of a graph with integer edge ``weight``s.

    Nodes move to neighbouring communities until modularity stops improving. Each community is then contracted
    into one node, and the process repeats on the coarser graph until the gain falls below ``min_gain``.
    """
    graph, metrics = materialize_with_metrics(
        _merge_parallel_edges(add_reverse_edges(edges)), total=F.sum("weight")
    )
    total_weight = metrics["total"] or 1
    seeds = count()
    levels: list[DataFrame] = []
    best_modularity = -1.0
    while True:
        with short_lived_shuffles(edges.sparkSession):
            nodes, previous_graph = (
                _optimize_labels(graph, total_weight, min_gain, seeds),
                graph,
            )
            graph = materialize(
                _merge_parallel_edges(relabel_edges(previous_graph, nodes))
            )
        release_materialized(previous_graph)
        modularity = _compute_modularity(graph, total_weight)
        if modularity > best_modularity:
            levels.append(nodes)
        if modularity < best_modularity + min_gain:
            return resolve_final_labels(levels)
        best_modularity = modularity


def _optimize_labels(
    graph: DataFrame, total_weight: int, min_gain: float, seeds: Iterator[int]
) -> DataFrame:
    """Run the local moving phase and return the best labels found. Each iteration scores its input labels.

    Moves are randomly sampled, so a single iteration may stall by chance. Stop after two consecutive
    iterations that gain less than ``min_gain``, or when no node has an improving move.
    """
    strengths = graph.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    best_nodes = nodes = materialize(strengths.withColumn("label", F.col("node")))
    non_loop_edges = graph.filter(F.col("source") != F.col("target")).withColumnRenamed(
        "source", "node"
    )
    edges = materialize(
        skew_safe_join(
            non_loop_edges, hint_shuffle_join(nodes.drop("label")), "node", "inner"
        )
    )
    best_score, stalled_iterations = -inf, 0
    while True:
        updated_nodes, metrics = materialize_with_metrics(
            _move_nodes(edges, nodes, total_weight, next(seeds)),
            held=F.sum("held"),
            restless=F.count_if("is_restless"),
        )
        score = (metrics["held"] or 0) / total_weight
        stalled_iterations = (
            0 if score >= best_score + min_gain else stalled_iterations + 1
        )
        if score > best_score:
            best_nodes, nodes, best_score = nodes, best_nodes, score
        if nodes is not best_nodes:
            release_materialized(nodes)
        if stalled_iterations == 2 or not metrics["restless"]:
            release_materialized(updated_nodes, edges)
            return best_nodes
        nodes = updated_nodes


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _move_nodes(
    edges: DataFrame, nodes: DataFrame, total_weight: int, seed: int
) -> DataFrame:
    """Move each node in a random sample to the neighbouring community with the highest modularity gain.

    ``edges`` already carries each node's strength and volumes are attached to labels first, so the edges are joined
    only once. The sum of ``held`` is the input labels' modularity times ``total_weight``, up to an additive constant.
    """
    volumes = nodes.groupBy("label").agg(F.sum("strength").alias("volume"))
    nodes = skew_safe_join(
        nodes.select("node", "strength", "label"),
        hint_shuffle_join(volumes),
        "label",
        "inner",
    )
    target_labels = nodes.select(F.col("node").alias("target"), "label", "volume")
    neighbour_labels = skew_safe_join(
        edges, hint_shuffle_join(target_labels), "target", "inner"
    ).withColumn("stays", F.lit(False))
    candidates = (
        union_all(
            [
                neighbour_labels,
                nodes.withColumns({"weight": F.lit(0), "stays": F.lit(True)}),
            ]
        )
        .groupBy("node", "strength", "label", "volume")
        .agg(F.sum("weight").alias("weight"), F.bool_or("stays").alias("stays"))
    )
    is_current = F.col("stays")
    volume_without_node = F.col("volume") - F.when(
        is_current, F.col("strength")
    ).otherwise(0)
    gain = F.col("weight") - F.col("strength") * (volume_without_node / total_weight)
    best_label = F.max_by("label", F.struct(gain, is_current, "label"))
    current_label = F.max(F.when(is_current, F.col("label")))
    return candidates.groupBy("node", "strength").agg(
        F.when(uniform_hash("node", seed) < _MOVE_PROBABILITY, best_label)
        .otherwise(current_label)
        .alias("label"),
        F.sum(F.when(is_current, gain)).alias("held"),
        (best_label != current_label).alias("is_restless"),
    )


def _compute_modularity(community_graph: DataFrame, total_weight: int) -> float:
    """Compute modularity from a graph with one node per community and internal weights stored as self-loops."""
    internal_weight = F.when(
        F.col("source") == F.col("target"), F.col("weight")
    ).otherwise(0)
    contributions = community_graph.groupBy("source").agg(
        (
            F.sum(internal_weight) / total_weight
            - (F.sum("weight") / total_weight) ** 2
        ).alias("part")
    )
    return contributions.agg(F.sum("part")).first()[0] or 0.0
