"""Weighted PageRank, with restarted minimal-residual extrapolation to reduce passes over the edges.

Teleportation and the scores of dangling nodes (no outgoing edges) are distributed uniformly. The
ranks are therefore proportional to the unnormalized scores that solve
``level = 1 + damping * inflow``. ``residual`` is the error of the current ``level`` in that equation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.operators.joins import skew_safe_join, union_all
from forumlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

_PropagationStep = Callable[[DataFrame], DataFrame]

_STEPS_PER_RESTART = 10
# Successive residuals are nearly collinear; ridge regularization keeps their normal equations solvable.
_RIDGE = 1e-13
# Outgoing edges are salted into buckets (lanes) of about this weight to spread hub nodes across partitions.
_LANE_WEIGHT = 100_000


def compute_page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 2e-7
) -> DataFrame:
    """Return each ``node`` with its ``out_weight``, ``in_weight`` and ``score``; scores sum to 1.

    Iterates until every node's residual, relative to its score, is at most ``tolerance``.
    """
    endpoint_weights = [
        edges.select(
            F.col("source").alias("node"), F.col("weight").alias("out_weight")
        ),
        edges.select(F.col("target").alias("node"), F.col("weight").alias("in_weight")),
    ]
    nodes = materialize(_sum_by_node(endpoint_weights))
    state = nodes.select(
        "node", F.lit(0.0).alias("level"), F.lit(1.0).alias("residual")
    )
    with _build_propagation_step(edges, nodes, damping) as propagate:
        while True:
            state, metrics = _run_accelerated_iteration(state, propagate)
            if (metrics["miss"] or 0) <= tolerance:
                scores = state.select(
                    "node", (F.col("level") / (metrics["total"] or 1)).alias("score")
                )
                return nodes.join(scores, "node")


@contextmanager
def _build_propagation_step(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> Iterator[_PropagationStep]:
    """Yield a function that propagates each node's ``residual`` along its outgoing edges.

    The edges are partitioned once and cached, so each step shuffles only the residuals.
    """
    num_salts = F.ceil(F.col("out_weight") / _LANE_WEIGHT).alias("lanes")
    source_nodes = nodes.select(F.col("node").alias("source"), "out_weight", num_salts)
    hubs = materialize(source_nodes.filter(F.col("lanes") > 1))
    damped_weight = damping * F.col("weight") / F.col("out_weight")
    salt = F.pmod(F.xxhash64("target"), F.col("lanes"))
    salted_edges = skew_safe_join(edges, source_nodes, "source", "inner").select(
        "source", "target", damped_weight, salt
    )
    salted_edges = salted_edges.toDF("source", "target", "share", "lane").repartition(
        "source", "lane"
    )
    salted_edges = salted_edges.sortWithinPartitions("source", "lane").persist()

    def propagate(residuals: DataFrame) -> DataFrame:
        salted_residuals = residuals.withColumnRenamed("node", "source").join(
            hubs, "source", "left"
        )
        salted_residuals = salted_residuals.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.coalesce("lanes", F.lit(1)) - 1))
        )
        contributions = salted_edges.join(salted_residuals, ["source", "lane"])
        return (
            contributions.groupBy("target")
            .agg(F.sum(F.col("residual") * F.col("share")))
            .toDF("node", "residual")
        )

    try:
        yield propagate
    finally:
        salted_edges.unpersist()
        release_materialized(hubs)


def _run_accelerated_iteration(
    state: DataFrame, propagate: _PropagationStep
) -> tuple[DataFrame, dict[str, float | None]]:
    """Run several propagation steps and combine them into the state with the minimal residual.

    Returns the new state and its metrics: ``total`` (sum of levels) and ``miss`` (maximum relative residual).
    """
    residual_cols = [f"residual_{step}" for step in range(_STEPS_PER_RESTART + 1)]
    residuals = [state.select("node", "residual")]
    while len(residuals) < len(residual_cols):
        residuals.append(materialize(propagate(residuals[-1])))
    dfs = [
        state.select("node", "level"),
        *[df.toDF("node", name) for df, name in zip(residuals, residual_cols)],
    ]
    steps = _sum_by_node(dfs).withColumn(
        "scale", F.greatest(sum(map(F.col, residual_cols), F.col("level")), F.lit(1.0))
    )
    # Under this weighted norm every step shrinks the residual, and the optimal combination does at least as well.
    col_pairs = combinations_with_replacement(residual_cols, 2)
    inner_products = F.array(
        *[F.expr(f"sum({left} * {right} / scale)") for left, right in col_pairs]
    )
    steps, metrics = materialize_with_metrics(steps, products=inner_products)
    release_materialized(state, *residuals)
    weights = _solve_mixing_weights(metrics["products"], len(residual_cols))
    # After j steps the levels include the first j residuals, and the next residual is their error.
    level = F.col("level") + _weighted_sum(residual_cols, 1 - weights.cumsum())
    next_state = steps.select(
        "node",
        level.alias("level"),
        _weighted_sum(residual_cols, weights).alias("residual"),
    )
    relative_residual = F.abs("residual") / F.greatest("level", F.lit(1.0))
    state_and_metrics = materialize_with_metrics(
        next_state, total=F.sum("level"), miss=F.max(relative_residual)
    )
    release_materialized(steps)
    return state_and_metrics


def _solve_mixing_weights(products: list[float | None], size: int) -> np.ndarray:
    """Return the weights, summing to 1, that minimize the norm of a combination of vectors with these inner products."""
    gram = np.zeros((size, size))
    gram[np.triu_indices(size)] = [product or 0.0 for product in products]
    gram += np.triu(gram, 1).T
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        return np.eye(size)[-1]
    weights = (
        np.linalg.solve(
            gram / np.outer(norms, norms) + _RIDGE * np.eye(size), 1 / norms
        )
        / norms
    )
    return weights / weights.sum()


def _weighted_sum(columns: list[str], weights: np.ndarray) -> Column:
    return sum(F.col(name) * weight for name, weight in zip(columns, weights.tolist()))


def _sum_by_node(dfs: list[DataFrame]) -> DataFrame:
    combined = union_all(dfs)
    return (
        combined.groupBy("node")
        .agg(*[F.sum(name).alias(name) for name in combined.columns[1:]])
        .fillna(0)
    )
