"""Topic recommendations based on posting history.

Authors are assigned to a fixed number of clusters (the ``taste`` column). Each cluster ranks all topics
by recency-weighted popularity among its members and, with a lower weight, across the forum. A user gets
their cluster's top-ranked topics that they have not posted in. There is no user-topic or user-user
cross join, so the cost scales only with the size of the history.
"""

from __future__ import annotations

from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.dates import DAY, seconds_between, timestamp_literal
from forumlake.functions.measures import row_count
from forumlake.operators.joins import select_ids_as, skew_safe_join, hint_shuffle_join
from forumlake.operators.ranking import top_n_per_group
from forumlake.operators.sampling import uniform_hash
from forumlake.operators.sequences import running_count, add_running_values
from forumlake.sources.forum import Forum
from forumlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
    short_lived_shuffles,
)

# Weights are fixed-point integers, so their sums do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000
# If all users were reassigned at once, two co-authors could swap clusters indefinitely.
_MOVE_PROBABILITY = 0.8
# Weight of a topic's forum-wide popularity relative to its popularity within the cluster.
_GLOBAL_POPULARITY_WEIGHT = 0.5


def recommend_topics(
    forum: Forum,
    before: date,
    limit: int = 10,
    num_clusters: int = 16,
    min_gain: float = 0.01,
) -> DataFrame:
    """Recommend to each author ``limit`` topics they have not posted in, using messages earlier than ``before``.

    Clustering stops when an iteration's relative improvement in fit is at most ``min_gain``.
    """
    with short_lived_shuffles(forum.messages.sparkSession):
        history = materialize(_history(forum, before))
        assignments = _fit_user_clusters(history, num_clusters, min_gain)
        clustered_history = materialize(
            skew_safe_join(history, hint_shuffle_join(assignments), "user_id", "inner")
        )
        rankings = _rank_topics_per_cluster(clustered_history, num_clusters)
    # A user who posted in h topics needs only the top limit + h of their cluster's ranking as candidates.
    numbered_history = add_running_values(
        clustered_history, ["user_id"], ["topic_id"], known=running_count()
    )
    candidate_ranks = assignments.select(
        "user_id", "taste", F.explode(F.sequence(F.lit(1), F.lit(limit))).alias("rank")
    ).union(numbered_history.select("user_id", "taste", F.col("known") + limit))
    candidates = skew_safe_join(
        candidate_ranks, hint_shuffle_join(rankings), ["taste", "rank"], "inner"
    )
    new_topics = candidates.join(
        hint_shuffle_join(history), ["user_id", "topic_id"], "left_anti"
    )
    return top_n_per_group(new_topics, "user_id", ["rank"], limit).select(
        "user_id", "position", "topic_id", "score"
    )


def _history(forum: Forum, before: date) -> DataFrame:
    """Return the existing topics each author posted in, with a ``heat`` weight that decays since their last post."""
    cutoff = timestamp_literal(before)
    interactions = (
        forum.messages.filter(
            F.col("user_id").isNotNull() & (F.col("created_time") < cutoff)
        )
        .groupBy("user_id", "topic_id")
        .agg(
            F.ceil(
                _FIXED_POINT_SCALE
                / (1 + seconds_between(F.max("created_time"), cutoff) / DAY)
            ).alias("heat")
        )
    )
    return skew_safe_join(
        interactions,
        hint_shuffle_join(select_ids_as(forum.topics, "topic_id")),
        "topic_id",
        "left_semi",
    )


def _sum_per_cluster(value_expr: str, num_clusters: int) -> Column:
    """Build an aggregate that sums ``value_expr`` into an array with one entry per cluster."""
    return F.array(
        *[
            F.expr(f"sum(if(taste = {cluster}, {value_expr}, 0))")
            for cluster in range(num_clusters)
        ]
    )


def _elementwise_sum(array_col: str, num_clusters: int) -> Column:
    """Build an aggregate for the element-wise sum of an array column with one entry per cluster."""
    return F.array(
        *[
            F.expr(f"coalesce(sum({array_col}[{cluster}]), 0)")
            for cluster in range(num_clusters)
        ]
    )


def _fit_user_clusters(
    history: DataFrame, num_clusters: int, min_gain: float
) -> DataFrame:
    assignments = (
        history.select("user_id")
        .distinct()
        .withColumn("taste", F.pmod(F.hash("user_id"), F.lit(num_clusters)))
    )
    previous_fit = None
    for iteration in count():
        reassigned = _reassign_clusters(
            history, assignments.select("user_id", "taste"), num_clusters, iteration
        )
        reassigned, metrics = materialize_with_metrics(
            reassigned, fit=F.sum(F.col("fit").cast("decimal(28, 0)"))
        )
        release_materialized(assignments)
        assignments = reassigned
        fit = int(metrics["fit"] or 0)
        if previous_fit is not None and fit - previous_fit <= min_gain * abs(
            previous_fit
        ):
            return assignments.drop("fit")
        previous_fit = fit


def _reassign_clusters(
    history: DataFrame, assignments: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Move a random sample of users to the cluster most over-represented among their co-authors.

    ``fit`` measures how over-represented the user's previous cluster was.
    """
    clustered_history = skew_safe_join(
        history, hint_shuffle_join(assignments), "user_id", "inner"
    )
    topics = clustered_history.groupBy("topic_id").agg(
        _sum_per_cluster("1", num_clusters).alias("mix"), row_count().alias("authors")
    )
    topics, metrics = materialize_with_metrics(
        topics.filter(F.col("authors") > 1), sizes=_elementwise_sum("mix", num_clusters)
    )
    # Each author receives one vote per topic, split evenly across the topic's other authors.
    topics = topics.withColumn(
        "part", F.floor(_FIXED_POINT_SCALE / (F.col("authors") - 1))
    )
    topics = topics.withColumn(
        "votes", F.transform("mix", lambda author_count: author_count * F.col("part"))
    )
    user_votes = (
        skew_safe_join(history, hint_shuffle_join(topics), "topic_id", "inner")
        .groupBy("user_id")
        .agg(
            _elementwise_sum("votes", num_clusters).alias("votes"),
            F.sum("part").alias("own"),
            row_count().alias("topics"),
        )
    )
    expected_shares = F.lit(
        [
            _FIXED_POINT_SCALE * size // max(sum(metrics["sizes"]), 1)
            for size in metrics["sizes"]
        ]
    )

    def excess_votes(votes: Column, cluster: Column) -> Column:
        return (
            votes
            - F.when(cluster == F.col("taste"), F.col("own")).otherwise(0)
            - F.col("topics") * expected_shares[cluster]
        )

    affinities = assignments.join(
        hint_shuffle_join(user_votes), "user_id", "left"
    ).withColumn("pulls", F.transform("votes", excess_votes))
    best_cluster = (F.array_position("pulls", F.array_max("pulls")) - 1).cast("int")
    new_cluster = F.when(
        uniform_hash("user_id", seed) < _MOVE_PROBABILITY, best_cluster
    )
    return affinities.select(
        "user_id",
        F.coalesce(new_cluster, "taste").alias("taste"),
        F.get("pulls", "taste").alias("fit"),
    )


def _rank_topics_per_cluster(
    clustered_history: DataFrame, num_clusters: int
) -> DataFrame:
    """Compute the ``score`` and ``rank`` of every topic in every cluster."""
    topics = clustered_history.groupBy("topic_id").agg(
        _sum_per_cluster("heat", num_clusters).alias("heats"),
        F.sum("heat").alias("overall"),
    )
    topics, metrics = materialize_with_metrics(
        topics, totals=_elementwise_sum("heats", num_clusters)
    )
    totals = [float(max(total, 1)) for total in metrics["totals"]]
    score = F.col("heat") / F.lit(totals)[
        F.col("taste")
    ] + _GLOBAL_POPULARITY_WEIGHT * F.col("overall") / sum(totals)
    scored = topics.select(
        "topic_id", "overall", F.posexplode("heats").alias("taste", "heat")
    ).select("taste", "topic_id", score.alias("score"), (-score).alias("shortfall"))
    return add_running_values(
        scored, ["taste"], ["shortfall", "topic_id"], rank=running_count()
    )
