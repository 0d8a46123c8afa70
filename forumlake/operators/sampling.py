"""Deterministic sampling. Each row's random value is a hash of the seed and its id, independent of other rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.measures import row_count
from forumlake.operators.joins import select_ids_as, skew_safe_join
from forumlake.operators.ranking import first_per_group
from forumlake.schema import MESSAGES, TOPICS, USERS, Table
from forumlake.sources.forum import Forum


def uniform_hash(key_col: str, seed: int) -> Column:
    """Hash the key and the seed to a value uniformly distributed between 0 and 1."""
    return F.xxhash64(F.lit(seed).cast("long"), key_col) / 2.0**64 + 0.5


def sample_topic_per_user(topics: DataFrame, seed: int) -> DataFrame:
    """Sample one topic per owner with uniform probability, and add the owner's ``topic_count``."""
    user_topics = topics.select("user_id", F.col("id").alias("topic_id"), "title")
    sort_key = F.struct(uniform_hash("topic_id", seed), "topic_id")
    return first_per_group(
        user_topics, ["user_id"], sort_key, row_count().alias("topic_count")
    )


def sample_forum(forum: Forum, fraction: float, seed: int) -> dict[Table, DataFrame]:
    """Sample a fraction of the topics, with all their messages and the existing users who own or wrote any of them."""
    topics = forum.topics.filter(uniform_hash("id", seed) < fraction)
    # Applying the same hash filter to topic_id drops the messages of unsampled topics before the join.
    candidate_messages = forum.messages.filter(
        uniform_hash("topic_id", seed) < fraction
    )
    messages = skew_safe_join(
        candidate_messages, select_ids_as(topics, "topic_id"), "topic_id", "left_semi"
    )
    user_ids = (
        topics.select("user_id").union(messages.select("user_id")).distinct().toDF("id")
    )
    return {
        TOPICS: topics,
        MESSAGES: messages,
        USERS: forum.users.join(user_ids, "id", "left_semi"),
    }
