"""Denormalized view of the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.joins import skew_safe_join, union_all
from forumlake.operators.lookups import decode_lookups
from forumlake.sources.forum import Forum


def denormalize_log(forum: Forum) -> DataFrame:
    """Enrich every log row with its user name, decoded lookup values and the topic of its entity.

    Topic and message ids overlap, so the entity type determines which table ``entity_id`` references.
    Most rows have no entity and bypass the joins to messages and topics.
    """
    is_topic_or_message = F.col("entity").isin("topic", "message").eqNullSafe(True)
    log = decode_lookups(forum.log, forum, "entity")
    with_topics = union_all(
        [
            _join_entity_topics(log.filter(is_topic_or_message), forum),
            log.filter(~is_topic_or_message),
        ]
    )
    users = forum.users.select(
        F.col("id").alias("user_id"), F.col("name").alias("user_name")
    )
    with_user_names = skew_safe_join(
        with_topics, users, "user_id", spread_nulls_by="id"
    )
    return decode_lookups(with_user_names, forum, "action", "status").select(
        "id",
        "time",
        "user_id",
        "user_name",
        "action",
        "status",
        "entity",
        "entity_id",
        "entity_exists",
        "topic_id",
        "topic_title",
    )


def _join_entity_topics(log: DataFrame, forum: Forum) -> DataFrame:
    is_topic = F.col("entity") == "topic"
    message_topics = forum.messages.select(
        F.lit("message").alias("entity"), F.col("id").alias("entity_id"), "topic_id"
    )
    with_topic_ids = skew_safe_join(
        log, message_topics, ["entity", "entity_id"]
    ).withColumn(
        "topic_id", F.when(is_topic, F.col("entity_id")).otherwise(F.col("topic_id"))
    )
    topic_titles = forum.topics.select(
        F.col("id").alias("topic_id"), F.col("title").alias("topic_title")
    )
    entity_exists = F.when(is_topic, F.col("topic_title").isNotNull()).otherwise(
        F.col("topic_id").isNotNull()
    )
    return skew_safe_join(
        with_topic_ids, topic_titles, "topic_id", spread_nulls_by="id"
    ).withColumn("entity_exists", entity_exists)
