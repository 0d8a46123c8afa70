"""Jobs that apply moderators' delete orders. Id counters never decrease, so ids are never reused."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators import deletes
from forumlake.operators.joins import flag_matches
from forumlake.plans.retention import publish_and_purge
from forumlake.schema import ACTIVITY_LOG, MESSAGES, TOPICS, USERS
from forumlake.sources.dataset import Transaction, Dataset
from forumlake.sources.scratch import materialize


def remove_topics(txn: Transaction, topics_df: DataFrame) -> None:
    """Delete the topics listed in ``topic_id`` and cascade the delete to their messages."""
    txn.delete(TOPICS, topics_df.select(F.col("topic_id").alias("id")))
    txn.delete(MESSAGES, topics_df.select("topic_id"))


def remove_users(txn: Transaction, users_df: DataFrame) -> None:
    """Delete the users listed in ``user_id`` and anonymize their log rows."""
    txn.delete(USERS, users_df.select(F.col("user_id").alias("id")))
    txn.rewrite(
        ACTIVITY_LOG,
        users_df.select("user_id"),
        lambda log_df: deletes.anonymize_log_users(log_df, users_df),
    )


def delete_topics(dataset: Dataset, orders_df: DataFrame) -> DataFrame:
    """Delete the requested topics and their messages, and return the outcome for each topic."""
    deletions_df = materialize(deletes.plan_topic_deletions(orders_df, dataset.forum()))
    txn = dataset.change()
    remove_topics(txn, deletions_df.filter("deleted"))
    txn.publish()
    return deletions_df


def delete_users(dataset: Dataset, orders_df: DataFrame) -> DataFrame:
    """Delete the users of every batch in which no user owns content, and return each user's outcome."""
    deletions_df = materialize(deletes.plan_user_deletions(orders_df, dataset.forum()))
    txn = dataset.change()
    remove_users(txn, deletions_df.filter(F.col("outcome") == "deleted"))
    txn.publish()
    return deletions_df


def erase_users(dataset: Dataset, orders_df: DataFrame) -> DataFrame:
    """Delete the requested users with their topics and messages, purge old files, and return affected row counts."""
    forum = dataset.forum()
    target_users_df = materialize(deletes.find_erasure_targets(orders_df, forum))
    topics_df = materialize(deletes.find_owned_topics(target_users_df, forum))
    counts_df = materialize(
        deletes.count_erasure_impact(target_users_df, topics_df, forum)
    )
    messages_df = flag_matches(forum.messages, topics_df.select("topic_id"), "cascades")
    messages_df = flag_matches(
        messages_df, target_users_df, "theirs", spread_nulls_by="id"
    )
    txn = dataset.change()
    txn.delete(TOPICS, target_users_df)
    txn.delete(
        MESSAGES,
        materialize(
            messages_df.filter(F.col("cascades") | F.col("theirs")).select("id")
        ),
    )
    remove_users(txn, target_users_df)
    publish_and_purge(txn)
    return counts_df
