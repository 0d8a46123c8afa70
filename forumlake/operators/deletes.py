"""Referential actions for topic and user deletes.

Deleting a topic cascades to its messages. A user cannot be deleted while they own a topic or a
message. When a user is deleted, their log rows are retained and anonymized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions.dates import Period, day_of
from forumlake.functions.events import is_successful
from forumlake.functions.measures import anonymous_flag, row_count, zero_fill
from forumlake.operators.joins import flag_matches, select_ids_as, skew_safe_join
from forumlake.operators.lookups import filter_action
from forumlake.operators.report import (
    filter_period,
    compute_period_counts,
    add_cumulative_topic_count,
)
from forumlake.sources.forum import Forum
from forumlake.sources.scratch import materialize


def plan_topic_deletions(requests: DataFrame, forum: Forum) -> DataFrame:
    """Return one row per requested topic, with whether it exists and how many messages the delete cascades to."""
    targets = (
        requests.dropna(subset="topic_id")
        .groupBy("topic_id")
        .agg(F.min("batch_no").alias("batch_no"))
    )
    message_counts = forum.messages.groupBy("topic_id").agg(
        row_count().alias("messages_deleted"),
        F.sum(anonymous_flag()).alias("anonymous_deleted"),
    )
    existing_topics = (
        select_ids_as(forum.topics, "topic_id")
        .withColumn("deleted", F.lit(True))
        .join(message_counts, "topic_id", "left")
    )
    return targets.join(existing_topics, "topic_id", "left").fillna(0).fillna(False)


def plan_user_deletions(requests: DataFrame, forum: Forum) -> DataFrame:
    """Return the ``outcome`` for each user in each batch. A whole batch is refused if any of its users owns content.

    Content is never modified here, so the only dependency between batches is which one deletes a user first.
    """
    targets = (
        requests.filter(F.col("user_id").isNotNull())
        .select("batch_no", "user_id")
        .distinct()
    )
    authors = (
        forum.topics.select("user_id")
        .union(forum.messages.select("user_id"))
        .distinct()
    )
    targets = flag_matches(
        flag_matches(targets, select_ids_as(forum.users, "user_id"), "stored"),
        authors,
        "blocks",
    )
    targets = materialize(
        targets.withColumn("blocks", F.col("stored") & F.col("blocks"))
    )
    targets = flag_matches(
        targets, targets.filter("blocks").select("batch_no").distinct(), "refused"
    )
    deletable = targets.filter(F.col("stored") & ~F.col("refused"))
    deleted = deletable.groupBy("user_id").agg(F.min("batch_no").alias("batch_no"))
    log_counts = deleted.join(
        _count_rows_per_user(forum.log, "log_rows"), "user_id", "left"
    ).fillna(0, ["log_rows"])
    outcome = (
        F.when(F.col("refused"), "refused")
        .when(F.isnull("log_rows"), "absent")
        .otherwise("deleted")
    )
    return targets.join(log_counts, ["batch_no", "user_id"], "left").select(
        "batch_no",
        "user_id",
        outcome.alias("outcome"),
        "blocks",
        zero_fill("log_rows").alias("log_rows_cleared"),
    )


def anonymize_log_users(log: DataFrame, users: DataFrame) -> DataFrame:
    """Set ``user_id`` to null in the log rows of the given users. ``users`` must be unique on ``user_id``."""
    flagged = flag_matches(
        log, users.select("user_id"), "_cleared", spread_nulls_by="id"
    )
    return flagged.withColumn(
        "user_id", F.when(~F.col("_cleared"), F.col("user_id"))
    ).select(*log.columns)


def find_erasure_targets(requests: DataFrame, forum: Forum) -> DataFrame:
    """Return the ``user_id`` of every existing user referenced by an erasure request."""
    return select_ids_as(forum.users, "user_id").join(
        requests.select("user_id").distinct(), "user_id", "left_semi"
    )


def find_owned_topics(targets: DataFrame, forum: Forum) -> DataFrame:
    """Return the ``topic_id`` and ``user_id`` of the topics owned by the target users."""
    return skew_safe_join(forum.topics, targets, "user_id", "left_semi").select(
        F.col("id").alias("topic_id"), "user_id"
    )


def count_erasure_impact(
    targets: DataFrame, topics: DataFrame, forum: Forum
) -> DataFrame:
    """Count the topics and messages deleted and the log rows anonymized by erasing each target user."""
    owners = topics.withColumnRenamed("user_id", "owner_id")
    message_counts = skew_safe_join(
        forum.messages.groupBy("topic_id", "user_id").count(), owners, "topic_id"
    )
    is_cascaded = F.col("owner_id").isNotNull()
    impact = targets
    for user_counts in (
        _count_rows_per_user(topics, "topics_deleted"),
        message_counts.groupBy(F.coalesce("owner_id", "user_id").alias("user_id")).agg(
            F.sum(F.when(is_cascaded, F.col("count"))).alias("messages_cascaded"),
            F.sum(F.when(~is_cascaded, F.col("count"))).alias("messages_deleted"),
        ),
        _count_rows_per_user(forum.log, "log_rows_cleared"),
    ):
        impact = impact.join(user_counts, "user_id", "left")
    return impact.fillna(0)


def compare_report_after_erasure(
    targets: DataFrame, forum: Forum, period: Period
) -> DataFrame:
    """Compare the daily report metrics before and after a simulated erasure of the target users."""
    target_events = skew_safe_join(
        filter_period(filter_action(forum, "registration", "write_message"), period),
        targets,
        "user_id",
        "left_semi",
    )
    erased_counts = target_events.groupBy(day_of("time").alias("day")).agg(
        F.count_if(is_successful("registration")).alias("registrations"),
        F.count_if(is_successful("write_message")).alias("authored"),
    )
    daily_counts = compute_period_counts(forum, period).join(
        erased_counts, "day", "left"
    )
    daily_counts = add_cumulative_topic_count(
        daily_counts, forum.topics, "topics_before"
    )
    daily_counts = add_cumulative_topic_count(
        daily_counts,
        skew_safe_join(forum.topics, targets, "user_id", "left_anti"),
        "topics_after",
    )

    def previous_day_value(col_name: str) -> Column:
        return F.lag(col_name, 1, 0).over(Window.orderBy("day"))

    return daily_counts.select(
        "day",
        "total_messages",
        F.col("new_users").alias("new_users_before"),
        (F.col("new_users") - zero_fill("registrations")).alias("new_users_after"),
        F.col("anonymous_messages").alias("anonymous_messages_before"),
        (F.col("anonymous_messages") + zero_fill("authored")).alias(
            "anonymous_messages_after"
        ),
        previous_day_value("topics_before").alias("topics_yesterday_before"),
        previous_day_value("topics_after").alias("topics_yesterday_after"),
    )


def _count_rows_per_user(df: DataFrame, output_col: str) -> DataFrame:
    return df.groupBy("user_id").agg(row_count().alias(output_col))
