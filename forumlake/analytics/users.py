"""User behavior analytics: retention, sessions, funnels and activity patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.analytics.timelines import (
    with_user_running_values,
    filter_rows_with_user,
    build_user_timelines,
)
from forumlake.functions.dates import WEEK, day_of, seconds_between, week_of
from forumlake.functions.events import is_failed, is_action, is_successful
from forumlake.functions.measures import row_count
from forumlake.operators.joins import skew_safe_join
from forumlake.operators.lookups import decode_lookups, filter_action, named_log
from forumlake.operators.ranking import top_n_per_group
from forumlake.operators.sequences import (
    lead_value,
    lag_value,
    running_max,
    running_min,
)
from forumlake.operators.sessions import (
    SESSION_GAP,
    aggregate_session_buckets,
    sessionize_buckets,
)
from forumlake.sources.forum import Forum
from forumlake.sources.scratch import materialize


def cohort_retention(forum: Forum) -> DataFrame:
    """Compute the share of each weekly registration cohort active in that week and in each later week."""
    weekly_activity = (
        named_log(forum)
        .groupBy("user_id", week_of("time").alias("week"))
        .agg(
            F.bool_or(
                is_successful("registration") & F.col("user_id").isNotNull()
            ).alias("registered")
        )
    )
    cohort_week = F.min(F.when(F.col("registered"), F.col("week"))).over(
        Window.partitionBy("user_id")
    )
    # Keep rows with a null cohort, because they can still determine the last week of data.
    active_counts = materialize(
        weekly_activity.withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", "week")
        .agg(row_count().alias("active_users"))
    )
    cohorts = active_counts.filter(F.col("week") == F.col("cohort_week")).select(
        "cohort_week",
        F.col("active_users").alias("cohort_size"),
        active_counts.agg(F.max("week")).scalar().alias("last_week"),
    )
    weeks = F.sequence("cohort_week", "last_week", F.expr("INTERVAL 7 DAYS"))
    cohort_grid = (
        cohorts.withColumn("week", F.explode(weeks))
        .join(active_counts, ["cohort_week", "week"], "left")
        .fillna(0)
    )
    return cohort_grid.select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("long").alias("week_no"),
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def user_sessions(forum: Forum, gap: int = SESSION_GAP) -> DataFrame:
    """Sessionize each user's events, ending a session after more than ``gap`` seconds of inactivity."""
    buckets = aggregate_session_buckets(
        filter_rows_with_user(named_log(forum)),
        "user_id",
        gap,
        row_count().alias("log_rows"),
        F.count_if(is_successful("write_message")).alias("messages"),
        F.count_if(is_failed()).alias("errors"),
    )
    return sessionize_buckets(buckets, "user_id", gap)


def summarize_user_activity(forum: Forum) -> DataFrame:
    """Return one row per user in the log, with first registration time, last seen time and activity counts."""
    return (
        filter_rows_with_user(named_log(forum))
        .groupBy("user_id")
        .agg(
            F.min(F.when(is_successful("registration"), F.col("time"))).alias(
                "registered_time"
            ),
            F.max("time").alias("last_seen"),
            F.count_distinct(day_of("time")).alias("active_days"),
            row_count().alias("log_rows"),
            F.count_if(is_failed()).alias("errors"),
            F.count_if(is_successful("view_topic")).alias("views"),
            F.count_if(is_successful("write_message")).alias("messages"),
            F.count_if(is_successful("create_topic")).alias("topics"),
        )
    )


def activity_profiles(forum: Forum) -> DataFrame:
    """Return one row per stored user, combining log activity with counts of existing topics and messages."""
    profiles = forum.users.withColumnRenamed("id", "user_id")
    for user_metrics in (
        summarize_user_activity(forum)
        .drop("views", "topics")
        .withColumnRenamed("messages", "messages_written"),
        forum.topics.groupBy("user_id").agg(row_count().alias("topics_owned")),
        forum.messages.groupBy("user_id").agg(row_count().alias("messages_kept")),
    ):
        profiles = profiles.join(user_metrics, "user_id", "left")
    return profiles.fillna(0)


def registration_funnel(forum: Forum, within: int = WEEK) -> DataFrame:
    """Count each week's new users who viewed a topic, wrote a message and created a topic, in that order."""
    events = filter_rows_with_user(
        filter_action(
            forum, "registration", "view_topic", "write_message", "create_topic"
        )
    )
    timelines = build_user_timelines(events)
    order_key = F.struct("time", "id")
    funnel_events = timelines.annotate(
        events,
        entry=running_min(F.when(is_action("registration"), order_key)),
        last_view=running_max(F.when(is_action("view_topic"), order_key)),
    )
    funnel_events = funnel_events.filter(
        seconds_between("entry.time", "time") <= within
    )
    has_viewed = F.col("last_view") > F.col("entry")
    funnel_events = timelines.annotate(
        funnel_events, wrote=running_max(has_viewed & is_action("write_message"))
    )
    step_conditions = {
        "viewed": has_viewed,
        "wrote": F.col("wrote"),
        "started_topic": F.col("wrote") & is_action("create_topic"),
    }
    user_steps = funnel_events.groupBy(
        "user_id", week_of("entry.time").alias("week")
    ).agg(
        *[
            F.bool_or(condition).alias(name)
            for name, condition in step_conditions.items()
        ]
    )
    step_counts = [F.count_if(name).alias(name) for name in step_conditions]
    return user_steps.groupBy("week").agg(row_count().alias("registered"), *step_counts)


def daily_top_posters(forum: Forum, limit: int = 10) -> DataFrame:
    """Return each day's top authors by message count, with their share of that day's messages."""
    message_counts = materialize(
        filter_action(forum, "write_message")
        .groupBy(day_of("time").alias("day"), "user_id")
        .agg(row_count().alias("messages"))
    )
    daily_totals = message_counts.groupBy("day").agg(
        F.sum("messages").alias("day_total")
    )
    top_posters = top_n_per_group(
        filter_rows_with_user(message_counts),
        "day",
        [F.desc("messages"), "user_id"],
        limit,
    ).join(daily_totals, "day")
    return skew_safe_join(
        top_posters, forum.users.withColumnRenamed("id", "user_id"), "user_id"
    ).select(
        "day",
        "position",
        "user_id",
        "name",
        "messages",
        (F.col("messages") / F.col("day_total")).alias("share"),
    )


def filter_known_actions(forum: Forum) -> DataFrame:
    """Return log rows whose action resolves to a name, regardless of status."""
    return decode_lookups(forum.log, forum, "action").filter(
        F.col("action").isNotNull()
    )


def frequent_action_sequences(
    forum: Forum, gap: int = SESSION_GAP, min_percent: int = 1
) -> DataFrame:
    """Find in-session action trigrams performed by at least ``min_percent`` of the users who have any trigram."""
    event = F.struct("action", "time")
    events = with_user_running_values(
        filter_known_actions(forum), before=lag_value(event), after=lead_value(event)
    )
    trigrams = events.filter(
        (seconds_between("before.time", "time") <= gap)
        & (seconds_between("time", "after.time") <= gap)
    )
    trigram_cols = {
        "first_action": "before.action",
        "second_action": "action",
        "third_action": "after.action",
    }
    per_user_counts = materialize(
        trigrams.groupBy(
            *[F.col(source).alias(name) for name, source in trigram_cols.items()],
            "user_id",
        ).agg(row_count().alias("occurrences"))
    )
    trigram_counts = per_user_counts.groupBy(*trigram_cols).agg(
        F.sum("occurrences").alias("occurrences"), row_count().alias("users")
    )
    return trigram_counts.filter(
        F.col("users") * 100
        >= per_user_counts.agg(F.count_distinct("user_id")).scalar() * min_percent
    )
