"""Topic and thread analytics."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions.dates import (
    day_of,
    epoch_seconds,
    month_of,
    seconds_between,
    timestamp_literal,
    week_of,
)
from forumlake.functions.events import is_action
from forumlake.functions.measures import anonymous_flag, row_count
from forumlake.operators.joins import flag_matches, select_ids_as, skew_safe_join
from forumlake.operators.lookups import filter_action
from forumlake.operators.ranking import top_n_per_group
from forumlake.operators.sequences import (
    SlicedWindow,
    lag_value,
    running_count,
    running_sum,
    add_running_values,
)
from forumlake.sources.forum import Forum
from forumlake.sources.scratch import materialize

_ID_SPAN = Decimal(2**64)


def topic_summaries(forum: Forum) -> DataFrame:
    """Return each topic with its owner's name, message counts and latest message."""
    # Aggregate messages on numeric values only to avoid a sort; structs are compared on the per-author results.
    author_stats = forum.messages.groupBy("topic_id", "user_id").agg(
        row_count().alias("messages"),
        F.sum(F.char_length("content")).alias("chars"),
        F.max("created_time").alias("created_time"),
        F.max_by(
            "id",
            epoch_seconds("created_time").cast("decimal(12, 0)") * _ID_SPAN
            + F.col("id"),
        ).alias("id"),
    )
    recency_key = F.when(
        F.col("created_time").isNotNull(), F.struct("created_time", "id", "user_id")
    )
    topic_stats = author_stats.groupBy("topic_id").agg(
        F.sum("messages").alias("messages"),
        F.sum(anonymous_flag() * F.col("messages")).alias("anonymous_messages"),
        F.count("user_id").alias("authors"),
        F.sum("chars").alias("content_chars"),
        F.max(recency_key).alias("latest"),
    )
    owners = forum.users.select(
        F.col("id").alias("user_id"), F.col("name").alias("owner_name")
    )
    topics = skew_safe_join(
        forum.topics.withColumnRenamed("id", "topic_id"), owners, "user_id"
    )
    count_cols = ["messages", "anonymous_messages", "authors", "content_chars"]
    return (
        topics.join(topic_stats, "topic_id", "left")
        .fillna(0, count_cols)
        .select(
            "topic_id",
            "title",
            "owner_name",
            *count_cols,
            F.col("latest.id").alias("last_message_id"),
            F.col("latest.user_id").alias("last_user_id"),
            F.col("latest.created_time").alias("last_time"),
        )
    )


def topic_lifetimes(forum: Forum) -> DataFrame:
    """Return the lifetime of each topic with a logged create or delete event, even if it is no longer stored."""
    lifecycles = (
        filter_action(forum, "create_topic", "delete_topic")
        .filter(F.col("entity_id").isNotNull())
        .groupBy(F.col("entity_id").alias("topic_id"))
        .agg(
            F.min(
                F.when(is_action("create_topic"), F.struct("time", "id", "user_id"))
            ).alias("creation"),
            F.min(F.when(is_action("delete_topic"), F.col("time"))).alias(
                "deleted_time"
            ),
        )
    )
    return flag_matches(
        lifecycles, select_ids_as(forum.topics, "topic_id"), "stored"
    ).select(
        "topic_id",
        F.col("creation.user_id").alias("owner_id"),
        F.col("creation.time").alias("created_time"),
        "deleted_time",
        seconds_between("creation.time", "deleted_time").alias("lifetime_seconds"),
        "stored",
    )


def filter_replies(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """Return messages in the given topics not written by the topic owner, including anonymous messages."""
    posts = messages.withColumnsRenamed({"id": "message_id", "user_id": "author_id"})
    topic_owners = topics.select(
        F.col("id").alias("topic_id"),
        F.col("user_id").alias("owner_id"),
        F.col("created_time").alias("opened_time"),
    )
    return (
        skew_safe_join(posts, topic_owners, "topic_id", "inner")
        .filter(~F.col("author_id").eqNullSafe(F.col("owner_id")))
        .withColumn("seconds_after", seconds_between("opened_time", "created_time"))
        .select("message_id", "topic_id", "owner_id", "author_id", "seconds_after")
    )


def first_reply_times(forum: Forum) -> DataFrame:
    """Compute the mean and exact percentiles of time to first reply, by topic creation week."""
    first_replies = (
        filter_replies(forum.messages, forum.topics)
        .filter(F.col("seconds_after") >= 0)
        .groupBy(F.col("topic_id").alias("id"))
        .agg(F.min("seconds_after").alias("wait"))
    )
    wait_counts = materialize(
        forum.topics.filter(F.col("created_time").isNotNull())
        .join(first_replies, "id", "left")
        .groupBy(week_of("created_time").alias("week"), "wait")
        .agg(row_count().alias("topics"), F.count("wait").alias("answered"))
    )
    weekly_stats = wait_counts.groupBy("week").agg(
        F.sum("topics").alias("topics"),
        F.sum("answered").alias("answered"),
        F.try_divide(
            F.sum(F.col("wait").cast("double") * F.col("answered")), F.sum("answered")
        ).alias("mean_seconds"),
    )
    cumulative_counts = add_running_values(
        wait_counts.dropna(subset="wait"),
        ["week"],
        ["wait"],
        reached=running_sum(F.col("answered")),
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("answered") * percent, F.col("wait"))
        )

    return (
        cumulative_counts.select("week", "wait", "reached")
        .join(weekly_stats, "week")
        .groupBy("week")
        .agg(
            percentile(50).alias("median_seconds"), percentile(90).alias("p90_seconds")
        )
        .join(weekly_stats, "week", "right")
        .select(
            "week",
            "topics",
            "answered",
            "median_seconds",
            "p90_seconds",
            "mean_seconds",
        )
    )


def trending_topics(forum: Forum, limit: int = 10) -> DataFrame:
    """Return each day's top topics, ranked by message count increase over their previous 7-day average."""
    daily_counts = (
        forum.messages.filter(F.col("created_time").isNotNull())
        .groupBy("topic_id", day_of("created_time").alias("day"))
        .agg(row_count().alias("messages"))
    )
    previous_week_window = (
        Window.partitionBy("topic_id").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    )
    rising_topics = (
        daily_counts.withColumn(
            "previous_week",
            F.coalesce(F.sum("messages").over(previous_week_window), F.lit(0)),
        )
        .withColumn("rise", 7 * F.col("messages") - F.col("previous_week"))
        .filter(F.col("rise") > 0)
        .join(forum.topics.select(F.col("id").alias("topic_id"), "title"), "topic_id")
    )
    top_topics = top_n_per_group(
        rising_topics, "day", [F.desc("rise"), "topic_id"], limit
    )
    return top_topics.select(
        "day", "position", "topic_id", "title", "messages", "previous_week", "rise"
    )


def thread_positions(messages: DataFrame) -> DataFrame:
    """Return each message's position in its thread, the previous message and a running distinct author count."""
    # Messages with a null timestamp sort last within their thread.
    posts = messages.select("id", "topic_id", "user_id", "created_time").withColumns(
        {
            "untimed": F.isnull("created_time"),
            "time": F.coalesce("created_time", timestamp_literal(datetime(1970, 1, 1))),
        }
    )
    order_cols = ["untimed", "time", "id"]
    first_post_ids = materialize(
        posts.dropna(subset="user_id")
        .groupBy("topic_id", "user_id")
        .agg(F.min_by("id", F.struct(*order_cols)).alias("id"))
        .select("id")
    )
    numbered_posts = SlicedWindow(posts, ["topic_id"], order_cols).annotate(
        flag_matches(posts, first_post_ids, "is_debut"),
        position=running_count(),
        before=lag_value(F.struct("id", "created_time")),
        authors_so_far=running_count(F.col("is_debut")),
    )
    return numbered_posts.select(
        F.col("id").alias("message_id"),
        "topic_id",
        "position",
        F.col("before.id").alias("previous_id"),
        seconds_between("before.created_time", "created_time").alias(
            "seconds_since_previous"
        ),
        "authors_so_far",
    )


def double_posts(messages: DataFrame, within: int = 120) -> DataFrame:
    """Find messages posted at most ``within`` seconds after one with the same author, topic and content."""
    # Read the content once and compare SHA-256 digests to avoid shuffling the text.
    hashed_posts = materialize(
        messages.dropna(subset=["user_id", "created_time"]).select(
            "id",
            "user_id",
            "topic_id",
            "created_time",
            F.unhex(F.sha2("content", 256)).alias("digest"),
        )
    )
    posts_with_previous = add_running_values(
        hashed_posts,
        ["user_id", "topic_id", "digest"],
        ["created_time", "id"],
        before=lag_value(F.struct("id", "created_time")),
    )
    return posts_with_previous.select(
        F.col("id").alias("message_id"),
        "user_id",
        "topic_id",
        F.col("before.id").alias("previous_id"),
        seconds_between("before.created_time", "created_time").alias("seconds_apart"),
    ).filter(F.col("seconds_apart") <= within)


def posting_concentration(messages: DataFrame) -> DataFrame:
    """Compute the monthly share of messages from the top 1% and 10% of authors, and the Gini coefficient.

    Authors with the same message count are grouped into one tier, so m messages yield at most sqrt(2m) tiers.
    """
    tiers = (
        messages.dropna(subset=["user_id", "created_time"])
        .groupBy(month_of("created_time").alias("month"), "user_id")
        .agg(row_count().alias("each"))
        .groupBy("month", "each")
        .agg(row_count().alias("size"))
    )
    month_window = Window.partitionBy("month")
    messages_per_author, tier_size, authors_above, total_authors = map(
        F.col, ("each", "size", "above", "authors")
    )
    tiers = tiers.withColumns(
        {
            "authors": F.sum(tier_size).over(month_window),
            "above": F.sum(tier_size).over(
                month_window.orderBy(messages_per_author.desc())
            )
            - tier_size,
        }
    )
    total_messages = F.sum(messages_per_author * tier_size)

    def top_share(num_quantiles: int) -> Column:
        authors_in_top = F.greatest(
            F.lit(0),
            F.least(tier_size, F.ceil(total_authors / num_quantiles) - authors_above),
        )
        return F.sum(messages_per_author * authors_in_top) / total_messages

    # In the sum of pairwise differences, each count is added once per author below and subtracted once per author above.
    authors_below = total_authors - authors_above - tier_size
    pairwise_diff_sum = F.sum(
        (messages_per_author * tier_size).cast("decimal(19,0)")
        * (authors_below - authors_above).cast("decimal(18,0)")
    )
    return tiers.groupBy("month", "authors").agg(
        total_messages.alias("messages"),
        top_share(100).alias("top1_share"),
        top_share(10).alias("top10_share"),
        (
            pairwise_diff_sum.cast("double")
            / (total_authors.cast("double") * total_messages)
        ).alias("gini"),
    )
