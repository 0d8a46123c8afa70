"""Analytics on IP addresses and user names in raw requests, before validation rules are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions.dates import (
    DAY,
    MINUTE,
    WEEK,
    day_of,
    epoch_seconds,
    from_epoch_seconds,
    seconds_between,
)
from forumlake.functions.events import is_action
from forumlake.functions.measures import row_count
from forumlake.functions.text import name_key, name_too_long
from forumlake.operators.joins import skew_safe_join, union_all
from forumlake.operators.rules import (
    get_first_registration_attempts,
    filter_available_names,
)
from forumlake.sources.forum import Forum
from forumlake.sources.scratch import materialize


def visitor_conversion(requests: DataFrame, within: int = WEEK) -> DataFrame:
    """Count each day's new IPs, those that returned on a later day, and those that tried to register.

    A registration attempt counts only if it follows the IP's first request by at most ``within`` seconds.
    """
    visitors = materialize(
        requests.groupBy("ip").agg(
            F.min("seq").alias("seq"),
            F.min_by("time", "seq").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
    first_attempts = (
        requests.filter(is_action("registration") & F.col("user_name").isNotNull())
        .select("seq", "ip", "time")
        .distinct()
        .join(visitors.select("seq"), "seq", "left_anti")
        .groupBy("ip")
        .agg(F.min("time").alias("asked_time"))
    )
    daily_counts = (
        visitors.join(first_attempts, "ip", "left")
        .groupBy(day_of("first_time").alias("day"))
        .agg(
            row_count().alias("new_addresses"),
            F.count_if(day_of("last_time") > day_of("first_time")).alias("returned"),
            F.count_if(seconds_between("first_time", "asked_time") <= within).alias(
                "asked_to_register"
            ),
        )
    )
    return daily_counts.withColumn(
        "conversion", F.col("asked_to_register") / F.col("new_addresses")
    )


def detect_login_bursts(requests: DataFrame, min_logins: int = 10) -> DataFrame:
    """Find IPs that sent at least ``min_logins`` login requests within a sliding one-minute window."""
    logins_per_second = (
        requests.filter(is_action("login"))
        .groupBy("ip", epoch_seconds("time").alias("second"))
        .agg(F.count_distinct("seq").alias("logins"))
    )
    # Partition by IP and day. Each day's last minute is replicated into the next day so windows can span midnight.
    event_day, lookahead_day = (
        F.floor((F.col("second") + offset) / DAY) for offset in (0, MINUTE - 1)
    )
    minute_window = (
        Window.partitionBy("ip", "day").orderBy("second").rangeBetween(1 - MINUTE, 0)
    )
    rolling_counts = (
        logins_per_second.withColumn(
            "day", F.explode(F.sequence(event_day, lookahead_day))
        )
        .withColumn("in_minute", F.sum("logins").over(minute_window))
        .filter(F.col("day") == event_day)
    )
    peaks = rolling_counts.groupBy("ip").agg(
        F.max("in_minute").alias("peak_logins"),
        from_epoch_seconds(
            F.min_by("second", F.struct(-F.col("in_minute"), "second"))
        ).alias("peak_time"),
        F.sum("logins").alias("total_logins"),
    )
    return peaks.filter(F.col("peak_logins") >= min_logins)


def find_available_names(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return names from registration requests that no stored user has taken, using the first requested spelling."""
    candidates = (
        requests.filter(~name_too_long("user_name"))
        .select("seq", "time", "user_name", "action")
        .distinct()
    )
    return filter_available_names(
        get_first_registration_attempts(candidates), users
    ).select(F.col("seq").alias("first_seq"), "name", "attempts")


def find_topics_by_user_name(names: DataFrame, forum: Forum) -> DataFrame:
    """Return one row per topic owned by a user matching any ``user_name``; users without topics get one row."""
    name_keys = names.select(name_key("user_name").alias("name_key")).distinct()
    users = forum.users.select(
        F.col("id").alias("user_id"), "name", name_key("name").alias("name_key")
    )
    matched_users = materialize(
        skew_safe_join(users, name_keys, "name_key", "left_semi").drop("name_key")
    )
    topics = forum.topics.withColumnRenamed("id", "topic_id")
    users_without_topics = matched_users.join(
        topics.select("user_id").distinct(), "user_id", "left_anti"
    )
    user_topics = union_all(
        [
            skew_safe_join(topics, matched_users, "user_id", "inner"),
            users_without_topics,
        ]
    )
    return user_topics.select("user_id", "topic_id", "name", "title", "created_time")
