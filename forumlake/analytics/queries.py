"""Entry points that run each analysis with default parameters on a folder of forum tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.analytics import (
    activity,
    estimates,
    logins,
    network,
    topics,
    users,
    visitors,
)
from forumlake.functions.dates import Period
from forumlake.schema import REQUESTS
from forumlake.sources.scratch import new_scratch_path
from forumlake.sources.tables import open_forum, scan_table


def weekly_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate report metrics and distinct active users by week and month."""
    return activity.period_report(open_forum(spark, folder))


def calendar_topic_growth(
    spark: SparkSession, folder: str, start: str = "2024-10-01", end: str = "2025-01-31"
) -> DataFrame:
    """Return topic totals as of each calendar day, along with the number that still exist."""
    period = Period.parse(start, end)
    return activity.daily_topic_growth(
        open_forum(spark, folder, Period(end=period.end)), period
    )


def activity_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count log rows and distinct users by month, action and status, with all subtotals."""
    return activity.activity_cube(open_forum(spark, folder))


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count exact active users over trailing 1-, 7- and 30-day windows."""
    return activity.rolling_active_users(open_forum(spark, folder).log)


def error_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find hours in which an action's error count far exceeds its baseline for the preceding week."""
    return activity.error_spikes(open_forum(spark, folder))


def longest_log_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 longest gaps in the log, which indicate likely outages."""
    return activity.longest_log_gaps(open_forum(spark, folder).log)


def late_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize late-arriving log rows per day, to help determine when a daily report is final."""
    return activity.daily_insertion_delays(open_forum(spark, folder).log)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention for each weekly registration cohort."""
    return users.cohort_retention(open_forum(spark, folder))


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's activity with a 30-minute inactivity timeout."""
    return users.user_sessions(open_forum(spark, folder))


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each account's log rows, topics and messages."""
    return users.activity_profiles(open_forum(spark, folder))


def registration_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count new accounts that view a topic, then write a message, then create a topic within their first week."""
    return users.registration_funnel(open_forum(spark, folder))


def daily_top_posters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top 10 authors by message count."""
    return users.daily_top_posters(open_forum(spark, folder))


def frequent_action_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent sequences of three consecutive actions within a session."""
    return users.frequent_action_sequences(open_forum(spark, folder))


def audit_login_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Find successful log rows that violate the login rules."""
    return logins.find_login_rule_violations(open_forum(spark, folder))


def login_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return every interval during which a user was logged in."""
    return logins.login_intervals(open_forum(spark, folder))


def peak_logged_in_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each day's peak number of concurrently logged-in users."""
    return logins.peak_logged_in(open_forum(spark, folder))


def topic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each topic with its owner, message counts and latest message."""
    return topics.topic_summaries(open_forum(spark, folder))


def topic_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the creation and deletion times of every topic in the log."""
    return topics.topic_lifetimes(open_forum(spark, folder))


def first_reply_times(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize time to first reply by topic creation week."""
    return topics.first_reply_times(open_forum(spark, folder))


def trending_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top 10 topics by growth in message volume."""
    return topics.trending_topics(open_forum(spark, folder))


def thread_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each message's position within its thread."""
    return topics.thread_positions(open_forum(spark, folder).messages)


def double_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate messages posted by the same author to the same topic within two minutes."""
    return topics.double_posts(open_forum(spark, folder).messages)


def posting_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each month's messages written by its most active authors."""
    return topics.posting_concentration(open_forum(spark, folder).messages)


def visitor_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Count how many of each day's new IP addresses returned, and how many attempted to register."""
    return visitors.visitor_conversion(scan_table(spark, folder, REQUESTS))


def address_login_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find IP addresses that sent 10 or more login requests within a minute."""
    return visitors.detect_login_bursts(scan_table(spark, folder, REQUESTS))


def free_user_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find user names from registration requests that are still available."""
    return visitors.find_available_names(
        scan_table(spark, folder, REQUESTS), open_forum(spark, folder).users
    )


def topics_by_user_name(spark: SparkSession, folder: str) -> DataFrame:
    """Match user names in requests to existing users, and return those users with the topics they own."""
    return visitors.find_topics_by_user_name(
        scan_table(spark, folder, REQUESTS), open_forum(spark, folder)
    )


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active users per day, week and month from persisted daily sketches."""
    return estimates.active_users(_build_daily_sketches(spark, folder))


def approx_returning_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the user overlap between each pair of weeks."""
    return estimates.estimate_weekly_overlap(_build_daily_sketches(spark, folder))


def approx_action_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the time since the user's previous event, by action type."""
    return estimates.estimate_gap_quantiles(open_forum(spark, folder))


def approx_heavy_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter IP addresses by request share, without computing exact per-address counts."""
    return estimates.estimate_heavy_hitter_ips(scan_table(spark, folder, REQUESTS))


def user_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score users by PageRank on the reply graph."""
    return network.compute_user_pagerank(open_forum(spark, folder))


def linked_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group user names connected by shared IP addresses, ignoring addresses used by many accounts."""
    return network.group_linked_accounts(scan_table(spark, folder, REQUESTS))


def core_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users in the 3-core of the reply graph."""
    return network.find_k_core_members(open_forum(spark, folder))


def user_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect user communities in the reply graph."""
    return network.detect_user_communities(open_forum(spark, folder))


def _build_daily_sketches(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.write_daily_sketches(
        open_forum(spark, folder).log, new_scratch_path(spark, "daily-sketches")
    )
