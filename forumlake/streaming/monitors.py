"""Streaming aggregations that are independent of arrival order and accept arbitrarily late data.

Each keeps mergeable values per key in Spark's state store. Rows are partially aggregated before the
shuffle, so a hot user or IP address contributes one row per task rather than all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.analytics.timelines import filter_rows_with_user
from forumlake.functions.events import (
    LOGIN_STATE_ACTIONS,
    is_failed,
    is_successful,
    login_state_after_action,
)
from forumlake.functions.measures import row_count
from forumlake.operators.lookups import decode_lookups
from forumlake.operators.ranking import first_per_group, last_per_group
from forumlake.operators.report import daily_counts, build_report_from_counts
from forumlake.operators.rules import get_valid_requests
from forumlake.plans.counts import DAILY_COUNTS
from forumlake.schema import (
    DOUBLE,
    BOOLEAN,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    Table,
    columns,
)
from forumlake.sources.forum import Forum
from forumlake.sources.summaries import MergeOnReadTable
from forumlake.streaming.batches import upsert_streaming_aggregate

STREAMED_COUNTS = MergeOnReadTable(
    Table("streamed_daily_counts", DAILY_COUNTS.table.schema), ("day",)
)
FIRST_VISITS = MergeOnReadTable(
    Table(
        "first_visits",
        columns(
            ip=STRING,
            first_seq=LONG,
            first_time=TIMESTAMP_NTZ,
            asked_action=STRING,
            last_seq=LONG,
        ),
    ),
    ("ip",),
)
LOGIN_STATES = MergeOnReadTable(
    Table(
        "login_states",
        columns(
            user_id=LONG,
            logged_in=BOOLEAN,
            switch_id=LONG,
            switch_time=TIMESTAMP_NTZ,
            switches=LONG,
        ),
    ),
    ("user_id",),
)
ERROR_ALERTS = MergeOnReadTable(
    Table(
        "error_alerts",
        columns(
            span_start=TIMESTAMP_NTZ, log_rows=LONG, errors=LONG, error_rate=DOUBLE
        ),
    ),
    ("span_start",),
)


def track_daily_report(log: DataFrame, forum: Forum, folder: str) -> DataFrame:
    """Update the daily counts incrementally and return the daily report for all days so far."""
    return build_report_from_counts(
        upsert_streaming_aggregate(daily_counts(log, forum), folder, STREAMED_COUNTS),
        forum.topics,
    )


def track_first_visits(requests: DataFrame, forum: Forum, folder: str) -> DataFrame:
    """Track the first and last valid request per IP address. A late request with a lower ``seq`` becomes the first."""
    visits = get_valid_requests(requests, forum).select(
        "ip",
        F.col("seq").alias("first_seq"),
        F.col("time").alias("first_time"),
        F.col("action").alias("asked_action"),
    )
    first_visits = first_per_group(
        visits, ["ip"], "first_seq", F.max("first_seq").alias("last_seq")
    )
    return upsert_streaming_aggregate(first_visits, folder, FIRST_VISITS)


def track_login_states(log: DataFrame, forum: Forum, folder: str) -> DataFrame:
    """Track each user's latest login state. An older event that arrives late only updates the event count."""
    login_events = filter_rows_with_user(
        decode_lookups(log, forum, "action", "status")
    ).filter(is_successful(*LOGIN_STATE_ACTIONS))
    states = login_events.select(
        "user_id",
        login_state_after_action().alias("logged_in"),
        F.col("id").alias("switch_id"),
        F.col("time").alias("switch_time"),
    )
    latest_states = last_per_group(
        states,
        ["user_id"],
        F.struct("switch_time", "switch_id"),
        row_count().alias("switches"),
    )
    return upsert_streaming_aggregate(latest_states, folder, LOGIN_STATES)


def track_error_alerts(
    log: DataFrame,
    forum: Forum,
    folder: str,
    min_errors: int = 5,
    min_rate: float = 0.25,
) -> DataFrame:
    """Alert on one-hour windows, sliding every 15 minutes, that meet both thresholds. Late rows can retract an alert."""
    window_stats = (
        decode_lookups(log, forum, "status")
        .groupBy(F.window("time", "1 hour", "15 minutes"))
        .agg(row_count().alias("log_rows"), F.count_if(is_failed()).alias("errors"))
        .withColumns(
            {
                "span_start": F.col("window.start"),
                "error_rate": F.col("errors") / F.col("log_rows"),
            }
        )
    )
    is_alert = (F.col("errors") >= min_errors) & (F.col("error_rate") >= min_rate)
    return upsert_streaming_aggregate(
        window_stats.withColumn("removed", ~is_alert), folder, ERROR_ALERTS
    )
