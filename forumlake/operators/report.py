"""The daily activity report: new accounts, messages, anonymous percentage and topic growth.

Three of its definitions are easy to misread. A day without log rows has no report row. "Yesterday"
is the previous report row, and the first row of a period has none. Past topic totals count only
topics that still exist, so deleting a topic also lowers the totals of earlier days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions.dates import Period, day_of, parse_date
from forumlake.functions.events import first_matching_condition, report_count_aggregates
from forumlake.functions.measures import (
    anonymous_percentage,
    net_topic_change,
    row_count,
    topics_change_percent,
    zero_fill,
)
from forumlake.operators.joins import union_all
from forumlake.operators.lookups import decode_lookups, filter_action
from forumlake.schema import DAILY_MEASURES, EXPIRED_COUNTS
from forumlake.sources.forum import Forum
from forumlake.sources.scratch import materialize


def filter_period(log: DataFrame, period: Period) -> DataFrame:
    return log.filter(period.holds("time"))


def daily_counts(log: DataFrame, forum: Forum) -> DataFrame:
    """Aggregate all report counts in one pass, returning one row per day that has log rows."""
    decoded = decode_lookups(log, forum, "action", "status")
    return decoded.groupBy(day_of("time").alias("day")).agg(
        row_count().alias("log_rows"), *report_count_aggregates()
    )


def sum_by_day(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day").agg(
        *[F.sum(name).alias(name) for name in DAILY_MEASURES]
    )


def compute_period_counts(
    forum: Forum, period: Period, action: str | None = None
) -> DataFrame:
    """Compute the daily counts for a period, including counts saved from expired log rows.

    If ``action`` is given, only its successful rows are read, and only that action's counts are valid.
    """
    log = filter_action(forum, action).drop("action", "status") if action else forum.log
    counts = daily_counts(filter_period(log, period), forum)
    if EXPIRED_COUNTS not in forum:
        return counts
    return sum_by_day(
        counts.unionByName(forum[EXPIRED_COUNTS].filter(period.holds_day("day")))
    )


def add_cumulative_topic_count(
    days: DataFrame, topics: DataFrame, output_col: str = "topics_total"
) -> DataFrame:
    """Add the number of topics created on or before each day.

    Topics are pre-aggregated by day, so the running total sorts at most two rows per calendar day.
    """
    created_per_day = (
        topics.filter(F.col("created_time").isNotNull())
        .groupBy(day_of("created_time").alias("day"))
        .agg(row_count().alias("_created"))
    )
    totals = union_all([days, created_per_day]).withColumn(
        output_col, zero_fill(F.sum("_created").over(Window.orderBy("day")))
    )
    return totals.filter(F.col("_created").isNull()).drop("_created")


def add_previous_day_total(days: DataFrame, *partition_cols: str) -> DataFrame:
    """Add the previous row's topic total within each report, defaulting to 0 for the first row."""
    window = Window.partitionBy(*partition_cols).orderBy("day")
    return days.withColumn(
        "total_topics_on_yesterday", F.lag("topics_total", 1, 0).over(window)
    )


def select_report_columns(days: DataFrame, *leading_cols: str) -> DataFrame:
    """Derive the report's output columns from the daily counts and the previous topic total."""
    return days.select(
        *leading_cols,
        "day",
        "new_users",
        "total_messages",
        "anonymous_messages",
        net_topic_change().alias("total_topics_today"),
        "total_topics_on_yesterday",
        anonymous_percentage().alias("anonymous_percentage"),
        topics_change_percent(
            net_topic_change(), F.col("total_topics_on_yesterday")
        ).alias("topics_change_percent"),
    )


def build_report_from_counts(counts: DataFrame, topics: DataFrame) -> DataFrame:
    """Build the report from precomputed daily counts, ordered by day."""
    return select_report_columns(
        add_previous_day_total(add_cumulative_topic_count(counts, topics))
    ).orderBy("day")


def build_daily_report(forum: Forum, period: Period) -> DataFrame:
    """Build the report for one period, scanning the log and the topics once each."""
    return build_report_from_counts(compute_period_counts(forum, period), forum.topics)


def validate_report_orders(orders: DataFrame) -> DataFrame:
    """Parse each order's ``start`` and ``end`` dates, setting ``problem`` if either is invalid."""
    parsed = orders.withColumns(
        {"start": parse_date("start_date"), "end": parse_date("end_date")}
    )
    return parsed.withColumn(
        "problem",
        first_matching_condition(bad_start=F.isnull("start"), bad_end=F.isnull("end")),
    )


def get_covering_period(orders: DataFrame) -> Period:
    """Return the shortest period covering all validated orders, or a reversed (empty) period if none is usable."""
    start, end = (
        orders.filter(F.col("start") <= F.col("end"))
        .agg(F.min("start"), F.max("end"))
        .first()
    )
    return Period(start, end) if start else Period(Period().end, Period().start)


def build_reports_for_orders(
    forum: Forum, orders: DataFrame, covering_period: Period
) -> DataFrame:
    """Build a report per validated order, keyed by ``order_no``, aggregating the log once over ``covering_period``."""
    days = materialize(
        add_cumulative_topic_count(
            compute_period_counts(forum, covering_period), forum.topics
        )
    )
    # Clip each period to the log's date range before exploding it into one row per day.
    clipped = orders.filter(F.isnull("problem")).select(
        "order_no",
        F.greatest("start", days.agg(F.min("day")).scalar()).alias("start"),
        F.least("end", days.agg(F.max("day")).scalar()).alias("end"),
    )
    requested_days = clipped.filter(F.col("start") <= F.col("end")).select(
        "order_no", F.explode(F.sequence("start", "end")).alias("day")
    )
    return select_report_columns(
        add_previous_day_total(requested_days.join(days, "day"), "order_no"), "order_no"
    )
