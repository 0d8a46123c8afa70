"""Streaming job entry points. Each processes all available rows in a folder of forum tables, then stops."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forumlake.plans.lifecycle import init_dataset
from forumlake.schema import ACTIVITY_LOG, LOG_FEED, MESSAGES, REQUESTS, TOPICS, Table
from forumlake.sources.dataset import Dataset
from forumlake.sources.scratch import new_scratch_path
from forumlake.sources.tables import open_forum, scan_table, table_path
from forumlake.streaming import feed, load, monitors, replies, visits
from forumlake.streaming.batches import replay_in_order, stream_dataset, stream_table

_BATCH_BYTES_PER_CORE = 512 * 1024**2


def stream_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily report incrementally from the log stream."""
    log = _read_table_stream(spark, folder, ACTIVITY_LOG)
    return monitors.track_daily_report(
        log, open_forum(spark, folder), new_scratch_path(spark, "stream")
    )


def stream_first_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Track each IP address's first visit from the request stream."""
    requests = _read_table_stream(spark, folder, REQUESTS)
    return monitors.track_first_visits(
        requests, open_forum(spark, folder), new_scratch_path(spark, "stream")
    )


def stream_login_state(spark: SparkSession, folder: str) -> DataFrame:
    """Track each user's current login state from the log stream."""
    log = _read_table_stream(spark, folder, ACTIVITY_LOG)
    return monitors.track_login_states(
        log, open_forum(spark, folder), new_scratch_path(spark, "stream")
    )


def stream_visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the request stream by IP address."""
    return visits.track_visits(
        _read_table_stream(spark, folder, REQUESTS), new_scratch_path(spark, "stream")
    )


def stream_error_rate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on one-hour windows of the log stream with at least five errors and an error rate of 25% or more."""
    log = _read_table_stream(spark, folder, ACTIVITY_LOG)
    return monitors.track_error_alerts(
        log, open_forum(spark, folder), new_scratch_path(spark, "stream")
    )


def stream_feed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the servers' feed of new, duplicate and corrected rows into a log table."""
    deliveries = _read_table_stream(spark, folder, LOG_FEED)
    return feed.upsert_feed(
        deliveries, open_forum(spark, folder), new_scratch_path(spark, "stream")
    )


def stream_early_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Join the topic and message streams to find replies posted within a day of topic creation."""
    topics = _read_table_stream(spark, folder, TOPICS)
    messages = _read_table_stream(spark, folder, MESSAGES)
    return replies.match_early_replies(
        topics, messages, new_scratch_path(spark, "stream")
    )


def stream_late_deliveries(
    spark: SparkSession, folder: str, batches: int = 3
) -> DataFrame:
    """Count each day's on-time and late deliveries, routing the late ones to a side table."""
    job = partial(feed.route_late_deliveries, folder=new_scratch_path(spark, "stream"))
    deliveries = scan_table(spark, folder, LOG_FEED)
    return replay_in_order(
        deliveries,
        LOG_FEED,
        "delivery_no",
        new_scratch_path(spark, "inbox"),
        job,
        batches,
    )


def stream_load_requests(
    spark: SparkSession, folder: str, batches: int = 3
) -> DataFrame:
    """Load the requests into an empty dataset in micro-batches, carrying state between batches."""
    dataset = init_dataset(
        spark, new_scratch_path(spark, "dataset"), open_forum(spark, folder).lookups
    )
    job = partial(load.load_stream, folder=dataset.root)
    requests = scan_table(spark, folder, REQUESTS)
    return replay_in_order(
        requests, REQUESTS, "seq", new_scratch_path(spark, "inbox"), job, batches
    )


def _read_table_stream(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    dataset = Dataset.open_or_new(spark, folder)
    if table.name in dataset.folders:
        return stream_dataset(dataset, table, batch_bytes)
    return stream_table(spark, table_path(folder, table), table, batch_bytes)
