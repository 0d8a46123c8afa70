"""Streaming ingestion of the server log feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.dates import DAY, HOUR, day_of, seconds_between
from forumlake.functions.measures import row_count, zero_fill
from forumlake.operators.feed import (
    encode_feed_lookups,
    get_latest_deliveries,
    get_invalid_deliveries,
)
from forumlake.operators.joins import filter_to_keys, union_all
from forumlake.operators.ranking import first_per_group
from forumlake.plans.feed import QUARANTINED_DELIVERIES
from forumlake.schema import ACTIVITY_LOG, DATE, LOG_FEED, LONG, Table, columns
from forumlake.sources.dataset import Transaction
from forumlake.sources.forum import Forum
from forumlake.sources.scratch import materialize
from forumlake.sources.summaries import MergeOnReadTable
from forumlake.streaming.batches import publish_micro_batches

DELIVERED_LOG = Table(
    "delivered_log",
    ACTIVITY_LOG.with_columns(delivery_no=LONG),
    ACTIVITY_LOG.required,
    dated_by="time",
)
DELIVERED_IDS = Table("delivered_ids", columns(log_id=LONG))
LATE_DELIVERIES = Table("late_deliveries", LOG_FEED.schema)
DELIVERY_COUNTS = MergeOnReadTable(
    Table("delivery_tallies", columns(day=DATE, on_time=LONG, late=LONG, repeats=LONG)),
    ("day",),
)


def upsert_feed(feed_df: DataFrame, forum: Forum, folder: str) -> DataFrame:
    """Upsert the latest valid delivery for each id into the log table, regardless of arrival order.

    Each micro-batch appends new ids and rewrites only the files that contain an updated row.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        encoded_df = encode_feed_lookups(batch_df, forum)
        latest_df = materialize(get_latest_deliveries(encoded_df))
        existing_df = filter_to_keys(txn.base.read(DELIVERED_LOG), latest_df, "id")
        existing_versions_df = existing_df.select(
            "id", F.col("delivery_no").alias("held_no")
        )
        upserts_df = latest_df.join(existing_versions_df, "id", "left").filter(
            F.isnull("held_no") | (F.col("delivery_no") > F.col("held_no"))
        )
        txn.upsert(
            DELIVERED_LOG,
            materialize(upserts_df),
            is_stored=F.col("held_no").isNotNull(),
        )
        txn.append(QUARANTINED_DELIVERIES, get_invalid_deliveries(encoded_df))

    tables_to_compact = DELIVERED_LOG, QUARANTINED_DELIVERIES
    return publish_micro_batches(
        feed_df, folder, DELIVERED_LOG.name, process_batch, growing=tables_to_compact
    ).read(DELIVERED_LOG)


def route_late_deliveries(
    feed_df: DataFrame, folder: str, grace_seconds: int = 2 * HOUR
) -> DataFrame:
    """Count on-time, late and duplicate deliveries per day, and write the late ones to a side table.

    A delivery is late if it arrives ``grace_seconds`` or more after its event date ends. Batches must
    arrive in ``delivery_no`` order, so that the first delivery seen for an id is the original.
    """
    is_late = (
        seconds_between(day_of("time").cast("timestamp_ntz"), "received_time")
        >= DAY + grace_seconds
    )
    event_date = day_of("time").alias("day")

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        deduplicated_df = materialize(
            first_per_group(batch_df, ["log_id"], "delivery_no")
        )
        seen_ids_df = filter_to_keys(
            txn.base.read(DELIVERED_IDS), deduplicated_df, "log_id"
        )
        originals_df = materialize(
            deduplicated_df.join(seen_ids_df, "log_id", "left_anti")
        )
        # Count every delivery as a duplicate, then subtract the originals.
        batch_counts_df = batch_df.groupBy(event_date).agg(row_count().alias("repeats"))
        original_counts_df = originals_df.groupBy(event_date).agg(
            F.count_if(~is_late).alias("on_time"),
            F.count_if(is_late).alias("late"),
            (-row_count()).alias("repeats"),
        )
        existing_counts_df = DELIVERY_COUNTS.read(txn.base, batch_counts_df)
        sum_cols = [
            zero_fill(F.sum(name)).alias(name)
            for name in ("on_time", "late", "repeats")
        ]
        DELIVERY_COUNTS.upsert(
            txn,
            union_all([existing_counts_df, batch_counts_df, original_counts_df])
            .groupBy("day")
            .agg(*sum_cols),
        )
        txn.append(DELIVERED_IDS, originals_df)
        txn.append(LATE_DELIVERIES, originals_df.filter(is_late))

    valid_df = feed_df.dropna(subset=["log_id", "time"])
    tables_to_compact = (DELIVERED_IDS, LATE_DELIVERIES)
    return DELIVERY_COUNTS.read(
        publish_micro_batches(
            valid_df,
            folder,
            LATE_DELIVERIES.name,
            process_batch,
            growing=tables_to_compact,
        )
    )
