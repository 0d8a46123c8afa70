"""Grouping streaming requests into visits per address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.measures import row_count
from forumlake.operators.joins import filter_to_keys
from forumlake.operators.sessions import (
    SESSION_GAP,
    merge_buckets,
    aggregate_session_buckets,
    sessionize_buckets,
)
from forumlake.schema import LONG, STRING, TIMESTAMP_NTZ, Table, columns
from forumlake.sources.dataset import Transaction
from forumlake.sources.scratch import materialize
from forumlake.sources.summaries import MergeOnReadTable
from forumlake.streaming.batches import publish_micro_batches

PROCESSED_REQUESTS_TABLE = Table("counted_requests", columns(seq=LONG))
VISIT_CELLS_SUMMARY = MergeOnReadTable(
    Table(
        "visit_cells",
        columns(
            ip=STRING,
            slot=LONG,
            start_time=TIMESTAMP_NTZ,
            end_time=TIMESTAMP_NTZ,
            requests=LONG,
            named_requests=LONG,
        ),
    ),
    ("ip", "slot"),
    rising="slot",
)


def track_visits(requests: DataFrame, folder: str, gap: int = SESSION_GAP) -> DataFrame:
    """Keep each address's visits. They are stitched from stored cells, so a late request can join two.

    Repeats are removed within each batch and against a stored list. Streaming deduplication would
    instead send all copies of a request to one task.
    """

    def apply(change: Transaction, batch: DataFrame) -> None:
        once = materialize(batch.distinct())
        fresh = once.join(
            filter_to_keys(change.base.read(PROCESSED_REQUESTS_TABLE), once, "seq"),
            "seq",
            "left_anti",
        )
        counts = row_count().alias("requests"), F.count_if("is_named").alias(
            "named_requests"
        )
        cells = materialize(aggregate_session_buckets(fresh, "ip", gap, *counts))
        so_far = VISIT_CELLS_SUMMARY.read(change.base, cells)
        VISIT_CELLS_SUMMARY.upsert(
            change, merge_buckets(so_far.unionByName(cells), *VISIT_CELLS_SUMMARY.key)
        )
        change.append(PROCESSED_REQUESTS_TABLE, fresh)

    narrow = requests.select(
        "seq", "ip", "time", F.col("user_name").isNotNull().alias("is_named")
    )
    dataset = publish_micro_batches(
        narrow,
        folder,
        VISIT_CELLS_SUMMARY.table.name,
        apply,
        growing=[PROCESSED_REQUESTS_TABLE],
    )
    return sessionize_buckets(VISIT_CELLS_SUMMARY.read(dataset), "ip", gap).drop(
        "session_no"
    )
