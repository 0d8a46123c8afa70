"""Precomputed daily counts, which let the report avoid scanning the log.

Merging a feed updates them incrementally. Any other job that changes the log or its lookup tables
leaves them stale, and stale counts are never used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.dates import Period
from forumlake.operators.feed import compute_daily_count_deltas
from forumlake.operators.report import compute_period_counts, sum_by_day
from forumlake.schema import (
    ACTION_TYPE,
    ACTIVITY_LOG,
    EXPIRED_COUNTS,
    STATUS_TYPE,
    Table,
)
from forumlake.sources.dataset import Transaction, Dataset
from forumlake.sources.scratch import materialize
from forumlake.sources.summaries import MergeOnReadTable

DAILY_COUNTS = MergeOnReadTable(Table("daily_counts", EXPIRED_COUNTS.schema), ("day",))


def counts_are_current(dataset: Dataset) -> bool:
    source_tables = (ACTIVITY_LOG, ACTION_TYPE, STATUS_TYPE)
    return dataset.last_changed(DAILY_COUNTS.table) >= max(
        1, *map(dataset.last_changed, source_tables)
    )


def store_daily_counts(dataset: Dataset) -> Dataset:
    """Recompute ``DAILY_COUNTS`` from the full log, unless the stored counts are up to date."""
    if counts_are_current(dataset):
        return dataset
    txn = dataset.change()
    DAILY_COUNTS.replace(txn, compute_period_counts(dataset.forum(), Period()))
    return txn.publish()


def apply_daily_count_deltas(txn: Transaction, log_changes_df: DataFrame) -> None:
    """Incrementally upsert the counts of the affected days, removing any day left with no log rows."""
    deltas_df = materialize(
        compute_daily_count_deltas(log_changes_df, txn.base.forum())
    )
    counts_df = sum_by_day(
        DAILY_COUNTS.read(txn.base, deltas_df).unionByName(deltas_df)
    )
    DAILY_COUNTS.upsert(txn, counts_df.withColumn("removed", F.col("log_rows") == 0))
