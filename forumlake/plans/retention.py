"""Retention jobs that expire old rows and purge deleted data from storage."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.dates import Period
from forumlake.functions.measures import zero_fill
from forumlake.operators.joins import union_all
from forumlake.operators.report import daily_counts, filter_period, sum_by_day
from forumlake.schema import ACTIVITY_LOG, EXPIRED_COUNTS, REPORT_COUNTS, Table
from forumlake.sources import files, ownership
from forumlake.sources.dataset import Transaction, Dataset, read_parquet
from forumlake.sources.scratch import materialize_with_count

_logger = logging.getLogger(__name__)


def purge_dataset(spark: SparkSession, folder: str) -> list[str]:
    """Delete data files not referenced by the latest version and return the paths that could not be deleted.

    Only files written by this run are deleted; superseded files from earlier runs are returned for
    the caller to delete. Files referenced from a clone's source are outside ``folder`` and are never
    touched. Live rows are unaffected, so an interrupted purge is safe to retry, but earlier versions
    become unreadable, and no other job may write to the dataset concurrently.
    """
    return ownership.remove_owned_paths(
        spark, Dataset.open(spark, folder).unused_paths()
    )


def publish_and_purge(txn: Transaction) -> Dataset:
    """Publish a transaction that deletes rows, purge the superseded files, and warn if any remain."""
    dataset = txn.publish()
    if remaining_paths := purge_dataset(dataset.spark, dataset.root):
        _logger.warning(
            "%d superseded paths remain under %s; the command `unused` lists them",
            len(remaining_paths),
            dataset.root,
        )
    return dataset


def expire_log(spark: SparkSession, folder: str, cutoff: date) -> Dataset:
    """Roll up log rows before ``cutoff`` into daily counts and purge their files.

    The counts and the log are published atomically, and the daily report reads both, so its output
    is unchanged. Id counters are also preserved. Late-arriving rows for an expired day are added to
    that day's counts by the next expiry run.
    """
    dataset = Dataset.open(spark, folder)
    expired_period = Period(end=cutoff - timedelta(1))
    forum = dataset.forum(expired_period)
    txn = dataset.change()
    counts_df, num_days = materialize_with_count(
        daily_counts(filter_period(forum.log, expired_period), forum)
    )
    if not num_days:
        return dataset
    txn.replace(
        EXPIRED_COUNTS, sum_by_day(counts_df.unionByName(dataset.read(EXPIRED_COUNTS)))
    )
    txn.drop_days_before(ACTIVITY_LOG, cutoff)
    return publish_and_purge(txn)


def describe_expiry(dataset: Dataset) -> DataFrame:
    """Return ``rows_kept`` and ``rows_expired`` per day, with the report counts summed over both."""
    retained_df = daily_counts(
        dataset.read(ACTIVITY_LOG), dataset.forum()
    ).withColumnRenamed("log_rows", "rows_kept")
    expired_df = dataset.read(EXPIRED_COUNTS).withColumnRenamed(
        "log_rows", "rows_expired"
    )
    sum_exprs = [
        zero_fill(F.sum(name)).alias(name)
        for name in ("rows_kept", "rows_expired", *REPORT_COUNTS)
    ]
    return union_all([retained_df, expired_df]).groupBy("day").agg(*sum_exprs)


def rows_on_disk(dataset: Dataset, table: Table) -> DataFrame:
    """Read all of the table's files under the dataset root, including files that are no longer referenced."""
    folder = dataset.locate(table.name)
    if not files.list_names(dataset.spark, folder):
        return read_parquet(dataset.spark, table, [])
    return dataset.spark.read.schema(table.schema).parquet(
        folder, recursiveFileLookup=True
    )
