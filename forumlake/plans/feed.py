"""Jobs that apply the server log feed to a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators import feed as deliveries
from forumlake.operators.counters import get_max_logged_ids
from forumlake.operators.sequences import running_count, add_running_values
from forumlake.plans.counts import counts_are_current, apply_daily_count_deltas
from forumlake.schema import ACTIVITY_LOG, LOG_FEED, LOOKUP_TABLES, STRING
from forumlake.sources.dataset import Dataset
from forumlake.sources.forum import Forum
from forumlake.sources.scratch import materialize

QUARANTINED_DELIVERIES = LOG_FEED.quarantine(problem=STRING)


def export_encoded_feed(
    feed_df: DataFrame, forum: Forum, output_path: str
) -> DataFrame:
    """Write valid deliveries to ``<output_path>/log_rows`` and invalid ones to ``<output_path>/quarantine``.

    Returns every delivery with its lookup ids and ``problem`` column.
    """
    encoded_df = deliveries.encode_feed_lookups(feed_df, forum)
    deliveries.get_valid_deliveries(encoded_df).select(
        *ACTIVITY_LOG.columns
    ).write.parquet(f"{output_path}/log_rows")
    deliveries.get_invalid_deliveries(encoded_df).select(
        *QUARANTINED_DELIVERIES.columns
    ).write.parquet(f"{output_path}/quarantine")
    return encoded_df


def merge_feed(dataset: Dataset, feed_df: DataFrame) -> DataFrame:
    """Upsert the feed into the log and return the inserted and updated rows with their ``replaces`` column.

    Only log partitions that contain an updated row are rewritten. If the dataset's daily counts are
    up to date, the counts for the affected days are updated in the same version.
    """
    encoded_df = deliveries.encode_feed_lookups(feed_df, dataset.forum())
    latest_df = materialize(deliveries.get_latest_deliveries(encoded_df))
    changes_df = materialize(
        deliveries.detect_log_changes(dataset.read(ACTIVITY_LOG), latest_df)
    )
    txn = dataset.change()
    txn.append(
        QUARANTINED_DELIVERIES,
        _exclude_already_quarantined(
            dataset, deliveries.get_invalid_deliveries(encoded_df)
        ),
    )
    txn.upsert(ACTIVITY_LOG, changes_df, is_stored=F.col("replaces").isNotNull())
    for table_name, max_id in get_max_logged_ids(changes_df, dataset.forum()).items():
        txn.reserve_ids(table_name, max_id)
    if counts_are_current(dataset):
        apply_daily_count_deltas(txn, changes_df)
    txn.publish()
    return changes_df


def extend_lookups(dataset: Dataset, feed_df: DataFrame) -> DataFrame:
    """Append the feed's new names to their lookup tables and return the added rows."""
    new_names_df = materialize(
        deliveries.find_new_lookup_names(feed_df, dataset.forum())
    )
    last_ids = F.create_map(
        *[
            F.lit(item)
            for table in LOOKUP_TABLES
            for item in (table.name, dataset.next_ids[table.name] - 1)
        ]
    )
    added_df = add_running_values(
        new_names_df, ["table_name"], ["delivery_no"], place=running_count()
    ).select(
        "table_name",
        (last_ids[F.col("table_name")] + F.col("place")).alias("id"),
        "name",
    )
    counts_by_table = dict(new_names_df.groupBy("table_name").count().collect())
    txn = dataset.change()
    for table in LOOKUP_TABLES:
        if table.name in counts_by_table:
            lookup_rows_df = added_df.filter(F.col("table_name") == table.name)
            txn.append(
                table, lookup_rows_df.withColumnRenamed("name", table.unique_name)
            )
            txn.next_ids[table.name] += counts_by_table[table.name]
    txn.publish()
    return added_df


def _exclude_already_quarantined(dataset: Dataset, invalid_df: DataFrame) -> DataFrame:
    """Return the invalid deliveries that were not quarantined by a previous run."""
    return invalid_df.join(
        dataset.read(QUARANTINED_DELIVERIES), "delivery_no", "left_anti"
    )
