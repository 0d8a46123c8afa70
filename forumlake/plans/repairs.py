"""Idempotent dataset repair jobs. Each returns the rows it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.dates import day_of
from forumlake.operators import repairs
from forumlake.operators.lookups import encode_lookups
from forumlake.operators.sequences import assign_ids
from forumlake.schema import (
    ACTIVITY_LOG,
    EXPIRED_COUNTS,
    LONG,
    MESSAGES,
    STRING,
    TOPICS,
    Table,
    columns,
)
from forumlake.sources.dataset import Dataset
from forumlake.sources.scratch import materialize

CONTENT_WITHOUT_TIMESTAMP = Table(
    "unlogged_without_time", columns(entity=STRING, entity_id=LONG, user_id=LONG)
)


def deduplicate_log(dataset: Dataset) -> DataFrame:
    """Delete duplicate log rows that a retried insert wrote under a different id."""
    duplicates_df = materialize(
        repairs.find_duplicate_log_rows(dataset.read(ACTIVITY_LOG))
    )
    txn = dataset.change()
    txn.delete(ACTIVITY_LOG, duplicates_df.select("id"))
    txn.publish()
    return duplicates_df


def renumber_log(dataset: Dataset, next_id: int = 1) -> DataFrame:
    """Assign consecutive ids to the log in time order and return each row's ``old_id`` and ``new_id``."""
    log_df = dataset.read(ACTIVITY_LOG).withColumnRenamed("id", "old_id")
    txn = dataset.change()
    renumbered_df, txn.next_ids[ACTIVITY_LOG.name] = assign_ids(
        log_df, ["time", "old_id"], next_id
    )
    renumbered_df = materialize(renumbered_df)
    txn.replace(ACTIVITY_LOG, renumbered_df)
    txn.publish()
    return renumbered_df.select("old_id", F.col("id").alias("new_id"), "time")


def backfill_log(dataset: Dataset) -> DataFrame:
    """Backfill missing creation events for topics and messages and return the new log rows.

    Content without a creation time cannot be logged and is written to ``CONTENT_WITHOUT_TIMESTAMP``
    instead. Content from expired days is skipped, since its log rows may already have been counted.
    """
    forum = dataset.forum()
    missing_df = materialize(repairs.build_missing_log_rows(forum))
    timestamped_df = missing_df.filter(F.col("time").isNotNull()).withColumn(
        "is_message", F.col("entity") == "message"
    )
    if EXPIRED_COUNTS in forum:
        timestamped_df = timestamped_df.filter(
            day_of("time") > forum[EXPIRED_COUNTS].agg(F.max("day")).scalar()
        )
    txn = dataset.change()
    backfill_df, txn.next_ids[ACTIVITY_LOG.name] = assign_ids(
        timestamped_df,
        ["time", "is_message", "entity_id"],
        dataset.next_ids[ACTIVITY_LOG.name],
    )
    txn.append(
        ACTIVITY_LOG,
        encode_lookups(backfill_df.withColumn("status", F.lit("success")), forum),
    )
    txn.replace(CONTENT_WITHOUT_TIMESTAMP, missing_df.filter(F.isnull("time")))
    txn.publish()
    return backfill_df.select("id", "user_id", "action", "entity", "entity_id", "time")


def repair_foreign_keys(dataset: Dataset) -> DataFrame:
    """Repair all foreign key violations. Rows not covered by a delete rule are quarantined unchanged."""
    repairs_df = materialize(repairs.plan_foreign_key_repairs(dataset.forum()))
    txn = dataset.change()
    for table in (TOPICS, MESSAGES, ACTIVITY_LOG):
        table_repairs_df = repairs_df.filter(F.col("table_name") == table.name).select(
            "id", "repair"
        )
        quarantined_df = table_repairs_df.filter(F.col("repair") == "quarantined")
        txn.append(
            table.quarantine(),
            dataset.read(table).join(quarantined_df, "id", "left_semi"),
        )
        txn.rewrite(
            table,
            table_repairs_df.select("id"),
            lambda df, plan_df=table_repairs_df: _apply_repairs(df, plan_df),
        )
    txn.publish()
    return repairs_df


def _apply_repairs(df: DataFrame, repairs_df: DataFrame) -> DataFrame:
    is_valid = F.isnull("repair")
    retained_df = df.join(repairs_df, "id", "left").filter(
        is_valid | (F.col("repair") == "user_cleared")
    )
    return retained_df.withColumn("user_id", F.when(is_valid, F.col("user_id")))
