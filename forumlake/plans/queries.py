"""End-to-end jobs with default parameters, each run on a directory of forum tables.

The input directory is never modified: jobs that write use a working copy and output paths under
the shared checkpoint directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.dates import day_of, timestamp_literal
from forumlake.functions.events import first_matching_condition
from forumlake.functions.measures import anonymous_flag, row_count, zero_fill
from forumlake.operators.feed import union_lookup_tables, apply_log_changes
from forumlake.operators.joins import flag_matches, union_all
from forumlake.operators.judgement import LoadEvaluation
from forumlake.plans import (
    deletes,
    exchange,
    feed,
    imports,
    lifecycle,
    load,
    repairs,
    retention,
)
from forumlake.plans.counts import DAILY_COUNTS, store_daily_counts
from forumlake.plans.lifecycle import describe_tables, create_working_copy
from forumlake.schema import (
    ACTION_TYPE,
    ACTIVITY_LOG,
    DAILY_MEASURES,
    DATA_TABLES,
    DELETE_ORDERS,
    LOG_FEED,
    LOOKUP_TABLES,
    MESSAGES,
    REPORT_ORDERS,
    REQUESTS,
    STAGED_ROWS,
    STATUS_TYPE,
    CORE_TABLES,
    TOPICS,
    USERS,
    Table,
)
from forumlake.sources import archive
from forumlake.sources.dataset import Transaction, Dataset
from forumlake.sources.scratch import materialize, new_scratch_path
from forumlake.sources.tables import open_forum, scan_table


def load_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Load the requests and return the resulting log rows."""
    dataset = create_working_copy(spark, folder, *DATA_TABLES)
    return load.ingest_requests(
        scan_table(spark, folder, REQUESTS), dataset.root, REQUESTS.name
    ).log_rows()


def load_new_users(spark: SparkSession, folder: str) -> DataFrame:
    """Append only the load's new users and return them with their final login state."""
    txn, evaluation = _evaluate_on_working_copy(spark, folder, USERS)
    load.append_users(txn, evaluation)
    txn.publish()
    return evaluation.account_states().select(
        "id", "name", "seq", F.col("time").alias("registered_time"), "logged_in"
    )


def load_new_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Append the new users and the new topics not deleted in the same load, and return the topics."""
    txn, evaluation = _evaluate_on_working_copy(spark, folder, USERS, TOPICS)
    load.append_users(txn, evaluation)
    load.append_topics(txn, evaluation)
    txn.publish()
    return evaluation.new_topics()


def load_new_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Append the new users, topics and messages, excluding deleted topics' content, and return the messages."""
    txn, evaluation = _evaluate_on_working_copy(spark, folder, *DATA_TABLES)
    load.append_entities(txn, evaluation)
    txn.publish()
    return evaluation.new_messages()


def load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate failure recovery: abort a load before its log is written, retry it, and return row counts."""
    aborted_txn, evaluation = _evaluate_on_working_copy(spark, folder, *DATA_TABLES)
    before = aborted_txn.base
    load.append_entities(aborted_txn, evaluation)
    aborted_txn.flush()
    after_abort = Dataset.open(spark, before.root)
    # The second retry finds the load marked as complete and must be a no-op.
    for _ in range(2):
        load.ingest_requests(
            scan_table(spark, folder, REQUESTS), before.root, REQUESTS.name
        )
    after_retry = Dataset.open(spark, before.root)

    def count_rows(dataset: Dataset, count_col: str) -> DataFrame:
        return describe_tables(dataset, DATA_TABLES).select(
            "table_name", F.col("row_count").alias(count_col)
        )

    id_stats_df = union_all(
        after_retry.read(table).agg(
            F.lit(table.name).alias("table_name"),
            row_count().alias("rows_after_restart"),
            F.count_distinct("id").alias("distinct_ids"),
            F.max("id").alias("highest_id"),
        )
        for table in DATA_TABLES
    )
    return (
        count_rows(before, "rows_before")
        .join(count_rows(after_abort, "rows_after_stop"), "table_name")
        .join(id_stats_df, "table_name")
    )


def successive_loads(
    spark: SparkSession, folder: str, split_date: date = date(2025, 4, 16)
) -> DataFrame:
    """Load the requests into an empty dataset in two batches and summarize each batch's log rows."""
    dataset = lifecycle.init_dataset(
        spark, new_scratch_path(spark, "dataset"), open_forum(spark, folder).lookups
    )
    requests_df = scan_table(spark, folder, REQUESTS)
    in_first_batch = F.col("time") < timestamp_literal(split_date)
    log_dfs = [
        load.ingest_requests(
            requests_df.filter(batch_filter), dataset.root, f"part {load_no}"
        )
        .log_rows()
        .withColumn("load_no", F.lit(load_no))
        for load_no, batch_filter in enumerate(
            (in_first_batch, ~in_first_batch), start=1
        )
    ]
    return (
        union_all(log_dfs)
        .groupBy("load_no", "action", "status")
        .agg(
            row_count().alias("log_rows"),
            F.min("id").alias("first_log_id"),
            F.max("id").alias("last_log_id"),
            F.max("user_id").alias("highest_user_id"),
            F.max("entity_id").alias("highest_entity_id"),
        )
    )


def setup_load_report(
    spark: SparkSession, folder: str, start: str = "2025-04-01", end: str = "2025-04-30"
) -> DataFrame:
    """Initialize an empty dataset, load the requests into it, and export the daily report."""
    return load.setup_load_and_report(
        scan_table(spark, folder, REQUESTS),
        new_scratch_path(spark, "dataset"),
        start,
        end,
        new_scratch_path(spark, "report"),
        open_forum(spark, folder).lookups,
    )


def init_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize a dataset over a copy of the input lookup tables and summarize its seven core tables."""
    existing_dataset = exchange.copy_forum(
        open_forum(spark, folder), new_scratch_path(spark, "dataset"), LOOKUP_TABLES
    )
    dataset = lifecycle.init_dataset(spark, existing_dataset.root)
    seeds_df = (
        union_lookup_tables(dataset.forum())
        .groupBy("table_name")
        .agg(
            F.expr(
                "listagg(concat(id, '=', name), ',') WITHIN GROUP (ORDER BY id)"
            ).alias("entries")
        )
    )
    return (
        describe_tables(dataset)
        .join(seeds_df, "table_name", "left")
        .fillna("", ["entries"])
    )


def reset_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate the data tables, reset their id counters, and return each table's row count before and after."""
    before = create_working_copy(spark, folder, *LOOKUP_TABLES)
    after = lifecycle.reset_dataset(spark, before.root)
    counts_before_df = describe_tables(before).select(
        "table_name", F.col("row_count").alias("rows_before")
    )
    return counts_before_df.join(
        describe_tables(after).withColumnRenamed("row_count", "rows_after"),
        "table_name",
    )


def log_archive_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Append the log to an archive partitioned by day, then read it back and summarize each day."""
    archive_path = new_scratch_path(spark, "archive")
    archive.append_to_archive(open_forum(spark, folder).log, archive_path)
    return archive.describe_archive(archive.read_archive(spark, archive_path))


def resolved_log_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the denormalized log, with lookup ids decoded and each entity resolved to its topic."""
    return exchange.export_denormalized_log(
        open_forum(spark, folder), new_scratch_path(spark, "resolved-log")
    )


def backup_and_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the seven core tables as CSV, restore a dataset from the backup, and return its messages."""
    backup_path = new_scratch_path(spark, "backup")
    exchange.backup_dataset(spark, folder, backup_path)
    return exchange.restore_dataset(
        spark, backup_path, new_scratch_path(spark, "dataset")
    ).read(MESSAGES)


def consistent_dataset_sample(
    spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Export a random sample of topics with their messages and users, and return the sampled ids."""
    sample = exchange.export_sample(
        open_forum(spark, folder), new_scratch_path(spark, "sample"), fraction, seed
    )
    return union_all(
        sample.read(table).select(F.lit(table.name).alias("table_name"), "id")
        for table in (TOPICS, MESSAGES, USERS)
    )


def encode_log_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the feed's names as lookup ids and report the rejection reason for each invalid delivery."""
    feed_df = scan_table(spark, folder, LOG_FEED)
    encoded_df = feed.export_encoded_feed(
        feed_df, open_forum(spark, folder), new_scratch_path(spark, "encoded-feed")
    )
    return encoded_df.select(
        "delivery_no",
        "log_id",
        "action_id",
        "entity_type_id",
        "status_type_id",
        "problem",
    )


def merge_log_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into the log and return the merged rows labeled as inserted, updated or kept."""
    dataset = create_working_copy(spark, folder, *DATA_TABLES)
    changes_df = feed.merge_feed(dataset, scan_table(spark, folder, LOG_FEED))
    return apply_log_changes(dataset.read(ACTIVITY_LOG), changes_df)


def extend_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Add the feed's new actions, entity types and statuses to the lookup tables and return all lookup rows."""
    dataset = create_working_copy(spark, folder, *LOOKUP_TABLES)
    added_df = feed.extend_lookups(dataset, scan_table(spark, folder, LOG_FEED))
    existing_df = union_lookup_tables(dataset.forum())
    return existing_df.withColumn("added", F.lit(False)).unionByName(
        added_df.withColumn("added", F.lit(True))
    )


def refresh_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the log's daily counts, merge the feed, and label each day as ``new``, ``revised`` or ``same``."""
    dataset = store_daily_counts(create_working_copy(spark, folder, *DATA_TABLES))
    feed.merge_feed(dataset, scan_table(spark, folder, LOG_FEED))
    counts = F.struct(*DAILY_MEASURES)
    before_df = DAILY_COUNTS.read(dataset).select("day", counts.alias("before"))
    after_df = DAILY_COUNTS.read(Dataset.open(spark, dataset.root))
    change_type = first_matching_condition(
        new=F.isnull("before"), revised=F.col("before") != counts
    ).otherwise("same")
    return after_df.join(before_df, "day", "left").select(
        "day", *DAILY_MEASURES, change_type.alias("change")
    )


def import_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Import the valid staged users, topics and messages, and return each row's validation result."""
    dataset = create_working_copy(spark, folder, USERS, TOPICS, MESSAGES)
    return imports.import_rows(dataset, scan_table(spark, folder, STAGED_ROWS))


def delete_topics_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the requested topics and cascade to their messages, leaving the log unchanged."""
    dataset = create_working_copy(spark, folder, TOPICS, MESSAGES)
    return deletes.delete_topics(dataset, scan_table(spark, folder, DELETE_ORDERS))


def delete_users_restricted(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the requested users batch by batch, rejecting any batch in which a user has content."""
    dataset = create_working_copy(spark, folder, USERS)
    return deletes.delete_users(dataset, scan_table(spark, folder, DELETE_ORDERS))


def erase_users_with_content(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the requested users together with their topics and messages."""
    dataset = create_working_copy(spark, folder, USERS, TOPICS, MESSAGES)
    return deletes.erase_users(dataset, scan_table(spark, folder, DELETE_ORDERS))


def purge_deleted_data(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all delete orders to a full copy, purge it, and count the rows that remain on disk."""
    source_forum = open_forum(spark, folder)
    orders_df = scan_table(spark, folder, DELETE_ORDERS)
    root = exchange.copy_forum(source_forum, new_scratch_path(spark, "dataset")).root
    deletes.delete_topics(Dataset.open(spark, root), orders_df)
    erased_users_df = deletes.erase_users(Dataset.open(spark, root), orders_df).select(
        "user_id"
    )
    retention.purge_dataset(spark, root)
    dataset = Dataset.open(spark, root)

    def audit_table(table: Table) -> DataFrame:
        on_disk_df = flag_matches(
            retention.rows_on_disk(dataset, table),
            dataset.read(table).select("id"),
            "is_live",
        )
        anonymous = F.lit(0)
        is_residual = ~F.col("is_live")
        if "user_id" in table.columns:
            on_disk_df = flag_matches(
                on_disk_df, erased_users_df, "is_erased", spread_nulls_by="id"
            )
            anonymous = anonymous_flag()
            is_residual = is_residual | F.col("is_erased")
        flags_df = on_disk_df.select(F.lit(1), anonymous, is_residual.cast("int"))
        metric_dfs = [
            source_forum[table].select(F.lit(1).alias("rows_before")),
            dataset.read(table).select(F.lit(1).alias("rows_live")),
            flags_df.toDF("rows_on_disk", "anonymous_on_disk", "traces_on_disk"),
        ]
        return union_all(metric_dfs).withColumn("table_name", F.lit(table.name))

    audit_dfs = [audit_table(table) for table in CORE_TABLES]
    return _sum_by_table(
        audit_dfs,
        "rows_before",
        "rows_live",
        "rows_on_disk",
        "anonymous_on_disk",
        "traces_on_disk",
    )


def expire_old_log(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Expire rows before ``cutoff`` in a copy of the log and return daily retained, expired and report counts."""
    tables = ACTIVITY_LOG, ACTION_TYPE, STATUS_TYPE
    dataset = exchange.copy_forum(
        open_forum(spark, folder), new_scratch_path(spark, "dataset"), tables
    )
    return retention.describe_expiry(retention.expire_log(spark, dataset.root, cutoff))


def renumber_log(spark: SparkSession, folder: str, next_id: int = 1) -> DataFrame:
    """Assign consecutive ids to all log rows in time order."""
    return repairs.renumber_log(create_working_copy(spark, folder), next_id)


def remove_double_logged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate log rows caused by retried inserts and return the removed rows."""
    return repairs.deduplicate_log(create_working_copy(spark, folder, ACTIVITY_LOG))


def repair_broken_references(spark: SparkSession, folder: str) -> DataFrame:
    """Repair all foreign key violations and return the updated or removed rows."""
    return repairs.repair_foreign_keys(
        create_working_copy(spark, folder, ACTIVITY_LOG, TOPICS, MESSAGES)
    )


def backfill_missing_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill log rows for topics and messages whose creation was not logged."""
    return repairs.backfill_log(create_working_copy(spark, folder, ACTIVITY_LOG))


def _evaluate_on_working_copy(
    spark: SparkSession, folder: str, *counter_tables: Table
) -> tuple[Transaction, LoadEvaluation]:
    dataset = create_working_copy(spark, folder, *counter_tables)
    return dataset.change(), LoadEvaluation(
        scan_table(spark, folder, REQUESTS), dataset.forum(), dataset.next_ids
    )


def _sum_by_table(dfs: list[DataFrame], *count_cols: str) -> DataFrame:
    """Sum ``count_cols`` by table, returning a row for every core table even if it is empty."""
    table_names = F.explode(F.lit([table.name for table in CORE_TABLES])).alias(
        "table_name"
    )
    combined_df = union_all(
        [*dfs, dfs[0].sparkSession.range(1, numPartitions=1).select(table_names)]
    )
    return combined_df.groupBy("table_name").agg(
        *[zero_fill(F.sum(name)).alias(name) for name in count_cols]
    )
