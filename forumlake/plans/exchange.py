"""File-based import and export of tables: backups, copies, exports and samples."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators.counters import derive_next_ids
from forumlake.operators.joins import union_all
from forumlake.operators.resolved import denormalize_log
from forumlake.operators.sampling import sample_forum
from forumlake.schema import PERSISTENT_TABLES, CORE_TABLES, Table
from forumlake.sources import files
from forumlake.sources.csv import dump_table, read_dump
from forumlake.sources.dataset import Dataset
from forumlake.sources.forum import Forum
from forumlake.sources.ownership import replace_export
from forumlake.sources.scratch import run_jobs_concurrently
from forumlake.sources.tables import open_forum

BACKUP_MANIFEST = "backup.json"


def backup_dataset(spark: SparkSession, folder: str, backup_path: str) -> None:
    """Dump the seven core tables, and the counts of any expired log rows, as CSV under a new folder.

    The manifest of row counts and next ids is written last, so only a complete backup has one.
    """
    forum = open_forum(spark, folder)
    run_jobs_concurrently(
        spark,
        lambda table: dump_table(forum[table], table, f"{backup_path}/{table.name}"),
        forum.lasting_tables,
    )
    next_ids = Dataset.open_or_new(spark, folder).next_ids or derive_next_ids(forum)
    manifest = {"row_counts": _count_rows_by_table(forum), "next_ids": next_ids}
    files.write_text_atomic(
        spark, f"{backup_path}/{BACKUP_MANIFEST}", json.dumps(manifest, indent=1)
    )


def restore_dataset(spark: SparkSession, backup_path: str, folder: str) -> Dataset:
    """Restore a backup as a new dataset. Fails without publishing on a malformed line or row count mismatch."""
    manifest = json.loads(files.read_text(spark, f"{backup_path}/{BACKUP_MANIFEST}"))
    txn = Dataset.new(spark, folder).change()
    txn.next_ids = manifest["next_ids"]
    for table in PERSISTENT_TABLES:
        if table.name in manifest["row_counts"]:
            txn.append(table, read_dump(spark, table, f"{backup_path}/{table.name}"))
    restored_counts = _count_rows_by_table(txn.flush().forum())
    if restored_counts != manifest["row_counts"]:
        raise ValueError(
            f"{backup_path} was written with {manifest['row_counts']} rows but holds {restored_counts}"
        )
    return txn.publish()


def copy_forum(
    forum: Forum, folder: str, tables: Sequence[Table] = CORE_TABLES
) -> Dataset:
    """Copy existing tables, such as those of a database, into a new dataset and derive its id counters."""
    txn = Dataset.new(forum[tables[0]].sparkSession, folder).change()
    for table in tables:
        txn.append(table, forum[table])
    txn.next_ids = derive_next_ids(txn.flush().forum(), tables)
    return txn.publish()


def export_denormalized_log(forum: Forum, output_path: str) -> DataFrame:
    """Write the denormalized log as plain Parquet. See ``replace_export`` for how a previous export is replaced."""
    denormalized_df = denormalize_log(forum)
    replace_export(
        denormalized_df.sparkSession,
        denormalized_df.write.format("parquet"),
        output_path,
    )
    return denormalized_df.sparkSession.read.schema(denormalized_df.schema).parquet(
        output_path
    )


def export_sample(
    forum: Forum, output_path: str, fraction: float, seed: int
) -> Dataset:
    """Write a sample of the topics, with their messages and users, as a new dataset."""
    txn = Dataset.new(forum.topics.sparkSession, output_path).change()
    for table, sample_df in sample_forum(forum, fraction, seed).items():
        txn.append(table, sample_df)
    return txn.publish()


def _count_rows_by_table(forum: Forum) -> dict[str, int]:
    table_names_df = union_all(
        forum[table].select(F.lit(table.name).alias("table_name"))
        for table in forum.lasting_tables
    )
    return {table.name: 0 for table in forum.lasting_tables} | dict(
        table_names_df.groupBy("table_name").count().collect()
    )
