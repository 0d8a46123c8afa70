"""Readers for the tables stored in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.functions.dates import Period
from forumlake.schema import Table
from forumlake.sources.dataset import Dataset, read_parquet
from forumlake.sources.forum import Forum


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


def scan_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, a file or a directory, with the table's declared schema."""
    return read_parquet(spark, table, [table_path(folder, table)])


def open_forum(spark: SparkSession, folder: str, period: Period = Period()) -> Forum:
    """Open the tables of a versioned dataset or a plain directory of Parquet tables.

    For a versioned dataset, log partitions outside ``period`` are pruned.
    """
    dataset = Dataset.open_or_new(spark, folder)
    if dataset.version:
        return dataset.forum(period)
    return Forum(lambda table: scan_table(spark, folder, table))
