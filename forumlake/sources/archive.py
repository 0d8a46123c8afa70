"""A plain Parquet log archive with Hive-style ``day=...`` partitions, usable by any Parquet reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.dates import Period, day_of
from forumlake.functions.measures import anonymous_flag, row_count
from forumlake.schema import ACTIVITY_LOG, DATE


def append_to_archive(log_df: DataFrame, folder: str) -> None:
    """Append log rows to the archive, partitioned by day, leaving existing files in place."""
    with_day_df = log_df.select(*ACTIVITY_LOG.columns, day_of("time").alias("day"))
    with_day_df.hint("rebalance", "day").write.mode("append").partitionBy(
        "day"
    ).parquet(folder)


def read_archive(
    spark: SparkSession, folder: str, period: Period = Period()
) -> DataFrame:
    """Read the archived rows in ``period`` with their ``day`` column; other partitions are pruned."""
    archive_df = spark.read.schema(ACTIVITY_LOG.with_columns(day=DATE)).parquet(folder)
    return archive_df.filter(period.holds_day("day"))


def describe_archive(archive_df: DataFrame) -> DataFrame:
    """Return the row counts and the min and max id and time for each day."""
    return archive_df.groupBy("day").agg(
        row_count().alias("log_rows"),
        F.sum(anonymous_flag()).alias("anonymous_rows"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
