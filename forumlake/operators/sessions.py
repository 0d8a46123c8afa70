"""Sessionization of activity by inactivity gap.

Two rows in the same gap-sized time bucket always belong to the same session. Rows are therefore
pre-aggregated per key and bucket, and only the buckets are sorted. The number of buckets per key
is bounded by the time range, regardless of how many rows the key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions.dates import MINUTE, seconds_between, time_bucket

SESSION_GAP = 30 * MINUTE


def aggregate_session_buckets(
    df: DataFrame, key: str, gap: int, *count_exprs: Column
) -> DataFrame:
    """Aggregate the start time, end time and counts per key and time bucket of ``gap`` seconds."""
    return df.groupBy(key, time_bucket("time", gap).alias("slot")).agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), *count_exprs
    )


def sessionize_buckets(buckets_df: DataFrame, key: str, gap: int) -> DataFrame:
    """Merge buckets at most ``gap`` seconds apart into sessions, numbered from 1 for each key."""
    window = Window.partitionBy(key).orderBy("slot")
    is_same_session = (
        seconds_between(F.lag("end_time").over(window), "start_time") <= gap
    )
    numbered_df = buckets_df.withColumn(
        "starts", F.when(is_same_session, 0).otherwise(1)
    ).withColumn("session_no", F.sum("starts").over(window))
    return merge_buckets(numbered_df.drop("slot", "starts"), key, "session_no")


def merge_buckets(buckets_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per group with the earliest start time, latest end time and summed counts."""
    count_cols = [
        name
        for name in buckets_df.columns
        if name not in (*group_cols, "start_time", "end_time")
    ]
    return buckets_df.groupBy(*group_cols).agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        *[F.sum(name).alias(name) for name in count_cols],
    )
