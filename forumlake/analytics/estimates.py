"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.analytics.timelines import with_user_running_values
from forumlake.functions.dates import day_of, explode_periods, seconds_between, week_of
from forumlake.functions.measures import row_count
from forumlake.operators.lookups import decode_lookups
from forumlake.operators.sequences import lag_value
from forumlake.sources.forum import Forum
from forumlake.sources.scratch import materialize

# 2**15 HyperLogLog registers take at most 32 KB and have a standard error of 0.6%.
_HLL_PRECISION_BITS = 15
# A frequent-items sketch of this size has an error below 0.04% of the total row count.
_MAX_TRACKED_ADDRESSES = 10_000
# Per-partition sketches are merged into this many buckets before the final merge.
_MERGE_BUCKETS = 256


def write_daily_sketches(log: DataFrame, folder: str) -> DataFrame:
    """Write daily row counts and HyperLogLog user sketches to a new folder, and read them back."""
    sketches = log.groupBy(day_of("time").alias("day")).agg(
        row_count().alias("log_rows"),
        F.hll_sketch_agg("user_id", _HLL_PRECISION_BITS).alias("audience"),
    )
    sketches.write.parquet(folder)
    return log.sparkSession.read.schema(sketches.schema).parquet(folder)


def active_users(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into exact row counts and approximate distinct users per day, week and month."""
    return (
        sketches.select(
            "log_rows", "audience", explode_periods("day", "day", "week", "month")
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("log_rows").alias("log_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("users"),
        )
    )


def estimate_weekly_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the user union and intersection sizes for each pair of weeks with users.

    Only the weekly sketches are joined.
    """
    weekly_sketches = materialize(
        sketches.groupBy(week_of("day").alias("week"))
        .agg(F.hll_union_agg("audience").alias("audience"))
        .withColumn("users", F.hll_sketch_estimate("audience"))
        .filter(F.col("users") > 0)
    )
    left, right = (
        weekly_sketches.toDF(*[f"{side}_{name}" for name in weekly_sketches.columns])
        for side in ("first", "second")
    )
    later_weeks = F.sequence(
        F.date_add("first_week", 7), "last_week", F.expr("INTERVAL 7 DAYS")
    )
    week_pairs = (
        left.withColumn("last_week", weekly_sketches.agg(F.max("week")).scalar())
        .filter(F.col("first_week") < F.col("last_week"))
        .withColumn("second_week", F.explode(later_weeks))
        .join(right, "second_week")
        .withColumn(
            "users_either",
            F.hll_sketch_estimate(F.hll_union("first_audience", "second_audience")),
        )
    )
    overlap = F.col("first_users") + F.col("second_users") - F.col("users_either")
    clamped_overlap = F.greatest(F.lit(0), F.least(overlap, "users_either"))
    return week_pairs.select(
        "first_week", "second_week", "users_either", clamped_overlap.alias("users_both")
    )


def estimate_gap_quantiles(forum: Forum, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 of the gap before each action, with a relative rank error of ``1 / accuracy``."""
    events = with_user_running_values(forum.log, earlier=lag_value(F.col("time")))
    events = events.withColumn("gap", seconds_between("earlier", "time"))
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = (
        decode_lookups(events, forum, "action")
        .dropna(subset=["action", "gap"])
        .groupBy("action")
        .agg(
            row_count().alias("gaps"),
            F.percentile_approx("gap", list(percentiles.values()), accuracy).alias(
                "values"
            ),
        )
    )
    percentile_cols = [
        F.col("values")[index].alias(name) for index, name in enumerate(percentiles)
    ]
    return quantiles.select("action", "gaps", *percentile_cols)


def estimate_heavy_hitter_ips(
    requests: DataFrame, min_share: float = 0.004
) -> DataFrame:
    """Find IP addresses estimated to account for at least ``min_share`` of all requests, in a single pass."""
    max_tracked = F.lit(_MAX_TRACKED_ADDRESSES)
    partial_sketches = requests.groupBy(F.spark_partition_id() % _MERGE_BUCKETS).agg(
        row_count().alias("total"),
        F.call_function("approx_top_k_accumulate", F.col("ip"), max_tracked).alias(
            "sketch"
        ),
    )
    # Group by a constant so empty input yields no rows; a global aggregate would fail merging zero sketches.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("total").alias("total"),
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(1 / min_share))
    )
    return (
        merged.select("total", F.inline(top_k))
        .filter(F.col("count") >= F.col("total") * min_share)
        .select(F.col("item").alias("ip"), F.col("count").alias("requests"))
    )
