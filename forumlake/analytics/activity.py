"""Time-series metrics for forum activity. Unpartitioned windows here run on one row per day, never on the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions.dates import (
    HOUR,
    WEEK,
    Period,
    date_literal,
    day_of,
    from_epoch_seconds,
    month_of,
    explode_periods,
    seconds_between,
    time_bucket,
)
from forumlake.functions.events import is_failed, report_count_aggregates
from forumlake.functions.measures import (
    anonymous_percentage,
    net_topic_change,
    row_count,
    zero_fill,
)
from forumlake.operators.joins import union_all
from forumlake.operators.lookups import named_log
from forumlake.operators.report import (
    daily_counts,
    filter_period,
    add_cumulative_topic_count,
)
from forumlake.operators.sequences import running_max, add_running_values
from forumlake.schema import REPORT_COUNTS
from forumlake.sources.forum import Forum
from forumlake.sources.scratch import materialize


def period_report(
    forum: Forum, grains: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Aggregate report counts, active days and distinct users by week and month."""
    # The day of the month is unique within a week or month, so a bitmask can count distinct active days.
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.dayofmonth(day_of("time"))
    )
    per_user = (
        named_log(forum)
        .select(
            "user_id",
            "action",
            "status",
            day_bit.alias("days"),
            explode_periods("time", *grains),
        )
        .groupBy("grain", "period_start", "user_id")
        .agg(F.bit_or("days").alias("days"), *report_count_aggregates())
    )
    totals = per_user.groupBy("grain", "period_start").agg(
        F.bit_count(F.bit_or("days")).cast("long").alias("active_days"),
        F.count("user_id").alias("active_users"),
        *[F.sum(name).alias(name) for name in REPORT_COUNTS],
    )
    return totals.withColumn("anonymous_percentage", anonymous_percentage())


def daily_topic_growth(forum: Forum, period: Period) -> DataFrame:
    """For each calendar day in the period, count the topics that existed on that day and those that still exist."""
    counts = daily_counts(filter_period(forum.log, Period(end=period.end)), forum)
    calendar = forum.log.sparkSession.range(
        (period.end - period.start).days + 1, numPartitions=1
    ).select(
        F.date_add(date_literal(period.start), F.col("id").cast("int")).alias("day")
    )
    daily = (
        counts.select("day", "topics_created", "topics_deleted")
        .join(calendar, "day", "full")
        .fillna(0)
    )
    daily = add_cumulative_topic_count(daily, forum.topics, "surviving_topics")
    daily = daily.withColumn(
        "topics_at_close", F.sum(net_topic_change()).over(Window.orderBy("day"))
    )
    opening_count = F.col("topics_at_close") - net_topic_change()
    return daily.filter(F.col("day") >= date_literal(period.start)).select(
        "day",
        "topics_created",
        "topics_deleted",
        "topics_at_close",
        "surviving_topics",
        F.when(opening_count > 0, net_topic_change() / opening_count * 100).alias(
            "change_percent"
        ),
    )


def activity_cube(forum: Forum) -> DataFrame:
    """Count log rows and distinct users by month, action and status, with subtotals labelled ``(all)``."""
    dimensions = ("month", "action", "status")
    # The cube expands its input eightfold, so pre-aggregate the log to one row per user and cell.
    per_user = (
        named_log(forum)
        .groupBy(month_of("time").alias("month"), "action", "status", "user_id")
        .agg(row_count().alias("log_rows"))
        .withColumn("month", F.col("month").cast("string").substr(1, 7))
        .fillna("(unknown)", ["action", "status"])
    )
    cells = per_user.cube(*dimensions).agg(
        F.sum("log_rows").alias("log_rows"),
        zero_fill(F.sum(F.when(F.isnull("user_id"), F.col("log_rows")))).alias(
            "anonymous_rows"
        ),
        F.count_distinct("user_id").alias("users"),
    )
    return cells.fillna("(all)", list(dimensions))


def rolling_active_users(log: DataFrame) -> DataFrame:
    """Count exact distinct users over trailing 1-, 7- and 30-day windows, for each day with log rows.

    A user counts from each active day until the window expires or their next active day, whichever is
    first. Each user-day therefore emits one entry and one exit per window, and running sums give the counts.
    """
    window_days = {"users_1d": 1, "users_7d": 7, "users_30d": 30}
    visits = log.select("user_id", day_of("time").alias("visit_day")).distinct()
    visits = visits.withColumn(
        "next_day",
        F.lead("visit_day").over(Window.partitionBy("user_id").orderBy("visit_day")),
    )
    boundary_events = [
        F.struct(
            F.least(F.date_add("visit_day", days), "next_day").alias("day"),
            F.lit(days).alias("after"),
        )
        for days in (0, *window_days.values())
    ]
    has_user = F.col("user_id").isNotNull()
    is_entry = F.col("after") == 0
    daily_deltas = (
        visits.select("user_id", F.inline(F.array(*boundary_events)))
        .groupBy("day")
        .agg(
            F.bool_or(is_entry).alias("active"),
            *[
                (
                    F.count_if(has_user & is_entry)
                    - F.count_if(has_user & (F.col("after") == days))
                ).alias(name)
                for name, days in window_days.items()
            ],
        )
    )
    counts = daily_deltas.withColumns(
        {name: F.sum(name).over(Window.orderBy("day")) for name in window_days}
    )
    return counts.filter("active").select(
        "day", *window_days, F.try_divide("users_1d", "users_30d").alias("stickiness")
    )


def error_spikes(forum: Forum, min_errors: int = 3, factor: int = 5) -> DataFrame:
    """Find hours in which an action's error count exceeds ``factor`` times its hourly mean for the preceding week."""
    week_hours = WEEK // HOUR
    hourly = materialize(
        named_log(forum)
        .groupBy("action", time_bucket("time", HOUR).alias("hour"))
        .agg(
            F.count_if(is_failed()).alias("errors"),
            F.count_if(is_failed() & F.isnull("user_id")).alias("anonymous_errors"),
        )
    )
    baseline_window = (
        Window.partitionBy("action").orderBy("hour").rangeBetween(-week_hours, -1)
    )
    with_baseline = hourly.dropna(subset="action").withColumn(
        "before", zero_fill(F.sum("errors").over(baseline_window))
    )
    spikes = with_baseline.filter(
        (F.col("hour") >= hourly.agg(F.min("hour")).scalar() + week_hours)
        & (F.col("errors") >= min_errors)
        & (F.col("errors") * week_hours > F.col("before") * factor)
    )
    return spikes.select(
        "action",
        from_epoch_seconds(F.col("hour") * HOUR).alias("hour_start"),
        "errors",
        "anonymous_errors",
        (F.col("before") / week_hours).alias("baseline"),
    )


def longest_log_gaps(log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the longest gaps between consecutive log timestamps, breaking ties by earliest start.

    Gaps are computed within each day (at most 86,400 distinct seconds) and separately across day boundaries.
    """
    day = day_of("time").alias("day")
    timestamps = log.select(day, F.col("time").alias("first_after")).distinct()
    day_window = Window.partitionBy("day").orderBy("first_after")
    intraday_gaps = timestamps.withColumn(
        "last_before", F.lag("first_after").over(day_window)
    )
    day_bounds = log.groupBy(day).agg(
        F.min("time").alias("first_after"), F.max("time").alias("last_time")
    )
    interday_gaps = day_bounds.withColumn(
        "last_before", F.lag("last_time").over(Window.orderBy("day"))
    )
    gaps = union_all([intraday_gaps, interday_gaps]).select(
        "last_before",
        "first_after",
        seconds_between("last_before", "first_after").alias("seconds"),
    )
    sort_keys = [F.desc("seconds"), "last_before"]
    longest_gaps = gaps.dropna().orderBy(*sort_keys).limit(limit)
    return longest_gaps.select(
        F.row_number().over(Window.orderBy(*sort_keys)).cast("long").alias("position"),
        "*",
    )


def daily_insertion_delays(log: DataFrame) -> DataFrame:
    """Summarize late-arriving rows per day, measuring delay against the maximum event time at insertion."""
    with_max_time = add_running_values(
        log.select("id", "time"), [], ["id"], latest=running_max(F.col("time"))
    )
    delays = with_max_time.select(
        day_of("time").alias("day"), seconds_between("time", "latest").alias("delay")
    )
    return delays.groupBy("day").agg(
        row_count().alias("log_rows"),
        F.count_if(F.col("delay") > HOUR).alias("late_hour"),
        F.count_if(F.col("delay") > 24 * HOUR).alias("late_day"),
        F.max("delay").alias("max_delay_seconds"),
    )
