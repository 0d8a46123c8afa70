"""Daily message count forecasting."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forumlake.functions.dates import Period, date_literal
from forumlake.functions.measures import zero_fill
from forumlake.operators.report import compute_period_counts
from forumlake.sources.forum import Forum

_BASELINE_DAYS = 28


def forecast_messages(
    forum: Forum, start: date, horizon_days: int = 14, half_life_days: float = 42
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start`` using a linear trend with multiplicative weekday seasonality.

    The model is fitted on all days before ``start``, with weights that halve every ``half_life_days``.
    Days with no log rows are treated as outages rather than zero activity and are excluded from the fit.
    ``baseline`` is the unweighted mean of the last four weeks.
    """
    calendar = forum.log.sparkSession.range(
        -_BASELINE_DAYS, horizon_days, numPartitions=1
    ).select(F.date_add(date_literal(start), F.col("id").cast("int")).alias("day"))
    offset, observed, level, centered_offset = map(
        F.col, ("offset", "known", "level", "lead")
    )
    series = (
        calendar.join(
            compute_period_counts(
                forum, Period(end=start + timedelta(horizon_days - 1))
            ),
            "day",
            "full",
        )
        .withColumn("offset", F.datediff("day", date_literal(start)))
        .withColumns(
            {
                "actual": zero_fill("total_messages"),
                "known": F.when(offset < 0, F.col("total_messages")),
            }
        )
    )

    def unbounded_window(*partition_by: Column) -> WindowSpec:
        # Order by day so that floating-point sums are identical across runs.
        window = Window.partitionBy(*partition_by).orderBy("day")
        return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def weighted_mean(value: Column, *partition_by: Column) -> Column:
        weight = F.when(value.isNotNull(), F.pow(2.0, offset / half_life_days))
        return F.try_divide(
            F.sum(weight * value).over(unbounded_window(*partition_by)),
            F.sum(weight).over(unbounded_window(*partition_by)),
        )

    weekday_factor = F.coalesce(
        F.try_divide(
            weighted_mean(observed, F.dayofweek("day")), weighted_mean(observed)
        ),
        F.lit(1.0),
    )
    series = series.withColumn("factor", weekday_factor).withColumn(
        "level", F.try_divide(observed, "factor")
    )
    series = series.withColumn(
        "lead", offset - weighted_mean(F.when(level.isNotNull(), offset))
    )
    slope = F.try_divide(
        weighted_mean(centered_offset * level),
        weighted_mean(F.when(level.isNotNull(), centered_offset * centered_offset)),
    )
    # A slope estimated from only a few days is unstable, so use a flat trend for short histories.
    trend = weighted_mean(level) + F.when(
        F.count(level).over(unbounded_window()) >= _BASELINE_DAYS,
        slope * centered_offset,
    ).otherwise(0)
    baseline = F.avg(F.when(offset.between(-_BASELINE_DAYS, -1), F.col("actual"))).over(
        unbounded_window()
    )
    fitted = series.withColumns(
        {
            "baseline": baseline,
            "forecast": F.greatest(trend * F.col("factor"), F.lit(0.0)),
        }
    )
    return fitted.filter(offset >= 0).select("day", "actual", "baseline", "forecast")
