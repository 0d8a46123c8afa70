"""Churn prediction for recently active users."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.analytics.timelines import filter_rows_with_user
from forumlake.functions.dates import Period, date_literal, day_of
from forumlake.functions.events import is_successful
from forumlake.functions.measures import row_count
from forumlake.models.logistic import fit_logistic_regression
from forumlake.operators.lookups import named_log
from forumlake.operators.report import filter_period
from forumlake.sources.forum import Forum
from forumlake.sources.scratch import materialize

_DAYS_BETWEEN_CUTOFFS = 14


def predict_churn(
    forum: Forum, cutoff: date, lookback_days: int = 56, horizon_days: int = 28
) -> DataFrame:
    """Predict the probability that each user active in the lookback window has no activity during the horizon.

    The model is trained on historical cutoffs two weeks apart, from the start of the log to the last one
    whose horizon ends before ``cutoff``. ``churned`` is the observed outcome, included for evaluation only.
    """
    period = Period(end=cutoff + timedelta(horizon_days - 1))
    age = F.datediff(date_literal(cutoff), "day")
    # Explode each day only to the few training cutoffs whose lookback or horizon can contain it.
    first_step = F.greatest(
        F.floor((age - horizon_days - lookback_days) / _DAYS_BETWEEN_CUTOFFS), F.lit(0)
    )
    steps = range((lookback_days + horizon_days) // _DAYS_BETWEEN_CUTOFFS + 2)
    cutoff_offsets = F.array(
        F.lit(0),
        *[horizon_days + (first_step + step) * _DAYS_BETWEEN_CUTOFFS for step in steps],
    )
    daily_activity = (
        filter_rows_with_user(filter_period(named_log(forum), period))
        .groupBy("user_id", day_of("time").alias("day"))
        .agg(
            row_count().alias("log_rows"),
            F.count_if(is_successful("write_message")).alias("messages"),
            F.count_if(is_successful("registration")).alias("registrations"),
        )
        .withColumn("setback", F.explode(cutoff_offsets))
        .withColumn("age", age - F.col("setback"))
    )
    in_lookback = F.col("age") > 0
    user_features = materialize(
        daily_activity.filter(F.col("age").between(1 - horizon_days, lookback_days))
        .groupBy("user_id", "setback")
        .agg(
            F.bool_and(in_lookback).alias("churned"),
            F.min(F.when(in_lookback, F.col("age"))).cast("long").alias("days_idle"),
            F.max("age").alias("days_known"),
            F.count_if(in_lookback).alias("active_days"),
            *[
                F.sum(F.when(in_lookback, F.col(name))).alias(name)
                for name in ("log_rows", "messages", "registrations")
            ],
        )
        .filter(F.col("active_days") > 0)
    )
    probability = fit_logistic_regression(
        user_features.filter(F.col("setback") > 0), _feature_columns(), "churned"
    )
    scoring_df = user_features.filter(F.col("setback") == 0)
    return scoring_df.select(
        "user_id", "days_idle", "churned", probability.alias("churn_probability")
    )


def _feature_columns() -> list[Column]:
    # Multiplied by the idle days, the user's visit rate estimates how many visits they have missed.
    visit_rate = F.col("active_days") / (F.col("days_known") - F.col("days_idle") + 7)
    return [
        *[
            F.log1p(name)
            for name in (
                "days_idle",
                "days_known",
                "active_days",
                "log_rows",
                "messages",
            )
        ],
        F.col("days_idle"),
        F.log1p(visit_rate * F.col("days_idle")),
        F.signum("registrations"),
    ]
