"""Predict which new topics will soon be deleted by their owners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.analytics.timelines import with_user_running_values
from forumlake.functions.dates import WEEK, Period, seconds_between, timestamp_literal
from forumlake.functions.events import is_failed, is_action, is_successful
from forumlake.models.logistic import fit_logistic_regression
from forumlake.operators.lookups import filter_action, named_log
from forumlake.operators.ranking import first_per_group
from forumlake.operators.report import filter_period
from forumlake.operators.sequences import running_count
from forumlake.sources.forum import Forum
from forumlake.sources.scratch import materialize


def predict_deletions(
    forum: Forum, period: Period, horizon_seconds: int = WEEK
) -> DataFrame:
    """Predict the probability that each topic created in the period is deleted within ``horizon_seconds``.

    Features are the owner's cumulative activity counts at creation time. The model is trained on topics whose
    horizon ended before the period. ``deleted`` is the observed outcome, included for evaluation only.
    """
    creates = filter_action(forum, "create_topic").select(
        "entity_id", "id", "user_id", "time"
    )
    creates = first_per_group(
        creates.dropna(subset="entity_id"), ["entity_id"], F.struct("time", "id")
    )
    deletes = (
        filter_action(forum, "delete_topic")
        .groupBy("entity_id")
        .agg(F.min("time").alias("deleted_time"))
    )
    indicators = _behaviour_indicators()
    running_counts = with_user_running_values(
        filter_period(named_log(forum), Period(end=period.end)),
        **{name: running_count(condition) for name, condition in indicators.items()},
    )
    topics = materialize(
        creates.join(deletes, "entity_id", "left")
        .join(
            running_counts.filter(is_successful("create_topic")).select(
                "id", *indicators
            ),
            "id",
            "left",
        )
        .fillna(0, list(indicators))
        .withColumn(
            "deleted",
            (seconds_between("time", "deleted_time") <= horizon_seconds).eqNullSafe(
                True
            ),
        )
    )
    training_df = topics.filter(
        seconds_between("time", timestamp_literal(period.start)) > horizon_seconds
    )
    log_delete_rate = F.log((F.col("deletes") + 0.5) / (F.col("creates") + 3))
    probability = fit_logistic_regression(
        training_df, [log_delete_rate, *map(F.log1p, indicators)], "deleted"
    )
    return filter_period(topics, period).select(
        F.col("entity_id").alias("topic_id"),
        "user_id",
        F.col("time").alias("created_time"),
        "deleted",
        probability.alias("delete_probability"),
    )


def _behaviour_indicators() -> dict[str, Column]:
    return {
        "creates": is_successful("create_topic"),
        "deletes": is_successful("delete_topic"),
        "messages": is_successful("write_message"),
        "views": is_action("view_topic"),
        "errors": is_failed(),
    }
