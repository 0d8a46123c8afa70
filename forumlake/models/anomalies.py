"""Anomaly and bot detection based on user behaviour."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.analytics.timelines import with_user_running_values
from forumlake.analytics.users import filter_known_actions
from forumlake.functions.dates import (
    DAY,
    HOUR,
    day_of,
    seconds_between,
    time_bucket,
    timestamp_literal,
)
from forumlake.functions.events import is_failed
from forumlake.functions.measures import row_count, zero_fill
from forumlake.operators.joins import skew_safe_join
from forumlake.operators.lookups import decode_lookups
from forumlake.operators.sequences import lag_value
from forumlake.schema import ACTION_TYPE
from forumlake.sources.forum import Forum
from forumlake.sources.scratch import materialize


def score_sequence_surprisal(forum: Forum, since: date) -> DataFrame:
    """Score the mean surprisal of each user's action transitions from ``since`` onward.

    The model is a first-order Markov chain with add-one smoothing, fitted on all users' earlier
    transitions; ``surprise`` is in nats per transition.
    """
    transitions = materialize(
        with_user_running_values(
            filter_known_actions(forum), origin=lag_value(F.col("action_id"))
        )
        .filter(F.col("origin").isNotNull())
        .groupBy(
            "user_id",
            "origin",
            "action_id",
            (F.col("time") >= timestamp_literal(since)).alias("recent"),
        )
        .agg(row_count().alias("steps"))
    )
    baseline_counts = (
        transitions.filter(~F.col("recent"))
        .groupBy("origin", "action_id")
        .agg(F.sum("steps").alias("taken"))
    )
    origin_totals = baseline_counts.groupBy("origin").agg(
        F.sum("taken").alias("departures")
    )
    recent = skew_safe_join(
        skew_safe_join(
            transitions.filter("recent"), baseline_counts, ["origin", "action_id"]
        ),
        origin_totals,
        "origin",
    )
    num_actions = forum[ACTION_TYPE].agg(row_count()).scalar()
    scored = recent.withColumn(
        "cost",
        -F.log((zero_fill("taken") + 1) / (zero_fill("departures") + num_actions)),
    )
    return scored.groupBy("user_id").agg(
        F.sum("steps").alias("steps"),
        (F.sum(F.col("cost") * F.col("steps")) / F.sum("steps")).alias("surprise"),
    )


def extract_behaviour_features(forum: Forum) -> DataFrame:
    """Compute per-user features for activity volume, timing and action distribution.

    ``gap_spread`` is the standard deviation of the log-scaled gaps between events: human gaps range from
    seconds to days, while bots keep a steady rate. ``hours_per_day`` is the mean number of clock hours
    with an event per active day.
    """
    events = decode_lookups(
        with_user_running_values(forum.log, earlier=lag_value(F.col("time"))),
        forum,
        "status",
    )
    gap_seconds = seconds_between("earlier", "time")

    def new_bucket_flag(bucket_size: int) -> Column:
        return (
            ~time_bucket("earlier", bucket_size).eqNullSafe(
                time_bucket("time", bucket_size)
            )
        ).cast("int")

    metrics = {
        "log_rows": F.lit(1),
        "errors": is_failed().cast("int"),
        "pauses": F.log1p(gap_seconds),
        "squared_pauses": F.log1p(gap_seconds) ** 2,
        "active_hours": new_bucket_flag(HOUR),
        "active_days": new_bucket_flag(DAY),
        "days_off": F.greatest(
            F.datediff(day_of("time"), day_of("earlier")) - 1, F.lit(0)
        ),
    }
    per_action = events.groupBy("user_id", "action_id").agg(
        *[F.sum(metric).alias(name) for name, metric in metrics.items()]
    )
    per_user = per_action.groupBy("user_id").agg(
        F.max("log_rows").alias("top_action"),
        *[F.sum(name).alias(name) for name in metrics],
    )
    mean, mean_square = (
        F.try_divide(name, F.col("log_rows") - 1)
        for name in ("pauses", "squared_pauses")
    )
    return per_user.select(
        "user_id",
        "log_rows",
        "active_days",
        "days_off",
        (F.col("active_hours") / F.col("active_days")).alias("hours_per_day"),
        F.round(F.sqrt(F.abs(mean_square - mean * mean)), 4).alias("gap_spread"),
        (F.col("top_action") / F.col("log_rows")).alias("top_action_share"),
        (zero_fill("errors") / F.col("log_rows")).alias("error_share"),
    )


def flag_automated_accounts(
    forum: Forum, min_rows: int = 50, min_signals: int = 3
) -> DataFrame:
    """Return the features, triggered bot ``signals`` and ``automated`` flag for every user in the log.

    Any single signal also matches some human users, so an account is flagged only if it triggers
    at least ``min_signals`` and has at least ``min_rows`` log rows.
    """
    features = materialize(extract_behaviour_features(forum))
    log_volume = F.log("log_rows")
    q1, q3 = (F.percentile_approx(log_volume, quartile) for quartile in (0.25, 0.75))
    signals = {
        "high_volume": log_volume > features.agg(q3 + 1.5 * (q3 - q1)).scalar(),
        "steady_pace": F.col("gap_spread") < 2.0,
        "all_day": F.col("hours_per_day") >= 8,
        "every_day": F.col("active_days") >= 28 * (F.col("days_off") + 1),
        "one_action": F.col("top_action_share") >= 0.9,
        "mostly_errors": F.col("error_share") >= 0.5,
    }
    has_enough_rows = F.col("log_rows") >= min_rows
    triggered_signals = F.array_compact(
        F.array(
            *[
                F.when(has_enough_rows & signal, name)
                for name, signal in signals.items()
            ]
        )
    )
    return features.withColumn("shown", triggered_signals).select(
        *features.columns,
        F.array_join("shown", ",").alias("signals"),
        (F.size("shown") >= min_signals).alias("automated"),
    )
