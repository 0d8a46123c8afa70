"""Entry points that train and apply each model with default parameters on a folder of forum tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forumlake.functions.dates import Period
from forumlake.models import (
    anomalies,
    churn,
    deletions,
    forecast,
    recommendations,
    scripts,
    segments,
)
from forumlake.schema import ACCOUNT_REVIEWS, GATEWAY_LOG
from forumlake.sources.tables import open_forum, scan_table


def churn_prediction(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 2, 1)
) -> DataFrame:
    """Predict the probability that each recently active user is inactive for the next four weeks."""
    return churn.predict_churn(open_forum(spark, folder), cutoff)


def topic_deletion_prediction(
    spark: SparkSession, folder: str, start: str = "2025-02-01", end: str = "2025-02-21"
) -> DataFrame:
    """Predict the probability, as of creation time, that each new topic is deleted within a week."""
    return deletions.predict_deletions(
        open_forum(spark, folder), Period.parse(start, end)
    )


def topic_recommendations(
    spark: SparkSession, folder: str, before: date = date(2025, 2, 15)
) -> DataFrame:
    """Recommend to each author ten topics they have not posted in yet."""
    return recommendations.recommend_topics(open_forum(spark, folder), before)


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into five segments by forum usage."""
    return segments.segment_users(open_forum(spark, folder))


def daily_message_forecast(
    spark: SparkSession, folder: str, start: date = date(2025, 2, 15)
) -> DataFrame:
    """Forecast two weeks of daily message counts, alongside the actual counts and a flat baseline."""
    return forecast.forecast_messages(open_forum(spark, folder), start)


def unusual_action_sequences(
    spark: SparkSession, folder: str, since: date = date(2025, 2, 1)
) -> DataFrame:
    """Score each user's recent action sequence by its mean surprisal."""
    return anomalies.score_sequence_surprisal(open_forum(spark, folder), since)


def automated_account_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's timing, volume and action mix, and flag accounts that look automated."""
    return anomalies.flag_automated_accounts(open_forum(spark, folder))


def script_kind_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each forum or gateway account as human or a type of script, using reviews as training labels."""
    gateway_log, reviews = (
        scan_table(spark, folder, table) for table in (GATEWAY_LOG, ACCOUNT_REVIEWS)
    )
    return scripts.classify_accounts(open_forum(spark, folder), gateway_log, reviews)
