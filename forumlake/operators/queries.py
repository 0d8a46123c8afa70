"""Checks, previews and individual report and load steps, each run on a folder of forum tables.

All queries are read-only. The individual steps help trace how a report metric or a request's
outcome in a load was derived.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.dates import Period, day_of
from forumlake.functions.events import is_action
from forumlake.functions.measures import (
    anonymous_flag,
    anonymous_percentage,
    net_topic_change,
)
from forumlake.operators import deletes, lookups, repairs, report, sampling, staged
from forumlake.operators.counters import derive_next_ids
from forumlake.operators.judgement import LoadEvaluation
from forumlake.schema import (
    DELETE_ORDERS,
    MESSAGES,
    REQUESTS,
    STAGED_ROWS,
    TOPICS,
    USERS,
    Table,
)
from forumlake.sources.forum import run_sql
from forumlake.sources.tables import open_forum, scan_table

START, END = "2024-10-01", "2025-01-31"

WHO_FAILED_AT_WHAT = """
    SELECT tries.user_id, action_type.title AS action, forum_users.name, tries.failures, tries.last_time
    FROM (
        SELECT user_id, action_id, count(*) AS failures, max(time) AS last_time
        FROM activity_log
        WHERE status_type_id IN (SELECT id FROM status_type WHERE name = :status)
          AND time >= CAST(:start AS TIMESTAMP_NTZ)
          AND time < CAST(:end AS TIMESTAMP_NTZ) + INTERVAL 1 DAY
        GROUP BY user_id, action_id
    ) AS tries
    JOIN forum_users ON forum_users.id = tries.user_id
    JOIN action_type ON action_type.id = tries.action_id
"""


def adhoc_sql_query(
    spark: SparkSession,
    folder: str,
    start: str = "2024-12-01",
    end: str = "2024-12-31",
    status: str = "error",
) -> DataFrame:
    """Count failures per user and action in a period, using a SQL query with named parameters."""
    forum = open_forum(spark, folder, Period.parse(start, end))
    return run_sql(
        forum, WHO_FAILED_AT_WHAT, {"start": start, "end": end, "status": status}
    )


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing values, length violations and unparseable timestamps in the staged rows."""
    return staged.find_column_violations(scan_table(spark, folder, STAGED_ROWS))


def default_created_time(
    spark: SparkSession, folder: str, now: datetime = datetime(2025, 3, 31, 12)
) -> DataFrame:
    """Preview the creation time that each staged topic and message would get, and its origin."""
    staged_rows = scan_table(spark, folder, STAGED_ROWS).filter(
        staged.is_staged_for(*staged.TIMESTAMPED_TABLES)
    )
    return staged.fill_default_created_time(staged_rows, now).select(
        "row_no", "table_name", "created_time", "origin"
    )


def reconcile_entities_with_log(spark: SparkSession, folder: str) -> DataFrame:
    """Find users, topics and messages that are inconsistent between the tables and the log."""
    return repairs.reconcile_entities(open_forum(spark, folder))


def report_after_user_erasure(
    spark: SparkSession, folder: str, start: str = START, end: str = END
) -> DataFrame:
    """Preview how erasing the users in the delete orders would change the daily report."""
    period = Period.parse(start, end)
    forum = open_forum(spark, folder, period)
    targets = deletes.find_erasure_targets(
        scan_table(spark, folder, DELETE_ORDERS), forum
    )
    return deletes.compare_report_after_erasure(targets, forum, period)


def sample_topic_per_user(
    spark: SparkSession, folder: str, seed: int = 42
) -> DataFrame:
    """Sample one topic per owner, deterministically for a given seed."""
    return sampling.sample_topic_per_user(open_forum(spark, folder).topics, seed)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize a load of the requests: rows read, rejected and logged, and entities created."""
    return LoadEvaluation(
        scan_table(spark, folder, REQUESTS), open_forum(spark, folder)
    ).summary()


def request_error_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failure reason for each request that a load marks as an error."""
    outcomes = LoadEvaluation(
        scan_table(spark, folder, REQUESTS), open_forum(spark, folder)
    ).verdicts
    return outcomes.filter(F.col("reason").isNotNull()).select(
        "seq", "action", "reason"
    )


def mark_first_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated valid requests, with each IP address's first request marked as a first visit."""
    return LoadEvaluation(
        scan_table(spark, folder, REQUESTS), open_forum(spark, folder)
    ).visits.drop("kind")


def judge_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registration with the user it created or matched, and its failure reason, if any."""
    return _select_outcomes(
        _build_load_evaluation(spark, folder).identified, "registration"
    )


def login_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether the user was logged in just before each request that depends on login state."""
    return _build_load_evaluation(spark, folder).member_requests.select(
        "seq", "user_id", "action", "logged_in"
    )


def judge_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each login, which requires a registered user who is logged out."""
    return _select_outcomes(
        _build_load_evaluation(spark, folder).member_requests, "login"
    )


def judge_logouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each logout, which requires a logged-in user."""
    return _select_outcomes(
        _build_load_evaluation(spark, folder).member_requests, "logout"
    )


def judge_topic_creates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each topic creation, which requires a logged-in user."""
    return _select_outcomes(
        _build_load_evaluation(spark, folder).member_requests, "create_topic"
    )


def judge_topic_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each topic deletion, which requires the logged-in owner of an existing topic."""
    return _select_outcomes(
        _build_load_evaluation(spark, folder).topic_requests, "delete_topic"
    )


def judge_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each message, which requires only an existing topic."""
    return _select_outcomes(
        _build_load_evaluation(spark, folder).topic_requests, "write_message"
    )


def judge_topic_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each topic view, which fails only while the forum has no topics."""
    return _select_outcomes(
        _build_load_evaluation(spark, folder).verdicts, "view_topic"
    )


def tag_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entity logged for each successful topic creation, topic deletion and message."""
    outcomes = _build_load_evaluation(spark, folder, TOPICS, MESSAGES).verdicts
    return outcomes.filter(F.col("entity").isNotNull()).select(
        "seq", "action", "entity", "entity_id"
    )


def filter_period(
    spark: SparkSession, folder: str, start: str = START, end: str = END
) -> DataFrame:
    """Return the log rows counted in a period's report, each with its day and anonymous flag."""
    period = Period.parse(start, end)
    period_log = report.filter_period(open_forum(spark, folder, period).log, period)
    return period_log.withColumns(
        {"day": day_of("time"), "anonymous": anonymous_flag()}
    )


def filter_action(
    spark: SparkSession,
    folder: str,
    action: str = "write_message",
    status: str = "success",
) -> DataFrame:
    """Filter the log by action name and status name."""
    forum = open_forum(spark, folder)
    action_log = lookups.filter_by_key(
        forum.log, "action_id", lookups.get_lookup_id(forum, "action", action)
    )
    return lookups.filter_by_key(
        action_log, "status_type_id", lookups.get_lookup_id(forum, "status", status)
    )


def active_days(
    spark: SparkSession, folder: str, start: str = START, end: str = END
) -> DataFrame:
    """Return the days in a period that have log rows and therefore appear in the report."""
    return daily_metrics(spark, folder, start, end).select("day", "log_rows")


def daily_metrics(
    spark: SparkSession, folder: str, start: str = START, end: str = END
) -> DataFrame:
    """Return the report's underlying counts for each active day, with the net change in topics."""
    return _load_period_counts(spark, folder, start, end).withColumn(
        "net_topic_change", net_topic_change()
    )


def daily_new_users(
    spark: SparkSession, folder: str, start: str = START, end: str = END
) -> DataFrame:
    """Count new accounts per day, omitting days with none."""
    return _filter_nonzero_days(
        _load_period_counts(spark, folder, start, end, "registration"), "new_users"
    )


def daily_topics_created(
    spark: SparkSession, folder: str, start: str = START, end: str = END
) -> DataFrame:
    """Count topics created per day, omitting days with none."""
    return _filter_nonzero_days(
        _load_period_counts(spark, folder, start, end, "create_topic"), "topics_created"
    )


def daily_topics_deleted(
    spark: SparkSession, folder: str, start: str = START, end: str = END
) -> DataFrame:
    """Count topics deleted per day, omitting days with none."""
    return _filter_nonzero_days(
        _load_period_counts(spark, folder, start, end, "delete_topic"), "topics_deleted"
    )


def daily_messages(
    spark: SparkSession, folder: str, start: str = START, end: str = END
) -> DataFrame:
    """Return message counts and the anonymous percentage per day, omitting days without messages."""
    message_counts = _filter_nonzero_days(
        _load_period_counts(spark, folder, start, end, "write_message"),
        "total_messages",
        "anonymous_messages",
    )
    return message_counts.withColumn("anonymous_percentage", anonymous_percentage())


def topics_total_by_day(
    spark: SparkSession, folder: str, start: str = START, end: str = END
) -> DataFrame:
    """Return the cumulative count of undeleted topics for each active day and the previous active day."""
    days = daily_metrics(spark, folder, start, end).select("day")
    return report.add_previous_day_total(
        report.add_cumulative_topic_count(days, open_forum(spark, folder).topics)
    )


def _load_period_counts(
    spark: SparkSession, folder: str, start: str, end: str, action: str | None = None
) -> DataFrame:
    period = Period.parse(start, end)
    return report.compute_period_counts(
        open_forum(spark, folder, period), period, action
    )


def _build_load_evaluation(
    spark: SparkSession, folder: str, *extra_id_tables: Table
) -> LoadEvaluation:
    """Build a load evaluation whose ids continue from the stored ones for users and ``extra_id_tables``.

    Tables other than users are opt-in because deriving their next ids requires a scan of the log.
    """
    forum = open_forum(spark, folder)
    return LoadEvaluation(
        scan_table(spark, folder, REQUESTS),
        forum,
        derive_next_ids(forum, [USERS, *extra_id_tables]),
    )


def _select_outcomes(requests: DataFrame, action: str) -> DataFrame:
    return requests.filter(is_action(action)).select("seq", "user_id", "reason")


def _filter_nonzero_days(metrics: DataFrame, count: str, *extra_cols: str) -> DataFrame:
    return metrics.filter(F.col(count) > 0).select("day", count, *extra_cols)
