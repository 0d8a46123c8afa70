"""Login state reconstructed from the activity log. Logins persist across days and never expire."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.analytics.timelines import (
    with_user_running_values,
    filter_rows_with_user,
    build_user_timelines,
)
from forumlake.functions.dates import day_of, seconds_between
from forumlake.functions.events import (
    LOGIN_STATE_ACTIONS,
    first_matching_condition,
    is_action,
    login_state_after_action,
)
from forumlake.operators.lookups import filter_action
from forumlake.operators.rules import MEMBER_ACTIONS
from forumlake.operators.sequences import lead_value, last_before, running_count
from forumlake.sources.forum import Forum


def find_login_rule_violations(forum: Forum) -> DataFrame:
    """Find successful log rows that should have failed given the user's login state at the time."""
    events = with_user_running_values(
        filter_action(forum, "registration", *MEMBER_ACTIONS),
        was_in=last_before(login_state_after_action()),
        registrations=running_count(is_action("registration")),
    )
    violation = first_matching_condition(
        registered_twice=is_action("registration") & (F.col("registrations") > 1),
        not_registered=is_action(*MEMBER_ACTIONS) & F.isnull("was_in"),
        already_logged_in=is_action("login") & F.col("was_in"),
        not_logged_in=is_action("logout", "create_topic", "delete_topic")
        & ~F.col("was_in"),
    )
    return events.select(
        "id", "user_id", "time", "action", violation.alias("breach")
    ).filter(F.col("breach").isNotNull())


def login_intervals(forum: Forum) -> DataFrame:
    """Return one row per login interval. A user's last interval may be open, with a null ``logout_time``."""
    state_events = filter_rows_with_user(filter_action(forum, *LOGIN_STATE_ACTIONS))
    user_window = build_user_timelines(state_events)
    transitions = user_window.annotate(
        state_events, was_in=last_before(login_state_after_action())
    ).filter(_login_state_delta() != 0)
    # State transitions alternate, so the one following a login is its logout.
    logins = user_window.annotate(
        transitions, logout_time=lead_value(F.col("time"))
    ).filter(login_state_after_action())
    return logins.select(
        F.col("id").alias("login_id"),
        "user_id",
        F.col("time").alias("login_time"),
        "logout_time",
        seconds_between("time", "logout_time").alias("seconds"),
    )


def peak_logged_in(forum: Forum) -> DataFrame:
    """Compute the peak and end-of-day number of concurrently logged-in users for each day.

    The running sum is partitioned by day, so each partition has at most 86,400 rows (one per second),
    and is then offset by that day's opening count.
    """
    state_events = with_user_running_values(
        filter_action(forum, *LOGIN_STATE_ACTIONS),
        was_in=last_before(login_state_after_action()),
    )
    per_second = (
        state_events.groupBy("time")
        .agg(F.sum(_login_state_delta()).alias("net"))
        .withColumn("day", day_of("time"))
    )
    daily = (
        per_second.withColumn(
            "since_midnight",
            F.sum("net").over(Window.partitionBy("day").orderBy("time")),
        )
        .groupBy("day")
        .agg(
            F.sum("net").alias("net"),
            F.max("since_midnight").alias("peak"),
            F.min_by("time", F.struct(-F.col("since_midnight"), "time")).alias(
                "peak_time"
            ),
        )
        .withColumn("closing_users", F.sum("net").over(Window.orderBy("day")))
    )
    peak_users = F.col("closing_users") - F.col("net") + F.col("peak")
    return daily.select(
        "day", peak_users.alias("peak_users"), "peak_time", "closing_users"
    )


def _login_state_delta() -> Column:
    """Return +1 if the event logs the user in, -1 if it logs them out, and 0 if their state is unchanged."""
    return login_state_after_action().cast("int") - F.coalesce(
        F.col("was_in").cast("int"), F.lit(0)
    )
