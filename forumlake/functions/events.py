"""Predicates and counts over log rows whose ``action`` and ``status`` are decoded into names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Actions that set a user's login state: registration and login log the user in, logout logs them out.
LOGIN_STATE_ACTIONS = ("registration", "login", "logout")


def is_action(*actions: str) -> Column:
    return F.col("action").isin(*actions)


def is_successful(*actions: str) -> Column:
    return is_action(*actions) & (F.col("status") == "success")


def is_failed() -> Column:
    return F.col("status") == "error"


def login_state_after_action() -> Column:
    """Return true for an action that logs the user in, false for a logout and null otherwise."""
    return F.when(is_action(*LOGIN_STATE_ACTIONS), ~is_action("logout"))


def report_count_aggregates() -> list[Column]:
    """Return the aggregates named in ``schema.REPORT_COUNTS``. Registrations of deleted users are excluded."""
    has_user = F.col("user_id").isNotNull()
    return [
        F.count_if(is_successful("registration") & has_user).alias("new_users"),
        F.count_if(is_successful("write_message")).alias("total_messages"),
        F.count_if(is_successful("write_message") & ~has_user).alias(
            "anonymous_messages"
        ),
        F.count_if(is_successful("create_topic")).alias("topics_created"),
        F.count_if(is_successful("delete_topic")).alias("topics_deleted"),
    ]


def first_matching_condition(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none match."""
    (name, condition), *rest = conditions.items()
    label = F.when(condition, name)
    for name, condition in rest:
        label = label.when(condition, name)
    return label
