"""Column expressions for report metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_count() -> Column:
    return F.count(F.lit(1))


def zero_fill(count: Column | str) -> Column:
    """Replace a null count with 0 and cast to long."""
    return F.coalesce(count, F.lit(0)).cast("long")


def anonymous_flag(user_id: Column | str = "user_id") -> Column:
    """Return 1 if the user ID is null, otherwise 0. A logged-out user is not anonymous."""
    return F.isnull(user_id).cast("int")


def net_topic_change(
    created_col: str = "topics_created", deleted_col: str = "topics_deleted"
) -> Column:
    return F.col(created_col) - F.col(deleted_col)


def anonymous_percentage(
    anonymous_col: str = "anonymous_messages", total_col: str = "total_messages"
) -> Column:
    """Return the unrounded percentage of anonymous messages, or 0 if there are no messages."""
    return F.coalesce(F.try_divide(anonymous_col, total_col) * 100, F.lit(0.0))


def topics_change_percent(change: Column, previous_total: Column) -> Column:
    """Return the change as a percentage of the previous total, treating a total of 0 as 1."""
    return change / F.when(previous_total == 0, 1).otherwise(previous_total) * 100
