"""Window helpers for processing each user's log rows in event-time order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.sequences import RunningWindowFunction, SlicedWindow


def filter_rows_with_user(log: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``user_id``."""
    return log.filter(F.col("user_id").isNotNull())


def build_user_timelines(events: DataFrame) -> SlicedWindow:
    """Build a window partitioned by user and ordered by time, breaking ties by insertion order."""
    return SlicedWindow(events, ["user_id"], ["time", "id"])


def with_user_running_values(
    log: DataFrame, **window_functions: RunningWindowFunction
) -> DataFrame:
    """Drop rows with a null ``user_id`` and add a column for each window function, computed per user."""
    events = filter_rows_with_user(log)
    return build_user_timelines(events).annotate(events, **window_functions)
