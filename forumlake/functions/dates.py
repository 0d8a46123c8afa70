"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def date_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day_of(time: Column | str) -> Column:
    return _to_column(time).cast("date")


def week_of(time: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(day_of(time), "week")


def month_of(time: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(day_of(time), "month")


def explode_periods(time: Column | str, *grains: str) -> Column:
    """Generate one (``grain``, ``period_start``) row for each given grain: day, week or month."""
    truncate_by_grain = {"day": day_of, "week": week_of, "month": month_of}
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            truncate_by_grain[grain](time).alias("period_start"),
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (_to_column(end) - _to_column(start)).cast("long")


def epoch_seconds(time: Column | str) -> Column:
    return seconds_between(timestamp_literal(date(1970, 1, 1)), time)


def from_epoch_seconds(seconds: Column | str) -> Column:
    return timestamp_literal(date(1970, 1, 1)) + _to_column(seconds) * F.expr(
        "INTERVAL 1 SECOND"
    )


def time_bucket(time: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``seconds`` that contains the timestamp."""
    return F.floor(epoch_seconds(time) / seconds)


def parse_date(text: Column | str) -> Column:
    """Parse a year-month-day date with optional zero padding, returning null for invalid input."""
    text = _to_column(text)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column | str) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null for invalid input."""
    text = _to_column(text)
    return F.when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def period_bounds(start: Column, end: Column) -> tuple[Column, Column]:
    """Convert an inclusive date range to half-open timestamp bounds."""
    return start.cast("timestamp_ntz"), F.date_add(end, 1).cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    """An inclusive date range. The range is empty if ``start`` is after ``end``."""

    start: date = date.min
    end: date = date.max

    @classmethod
    def parse(cls, start: str, end: str) -> Period:
        """Parse two year-month-day dates, raising ``ValueError`` for invalid input."""
        return cls(_parse_date_string(start), _parse_date_string(end))

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end

    def holds_day(self, day: Column | str) -> Column:
        return _to_column(day).between(date_literal(self.start), date_literal(self.end))

    def holds(self, time: Column | str) -> Column:
        lower_bound, upper_bound = period_bounds(
            date_literal(self.start), date_literal(self.end)
        )
        return (_to_column(time) >= lower_bound) & (_to_column(time) < upper_bound)


def _parse_date_string(text: str) -> date:
    if not isinstance(text, str) or not re.fullmatch(_DATE_PATTERN, text):
        raise ValueError(f"{text!r} is not written year-month-day")
    try:
        return date(*map(int, text.split("-")))
    except ValueError as error:
        raise ValueError(f"{text!r} is not a real date: {error}") from error
