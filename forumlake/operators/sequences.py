"""Skew-resistant running window functions over ordered rows.

A plain window sorts all rows of a key in one task, or the whole table if there is no key. This
module samples the data to find skewed keys and range-partitions them into slices of about equal
size. Each slice gets its own window, and one summary row per slice carries the result into the
next. Slice boundaries only affect load balancing, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forumlake.functions.measures import zero_fill
from forumlake.operators.slices import MIN_SLICE_ROWS_SETTING, RangeSlices
from forumlake.sources.scratch import materialize

_WindowFunction = Callable[[Column, WindowSpec], Column]
_MIN_SLICE_ROWS = 100_000


@dataclass(frozen=True)
class RunningWindowFunction:
    """A window function that can be computed per slice and combined across slices.

    ``within`` computes it over a slice's rows, ``summarize`` aggregates the slice to one value,
    ``across`` derives each slice's carry value from the summaries, and ``merge`` combines the
    slice-local result with the carry value, which is null if there is nothing to carry.
    """

    value: Column
    within: _WindowFunction
    summarize: Callable[[Column, Column], Column]
    across: _WindowFunction
    merge: Callable[[Column, Column], Column]


def _cumulative_window(
    aggregate: Callable[[Column], Column], frame_end: int
) -> _WindowFunction:
    return lambda value, window: aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _cumulative_aggregate(
    value: Column,
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
) -> RunningWindowFunction:
    return RunningWindowFunction(
        value,
        _cumulative_window(aggregate, 0),
        lambda v, _: aggregate(v),
        _cumulative_window(aggregate, -1),
        merge,
    )


def _adjacent_value(
    value: Column,
    offset_func: Callable[[Column], Column],
    boundary_agg: Callable[[Column, Column], Column],
) -> RunningWindowFunction:
    def apply_offset(wrapped: Column, window: WindowSpec) -> Column:
        return offset_func(wrapped).over(window)

    # Wrap in a struct to distinguish an adjacent row with a null value from no adjacent row in this slice.
    wrapped = F.struct(value.alias("value"))
    return RunningWindowFunction(
        wrapped,
        apply_offset,
        boundary_agg,
        apply_offset,
        lambda local, carry: F.coalesce(local, carry)["value"],
    )


def running_sum(value: Column) -> RunningWindowFunction:
    """Return the cumulative sum of an integer column, including the current row. Nulls count as 0."""
    return _cumulative_aggregate(
        value, F.sum, lambda local, carry: zero_fill(local) + zero_fill(carry)
    )


def running_count(condition: Column | None = None) -> RunningWindowFunction:
    """Return the cumulative count of rows matching ``condition`` (default: all), including the current row."""
    return running_sum(F.lit(1) if condition is None else condition.cast("int"))


def running_max(value: Column) -> RunningWindowFunction:
    return _cumulative_aggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningWindowFunction:
    return _cumulative_aggregate(value, F.min, F.least)


def last_before(value: Column) -> RunningWindowFunction:
    """Return the last non-null value among the preceding rows."""
    last_non_null = _cumulative_window(lambda v: F.last(v, ignorenulls=True), -1)
    return RunningWindowFunction(
        value,
        last_non_null,
        lambda v, sort_key: F.max_by(v, F.when(v.isNotNull(), sort_key)),
        last_non_null,
        F.coalesce,
    )


def lag_value(value: Column) -> RunningWindowFunction:
    """Return the previous row's value, or null for the first row."""
    return _adjacent_value(value, F.lag, F.max_by)


def lead_value(value: Column) -> RunningWindowFunction:
    """Return the next row's value, or null for the last row."""
    return _adjacent_value(value, F.lead, F.min_by)


class SlicedWindow:
    """An ordered window that splits skewed partition keys into slices.

    The ``order_by`` columns must be non-null and uniquely identify each row within a key. Without
    ``keys`` the whole table is one sequence. The input is read several times, so materialize it first
    if it is expensive. ``min_slice_rows`` is the minimum slice size, unless the session config overrides it.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
        min_slice_rows: int = _MIN_SLICE_ROWS,
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        self.row_count = df.count() if row_count is None else row_count
        self._slices = RangeSlices(df, keys, order_by, self.row_count, min_slice_rows)

    def annotate(
        self,
        df: DataFrame,
        narrow_df: DataFrame | None = None,
        /,
        **window_funcs: RunningWindowFunction,
    ) -> DataFrame:
        """Add running value columns to the DataFrame this window was built from, or to any subset of it.

        The result keeps a ``_slice`` column, so that annotating it again needs no further shuffle.
        ``narrow_df`` is an optional cheaper source of exactly the same rows, with only the columns needed by
        the ordering and the functions. If given, it supplies the slice summaries and ``df`` is computed only once.
        """
        if not self._slices.cuts:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return df.withColumns(
                {
                    name: func.merge(func.within(func.value, window), F.lit(None))
                    for name, func in window_funcs.items()
                }
            )
        if "_slice" not in df.columns:
            df = self._slices.assign(df)
        summary_input_df = df if narrow_df is None else self._slices.assign(narrow_df)
        window = Window.partitionBy(*self._keys, "_slice").orderBy(*self._order)
        # Take one join key from the window and the other from a materialized table. The optimizer would
        # otherwise trace them through the binary search, in time exponential in its depth.
        local_cols = {
            name: func.within(func.value, window) for name, func in window_funcs.items()
        }
        windowed_df = df.withColumns(
            {
                **local_cols,
                "_own_slice": _cumulative_window(F.first, 0)(F.col("_slice"), window),
            }
        )
        # Safe to broadcast: one carry row per slice, and at most 2 * MAX_SLICE_BOUNDARIES slices.
        carry_df = F.broadcast(
            materialize(self._carries(summary_input_df, window_funcs))
        )
        joined_df = windowed_df.join(
            carry_df, F.struct(*self._keys, "_own_slice") == F.col("_carry_key"), "left"
        )
        merged_cols = {
            name: func.merge(F.col(name), F.col("_carry")[name])
            for name, func in window_funcs.items()
        }
        return joined_df.withColumns(merged_cols).drop(
            "_own_slice", "_carry_key", "_carry"
        )

    def number(self, df: DataFrame, start: int, name: str = "id") -> DataFrame:
        """Assign consecutive row numbers within each key, beginning at ``start``."""
        numbered_df = self.annotate(df, **{name: running_count()})
        return numbered_df.withColumn(name, F.col(name) + (start - 1)).drop("_slice")

    def _carries(
        self, df: DataFrame, window_funcs: dict[str, RunningWindowFunction]
    ) -> DataFrame:
        sort_key = (
            F.struct(*self._order) if len(self._order) > 1 else F.col(self._order[0])
        )
        summary_df = (
            df.filter(self._slices.is_cut())
            .groupBy(*self._keys, "_slice")
            .agg(
                *[
                    func.summarize(func.value, sort_key).alias(name)
                    for name, func in window_funcs.items()
                ]
            )
        )
        slice_window = Window.partitionBy(*self._keys).orderBy("_slice")
        carry_cols = [
            func.across(F.col(name), slice_window).alias(name)
            for name, func in window_funcs.items()
        ]
        return summary_df.select(
            F.struct(*self._keys, F.col("_slice").alias("_own_slice")).alias(
                "_carry_key"
            ),
            F.struct(*carry_cols).alias("_carry"),
        )


def add_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_rows: int | None = None,
    /,
    **window_funcs: RunningWindowFunction,
) -> DataFrame:
    """Add running values per key in the given order. Pass ``max_rows``, an upper bound, to skip the row count."""
    return (
        SlicedWindow(df, keys, order_by, max_rows)
        .annotate(df, **window_funcs)
        .drop("_slice")
    )


def materialize_if_large(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialize ``df`` if it may be large enough to be sliced. Smaller inputs are sorted in a single pass."""
    min_slice_rows = int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS))
    )
    return materialize(df) if max_rows >= 2 * min_slice_rows else df


def assign_ids(
    df: DataFrame, order_by: Sequence[str], next_id: int, name: str = "id"
) -> tuple[DataFrame, int]:
    """Assign consecutive ids in the given order. Return the DataFrame and the next available id."""
    window = SlicedWindow(df, [], order_by)
    return window.number(df, next_id, name), next_id + window.row_count
