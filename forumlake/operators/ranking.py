"""Top-N, first and last row selection per group, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``position``.

    Spark limits each input partition to ``limit`` rows per group before the shuffle.
    """
    ranked = df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by)),
    )
    return ranked.filter(F.col("position") <= limit).withColumn(
        "position", F.col("position").cast("long")
    )


def first_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Column | str,
    *extra_aggs: Column,
) -> DataFrame:
    """Return the full row with the lowest ``order_by`` value in each group, plus any extra aggregates."""
    return _select_row_per_group(
        df, group_cols, F.min_by(_non_key_struct(df, group_cols), order_by), extra_aggs
    )


def last_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Column | str,
    *extra_aggs: Column,
) -> DataFrame:
    """Return the full row with the highest ``order_by`` value in each group, plus any extra aggregates."""
    return _select_row_per_group(
        df, group_cols, F.max_by(_non_key_struct(df, group_cols), order_by), extra_aggs
    )


def _non_key_struct(df: DataFrame, group_cols: Sequence[str]) -> Column:
    return F.struct(*[name for name in df.columns if name not in group_cols])


def _select_row_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    row_agg: Column,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    return (
        df.groupBy(*group_cols)
        .agg(row_agg.alias("_row"), *extra_aggs)
        .select("*", "_row.*")
        .drop("_row")
    )
