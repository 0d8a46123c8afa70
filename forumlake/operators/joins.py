"""Helpers for many-to-one joins where the join key may be heavily skewed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_safe_join(
    df: DataFrame,
    parent_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Join rows to their parents so that adaptive query execution can always split a skewed key.

    Spark broadcasts ``parent_df`` if it is small enough, and otherwise splits skewed partitions.
    It does not split them when the join shares its shuffle with an upstream or downstream aggregation on the
    same key. Adding the key's hash to the join keys leaves the result unchanged but gives the join its own shuffle.

    Rows with a null key never match. If ``spread_nulls_by`` is given, they are salted with the hash of
    that column so that they do not all land in one partition.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left_hash = key_hash = F.hash(*join_keys)
    if spread_nulls_by:
        has_null_key = reduce(or_, [F.col(key).isNull() for key in join_keys])
        left_hash = F.when(has_null_key, F.hash(spread_nulls_by)).otherwise(key_hash)
    df = df.withColumn("_key_hash", left_hash)
    parent_df = parent_df.withColumn("_key_hash", key_hash)
    return df.join(parent_df, [*join_keys, "_key_hash"], how).drop("_key_hash")


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint the next join to use sort-merge instead of broadcast, however small Spark estimates either side to be.

    Broadcast data is first collected on the driver. Spark limits the compressed size of each broadcast, but not
    the total that a loop collects across its iterations.
    """
    return df.hint("merge")


def flag_matches(
    df: DataFrame,
    keys_df: DataFrame,
    flag_column: str,
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Flag the rows that have a match in ``keys_df``, which must not contain duplicates. Null keys never match."""
    flagged = skew_safe_join(
        df,
        keys_df.withColumn(flag_column, F.lit(True)),
        keys_df.columns,
        "left",
        spread_nulls_by,
    )
    return flagged.withColumn(flag_column, F.col(flag_column).isNotNull())


def select_ids_as(df: DataFrame, alias: str) -> DataFrame:
    """Select ``id``, aliased to the foreign key name that other tables use for it."""
    return df.select(F.col("id").alias(alias))


def filter_to_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key appears in ``keys_df``."""
    return filter_to_key_range(df, keys_df, key).join(
        keys_df.select(key), key, "left_semi"
    )


def filter_to_key_range(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is between the minimum and maximum key in ``keys_df``.

    The predicate is pushed down to the scan, so looking up recent ids skips older files.
    """
    min_key, max_key = (
        keys_df.agg(agg_func(key)).scalar() for agg_func in (F.min, F.max)
    )
    return df.filter(F.col(key).between(min_key, max_key))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
