"""Helpers for reading corpus tables and cleaning, validating and splitting operator input."""

from __future__ import annotations

import math
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Return one row per non-null id, as required by operators that compare rows with each other.

    Rows with a null id cannot be referenced and are dropped. Among rows with the same id, the one
    that sorts last is kept. If there are no duplicates, only the id column is shuffled.
    """
    df = df.filter(F.col(id_column).isNotNull())
    if df.groupBy(id_column).count().filter(F.col("count") > 1).isEmpty():
        return df
    return df.groupBy(id_column).agg(F.max(F.struct("*")).alias("row")).select("row.*")


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def is_finite_vector(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf)
    )


def in_fold(id_column: str, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col(id_column).cast("string")) % num_folds).eqNullSafe(fold)
