"""Range partitioning of skewed keys into slices of about equal size."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

MIN_SLICE_ROWS_SETTING = "spark.forumlake.minSliceRows"
MAX_SLICE_BOUNDARIES = 16_384
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20


class RangeSlices:
    """Sampled range boundaries (``cuts``) for keys too large for one task; empty if there are no such keys."""

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int,
        min_rows: int,
    ):
        self._key_hash = F.xxhash64(*keys) if keys else F.lit(0)
        self._positions = df.select(self._key_hash.alias("_key_hash"), *order_by)
        self.cuts = _sample_slice_boundaries(self._positions, row_count, min_rows)

    def is_cut(self) -> Column:
        """Return whether the row's key is skewed and therefore split into slices."""
        return self._key_hash.isin(sorted({boundary[0] for boundary in self.cuts}))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``_slice`` index that increases with the sort order and is null for keys that are not split.

        Uses a binary search with one projection per level, so that it stays within Spark's code generation.
        """
        depth = len(self.cuts).bit_length()
        boundaries = [boundary.asDict() for boundary in self.cuts]
        boundaries += boundaries[-1:] * (2**depth - 1 - len(boundaries))
        columns = self._deciding_columns()
        df = df.withColumns(
            {"_key_hash": self._key_hash, "_slice": F.when(self.is_cut(), 0)}
        )
        for stride in (2**level for level in range(depth, 0, -1)):
            pivots_json = json.dumps(boundaries[stride // 2 - 1 :: stride], default=str)
            pivots = F.from_json(
                F.lit(pivots_json), f"array<{self._positions.schema.simpleString()}>"
            )
            df = df.withColumn(
                "_slice",
                F.col("_slice") * 2
                + _is_at_or_after_pivot(pivots, columns).cast("int"),
            )
        return df.drop("_key_hash")

    def _deciding_columns(self) -> list[str]:
        """Return the fewest columns that distinguish the boundaries; tie-breakers matter only when many rows tie."""
        columns = self._positions.columns
        prefix_len = 2
        while prefix_len < len(columns) and len(
            {boundary[:prefix_len] for boundary in self.cuts}
        ) < len(self.cuts):
            prefix_len += 1
        is_single_key = self.cuts[0][0] == self.cuts[-1][0]
        return columns[1:prefix_len] if is_single_key else columns[:prefix_len]


def _is_at_or_after_pivot(pivots: Column, columns: Sequence[str]) -> Column:
    """Return whether the row sorts at or after its slice's pivot, comparing columns lexicographically."""
    name, *tie_breakers = columns
    value = F.col(name)
    pivot = F.get(pivots[name], "_slice")
    if not tie_breakers:
        return value >= pivot
    return F.when(
        value == pivot, _is_at_or_after_pivot(pivots, tie_breakers)
    ).otherwise(value > pivot)


def _sample_slice_boundaries(
    sort_keys_df: DataFrame, row_count: int, min_rows: int
) -> list[Row]:
    """Return the sorted range boundaries that split every skewed key into slices.

    The sample holds about ``_SAMPLES_PER_SLICE`` rows per slice, regardless of table size.
    """
    conf = sort_keys_df.sparkSession.conf
    num_slices = min(
        int(conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_PARTITION,
        MAX_SLICE_BOUNDARIES,
    )
    rows_per_slice = max(
        row_count / num_slices, int(conf.get(MIN_SLICE_ROWS_SETTING, str(min_rows)))
    )
    if row_count < 2 * rows_per_slice:
        return []
    stride = min(_SAMPLES_PER_SLICE, int(rows_per_slice))
    sample = sorted(sort_keys_df.sample(stride / rows_per_slice, seed=0).collect())
    return [
        boundary
        for _, key_rows in groupby(sample, itemgetter(0))
        for boundary in list(key_rows)[stride::stride]
    ]
