"""Count 64-bit keys over a corpus, with map-side aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm.workers import ColumnArrays, map_partitions

_MAX_BUFFERED_ROWS = 1 << 20


def count_keys(
    texts: DataFrame,
    keys: Sequence[str],
    extract_counts: Callable[[pa.Array], Mapping[str, np.ndarray]],
) -> DataFrame:
    """Sum ``count`` grouped by ``keys``. ``extract_counts`` produces these columns for a batch of texts."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(keys, use_threads=False)
        return grouped.aggregate([("count", "sum")]).rename_columns([*keys, "count"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        buffer: list[pa.Table] = []
        for input_batch in batches:
            buffer.append(merge_counts([pa.table(extract_counts(input_batch["text"]))]))
            if sum(map(len, buffer)) > _MAX_BUFFERED_ROWS:
                yield from (
                    batch.columns for batch in merge_counts(buffer).to_batches()
                )
                buffer = []
        if buffer:
            yield from (batch.columns for batch in merge_counts(buffer).to_batches())

    schema = ", ".join(f"{name} long" for name in (*keys, "count"))
    return (
        map_partitions(texts.select("text"), count_partition, schema)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"))
    )
