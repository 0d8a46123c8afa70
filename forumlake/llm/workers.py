"""Helpers for running NumPy code on size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise
from typing import TypeVar
from weakref import WeakKeyDictionary, WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forumlake.llm.arrays import run_offsets, to_numpy
from forumlake.sources import files
from forumlake.sources.scratch import write_scratch_folder

ColumnArrays = Sequence[pa.Array | np.ndarray | list]
_Source = TypeVar("_Source")
_Built = TypeVar("_Built")

SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 512
# Spark's default 64 MB batch is buffered several times, on both the JVM and Python sides of every worker.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000
_PACKAGE = __name__.partition(".")[0]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_broadcast_cache: WeakKeyDictionary[Broadcast, object] = WeakKeyDictionary()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnArrays],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of rows to produce the columns of ``schema``.

    A slice holds about ``slice_bytes`` of the ``text`` column, if present. Rows are never split.
    """
    return map_partitions(df, lambda slices: map(func, slices), schema, slice_bytes)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnArrays]],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``map_slices``, but ``func`` iterates over a partition's slices and can keep state between them."""
    arrow_schema = _prepare_workers_and_schema(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch_slice
            for batch in batches
            for batch_slice in _slices(batch, slice_bytes)
        )
        return (_to_record_batch(columns, arrow_schema) for columns in func(slices))

    return df.mapInArrow(process_partition, schema)


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array | np.ndarray], return_type: str
) -> Column:
    """Apply ``func`` to slices of a text column, producing one value of SQL type ``return_type`` per text."""
    arrow_schema = _prepare_workers_and_schema(
        SparkSession.active(), f"value {return_type}"
    )

    def run(texts: pa.Array) -> pa.Array:
        slices = _slices(pa.record_batch({"text": texts}), SLICE_BYTES)
        return pa.concat_arrays(
            [
                _to_record_batch([func(batch_slice["text"])], arrow_schema)["value"]
                for batch_slice in slices
            ]
        )

    # Mark the UDF nondeterministic, or Spark may copy it into a filter and evaluate it twice.
    return F.arrow_udf(run, return_type).asNondeterministic()(text)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], ColumnArrays],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group to produce the columns of ``schema``. The caller must bound the group size."""
    arrow_schema = _prepare_workers_and_schema(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), arrow_schema)), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], ColumnArrays],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but apply ``func`` to the pair of groups for each key present on both sides."""
    arrow_schema = _prepare_workers_and_schema(left.sparkSession, schema)

    def process_cogroup(left_group, right_group):
        return (
            pa.table(_to_record_batch(func(left_group, right_group), arrow_schema))
            if left_group and right_group
            else arrow_schema.empty_table()
        )

    # toDF assigns new attribute IDs, avoiding ambiguous columns when both sides derive from the same table.
    groups = [side.toDF(*side.columns).groupBy(*keys) for side in (left, right)]
    return groups[0].cogroup(groups[1]).applyInArrow(process_cogroup, schema)


def get_or_build_cached(
    broadcast: Broadcast[_Source], build: Callable[[_Source], _Built]
) -> _Built:
    """Return ``build(broadcast.value)``, cached on each worker for as long as its tasks use the broadcast."""
    if broadcast not in _broadcast_cache:
        _broadcast_cache[broadcast] = build(broadcast.value)
    return _broadcast_cache[broadcast]


def _slices(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    row_sizes = np.full(batch.num_rows, _ROW_OVERHEAD_BYTES)
    if "text" in batch.schema.names:
        row_sizes = np.maximum(
            row_sizes, to_numpy(pc.binary_length(batch["text"]).fill_null(0))
        )
    for start, end in pairwise(run_offsets(np.cumsum(row_sizes) // slice_bytes)):
        yield batch.slice(start, end - start)


def _to_record_batch(columns: ColumnArrays, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)


def _prepare_workers_and_schema(
    spark: SparkSession, schema: str | StructType
) -> pa.Schema:
    _ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it does not need to be installed on them."""
    if spark.sparkContext in _contexts_with_package:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    folder = write_scratch_folder(
        spark,
        lambda path: files.write_bytes(
            spark, f"{path}/{_PACKAGE}.zip", zip_buffer.getvalue()
        ),
    )
    spark.sparkContext.addPyFile(files.qualify_path(spark, f"{folder}/{_PACKAGE}.zip"))
    _contexts_with_package.add(spark.sparkContext)


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
