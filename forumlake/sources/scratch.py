"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from forumlake.functions.measures import row_count
from forumlake.sources import files

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")

_cleanup_scope: ContextVar[ExitStack | None] = ContextVar(
    "short_lived_block", default=None
)
_scratch_file_count: ContextVar[int | None] = ContextVar("step_files", default=None)
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COALESCING_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_ROWS_PER_FILE = 100_000


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forumlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_scratch_folder(spark: SparkSession, write_fn: Callable[[str], None]) -> str:
    """Call ``write_fn`` on a new scratch path, which is deleted when the application or ``short_lived_steps`` exits."""
    folder = new_scratch_path(spark, "step")
    write_fn(folder)
    fs, hadoop_path = files.locate(spark, folder)
    if (exit_stack := _cleanup_scope.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        exit_stack.callback(fs.delete, hadoop_path, True)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back. The files are kept until released or the application exits.

    This truncates lineage and survives executor loss. Unlike a checkpoint, it supports column
    pruning and gives Spark accurate size statistics for choosing a join strategy.
    """
    return _write_and_reload(_repartition_for_write(df))


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files behind ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            fs, hadoop_path = files.locate(df.sparkSession, folder)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute global aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        _write_and_reload(
            _repartition_for_write(df).observe(observation, *metric_cols)
        ),
        observation.get,
    )


def materialize_partitioned(
    df: DataFrame, partition_col: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize_with_metrics``, but partitioned by ``partition_col`` to enable partition pruning."""
    spark = df.sparkSession
    observation = Observation()
    observed_df = df.observe(
        observation, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    folder = write_scratch_folder(
        spark, observed_df.write.partitionBy(partition_col).parquet
    )
    return spark.read.schema(df.schema).parquet(folder), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, metrics = materialize_with_metrics(df, total=row_count())
    return materialized_df, metrics["total"]


@contextmanager
def short_lived_steps() -> Iterator[None]:
    """Delete data materialized inside the block on exit, so that streams do not accumulate scratch files."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_cleanup_scope.reset, _cleanup_scope.set(exit_stack))
        yield


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files as soon as it finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def few_files_per_step(spark: SparkSession, estimated_rows: int) -> Iterator[None]:
    """Size materialized output for ``estimated_rows``, to avoid writing one small file per shuffle partition.

    This only applies when adaptive query execution is not already coalescing partitions.
    """
    target_file_count = max(
        estimated_rows // _ROWS_PER_FILE, spark.sparkContext.defaultParallelism
    )
    coalescing_enabled = all(
        spark.conf.get(name) == "true" for name in _COALESCING_SETTINGS
    )
    needs_repartition = not coalescing_enabled and target_file_count < int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    token = _scratch_file_count.set(target_file_count if needs_repartition else None)
    try:
        yield
    finally:
        _scratch_file_count.reset(token)


def run_jobs_concurrently(
    spark: SparkSession, job: Callable[[_Item], _Result], items: Iterable[_Item]
) -> list[_Result]:
    """Run one Spark job per item concurrently, so that small tables do not leave the cluster idle."""
    with_local_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(with_local_properties(job), item) for item in items]
    return [future.result() for future in futures]


def _repartition_for_write(df: DataFrame) -> DataFrame:
    return df.repartition(num_files) if (num_files := _scratch_file_count.get()) else df


def _write_and_reload(df: DataFrame) -> DataFrame:
    folder = write_scratch_folder(df.sparkSession, df.write.parquet)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    _materialized_folders[materialized_df] = folder
    return materialized_df
