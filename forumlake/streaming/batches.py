"""Streaming table sources and an exactly-once micro-batch sink for datasets."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators.joins import union_all
from forumlake.schema import Table
from forumlake.sources import files
from forumlake.sources.dataset import Transaction, Dataset, read_parquet
from forumlake.sources.scratch import short_lived_steps, write_scratch_folder
from forumlake.sources.summaries import MergeOnReadTable

INTERVAL_SETTING = "spark.forumlake.stream.interval"


def stream_table(
    spark: SparkSession, path: str, table: Table, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, using the table's declared schema.

    Each micro-batch reads all new files, or as many as fit in ``batch_bytes``.
    """
    reader = spark.readStream.schema(table.schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source requires a directory or a glob, so pass a single file as a glob.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    )


def stream_dataset(
    dataset: Dataset, table: Table, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a table from one dataset snapshot without copying it. Later versions are not picked up."""
    spark = dataset.spark
    paths = dataset.paths(table) or [
        write_scratch_folder(spark, read_parquet(spark, table, []).write.parquet)
    ]
    paths_by_fs = defaultdict(list)
    for path in paths:
        fs_uri, relative_path = re.fullmatch(
            r"([^/]+(?://[^/]*)?)/(.*)", files.qualify_path(spark, path)
        ).groups()
        paths_by_fs[fs_uri].append(re.sub(r"[][{},*?\\]", r"\\\g<0>", relative_path))
    glob_patterns = [
        f"{fs_uri}/{{{','.join(escaped_paths)}}}"
        for fs_uri, escaped_paths in paths_by_fs.items()
    ]
    return union_all(
        stream_table(spark, pattern, table, batch_bytes) for pattern in glob_patterns
    )


def publish_micro_batches(
    stream_df: DataFrame,
    folder: str,
    stream_name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    output_mode: str = "append",
    growing: Sequence[Table] = (),
) -> Dataset:
    """Commit each micro-batch as one version of the dataset in ``folder``, and return the latest version.

    The batch id is committed atomically with the data, so retries after a failure are idempotent.
    By default the stream processes the available data and stops, and the next call resumes from the
    checkpoint; with ``spark.forumlake.stream.interval`` set it keeps running instead.
    Small writes to the ``growing`` tables are compacted as they accumulate.
    """
    spark = stream_df.sparkSession
    batch_id_key = f"stream {stream_name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        txn = Dataset.open_or_new(spark, folder).change()
        if batch_id <= txn.marks.get(batch_id_key, -1):
            # Already committed, but Spark only updates its state store when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_steps():
            for table in growing:
                txn.merge_recent(table)
            process_batch(txn, batch_df)
            txn.marks[batch_id_key] = batch_id
            txn.publish()

    interval = spark.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    writer.start(
        checkpointLocation=f"{folder}/_streams/{stream_name}"
    ).awaitTermination()
    return Dataset.open_or_new(spark, folder)


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, folder: str, summary: MergeOnReadTable
) -> DataFrame:
    """Upsert each micro-batch's updated aggregate rows into ``summary``, and return the resulting table."""
    return summary.read(
        publish_micro_batches(
            aggregate_df, folder, summary.table.name, summary.upsert, "update"
        )
    )


def replay_in_order(
    df: DataFrame,
    table: Table,
    order_col: str,
    landing_dir: str,
    job: Callable[[DataFrame], DataFrame],
    num_batches: int,
) -> DataFrame:
    """Backfill an order-dependent stream: write ``df`` in ascending ``order_col`` ranges, resuming ``job`` after each."""
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        sorted(
            {
                int(quantile)
                for quantile in df.approxQuantile(order_col, probabilities, 0.01)
            }
        )
        if probabilities
        else []
    )
    for lower_bound, upper_bound in pairwise([None, *boundaries, None]):
        batch_df = (
            df if lower_bound is None else df.filter(F.col(order_col) > lower_bound)
        )
        batch_df = (
            batch_df
            if upper_bound is None
            else batch_df.filter(F.col(order_col) <= upper_bound)
        )
        batch_df.write.mode("append").parquet(landing_dir)
        result_df = job(stream_table(df.sparkSession, landing_dir, table))
    return result_df
