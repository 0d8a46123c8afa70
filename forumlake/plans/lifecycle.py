"""Jobs that initialize, clone, compact and reset a dataset."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.measures import row_count
from forumlake.operators.counters import derive_next_ids
from forumlake.operators.joins import union_all
from forumlake.plans.retention import publish_and_purge
from forumlake.schema import DATA_TABLES, LOOKUP_SEEDS, CORE_TABLES, Table
from forumlake.sources.dataset import Transaction, Dataset
from forumlake.sources.forum import Forum
from forumlake.sources.scratch import new_scratch_path
from forumlake.sources.tables import table_path


def init_dataset(
    spark: SparkSession, folder: str, lookups: Mapping[Table, DataFrame] | None = None
) -> Dataset:
    """Create the seven core tables, replacing any existing dataset in ``folder``.

    The data tables start empty. The lookup tables are seeded with their default rows unless
    ``lookups`` is given. The replaced tables' files are then purged.
    """
    txn = Dataset.open_or_new(spark, folder).change()
    txn.keep_only([])
    _truncate_data_tables(txn)
    for table, names in LOOKUP_SEEDS.items():
        seed_df = spark.range(1, len(names) + 1, numPartitions=1)
        seed_df = seed_df.withColumn(
            table.unique_name, F.element_at(F.lit(list(names)), F.col("id").cast("int"))
        )
        txn.replace(table, (lookups or {}).get(table, seed_df))
        txn.next_ids[table.name] = len(names) + 1
    if lookups:
        txn.next_ids |= derive_next_ids(Forum(lookups.__getitem__), list(lookups))
    return publish_and_purge(txn)


def reset_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Truncate the data tables and reset their id counters to 1, keeping the lookup tables.

    Quarantine tables, stored counts and completed-load markers refer to the old rows, so they are
    dropped too. Their files are then purged.
    """
    txn = Dataset.open(spark, folder).change()
    txn.keep_only(list(LOOKUP_SEEDS))
    _truncate_data_tables(txn)
    return publish_and_purge(txn)


def shallow_clone_dataset(
    spark: SparkSession,
    source_path: str,
    folder: str,
    counter_tables: Sequence[Table] = CORE_TABLES,
) -> Dataset:
    """Create a shallow clone of a dataset or of a plain directory of Parquet tables.

    No data is copied: the clone reads the source's files and writes all changes under its own
    directory. Plain tables have no id counters, so the counters for ``counter_tables`` are derived
    from their rows. Raises ``FileExistsError`` if ``folder`` already contains a dataset.
    """
    source = Dataset.open_or_new(spark, source_path)
    txn = Dataset.new(spark, folder).change()
    for table in source.forum().lasting_tables:
        txn.adopt(
            table,
            source.paths(table) if source.version else [table_path(source_path, table)],
        )
    txn.next_ids = dict(source.next_ids) or derive_next_ids(
        txn.flush().forum(), counter_tables
    )
    return txn.publish()


def create_working_copy(
    spark: SparkSession, source_path: str, *counter_tables: Table
) -> Dataset:
    """Create a shallow clone in the shared scratch directory, with id counters for ``counter_tables``."""
    return shallow_clone_dataset(
        spark, source_path, new_scratch_path(spark, "dataset"), counter_tables
    )


def compact_tables(
    dataset: Dataset, tables: Sequence[Table] = DATA_TABLES
) -> DataFrame:
    """Rewrite tables to compact the small files left by incremental loads."""
    txn = dataset.change()
    for table in tables:
        df = dataset.read(table)
        txn.replace(table, df if table.dated_by else df.hint("rebalance"))
    return describe_tables(txn.publish(), tables)


def describe_tables(
    dataset: Dataset, tables: Sequence[Table] = CORE_TABLES
) -> DataFrame:
    """Return one row per table with its ``table_name``, ``row_count`` and ``next_id``."""
    return union_all(
        dataset.read(table).agg(
            F.lit(table.name).alias("table_name"),
            row_count().alias("row_count"),
            F.lit(dataset.next_ids.get(table.name)).cast("long").alias("next_id"),
        )
        for table in tables
    )


def _truncate_data_tables(txn: Transaction) -> None:
    for table in DATA_TABLES:
        txn.truncate(table)
        txn.next_ids[table.name] = 1
