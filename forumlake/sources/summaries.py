"""Merge-on-read summary tables for frequent, small upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.joins import filter_to_key_range
from forumlake.schema import BOOLEAN, LONG, Table
from forumlake.sources.dataset import Transaction, Dataset


class MergeOnReadTable:
    """A table with one row per key, where an upsert writes only the changed rows.

    Each upsert appends a new revision, and reads deduplicate to the latest revision per key.
    After ``max_revisions`` upserts the revisions are compacted to keep reads cheap. ``rising`` names
    a key column that increases over time, which lets lookups of recent keys skip old revisions.
    """

    def __init__(
        self,
        table: Table,
        key: tuple[str, ...],
        max_revisions: int = 50,
        rising: str | None = None,
    ):
        self.table = table
        self.key = key
        self.max_revisions = max_revisions
        self.rising = rising
        self._stored = Table(
            table.name, table.with_columns(revision=LONG, removed=BOOLEAN)
        )

    def read(self, dataset: Dataset, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to ``keys_df`` to avoid deduplicating the whole table."""
        revisions_df = dataset.read(self._stored)
        if keys_df is not None:
            revisions_df = (
                filter_to_key_range(revisions_df, keys_df, self.rising)
                if self.rising
                else revisions_df
            )
            revisions_df = revisions_df.join(
                keys_df.select(*self.key).distinct(), list(self.key), "left_semi"
            )
        if len(dataset.paths(self._stored)) > 1:
            revisions_df = self._newest(revisions_df)
        return revisions_df.filter(~F.col("removed")).select(*self.table.columns)

    def replace(self, txn: Transaction, df: DataFrame) -> None:
        txn.replace(self._stored, self._revision(txn, df))

    def upsert(self, txn: Transaction, df: DataFrame) -> None:
        """Upsert one row per key, at most once per transaction. A row with ``removed`` set to true is a tombstone."""
        revision_df = self._revision(txn, df)
        if len(txn.base.paths(self._stored)) < self.max_revisions:
            txn.append(self._stored, revision_df)
        else:
            latest_df = self._newest(
                txn.base.read(self._stored).unionByName(revision_df)
            )
            txn.replace(self._stored, latest_df.filter(~F.col("removed")))

    def _revision(self, txn: Transaction, df: DataFrame) -> DataFrame:
        if "removed" not in df.columns:
            df = df.withColumn("removed", F.lit(False))
        return df.withColumn("revision", F.lit(txn.version)).select(
            *self._stored.columns
        )

    def _newest(self, revisions_df: DataFrame) -> DataFrame:
        value_struct = F.struct(
            *[name for name in self._stored.columns if name not in self.key]
        )
        latest_df = revisions_df.groupBy(*self.key).agg(
            F.max_by(value_struct, "revision").alias("newest")
        )
        return latest_df.select(*self.key, "newest.*")
