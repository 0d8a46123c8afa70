"""A versioned directory of Parquet tables with atomic multi-table commits.

Data files are immutable. A small numbered JSON manifest under ``_versions`` lists the Parquet
directories or individual files that make up each table, and readers use the latest manifest. A job
that fails before committing its manifest has no visible effect and can safely be retried. Only one
writer is supported at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.dates import Period, day_of, timestamp_literal
from forumlake.schema import Table
from forumlake.sources import files, ownership
from forumlake.sources.forum import Forum
from forumlake.sources.scratch import run_jobs_concurrently

_MANIFEST_FIELDS = ("version", "folders", "changed_in", "next_ids", "marks")
_FILE_PATH_COLUMN = "_metadata.file_path"
_DATE_PARTITION_PATTERN = re.compile(
    r"/write-[0-9a-f]{32}/date=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/[^/]+)?$"
)
_WRITE_FOLDER_PATTERN = re.compile(r"[^/]+/write-[0-9a-f]{32}")


def read_parquet(spark: SparkSession, table: Table, paths: Sequence[str]) -> DataFrame:
    """Read the paths with the table's declared schema. Return an empty DataFrame if there are no paths."""
    if not paths:
        null_cols = [
            F.lit(None).cast(column.dataType).alias(column.name)
            for column in table.schema
        ]
        return spark.range(1).select(*null_cols).limit(0)
    return spark.read.schema(table.schema).parquet(*paths).select(*table.columns)


@dataclass(frozen=True)
class Dataset:
    """A snapshot of one dataset version, which stays readable while later versions are written.

    For each table name, ``folders`` holds its data paths, ``changed_in`` the version that last modified
    it and ``next_ids`` the next id to assign. ``marks`` holds job state that persists between runs,
    such as completed loads and a stream's last committed batch id.
    """

    spark: SparkSession
    root: str
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    changed_in: dict[str, int] = field(default_factory=dict)
    next_ids: dict[str, int] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    @classmethod
    def new(cls, spark: SparkSession, root: str) -> Dataset:
        """Return an empty version 0. Raises ``FileExistsError`` if ``root`` already contains a dataset."""
        if _find_latest_version(spark, root):
            raise FileExistsError(f"{root} already holds a dataset")
        return cls(spark, root)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Dataset:
        """Open the latest version under ``root``. Raises ``FileNotFoundError`` if there is none."""
        dataset = cls.open_or_new(spark, root)
        if not dataset.version:
            raise FileNotFoundError(f"{root} holds no dataset")
        return dataset

    @classmethod
    def open_or_new(cls, spark: SparkSession, root: str) -> Dataset:
        """Open the latest version under ``root``, or return an empty version 0 if there is none."""
        version = _find_latest_version(spark, root)
        if not version:
            return cls(spark, root)
        return cls(
            spark,
            root,
            **json.loads(files.read_text(spark, _version_path(root, version))),
        )

    def paths(self, table: Table, period: Period = Period()) -> list[str]:
        """Return the table's data paths, pruning date partitions outside ``period``."""
        folders = self.folders.get(table.name, [])
        return [
            self.locate(folder)
            for folder in folders
            if not (day := _parse_partition_date(folder)) or day in period
        ]

    def locate(self, folder: str) -> str:
        """Resolve a manifest entry. Managed paths are relative to the root; external paths are full URIs."""
        return folder if ":" in folder else f"{self.root}/{folder}"

    def read(self, table: Table, period: Period = Period()) -> DataFrame:
        return read_parquet(self.spark, table, self.paths(table, period))

    def forum(self, period: Period = Period()) -> Forum:
        """Return a view of the stored tables. Log partitions outside ``period`` may be pruned."""
        return (
            self._whole_forum
            if period == Period()
            else Forum(lambda table: self.read(table, period), self.folders)
        )

    @cached_property
    def _whole_forum(self) -> Forum:
        return Forum(self.read, self.folders)

    def last_changed(self, table: Table) -> int:
        """Return the version that last modified the table, or 0 if it was never written."""
        return self.changed_in.get(table.name, 0)

    def unused_paths(self) -> list[str]:
        """List unreferenced data directories and files under the root, left by earlier versions or failed jobs."""
        referenced = {folder for folders in self.folders.values() for folder in folders}
        referenced_prefixes = {
            ancestor
            for folder in referenced
            for ancestor in files.list_path_ancestors(folder)
        }

        def list_children(folder: str) -> list[str]:
            names = files.list_names(self.spark, f"{self.root}/{folder}")
            return [
                f"{folder}/{name}".lstrip("/")
                for name in names
                if not name.startswith(("_", "."))
            ]

        def find_unreferenced(path: str) -> Iterator[str]:
            if path not in referenced_prefixes:
                yield self.locate(path)
            elif path not in referenced:
                yield from (
                    orphan
                    for child in list_children(path)
                    for orphan in find_unreferenced(child)
                )

        write_dirs = [
            folder
            for table_dir in list_children("")
            for folder in list_children(table_dir)
            if _WRITE_FOLDER_PATTERN.fullmatch(folder)
        ]
        return [
            path for write_dir in write_dirs for path in find_unreferenced(write_dir)
        ]

    def change(self) -> Transaction:
        return Transaction(self)


class Transaction:
    """Staged changes for the next dataset version, invisible to readers until ``publish`` commits them."""

    def __init__(self, base: Dataset):
        self.base = base
        self.version = base.version + 1
        self.next_ids = dict(base.next_ids)
        self.marks = dict(base.marks)
        self._folders = dict(base.folders)
        self._pending: list[tuple[Table, DataFrame]] = []

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df``, conformed to the table's schema. All writes are deferred until ``flush`` or ``publish``."""
        self._pending.append((table, _conform_to_schema(df, table)))

    def replace(self, table: Table, df: DataFrame) -> None:
        self.adopt(table, [])
        self.append(table, df)

    def truncate(self, table: Table) -> None:
        """Replace the table with one empty file, so that other tools can still read its schema."""
        unpartitioned_table = Table(table.name, table.schema)
        self.replace(unpartitioned_table, read_parquet(self.base.spark, table, []))

    def adopt(self, table: Table, paths: Sequence[str]) -> None:
        """Point the table at external Parquet files, without copying or ever modifying them."""
        self._pending = [
            write for write in self._pending if write[0].name != table.name
        ]
        self._folders[table.name] = [
            files.qualify_path(self.base.spark, path) for path in paths
        ]
        for path in paths:
            ownership.release_ownership(self.base.spark, path)

    def keep_only(self, tables: Sequence[Table]) -> None:
        """Drop all of the base version's tables except ``tables``, and clear the job state in ``marks``."""
        table_names = {table.name for table in tables}
        self._folders = {
            name: self._folders[name] for name in table_names & self._folders.keys()
        }
        self.next_ids = {
            name: self.next_ids[name] for name in table_names & self.next_ids.keys()
        }
        self.marks = {}

    def reserve_ids(self, table_name: str, max_id: int | None) -> None:
        """Advance the table's id sequence past ``max_id``, the highest externally assigned id, if there is one."""
        if max_id is not None:
            self.next_ids[table_name] = max(
                self.next_ids.get(table_name, 1), max_id + 1
            )

    def rewrite(
        self,
        table: Table,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``transform`` to only the files that contain a key from the single-column ``keys_df``."""
        (key_col,) = keys_df.columns
        folders = self._settled_folders(table)
        min_key, max_key = (
            keys_df.agg(F.min(key_col), F.max(key_col)).first()
            if folders
            else (None, None)
        )
        if min_key is not None:
            key_files_df = (
                self._read(table, folders)
                .filter(F.col(key_col).between(min_key, max_key))
                .select(key_col, _FILE_PATH_COLUMN)
            )
            self._edit_files(
                table,
                (key_files_df if key_col == "id" else key_files_df.distinct()).join(
                    keys_df, key_col, "left_semi"
                ),
                transform,
            )

    def drop_days_before(self, table: Table, cutoff: date) -> None:
        """Delete a date-partitioned table's rows before ``cutoff``. Whole partitions are dropped without a scan."""
        folders = [
            folder
            for folder in self._settled_folders(table)
            if (_parse_partition_date(folder) or cutoff) >= cutoff
        ]
        self._folders[table.name] = folders
        is_expired = F.col(table.dated_by) < timestamp_literal(cutoff)
        if unpartitioned_folders := [
            folder for folder in folders if not _parse_partition_date(folder)
        ]:
            file_paths_df = (
                self._read(table, unpartitioned_folders)
                .filter(is_expired)
                .select(_FILE_PATH_COLUMN)
            )
            self._edit_files(table, file_paths_df, lambda df: df.filter(~is_expired))

    def merge_recent(self, table: Table, max_writes: int = 8) -> None:
        """Compact the recent writes of the table, or of each date partition, once there are ``max_writes``.

        The oldest writes are skipped while each is larger than all later ones combined, which limits write amplification.
        """
        writes_by_date: dict[date | None, dict[str, list[str]]] = defaultdict(
            lambda: defaultdict(list)
        )
        for folder in self._settled_folders(table):
            if write_match := _WRITE_FOLDER_PATTERN.match(folder):
                writes_by_date[_parse_partition_date(folder)][write_match[0]].append(
                    folder
                )
        paths_to_compact: set[str] = set()
        for writes in (
            list(partition_writes.values())
            for partition_writes in writes_by_date.values()
            if len(partition_writes) >= max_writes
        ):
            sizes = [
                sum(
                    files.total_bytes(self.base.spark, self.base.locate(path))
                    for path in write_paths
                )
                for write_paths in writes
            ]
            start_index = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2
            )
            paths_to_compact.update(*writes[start_index:])
        if paths_to_compact:
            self._folders[table.name] = [
                folder
                for folder in self._folders[table.name]
                if folder not in paths_to_compact
            ]
            df = self._read(table, sorted(paths_to_compact))
            self.append(table, df if table.dated_by else df.hint("rebalance"))

    def delete(self, table: Table, keys_df: DataFrame) -> None:
        """Delete the rows that match ``keys_df``, whose single column must be named as in the table."""
        self.rewrite(
            table, keys_df, lambda df: df.join(keys_df, keys_df.columns, "left_anti")
        )

    def upsert(self, table: Table, df: DataFrame, is_stored: Column) -> None:
        """Upsert by id: rows where ``is_stored`` is true replace the existing row, and the rest are inserted."""
        self.delete(table, df.filter(is_stored).select("id"))
        self.append(table, df)

    def flush(self) -> Dataset:
        """Run the pending writes concurrently and return the resulting uncommitted snapshot."""
        pending, self._pending = self._pending, []
        written_folders = run_jobs_concurrently(
            self.base.spark, lambda write: self._write(*write), pending
        )
        for (table, _), folders in zip(pending, written_folders):
            self._folders[table.name] = self._folders.get(table.name, []) + folders
        changed_in = {
            name: (
                self.base.changed_in[name]
                if folders == self.base.folders.get(name)
                else self.version
            )
            for name, folders in self._folders.items()
        }
        state = dict(self._folders), changed_in, dict(self.next_ids), dict(self.marks)
        return Dataset(self.base.spark, self.base.root, self.version, *state)

    def publish(self) -> Dataset:
        """Commit atomically. Raises ``FileExistsError`` if another job committed this version first."""
        dataset = self.flush()
        manifest = {name: getattr(dataset, name) for name in _MANIFEST_FIELDS}
        files.write_text_atomic(
            dataset.spark,
            _version_path(dataset.root, dataset.version),
            json.dumps(manifest, indent=1),
        )
        return dataset

    def _read(self, table: Table, folders: Sequence[str]) -> DataFrame:
        return read_parquet(
            self.base.spark, table, [self.base.locate(folder) for folder in folders]
        )

    def _settled_folders(self, table: Table) -> list[str]:
        if any(pending_table.name == table.name for pending_table, _ in self._pending):
            self.flush()
        return self._folders.get(table.name, [])

    def _edit_files(
        self,
        table: Table,
        file_paths_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite each ``file_path`` with ``transform``. Its sibling files become individual manifest entries."""
        matched_files = {
            _normalize_file_uri(row.file_path)
            for row in file_paths_df.select("file_path").distinct().collect()
        }
        affected_paths = {
            ancestor
            for file in matched_files
            for ancestor in files.list_path_ancestors(file)
        }
        unchanged_paths, paths_to_rewrite = [], []
        for folder in self._folders[table.name]:
            folder_uri = files.qualify_path(self.base.spark, self.base.locate(folder))
            if folder_uri not in affected_paths:
                unchanged_paths.append(folder)
                continue
            suffixes = sorted(
                _normalize_file_uri(uri).removeprefix(folder_uri)
                for uri in self._read(table, [folder]).inputFiles()
            )
            # Rewrite Hive-partitioned directories in full: reading a single file would lose its partition values.
            if any(f"/{column}=" in suffixes[0] for column in table.columns):
                paths_to_rewrite.append(folder)
                continue
            for suffix in suffixes:
                (
                    paths_to_rewrite
                    if folder_uri + suffix in matched_files
                    else unchanged_paths
                ).append(folder + suffix)
        if paths_to_rewrite:
            self._folders[table.name] = unchanged_paths
            self.append(table, transform(self._read(table, paths_to_rewrite)))

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        folder = f"{table.name}/write-{uuid.uuid4().hex}"
        path = self.base.locate(folder)
        ownership.register_owned_folder(self.base.spark, path)
        if not table.dated_by:
            df.write.parquet(path)
            return [folder]
        # Rebalancing coalesces a small date partition into one file and splits a skewed one across tasks.
        partitioned_df = df.withColumn("date", day_of(table.dated_by)).hint(
            "rebalance", "date"
        )
        partitioned_df.write.partitionBy("date").parquet(path)
        names = files.list_names(self.base.spark, path)
        return [f"{folder}/{name}" for name in names if name.startswith("date=")]


def _parse_partition_date(folder: str) -> date | None:
    return (
        date.fromisoformat(date_match[1])
        if (date_match := _DATE_PARTITION_PATTERN.search(folder))
        else None
    )


def _normalize_file_uri(uri: str) -> str:
    """Convert a file URI reported by Spark to the format returned by ``files.qualify_path``."""
    return unquote(uri).replace(":///", ":/", 1)


def _version_path(root: str, version: int) -> str:
    return f"{root}/_versions/{version:010d}.json"


def _find_latest_version(spark: SparkSession, root: str) -> int:
    """Return the latest version number, or 0 if there is none.

    Versions are consecutive from 1, so an exponential search avoids listing the many manifests a stream creates.
    """

    def is_missing(version: int) -> bool:
        return not files.is_file(spark, _version_path(root, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def _conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the table's schema. A null in a required column fails the write."""
    exprs = []
    for column in table.schema:
        expr = F.col(column.name).cast(column.dataType)
        if column.name in table.required:
            expr = F.coalesce(
                expr, F.raise_error(f"{table.name}.{column.name} may not be null")
            )
        exprs.append(expr.alias(column.name))
    return df.select(*exprs)
