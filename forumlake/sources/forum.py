"""A read-only, storage-independent view of the seven core tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import cache
from typing import Any

from pyspark.sql import DataFrame

from forumlake.schema import (
    ACTIVITY_LOG,
    PERSISTENT_TABLES,
    LOOKUP_TABLES,
    MESSAGES,
    CORE_TABLES,
    TOPICS,
    USERS,
    Table,
)

MAX_INLINE_ENTRIES = 32


class Forum:
    """Exposes the stored tables as DataFrames, calling ``read_table`` lazily on first access.

    ``side_tables`` names the tables available in addition to the seven core tables.
    """

    def __init__(
        self,
        read_table: Callable[[Table], DataFrame],
        side_tables: Collection[str] = (),
    ):
        self._read = cache(read_table)
        self._side_tables = side_tables
        self._entries: dict[Table, dict[int, str] | None] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        return self._read(table)

    def __contains__(self, table: Table) -> bool:
        return table in CORE_TABLES or table.name in self._side_tables

    @property
    def lasting_tables(self) -> list[Table]:
        return [table for table in PERSISTENT_TABLES if table in self]

    @property
    def log(self) -> DataFrame:
        return self[ACTIVITY_LOG]

    @property
    def users(self) -> DataFrame:
        return self[USERS]

    @property
    def topics(self) -> DataFrame:
        return self[TOPICS]

    @property
    def messages(self) -> DataFrame:
        return self[MESSAGES]

    @property
    def lookups(self) -> dict[Table, DataFrame]:
        return {table: self[table] for table in LOOKUP_TABLES}

    def entries(self, lookup: Table) -> dict[int, str] | None:
        """Return a lookup table's cached id-to-name mapping in id order, or ``None`` above ``MAX_INLINE_ENTRIES`` rows."""
        if lookup not in self._entries:
            rows = self[lookup].select(*lookup.columns).take(MAX_INLINE_ENTRIES + 1)
            self._entries[lookup] = (
                dict(sorted(rows)) if len(rows) <= MAX_INLINE_ENTRIES else None
            )
        return self._entries[lookup]


def run_sql(
    forum: Forum, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a SQL query against the core tables, binding ``parameters`` to ``:name`` markers.

    Anything other than a single query, such as DML or DDL, raises ``ParseException``. The tables are registered
    as temporary views only while the query is resolved, and existing views with the same names are restored.
    """
    spark = forum.log.sparkSession
    # parseQuery rejects a trailing semicolon. A misplaced one still fails when the statement is run.
    spark._jsparkSession.sessionState().sqlParser().parseQuery(
        statement.replace(";", " ")
    )
    existing_views = {
        name: spark.table(name)
        for name in (table.name for table in CORE_TABLES)
        if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary
    }
    try:
        for table in CORE_TABLES:
            forum[table].createOrReplaceTempView(table.name)
        return spark.sql(statement, args=dict(parameters or {}))
    finally:
        for table in CORE_TABLES:
            spark.catalog.dropTempView(table.name)
        for name, view_df in existing_views.items():
            view_df.createTempView(name)
