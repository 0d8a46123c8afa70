"""Derive id counters for tables that have none stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.operators.joins import union_all
from forumlake.operators.lookups import decode_lookups
from forumlake.schema import ACTIVITY_LOG, MESSAGES, CORE_TABLES, TOPICS, Table
from forumlake.sources.forum import Forum


def derive_next_ids(
    forum: Forum, tables: Sequence[Table] = CORE_TABLES
) -> dict[str, int]:
    """Return each table's next id: one above the highest id stored in the table or referenced by the log.

    The log still references deleted topics and messages, so reusing an id would link a new row to their history.
    """
    used_ids = {table: _select_table_ids(forum[table], table) for table in tables}
    if TOPICS in tables or MESSAGES in tables:
        # Select the log's own ids in the same pass to avoid a second scan.
        log_id_columns = (
            [F.col("id").alias(ACTIVITY_LOG.name)] if ACTIVITY_LOG in tables else []
        )
        used_ids[ACTIVITY_LOG] = _select_entity_ids(forum.log, forum, *log_id_columns)
    max_ids = _highest(list(used_ids.values())) if used_ids else {}
    return {table.name: max_ids.get(table.name, 0) + 1 for table in tables}


def get_max_logged_ids(log: DataFrame, forum: Forum) -> dict[str, int]:
    """Return the highest log, topic and message ids in the given log rows, keyed by table name."""
    return _highest(
        [_select_table_ids(log, ACTIVITY_LOG), _select_entity_ids(log, forum)]
    )


def _select_table_ids(df: DataFrame, table: Table) -> DataFrame:
    return df.select(F.col("id").alias(table.name))


def _select_entity_ids(
    log: DataFrame, forum: Forum, *extra_columns: Column
) -> DataFrame:
    return decode_lookups(log, forum, "entity").select(
        *extra_columns,
        F.when(F.col("entity") == "topic", F.col("entity_id")).alias(TOPICS.name),
        F.when(F.col("entity") == "message", F.col("entity_id")).alias(MESSAGES.name),
    )


def _highest(id_dfs: Sequence[DataFrame]) -> dict[str, int]:
    ids = union_all(id_dfs)
    max_ids = ids.agg(*[F.max(name).alias(name) for name in ids.columns]).first()
    return {
        name: value for name, value in max_ids.asDict().items() if value is not None
    }
