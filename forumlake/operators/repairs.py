"""Detect inconsistencies caused by interrupted loads, retried inserts and unvalidated restores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.events import first_matching_condition, is_action
from forumlake.functions.measures import row_count
from forumlake.operators.integrity import dangles, flag_dangling, foreign_keys_of
from forumlake.operators.joins import (
    flag_matches,
    select_ids_as,
    skew_safe_join,
    union_all,
)
from forumlake.operators.lookups import filter_action
from forumlake.schema import (
    ACTIVITY_LOG,
    LOG_LOOKUP_FOREIGN_KEYS,
    MESSAGES,
    TOPICS,
    USERS,
    Table,
)
from forumlake.sources.forum import Forum
from forumlake.sources.scratch import materialize

# Maps each entity type to its table and the action that creates it.
_ENTITIES = {
    "user": (USERS, "registration"),
    "topic": (TOPICS, "create_topic"),
    "message": (MESSAGES, "write_message"),
}


def find_duplicate_log_rows(log: DataFrame) -> DataFrame:
    """Find log rows that match a lower-id row on every column except ``id``.

    ``kept_id`` is the lowest id in the duplicate group and ``copies`` is the group's size. Rows with
    neither user nor entity are skipped, since two visitors can act in the same second.
    """
    dedup_key = F.struct(
        *[name for name in ACTIVITY_LOG.columns if name != "id"]
    ).alias("values")
    candidates = log.filter(F.coalesce("user_id", "entity_id").isNotNull())
    duplicate_groups = materialize(
        candidates.groupBy(*ACTIVITY_LOG.columns[1:])
        .agg(F.min("id").alias("kept_id"), row_count().alias("copies"))
        .filter(F.col("copies") > 1)
    )
    # Joining on a struct makes the comparison null-safe.
    duplicate_rows = skew_safe_join(
        candidates.select("id", dedup_key),
        duplicate_groups.select(dedup_key, "kept_id", "copies"),
        "values",
        "inner",
    )
    return duplicate_rows.filter(F.col("id") != F.col("kept_id")).select(
        "id", "values.time", "kept_id", "copies"
    )


def reconcile_entities(forum: Forum) -> DataFrame:
    """Find users, topics and messages that are inconsistent between the tables and the log, labeled by ``finding``."""
    is_delete = is_action("delete_topic")
    entity = first_matching_condition(
        user=is_action("registration"), message=is_action("write_message")
    ).otherwise("topic")
    logged = filter_action(
        forum, "registration", "create_topic", "delete_topic", "write_message"
    ).select(
        entity.alias("entity"),
        F.when(is_action("registration"), F.col("user_id"))
        .otherwise(F.col("entity_id"))
        .alias("id"),
        F.when(~is_delete, F.col("time")).alias("logged_time"),
        is_delete.alias("deleted"),
    )
    stored = [
        forum[table].select(
            F.lit(entity_type).alias("entity"), "id", F.lit(True).alias("stored")
        )
        for entity_type, (table, _) in _ENTITIES.items()
    ]
    entity_states = (
        union_all([logged.filter(F.col("id").isNotNull()), *stored])
        .groupBy("entity", "id")
        .agg(
            F.min("logged_time").alias("logged_time"),
            (F.count_if("deleted") > 0).alias("deleted"),
            (F.count_if("stored") > 0).alias("stored"),
        )
    )
    # Deleting a topic cascades to its messages without logging them, so messages are never reported as missing.
    finding = first_matching_condition(
        undeleted=F.col("stored") & F.col("deleted"),
        unlogged=F.col("stored") & F.isnull("logged_time"),
        missing=~F.col("stored") & ~F.col("deleted") & (F.col("entity") != "message"),
    )
    return entity_states.select(
        "entity", "id", finding.alias("finding"), "logged_time"
    ).filter(F.col("finding").isNotNull())


def build_missing_log_rows(forum: Forum) -> DataFrame:
    """Build backfill log rows, without ids, for stored topics and messages whose creation was never logged."""
    expected = union_all(
        forum[table].select(
            "user_id",
            F.lit(action).alias("action"),
            F.lit(entity_type).alias("entity"),
            F.col("id").alias("entity_id"),
            F.col("created_time").alias("time"),
        )
        for entity_type, (table, action) in _ENTITIES.items()
        if table is not USERS
    )
    logged = (
        filter_action(forum, "create_topic", "write_message")
        .select("action", "entity_id")
        .distinct()
    )
    return expected.join(logged, logged.columns, "left_anti")


def plan_foreign_key_repairs(forum: Forum) -> DataFrame:
    """Return the ``repair`` for each row that violates a foreign key, keyed by ``table_name`` and ``id``.

    The schema's ON DELETE rules are applied retroactively: a message whose topic is missing is deleted,
    and a log row whose user is missing has its ``user_id`` set to null. All other violating rows are
    quarantined, along with the messages of quarantined topics.
    """

    def flag_violations(table: Table) -> DataFrame:
        return flag_dangling(forum[table], forum, foreign_keys_of(table))

    orphaned_topics = flag_violations(TOPICS).filter(dangles("user_id"))
    messages = flag_matches(
        flag_violations(MESSAGES),
        select_ids_as(orphaned_topics, "topic_id"),
        "in_ownerless",
    )
    has_invalid_lookup = dangles(
        *[foreign_key.column for foreign_key in LOG_LOOKUP_FOREIGN_KEYS.values()]
    )
    repairs_by_table = {
        TOPICS: (orphaned_topics, F.lit("quarantined")),
        MESSAGES: (
            messages,
            first_matching_condition(
                deleted=dangles("topic_id"),
                quarantined=F.col("in_ownerless") | dangles("user_id"),
            ),
        ),
        ACTIVITY_LOG: (
            flag_violations(ACTIVITY_LOG),
            first_matching_condition(
                quarantined=has_invalid_lookup, user_cleared=dangles("user_id")
            ),
        ),
    }
    repair_plan = union_all(
        df.select(F.lit(table.name).alias("table_name"), "id", repair.alias("repair"))
        for table, (df, repair) in repairs_by_table.items()
    )
    return repair_plan.filter(F.col("repair").isNotNull())
