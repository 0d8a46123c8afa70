"""Validation of users, topics and messages staged for insertion with explicit ids."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.dates import parse_timestamp, timestamp_literal
from forumlake.functions.events import first_matching_condition
from forumlake.functions.text import content_too_long, name_key, name_too_long
from forumlake.operators.joins import (
    flag_matches,
    select_ids_as,
    skew_safe_join,
    union_all,
)
from forumlake.operators.ranking import first_per_group
from forumlake.operators.rules import filter_available_names
from forumlake.schema import MESSAGES, TOPICS, USERS, Table
from forumlake.sources.forum import Forum
from forumlake.sources.scratch import materialize

# Maps each target table to (staged column holding its id, target column for the staged body).
STAGED_LAYOUT = {
    USERS: ("user_id", "name"),
    TOPICS: ("topic_id", "title"),
    MESSAGES: ("message_id", "content"),
}
TIMESTAMPED_TABLES = (TOPICS, MESSAGES)
OMITTED_TIME = "DEFAULT"


def is_staged_for(*tables: Table) -> Column:
    return F.col("table_name").isin(*[table.name for table in tables])


def own_id() -> Column:
    return F.coalesce(
        *[
            F.when(is_staged_for(table), F.col(id_col))
            for table, (id_col, _) in STAGED_LAYOUT.items()
        ]
    )


def fill_default_created_time(staged_df: DataFrame, now: datetime) -> DataFrame:
    """Parse ``created_time`` and record its ``origin``. Omitted times default to ``now``; explicit nulls stay null."""
    created_time = F.when(
        F.col("created_time") == OMITTED_TIME, timestamp_literal(now)
    ).otherwise(parse_timestamp("created_time"))
    return staged_df.withColumns(
        {"created_time": created_time, "origin": _created_time_origin()}
    )


def find_column_violations(staged_df: DataFrame) -> DataFrame:
    """Return one row per invalid column of each staged row, with the ``rule`` it violates."""
    checks = [
        F.struct(F.lit(name).alias("column_name"), rule.alias("rule"))
        for name, rule in _column_violation_exprs().items()
    ]
    checked_df = staged_df.select("row_no", "table_name", F.inline(F.array(*checks)))
    return checked_df.filter(F.col("rule").isNotNull()).select(
        "row_no", "column_name", "table_name", "rule"
    )


def validate_staged_rows(staged_df: DataFrame, forum: Forum) -> DataFrame:
    """Return each staged row's ``verdict``, as if users, then topics, then messages were inserted in order."""
    validation_error = first_matching_condition(
        unknown_table=~is_staged_for(*STAGED_LAYOUT),
        bad_value=F.coalesce(*_column_violation_exprs().values()).isNotNull(),
    )
    checked_df = materialize(
        staged_df.select(
            "row_no",
            "table_name",
            own_id().alias("id"),
            "user_id",
            "topic_id",
            F.when(is_staged_for(USERS), name_key("body")).alias("name_key"),
            validation_error.alias("flaw"),
        )
    )
    existing_ids_df = union_all(
        forum[table].select(F.lit(table.name).alias("table_name"), "id")
        for table in STAGED_LAYOUT
    )
    deduplicated_df = first_per_group(
        checked_df.filter(F.isnull("flaw")), existing_ids_df.columns, "row_no"
    )
    new_rows_df = materialize(
        deduplicated_df.join(existing_ids_df, existing_ids_df.columns, "left_anti")
    )
    flagged_df = flag_matches(
        new_rows_df.select("row_no"),
        _find_insertable_rows(new_rows_df, forum),
        "admitted",
    )
    verdict = first_matching_condition(
        duplicate_id=F.isnull("admitted"),
        accepted=F.col("admitted"),
        duplicate_name=is_staged_for(USERS),
        missing_parent=is_staged_for(TOPICS, MESSAGES),
    )
    joined_df = checked_df.join(flagged_df, "row_no", "left")
    return joined_df.select(
        "row_no", "table_name", F.coalesce("flaw", verdict).alias("verdict")
    )


def to_table_rows(staged_df: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Return the rows staged for ``table``, mapped to its schema."""
    id_col, body_col = STAGED_LAYOUT[table]
    table_df = fill_default_created_time(staged_df.filter(is_staged_for(table)), now)
    return table_df.withColumnsRenamed({id_col: "id", "body": body_col}).select(
        *table.columns
    )


def _find_insertable_rows(new_rows_df: DataFrame, forum: Forum) -> DataFrame:
    """Return the ``row_no`` of new rows whose name is available, or whose parent rows exist or are also accepted."""
    users_df = filter_available_names(
        first_per_group(
            new_rows_df.filter(is_staged_for(USERS)), ["name_key"], "row_no"
        ),
        forum.users,
    )
    users_df = materialize(users_df.select("row_no", "id"))
    user_ids_df = select_ids_as(forum.users, "user_id").union(
        select_ids_as(users_df, "user_id")
    )
    topics_df = materialize(
        skew_safe_join(
            new_rows_df.filter(is_staged_for(TOPICS)),
            user_ids_df,
            "user_id",
            "left_semi",
        )
    )
    topic_ids_df = select_ids_as(forum.topics, "topic_id").union(
        select_ids_as(topics_df, "topic_id")
    )
    messages_with_topic_df = skew_safe_join(
        new_rows_df.filter(is_staged_for(MESSAGES)),
        topic_ids_df,
        "topic_id",
        "left_semi",
    )
    messages_df = flag_matches(
        messages_with_topic_df, user_ids_df, "has_author"
    ).filter(F.col("has_author") | F.isnull("user_id"))
    return union_all(df.select("row_no") for df in (users_df, topics_df, messages_df))


def _created_time_origin() -> Column:
    return first_matching_condition(
        explicit_null=F.isnull("created_time"),
        default=F.col("created_time") == OMITTED_TIME,
        given=parse_timestamp("created_time").isNotNull(),
    ).otherwise("invalid")


def _column_violation_exprs() -> dict[str, Column]:
    """Map each staged column to an expression giving the rule it violates, or null if it is valid."""
    is_too_long = F.when(is_staged_for(MESSAGES), content_too_long("body")).otherwise(
        name_too_long("body")
    )
    is_known_table = is_staged_for(*STAGED_LAYOUT)
    return {
        "table_name": first_matching_condition(unknown_table=~is_known_table),
        "user_id": first_matching_condition(
            not_null=is_staged_for(USERS, TOPICS) & F.isnull("user_id")
        ),
        "topic_id": first_matching_condition(
            not_null=is_staged_for(TOPICS, MESSAGES) & F.isnull("topic_id")
        ),
        "message_id": first_matching_condition(
            not_null=is_staged_for(MESSAGES) & F.isnull("message_id")
        ),
        "body": first_matching_condition(
            not_null=is_known_table & F.isnull("body"),
            too_long=is_known_table & is_too_long,
        ),
        "created_time": first_matching_condition(
            bad_time=is_staged_for(*TIMESTAMPED_TABLES)
            & (_created_time_origin() == "invalid")
        ),
    }
