"""Process the servers' log feed, which uses names instead of codes and has late, duplicate and corrected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.events import first_matching_condition
from forumlake.functions.text import name_key, name_too_long
from forumlake.operators.joins import filter_to_keys, union_all
from forumlake.operators.lookups import encode_lookups
from forumlake.operators.ranking import first_per_group, last_per_group
from forumlake.operators.report import daily_counts, sum_by_day
from forumlake.schema import (
    ACTIVITY_LOG,
    DAILY_MEASURES,
    LOG_LOOKUP_FOREIGN_KEYS,
    LOOKUP_TABLES,
)
from forumlake.sources.forum import Forum


def encode_feed_lookups(feed: DataFrame, forum: Forum) -> DataFrame:
    """Add the three lookup codes to each delivery, plus a ``problem`` column with its validation error, if any."""
    validation_error = first_matching_condition(
        no_id=F.isnull("log_id"),
        no_time=F.isnull("time"),
        bad_action=F.isnull("action_id"),
        bad_status=F.isnull("status_type_id"),
        bad_entity=F.col("entity").isNotNull() & F.isnull("entity_type_id"),
    )
    return encode_lookups(feed, forum).withColumn("problem", validation_error)


def get_valid_deliveries(encoded_feed: DataFrame) -> DataFrame:
    """Return the valid deliveries in the log's schema, plus ``delivery_no``."""
    valid_df = encoded_feed.filter(F.isnull("problem")).withColumnRenamed(
        "log_id", "id"
    )
    return valid_df.select(*ACTIVITY_LOG.columns, "delivery_no")


def get_invalid_deliveries(encoded_feed: DataFrame) -> DataFrame:
    return encoded_feed.filter(F.col("problem").isNotNull())


def get_latest_deliveries(encoded_feed: DataFrame) -> DataFrame:
    """Return the latest valid delivery for each log id."""
    return last_per_group(get_valid_deliveries(encoded_feed), ["id"], "delivery_no")


def detect_log_changes(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the latest deliveries that are new or differ from the log, with any existing row in ``replaces``."""
    row_struct = F.struct(*ACTIVITY_LOG.columns)
    existing_rows = filter_to_keys(log, deliveries, "id").select(
        "id", row_struct.alias("replaces")
    )
    joined = deliveries.select(*ACTIVITY_LOG.columns).join(existing_rows, "id", "left")
    return joined.filter(~row_struct.eqNullSafe(F.col("replaces")))


def apply_log_changes(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the changes into the log, marking each row as ``inserted``, ``updated`` or ``kept``."""
    unchanged_rows = log.join(changes, "id", "left_anti").withColumn(
        "change", F.lit("kept")
    )
    change_type = F.when(F.isnull("replaces"), "inserted").otherwise("updated")
    return unchanged_rows.unionByName(
        changes.select(*ACTIVITY_LOG.columns, change_type.alias("change"))
    )


def compute_daily_count_deltas(changes: DataFrame, forum: Forum) -> DataFrame:
    """Compute the net change in the daily counts for each day affected by the changes."""
    added = daily_counts(changes, forum)
    removed = daily_counts(
        changes.filter(F.col("replaces").isNotNull()).select("replaces.*"), forum
    )
    deltas = added.unionByName(
        removed.withColumns({name: -F.col(name) for name in DAILY_MEASURES})
    )
    return sum_by_day(deltas)


def union_lookup_tables(forum: Forum) -> DataFrame:
    """Union the three lookup tables as ``table_name``, ``id`` and ``name``."""
    return union_all(
        forum[table].select(
            F.lit(table.name).alias("table_name"),
            "id",
            F.col(table.unique_name).alias("name"),
        )
        for table in LOOKUP_TABLES
    )


def find_new_lookup_names(feed: DataFrame, forum: Forum) -> DataFrame:
    """Find names missing from their lookup table, ignoring case and accents, and keep the first spelling delivered."""
    name_structs = [
        F.struct(
            F.lit(foreign_key.parent.name).alias("table_name"),
            F.col(label).alias("name"),
        )
        for label, foreign_key in LOG_LOOKUP_FOREIGN_KEYS.items()
    ]
    name_variants = (
        feed.select("delivery_no", F.inline(F.array(*name_structs)))
        .filter(~name_too_long("name"))
        .groupBy("table_name", "name")
        .agg(F.min("delivery_no").alias("delivery_no"))
    )
    key_columns = ["table_name", "name_key"]
    feed_names = first_per_group(
        name_variants.withColumn("name_key", name_key("name")),
        key_columns,
        "delivery_no",
    )
    existing_names = union_lookup_tables(forum).withColumn("name_key", name_key("name"))
    return feed_names.join(existing_names, key_columns, "left_anti").drop("name_key")
