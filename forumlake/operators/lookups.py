"""Map between the log's lookup codes and their names.

Lookup tables can be extended by adding rows, so no job hard-codes a code. A small lookup table is inlined
into the query as literals, which is several times faster than a join; a larger one is joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.text import name_key
from forumlake.operators.joins import skew_safe_join
from forumlake.schema import LOG_LOOKUP_FOREIGN_KEYS, LONG, STRING
from forumlake.sources.forum import Forum


def select_lookup_names(forum: Forum, label: str) -> DataFrame:
    """Return the ``action``, ``entity`` or ``status`` lookup, aliased to the log's foreign key column and ``label``."""
    foreign_key = LOG_LOOKUP_FOREIGN_KEYS[label]
    return forum[foreign_key.parent].select(
        F.col("id").alias(foreign_key.column),
        F.col(foreign_key.parent.unique_name).alias(label),
    )


def get_lookup_id(forum: Forum, label: str, name: str) -> Column:
    """Return the code for a name as a scalar subquery, which is null if the name is not in the lookup table."""
    return (
        select_lookup_names(forum, label)
        .filter(F.col(label) == name)
        .agg(F.min(LOG_LOOKUP_FOREIGN_KEYS[label].column))
        .scalar()
    )


def decode_lookups(log: DataFrame, forum: Forum, *labels: str) -> DataFrame:
    """Add a name column for each of the given lookups; an unknown code gets a null name."""
    for label in labels:
        foreign_key = LOG_LOOKUP_FOREIGN_KEYS[label]
        entries = forum.entries(foreign_key.parent)
        if entries:
            log = log.withColumn(label, _translate(foreign_key.column, entries.items()))
        else:
            log = skew_safe_join(
                log, select_lookup_names(forum, label), foreign_key.column
            )
    return log


def encode_lookups(
    events: DataFrame,
    forum: Forum,
    labels: Iterable[str] = tuple(LOG_LOOKUP_FOREIGN_KEYS),
) -> DataFrame:
    """Add the codes of ``action``, ``entity`` and ``status``; a name without an exact match gets null."""
    for label in labels:
        foreign_key = LOG_LOOKUP_FOREIGN_KEYS[label]
        entries = forum.entries(foreign_key.parent)
        if entries:
            events = events.withColumn(
                foreign_key.column,
                _translate(label, zip(entries.values(), entries)).cast(LONG),
            )
        else:
            lookup_df = (
                select_lookup_names(forum, label)
                .groupBy(label)
                .agg(F.min(foreign_key.column).alias(foreign_key.column))
            )
            events = skew_safe_join(events, lookup_df, label)
    return events


def named_log(forum: Forum) -> DataFrame:
    """Return the full log with its ``action`` and ``status`` names decoded."""
    return decode_lookups(forum.log, forum, "action", "status")


def filter_action(forum: Forum, *actions: str, status: str = "success") -> DataFrame:
    """Return the log rows with one of the given actions and the given status."""
    return named_log(forum).filter(
        _lookup_name_predicate(forum, "action", actions)
        & _lookup_name_predicate(forum, "status", [status])
    )


def filter_by_key(df: DataFrame, column: str, value: Column | str | int) -> DataFrame:
    """Return the rows where ``column`` equals ``value``, ignoring case and accents for string columns."""
    if df.schema[column].dataType == STRING:
        return df.filter(name_key(column) == name_key(F.lit(value)))
    return df.filter(F.col(column) == value)


def _translate(column: str, pairs: Iterable[tuple[int | str, int | str]]) -> Column:
    source_col = F.col(column)
    (key, value), *remaining_pairs = pairs
    case_expr = F.when(source_col == key, value)
    for key, value in remaining_pairs:
        case_expr = case_expr.when(source_col == key, value)
    return case_expr


def _lookup_name_predicate(forum: Forum, label: str, names: Sequence[str]) -> Column:
    """Build a predicate matching the given names, using their codes when known to allow predicate pushdown."""
    entries = forum.entries(LOG_LOOKUP_FOREIGN_KEYS[label].parent)
    if entries is None:
        return F.col(label).isin(*names)
    return F.col(LOG_LOOKUP_FOREIGN_KEYS[label].column).isin(
        [code for code, name in entries.items() if name in names]
    )
