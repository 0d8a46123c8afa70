"""Streaming load that validates requests as they arrive, using the same rules as the batch load.

The rules span IP addresses, user names and topics, and assign IDs across all of them, which per-key
streaming state cannot support. State carried between micro-batches is therefore stored in dataset
tables and committed in the same version as the batch's rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from forumlake.functions.events import is_action
from forumlake.functions.text import name_key
from forumlake.operators.joins import filter_to_key_range
from forumlake.operators.judgement import (
    LOG_ROW_COLUMNS,
    PriorBatchState,
    LoadEvaluation,
)
from forumlake.operators.lookups import decode_lookups
from forumlake.plans.deletes import remove_topics
from forumlake.plans.load import QUARANTINED_REQUESTS, append_entities, add_log
from forumlake.schema import (
    DATA_TABLES,
    BOOLEAN,
    LOG_LOOKUP_FOREIGN_KEYS,
    LONG,
    REQUESTS,
    STRING,
    USERS,
    Table,
    columns,
)
from forumlake.sources.dataset import Transaction, Dataset, read_parquet
from forumlake.sources.forum import Forum
from forumlake.sources.scratch import materialize, write_scratch_folder
from forumlake.sources.summaries import MergeOnReadTable
from forumlake.streaming.batches import publish_micro_batches

KNOWN_ADDRESSES = Table("known_addresses", columns(ip=STRING))
LOGGED_REQUESTS = Table("logged_requests", columns(id=LONG, seq=LONG))
ACCOUNTS = MergeOnReadTable(
    Table(
        "accounts",
        columns(name_key=STRING, id=LONG, name=STRING, seq=LONG, logged_in=BOOLEAN),
    ),
    ("name_key",),
)
LIVE_TOPICS = MergeOnReadTable(
    Table("live_topics", columns(seq=LONG, id=LONG, user_id=LONG)),
    ("seq",),
    rising="seq",
)

_LAST_SEQ_KEY = "last streamed seq"
_LIVE_TOPIC_COUNT_KEY = "live streamed topics"


def load_stream(requests: DataFrame, folder: str) -> DataFrame:
    """Load streaming requests into the dataset in ``folder`` and return the resulting log rows.

    Batches must arrive in ``seq`` order. A request at or below the highest ``seq`` already processed is
    ignored if it is a duplicate, and otherwise quarantined as ``out_of_order``.
    """
    root = Dataset.open(requests.sparkSession, folder).root
    append_tables = *DATA_TABLES, QUARANTINED_REQUESTS, KNOWN_ADDRESSES, LOGGED_REQUESTS
    dataset = publish_micro_batches(
        requests, root, LOGGED_REQUESTS.name, _load_batch, growing=append_tables
    )
    forum = dataset.forum()
    log_df = forum.log.join(dataset.read(LOGGED_REQUESTS), "id")
    return decode_lookups(log_df, forum, *LOG_LOOKUP_FOREIGN_KEYS).select(
        *LOG_ROW_COLUMNS
    )


class _MicroBatchEvaluation(LoadEvaluation):
    """A load evaluation that materializes new IP addresses, which are used both for validation and as saved state."""

    def new_addresses(self) -> DataFrame:
        return self._stored_addresses

    @cached_property
    def _stored_addresses(self) -> DataFrame:
        return materialize(super().new_addresses())


def _load_batch(change: Transaction, batch_df: DataFrame) -> None:
    dataset = change.base
    has_prior_state = _LAST_SEQ_KEY in dataset.marks
    is_in_order = (
        F.col("seq") > dataset.marks[_LAST_SEQ_KEY] if has_prior_state else F.lit(True)
    )
    observation = Observation()
    batch_df = batch_df.observe(
        observation,
        F.max(F.when(is_in_order, F.col("seq"))).alias("last"),
        F.count_if(~is_in_order).alias("late"),
    )
    staged_df = read_parquet(
        dataset.spark,
        REQUESTS,
        [write_scratch_folder(dataset.spark, batch_df.write.parquet)],
    )
    last_seq = observation.get["last"]
    late_count = observation.get["late"]
    if late_count:
        change.append(
            QUARANTINED_REQUESTS,
            _find_unseen_late_requests(dataset, staged_df.filter(~is_in_order)),
        )
    if last_seq is None:
        return
    requests = staged_df.filter(is_in_order)
    referenced_keys = (
        _extract_referenced_keys(requests) if has_prior_state else requests
    )
    prior_state = (
        _load_prior_state(dataset, requests, referenced_keys)
        if has_prior_state
        else None
    )
    evaluation = _MicroBatchEvaluation(
        requests,
        _filter_to_referenced_users(dataset.forum(), referenced_keys),
        dataset.next_ids,
        prior_state,
    )
    deleted_topics = evaluation.topics.filter(
        ~F.col("is_new") & F.col("deleted_seq").isNotNull()
    )
    remove_topics(change, deleted_topics.select(F.col("id").alias("topic_id")))
    append_entities(change, evaluation)
    add_log(change, evaluation)
    _save_batch_state(change, evaluation)
    change.marks[_LAST_SEQ_KEY] = last_seq


def _find_unseen_late_requests(dataset: Dataset, late_requests: DataFrame) -> DataFrame:
    unseen_df = late_requests.distinct()
    for table in (LOGGED_REQUESTS, QUARANTINED_REQUESTS):
        unseen_df = unseen_df.join(
            filter_to_key_range(dataset.read(table), late_requests, "seq"),
            "seq",
            "left_anti",
        )
    return unseen_df.withColumn("problem", F.lit("out_of_order"))


def _extract_referenced_keys(requests: DataFrame) -> DataFrame:
    """Return the distinct ``user_name`` and ``topic_ref`` values in one scan. ``action`` flags names to register."""
    registration_action = F.when(is_action("registration"), F.col("action"))
    keys = requests.select(
        "user_name", registration_action.alias("action"), "topic_ref"
    )
    return materialize(
        keys.groupingSets([["user_name", "action"], ["topic_ref"]], *keys.columns)
        .count()
        .drop("count")
    )


def _filter_to_referenced_users(forum: Forum, referenced_keys: DataFrame) -> Forum:
    """Keep only the forum users whose names the batch tries to register, to avoid shuffling the rest."""
    requested_names = (
        referenced_keys.filter(is_action("registration"))
        .select(name_key("user_name").alias("asked"))
        .distinct()
    )
    users = forum.users.join(
        requested_names, name_key("name") == F.col("asked"), "left_semi"
    )
    return Forum(lambda table: users if table is USERS else forum[table])


def _load_prior_state(
    dataset: Dataset, requests: DataFrame, referenced_keys: DataFrame
) -> PriorBatchState:
    """Load the saved state that the batch references. Accounts are materialized because several stages use them."""
    return PriorBatchState(
        addresses=dataset.read(KNOWN_ADDRESSES).join(
            requests.select("ip").distinct(), "ip", "left_semi"
        ),
        accounts=materialize(
            ACCOUNTS.read(
                dataset, referenced_keys.select(name_key("user_name").alias("name_key"))
            )
        ),
        topics=LIVE_TOPICS.read(
            dataset, referenced_keys.select(F.col("topic_ref").alias("seq"))
        ),
        live_topics=dataset.marks[_LIVE_TOPIC_COUNT_KEY],
    )


def _save_batch_state(change: Transaction, evaluation: LoadEvaluation) -> None:
    topics = evaluation.topics.withColumn("removed", F.col("deleted_seq").isNotNull())
    topic_count_delta = topics.agg(
        F.count_if("is_new") - F.count_if("removed")
    ).first()[0]
    change.marks[_LIVE_TOPIC_COUNT_KEY] = (
        change.marks.get(_LIVE_TOPIC_COUNT_KEY, 0) + topic_count_delta
    )
    change.append(KNOWN_ADDRESSES, evaluation.new_addresses())
    change.append(LOGGED_REQUESTS, evaluation.log_rows())
    ACCOUNTS.upsert(
        change, evaluation.account_states().withColumn("name_key", name_key("name"))
    )
    LIVE_TOPICS.upsert(change, topics.filter(F.col("is_new") != F.col("removed")))
