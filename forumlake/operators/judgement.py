"""Evaluate one load of requests against all of the forum's business rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.events import is_action
from forumlake.functions.measures import row_count, zero_fill
from forumlake.operators import rules
from forumlake.operators.joins import union_all
from forumlake.operators.rules import MEMBER_ACTIONS, accepted
from forumlake.operators.sequences import (
    SlicedWindow,
    running_count,
    running_sum,
    materialize_if_large,
)
from forumlake.schema import ACTIVITY_LOG, MESSAGES, TOPICS, USERS, Table
from forumlake.sources.forum import Forum
from forumlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_partitioned,
)

LOG_ROW_COLUMNS = (
    "seq",
    "id",
    "user_id",
    "action",
    "status",
    "entity",
    "entity_id",
    "time",
)

# Request kinds, evaluated by different stages. Each kind is written to its own partition directory.
_REGISTRATIONS, _MEMBER_REQUESTS, _MESSAGES, _OTHERS = range(4)


@dataclass(frozen=True)
class PriorBatchState:
    """State carried over from earlier batches of the same load, all with lower ``seq`` values.

    ``addresses`` has ``ip``; ``accounts`` has ``id``, ``name``, ``seq`` and ``logged_in``; ``topics``
    has the ``id``, ``seq`` and ``user_id`` of live topics. Each needs only the rows that the new
    batch references, while ``live_topics`` is the total number of live topics.
    """

    addresses: DataFrame
    accounts: DataFrame
    topics: DataFrame
    live_topics: int


class LoadEvaluation:
    """The result of evaluating a load. Each stage is computed lazily and cached.

    A load starts with empty state: no known IP addresses, logged-in users or live topics. Only the
    existing user names and ``next_ids``, keyed by table name, carry over from earlier loads. Each stage
    that assigns ids records the maximum in ``highest_ids``, even if that row is later deleted.
    """

    def __init__(
        self,
        requests: DataFrame,
        forum: Forum,
        next_ids: Mapping[str, int] | None = None,
        earlier: PriorBatchState | None = None,
    ):
        self._requests = requests
        self._forum = forum
        self._next_ids = next_ids or {}
        self._earlier = earlier
        self._sizes: dict[str, int] = {}
        self.highest_ids: dict[str, int | None] = {}

    def quarantined(self) -> DataFrame:
        """Return the deduplicated malformed requests, with the validation error in ``problem``."""
        return self._set_aside.filter(F.col("problem").isNotNull())

    def new_addresses(self) -> DataFrame:
        """Return the IP addresses seen for the first time, with the ``seq`` of that visit."""
        first_visits = rules.first_visits(self._well_formed)
        return (
            first_visits.join(self._earlier.addresses, "ip", "left_anti")
            if self._earlier
            else first_visits
        )

    @cached_property
    def visits(self) -> DataFrame:
        """The deduplicated well-formed requests with first visits marked, partitioned by ``kind``."""
        # The write sorts by kind, so a sort-merge join would hold each task's requests in memory twice.
        # The hash join's build side is evenly distributed and has at most one narrow row per request.
        marked = rules.mark_first_visits(
            self._well_formed, self.new_addresses().hint("shuffle_hash")
        )
        count_exprs = {
            action: F.count_if(is_action(action))
            for action in ("registration", "create_topic")
        }
        count_exprs |= {
            "all": row_count(),
            "members": F.count_if(is_action(*MEMBER_ACTIONS)),
        }
        visits, self._sizes = materialize_partitioned(
            marked.withColumn("kind", _request_kind()), "kind", **count_exprs
        )
        return visits

    @cached_property
    def new_users(self) -> DataFrame:
        """The ``id`` and ``name`` of each new user, with the ``seq`` and ``time`` of their registration."""
        registrations = rules.filter_available_names(
            rules.get_first_registration_attempts(
                _filter_by_kind(self.visits, _REGISTRATIONS)
            ),
            self._forum.users,
        )
        registrations = materialize_if_large(
            registrations.select("name", "seq", "time"), self._sizes["registration"]
        )
        users = self._in_order("registration").number(
            registrations, self._next_id(USERS)
        )
        return self._keep(users, {USERS: F.col("id")})

    @cached_property
    def identified(self) -> DataFrame:
        """All requests with ``user_id`` resolved and registrations evaluated.

        Not materialized, because each downstream stage reads different ``kind`` partitions.
        """
        return rules.evaluate_registrations(self.visits, self._accounts)

    @cached_property
    def member_requests(self) -> DataFrame:
        """The requests that require a user, with ``logged_in``. All except topic deletes are evaluated."""
        requests = _filter_by_kind(self.identified, _MEMBER_REQUESTS)
        request_count = self._sizes["members"]
        requests = rules.add_login_state(
            materialize_if_large(requests, request_count), request_count
        )
        return materialize(
            rules.evaluate_topic_creates(
                rules.evaluate_logouts(rules.evaluate_logins(requests))
            )
        )

    @cached_property
    def topics(self) -> DataFrame:
        """Every topic that a request can reference, with ``deleted_seq`` and an ``is_new`` flag."""
        accepted_creates = self.member_requests.filter(accepted("create_topic")).select(
            "seq", "user_id", "time"
        )
        topics = self._in_order("create_topic").number(
            accepted_creates.withColumn("is_new", F.lit(True)), self._next_id(TOPICS)
        )
        if self._earlier:
            topics = union_all(
                [topics, self._earlier.topics.withColumn("is_new", F.lit(False))]
            )
        return self._keep(
            rules.mark_topic_deletions(topics, self.member_requests),
            {TOPICS: F.col("id")},
        )

    @cached_property
    def topic_requests(self) -> DataFrame:
        """The evaluated topic creates, topic deletes and messages with their ``topic_id``."""
        requests = self.member_requests.filter(
            is_action("create_topic", "delete_topic")
        ).unionByName(_filter_by_kind(self.identified, _MESSAGES))
        evaluated = rules.evaluate_messages(
            rules.evaluate_topic_deletes(
                rules.join_target_topics(requests, self.topics)
            )
        )
        return materialize(
            evaluated.select("seq", "time", "action", "user_id", "reason", "topic_id")
        )

    @cached_property
    def verdicts(self) -> DataFrame:
        """One log row per request, with lookup names instead of codes, plus ``seq``, ``reason`` and ``topic_id``."""
        requests = union_all(
            [
                self.topic_requests,
                self.member_requests.filter(is_action("login", "logout")),
                _filter_by_kind(self.identified, _REGISTRATIONS, _OTHERS),
            ]
        )
        # Each name maps to one account, so requests that involve no topic can be counted without the user join.
        non_message_requests = _filter_by_kind(
            self.visits, _REGISTRATIONS, _MEMBER_REQUESTS, _OTHERS
        )
        rows_to_count = union_all(
            [
                self.topic_requests,
                non_message_requests.filter(~is_action("create_topic", "delete_topic")),
            ]
        )
        with_running_totals = (
            self._in_order()
            .annotate(
                requests,
                rows_to_count,
                id=running_count(),
                message_id=running_count(accepted("write_message")),
                live_topics=running_sum(
                    accepted("create_topic").cast("int")
                    - accepted("delete_topic").cast("int")
                ),
            )
            .withColumns(
                {
                    "id": F.col("id") + (self._next_id(ACTIVITY_LOG) - 1),
                    "message_id": F.col("message_id") + (self._next_id(MESSAGES) - 1),
                    "live_topics": F.col("live_topics")
                    + (self._earlier.live_topics if self._earlier else 0),
                }
            )
        )
        tagged = rules.tag_entities(rules.evaluate_topic_views(with_running_totals))
        id_columns = {
            ACTIVITY_LOG: F.col("id"),
            MESSAGES: F.when(F.col("entity") == "message", F.col("entity_id")),
        }
        return self._keep(
            tagged.select(*LOG_ROW_COLUMNS, "reason", "topic_id"), id_columns
        )

    def log_rows(self) -> DataFrame:
        return self.verdicts.select(*LOG_ROW_COLUMNS)

    def account_states(self) -> DataFrame:
        """Return the load's accounts with their ``logged_in`` state after the last request."""
        last_attempts = (
            self.member_requests.filter(
                is_action("login", "logout") & F.col("user_id").isNotNull()
            )
            .groupBy(F.col("user_id").alias("id"))
            .agg(F.max_by(is_action("login"), "seq").alias("_attempt"))
        )
        states = self._accounts.join(last_attempts, "id", "left")
        return states.withColumn("logged_in", F.coalesce("_attempt", "logged_in")).drop(
            "_attempt"
        )

    def new_topics(self) -> DataFrame:
        """Return the topics created in this load, excluding those it later deleted."""
        new_live_topics = self.topics.filter(F.col("is_new") & F.isnull("deleted_seq"))
        return new_live_topics.join(
            _select_request_texts(self._set_aside, "create_topic"), "seq"
        ).select(
            "id",
            "user_id",
            F.col("text").alias("title"),
            F.col("time").alias("created_time"),
            "seq",
        )

    def new_messages(self) -> DataFrame:
        """Return the messages created in this load, excluding those in deleted topics."""
        deleted_topic_ids = self.topics.filter(F.col("deleted_seq").isNotNull()).select(
            F.col("id").alias("topic_id")
        )
        live_messages = self.verdicts.filter(accepted("write_message")).join(
            deleted_topic_ids, "topic_id", "left_anti"
        )
        return live_messages.join(
            _select_request_texts(self._requests, "write_message"), "seq"
        ).select(
            F.col("entity_id").alias("id"),
            "user_id",
            "topic_id",
            F.col("text").alias("content"),
            F.col("time").alias("created_time"),
            "seq",
        )

    def totals(self) -> DataFrame:
        """Return one row with the counts of log rows, errors and created entities, including those later deleted."""
        return self.verdicts.agg(
            row_count().alias("logs"),
            F.count("reason").alias("errors"),
            F.count_if(accepted("registration")).alias("users"),
            F.count_if(accepted("create_topic")).alias("topics"),
            F.count_if(accepted("write_message")).alias("messages"),
        )

    def summary(self) -> DataFrame:
        """Return the input counts (rows read, duplicates and quarantined requests) followed by the ``totals``."""
        partial_counts = union_all(
            [
                self._requests.agg(row_count().alias("rows_read")),
                self.quarantined().agg(row_count().alias("quarantined")),
                self.totals(),
            ]
        )
        summary = partial_counts.agg(
            *[zero_fill(F.sum(name)).alias(name) for name in partial_counts.columns]
        )
        duplicate_count = F.col("rows_read") - F.col("quarantined") - F.col("logs")
        return summary.select(
            "rows_read", duplicate_count.alias("repeats"), *partial_counts.columns[1:]
        )

    @cached_property
    def _screened(self) -> DataFrame:
        """The requests with their ``problem``. Valid messages' text is nulled out because it is most of the bytes."""
        text = F.when(
            F.col("problem").isNotNull() | is_action("create_topic"), F.col("text")
        )
        return materialize(
            rules.validate_requests(self._requests, self._forum).withColumn(
                "text", text
            )
        )

    @cached_property
    def _set_aside(self) -> DataFrame:
        """The deduplicated requests whose text is needed downstream: malformed requests and topic creates."""
        return materialize(
            self._screened.filter(
                F.col("problem").isNotNull() | is_action("create_topic")
            ).distinct()
        )

    @property
    def _well_formed(self) -> DataFrame:
        return self._screened.filter(F.isnull("problem"))

    def _in_order(self, action: str | None = None) -> SlicedWindow:
        """Build a window ordered by ``seq`` over all requests, or one action's, sliced if the input is large."""
        requests = self.visits.filter(is_action(action)) if action else self.visits
        return SlicedWindow(requests, [], ["seq"], self._sizes[action or "all"])

    @cached_property
    def _accounts(self) -> DataFrame:
        accounts = self.new_users.withColumn("logged_in", F.lit(True))
        return (
            union_all([accounts, self._earlier.accounts]) if self._earlier else accounts
        )

    def _keep(self, df: DataFrame, id_columns: Mapping[Table, Column]) -> DataFrame:
        materialized_df, max_ids = materialize_with_metrics(
            df, **{table.name: F.max(column) for table, column in id_columns.items()}
        )
        self.highest_ids |= max_ids
        return materialized_df

    def _next_id(self, table: Table) -> int:
        return self._next_ids.get(table.name, 1)


def _request_kind() -> Column:
    return (
        F.when(is_action("registration"), _REGISTRATIONS)
        .when(is_action(*MEMBER_ACTIONS), _MEMBER_REQUESTS)
        .when(is_action("write_message"), _MESSAGES)
        .otherwise(_OTHERS)
    )


def _filter_by_kind(requests: DataFrame, *kinds: int) -> DataFrame:
    return requests.filter(F.col("kind").isin(*kinds)).drop("kind")


def _select_request_texts(requests: DataFrame, action: str) -> DataFrame:
    return requests.filter(is_action(action)).select("seq", "text").distinct()
