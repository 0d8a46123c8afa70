"""Join the message and topic streams so that topic owners can be notified of early replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.analytics.topics import filter_replies
from forumlake.functions.dates import DAY
from forumlake.operators.joins import (
    select_ids_as,
    skew_safe_join,
    filter_to_keys,
    union_all,
)
from forumlake.schema import LONG, TIMESTAMP_NTZ, Table, columns
from forumlake.sources.dataset import Transaction
from forumlake.sources.scratch import materialize
from forumlake.streaming.batches import publish_micro_batches

SEEN_TOPICS_TABLE = Table(
    "seen_topics", columns(id=LONG, user_id=LONG, created_time=TIMESTAMP_NTZ)
)
PENDING_MESSAGES_TABLE = Table(
    "waiting_messages",
    columns(id=LONG, user_id=LONG, topic_id=LONG, created_time=TIMESTAMP_NTZ),
)
EARLY_REPLIES_TABLE = Table(
    "early_replies",
    columns(
        message_id=LONG,
        topic_id=LONG,
        owner_id=LONG,
        author_id=LONG,
        seconds_after=LONG,
    ),
)


def match_early_replies(
    topics: DataFrame, messages: DataFrame, folder: str, max_delay_seconds: int = DAY
) -> DataFrame:
    """Append each reply posted within ``max_delay_seconds`` of its topic's creation, exactly once.

    Either side may arrive first, with unbounded lateness. A stream-stream join would have to retain
    every message in state indefinitely, with all of a hot topic's messages in one task. Here only
    topics are retained, and a message is buffered only until its topic arrives.
    """

    def process_batch(change: Transaction, batch_df: DataFrame) -> None:
        staged_df = materialize(batch_df)
        new_topics = staged_df.filter("is_topic").select(*SEEN_TOPICS_TABLE.columns)
        new_messages = staged_df.filter(~F.col("is_topic")).select(
            *PENDING_MESSAGES_TABLE.columns
        )
        referenced_topic_ids = new_messages.select(
            F.col("topic_id").alias("id")
        ).distinct()
        known_topics = materialize(
            filter_to_keys(
                change.base.read(SEEN_TOPICS_TABLE), referenced_topic_ids, "id"
            ).union(new_topics)
        )
        ready_messages = filter_to_keys(
            change.base.read(PENDING_MESSAGES_TABLE),
            select_ids_as(new_topics, "topic_id"),
            "topic_id",
        )
        replies = filter_replies(new_messages.unionByName(ready_messages), known_topics)
        change.append(
            EARLY_REPLIES_TABLE,
            replies.filter(F.col("seconds_after").between(0, max_delay_seconds)),
        )
        change.append(SEEN_TOPICS_TABLE, new_topics)
        change.delete(PENDING_MESSAGES_TABLE, select_ids_as(new_topics, "topic_id"))
        change.append(
            PENDING_MESSAGES_TABLE,
            skew_safe_join(
                new_messages,
                select_ids_as(known_topics, "topic_id"),
                "topic_id",
                "left_anti",
            ),
        )

    combined_stream = union_all(
        [
            topics.select(*SEEN_TOPICS_TABLE.columns, F.lit(True).alias("is_topic")),
            messages.dropna(subset="created_time").select(
                *PENDING_MESSAGES_TABLE.columns, F.lit(False).alias("is_topic")
            ),
        ]
    )
    append_tables = SEEN_TOPICS_TABLE, PENDING_MESSAGES_TABLE, EARLY_REPLIES_TABLE
    return publish_micro_batches(
        combined_stream,
        folder,
        EARLY_REPLIES_TABLE.name,
        process_batch,
        growing=append_tables,
    ).read(EARLY_REPLIES_TABLE)
