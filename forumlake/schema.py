"""Schemas, constraints and lookup seed values for the forum tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Name and title lengths are measured in characters, message content in UTF-8 bytes.
MAX_NAME_CHARS = 255
MAX_CONTENT_BYTES = 65_535


def columns(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table's declared schema and constraints.

    ``required`` columns are non-nullable, and the ``unique_name`` column has a case- and
    accent-insensitive unique constraint. If ``dated_by`` is set, the table is partitioned by day on
    that column.
    """

    name: str
    schema: StructType
    required: tuple[str, ...] = ()
    unique_name: str | None = None
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def text_column(self) -> str | None:
        """The name of the first string column, if any (name, title or content for the core tables)."""
        return next(
            (column.name for column in self.schema if column.dataType == STRING), None
        )

    def quarantine(self, **reason_columns: DataType) -> Table:
        """Return the quarantine table for rejected rows: all original columns plus ``reason_columns``."""
        return Table(f"quarantined_{self.name}", self.with_columns(**reason_columns))

    def with_columns(self, **column_types: DataType) -> StructType:
        return StructType([*self.schema, *columns(**column_types)])


ACTIVITY_LOG = Table(
    "activity_log",
    columns(
        id=LONG,
        user_id=LONG,
        action_id=LONG,
        entity_type_id=LONG,
        entity_id=LONG,
        status_type_id=LONG,
        time=TIMESTAMP_NTZ,
    ),
    required=("id", "action_id", "status_type_id", "time"),
    dated_by="time",
)
USERS = Table(
    "forum_users", columns(id=LONG, name=STRING), ("id", "name"), unique_name="name"
)
TOPICS = Table(
    "topics",
    columns(id=LONG, user_id=LONG, title=STRING, created_time=TIMESTAMP_NTZ),
    required=("id", "user_id", "title"),
)
MESSAGES = Table(
    "messages",
    columns(
        id=LONG, user_id=LONG, topic_id=LONG, content=STRING, created_time=TIMESTAMP_NTZ
    ),
    required=("id", "topic_id", "content"),
)
ACTION_TYPE = Table(
    "action_type", columns(id=LONG, title=STRING), ("id", "title"), unique_name="title"
)
ENTITY_TYPE = Table(
    "entity_type", columns(id=LONG, name=STRING), ("id", "name"), unique_name="name"
)
STATUS_TYPE = Table(
    "status_type", columns(id=LONG, name=STRING), ("id", "name"), unique_name="name"
)

DATA_TABLES = (ACTIVITY_LOG, USERS, TOPICS, MESSAGES)
LOOKUP_TABLES = (ACTION_TYPE, ENTITY_TYPE, STATUS_TYPE)
CORE_TABLES = DATA_TABLES + LOOKUP_TABLES
TABLES_IN_DEPENDENCY_ORDER = (*LOOKUP_TABLES, USERS, TOPICS, MESSAGES, ACTIVITY_LOG)

# Daily report metrics. Only these aggregates are retained once log rows expire.
REPORT_COUNTS = (
    "new_users",
    "total_messages",
    "anonymous_messages",
    "topics_created",
    "topics_deleted",
)
DAILY_MEASURES = ("log_rows", *REPORT_COUNTS)
EXPIRED_COUNTS = Table(
    "expired_daily_counts", columns(day=DATE, **dict.fromkeys(DAILY_MEASURES, LONG))
)
# Tables that every backup or copy must include.
PERSISTENT_TABLES = (*CORE_TABLES, EXPIRED_COUNTS)

# Seed values for a new dataset's lookup tables, in id order starting at 1.
LOOKUP_SEEDS = {
    ACTION_TYPE: (
        "first_visit",
        "registration",
        "login",
        "logout",
        "create_topic",
        "view_topic",
        "delete_topic",
        "write_message",
    ),
    ENTITY_TYPE: ("topic", "message"),
    STATUS_TYPE: ("success", "error"),
}


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that ``child.column`` is either null or the id of a ``parent`` row."""

    child: Table
    column: str
    parent: Table


# Foreign keys from the log to the lookup tables, keyed by decoded column name.
LOG_LOOKUP_FOREIGN_KEYS = {
    "action": ForeignKey(ACTIVITY_LOG, "action_id", ACTION_TYPE),
    "entity": ForeignKey(ACTIVITY_LOG, "entity_type_id", ENTITY_TYPE),
    "status": ForeignKey(ACTIVITY_LOG, "status_type_id", STATUS_TYPE),
}

# The log's entity_id is not a foreign key: log rows are retained after topics and messages are deleted.
FOREIGN_KEYS = (
    *LOG_LOOKUP_FOREIGN_KEYS.values(),
    ForeignKey(ACTIVITY_LOG, "user_id", USERS),
    ForeignKey(TOPICS, "user_id", USERS),
    ForeignKey(MESSAGES, "user_id", USERS),
    ForeignKey(MESSAGES, "topic_id", TOPICS),
)

REQUESTS = Table(
    "requests",
    columns(
        seq=LONG,
        time=TIMESTAMP_NTZ,
        ip=STRING,
        user_name=STRING,
        action=STRING,
        topic_ref=LONG,
        text=STRING,
    ),
)
LOG_FEED = Table(
    "log_feed",
    columns(
        delivery_no=LONG,
        received_time=TIMESTAMP_NTZ,
        log_id=LONG,
        user_id=LONG,
        action=STRING,
        entity=STRING,
        entity_id=LONG,
        status=STRING,
        time=TIMESTAMP_NTZ,
    ),
)
STAGED_ROWS = Table(
    "staged_rows",
    columns(
        row_no=LONG,
        table_name=STRING,
        user_id=LONG,
        topic_id=LONG,
        message_id=LONG,
        body=STRING,
        created_time=STRING,
    ),
)
DELETE_ORDERS = Table(
    "delete_orders",
    columns(batch_no=LONG, user_id=LONG, topic_id=LONG, ordered_time=TIMESTAMP_NTZ),
)
REPORT_ORDERS = Table(
    "report_orders", columns(order_no=LONG, start_date=STRING, end_date=STRING)
)
GATEWAY_LOG = Table(
    "gateway_log",
    columns(
        id=LONG, time=TIMESTAMP_NTZ, user_id=LONG, action_id=LONG, status_type_id=LONG
    ),
)
ACCOUNT_REVIEWS = Table(
    "account_reviews",
    columns(review_no=LONG, user_id=LONG, reviewed_time=TIMESTAMP_NTZ, verdict=STRING),
)

INPUT_TABLES = (
    REQUESTS,
    LOG_FEED,
    STAGED_ROWS,
    DELETE_ORDERS,
    REPORT_ORDERS,
    GATEWAY_LOG,
    ACCOUNT_REVIEWS,
)
