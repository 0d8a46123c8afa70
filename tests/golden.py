"""Golden test data: a small synthetic forum and a batch of requests with hand-computed expected results."""

from datetime import date

from tests.support import (
    CREATE,
    DELETE,
    ERROR,
    MESSAGE,
    REGISTER,
    SUCCESS,
    TOPIC,
    WRITE,
    at,
)

FORUM_TABLES = {
    "forum_users": [(1, "ann"), (2, "bob"), (3, "cyd")],
    "activity_log": [
        (1, 1, REGISTER, None, None, SUCCESS, at("2025-02-28 09:00:00")),
        (2, 1, CREATE, TOPIC, 1, SUCCESS, at("2025-02-28 23:59:59")),
        (3, 2, REGISTER, None, None, SUCCESS, at("2025-03-01 00:00:00")),
        (4, 2, CREATE, TOPIC, 2, SUCCESS, at("2025-03-01 10:00:00")),
        (5, 2, CREATE, TOPIC, 3, SUCCESS, at("2025-03-01 10:05:00")),
        (6, None, WRITE, MESSAGE, 1, SUCCESS, at("2025-03-01 11:00:00")),
        (7, 1, WRITE, MESSAGE, 2, SUCCESS, at("2025-03-01 11:01:00")),
        (8, 2, WRITE, MESSAGE, 3, SUCCESS, at("2025-03-01 11:02:00")),
        (9, None, CREATE, None, None, ERROR, at("2025-03-02 08:00:00")),
        (10, 1, REGISTER, None, None, ERROR, at("2025-03-02 08:01:00")),
        (11, 2, DELETE, TOPIC, 3, SUCCESS, at("2025-03-04 12:00:00")),
        (12, None, REGISTER, None, None, SUCCESS, at("2025-03-04 12:30:00")),
        (13, None, WRITE, None, None, ERROR, at("2025-03-04 13:00:00")),
        (14, 1, CREATE, TOPIC, 5, SUCCESS, at("2025-03-05 09:00:00")),
        (15, None, WRITE, MESSAGE, 4, SUCCESS, at("2025-03-05 23:59:59")),
        (16, 3, REGISTER, None, None, SUCCESS, at("2025-03-06 00:00:00")),
    ],
    "topics": [
        (1, 1, "t1", at("2025-02-28 23:59:59")),
        (2, 2, "t2", at("2025-03-01 10:00:00")),
        (4, 1, "t4", at("2025-03-03 15:00:00")),
        (5, 1, "t5", at("2025-03-05 09:00:00")),
        (6, 1, "t6", None),
    ],
    "messages": [
        (1, None, 1, "m1", at("2025-03-01 11:00:00")),
        (2, 1, 2, "m2", at("2025-03-01 11:01:00")),
        (4, None, 2, "m4", at("2025-03-05 23:59:59")),
    ],
}

# Expected daily report for FORUM_TABLES from 1 to 5 March.
EXPECTED_MARCH_REPORT = [
    (date(2025, 3, 1), 1, 3, 1, 2, 0, 33.33333333333333, 200.0),
    (date(2025, 3, 2), 0, 0, 0, 0, 2, 0.0, 0.0),
    (date(2025, 3, 4), 0, 0, 0, -1, 2, 0.0, -50.0),
    (date(2025, 3, 5), 0, 1, 1, 1, 3, 100.0, 33.33333333333333),
]

NOON = at("2025-04-01 12:00:00")

# Each step pairs a request (ip, user_name, action, topic_ref) with its expected log row (action, user_id, reason, entity_id).
SCENARIO_STEPS = [
    (("A", "ann", "registration", None), ("first_visit", None, None, None)),
    (("A", "ann", "login", None), ("login", None, "no_user", None)),
    (("A", None, "view_topic", None), ("view_topic", None, "empty_forum", None)),
    (("A", "ann", "registration", None), ("registration", 1, None, None)),
    (("A", "ÁNN", "login", None), ("login", 1, "already_logged_in", None)),
    (("A", "ann", "create_topic", None), ("create_topic", 1, None, 1)),
    (("B", None, "write_message", 6), ("first_visit", None, None, None)),
    (("B", None, "write_message", 6), ("write_message", None, None, 1)),
    (("B", "bob", "registration", None), ("registration", 2, None, None)),
    (("B", "bob", "delete_topic", 6), ("delete_topic", 2, "not_owner", None)),
    (("A", "ann", "logout", None), ("logout", 1, None, None)),
    (("A", "ann", "logout", None), ("logout", 1, "logged_out", None)),
    (("A", "ann", "create_topic", None), ("create_topic", 1, "logged_out", None)),
    (("A", "ann", "write_message", 6), ("write_message", 1, None, 2)),
    (
        ("A", "ann", "registration", None),
        ("registration", 1, "already_registered", None),
    ),
    (("A", "ann", "delete_topic", 6), ("delete_topic", 1, "logged_out", None)),
    (("A", "ann", "login", None), ("login", 1, None, None)),
    (("B", "bob", "view_topic", None), ("view_topic", 2, None, None)),
    (("A", "ann", "delete_topic", 6), ("delete_topic", 1, None, 1)),
    (("A", "ann", "delete_topic", 6), ("delete_topic", 1, "topic_deleted", None)),
    (("B", "bob", "write_message", 6), ("write_message", 2, "topic_deleted", None)),
    (("B", "bob", "first_visit", None), ("first_visit", 2, None, None)),
]
SCENARIO_REQUESTS = [
    (seq, NOON, *request, f"text {seq}")
    for seq, (request, _) in enumerate(SCENARIO_STEPS, start=1)
]
