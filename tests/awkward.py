"""Small random tables with low-cardinality values, so that ties, boundary cases and collisions are common.

All names, IP addresses and texts are synthetic, and the invalid values are intentional.
"""

import random
from datetime import timedelta

from forumlake.schema import ACTION_TYPE, LOOKUP_SEEDS
from tests.support import at

ACTIONS = [*LOOKUP_SEEDS[ACTION_TYPE], "add_reaction"]
NAMES = [
    "ann",
    "ANN",
    "Ánn",
    "ann ",
    "bob",
    "Böb",
    "cyd",
    "Ёжик",
    "ежик",
    "",
    "dee",
    "ΟΔΟΣ",
    "x" * 255,
    "x" * 256,
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    "\\N",
    '"',
    '""',
    'say "hi", twice',
    "back\\slash\\",
    "\\\\n and \\n",
    "one\r\ntwo\nthree\rfour",
    " padded\t",
    "#comment",
    "\ufeffmark \0 \u2028 \x85",
    "🙂" * 255,
]
# Offsets at and just past the time thresholds that the jobs use.
TIME_DELTAS_SECONDS = [
    0,
    0,
    0,
    1,
    59,
    60,
    120,
    121,
    1_800,
    1_801,
    3_600,
    3_601,
    86_399,
    86_400,
    86_401,
    604_800,
    604_801,
]
# Period and year boundaries, and daylight saving time transitions in New York.
LOG_TIMESTAMPS = [
    "2024-09-30 23:59:59",
    "2024-11-03 01:30:00",
    "2024-12-31 23:30:00",
    "2025-01-31 23:59:59",
    "2025-03-09 01:30:00",
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp(*base_times):
        return at(choice(base_times or LOG_TIMESTAMPS)) + timedelta(
            seconds=choice(TIME_DELTAS_SECONDS)
        )

    def maybe_null(value, null_rate=0.15):
        return None if rng.random() < null_rate else value

    def sample_ids(count):
        return [2**33 + value for value in rng.sample(range(count * 3), count)]

    def random_user_id():
        return choice([1, 1, 1, 2, 3, rng.randrange(-2, 24)])

    def random_topic_id():
        return choice([1, rng.randrange(1, 30)])

    def random_text():
        return choice(EDGE_CASE_TEXTS)

    actions_by_id = dict(zip(rng.sample(range(1, 12), len(ACTIONS)), ACTIONS))
    log = [
        (
            id_,
            maybe_null(random_user_id()),
            choice([*actions_by_id, 99]),
            maybe_null(choice([4, 5, 6, 99]), 0.4),
            maybe_null(random_topic_id()),
            status,
            random_timestamp(),
        )
        for id_ in sample_ids(900)
        for status in [choice([7] * 12 + [3] * 6 + [1, 99])]
    ]
    log += [(2**34 + i, *choice(log)[1:]) for i in range(40)]
    return {
        "action_type": list(actions_by_id.items()),
        "entity_type": [(5, "topic"), (4, "message"), (6, "attachment")],
        "status_type": [(7, "success"), (3, "error"), (1, "timeout")],
        "activity_log": log,
        "forum_users": list(
            enumerate(
                ["Cyd", "CYD", "dee ", *[f"user {i}" for i in range(17)]], start=-1
            )
        ),
        "topics": [
            (
                id_,
                choice([1, 2, 3, 4, 40]),
                random_text(),
                maybe_null(random_timestamp()),
            )
            for id_ in range(1, 36)
            if id_ % 5
        ],
        "messages": [
            (
                id_,
                maybe_null(choice([1, 1, 2, 3, 5, 40])),
                random_topic_id(),
                choice(["same", "same", "Same", random_text()]),
                maybe_null(random_timestamp()),
            )
            for id_ in range(10, 400)
        ],
        "requests": generate_edge_case_requests(rng, 500),
        "log_feed": [
            (
                delivery_no,
                random_timestamp("2025-03-09 02:00:00", "2025-02-01 01:59:59"),
                maybe_null(log_row[0] + choice([0, 0, 10**6]), 0.05),
                log_row[1],
                maybe_null(
                    choice(
                        [actions_by_id.get(log_row[2], "poll")] * 9
                        + ["LOGIN", "Pöll", " login", "y" * 256]
                    ),
                    0.05,
                ),
                choice(
                    [{5: "topic", 4: "message"}.get(log_row[3])] * 9
                    + ["Topic", "badge"]
                ),
                log_row[4],
                maybe_null(
                    choice(["success"] * 9 + ["error", "ERROR", "denied"]), 0.05
                ),
                maybe_null(
                    choice(
                        [
                            log_row[6],
                            random_timestamp(),
                            random_timestamp("2025-03-20 12:00:00"),
                        ]
                    ),
                    0.05,
                ),
            )
            for delivery_no in sample_ids(300)
            for log_row in [choice(log[:120])]
        ],
        "staged_rows": [
            (
                row_no,
                choice(
                    ["forum_users", "topics", "messages"] * 5
                    + ["Topics", "activity_log"]
                ),
                maybe_null(rng.randrange(45)),
                maybe_null(rng.randrange(70)),
                maybe_null(rng.randrange(380, 450)),
                maybe_null(
                    choice([*NAMES, random_text(), "я" * 32_767 + choice(["a", "я"])]),
                    0.05,
                ),
                choice(
                    [None, "DEFAULT", "2025-03-09 02:30:00"] * 9
                    + [
                        "",
                        "default",
                        "2025-02-29 10:00:00",
                        "2025-3-1 10:00:00",
                        "2025-03-01 24:00:00",
                    ]
                    + [
                        "0000-00-00 00:00:00",
                        "2025-03-01 10:00:00\n",
                        "2025-03-01T10:00:00",
                        "2025-03-01 23:59:60",
                    ]
                ),
            )
            for row_no in sample_ids(400)
        ],
        "delete_orders": [
            (
                rng.randrange(20),
                maybe_null(rng.randrange(2, 24), 0.3),
                maybe_null(random_topic_id(), 0.6),
                random_timestamp(),
            )
            for _ in range(36)
        ]
        * 2,
        "report_orders": [
            (order_no, start, end)
            for order_no, (start, end) in enumerate(
                [
                    ("2024-10-01", "2025-01-31"),
                    ("2024-11-4", "2025-1-1"),
                    ("0001-01-01", "9999-12-30"),
                    ("2025-01-01", "2025-01-01"),
                    ("2025-02-01", "2024-10-01"),
                    ("2020-01-01", "2020-02-29"),
                    ("2024-10-01", "2025-02-29"),
                    ("2024-10-01\n", "2025-01-31"),
                    (" 2024-10-01", "2025-01-31"),
                    ("2024-10", "2025"),
                    (None, ""),
                ]
            )
        ],
    }


def generate_edge_case_requests(rng, count):
    """Generate shuffled requests with duplicates. Most topic references point to a recent ``create_topic`` request."""
    choice = rng.choice
    requests, create_seqs = [], [0]
    for seq in sorted(rng.sample(range(-count, count * 3), count)):
        action = choice(
            [
                *ACTIONS,
                "login",
                "create_topic",
                "delete_topic",
                "write_message",
                "LOGIN",
            ]
        )
        base_time = at(choice(["2025-04-01 00:00:00", "2025-04-15 23:59:30"]))
        time = base_time + timedelta(
            seconds=choice([0, 1, 59, choice(TIME_DELTAS_SECONDS)])
        )
        ip = choice(
            [
                "10.0.0.1",
                "10.0.0.1",
                "10.0.0.1",
                "",
                f"10.1.0.{rng.randrange(count // 10)}",
            ]
        )
        user_name = choice([None, "ann", "bob", choice(NAMES)])
        topic_ref = choice(
            [
                None,
                seq,
                seq + 3,
                choice(create_seqs),
                *create_seqs[-3:],
                create_seqs[-1],
            ]
        )
        text = choice([None, "🙂" * 256, "я" * 32_768, *EDGE_CASE_TEXTS])
        requests.append((seq, time, ip, user_name, action, topic_ref, text))
        if action == "create_topic":
            create_seqs.append(seq)
    requests += rng.choices(requests, k=count // 10)
    rng.shuffle(requests)
    return requests
