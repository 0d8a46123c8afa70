"""Evaluate the models on held-out data and check for data leakage past their cutoff dates."""

import random
import shutil
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest

from forumlake.models import queries
from forumlake.operators.expected_sql import named_log
from tests.support import (
    CREATE,
    DELETE,
    ERROR,
    SUCCESS,
    VIEW,
    WRITE,
    assert_matches_sql,
    at,
    count_broadcasts,
    connect_duckdb,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def large(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture
def cut_short(tmp_path):
    """Return a function that copies the topics and lookup tables plus one table filtered by a SQL condition."""

    def copy_filtered(folder, table, condition):
        for name in ("topics", "action_type", "status_type"):
            shutil.copyfile(f"{folder}/{name}.parquet", tmp_path / f"{name}.parquet")
        connect_duckdb(folder).execute(
            f"COPY (FROM {table} WHERE {condition} ORDER BY hash(id)) TO '{tmp_path}/{table}.parquet'"
        )
        return str(tmp_path)

    return copy_filtered


def area_under_roc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def run_and_validate_churn(spark, folder):
    rows = collect_sorted_rows(queries.churn_prediction(spark, folder))
    reference_sql = """
        SELECT user_id, DATE '2025-02-01' - max(time::DATE) FILTER (time < '2025-02-01') AS idle,
               max(time) < '2025-02-01'
        FROM activity_log WHERE user_id IS NOT NULL AND time >= '2024-12-07' AND time < '2025-03-01'
        GROUP BY user_id HAVING idle IS NOT NULL ORDER BY user_id"""
    assert [row[:3] for row in rows] == connect_duckdb(folder).execute(
        reference_sql
    ).fetchall()
    return rows


def test_churn_beats_idle_days_and_base_rate_baselines(spark, large, cut_short):
    users, idle_days, churned, probabilities = map(
        np.array, zip(*run_and_validate_churn(spark, large))
    )
    assert area_under_roc(churned, probabilities) >= area_under_roc(churned, idle_days)
    assert np.mean((probabilities - churned) ** 2) < churned.var()
    truncated_df = queries.churn_prediction(
        spark, cut_short(large, "activity_log", "time < '2025-02-01'")
    )
    assert collect_sorted_rows(truncated_df, "user_id", "churn_probability") == list(
        zip(users, probabilities)
    )


@pytest.mark.parametrize(
    "query", [queries.churn_prediction, queries.daily_message_forecast]
)
def test_oldest_rows_affect_predictions(spark, data_dir, cut_short, query):
    folder = str(data_dir / "sf0.01")
    recent_folder = cut_short(folder, "activity_log", "time >= '2024-09-20'")
    full_rows = collect_sorted_rows(query(spark, folder))
    recent_rows = collect_sorted_rows(query(spark, recent_folder))
    assert [row[:-1] for row in full_rows] == [row[:-1] for row in recent_rows]
    assert [row[-1] for row in full_rows] != pytest.approx(
        [row[-1] for row in recent_rows], abs=1e-3
    )


def run_and_validate_deletions(spark, folder):
    rows = collect_sorted_rows(queries.topic_deletion_prediction(spark, folder))
    reference_sql = """
        WITH done AS (
            SELECT l.*, title FROM activity_log l JOIN action_type a ON a.id = action_id
            WHERE entity_id IS NOT NULL AND status_type_id = (SELECT id FROM status_type WHERE name = 'success')),
        made AS (
            FROM done WHERE title = 'create_topic'
            QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY time, id) = 1)
        SELECT entity_id, user_id, time, EXISTS (
            FROM done d
            WHERE d.title = 'delete_topic' AND d.entity_id = m.entity_id AND d.time <= m.time + INTERVAL 7 DAY)
        FROM made m WHERE time::DATE BETWEEN '2025-02-01' AND '2025-02-21' ORDER BY entity_id"""
    assert [row[:4] for row in rows] == connect_duckdb(folder).execute(
        reference_sql
    ).fetchall()
    return rows


def test_churn_handles_edge_case_rows(spark, awkward):
    rows = run_and_validate_churn(spark, awkward)
    assert rows and all(0 <= row[-1] <= 1 for row in rows)


def test_deletion_prediction_without_training_data(spark, tables):
    events = [
        (None, CREATE, 1, SUCCESS, "2025-02-01 00:00:00"),
        (5, CREATE, 1, SUCCESS, "2025-02-01 00:00:00"),
        (5, DELETE, 1, SUCCESS, "2025-02-08 00:00:00"),
        (5, CREATE, 2, SUCCESS, "2025-02-21 23:59:59"),
        (5, DELETE, 2, ERROR, "2025-02-22 00:00:00"),
        (5, DELETE, 2, SUCCESS, "2025-03-01 00:00:00"),
        (5, CREATE, 3, SUCCESS, "2025-01-31 23:59:59"),
        (5, CREATE, 3, SUCCESS, "2025-02-02 00:00:00"),
        (5, CREATE, None, SUCCESS, "2025-02-02 00:00:00"),
    ]
    log = [
        (id_, user, action, None, topic, status, at(time))
        for id_, (user, action, topic, status, time) in enumerate(events)
    ]
    assert run_and_validate_deletions(spark, tables(activity_log=log)) == [
        (1, None, at("2025-02-01 00:00:00"), True, 0.5),
        (2, 5, at("2025-02-21 23:59:59"), False, 0.5),
    ]


def test_deletion_prediction_does_not_leak_future_data(spark, large, cut_short):
    rows = run_and_validate_deletions(spark, large)
    assert area_under_roc([row[3] for row in rows], [row[4] for row in rows]) >= 0.65
    truncated_df = queries.topic_deletion_prediction(
        spark, cut_short(large, "activity_log", "time < '2025-02-03'")
    )
    expected = [(row[0], row[4]) for row in rows if row[2] < at("2025-02-03")]
    assert (
        collect_sorted_rows(truncated_df, "topic_id", "delete_probability") == expected
    )


def test_forecast_beats_flat_baseline(spark, large, cut_short):
    days, actual, baseline, forecast = map(
        np.array,
        zip(*collect_sorted_rows(queries.daily_message_forecast(spark, large))),
    )
    assert list(days) == [date(2025, 2, 15) + timedelta(offset) for offset in range(14)]
    assert np.abs(forecast - actual).mean() <= 0.85 * np.abs(baseline - actual).mean()
    truncated_df = queries.daily_message_forecast(
        spark, cut_short(large, "activity_log", "time < '2025-02-15'")
    )
    assert collect_sorted_rows(truncated_df) == list(
        zip(days, [0] * 14, baseline, forecast)
    )


def test_forecast_preserves_weekly_seasonality_despite_outage(spark, tables):
    days = [
        at("2025-02-15 12:00:00") + timedelta(offset)
        for offset in range(-56, 14)
        if offset != -3
    ]
    times = [day for day in days for _ in range(2 if day.weekday() >= 5 else 9)]
    log = [
        (id_, None, WRITE, None, None, SUCCESS, time) for id_, time in enumerate(times)
    ]
    for _, actual, baseline, forecast in collect_sorted_rows(
        queries.daily_message_forecast(spark, tables(activity_log=log))
    ):
        assert (baseline, forecast) == pytest.approx(((4 * 49 - 9) / 28, actual))


def get_recommendations_and_history(spark, folder):
    """Validate and return each author's recommendations, along with the topics they already posted in."""
    history_sql = """
        SELECT user_id, list(DISTINCT topic_id) FROM messages
        WHERE user_id IS NOT NULL AND created_time < '2025-02-15' AND topic_id IN (SELECT id FROM topics)
        GROUP BY user_id"""
    history = {
        user: set(topics)
        for user, topics in connect_duckdb(folder).execute(history_sql).fetchall()
    }
    known_topics = set().union(*history.values())
    recommendations = defaultdict(list)
    for user, *entry in collect_sorted_rows(
        queries.topic_recommendations(spark, folder)
    ):
        recommendations[user].append(entry)
    assert recommendations.keys() <= history.keys()
    for user, seen_topics in history.items():
        assert [position for position, _, _ in recommendations[user]] == list(
            range(1, min(10, len(known_topics) - len(seen_topics)) + 1)
        )
        assert len(
            {topic for _, topic, _ in recommendations[user]}
            & known_topics - seen_topics
        ) == len(recommendations[user])
        assert recommendations[user] == sorted(
            recommendations[user], key=lambda entry: -entry[2]
        )
    return recommendations, history


def test_recommendations_beat_popularity_baseline(spark, large):
    recommendations, history = get_recommendations_and_history(spark, large)
    held_out_sql = (
        "SELECT user_id, topic_id FROM messages WHERE created_time >= '2025-02-15'"
    )
    held_out_pairs = set(connect_duckdb(large).execute(held_out_sql).fetchall())
    author_counts = Counter(topic for topics in history.values() for topic in topics)
    popular_topics = sorted(
        author_counts, key=lambda topic: (-author_counts[topic], topic)
    )
    baseline_pairs = {
        (user, topic)
        for user, seen_topics in history.items()
        for topic in islice(
            (candidate for candidate in popular_topics if candidate not in seen_topics),
            10,
        )
    }
    model_pairs = {
        (user, topic)
        for user, entries in recommendations.items()
        for _, topic, _ in entries
    }
    assert len(model_pairs & held_out_pairs) > 1.5 * len(
        baseline_pairs & held_out_pairs
    )


def test_recommendations_ignore_future_messages_and_fill_top_n_for_prolific_authors(
    spark, awkward, cut_short
):
    recommendations, _ = get_recommendations_and_history(spark, awkward)
    truncated_df = queries.topic_recommendations(
        spark, cut_short(awkward, "messages", "created_time < '2025-02-15'")
    )
    assert collect_sorted_rows(truncated_df) == [
        (user, *entry)
        for user in sorted(recommendations)
        for entry in recommendations[user]
    ]


def test_recommendations_do_not_broadcast_users_or_topics(spark, tables):
    interactions = [
        (user, (user + offset) % 4) for user in range(8) for offset in (0, 1)
    ]
    messages = [
        (id_, *pair, "", at("2025-02-01 12:00:00"))
        for id_, pair in enumerate(interactions)
    ]
    folder = tables(
        topics=[(topic, 0, "", None) for topic in range(4)], messages=messages
    )
    actual = []

    def collect_recommendations():
        actual.extend(
            collect_sorted_rows(
                queries.topic_recommendations(spark, folder), "user_id", "topic_id"
            )
        )

    assert count_broadcasts(spark, collect_recommendations) == 0
    assert actual == [
        (user, topic)
        for user in range(8)
        for topic in range(4)
        if (user, topic) not in interactions
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_are_compact_and_converged(spark, data_dir, scale):
    rows = np.array(
        collect_sorted_rows(queries.user_segments(spark, str(data_dir / scale)))
    )
    features = np.log1p(rows[:, 1:6])
    segments = rows[:, 6]
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.45 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_segment_feature_counts_match_sql(spark, awkward):
    counts_sql = f"""
        WITH {named_log}
        SELECT user_id, count(*) FILTER (status = 'success' AND action = 'view_topic') AS views,
               count(*) FILTER (status = 'success' AND action = 'write_message') AS messages,
               count(*) FILTER (status = 'success' AND action = 'create_topic') AS topics,
               count(*) FILTER (status = 'error') AS errors, count(DISTINCT day) AS active_days
        FROM named_log WHERE user_id IS NOT NULL GROUP BY user_id"""
    assert_matches_sql(
        queries.user_segments(spark, awkward).drop("segment"), awkward, counts_sql
    )


def test_fewer_distinct_users_than_segments(spark, tables):
    log = [(id_, id_, VIEW, None, None, SUCCESS, at("2025-01-01")) for id_ in range(3)]
    segments_df = queries.user_segments(spark, tables(activity_log=log))
    assert collect_sorted_rows(segments_df) == [
        (id_, 1, 0, 0, 0, 1, 0) for id_ in range(3)
    ]


def test_flags_bots_but_not_highly_active_humans(spark, tables):
    rng = random.Random(8)

    def generate_human_events(num_sessions):
        for _ in range(num_sessions):
            second = rng.randrange(90) * 86_400 + rng.randrange(8 * 3_600, 23 * 3_600)
            for _ in range(rng.randint(2, 8)):
                second += int(rng.lognormvariate(4, 1))
                yield second, rng.choice([VIEW, VIEW, WRITE])

    timelines = {user: generate_human_events(2 + user % 5) for user in range(10, 70)}
    timelines[1] = generate_human_events(200)
    timelines[2] = [(i * 600, VIEW) for i in range(700)]
    timelines[3] = [
        (rng.randrange(20 * 86_400), rng.choice([VIEW, WRITE])) for _ in range(900)
    ]
    timelines[4] = [(i // 3, WRITE) for i in range(600)]
    events = [
        (user, *event) for user, timeline in timelines.items() for event in timeline
    ]
    log = [
        (
            id_,
            user,
            action,
            None,
            None,
            SUCCESS,
            at("2025-01-01") + timedelta(seconds=second),
        )
        for id_, (user, second, action) in enumerate(events)
    ]
    flagged_df = queries.automated_account_detection(
        spark, tables(activity_log=log)
    ).filter("automated")
    assert collect_sorted_rows(flagged_df, "user_id") == [(2,), (3,), (4,)]


def test_flags_only_the_known_bot_in_activity_log(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    flagged_df = queries.automated_account_detection(spark, folder).filter("automated")
    assert (
        collect_sorted_rows(flagged_df, "user_id")
        == connect_duckdb(folder)
        .execute("SELECT mode(user_id) FROM activity_log")
        .fetchall()
    )


def test_classifies_script_kinds_on_held_out_accounts(spark, large):
    accounts = queries.script_kind_classification(spark, large).collect()
    events_sql = (
        "SELECT user_id FROM activity_log UNION ALL SELECT user_id FROM gateway_log"
    )
    event_counts = connect_duckdb(large).execute(
        f"SELECT user_id, count(*) FROM ({events_sql}) WHERE user_id IS NOT NULL GROUP BY ALL"
    )
    assert sorted(row[:2] for row in accounts) == sorted(event_counts.fetchall())
    labeled_rows = [row for row in accounts if row.held_out and row.verdict]
    assert (
        np.mean(
            [row.predicted == "human" for row in labeled_rows if row.verdict == "human"]
        )
        > 0.97
    )
    assert (
        np.mean(
            [
                row.predicted == row.verdict
                for row in labeled_rows
                if row.verdict != "human"
            ]
        )
        > 0.7
    )
    is_script, probabilities = zip(
        *[(row.verdict != "human", row.script_probability) for row in labeled_rows]
    )
    assert area_under_roc(is_script, probabilities) > 0.9


@pytest.mark.parametrize(
    "verdict, predicted", [(None, ("human", 0.0)), ("poller", ("poller", 1.0))]
)
def test_script_classification_with_at_most_one_labeled_class(
    spark, tables, verdict, predicted
):
    time = at("2025-01-01")
    folder = tables(
        gateway_log=[(user, time, user or None, 99, SUCCESS) for user in range(9)],
        account_reviews=[
            (id_, id_ % 20, time, verdict if id_ < 20 else None) for id_ in range(40)
        ],
    )
    accounts_df = queries.script_kind_classification(spark, folder)
    assert (
        collect_sorted_rows(accounts_df, "predicted", "script_probability")
        == [predicted] * 8
    )
