"""Check that streaming results match batch SQL across micro-batches, restarts and mid-batch crashes."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from forumlake.plans.exchange import copy_forum
from forumlake.plans.feed import QUARANTINED_DELIVERIES
from forumlake.plans.lifecycle import shallow_clone_dataset, init_dataset
from forumlake.plans.load import QUARANTINED_REQUESTS
from forumlake.schema import (
    ACTION_TYPE,
    ACTIVITY_LOG,
    LOG_FEED,
    LOOKUP_SEEDS,
    MESSAGES,
    REQUESTS,
    TOPICS,
    USERS,
)
from forumlake.sources.dataset import Transaction, Dataset
from forumlake.sources.tables import open_forum
from forumlake.streaming import (
    expected_sql,
    feed,
    load,
    monitors,
    queries,
    replies,
    visits,
)
from forumlake.streaming.batches import (
    INTERVAL_SETTING,
    publish_micro_batches,
    stream_table,
)
from tests.golden import NOON, SCENARIO_REQUESTS
from tests.one_by_one import load_sequentially
from tests.support import (
    ERROR,
    LOGIN,
    LOGOUT,
    SUCCESS,
    assert_matches_sql,
    find_plan_nodes,
    collect_sorted_rows,
    read_stored_rows,
    write_rows,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Run a job after writing each batch. The second batch crashes once before publishing and once just after."""
    original_publish = Transaction.publish

    def make_failing_publish(step):
        def run_and_crash(transaction):
            step(transaction)
            raise InterruptedError("crash")

        return run_and_crash

    def run_batches(job, batches):
        for batch_index, rows_per_table in enumerate(zip(*batches.values())):
            for table, rows in zip(batches, rows_per_table):
                write_rows(
                    tmp_path / table.name / f"{batch_index}.parquet", table, rows
                )
            streams = [
                stream_table(spark, str(tmp_path / table.name), table)
                for table in batches
            ]
            for step in (
                (Transaction.flush, original_publish) if batch_index == 1 else ()
            ):
                with monkeypatch.context() as patched, pytest.raises(
                    StreamingQueryException, match="crash"
                ):
                    patched.setattr(Transaction, "publish", make_failing_publish(step))
                    job(*streams)
            result = job(*streams)
        return result

    return run_batches


def make_shuffled_batches(folder, *tables):
    batches = {}
    for table in tables:
        rows = read_stored_rows(folder, table)
        random.Random(2).shuffle(rows)
        batches[table] = [rows[start::3] for start in range(3)]
    return batches


@pytest.mark.parametrize(
    "job, table, sql",
    [
        pytest.param(
            monitors.track_daily_report,
            ACTIVITY_LOG,
            expected_sql.STREAM_DAILY_REPORT,
            id="report",
        ),
        pytest.param(
            monitors.track_first_visits,
            REQUESTS,
            expected_sql.STREAM_FIRST_VISITS,
            id="first_visits",
        ),
        pytest.param(
            monitors.track_login_states,
            ACTIVITY_LOG,
            expected_sql.STREAM_LOGIN_STATE,
            id="login_states",
        ),
    ],
)
def test_aggregates_do_not_depend_on_arrival_order(
    spark, awkward, deliver, output, job, table, sql
):
    result = deliver(
        lambda stream: job(stream, open_forum(spark, awkward), output),
        make_shuffled_batches(awkward, table),
    )
    assert_matches_sql(result, awkward, sql)


def test_sessionization_merges_late_requests_and_deduplicates(awkward, deliver, output):
    result = deliver(
        lambda stream: visits.track_visits(stream, output),
        make_shuffled_batches(awkward, REQUESTS),
    )
    assert_matches_sql(result, awkward, expected_sql.STREAM_VISITOR_SESSIONS)


def test_late_rows_retract_alert(spark, tables, deliver, output):
    def make_login_rows(count, status, minute):
        return [
            (id_, None, LOGIN, None, None, status, NOON + timedelta(minutes=minute))
            for id_ in range(count)
        ]

    forum = open_forum(spark, tables())
    batches = {
        ACTIVITY_LOG: [
            make_login_rows(5, ERROR, 0),
            make_login_rows(15, SUCCESS, 14),
            make_login_rows(1, SUCCESS, 15),
        ]
    }
    alerts_df = deliver(
        lambda stream: monitors.track_error_alerts(stream, forum, output), batches
    )
    assert collect_sorted_rows(alerts_df) == [
        (NOON - timedelta(minutes=45), 20, 5, 0.25)
    ]


def test_stream_with_trigger_interval_processes_files_until_stopped(
    spark, tables, settings, tmp_path, output
):
    settings({INTERVAL_SETTING: "200 milliseconds"})
    (tmp_path / "inbox").mkdir()
    stream = stream_table(spark, str(tmp_path / "inbox"), ACTIVITY_LOG)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            monitors.track_login_states, stream, open_forum(spark, tables()), output
        )
        deadline = time.monotonic() + 120
        for id_, action in enumerate((LOGIN, LOGOUT), start=1):
            write_rows(
                tmp_path / "draft",
                ACTIVITY_LOG,
                [(id_, 7, action, None, None, SUCCESS, NOON)],
            )
            (tmp_path / "draft").rename(tmp_path / "inbox" / f"{id_}.parquet")
            while (
                Dataset.open_or_new(spark, output).version < id_
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert collect_sorted_rows(future.result()) == [(7, False, 2, NOON, 2)]


def test_upsert_keeps_latest_delivery_regardless_of_arrival_order(
    spark, awkward, deliver, output
):
    forum = open_forum(spark, awkward)
    result = deliver(
        lambda stream: feed.upsert_feed(stream, forum, output),
        make_shuffled_batches(awkward, LOG_FEED),
    )
    assert_matches_sql(result, awkward, expected_sql.STREAM_FEED_UPSERT)
    quarantined_rows = collect_sorted_rows(
        Dataset.open(spark, output).read(QUARANTINED_DELIVERIES)
    )
    assert len(quarantined_rows) == len(set(quarantined_rows)) > 0


def test_late_original_deliveries_are_routed_to_side_table_exactly_once(
    spark, awkward, deliver, output
):
    rows = sorted(read_stored_rows(awkward, LOG_FEED), key=itemgetter(0))
    batches = {LOG_FEED: [rows[:90], rows[90:200], rows[200:]]}
    result = deliver(lambda stream: feed.route_late_deliveries(stream, output), batches)
    assert_matches_sql(result, awkward, expected_sql.STREAM_LATE_DELIVERIES)
    late_df = Dataset.open(spark, output).read(feed.LATE_DELIVERIES)
    assert late_df.count() == sum(row.late for row in result.collect()) > 0


def test_messages_are_buffered_only_until_their_topic_arrives(
    spark, awkward, deliver, output
):
    batches = make_shuffled_batches(awkward, TOPICS, MESSAGES)
    result = deliver(
        lambda topics, messages: replies.match_early_replies(topics, messages, output),
        batches,
    )
    assert_matches_sql(result, awkward, expected_sql.STREAM_EARLY_REPLIES)
    pending_topic_ids = {
        row.topic_id
        for row in Dataset.open(spark, output)
        .read(replies.PENDING_MESSAGES_TABLE)
        .collect()
    }
    assert pending_topic_ids and pending_topic_ids.isdisjoint(
        row[0] for row in read_stored_rows(awkward, TOPICS)
    )


def test_streaming_load_maintains_state_and_cascades_deletes_across_batches(
    spark, deliver, output
):
    malformed = (0, NOON, "A", None, "dance", None, None)
    out_of_order = (-1, NOON, "C", None, "login", None, None)
    valid_requests = [
        (23, NOON, "B", "BOB", "create_topic", None, "stays"),
        (24, NOON, "A", None, "write_message", 23, "too"),
    ]
    batches = [
        [malformed, *SCENARIO_REQUESTS[:8]],
        [*SCENARIO_REQUESTS[8:15], SCENARIO_REQUESTS[3], malformed],
        [*SCENARIO_REQUESTS[:2], out_of_order],
        [*SCENARIO_REQUESTS[15:], *valid_requests, out_of_order],
    ]
    init_dataset(spark, output)
    log_df = deliver(
        lambda stream: load.load_stream(stream, output), {REQUESTS: batches}
    )
    dataset = Dataset.open(spark, output)
    actual = [
        collect_sorted_rows(log_df),
        *[
            collect_sorted_rows(dataset.read(table))
            for table in (USERS, TOPICS, MESSAGES)
        ],
    ]
    assert actual == list(
        load_sequentially(SCENARIO_REQUESTS + valid_requests, LOOKUP_SEEDS[ACTION_TYPE])
    )
    assert collect_sorted_rows(dataset.read(QUARANTINED_REQUESTS)) == [
        (*out_of_order, "out_of_order"),
        (*malformed, "unknown_action"),
    ]


def test_batch_scans_state_tables_once_despite_nulls_and_duplicates(
    spark, plans, tmp_path, output
):
    # Synthetic requests created for this test.
    edge_case_requests = [
        (23, NOON, "A", None, "registration", None, None),
        (24, NOON, "A", "", "registration", None, None),
        (25, NOON, "B", "BOB", "delete_topic", None, None),
        (26, NOON, "C", None, "write_message", 6, None),
    ]
    init_dataset(spark, output)
    for batch_index, batch in enumerate(
        [[], SCENARIO_REQUESTS[:8], [*SCENARIO_REQUESTS[8:], *edge_case_requests] * 2]
    ):
        plans.clear()
        write_rows(tmp_path / "inbox" / f"{batch_index}.parquet", REQUESTS, batch)
        log_df = load.load_stream(
            stream_table(spark, str(tmp_path / "inbox"), REQUESTS), output
        )
    for state_table in (
        load.KNOWN_ADDRESSES,
        load.ACCOUNTS.table,
        load.LIVE_TOPICS.table,
    ):
        assert (
            len(find_plan_nodes(plans, "FileScan", f"/{state_table.name}/write-")) == 1
        )
    assert (
        collect_sorted_rows(log_df)
        == load_sequentially(
            SCENARIO_REQUESTS + edge_case_requests, LOOKUP_SEEDS[ACTION_TYPE]
        )[0]
    )


def test_micro_batches_are_compacted_into_few_directories(spark, tmp_path, output):
    rows = [
        (id_, None, LOGIN, None, None, SUCCESS, NOON + timedelta(id_ % 2))
        for id_ in range(20)
    ]
    for row in rows:
        write_rows(tmp_path / "inbox" / f"{row[0]}.parquet", ACTIVITY_LOG, [row])
    stream = stream_table(spark, str(tmp_path / "inbox"), ACTIVITY_LOG, batch_bytes=1)
    dataset = publish_micro_batches(
        stream,
        output,
        "copy",
        lambda transaction, batch_df: transaction.append(ACTIVITY_LOG, batch_df),
        growing=[ACTIVITY_LOG],
    )
    assert dataset.version == 20 and len(dataset.paths(ACTIVITY_LOG)) <= 8
    assert collect_sorted_rows(dataset.read(ACTIVITY_LOG)) == rows


def test_streams_read_copied_and_shallow_cloned_datasets(spark, awkward, tmp_path):
    copy_root = copy_forum(open_forum(spark, awkward), str(tmp_path / "a, copy")).root
    assert_matches_sql(
        queries.stream_daily_report(spark, copy_root),
        awkward,
        expected_sql.STREAM_DAILY_REPORT,
    )
    clone_root = shallow_clone_dataset(spark, awkward, str(tmp_path / "adopted")).root
    assert_matches_sql(
        queries.stream_early_replies(spark, clone_root),
        awkward,
        expected_sql.STREAM_EARLY_REPLIES,
    )
