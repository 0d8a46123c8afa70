import random
from pathlib import Path

import hypothesis
import pytest
from hypothesis import strategies
from pyspark.sql import DataFrameWriter

from forumlake.operators import queries as steps
from forumlake.operators.counters import derive_next_ids
from forumlake.plans import expected_sql, load, queries
from forumlake.plans.lifecycle import init_dataset, reset_dataset
from forumlake.plans.load import QUARANTINED_REQUESTS, ingest_requests
from forumlake.schema import (
    ACTION_TYPE,
    ACTIVITY_LOG,
    DATA_TABLES,
    LOOKUP_SEEDS,
    MESSAGES,
    REQUESTS,
    TOPICS,
    USERS,
)
from forumlake.sources.dataset import Dataset, read_parquet
from forumlake.sources.tables import open_forum, scan_table
from tests.awkward import generate_edge_case_requests
from tests.golden import NOON, SCENARIO_STEPS, SCENARIO_REQUESTS
from tests.one_by_one import load_sequentially
from tests.support import (
    CREATE,
    SUCCESS,
    TOPIC,
    assert_matches_sql,
    find_plan_nodes,
    collect_sorted_rows,
    write_rows,
)


@pytest.fixture
def story(spark, tables):
    return scan_table(spark, tables(requests=SCENARIO_REQUESTS), REQUESTS)


def get_next_ids(dataset):
    return [dataset.next_ids[table.name] for table in DATA_TABLES]


def test_golden_scenario_outcomes_on_first_and_second_load(spark, story, tmp_path):
    folder = init_dataset(spark, str(tmp_path)).root
    outcomes_df = ingest_requests(story, folder, "first").verdicts
    assert [
        row[1:]
        for row in collect_sorted_rows(
            outcomes_df, "id", "action", "user_id", "reason", "entity_id"
        )
    ] == [outcome for _, outcome in SCENARIO_STEPS]
    dataset = Dataset.open(spark, folder)
    assert collect_sorted_rows(dataset.read(ACTIVITY_LOG))[5] == (
        6,
        1,
        CREATE,
        TOPIC,
        1,
        SUCCESS,
        NOON,
    )
    assert dataset.read(TOPICS).isEmpty() and dataset.read(MESSAGES).isEmpty()
    assert get_next_ids(dataset) == [23, 3, 2, 3]

    second_outcomes = collect_sorted_rows(
        ingest_requests(story, folder, "second").verdicts,
        "id",
        "action",
        "user_id",
        "reason",
    )
    assert [row[0] for row in second_outcomes] == list(range(23, 45))
    assert (second_outcomes[0][1], second_outcomes[3][1:]) == (
        "first_visit",
        ("registration", None, "name_taken"),
    )
    assert collect_sorted_rows(Dataset.open(spark, folder).read(USERS)) == [
        (1, "ann"),
        (2, "bob"),
    ]


@hypothesis.settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[hypothesis.Phase.generate],
)
@hypothesis.given(seed=strategies.integers(0, 10**6))
def test_load_matches_sequential_reference_implementation(
    spark, tmp_path_factory, seed
):
    folder = tmp_path_factory.mktemp("load")
    requests = generate_edge_case_requests(random.Random(seed), 400)
    requests_df = read_parquet(
        spark, REQUESTS, [write_rows(folder / "requests.parquet", REQUESTS, requests)]
    )
    root = init_dataset(spark, str(folder / "dataset")).root
    result = ingest_requests(
        requests_df.repartition(1 + seed % 5), root, "random", verify=True
    )
    dataset = Dataset.open(spark, root)
    actual = [
        collect_sorted_rows(result.log_rows()),
        *[
            collect_sorted_rows(dataset.read(table))
            for table in (USERS, TOPICS, MESSAGES)
        ],
    ]
    assert actual == list(load_sequentially(requests, LOOKUP_SEEDS[ACTION_TYPE]))


def test_load_scans_requests_source_twice(
    spark, story, settings, tmp_path, monkeypatch
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    original_write = DataFrameWriter.parquet
    scans = []

    def record_scans_and_write(writer, *args):
        leaves = (
            writer._df._jdf.queryExecution().sparkPlan().collectLeaves().mkString("\n")
        )
        scans.extend(scan for scan in leaves.splitlines() if "requests.parquet" in scan)
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_scans_and_write)
    ingest_requests(story, init_dataset(spark, str(tmp_path)).root, "story")
    assert len(scans) == 2


def test_each_request_kind_is_partition_pruned_and_joined_to_accounts_once(
    spark, story, tiny_slices, plans, tmp_path
):
    result = ingest_requests(story, init_dataset(spark, str(tmp_path)).root, "story")
    join_plans = [
        plan for plan in plans if find_plan_nodes([plan], "Join [name_key", "LeftOuter")
    ]
    assert len(join_plans) == len(find_plan_nodes(join_plans, "FileScan", "kind#")) == 3
    assert (
        find_plan_nodes(join_plans, "FileScan", "kind#", "PartitionFilters: []") == []
    )
    assert (
        collect_sorted_rows(result.log_rows())
        == load_sequentially(SCENARIO_REQUESTS, LOOKUP_SEEDS[ACTION_TYPE])[0]
    )


def test_derive_next_ids_scans_log_once(spark, tables, plans):
    log_rows = [(4, None, CREATE, TOPIC, 9, SUCCESS, NOON)] * 2 + [
        (6, None, CREATE, None, None, SUCCESS, NOON)
    ]
    next_ids = derive_next_ids(
        open_forum(spark, tables(activity_log=log_rows)), DATA_TABLES
    )
    assert next_ids == {
        "activity_log": 7,
        "forum_users": 1,
        "topics": 10,
        "messages": 1,
    }
    assert len(find_plan_nodes(plans, "FileScan", "activity_log.parquet")) == 1


@pytest.mark.parametrize("length", [0, 1, 4, 11])
def test_load_handles_nulls_duplicates_and_missing_request_kinds(
    spark, tables, tiny_slices, tmp_path, length
):
    # Synthetic requests. The shorter batches omit some request kinds entirely.
    requests = [
        (1, NOON, "A", None, "create_topic", None, None),
        (2, NOON, "A", "ann", "registration", None, None),
        (3, NOON, "A", None, "view_topic", None, None),
        (4, NOON, "A", None, None, None, None),
        (5, NOON, "A", None, "registration", None, None),
        (6, NOON, "A", "", "registration", None, None),
        (7, NOON, "A", None, "login", None, None),
        (8, NOON, "A", "", "create_topic", None, ""),
        (9, NOON, "A", "", "write_message", None, "lost"),
        (10, NOON, "A", None, "write_message", 8, ""),
        (11, NOON, "A", "", "first_visit", 8, None),
    ][:length] * 2
    root = init_dataset(spark, str(tmp_path)).root
    result = ingest_requests(
        scan_table(spark, tables(requests=requests), REQUESTS), root, "odd"
    )
    dataset = Dataset.open(spark, root)
    actual = [
        collect_sorted_rows(result.log_rows()),
        *[
            collect_sorted_rows(dataset.read(table))
            for table in (USERS, TOPICS, MESSAGES)
        ],
    ]
    assert actual == list(load_sequentially(requests, LOOKUP_SEEDS[ACTION_TYPE]))
    expected_errors = [
        (seq, error)
        for seq, error in [(1, "no_text"), (4, "unknown_action")]
        if seq <= length
    ]
    assert (
        collect_sorted_rows(dataset.read(QUARANTINED_REQUESTS), "seq", "problem")
        == expected_errors
    )


def test_request_evaluation_does_not_read_stored_log(spark, tables):
    folder = tables(requests=SCENARIO_REQUESTS)
    Path(folder, "activity_log.parquet").write_text("unreadable, made up for the test")
    assert collect_sorted_rows(steps.judge_topic_views(spark, folder)) == [
        (3, None, "empty_forum"),
        (18, 2, None),
    ]


def test_load_is_atomic_and_idempotent(spark, story, tmp_path, monkeypatch):
    before = init_dataset(spark, str(tmp_path))

    def interrupt_after_entities(change, _):
        assert change.flush().read(USERS).count() == 2
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(load, "add_log", interrupt_after_entities)
        ingest_requests(story, before.root, "story")
    assert Dataset.open(spark, before.root) == before

    ingest_requests(story, before.root, "story")
    after_load = Dataset.open(spark, before.root)
    assert collect_sorted_rows(after_load.read(USERS)) == [(1, "ann"), (2, "bob")]
    assert ingest_requests(story, before.root, "story") is None
    assert Dataset.open(spark, before.root) == after_load

    after_reset = reset_dataset(spark, before.root)
    assert (get_next_ids(after_reset), after_reset.marks) == ([1, 1, 1, 1], {})


def test_malformed_requests_are_quarantined_once_with_reason(spark, tables, tmp_path):
    # Synthetic requests. All but the last are deliberately malformed.
    requests = [
        (1, NOON, "A", None, "LOGIN", None, None),
        (1, NOON, "A", None, "LOGIN", None, None),
        (2, NOON, "A", "n" * 256, "login", None, None),
        (3, NOON, "A", None, "write_message", None, None),
        (4, NOON, "A", None, "create_topic", None, "🙂" * 256),
        (5, NOON, "A", None, "write_message", None, "я" * 32_768),
        (6, NOON, "A", "n" * 255, "create_topic", None, "🙂" * 255),
    ]
    root = init_dataset(spark, str(tmp_path)).root
    result = ingest_requests(
        scan_table(spark, tables(requests=requests), REQUESTS), root, "rough"
    )
    quarantined_df = Dataset.open(spark, root).read(QUARANTINED_REQUESTS)
    errors = [
        error for _, error in collect_sorted_rows(quarantined_df, "seq", "problem")
    ]
    assert errors == [
        "unknown_action",
        "name_too_long",
        "no_text",
        "title_too_long",
        "content_too_long",
    ]
    assert collect_sorted_rows(result.log_rows(), "seq", "action") == [
        (6, "first_visit")
    ]


def test_end_to_end_pipeline_joins_accounts_in_exactly_three_steps(
    spark, awkward, plans
):
    report_df = queries.setup_load_report(spark, awkward)
    assert (
        len(
            [
                plan
                for plan in plans
                if find_plan_nodes([plan], "Join [name_key", "LeftOuter")
            ]
        )
        == 3
    )
    assert assert_matches_sql(report_df, awkward, expected_sql.SETUP_LOAD_REPORT) > 0
