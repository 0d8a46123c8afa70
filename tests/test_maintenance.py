"""Verify the state of a dataset after maintenance jobs modify it."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from forumlake.operators.feed import union_lookup_tables, apply_log_changes
from forumlake.operators.report import daily_counts
from forumlake.plans import deletes, feed, repairs
from forumlake.plans.counts import DAILY_COUNTS, store_daily_counts
from forumlake.plans.exchange import copy_forum
from forumlake.plans.lifecycle import shallow_clone_dataset
from forumlake.schema import (
    ACTIVITY_LOG,
    DELETE_ORDERS,
    LOG_FEED,
    MESSAGES,
    TOPICS,
    USERS,
)
from forumlake.sources.dataset import Dataset
from forumlake.sources.tables import scan_table
from tests.golden import FORUM_TABLES, NOON
from tests.support import CREATE, SUCCESS, TOPIC, at, collect_sorted_rows


@pytest.fixture
def golden(spark, tables, tmp_path):
    return shallow_clone_dataset(
        spark, tables(**FORUM_TABLES), str(tmp_path / "golden")
    )


@pytest.fixture
def rough(spark, awkward, tmp_path):
    return shallow_clone_dataset(spark, awkward, str(tmp_path / "rough"))


@pytest.fixture
def given(spark, tables):
    return lambda table, *rows: scan_table(spark, tables(**{table.name: rows}), table)


def reopen_dataset(dataset):
    return Dataset.open(dataset.spark, dataset.root)


def ids(dataset, table):
    return [row[0] for row in collect_sorted_rows(dataset.read(table), "id")]


def test_delete_topics_cascades_and_preserves_log_and_next_ids(golden, given):
    deletes.delete_topics(
        golden,
        given(
            DELETE_ORDERS, (1, None, 2, NOON), (1, None, 6, NOON), (2, None, 3, NOON)
        ),
    )
    after = reopen_dataset(golden)
    assert (ids(after, TOPICS), ids(after, MESSAGES)) == ([1, 4, 5], [1])
    assert after.paths(ACTIVITY_LOG) == golden.paths(ACTIVITY_LOG)
    assert (after.version, after.next_ids[TOPICS.name]) == (golden.version + 1, 7)


def test_delete_users_rejects_batch_if_any_user_has_content(golden, given):
    deletes.delete_users(
        golden, given(DELETE_ORDERS, (1, 1, None, NOON), (1, 3, None, NOON))
    )
    assert reopen_dataset(golden).folders == golden.folders


def test_delete_users_sets_log_user_id_to_null(golden, given):
    deletes.delete_users(golden, given(DELETE_ORDERS, (1, 3, None, NOON)))
    after = reopen_dataset(golden)
    *unchanged_rows, last_row = FORUM_TABLES["activity_log"]
    assert ids(after, USERS) == [1, 2]
    assert collect_sorted_rows(after.read(ACTIVITY_LOG)) == [
        *unchanged_rows,
        (16, None, *last_row[2:]),
    ]


def test_deduplicate_log_removes_duplicates_and_is_idempotent(rough):
    removed_ids = {
        row[0] for row in collect_sorted_rows(repairs.deduplicate_log(rough))
    }
    after = reopen_dataset(rough)
    assert removed_ids and ids(after, ACTIVITY_LOG) == sorted(
        set(ids(rough, ACTIVITY_LOG)) - removed_ids
    )
    assert repairs.deduplicate_log(after).isEmpty()


def test_renumber_log_changes_only_ids(rough):
    repairs.renumber_log(rough, next_id=10)
    after = reopen_dataset(rough)
    sorted_by_time = sorted(
        collect_sorted_rows(rough.read(ACTIVITY_LOG)), key=lambda row: row[-1]
    )
    assert collect_sorted_rows(after.read(ACTIVITY_LOG)) == [
        (id_, *row[1:]) for id_, row in enumerate(sorted_by_time, start=10)
    ]
    assert after.next_ids[ACTIVITY_LOG.name] == 10 + len(sorted_by_time)


def test_backfill_logs_content_once_and_reports_missing_timestamps(golden):
    repairs.backfill_log(golden)
    after = reopen_dataset(golden)
    assert collect_sorted_rows(after.read(ACTIVITY_LOG))[16:] == [
        (17, 1, CREATE, TOPIC, 4, SUCCESS, at("2025-03-03 15:00:00"))
    ]
    assert collect_sorted_rows(after.read(repairs.CONTENT_WITHOUT_TIMESTAMP)) == [
        ("topic", 6, 1)
    ]
    assert repairs.backfill_log(after).isEmpty()


def test_merge_feed_updates_daily_counts_and_is_idempotent(spark, awkward, rough):
    feed_df = scan_table(spark, awkward, LOG_FEED)
    changes_df = feed.merge_feed(store_daily_counts(rough), feed_df)
    after_first = reopen_dataset(rough)
    assert feed.merge_feed(after_first, feed_df).isEmpty()
    after_second = reopen_dataset(rough)
    log_df = after_second.read(ACTIVITY_LOG)
    assert collect_sorted_rows(log_df) == collect_sorted_rows(
        apply_log_changes(rough.read(ACTIVITY_LOG), changes_df).drop("change")
    )
    assert collect_sorted_rows(DAILY_COUNTS.read(after_second)) == collect_sorted_rows(
        daily_counts(log_df, after_second.forum())
    )
    assert (
        after_second.read(feed.QUARANTINED_DELIVERIES).count()
        == after_first.read(feed.QUARANTINED_DELIVERIES).count()
        > 0
    )
    assert after_second.next_ids[ACTIVITY_LOG.name] > log_df.agg(F.max("id")).first()[0]


def test_correction_rewrites_only_affected_days_and_drops_empty_day(
    spark, golden, given, tmp_path
):
    before = store_daily_counts(copy_forum(golden.forum(), str(tmp_path / "dated")))
    feed.merge_feed(
        before,
        given(LOG_FEED, (1, NOON, 16, 3, "registration", None, None, "success", NOON)),
    )
    after = reopen_dataset(before)
    (rewritten_path,) = set(before.paths(ACTIVITY_LOG)) - set(after.paths(ACTIVITY_LOG))
    assert rewritten_path.endswith("2025-03-06")
    latest_revision_df = spark.read.parquet(after.paths(DAILY_COUNTS.table)[-1])
    assert collect_sorted_rows(latest_revision_df, "day") == [
        (date(2025, 3, 6),),
        (NOON.date(),),
    ]
    assert collect_sorted_rows(DAILY_COUNTS.read(after), "day")[-2:] == [
        (date(2025, 3, 5),),
        (NOON.date(),),
    ]


def test_daily_counts_are_recomputed_after_another_job_modifies_log(golden, given):
    with_counts = store_daily_counts(golden)
    assert store_daily_counts(with_counts) == with_counts
    deletes.delete_users(with_counts, given(DELETE_ORDERS, (1, 3, None, NOON)))
    recomputed = store_daily_counts(reopen_dataset(golden))
    assert collect_sorted_rows(DAILY_COUNTS.read(recomputed), "day", "new_users")[
        -1
    ] == (date(2025, 3, 6), 0)


def test_extend_lookups_adds_new_values_and_is_idempotent(spark, awkward, rough):
    feed_df = scan_table(spark, awkward, LOG_FEED)
    added_rows = collect_sorted_rows(feed.extend_lookups(rough, feed_df))
    after = reopen_dataset(rough)
    assert {name for _, _, name in added_rows} >= {" login", "badge", "denied"}
    assert collect_sorted_rows(union_lookup_tables(after.forum())) == sorted(
        collect_sorted_rows(union_lookup_tables(rough.forum())) + added_rows
    )
    assert feed.extend_lookups(after, feed_df).isEmpty()
