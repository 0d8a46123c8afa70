"""Check what remains in a dataset's files after rows are replaced, erased or expired."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from forumlake.plans import deletes, exchange
from forumlake.plans.lifecycle import shallow_clone_dataset, init_dataset, reset_dataset
from forumlake.plans.retention import expire_log, purge_dataset
from forumlake.schema import (
    ACTION_TYPE,
    ACTIVITY_LOG,
    DATA_TABLES,
    DELETE_ORDERS,
    LOOKUP_SEEDS,
    TOPICS,
    USERS,
)
from forumlake.sources.dataset import Dataset
from forumlake.sources.tables import open_forum, scan_table
from tests.golden import FORUM_TABLES, NOON
from tests.support import read_dataset_rows, collect_sorted_rows, read_stored_rows


@pytest.fixture
def source(tables):
    orders = [(1, 2, None, NOON), (1, None, 4, NOON)]
    return tables(
        **FORUM_TABLES,
        action_type=enumerate([*LOOKUP_SEEDS[ACTION_TYPE], "wave"], 1),
        delete_orders=orders
    )


@pytest.fixture
def copy(spark, source, tmp_path):
    return exchange.copy_forum(open_forum(spark, source), str(tmp_path / "a copy"))


def test_reset_and_init_physically_delete_old_rows(spark, copy):
    notes_path = Path(copy.root, USERS.name, "notes.txt")
    notes_path.write_text("keep me")
    reset_dataset(spark, copy.root)
    assert [read_dataset_rows(copy.root, table) for table in DATA_TABLES] == [[]] * 4
    assert read_dataset_rows(copy.root, ACTION_TYPE)[-1] == (9, "wave")
    init_dataset(spark, copy.root)
    assert read_dataset_rows(copy.root, ACTION_TYPE) == list(
        enumerate(LOOKUP_SEEDS[ACTION_TYPE], 1)
    )
    assert notes_path.read_text() == "keep me"


def test_erase_and_purge_physically_delete_rows(spark, source, copy):
    orders_df = scan_table(spark, source, DELETE_ORDERS)
    assert collect_sorted_rows(deletes.erase_users(copy, orders_df)) == [
        (2, 1, 2, 0, 5)
    ]
    assert read_dataset_rows(copy.root, USERS) == [(1, "ann"), (3, "cyd")]
    assert {row[1] for row in read_dataset_rows(copy.root, ACTIVITY_LOG)} == {
        None,
        1,
        3,
    }
    deletes.delete_topics(Dataset.open(spark, copy.root), orders_df)
    before_purge = Dataset.open(spark, copy.root)
    assert purge_dataset(spark, copy.root) == purge_dataset(spark, copy.root) == []
    assert Dataset.open(spark, copy.root) == before_purge
    assert [row[0] for row in read_dataset_rows(copy.root, TOPICS)] == [1, 5, 6]
    for table in DATA_TABLES:
        assert read_dataset_rows(copy.root, table) == collect_sorted_rows(
            before_purge.read(table)
        )


def test_files_from_other_runs_are_reported_but_not_deleted(
    spark, copy, tmp_path, caplog
):
    foreign_root = str(shutil.copytree(copy.root, tmp_path / "foreign"))
    topic_paths = Dataset.open(spark, foreign_root).paths(TOPICS)
    reset_dataset(spark, foreign_root)
    assert "superseded paths remain" in caplog.text
    assert set(topic_paths) < set(purge_dataset(spark, foreign_root))
    assert read_dataset_rows(foreign_root, TOPICS) == FORUM_TABLES["topics"]


def test_reset_keeps_files_referenced_by_shallow_clone(spark, copy, tmp_path):
    clone = shallow_clone_dataset(spark, copy.root, str(tmp_path / "adopter"))
    reset_dataset(spark, copy.root)
    assert collect_sorted_rows(clone.read(ACTIVITY_LOG)) == FORUM_TABLES["activity_log"]


def test_expiring_shallow_clone_log_does_not_modify_source(spark, source, tmp_path):
    clone = expire_log(
        spark,
        shallow_clone_dataset(spark, source, str(tmp_path)).root,
        date(2025, 3, 1),
    )
    assert (
        collect_sorted_rows(clone.read(ACTIVITY_LOG))
        == FORUM_TABLES["activity_log"][2:]
    )
    assert read_stored_rows(source, ACTIVITY_LOG) == FORUM_TABLES["activity_log"]
