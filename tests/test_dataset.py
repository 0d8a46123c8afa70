from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forumlake.operators.counters import derive_next_ids
from forumlake.plans import queries
from forumlake.plans.lifecycle import (
    shallow_clone_dataset,
    compact_tables,
    init_dataset,
)
from forumlake.schema import (
    ACTIVITY_LOG,
    LONG,
    CORE_TABLES,
    TOPICS,
    USERS,
    Table,
    columns,
)
from forumlake.sources import files
from forumlake.sources.dataset import Dataset
from forumlake.sources.scratch import (
    few_files_per_step,
    materialize,
    get_scratch_root,
    short_lived_steps,
)
from forumlake.sources.summaries import MergeOnReadTable
from forumlake.sources.tables import open_forum
from tests.golden import FORUM_TABLES
from tests.support import collect_sorted_rows, read_stored_rows, write_rows


@pytest.fixture
def dataset(spark, tables, tmp_path):
    return shallow_clone_dataset(
        spark, tables(**FORUM_TABLES), str(tmp_path / "a dataset")
    )


def test_init_seeds_lookups_regardless_of_existing_data(spark, awkward):
    assert collect_sorted_rows(queries.init_dataset(spark, awkward)) == [
        (
            "action_type",
            8,
            9,
            "1=first_visit,2=registration,3=login,4=logout,5=create_topic,6=view_topic,7=delete_topic,8=write_message",
        ),
        ("activity_log", 0, 1, ""),
        ("entity_type", 2, 3, "1=topic,2=message"),
        ("forum_users", 0, 1, ""),
        ("messages", 0, 1, ""),
        ("status_type", 2, 3, "1=success,2=error"),
        ("topics", 0, 1, ""),
    ]


def test_empty_tables_expose_schema_to_external_readers(spark, dataset):
    empty_dataset = init_dataset(spark, dataset.root)
    for table in CORE_TABLES:
        (path,) = empty_dataset.paths(table)
        assert pq.read_table(path).column_names == table.columns


def test_next_ids_skip_ids_referenced_only_in_log(spark, tables):
    next_ids = derive_next_ids(
        open_forum(
            spark,
            tables(
                **{**FORUM_TABLES, "topics": FORUM_TABLES["topics"][:1], "messages": []}
            ),
        )
    )
    assert [
        next_ids[name] for name in ("activity_log", "forum_users", "topics", "messages")
    ] == [17, 4, 6, 5]


def test_changes_are_invisible_until_published_and_do_not_modify_source(
    spark, tables, tmp_path
):
    source = tables(**FORUM_TABLES)
    dataset = shallow_clone_dataset(spark, source, str(tmp_path))
    change = dataset.change()
    change.delete(USERS, spark.range(3))
    change.truncate(TOPICS)
    change.flush()
    assert Dataset.open(spark, dataset.root) == dataset
    change.publish()
    latest = Dataset.open(spark, dataset.root)
    assert (collect_sorted_rows(latest.read(USERS)), latest.read(TOPICS).count()) == (
        [(3, "cyd")],
        0,
    )
    assert (
        collect_sorted_rows(dataset.read(USERS))
        == read_stored_rows(source, USERS)
        == FORUM_TABLES["forum_users"]
    )


def test_conflicting_publish_of_same_version_fails(dataset):
    dataset.change().publish()
    with pytest.raises(FileExistsError):
        dataset.change().publish()


def test_null_in_required_column_fails_publish(spark, dataset):
    change = dataset.change()
    change.append(USERS, spark.range(1).withColumn("name", F.lit(None)))
    with pytest.raises(Exception, match="forum_users.name may not be null"):
        change.publish()
    assert Dataset.open(spark, dataset.root) == dataset


def test_delete_rewrites_only_affected_date_partitions(spark, dataset):
    change = dataset.change()
    change.append(
        ACTIVITY_LOG, dataset.read(ACTIVITY_LOG).withColumn("id", F.col("id") + 100)
    )
    before = change.publish()
    change = before.change()
    change.delete(ACTIVITY_LOG, spark.range(109, 110))
    after = change.publish()
    (rewritten_path,) = set(before.paths(ACTIVITY_LOG)) - set(after.paths(ACTIVITY_LOG))
    assert Path(rewritten_path).name == "date=2025-03-02"
    change = after.change()
    change.delete(ACTIVITY_LOG, spark.range(2, 116))
    assert collect_sorted_rows(change.publish().read(ACTIVITY_LOG), "id") == [
        (1,),
        (116,),
    ]


def test_delete_rewrites_only_affected_external_files(spark, tmp_path):
    source = tmp_path / "100% users"
    part_files = [
        write_rows(source / f"{id_}.parquet", USERS, [(id_, "a"), (id_ + 10, "b")])
        for id_ in (1, 3, 5)
    ]
    change = Dataset.new(spark, str(tmp_path / "dataset")).change()
    change.adopt(USERS, [str(source)])
    before = change.publish()
    change = before.change()
    change.delete(USERS, spark.range(2, 3))
    assert change.flush().folders == before.folders
    change.delete(USERS, spark.range(3, 4))
    after = change.publish()
    assert after.paths(USERS)[:-1] == [f"file:{part_files[0]}", f"file:{part_files[2]}"]
    assert collect_sorted_rows(after.read(USERS), "id") == [
        (1,),
        (5,),
        (11,),
        (13,),
        (15,),
    ]


def test_delete_preserves_partition_column_values_of_external_files(
    spark, dataset, tmp_path
):
    dataset.read(TOPICS).write.partitionBy("user_id").parquet(
        str(tmp_path / "by owner")
    )
    change = dataset.change()
    change.adopt(TOPICS, [str(tmp_path / "by owner")])
    change.delete(TOPICS, spark.range(2))
    assert (
        collect_sorted_rows(change.publish().read(TOPICS)) == FORUM_TABLES["topics"][1:]
    )


def test_compaction_leaves_replaced_paths_unused(dataset):
    compact_tables(dataset)
    first = Dataset.open(dataset.spark, dataset.root)
    compact_tables(first, [ACTIVITY_LOG, USERS])
    second = Dataset.open(dataset.spark, dataset.root)
    (old_log_dir,) = {
        str(Path(partition_path).parent) for partition_path in first.paths(ACTIVITY_LOG)
    }
    assert second.unused_paths() == [old_log_dir, *first.paths(USERS)]
    assert (
        collect_sorted_rows(second.read(ACTIVITY_LOG)) == FORUM_TABLES["activity_log"]
    )


def test_open_resolves_latest_version(spark, tmp_path):
    for version in range(1, 11):
        assert (
            Dataset.open_or_new(spark, str(tmp_path)).change().publish().version
            == version
        )


def test_merge_on_read_keeps_latest_revision_across_compaction(spark, tmp_path):
    summary = MergeOnReadTable(
        Table("totals", columns(id=LONG, total=LONG)), ("id",), max_revisions=2
    )
    dataset = Dataset(spark, str(tmp_path))
    expected = {}
    for step in range(4):
        change = dataset.change()
        updates_df = spark.range(step, step + 3).withColumns(
            {"total": F.lit(step), "removed": F.col("id") == 2 * step}
        )
        summary.upsert(change, updates_df)
        dataset = change.publish()
        expected |= dict.fromkeys(range(step, step + 3), step)
        expected.pop(2 * step, None)
        assert collect_sorted_rows(summary.read(dataset)) == sorted(expected.items())
        assert len(dataset.paths(summary.table)) <= 2


def test_shallow_clone_into_existing_dataset_fails(spark, dataset, tables):
    with pytest.raises(FileExistsError, match="already holds a dataset"):
        shallow_clone_dataset(spark, tables(), dataset.root)


def test_open_fails_when_dataset_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Dataset.open(spark, str(tmp_path))


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_small_steps_write_few_files_without_aqe_coalescing(spark, settings):
    cores = spark.sparkContext.defaultParallelism
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 5 * cores,
        }
    )
    with few_files_per_step(spark, 1_000):
        materialized_df = materialize(
            spark.range(1_000).groupBy(F.hash("id").alias("key")).count()
        )
    assert (
        materialized_df.count() == 1_000 and len(materialized_df.inputFiles()) <= cores
    )


def test_only_short_lived_steps_are_cleaned_up_on_context_exit(spark):
    (retained_file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    with short_lived_steps():
        (temp_file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert (files.is_file(spark, retained_file), files.is_file(spark, temp_file)) == (
        True,
        False,
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)
