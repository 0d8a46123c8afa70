import math
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forumlake.functions.dates import Period
from forumlake.operators.sampling import sample_forum, sample_topic_per_user
from forumlake.plans import exchange, queries
from forumlake.schema import MESSAGES, CORE_TABLES, TOPICS, USERS
from forumlake.sources import archive
from forumlake.sources.dataset import Dataset
from forumlake.sources.tables import open_forum
from tests.awkward import EDGE_CASE_TEXTS
from tests.golden import FORUM_TABLES, NOON
from tests.support import (
    at,
    get_final_plan,
    sort_rows,
    collect_sorted_rows,
    read_stored_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def backup(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("backup")
    exchange.backup_dataset(
        spark, write_tables(folder / "tables", **FORUM_TABLES), str(folder / "dump")
    )
    return folder / "dump"


def test_backup_and_restore_round_trip_all_tables(spark, tables, tmp_path):
    # Synthetic strings: the edge cases, a very long value, and every character in the Basic Multilingual Plane.
    bmp_chars = "".join(
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [*EDGE_CASE_TEXTS, '"\\' * 600_000, bmp_chars]
    timestamps = [
        None,
        at("2025-03-09 02:30:00"),
        at("1000-01-01 00:00:00"),
        at("9999-12-31 23:59:59.250"),
    ]
    source = tables(
        activity_log=FORUM_TABLES["activity_log"],
        forum_users=enumerate(EDGE_CASE_TEXTS),
        messages=[
            (2**62 + i, None, -1, text, timestamps[i % 4])
            for i, text in enumerate(texts)
        ],
    )
    exchange.backup_dataset(spark, source, str(tmp_path / "backup"))
    restored = exchange.restore_dataset(
        spark, str(tmp_path / "backup"), str(tmp_path / "restored")
    )
    for table in CORE_TABLES:
        assert collect_sorted_rows(restored.read(table)) == sort_rows(
            read_stored_rows(source, table)
        )
    assert restored.next_ids[TOPICS.name] == 6


# Deliberately corrupted CSV: a missing row, an invalid number, a missing field and a mismatched header.
@pytest.mark.parametrize(
    "line, damaged",
    [("2,bob\n", ""), ("2,bob", "two,bob"), ("2,bob", "2"), ("id,name", "name,id")],
)
def test_restore_of_corrupt_backup_fails_without_publishing(
    spark, backup, tmp_path, line, damaged
):
    shutil.copytree(backup, tmp_path / "backup", ignore=shutil.ignore_patterns("*.crc"))
    (part_file,) = tmp_path.glob("backup/forum_users/*.csv")
    part_file.write_text(part_file.read_text().replace(line, damaged))
    with pytest.raises(Exception, match="was written with|MALFORMED|header"):
        exchange.restore_dataset(
            spark, str(tmp_path / "backup"), str(tmp_path / "restored")
        )
    assert Dataset.open_or_new(spark, str(tmp_path / "restored")).version == 0


def test_archive_appends_in_place_and_prunes_partitions(spark, tables, tmp_path):
    log_df = open_forum(spark, tables(**FORUM_TABLES)).log
    folder = str(tmp_path)
    archive.append_to_archive(log_df.filter("id < 10"), folder)
    existing_files = set(tmp_path.rglob("*.parquet"))
    archive.append_to_archive(log_df.filter("id >= 10"), folder)
    assert existing_files < set(tmp_path.rglob("*.parquet"))
    assert (
        collect_sorted_rows(archive.read_archive(spark, folder).drop("day"))
        == FORUM_TABLES["activity_log"]
    )
    single_day_df = archive.read_archive(
        spark, folder, Period.parse("2025-03-02", "2025-03-02")
    )
    assert collect_sorted_rows(single_day_df, "id") == [(9,), (10,)]
    assert "PartitionFilters: [isnotnull(day" in get_final_plan(single_day_df)


def test_denormalized_export_overwrites_previous_export(
    spark, awkward, tables, tmp_path
):
    exchange.export_denormalized_log(open_forum(spark, awkward), str(tmp_path))
    exchange.export_denormalized_log(
        open_forum(spark, tables(**FORUM_TABLES)), str(tmp_path)
    )
    assert (
        pq.read_table(tmp_path).num_rows
        == spark.read.parquet(str(tmp_path)).count()
        == 16
    )


def test_export_rejects_directory_with_unrelated_files(spark, tables):
    source = tables(**FORUM_TABLES)
    with pytest.raises(FileExistsError, match="did not export"):
        exchange.export_denormalized_log(open_forum(spark, source), source)
    assert read_stored_rows(source, USERS) == FORUM_TABLES["forum_users"]


def test_per_user_topic_sample_is_uniform_and_deterministic(spark):
    topics_df = spark.range(8_000).select(
        "id", F.floor(F.col("id") / 4).alias("user_id"), F.hex("id").alias("title")
    )
    samples = collect_sorted_rows(sample_topic_per_user(topics_df, 42))
    assert all(
        count == 4 and topic_id // 4 == user_id and title == f"{topic_id:X}"
        for user_id, count, topic_id, title in samples
    )
    for position in range(4):
        assert abs(
            sum(row[2] % 4 == position for row in samples) - 500
        ) < 4 * math.sqrt(2_000 * 0.25 * 0.75)
    assert samples == collect_sorted_rows(
        sample_topic_per_user(topics_df.repartition(3), 42)
    )
    assert samples != collect_sorted_rows(sample_topic_per_user(topics_df, 43))


def test_sample_includes_messages_and_users_of_sampled_topics(spark, folder):
    sampled = set(collect_sorted_rows(queries.consistent_dataset_sample(spark, folder)))
    all_topics = read_stored_rows(folder, TOPICS)
    topics = {row[0]: row[1] for row in all_topics if ("topics", row[0]) in sampled}
    messages = {
        row[0]: row[1] for row in read_stored_rows(folder, MESSAGES) if row[2] in topics
    }
    users = {row[0] for row in read_stored_rows(folder, USERS)} & {
        *topics.values(),
        *messages.values(),
    }
    ids_by_table = {"topics": topics, "messages": messages, "forum_users": users}
    assert sampled == {
        (table_name, id_) for table_name, ids in ids_by_table.items() for id_ in ids
    }
    assert abs(len(topics) - len(all_topics) / 10) <= 1.2 * math.sqrt(len(all_topics))


def test_sample_is_stable_when_topics_are_added(spark, tables):
    def sample_topic_ids(num_topics):
        forum = open_forum(
            spark, tables(topics=[(id_, 1, "", NOON) for id_ in range(num_topics)])
        )
        return collect_sorted_rows(sample_forum(forum, 0.1, 42)[TOPICS], "id")

    assert sample_topic_ids(300) == [
        row for row in sample_topic_ids(900) if row[0] < 300
    ]
