from collections import Counter

import pytest
from pyspark.sql import functions as F

from forumlake.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.made_up import EDGE_CASE_TEXTS
from tests.support import sort_rows, collect_sorted_rows


def count_shard_transitions(spark, old_weights, new_weights):
    key = F.col("id")
    return Counter(
        collect_sorted_rows(
            spark.range(20_000),
            rendezvous_shard(key, old_weights),
            rendezvous_shard(key.cast("int"), new_weights),
        )
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    shares = {
        shard: count / 20_000
        for (shard, _), count in count_shard_transitions(
            spark, [1, 0, 3, 4], [1, 0, 3, 4]
        ).items()
    }
    assert shares == pytest.approx({0: 1 / 8, 2: 3 / 8, 3: 4 / 8}, abs=0.012)


def test_adding_shard_moves_only_its_share_of_records(spark):
    moved = {
        pair: count
        for pair, count in count_shard_transitions(spark, [1] * 4, [1] * 5).items()
        if pair[0] != pair[1]
    }
    assert {target for _, target in moved} == {4} and sum(
        moved.values()
    ) == pytest.approx(4_000, abs=200)


def test_removing_shard_moves_only_its_records(spark):
    assert {
        source
        for source, target in count_shard_transitions(spark, [1, 1, 1], [1, 0, 1])
        if source != target
    } == {1}


def test_assigns_slots_to_all_edge_case_and_duplicate_rows(frame, tiny_slices):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 5),
        *[(7, "hot")] * 60,
        (None, "a"),
        (None, "b"),
    ]
    assigned_df = assign_shards(frame(rows), "doc_id", [1, 2, 1])
    assert collect_sorted_rows(assigned_df, "doc_id", "text", "position") == sort_rows(
        (*row, "extra") for row in rows
    )
    slots = collect_sorted_rows(assigned_df, "shard", "slot")
    assert slots == [
        (shard, slot)
        for shard, size in Counter(row[0] for row in slots).items()
        for slot in range(size)
    ]


def test_written_shards_contain_assigned_records(spark, frame, tmp_path):
    records_df = frame(enumerate(EDGE_CASE_TEXTS))
    write_shards(records_df, "doc_id", [1, 1, 1], str(tmp_path / "shards"))
    columns = "doc_id", "text", "shard"
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, *columns) == collect_sorted_rows(
        assign_shards(records_df, "doc_id", [1, 1, 1]), *columns
    )


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("id"), weights)


def test_empty_table(frame):
    assert assign_shards(frame([]), "doc_id", [1]).collect() == []
