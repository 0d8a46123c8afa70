"""Test the operators that mitigate data skew by spreading a hot key across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forumlake.operators import sequences
from forumlake.operators.joins import skew_safe_join
from forumlake.operators.ranking import top_n_per_group
from forumlake.operators.sequences import SlicedWindow, assign_ids, add_running_values
from forumlake.operators.slices import MIN_SLICE_ROWS_SETTING
from tests.support import get_final_plan, collect_sorted_rows


def generate_skewed_rows(spark, num_rows):
    """Return a DataFrame where a third of the rows have key 0, and half of those share one tick value."""
    id_col = F.col("id")
    return spark.range(num_rows, numPartitions=8).select(
        "id",
        F.when(id_col % 3 == 0, 0).otherwise(id_col % 101).alias("key"),
        F.when(id_col % 2 == 0, 5).otherwise(F.hash(id_col) % 50).alias("tick"),
        F.when(id_col % 7 < 2, F.hash(id_col, id_col) % 9).alias("value"),
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("slice_rows", ["3", "1000000"])
def test_running_values_match_native_window_functions(
    spark, settings, keys, slice_rows
):
    settings({MIN_SLICE_ROWS_SETTING: slice_rows})
    df = generate_skewed_rows(spark, 600)
    value = F.col("value")
    window = Window.partitionBy(*keys).orderBy("tick", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "sum": (
            sequences.running_sum(value),
            F.coalesce(F.sum(value).over(window), F.lit(0)),
        ),
        "count": (
            sequences.running_count(value > 0),
            F.count_if(value > 0).over(window),
        ),
        "max": (sequences.running_max(value), F.max(value).over(window)),
        "min": (sequences.running_min(value), F.min(value).over(window)),
        "latest": (
            sequences.last_before(value),
            F.last(value, ignorenulls=True).over(preceding_window),
        ),
        "lag": (sequences.lag_value(value), F.lag(value).over(window)),
        "lead": (sequences.lead_value(value), F.lead(value).over(window)),
    }
    actual_df = add_running_values(
        df,
        keys,
        ["tick", "id"],
        **{name: running for name, (running, _) in cases.items()},
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        df.withColumns({name: native for name, (_, native) in cases.items()})
    )


def test_hot_key_is_split_into_small_window_partitions(spark, tiny_slices):
    df = generate_skewed_rows(spark, 60_000)
    sliced_df = SlicedWindow(df, ["key"], ["tick", "id"]).annotate(
        df, place=sequences.running_count()
    )
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 60_000 / 15
    )


def test_ids_are_consecutive_across_thousands_of_slices(spark, settings, tiny_slices):
    df = generate_skewed_rows(spark, 20_000)
    settings({"spark.sql.shuffle.partitions": "5000"})
    window = SlicedWindow(df, [], ["key", "tick", "id"])
    settings({"spark.sql.shuffle.partitions": "8"})
    numbered_rows = collect_sorted_rows(
        window.number(df, 2**40, "new_id"), "key", "tick", "id", "new_id"
    )
    assert [row[-1] for row in numbered_rows] == list(range(2**40, 2**40 + 20_000))


def test_assign_ids_returns_next_available_id(spark):
    numbered_df, next_id = assign_ids(spark.range(30, 0, -10).toDF("seq"), ["seq"], 7)
    assert (collect_sorted_rows(numbered_df), next_id) == (
        [(10, 7), (20, 8), (30, 9)],
        10,
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    df = generate_skewed_rows(spark, 100_000)
    joined_df = skew_safe_join(
        df, df.groupBy("key").agg(F.min("id").alias("first_id")), "key"
    )
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.max(F.col("id") - F.col("first_id")))
    )


def test_null_join_keys_are_spread_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined_df = skew_safe_join(
        generate_skewed_rows(spark, 7_000),
        spark.range(9).toDF("value"),
        "value",
        spread_nulls_by="id",
    )
    null_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.isnull("value")).alias("nulls")
    )
    assert max(row.nulls for row in null_counts_df.collect()) < 5_000 / 6


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        generate_skewed_rows(spark, 1_000), "key", [F.desc("id")], 2
    )
    assert "2, Partial" in get_final_plan(top_df)
    assert collect_sorted_rows(top_df.filter("key = 0"), "position", "id") == [
        (1, 999),
        (2, 996),
    ]
