"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from forumlake.analytics import estimates, queries
from forumlake.functions.dates import DAY, from_epoch_seconds
from forumlake.schema import ACTIVITY_LOG, REQUESTS
from tests.golden import NOON
from tests.support import connect_duckdb, collect_sorted_rows, read_stored_rows


def get_audiences(folder):
    users_by_period = defaultdict(list)
    for _, user_id, *_, time in read_stored_rows(folder, ACTIVITY_LOG):
        day = time.date()
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("month", day.replace(day=1)),
        ):
            users_by_period[period].append(user_id)
    return users_by_period


def test_active_users_are_within_tolerance_and_row_counts_are_exact(spark, awkward):
    exact = get_audiences(awkward)
    actual = collect_sorted_rows(queries.approx_active_users(spark, awkward))
    assert [row[:3] for row in actual] == sorted(
        (*period, len(user_ids)) for period, user_ids in exact.items()
    )
    assert all(
        abs(user_count - len(set(exact[grain, start]) - {None})) <= 1
        for grain, start, _, user_count in actual
    )


def test_anonymous_only_days_have_zero_active_users(spark, tables):
    folder = tables(
        activity_log=[
            (id_, None, 1, None, None, 1, NOON + timedelta(weeks=id_))
            for id_ in range(2)
        ]
    )
    assert {
        row.users for row in queries.approx_active_users(spark, folder).collect()
    } == {0}
    assert queries.approx_returning_audience(spark, folder).isEmpty()


def test_overlap_is_estimated_for_every_pair_of_weeks(spark, folder):
    users_by_week = {
        start: set(user_ids) - {None}
        for (grain, start), user_ids in get_audiences(folder).items()
        if grain == "week"
    }
    actual = collect_sorted_rows(queries.approx_returning_audience(spark, folder))
    assert [row[:2] for row in actual] == list(combinations(sorted(users_by_week), 2))
    for week_a, week_b, approx_union, approx_overlap in actual:
        exact_union = len(users_by_week[week_a] | users_by_week[week_b])
        exact_overlap = len(users_by_week[week_a] & users_by_week[week_b])
        assert max(
            abs(approx_union - exact_union), abs(approx_overlap - exact_overlap)
        ) <= max(2, 0.05 * exact_union)


def test_overlap_is_within_tolerance_at_high_cardinality(spark, tmp_path):
    visits_df = spark.range(600_000).select(
        (F.col("id") % 500_000).alias("user_id"),
        from_epoch_seconds(F.floor(F.col("id") / 300_000) * 7 * DAY).alias("time"),
    )
    sketches_df = estimates.write_daily_sketches(visits_df, str(tmp_path / "days"))
    ((*_, approx_union, approx_overlap),) = collect_sorted_rows(
        estimates.estimate_weekly_overlap(sketches_df)
    )
    assert (approx_union, approx_overlap) == pytest.approx(
        (500_000, 100_000), abs=0.03 * 500_000
    )


def test_gap_quantiles_are_observed_values_within_rank_error(
    spark, folder, tiny_slices
):
    exact = connect_duckdb(folder).execute("""
        SELECT title, list(gap ORDER BY gap) FROM action_type JOIN (
            SELECT action_id AS id,
                   date_diff('second', lag(time) OVER (PARTITION BY user_id ORDER BY time, l.id), time) AS gap
            FROM activity_log l WHERE user_id IS NOT NULL) USING (id)
        WHERE gap IS NOT NULL GROUP BY title ORDER BY title""")
    actual = collect_sorted_rows(queries.approx_action_gap_quantiles(spark, folder))
    for (title, gaps), (action, count, *values) in zip(
        exact.fetchall(), actual, strict=True
    ):
        assert (action, count) == (title, len(gaps))
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert value in gaps
            assert (
                bisect_left(gaps, value) / count - 0.005
                <= quantile
                <= bisect_right(gaps, value) / count + 0.005
            )


def test_heavy_hitter_ips_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1_000
    ip = (
        F.when(bucket < 330, "proxy")
        .when(bucket < 335, "")
        .when(bucket < 337, "light")
        .otherwise(F.hex("id"))
    )
    actual = dict(
        estimates.estimate_heavy_hitter_ips(
            spark.range(500_000).select(ip.alias("ip"))
        ).collect()
    )
    assert actual == pytest.approx({"proxy": 165_000, "": 2_500}, abs=1_000)


def test_heavy_hitter_ips_are_exact_at_low_cardinality(spark, awkward):
    exact = Counter(row[2] for row in read_stored_rows(awkward, REQUESTS))
    heavy_hitters = {
        ip: count for ip, count in exact.items() if count >= 0.004 * exact.total()
    }
    assert (
        dict(queries.approx_heavy_addresses(spark, awkward).collect()) == heavy_hitters
    )
