import csv
from datetime import date

import pytest

from forumlake.functions.dates import Period
from forumlake.operators import queries
from forumlake.operators.report import build_daily_report
from forumlake.plans.exchange import copy_forum
from forumlake.sources.tables import open_forum
from tests.golden import FORUM_TABLES, EXPECTED_MARCH_REPORT
from tests.support import get_final_plan


def report(spark, folder, start, end):
    return [
        tuple(row)
        for row in build_daily_report(
            open_forum(spark, folder), Period.parse(start, end)
        ).collect()
    ]


def read_csv_rows(path):
    with open(path, newline="") as file:
        return list(csv.reader(file))


def test_report_matches_golden_rows_in_date_order(spark, tables):
    assert (
        report(spark, tables(**FORUM_TABLES), "2025-3-1", "2025-03-05")
        == EXPECTED_MARCH_REPORT
    )


def test_first_row_has_no_previous_day(spark, tables):
    rows = report(spark, tables(**FORUM_TABLES), "2025-03-04", "2025-03-04")
    assert rows == [(date(2025, 3, 4), 0, 0, 0, -1, 0, 0.0, -100.0)]


def test_missing_lookup_name_yields_zero_counts(spark, tables):
    rows = report(
        spark,
        tables(**FORUM_TABLES, status_type=[(2, "error")]),
        "2025-03-01",
        "2025-03-01",
    )
    assert rows == [(date(2025, 3, 1), 0, 0, 0, 0, 0, 0.0, 0.0)]


def test_report_prunes_partitions_and_columns_without_rescanning(
    spark, tables, tmp_path
):
    dataset = copy_forum(open_forum(spark, tables(**FORUM_TABLES)), str(tmp_path))
    period = Period.parse("2025-03-01", "2025-03-02")
    report_df = build_daily_report(open_forum(spark, dataset.root, period), period)
    partitions = {
        path.split("/")[-2] for path in report_df.inputFiles() if "activity_log" in path
    }
    assert partitions == {"date=2025-03-01", "date=2025-03-02"}
    plan = get_final_plan(report_df)
    assert plan.count("FileScan") == 2
    assert not any(
        unwanted in plan for unwanted in ("Join", "Python", "entity_id", "title")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.daily_new_users,
        queries.daily_topics_created,
        queries.daily_topics_deleted,
        queries.daily_messages,
    ],
)
def test_daily_counts_push_down_action_and_status_filters(
    spark, tables, settings, query
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(
        query(spark, tables(**FORUM_TABLES), "2025-03-01", "2025-03-05")
    )
    assert "EqualTo(action_id," in plan and "EqualTo(status_type_id,1)" in plan
