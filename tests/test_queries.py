"""Check each catalog query against its reference SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from forumlake.catalog import all_queries
from tests.support import assert_matches_sql, expected_sql

QUERIES = all_queries()
# One query per use of running values. These are rerun with every key split into slices.
ORDER_DEPENDENT = [
    "load_requests",
    "renumber_log",
    "backfill_missing_log_rows",
    "late_log_rows",
    "registration_funnel",
    "frequent_action_paths",
    "audit_login_rules",
    "login_intervals",
    "peak_logged_in_users",
    "first_reply_times",
    "thread_positions",
    "double_posts",
    "unusual_action_sequences",
]


@pytest.fixture(scope="module")
def results(spark, awkward, request):
    """Run the selected queries concurrently, since each mostly waits on small Spark jobs."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, awkward).checkpoint(), QUERIES[name]
            )
            for name in names
        }


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if expected_sql(query)]
)
def test_query_matches_its_sql(results, awkward, name):
    assert (
        assert_matches_sql(results[name].result(), awkward, expected_sql(QUERIES[name]))
        > 0
    )


@pytest.mark.parametrize("name", ORDER_DEPENDENT)
def test_slicing_does_not_change_results(spark, awkward, tiny_slices, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward), awkward, expected_sql(QUERIES[name])
    )


@pytest.mark.parametrize(
    "name",
    ["setup_load_report", "load_summary", "activity_cube", "refresh_daily_counts"],
)
def test_query_handles_empty_tables(spark, tables, name):
    folder = tables()
    assert_matches_sql(
        QUERIES[name](spark, folder), folder, expected_sql(QUERIES[name])
    )


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in docs_text] == []
