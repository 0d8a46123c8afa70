import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from forumlake.functions.text import name_key
from forumlake.operators.lookups import (
    decode_lookups,
    encode_lookups,
    filter_action,
    filter_by_key,
    get_lookup_id,
)
from forumlake.schema import (
    ACTION_TYPE,
    ACTIVITY_LOG,
    LOG_LOOKUP_FOREIGN_KEYS,
    LOOKUP_SEEDS,
)
from forumlake.sources.forum import MAX_INLINE_ENTRIES, run_sql
from forumlake.sources.tables import open_forum
from tests.golden import FORUM_TABLES
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("extra_actions", [0, MAX_INLINE_ENTRIES])
def test_decode_and_encode_round_trip_for_small_and_large_lookups(
    spark, tables, extra_actions
):
    titles = [
        *LOOKUP_SEEDS[ACTION_TYPE],
        *[f"it's \\ {i}" for i in range(extra_actions + 1)],
    ]
    forum = open_forum(
        spark, tables(**FORUM_TABLES, action_type=enumerate(titles, start=1))
    )
    decoded_df = decode_lookups(forum.log, forum, *LOG_LOOKUP_FOREIGN_KEYS).drop(
        *[fk.column for fk in LOG_LOOKUP_FOREIGN_KEYS.values()]
    )
    assert (
        collect_sorted_rows(encode_lookups(decoded_df, forum), *ACTIVITY_LOG.columns)
        == FORUM_TABLES["activity_log"]
    )
    assert collect_sorted_rows(
        filter_action(forum, "create_topic", "no such action", status="error"), "id"
    ) == [(9,)]


def test_name_key_ignores_only_case_and_accents(spark):
    equal_pairs = [("ann", "ÁNN"), ("ёжик", "ЕЖИК"), ("Zoë", "zoe\u0308")]
    equal_pairs += [("İpek", "ipek"), ("ΟΔΌΣ", "οδοσ"), ("Việt", "viet")]
    unequal_pairs = [
        ("ann", "ann "),
        ("ann", "a nn"),
        ("", " "),
        ("ann", "\u0430nn"),
        ("कुल", "कल"),
    ]
    pairs_df = spark.createDataFrame(
        equal_pairs + unequal_pairs, "one string, other string"
    )
    assert collect_sorted_rows(
        pairs_df.filter(name_key("one") == name_key("other"))
    ) == sorted(equal_pairs)


def test_filters_rows_by_name_or_id(spark, tables):
    forum = open_forum(spark, tables(**FORUM_TABLES))
    assert collect_sorted_rows(filter_by_key(forum.users, "name", "BÖB")) == [
        (2, "bob")
    ]
    assert collect_sorted_rows(filter_by_key(forum.topics, "user_id", 2), "id") == [
        (2,)
    ]
    assert forum.log.filter(
        F.col("action_id") == get_lookup_id(forum, "action", "no such action")
    ).isEmpty()


def test_run_sql_binds_parameters_and_drops_temp_views(spark, tables):
    forum = open_forum(spark, tables(**FORUM_TABLES))
    statement = "SELECT title FROM topics JOIN forum_users u ON u.id = user_id WHERE name = :name"
    assert collect_sorted_rows(run_sql(forum, statement, {"name": "bob"})) == [("t2",)]
    # Simulated SQL injection attempt.
    assert run_sql(forum, statement, {"name": "bob' OR '1'='1"}).isEmpty()
    ordered_df = run_sql(
        forum, "WITH t AS (SELECT id FROM topics) SELECT * FROM t ORDER BY id DESC; "
    )
    assert [row.id for row in ordered_df.collect()] == [6, 5, 4, 2, 1]
    for invalid_sql in (
        "SELECT no_such_column FROM topics",
        "INSERT OVERWRITE topics SELECT * FROM topics WHERE false",
    ):
        with pytest.raises(AnalysisException):
            run_sql(forum, invalid_sql)
    assert not spark.catalog.tableExists("topics")


def test_run_sql_executes_query_verbatim_and_preserves_existing_views(spark, tables):
    forum = open_forum(spark, tables(**FORUM_TABLES))
    spark.range(2).createTempView("topics")
    assert collect_sorted_rows(
        run_sql(forum, "SELECT count(*) FROM topics; -- how many")
    ) == [(5,)]
    for invalid_sql in (
        "SELECT 1) UNION ALL (SELECT 2",
        "SELECT 1; DROP VIEW topics",
        "FROM topics INSERT INTO topics SELECT *",
        "WITH t AS (SELECT * FROM topics) INSERT INTO topics SELECT * FROM t",
        "SELECT no_such_column FROM topics",
    ):
        with pytest.raises(
            AnalysisException, match="PARSE_SYNTAX_ERROR|UNRESOLVED_COLUMN"
        ):
            run_sql(forum, invalid_sql)
    assert collect_sorted_rows(spark.table("topics")) == [(0,), (1,)]
    spark.catalog.dropTempView("topics")
