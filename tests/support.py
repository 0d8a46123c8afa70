"""Test helpers for building input tables and comparing results."""

import importlib
import uuid
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from forumlake.schema import INPUT_TABLES, LOOKUP_SEEDS, CORE_TABLES

ALL_TABLES = CORE_TABLES + INPUT_TABLES
VISIT, REGISTER, LOGIN, LOGOUT, CREATE, VIEW, DELETE, WRITE = range(1, 9)
TOPIC, MESSAGE = 1, 2
SUCCESS, ERROR = 1, 2

# Maps each DuckDB type to the expected Spark result type.
RESULT_TYPES = {
    "INTEGER": "int",
    "BIGINT": "bigint",
    "HUGEINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

at = datetime.fromisoformat


def write_rows(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)
    return str(path)


def write_tables(folder, **rows_by_table):
    for table in ALL_TABLES:
        seed_rows = enumerate(LOOKUP_SEEDS.get(table, ()), start=1)
        write_rows(
            f"{folder}/{table.name}.parquet",
            table,
            rows_by_table.pop(table.name, seed_rows),
        )
    assert not rows_by_table
    return str(folder)


def read_stored_rows(folder, table):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()
    ]


def read_dataset_rows(folder, table):
    """Return the sorted rows of all the table's Parquet files in a dataset folder, as an external reader would see them."""
    part_files = Path(folder, table.name).rglob("*.parquet")
    return sort_rows(
        tuple(row.values())
        for part_file in part_files
        for row in pq.ParquetFile(part_file).read().to_pylist()
    )


def collect_sorted_rows(df, *columns):
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def rounded(row):
    return tuple(
        round(value, 9) if isinstance(value, float) else value for value in row
    )


def connect_duckdb(folder):
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
        )
    return connection


def expected_sql(query):
    """Return the reference SQL for a query, or None if it has none."""
    module = importlib.import_module(
        query.__module__.replace(".queries", ".expected_sql")
    )
    return getattr(module, query.__name__.upper(), None)


def assert_matches_sql(df, folder, sql):
    """Assert that the schema and rows match the SQL result (floats rounded to nine decimals) and return the row count."""
    cursor = connect_duckdb(folder).execute(sql)
    assert df.dtypes == [
        (name, RESULT_TYPES[str(duckdb_type)])
        for name, duckdb_type, *_ in cursor.description
    ]
    actual, expected = (
        Counter(map(rounded, rows)) for rows in (df.collect(), cursor.fetchall())
    )
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])
    return expected.total()


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_plan_nodes(plans, *keywords):
    """Return the plan nodes whose description contains all the keywords."""
    return [
        node
        for plan in plans
        for node in plan.splitlines()
        if all(keyword in node for keyword in keywords)
    ]


def count_broadcasts(spark, action):
    """Run the action and return the number of broadcast exchange jobs it triggers."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = sc._jsc.sc().statusStore()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    assert len(job_ids) > 0
    return sum(
        "broadcast exchange" in status_store.job(job_id).jobTags().mkString()
        for job_id in job_ids
    )
