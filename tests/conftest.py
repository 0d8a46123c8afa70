import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from forumlake.operators.slices import MIN_SLICE_ROWS_SETTING
from forumlake.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.parallel import run_in_workers
from tests.support import write_tables


def pytest_runtestloop(session):
    return run_in_workers(session)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.buffer.pageSize": "2m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use different non-UTC session and JVM time zones to expose unintended time zone conversions.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.extraJavaOptions": " ".join(
                [
                    "-Duser.timezone=Asia/Kolkata",
                    f"-Dderby.system.home={temp_dir}",
                    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
                ]
            ),
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a folder of small edge-case tables with ties, boundary values, nulls and dangling foreign keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["awkward", "sf0.01"])
def folder(request, awkward):
    """Parametrize a test over the edge-case tables and the larger sf0.01 dataset."""
    return (
        awkward
        if request.param == "awkward"
        else str(request.getfixturevalue("data_dir") / request.param)
    )


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes rows to a folder of tables. Omitted tables are empty, or seeded if they are lookups."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def plans(spark, settings, monkeypatch):
    """Capture the physical plan of every DataFrame that the test writes as Parquet, collects or counts."""
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    dataframe_cls = type(spark.range(0))
    captured_plans = []

    def with_plan_capture(action):
        def wrapper(instance, *args):
            df = instance if isinstance(instance, dataframe_cls) else instance._df
            captured_plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(instance, *args)

        return wrapper

    for cls, method_name in (
        (DataFrameWriter, "parquet"),
        (dataframe_cls, "collect"),
        (dataframe_cls, "count"),
    ):
        monkeypatch.setattr(
            cls, method_name, with_plan_capture(getattr(cls, method_name))
        )
    return captured_plans


@pytest.fixture
def tiny_slices(settings):
    """Lower the minimum slice size so that a key with only a few rows is treated as skewed."""
    settings({MIN_SLICE_ROWS_SETTING: "3"})
