"""Fixtures for the shared Spark session and the datasets used to test the catalog queries."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.java_gateway import ensure_callback_server_started

from clickloom.plans.catalog import discover_queries
from clickloom.schemas import INPUT_TABLES
from clickloom.session import build_session
from tests import awkward
from tests.support import arrow_table

# Use a time zone with daylight saving to expose any time zone dependence.
TIME_ZONE = "America/New_York"

# The tests run thousands of tiny jobs, so per-task and per-file overhead dominates the runtime.
JVM_TUNING = ["-XX:ReservedCodeCacheSize=512m", "-XX:+UseParallelGC"]
SMALL_JOB_TUNING = {
    "spark.default.parallelism": "2",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class Result(NamedTuple):
    columns: list
    rows: list


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "clickloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(
                [f"-Duser.timezone={TIME_ZONE}", *JVM_TUNING]
            ),
            "spark.sql.session.timeZone": TIME_ZONE,
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            **SMALL_JOB_TUNING,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return the records of the smallest sample tables plus the edge-case rows, keyed by table name."""
    sf_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"
    return {
        name: pq.read_table(sf_dir / f"{name}.parquet").to_pylist() + awkward.ROWS[name]
        for name in INPUT_TABLES
    }


@pytest.fixture(scope="session")
def data_dirs(sample, tmp_path_factory):
    """Write the input tables for the ``sample`` and ``empty`` datasets and return their directories."""
    dirs = {
        "sample": tmp_path_factory.mktemp("sample"),
        "empty": tmp_path_factory.mktemp("empty"),
    }
    for name, records in sample.items():
        pq.write_table(arrow_table(name, records), dirs["sample"] / f"{name}.parquet")
        pq.write_table(arrow_table(name, []), dirs["empty"] / f"{name}.parquet")
    return dirs


@pytest.fixture(scope="session")
def run_sql(data_dirs):
    """Return a function that runs DuckDB SQL against a dataset."""

    def execute_sql(sql, data="sample"):
        with duckdb.connect() as connection:
            for name in INPUT_TABLES:
                connection.read_parquet(
                    str(data_dirs[data] / f"{name}.parquet")
                ).create_view(name)
            cursor = connection.execute(sql)
            return Result(
                [column[0] for column in cursor.description], cursor.fetchall()
            )

    return execute_sql


@pytest.fixture(scope="session")
def _query_runs(request, spark, data_dirs):
    """Run the selected tests' queries concurrently, since a single query on small data leaves most cores idle."""

    def run_query(name, dataset):
        df = discover_queries()[name](spark.newSession(), str(data_dirs[dataset]))
        return Result(df.columns, df.collect())

    ensure_callback_server_started(spark.sparkContext._gateway)
    query_keys = dict.fromkeys(
        _get_query_marker_args(item)
        for item in request.session.items
        if item.get_closest_marker("query")
    )
    with ThreadPoolExecutor(4) as pool:
        return {key: pool.submit(run_query, *key) for key in query_keys}


def _get_query_marker_args(item):
    marker = item.get_closest_marker("query")
    return marker.args[0], marker.kwargs.get("data", "sample")


@pytest.fixture
def result(request, _query_runs):
    """Return the result of the catalog query named by the test's ``query`` marker."""
    return _query_runs[_get_query_marker_args(request.node)].result()
