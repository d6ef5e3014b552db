"""Spark session creation, scoped configuration and tuning helpers."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterative and streaming jobs checkpoint often, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins on IP addresses and file names rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 4_000_000
_ROWS_PER_SMALL_TASK = 200_000

# Active scopes per session and config key, in entry order, each mapped to the value it restores on exit.
_active_scopes: WeakKeyDictionary[SparkSession, dict[str, dict[object, str | None]]] = (
    WeakKeyDictionary()
)
_settings_lock = Lock()


def build_session(
    name: str = "clickloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` take precedence over cluster SQL settings, then library SQL defaults."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in get_unset_defaults(spark, SQL_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries in ``defaults`` whose keys are not set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit.

    Scopes in different threads may exit in any order. For each setting, the most recent active scope takes precedence.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_scoped_setting(spark, key, str(value)))
        yield


@contextmanager
def _scoped_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    scope = object()
    with _settings_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        scopes = _active_scopes.setdefault(spark, {}).setdefault(key, {})
        scopes[scope] = previous_value
    try:
        yield
    finally:
        with _settings_lock:
            newer_scopes = list(scopes)[list(scopes).index(scope) + 1 :]
            previous_value = scopes.pop(scope)
            if newer_scopes:
                # Pass the saved value to the next scope, which would otherwise restore this override permanently.
                scopes[newer_scopes[0]] = previous_value
            elif previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Estimate a partition count for workloads that AQE cannot size: iterative jobs and streaming state.

    Starts from ``spark.sql.shuffle.partitions``, lowering it if partitions would be nearly empty and
    raising it if they would not fit in memory.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_partitions = math.ceil(row_count / _MIN_ROWS_PER_TASK)
    min_partitions = math.ceil(row_count / _MAX_ROWS_PER_TASK)
    return max(2, min_partitions, min(shuffle_partitions, max_partitions))


def get_small_task_settings(spark: SparkSession, row_count: int) -> dict[str, object]:
    """Return SQL settings that scale task count rather than task size, for workloads with several sorts per stage.

    Spark sizes tasks by compressed bytes, while each sort holds its own uncompressed copy of the rows.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return {
        "spark.sql.shuffle.partitions": max(
            shuffle_partitions, math.ceil(row_count / _ROWS_PER_SMALL_TASK)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "6m",
        "spark.sql.files.maxPartitionBytes": "8m",
    }


def get_rows_per_small_task() -> int:
    """Return the target row count per task used by :func:`get_small_task_settings`."""
    return _ROWS_PER_SMALL_TASK


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, wait for all to finish, and return their results in input order."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid a job on Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
