"""Checkpoint and materialize intermediate results so they survive executor loss.

All data is written to the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.sources import ownership

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_pending_cleanup: ContextVar[list[tuple[SparkSession, str, str]] | None] = ContextVar(
    "to_release", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_DIR_SETTING} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="clickloom-")
    if not checkpoint_dir or urlsplit(shared_dir).path not in checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    parent = f"{get_shared_dir(spark)}/clickloom"
    name = f"{purpose}-{uuid.uuid4().hex}"
    if (scratch_dirs := _pending_cleanup.get()) is not None:
        ownership.claim_path(spark, parent, name)
        scratch_dirs.append((spark, parent, name))
    return f"{parent}/{name}"


@contextmanager
def short_lived() -> Iterator[None]:
    """On exit, delete the scratch directories created inside the block. Results must be written elsewhere."""
    token = _pending_cleanup.set([])
    try:
        yield
    finally:
        scratch_dirs = _pending_cleanup.get()
        _pending_cleanup.reset(token)
        for scratch_dir in scratch_dirs:
            ownership.remove_own(*scratch_dir)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to truncate its lineage. Use for iterative state and small results."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_aggregates(
    frame: DataFrame, *aggregates: str
) -> tuple[DataFrame, list]:
    """Return the result of :func:`checkpoint` and the values of the SQL aggregates, computed in the same pass."""
    observed_df = frame.observe("totals", *map(F.expr, aggregates))
    checkpointed_df = checkpoint(observed_df)
    # Avoid Observation: it waits for a listener event, which Spark can drop when the event queue overflows under load.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("totals")
    return checkpointed_df, [metrics.get(index) for index in range(len(aggregates))]


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, so it is computed only once.

    Use for large results that are read several times: later scans benefit from column pruning, and the
    planner has accurate size statistics when choosing a join strategy.
    """
    spark = frame.sparkSession
    path = new_folder(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """:func:`materialize` the result of ``build_df``, then delete the scratch directories that ``build_df`` created."""
    path = new_folder(spark, purpose)
    with short_lived():
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
