"""Helpers for starting streaming queries and processing their micro-batches with batch code."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from types import MappingProxyType
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickloom.scratch import checkpoint, short_lived
from clickloom.session import scoped_settings, get_unset_defaults
from clickloom.sources import files

# Keyword arguments for DataStreamWriter.trigger, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One row can pack thousands of records, so a row limit alone would send Python a whole partition at once.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}
# On the local filesystem, Spark's default checkpoint manager spawns several shell commands per committed file.
_LOCAL_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


class KeyedOutput(Protocol):
    """A sink that supports both blind appends and inserts that skip existing keys."""

    def append(self, df: DataFrame, /) -> object: ...

    def insert_missing(self, df: DataFrame, /) -> object: ...


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str, trigger: Trigger
) -> StreamingQuery:
    """Start a query that checkpoints to ``checkpoint_dir``. Session settings override the state store defaults."""
    defaults = _STATE_STORE_DEFAULTS | (
        _LOCAL_CHECKPOINT_DEFAULTS if files.is_local(spark, checkpoint_dir) else {}
    )
    with scoped_settings(spark, get_unset_defaults(spark, defaults)):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the others."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    mode: str = "append",
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each prepared micro-batch and its batch ID.

    A batch may be replayed after a restart. Within a run it is computed exactly once, however often ``prepare``
    and ``handler`` read it. Spark disables adaptive query execution in stateful streams, so it is re-enabled for
    both callbacks to handle skewed joins. Their scratch directories are deleted when the batch completes.
    """

    def materialize_batch(batch_df: DataFrame) -> DataFrame:
        if prepare is None:
            return checkpoint(batch_df)
        try:
            return checkpoint(prepare(batch_df.persist()))
        finally:
            batch_df.unpersist()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scoped_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ), short_lived():
            handler(materialize_batch(batch_df), batch_id)

    return stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)


def make_exactly_once_handler(sink: KeyedOutput) -> Callable[[DataFrame, int], None]:
    """Return a :func:`foreach_batch` handler that writes the batches of one run. Keys must be unique across the run.

    A failed batch ends the run, so only the first batch can already have been fully or partially written.
    That batch is deduplicated against the sink; later batches are appended, so their cost depends only on their size.
    """
    is_first_batch = True

    def write_batch(batch_df: DataFrame, _: int) -> None:
        nonlocal is_first_batch
        (sink.insert_missing if is_first_batch else sink.append)(batch_df)
        is_first_batch = False

    return write_batch
