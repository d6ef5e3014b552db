"""Streaming ingestion into the request logs and the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions.http import RESTRICTED_COUNTRIES
from clickloom.jobs.ingest import RequestOutputs, classify_for_outputs
from clickloom.jobs.warehouse import Warehouse
from clickloom.operators.joins import prefilter_by_keys
from clickloom.operators.requests import enrich_requests
from clickloom.sources.keyed import KeyedTable
from clickloom.streaming.repeats import deduplicate_stream
from clickloom.streaming.runner import foreach_batch, make_exactly_once_handler
from clickloom.streaming.service import Service


class RequestIngest(Service):
    """Classifies incoming requests against an object store and writes to the four ``outputs`` exactly once.

    ``objects`` is a static DataFrame, or a function that lists the store on every batch to pick up new uploads.
    If a change stream is available, :class:`~clickloom.streaming.live_store.LiveStoreIngest` gives exact results.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        objects: DataFrame | Callable[[], DataFrame],
        restricted: Collection[str] = RESTRICTED_COUNTRIES,
    ) -> None:
        super().__init__(spark, root)
        self.outputs = RequestOutputs(spark, root)
        self._objects = objects
        self._object_count: int | None = None
        self._restricted = restricted

    def tables(self) -> tuple[KeyedTable, ...]:
        return self.outputs.tables

    def writers(self, raw_requests: DataFrame) -> dict[str, DataStreamWriter]:
        requests = deduplicate_stream(
            enrich_requests(raw_requests, self._restricted), "id"
        )
        return {
            "ingest": foreach_batch(
                requests,
                make_exactly_once_handler(self.outputs.writer()),
                prepare=self._classify,
            )
        }

    def _classify(self, batch_df: DataFrame) -> DataFrame:
        is_static = isinstance(self._objects, DataFrame)
        objects = self._objects if is_static else self._objects()
        if self._object_count is None or not is_static:
            self._object_count = objects.count()
        return classify_for_outputs(
            batch_df,
            prefilter_by_keys(
                objects, "object_name", batch_df, "requested_file", self._object_count
            ),
        )


class LogNormalizer(Service):
    """Loads each micro-batch of log rows into the ``warehouse``, skipping rows that are already loaded."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.warehouse = Warehouse(spark, root)

    def tables(self) -> tuple[KeyedTable, ...]:
        return self.warehouse.addresses, self.warehouse.facts, self.warehouse.orphans

    def writers(self, logs: DataFrame) -> dict[str, DataStreamWriter]:
        load = self.warehouse.loader()
        return {"normalize": foreach_batch(logs, lambda batch_df, _: load(batch_df))}
