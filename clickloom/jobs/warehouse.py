"""Normalized warehouse tables used for model training."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.jobs.ingest import ingest_requests
from clickloom.operators.normalize import (
    get_first_country_per_address,
    to_flat_facts,
    classify_load_outcomes,
)
from clickloom.scratch import materialize
from clickloom.session import run_concurrently
from clickloom.sources.keyed import LOAD, KeyedTable, CompactingWriter


class Warehouse:
    """The address dimension and fact table under a root folder, created if they do not exist.

    Loads are insert-only and idempotent: they add missing keys and never update existing rows.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self.addresses = KeyedTable(
            spark, f"{root}/ip_addresses", schemas.IP_ADDRESSES, ("client_ip",)
        ).create()
        self.facts = KeyedTable(
            spark, f"{root}/request_facts", schemas.REQUEST_FACTS, ("id",)
        ).create()
        self.orphans = KeyedTable(
            spark, f"{root}/orphan_facts", schemas.REQUEST_FACTS, ("id",)
        ).create()

    def adopt(self, addresses: DataFrame, facts: DataFrame) -> list[str]:
        """Import already normalized tables and return the names of the loads created."""
        load_names = run_concurrently(
            self._spark,
            lambda: self.addresses.insert_missing(addresses),
            lambda: self.facts.insert_missing(facts),
        )
        return [name for name in load_names if name]

    def load(self, logs: DataFrame) -> None:
        """Insert a log's new addresses and then its new facts, preserving referential integrity."""
        _load_tables(logs, self.addresses, self.facts)

    def loader(self) -> Callable[[DataFrame], None]:
        """Return a streaming equivalent of :meth:`load` that avoids listing table files for every micro-batch."""
        return partial(
            _load_tables,
            addresses=CompactingWriter(self.addresses),
            facts=CompactingWriter(self.facts),
        )

    def load_known_addresses(self, logs: DataFrame) -> DataFrame:
        """Insert facts whose address exists in the dimension and quarantine the rest in ``orphans``.

        Returns the outcome of each log row; see :func:`~clickloom.operators.normalize.classify_load_outcomes`.
        """
        outcomes = materialize(
            classify_load_outcomes(
                to_flat_facts(logs), self.facts.read(), self.addresses.read()
            ),
            "outcomes",
        )
        run_concurrently(
            self._spark,
            lambda: self.facts.append(outcomes.filter("outcome = 'inserted'")),
            lambda: self.orphans.insert_missing(outcomes.filter("outcome = 'orphan'")),
        )
        return outcomes

    def address_summary(self, previous_loads: Collection[str]) -> DataFrame:
        """Return fact statistics for every address, counting rows from ``previous_loads`` and newer rows separately."""
        fact_stats = (
            mark_new(self.facts, previous_loads)
            .groupBy("client_ip")
            .agg(
                F.count_if(~F.col("is_new")).alias("stored_facts"),
                F.count_if("is_new").alias("added_facts"),
                F.max("age").alias("max_age"),
                F.max("request_time").alias("last_time"),
            )
        )
        summary = mark_new(self.addresses, previous_loads).join(
            fact_stats, "client_ip", "left"
        )
        return summary.fillna(0, ["stored_facts", "added_facts"])


def _load_tables(
    logs: DataFrame,
    addresses: KeyedTable | CompactingWriter,
    facts: KeyedTable | CompactingWriter,
) -> None:
    flat_facts = to_flat_facts(logs)
    addresses.insert_missing(get_first_country_per_address(flat_facts))
    facts.insert_missing(flat_facts)


def mark_new(table: KeyedTable, previous_loads: Collection[str]) -> DataFrame:
    """Return the table's rows with an ``is_new`` flag that is true for rows outside ``previous_loads``.

    Compaction moves rows into a new load, so call this before the table is compacted or receives eight more loads.
    """
    return table.read_with_loads().select(
        *table.schema.names, (~F.col(LOAD).isin(list(previous_loads))).alias("is_new")
    )


def load_captured_requests(
    raw_requests: DataFrame, objects: DataFrame, log_root: str, warehouse: Warehouse
) -> None:
    """Ingest captured requests into the request log, then load them into the warehouse.

    The second stage reads the stored log rather than just the newly ingested rows, so a rerun also recovers
    from a failure between the two stages.
    """
    request_log = ingest_requests(raw_requests, objects, log_root).request_log
    min_id, max_id = raw_requests.agg(F.min("id"), F.max("id")).first()
    warehouse.load(request_log.read().filter(F.col("id").between(min_id, max_id)))
