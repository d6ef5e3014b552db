"""Request ingestion: log every request and write additional records for failures and denials."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom import schemas
from clickloom.functions.http import RESTRICTED_COUNTRIES
from clickloom.operators.alerts import encode_alerts
from clickloom.operators.joins import build_key_set, pruned_to
from clickloom.operators.requests import (
    audit_records,
    classify_requests,
    enrich_requests,
    build_error_rows,
    deduplicate_requests,
)
from clickloom.scratch import materialize
from clickloom.session import run_concurrently
from clickloom.sources.keyed import (
    STORED_IN,
    KeyedTable,
    CompactingWriter,
    read_declared_schema,
    collect_source_files,
    is_keyed_table,
)

# Partition outputs by server date. Client clocks can be years off and would scatter files across partitions.
RECEIVED_DATE = "received_date"


class RequestOutputs:
    """The request log, error log, audit records and alert queue under one directory, created if missing.

    The request log supports extra columns and a custom sort order for rewritten files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        log_schema: StructType = schemas.REQUEST_LOGS,
        log_sort_columns: tuple[str, ...] = (),
    ) -> None:
        make_table = partial(KeyedTable, spark, date_partition=RECEIVED_DATE)
        self.request_log = make_table(
            f"{root}/request_logs", log_schema, ("id",), sorted_by=log_sort_columns
        ).create()
        self.error_log = make_table(
            f"{root}/error_logs", schemas.ERROR_LOGS, ("id",)
        ).create()
        self.audit = make_table(
            f"{root}/audit_records", schemas.AUDIT_RECORDS, ("id",), file_format="json"
        ).create()
        self.alerts = make_table(
            f"{root}/alert_messages", schemas.ALERT_MESSAGES, ("message_id",)
        ).create()

    @property
    def tables(self) -> tuple[KeyedTable, ...]:
        """All four output tables, starting with the request log."""
        return self.request_log, self.error_log, self.audit, self.alerts

    def writer(self, log_columns: Sequence[str] = ()) -> OutputWriter:
        """Create a per-run writer that compacts loads across batches and can read back ``log_columns``."""
        log_writer = CompactingWriter(self.request_log, [*log_columns, STORED_IN])
        return OutputWriter(
            log_writer,
            *(CompactingWriter(table, [STORED_IN]) for table in self.tables[1:]),
        )

    def row_counts(self) -> DataFrame:
        """Count rows per request in each output to check for missing or duplicate records."""
        ids_by_output = {
            "error_rows": self.error_log.read().select("id"),
            "audit_rows": self.audit.read().select("id"),
            "alert_rows": self.alerts.read().select(F.col("message_id").alias("id")),
        }
        combined = self.request_log.read().select(
            "id", "requested_file", "status_code", F.lit(1).alias("log_rows")
        )
        for name, output_ids in ids_by_output.items():
            combined = combined.unionByName(
                output_ids.withColumn(name, F.lit(1)), allowMissingColumns=True
            )
        return combined.groupBy("id").agg(
            *(F.max(name).alias(name) for name in ("requested_file", "status_code")),
            *(F.count(name).alias(name) for name in ("log_rows", *ids_by_output)),
        )


@dataclass(frozen=True)
class OutputWriter:
    """Writes materialized :func:`classify_for_outputs` results to all four outputs concurrently."""

    request_log: CompactingWriter
    error_log: CompactingWriter
    audit: CompactingWriter
    alerts: CompactingWriter

    def insert_missing(self, requests: DataFrame) -> None:
        """Insert the rows missing from each output. Safe to retry after a partial write."""
        writes = [
            partial(writer.insert_missing, df) for writer, df in self._fan_out(requests)
        ]
        run_concurrently(requests.sparkSession, *writes)

    def append(self, requests: DataFrame) -> None:
        """Append requests known to be new, skipping the output reads done by :meth:`insert_missing`."""
        run_concurrently(
            requests.sparkSession,
            *(partial(writer.append, df) for writer, df in self._fan_out(requests)),
        )

    def revise_failures(self, requests: DataFrame) -> None:
        """Idempotently replace the error rows and audit records of logged requests to match their new status.

        Only files containing the old records are rewritten. Alerts are unchanged, as denials do not depend on the store.
        """

        def replace_records(writer: CompactingWriter, new_records: DataFrame) -> None:
            stale_records = pruned_to(writer.read(), dates, RECEIVED_DATE).join(
                ids, "id", "left_semi"
            )
            writer.rewrite(
                collect_source_files(stale_records),
                lambda df: df.join(ids, "id", "left_anti"),
            )
            writer.append(new_records)

        if not requests.isEmpty():
            ids = build_key_set(requests, "id")
            dates = build_key_set(requests, RECEIVED_DATE)
            run_concurrently(
                requests.sparkSession,
                *(
                    partial(replace_records, *output)
                    for output in self._failures(requests)
                ),
            )

    def _fan_out(self, requests: DataFrame) -> list[tuple[CompactingWriter, DataFrame]]:
        alerts = encode_alerts(requests, RECEIVED_DATE)
        return [
            (self.request_log, requests),
            *self._failures(requests),
            (self.alerts, alerts),
        ]

    def _failures(
        self, requests: DataFrame
    ) -> list[tuple[CompactingWriter, DataFrame]]:
        return [
            (self.error_log, build_error_rows(requests, RECEIVED_DATE)),
            (self.audit, audit_records(requests, RECEIVED_DATE)),
        ]


def open_stored_logs(spark: SparkSession, root: str) -> dict[str, KeyedTable]:
    """Open whichever of the request and error logs exist under ``root``, using their stored schemas."""
    paths = {name: f"{root}/{name}" for name in ("request_logs", "error_logs")}
    return {
        name: KeyedTable(
            spark, path, read_declared_schema(spark, path), ("id",), RECEIVED_DATE
        )
        for name, path in paths.items()
        if is_keyed_table(spark, path)
    }


def open_stored_outputs(spark: SparkSession, root: str) -> RequestOutputs:
    """Open the ingest outputs under ``root``, including any extra columns in the request log."""
    return RequestOutputs(
        spark, root, read_declared_schema(spark, f"{root}/request_logs")
    )


def classify_for_outputs(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Classify enriched requests and select the columns required by the four outputs."""
    return classify_requests(requests, objects).select(
        *schemas.REQUEST_LOGS.names,
        "http_method",
        "path",
        "received_at",
        F.to_date("received_at").alias(RECEIVED_DATE),
    )


def ingest_requests(
    raw_requests: DataFrame,
    objects: DataFrame,
    root: str,
    restricted_countries: Collection[str] = RESTRICTED_COUNTRIES,
) -> RequestOutputs:
    """Enrich, classify and deduplicate captured requests, then write all four outputs idempotently."""
    outputs = RequestOutputs(raw_requests.sparkSession, root)
    classified_requests = deduplicate_requests(
        classify_for_outputs(
            enrich_requests(raw_requests, restricted_countries), objects
        )
    )
    outputs.writer().insert_missing(materialize(classified_requests, "requests"))
    return outputs
