"""Point-in-time classification of streaming requests against a changing object store."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions.http import RESTRICTED_COUNTRIES
from clickloom.jobs.ingest import RECEIVED_DATE, OutputWriter, RequestOutputs
from clickloom.operators.joins import (
    hide_partitioning,
    build_key_set,
    prefilter_by_keys,
    pruned_to,
)
from clickloom.operators.ordering import as_of_join
from clickloom.operators.requests import (
    classify_requests,
    enrich_requests,
    request_status,
)
from clickloom.schemas import LIVE_REQUEST_LOGS, STORE_HISTORY
from clickloom.scratch import checkpoint, materialize
from clickloom.sources.keyed import (
    STORED_IN,
    KeyedTable,
    CompactingWriter,
    collect_source_files,
)
from clickloom.sources.site_folder import list_object_tree
from clickloom.sources.versioned import (
    get_current_version,
    read_snapshot,
    write_snapshot,
)
from clickloom.streaming.repeats import deduplicate_stream
from clickloom.streaming.runner import foreach_batch, make_exactly_once_handler
from clickloom.streaming.service import Service

_OUTCOME_COLUMNS = ("status_code", "changed_at", "change_id")
_REQUEST_COLUMNS = [
    name for name in LIVE_REQUEST_LOGS.names if name not in _OUTCOME_COLUMNS
]
# Columns needed to reclassify a logged request and describe its failure.
_CORRECTION_COLUMNS = (
    "requested_file",
    "received_at",
    "http_method",
    "is_banned",
    "request_time",
    "country",
    "path",
)


class LiveStoreIngest(Service):
    """Classifies each request against the store as of the time it was received, and writes to the four ``outputs``.

    The service reads two streams, requests and store changes, in which rows can arrive arbitrarily late. Each request
    is matched to its file's latest change at or before ``received_at``, with ties broken by the highest ``change_id``.
    Without a match it falls back to the initial store, ``objects``: a DataFrame, a function returning one, or a
    directory path. This is snapshotted on the first start, so later directory changes do not affect a restart.

    Each batch appends its requests to ``log`` with the matched ``change_id`` and ``changed_at``. A late change
    corrects the rows it applies to and, where their status changes, inserts, updates or deletes their
    error rows and audit records. Only data files containing those rows are rewritten. Rewritten and compacted log
    files are sorted by requested file, so each change touches few of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        objects: DataFrame | Callable[[], DataFrame] | str,
        restricted: Collection[str] = RESTRICTED_COUNTRIES,
    ) -> None:
        super().__init__(spark, root)
        sort_columns = ("requested_file",)
        self.outputs = RequestOutputs(spark, root, LIVE_REQUEST_LOGS, sort_columns)
        self.log = self.outputs.request_log
        self.changes = KeyedTable(
            spark,
            f"{root}/changes",
            STORE_HISTORY,
            ("change_id",),
            sorted_by=sort_columns,
        ).create()
        self._objects = objects
        self._restricted = restricted

    def tables(self) -> tuple[KeyedTable, ...]:
        return *self.outputs.tables, self.changes

    def writers(
        self, raw_requests: DataFrame, site_changes: DataFrame
    ) -> dict[str, DataStreamWriter]:
        objects = self._starting_store()
        object_count = objects.count()
        history_writer = CompactingWriter(self.changes, STORE_HISTORY.names[1:])
        output_writer = self.outputs.writer([*_CORRECTION_COLUMNS, *_OUTCOME_COLUMNS])
        append = make_exactly_once_handler(output_writer)

        # All three steps are idempotent, so a batch interrupted between them is safe to retry.
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            changes = checkpoint(
                batch_df.filter("change_id IS NOT NULL")
                .select(*STORE_HISTORY.names)
                .distinct()
            )
            history_writer.insert_missing(changes)
            _correct_logged_rows(output_writer, changes)
            requests = batch_df.filter("id IS NOT NULL").select(
                *_REQUEST_COLUMNS, F.to_date("received_at").alias(RECEIVED_DATE)
            )
            store = prefilter_by_keys(
                objects, "object_name", requests, "requested_file", object_count
            )
            append(
                checkpoint(_classify(requests, store, history_writer.read())), batch_id
            )

        requests = deduplicate_stream(
            enrich_requests(raw_requests, self._restricted).select(*_REQUEST_COLUMNS),
            "id",
        )
        changes = site_changes.select(
            "change_id", "object_name", "changed_at", F.col("content_bytes").isNotNull()
        )
        combined_stream = requests.unionByName(
            changes.toDF(*STORE_HISTORY.names), allowMissingColumns=True
        )
        return {"classify": foreach_batch(combined_stream, process_batch)}

    def read(self) -> DataFrame:
        """Return every logged request with its file, status and matched change id."""
        return self.log.read().select(
            "id", "requested_file", "status_code", "change_id"
        )

    def _starting_store(self) -> DataFrame:
        snapshot_dir = f"{self.root}/starting_store"
        objects = self._objects
        if get_current_version(self.spark, snapshot_dir):
            return read_snapshot(self.spark, snapshot_dir)
        objects = objects() if callable(objects) else objects
        objects = (
            list_object_tree(self.spark, objects)
            if isinstance(objects, str)
            else objects
        )
        return write_snapshot(objects.select("object_name", "read_error"), snapshot_dir)


def _with_latest_change(requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``recent``, the latest change to each request's file as of ``received_at``, or null if there is none."""
    versions = changes.selectExpr(
        "requested_file", "changed_at AS received_at", "change_id", "is_upload"
    )
    return as_of_join(requests, versions, "requested_file", ["received_at"])


def _apply_change(df: DataFrame, change: Column) -> DataFrame:
    """Update the outcome columns of classified rows from ``change``. Rows with a null change are left as is."""
    outcome = {
        "status_code": request_status(
            is_stored=change["is_upload"], read_error=F.lit(False)
        ),
        "changed_at": change["received_at"],
        "change_id": change["change_id"],
    }
    return df.withColumns(
        {name: F.nvl2(change, value, name) for name, value in outcome.items()}
    )


def _classify(requests: DataFrame, objects: DataFrame, history: DataFrame) -> DataFrame:
    """Classify new requests, shuffling only changes to requested files and requests for changed files."""
    requested_files = build_key_set(requests, "requested_file")
    changes = checkpoint(
        pruned_to(history, requested_files, "requested_file").join(
            requested_files, "requested_file", "left_semi"
        )
    )
    changed_files = build_key_set(changes, "requested_file")
    null_change_columns = {
        name: F.lit(None).cast(LIVE_REQUEST_LOGS[name].dataType)
        for name in ("changed_at", "change_id")
    }
    baseline_df = (
        classify_requests(requests, objects)
        .select(*requests.columns, "status_code")
        .withColumns(null_change_columns)
    )
    baseline_df = hide_partitioning(baseline_df, "requested_file")
    affected_df = _with_latest_change(
        baseline_df.join(changed_files, "requested_file", "left_semi"), changes
    )
    unaffected_df = baseline_df.join(changed_files, "requested_file", "left_anti")
    return (
        _apply_change(affected_df, F.col("recent"))
        .drop("recent")
        .unionByName(unaffected_df)
    )


def _correct_logged_rows(output_writer: OutputWriter, changes: DataFrame) -> None:
    """Rewrite logged rows for which ``changes`` contains a newer applicable change than the one recorded."""
    log = output_writer.request_log
    earliest = changes.agg(F.min("changed_at").cast("string")).first()[0]
    if earliest is None:
        return
    since = F.lit(earliest).cast("timestamp_ntz")
    logged_df = log.read().filter(
        (F.col(RECEIVED_DATE) >= F.to_date(since)) & (F.col("received_at") >= since)
    )
    if logged_df.isEmpty():
        return
    changed_files = build_key_set(changes, "requested_file")
    candidates = pruned_to(logged_df, changed_files, "requested_file").join(
        changed_files, "requested_file", "left_semi"
    )
    is_later = "(recent.received_at, recent.change_id) > (changed_at AS received_at, change_id)"
    stale_df = _with_latest_change(candidates, changes).filter(
        f"recent IS NOT NULL AND (change_id IS NULL OR {is_later})"
    )
    corrections = materialize(
        stale_df.withColumn("logged_status", F.col("status_code")), "corrections"
    )

    def apply_corrections(df: DataFrame) -> DataFrame:
        return _apply_change(
            df.join(corrections.select("id", "recent"), "id", "left"), F.col("recent")
        )

    # Rewrite the log last: while it is still stale, a retry finds the same corrections.
    output_writer.revise_failures(
        _apply_change(corrections, F.col("recent")).filter(
            "status_code != logged_status"
        )
    )
    log.rewrite(collect_source_files(corrections), apply_corrections)
