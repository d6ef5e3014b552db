"""Streaming metrics for traffic, alerts and timings, each persisted as a table and exposed through ``read``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from clickloom.functions.times import time_bucket
from clickloom.operators import reports, timings, visits
from clickloom.operators.alerts import count_alerts_per_window, with_string_fields
from clickloom.operators.joins import build_key_set, pruned_to
from clickloom.operators.requests import enrich_requests
from clickloom.scratch import checkpoint
from clickloom.sources.keyed import KeyedTable, CompactingWriter
from clickloom.sources.versioned import (
    Delivery,
    PartitionedTable,
    get_current_version,
    read_snapshot,
    write_snapshot,
)
from clickloom.streaming.repeats import deduplicate_stream
from clickloom.streaming.runner import foreach_batch
from clickloom.streaming.service import Service


def _batch_merge_id(number: int) -> Delivery:
    return Delivery("stream", number)


def _upsert_changes(
    counts: DataFrame, table: PartitionedTable, key: list[str]
) -> DataStreamWriter:
    return foreach_batch(
        counts,
        lambda updates, number: table.upsert(updates, key, _batch_merge_id(number)),
        "update",
    )


class HourlyStatus(Service):
    """Counts requests per clock hour and status. Late log rows update the hour they belong to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = "hour_start timestamp_ntz, status_code int, requests long, banned long"
        self._table = PartitionedTable(
            spark, f"{root}/counts", schema, F.trunc(F.to_date("hour_start"), "month")
        )

    def writers(self, logs: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "count": _upsert_changes(
                reports.count_hourly_statuses(logs),
                self._table,
                ["hour_start", "status_code"],
            )
        }

    def read(self) -> DataFrame:
        return self._table.read()


class DenialWindows(Service):
    """Counts distinct alerts per country in sliding windows to show bursts of denied requests."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = "window_start timestamp_ntz, country string, alerts long"
        self._table = PartitionedTable(
            spark, f"{root}/counts", schema, F.trunc(F.to_date("window_start"), "month")
        )

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        alerts = with_string_fields(
            deduplicate_stream(messages, "message_id"), "country"
        )
        return {
            "count": _upsert_changes(
                count_alerts_per_window(alerts),
                self._table,
                ["window_start", "country"],
            )
        }

    def read(self) -> DataFrame:
        return self._table.read()


class LiveAudience(Service):
    """Tracks the top five countries, genders, age groups and income groups by request count.

    Counts never decrease, so each batch only needs to rank the stored top groups and the groups it updated.
    """

    REPORTS = ("country", "gender", "age_group", "income_group")

    def writers(self, raw_requests: DataFrame) -> dict[str, DataStreamWriter]:
        requests = deduplicate_stream(
            enrich_requests(raw_requests).select("id", *self.REPORTS), "id"
        )
        return {
            "count": foreach_batch(
                reports.count_groups(requests, self.REPORTS), self._refresh, "update"
            )
        }

    def _refresh(self, updates: DataFrame, _: int) -> None:
        snapshot_dir = f"{self.root}/lists"
        candidates = updates
        if get_current_version(self.spark, snapshot_dir):
            candidates = updates.unionByName(
                read_snapshot(self.spark, snapshot_dir).drop("place")
            )
        latest_counts = candidates.groupBy("report", "group").agg(
            F.min("label").alias("label"), F.max("request_count").alias("request_count")
        )
        write_snapshot(reports.get_top_groups(latest_counts, 5, "group"), snapshot_dir)

    def read(self) -> DataFrame:
        return read_snapshot(self.spark, f"{self.root}/lists").drop("group")


class RunningTimings(Service):
    """Tracks the request count and the total and average seconds per stage, writing a snapshot after every batch."""

    def writers(self, request_timings: DataFrame) -> dict[str, DataStreamWriter]:
        def write_summary(totals: DataFrame, _: int) -> None:
            write_snapshot(timings.unpivot_stages(totals), f"{self.root}/summary")

        return {
            "total": foreach_batch(
                timings.compute_stage_totals(request_timings), write_summary, "complete"
            )
        }

    def read(self) -> DataFrame:
        summary = read_snapshot(self.spark, f"{self.root}/summary")
        return summary.select("stage", "requests", "total_seconds", "average_seconds")


class LiveVisits(Service):
    """Sessionizes requests into visits per client IP by capture time. A late request can extend a visit or merge two.

    Visits are stored as partial spans, partitioned by start period and IP hash bucket, and merged on read.
    A batch therefore rewrites only the periods and buckets of its own requests, however late they are, and
    merges spans only for its own IPs. Use a shorter ``period_seconds`` and more ``buckets`` for a busier site.
    Spark's session windows are not used because they need a watermark and sort all requests for an IP in one task.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap_seconds: int = visits.VISIT_GAP_SECONDS,
        period_seconds: int = 86_400,
        buckets: int = 4,
    ) -> None:
        super().__init__(spark, root)
        schema = "client_ip string, started_at timestamp_ntz, ended_at timestamp_ntz, requests long"
        partition_expr = time_bucket(
            F.col("started_at"), period_seconds
        ) * buckets + F.pmod(F.xxhash64("client_ip"), buckets)
        self._table = PartitionedTable(spark, f"{root}/visits", schema, partition_expr)
        self._gap = gap_seconds

    def writers(self, raw_requests: DataFrame) -> dict[str, DataStreamWriter]:
        requests = deduplicate_stream(
            enrich_requests(raw_requests).select("id", "client_ip", "received_at"), "id"
        )
        build_spans = partial(
            visits.activity_spans, time="received_at", gap_seconds=self._gap
        )
        return {"merge": foreach_batch(requests, self._merge, prepare=build_spans)}

    def _merge(self, spans: DataFrame, number: int) -> None:
        if self._table.includes(_batch_merge_id(number)) or not (
            affected_partitions := self._table.partitions_of(spans)
        ):
            return
        stored_spans = self._table.read(affected_partitions)
        client_ips = build_key_set(spans, "client_ip")
        merged_spans = visits.merge_spans(
            spans.unionByName(stored_spans.join(client_ips, "client_ip", "left_semi")),
            self._gap,
        )
        unaffected_spans = stored_spans.join(client_ips, "client_ip", "left_anti")
        self._table.replace(
            affected_partitions,
            merged_spans.unionByName(unaffected_spans),
            _batch_merge_id(number),
        )

    def read(self) -> DataFrame:
        return visits.merge_spans(self._table.read(), self._gap)


class SlowRequests(Service):
    """Joins slow request timings to their log rows across two streams, where either side can be arbitrarily late.

    The query is stateless. Log rows are stored in a lookup table and joined to slow timings by request id. An
    unmatched timing is written with ``is_logged`` false, and written again when its log row arrives in a later batch.
    """

    _TIMED = "total_seconds double, slowest_stage string"
    _LOGGED = "requested_file string, status_code int, country string"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        slow_schema = StructType.fromDDL(
            f"request_id long, {self._TIMED}, is_logged boolean, {self._LOGGED}"
        )
        log_schema = StructType.fromDDL(f"request_id long, {self._LOGGED}")
        self._slow = KeyedTable(
            spark, f"{root}/slow", slow_schema, ("request_id", "is_logged")
        ).create()
        self._seen = KeyedTable(
            spark, f"{root}/log_rows", log_schema, ("request_id",)
        ).create()

    def tables(self) -> tuple[KeyedTable, ...]:
        return self._slow, self._seen

    def writers(
        self, request_timings: DataFrame, logs: DataFrame
    ) -> dict[str, DataStreamWriter]:
        timing_columns, log_columns = (
            StructType.fromDDL(ddl).names for ddl in (self._TIMED, self._LOGGED)
        )
        slow_writer = CompactingWriter(self._slow, timing_columns)
        log_writer = CompactingWriter(self._seen, log_columns)

        def process_batch(batch_df: DataFrame, _: int) -> None:
            new_timings = batch_df.filter("slowest_stage IS NOT NULL").select(
                "request_id", *timing_columns
            )
            new_logs = batch_df.filter("slowest_stage IS NULL").select(
                "request_id", *log_columns
            )
            log_writer.insert_missing(new_logs)
            enriched_timings = new_timings.join(
                pruned_to(log_writer.read(), new_timings, "request_id"),
                "request_id",
                "left",
            )
            unmatched_timings = pruned_to(
                slow_writer.read().filter("NOT is_logged").drop("is_logged"),
                new_logs,
                "request_id",
            )
            output_df = enriched_timings.unionByName(
                new_logs.join(unmatched_timings, "request_id")
            )
            slow_writer.insert_missing(
                checkpoint(
                    output_df.withColumn("is_logged", F.col("status_code").isNotNull())
                )
            )

        log_rows = logs.select(F.col("id").alias("request_id"), *log_columns)
        combined_stream = timings.filter_slow_requests(request_timings).unionByName(
            log_rows, allowMissingColumns=True
        )
        return {"match": foreach_batch(combined_stream, process_batch)}

    def read(self) -> DataFrame:
        latest = F.max_by(F.struct(*self._slow.schema.names), "is_logged")
        return (
            self._slow.read()
            .groupBy("request_id")
            .agg(latest.alias("latest"))
            .select("latest.*")
        )
