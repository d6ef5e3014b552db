"""Sessionization, retention and ban evasion detection per client IP.

A single gateway IP can account for a large share of all traffic, so nothing here sorts all rows of an
IP in one task. To handle this skew, rows are first aggregated into time buckets; a window partitioned
by IP then processes at most one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.http import DENIED, SERVED, has_status
from clickloom.functions.times import seconds_interval, seconds_between, time_bucket
from clickloom.operators.ordering import asof_self_join

VISIT_GAP_SECONDS = 1_800
EVASION_SECONDS = 600


def _has_address() -> Column:
    return F.col("client_ip") != ""


def _sessionize(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Assign each activity span a session number (``visit``) within its client IP. Spans may overlap."""
    client_window = Window.partitionBy("client_ip").orderBy("started_at")
    active_until = F.max("ended_at").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "follows_gap",
            F.col("started_at") - active_until > seconds_interval(gap_seconds),
        )
        .withColumn("visit", F.count_if("follows_gap").over(client_window))
        .drop("follows_gap")
    )


def activity_spans(
    requests: DataFrame, time: str, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Aggregate requests into one span per client IP and ``gap_seconds`` bucket, so no span has a session gap."""
    return (
        requests.filter(_has_address())
        .groupBy("client_ip", time_bucket(F.col(time), gap_seconds).alias("slot"))
        .agg(
            F.min(time).alias("started_at"),
            F.max(time).alias("ended_at"),
            F.count("*").alias("requests"),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Merge each client IP's spans, or existing sessions, that are at most ``gap_seconds`` apart."""
    return (
        _sessionize(spans, gap_seconds)
        .groupBy("client_ip", "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("requests").alias("requests"),
        )
        .drop("visit")
    )


def visitor_sessions(
    logs: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Return each session's time range, request, failure and distinct file counts, and entry and exit files."""
    bucketed = logs.filter(_has_address()).withColumn(
        "slot", time_bucket(F.col("request_time"), gap_seconds)
    )
    spans = bucketed.groupBy("client_ip", "slot").agg(
        F.min("request_time").alias("started_at"),
        F.max("request_time").alias("ended_at"),
    )
    session_window = Window.partitionBy("client_ip", "visit")
    session_bounds = _sessionize(spans, gap_seconds).withColumns(
        {
            "started_at": F.min("started_at").over(session_window),
            "ended_at": F.max("ended_at").over(session_window),
        }
    )
    return (
        bucketed.join(session_bounds, ["client_ip", "slot"])
        .groupBy("client_ip", "started_at", "ended_at", "requested_file")
        .agg(
            F.expr("min(if(request_time = started_at, id, NULL)) AS opening_id"),
            F.expr("max(if(request_time = ended_at, id, NULL)) AS closing_id"),
            F.count("*").alias("requests"),
            F.count_if(~has_status(SERVED)).alias("failures"),
        )
        .groupBy("client_ip", "started_at", "ended_at")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("failures").alias("failures"),
            F.count("*").alias("file_count"),
            F.min_by("requested_file", "opening_id").alias("entry_file"),
            F.max_by("requested_file", "closing_id").alias("exit_file"),
        )
    )


def weekly_retention(logs: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of client IPs first seen in the same week. Weeks start on Monday."""
    week = F.trunc(F.to_date("request_time"), "week").alias("week")
    cohort_size = F.first("active_clients").over(
        Window.partitionBy("cohort_week").orderBy("weeks_later")
    )
    return (
        logs.filter(_has_address())
        .select("client_ip", week)
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("client_ip")))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("active_clients"))
        .withColumn("cohort_clients", cohort_size)
        .withColumn("retention", F.col("active_clients") / F.col("cohort_clients"))
    )


def detect_ban_evasion(
    logs: DataFrame, within_seconds: int = EVASION_SECONDS
) -> DataFrame:
    """Return requests served within ``within_seconds`` after a denial of the same IP, with the latest such denial."""
    served_or_denied = logs.filter(
        _has_address() & F.col("status_code").isin(SERVED, DENIED)
    )
    matched = asof_self_join(
        served_or_denied,
        key="client_ip",
        time="request_time",
        tiebreak="id",
        within_seconds=within_seconds,
        where=has_status(DENIED),
        keep=["country"],
    )
    return matched.filter(has_status(SERVED) & F.col("recent").isNotNull()).select(
        "id",
        "client_ip",
        "country",
        F.col("recent.id").alias("denied_id"),
        F.col("recent.country").alias("denied_country"),
        seconds_between(F.col("recent.request_time"), F.col("request_time")).alias(
            "seconds_after"
        ),
    )
