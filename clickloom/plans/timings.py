"""Queries for per-stage request latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.times import to_micros
from clickloom.jobs.reporting import publish_timing_snapshots
from clickloom.operators import timings
from clickloom.operators.concurrency import compute_hourly_peaks
from clickloom.plans.shared_sql import STAGE_ROWS_CTE
from clickloom.scratch import new_folder
from clickloom.sources.tables import read_table
from clickloom.streaming.monitors import RunningTimings, SlowRequests
from clickloom.streaming.replay import replay
from clickloom.streaming.timing_log import TimingLog


def _read_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_timings")


def stage_timing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the cumulative total and average seconds per stage every 1,000 requests and after the last request."""
    snapshots = publish_timing_snapshots(
        _read_timings(spark, data_dir), new_folder(spark, "timing-snapshots")
    )
    return snapshots.select(
        "requests", "stage", "last_request_id", "total_seconds", "average_seconds"
    )


STAGE_TIMING_JOB_SQL = f"""WITH {STAGE_ROWS_CTE}
SELECT count(*) OVER so_far AS requests, stage, request_id AS last_request_id,
       sum(coalesce(seconds, 0)) OVER so_far AS total_seconds, avg(coalesce(seconds, 0)) OVER so_far AS average_seconds
FROM stage_rows WINDOW so_far AS (PARTITION BY stage ORDER BY finished_at, request_id)
QUALIFY requests % 1000 = 0 OR requests = (SELECT count(*) FROM request_timings)"""


def timing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and average seconds per stage over all requests, matching the final snapshot without a sort."""
    summary = timings.unpivot_stages(
        timings.compute_stage_totals(_read_timings(spark, data_dir))
    )
    return summary.select("stage", "requests", "total_seconds", "average_seconds")


TIMING_SUMMARY_SQL = f"""WITH {STAGE_ROWS_CTE}
SELECT stage, count(*) AS requests, sum(coalesce(seconds, 0)) AS total_seconds,
       avg(coalesce(seconds, 0)) AS average_seconds
FROM stage_rows GROUP BY stage"""


def latency_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average, exact percentiles and maximum of latency by stage and response status."""
    return timings.latency_by_status(
        _read_timings(spark, data_dir), read_table(spark, data_dir, "request_logs")
    )


LATENCY_BY_STATUS_SQL = f"""WITH {STAGE_ROWS_CTE}
SELECT status_code, stage, requests, timed, average_seconds, sorted[(timed * 50 + 99) // 100] AS p50,
       sorted[(timed * 95 + 99) // 100] AS p95, sorted[(timed * 99 + 99) // 100] AS p99, sorted[timed] AS max_seconds
FROM (SELECT coalesce(status_code, 0) AS status_code, stage, count(*) AS requests, count(seconds) AS timed,
             avg(coalesce(seconds, 0)) AS average_seconds, list(seconds ORDER BY seconds NULLS LAST) AS sorted
      FROM stage_rows LEFT JOIN request_logs ON id = request_id GROUP BY ALL)"""


def approx_stage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median and tail latency per stage using sketches."""
    return timings.approximate_daily_percentiles(_read_timings(spark, data_dir))


def running_timings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the timings into a running count, total and average per stage."""
    service = RunningTimings(spark, new_folder(spark, "running-timings"))
    replay(service.catch_up, (_read_timings(spark, data_dir), "request_id"))
    return service.read()


RUNNING_TIMINGS_STREAM_SQL = TIMING_SUMMARY_SQL


def timing_interval_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the timings, write a summary to a text log every 1,000 requests and on close, and return the log."""
    service = TimingLog(spark, new_folder(spark, "timing-log"))
    replay(
        service.catch_up,
        (_read_timings(spark, data_dir), to_micros(F.col("finished_at"))),
    )
    service.close()
    return service.read()


TIMING_INTERVAL_STREAM_SQL = f"""
SELECT 'timing summary after ' || requests || ' requests' AS label, stage, requests, total_seconds, average_seconds
FROM ({STAGE_TIMING_JOB_SQL}) WHERE requests % 1000 = 0
UNION ALL SELECT 'final timing summary', * FROM ({TIMING_SUMMARY_SQL})"""


def slow_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the timing and request log streams to report each slow request with its log row."""
    service = SlowRequests(spark, new_folder(spark, "slow-requests"))
    logs = read_table(spark, data_dir, "request_logs").select(
        "id", "requested_file", "status_code", "country"
    )
    replay(
        service.catch_up, (_read_timings(spark, data_dir), "request_id"), (logs, "id")
    )
    return service.read()


SLOW_REQUEST_STREAM_SQL = f"""WITH {STAGE_ROWS_CTE}
SELECT slow.*, id IS NOT NULL AS is_logged, requested_file, status_code, country
FROM (SELECT request_id, sum(seconds) AS total_seconds,
             first(stage ORDER BY seconds DESC NULLS LAST, stage) AS slowest_stage
      FROM stage_rows GROUP BY request_id HAVING max(seconds) > 0.5) AS slow
LEFT JOIN request_logs ON id = request_id"""


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly peaks of concurrent requests and database connections, and the time with any request in flight."""
    return compute_hourly_peaks(_read_timings(spark, data_dir))


PEAK_CONCURRENCY_SQL = f"""WITH {STAGE_ROWS_CTE}, spans AS (
    SELECT epoch_us(finished_at) AS stop, stop - sum(round(coalesce(seconds, 0) * 1e6)::HUGEINT) AS start,
           stop - sum(round(seconds * 1e6)::HUGEINT) FILTER (stage = 'db_insert_seconds') AS connected
    FROM stage_rows GROUP BY request_id, finished_at
), hours AS (
    SELECT date_trunc('hour', finished_at)::TIMESTAMP AS hour_start, count(*) AS requests
    FROM request_timings GROUP BY 1
), steps AS (
    SELECT start AS instant, 1 AS opened, 0 AS connecting FROM spans UNION ALL SELECT connected, 0, 1 FROM spans
    UNION ALL SELECT stop, -1, -1 FROM spans
    UNION ALL SELECT epoch_us(hour_start) + unnest([0, 3600000000]), 0, 0 FROM hours
), levels AS (
    SELECT instant, lead(instant) OVER so_far - instant AS duration,
           sum(sum(opened)) OVER so_far AS in_flight, sum(sum(connecting)) OVER so_far AS connections
    FROM steps GROUP BY instant WINDOW so_far AS (ORDER BY instant)
)
SELECT hour_start, requests, max(in_flight)::BIGINT AS peak_requests,
       make_timestamp(first(instant ORDER BY in_flight DESC, instant)::BIGINT) AS peak_at,
       max(connections)::BIGINT AS peak_connections, sum(if(in_flight > 0, duration, 0)) / 1e6 AS busy_seconds
FROM hours JOIN levels ON instant >= epoch_us(hour_start) AND instant < epoch_us(hour_start) + 3600000000
GROUP BY ALL"""
