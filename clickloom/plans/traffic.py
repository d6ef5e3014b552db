"""Queries for traffic and audience reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.reporting import (
    DailyFileSummary,
    print_traffic_report,
    build_traffic_report,
)
from clickloom.operators import caching, reports, sketches
from clickloom.operators.reconcile import reconcile_error_log
from clickloom.plans.shared_sql import REQUEST_CTES, build_ranked_groups_cte
from clickloom.scratch import new_folder
from clickloom.sources.tables import read_table
from clickloom.sources.versioned import write_snapshot
from clickloom.streaming.monitors import HourlyStatus, LiveAudience
from clickloom.streaming.replay import replay


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_logs")


def traffic_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the six standard reports on the request log."""
    report = build_traffic_report(_read_logs(spark, data_dir))
    print_traffic_report(report)
    return report


TRAFFIC_REPORT_JOB_SQL = f"""WITH {build_ranked_groups_cte("request_logs")}
SELECT report, place, label, request_count FROM ranked_groups
WHERE report = 'gender' OR place <= if(report = 'country', 5, 1)
UNION ALL SELECT 'outcome', 1, 'successful', sum(if(status_code = 200, 1, 0))::BIGINT FROM request_logs
UNION ALL SELECT 'outcome', 2, 'unsuccessful', sum(if(status_code = 200, 0, 1))::BIGINT FROM request_logs
UNION ALL SELECT 'banned', 1, 'banned', count(*) FROM request_logs WHERE is_banned"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by request count, scanning only the country column."""
    country_counts = reports.merge_label_variants(
        reports.count_exact_labels(_read_logs(spark, data_dir), ["country"])
    )
    return reports.get_top_groups(country_counts, 5).selectExpr(
        "place", "label AS country", "request_count"
    )


TOP_COUNTRIES_SQL = f"""WITH {build_ranked_groups_cte("request_logs")}
SELECT place, label AS country, request_count FROM ranked_groups WHERE report = 'country' AND place <= 5"""


def country_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request counts, outcomes, distinct clients and traffic share by country."""
    return reports.summarize_country_traffic(_read_logs(spark, data_dir))


COUNTRY_TRAFFIC_REPORT_SQL = """
SELECT lower(coalesce(country, '')) AS country, count(*) AS requests, count(*) FILTER (status_code = 200) AS successful,
       count(*) FILTER (status_code = 400) AS denied, count(*) FILTER (is_banned) AS banned,
       count(DISTINCT client_ip) FILTER (client_ip <> '') AS client_count, count(*) / sum(count(*)) OVER () AS share
FROM request_logs GROUP BY 1"""


def audience_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of request counts by gender, age group, income group and time of day."""
    return reports.build_audience_cube(_read_logs(spark, data_dir))


AUDIENCE_BREAKDOWN_SQL = """
SELECT grouping(g, a, i, t)::INTEGER AS rolled_up, coalesce(g, '(all)') AS gender, coalesce(a, '(all)') AS age_group,
       coalesce(i, '(all)') AS income_group, coalesce(t, '(all)') AS time_of_day, count(*) AS requests,
       count(*) FILTER (status_code = 200) AS successful, count(*) FILTER (is_banned) AS banned
FROM (SELECT lower(coalesce(gender, '')) AS g, lower(coalesce(age_group, '')) AS a,
             lower(coalesce(income_group, '')) AS i, lower(time_of_day) AS t, status_code, is_banned FROM request_logs)
GROUP BY CUBE (g, a, i, t) HAVING count(*) > 0"""


def top_files_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently served files per country."""
    return reports.top_files_per_country(_read_logs(spark, data_dir))


TOP_FILES_PER_COUNTRY_SQL = """
SELECT country, row_number() OVER (PARTITION BY country ORDER BY served DESC, requested_file)::INTEGER AS place,
       requested_file, served, served / sum(served) OVER (PARTITION BY country) AS share
FROM (SELECT lower(coalesce(country, '')) AS country, requested_file, count(*) AS served
      FROM request_logs WHERE status_code = 200 GROUP BY ALL)
QUALIFY place <= 5"""


def failing_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize errors by file and error code, suggesting case-insensitive name matches for missing files."""
    return reports.summarize_file_errors(
        read_table(spark, data_dir, "error_logs"),
        read_table(spark, data_dir, "site_objects"),
    )


FAILING_FILES_REPORT_SQL = """
SELECT *, (SELECT min(object_name) FROM site_objects
           WHERE lower(object_name) = lower(requested_file) AND NOT exists_now) AS suggestion
FROM (SELECT requested_file, error_code, count(*) AS error_count, min(request_time) AS first_time,
             max(request_time) AS last_time, count(DISTINCT request_time::DATE) AS day_count,
             requested_file IN (SELECT object_name FROM site_objects) AS exists_now
      FROM error_logs GROUP BY requested_file, error_code)"""


def object_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how recently each object was served, to guide caching and archiving."""
    return reports.summarize_object_usage(
        read_table(spark, data_dir, "site_objects"), _read_logs(spark, data_dir)
    )


OBJECT_USAGE_SQL = """
SELECT object_name, size_bytes, count(id) AS served, count(id) * size_bytes AS bytes_served,
       max(request_time) AS last_served,
       ((SELECT max(request_time)::DATE FROM request_logs) - max(request_time)::DATE)::INTEGER AS idle_days
FROM (SELECT object_name, octet_length(content_bytes) AS size_bytes FROM site_objects)
LEFT JOIN request_logs ON requested_file = object_name AND status_code = 200 GROUP BY object_name, size_bytes"""


def failure_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly failure rates and flag spikes against a trailing 24-hour baseline."""
    return reports.detect_failure_spikes(_read_logs(spark, data_dir))


FAILURE_SPIKE_HOURS_SQL = """
SELECT *, failures / requests AS failure_rate, sum(failures) OVER earlier / sum(requests) OVER earlier AS baseline_rate,
       coalesce(failures >= 10 AND failures * sum(requests) OVER earlier > 2 * requests * sum(failures) OVER earlier,
                false) AS is_spike
FROM (SELECT date_trunc('hour', request_time) AS hour_start, count(*) AS requests,
             count(*) FILTER (status_code <> 200) AS failures FROM request_logs GROUP BY ALL)
WINDOW earlier AS (ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)"""


def error_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the error log against the request log and report missing or surplus entries."""
    return reconcile_error_log(
        _read_logs(spark, data_dir), read_table(spark, data_dir, "error_logs")
    )


ERROR_LOG_RECONCILIATION_SQL = """
SELECT request_time, requested_file, error_code, coalesce(failed, 0) AS in_request_log,
       coalesce(logged, 0) AS in_error_log, if(in_error_log < in_request_log, 'lost', 'surplus') AS verdict
FROM (SELECT request_time, requested_file, status_code AS error_code, count(*) AS failed
      FROM request_logs WHERE status_code <> 200 GROUP BY ALL)
FULL JOIN (SELECT request_time, requested_file, error_code, count(*) AS logged FROM error_logs GROUP BY ALL)
USING (request_time, requested_file, error_code) WHERE in_request_log <> in_error_log"""


def daily_file_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log into a summary table keyed by date and file, in three batches ordered by ascending ID."""
    summary = DailyFileSummary(spark, new_folder(spark, "file-summary"))
    summary.backfill(_read_logs(spark, data_dir))
    return summary.read()


DAILY_FILE_SUMMARY_UPSERT_SQL = """
SELECT request_time::DATE AS request_date, requested_file, count(*) AS requests,
       count(*) FILTER (status_code = 200) AS successful, count(*) FILTER (is_banned) AS banned,
       max(request_time) AS last_time
FROM request_logs GROUP BY ALL"""


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per day and country, then merge them to estimate distinct clients per day, week and month."""
    daily_sketches = write_snapshot(
        sketches.build_daily_client_sketches(_read_logs(spark, data_dir)),
        new_folder(spark, "client-sketches"),
    )
    return sketches.estimate_clients_per_period(daily_sketches)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP addresses and files that account for at least 0.1% of traffic, with estimated counts."""
    return sketches.find_heavy_hitters(_read_logs(spark, data_dir))


def hourly_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a table of request counts by one-hour tumbling window and status code."""
    service = HourlyStatus(spark, new_folder(spark, "hourly-status"))
    replay(
        service.catch_up,
        (
            _read_logs(spark, data_dir).select(
                "id", "request_time", "status_code", "is_banned"
            ),
            "id",
        ),
    )
    return service.read()


HOURLY_STATUS_STREAM_SQL = """
SELECT date_trunc('hour', request_time) AS hour_start, status_code, count(*) AS requests,
       count(*) FILTER (is_banned) AS banned
FROM request_logs GROUP BY ALL"""


def live_audience_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests into top-five lists of countries, genders, age groups and income groups."""
    service = LiveAudience(spark, new_folder(spark, "live-audience"))
    replay(service.catch_up, (read_table(spark, data_dir, "raw_requests"), "id"))
    return service.read()


LIVE_AUDIENCE_STREAM_SQL = f"""WITH {REQUEST_CTES}, {build_ranked_groups_cte("requests")}
SELECT report, place, label, request_count FROM ranked_groups WHERE place <= 5"""


def cache_hit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reads and bytes an LRU file cache would save at each power-of-two capacity."""
    reads = caching.get_served_reads(
        _read_logs(spark, data_dir), read_table(spark, data_dir, "site_objects")
    )
    return caching.compute_hit_curve(caching.compute_reuse_distances(reads))
