"""Queries for visitor activity over time, keyed by IP address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import visits
from clickloom.plans.shared_sql import REQUEST_CTES
from clickloom.scratch import new_folder
from clickloom.sources.tables import read_table
from clickloom.streaming.monitors import LiveVisits
from clickloom.streaming.replay import replay


def _numbered_visits_cte(table: str, time: str) -> str:
    over_clause = f"OVER (PARTITION BY client_ip ORDER BY {time}, id)"
    return f"""numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 1800 SECONDS) {over_clause} AS visit
    FROM (SELECT *, {time} - lag({time}) {over_clause} AS pause FROM {table} WHERE client_ip <> '')
)"""


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests by IP address, starting a new session after more than 30 minutes of inactivity."""
    return visits.visitor_sessions(read_table(spark, data_dir, "request_logs"))


VISITOR_SESSIONS_SQL = f"""WITH {_numbered_visits_cte("request_logs", "request_time")}
SELECT client_ip, min(request_time) AS started_at, max(request_time) AS ended_at, count(*) AS requests,
       count(*) FILTER (status_code <> 200) AS failures, count(DISTINCT requested_file) AS file_count,
       first(requested_file ORDER BY request_time, id) AS entry_file,
       last(requested_file ORDER BY request_time, id) AS exit_file
FROM numbered GROUP BY client_ip, visit"""


def visitor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests into a table of visitor sessions."""
    service = LiveVisits(spark, new_folder(spark, "live-visits"))
    replay(service.catch_up, (read_table(spark, data_dir, "raw_requests"), "id"))
    return service.read()


VISITOR_SESSIONS_STREAM_SQL = f"""WITH {REQUEST_CTES}, {_numbered_visits_cte("requests", "received_at")}
SELECT client_ip, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS requests
FROM numbered GROUP BY client_ip, visit"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention, grouping IP addresses by the week they were first seen."""
    return visits.weekly_retention(read_table(spark, data_dir, "request_logs"))


WEEKLY_RETENTION_SQL = """WITH weeks AS (
    SELECT client_ip, date_trunc('week', request_time)::DATE AS week,
           min(week) OVER (PARTITION BY client_ip) AS cohort_week
    FROM request_logs WHERE client_ip <> ''
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(DISTINCT client_ip) AS active_clients,
       cohort_clients, active_clients / cohort_clients AS retention
FROM weeks
JOIN (SELECT cohort_week, count(DISTINCT client_ip) AS cohort_clients FROM weeks GROUP BY 1) USING (cohort_week)
GROUP BY cohort_week, week, cohort_clients"""


def ban_evasion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests served within ten minutes after the same IP was denied, which suggests a changed country header."""
    return visits.detect_ban_evasion(read_table(spark, data_dir, "request_logs"))


BAN_EVASION_SQL = """
SELECT id, client_ip, country, denial.id AS denied_id, denial.country AS denied_country,
       date_sub('second', denial.time, request_time) AS seconds_after
FROM (SELECT *, max(if(status_code = 400, {'time': request_time, 'id': id, 'country': country}, NULL))
                    OVER (PARTITION BY client_ip ORDER BY request_time, id) AS denial
      FROM request_logs WHERE client_ip <> '')
WHERE status_code = 200 AND request_time - denial.time <= INTERVAL 600 SECONDS"""
