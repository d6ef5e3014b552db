"""Queries on captured requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom import schemas
from clickloom.jobs.ingest import ingest_requests
from clickloom.operators import quality, requests
from clickloom.operators.requests import deduplicate_requests
from clickloom.plans.shared_sql import CLASSIFIED_CTES, REQUEST_CTES, trim_sql
from clickloom.scratch import new_folder
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.tables import read_table
from clickloom.streaming.ingest import RequestIngest
from clickloom.streaming.live_store import LiveStoreIngest
from clickloom.streaming.replay import replay


def _read_enriched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.enrich_requests(read_table(spark, data_dir, "raw_requests"))


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_objects")


def _read_classified_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.classify_requests(
        _read_enriched_requests(spark, data_dir), _objects(spark, data_dir)
    )


def request_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the request log, error log, audit records and alerts for all requests; return the request log."""
    raw_requests = read_table(spark, data_dir, "raw_requests")
    return ingest_requests(
        raw_requests, _objects(spark, data_dir), new_folder(spark, "ingest")
    ).request_log.read()


REQUEST_INGEST_JOB_SQL = f"""WITH {CLASSIFIED_CTES}
SELECT id, country, client_ip, gender, age_group, income_group, is_banned, request_time,
       CASE WHEN hour(request_time) NOT BETWEEN 5 AND 20 THEN 'night' WHEN hour(request_time) < 12 THEN 'morning'
            WHEN hour(request_time) < 17 THEN 'afternoon' ELSE 'evening' END AS time_of_day,
       requested_file, status_code
FROM classified"""


def request_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests to the request log, error log, audit and alert sinks; count rows per request in each."""
    ingest = RequestIngest(
        spark, new_folder(spark, "ingest"), _objects(spark, data_dir)
    )
    replay(ingest.catch_up, (read_table(spark, data_dir, "raw_requests"), "id"))
    return ingest.outputs.row_counts()


REQUEST_INGEST_STREAM_SQL = f"""WITH {CLASSIFIED_CTES}
SELECT id, requested_file, status_code, 1::BIGINT AS log_rows, (status_code <> 200)::BIGINT AS error_rows,
       (status_code <> 200)::BIGINT AS audit_rows, (status_code = 400)::BIGINT AS alert_rows
FROM classified"""


def classified_while_changing(
    spark: SparkSession, data_dir: str, changes: DataFrame
) -> DataFrame:
    """Stream requests alongside object store changes; return each request's status and the change in effect."""
    ingest = LiveStoreIngest(
        spark, new_folder(spark, "live-store"), _objects(spark, data_dir)
    )
    replay(
        ingest.catch_up,
        (read_table(spark, data_dir, "raw_requests"), "id"),
        (changes, "change_id"),
    )
    return ingest.read()


def error_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the timestamp, requested file and error code of each failed request to the error log."""
    table = KeyedTable(
        spark, new_folder(spark, "error-log"), schemas.ERROR_LOGS, ("id",)
    ).create()
    table.append(
        deduplicate_requests(
            requests.build_error_rows(_read_classified_requests(spark, data_dir))
        )
    )
    return table.read()


ERROR_LOG_ROWS_SQL = f"""WITH {CLASSIFIED_CTES}
SELECT id, request_time, requested_file, status_code AS error_code FROM classified WHERE status_code <> 200"""


def audit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one line of JSON per failed request, with its severity, message and relevant fields."""
    table = KeyedTable(
        spark,
        new_folder(spark, "audit"),
        schemas.AUDIT_RECORDS,
        ("id",),
        file_format="json",
    ).create()
    table.append(
        deduplicate_requests(
            requests.audit_records(_read_classified_requests(spark, data_dir))
        )
    )
    return table.read()


AUDIT_RECORDS_SQL = f"""WITH {CLASSIFIED_CTES}
SELECT id, 'CRITICAL' AS severity, 'Forbidden request from restricted country' AS message, 400 AS status,
       NULL AS http_method, lower(country) AS country, path, requested_file AS object_name
FROM classified WHERE status_code = 400
UNION ALL SELECT id, 'WARNING', 'File not found', 404, NULL, NULL, path, requested_file
FROM classified WHERE status_code = 404
UNION ALL SELECT id, 'ERROR', 'GCS error: read_error', NULL, NULL, NULL, path, requested_file
FROM classified WHERE status_code = 500
UNION ALL SELECT id, 'WARNING', 'Request method not implemented: ' || http_method, 501, http_method, NULL, NULL, NULL
FROM classified WHERE status_code = 501"""


def resolve_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's response: status code, reason phrase, content type, content length and body MD5."""
    return requests.resolve_responses(
        deduplicate_requests(_read_enriched_requests(spark, data_dir)),
        _objects(spark, data_dir),
    )


RESOLVE_RESPONSES_SQL = f"""WITH {CLASSIFIED_CTES}, responses AS (
    SELECT *, CASE status_code WHEN 200 THEN 'OK' WHEN 400 THEN 'Bad Request' WHEN 404 THEN 'Not Found'
                   WHEN 500 THEN 'Internal Server Error' ELSE 'Not Implemented' END AS reason,
           CASE status_code WHEN 200 THEN content_bytes WHEN 400 THEN encode('Permission denied')
                WHEN 501 THEN encode('Method ' || http_method || ' not implemented') ELSE encode(reason) END AS body
    FROM classified
)
SELECT id, status_code, reason, if(status_code = 200, 'text/html', 'text/plain') AS content_type,
       octet_length(body) AS content_length, md5(body) AS body_md5
FROM responses"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests with an invalid method, path or timestamp, a missing object, or values too long for the log."""
    return deduplicate_requests(
        quality.flag_defects(
            _read_enriched_requests(spark, data_dir), _objects(spark, data_dir)
        )
    )


VALIDATE_REQUESTS_SQL = f"""WITH {CLASSIFIED_CTES}
SELECT id, requested_file, http_method <> 'GET' AS bad_method,
       contains(path, '..') OR regexp_full_match(path, '/*') AS bad_name,
       object_name IS NULL AS no_object, stated_time IS NULL AS bad_time,
       length(requested_file) > 255 OR length(country) > 128 OR length(client_ip) > 64
           OR greatest(length(gender), length(age_group), length(income_group)) > 32 AS too_long
FROM classified"""


def header_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, blank, padded, repeated and conflicting values per client header and day."""
    return quality.summarize_header_quality(read_table(spark, data_dir, "raw_requests"))


HEADER_QUALITY_REPORT_SQL = f"""WITH sent AS (
    SELECT received_at::DATE AS request_date, wanted AS header_name,
           [coalesce(h.header_value, '') FOR h IN coalesce(headers, []) IF lower(h.header_name) = wanted] AS entries,
           [{trim_sql("entry")} FOR entry IN entries] AS cleaned
    FROM (SELECT *, unnest(['x-country', 'x-client-ip', 'x-gender', 'x-age', 'x-income', 'x-time']) AS wanted
          FROM (SELECT DISTINCT * FROM raw_requests))
)
SELECT request_date, header_name, count(*) AS requests, count(*) FILTER (len(entries) = 0) AS missing,
       count(*) FILTER (cleaned[1] = '') AS blank, count(*) FILTER (cleaned[1] <> entries[1]) AS padded,
       count(*) FILTER (len(entries) > 1) AS repeated, count(*) FILTER (list_unique(cleaned) > 1) AS conflicting
FROM sent GROUP BY ALL"""


def client_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily clock skew between client-reported and server timestamps."""
    return quality.summarize_clock_skew(
        deduplicate_requests(_read_enriched_requests(spark, data_dir))
    )


CLIENT_CLOCK_SKEW_SQL = f"""WITH {REQUEST_CTES}
SELECT received_at::DATE AS request_date,
       CASE WHEN abs(skew) > 86400 THEN 'beyond' WHEN abs(skew) > 3600 THEN 'day' WHEN abs(skew) > 60 THEN 'hour'
            WHEN skew IS NOT NULL THEN 'minute' ELSE 'unusable' END AS band,
       count(*) AS requests, min(skew) AS min_skew, max(skew) AS max_skew
FROM (SELECT *, date_diff('second', date_trunc('second', received_at), stated_time) AS skew FROM requests)
GROUP BY ALL"""


def bytes_served_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the bytes of object content served by day and country."""
    return requests.summarize_bytes_served(
        deduplicate_requests(_read_enriched_requests(spark, data_dir)),
        _objects(spark, data_dir),
    )


BYTES_SERVED_REPORT_SQL = f"""WITH {CLASSIFIED_CTES}, per_file AS (
    SELECT received_at::DATE AS request_date, lower(country) AS country, requested_file,
           coalesce(octet_length(content_bytes), 0) AS size,
           count(*) AS asked, count(*) FILTER (status_code = 200) AS sent
    FROM classified GROUP BY ALL
)
SELECT request_date, country, sum(asked)::BIGINT AS requests, sum(sent)::BIGINT AS served,
       sum(sent * size)::BIGINT AS bytes_served, sum(sign(sent) * size)::BIGINT AS distinct_bytes
FROM per_file GROUP BY ALL"""
