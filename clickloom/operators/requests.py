"""Transform captured HTTP requests into typed, classified rows.

Apart from :func:`deduplicate_requests`, every step is a row-level transformation, so batch and
streaming jobs share them.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions import http
from clickloom.functions.http import (
    DENIED,
    NOT_FOUND,
    SERVED,
    STORAGE_FAILURE,
    UNSUPPORTED_METHOD,
    has_status,
)
from clickloom.functions.text import trim_space
from clickloom.functions.times import floor_time, parse_client_time, time_of_day

# HTTP reason phrases and fixed error response bodies, by status code.
REASONS = {
    SERVED: "OK",
    DENIED: "Bad Request",
    NOT_FOUND: "Not Found",
    STORAGE_FAILURE: "Internal Server Error",
    UNSUPPORTED_METHOD: "Not Implemented",
}
FAILURE_BODIES = {
    DENIED: "Permission denied",
    NOT_FOUND: "Not Found",
    STORAGE_FAILURE: "Internal Server Error",
    UNSUPPORTED_METHOD: "Method {method} not implemented",
}

# Audit log severity and message for each failure status.
AUDIT_SEVERITIES = {
    DENIED: "CRITICAL",
    NOT_FOUND: "WARNING",
    STORAGE_FAILURE: "ERROR",
    UNSUPPORTED_METHOD: "WARNING",
}
AUDIT_MESSAGES = {
    DENIED: "Forbidden request from restricted country",
    NOT_FOUND: "File not found",
    STORAGE_FAILURE: "GCS error: read_error",
    UNSUPPORTED_METHOD: "Request method not implemented: {method}",
}


def enrich_requests(
    raw: DataFrame, restricted: Collection[str] = http.RESTRICTED_COUNTRIES
) -> DataFrame:
    """Replace the raw request target and headers with parsed columns.

    Adds ``path``, ``requested_file``, one column per client header, ``is_banned``, ``request_time``
    and ``time_of_day``. ``stated_time`` is null if the client timestamp is missing or invalid;
    ``request_time`` then falls back to the capture time, which keeps replays deterministic.
    """
    headers = F.col("headers")
    names = F.col("header_names")
    header_cols = {
        column: trim_space(http.first_header(headers, names, name))
        for column, name in http.CLIENT_HEADERS.items()
    }
    return (
        raw.withColumns(
            {
                "header_names": http.header_names(headers),
                "path": http.request_path("request_target"),
            }
        )
        .withColumns({**header_cols, "requested_file": http.requested_file("path")})
        .withColumn("stated_time", parse_client_time(F.col("stated_time")))
        .withColumn(
            "request_time",
            F.coalesce("stated_time", floor_time(F.col("received_at"), 1)),
        )
        .withColumns(
            {
                "is_banned": http.is_restricted("country", restricted),
                "time_of_day": time_of_day("request_time"),
            }
        )
        .drop("headers", "header_names", "request_target")
    )


def deduplicate_requests(df: DataFrame) -> DataFrame:
    """Deduplicate requests by ``id``.

    Apply after filters and projections: duplicates are identical, so the result is the same and less
    data is shuffled.
    """
    return df.dropDuplicates(["id"])


def has_unsupported_method() -> Column:
    """Return whether the HTTP method is anything other than ``GET`` (case-sensitive)."""
    return F.col("http_method") != "GET"


def is_denied() -> Column:
    """Return whether an enriched request is denied because of its country. The method check takes precedence."""
    return ~has_unsupported_method() & F.col("is_banned")


def match_objects(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Left join requests to objects on the exact file name; object columns are null for unmatched requests."""
    return requests.join(
        objects, F.col("requested_file") == F.col("object_name"), "left"
    )


def classify_requests(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Join enriched requests to the stored objects and add ``status_code``.

    Object columns that the caller does not select, notably the content, are pruned and never read.
    """
    status = request_status(F.col("object_name").isNotNull(), F.col("read_error"))
    return match_objects(requests, objects).withColumn("status_code", status)


def request_status(is_stored: Column, read_error: Column) -> Column:
    """Return an enriched request's status code, given whether its file exists and whether reading it fails."""
    return (
        F.when(has_unsupported_method(), UNSUPPORTED_METHOD)
        .when(is_denied(), DENIED)
        .when(F.col("requested_file").contains("..") | ~is_stored, NOT_FOUND)
        .when(read_error, STORAGE_FAILURE)
        .otherwise(SERVED)
    )


def build_error_rows(classified: DataFrame, *extra_cols: str) -> DataFrame:
    """Build an error log row for each failed request, passing through ``extra_cols``."""
    return classified.filter(~has_status(SERVED)).select(
        "id",
        "request_time",
        "requested_file",
        F.col("status_code").alias("error_code"),
        *extra_cols,
    )


def audit_records(classified: DataFrame, *extra_cols: str) -> DataFrame:
    """Build an audit record for each failed request; fields that do not apply to its failure type are null."""
    has_file_fields = ~has_status(UNSUPPORTED_METHOD)
    return classified.filter(~has_status(SERVED)).select(
        "id",
        _text_by_status(AUDIT_SEVERITIES).alias("severity"),
        _text_by_status(AUDIT_MESSAGES).alias("message"),
        F.when(~has_status(STORAGE_FAILURE), F.col("status_code")).alias("status"),
        F.when(has_status(UNSUPPORTED_METHOD), F.col("http_method")).alias(
            "http_method"
        ),
        F.when(has_status(DENIED), F.lower("country")).alias("country"),
        F.when(has_file_fields, F.col("path")).alias("path"),
        F.when(has_file_fields, F.col("requested_file")).alias("object_name"),
        *extra_cols,
    )


def resolve_responses(
    requests: DataFrame, objects: DataFrame, with_bodies: bool = False
) -> DataFrame:
    """Return the response status, reason, content type, length and body digest for each enriched request.

    Size and hash are computed once per object, not per request. The object content is included in the
    join only when ``with_bodies`` is set, which adds the ``body`` column.
    """
    with_metadata = objects.withColumns(
        {"size": F.octet_length("content_bytes"), "digest": F.md5("content_bytes")}
    )
    failure_body = F.col("failure_body")
    responses = (
        classify_requests(requests, with_metadata)
        .withColumn("failure_body", _text_by_status(FAILURE_BODIES).cast("binary"))
        .select(
            "id",
            "status_code",
            _text_by_status(REASONS).alias("reason"),
            F.when(has_status(SERVED), "text/html")
            .otherwise("text/plain")
            .alias("content_type"),
            F.coalesce(F.octet_length(failure_body), "size")
            .cast("long")
            .alias("content_length"),
            F.coalesce(F.md5(failure_body), "digest").alias("body_md5"),
            F.coalesce(failure_body, "content_bytes").alias("body"),
        )
    )
    return responses if with_bodies else responses.drop("body")


def summarize_bytes_served(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Aggregate requests, served requests and bytes served per capture date and lowercased country.

    ``distinct_bytes`` counts each served object once. Requests are pre-aggregated before the join to
    objects, so a popular object produces only one joined row per date and country.
    """
    group_keys = [
        F.to_date("received_at").alias("request_date"),
        F.lower("country").alias("country"),
    ]
    request_counts = requests.groupBy(
        *group_keys, "http_method", "is_banned", "requested_file"
    ).count()
    sizes = objects.select(
        "object_name",
        "read_error",
        F.octet_length("content_bytes").cast("long").alias("size"),
    )

    def sum_if_served(amount: Column) -> Column:
        return F.sum(F.when(has_status(SERVED), amount).otherwise(0))

    return (
        classify_requests(request_counts, sizes)
        .groupBy("request_date", "country")
        .agg(
            F.sum("count").alias("requests"),
            sum_if_served(F.col("count")).alias("served"),
            sum_if_served(F.col("count") * F.col("size")).alias("bytes_served"),
            sum_if_served(F.col("size")).alias("distinct_bytes"),
        )
    )


def _text_by_status(templates: dict[int, str]) -> Column:
    """Return the template for the row's status with ``{method}`` substituted, or null if there is none."""
    template = F.coalesce(
        *(F.when(has_status(status), text) for status, text in templates.items())
    )
    return F.replace(template, F.lit("{method}"), "http_method")
