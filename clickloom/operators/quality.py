"""Data quality checks for captured requests, per request and per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.http import CLIENT_HEADERS, header_names
from clickloom.functions.text import or_blank, trim_space
from clickloom.functions.times import floor_time, seconds_between
from clickloom.operators.requests import (
    has_unsupported_method,
    match_objects,
    deduplicate_requests,
)

# Maximum lengths, in characters, for a request log with fixed-width text columns.
LOG_COLUMN_WIDTHS = {
    "country": 128,
    "client_ip": 64,
    "gender": 32,
    "age_group": 32,
    "income_group": 32,
    "requested_file": 255,
}

# Inclusive upper bound of each clock skew band, in seconds.
SKEW_BANDS = {"minute": 60, "hour": 3_600, "day": 86_400}

HEADER_DEFECTS = ("missing", "blank", "padded", "repeated", "conflicting")


def flag_defects(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Return five independent data quality flags for each enriched request."""
    path = F.col("path")
    return match_objects(requests, objects).select(
        "id",
        "requested_file",
        has_unsupported_method().alias("bad_method"),
        (path.contains("..") | (F.ltrim(path, F.lit("/")) == "")).alias("bad_name"),
        F.col("object_name").isNull().alias("no_object"),
        F.col("stated_time").isNull().alias("bad_time"),
        F.greatest(
            *(F.length(column) > width for column, width in LOG_COLUMN_WIDTHS.items())
        ).alias("too_long"),
    )


def summarize_header_quality(raw_requests: DataFrame) -> DataFrame:
    """Count requests with each of :data:`HEADER_DEFECTS` per capture date and client header."""
    # Encode each header's defects as a bitmask first to keep the deduplication shuffle small.
    flagged = raw_requests.select(
        "id", F.to_date("received_at").alias("request_date"), "headers"
    ).withColumns(
        {
            "names": header_names(F.col("headers")),
            "names_backwards": F.reverse(header_names(F.col("headers"))),
        }
    )
    client_headers = list(CLIENT_HEADERS.values())
    for header in client_headers:
        flagged = _with_defect_bits(flagged, header)
    defect_counts = [
        F.sum(F.getbit("bits", F.lit(bit))).alias(defect)
        for bit, defect in enumerate(HEADER_DEFECTS)
    ]
    return (
        deduplicate_requests(flagged)
        .unpivot("request_date", client_headers, "header_name", "bits")
        .groupBy("request_date", "header_name")
        .agg(F.count("*").alias("requests"), *defect_counts)
    )


def _with_defect_bits(requests: DataFrame, header: str) -> DataFrame:
    """Add a bitmask column, named after the header, with one bit for each of :data:`HEADER_DEFECTS`."""
    headers, names, position, raw_value, trimmed = map(
        F.col, ("headers", "names", "place", "sent", "trimmed")
    )
    is_repeated = (position > 0) & (
        position + F.array_position("names_backwards", header) <= F.size(names)
    )
    header_values = F.filter(
        headers["header_value"], lambda _, index: names[index] == header
    )
    defects = {
        "missing": raw_value.isNull(),
        "blank": trimmed == "",
        "padded": trimmed != raw_value,
        "repeated": is_repeated,
        "conflicting": is_repeated
        & F.exists(header_values, lambda value: trim_space(or_blank(value)) != trimmed),
    }
    bitmask = sum(
        F.when(defects[name], 1 << bit).otherwise(0)
        for bit, name in enumerate(HEADER_DEFECTS)
    )
    return (
        requests.withColumn("place", F.array_position(names, header).cast("int"))
        .withColumn(
            "sent",
            F.when(
                position > 0, or_blank(F.get(headers, position - 1)["header_value"])
            ),
        )
        .withColumn("trimmed", trim_space(raw_value))
        .withColumn(header, bitmask)
    )


def summarize_clock_skew(requests: DataFrame) -> DataFrame:
    """Return the request count and min/max client-server clock skew per capture date and skew band."""
    skew = F.col("skew")
    band = F.coalesce(
        F.when(skew.isNull(), "unusable"),
        *(F.when(F.abs(skew) <= limit, name) for name, limit in SKEW_BANDS.items()),
        F.lit("beyond"),
    )
    return (
        requests.withColumn(
            "skew",
            seconds_between(floor_time(F.col("received_at"), 1), F.col("stated_time")),
        )
        .groupBy(F.to_date("received_at").alias("request_date"), band.alias("band"))
        .agg(
            F.count("*").alias("requests"),
            F.min(skew).alias("min_skew"),
            F.max(skew).alias("max_skew"),
        )
    )
