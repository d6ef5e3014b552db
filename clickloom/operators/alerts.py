"""Encode, decode and format alert messages for denied requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions import json_text
from clickloom.functions.text import trim_trailing_space
from clickloom.functions.times import iso_utc
from clickloom.operators.requests import is_denied

# Mapping from output column to JSON payload key, followed by the log line template.
PAYLOAD_KEYS = {
    "country": "country",
    "path": "path",
    "object_name": "object_name",
    "event_time": "timestamp",
}
LINE_FORMAT = "Forbidden request from country=%s path=%s object_name=%s at %s"
UNKNOWN = "?"
NULL_PLACEHOLDER = "None"


def encode_alerts(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one queue message per denied request in the enriched input, using the request ID as the message ID."""
    payload = F.struct(
        F.lower("country").alias("country"),
        "path",
        F.col("requested_file").alias("object_name"),
        iso_utc(F.col("received_at")).alias("timestamp"),
    )
    return requests.filter(is_denied()).select(
        F.col("id").alias("message_id"),
        F.col("received_at").alias("published_at"),
        F.to_json(payload).cast("binary").alias("payload"),
        *extra_cols,
    )


def _parse_payload(keys: Sequence[str]) -> Column:
    return json_text.parse_members(
        F.try_validate_utf8(F.col("payload").cast("string")), keys
    )


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Parse each payload, adding ``outcome`` and the four alert fields. Malformed payloads never raise an error.

    The outcome is ``ok``, ``bad_utf8``, ``bad_json`` or ``not_object``. A field is ``?`` if its key is
    missing or the payload cannot be parsed, and null if it is JSON null or the payload is not an object.
    Other non-string values are serialized as compact JSON, with numbers preserved exactly as written.
    """
    kind = F.col("parsed.kind")
    outcome = (
        F.when(kind == "object", "ok")
        .when(kind == "other", "not_object")
        .when(~F.is_valid_utf8(F.col("payload").cast("string")), "bad_utf8")
        .otherwise("bad_json")
    )

    def extract_field(member: Column) -> Column:
        return F.when(member.isNotNull(), member["text"]).when(
            ~kind.eqNullSafe("other"), UNKNOWN
        )

    fields = {
        column: extract_field(F.col("parsed.members")[i])
        for i, column in enumerate(PAYLOAD_KEYS)
    }
    parsed = messages.withColumn("parsed", _parse_payload(list(PAYLOAD_KEYS.values())))
    return parsed.withColumns({"outcome": outcome} | fields).drop("parsed")


def with_string_fields(messages: DataFrame, *keys: str) -> DataFrame:
    """Add a grouping column per payload key, containing the value if it is a JSON string and ``?`` otherwise."""
    members = {key: F.col("parsed.members")[i] for i, key in enumerate(keys)}
    fields = {
        key: F.when(member["is_string"], member["text"]).otherwise(UNKNOWN)
        for key, member in members.items()
    }
    return (
        messages.withColumn("parsed", _parse_payload(keys))
        .withColumns(fields)
        .drop("parsed")
    )


def format_alerts(decoded: DataFrame) -> DataFrame:
    """Add a log ``line`` to each decoded message, or null if the payload is valid JSON but not an object."""
    fields = [F.coalesce(column, F.lit(NULL_PLACEHOLDER)) for column in PAYLOAD_KEYS]
    line = trim_trailing_space(F.format_string(LINE_FORMAT, *fields))
    return decoded.withColumn("line", F.when(F.col("outcome") != "not_object", line))


def count_deliveries(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add a ``deliveries`` count to each."""
    return messages.groupBy("message_id", "published_at", "payload").agg(
        F.count("*").alias("deliveries")
    )


def count_alerts_per_window(
    alerts: DataFrame, duration: str = "10 minutes", slide: str = "5 minutes"
) -> DataFrame:
    """Count alerts per ``country`` in sliding windows over ``published_at``. Expects deduplicated messages."""
    return (
        alerts.groupBy(F.window("published_at", duration, slide), "country")
        .count()
        .select(
            F.col("window.start").alias("window_start"),
            "country",
            F.col("count").alias("alerts"),
        )
    )
