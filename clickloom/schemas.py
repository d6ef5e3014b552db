"""Schemas for all stored tables. Timestamps are timezone-naive and represent UTC."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _columns(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SITE_OBJECTS = _columns(
    object_name=StringType(), content_bytes=BinaryType(), read_error=BooleanType()
)

SITE_CHANGES = _columns(
    change_id=LongType(),
    object_name=StringType(),
    changed_at=TimestampNTZType(),
    content_bytes=BinaryType(),
)

RAW_REQUESTS = _columns(
    id=LongType(),
    http_method=StringType(),
    request_target=StringType(),
    headers=ArrayType(_columns(header_name=StringType(), header_value=StringType())),
    received_at=TimestampNTZType(),
)

REQUEST_LOGS = _columns(
    id=LongType(),
    country=StringType(),
    client_ip=StringType(),
    gender=StringType(),
    age_group=StringType(),
    income_group=StringType(),
    is_banned=BooleanType(),
    request_time=TimestampNTZType(),
    time_of_day=StringType(),
    requested_file=StringType(),
    status_code=IntegerType(),
)

ERROR_LOGS = _columns(
    id=LongType(),
    request_time=TimestampNTZType(),
    requested_file=StringType(),
    error_code=IntegerType(),
)

AUDIT_RECORDS = _columns(
    id=LongType(),
    severity=StringType(),
    message=StringType(),
    status=IntegerType(),
    http_method=StringType(),
    country=StringType(),
    path=StringType(),
    object_name=StringType(),
)

REQUEST_TIMINGS = _columns(
    request_id=LongType(),
    finished_at=TimestampNTZType(),
    header_extract_seconds=DoubleType(),
    gcs_read_seconds=DoubleType(),
    response_send_seconds=DoubleType(),
    db_insert_seconds=DoubleType(),
)

ALERT_MESSAGES = _columns(
    message_id=LongType(), published_at=TimestampNTZType(), payload=BinaryType()
)

IP_ADDRESSES = _columns(client_ip=StringType(), country=StringType())

REQUEST_FACTS = _columns(
    id=LongType(),
    client_ip=StringType(),
    gender=StringType(),
    age=IntegerType(),
    income=StringType(),
    is_banned=BooleanType(),
    time_of_day=StringType(),
    requested_file=StringType(),
    request_time=TimestampNTZType(),
)

# Schemas for a mutable object store: its request log and its change history (without object contents).
LIVE_REQUEST_LOGS = StructType(
    [
        *REQUEST_LOGS,
        *(RAW_REQUESTS[name] for name in ("http_method", "received_at")),
        AUDIT_RECORDS["path"],
        *(SITE_CHANGES[name] for name in ("changed_at", "change_id")),
    ]
)

STORE_HISTORY = _columns(
    change_id=LongType(),
    requested_file=StringType(),
    changed_at=TimestampNTZType(),
    is_upload=BooleanType(),
)

ADDRESS_OBSERVATIONS = _columns(
    id=LongType(),
    client_ip=StringType(),
    request_time=TimestampNTZType(),
    country=StringType(),
    merge_no=LongType(),
)

INPUT_TABLES = {
    "site_objects": SITE_OBJECTS,
    "site_changes": SITE_CHANGES,
    "raw_requests": RAW_REQUESTS,
    "request_logs": REQUEST_LOGS,
    "error_logs": ERROR_LOGS,
    "request_timings": REQUEST_TIMINGS,
    "alert_messages": ALERT_MESSAGES,
    "ip_addresses": IP_ADDRESSES,
    "request_facts": REQUEST_FACTS,
}
