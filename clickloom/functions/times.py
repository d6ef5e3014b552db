"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``date_format`` and ``unix_timestamp`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A midnight epoch earlier than any real timestamp, so truncating an offset always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"

# year-month-day hour:minute:second, with a four-digit year and optional zero-padding in the other fields.
_CLIENT_TIME = r"(?U)^(?!0000)[0-9]{4}(-[0-9]{1,2}){2}\s+[0-9]{1,2}(:[0-9]{1,2}){2}\z"

MICROS_PER_SECOND = 1_000_000

# Inclusive hour range for each part of the day; all other hours are night.
DAY_PARTS = {"morning": (5, 11), "afternoon": (12, 16), "evening": (17, 20)}


def seconds_interval(seconds: int) -> Column:
    """Build an interval literal for comparison with a timestamp difference."""
    return F.expr(f"INTERVAL {seconds:d} SECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating any fraction."""
    return (end - start).cast("long")


def to_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since ``0000-01-01 00:00:00``."""
    return ((time - F.expr(_ORIGIN)).cast("decimal(19, 6)") * MICROS_PER_SECOND).cast(
        "long"
    )


def from_micros(micros: Column) -> Column:
    """Convert microseconds from :func:`to_micros` back to a timestamp."""
    return F.expr(_ORIGIN) + F.expr("INTERVAL 1 MICROSECOND") * micros


def time_bucket(time: Column, bucket_seconds: int) -> Column:
    """Return the index of the clock-aligned bucket of width ``bucket_seconds`` that contains the timestamp."""
    return F.floor(seconds_between(F.expr(_ORIGIN), time) / bucket_seconds)


def bucket_start(bucket: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp of a bucket from :func:`time_bucket`."""
    return F.expr(_ORIGIN) + seconds_interval(bucket_seconds) * bucket


def floor_time(time: Column, bucket_seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``bucket_seconds``."""
    return bucket_start(time_bucket(time, bucket_seconds), bucket_seconds)


def parse_client_time(text: Column) -> Column:
    """Parse a client-reported timestamp such as ``2025-4-7 08:49:54``, or return null if it is invalid."""
    single_spaced = F.regexp_replace(text, r"(?U)\s+", " ")
    return F.when(text.rlike(_CLIENT_TIME), single_spaced.try_cast("timestamp_ntz"))


def time_of_day(time: Column | str) -> Column:
    """Classify a timestamp as ``morning``, ``afternoon``, ``evening`` or ``night``."""
    hour = F.hour(time)
    labels = [
        F.when(hour.between(first_hour, last_hour), name)
        for name, (first_hour, last_hour) in DAY_PARTS.items()
    ]
    return F.coalesce(*labels, F.lit("night"))


def iso_utc(time: Column) -> Column:
    """Format a timestamp as ISO 8601, such as ``2025-04-14T09:05:00.250000+00:00``, omitting a zero fraction."""
    text = F.translate(time.cast("string"), " ", "T")
    padded = F.when(
        text.contains("."), F.rpad(text, len("yyyy-mm-ddThh:mm:ss.ffffff"), "0")
    ).otherwise(text)
    return F.concat(padded, F.lit("+00:00"))
