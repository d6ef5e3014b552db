"""HTTP status codes and column expressions for parsing captured requests."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions.text import or_blank, trim_space

SERVED = 200
DENIED = 400
NOT_FOUND = 404
STORAGE_FAILURE = 500
UNSUPPORTED_METHOD = 501

# Default country denylist, which jobs can override.
RESTRICTED_COUNTRIES = (
    "north korea",
    "iran",
    "cuba",
    "myanmar",
    "iraq",
    "libya",
    "sudan",
    "zimbabwe",
    "syria",
)

# Maps each client-reported attribute column to its source header.
CLIENT_HEADERS = {
    "country": "x-country",
    "client_ip": "x-client-ip",
    "gender": "x-gender",
    "age_group": "x-age",
    "income_group": "x-income",
    "stated_time": "x-time",
}

# Placeholder logged for requests that do not specify a file.
ROOT_FILE = "(root)"


def header_names(headers: Column) -> Column:
    """Return header names with a case-insensitive collation, which is cheaper than lowercasing them."""
    return headers["header_name"].cast("array<string collate UTF8_LCASE>")


def first_header(headers: Column, names: Column, header_name: str) -> Column:
    """Return the untrimmed value of the first header matching ``header_name``, or ``''`` if missing or null."""
    return or_blank(
        F.get(headers, F.array_position(names, header_name).cast("int") - 1)[
            "header_value"
        ]
    )


def request_path(target: Column | str) -> Column:
    """Strip the query string from the request target and trim whitespace. Percent-encoding is not decoded."""
    return trim_space(F.substring_index(target, "?", 1))


def requested_file(path: Column | str) -> Column:
    """Convert a request path to an object name."""
    object_name = F.ltrim(path, F.lit("/"))
    return F.when(object_name == "", ROOT_FILE).otherwise(object_name)


def is_restricted(
    country: Column | str, restricted_countries: Collection[str] = RESTRICTED_COUNTRIES
) -> Column:
    """Check whether the country is on the denylist, ignoring case."""
    return F.lower(country).isin([name.lower() for name in restricted_countries])


def has_status(status_code: int) -> Column:
    """Check whether a request or log row has the given status code."""
    return F.col("status_code") == status_code
