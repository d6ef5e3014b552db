"""Test data builders and row comparison helpers."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clickloom.operators.graph.links import LinkGraph
from clickloom.schemas import INPUT_TABLES
from clickloom.session import create_local_df
from clickloom.sources.tables import stream_files

# Start of a DST gap: the test session's time zone skips from 02:00 to 03:00 on this date.
START = datetime(2025, 3, 9, 2, 0)


def at(seconds):
    return START + timedelta(seconds=seconds)


def arrow_table(name, records):
    return pa.Table.from_pylist(list(records), to_arrow_schema(INPUT_TABLES[name]))


def table(spark, name, records):
    return spark.createDataFrame(arrow_table(name, records), INPUT_TABLES[name])


def make_headers(*pairs):
    return [
        pair and {"header_name": pair[0], "header_value": pair[1]} for pair in pairs
    ]


def request_row(
    number,
    target="/web/1.html",
    country="France",
    method="GET",
    ip="10.0.0.1",
    seconds=0,
    **columns,
):
    return {
        "id": number,
        "http_method": method,
        "request_target": target,
        "headers": make_headers(("X-country", country), ("X-client-IP", ip)),
        "received_at": at(seconds),
    } | columns


def log_row(number, seconds=0, **columns):
    return {
        "id": number,
        "country": "France",
        "client_ip": "10.0.0.1",
        "gender": "Female",
        "age_group": "25-34",
        "income_group": "low",
        "is_banned": False,
        "request_time": at(seconds),
        "time_of_day": "night",
        "requested_file": "web/1.html",
        "status_code": 200,
    } | columns


def fact_row(number, **columns):
    return log_row(number, age=30, income="low") | columns


def timing_row(number, extract=0.1, read=0.2, send=0.3, insert=0.4, seconds=0):
    return {
        "request_id": number,
        "finished_at": at(seconds),
        "header_extract_seconds": extract,
        "gcs_read_seconds": read,
        "response_send_seconds": send,
        "db_insert_seconds": insert,
    }


def message_row(number, payload, seconds=0):
    return {"message_id": number, "published_at": at(seconds), "payload": payload}


def site_object(name, content=b"", read_error=None):
    return {"object_name": name, "content_bytes": content, "read_error": read_error}


def change_row(number, name, content, seconds=0):
    return {
        "change_id": number,
        "object_name": name,
        "changed_at": at(seconds),
        "content_bytes": content,
    }


def html(*targets):
    return "".join(f'<a href="{target}.html">' for target in targets).encode()


def make_graph(spark, page_ids, links):
    edges = [(src, dst, links.count((src, dst))) for src, dst in sorted(set(links))]
    return LinkGraph(
        create_local_df(
            spark,
            [(page_id, f"web/{page_id}.html") for page_id in page_ids],
            "page_id long, object_name string",
        ),
        create_local_df(spark, edges, "src long, dst long, link_count long"),
    )


class Inbox:
    """A streaming source directory where a test writes Parquet files for one input table."""

    def __init__(self, spark, directory: Path, name):
        directory.mkdir()
        self._folder, self._name = directory, name
        self.stream = stream_files(spark, str(directory), INPUT_TABLES[name])

    def deliver(self, *records):
        pq.write_table(
            arrow_table(self._name, records),
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet",
        )
        return self.stream


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(left, right):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(actual, expected):
    """Assert that a DataFrame or list of rows matches the expected tuples, in any order and within float tolerance."""
    actual = sorted(
        map(tuple, actual if isinstance(actual, list) else actual.collect()),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)
