"""Write pages to WARC 1.1 archives and read individual records back.

The output directory contains ``archives``, with one gzip member per record, and a ``captures`` table that indexes
each record's location. Spark commits that table, so it never references files from failed task attempts.
"""

from __future__ import annotations

import base64
import hashlib
import json
import string
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing
from datetime import UTC, datetime
from functools import lru_cache
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.documents import materialize_lookup
from clickloom.llm.expressions import or_empty
from clickloom.llm.gzip_members import LOCATION, Location, MemberReader, MemberWriter
from clickloom.llm.row_tasks import Row, map_rows
from clickloom.scratch import materialize
from clickloom.session import pickle_module_by_value
from clickloom.sources.files import to_qualified_uri

pickle_module_by_value(__name__)

# ``record`` is the location of the page's own record; ``response`` is the location of the record with its payload.
CAPTURE_SCHEMA = f"page_id long, url string, sha1 string, record_id string, record {LOCATION}, response {LOCATION}"

_RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ARCHIVE_INFO = b"software: clickloom\r\nformat: WARC File Format 1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    base_dir: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**30,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory, and return the captures.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the first row by ``page_id`` (nulls last), then URL,
    becomes the response record and the rest become revisit records, even if the rows are identical.
    A null ``html`` is written as an empty payload. URLs round-trip unchanged, including null. Other columns are
    ignored. Pages are never split across records, and empty input produces no archives or captures.
    """
    spark = pages.sparkSession
    uri = to_qualified_uri(pages.sparkSession, f"{base_dir}/archives")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write(df: DataFrame, subdir: str) -> None:
        captures = map_rows(
            df,
            lambda rows: _write_partition(rows, uri, date, archive_bytes),
            CAPTURE_SCHEMA,
        )
        captures.write.parquet(f"{base_dir}/captures/{subdir}")

    payload = or_empty("html").cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.sha1(payload).alias("sha1"),
        payload.alias("payload"),
    )
    metadata = pages.withColumns(
        {"size": F.length("payload"), "row": F.monotonically_increasing_id()}
    ).drop("payload")
    metadata = materialize(
        metadata.filter(F.col("size") >= min_revisit_bytes), "page-digests"
    )
    first = F.min(
        F.struct(F.isnull("page_id").alias("lacks_id"), "page_id", "url", "row")
    ).alias("first")
    duplicates = materialize_lookup(
        metadata.groupBy("sha1")
        .agg(first, F.count("*").alias("pages"))
        .filter("pages > 1"),
        "payloads",
    )
    if duplicates.isEmpty():
        write(pages, "responses")
        return read_captures(spark, base_dir)

    canonical = (
        pages.join(duplicates, "sha1")
        .filter("page_id <=> first.page_id AND url <=> first.url")
        .select(*pages.columns)
    )
    write(
        pages.join(duplicates, "sha1", "left_anti").unionByName(
            canonical.dropDuplicates(["sha1"])
        ),
        "responses",
    )
    originals = (
        read_captures(spark, base_dir)
        .select("sha1", F.struct("*").alias("original"))
        .join(duplicates, "sha1")
    )
    write(
        metadata.join(materialize_lookup(originals, "originals"), "sha1").filter(
            "row != first.row"
        ),
        "revisits",
    )
    return read_captures(spark, base_dir)


def read_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the captures table, with one row per page record that :func:`write_archives` wrote to ``base_dir``."""
    return (
        spark.read.schema(CAPTURE_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(f"{base_dir}/captures")
    )


def read_records(captures: DataFrame, base_dir: str) -> DataFrame:
    """Fetch the records for the given captures using range reads. All returned values are parsed from the archives.

    Returns ``page_id``, ``url``, ``record_type``, the full ``payload`` and its ``payload_digest`` (base32 SHA-1).
    A revisit gets the payload of the referenced response, whose ``page_id`` is returned as ``refers_to``.
    Corrupt records raise an error.
    """
    uri = to_qualified_uri(captures.sparkSession, f"{base_dir}/archives")
    # Set the partition count explicitly: AQE sees only the small location rows, not the records they point to.
    num_partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    locations = captures.select("record", "response")
    sorted_locations = locations.repartitionByRange(
        num_partitions, "record"
    ).sortWithinPartitions("record")
    return map_rows(
        sorted_locations, lambda rows: _read_partition(rows, uri), _RECORD_SCHEMA
    )


def _write_partition(
    pages: Iterator[Row], uri: str, date: str, archive_bytes: int
) -> Iterator[Row]:
    for first_page in pages:
        with closing(MemberWriter(uri, ".warc.gz")) as writer:
            warcinfo_fields = {
                "WARC-Filename": writer.name,
                "Content-Type": "application/warc-fields",
            }
            writer.append(
                _serialize_record(
                    _build_header("warcinfo", date) | warcinfo_fields, _ARCHIVE_INFO
                )
            )
            for page in chain([first_page], pages):
                header, block = _build_page_record(page, date)
                location = writer.append(_serialize_record(header, block))
                response = (
                    page["original"]["record"] if "original" in page else location
                )
                index_fields = {
                    "record_id": header["WARC-Record-ID"],
                    "record": location,
                    "response": response,
                }
                yield {
                    name: page[name] for name in ("page_id", "url", "sha1")
                } | index_fields
                if writer.size >= archive_bytes:
                    break


def _build_header(record_type: str, date: str) -> dict[str, str]:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
    }


def _build_page_record(page: Row, date: str) -> tuple[dict[str, str], bytes]:
    """Build a page's WARC header and content block. ``Page-`` fields are JSON-encoded to preserve any ID or URL."""
    original = page.get("original")
    header = _build_header("revisit" if original else "response", date) | {
        "WARC-Target-URI": _as_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_base32(bytes.fromhex(page['sha1']))}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": json.dumps(page["page_id"]),
    }
    if header["WARC-Target-URI"] != page["url"]:
        header["Page-URL"] = json.dumps(page["url"])
    if not original:
        return header, _HTTP_HEADER_TEMPLATE % len(page["payload"]) + page["payload"]
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": _as_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return header | revisit_fields, _HTTP_HEADER_TEMPLATE % page["size"]


def _as_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _serialize_record(header: Mapping[str, str], block: bytes) -> bytes:
    fields = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return b"".join(
        [
            f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode(),
            _BLANK_LINE,
            block,
            _BLANK_LINE,
        ]
    )


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC header fields and the payload that follows the HTTP headers."""
    header_end = record.index(_BLANK_LINE)
    version, *fields = record[:header_end].decode().split("\r\n")
    header = dict(field.split(": ", 1) for field in fields)
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(header["Content-Length"])
    if not version.startswith("WARC/") or record[block_end:] != _BLANK_LINE:
        raise ValueError(f"Malformed WARC record {header.get('WARC-Record-ID')}.")
    return (
        header,
        record[record.index(_BLANK_LINE, block_start) + len(_BLANK_LINE) : block_end],
    )


def _read_partition(captures: Iterator[Row], uri: str) -> Iterator[Row]:
    with closing(MemberReader(uri)) as reader:

        @lru_cache(maxsize=4)
        def fetch_record(location: Location) -> tuple[dict[str, str], bytes, str]:
            header, payload = _parse_record(reader.read(location))
            return (
                header,
                payload,
                _base32(hashlib.sha1(payload, usedforsecurity=False).digest()),
            )

        for capture in captures:
            header, _, _ = fetch_record(Location(**capture["record"]))
            response, payload, digest = fetch_record(Location(**capture["response"]))
            response_id_matches = (
                header.get("WARC-Refers-To", header["WARC-Record-ID"])
                == response["WARC-Record-ID"]
            )
            if (
                not response_id_matches
                or header["WARC-Payload-Digest"] != f"sha1:{digest}"
            ):
                raise ValueError(
                    f"The payload found for {header['WARC-Record-ID']} is not the one it names."
                )
            yield {
                "page_id": json.loads(header["Page-ID"]),
                "url": (
                    json.loads(header["Page-URL"])
                    if "Page-URL" in header
                    else header["WARC-Target-URI"]
                ),
                "record_type": header["WARC-Type"],
                "refers_to": (
                    json.loads(response["Page-ID"])
                    if "WARC-Refers-To" in header
                    else None
                ),
                "payload_digest": digest,
                "payload": payload,
            }
