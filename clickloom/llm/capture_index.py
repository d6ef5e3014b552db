"""A two-level index from URLs to their records in WARC archives.

The lower level has one line per capture, sorted by a key that starts with the reversed host so that a domain's
pages are contiguous. The lines are stored in compressed *blocks*. The upper level is a sparse *directory* holding the
first and last key of each block. A lookup binary-searches the directory and range-reads only the candidate blocks.

Each sort task writes one file containing its blocks and their directory. Only the key range of each file is
collected to the driver.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.expressions import or_empty
from clickloom.llm.gzip_members import LOCATION, Location, MemberReader, MemberWriter
from clickloom.llm.row_tasks import Row, map_rows
from clickloom.llm.url_filter import extract_host
from clickloom.llm.warc import read_captures
from clickloom.session import pickle_module_by_value
from clickloom.sources.files import to_qualified_uri

pickle_module_by_value(__name__)

_ENTRY_SCHEMA = f"page_id long, url string, record {LOCATION}, response {LOCATION}"
_FILE_RANGES_SCHEMA = f"first binary, last binary, location {LOCATION}"


class _KeyRange(NamedTuple):
    """The key range and storage location of a block or directory."""

    first: bytes
    last: bytes
    location: Location


def url_key(url: Column | str) -> Column:
    """Return a URL's sort key, such as ``org,example,www)/a?b`` for ``https://WWW.example.org/a?b#c``.

    The key has no whitespace or control characters. A URL without ``://`` has an empty host; null is treated as empty.
    """
    path_and_query = F.regexp_extract(
        or_empty(url), "(?s)^(?:.*?://[^/?#]*)?([^#]*)", 1
    )
    return F.regexp_replace(
        F.concat(_reversed_host(extract_host(url)), F.lit(")"), path_and_query),
        r"[\x00-\x20]",
        "%20",
    )


@dataclass(frozen=True)
class CaptureIndex:
    """A reader for the index that :func:`build_capture_index` writes to an archive folder.

    Lookups return captures with ``page_id``, ``url`` and the locations required by ``warc.read_records``.
    """

    spark: SparkSession
    folder: str

    def find_urls(self, urls: DataFrame) -> DataFrame:
        """Return the captures whose key matches that of any input ``url``, without duplicates."""
        return self.find_prefixes(
            urls.select(F.concat(url_key("url"), F.lit(" ")).alias("prefix"))
        )

    def find_domains(self, domains: DataFrame) -> DataFrame:
        """Return the captures for each distinct ``host`` and all its subdomains. Null hosts are ignored."""
        host = _reversed_host(extract_host(F.concat(F.lit("://"), "host")))
        prefixes = F.array(F.concat(host, F.lit(")")), F.concat(host, F.lit(",")))
        return self.find_prefixes(
            domains.dropna(subset="host").select(F.explode(prefixes).alias("prefix"))
        )

    def find_prefixes(self, prefixes: DataFrame) -> DataFrame:
        """For each distinct ``prefix``, return the captures whose key starts with it. Keys are space-terminated.

        Matching blocks are rebalanced across partitions before reading, so a large domain is read in parallel.
        """
        uri = to_qualified_uri(self.spark, f"{self.folder}/index/blocks")
        ranges = (
            self.spark.read.schema(_FILE_RANGES_SCHEMA)
            .parquet(f"{self.folder}/index/files")
            .collect()
        )
        files = sorted(
            _KeyRange(bytes(first), bytes(last), Location(*location))
            for first, last, location in ranges
        )
        distinct_prefixes = (
            prefixes.select(F.col("prefix").cast("binary")).dropna().distinct()
        )
        sorted_prefixes = distinct_prefixes.repartitionByRange(
            "prefix"
        ).sortWithinPartitions("prefix")
        blocks = map_rows(
            sorted_prefixes,
            lambda rows: _find_blocks(rows, uri, files),
            f"prefix binary, block {LOCATION}",
        )
        sorted_blocks = blocks.hint("rebalance", "block").sortWithinPartitions("block")
        entries = map_rows(
            sorted_blocks, lambda rows: _find_entries(rows, uri), "entry binary"
        )
        return entries.select(
            F.inline(F.array(F.from_json(F.col("entry").cast("string"), _ENTRY_SCHEMA)))
        )


def build_capture_index(
    spark: SparkSession, folder: str, lines_per_block: int = 3000
) -> CaptureIndex:
    """Index all captures in an archive folder. The captures of one URL may span multiple blocks and files."""
    uri = to_qualified_uri(spark, f"{folder}/index/blocks")
    key = F.concat(url_key("url"), F.lit(" "))
    entry = F.to_json(F.struct("page_id", "url", "record", "response"))
    lines = read_captures(spark, folder).select(
        F.concat(key, entry).cast("binary").alias("line")
    )
    sorted_lines = lines.repartitionByRange("line").sortWithinPartitions("line")
    ranges = map_rows(
        sorted_lines,
        lambda rows: _write_file(rows, uri, lines_per_block),
        _FILE_RANGES_SCHEMA,
    )
    ranges.write.parquet(f"{folder}/index/files")
    return CaptureIndex(spark, folder)


def _reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ",")


def _extract_key(line: bytes) -> bytes:
    return line[: line.index(b" ") + 1]


def _write_file(rows: Iterator[Row], uri: str, lines_per_block: int) -> Iterator[Row]:
    for first_row in rows:
        with closing(MemberWriter(uri, ".index.gz")) as writer:
            blocks = [
                _KeyRange(
                    _extract_key(lines[0]),
                    _extract_key(lines[-1]),
                    writer.append(b"\n".join(lines) + b"\n"),
                )
                for lines in batched(
                    (row["line"] for row in chain([first_row], rows)), lines_per_block
                )
            ]
            directory = writer.append(
                b"".join(
                    b"%s%s%d %d\n" % (first, last, *loc[1:])
                    for first, last, loc in blocks
                )
            )
        yield _KeyRange(blocks[0].first, blocks[-1].last, directory)._asdict()


def _prefix_upper_bound(prefix: bytes) -> bytes:
    """Return an exclusive upper bound for keys with this prefix. This relies on 0xFF never occurring in UTF-8."""
    return prefix + b"\xff"


def _find_covering_ranges(
    ranges: Sequence[_KeyRange], prefix: bytes
) -> Sequence[_KeyRange]:
    start = bisect_left(ranges, prefix, key=attrgetter("last"))
    return ranges[
        start : bisect_left(
            ranges, _prefix_upper_bound(prefix), lo=start, key=attrgetter("first")
        )
    ]


def _find_blocks(
    rows: Iterator[Row], uri: str, files: Sequence[_KeyRange]
) -> Iterator[Row]:
    with closing(MemberReader(uri)) as reader:

        @lru_cache(maxsize=2)
        def read_directory(location: Location) -> list[_KeyRange]:
            return [
                _KeyRange(
                    first + b" ",
                    last + b" ",
                    Location(location.file, int(offset), int(length)),
                )
                for first, last, offset, length in map(
                    bytes.split, reader.read(location).splitlines()
                )
            ]

        for row in rows:
            for file in _find_covering_ranges(files, row["prefix"]):
                for block in _find_covering_ranges(
                    read_directory(file.location), row["prefix"]
                ):
                    yield {"prefix": row["prefix"], "block": block.location}


def _find_entries(rows: Iterator[Row], uri: str) -> Iterator[Row]:
    with closing(MemberReader(uri)) as reader:
        read_block = lru_cache(maxsize=1)(
            lambda location: reader.read(location).splitlines()
        )
        for row in rows:
            lines = read_block(Location(**row["block"]))
            for line in lines[
                bisect_left(lines, row["prefix"]) : bisect_left(
                    lines, _prefix_upper_bound(row["prefix"])
                )
            ]:
                yield {"entry": line.partition(b" ")[2]}
