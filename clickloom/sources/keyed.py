"""Tables with a primary key, stored as immutable files that are added or replaced but never modified."""

from __future__ import annotations

import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from itertools import batched
from typing import Literal
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from clickloom.operators.joins import prefilter_by_keys
from clickloom.scratch import checkpoint
from clickloom.sources import files, ownership
from clickloom.sources.swaps import FileSwapLog

LOAD = "load"
STORED_IN = "stored_in"

# Target size of rewritten files. Files under half this size are candidates for compaction.
FILE_BYTES = 128 * 2**20

Transform = Callable[[DataFrame], DataFrame]
Layout = Literal["merged", "sorted", "as_read"]

_DECLARATION = "_columns"
_PARTS_PER_MERGE = 8
_FILES_PER_SWAP = 20_000
_ROWS_PER_SORT = 1_000_000


@dataclass(frozen=True)
class KeyedTable:
    """A file-based table whose rows are unique by ``key``. Concurrent writers are not supported.

    Each write goes to its own ``load=<name>`` subfolder, so uncommitted files from an aborted run never
    become visible. In a shared folder, the next append would commit them along with its own files.
    Any Spark reader can open the table as a partitioned folder, except during a :meth:`rewrite` and
    while :meth:`clear_out` still reports replaced files; :meth:`read` is always consistent.

    ``date_partition`` names a date column, not part of ``schema``, that partitions each load. Duplicates of a row
    must have the same date. Compacted files are sorted by the ``sorted_by`` SQL expressions, if any, then by the key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    date_partition: str | None = None
    file_format: str = "parquet"
    sorted_by: tuple[str, ...] = ()

    def create(self) -> KeyedTable:
        """Create the table if it does not exist. Raises ``ValueError`` if it exists with a different schema."""
        schema_path = f"{self.path}/{_DECLARATION}"
        expected_schema = self.schema.simpleString()
        if not files.exists(self.spark, schema_path):
            files.create_text(self.spark, schema_path, expected_schema)
        elif (
            existing_schema := files.read_text(self.spark, schema_path)
        ) != expected_schema:
            raise ValueError(
                f"{self.path} holds {existing_schema}, not {expected_schema}."
            )
        return self

    def read(self) -> DataFrame:
        """Read all rows with the declared schema."""
        return self.read_with_loads().select(*self.schema.names)

    def read_with_loads(self, loads: Collection[str] = ()) -> DataFrame:
        """Read the given loads (default: all), including the date partition, ``load`` and ``stored_in`` columns."""
        fields = [*self.schema.fields, StructField(LOAD, StringType())]
        if self.date_partition:
            fields.append(StructField(self.date_partition, DateType()))
        return self._open(loads, self.file_format, StructType(fields))

    def append(self, rows: DataFrame) -> str | None:
        """Append rows whose keys are known to be unique and new. Returns the load name, or None for empty input."""
        if _is_empty(rows):
            return None
        load = _new_load_name()
        rows = rows.select(*self.schema.names, *self._partitions)
        # Rebalance to avoid writing one file per task per date. Skewed dates are still split across tasks.
        self._write(
            rows.hint("rebalance", *self._partitions) if self._partitions else rows,
            load,
        )
        return load

    def insert_missing(self, rows: DataFrame) -> str | None:
        """Insert the rows with new keys. The input must be deduplicated. Returns the load name, if any."""
        return self.append(CompactingWriter(self).missing(rows))

    def has_loads(self) -> bool:
        """Return whether the table contains any load folders."""
        return any(
            name.startswith(f"{LOAD}=")
            for name in files.child_names(self.spark, self.path)
        )

    def file_sizes(self, loads: Collection[str] = ()) -> dict[str, int]:
        """Return file sizes in bytes for the given loads (default: all), keyed by ``stored_in`` path."""
        return dict(
            self._open(loads, "binaryFile").select(STORED_IN, "length").collect()
        )

    def rewrite(
        self,
        names: Collection[str],
        transform: Transform | None = None,
        tier: int = 0,
        layout: Layout = "merged",
    ) -> list[str]:
        """Rewrite the given files and return the new load names.

        ``transform`` may filter or update rows, but must not change their keys. Files are swapped in batches of up to
        20,000, each atomic even if interrupted. ``tier`` is the number of times a stream has compacted the rows.

        The ``merged`` layout sorts rows into as few files as the target size allows, so each task holds a whole file
        uncompressed. ``sorted`` produces the same order with smaller tasks and files. ``as_read`` neither
        shuffles nor buffers rows, and suits transforms that preserve row order.
        """
        new_loads = []
        for batch in batched(sorted(names, key=_parse_date_partition), _FILES_PER_SWAP):
            old_loads = set(map(_parse_load_name, batch))
            new_load = f"{_new_load_name()}-tier{tier}"
            sizes = self.file_sizes(old_loads)
            df = self.read_with_loads(old_loads).filter(F.col(STORED_IN).isin(*batch))
            new_df = (transform(df) if transform else df).select(
                *self.schema.names, *self._partitions
            )
            if layout != "as_read":
                n_by_size = -(-sum(map(sizes.get, batch)) // FILE_BYTES)
                n_by_rows = (
                    -(-df.count() // _ROWS_PER_SORT) if layout == "sorted" else 0
                )
                order = [*self._partitions, *map(F.expr, self.sorted_by), *self.key]
                new_df = new_df.repartitionByRange(
                    max(1, n_by_size, n_by_rows), *order
                ).sortWithinPartitions(*order)
            live_loads = set(map(_parse_load_name, sizes.keys() - batch))
            old_paths = {
                name if _parse_load_name(name) in live_loads else name.partition("/")[0]
                for name in batch
            }
            with FileSwapLog(self.spark, self.path).swap(
                f"{LOAD}={new_load}", sorted(old_paths)
            ):
                self._write(new_df, new_load)
                if transform and _is_empty(
                    self.spark.read.load(
                        self._folder(new_load), self.file_format, self.schema
                    )
                ):
                    ownership.remove_own(self.spark, self.path, f"{LOAD}={new_load}")
                else:
                    new_loads.append(new_load)
        return new_loads

    def mergeable_files(self) -> set[str]:
        """Return the small files that share a date partition with at least one other small file."""
        small_files = _find_small_files(self.file_sizes())
        counts_by_date = Counter(map(_parse_date_partition, small_files))
        return {
            name
            for name in small_files
            if counts_by_date[_parse_date_partition(name)] > 1
        }

    def merge_small_files(self) -> None:
        """Compact to at most one small file per date. May take several passes, as compacted data compresses better."""
        while names := self.mergeable_files():
            self.rewrite(names)

    def clear_out(self) -> list[str]:
        """Delete obsolete files owned by this process and return the paths of those left by earlier runs.

        These are replaced files and output from aborted writes. No reader needs them, so they are safe to delete.
        """
        orphans = FileSwapLog(self.spark, self.path).clear_out()
        for name in files.child_names(self.spark, self.path):
            is_aborted = name.startswith(f"{LOAD}=") and files.exists(
                self.spark, f"{self.path}/{name}/_temporary"
            )
            if is_aborted and not ownership.remove_own(
                self.spark, self.path, f"{name}/_temporary"
            ):
                orphans += (
                    []
                    if f"{self.path}/{name}" in orphans
                    else [f"{self.path}/{name}/_temporary"]
                )
        return orphans

    def overlaps(self, other: KeyedTable) -> bool:
        """Return whether the two tables share a folder or one is nested inside the other."""
        left, right = (
            urlsplit(f"{files.to_qualified_uri(self.spark, table.path)}/")
            for table in (self, other)
        )
        return left[:2] == right[:2] and (
            left.path.startswith(right.path) or right.path.startswith(left.path)
        )

    @property
    def lookup_key(self) -> list[str]:
        """The key and partition columns used to look up a row."""
        return [*self.key, *self._partitions]

    @property
    def _partitions(self) -> list[str]:
        return [self.date_partition] if self.date_partition else []

    def register(self, name: str) -> None:
        """Register the table in the session catalog if it does not exist. SQL queries read it as a plain folder."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) USING {self.file_format} "
            "OPTIONS (recursiveFileLookup 'true', path :path)",
            args={"name": name, "path": self.path},
        )
        self.spark.catalog.refreshTable(name)

    def _folder(self, load: str) -> str:
        return f"{self.path}/{LOAD}={load}"

    def _open(
        self, loads: Collection[str], file_format: str, schema: StructType | None = None
    ) -> DataFrame:
        folders = list(map(self._folder, loads)) or [self.path]
        reader = self.spark.read.option("basePath", self.path)
        return read_current_rows(
            self.spark, self.path, lambda: reader.load(folders, file_format, schema)
        )

    def _write(self, rows: DataFrame, load: str) -> None:
        folder = ownership.claim_path(self.spark, self.path, f"{LOAD}={load}")
        rows.write.save(folder, format=self.file_format, partitionBy=self._partitions)


class CompactingWriter:
    """A writer for repeated appends, such as streaming micro-batches, that applies tiered compaction.

    Every eight loads of one tier written by this process are compacted into one load of the next tier; large files
    are skipped. The folder count therefore grows with data size and logarithmically with the number of batches, and
    the table is re-listed only after a compaction. The writer needs exclusive write access to the table and must be
    replaced with a new instance after a failed write.
    """

    def __init__(self, table: KeyedTable, columns: Sequence[str] = ()) -> None:
        self._table = table
        self._columns = [*table.lookup_key, *columns]
        self._is_empty = not table.has_loads()
        self._parts: list[DataFrame] = []
        self._row_count: int | None = None
        self._passed_over: set[str] = set()

    def read(self) -> DataFrame:
        """Read the lookup key and requested columns of all rows. The next write may replace the underlying files."""
        self._parts = self._parts or [
            self._table.read_with_loads().select(*self._columns)
        ]
        return reduce(DataFrame.union, self._parts)

    def missing(self, rows: DataFrame, ranges: Sequence[Sequence] = ()) -> DataFrame:
        """Return the rows whose key is not in the table. Existing keys are pruned by date or key before the shuffle.

        If the input's min and max for each key column are known, pass them as ``ranges`` to avoid a scan.
        """
        if self._is_empty:
            return rows
        on, target = self._table.lookup_key, self.read()
        if target.schema[0].dataType != StringType():
            return _not_among(rows, target.select(*on), ranges)
        if self._row_count is None:
            self._row_count = target.count()
        return checkpoint(
            rows.join(
                prefilter_by_keys(target, on[0], rows, on[0], self._row_count),
                on,
                "left_anti",
            )
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows whose keys are known to be unique and new."""
        if load := self._table.append(rows):
            self._is_empty = False
            if self._parts:
                self._parts.append(
                    self._table.read_with_loads([load]).select(*self._columns)
                )
            if self._row_count is not None:
                self._row_count += self._table.read_with_loads([load]).count()
            self._merge_full_tiers()

    def insert_missing(self, rows: DataFrame, ranges: Sequence[Sequence] = ()) -> bool:
        """Insert the :meth:`missing` rows of a deduplicated input. Returns whether all rows are known to be new."""
        missing_df = self.missing(rows, ranges)
        self.append(missing_df)
        return missing_df is rows

    def rewrite(
        self, names: Collection[str], transform: Transform | None = None, tier: int = 0
    ) -> None:
        """Run :meth:`KeyedTable.rewrite` and invalidate the cached file listing so later lookups see the new files."""
        if names:
            self._table.rewrite(names, transform, tier)
            self._parts = []

    def _merge_full_tiers(self) -> None:
        table = self._table
        while True:
            tiers = defaultdict(list)
            for name in ownership.get_owned_names(table.path) - self._passed_over:
                tiers[_parse_compaction_tier(name)].append(name)
            tier = min(
                (
                    tier
                    for tier, names in tiers.items()
                    if len(names) >= _PARTS_PER_MERGE
                ),
                default=None,
            )
            if tier is None:
                return
            # A write that failed early may have claimed a path without creating the folder.
            if loads := [
                _parse_load_name(name)
                for name in tiers[tier]
                if files.exists(table.spark, f"{table.path}/{name}")
            ]:
                self.rewrite(_find_small_files(table.file_sizes(loads)), tier=tier + 1)
            self._passed_over |= ownership.get_owned_names(table.path).intersection(
                tiers[tier]
            )


def is_keyed_table(spark: SparkSession, path: str) -> bool:
    """Return whether the path is the root folder of a :class:`KeyedTable`."""
    return files.is_folder(spark, path) and files.exists(
        spark, f"{path}/{_DECLARATION}"
    )


def read_declared_schema(spark: SparkSession, path: str) -> StructType:
    """Read the schema that the table at ``path`` was created with."""
    return StructType.fromDDL(files.read_text(spark, f"{path}/{_DECLARATION}"))


def read_current_rows(
    spark: SparkSession, path: str, read: Callable[[], DataFrame]
) -> DataFrame:
    """Load a table folder with ``read``, filter out files excluded by the swap log and add ``stored_in``."""
    swap_log = FileSwapLog(spark, path)
    excluded_paths, df = swap_log.skipped(), read()
    # Retry if a swap progressed during the listing, which could otherwise hide both its old and new files.
    while (latest_excluded_paths := swap_log.skipped()) != excluded_paths:
        excluded_paths, df = latest_excluded_paths, read()
    file_path = F.concat(
        F.lit(f"{LOAD}="), F.substring_index("_metadata.file_path", f"/{LOAD}=", -1)
    )
    if excluded_paths:
        df = df.filter(
            ~file_path.isin(excluded_paths)
            & ~F.substring_index(file_path, "/", 1).isin(excluded_paths)
        )
    return df.withColumn(STORED_IN, file_path)


def collect_source_files(rows: DataFrame) -> set[str]:
    """Collect the distinct ``stored_in`` file paths of the given rows."""
    return {name for (name,) in rows.select(STORED_IN).distinct().collect()}


def _new_load_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def _parse_load_name(name: str) -> str:
    return name.partition("/")[0].removeprefix(f"{LOAD}=")


def _parse_compaction_tier(name: str) -> int:
    match = re.search("-tier([0-9]+)$", name)
    return int(match[1]) if match else 0


def _parse_date_partition(name: str) -> str:
    return "/".join(name.split("/")[1:-1])


def _find_small_files(sizes: dict[str, int]) -> list[str]:
    return [name for name, size in sizes.items() if 2 * size < FILE_BYTES]


def _not_among(
    rows: DataFrame, keys: DataFrame, ranges: Sequence[Sequence]
) -> DataFrame:
    """Anti-join ``rows`` with ``keys``, reading only keys in the rows' range and joining only rows that overlap."""
    ranges = (
        ranges
        or rows.agg(
            *(F.array(F.min(name), F.max(name)) for name in keys.columns)
        ).first()
    )
    for name, bounds in zip(keys.columns, ranges):
        keys = keys.filter(F.col(name).between(*bounds))
    leading_key = F.col(keys.columns[0])
    min_key, max_key = keys.agg(F.min(leading_key), F.max(leading_key)).first()
    if min_key is None:
        return rows
    in_range = leading_key.between(min_key, max_key)
    return rows.filter(~in_range).unionByName(
        checkpoint(rows.filter(in_range).join(keys, keys.columns, "left_anti"))
    )


def _is_empty(rows: DataFrame) -> bool:
    """Like ``isEmpty``, but stop at the first non-empty partition instead of launching a task for every partition."""
    return not rows.select(F.lit(1)).take(1)
