"""Read and write a site stored as one file per object.

Spark's file sources skip empty files and names starting with ``.`` or ``_``, and they collect the full listing on
the driver. This module therefore lists, reads and writes files inside tasks using PyArrow. A location is either a
path accessible to every executor or an HDFS, S3, Google Cloud Storage or Azure URI.

Listing a folder is sequential, so it runs in one task, while all per-file work is distributed. On a mounted file
system, that task holds one page of names in memory at a time. PyArrow returns a remote folder's listing all at once.

For a large remote store, prefer an *inventory*, the object listing that object stores can export. Given one, with
root-relative paths in ``object_name``, the readers skip listing and every step is distributed. The inventory may be
stale or contain duplicates: deleted files and paths that escape the root are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.scratch import materialize
from clickloom.session import create_local_df, pickle_module_by_value
from clickloom.sources import files

pickle_module_by_value(__name__)

_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 * 2**20
_BYTES_PER_TASK = 64 * 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 64 * 2**10
# Matches invalid object names: empty, "." or ".." segments alias a file or escape the root, and NUL is never valid.
_NO_OBJECT_NAME = r"(\A|/)\.{0,2}(/|\z)|\x00"


def list_object_tree(
    spark: SparkSession, root: str, inventory: DataFrame | None = None
) -> DataFrame:
    """List the objects of :func:`read_object_tree` without contents, which request classification does not need."""
    return _list_files(spark, root, inventory, recursive=True).drop("size")


def read_object_tree(
    spark: SparkSession, root: str, inventory: DataFrame | None = None
) -> DataFrame:
    """Recursively read every file under ``root`` as a site object named by its relative path.

    Unreadable files have ``read_error`` set and empty content. Devices, pipes and broken symlinks are skipped.
    """
    return _with_contents(_list_files(spark, root, inventory, recursive=True), root)


def read_page_folder(
    spark: SparkSession, folder: str, inventory: DataFrame | None = None
) -> DataFrame:
    """Read the ``.html`` files in a folder as site objects, without recursing into subfolders."""
    return _with_contents(
        _list_files(spark, folder, inventory, recursive=False, suffix=".html"), folder
    )


def write_object_files(objects: DataFrame, location: str) -> int:
    """Write each object to a file of the same name in a new, flat folder and return the number of files written.

    Task retries are idempotent because they rewrite the same bytes.
    """
    if files.child_names(objects.sparkSession, location):
        raise FileExistsError(f"{location} is not empty.")
    fs, folder = _open(objects.sparkSession, location)
    fs.create_dir(folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(
                batch["object_name"].to_pylist(), batch["content_bytes"]
            ):
                with fs.open_output_stream(
                    f"{folder}/{name}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield pa.record_batch({"written": [batch.num_rows]})

    counts_df = objects.select("object_name", "content_bytes").mapInArrow(
        write_batches, "written long"
    )
    return counts_df.agg(F.sum("written")).first()[0] or 0


def _open(spark: SparkSession, location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(files.to_qualified_uri(spark, location))


def _list_children(fs: FileSystem, folder: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(name, is_folder)`` for each entry in a folder."""
    if not isinstance(fs, LocalFileSystem):
        file_infos = fs.get_file_info(FileSelector(folder))
        yield from (
            (entry.base_name, entry.type == FileType.Directory) for entry in file_infos
        )
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            yield entry.name, (
                os.path.isdir(entry) if entry.is_symlink() else entry.is_dir()
            )


def _walk(spark: SparkSession, root: str, recursive: bool) -> DataFrame:
    """Materialize the ``object_name`` of each non-folder entry, listing folders breadth-first in parallel."""
    fs, path = _open(spark, root)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prefix in (prefix for batch in batches for prefix in batch[0].to_pylist()):
            for page in batched(
                _list_children(fs, f"{path}/{prefix}"), _NAMES_PER_BATCH
            ):
                names, is_folder = zip(*page)
                yield pa.record_batch(
                    {
                        "object_name": [prefix + name for name in names],
                        "is_folder": is_folder,
                    }
                )

    folders_df = create_local_df(spark, [("",)], "prefix string")
    folder_count = 1
    levels = []
    while folder_count:
        prefix_df = folders_df.repartition(
            min(folder_count, int(spark.conf.get("spark.sql.shuffle.partitions")))
        )
        levels.append(
            materialize(
                prefix_df.mapInArrow(
                    list_folders, "object_name string, is_folder boolean"
                ),
                "names",
            )
        )
        folders_df = (
            levels[-1]
            .filter("is_folder")
            .select(F.concat("object_name", F.lit("/")).alias("prefix"))
        )
        folder_count = folders_df.count() if recursive else 0
    return (
        reduce(DataFrame.union, levels)
        .filter(~F.col("is_folder"))
        .select("object_name")
    )


def _read_inventory_names(inventory: DataFrame, recursive: bool) -> DataFrame:
    """Filter an inventory to names that :func:`_walk` could return, then deduplicate and materialize them."""
    name_col = F.col("object_name")
    valid_df = inventory.select(name_col).filter(~name_col.rlike(_NO_OBJECT_NAME))
    return materialize(
        (
            valid_df if recursive else valid_df.filter(~name_col.contains("/"))
        ).distinct(),
        "names",
    )


def _list_files(
    spark: SparkSession,
    root: str,
    inventory: DataFrame | None,
    recursive: bool,
    suffix: str = "",
) -> DataFrame:
    """Materialize a listing with the ``object_name``, ``size`` and ``read_error`` of each file."""
    if not files.exists(spark, root):
        raise FileNotFoundError(f"No such folder: {root}")
    fs, path = _open(spark, root)

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if records := [
                metadata
                for name in batch[0].to_pylist()
                if (metadata := _inspect_file(fs, path, name))
            ]:
                yield pa.RecordBatch.from_pylist(records)

    names_df = (
        _walk(spark, root, recursive)
        if inventory is None
        else _read_inventory_names(inventory, recursive)
    )
    names_df = names_df.filter(F.col("object_name").endswith(suffix))
    input_df = names_df.repartition(
        1 + names_df.count() // _NAMES_PER_BATCH, "object_name"
    )
    return materialize(
        input_df.mapInArrow(
            stat_files, "object_name string, size long, read_error boolean"
        ),
        "listing",
    )


def _inspect_file(fs: FileSystem, root: str, name: str) -> dict[str, object] | None:
    """Return the listing row for a regular file, otherwise None. Reads the first byte to check readability."""
    try:
        file_info = fs.get_file_info(f"{root}/{name}")
        if file_info.type != FileType.File:
            return None
        with fs.open_input_file(file_info.path) as file:
            file.read(1)
    except OSError:
        return {"object_name": name, "size": 0, "read_error": True}
    return {"object_name": name, "size": file_info.size, "read_error": False}


def _read(fs: FileSystem, path: str) -> bytes | None:
    try:
        with fs.open_input_file(path) as file:
            return file.read()
    except OSError:
        return None


def _with_contents(listing_df: DataFrame, root: str) -> DataFrame:
    fs, path = _open(listing_df.sparkSession, root)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        objects, batch_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            name = row["object_name"]
            content = None if row["read_error"] else _read(fs, f"{path}/{name}")
            objects.append(
                {
                    "object_name": name,
                    "content_bytes": content or b"",
                    "read_error": content is None,
                }
            )
            batch_bytes += len(content or b"") + len(name)
            if batch_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(objects)
                objects, batch_bytes = [], 0
        if objects:
            yield pa.RecordBatch.from_pylist(objects)

    total_cost_bytes = (
        listing_df.agg(F.sum(F.col("size") + _OPEN_COST_BYTES)).first()[0] or 0
    )
    input_df = listing_df.repartition(
        1 + total_cost_bytes // _BYTES_PER_TASK, "object_name"
    )
    return input_df.mapInArrow(
        read_files, "object_name string, content_bytes binary, read_error boolean"
    )
