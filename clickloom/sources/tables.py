"""Batch and streaming readers for input tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom import schemas
from clickloom.sources.keyed import STORED_IN, read_current_rows, is_keyed_table


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of :data:`clickloom.schemas.INPUT_TABLES` from ``data_dir``."""
    return read_files(spark, table_path(data_dir, name), schemas.INPUT_TABLES[name])


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a file, glob, directory or keyed table, selecting the ``schema`` columns if given. Fail on malformed rows."""

    def read() -> DataFrame:
        return spark.read.load(path, format=file_format, schema=schema, mode="FAILFAST")

    df = (
        read_current_rows(spark, path, read).drop(STORED_IN)
        if is_keyed_table(spark, path)
        else read()
    )
    return (
        df if schema is None or df.columns == schema.names else df.select(*schema.names)
    )


def stream_files(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    may_vanish: bool = False,
) -> DataFrame:
    """Read a directory recursively as a stream, picking up new files as they appear.

    A file deleted before its micro-batch runs causes an error unless ``may_vanish`` is set.
    """
    # By default Spark would skip a new file whose modification time is over a week older than the latest file's.
    reader = spark.readStream.options(
        recursiveFileLookup=True, mode="FAILFAST", maxFileAge="36500d"
    )
    if may_vanish:
        reader = reader.option("ignoreMissingFiles", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source_dir, format=file_format, schema=schema)
