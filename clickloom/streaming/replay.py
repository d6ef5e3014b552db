"""Backfilling a streaming service from stored tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame

from clickloom.operators.ordering import split_by_range
from clickloom.scratch import new_folder
from clickloom.session import (
    estimate_partition_count,
    run_concurrently,
    scoped_settings,
)
from clickloom.sources.tables import stream_files

_MIN_ROWS_PER_FILE = 30_000


def replay(
    run_service: Callable[..., object],
    *tables: tuple[DataFrame, Column | str],
    loads: int = 3,
) -> None:
    """Replay whole tables through a streaming service in several incremental loads.

    Each table is paired with a numeric column that defines its arrival order. After every load, ``run_service`` is
    called with one stream per table. It must start the service and return once the service has processed all
    available data and stopped, so each subsequent load is a restart from the checkpoint.
    """
    spark = tables[0][0].sparkSession
    staging_dirs = [new_folder(spark, "inbox") for _ in tables]
    split_tables = [
        split_by_range(table, order_column, loads) for table, order_column in tables
    ]
    row_count = sum(table.row_count for table in split_tables)
    # The number of state store partitions is fixed when a query first starts.
    num_partitions = estimate_partition_count(spark, row_count)
    rows_per_file = max(_MIN_ROWS_PER_FILE, row_count // loads // num_partitions)

    def stage_chunk(chunk: DataFrame, staging_dir: str) -> DataFrame:
        chunk.write.option("maxRecordsPerFile", rows_per_file).parquet(
            staging_dir, mode="append"
        )
        return stream_files(spark, staging_dir, chunk.schema)

    for chunks in zip(*(table.parts for table in split_tables)):
        streams = run_concurrently(
            spark,
            *(
                partial(stage_chunk, chunk, staging_dir)
                for chunk, staging_dir in zip(chunks, staging_dirs)
            ),
        )
        with scoped_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            run_service(*streams)
