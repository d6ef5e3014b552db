"""Run a Python generator over the rows of each partition, for workloads bound by file I/O."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

Row = Mapping[str, object]

_CONVERSION_BATCH_ROWS = 256
_BATCH_BYTES = 8 * 2**20
_BYTES_PER_VALUE = 64


def map_rows(
    df: DataFrame, func: Callable[[Iterator[Row]], Iterable[Row]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator. Input and output are transferred as bounded Arrow batches."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return df.mapInArrow(
        lambda batches: _batch_rows(func(_iter_rows(batches)), schema), schema_ddl
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Row]:
    for batch in batches:
        for start in range(0, len(batch), _CONVERSION_BATCH_ROWS):
            yield from batch.slice(start, _CONVERSION_BATCH_ROWS).to_pylist()


def _batch_rows(rows: Iterable[Row], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += _BYTES_PER_VALUE * len(row) + sum(
            len(value) for value in row.values() if isinstance(value, bytes)
        )
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
