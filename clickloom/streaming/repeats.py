"""Exact stream deduplication for arbitrarily late rows, using far less state than one row per id.

Ids are assigned sequentially, so they are dense. The state store holds one compressed bitmap per block of
16,384 consecutive ids, which shrinks to a few dozen bytes once the block is full.

Hashed ids do not share blocks and cost one Python call each. For those, set
``spark.clickloom.streaming.idBlockBits`` to 0 before a service first starts; Spark then keeps one state row per id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from clickloom.session import pickle_module_by_value
from clickloom.sources.tables import stream_files

if TYPE_CHECKING:
    import pandas as pd

pickle_module_by_value(__name__)

BLOCK_BITS_SETTING = "spark.clickloom.streaming.idBlockBits"

_BLOCK_BITS = 14
_SERIALIZED_BATCH_SCHEMA = "block long, rows binary"


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a non-null integer key. Select only the required columns before calling this.

    Each Arrow batch is deduplicated before the shuffle, so a heavily duplicated key does not overload one task.
    Its rows are then shuffled as one serialized Arrow payload per block, which preserves their values exactly.
    """
    block_bits = int(stream.sparkSession.conf.get(BLOCK_BITS_SETTING, str(_BLOCK_BITS)))

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, deduplicate_batches(batches)):
            blocks, *spans = np.unique(
                batch[key].to_numpy() >> block_bits,
                return_index=True,
                return_counts=True,
            )
            payloads = [
                _serialize_batch(batch.slice(start, count))
                for start, count in zip(*spans)
            ]
            yield pa.record_batch({"block": blocks.astype(np.int64), "rows": payloads})

    def drop_seen(
        _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        def filter_unseen(parcel: bytes) -> bytes:
            batch = _deserialize_batch(parcel)
            offsets = batch[key].to_numpy() % 2**block_bits
            is_new, seen[offsets] = seen[offsets] == 0, 1
            return _serialize_batch(batch.filter(pa.array(is_new)))

        packed_bitmap = (
            zlib.decompress(state.get[0])
            if state.exists
            else bytes(max(1, 2**block_bits // 8))
        )
        seen = np.unpackbits(np.frombuffer(packed_bitmap, np.uint8))
        for frame in frames:
            yield frame.assign(rows=frame["rows"].map(filter_unseen))
        state.update((zlib.compress(np.packbits(seen)),))

    def deserialize_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_deserialize_batch, batch["rows"].to_pylist())

    if not block_bits:
        return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
            [key]
        )
    grouped_by_block = stream.mapInArrow(
        serialize_blocks, _SERIALIZED_BATCH_SCHEMA
    ).groupBy("block")
    deduplicated_df = grouped_by_block.applyInPandasWithState(
        drop_seen,
        _SERIALIZED_BATCH_SCHEMA,
        "seen binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deduplicated_df.mapInArrow(deserialize_blocks, stream.schema)


def stream_keyed_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream each row of a keyed table exactly once, even while its files are being compacted.

    A compacted file looks like new input, so rows are deduplicated by key. If a file is replaced before the
    stream reads it, its rows are read from the replacement file.
    """
    return deduplicate_stream(
        stream_files(
            spark, path, schema, files_per_batch=files_per_batch, may_vanish=True
        ),
        key,
    )


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(parcel: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(parcel).read_next_batch()
