"""Sparse block matrix representation of a graph, for iterative matrix-vector multiplication.

Pages are hash-partitioned into *blocks*, and the edges from one block to another form a *tile*, stored as arrays. A
tile's destination pages are indexed once for both blocks. Each step then shuffles one array of partial sums per tile,
without any ids, and needs no edge-level join or aggregation.

Transferring the tiles to Python dominates each step. An edge is therefore stored as just its sender's local index, plus
a weight (``flow``) if that is not 1, and arrays are split into small chunks (*parts*) so that Spark can reuse buffers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from clickloom.operators.graph.routes import get_iteration_settings
from clickloom.scratch import checkpoint
from clickloom.session import (
    estimate_partition_count,
    scoped_settings,
    pickle_module_by_value,
)

pickle_module_by_value(__name__)

MAX_BLOCK_ROWS = 16_000_000

_ROWS_WORTH_A_BLOCK = 100_000
# A page receives one partial sum per block that links to it, so this count is exceeded only to limit block size.
_PARALLEL_BLOCKS = 6
_PART_BYTES = 2**17
_SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": 2**15,
}

_EDGE = np.dtype([("src", np.int64), ("dst", np.int64), ("flow", np.float64)])
_PARTS = pa.schema(
    {
        "block": pa.int32(),
        "peer": pa.int32(),
        "array": pa.string(),
        "part": pa.int32(),
        "data": pa.binary(),
    }
)
_ARRAY_TYPES = {
    # Per-page arrays, stored with peer == block. A page's scale multiplies all of its outgoing flows.
    "ids": np.int64,
    "jumps": np.float64,
    "scales": np.float64,
    # Per outgoing tile: each edge's sender, a bitmap marking each receiver's first edge,
    # and the indices and flows of the edges whose flow is not 1.
    "src": np.int64,
    "senders": np.int32,
    "starts": np.uint8,
    "weighted": np.int32,
    "flows": np.float64,
    # Per incoming tile. Senders and receivers are block-local indices that replace the src and dst ids.
    "dst": np.int64,
    "receivers": np.int32,
    "sums": np.float64,
}


@dataclass(frozen=True)
class TiledGraph:
    """The cached tiles of a graph, with one partition per block."""

    table: DataFrame
    blocks: int

    def advance(self, state: DataFrame, steps: int) -> DataFrame:
        """Run ``steps`` iterations starting from ``state``, which has one row per ``page_id``.

        Each step sets every value column to the page's ``jump`` plus the sum of ``flow`` times the sender's value.
        """
        value_cols = [name for name in state.columns if name != "page_id"]

        def scatter_initial(block_table: pa.Table, rows: pa.Table) -> pa.Table:
            tiles = _BlockArrays(block_table)
            ids = tiles.own("ids")
            values = np.zeros((len(value_cols), len(ids) + 1))
            values[:, _find_local_indices(ids, rows["page_id"].to_numpy())] = [
                rows[name].to_numpy() for name in value_cols
            ]
            return _send_messages(tiles, values)

        def gather_and_scatter(block_table: pa.Table, messages: pa.Table) -> pa.Table:
            tiles = _BlockArrays(block_table)
            return _send_messages(
                tiles,
                _aggregate_messages(tiles, _BlockArrays(messages), len(value_cols)),
            )

        def gather_final(block_table: pa.Table, messages: pa.Table) -> pa.Table:
            tiles = _BlockArrays(block_table)
            values = _aggregate_messages(tiles, _BlockArrays(messages), len(value_cols))
            return pa.table(
                [tiles.own("ids"), *values[:, :-1]], ["page_id", *value_cols]
            )

        current = state.withColumn("block", _block_id("page_id", self.blocks))
        for step_func in [scatter_initial, *[gather_and_scatter] * (steps - 1)]:
            current = self._beside_tiles(
                current, step_func, from_arrow_schema(_PARTS).simpleString()
            )
        return self._beside_tiles(
            current,
            gather_final,
            ", ".join(["page_id long", *(f"{name} double" for name in value_cols)]),
        )

    def _beside_tiles(
        self,
        rows: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        return (
            self.table.groupBy("block")
            .cogroup(_group_by_block(rows, self.blocks))
            .applyInArrow(func, schema)
        )


@contextmanager
def flows_over(
    edges: DataFrame, pages: DataFrame, size: int, outflow: float | None = None
) -> Iterator[TiledGraph]:
    """Tile ``edges`` (with a ``flow``) and ``pages`` (with a ``jump``). ``size`` estimates their combined row count.

    If ``outflow`` is given, each page's outgoing flows are normalized to sum to it.

    Skew is bounded: a page's outgoing links come from one input row, so they fit in a block, and a page receives at most
    one sum per block. The context applies :func:`get_iteration_settings`; results must be checkpointed before it exits.
    """

    def build_block(key: tuple, tiles: pa.Table, block_pages: pa.Table) -> pa.Table:
        return _build_block_arrays(
            key[0].as_py(), _BlockArrays(tiles), block_pages, outflow
        )

    spark = edges.sparkSession
    schema = from_arrow_schema(_PARTS)
    num_blocks = max(
        2,
        math.ceil(size / MAX_BLOCK_ROWS),
        min(_PARALLEL_BLOCKS, size // _ROWS_WORTH_A_BLOCK),
    )
    tile_id = _block_id("src", num_blocks).cast("long") * 2**32 + _block_id(
        "dst", num_blocks
    )
    edges = edges.selectExpr(
        "bigint(src) AS src", "bigint(dst) AS dst", "double(flow) AS flow"
    )
    packed = edges.withColumn("tile", tile_id).mapInArrow(
        _pack_edges, "tile long, edges binary"
    )
    pages = pages.selectExpr("bigint(page_id) AS page_id", "double(jump) AS jump")
    tiles = _group_by_block(
        packed.groupBy("tile").applyInArrow(_build_tile, schema), num_blocks
    )
    table = tiles.cogroup(
        _group_by_block(
            pages.withColumn("block", _block_id("page_id", num_blocks)), num_blocks
        )
    )
    with scoped_settings(
        spark,
        get_iteration_settings(estimate_partition_count(spark, size)) | _SMALL_BATCHES,
    ):
        # Sort the tiles once here to avoid a sort in every step.
        table = (
            table.applyInArrow(build_block, schema)
            .repartitionById(num_blocks, "block")
            .sortWithinPartitions("block")
        )
        table = checkpoint(table).persist()
        try:
            yield TiledGraph(table, num_blocks)
        finally:
            table.unpersist()


def _block_id(id_col: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(num_blocks)).cast("int")


def _group_by_block(rows: DataFrame, num_blocks: int) -> GroupedData:
    return rows.repartitionById(num_blocks, "block").groupBy("block")


class _BlockArrays:
    """The arrays of one block, lazily reassembled from their chunks."""

    def __init__(self, parts: pa.Table) -> None:
        self.block = parts["block"][0].as_py() if len(parts) else None
        self._parts = {}
        keys = (parts[key].to_pylist() for key in ("array", "peer", "part"))
        for name, peer, part, data in zip(*keys, parts["data"]):
            self._parts.setdefault((name, peer), {})[part] = data.as_buffer()

    def peers(self, name: str) -> list[int]:
        """Return the peers that have the named array, sorted to keep floating-point sums deterministic."""
        return sorted(peer for array_name, peer in self._parts if array_name == name)

    def of(self, peer: int, name: str) -> np.ndarray:
        parts = self._parts[name, peer]
        return np.frombuffer(
            b"".join(parts[part] for part in range(len(parts))), _ARRAY_TYPES[name]
        )

    def own(self, name: str) -> np.ndarray:
        return self.of(self.block, name)


def _chunk_arrays(block: int, peer: int, **arrays: np.ndarray) -> pa.Table:
    rows = []
    for name, array in arrays.items():
        # Pass bytes because PyArrow never releases a memoryview that it has converted.
        data = np.asarray(array, _ARRAY_TYPES[name]).tobytes()
        for part, start in enumerate(range(0, max(1, len(data)), _PART_BYTES)):
            rows.append((block, peer, name, part, data[start : start + _PART_BYTES]))
    return pa.table([list(column) for column in zip(*rows)], _PARTS)


def _pack_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch's edges into one row per tile to avoid shuffling and sorting individual edges."""
    for batch in filter(len, batches):
        order = batch["tile"].to_numpy().argsort(kind="stable")
        tile_ids, starts = np.unique(batch["tile"].to_numpy()[order], return_index=True)
        edges = np.rec.fromarrays(
            [batch[name].to_numpy()[order] for name in _EDGE.names], _EDGE
        )
        offsets = (np.append(starts, len(edges)) * _EDGE.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(edges.tobytes())]
        yield pa.record_batch(
            [tile_ids, pa.Array.from_buffers(pa.binary(), len(tile_ids), buffers)],
            ["tile", "edges"],
        )


def _build_tile(packed: pa.Table) -> pa.Table:
    """Build a tile's arrays for its source and destination blocks, still using global page ids."""
    block, peer = divmod(packed["tile"][0].as_py(), 2**32)
    edges = np.frombuffer(b"".join(cell.as_buffer() for cell in packed["edges"]), _EDGE)
    order = np.lexsort((edges["src"], edges["dst"]))
    src, dst, flow = (edges[name][order] for name in _EDGE.names)
    starts = np.append(True, dst[1:] != dst[:-1])
    weighted = np.flatnonzero(flow != 1)
    outgoing = _chunk_arrays(
        block,
        peer,
        src=src,
        starts=np.packbits(starts),
        weighted=weighted,
        flows=flow[weighted],
    )
    return pa.concat_tables([outgoing, _chunk_arrays(peer, block, dst=dst[starts])])


def _build_block_arrays(
    block: int, tiles: _BlockArrays, pages: pa.Table, outflow: float | None
) -> pa.Table:
    """Build a block's arrays, replacing the page ids in its tiles with block-local indices."""
    pages = pages.sort_by("page_id")
    ids = pages["page_id"].to_numpy()
    flow_totals = np.zeros(len(pages) + 1)
    tile_chunks = []
    for peer in tiles.peers("src"):
        senders = _find_local_indices(ids, tiles.of(peer, "src"))
        edge_arrays = {
            name: tiles.of(peer, name) for name in ("starts", "weighted", "flows")
        }
        flows = np.ones(len(senders))
        flows[edge_arrays["weighted"]] = edge_arrays["flows"]
        np.add.at(flow_totals, senders, flows)
        tile_chunks.append(_chunk_arrays(block, peer, senders=senders, **edge_arrays))
    tile_chunks += [
        _chunk_arrays(
            block, peer, receivers=_find_local_indices(ids, tiles.of(peer, "dst"))
        )
        for peer in tiles.peers("dst")
    ]
    scales = (
        np.ones(len(flow_totals))
        if outflow is None
        else outflow / np.where(flow_totals, flow_totals, 1)
    )
    scales[-1] = 0
    page_chunks = _chunk_arrays(
        block, block, ids=ids, jumps=pages["jump"].to_numpy(), scales=scales
    )
    return pa.concat_tables([*tile_chunks, page_chunks])


def _find_local_indices(ids: np.ndarray, lookup_ids: np.ndarray) -> np.ndarray:
    """Map page ids to block-local indices. Unknown ids share the sentinel index ``len(ids)``, which sends nothing."""
    indices = np.searchsorted(ids, lookup_ids)
    return np.where(np.append(ids, 0)[indices] == lookup_ids, indices, len(ids)).astype(
        np.int32
    )


def _send_messages(tiles: _BlockArrays, values: np.ndarray) -> pa.Table:
    scaled_values = values * tiles.own("scales")
    messages = [_PARTS.empty_table()]
    for peer in tiles.peers("senders"):
        contributions = scaled_values.take(tiles.of(peer, "senders"), axis=1)
        contributions[:, tiles.of(peer, "weighted")] *= tiles.of(peer, "flows")
        starts = np.flatnonzero(np.unpackbits(tiles.of(peer, "starts")).view(bool))
        messages.append(
            _chunk_arrays(
                peer, tiles.block, sums=np.add.reduceat(contributions, starts, axis=1)
            )
        )
    return pa.concat_tables(messages)


def _aggregate_messages(
    tiles: _BlockArrays, messages: _BlockArrays, columns: int
) -> np.ndarray:
    values = np.tile(np.append(tiles.own("jumps"), 0), (columns, 1))
    for peer in tiles.peers("receivers"):
        receivers = tiles.of(peer, "receivers")
        for column, sums in zip(values, messages.of(peer, "sums").reshape(columns, -1)):
            np.add.at(column, receivers, sums)
    return values
