"""Random-projection trees with spill (Dasgupta and Freund, 2008; Liu et al., 2004).

Each node projects its vectors onto a random direction and splits them at the median. Vectors near the median *spill*
into both children, so two nearby vectors are separated only if the entire spill region lies between them. Splitting
by rank keeps every tree balanced, even when a third of the vectors are near-duplicates.

No task holds an entire tree. Spark applies the top levels, several per pass, until each node is a *cell* small enough
for one task. Multiple trees are then built from each cell, so they share the cost of a single shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.expressions import uniform
from clickloom.llm.vectors import (
    Directions,
    split_by_vector_length,
    list_array,
    to_matrix,
)
from clickloom.scratch import materialize
from clickloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

_LEVELS_PER_PASS = 6
# Scale of the jitter added to projections, just large enough to break ties between parallel vectors.
_TIE_BREAK = 1e-9 / 2**64


@dataclass(frozen=True)
class TreeSettings:
    """Tree construction settings. ``spill`` is the fraction of a node's vectors assigned to both children.

    Above the cell level, each node's splits are fitted on a sample of about ``sampled_vectors`` vectors and then
    applied to all of them.
    """

    spill: float = 0.1
    leaf_vectors: int = 256
    cell_vectors: int = 8_192
    trees_per_cell: int = 4
    sampled_vectors: int = 4_096

    def __post_init__(self) -> None:
        if (
            not 0 <= self.spill <= 0.5
            or min(self.leaf_vectors, self.cell_vectors) < 4
            or self.trees_per_cell < 1
        ):
            raise ValueError(
                "Trees need a spill of at most one half, and room for four vectors in a leaf and a cell."
            )

    @property
    def child_share(self) -> float:
        """The fraction of a node's vectors assigned to each child."""
        return (1 + self.spill) / 2

    def levels_above_cells(self, num_vectors: float) -> int:
        """Return the number of levels needed to reduce a node of ``num_vectors`` vectors to the cell size."""
        return math.ceil(
            math.log(
                self.cell_vectors / max(num_vectors, self.cell_vectors),
                self.child_share,
            )
        )


def partition_into_cells(
    points: DataFrame, max_root_size: int, settings: TreeSettings, seed: int
) -> DataFrame:
    """Route rows through the top levels of a tree, returning one copy per cell reached with the cell id in ``node``.

    Each input row has a ``vector``, a random number ``draw``, its starting ``node`` and that node's ``size``.
    """
    height = settings.levels_above_cells(max_root_size)
    for depth in range(0, height, _LEVELS_PER_PASS):
        points = materialize(points, "tree-nodes") if depth else points
        points = _descend(
            points, min(_LEVELS_PER_PASS, height - depth), settings, (seed, depth)
        )
    return points


def iter_leaves(
    unit_vectors: np.ndarray, settings: TreeSettings, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Build one tree over a cell's unit vectors and yield the row indices of each leaf."""
    stack = [np.arange(len(unit_vectors))]
    while stack:
        rows = stack.pop()
        if len(rows) <= settings.leaf_vectors:
            yield rows
            continue
        sorted_rows = rows[
            np.argsort(unit_vectors[rows] @ rng.standard_normal(unit_vectors.shape[1]))
        ]
        child_size = math.ceil(len(rows) * settings.child_share)
        stack += [sorted_rows[:child_size], sorted_rows[-child_size:]]


def _descend(
    points: DataFrame, levels: int, settings: TreeSettings, seeds: tuple[int, int]
) -> DataFrame:
    """Fit a subtree of depth ``levels`` on a sample of each node, then route all rows through it."""

    def project(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        unit_vectors = Directions(rows["vector"]).units
        rng = np.random.default_rng(seeds)
        jitter = rows["draw"].to_numpy().view(np.uint64)[:, None] * rng.integers(
            2**64, size=levels, dtype="u8"
        )
        return (
            unit_vectors @ rng.standard_normal((unit_vectors.shape[1], levels))
            + jitter * _TIE_BREAK
        )

    def fit(sample: pa.Table) -> pa.Table:
        splits = _fit_splits(
            project(sample),
            settings.levels_above_cells(sample["size"][0].as_py()),
            settings.child_share,
        )
        return pa.table(
            {"node": sample["node"][:1], "cuts": list_array(splits.reshape(1, -1))}
        )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_vector_length(batches, "vector"):
            rows, node_idx = _route_through_splits(
                project(batch), to_matrix(batch["cuts"]).reshape(len(batch), -1, 2)
            )
            yield batch.drop_columns("cuts").take(rows).append_column(
                "place", pa.array(node_idx)
            )

    sample = points.filter(
        uniform("draw", *map(F.lit, seeds)) * F.col("size") < settings.sampled_vectors
    )
    splits = materialize(
        sample.groupBy("node").applyInArrow(fit, "node long, cuts array<double>"),
        "tree-cuts",
    )
    no_op_splits = F.array_repeat(F.lit(math.inf), 2 * (2**levels - 1))
    joined = points.join(splits, "node", "left").select(
        *points.columns, F.coalesce("cuts", no_op_splits).alias("cuts")
    )
    routed = joined.mapInArrow(route, f"{points.schema.toDDL()}, place long")
    child_cols = {
        "node": F.xxhash64("node", "place"),
        "size": F.col("size") * settings.child_share**levels,
    }
    return routed.withColumns(child_cols).drop("place")


def _fit_splits(
    projections: np.ndarray, required_levels: int, child_share: float
) -> np.ndarray:
    """Return the bounds of each split's spill region, in level order. Unused splits route all rows left."""
    splits = np.full((2 ** projections.shape[1] - 1, 2), np.inf)
    node_samples = [projections]
    for node in range(min(len(splits), 2**required_levels - 1)):
        values = node_samples[node][:, (node + 1).bit_length() - 1]
        if len(values):
            splits[node] = np.quantile(values, [1 - child_share, child_share])
        node_samples += [
            node_samples[node][values <= splits[node, 1]],
            node_samples[node][values > splits[node, 0]],
        ]
    return splits


def _route_through_splits(
    projections: np.ndarray, splits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Route each row through its ``splits``, returning the row index and level-order index of every node reached."""
    rows = np.arange(len(projections))
    node_idx = np.zeros(len(projections), np.int64)
    for values in projections.T:
        goes_left = values[rows] <= splits[rows, node_idx, 1]
        goes_right = values[rows] > splits[rows, node_idx, 0]
        rows = np.concatenate([rows[goes_left], rows[goes_right]])
        node_idx = np.concatenate(
            [2 * node_idx[goes_left] + 1, 2 * node_idx[goes_right] + 2]
        )
    return rows, node_idx
