"""Cluster and deduplicate embeddings by cosine similarity.

1. Identical vectors are deduplicated into one *point*, so exact duplicates add no further cost.
2. Random-projection trees (:mod:`clickloom.llm.projection_forest`) group nearby points into leaves, where their
   cosine similarity is verified. Trees are added until *probes*, synthetic neighbors generated exactly at the
   threshold, reach the target recall.
3. Links between two high-degree points are never enumerated. Such a *dense cluster* (``crowd`` in column names) is
   stored as a spanning tree, and its links are counted exactly afterwards (:mod:`clickloom.llm.vector_crowds`).
4. Connected components are computed over the union of all trees' links.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.documents import (
    join_annotations,
    materialize_lookup,
    deduplicate_keys,
)
from clickloom.llm.projection_forest import (
    TreeSettings,
    partition_into_cells,
    iter_leaves,
)
from clickloom.llm.union_find import (
    MAX_LINKS_PER_TASK,
    find_connected_components,
    find_roots,
)
from clickloom.llm.vector_crowds import count_intra_cluster_links
from clickloom.llm.vectors import (
    Directions,
    split_by_vector_length,
    is_finite,
    list_array,
)
from clickloom.operators.joins import hide_partitioning, join_summary
from clickloom.scratch import materialize
from clickloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Leaf result kinds: a link, a high-degree point paired with its dense cluster's root, or a point found with its probe.
_LINK, _CROWDED, _PROBED = range(3)
_DIGEST_COLUMNS = ["vector_hash", "second_hash"]
_MIN_ROUNDS = 2


@dataclass(frozen=True)
class DedupSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    ``recall`` is the fraction of ``probes`` that must be found; more similar pairs have higher recall. Each round adds
    ``shape.trees_per_cell`` trees, and a warning is issued if the target is not met within ``max_rounds``. A point
    with more than ``listed_links`` links in a leaf is high-degree. That limit and the block and task sizes only
    control how the work is divided.
    """

    threshold: float = 0.9
    recall: float = 0.995
    probes: int = 1_000
    max_rounds: int = 64
    shape: TreeSettings = TreeSettings()
    listed_links: int = 8
    block_vectors: int = 1_024
    task_links: int = MAX_LINKS_PER_TASK
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1 or self.max_rounds < 1 or self.seed < 0:
            raise ValueError(
                "Linking needs a threshold between 0 and 1, a round, and a seed that is not negative."
            )


@dataclass(frozen=True)
class NearDuplicateResult:
    """The ``components`` of all rows, the number of ``trees`` searched, and the ``recall`` measured on the probes.

    The recall is None if every probed point is in a dense cluster, or if there are no points.
    """

    components: DataFrame
    trees: int
    recall: float | None


def cluster_embeddings(
    embeddings: DataFrame, settings: DedupSettings = DedupSettings()
) -> NearDuplicateResult:
    """Compute ``vec_id``, ``vector_hash``, ``n_links``, ``component_id`` and ``is_first`` for each row.

    Two rows are linked if the search finds that the cosine similarity of their ``embedding`` values, in double
    precision, meets the threshold. ``n_links`` counts a row's links, including those to identical vectors and
    duplicate rows. Linked rows form a connected component. Its first row is the one with the lowest ``vec_id``
    (nulls last), which is used as the ``component_id``.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. Vectors of any dimension
    are compared in full, against those of the same dimension. Other columns are ignored, and empty input returns no
    rows. The result does not depend on row order.
    """
    points = materialize(_distinct_points(embeddings), "points")
    search_results, num_rounds, recall = _search_forest(points, settings)
    links = materialize(
        search_results.filter(F.col("kind") != _PROBED).distinct(), "vector-links"
    )
    members = find_connected_components(
        links.select("point", "other"), settings.task_links
    ).toDF("point", "root")
    representatives = (
        members.join(points, "point")
        .groupBy("root")
        .agg(F.min("first").alias("first_of_component"))
    )
    linked_points = join_summary(members, representatives, ["root"]).join(
        _count_links(points, links, settings), "point", "left"
    )
    point_metadata = points.drop("vector").join(linked_points, "point", "left")

    joined_df = embeddings.select(*_alias_columns(_row_key() | _digest_columns())).join(
        point_metadata, _DIGEST_COLUMNS, "left"
    )
    representative = F.coalesce("first_of_component", "first", _row_order())
    components = joined_df.select(
        *_row_key(),
        F.zeroifnull(F.col("copies") - 1 + F.zeroifnull("n_links")).alias("n_links"),
        representative["vec_id"].alias("component_id"),
        representative.eqNullSafe(_row_order()).alias("is_first"),
    )
    return NearDuplicateResult(
        components, num_rounds * settings.shape.trees_per_cell, recall
    )


def deduplicate_embeddings(
    embeddings: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Keep only the first row of each component from :func:`cluster_embeddings`, preserving all columns."""
    key = _row_key()
    key_counts = (
        cluster_embeddings(embeddings, settings)
        .components.groupBy(*key, "is_first")
        .count()
    )
    key_counts = materialize(key_counts, "component-members")
    near_duplicate_keys = materialize_lookup(
        key_counts.filter("NOT is_first").select(*key), "near-copies"
    )
    representatives = join_annotations(
        embeddings, near_duplicate_keys, "left_anti", key
    )
    return deduplicate_keys(
        representatives, key_counts.filter("is_first AND count > 1"), key
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in columns.items()]


def _digest_columns() -> dict[str, Column]:
    """Return a vector's 128-bit digest as two columns. Spark's hash skips null elements, so hash the length too."""
    return {
        name: F.xxhash64(F.lit(name), F.size("embedding"), "embedding")
        for name in _DIGEST_COLUMNS
    }


def _row_key() -> dict[str, Column]:
    return {
        "vec_id": F.col("vec_id").cast("long"),
        "vector_hash": _digest_columns()["vector_hash"],
    }


def _row_order() -> Column:
    return F.struct(F.isnull("vec_id").alias("lacks_id"), "vec_id", "vector_hash")


def _distinct_points(embeddings: DataFrame) -> DataFrame:
    """Return each distinct valid vector with a ``point`` id, its ``first`` row and its row count as ``copies``."""
    valid_df = embeddings.filter(
        is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    )
    return (
        valid_df.select(
            *_alias_columns(_row_key() | _digest_columns()),
            F.col("embedding").alias("vector"),
        )
        .groupBy(*_DIGEST_COLUMNS, "vector")
        .agg(F.min(_row_order()).alias("first"), F.count("*").alias("copies"))
        .withColumn("point", F.monotonically_increasing_id())
    )


def _search_forest(
    points: DataFrame, settings: DedupSettings
) -> tuple[DataFrame, int, float | None]:
    """Search the forest in rounds, and return all leaf results, the number of rounds and the measured recall."""
    data_points = points.selectExpr("point", "vector_hash AS draw", "vector")
    probes = materialize(_generate_probes(data_points, settings), "probes")
    all_points = data_points.withColumn("is_probe", F.lit(False)).union(
        probes.withColumn("is_probe", F.lit(True))
    )
    all_points = all_points.withColumn("node", F.size("vector").cast("long"))
    root_sizes = materialize(
        all_points.groupBy("node").agg(F.count("*").cast("double").alias("size")),
        "tree-roots",
    )
    root_assignments = hide_partitioning(all_points.join(root_sizes, "node"), "node")
    max_root_size = root_sizes.agg(F.max("size")).first()[0] or 0

    round_results = []
    probed_ids = {point for (point,) in probes.select("point").collect()}
    seen_by_kind = {_CROWDED: set(), _PROBED: set()}
    for seed in range(
        settings.seed * settings.max_rounds, (settings.seed + 1) * settings.max_rounds
    ):
        cells = partition_into_cells(
            root_assignments, max_root_size, settings.shape, seed
        )
        round_results.append(
            materialize(_search_cells(cells, settings, seed), "leaf-findings")
        )
        for point, _, kind in (
            round_results[-1]
            .filter(F.col("kind") != _LINK)
            .join(probes, "point", "left_semi")
            .collect()
        ):
            seen_by_kind[kind].add(point)
        # Links in dense clusters are counted exactly, so exclude their probes from the recall estimate.
        eligible_ids = probed_ids - seen_by_kind[_CROWDED]
        recall = (
            len(eligible_ids & seen_by_kind[_PROBED]) / len(eligible_ids)
            if eligible_ids
            else None
        )
        if len(round_results) >= min(_MIN_ROUNDS, settings.max_rounds) and (
            recall is None or recall >= settings.recall
        ):
            break
    else:
        warnings.warn(
            f"After {len(round_results)} rounds the recall at the threshold is only {recall:.3f}.",
            stacklevel=3,
        )
    return reduce(DataFrame.union, round_results), len(round_results), recall


def _generate_probes(points: DataFrame, settings: DedupSettings) -> DataFrame:
    """Sample points and rotate each in a random direction so its cosine with the original equals the threshold."""

    def rotate_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_vector_length(batches, "vector"):
            unit_vectors, seeds = Directions(batch["vector"]).units, batch[
                "draw"
            ].to_numpy().view(np.uint64)
            noise = np.array(
                [
                    np.random.default_rng(seed).standard_normal(unit_vectors.shape[1])
                    for seed in seeds
                ]
            )
            noise -= unit_vectors * np.sum(noise * unit_vectors, axis=1, keepdims=True)
            noise *= math.sqrt(1 - settings.threshold**2) / np.linalg.norm(
                noise, axis=1, keepdims=True
            )
            yield batch.drop_columns("vector").append_column(
                "vector", list_array(settings.threshold * unit_vectors + noise)
            )

    candidates = (
        points.filter("size(vector) > 1")
        .withColumn("draw", F.xxhash64("draw"))
        .orderBy("draw")
    )
    probes = candidates.limit(settings.probes).mapInArrow(
        rotate_vectors, "point long, draw long, vector array<double>"
    )
    return probes.withColumn("vector", F.col("vector").cast("array<float>"))


def _search_cells(cells: DataFrame, settings: DedupSettings, seed: int) -> DataFrame:
    """Build each cell's trees and compare points within each leaf, returning ``point``, ``other`` and ``kind``."""

    def search_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("draw")
        point_ids = cell["point"].to_numpy()
        is_probe = cell["is_probe"].to_numpy()
        directions = Directions(cell["vector"])
        rng = np.random.default_rng([seed, cell["node"][0].as_py() % 2**64])
        links, spanning_links, probe_hits = [], [], []
        for _ in range(settings.shape.trees_per_cell):
            for leaf in iter_leaves(directions.units, settings.shape, rng):
                data_indices = leaf[~is_probe[leaf]]
                leaf_links, leaf_spanning_links = _verify_leaf(
                    directions.cosines(data_indices, data_indices)
                    >= settings.threshold,
                    settings,
                )
                links.append(np.sort(point_ids[data_indices[leaf_links]], axis=0))
                spanning_links.append(data_indices[leaf_spanning_links])
                probe_hits.append(
                    np.intersect1d(
                        point_ids[data_indices],
                        point_ids[leaf[is_probe[leaf]]],
                        assume_unique=True,
                    )
                )
        dense_indices = np.unique(np.hstack(spanning_links))
        pairs_by_kind = {
            _LINK: np.unique(np.hstack(links), axis=1),
            _CROWDED: point_ids[
                np.stack(
                    [
                        dense_indices,
                        find_roots(len(cell), *np.hstack(spanning_links))[
                            dense_indices
                        ],
                    ]
                )
            ],
            _PROBED: np.tile(np.unique(np.hstack(probe_hits)), (2, 1)),
        }
        kinds = np.repeat(
            np.array(list(pairs_by_kind), np.int8),
            [pairs.shape[1] for pairs in pairs_by_kind.values()],
        )
        return pa.table(
            [*np.hstack(list(pairs_by_kind.values())), kinds],
            ["point", "other", "kind"],
        )

    return (
        cells.drop("size")
        .groupBy("node")
        .applyInArrow(search_cell, "point long, other long, kind byte")
    )


def _verify_leaf(
    adjacency: np.ndarray, settings: DedupSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the endpoints of low-degree points' links, and of a spanning forest with one link per high-degree point."""
    np.fill_diagonal(adjacency, False)
    degrees = adjacency.sum(axis=1)
    dense_indices = np.flatnonzero(degrees > settings.listed_links)
    sparse_indices = np.flatnonzero((degrees > 0) & (degrees <= settings.listed_links))
    sources, targets = np.nonzero(adjacency[sparse_indices])
    roots = dense_indices[
        find_roots(
            len(dense_indices),
            *np.nonzero(adjacency[np.ix_(dense_indices, dense_indices)]),
        )
    ]
    return np.stack([sparse_indices[sources], targets]), np.stack(
        [dense_indices, roots]
    )


def _count_links(
    points: DataFrame, links: DataFrame, settings: DedupSettings
) -> DataFrame:
    """For each linked ``point``, count the input rows of its neighboring points as ``n_links``."""
    dense_points = (
        links.filter(F.col("kind") == _CROWDED)
        .selectExpr("point", "true AS is_crowded")
        .distinct()
    )
    endpoints = points.select("point", "copies").join(dense_points, "point", "left")
    annotated_links = links.join(endpoints, "point").join(
        endpoints.toDF("other", "other_copies", "other_is_crowded"), "other"
    )
    annotated_links = materialize(annotated_links, "marked-links")
    is_dense_link = F.expr("(is_crowded AND other_is_crowded) IS TRUE")
    counts = annotated_links.filter(~is_dense_link).selectExpr(
        "stack(2, point, other_copies, other, copies) AS (point, n_links)"
    )
    spanning_links = annotated_links.filter(is_dense_link).select("point", "other")
    if not spanning_links.isEmpty():
        dense_clusters = find_connected_components(
            spanning_links, settings.task_links
        ).toDF("point", "crowd")
        members = materialize(
            points.select("point", "copies", "vector").join(dense_clusters, "point"),
            "crowds",
        )
        counts = counts.union(
            count_intra_cluster_links(
                members, settings.threshold, settings.block_vectors
            )
        )
    return counts.groupBy("point").agg(F.sum("n_links").alias("n_links"))
