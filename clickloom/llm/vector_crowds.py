"""Exact link counts within dense vector clusters (``crowd``), without materializing the pairs.

Angular distance satisfies the triangle inequality. *Core* vectors, those within half the threshold angle of the
cluster center, are therefore all linked to each other and only need to be counted. *Border* (``rim``) vectors are
compared with the whole cluster, in tiles of two blocks each. Any center is correct; a good one only enlarges the core.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.vectors import Directions, dot, list_array
from clickloom.operators.joins import hide_partitioning, join_summary
from clickloom.operators.ordering import top_per_group
from clickloom.scratch import materialize
from clickloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

_VOTERS = 31
_ROUNDING_MARGIN = 1e-9


def count_intra_cluster_links(
    members: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """Return partial link counts within each cluster, as rows of ``point`` and ``n_links``.

    Summing ``n_links`` per point gives the total ``copies`` of the other points linked to it in its cluster.
    ``members`` is a materialized table of ``crowd``, ``point``, ``copies`` and ``vector``.
    """
    members = materialize(_flag_core_points(members, threshold), "crowd-cores")
    is_core = F.col("is_core")
    cluster_sizes = members.groupBy("crowd").agg(
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
        F.ceil(F.count_if(is_core) / block_vectors).alias("core_blocks"),
        F.ceil(F.count_if(~is_core) / block_vectors).alias("rim_blocks"),
    )
    with_sizes = join_summary(members, cluster_sizes, ["crowd"])
    core_links = with_sizes.filter(is_core).selectExpr(
        "point", "core_copies - copies AS n_links"
    )
    return core_links.union(
        _links_on_rims(with_sizes.filter("rim_blocks > 0"), threshold)
    )


def _flag_core_points(members: DataFrame, threshold: float) -> DataFrame:
    """Add ``is_core``, estimating each cluster's center as the median of a small sample of its vectors."""

    def estimate_center(sample: pa.Table) -> pa.Table:
        center = np.median(Directions(sample["vector"]).units, axis=0, keepdims=True)
        return pa.table(
            {
                "crowd": sample["crowd"][:1],
                "centre": list_array(center / (np.linalg.norm(center) or 1)),
            }
        )

    samples = top_per_group(members, ["crowd"], [F.xxhash64("vector")], _VOTERS)
    centers = samples.groupBy("crowd").applyInArrow(
        estimate_center, "crowd long, centre array<double>"
    )
    norm = F.sqrt(dot("vector", "vector"))
    # Clamp the norm, since underflow in the squared norm would inflate the cosine.
    cosine = dot("vector", "centre") / F.greatest(norm, F.lit(1e-150))
    is_core = ~F.isnan(cosine) & (
        cosine >= math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    )
    return join_summary(members, centers, ["crowd"]).select(
        *members.columns, is_core.alias("is_core")
    )


def _links_on_rims(members: DataFrame, threshold: float) -> DataFrame:
    """Count links with at least one border endpoint. Border blocks are numbered first and compared with every block."""

    def count_links(tile: pa.Table) -> pa.Table:
        block = tile["block"].to_numpy()
        copies = tile["copies"].to_numpy()
        left, right = (
            np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
        )
        is_similar = Directions(tile["vector"]).cosines(left, right) >= threshold
        is_similar = (
            np.triu(is_similar, 1) if tile["low"][0] == tile["high"][0] else is_similar
        )
        n_links = np.zeros(len(tile), np.int64)
        n_links[left] += is_similar @ copies[right]
        n_links[right] += copies[left] @ is_similar
        return pa.table({"point": tile["point"], "n_links": n_links})

    id_hash = F.xxhash64("point")
    n_border = F.col("rim_blocks")
    n_core = F.col("core_blocks")
    block = F.when(F.col("is_core"), n_border + F.pmod(id_hash, n_core)).otherwise(
        F.pmod(id_hash, n_border)
    )
    n_tiles = F.when(F.col("is_core"), n_border).otherwise(n_border + n_core)
    candidates = members.withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    tile_keys = [
        "crowd",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    ]
    # The rows may still be partitioned by cluster, which would send all of a cluster's tiles to one task.
    tiles = hide_partitioning(candidates, "crowd").select(
        *tile_keys, "block", "point", "copies", "vector"
    )
    return tiles.groupBy("crowd", "low", "high").applyInArrow(
        count_links, "point long, n_links long"
    )
