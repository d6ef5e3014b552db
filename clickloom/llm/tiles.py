"""Exact verification of similarity candidates without materializing candidate pairs.

Sets are partitioned into *blocks* of bounded size, with related sets colocated. Two blocks that have candidates form
a *tile*, whose pairwise similarities are computed by one task. A pair belongs to at most one tile, however many
candidate groups contain it, and a large group spans many tiles. Each tile returns link counts and a spanning forest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.shingles import jaccard_matrix, shingle_sets
from clickloom.llm.union_find import find_roots
from clickloom.operators.joins import join_summary
from clickloom.scratch import materialize
from clickloom.session import pickle_module_by_value

pickle_module_by_value(__name__)


def assign_blocks(
    sets: DataFrame, sets_per_block: int, bytes_per_block: int
) -> DataFrame:
    """Assign each set a ``block``, hashing each ``family`` into as few blocks as its row count and ``n_bytes`` allow.

    A family is keyed by ``leader`` and whether ``clique`` is null. Its blocks form a ring, and ``adjacent`` lists a
    set's own block and the two neighboring blocks.
    """
    sets = sets.withColumn("family", F.xxhash64("leader", F.isnull("clique")))
    num_blocks = F.ceil(
        F.greatest(F.count("*") / sets_per_block, F.sum("n_bytes") / bytes_per_block)
    )
    with_block_counts = join_summary(
        sets, sets.groupBy("family").agg(num_blocks.alias("blocks")), ["family"]
    )
    position = F.pmod(F.xxhash64("set_id"), "blocks")
    ring = [
        F.xxhash64("family", F.pmod(position + offset, "blocks"))
        for offset in (0, -1, 1)
    ]
    return with_block_counts.withColumns(
        {"block": ring[0], "adjacent": F.array_distinct(F.array(*ring))}
    )


def get_candidate_blocks(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Return, for each set, every block (``other``) containing a member of one of its groups outside its own clique.

    Joining at the clique level before expanding to blocks avoids a join explosion within large cliques.
    """
    members = materialize(
        groups.join(sets.select("set_id", "clique", "block"), "set_id"), "group-members"
    )
    cliques = members.selectExpr("group", "clique AS other_clique").distinct()
    candidate_cliques = join_summary(members, cliques, ["group"]).filter(
        "(clique = other_clique) IS NOT TRUE"
    )
    candidate_keys = candidate_cliques.selectExpr(
        "set_id", "xxhash64(group, other_clique) AS party"
    )
    blocks = members.selectExpr(
        "xxhash64(group, clique) AS party", "block AS other"
    ).distinct()
    return (
        join_summary(candidate_keys, blocks, ["party"])
        .select("set_id", "other")
        .distinct()
    )


def verify_tiles(
    candidates: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Return each set's link count and component ``root`` for every tile in which it has links.

    ``candidates`` has one row of ``set_id``, ``copies``, ``text`` and ``block`` per ``other`` block to compare with.
    """

    def verify_tile(table: pa.Table) -> pa.Table:
        set_id, copies, block = (
            table[name].to_numpy() for name in ("set_id", "copies", "block")
        )
        sets = shingle_sets(table["text"].combine_chunks(), shingle_size)
        left = np.flatnonzero(block == block.min())
        right = np.flatnonzero(block == block.max())
        if len(left) == len(sets):
            is_similar = np.triu(jaccard_matrix(sets, sets) >= threshold, 1)
        else:
            is_similar = (
                jaccard_matrix([sets[i] for i in left], [sets[i] for i in right])
                >= threshold
            )
        n_links = np.zeros(len(sets), np.int64)
        n_links[left] += is_similar @ copies[right]
        n_links[right] += copies[left] @ is_similar
        left_matches, right_matches = np.nonzero(is_similar)
        root = set_id[find_roots(len(sets), left[left_matches], right[right_matches])]
        return pa.table({"set_id": set_id, "root": root, "n_links": n_links}).filter(
            pa.array(n_links > 0)
        )

    tile_keys = [
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    ]
    tiles = candidates.select(*tile_keys, "block", "set_id", "copies", "text").groupBy(
        "low", "high"
    )
    return tiles.applyInArrow(verify_tile, "set_id long, root long, n_links long")


def get_intra_clique_links(sets: DataFrame) -> DataFrame:
    """Count the links within each clique, which no tile covers. The schema matches :func:`verify_tiles`."""
    members = sets.filter("clique IS NOT NULL")
    totals = members.groupBy("clique").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("all_copies")
    )
    return join_summary(members, totals, ["clique"]).selectExpr(
        "set_id", "root", "all_copies - copies AS n_links"
    )
