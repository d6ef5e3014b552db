"""Two exact optimizations for skewed sets, which have too many candidates for pairwise comparison.

Skewed sets are passed as a materialized table of ``set_id`` and ``shingles``. Skew comes from a passage shared by
many different documents, which prefix filtering handles, or from a text with many near-duplicates, most of which
form a clique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.joins import join_summary
from clickloom.operators.ordering import top_per_group

_CONSENSUS_SAMPLE_SIZE = 15


def find_shared_nodes(members: DataFrame) -> DataFrame:
    """Return rows whose ``node`` has multiple sets, adding its ``size`` and its minimum ``set_id`` as ``group``."""
    node_stats = members.groupBy("node").agg(
        F.min("set_id").alias("group"), F.count("*").alias("size")
    )
    return join_summary(members, node_stats.filter("size > 1"), ["node"])


def find_skewed_sets(nodes: DataFrame, max_candidates: int) -> DataFrame:
    """Return each ``set_id`` from :func:`find_shared_nodes` whose estimated candidates exceed ``max_candidates``."""
    group_sizes = nodes.groupBy("set_id", "group").agg(F.max("size").alias("size"))
    candidate_counts = group_sizes.groupBy("set_id").agg(
        F.sum(F.col("size") - 1).alias("candidates")
    )
    return candidate_counts.filter(F.col("candidates") > max_candidates).select(
        "set_id"
    )


def build_candidate_groups(
    nodes: DataFrame, skewed_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return ``group`` and ``set_id`` rows that group any two similar sets that share a node or are both skewed."""
    nodes_with_unskewed_sets = (
        nodes.join(skewed_sets, "set_id", "left_anti").select("node").distinct()
    )
    node_groups = join_summary(
        nodes, nodes_with_unskewed_sets, ["node"], "left_semi"
    ).select("group", "set_id")
    return node_groups.union(_group_by_rare_shingles(skewed_sets, threshold)).distinct()


def find_cliques(skewed_sets: DataFrame, threshold: float) -> DataFrame:
    """Return the ``set_id`` and ``clique`` of pairwise similar sets among those with the same ``leader``.

    A consensus of c shingles is chosen by majority vote over a sample of the sets. If two sets are missing m of
    those and have e extra shingles in total, their similarity is at least (c - m) / (c + e). Sets that each use at
    most half of the deviation allowed by the threshold are therefore pairwise similar.
    The bound holds for any consensus; a better one only makes the clique larger.
    """
    sampled_sets = top_per_group(
        skewed_sets, ["leader"], [F.xxhash64("set_id")], _CONSENSUS_SAMPLE_SIZE
    )
    shingle_counts = (
        sampled_sets.select("leader", F.explode("shingles").alias("shingle"))
        .groupBy("leader", "shingle")
        .count()
    )
    consensus = (
        shingle_counts.filter(F.col("count") > _CONSENSUS_SAMPLE_SIZE / 2)
        .groupBy("leader")
        .agg(F.collect_list("shingle").alias("core"))
    )
    joined_df = join_summary(skewed_sets, consensus, ["leader"])
    joined_df = joined_df.withColumn(
        "held", F.size(F.array_intersect("shingles", "core"))
    )
    num_missing = F.size("core") - F.col("held")
    num_extra = F.size("shingles") - F.col("held")
    is_in_clique = (F.size("core") - 2 * num_missing) / (
        F.size("core") + 2 * num_extra
    ) >= threshold
    return joined_df.filter(is_in_clique).selectExpr("set_id", "leader AS clique")


def _group_by_rare_shingles(skewed_sets: DataFrame, threshold: float) -> DataFrame:
    """Group sets by their rarest shingles using prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

    A set shares at least a ``threshold`` fraction of its shingles with any similar set. With shingles ranked by
    descending frequency, the rank of the rarest shared shingle is therefore at least that minimum overlap in both
    sets. Shingles from a common passage seldom rank that far down.
    """
    min_overlap = F.floor(F.size("shingles") * threshold).alias("least_overlap")
    shared_shingles = find_shared_nodes(
        skewed_sets.select("set_id", min_overlap, F.explode("shingles").alias("node"))
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("set_id").orderBy(F.desc("size"), "node")
    )
    return (
        shared_shingles.withColumn("place", frequency_rank)
        .filter("place >= least_overlap")
        .select("group", "set_id")
    )
