"""Similarity self-join that links documents whose word shingle sets have a high Jaccard similarity.

1. Identical shingle sets are deduplicated, so exact duplicates add no further cost.
2. An LSH forest (:mod:`clickloom.llm.lsh_forest`) generates candidates from the sets that share a trie node.
3. Skewed candidate groups are split or resolved as cliques, both exactly (:mod:`clickloom.llm.crowds`).
4. The remaining candidates are verified against their texts (:mod:`clickloom.llm.tiles`).
5. The connected components of the links form the clusters.

Counting the links in a large group with similarities near the threshold requires comparing all pairs. Clustering it
does not: a few comparisons per set connect the group, and connected sets need no further comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import split_batches
from clickloom.llm.crowds import (
    build_candidate_groups,
    find_cliques,
    find_skewed_sets,
    find_shared_nodes,
)
from clickloom.llm.documents import (
    KEY,
    corpus_order,
    join_annotations,
    select_with_key,
    materialize_lookup,
    deduplicate_keys,
)
from clickloom.llm.lsh_forest import (
    build_forest,
    depth_for_recall,
    minhash_labels,
    nodes_at_depth,
    sample_probe_pairs,
    common_prefix_length,
)
from clickloom.llm.shingles import jaccard_matrix, shingle_sets
from clickloom.llm.tiles import (
    get_candidate_blocks,
    assign_blocks,
    get_intra_clique_links,
    verify_tiles,
)
from clickloom.llm.union_find import MAX_LINKS_PER_TASK, find_connected_components
from clickloom.operators.joins import join_summary
from clickloom.operators.ordering import POSITION, number_rows
from clickloom.scratch import materialize
from clickloom.session import create_local_df, pickle_module_by_value

pickle_module_by_value(__name__)

_SKETCHES = (
    "doc_id long, text_hash long, n_bytes long, digest binary, labels array<long>"
)
_TEXT_BYTES_IN_MEMORY = 2**21
# The connectivity pre-pass sends each text to about this many tiles, so it only pays off for groups with more blocks.
_TILES_TO_CONNECT = 4


@dataclass(frozen=True)
class JoinSettings:
    """Similarity, recall and partitioning settings for the join.

    ``recall`` is the probability of finding a pair exactly at the ``threshold``; it is higher for more similar pairs.
    ``probes`` caps the number of pairs used to measure it. ``crowd_candidates`` and the block and task sizes only
    affect how the work is partitioned.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    probes: int = 500
    crowd_candidates: int = 16
    block_sets: int = 512
    block_bytes: int = 2**21
    task_links: int = MAX_LINKS_PER_TASK
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.trees < 2 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A join needs at least one word per shingle, two trees, and a threshold in (0, 1]."
            )


def jaccard_clusters(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``class_id``, ``n_links`` and ``is_first`` for each input row.

    Two rows are linked if their similarity reaches the threshold. ``n_links`` counts a row's links, including those to
    exact copies and duplicate rows. Rows connected by links form a cluster. Its first document is the one with the
    lowest ``doc_id``, nulls last, and provides the ``class_id``. A text shorter than a shingle counts as one shingle;
    a text that is null or has no words has no links. Texts are never truncated, other columns are ignored, and empty
    input produces empty output.
    """
    return _compute_clusters(documents, settings, counts_links=True)


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row, with all its columns, for the first document of each cluster from :func:`jaccard_clusters`."""
    clusters = _compute_clusters(documents, settings, counts_links=False)
    counts = materialize(clusters.groupBy(*KEY, "is_first").count(), "class-members")
    duplicates = materialize_lookup(
        counts.filter("NOT is_first").select(*KEY), "duplicates"
    )
    return deduplicate_keys(
        join_annotations(documents, duplicates, "left_anti"),
        counts.filter("is_first AND count > 1"),
    )


def _compute_clusters(
    documents: DataFrame, settings: JoinSettings, counts_links: bool
) -> DataFrame:
    """Compute :func:`jaccard_clusters`. ``n_links`` is only meaningful if ``counts_links`` is true."""
    sketches = materialize(_compute_sketches(documents, settings), "sketches")
    sets = _distinct_sets(sketches)
    forest = build_forest(sets)
    matches = _probe_matches(
        documents, sets, sample_probe_pairs(forest, settings.probes), settings
    )
    nodes = nodes_at_depth(
        forest,
        depth_for_recall(settings.recall, settings.threshold, settings.trees, matches),
    )
    nodes = materialize(find_shared_nodes(nodes), "nodes")
    verified = materialize(
        _verify_candidates(documents, sets, nodes, settings, counts_links), "verified"
    )
    set_clusters = _assign_set_clusters(
        sets,
        verified,
        find_connected_components(
            verified.select("set_id", "root"), settings.task_links
        ),
    )
    clusters = join_summary(
        sketches.select(*KEY, "digest"), set_clusters, ["digest"], "left"
    )
    first_doc = F.coalesce("first", corpus_order())
    return clusters.select(
        *KEY,
        first_doc["doc_id"].alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
        first_doc.eqNullSafe(corpus_order()).alias("is_first"),
    )


def _compute_sketches(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute each row's MinHash labels and a 128-bit ``digest`` of its shingle set (null if the set is empty)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _TEXT_BYTES_IN_MEMORY):
            sets = shingle_sets(batch["text"], settings.shingle_words)
            digests = pa.array(
                [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets],
                pa.binary(),
            )
            labels = pa.array(list(minhash_labels(sets, settings.trees, settings.seed)))
            yield batch.drop_columns("text").append_column(
                "digest", digests
            ).append_column("labels", labels)

    text = F.col("text").cast("binary")
    return select_with_key(
        documents, F.length(text).cast("long").alias("n_bytes"), text
    ).mapInArrow(sketch_batches, _SKETCHES)


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct set with its ``first`` document and number of ``copies``, numbered in ``first`` order."""
    sets = (
        sketches.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min(corpus_order()).alias("first"),
            F.count("*").alias("copies"),
            F.max("n_bytes").alias("n_bytes"),
            F.first("labels").alias("labels"),
        )
    )
    return number_rows(
        sets, ["first.lacks_id", "first.doc_id", "digest"]
    ).rows.withColumnRenamed(POSITION, "set_id")


def _with_texts(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """Join each of the given sets to the ``text`` of its first document."""
    lookup = materialize_lookup(
        sets.select("first.doc_id", "first.text_hash", "*").drop("first"),
        "wanted-texts",
    )
    joined = join_annotations(documents.select("doc_id", "text"), lookup, "inner")
    return (
        joined.select("found.*", F.col("text").cast("binary"))
        .drop(*KEY)
        .dropDuplicates(["set_id"])
    )


def _probe_matches(
    documents: DataFrame,
    sets: DataFrame,
    pairs: list[tuple[int, int]],
    settings: JoinSettings,
) -> np.ndarray:
    """Return the longest common prefix length of each truly similar probe pair, excluding the tree it came from."""

    def measure_prefix(pair: pa.Table) -> pa.Table:
        left, right = shingle_sets(
            pair["text"].combine_chunks(), settings.shingle_words
        )
        max_prefix_length = common_prefix_length(
            *np.array(pair["labels"].to_pylist())[:, 1:]
        ).max()
        is_similar = jaccard_matrix([left], [right]).item() >= settings.threshold
        return pa.table(
            {"longest": pa.array([max_prefix_length] if is_similar else [], pa.int8())}
        )

    endpoints = [
        (pair_id, set_id) for pair_id, pair in enumerate(pairs) for set_id in pair
    ]
    endpoints = F.broadcast(
        create_local_df(documents.sparkSession, endpoints, "pair int, set_id long")
    )
    probe_sets = _with_texts(
        documents,
        sets.select("set_id", "first", "labels").join(endpoints, "set_id", "left_semi"),
    )
    return (
        probe_sets.join(endpoints, "set_id")
        .groupBy("pair")
        .applyInArrow(measure_prefix, "longest byte")
        .toArrow()[0]
        .to_numpy()
    )


def _with_shingles(sets: DataFrame, width: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _TEXT_BYTES_IN_MEMORY):
            shingles = [s.view(np.int64) for s in shingle_sets(batch["text"], width)]
            yield pa.record_batch({"set_id": batch["set_id"], "shingles": shingles})

    return sets.mapInArrow(shingle_batches, "set_id long, shingles array<long>")


def _verify_candidates(
    documents: DataFrame,
    sets: DataFrame,
    nodes: DataFrame,
    settings: JoinSettings,
    counts_links: bool,
) -> DataFrame:
    """Return rows of ``set_id``, a connected ``root``, and ``n_links``, which sums to the set's links to other sets."""
    skewed = sets.select("set_id", "first").join(
        find_skewed_sets(nodes, settings.crowd_candidates), "set_id"
    )
    skewed = materialize(
        _with_shingles(_with_texts(documents, skewed), settings.shingle_words), "crowd"
    )
    groups = materialize(
        build_candidate_groups(nodes, skewed, settings.threshold), "candidates"
    )

    # A set's leader is its neighbour with the lowest id, so near duplicates usually share a leader.
    leaders = materialize(
        groups.groupBy("set_id").agg(F.min("group").alias("leader")), "leaders"
    )
    large_groups = (
        leaders.groupBy("leader").count().filter(F.col("count") > settings.block_sets)
    )
    cliques = find_cliques(
        skewed.join(
            join_summary(leaders, large_groups, ["leader"], "left_semi"), "set_id"
        ),
        settings.threshold,
    )
    members = (
        sets.select("set_id", "first", "copies", "n_bytes")
        .join(leaders, "set_id")
        .join(cliques, "set_id", "left")
    )
    members = materialize(members, "members")
    blocks = _assign_blocks(
        (
            members
            if counts_links
            else _with_connected_components(documents, members, settings)
        ),
        settings,
    )
    return _verify_in_tiles(
        documents, blocks, get_candidate_blocks(blocks, groups), settings
    ).union(get_intra_clique_links(blocks))


def _assign_blocks(members: DataFrame, settings: JoinSettings) -> DataFrame:
    blocks = assign_blocks(members, settings.block_sets, settings.block_bytes)
    return materialize(
        blocks.select("set_id", "first", "copies", "clique", "block", "adjacent"),
        "blocks",
    )


def _verify_in_tiles(
    documents: DataFrame,
    blocks: DataFrame,
    candidates: DataFrame,
    settings: JoinSettings,
) -> DataFrame:
    candidates = materialize(candidates, "meetings")
    texts = _with_texts(
        documents, blocks.drop("adjacent").join(candidates, "set_id", "left_semi")
    )
    return verify_tiles(
        texts.join(candidates, "set_id"), settings.shingle_words, settings.threshold
    )


def _with_connected_components(
    documents: DataFrame, members: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Mark each large connected component of a leader's group as a ``clique`` to skip further comparisons within it.

    Components are found by comparing each block of the group with itself and its two neighbours.
    """
    unresolved = members.filter("clique IS NULL").groupBy("leader").count()
    unresolved = materialize(
        unresolved.filter(F.col("count") > _TILES_TO_CONNECT * settings.block_sets),
        "loose-families",
    )
    if unresolved.isEmpty():
        return members
    unresolved_members = members.join(unresolved, "leader", "left_semi").withColumn(
        "clique", F.lit(None).cast("long")
    )
    blocks = _assign_blocks(unresolved_members, settings)
    verified = _verify_in_tiles(
        documents,
        blocks,
        blocks.select("set_id", F.explode("adjacent").alias("other")),
        settings,
    )
    links = materialize(
        verified.union(get_intra_clique_links(members)).select("set_id", "root"),
        "first-links",
    )
    components = find_connected_components(links, settings.task_links)
    large_components = (
        components.groupBy("root").count().filter(F.col("count") > settings.block_sets)
    )
    connected = members.join(
        join_summary(components, large_components, ["root"], "left_semi"),
        "set_id",
        "left",
    )
    # Set ids are positive, so a negated component root cannot collide with a leader's clique id.
    return materialize(
        connected.withColumn("clique", F.coalesce(-F.col("root"), "clique")).drop(
            "root"
        ),
        "members",
    )


def _assign_set_clusters(
    sets: DataFrame, verified: DataFrame, roots: DataFrame
) -> DataFrame:
    """Map each set's ``digest`` to the ``first`` document of its cluster and the ``n_links`` of each of its copies."""
    link_counts = verified.groupBy("set_id").agg(
        F.sum("n_links").alias("to_other_sets")
    )
    first_docs = roots.join(
        sets.selectExpr("set_id AS root", "first AS first_of_class"), "root"
    )
    joined = sets.join(link_counts, "set_id", "left").join(first_docs, "set_id", "left")
    return joined.selectExpr(
        "digest",
        "coalesce(first_of_class, first) AS first",
        "copies - 1 + zeroifnull(to_other_sets) AS n_links",
    )
