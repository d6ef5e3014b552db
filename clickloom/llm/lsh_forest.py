"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

A set has one *label* in each tree: :data:`LEVELS` one-byte min-hashes packed into a 64-bit integer. A tree is stored
as its sorted labels, which form a flattened prefix trie: every trie node is a run of adjacent leaves.
Sets with Jaccard similarity ``s`` share a prefix of ``d`` levels with probability ``s ** d``, so shorter prefixes
increase recall at the cost of more candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.scratch import materialize
from clickloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

LEVELS = 8

_LEAVES_SCHEMA = (
    "tree int, label long, set_id long, previous long, shared byte, reach byte"
)
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_SHINGLES_IN_CACHE = 256


def minhash_labels(sets: Sequence[np.ndarray], trees: int, seed: int) -> np.ndarray:
    """Compute each set's label in each tree. Multiplying well-mixed shingle hashes by an odd number permutes them."""
    multipliers = (
        np.random.default_rng(seed).integers(
            2**32, size=trees * LEVELS, dtype=np.uint32
        )
        | 1
    )
    signatures = np.full((len(sets), len(multipliers)), 2**32 - 1, np.uint32)
    for signature, shingles in zip(signatures, sets):
        hashes = shingles.astype(np.uint32)[:, None] | 1
        for start in range(0, len(hashes), _SHINGLES_IN_CACHE):
            np.minimum(
                signature,
                (hashes[start : start + _SHINGLES_IN_CACHE] * multipliers).min(axis=0),
                out=signature,
            )
    # Each level's byte also depends on the preceding min-hashes, so labels that collide by chance diverge again deeper.
    prefix_sums = np.cumsum(
        signatures.reshape(len(sets), trees, LEVELS), axis=2, dtype=np.uint32
    )
    return (
        ((prefix_sums * _GOLDEN_RATIO) >> 24)
        .astype(np.uint8)
        .view(">i8")[:, :, 0]
        .astype(np.int64)
    )


def common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the common prefix of two labels, in levels."""
    difference = (left ^ right).view(np.uint64)
    return sum(
        (difference < np.uint64(256**level)).astype(np.int8) for level in range(LEVELS)
    )


def build_forest(sets: DataFrame) -> DataFrame:
    """Sort and materialize the leaves of all trees, from rows with a ``set_id`` and its ``labels``.

    Each leaf also records the ``previous`` set in its tree, the prefix length ``shared`` with that set, and ``reach``,
    an upper bound on its longest common prefix with any other leaf. Range partitioning spreads a skewed node across
    many tasks.
    """

    def link_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree, label, set_id = (column.to_numpy() for column in batch.columns)
            prefix_lengths = common_prefix_length(label[1:], label[:-1]) * (
                tree[1:] == tree[:-1]
            )
            # Neighbours outside the batch are unknown and may have identical labels, so assume a full match.
            padded = np.pad(prefix_lengths, 1, constant_values=LEVELS)
            links = [
                np.roll(set_id, 1),
                np.pad(prefix_lengths, (1, 0)),
                np.maximum(padded[1:], padded[:-1]),
            ]
            yield pa.record_batch(
                [*batch.columns, *links],
                [*batch.schema.names, "previous", "shared", "reach"],
            )

    leaves = sets.select(F.posexplode("labels").alias("tree", "label"), "set_id")
    sorted_leaves = leaves.repartitionByRange(*leaves.columns).sortWithinPartitions(
        *leaves.columns
    )
    return materialize(sorted_leaves.mapInArrow(link_leaves, _LEAVES_SCHEMA), "forest")


def sample_probe_pairs(forest: DataFrame, max_pairs: int) -> list[tuple[int, int]]:
    """Sample up to ``max_pairs`` pairs of close neighbours from the first tree to measure the other trees' recall."""
    neighbours = forest.filter((F.col("tree") == 0) & (F.col("shared") >= LEVELS // 2))
    return [
        tuple(pair)
        for pair in neighbours.select("previous", "set_id")
        .orderBy(F.xxhash64("set_id"))
        .take(max_pairs)
    ]


def depth_for_recall(
    target: float, threshold: float, trees: int, probe_matches: np.ndarray
) -> int:
    """Return the greatest prefix depth whose recall reaches the target.

    This checks both the expected recall for a pair exactly at the similarity threshold and, except at depth 1, the
    recall measured on verified pairs from the corpus, whose longest common prefix lengths are ``probe_matches``.
    """
    for depth in range(LEVELS, 0, -1):
        expected_recall = 1 - (1 - threshold**depth) ** trees
        probes_meet_target = np.sum(probe_matches >= depth) >= target * len(
            probe_matches
        )
        if expected_recall >= target and (probes_meet_target or depth == 1):
            return depth
    raise ValueError(
        f"{trees} trees are too few for a recall of {target} at similarity {threshold}."
    )


def nodes_at_depth(forest: DataFrame, depth: int) -> DataFrame:
    """Return rows of trie ``node`` and ``set_id`` at the given depth, excluding known singleton nodes."""
    node = F.xxhash64("tree", F.shiftright("label", 8 * (LEVELS - depth)))
    return forest.filter(F.col("reach") >= depth).select(node.alias("node"), "set_id")
