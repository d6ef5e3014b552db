"""Sets of word shingles and their exact overlaps, computed inside tasks.

Words are the runs between ASCII white space, with A to Z lower-cased. A shingle is kept as a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from clickloom.llm.arrays import (
    offsets_from_sizes,
    expand_sizes,
    chunk_slices,
    tokenize,
    build_translation_table,
)
from clickloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

_TRANSLATION_TABLE = build_translation_table(b" \t\n\v\f\r")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_CELLS_IN_MEMORY = 2**20
# Counting a shared shingle for one pair costs about as much as this many steps of a matrix product.
_PRODUCT_STEPS_PER_PAIR = 200


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text. Fewer than ``width`` words make one shingle, and no words none."""
    vocabulary, ids, bounds = tokenize(texts, _TRANSLATION_TABLE)
    words = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()),
        np.uint64,
        len(vocabulary),
    )[ids]
    words_left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    shingles = np.zeros(len(words), np.uint64)
    for offset in range(width):
        shingles += np.roll(words, -offset) * (words_left > offset)
        shingles *= _GOLDEN_RATIO
        shingles ^= shingles >> np.uint64(32)
    return [
        _distinct(shingles[start : min(stop, max(start + 1, stop - width + 1))])
        for start, stop in pairwise(bounds.tolist())
    ]


def jaccard_matrix(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """The Jaccard similarity of each non-empty set on the left with each on the right."""
    shared = _count_overlaps(left, right)
    return shared / (
        np.add.outer([len(each) for each in left], [len(each) for each in right])
        - shared
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]


class _InvertedIndex:
    """Which of several sets hold each of their ``shingles``."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        values = np.concatenate(sets)
        order = np.argsort(values)
        self._sets = np.repeat(
            np.arange(len(sets), dtype=np.int32), [len(each) for each in sets]
        )[order]
        self.shingles, self.counts = np.unique(values[order], return_counts=True)
        self._starts = offsets_from_sizes(self.counts)
        self._set_count = len(sets)

    def nth(self, shingles: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For each shingle number, the holder at a given place among its holders."""
        return self._sets[self._starts[shingles] + places]

    def incidence(self, shingles: np.ndarray) -> np.ndarray:
        """A matrix of sets by some shingle numbers, with 1 where the set holds the shingle."""
        column, place = expand_sizes(self.counts[shingles])
        matrix = np.zeros((self._set_count, len(shingles)), np.float32)
        matrix[self.nth(shingles[column], place), column] = 1
        return matrix


def _count_overlaps(
    left_sets: Sequence[np.ndarray], right_sets: Sequence[np.ndarray]
) -> np.ndarray:
    """Count shared shingles: those that many sets hold by a matrix product, the others pair by pair."""
    left = _InvertedIndex(left_sets)
    right = left if right_sets is left_sets else _InvertedIndex(right_sets)
    _, in_left, in_right = np.intersect1d(
        left.shingles, right.shingles, assume_unique=True, return_indices=True
    )
    shared = np.zeros((len(left_sets), len(right_sets)))
    pairs = left.counts[in_left] * right.counts[in_right]
    is_common = pairs * _PRODUCT_STEPS_PER_PAIR >= shared.size
    common = np.flatnonzero(is_common)
    rare = np.flatnonzero(~is_common)
    for some in chunk_slices(np.full(len(common), max(shared.shape)), _CELLS_IN_MEMORY):
        shared += (
            left.incidence(in_left[common[some]])
            @ right.incidence(in_right[common[some]]).T
        )
    for some in chunk_slices(pairs[rare], _CELLS_IN_MEMORY):
        shingle, pair = expand_sizes(pairs[rare[some]])
        on_left = in_left[rare[some]][shingle]
        on_right = in_right[rare[some]][shingle]
        left_place, right_place = np.divmod(pair, right.counts[on_right])
        cells = np.ravel_multi_index(
            (left.nth(on_left, left_place), right.nth(on_right, right_place)),
            shared.shape,
        )
        shared += np.bincount(cells, minlength=shared.size).reshape(shared.shape)
    return shared
