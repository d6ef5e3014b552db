"""Inner product bounds from per-segment vector summaries, and an exact search that uses them for pruning.

Within a segment, a vector decomposes into its *mean* plus a residual, whose L2 norm is the *deviation*. The residual
sums to zero, so the inner product of two segments of width w is w * mean * mean plus that of their residuals, which
by Cauchy-Schwarz is at most the product of their deviations in absolute value. Narrower segments give tighter bounds
but cost more, so a pair's bounds are refined level by level, and it is scored exactly only if no level prunes it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from clickloom.llm.arrays import offsets_from_sizes
from clickloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

_VALUES_IN_MEMORY = 2**18
_QUERY_BATCH_SIZE = 128
_INITIAL_BATCH_ROWS = 32
# Fetching the summaries of one pair costs about as much as this many cells of a matrix product.
_CELLS_PER_PAIR = 24
# One call per query pays off once it avoids this many fetches of the query vector.
_PAIRS_PER_CALL = 32
# Tolerance for rounding the summaries to float32, relative to the product of the vector norms.
_ROUNDING_MARGIN = 1e-6
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max


class Summaries(NamedTuple):
    """Integer vectors (the rows of ``codes``) and their segment statistics, concatenated across levels."""

    codes: np.ndarray
    means: np.ndarray
    deviations: np.ndarray


class Hits(NamedTuple):
    """The query index, band index, row index and exact score of each hit."""

    query: np.ndarray
    band: np.ndarray
    row: np.ndarray
    score: np.ndarray


def segment_sizes(length: int, width: int) -> np.ndarray:
    """Return the sizes of a vector's segments. The last one may be smaller than ``width``."""
    return np.diff(np.arange(0, length, width), append=length)


def summarize(codes: np.ndarray, widths: Sequence[int]) -> Summaries:
    """Compute the segment means and deviations for each width, returned as float32."""
    means, deviations = [], []
    for width in widths:
        sizes = segment_sizes(codes.shape[1], width)
        starts = offsets_from_sizes(sizes)[:-1]
        means.append(np.add.reduceat(codes, starts, axis=1) / sizes)
        residuals = codes - np.repeat(means[-1], sizes, axis=1)
        deviations.append(np.sqrt(np.add.reduceat(residuals**2, starts, axis=1)))
    return Summaries(
        codes,
        np.hstack(means).astype(np.float32),
        np.hstack(deviations).astype(np.float32),
    )


class Scorer:
    """Computes bounds and exact scores for (query index, row index) pairs."""

    def __init__(
        self, queries: Summaries, rows: Summaries, widths: Sequence[int]
    ) -> None:
        self.query_count = len(queries.codes)
        self.row_count = len(rows.codes)
        exact_dtype = _narrowest_exact_type(queries.codes, rows.codes)
        self._codes = queries.codes.astype(exact_dtype), rows.codes.astype(exact_dtype)
        self._levels = list(
            zip(_bound_factors(queries, widths), _bound_factors(rows, widths))
        )

    def bounds(
        self, level: int, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds from one level's summaries."""
        center, radius = (
            _pairwise_inner_products(*factors, query_idx, row_idx)
            for factors in zip(*self._levels[level])
        )
        return center - radius, center + radius

    def survivors(
        self,
        query_slice: slice,
        row_slice: slice,
        mask: np.ndarray,
        min_score: np.ndarray,
        max_score: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's pairs selected by ``mask`` whose bounds overlap their query's score range at every level.

        While many candidates remain, bounds are computed for the whole block by matrix multiplication, then per pair.
        """
        level = 0
        while (
            level < len(self._levels)
            and np.count_nonzero(mask) * _CELLS_PER_PAIR >= mask.size
        ):
            (centers, radii), row_factors = self._levels[level]
            rows = np.hstack([factors[row_slice] for factors in row_factors]).T
            mask = mask & (
                np.hstack([centers[query_slice], radii[query_slice]]) @ rows
                >= min_score[:, None]
            )
            mask &= (
                np.hstack([centers[query_slice], -radii[query_slice]]) @ rows
                <= max_score[:, None]
            )
            level += 1
        query_idx, row_idx = np.divmod(np.flatnonzero(mask), mask.shape[1])
        for finer_level in range(level, len(self._levels)):
            lower_bound, upper_bound = self.bounds(
                finer_level, query_slice.start + query_idx, row_slice.start + row_idx
            )
            overlaps = (upper_bound >= min_score[query_idx]) & (
                lower_bound <= max_score[query_idx]
            )
            query_idx = query_idx[overlaps]
            row_idx = row_idx[overlaps]
        return query_slice.start + query_idx, row_slice.start + row_idx

    def exact(self, query_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        """Return the exact integer inner products of the given pairs."""
        return _pairwise_inner_products(*self._codes, query_idx, row_idx).astype(
            np.int64
        )


def top_k_per_band(
    scorer: Scorer,
    low: np.ndarray,
    high: np.ndarray,
    is_eligible: Callable[[slice, slice], np.ndarray],
    k: int,
) -> Hits:
    """Return the ``k`` highest-scoring eligible rows in each score band of each query.

    ``low`` and ``high`` are inclusive bounds, with one row per query and one column per band. Ties go to the earlier
    row. Rows are scanned in growing batches, and once a band has ``k`` hits, its threshold rises above the lowest one.
    """
    threshold, results = low.copy(), []
    for query_start in range(0, scorer.query_count, _QUERY_BATCH_SIZE):
        query_slice = slice(query_start, query_start + _QUERY_BATCH_SIZE)
        top_hits = np.empty((len(Hits._fields), 0), np.int64)
        for row_slice in _growing_batch_slices(scorer.row_count):
            is_active = threshold[query_slice] <= high[query_slice]
            min_score = np.where(is_active, threshold[query_slice], _HIGHEST).min(
                axis=1
            )
            max_score = np.where(is_active, high[query_slice], _LOWEST).max(axis=1)
            mask = is_eligible(query_slice, row_slice) & is_active.any(
                axis=1, keepdims=True
            )
            query_idx, row_idx = scorer.survivors(
                query_slice,
                row_slice,
                mask,
                min_score.astype(float),
                max_score.astype(float),
            )
            score = scorer.exact(query_idx, row_idx)
            keep_idx = np.flatnonzero(score >= min_score[query_idx - query_start])
            query_idx = query_idx[keep_idx]
            row_idx = row_idx[keep_idx]
            score = score[keep_idx]
            pair, band = np.nonzero(
                (score[:, None] >= threshold[query_idx])
                & (score[:, None] <= high[query_idx])
            )
            top_hits, kth_hits = _keep_top_hits(
                np.hstack(
                    [top_hits, [query_idx[pair], band, row_idx[pair], score[pair]]]
                ),
                k,
            )
            threshold[kth_hits.query, kth_hits.band] = kth_hits.score + 1
        results.append(top_hits)
    return Hits(*np.hstack(results))


def _bound_factors(
    summaries: Summaries, widths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield two factor matrices per level. Products with another vector's factors give the bounds' center and radius."""
    margin = (
        np.linalg.norm(summaries.codes, axis=1, keepdims=True) * _ROUNDING_MARGIN**0.5
    )
    start = 0
    for width in widths:
        sizes = segment_sizes(summaries.codes.shape[1], width)
        level_slice = slice(start, start + len(sizes))
        start = start + len(sizes)
        yield summaries.means[:, level_slice] * np.sqrt(sizes), np.hstack(
            [summaries.deviations[:, level_slice], margin]
        )


def _growing_batch_slices(row_count: int) -> Iterator[slice]:
    start = 0
    while start < row_count:
        stop = start + min(
            max(start, _INITIAL_BATCH_ROWS), _VALUES_IN_MEMORY // _QUERY_BATCH_SIZE
        )
        yield slice(start, stop)
        start = stop


def _narrowest_exact_type(*matrices: np.ndarray) -> type:
    """Return the cheapest dtype that holds every partial sum exactly. The product of the norms bounds these sums."""
    max_magnitude = np.prod(
        [np.linalg.norm(codes, axis=1).max(initial=1) for codes in matrices]
    )
    return next(
        (
            dtype
            for dtype in (np.float32, np.float64)
            if max_magnitude < 2.0 ** np.finfo(dtype).nmant
        ),
        np.int64,
    )


def _pairwise_inner_products(
    left: np.ndarray, right: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Compute each pair's inner product, batching consecutive pairs with the same query when there are enough."""
    products = np.empty(len(query_idx), left.dtype)
    batch_size = max(1, _VALUES_IN_MEMORY // left.shape[1])
    starts = np.flatnonzero(np.diff(query_idx, prepend=-1))
    if len(query_idx) < len(starts) * _PAIRS_PER_CALL:
        for start in range(0, len(query_idx), batch_size):
            batch = slice(start, start + batch_size)
            products[batch] = np.einsum(
                "ij,ij->i", left[query_idx[batch]], right[row_idx[batch]]
            )
        return products
    for start, stop in pairwise(
        [
            *np.union1d(starts, np.arange(0, len(query_idx), batch_size)).tolist(),
            len(query_idx),
        ]
    ):
        products[start:stop] = (
            right.take(row_idx[start:stop], axis=0) @ left[query_idx[start]]
        )
    return products


def _keep_top_hits(hits: np.ndarray, k: int) -> tuple[np.ndarray, Hits]:
    """Return each band's top ``k`` columns of the stacked :class:`Hits`, and the k-th hit of each full band."""
    query_idx, band, row_idx, score = hits
    hits = hits[:, np.lexsort([row_idx, -score, band, query_idx])]
    ranks = np.arange(hits.shape[1])
    ranks -= np.maximum.accumulate(
        np.where(np.diff(hits[:2], prepend=-1).any(axis=0), ranks, 0)
    )
    return hits[:, ranks < k], Hits(*hits[:, ranks == k - 1])
