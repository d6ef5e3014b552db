"""PageRank by power iteration.

Each iteration sets ``rank(v)`` to ``(1 - damping) * weight(v) + damping * sum(rank(u) * share(u, v))``.
Weights default to ``1 / pages``. The rank of dangling pages is dropped and the result is not normalized,
so ranks can sum to less than 1. Pass a materialized graph: its tables are read more than once.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from itertools import count, islice
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.graph.flows import TiledGraph, flows_over
from clickloom.operators.graph.links import LinkGraph
from clickloom.scratch import checkpoint, checkpoint_with_aggregates
from clickloom.session import create_local_df

DAMPING = 0.85
STOP_THRESHOLD = 0.005

_STEPS_PER_BLOCK = 8


class RankWarning(UserWarning):
    """Warning that the returned ranks are unreliable."""


@dataclass(frozen=True)
class PageRankResult:
    """The ranks (``page_id``, ``pagerank``), the iteration count, and whether the stopping criterion was met."""

    ranks: DataFrame
    iterations: int
    converged: bool


@dataclass(frozen=True)
class PageRankStep:
    """The ranks before and after one iteration, with its convergence metrics."""

    iteration: int
    before: DataFrame
    after: DataFrame
    total_before: float
    total_rank: float
    movement: float

    def total_settled(self, threshold: float) -> bool:
        """Return whether the relative change in total rank is at most ``threshold``."""
        return abs(self.total_rank - self.total_before) <= threshold * self.total_before

    def pages_settled(self, threshold: float) -> bool:
        """Return whether the L1 norm of the rank changes is at most ``threshold``."""
        return self.movement <= threshold


def pagerank(
    graph: LinkGraph,
    *,
    stop: Literal["total", "movement"] = "total",
    threshold: float = STOP_THRESHOLD,
    damping: float = DAMPING,
    max_steps: int = 500,
) -> PageRankResult:
    """Run PageRank from uniform ranks until a heuristic stopping criterion is met.

    ``total`` returns the ranks *before* the first iteration whose relative change in total rank is within
    ``threshold``. Only dangling pages change the total, so a site with few of them stops immediately and emits
    a :class:`RankWarning`. ``movement`` returns the ranks *after* the first iteration whose L1 change is within
    ``threshold``. For a guaranteed error bound, use :func:`run_pagerank_to_convergence`.
    """
    if stop not in ("total", "movement") or max_steps < 1:
        raise ValueError(
            "stop must be 'total' or 'movement', and max_steps at least 1."
        )
    step = None
    with closing(_run_power_iteration(graph, damping)) as steps:
        for step in islice(steps, max_steps):
            if stop == "movement" and step.pages_settled(threshold):
                return PageRankResult(step.after, step.iteration, True)
            if stop == "total" and step.total_settled(threshold):
                if step.iteration == 1:
                    warnings.warn(
                        "Total rank settled at once, so the result is the start vector.",
                        RankWarning,
                        2,
                    )
                return PageRankResult(step.before, step.iteration - 1, True)
    return _unconverged_result(step.after, max_steps) if step else _empty_result(graph)


def trace_convergence(
    graph: LinkGraph,
    threshold: float = STOP_THRESHOLD,
    damping: float = DAMPING,
    max_steps: int = 500,
) -> DataFrame:
    """Return total rank and L1 change per iteration, until each :func:`pagerank` criterion has been met once."""
    rows = []
    total_ever_met = False
    movement_ever_met = False
    with closing(_run_power_iteration(graph, damping)) as steps:
        for step in islice(steps, max_steps):
            total_met, movement_met = step.total_settled(threshold), step.pages_settled(
                threshold
            )
            rows.append(
                (
                    step.iteration,
                    step.total_rank,
                    step.movement,
                    total_met,
                    movement_met,
                )
            )
            total_ever_met, movement_ever_met = (
                total_ever_met or total_met,
                movement_ever_met or movement_met,
            )
            if total_ever_met and movement_ever_met:
                break
    if rows and not (total_ever_met and movement_ever_met):
        warnings.warn(
            f"The trace ends after {max_steps} steps, before both rules held.",
            RankWarning,
            2,
        )
    schema = "iteration int, total_rank double, movement double, total_rule_met boolean, movement_rule_met boolean"
    return create_local_df(graph.pages.sparkSession, rows, schema)


def run_pagerank_to_convergence(
    graph: LinkGraph,
    *,
    tolerance: float = 0.001,
    weights: DataFrame | None = None,
    start: DataFrame | None = None,
    damping: float = DAMPING,
    max_steps: int = 400,
) -> PageRankResult:
    """Iterate until every page's rank is provably within ``tolerance`` of its exact value.

    ``weights`` gives every page a positive teleport ``weight`` and need not be normalized. ``start`` holds
    previous ranks for any subset of pages, used as a warm start.

    Let ``floor`` be the ranks after one block of iterations from zero. The exact ranks are the sum of ``floor``
    propagated through the block 0, 1, 2, ... times, and the error of an iterate is the same series over
    its change in the next block. So if no page changes by more than ``residual * floor`` in a block, the
    remaining error is at most ``residual * (exact - floor)``, and ``exact <= pagerank / (1 - residual)``.
    """
    with _prepare_tiled_graph(graph, damping, weights) as (tiled_graph, state):
        if tiled_graph is None:
            return _empty_result(graph)
        if start is not None:
            prior_ranks = start.select("page_id", "pagerank")
            state = state.join(prior_ranks, "page_id", "left").selectExpr(
                "page_id", "coalesce(pagerank, rank) AS rank"
            )
        with_floor = state.withColumn("floor", F.lit(0.0))
        next_state = checkpoint(tiled_graph.advance(with_floor, _STEPS_PER_BLOCK))
        lower_bounds = next_state.select("page_id", "floor").hint("shuffle_hash")
        for iterations in count(_STEPS_PER_BLOCK, _STEPS_PER_BLOCK):
            ranks = _select_ranks(next_state, "rank")
            joined = ranks.join(state.hint("shuffle_hash"), "page_id").join(
                lower_bounds, "page_id"
            )
            residual, min_ratio = joined.selectExpr(
                "max(abs(pagerank - rank) / floor)", "min(floor / pagerank)"
            ).first()
            if residual * (1 - min_ratio * (1 - residual)) <= tolerance:
                return PageRankResult(ranks, iterations, True)
            if iterations >= max_steps:
                return _unconverged_result(ranks, iterations)
            state = next_state.select("page_id", "rank")
            next_state = checkpoint(tiled_graph.advance(state, _STEPS_PER_BLOCK))


def get_top_pages(ranks: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` highest-ranked pages with their ``place``, breaking ties by lowest ``page_id``.

    Ranks are compared to about twelve significant digits, since floating-point summation order can make
    equal ranks differ in the trailing digits.
    """
    sort_keys = [F.floor(F.log("pagerank") * 1e12).desc(), F.col("page_id")]
    top_pages = ranks.orderBy(*sort_keys).limit(top_n)
    return top_pages.withColumn(
        "place", F.row_number().over(Window.orderBy(*sort_keys))
    )


@contextmanager
def _prepare_tiled_graph(
    graph: LinkGraph, damping: float, weights: DataFrame | None = None
) -> Iterator[tuple[TiledGraph, DataFrame] | tuple[None, None]]:
    """Yield the tiled graph (edge ``flow``, page ``jump``) and initial ranks, or ``(None, None)`` without pages."""
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1.")
    weights = graph.pages.withColumn("weight", F.lit(1)) if weights is None else weights
    page_count, total_weight = weights.agg(F.count("*"), F.sum("weight")).first()
    if not page_count:
        yield None, None
        return
    initial_ranks = weights.select(
        "page_id", (F.col("weight") / total_weight).alias("rank")
    )
    teleports = initial_ranks.select(
        "page_id", ((1 - damping) * F.col("rank")).alias("jump")
    )
    edges = graph.edges.selectExpr("src", "dst", "link_count AS flow")
    with flows_over(
        edges, teleports, page_count + graph.edges.count(), outflow=damping
    ) as tiled_graph:
        yield tiled_graph, initial_ranks


def _run_power_iteration(graph: LinkGraph, damping: float) -> Iterator[PageRankStep]:
    """Yield iterations indefinitely from uniform ranks. Each runs as one job that also computes its three metrics."""
    with _prepare_tiled_graph(graph, damping) as (tiled_graph, state):
        if tiled_graph is None:
            return
        for iteration in count(1):
            prior_ranks = state.selectExpr("page_id", "rank AS before").hint(
                "shuffle_hash"
            )
            updated = tiled_graph.advance(state.select("page_id", "rank"), 1).join(
                prior_ranks, "page_id"
            )
            state, metrics = checkpoint_with_aggregates(
                updated, "sum(before)", "sum(rank)", "sum(abs(rank - before))"
            )
            yield PageRankStep(
                iteration,
                _select_ranks(state, "before"),
                _select_ranks(state, "rank"),
                *metrics,
            )


def _select_ranks(state: DataFrame, column: str) -> DataFrame:
    return state.selectExpr("page_id", f"{column} AS pagerank")


def _empty_result(graph: LinkGraph) -> PageRankResult:
    return PageRankResult(
        graph.pages.selectExpr("page_id", "double(NULL) AS pagerank"), 0, True
    )


def _unconverged_result(ranks: DataFrame, iterations: int) -> PageRankResult:
    warnings.warn(
        f"PageRank ended after {iterations} steps without converging.", RankWarning, 3
    )
    return PageRankResult(ranks, iterations, False)
