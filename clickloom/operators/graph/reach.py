"""Click depth and reachability in the link graph. Pass a materialized graph: it is read more than once."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.graph.degrees import compute_page_degrees
from clickloom.operators.graph.links import LinkGraph
from clickloom.operators.graph.routes import routes_over
from clickloom.operators.graph.shortcuts import add_shortcuts
from clickloom.operators.joins import hide_partitioning, join_summary
from clickloom.operators.ordering import POSITION, number_rows
from clickloom.scratch import checkpoint, materialize
from clickloom.session import scoped_settings

_STAGE_STEPS = (6, 18, math.inf)
_SKETCH_BYTES_PER_TASK = 512 * 2**20


def select_entry_pages(graph: LinkGraph, pages_per_entry: int = 100) -> DataFrame:
    """Return the top ``ceil(pages / pages_per_entry)`` pages by in-degree, breaking ties by lowest ``page_id``."""
    ranked = number_rows(
        compute_page_degrees(graph).select("page_id", "in_degree"),
        [F.desc("in_degree"), "page_id"],
    )
    return ranked.rows.filter(
        (F.col(POSITION) - 1) * pages_per_entry < ranked.count
    ).select("page_id")


def compute_click_depths(graph: LinkGraph, entry_pages: DataFrame) -> DataFrame:
    """Return each page's minimum click distance from any entry page, and the lowest entry page ID at that distance.

    Both are null for unreachable pages. The search is breadth-first and has no depth limit. Most pages are reached
    in the first few clicks, so it runs in stages and prunes the links into visited pages between them. Only long
    chains remain after the second stage, and the final stage traverses those using shortcut edges.
    """
    shortest_path = "min(named_struct('click_count', way.click_count + coalesce(length, 0), 'entry', way.entry))"
    agg_exprs = [
        f"{shortest_path} AS way",
        f"coalesce({shortest_path} < min(if(is_self, way, NULL)), true) AS has_news",
    ]
    initial_path = "named_struct('click_count', 0, 'entry', page_id) AS way"
    frontier = entry_pages.selectExpr("page_id", initial_path, "true AS has_news")
    stage_results = []
    pages = graph.pages.select("page_id")
    links = graph.edges_between_pages().withColumn("length", F.lit(1))
    for max_steps in _STAGE_STEPS:
        if max_steps == math.inf:
            links = add_shortcuts(links)
        with routes_over(links, pages, pages.count() + links.count()) as edges:
            reached, converged = edges.settle(frontier, agg_exprs, max_steps)
        stage_results.append(reached.filter("NOT has_news"))
        if converged:
            break
        frontier = reached.filter("has_news")
        pages = materialize(
            pages.join(stage_results[-1], "page_id", "left_anti"), "open-pages"
        )
        links = materialize(
            links.join(reached.selectExpr("page_id AS dst"), "dst", "left_anti"),
            "open-links",
        )
    paths = graph.pages.join(
        reduce(DataFrame.unionByName, stage_results), "page_id", "left"
    )
    return paths.select(
        "page_id", "way.click_count", F.col("way.entry").alias("nearest_entry")
    )


def approximate_reach(
    graph: LinkGraph, clicks: int = 3, sketch_bits: int = 10
) -> DataFrame:
    """Estimate how many pages are reachable within ``clicks`` hops of each page, including the page itself.

    Every page holds a HyperLogLog sketch of its reachable set and merges in those of its targets, once
    per hop (HyperANF; Boldi, Rosa and Vigna, 2011). The cost scales with the number of links rather than
    reachable pairs. The standard error is ``1.04 / sqrt(2 ** sketch_bits)``; small sets are exact.

    A sketch is far larger than a link, so it is replicated per link only if all copies fit in one task.
    Otherwise, each task holds the sketches of a bounded number of pages, reads their inbound links sorted by
    source, and emits one merged sketch per source. Merge order can change an estimate within its error margin.
    """
    if clicks < 1:
        raise ValueError("clicks must be at least 1.")
    spark = graph.pages.sparkSession
    pages = graph.pages.select("page_id")
    reversed_edges = graph.edges_between_pages().toDF("dst", "src")
    page_count = pages.count()
    size = page_count + reversed_edges.count()
    cores = spark.sparkContext.defaultParallelism
    sketches_per_task = _SKETCH_BYTES_PER_TASK / 2**sketch_bits
    if size <= sketches_per_task:
        return _approximate_reach_small_graph(graph, clicks, sketch_bits)
    edge_partitions, shuffle_partitions = (
        max(2, cores, math.ceil(n / sketches_per_task)) for n in (page_count, size)
    )
    # ObjectHashAggregateExec would re-sort its input, sketches included, even if it is already sorted.
    conf = {
        "spark.sql.execution.useObjectHashAggregateExec": "false",
        "spark.sql.shuffle.partitions": shuffle_partitions,
    }
    with routes_over(
        reversed_edges, pages, size, sorted_parts=edge_partitions
    ) as edges, scoped_settings(spark, conf):
        by_source = edges.table.groupBy(F.col("dst").alias("page_id"))
        sketches = by_source.agg(F.hll_sketch_agg("src", sketch_bits).alias("reached"))
        for _ in range(clicks - 1):
            sketches = edges.advance(
                hide_partitioning(sketches, "page_id"),
                ["hll_union_agg(reached) AS reached"],
                1,
            )
        return checkpoint(
            sketches.select("page_id", F.hll_sketch_estimate("reached").alias("reach"))
        )


def _approximate_reach_small_graph(
    graph: LinkGraph, clicks: int, sketch_bits: int
) -> DataFrame:
    """Compute :func:`approximate_reach` for a graph too small to benefit from pre-partitioning."""
    edges = graph.edges_between_pages().unionByName(
        graph.pages.selectExpr("page_id AS src", "page_id AS dst")
    )
    sketches = edges.groupBy("src").agg(
        F.hll_sketch_agg("dst", sketch_bits).alias("reached")
    )
    for _ in range(clicks - 1):
        neighbor_sketches = join_summary(
            edges, sketches.withColumnRenamed("src", "dst"), ["dst"]
        )
        sketches = neighbor_sketches.groupBy("src").agg(
            F.hll_union_agg("reached").alias("reached")
        )
    return sketches.select(
        F.col("src").alias("page_id"), F.hll_sketch_estimate("reached").alias("reach")
    )
