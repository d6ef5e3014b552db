"""Page in-degrees, out-degrees and their distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.graph.links import LinkGraph

QUINTILES = (1, 2, 3, 4)


def explode_edge_endpoints(edges: DataFrame, weight: str) -> DataFrame:
    """Emit two rows per edge, with the SQL expression ``weight`` as the source's out-degree and the target's in-degree."""
    stack_expr = f"stack(2, src, {weight}, 0L, dst, 0L, {weight}) AS (page_id, out_degree, in_degree)"
    return edges.selectExpr(stack_expr)


def compute_page_degrees(graph: LinkGraph) -> DataFrame:
    """Compute each page's out-degree, in-degree and ``kind``: isolated, dead_end, orphan or linked."""
    zero_degrees = graph.pages.selectExpr(
        "page_id", "0L AS out_degree", "0L AS in_degree"
    )
    no_outlinks = F.col("out_degree") == 0
    no_inlinks = F.col("in_degree") == 0
    kind = (
        F.when(no_outlinks & no_inlinks, "isolated")
        .when(no_outlinks, "dead_end")
        .when(no_inlinks, "orphan")
    )
    return (
        explode_edge_endpoints(graph.edges, "link_count")
        .unionByName(zero_degrees)
        .groupBy("page_id")
        .agg(
            F.sum("out_degree").alias("out_degree"),
            F.sum("in_degree").alias("in_degree"),
        )
        .withColumn("kind", kind.otherwise("linked"))
    )


def _unpivot_degrees(degrees: DataFrame) -> DataFrame:
    return degrees.selectExpr(
        "stack(2, 'out', out_degree, 'in', in_degree) AS (direction, degree)"
    )


def _build_histogram(degrees: DataFrame) -> DataFrame:
    """Count pages per direction and degree, with cumulative and total page and link counts.

    A graph with L links has at most about sqrt(2L) distinct degrees, so the windows stay small on any site.
    """
    cumulative_window = Window.partitionBy("direction").orderBy("degree")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    page_sum = F.sum("page_count")
    link_sum = F.sum(F.col("page_count") * F.col("degree"))
    return (
        _unpivot_degrees(degrees)
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("page_count"))
        .withColumns(
            {
                "pages_so_far": page_sum.over(cumulative_window),
                "links_so_far": link_sum.over(cumulative_window),
                "pages": page_sum.over(total_window),
                "links": link_sum.over(total_window),
            }
        )
    )


def compute_degree_distribution(degrees: DataFrame) -> DataFrame:
    """Count pages per direction and degree, with the cumulative share of pages and links."""
    return _build_histogram(degrees).select(
        "direction",
        "degree",
        "page_count",
        F.try_divide("pages_so_far", "pages").alias("page_share"),
        F.try_divide("links_so_far", "links").alias("link_share"),
    )


def _exclusive_quantile(k: int, num_quantiles: int) -> Column:
    """Aggregate a histogram to the degree at 1-based position ``k * (pages + 1) / num_quantiles``.

    Interpolates between adjacent values and extrapolates beyond the first and last. This is the
    exclusive method; Spark's ``percentile`` uses the inclusive method and gives different cut points.
    """
    scaled_position = f"{k} * (pages + 1)"
    lower_position = F.expr(
        f"greatest(1, least({scaled_position} div {num_quantiles}, pages - 1))"
    )
    lower = F.min(F.when(F.col("pages_so_far") >= lower_position, F.col("degree")))
    upper = F.coalesce(
        F.min(F.when(F.col("pages_so_far") > lower_position, F.col("degree"))), lower
    )
    upper_weight = F.expr(scaled_position) - lower_position * num_quantiles
    return (
        lower * (num_quantiles - upper_weight) + upper * upper_weight
    ) / num_quantiles


def summarize_degrees(degrees: DataFrame) -> DataFrame:
    """Compute the exact ``avg``, ``median``, ``max``, ``min`` and quintiles ``q1`` to ``q4`` per direction."""
    return (
        _build_histogram(degrees)
        .groupBy("direction", "pages")
        .agg(
            (F.max("links") / F.col("pages")).alias("avg"),
            _exclusive_quantile(1, 2).alias("median"),
            F.max("degree").alias("max"),
            F.min("degree").alias("min"),
            *(
                _exclusive_quantile(quintile, 5).alias(f"q{quintile}")
                for quintile in QUINTILES
            ),
        )
    )


def approximate_quintiles(degrees: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate degree quintiles from a sketch, with a relative rank error of at most ``1 / accuracy``."""
    cut_points = F.percentile_approx(
        "degree", [quintile / 5 for quintile in QUINTILES], accuracy
    )
    return (
        _unpivot_degrees(degrees)
        .groupBy("direction")
        .agg(F.count("*").alias("page_count"), cut_points.alias("cuts"))
        .select(
            "direction", "page_count", F.posexplode("cuts").alias("index", "degree")
        )
        .select(
            "direction", (F.col("index") + 1).alias("quintile"), "page_count", "degree"
        )
    )
