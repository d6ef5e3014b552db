"""Page and link traffic metrics from joining the link graph with request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.http import NOT_FOUND, SERVED, has_status
from clickloom.functions.text import null_if_blank
from clickloom.operators.graph.links import PAGE_PREFIX, LinkGraph, count_hrefs
from clickloom.operators.ordering import asof_self_join
from clickloom.operators.visits import VISIT_GAP_SECONDS


def count_page_views(pages: DataFrame, logs: DataFrame) -> DataFrame:
    """Count served requests (``view_count``) and distinct non-blank client IPs (``client_count``) for every page."""
    views = (
        logs.filter(has_status(SERVED))
        .groupBy(F.col("requested_file").alias("object_name"))
        .agg(
            F.count("*").alias("view_count"),
            F.count_distinct(null_if_blank("client_ip")).alias("client_count"),
        )
    )
    return (
        pages.join(views, "object_name", "left")
        .select("page_id", "view_count", "client_count")
        .fillna(0)
    )


def build_rank_scorecard(ranks: DataFrame, views: DataFrame) -> DataFrame:
    """Join ranks with materialized :func:`count_page_views` output. ``lift`` is view share divided by rank share."""
    view_share = F.try_divide("view_count", views.agg(F.sum("view_count")).scalar())
    rank_share = F.col("pagerank") / ranks.agg(F.sum("pagerank")).scalar()
    return ranks.join(views, "page_id").withColumn("lift", view_share / rank_share)


def find_broken_links(
    page_files: DataFrame, error_logs: DataFrame, prefix: str = PAGE_PREFIX
) -> DataFrame:
    """Return link targets that have no matching page, with their referrer statistics and not-found error counts."""
    missing_targets = (
        count_hrefs(page_files)
        .groupBy(F.col("dst").alias("target_id"))
        .agg(
            F.sum("link_count").alias("reference_count"),
            F.count("*").alias("source_pages"),
            F.min("src").alias("first_source"),
        )
        .join(
            page_files.select(F.col("page_id").alias("target_id")),
            "target_id",
            "left_anti",
        )
        .withColumn(
            "requested_file", F.concat(F.lit(prefix), "target_id", F.lit(".html"))
        )
    )
    error_counts = (
        error_logs.filter(F.col("error_code") == NOT_FOUND)
        .groupBy("requested_file")
        .count()
    )
    return missing_targets.join(error_counts, "requested_file", "left").select(
        "target_id",
        "reference_count",
        "source_pages",
        "first_source",
        F.zeroifnull("count").alias("not_found_errors"),
    )


def compute_link_click_through(
    graph: LinkGraph, logs: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Compute each link's click count and its share of the source page's outbound clicks.

    A click is two consecutive page views from the same client IP, at most ``gap_seconds`` apart, where the
    first page links to the second. Pass a materialized graph, so that the planner knows the size of its pages table.
    """
    served_requests = logs.filter(has_status(SERVED) & (F.col("client_ip") != ""))
    pages = graph.pages.select("page_id", F.col("object_name").alias("requested_file"))
    views = asof_self_join(
        served_requests.join(pages, "requested_file").select(
            "id", "client_ip", "request_time", "page_id"
        ),
        key="client_ip",
        time="request_time",
        tiebreak="id",
        within_seconds=gap_seconds,
        where=F.lit(True),
        keep=["page_id"],
        sized_like=served_requests,
    )
    transitions = (
        views.filter("recent IS NOT NULL")
        .groupBy(F.col("recent.page_id").alias("src"), F.col("page_id").alias("dst"))
        .agg(F.count("*").alias("clicks"))
    )
    clicks = (
        graph.edges.join(transitions, ["src", "dst"], "left")
        .select("src", "dst", "clicks")
        .fillna(0)
    )
    # Each window partition has one row per distinct outbound link, regardless of the page's traffic.
    return clicks.withColumn(
        "click_share",
        F.try_divide("clicks", F.sum("clicks").over(Window.partitionBy("src"))),
    )
