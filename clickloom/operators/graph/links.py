"""Parse stored objects into pages and build the link graph.

A *page file* is an object named ``<prefix><number>.html``. Names such as ``12.html`` and
``0012.html`` map to the same ``page_id``; the file with the shortest name is the canonical *page*.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.html import href_targets, is_html_in_folder, page_number
from clickloom.scratch import materialize
from clickloom.session import run_concurrently

PAGE_PREFIX = "web/"


@dataclass(frozen=True)
class LinkGraph:
    """A directed multigraph.

    ``pages`` has ``page_id`` and ``object_name``, and includes isolated pages. ``edges`` has one row per
    linked (``src``, ``dst``) pair with its ``link_count``, and includes self-loops.
    """

    pages: DataFrame
    edges: DataFrame

    def materialized(self) -> LinkGraph:
        """Return a materialized copy of the graph to avoid parsing the HTML on every use."""
        pages, edges = run_concurrently(
            self.pages.sparkSession,
            lambda: materialize(self.pages, "pages"),
            lambda: materialize(self.edges, "edges"),
        )
        return LinkGraph(pages, edges)

    def edges_with_shares(self) -> DataFrame:
        """Return the edges with ``share``, their fraction of all outgoing links of ``src``."""
        if "share" in self.edges.columns:
            return self.edges
        # All of a page's links come from one input row, which bounds the window size.
        out_degree = F.sum("link_count").over(Window.partitionBy("src"))
        return self.edges.select(
            "src",
            "dst",
            "link_count",
            (F.col("link_count") / out_degree).alias("share"),
        )

    def edges_between_pages(self) -> DataFrame:
        """Return ``src`` and ``dst`` of all edges except self-loops."""
        return self.edges.filter("src != dst").select("src", "dst")


def _has_shortest_name() -> Column:
    # A page id has at most 18 zero-padded variants, which bounds the window size.
    return (
        F.row_number().over(
            Window.partitionBy("page_id").orderBy(F.length("object_name"))
        )
        == 1
    )


def build_object_manifest(objects: DataFrame, prefix: str = PAGE_PREFIX) -> DataFrame:
    """List each object's size, UTF-8 validity and ``kind``: ``page``, ``repeated_id``, ``bad_name`` or ``other``."""
    name = F.col("object_name")
    manifest = objects.select(
        name,
        F.octet_length("content_bytes").cast("long").alias("size_bytes"),
        F.is_valid_utf8(F.col("content_bytes").cast("string")).alias("is_utf8"),
        page_number(name, prefix).alias("page_id"),
    )
    # Partition objects without a page id by name to avoid skew on the null key.
    page_window = Window.partitionBy("page_id", F.when(F.col("page_id").isNull(), name))
    kind = (
        F.when(
            F.col("page_id").isNull(),
            F.when(is_html_in_folder(name, prefix), "bad_name").otherwise("other"),
        )
        .when(F.length(name) == F.min(F.length(name)).over(page_window), "page")
        .otherwise("repeated_id")
    )
    return manifest.withColumn("kind", kind)


def parse_page_files(objects: DataFrame, prefix: str = PAGE_PREFIX) -> DataFrame:
    """Filter to page files, add their ``page_id``, and parse their content into link ``targets``."""
    # Unlike the full name check, the prefix filter is pushed down to the Parquet scan.
    return (
        objects.filter(F.col("object_name").startswith(prefix))
        .withColumn("page_id", page_number(F.col("object_name"), prefix))
        .filter("page_id IS NOT NULL")
        .withColumn("targets", href_targets(F.col("content_bytes")))
        .drop("content_bytes", "read_error")
    )


def deduplicate_pages(page_files: DataFrame) -> DataFrame:
    """Keep the file with the shortest name for each ``page_id``."""
    return (
        page_files.withColumn("is_page", _has_shortest_name())
        .filter("is_page")
        .drop("is_page")
    )


def explode_hrefs(page_files: DataFrame) -> DataFrame:
    """Return one row per numeric href of a page, numbered in document order, whether or not its target exists."""
    return (
        deduplicate_pages(page_files)
        .select("page_id", F.posexplode("targets").alias("index", "target_id"))
        .select("page_id", (F.col("index") + 1).alias("link_no"), "target_id")
    )


def count_hrefs(page_files: DataFrame) -> DataFrame:
    """Count the hrefs from each page ``src`` to each target id ``dst`` as ``link_count``."""
    pairs = explode_hrefs(page_files).select(
        F.col("page_id").alias("src"), F.col("target_id").alias("dst")
    )
    return pairs.groupBy("src", "dst").agg(F.count("*").alias("link_count"))


def get_edges_to_targets(page_files: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the rows of :func:`count_hrefs` whose ``dst`` matches a ``page_id`` in ``targets``."""
    matched_edges = count_hrefs(page_files).join(
        targets.select(F.col("page_id").alias("dst")), "dst", "left_semi"
    )
    return matched_edges.select("src", "dst", "link_count")


def build_graph(page_files: DataFrame) -> LinkGraph:
    """Build the link graph from the hrefs that point to existing pages."""
    return LinkGraph(
        deduplicate_pages(page_files).select("page_id", "object_name"),
        get_edges_to_targets(page_files, page_files),
    )


def build_backlink_chunks(graph: LinkGraph, id_span: int = 65_536) -> DataFrame:
    """Group each linked page's backlinks into rows of bounded size.

    A row covers source ids in ``[chunk * id_span, (chunk + 1) * id_span)``. ``sources`` lists each id once
    per link, in ascending order. Use this form when a page is linked from much of a large site.
    """
    links = F.sort_array(
        F.collect_list(F.struct("src", F.col("link_count").cast("int").alias("copies")))
    )
    sources = F.flatten(
        F.transform(links, lambda link: F.array_repeat(link["src"], link["copies"]))
    )
    return graph.edges.groupBy(
        F.col("dst").alias("page_id"), F.expr(f"src div {id_span:d}").alias("chunk")
    ).agg(sources.alias("sources"), F.count("*").alias("distinct_sources"))


def collect_backlinks(graph: LinkGraph, id_span: int = 65_536) -> DataFrame:
    """Return every page with all of its backlink ``sources`` in ascending order, or an empty array if it has none.

    :func:`build_backlink_chunks` distributes the collecting and sorting; only the final concatenation
    of a page's chunks runs in a single task.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "sources")))
    backlinks = (
        build_backlink_chunks(graph, id_span)
        .groupBy("page_id")
        .agg(
            F.flatten(sorted_chunks["sources"]).alias("sources"),
            F.sum("distinct_sources").alias("distinct_sources"),
        )
    )
    return graph.pages.join(backlinks, "page_id", "left").select(
        "page_id",
        F.coalesce("sources", F.array().cast("array<long>")).alias("sources"),
        F.zeroifnull("distinct_sources").alias("distinct_sources"),
    )
