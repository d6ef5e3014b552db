"""Link analysis jobs that build link tables, degree statistics and PageRank scores from stored pages."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.graph import links, refresh
from clickloom.operators.graph.degrees import (
    QUINTILES,
    summarize_degrees,
    compute_page_degrees,
)
from clickloom.operators.graph.links import PAGE_PREFIX, LinkGraph
from clickloom.operators.graph.pagerank import (
    STOP_THRESHOLD,
    run_pagerank_to_convergence,
    pagerank,
    get_top_pages,
)
from clickloom.scratch import checkpoint
from clickloom.session import run_concurrently
from clickloom.sources.site_folder import read_page_folder
from clickloom.sources.versioned import (
    get_current_version,
    new_version,
    read_snapshot,
    require_version,
    write_snapshot,
)

_STATISTICS = (
    "avg",
    "median",
    "max",
    "min",
    *(f"q{quintile}" for quintile in QUINTILES),
)
_STORED_COLUMNS = {
    "page_files": "object_name string, page_id long, targets array<long>, changed_at timestamp_ntz, change_id long",
    "pages": "page_id long, object_name string",
    "edges": "src long, dst long, link_count long, share double",
}


def analyze_folder(
    spark: SparkSession,
    pages_folder: str,
    output_path: str,
    threshold: float = STOP_THRESHOLD,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`analyze_links` on the top-level ``.html`` files of an existing folder."""
    return analyze_links(
        read_page_folder(spark, pages_folder, inventory), output_path, "", threshold
    )


def analyze_links(
    objects: DataFrame,
    output_path: str,
    prefix: str = PAGE_PREFIX,
    threshold: float = STOP_THRESHOLD,
) -> DataFrame:
    """Print and return a site's degree statistics and its top five pages by PageRank.

    Writes two snapshots under ``output_path``: ``figures`` holds these metrics, and ``set_aside`` lists the
    ``.html`` files rejected for a non-numeric name or a duplicate page ID.
    """
    spark = objects.sparkSession
    graph = links.build_graph(links.parse_page_files(objects, prefix)).materialized()
    degree_stats = (
        summarize_degrees(compute_page_degrees(graph))
        .unpivot("direction", list(_STATISTICS), "item", "figure")
        .selectExpr(
            "concat(direction, '_degree') AS section",
            "item",
            "bigint(NULL) AS page_id",
            "figure",
        )
    )
    top_pages = get_top_pages(pagerank(graph, threshold=threshold).ranks).selectExpr(
        "'top' AS section", "string(place) AS item", "page_id", "pagerank AS figure"
    )
    rejected = links.build_object_manifest(objects, prefix).filter(
        F.col("kind").isin("bad_name", "repeated_id")
    )
    metrics, _ = run_concurrently(
        spark,
        lambda: write_snapshot(
            degree_stats.unionByName(top_pages), f"{output_path}/figures"
        ),
        lambda: write_snapshot(
            rejected.select("object_name", "kind"), f"{output_path}/set_aside"
        ),
    )
    print(_format_statistics(metrics))
    return metrics


def _format_statistics(metrics: DataFrame) -> str:
    rows = metrics.collect()
    if not rows:
        return "No pages found."
    values = {(row.section, row.item): row.figure for row in rows}
    lines = []
    for section, title in (
        ("out_degree", "Outgoing links"),
        ("in_degree", "Incoming links"),
    ):
        lines += [
            f"{title}:",
            "".join(f"  {item}={values[section, item]:.10g}" for item in _STATISTICS),
        ]
    top_pages = sorted(
        (row for row in rows if row.section == "top"), key=lambda row: int(row.item)
    )
    return "\n".join(
        [
            *lines,
            "Top pages by PageRank:",
            *(f"  {row.page_id}  {row.figure:.6g}" for row in top_pages),
        ]
    )


@dataclass(frozen=True)
class LinkStore:
    """Persisted link tables and ranks that can be updated incrementally without rescanning the site.

    ``graph`` holds three tables that are replaced together. ``page_files`` has the parsed targets of every page
    file, including missing targets and shadowed file names, because a later change can make either valid.
    ``pages`` and ``edges`` are derived from it.
    """

    spark: SparkSession
    root: str
    prefix: str = PAGE_PREFIX

    def build(self, objects: DataFrame) -> LinkGraph:
        """Parse a whole site and store its graph."""
        return self._store(
            refresh.get_baseline_files(objects, self.prefix), links.build_graph
        )

    def refresh(self, changes: DataFrame) -> LinkGraph:
        """Idempotently merge uploads and deletions into the stored graph."""
        previous_graph = self.graph()
        latest_changes = checkpoint(
            refresh.get_latest_file_changes(changes, self.prefix)
        )
        merged = refresh.merge_files(self._read("page_files"), latest_changes)
        return self._store(
            merged,
            lambda page_files: refresh.update_graph(
                previous_graph, page_files, latest_changes
            ),
        )

    def graph(self) -> LinkGraph:
        """Read the stored graph. Its edges include the ``share`` column."""
        return LinkGraph(self._read("pages"), self._read("edges"))

    def rank(self) -> DataFrame:
        """Run PageRank to convergence on the stored graph, warm-starting from any stored ranks, and replace them."""
        folder = f"{self.root}/ranks"
        initial_ranks = (
            read_snapshot(self.spark, folder)
            if get_current_version(self.spark, folder)
            else None
        )
        return write_snapshot(
            run_pagerank_to_convergence(self.graph(), start=initial_ranks).ranks, folder
        )

    def _read(self, table: str) -> DataFrame:
        folder = require_version(self.spark, f"{self.root}/graph")
        return self.spark.read.schema(_STORED_COLUMNS[table]).parquet(
            f"{folder}/{table}"
        )

    def _store(
        self, page_files: DataFrame, derive_graph: Callable[[DataFrame], LinkGraph]
    ) -> LinkGraph:
        with new_version(self.spark, f"{self.root}/graph") as folder:
            page_files.write.parquet(f"{folder}/page_files")
            graph = derive_graph(
                self.spark.read.schema(page_files.schema).parquet(
                    f"{folder}/page_files"
                )
            )
            run_concurrently(
                self.spark,
                lambda: graph.pages.write.parquet(f"{folder}/pages"),
                lambda: graph.edges_with_shares().write.parquet(f"{folder}/edges"),
            )
        return self.graph()
