"""Incremental updates to parsed page files and their link graph from uploads and deletions.

Only changed files are parsed, and only the links of affected pages are recomputed. As long as the changes are small
enough to broadcast, all other rows are carried over without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.graph.links import (
    PAGE_PREFIX,
    LinkGraph,
    get_edges_to_targets,
    parse_page_files,
    deduplicate_pages,
)
from clickloom.operators.joins import build_key_set


def get_baseline_files(objects: DataFrame, prefix: str = PAGE_PREFIX) -> DataFrame:
    """Parse a site's page files, adding a null ``changed_at`` and ``change_id`` so any change supersedes them."""
    null_version = {
        "changed_at": F.lit(None).cast("timestamp_ntz"),
        "change_id": F.lit(None).cast("long"),
    }
    return parse_page_files(objects, prefix).withColumns(null_version)


def get_latest_file_changes(changes: DataFrame, prefix: str = PAGE_PREFIX) -> DataFrame:
    """Parse the latest change to each page file. Deletions have null ``targets``."""
    return parse_page_files(_get_latest_per_object(changes), prefix)


def merge_files(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes``, keeping the latest row per ``object_name``. The merge is idempotent and order-independent.

    Deleted files remain as tombstones, so that a late-arriving older upload cannot restore them.
    """
    changed_names = build_key_set(changes, "object_name")
    versions = existing.join(changed_names, "object_name", "left_semi").unionByName(
        changes
    )
    return existing.join(changed_names, "object_name", "left_anti").unionByName(
        _get_latest_per_object(versions)
    )


def update_graph(
    graph: LinkGraph, merged_files: DataFrame, changes: DataFrame
) -> LinkGraph:
    """Apply ``changes`` to the previous graph so that it matches ``merged_files``. Edges include their ``share``.

    A page's edges are recomputed if the page changed, or if one of its link targets was added or deleted.
    """
    active_files = merged_files.filter("targets IS NOT NULL")
    changed_ids = build_key_set(changes, "page_id")
    old_pages = graph.pages.join(changed_ids, "page_id", "left_semi")
    new_pages = deduplicate_pages(
        active_files.join(changed_ids, "page_id", "left_semi")
    ).select(*graph.pages.columns)
    added_or_deleted = (
        old_pages.unionByName(new_pages)
        .groupBy(F.col("page_id").alias("dst"))
        .count()
        .filter("count = 1")
    )
    hrefs = active_files.select("page_id", F.explode("targets").alias("dst"))
    affected_hrefs = hrefs.join(
        build_key_set(added_or_deleted, "dst"), "dst", "left_semi"
    )
    stale_ids = build_key_set(
        affected_hrefs.select("page_id").union(changes.select("page_id")), "page_id"
    )

    pages = graph.pages.join(changed_ids, "page_id", "left_anti").unionByName(new_pages)
    rebuilt = LinkGraph(
        pages,
        get_edges_to_targets(
            active_files.join(stale_ids, "page_id", "left_semi"), active_files
        ),
    )
    unchanged_edges = graph.edges.join(stale_ids, F.expr("src = page_id"), "left_anti")
    return LinkGraph(pages, unchanged_edges.unionByName(rebuilt.edges_with_shares()))


def _get_latest_per_object(df: DataFrame) -> DataFrame:
    value_columns = [name for name in df.columns if name != "object_name"]
    latest_record = F.max_by(
        F.struct(*value_columns), F.struct("changed_at", "change_id")
    )
    return (
        df.groupBy("object_name")
        .agg(latest_record.alias("newest"))
        .select("object_name", "newest.*")
    )
