"""Queries on site objects and the page link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.link_analysis import LinkStore
from clickloom.operators.graph import (
    components,
    corpus,
    degrees,
    links,
    reach,
    similarity,
    traffic,
)
from clickloom.plans.inputs import read_page_files, load_site_graph
from clickloom.plans.shared_sql import (
    CHANGED_STORE_CTE,
    DEGREE_SUMMARY_CTE,
    DEGREES_CTE,
    LINK_CTES,
    build_link_ctes,
)
from clickloom.scratch import new_folder
from clickloom.sources.tables import read_table
from clickloom.sources.versioned import write_snapshot


def generate_link_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a random site with one page per site object and write it in the link analysis input format."""
    pages = corpus.generate_pages(
        spark, read_table(spark, data_dir, "site_objects").count()
    )
    snapshot = write_snapshot(
        corpus.to_site_objects(pages, links.PAGE_PREFIX), new_folder(spark, "corpus")
    )
    return snapshot.selectExpr(
        "page_id", "file_name", "link_count", "string(content_bytes) AS html"
    )


def object_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest of each site object's size, encoding and classification as a page or non-page."""
    manifest = links.build_object_manifest(read_table(spark, data_dir, "site_objects"))
    return write_snapshot(manifest, new_folder(spark, "manifest"))


OBJECT_MANIFEST_SQL = rf"""WITH {LINK_CTES}
SELECT object_name, octet_length(content_bytes) AS size_bytes, try(decode(content_bytes)) IS NOT NULL AS is_utf8,
       try_cast(regexp_extract(object_name, '^web/([0-9]{{1,18}})\.html$', 1) AS BIGINT) AS page_id,
       CASE WHEN object_name IN (SELECT object_name FROM site_pages) THEN 'page'
            WHEN page_id IS NOT NULL THEN 'repeated_id'
            WHEN regexp_full_match(object_name, 'web/[^/]*\.html') THEN 'bad_name' ELSE 'other' END AS kind
FROM site_objects"""


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's numeric hrefs in document order, including those with missing targets."""
    return write_snapshot(
        links.explode_hrefs(read_page_files(spark, data_dir)),
        new_folder(spark, "hrefs"),
    )


EXTRACT_LINKS_SQL = f"""WITH {LINK_CTES}
SELECT src AS page_id, row_number() OVER (PARTITION BY src ORDER BY place)::INTEGER AS link_no, dst AS target_id
FROM hrefs"""


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the site's page and edge tables, and return the edges."""
    store = LinkStore(spark, new_folder(spark, "links"))
    return store.build(read_table(spark, data_dir, "site_objects")).edges


LINK_EDGES_SQL = f"""WITH {LINK_CTES}
SELECT src, dst, count(*) AS link_count, count(*) / sum(count(*)) OVER (PARTITION BY src) AS share
FROM links GROUP BY src, dst"""


def page_backlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the backlinks for each page."""
    return links.collect_backlinks(load_site_graph(spark, data_dir))


PAGE_BACKLINKS_SQL = f"""WITH {LINK_CTES}
SELECT page_id, coalesce(list(src ORDER BY src) FILTER (src IS NOT NULL), []) AS sources,
       count(DISTINCT src) AS distinct_sources
FROM site_pages LEFT JOIN links ON dst = page_id GROUP BY page_id"""


def page_backlink_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect backlinks in bounded chunks, for sites whose hub pages have too many to fit in one row."""
    return links.build_backlink_chunks(load_site_graph(spark, data_dir))


PAGE_BACKLINK_CHUNKS_SQL = f"""WITH {LINK_CTES}
SELECT dst AS page_id, src // 65536 AS chunk, list(src ORDER BY src) AS sources, count(DISTINCT src) AS distinct_sources
FROM links GROUP BY ALL"""


def page_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's in-degree and out-degree, flagging dead ends, orphans and isolated pages."""
    return degrees.compute_page_degrees(load_site_graph(spark, data_dir))


PAGE_DEGREES_SQL = f"""WITH {LINK_CTES}, {DEGREES_CTE}
SELECT *, CASE WHEN out_degree + in_degree = 0 THEN 'isolated' WHEN out_degree = 0 THEN 'dead_end'
               WHEN in_degree = 0 THEN 'orphan' ELSE 'linked' END AS kind
FROM degrees"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages by degree, with cumulative page and link shares to show link concentration."""
    return degrees.compute_degree_distribution(page_degrees(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""WITH {LINK_CTES}, {DEGREES_CTE}
SELECT direction, degree, count(*) AS page_count,
       sum(count(*)) OVER up_to / (SELECT count(*) FROM site_pages) AS page_share,
       sum(sum(degree)) OVER up_to / nullif((SELECT count(*) FROM links), 0) AS link_share
FROM directed_degrees GROUP BY direction, degree WINDOW up_to AS (PARTITION BY direction ORDER BY degree)"""


def degree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, median, min, max and quintiles of in- and out-degree without running PageRank."""
    return degrees.summarize_degrees(page_degrees(spark, data_dir))


DEGREE_SUMMARY_SQL = f"WITH {LINK_CTES}, {DEGREES_CTE}, {DEGREE_SUMMARY_CTE} SELECT * FROM degree_summary"


def approx_degree_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate in- and out-degree quintiles to profile very large sites quickly."""
    return degrees.approximate_quintiles(page_degrees(spark, data_dir))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing link targets and count the 404 errors for each."""
    return traffic.find_broken_links(
        read_page_files(spark, data_dir), read_table(spark, data_dir, "error_logs")
    )


BROKEN_LINKS_SQL = f"""WITH {LINK_CTES}
SELECT dst AS target_id, count(*) AS reference_count, count(DISTINCT src) AS source_pages, min(src) AS first_source,
       (SELECT count(*) FROM error_logs
        WHERE error_code = 404 AND requested_file = 'web/' || dst || '.html') AS not_found_errors
FROM hrefs WHERE dst NOT IN (SELECT page_id FROM site_pages) GROUP BY dst"""


def link_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the link graph, merge in site changes, and compare each edge's link count before and after."""
    store = LinkStore(spark, new_folder(spark, "links"))
    edges_before = store.build(read_table(spark, data_dir, "site_objects")).edges
    edges_after = store.refresh(read_table(spark, data_dir, "site_changes")).edges
    return (
        edges_before.selectExpr("src", "dst", "link_count AS links_before")
        .join(
            edges_after.selectExpr("src", "dst", "link_count AS links_after"),
            ["src", "dst"],
            "full",
        )
        .fillna(0)
    )


LINK_TABLE_REFRESH_SQL = f"""WITH {LINK_CTES}, {CHANGED_STORE_CTE}, {build_link_ctes("changed_store", "_after")}
SELECT src, dst, count(*) FILTER (NOT is_after) AS links_before, count(*) FILTER (is_after) AS links_after
FROM (SELECT *, false AS is_after FROM links UNION ALL SELECT *, true FROM links_after) GROUP BY src, dst"""


def link_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate clicks per link from consecutive page views by the same client IP."""
    graph = load_site_graph(spark, data_dir).materialized()
    return traffic.compute_link_click_through(
        graph, read_table(spark, data_dir, "request_logs")
    )


LINK_CLICK_THROUGH_SQL = f"""WITH {LINK_CTES}, moves AS (
    SELECT lag(page_id) OVER visit AS src, page_id AS dst, request_time - lag(request_time) OVER visit AS pause
    FROM request_logs JOIN site_pages ON requested_file = object_name WHERE status_code = 200 AND client_ip <> ''
    WINDOW visit AS (PARTITION BY client_ip ORDER BY request_time, id)
)
SELECT src, dst, count(*) FILTER (pause <= INTERVAL 1800 SECONDS) AS clicks,
       clicks / nullif(sum(clicks) OVER (PARTITION BY src), 0) AS click_share
FROM (SELECT DISTINCT src, dst FROM links) LEFT JOIN moves USING (src, dst) GROUP BY src, dst"""


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from the top 1% of pages by in-degree."""
    graph = load_site_graph(spark, data_dir).materialized()
    return reach.compute_click_depths(graph, reach.select_entry_pages(graph))


CLICK_DEPTH_SQL = f"""WITH RECURSIVE {LINK_CTES}, {DEGREES_CTE},
reached (page_id, click_count, nearest_entry) USING KEY (page_id) AS (
    (SELECT page_id, 0, page_id FROM degrees
     QUALIFY row_number() OVER (ORDER BY in_degree DESC, page_id) <= ceil(count(*) OVER () / 100))
    UNION ALL
    (SELECT dst, min(click_count) + 1, min(nearest_entry) FROM reached JOIN links ON src = page_id
     WHERE dst NOT IN (SELECT page_id FROM recurring.reached) GROUP BY dst)
)
SELECT page_id, click_count, nearest_entry FROM site_pages LEFT JOIN reached USING (page_id)"""


def link_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the link graph."""
    return components.link_islands(load_site_graph(spark, data_dir).materialized())


def rank_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the link graph and flag rank sinks."""
    return components.rank_traps(load_site_graph(spark, data_dir).materialized())


def approx_page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of pages reachable within three clicks of each page."""
    return reach.approximate_reach(load_site_graph(spark, data_dir).materialized())


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's top five related pages by Jaccard similarity of their backlink sets."""
    return similarity.related_pages(load_site_graph(spark, data_dir).materialized())


RELATED_PAGES_SQL = f"""WITH {LINK_CTES}, sources AS (
    SELECT src, dst, count(*) OVER (PARTITION BY dst) AS size FROM (SELECT DISTINCT src, dst FROM links)
), pairs AS (
    SELECT own.dst AS page_id, other.dst AS related_id, count(*) AS shared_sources,
           count(*) / (own.size + other.size - count(*)) AS similarity
    FROM sources AS own JOIN sources AS other USING (src) WHERE own.dst <> other.dst
    GROUP BY own.dst, other.dst, own.size, other.size
)
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY similarity DESC, related_id)::INTEGER AS place,
       related_id, shared_sources, similarity
FROM pairs QUALIFY place <= 5"""
