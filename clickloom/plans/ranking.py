"""PageRank queries on the site's link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.link_analysis import LinkStore, analyze_links
from clickloom.operators.graph import traffic
from clickloom.operators.graph.pagerank import (
    run_pagerank_to_convergence,
    pagerank,
    trace_convergence,
)
from clickloom.plans.inputs import load_site_graph
from clickloom.plans.shared_sql import DEGREE_SUMMARY_CTE, DEGREES_CTE, LINK_CTES
from clickloom.scratch import materialize, new_folder
from clickloom.sources.tables import read_table
from clickloom.sources.versioned import write_snapshot

# Each iteration's L1 delta is at most 0.85 times the last, so any graph meets both stopping criteria by iteration 50.
_RANKS = f"""{LINK_CTES}, {DEGREES_CTE}, flows AS MATERIALIZED (
    SELECT src, dst, 0.85e0 * count(*) / out_degree AS flow FROM links JOIN degrees ON src = page_id
    GROUP BY src, dst, out_degree
    UNION ALL SELECT page_id, page_id, 0 FROM site_pages
), iterates AS (
    SELECT 0 AS iteration, page_id, 1e0 / count(*) OVER () AS pagerank, count(*) OVER () AS n FROM site_pages
    UNION ALL
    SELECT iteration + 1, dst, 0.15e0 / n + sum(flow * pagerank), n FROM iterates JOIN flows ON src = page_id
    WHERE iteration < 50 GROUP BY iteration, dst, n
), steps AS (
    SELECT later.iteration, sum(later.pagerank) AS total_rank, sum(abs(later.pagerank - earlier.pagerank)) AS movement,
           abs(total_rank / sum(earlier.pagerank) - 1) <= 0.005 AS total_rule_met,
           movement <= 0.005 AS movement_rule_met
    FROM iterates AS later JOIN iterates AS earlier
      ON later.page_id = earlier.page_id AND later.iteration = earlier.iteration + 1
    GROUP BY later.iteration
), ranks AS (
    SELECT page_id, pagerank, iteration AS iterations FROM iterates
    WHERE iteration = (SELECT min(iteration) - 1 FROM steps WHERE total_rule_met)
)"""


def link_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full link analysis and return degree statistics and the top five pages by PageRank."""
    return analyze_links(
        read_table(spark, data_dir, "site_objects"), new_folder(spark, "link-analysis")
    )


LINK_ANALYSIS_JOB_SQL = f"""WITH RECURSIVE {_RANKS}, {DEGREE_SUMMARY_CTE}
SELECT direction || '_degree' AS section, item, NULL::BIGINT AS page_id, figure
FROM degree_summary UNPIVOT (figure FOR item IN (avg, median, max, min, q1, q2, q3, q4))
UNION ALL (
    SELECT 'top', (row_number() OVER best)::VARCHAR, page_id, pagerank FROM ranks
    WINDOW best AS (ORDER BY pagerank::DECIMAL(18, 15) DESC, page_id) QUALIFY row_number() OVER best <= 5
)"""


def pagerank_mass_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank until the total rank mass converges; return the ranks and the iteration count."""
    result = pagerank(load_site_graph(spark, data_dir).materialized())
    return result.ranks.selectExpr("*", f"{result.iterations} AS iterations")


PAGERANK_MASS_STOP_SQL = f"WITH RECURSIVE {_RANKS} SELECT * FROM ranks"


def pagerank_movement_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank until the L1 delta is within tolerance, a fast criterion that also works without dead ends."""
    result = pagerank(load_site_graph(spark, data_dir).materialized(), stop="movement")
    return result.ranks.selectExpr("*", f"{result.iterations} AS iterations")


PAGERANK_MOVEMENT_STOP_SQL = f"""WITH RECURSIVE {_RANKS}
SELECT page_id, pagerank, iteration AS iterations FROM iterates
WHERE iteration = (SELECT min(iteration) FROM steps WHERE movement_rule_met)"""


def pagerank_stop_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace PageRank convergence per iteration to show when the rank mass and L1 delta criteria are met."""
    return trace_convergence(load_site_graph(spark, data_dir).materialized())


PAGERANK_STOP_TRACE_SQL = f"""WITH RECURSIVE {_RANKS}
SELECT * FROM steps WHERE iteration <= (
    SELECT greatest(min(iteration) FILTER (total_rule_met), min(iteration) FILTER (movement_rule_met)) FROM steps
)"""


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank to within 0.1% of its exact value."""
    result = run_pagerank_to_convergence(
        load_site_graph(spark, data_dir).materialized()
    )
    return write_snapshot(result.ranks, new_folder(spark, "ranks"))


def pagerank_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ranks, refresh them with site changes, and return each page's rank before and after."""
    store = LinkStore(spark, new_folder(spark, "links"))
    store.build(read_table(spark, data_dir, "site_objects"))
    ranks_before = store.rank().withColumnRenamed("pagerank", "rank_before")
    store.refresh(read_table(spark, data_dir, "site_changes"))
    return ranks_before.join(
        store.rank().withColumnRenamed("pagerank", "rank_after"), "page_id", "full"
    )


def pagerank_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank with teleport probabilities weighted by page views."""
    graph = load_site_graph(spark, data_dir).materialized()
    page_views = traffic.count_page_views(
        graph.pages, read_table(spark, data_dir, "request_logs")
    )
    page_views = materialize(page_views.select("page_id", "view_count"), "views")
    result = run_pagerank_to_convergence(
        graph, weights=page_views.selectExpr("page_id", "view_count + 1 AS weight")
    )
    return page_views.join(result.ranks, "page_id")


def page_rank_and_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's PageRank with its traffic to find high-rank, low-traffic pages and vice versa."""
    graph = load_site_graph(spark, data_dir).materialized()
    page_views = materialize(
        traffic.count_page_views(
            graph.pages, read_table(spark, data_dir, "request_logs")
        ),
        "views",
    )
    return traffic.build_rank_scorecard(pagerank(graph).ranks, page_views)


PAGE_RANK_AND_TRAFFIC_SQL = f"""WITH RECURSIVE {_RANKS}
SELECT page_id, pagerank, count(id) AS view_count, count(DISTINCT nullif(client_ip, '')) AS client_count,
       view_count / nullif(sum(view_count) OVER (), 0) / (pagerank / sum(pagerank) OVER ()) AS lift
FROM ranks JOIN site_pages USING (page_id) LEFT JOIN request_logs ON requested_file = object_name AND status_code = 200
GROUP BY page_id, pagerank"""
