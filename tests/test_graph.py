"""Tests for degree statistics, PageRank and connectivity on small graphs with known results."""

import random
import statistics
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from clickloom.operators.graph import components, corpus, degrees, links, reach, routes
from clickloom.operators.graph.pagerank import (
    RankWarning,
    run_pagerank_to_convergence,
    pagerank,
    get_top_pages,
)
from clickloom.operators.graph.shortcuts import add_shortcuts
from clickloom.scratch import checkpoint
from clickloom.session import create_local_df, scoped_settings
from tests import brute_force
from tests.support import assert_rows, make_graph

NO_DEAD_END = [(0, 1), (0, 2), (1, 2), (2, 0)]


def make_complex_site():
    """Build a graph with a random core, a hub, a chain into a cycle, two linked cycles, a self-loop and an isolated page."""
    rng = random.Random(4)
    core = [(rng.randrange(25), rng.randrange(25)) for _ in range(35)]
    hub = [(page, 0) for page in range(1, 20)]
    chain = [(0, 30), *((page, page + 1) for page in range(30, 48)), (48, 40)]
    cycles = [(50, 51), (51, 50), (51, 52), (52, 53), (53, 52), (60, 60)]
    edges = [*core, *hub, *chain, *cycles]
    return sorted({70, *(page for edge in edges for page in edge)}), edges


@pytest.mark.parametrize(
    "values", [[1, 2, 3, 4, 5], [0, 1], [7], [0, 0, 0, 2, 2, 9, 9, 40]]
)
def test_degree_summary_uses_exclusive_quintiles(spark, values):
    degrees_df = create_local_df(
        spark, [(value, 0) for value in values], "out_degree long, in_degree long"
    )
    quintiles = statistics.quantiles(values, n=5) if len(values) > 1 else values * 4
    expected = (
        statistics.mean(values),
        statistics.median(values),
        max(values),
        min(values),
        *quintiles,
    )
    assert degrees.summarize_degrees(degrees_df).filter("direction = 'out'").first()[
        2:
    ] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("pages", "edges", "expected", "iterations"),
    [
        ([0, 1], [(0, 1)], [0.075, 0.13875], 2),
        ([0, 1], [(0, 0), (0, 1)], [0.131360362] * 2, 7),
        ([0], [], [0.15], 1),
    ],
    ids=[
        "rank of a dead end is lost",
        "the iterate before the last is returned",
        "no links",
    ],
)
def test_pagerank_stops_when_total_rank_converges(
    spark, pages, edges, expected, iterations
):
    ranking = pagerank(make_graph(spark, pages, edges))
    assert dict(ranking.ranks.collect()) == pytest.approx(dict(zip(pages, expected)))
    assert (ranking.iterations, ranking.converged) == (iterations, True)


@pytest.mark.parametrize(
    "edges", [[(0, 1), (1, 2), (2, 0)], NO_DEAD_END], ids=["cycle", "uneven"]
)
def test_total_rank_converges_immediately_without_dangling_nodes(spark, edges):
    with pytest.warns(RankWarning, match="start vector"):
        ranking = pagerank(make_graph(spark, [0, 1, 2], edges), threshold=1e-9)
    assert ranking.iterations == 0
    assert_rows(ranking.ranks, [(page, 1 / 3) for page in range(3)])
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_movement_criterion_avoids_premature_convergence(spark):
    ranks = dict(
        pagerank(
            make_graph(spark, [0, 1, 2], NO_DEAD_END), stop="movement"
        ).ranks.collect()
    )
    assert ranks == pytest.approx(
        brute_force.solve_pagerank([0, 1, 2], NO_DEAD_END), abs=0.005
    )


def test_pagerank_warns_when_not_converged(spark):
    with pytest.warns(RankWarning, match="without converging"):
        assert not run_pagerank_to_convergence(
            make_graph(spark, *make_complex_site()), max_steps=8
        ).converged


def test_rank_ties_break_by_lowest_page_id_despite_float_error(spark):
    ranks_df = create_local_df(
        spark,
        [(9, 0.1 + 0.2), (3, 0.3), (5, 0.4), (1, 0.01)],
        "page_id long, pagerank double",
    )
    assert_rows(
        get_top_pages(ranks_df, 3).select("place", "page_id"), [(1, 5), (2, 3), (3, 9)]
    )


def test_weakly_connected_components_match_brute_force(spark):
    site = make_complex_site()
    assert_rows(
        components.link_islands(make_graph(spark, *site)),
        brute_force.connected_components(*site),
    )


def test_strongly_connected_components_match_brute_force(spark):
    site = make_complex_site()
    assert_rows(
        components.rank_traps(make_graph(spark, *site)),
        brute_force.find_rank_traps(*site),
    )


def test_large_component_is_contracted_while_traversing_long_cycle(spark):
    star = [edge for page in range(1, 20) for edge in ((0, page), (page, 0))]
    long_path = [*pairwise([3, *range(20, 34), 5])]
    tail = [*pairwise([25, *range(40, 48), 45])]
    pages = [*range(34), *range(40, 48)]
    edges = star + long_path + tail
    assert_rows(
        components.rank_traps(make_graph(spark, pages, edges), patience=1),
        brute_force.find_rank_traps(pages, edges),
    )


def test_click_depth_has_no_limit(spark):
    pages, edges = make_complex_site()
    chain = [*pairwise([48, *range(100, 170), 53])]
    pages, edges = [*pages, *range(100, 170)], [
        *edges,
        *chain,
        *((dst, src) for src, dst in chain),
    ]
    distances_by_entry = {
        entry: brute_force.shortest_distances(entry, edges) for entry in (3, 7, 51)
    }
    page_candidates = [
        [
            (distances[page], entry)
            for entry, distances in distances_by_entry.items()
            if page in distances
        ]
        for page in pages
    ]
    depths_df = reach.compute_click_depths(
        make_graph(spark, pages, edges),
        create_local_df(spark, list(zip(distances_by_entry)), "page_id long"),
    )
    assert_rows(
        depths_df,
        [
            (page, *min(candidates, default=(None, None)))
            for page, candidates in zip(pages, page_candidates)
        ],
    )


def test_shortcuts_double_in_length_and_do_not_pass_through_hubs(spark):
    chain = [*pairwise(range(20))]
    hub = [edge for page in (31, 32, 33) for edge in ((page, 30), (30, page + 10))]
    edges_df = create_local_df(
        spark, [(*edge, 1) for edge in chain + hub], "src long, dst long, length int"
    )
    expected_chain_edges = [
        (page, page + length, length)
        for length in (1, 2, 3, 4, 7, 8, 15, 16)
        for page in range(20 - length)
    ]
    assert_rows(
        add_shortcuts(edges_df, budget=2),
        expected_chain_edges + [(*edge, 1) for edge in hub],
    )


@pytest.fixture
def steps_taken(monkeypatch):
    def spy_advance(self, state, update, steps, **kwargs):
        step_counts.append(steps)
        return original_advance(self, state, update, steps, **kwargs)

    step_counts = []
    original_advance = routes.PartitionedEdges.advance
    monkeypatch.setattr(routes.PartitionedEdges, "advance", spy_advance)
    return step_counts


def archive(offsets):
    """Build a sequence of 2,000 pages with shuffled IDs, each linking to the pages at the given offsets."""
    pages = random.Random(0).sample(range(2_000), 2_000)
    index_pairs = [
        (index, index + offset) for index in range(2_000) for offset in offsets
    ]
    return pages, [
        (pages[src], pages[dst]) for src, dst in index_pairs if 0 <= dst < 2_000
    ]


def test_click_depths_of_deep_pagination_take_few_supersteps(spark, steps_taken):
    pages, edges = archive([1, 2, 3])
    depths_df = reach.compute_click_depths(
        make_graph(spark, pages, edges),
        create_local_df(spark, [pages[:1]], "page_id long"),
    )
    assert_rows(
        depths_df.drop("nearest_entry"),
        brute_force.shortest_distances(pages[0], edges).items(),
    )
    assert sum(steps_taken) <= 48


def test_bidirectional_pagination_resolves_to_one_rank_trap_in_few_supersteps(
    spark, steps_taken
):
    pages, edges = archive([-3, -2, -1, 1, 2, 3])
    assert_rows(
        components.rank_traps(make_graph(spark, pages, edges)),
        [(page, 0, 2_000, True) for page in pages],
    )
    assert sum(steps_taken) <= 72


def test_hub_edges_are_split_across_partitions_and_reach_all_neighbors(spark):
    pages_df = spark.range(400).toDF("page_id")
    edges_df = spark.range(1, 400).selectExpr("0L AS src", "id AS dst")
    with routes.routes_over(
        edges_df, pages_df, size=100, min_lane_edges=25
    ) as partitioned_edges:
        partition_ids = (
            partitioned_edges.table.withColumn("task", F.spark_partition_id())
            .filter("src = 0")
            .select("task")
            .collect()
        )
        actual = partitioned_edges.advance(
            pages_df.withColumn("votes", F.lit(1)), ["sum(votes) AS votes"], steps=2
        ).collect()
    assert len(set(partition_ids)) > 1
    assert_rows(actual, [(0, 1), *((page, 3) for page in range(1, 400))])


def test_backlinks_are_complete_across_chunks(spark):
    graph = make_graph(spark, [0, 1, 5, 9], [(9, 0), (5, 0), (1, 0), (5, 0), (0, 0)])
    assert_rows(
        links.collect_backlinks(graph, id_span=4),
        [(0, [0, 1, 5, 5, 9], 4), (1, [], 0), (5, [], 0), (9, [], 0)],
    )


def test_page_generation_is_deterministic(spark):
    baseline = corpus.generate_pages(spark, 30, max_refs=3, seed=1).collect()
    with scoped_settings(spark, {"spark.sql.codegen.wholeStage": "false"}):
        assert (
            corpus.generate_pages(spark, 30, max_refs=3, seed=1).collect() == baseline
        )
    assert corpus.generate_pages(spark, 30, max_refs=3, seed=2).collect() != baseline
    assert {(row.link_count, row.html.count("HREF")) for row in baseline} == {
        (0, 0),
        (1, 1),
        (2, 2),
    }


def test_finding_largest_component_takes_at_most_two_messages_per_page(
    spark, monkeypatch
):
    def spy_advance(self, state, update, steps, **kwargs):
        for _ in range(steps):
            sender_counts.append(state.filter("has_news").count())
            state = checkpoint(original_advance(self, state, update, 1, **kwargs))
        return state

    rng = random.Random(0)
    sender_counts = []
    original_advance = routes.PartitionedEdges.advance
    monkeypatch.setattr(routes.PartitionedEdges, "advance", spy_advance)
    pages = list(range(200))
    edges = [
        (src, dst) for src in pages for dst in [(src + 1) % 200, *rng.sample(pages, 4)]
    ]
    assert_rows(
        components.rank_traps(make_graph(spark, pages, edges)),
        [(page, 0, 200, True) for page in pages],
    )
    assert sum(sender_counts) <= 2 * len(pages)
