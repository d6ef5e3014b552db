"""Related pages match a brute-force comparison, and high-fanout sources avoid quadratic cost."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickloom.operators.graph import similarity
from clickloom.operators.graph.links import LinkGraph, build_graph, parse_page_files
from clickloom.operators.graph.similarity import related_pages
from clickloom.session import create_local_df, scoped_settings
from tests.stops import check_concurrently
from tests.support import assert_rows, html, site_object, table


def make_graph(spark, links):
    edges = create_local_df(spark, sorted(set(links)), "src long, dst long")
    return LinkGraph(edges.selectExpr("dst AS page_id").distinct(), edges)


def brute_force_related_pages(links, top_k, pages=None):
    sources = defaultdict(set)
    for source, page in links:
        sources[page].add(source)
    for page in pages or sources:
        left = sources[page]
        scores = [
            (other, len(left & right), len(left & right) / len(left | right))
            for other, right in sources.items()
        ]
        ranked = sorted(
            (row for row in scores if row[1] and row[0] != page),
            key=lambda row: (-row[2], row[0]),
        )
        yield from ((page, rank, *row) for rank, row in enumerate(ranked[:top_k], 1))


def test_ties_and_hubs_match_brute_force_across_fanout_thresholds(spark):
    def check(case):
        seed, fanout_threshold, top_k = case
        rng = random.Random(seed)
        fanouts = [90, 80, 60, 60, 30, 20, 12, 9, 9, *[6] * 5, *[3] * 15, *[1] * 10]
        links = [
            (source, page)
            for source, fanout in enumerate(fanouts)
            for page in rng.sample(range(-5, 95), fanout)
        ]
        links += [(source, 17) for source in range(0, 95, 2)] + [(3, 3), (200, 201)]
        assert_rows(
            related_pages(make_graph(spark, links), top_k, fanout_threshold),
            brute_force_related_pages(links, top_k),
        )

    check_concurrently(
        check, [(0, 1_000, 5), (1, 85, 5), (2, 25, 5), (3, 8, 2), (4, 0, 5), (5, 4, 1)]
    )


@pytest.mark.parametrize("share", [1.0, 0.6], ids=["sitemaps", "overlapping indexes"])
def test_high_fanout_sources_generate_bounded_pairs_per_link(spark, monkeypatch, share):
    def pairs_spy(*args):
        pair_counts.append(original_pairs(*args).count())
        return original_pairs(*args)

    rng = random.Random(0)
    pair_counts = []
    original_pairs = similarity._pairs
    monkeypatch.setattr(similarity, "_pairs", pairs_spy)
    links = [
        (source, page)
        for source in range(-4, 0)
        for page in range(3_000)
        if rng.random() < share
    ]
    links += [
        (source, rng.randrange(3_000)) for source in range(2_000) for _ in range(3)
    ]
    result = related_pages(make_graph(spark, links)).filter("page_id % 100 = 0")
    assert_rows(
        result,
        brute_force_related_pages(
            links, 5, {page for _, page in links if page % 100 == 0}
        ),
    )
    # A high-fanout source yields six candidates per subset of the other three. A self-join would yield thousands.
    assert sum(pair_counts) < 6 * 2**3 * sum(source < 0 for source, _ in links)


def test_candidate_pairs_are_pruned_to_top_k_within_each_task(spark):
    rng = random.Random(1)
    links = [
        (source, page)
        for source in range(120)
        for page in rng.sample(range(1_000), 100)
    ]
    graph = make_graph(spark, links)
    assert (
        similarity._generate_candidate_pairs(
            similarity._enrich_links(graph, 5, 256), 5
        ).count()
        == 5 * 1_000
    )
    assert_rows(
        related_pages(graph).filter("page_id < 50"),
        brute_force_related_pages(links, 5, range(50)),
    )


def test_ordinary_links_are_shuffled_by_source_only_once(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_PAIRS_PER_TASK", 2)
    links = similarity._enrich_links(
        make_graph(spark, [(1, 2), (1, 3), (4, 2)]), 5, 256
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = (
            similarity._generate_candidate_pairs(links, 5)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert (
        len(re.findall(r"Exchange hashpartitioning\(src#.*REPARTITION_BY_NUM", plan))
        == 1
    )


def test_pairs_are_not_shuffled_once_per_high_fanout_source(spark):
    def count_shuffled_rows(node):
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return written + sum(
            count_shuffled_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    high_fanout_links = spark.range(20 * 50).selectExpr(
        "id div 50 AS page_id", "id % 50 AS src", "50L AS broad"
    )
    pairs = spark.range(20 * 20).selectExpr(
        "id div 20 AS page_id", "id % 20 AS related_id", "1L AS ordinary"
    )
    pairs = pairs.withColumns(
        {
            name: F.lit(50)
            for name in similarity.PAIR_COLUMNS
            if name not in pairs.columns
        }
    )
    with scoped_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        result = similarity._add_exact_overlap(pairs, high_fanout_links)
        assert [row.shared_sources for row in result.collect()] == [51] * 400
    assert count_shuffled_rows(result._jdf.queryExecution().executedPlan()) < 4 * 400


def test_chunked_high_fanout_source_lists_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_SOURCES_PER_LIST", 2)
    rng = random.Random(3)
    links = [
        (source, page)
        for source in range(40)
        for page in [0, *rng.sample(range(60), rng.choice([2, 6, 20]))]
    ]
    assert_rows(
        related_pages(make_graph(spark, links), 3, 4),
        brute_force_related_pages(links, 3),
    )


@pytest.mark.parametrize(
    "contents",
    [[], [None, b"", html(1, 2, 2, 3, 99), html(1, 2, 3), html(1, 4)]],
    ids=len,
)
def test_handles_missing_content_duplicate_objects_and_empty_site(spark, contents):
    objects = [
        site_object(f"web/{page}.html", content)
        for page, content in enumerate(contents)
    ] * 2
    graph = build_graph(
        parse_page_files(table(spark, "site_objects", objects))
    ).materialized()
    links = (
        [(2, 1), (2, 2), (2, 3), (3, 1), (3, 2), (3, 3), (4, 1), (4, 4)]
        if contents
        else []
    )
    assert_rows(related_pages(graph, 5, 2), brute_force_related_pages(links, 5))


def test_split_pages_with_signature_collisions_and_extreme_ids_match_brute_force(
    spark, monkeypatch
):
    for name, value in {
        "_PAIRS_PER_PART": 20,
        "_MARK_BITS": 3,
        "_WIDE_MARK_WORDS": 1,
    }.items():
        monkeypatch.setattr(similarity, name, value)
    monkeypatch.setattr(similarity, "_PAGES_WITH_WIDE_MARKS", 40)
    rng = random.Random(2)
    pages = [-(2**63), 2**63 - 1, 2**35, 127, 128, *range(-5, 55)]
    links = [
        (source, page)
        for source in range(70)
        for page in rng.sample(pages, rng.choice([2, 5, 8, 12, 30]))
    ]
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_rows(
            related_pages(make_graph(spark, links), 3, 10),
            brute_force_related_pages(links, 3),
        )
