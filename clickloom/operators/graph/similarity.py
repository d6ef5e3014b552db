"""Related pages by backlink similarity: an exact top-k Jaccard join.

Two pages co-occur once for each *source* that links to both. An ordinary source generates a bounded number of pairs
per link. A *broad* (high out-degree) one, such as a sitemap, would have quadratic cost, so it is never self-joined:

1. Of the pages that share just one broad source with a page, those with the lowest in-degree are the most similar. A
   broad source therefore emits only those few as candidates. With the ordinary pairs, these give each page a threshold
   (``floor``): the similarity and ID that a partner has to beat.
2. The remaining pairs share several broad sources and no ordinary ones. Among pages with the same broad sources,
   again only the few with the lowest in-degree can qualify. A pair is probed at its shared source with the lowest
   out-degree, where each page's remaining sources bound the similarity (Xiao et al., 2008). Pages with equal bounds
   form a block, and a block that cannot beat the threshold is pruned entirely.

Ordinary pairs are never shuffled as individual rows. A source sends each of its targets one packed candidate list, and
the task that counts them emits only the partners that can still reach the top k. Each broad source sets one bit in its
targets' ``marks`` bitmap, which filters out most pairs that share none. To mitigate skew, a page with a very high
in-degree is salted by partner into ``parts`` buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.graph.links import LinkGraph
from clickloom.operators.graph.partners import (
    PAIR_COUNT_COLUMNS,
    PAGE_COLUMNS,
    PAIR_COLUMNS,
    contenders,
    entries,
)
from clickloom.operators.joins import hide_partitioning, join_summary
from clickloom.operators.ordering import add_group_running_total, top_per_group
from clickloom.scratch import checkpoint, materialize
from clickloom.session import scoped_settings, pickle_module_by_value

pickle_module_by_value(contenders.__module__)

RELATED_PAGES = 5
BROAD_LINKS = 256

_MARK_BITS = 35
_WIDE_MARK_WORDS = 32
_PAGES_WITH_WIDE_MARKS = 100_000
_PAIRS_PER_PART = 500_000
_PAIRS_PER_TASK = 8_000_000
_SOURCES_PER_LIST = 128
_SIZED_PAIR = ["page_id", "size", "related_id", "related_size"]
_SMALLEST_FIRST = ["size", "page_id"]
_SIGNATURE = ["broad_hash", "second_hash"]
# Maps each page column to its alias on the partner side of a pair.
_AS_PARTNER = dict(
    zip(PAGE_COLUMNS, PAIR_COLUMNS[len(PAGE_COLUMNS) :]), left="related_left"
)
# A bit set in only one page's bitmap implies at least one broad source that the other page lacks.
_MOST_BROAD = """if((marks & related_marks) = 0, 0,
    least(broad - bit_count(marks & ~related_marks), related_broad - bit_count(related_marks & ~marks)))"""


def related_pages(
    graph: LinkGraph, count: int = RELATED_PAGES, broad_threshold: int = BROAD_LINKS
) -> DataFrame:
    """Return each page's top ``count`` matches, with ``place``, ``related_id``, ``shared_sources`` and ``similarity``.

    The similarity is the number of pages that link to both, divided by the number that link to either. Pairs without
    a shared source are omitted, and ties are broken by lowest ID. A source is broad if it links to more than
    ``broad_threshold`` pages; this affects only performance. Pass a materialized graph.
    """
    links = materialize(_enrich_links(graph, count, broad_threshold), "backlinks")
    broad_links = links.filter("is_broad")
    pairs = _generate_candidate_pairs(links, max(count, 1))
    if not broad_links.isEmpty():
        bitmaps = _build_wide_signatures(broad_links)
        can_qualify = _jaccard_similarity(F.expr("ordinary + most_broad")) >= F.col(
            "floor"
        )
        pairs = materialize(
            _add_broad_overlap_bound(pairs, bitmaps)
            .filter(can_qualify)
            .select(*PAIR_COUNT_COLUMNS, "most_broad"),
            "page-pairs",
        )
        needs_verification = F.expr("ordinary + most_broad > shared_sources")
        verified_pairs = _add_exact_overlap(
            pairs.filter(needs_verification), broad_links
        )
        verified_pairs = verified_pairs.union(
            pairs.filter(~needs_verification).select(*verified_pairs.columns)
        )
        pairs = materialize(_get_top_pairs(verified_pairs, count), "related-pages")
        if not broad_links.filter("broad > 1").isEmpty():
            broad_pairs = _add_exact_overlap(
                _find_broad_overlap_pairs(
                    broad_links.filter("broad > 1"), pairs, bitmaps, count
                ),
                broad_links,
            )
            all_pairs = pairs.select(*broad_pairs.columns).union(broad_pairs)
            pairs = all_pairs.groupBy(*_SIZED_PAIR).agg(
                F.max("shared_sources").alias("shared_sources")
            )
    return _get_top_pairs(pairs, count).select(
        "page_id", "place", "related_id", "shared_sources", "similarity"
    )


def _enrich_links(graph: LinkGraph, count: int, broad_threshold: int) -> DataFrame:
    """Add the source's out-degree (``fan``), its candidate count (``offers``) and target statistics to each link.

    The target statistics are its in-degree (``size``), the count (``broad``), bitmap (``marks``) and 128-bit hash of
    its broad sources, its number of salt buckets (``parts``) and its encoded ``entry``.
    """
    # A page's links all come from one input row, so a window partition is no larger than that row.
    out_degree = F.count("*").over(Window.partitionBy("src"))
    links = graph.edges.select(
        "src", F.col("dst").alias("page_id"), out_degree.alias("fan")
    )
    is_broad = F.col("fan") > broad_threshold
    source_columns = {
        "is_broad": is_broad,
        "offers": F.when(is_broad, count + 1).otherwise(F.col("fan")),
    }
    by_page = links.withColumns(source_columns).groupBy("page_id")
    page_stats = by_page.agg(
        F.count("*").alias("size"),
        F.count_if("is_broad").alias("broad"),
        F.expr(
            f"bit_or(if(is_broad, shiftleft(1L, int(pmod(xxhash64(src), {_MARK_BITS}))), 0)) AS marks"
        ),
        F.ceil(F.sum("offers") / _PAIRS_PER_PART).alias("parts"),
        *(
            F.bit_xor(F.when(F.col("is_broad"), F.xxhash64(F.lit(name), "src"))).alias(
                name
            )
            for name in _SIGNATURE
        ),
    )
    page_stats = page_stats.withColumn(
        "entry", F.arrow_udf(entries, "binary")(*PAGE_COLUMNS)
    )
    return join_summary(links, page_stats, ["page_id"]).withColumns(source_columns)


def _generate_candidate_pairs(links: DataFrame, count: int) -> DataFrame:
    """Return top-k candidate pairs, with the ``ordinary`` and total ``shared_sources`` that generated each."""
    pair_count = links.agg(F.zeroifnull(F.sum("offers"))).first()[0]
    cores = links.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        math.ceil(pair_count / _PAIRS_PER_TASK),
        min(cores, pair_count // _PAIRS_PER_PART),
    )
    broad_links = links.filter("is_broad")
    ordinary_links = links.filter("NOT is_broad").repartition(num_partitions, "src")
    list_aggs = [
        F.collect_list(F.struct("entry", "parts")).alias("pages"),
        F.listagg("entry").alias("whole"),
    ]
    low_degree_targets = (
        top_per_group(broad_links, ["src"], _SMALLEST_FIRST, count + 1)
        .groupBy("src")
        .agg(*list_aggs)
    )
    broad_lists = join_summary(broad_links, low_degree_targets, ["src"]).selectExpr(
        "entry", "parts", "0 AS ordinary", "pages", "whole"
    )
    # All targets of an ordinary source are candidates, so exploding its list yields the recipients without a join.
    ordinary_lists = (
        ordinary_links.groupBy("src")
        .agg(*list_aggs)
        .selectExpr("inline(pages)", "1 AS ordinary", "pages", "whole")
    )
    output_schema = ", ".join(
        [*(f"{name} long" for name in PAIR_COUNT_COLUMNS), "floor double"]
    )
    return (
        ordinary_lists.unionByName(broad_lists)
        .selectExpr(
            "entry",
            "ordinary",
            "parts",
            "explode(if(parts = 1, array(whole), pages.entry)) AS partners",
        )
        .selectExpr(
            "entry",
            "if(parts = 1, 0, pmod(xxhash64(partners), parts)) AS part",
            "ordinary",
            "partners",
        )
        .repartition(num_partitions, "entry", "part")
        .sortWithinPartitions("entry", "part")
        .mapInArrow(lambda batches: contenders(batches, count), output_schema)
    )


def _build_wide_signatures(broad_links: DataFrame) -> DataFrame:
    """Build wider bitmaps for pages with the most broad sources, whose ``marks`` saturate. Only tightens a bound."""
    with_bit = broad_links.filter("broad > 1").withColumn(
        "bit", F.expr(f"int(pmod(xxhash64(src), {64 * _WIDE_MARK_WORDS}))")
    )
    word_exprs = [
        f"bit_or(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0))"
        for word in range(_WIDE_MARK_WORDS)
    ]
    bitmaps = with_bit.groupBy("page_id", "broad").agg(
        F.array(*map(F.expr, word_exprs)).alias("words")
    )
    top_pages = bitmaps.orderBy(F.desc("broad"), "page_id").limit(
        _PAGES_WITH_WIDE_MARKS
    )
    collisions = "aggregate(words, broad, (others, word) -> others - bit_count(word)) AS collisions"
    return checkpoint(top_pages.selectExpr("page_id", "words", collisions))


def _add_broad_overlap_bound(pairs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``most_broad``, a bitmap-based upper bound on the number of broad sources that a pair shares."""
    left = bitmaps.toDF("page_id", "words", "collisions")
    right = bitmaps.toDF("related_id", "its_words", "its_collisions")
    shared_bits = " + ".join(
        f"bit_count(words[{word}] & its_words[{word}])"
        for word in range(_WIDE_MARK_WORDS)
    )
    bound_expr = f"least({_MOST_BROAD}, {shared_bits} + least(collisions, its_collisions)) AS most_broad"
    with_bitmaps = pairs.join(F.broadcast(left), "page_id", "left").join(
        F.broadcast(right), "related_id", "left"
    )
    return with_bitmaps.select(*pairs.columns, F.expr(bound_expr))


def _alias_as_partners(links: DataFrame) -> DataFrame:
    return links.select(
        "src",
        *(
            F.col(name).alias(alias)
            for name, alias in _AS_PARTNER.items()
            if name in links.columns
        ),
    )


def _pairs(links: DataFrame, partners: DataFrame, on: list[str]) -> DataFrame:
    return join_summary(links, _alias_as_partners(partners), on).filter(
        "page_id != related_id"
    )


def _jaccard_similarity(overlap: Column) -> Column:
    return overlap / (F.col("size") + F.col("related_size") - overlap)


def _get_top_pairs(pairs: DataFrame, count: int) -> DataFrame:
    scored = pairs.withColumn(
        "similarity", _jaccard_similarity(F.col("shared_sources"))
    )
    return top_per_group(
        scored, ["page_id"], [F.desc("similarity"), "related_id"], count
    )


def _add_similarity_thresholds(
    rows: DataFrame, top_pairs: DataFrame, count: int
) -> DataFrame:
    thresholds = top_pairs.filter(F.col("place") == count).selectExpr(
        "page_id", "similarity AS floor", "related_id AS floor_id"
    )
    return hide_partitioning(
        join_summary(rows, thresholds, ["page_id"], "left"), "page_id"
    )


def _beats_threshold(overlap: Column, id_column: str) -> Column:
    """Check whether a partner with this overlap would reach the top k. Pages with too few partners have no threshold."""
    score = _jaccard_similarity(overlap)
    threshold = F.col("floor")
    return (
        threshold.isNull()
        | (score > threshold)
        | ((score == threshold) & (F.col(id_column) <= F.col("floor_id")))
    )


def _add_exact_overlap(pairs: DataFrame, broad_links: DataFrame) -> DataFrame:
    """Compute ``shared_sources`` as ``ordinary`` plus shared broad sources, probing from the page that has fewer.

    Sources are shuffled as arrays, so most pairs remain a single row. A page with many sources has them hash-bucketed
    into several short arrays, which bounds the row size and spreads the page across tasks.
    """
    by_bucket = broad_links.groupBy(
        F.col("page_id").alias("owner"),
        _source_bucket(F.col("src")).alias("owner_list"),
    )
    buckets = hide_partitioning(
        by_bucket.agg(F.collect_list("src").alias("sources")), "owner"
    )
    on_smaller, on_larger = (
        f"owner = if({cond}, page_id, related_id)"
        for cond in ("has_fewer", "NOT has_fewer")
    )
    side_exprs = [
        "broad <= related_broad AS has_fewer",
        "greatest(broad, related_broad) AS broad",
    ]
    probes = pairs.selectExpr(*_SIZED_PAIR, "ordinary", *side_exprs).join(
        buckets, F.expr(on_smaller), "left"
    )
    probes = probes.withColumn(
        "list_no",
        F.explode_outer(F.array_distinct(F.transform("sources", _source_bucket))),
    )
    bucket_sources = F.filter(
        "sources", lambda source: _source_bucket(source) == F.col("list_no")
    )
    probes = probes.select(
        *_SIZED_PAIR, "ordinary", "has_fewer", "list_no", bucket_sources.alias("wanted")
    )
    joined = probes.join(
        buckets, F.expr(f"{on_larger} AND owner_list = list_no"), "left"
    )
    broad_overlap = F.zeroifnull(F.array_size(F.array_intersect("sources", "wanted")))
    return joined.groupBy(*_SIZED_PAIR).agg(
        (F.max("ordinary") + F.sum(broad_overlap)).alias("shared_sources")
    )


def _source_bucket(source: Column) -> Column:
    """Return a source's hash bucket. The number of buckets depends on the page's ``broad`` source count."""
    return F.pmod(F.xxhash64(source), F.expr(f"broad div {_SOURCES_PER_LIST} + 1"))


def _find_broad_overlap_pairs(
    broad_links: DataFrame, top_pairs: DataFrame, bitmaps: DataFrame, count: int
) -> DataFrame:
    """Find the pairs that could beat their page's threshold through two or more shared broad sources alone."""
    ranked = add_group_running_total(
        broad_links.withColumn("one", F.lit(1)), ["page_id"], ["fan", "src"], "one"
    )
    ranked = materialize(
        ranked.withColumn("left", F.expr("broad - so_far + 1")).filter("left > 1"),
        "broad-links",
    )
    pages = ranked.select(*_SIGNATURE, *_SMALLEST_FIRST).distinct()
    low_degree_pages = top_per_group(
        pages, _SIGNATURE, _SMALLEST_FIRST, count + 1
    ).select("page_id")
    partners = ranked.join(low_degree_pages, "page_id", "left_semi")
    block_keys = ["src", "related_size", "related_left"]
    blocks = (
        _alias_as_partners(partners)
        .groupBy(*block_keys)
        .agg(F.min("related_id").alias("lowest_id"))
    )
    max_overlap = F.least("left", "related_left")
    candidate_blocks = join_summary(
        _add_similarity_thresholds(ranked, top_pairs, count).repartition("src"),
        blocks,
        ["src"],
    )
    candidate_blocks = candidate_blocks.filter(
        _beats_threshold(max_overlap, "lowest_id")
    )
    pairs = _add_broad_overlap_bound(
        _pairs(candidate_blocks, partners.hint("shuffle_hash"), block_keys), bitmaps
    )
    max_overlap = F.least(max_overlap, "most_broad")
    pairs = pairs.filter(
        (max_overlap > 1) & _beats_threshold(max_overlap, "related_id")
    )
    # Candidate blocks far outnumber the links, so keep them partitioned by source and shuffle only the partners.
    with scoped_settings(
        broad_links.sparkSession,
        {"spark.sql.requireAllClusterKeysForCoPartition": "false"},
    ):
        return materialize(
            pairs.select(*PAIR_COLUMNS).distinct(), "broad-pairs"
        ).withColumn("ordinary", F.lit(0))
