"""Tests for phrase and proximity search on the positional index, and the benchmark decontamination that uses it."""

import random
from functools import partialmethod

import pytest

from clickloom.llm.decontamination import measure_contamination, drop_contaminated
from clickloom.llm.positional_index import PositionalIndex, build_index
from tests.llm import brute_force
from tests.llm.samples import (
    CLASHING_NAMES,
    make_documents_df,
    make_prose,
    with_clashing_columns,
)
from tests.support import assert_rows

ITEM = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK = [
    (10, ITEM),
    (9, "Short É item"),
    (9, "short É item"),
    (8, None),
    (7, "..."),
    (None, "nameless"),
]
BENCHMARK += [(6, make_prose(60_000, seed=1))]


@pytest.mark.parametrize("slop, block_bytes", [(0, 400), (1, 2**20), (4, 2**20)])
def test_search_matches_brute_force(spark, tmp_path, slop, block_bytes):
    rng = random.Random(slop)
    words = ["a", "A,", "b"] * 4 + ["c!", "c", "d"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(40)]
    phrases = [(str(i), rng.choices("abcd", k=rng.randint(1, 5))) for i in range(30)]
    phrases += [("unknown word", ["a", "z"])]
    edge_cases = [("none", None), ("empty", []), ("hole", ["a", None]), phrases[0]]
    index = build_index(
        make_documents_df(spark, list(enumerate(texts))),
        str(tmp_path / "index"),
        segment_bytes=300,
    )
    hits_df = index.search(
        make_documents_df(
            spark, phrases + edge_cases, "phrase_id string, terms array<string>"
        ),
        slop,
        block_bytes,
    )
    expected = [
        (doc_id, phrase_id, *span)
        for doc_id, text in enumerate(texts)
        for phrase_id, terms in phrases
        for span in brute_force.phrase_spans(text, terms, slop)
    ]
    assert_rows(hits_df.drop("text_hash"), expected)


def test_counts_hits_over_full_text_without_crossing_document_boundaries(
    spark, tmp_path
):
    words = ITEM.split()
    expected = [
        (
            1,
            make_prose(50_000) + " " + ITEM.upper().replace(" ", ", "),
            50_012,
            12,
            ["10"],
        ),
        (2, " ".join(words[:9]), 9, 0, []),
        (3, " ".join(words[9:]), 3, 0, []),
        (4, " ".join(words[1:11]) + " and a short É item", 15, 13, ["10", "9"]),
        (4, "short é item", 3, 0, []),
        (None, "Nameless", 1, 1, []),
        (None, "Nameless", 1, 1, []),
        (5, None, 0, 0, []),
    ]
    documents_df = with_clashing_columns(
        make_documents_df(spark, [row[:2] for row in expected])
        .coalesce(1)
        .sort("doc_id")
    )
    benchmark_df = with_clashing_columns(
        make_documents_df(spark, BENCHMARK, "item_id long, text string")
    )
    result_df = measure_contamination(
        build_index(documents_df, str(tmp_path / "index")), benchmark_df
    )
    assert_rows(
        result_df.drop("text_hash"), [(doc_id, *rest) for doc_id, _, *rest in expected]
    )
    clean_rows = [(*row[:2], *CLASHING_NAMES) for row in expected if not row[3]]
    assert_rows(drop_contaminated(documents_df, benchmark_df), clean_rows)
    assert drop_contaminated(documents_df, benchmark_df.limit(0)).count() == len(
        expected
    )
    assert (
        drop_contaminated(documents_df.filter("text IS NULL"), benchmark_df).count()
        == 1
    )


@pytest.fixture
def passes(monkeypatch):
    """Record the number of phrases searched and rows returned by each index scan."""

    def scan_spy(index, phrases, *args):
        hits_df = original_scan(index, phrases, *args)
        scan_counts.append((len(phrases.starts), hits_df.count()))
        return hits_df

    scan_counts = []
    original_scan = PositionalIndex._scan
    monkeypatch.setattr(PositionalIndex, "_scan", scan_spy)
    return scan_counts


def test_overlapping_hits_across_blocks_match_brute_force(
    spark, tmp_path, monkeypatch, passes
):
    monkeypatch.setattr(
        PositionalIndex, "cover", partialmethod(PositionalIndex.cover, block_bytes=100)
    )
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 60))) for _ in range(60)]
    items = [
        (i % 20, " ".join(rng.choices("abcde", k=rng.randint(3, 9)))) for i in range(25)
    ]
    index = build_index(
        make_documents_df(spark, list(enumerate(texts))),
        str(tmp_path / "index"),
        segment_bytes=500,
    )
    result_df = measure_contamination(
        index,
        make_documents_df(spark, items, "item_id long, text string"),
        window_words=4,
    )
    expected = [
        (doc_id, *brute_force.benchmark_overlap(text, items, width=4))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(result_df.drop("text_hash"), expected)
    assert len(passes) > 2


def test_shared_prefix_is_searched_once_and_million_word_benchmark_needs_one_scan(
    spark, tmp_path, passes
):
    prefix = make_prose(20) + " "
    documents_df = make_documents_df(
        spark, [(i, prefix + make_prose(10, -i)) for i in range(1_000, 2_000)]
    )
    items = [(i, prefix + make_prose(5_000, i)) for i in range(1, 201)]
    index = build_index(documents_df, str(tmp_path / "index"))
    result_df = measure_contamination(
        index, make_documents_df(spark, items, "item_id long, text string")
    )
    assert_rows(result_df.selectExpr("min(n_hit)", "min(size(items))"), [(20, 200)])
    ((num_phrases, num_rows),) = passes
    assert num_phrases <= 11 + 200 * 5_000 and num_rows == 1_000
