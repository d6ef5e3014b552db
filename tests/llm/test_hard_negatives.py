"""Tests for score bounds from segment summaries and the triplet mining that uses them. All vectors are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.llm.hard_negatives import (
    MiningSettings,
    SummaryIndex,
    build_summary_index,
    mine_for_queries,
    mine_hard_negatives,
)
from clickloom.llm.segment_bounds import Scorer, top_k_per_band, summarize
from tests.llm import brute_force
from tests.llm.samples import make_documents_df, with_clashing_columns
from tests.support import assert_rows

WIDTHS = (32, 8, 2)


def make_scorer(queries, rows):
    return Scorer(summarize(queries, WIDTHS), summarize(rows, WIDTHS), WIDTHS)


@pytest.fixture
def mine(spark, tmp_path):
    def index_and_mine(rows, is_anchor, settings=MiningSettings(), label_type="int"):
        df = make_documents_df(
            spark, rows, f"vec_id long, embedding array<double>, label {label_type}"
        )
        index = build_summary_index(
            with_clashing_columns(df, "codes", "bands"), str(tmp_path / "index")
        )
        return mine_hard_negatives(index, is_anchor, settings)

    return index_and_mine


@pytest.mark.parametrize(("length", "largest"), [(1, 9), (37, 200), (64, 2**27)])
def test_bounds_contain_every_score_and_tighten_at_each_level(length, largest):
    codes = np.random.default_rng(0).integers(-largest, largest, (60, length))
    codes[:5], codes[5:10] = largest - 1, -codes[10:15]
    scorer, (query, row) = make_scorer(codes, codes), np.indices((60, 60)).reshape(
        2, -1
    )
    scores, gaps = (codes @ codes.T).ravel(), []
    assert (scorer.exact(query, row) == scores).all()
    for level in range(len(WIDTHS)):
        lower, upper = scorer.bounds(level, query, row)
        assert (lower <= scores).all() and (scores <= upper).all()
        assert np.allclose(scorer.bounds(level, query[::97], row[::97])[1], upper[::97])
        gaps.append(np.mean(upper - lower))
    assert gaps == sorted(gaps, reverse=True)


@pytest.mark.parametrize("largest", [361, 363, 2**11, 2**23 - 1, 2**23 + 1, 2**26])
def test_scores_stay_exact_around_float_precision_limits(largest):
    codes = largest - np.random.default_rng(0).integers(0, 3, (70, 64))
    query, row = np.indices((70, 70)).reshape(2, -1)
    for step in (1, 67):
        assert (
            make_scorer(codes, codes).exact(query[::step], row[::step])
            == (codes @ codes.T).ravel()[::step]
        ).all()


@pytest.mark.parametrize("share", [0.0, 0.01, 0.1, 1.0])
def test_pruning_is_consistent_for_dense_and_sparse_pair_masks(share):
    rng = np.random.default_rng(0)
    codes = np.repeat(rng.integers(-60, 60, (500, 8)), 8, axis=1) + rng.integers(
        -30, 30, (500, 64)
    )
    scorer = make_scorer(codes, codes)
    pair_mask = rng.random((90, 300)) < share
    min_scores = rng.uniform(0, 6e4, 90)
    query, row = np.nonzero(pair_mask)
    lower, upper = zip(
        *(scorer.bounds(level, query + 10, row + 200) for level in range(len(WIDTHS)))
    )
    is_candidate = (np.min(upper, axis=0) >= min_scores[query]) & (
        np.max(lower, axis=0) <= min_scores[query] + 9e3
    )
    actual = scorer.survivors(
        slice(10, 100), slice(200, 600), pair_mask, min_scores, min_scores + 9e3
    )
    assert np.array_equal(actual, [query[is_candidate] + 10, row[is_candidate] + 200])


def test_bounds_prune_most_rows_before_exact_scoring(monkeypatch):
    rng = np.random.default_rng(0)
    codes = np.repeat(rng.integers(-60, 60, (4_000, 8)), 8, axis=1) + rng.integers(
        -8, 8, (4_000, 64)
    )
    scorer = make_scorer(codes[:200], codes)
    pair_counts = []
    original_exact = scorer.exact
    monkeypatch.setattr(
        scorer,
        "exact",
        lambda query, row: pair_counts.append(len(query)) or original_exact(query, row),
    )
    lower = np.full((200, 1), -(2**40))
    upper = np.full((200, 1), 2**40)
    hits = top_k_per_band(
        scorer,
        lower,
        upper,
        lambda queries, rows: np.ones((200, 4_000), bool)[queries, rows],
        3,
    )
    assert (
        hits.row.reshape(200, 3)
        == np.argsort(-codes[:200] @ codes.T, kind="stable")[:, :3]
    ).all()
    assert sum(pair_counts) < 0.03 * 200 * 4_000


def test_triplets_match_brute_force_across_blocks_with_skew_and_ties(mine):
    rng = np.random.default_rng(1)
    vectors = [
        *(rng.integers(-3, 4, (400, 11)) / 256).tolist(),
        *[[2 / 256] * 11] * 200,
    ]
    labels = rng.choice(4, 600, p=[0.7, 0.2, 0.095, 0.005]).tolist()
    rows = list(zip(rng.permutation(600).tolist(), vectors, labels))
    triplets_df = mine(
        rows, F.col("vec_id") % 3 == 0, MiningSettings(block_values=11 * 150)
    )
    assert_rows(
        triplets_df, brute_force.hard_negatives(rows, lambda vec_id: vec_id % 3 == 0)
    )


def test_score_band_bounds_are_inclusive(mine):
    scores = {1: 49, 2: 50, 3: 95, 4: 96}
    rows = [
        (0, [1 / 256], "a"),
        (9, [100 / 256], "a"),
        *((key, [score / 256], "b") for key, score in scores.items()),
    ]
    assert_rows(
        mine(rows, F.col("vec_id") == 0, label_type="string"),
        [(0, 9, 1, 3, 100, 95), (0, 9, 2, 2, 100, 50)],
    )


def test_invalid_rows_are_skipped_and_large_scores_stay_exact(mine):
    rows = [
        (0, [1.0, 1.0], 1),
        (0, [1.0, 1.0], 1),
        (1, [-1.0, -0.001], 1),
        (2, [0.0, 0.0], 1),
        (3, [0.0, 0.0], 2),
    ]
    rows += [
        (4, [0.7, 0.7], 2),
        (4, [0.6, 0.7], 3),
        (5, [0.9, 0.9], None),
        (None, [0.9, 0.9], 2),
        (6, None, 2),
    ]
    rows += [
        (7, [0.9, None], 2),
        (8, [0.9, float("nan")], 2),
        (9, [float("inf"), 0.9], 2),
        (10, [], 2),
    ]
    rows += [
        (20, [4e6 + 0.01], 1),
        (21, [4e6 - 0.01], 1),
        (22, [3e6 + 0.02], 2),
        (30, [0.5] * 20_000, 1),
    ]
    rows += [(31, [0.4] * 20_000, 1), (32, [0.3] * 20_000, 2)]
    expected = brute_force.hard_negatives(rows, lambda vec_id: True)
    assert {0, 2, 20, 30} <= {triplet[0] for triplet in expected}
    assert_rows(mine([*rows, (11, [1e300, 1e300], 1)], F.lit(True)), expected)


def test_external_queries_search_all_rows_of_reopened_index_but_not_each_other(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    schema = "vec_id long, embedding array<double>, label int"
    rows = list(
        zip(
            range(90),
            (rng.integers(-3, 6, (90, 7)) / 256).tolist(),
            rng.choice(3, 90).tolist(),
        )
    )
    queries = [
        *rows[:3],
        rows[0],
        (3, [5 / 256] * 7, 1),
        (4, [4 / 256] * 7, 2),
        (5, [0.5] * 7, 9),
        (6, [0.5], 1),
    ]
    queries += [(7, None, 1), (8, [0.5] * 7, None), (9, [float("nan")] * 7, 1)]
    expected = [
        (vec_id, *triplet[1:])
        for vec_id, *query in queries
        for triplet in brute_force.hard_negatives(
            [(-1, *query), *rows], lambda row_id: row_id == -1
        )
    ]
    assert any(anchor == positive for anchor, positive, *_ in expected)

    # Halving the vectors and doubling the scale gives the same codes only if queries are quantized at the index's scale.
    def make_halved_df(vectors):
        return make_documents_df(spark, vectors, schema).withColumn(
            "embedding", F.transform("embedding", lambda x: x / 2)
        )

    build_summary_index(
        make_halved_df(rows), f"{tmp_path}/index", scale=512, widths=(4, 1)
    )
    assert_rows(
        mine_for_queries(
            SummaryIndex.open(spark, f"{tmp_path}/index"), make_halved_df(queries)
        ),
        expected,
    )
    with pytest.raises(FileNotFoundError, match="no complete summary index"):
        SummaryIndex.open(spark, str(tmp_path))


def test_returns_no_triplets_without_anchors(mine):
    assert mine([(1, [1.0], 1), (2, [1.0], 1)], F.lit(False)).isEmpty()
