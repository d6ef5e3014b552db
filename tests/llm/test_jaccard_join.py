"""Tests for the LSH forest and the exact Jaccard similarity join."""

import random

import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm import jaccard_join
from clickloom.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_clusters,
)
from clickloom.llm.lsh_forest import (
    depth_for_recall,
    minhash_labels,
    common_prefix_length,
)
from clickloom.llm.shingles import jaccard_matrix, shingle_sets
from clickloom.llm.tiles import verify_tiles
from tests.llm import brute_force
from tests.llm.samples import (
    CLASHING_NAMES,
    make_documents_df,
    make_prose,
    with_clashing_columns,
)
from tests.support import assert_rows


def mutate_text(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_clusters_and_links_match_brute_force_when_groups_span_many_blocks(spark):
    rng = random.Random(0)
    words = make_prose(1000, seed=1).split()
    near_duplicates = [
        mutate_text(make_prose(120), rng.randint(0, 3), rng) for _ in range(150)
    ]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 600, 10)]
    shared_prefix_texts = [
        make_prose(60, seed=2) + " " + make_prose(rng.randint(3, 25), seed)
        for seed in range(10, 70)
    ]
    threshold_texts = [" ".join(words[800 : 800 + length]) for length in (54, 44, 35)]
    long_texts = [
        make_prose(30_000, seed=3),
        mutate_text(make_prose(30_000, seed=3), 100, rng),
    ]
    texts = [
        *near_duplicates,
        *chain,
        *shared_prefix_texts,
        *threshold_texts,
        *long_texts,
    ]
    texts += ["a b", "A\tB", "a\0b", "a", "", "", None]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, near_duplicates[0]),
        (None, "no id"),
        (0, "a"),
        (0, "a"),
        (-(2**63), chain[-1]),
    ]
    settings = JoinSettings(block_sets=20, block_bytes=100_000, task_links=100)
    clusters_df = jaccard_clusters(make_documents_df(spark, rows), settings)
    assert_rows(
        clusters_df.select("doc_id", "class_id", "n_links"),
        brute_force.jaccard_classes(rows),
    )


def test_near_duplicates_and_shared_passages_avoid_pairwise_comparisons(
    spark, monkeypatch
):
    def verify_tiles_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return verify_tiles(candidates_df, *args)

    rng, candidate_counts = random.Random(0), []
    monkeypatch.setattr(jaccard_join, "verify_tiles", verify_tiles_spy)
    texts = [mutate_text(make_prose(150), 1, rng) for _ in range(3_000)]
    texts += [
        make_prose(100, seed=1) + " " + make_prose(30, seed) for seed in range(2, 3_002)
    ]
    clusters_df = jaccard_clusters(make_documents_df(spark, list(enumerate(texts))))
    expected = [(doc_id, 0, 2_999) for doc_id in range(3_000)] + [
        (doc_id, doc_id, 0) for doc_id in range(3_000, 6_000)
    ]
    assert_rows(clusters_df.select("doc_id", "class_id", "n_links"), expected)
    assert candidate_counts[0] < 100


def test_deduplication_near_threshold_scales_linearly_and_matches_brute_force(
    spark, monkeypatch
):
    def verify_tiles_spy(candidates_df, *args):
        candidate_counts[-1] += candidates_df.count()
        return verify_tiles(candidates_df, *args)

    rng, candidate_counts = random.Random(0), []
    monkeypatch.setattr(jaccard_join, "verify_tiles", verify_tiles_spy)
    for count in (200, 800):
        rows = list(
            enumerate(
                mutate_text(make_prose(150), num_edits, rng)
                for num_edits in [2] * count + [3, 3, 4, 5, 9]
            )
        )
        candidate_counts.append(0)
        deduplicated_df = drop_near_duplicates(
            make_documents_df(spark, rows), JoinSettings(block_sets=50)
        )
        assert_rows(
            deduplicated_df.select("doc_id"),
            {row[1:2] for row in brute_force.jaccard_classes(rows)},
        )
    assert candidate_counts[1] < 5 * candidate_counts[0]


def test_keeps_one_row_per_cluster(spark):
    text = make_prose(100)
    other = make_prose(100, seed=1)
    rows = [
        (2, text),
        (1, text + " more"),
        (1, text + " more"),
        (1, other),
        (None, other),
        (3, None),
        (4, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    assert_rows(
        deduplicated_df,
        [(*row, *CLASHING_NAMES) for row in (rows[1], rows[3], rows[5], rows[6])],
    )


def test_similarities_are_exact_for_common_and_rare_shingles():
    rng = random.Random(0)
    texts = [
        mutate_text(make_prose(30) + " " + make_prose(30, seed=i % 40), i % 5, rng)
        for i in range(120)
    ]
    sets = shingle_sets(pa.array(texts), 5)
    reference = [brute_force.shingles(text) for text in texts]
    expected = [
        [len(left & right) / len(left | right) for right in reference[50:]]
        for left in reference[:50]
    ]
    assert jaccard_matrix(sets[:50], sets[50:]).tolist() == expected


@pytest.mark.parametrize("size", [5, 500])
def test_prefix_collision_rate_matches_recall_bound_assumption(size):
    shingles = np.random.default_rng(0).integers(
        2**64, size=(300, size), dtype=np.uint64
    )
    full, subset = (
        minhash_labels(list(sets), trees=32, seed=0)
        for sets in (shingles, shingles[:, : size * 4 // 5])
    )
    for depth in range(1, 9):
        assert np.mean(common_prefix_length(full, subset) >= depth) == pytest.approx(
            0.8**depth, abs=0.02
        )


def test_prefix_depth_is_reduced_until_theoretical_and_measured_recall_meet_target():
    no_probes = np.array([])
    assert [
        depth_for_recall(target, 0.8, 32, no_probes) for target in (0.99, 0.999, 0.9999)
    ] == [8, 7, 6]
    assert depth_for_recall(0.99, 0.8, 32, np.array([8] * 98 + [4, 3])) == 4
    with pytest.raises(ValueError, match="too few"):
        depth_for_recall(0.9999, 0.1, 2, no_probes)
