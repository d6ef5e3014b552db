"""Tests for the random projection forest and the resulting connected components. All vectors are synthetic."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.llm import vector_crowds
from clickloom.llm.embedding_dedup import (
    DedupSettings,
    deduplicate_embeddings,
    cluster_embeddings,
)
from clickloom.llm.projection_forest import (
    TreeSettings,
    partition_into_cells,
    iter_leaves,
)
from tests.llm import brute_force
from tests.llm.samples import CLASHING_NAMES, make_documents_df, with_clashing_columns
from tests.support import assert_rows

COLUMNS = "vec_id long, embedding array<double>"
RESULT_COLUMNS = ["vec_id", "component_id", "n_links"]


def units(rng, count, dim=32):
    vectors = rng.standard_normal((count, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    orthogonal = units(rng, *vectors.shape)
    orthogonal -= vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def make_cluster(rng, count, cosine):
    return rotate_vectors(rng, np.repeat(units(rng, 1), count, axis=0), cosine)


def assign_random_ids(rng, *vector_groups):
    vectors = np.vstack(vector_groups)
    return list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))


def test_spill_keeps_more_similar_pairs_in_same_leaf():
    def measure_recall(spill):
        matched_ids = set()
        for leaf in iter_leaves(vectors, TreeSettings(spill, leaf_vectors=64), rng):
            assert len(leaf) <= 64
            matched_ids |= set(leaf) & set(leaf - 1_000)
        return len(matched_ids) / 1_000

    rng = np.random.default_rng(0)
    originals = units(rng, 1_000)
    vectors = np.vstack([originals, rotate_vectors(rng, originals, 0.9)])
    assert measure_recall(0) < 0.55 < 0.6 < measure_recall(0.1) < measure_recall(0.3)


def test_assigns_every_vector_to_bounded_cell_when_half_are_parallel(spark):
    rng = np.random.default_rng(0)
    rows = assign_random_ids(
        rng, units(rng, 2_000), np.outer(np.arange(1, 2_001), np.ones(32))
    )
    points_df = make_documents_df(spark, rows, "point long, vector array<double>")
    points_df = points_df.withColumns(
        {
            "draw": F.xxhash64("point"),
            "node": F.lit(0).cast("long"),
            "size": F.lit(4_000.0),
        }
    )
    assignments = (
        partition_into_cells(points_df, 4_000, TreeSettings(cell_vectors=50), seed=0)
        .select("point", "node")
        .toArrow()
    )
    assert (
        len(assignments["point"].unique()) == 4_000
        and len(assignments) < 1.1**8 * 4_400
    )
    assert max(assignments["node"].value_counts().field("counts").to_pylist()) <= 75


def test_components_and_links_match_brute_force_for_clusters_chains_and_duplicates(
    spark,
):
    rng = np.random.default_rng(1)
    angles = np.arange(0, 3, 0.2)
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 30)])
    singletons = units(rng, 150)
    loose = make_cluster(rng, 120, 0.96)
    tight = make_cluster(rng, 150, 0.995)
    duplicates = [
        np.repeat(loose[:2], 20, axis=0),
        3 * singletons[:10],
        rotate_vectors(rng, singletons[5:40], 0.97),
    ]
    rows = assign_random_ids(
        rng,
        singletons,
        loose,
        tight,
        rotate_vectors(rng, tight[:15], 0.92),
        chain,
        *duplicates,
    )
    tree_settings = TreeSettings(leaf_vectors=64, cell_vectors=500)
    settings = DedupSettings(
        recall=1, shape=tree_settings, block_vectors=40, task_links=600
    )
    result = cluster_embeddings(make_documents_df(spark, rows, COLUMNS), settings)
    assert result.recall == 1 and result.trees >= 8
    assert_rows(
        result.components.select(*RESULT_COLUMNS), brute_force.cosine_classes(rows)
    )


def test_links_at_threshold_match_estimated_recall_without_false_positives_regardless_of_partitioning(
    spark,
):
    rng = np.random.default_rng(2)
    above = units(rng, 1_000)
    below = units(rng, 1_000)
    vectors = np.vstack(
        [
            above,
            rotate_vectors(rng, above, 0.900001),
            below,
            rotate_vectors(rng, below, 0.899999),
        ]
    )
    df = make_documents_df(spark, list(enumerate(vectors.tolist())), COLUMNS)
    settings = DedupSettings(
        recall=0.95, shape=TreeSettings(leaf_vectors=32, cell_vectors=500)
    )
    result = cluster_embeddings(df, settings)
    linked = result.components.filter("n_links > 0").select(*RESULT_COLUMNS).collect()
    assert all(
        vec_id < 2_000 and (component, links) == (vec_id % 1_000, 1)
        for vec_id, component, links in linked
    )
    assert result.recall >= 0.95 and len(linked) / 2_000 == pytest.approx(
        result.recall, abs=0.025
    )
    rerun_df = cluster_embeddings(
        df.orderBy(F.desc("vec_id")).repartition(5), settings
    ).components
    assert_rows(rerun_df.filter("n_links > 0").select(*RESULT_COLUMNS), linked)
    with pytest.warns(UserWarning, match="recall at the threshold is only"):
        cluster_embeddings(df, replace(settings, max_rounds=1))


def test_large_near_duplicate_cluster_avoids_pairwise_comparisons(spark, monkeypatch):
    def boundary_links_spy(members, threshold):
        boundary_counts.append(members.count())
        return original_boundary_links(members, threshold)

    rng = np.random.default_rng(3)
    boundary_counts = []
    original_boundary_links = vector_crowds._links_on_rims
    monkeypatch.setattr(vector_crowds, "_links_on_rims", boundary_links_spy)
    rows = list(
        enumerate(
            np.vstack([make_cluster(rng, 4_000, 0.99), units(rng, 8_000)]).tolist()
        )
    )
    components_df = cluster_embeddings(
        make_documents_df(spark, rows, COLUMNS)
    ).components.select(*RESULT_COLUMNS)
    assert_rows(
        components_df,
        [(i, 0, 3_999) if i < 4_000 else (i, i, 0) for i in range(12_000)],
    )
    assert boundary_counts == [0]


EDGE_CASE_ROWS = [
    (5, [1.0, 0.0, 0.0, 0.0], 4, 3),
    (4, [9.0, 3.0, 3.0, 1.0], 4, 3),
    (6, [1e300, 0.0, -0.0, 0.0], 4, 3),
    (None, [2.0**-1060, 0.0, 0.0, 0.0], 4, 3),
    (7, [1.0, 0.0, 0.0], 7, 1),
    (7, [1.0, 0.0, 0.0], 7, 1),
    (8, [1.0, 0.0, None, 0.0], 8, 0),
    (9, [1.0, 0.0, 0.0, math.nan], 9, 0),
    (10, [math.inf, 0.0, 0.0, 0.0], 10, 0),
    (11, [0.0] * 4, 11, 0),
    (12, [0.0] * 4, 12, 0),
    (13, None, 13, 0),
    (14, [], 14, 0),
    (None, [-2.0], None, 0),
    (15, [1.0] * 20_000, 15, 1),
    (16, [1.0] * 19_999 + [9.0], 15, 1),
]


def test_invalid_vectors_stay_unlinked_and_extreme_vectors_link_by_direction(spark):
    df = with_clashing_columns(
        make_documents_df(spark, [row[:2] for row in EDGE_CASE_ROWS], COLUMNS),
        "point",
        "vector_hash",
    )
    assert_rows(
        cluster_embeddings(df).components.select(*RESULT_COLUMNS),
        [(row[0], *row[2:]) for row in EDGE_CASE_ROWS],
    )
    deduplicated_df = deduplicate_embeddings(df).drop(
        "embedding", "point", "vector_hash"
    )
    assert_rows(
        deduplicated_df,
        [(vec_id, *CLASHING_NAMES) for vec_id in (4, *range(7, 16), None)],
    )
