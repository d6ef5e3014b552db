"""Iterations over a block-partitioned graph match matrix-vector products and do not shuffle individual edges."""

import weakref

import numpy as np
import pytest

from clickloom.operators.graph import flows
from clickloom.session import create_local_df


@pytest.mark.parametrize(
    "block_rows", [10_000, 500, 100], ids=["two blocks", "several", "some empty"]
)
def test_advance_matches_matrix_product_without_shuffling_tiles(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(flows, "MAX_BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(0)
    ids = [-(2**63), 2**63 - 1, *range(-2, 8)]
    matrix, (teleport, initial_ranks) = rng.random((12, 12)) * (
        rng.random((12, 12)) < 0.5
    ), rng.random((2, 12))
    edges = [
        (ids[src], ids[dst], float(matrix[dst, src]))
        for dst, src in zip(*matrix.nonzero())
    ]
    edges_df = create_local_df(
        spark, [*edges, (0, 99, 1.0), (99, 0, 1.0)], "src long, dst long, flow double"
    )
    pages_df = create_local_df(
        spark,
        list(zip(ids, teleport, initial_ranks)),
        "page_id long, jump double, rank double",
    )
    with flows.flows_over(edges_df, pages_df, size=1_200) as block_matrix:
        result_df = block_matrix.advance(
            pages_df.selectExpr("page_id", "rank", "0d AS floor"), 2
        )
        actual = {row.page_id: row[1:] for row in result_df.collect()}
    expected = np.column_stack(
        [
            teleport + matrix @ (teleport + matrix @ vector)
            for vector in (initial_ranks, 0 * initial_ranks)
        ]
    )
    assert len(actual) == len(ids) and np.array(
        [actual[page] for page in ids]
    ) == pytest.approx(expected, rel=1e-12)
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 3
    )


def test_advance_reads_compact_edge_chunks_without_sorting_them(spark):
    edges_df = spark.range(250_000).selectExpr(
        "id div 500 AS src", "id % 500 AS dst", "if(id % 37 = 0, 3, 1) AS flow"
    )
    pages_df = spark.range(500).selectExpr(
        "id AS page_id", "0.5d AS jump", "double(id) AS rank"
    )
    with flows.flows_over(edges_df, pages_df, size=250_500) as block_matrix:
        chunk_sizes = [
            len(value)
            for row in block_matrix.table.collect()
            for value in row
            if isinstance(value, bytes)
        ]
        result_df = block_matrix.advance(pages_df.drop("jump"), 1)
        actual = dict(result_df.collect())
    matrix = np.where(np.arange(250_000) % 37, 1, 3).reshape(500, 500)
    assert actual == dict(enumerate(0.5 + np.arange(500) @ matrix))
    assert sum(chunk_sizes) < 5 * 250_000 and max(chunk_sizes) <= 2**17
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Sort [") == 2
    )


def test_outgoing_edge_weights_are_normalized_to_outflow(spark):
    edges_df = create_local_df(
        spark,
        [(1, 2, 1), (1, 3, 2), (1, 99, 1), (2, 2, 5)],
        "src long, dst long, flow long",
    )
    pages_df = spark.range(1, 4).selectExpr("id AS page_id", "0d AS jump", "8d AS rank")
    with flows.flows_over(edges_df, pages_df, size=7, outflow=0.5) as block_matrix:
        assert dict(block_matrix.advance(pages_df.drop("jump"), 1).collect()) == {
            1: 0,
            2: 5,
            3: 2,
        }


def test_source_array_is_freed_after_chunking():
    sums = np.ones(50_000)
    array_ref = weakref.ref(sums)
    chunks = flows._chunk_arrays(0, 1, sums=sums)
    del sums
    assert len(chunks) == 4 and array_ref() is None
