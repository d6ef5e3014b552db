"""Check that reach sketches are held and merged in bounded-size partitions, without sorting one sketch per edge."""

from clickloom.operators.graph import reach
from tests import brute_force
from tests.support import assert_rows, make_graph


def test_partitions_scale_with_edge_count_and_only_merged_sketches_are_sorted(
    spark, monkeypatch
):
    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    plans, original_checkpoint = [], reach.checkpoint
    monkeypatch.setattr(reach, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(reach, "_SKETCH_BYTES_PER_TASK", 10 * 2**10)
    pages = range(50)
    edges = [*((page, 0) for page in range(5, 45)), (0, 1), (1, 2), (2, 3), (3, 3)]
    reach_df = reach.approximate_reach(make_graph(spark, pages, edges))
    exact_reach = [
        sum(hops <= 3 for hops in brute_force.shortest_distances(page, edges).values())
        for page in pages
    ]
    assert_rows(reach_df, zip(pages, exact_reach))
    assert reach_df.rdd.getNumPartitions() == 10
    assert plans[0].count("Sort [") == 3 and "ObjectHashAggregate" not in plans[0]
