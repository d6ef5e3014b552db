"""Splitting large nodes on pre-aggregated examples without rare categories produces the same decision tree."""

import pytest
from pyspark.sql import functions as F

from clickloom.operators.models import tree
from clickloom.operators.models.tree import TreeSettings, fit_tree
from tests.support import assert_rows

INPUTS = ["address", "age"]


@pytest.fixture(scope="module")
def visits(spark):
    """Return training data where age determines income, except for one rare address on each side of the split."""
    income_expr = (
        "if(id div 40 IN (3, 80), 'odd', if(id < 2000, 'low', 'high')) AS income"
    )
    return spark.range(4_000).selectExpr(
        "id", "string(id div 40) AS address", "int(id div 1000) AS age", income_expr
    )


def test_dominant_split_is_found_from_few_aggregated_rows(visits, monkeypatch):
    def spy_count_values(examples, features):
        row_counts.append(examples.count())
        return original_count_values(examples, features)

    row_counts = []
    original_count_values = tree._count_values
    monkeypatch.setattr(tree, "_count_values", spy_count_values)
    model = fit_tree(
        visits, INPUTS, "income", TreeSettings(max_depth=1, max_task_rows=3_000)
    )
    assert_rows(
        model.nodes.select("node", "row_count"), [(1, 4_000), (2, 2_000), (3, 2_000)]
    )
    # One row per age, plus one for each of the two addresses with an outlier income label.
    assert row_counts == [6]


def test_rare_category_is_selected_when_it_gives_best_split(visits):
    baseline_model, aggregated_model = (
        fit_tree(
            visits,
            INPUTS,
            "income",
            TreeSettings(max_task_rows=row_limit),
            F.col("id") % 2,
        )
        for row_limit in (4_000, 500)
    )
    assert_rows(aggregated_model.nodes, baseline_model.nodes.collect())
    assert {node.category for node in aggregated_model.nodes.collect()} == {
        None,
        "3",
        "80",
    }


def test_branch_assignment_uses_single_python_udf_operator(visits, monkeypatch):
    def spy_materialize(df, purpose):
        plans[purpose] = df._jdf.queryExecution().optimizedPlan().toString()
        return original_materialize(df, purpose)

    plans, original_materialize = {}, tree.materialize
    monkeypatch.setattr(tree, "materialize", spy_materialize)
    fit_tree(visits, INPUTS, "income")
    assert plans["tree"].count("ArrowEvalPython") == 1
