"""Train/test splits, feature encoding, the country lookup model and the decision tree."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from clickloom.jobs.training import load_tree, save_tree
from clickloom.operators import ordering
from clickloom.operators.models import evaluation, features, lookup, splits
from clickloom.operators.models.tree import TreeSettings, fit_tree
from clickloom.session import create_local_df
from tests import brute_force
from tests.support import assert_rows

# Two of these feature names match the tree's internal column names and must not collide with them.
INPUTS = ("node", "label", "age", "is_banned")
TREE_SETTINGS = TreeSettings(max_depth=6, min_leaf_rows=5)


@pytest.fixture(scope="module")
def people():
    rng = random.Random(7)
    rows = []
    for person_id in range(400):
        age = rng.choice([None, *range(18, 70)])
        town = rng.choice(["", "a", "A", "é", "a\0b", "a=b"])
        income = "high" if (age or 0) > 45 else "mid" if town == "é" else "low"
        income = (
            rng.choice(["", "low", "mid", "rare"]) if rng.random() < 0.15 else income
        )
        values = (
            person_id,
            f"ip{rng.randrange(40)}",
            town,
            age,
            rng.random() < 0.2,
            income,
        )
        rows.append(dict(zip(("id", *INPUTS, "income"), values)))
    return rows


def make_people_df(spark, people):
    schema = (
        "id long, node string, label string, age int, is_banned boolean, income string"
    )
    return create_local_df(spark, [list(row.values()) for row in people], schema)


@pytest.fixture(scope="module")
def model(spark, people):
    return fit_tree(make_people_df(spark, people), INPUTS, "income", TREE_SETTINGS)


def make_labelled_df(spark, class_sizes):
    labels = [label for label, size in class_sizes.items() for _ in range(size)]
    return create_local_df(spark, list(enumerate(labels)), "id long, label string")


def make_label_counts_df(spark, class_sizes):
    return create_local_df(spark, list(class_sizes.items()), "label string, count long")


def test_tree_chooses_optimal_split_at_every_node(model, people):
    brute_force.assert_optimal_splits(
        model.rules().drop("tree").collect(), people, INPUTS, "income", 6, 5
    )


def test_tree_is_independent_of_max_task_rows(spark, model, people):
    distributed_model = fit_tree(
        make_people_df(spark, people[::-1]),
        INPUTS,
        "income",
        replace(TREE_SETTINGS, max_task_rows=30),
    )
    assert_rows(distributed_model.nodes, model.nodes.collect())


def test_too_few_rows_to_split_produce_root_only_tree(spark, people):
    df = make_people_df(spark, people[:19])
    tree = fit_tree(df, INPUTS, "income")
    (root,) = tree.rules().collect()
    assert (root.node_path, root.feature_name, root.row_count) == ("T", None, 19)
    assert_rows(tree.predict(df, "guess").select("guess"), [(root.prediction,)] * 19)


def test_all_unique_categories_produce_root_only_tree(spark):
    df = spark.range(50).selectExpr(
        "string(id) AS address", "if(id < 30, 'low', 'high') AS income"
    )
    assert_rows(
        fit_tree(df, ["address"], "income").rules(),
        [(0, "T", None, None, 50, "low", 30)],
    )


@pytest.mark.parametrize("max_broadcast_nodes", [1_000, 0], ids=["broadcast", "joined"])
def test_loaded_tree_predictions_match_rules(
    spark, model, people, tmp_path, max_broadcast_nodes
):
    save_tree(model, str(tmp_path))
    loaded = replace(
        load_tree(spark, str(tmp_path)), max_broadcast_nodes=max_broadcast_nodes
    )
    rows = [*people, people[0] | {"id": -1, "node": "unseen", "label": "unseen"}]
    rules = model.rules().drop("tree").collect()
    expected = [(row["id"], brute_force.predict_from_rules(rules, row)) for row in rows]
    assert_rows(
        loaded.predict(make_people_df(spark, rows), "guess").select("id", "guess"),
        expected,
    )


def test_cross_validation_does_not_leak_held_out_group(spark):
    df = spark.range(200).selectExpr(
        "id", "string(id % 10) AS address", "string(id % 10) AS income"
    )
    predictions = evaluation.cross_validate_by_group(
        df, ["address"], "income", "address"
    ).collect()
    assert len(predictions) == 200
    assert all(
        row.predicted_income not in (None, row.actual_income) for row in predictions
    )


def test_stratified_split_preserves_class_proportions(spark):
    class_sizes = {"": 2, "a": 6, "b": 3, "c": 2, "d": 988}
    test_rows = (
        splits.random_split(make_labelled_df(spark, class_sizes), "label")
        .filter("is_test")
        .collect()
    )
    counts = Counter(row.label for row in test_rows)
    assert len(test_rows) == 201
    assert all(
        abs(counts[label] - size * 201 / 1001) < 1
        for label, size in class_sizes.items()
    )
    assert all(
        25 <= count <= 75
        for count in Counter(min(row.id // 250, 3) for row in test_rows).values()
    )


def test_split_is_unchanged_by_finer_buckets_and_sliced_histogram(spark, monkeypatch):
    df = spark.range(700).selectExpr("id", "nullif(string(id % 97), '3') AS label")
    expected = splits.random_split(df, "label").collect()
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 10)
    monkeypatch.setattr(splits, "_BUCKETS_PER_TASK", 100)
    assert_rows(splits.random_split(df, "label"), expected)
    assert sum(row.is_test for row in expected) == 140


def test_split_depends_on_seed_but_not_partitioning(spark):
    def get_test_ids(df, seed):
        return {
            row.id
            for row in splits.random_split(df, None, seed).filter("is_test").collect()
        }

    df = make_labelled_df(spark, {"a": 99, "b": 1})
    assert (
        get_test_ids(df, 42)
        == get_test_ids(df.repartition(5).sortWithinPartitions(F.desc("id")), 42)
        != get_test_ids(df, 1)
    )


@pytest.mark.parametrize(
    "sizes", [{"a": 2, "b": 2}, {"a": 9}], ids=["four rows", "one class"]
)
def test_rejects_too_few_rows_or_classes(spark, sizes):
    with pytest.raises(ValueError, match="at least 5 rows and 2 classes"):
        splits.check_trainable(make_label_counts_df(spark, sizes), ["label"])


def test_singleton_class_disables_stratification(spark):
    assert splits.check_trainable(
        make_label_counts_df(spark, {"a": 9, "b": 1}), ["label"]
    ) == {"label": False}
    assert splits.check_trainable(
        make_label_counts_df(spark, {"a": 3, "b": 2}), ["label"]
    ) == {"label": True}


def test_fitted_vocabulary_encodes_new_rows(spark):
    schema = "id long, town string, age int"
    train_df = create_local_df(spark, [(1, "b", 0), (2, "B", 0)], schema)
    feature_set = features.FeatureSet.of(train_df, ["town", "age"])
    test_df = create_local_df(spark, [(3, "b", None), (4, "unseen", 0)], schema)
    encoded_df = features.encode(
        test_df, feature_set, features.fit_vocabulary(train_df, feature_set)
    )
    assert_rows(encoded_df, [(3, "age", 0, -1.0), (3, "town=b", 2, 1.0)])


def test_lookup_breaks_ties_alphabetically_and_falls_back_to_majority_class(spark):
    lookup_model = lookup.fit_lookup(
        create_local_df(
            spark,
            [("a", "Peru"), ("a", "Chad"), ("b", "Peru")],
            "client_ip string, country string",
        )
    )
    test_df = create_local_df(spark, [("a",), ("",)], "client_ip string")
    assert_rows(
        lookup.predict_country(test_df, lookup_model),
        [("a", True, "Chad"), ("", False, "Peru")],
    )
