"""Model evaluation on held-out data.

Predictions are DataFrames with an ``actual_<target>`` and a ``predicted_<target>`` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.models.lookup import fit_lookup, predict_country
from clickloom.operators.models.splits import SEED, assign_group_folds
from clickloom.operators.models.tree import TreeSettings, fit_tree
from clickloom.scratch import checkpoint, materialize

CANDIDATE_DEPTHS = (2, 5, 10, 20)

_UNSEEN_CATEGORY = "\0unknown\0"


@dataclass(frozen=True)
class HoldoutResult:
    """The result of a holdout evaluation: the train/test ``split`` and the materialized test set ``predictions``."""

    target: str
    features: tuple[str, ...]
    split: DataFrame
    predictions: DataFrame

    def all_rows(self) -> DataFrame:
        """Return the union of the test predictions and the training rows, whose prediction is null."""
        train_rows = self.split.filter("NOT is_test").withColumnRenamed(
            self.target, f"actual_{self.target}"
        )
        return self.predictions.unionByName(train_rows, allowMissingColumns=True)


def evaluate_lookup_holdout(split: DataFrame) -> HoldoutResult:
    """Fit the country lookup on the training rows and predict on the ``is_test`` rows."""
    predictions = predict_country(
        split.filter("is_test"), fit_lookup(split.filter("NOT is_test"))
    )
    materialized = materialize(
        predictions.withColumnRenamed("country", "actual_country"), "predictions"
    )
    return HoldoutResult("country", ("client_ip",), split, materialized)


def evaluate_tree_holdout(
    split: DataFrame,
    features: Sequence[str],
    target: str,
    settings: TreeSettings = TreeSettings(),
) -> HoldoutResult:
    """Fit a decision tree on the training rows and predict on the ``is_test`` rows."""
    model = fit_tree(split.filter("NOT is_test"), features, target, settings)
    predictions = model.predict(split.filter("is_test"), f"predicted_{target}")
    materialized = materialize(
        predictions.withColumnRenamed(target, f"actual_{target}"), "predictions"
    )
    return HoldoutResult(target, tuple(features), split, materialized)


def cross_validate_by_group(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    group_col: str,
    num_folds: int = 5,
    seed: int = SEED,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return out-of-fold predictions from group k-fold cross-validation. All trees are trained in the same passes."""
    with_folds = assign_group_folds(rows, group_col, num_folds, seed)
    other_folds = F.explode(
        F.array_remove(F.lit(list(range(num_folds))), F.col("fold"))
    )
    model = fit_tree(
        with_folds.withColumn("trains_for", other_folds),
        features,
        target,
        settings,
        F.col("trains_for"),
    )
    return model.predict(
        with_folds, f"predicted_{target}", F.col("fold")
    ).withColumnRenamed(target, f"actual_{target}")


def search_depths(
    split: DataFrame,
    features: Sequence[str],
    target: str,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Compute test accuracy for each maximum depth from a single fit. ``is_best`` ties go to the lower depth."""
    train_rows = split.filter("NOT is_test")
    model = fit_tree(
        train_rows, features, target, replace(settings, max_depth=max(depths))
    )
    predictions = model.predict_at_depths(
        split.filter("is_test"), f"predicted_{target}", depths
    )
    scores = checkpoint(
        accuracy(
            predictions.withColumnRenamed(target, f"actual_{target}"),
            target,
            "max_depth",
        )
    )
    best_depth = scores.agg(
        F.min_by("max_depth", F.struct(-F.col("correct_rows"), "max_depth"))
    ).scalar()
    return scores.select(
        "max_depth",
        train_rows.agg(F.count("*")).scalar().alias("train_rows"),
        "test_rows",
        "accuracy",
        (F.col("max_depth") == best_depth).alias("is_best"),
    )


def compute_feature_importance(
    split: DataFrame,
    features: Sequence[str],
    target: str,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Rank a tree's features by training importance and measure the effect of ablating each on the test set.

    ``accuracy_drop`` is the test accuracy lost when the feature is masked: with null if numeric, or with an
    unseen category if categorical. High importance with no drop indicates overfitting.
    """
    model = fit_tree(split.filter("NOT is_test"), features, target, settings)
    mask_values = {
        name: _UNSEEN_CATEGORY if name in model.features.categorical else None
        for name in features
    }
    ablated_rows = (
        split.filter("is_test")
        .withColumn("hidden_input", F.explode(F.lit([*features, ""])))
        .withColumns(
            {
                name: F.when(
                    F.col("hidden_input") == name, mask_values[name]
                ).otherwise(F.col(name))
                for name in features
            }
        )
    )
    predictions = model.predict(ablated_rows, f"predicted_{target}").withColumnRenamed(
        target, f"actual_{target}"
    )
    scores = checkpoint(accuracy(predictions, target, "hidden_input"))
    accuracy_drop = scores.filter("hidden_input = ''").select(
        "accuracy"
    ).scalar() - F.col("accuracy")
    accuracy_drops = scores.select(
        F.col("hidden_input").alias("feature"), accuracy_drop.alias("accuracy_drop")
    )
    ranked = model.importances()
    return (
        ranked.join(accuracy_drops, "feature", "left")
        .select(*ranked.columns, "accuracy_drop")
        .orderBy("place")
    )


def accuracy(predictions: DataFrame, target: str, *by: str) -> DataFrame:
    """Compute ``test_rows``, ``correct_rows`` and ``accuracy``, overall or per group."""
    is_correct = F.col(f"actual_{target}").cast("string") == F.col(
        f"predicted_{target}"
    )
    return (
        predictions.groupBy(*by)
        .agg(
            F.count("*").alias("test_rows"),
            F.count_if(is_correct).alias("correct_rows"),
        )
        .withColumn("accuracy", F.try_divide("correct_rows", "test_rows"))
    )


def build_classification_report(holdout: HoldoutResult) -> DataFrame:
    """Compute per-class precision and recall on the test set, including classes that only occur in training."""
    actual = F.col(f"actual_{holdout.target}").cast("string")
    predicted = F.col(f"predicted_{holdout.target}")
    confusion_matrix = (
        holdout.all_rows()
        .groupBy(actual.alias("actual"), predicted.alias("predicted"))
        .agg(F.count_if("is_test").alias("rows"))
    )
    label_counts = confusion_matrix.selectExpr(
        "stack(2, actual, rows, 0L, if(actual = predicted, rows, 0L), predicted, 0L, rows, 0L)"
        " AS (label, actual_rows, predicted_rows, correct_rows)"
    )
    return (
        label_counts.filter("label IS NOT NULL")
        .groupBy(F.col("label").alias(holdout.target))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("actual_rows", "predicted_rows", "correct_rows")
            )
        )
        .withColumn("class_precision", F.try_divide("correct_rows", "predicted_rows"))
        .withColumn("class_recall", F.try_divide("correct_rows", "actual_rows"))
    )
