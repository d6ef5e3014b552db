"""Jobs that train the visitor models and publish their results."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.models.evaluation import (
    HoldoutResult,
    accuracy,
    evaluate_lookup_holdout,
    evaluate_tree_holdout,
)
from clickloom.operators.models.features import (
    INCOME_FEATURES,
    MISSING_NUMBER,
    FeatureSet,
)
from clickloom.operators.models.splits import SEED, check_trainable, random_split
from clickloom.operators.models.tree_model import NODE_SCHEMA, TreeModel
from clickloom.operators.normalize import count_training_rows, build_training_rows
from clickloom.session import create_local_df, run_concurrently
from clickloom.sources import files
from clickloom.sources.exports import write_csv
from clickloom.sources.versioned import new_version, require_version

_SCORE_COLUMNS = (
    "model string, total_rows long, test_rows long, correct_rows long, accuracy double"
)


def evaluate_country_lookup(
    facts: DataFrame, addresses: DataFrame, seed: int = SEED
) -> HoldoutResult:
    """Fit and evaluate the IP-to-country lookup on a random 80/20 train/test split."""
    return _evaluate_lookup(
        build_training_rows(facts, addresses),
        check_targets(facts, addresses, "country"),
        seed,
    )


def evaluate_tree(
    facts: DataFrame,
    addresses: DataFrame,
    features: Sequence[str] = INCOME_FEATURES,
    target: str = "income",
    seed: int = SEED,
) -> HoldoutResult:
    """Fit and evaluate a decision tree on a random 80/20 train/test split."""
    return _evaluate_tree(
        build_training_rows(facts, addresses),
        features,
        target,
        check_targets(facts, addresses, target),
        seed,
    )


def check_targets(
    facts: DataFrame, addresses: DataFrame, *targets: str
) -> dict[str, bool]:
    """Return whether each target can be stratified. Raise ValueError if any has too few rows or classes."""
    return check_trainable(count_training_rows(facts, addresses, *targets), targets)


def train_visitor_models(
    facts: DataFrame, addresses: DataFrame, output_path: str, seed: int = SEED
) -> DataFrame:
    """Fit and evaluate the country lookup and the income tree on separate splits, then publish the results.

    Raises ValueError before any training if either target has too few rows or classes.
    """
    rows = build_training_rows(facts, addresses)
    can_stratify = check_targets(facts, addresses, "country", "income")
    trials = run_concurrently(
        rows.sparkSession,
        partial(_evaluate_lookup, rows, can_stratify, seed),
        partial(_evaluate_tree, rows, INCOME_FEATURES, "income", can_stratify, seed),
    )
    return publish_evaluations(trials, output_path)


def _evaluate_lookup(
    rows: DataFrame, can_stratify: Mapping[str, bool], seed: int
) -> HoldoutResult:
    stratify_by = "country" if can_stratify["country"] else None
    return evaluate_lookup_holdout(
        random_split(rows.select("id", "client_ip", "country"), stratify_by, seed)
    )


def _evaluate_tree(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    can_stratify: Mapping[str, bool],
    seed: int,
) -> HoldoutResult:
    stratify_by = target if can_stratify[target] else None
    return evaluate_tree_holdout(
        random_split(rows.select("id", *features, target), stratify_by, seed),
        features,
        target,
    )


def publish_evaluations(trials: Sequence[HoldoutResult], output_path: str) -> DataFrame:
    """Replace the published results with a ``<target>_predictions`` CSV per trial and a single ``metrics.txt``.

    Prints the metrics and returns them with one row per model.
    """
    spark = trials[0].split.sparkSession
    with new_version(spark, output_path) as folder:
        scores = run_concurrently(
            spark, *(partial(_export_predictions, trial, folder) for trial in trials)
        )
        metrics = "".join(
            f"{model}_model_accuracy={score:.4f}\n{model}_model_rows={total}\n"
            for model, total, *_, score in scores
        )
        files.create_text(spark, f"{folder}/metrics.txt", metrics)
    print(metrics, end="")
    return create_local_df(spark, scores, _SCORE_COLUMNS)


def _export_predictions(trial: HoldoutResult, folder: str) -> tuple:
    """Write a trial's predictions and return its scores. Missing features are imputed to match the model's input."""
    predictions = trial.predictions.select(
        *trial.features, f"actual_{trial.target}", f"predicted_{trial.target}"
    )
    write_csv(
        predictions.fillna(MISSING_NUMBER, list(trial.features)),
        f"{folder}/{trial.target}_predictions",
    )
    return (
        trial.target,
        trial.split.count(),
        *accuracy(predictions, trial.target).first(),
    )


def print_fold_accuracy(predictions: DataFrame, target: str) -> None:
    """Print the per-fold and overall accuracy of cross-validated predictions."""
    folds = sorted(accuracy(predictions, target, "fold").collect())
    for fold in folds:
        print(f"fold_{fold.fold}_accuracy={fold.accuracy:.4f}")
    overall_accuracy = sum(fold.correct_rows for fold in folds) / sum(
        fold.test_rows for fold in folds
    )
    print(f"overall_accuracy={overall_accuracy:.4f}")


def save_tree(model: TreeModel, root: str) -> None:
    """Save a tree model, including its feature names and the split value of each node."""
    spark = model.nodes.sparkSession
    with new_version(spark, root) as folder:
        model.nodes.write.parquet(f"{folder}/nodes")
        files.create_text(
            spark, f"{folder}/features.json", json.dumps(asdict(model.features))
        )


def load_tree(spark: SparkSession, root: str) -> TreeModel:
    """Load the latest model saved to ``root`` by :func:`save_tree`."""
    folder = require_version(spark, root)
    columns = json.loads(files.read_text(spark, f"{folder}/features.json"))
    features = FeatureSet(tuple(columns["numeric"]), tuple(columns["categorical"]))
    return TreeModel(
        features, spark.read.schema(NODE_SCHEMA).parquet(f"{folder}/nodes")
    )
