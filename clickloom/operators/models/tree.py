"""Exact Gini decision trees over high-cardinality categorical columns.

IP addresses and file names produce millions of one-hot features. MLlib's trees convert every row to a
dense array of all features, so using them would require dropping most categories. This module finds splits
by grouping on the observed values, so every value remains a split candidate.

Large nodes are split level by level with distributed aggregations. Once a node fits in a single
task, its subtree is grown locally (the PLANET approach; Panda et al., 2009).

The gain from splitting off ``m`` rows is less than ``2 * m``, so a rare category is seldom the best split of a large
node. The top levels therefore use *collapsed* examples: rare categories become null and duplicates become weighted
rows. If the best gain cannot rule out a rare category, the node is split again and grown from its original examples.

A split is scored from three sums over the classes on one of its sides. With ``c`` rows of a class on
that side and ``t`` in the whole node, they are ``sum(c)``, ``sum(c * c)`` and ``sum(c * t)``. Classes that
are absent from that side contribute nothing, so the method also scales to any number of classes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.text import or_blank
from clickloom.operators.joins import broadcast_if_small, build_key_set
from clickloom.operators.models import subtree
from clickloom.operators.models.features import FeatureSet
from clickloom.operators.models.subtree import grow_subtree
from clickloom.operators.models.tree_model import (
    NODE_KEY,
    NODE_SCHEMA,
    TreeModel,
    root_columns,
    child_node,
    input_names,
)
from clickloom.scratch import checkpoint, materialize
from clickloom.session import create_local_df, pickle_module_by_value

pickle_module_by_value(subtree.__name__)

_LEVELS_PER_CHECKPOINT = 3
_ROWS_WORTH_A_TASK = 100_000
# A category is rare if it occurs in at most this many rows of its tree.
_RARE_ROWS = 128


@dataclass(frozen=True)
class TreeSettings:
    """Tree hyperparameters and the per-task row limit. ``max_task_rows`` never affects the fitted tree."""

    max_depth: int = 20
    min_leaf_rows: int = 10
    max_task_rows: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.max_depth <= 61 or self.min_leaf_rows < 1:
            raise ValueError(
                "max_depth must be between 0 and 61, and min_leaf_rows at least 1."
            )


def fit_tree(
    rows: DataFrame,
    columns: Sequence[str],
    target: str,
    settings: TreeSettings = TreeSettings(),
    tree: Column | None = None,
) -> TreeModel:
    """Fit a greedy decision tree, breaking ties by lowest feature index and then by smallest value.

    If ``tree`` is given as an integer column, one tree is fitted per value, sharing the same passes over the data.
    """
    features = FeatureSet.of(rows, columns)
    label = or_blank(F.col(target).cast("string")).alias("label")
    examples = rows.select(label, *root_columns(features, tree)).persist()
    try:
        top = _grow_top_levels(examples, features, settings)
        top_nodes = _to_nodes_df(rows.sparkSession, top)
        subtree_nodes = _grow_subtrees(
            TreeModel(features, top_nodes).descend(examples), top, features, settings
        )
        return TreeModel(
            features, materialize(top_nodes.unionByName(subtree_nodes), "tree")
        )
    finally:
        examples.unpersist()


def _to_nodes_df(spark: SparkSession, top: list[Row]) -> DataFrame:
    return create_local_df(
        spark, [node[: len(NODE_SCHEMA)] for node in top], NODE_SCHEMA.toDDL()
    )


def _grow_top_levels(
    examples: DataFrame, features: FeatureSet, settings: TreeSettings
) -> list[Row]:
    """Split the roots, then every node that is too large for a single task, level by level.

    Collects one row per such node to the driver: at most ``2 ** depth`` per level and tree, regardless of
    data size. Only the examples in oversized nodes are carried to the next level.
    """
    class_counts = examples.groupBy("tree", "label").count()
    class_count, example_count = class_counts.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    # Lower the limit for mid-sized data to maintain parallelism.
    max_task_rows = min(
        settings.max_task_rows, max(_ROWS_WORTH_A_TASK, example_count // 4)
    )
    rare_threshold = (
        _RARE_ROWS if features.categorical and example_count > max_task_rows else 0
    )
    top, active_df, node_count, restored_keys = (
        [],
        _collapse_rare_categories(examples, features, rare_threshold),
        1,
        set(),
    )
    for depth in count(1):
        level_nodes = _split_nodes(
            active_df, node_count * class_count, features, settings
        ).collect()
        if nodes_to_resplit := [
            node
            for node in level_nodes
            if node[:2] not in restored_keys
            and _may_split_on_rare_category(node, rare_threshold, settings)
        ]:
            restored_df = _collapse_rare_categories(
                materialize(
                    _route_to_nodes(examples, nodes_to_resplit, top, features),
                    "examples",
                ),
                features,
                0,
            )
            restored_keys |= {node[:2] for node in nodes_to_resplit}
            level_nodes = [node for node in level_nodes if node not in nodes_to_resplit]
            level_nodes += _split_nodes(
                restored_df, node_count * class_count, features, settings
            ).collect()
            resplit_keys = broadcast_if_small(
                _to_nodes_df(examples.sparkSession, nodes_to_resplit).select(*NODE_KEY),
                len(nodes_to_resplit),
            )
            active_df = active_df.join(resplit_keys, NODE_KEY, "left_anti").unionByName(
                restored_df
            )
        restored_keys = {
            (tree, 2 * node + side) for tree, node in restored_keys for side in (0, 1)
        }
        top += level_nodes
        parents = [
            node
            for node in level_nodes
            if node.child_rows and max(node.child_rows) > max_task_rows
        ]
        if not parents:
            return top
        active_df = _route_to_large_children(
            active_df, parents, features, max_task_rows
        )
        node_count = 2 * len(parents)
        if depth % _LEVELS_PER_CHECKPOINT == 0:
            active_df = checkpoint(active_df)


def _collapse_rare_categories(
    examples: DataFrame, features: FeatureSet, rare_threshold: int
) -> DataFrame:
    """Replace rare categories with null and aggregate duplicate examples into rows with a ``weight``.

    A category is rare if it occurs at most ``rare_threshold`` times in every node. A threshold of 0 only adds unit
    weights. Categories are counted by hash; a collision can only retain a rare category, which is harmless.
    """
    if not rare_threshold:
        return examples.withColumn("weight", F.lit(1))
    hashes = {
        name: F.xxhash64(F.lit(name), name)
        for name in input_names(features)[len(features.numeric) :]
    }
    hashes_df = examples.select(
        *NODE_KEY, F.explode(F.array(*hashes.values())).alias("common")
    )
    frequent_hashes = build_key_set(
        hashes_df.groupBy(*hashes_df.columns)
        .count()
        .filter(F.col("count") > rare_threshold),
        "common",
    )
    for name, hash_col in hashes.items():
        joined_df = examples.join(frequent_hashes, hash_col == F.col("common"), "left")
        examples = joined_df.withColumn(
            name, F.expr(f"nvl2(common, {name}, NULL)")
        ).drop("common")
    return materialize(
        examples.groupBy(*examples.columns).agg(F.count("*").alias("weight")),
        "examples",
    )


def _may_split_on_rare_category(
    node: Row, rare_threshold: int, settings: TreeSettings
) -> bool:
    """Return whether a category with at most ``rare_threshold`` rows could match or beat the node's best split."""
    may_split = (
        not node.node >> settings.max_depth and node.correct_rows < node.row_count
    )
    return (
        may_split
        and rare_threshold >= settings.min_leaf_rows
        and (node.gain or 0) <= 2 * rare_threshold + 1
    )


def _route_to_nodes(
    examples: DataFrame, nodes: list[Row], top: list[Row], features: FeatureSet
) -> DataFrame:
    """Route examples from the roots through the ``top`` splits, keeping those that reach ``nodes`` (all one level)."""
    splits = {node[:2]: node for node in top}
    input_cols = input_names(features)

    def build_path_predicates(tree: int, node: int) -> Iterator[Column]:
        yield F.col("tree") == tree
        for height in reversed(range(node.bit_length() - 1)):
            split = splits[tree, node >> (height + 1)]
            value = F.col(input_cols[split.feature])
            goes_right = (
                value > split.threshold
                if split.category is None
                else value == split.category
            )
            yield goes_right if node >> height & 1 else ~goes_right

    target_node = F.coalesce(
        *(
            F.when(
                reduce(and_, build_path_predicates(node.tree, node.node)), node.node
            ).cast("long")
            for node in nodes
        )
    )
    return examples.withColumn("node", target_node).filter("node IS NOT NULL")


def _route_to_large_children(
    examples: DataFrame, parents: list[Row], features: FeatureSet, max_task_rows: int
) -> DataFrame:
    """Route the parents' examples to their child nodes, keeping only children that exceed ``max_task_rows``."""
    splits = create_local_df(
        examples.sparkSession,
        [
            (
                node.tree,
                node.node,
                node.feature,
                node.category,
                node.threshold,
                node.child_rows,
            )
            for node in parents
        ],
        "tree int, node long, feature int, category string, threshold double, child_rows array<long>",
    )
    return (
        examples.join(broadcast_if_small(splits, len(parents)), NODE_KEY)
        .withColumn("node", child_node(features))
        .filter(f"child_rows[int(node & 1)] > {max_task_rows:d}")
        .select(*examples.columns)
    )


def _split_nodes(
    examples: DataFrame,
    max_node_class_pairs: int,
    features: FeatureSet,
    settings: TreeSettings,
) -> DataFrame:
    """Return one row per node in the examples, with its best valid split and that split's ``child_rows``."""
    value_counts = checkpoint(_count_values(examples, features))
    class_totals = _compute_class_totals(value_counts, len(features.columns))
    counts_with_totals = value_counts.join(
        broadcast_if_small(class_totals, max_node_class_pairs),
        [*NODE_KEY, "label"],
        "left",
    )
    is_valid = f"""
        node < {2**settings.max_depth} AND correct_rows < row_count AND (category IS NOT NULL OR next_number > number)
        AND least(side_rows, row_count - side_rows) >= {settings.min_leaf_rows:d}"""
    gain = """
        squares / side_rows + (node_squares - 2 * products + squares) / (row_count - side_rows)
        - node_squares / row_count"""
    split = """struct(
        feature, category, (number + next_number) / 2 AS threshold, gain,
        array(left_rows, row_count - left_rows) AS child_rows)"""
    sort_key = "if(gain IS NULL, NULL, struct(-gain, feature, category, number))"
    summary_cols = [*NODE_KEY, "row_count", "prediction", "correct_rows"]
    # Union in the class totals so that nodes with no split candidates still get a row.
    return (
        _aggregate_split_stats(counts_with_totals, settings.min_leaf_rows)
        .selectExpr(
            "*",
            f"if({is_valid}, {gain}, NULL) AS gain",
            "if(category IS NULL, side_rows, row_count - side_rows) AS left_rows",
        )
        .unionByName(class_totals.select(*summary_cols), allowMissingColumns=True)
        .groupBy(*summary_cols)
        .agg(F.expr(f"min_by({split}, {sort_key}) AS split"))
        .select(*summary_cols, "split.*")
    )


def _count_values(examples: DataFrame, features: FeatureSet) -> DataFrame:
    """Count ``rows`` per node, feature, value and class. This is the only pass over the examples per level."""
    stack_args = [
        (
            f"{index}, string(NULL), {name}"
            if index < len(features.numeric)
            else f"{index}, {name}, double(NULL)"
        )
        for index, name in enumerate(input_names(features))
    ]
    unpivot_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, category, number)"
    unpivoted_df = examples.selectExpr(*NODE_KEY, "label", unpivot_expr, "weight")
    return unpivoted_df.groupBy(*unpivoted_df.columns[:-1]).agg(
        F.sum("weight").alias("rows")
    )


def _compute_class_totals(value_counts: DataFrame, feature_count: int) -> DataFrame:
    """Compute ``class_rows`` per node and class, along with the node's summary and sum of squared class counts."""
    node_window = "OVER (PARTITION BY tree, node)"
    return (
        value_counts.groupBy(*NODE_KEY, "label")
        .agg(F.expr(f"sum(rows) div {feature_count} AS class_rows"))
        .selectExpr(
            "*",
            f"sum(class_rows) {node_window} AS row_count",
            f"min_by(label, struct(-class_rows, label)) {node_window} AS prediction",
            f"max(class_rows) {node_window} AS correct_rows",
            f"sum(double(class_rows) * class_rows) {node_window} AS node_squares",
        )
    )


def _aggregate_split_stats(value_counts: DataFrame, min_leaf_rows: int) -> DataFrame:
    """Compute the three scoring sums for one side of each candidate split.

    That side is either a single category or all numeric values up to the candidate. Categories are summed across
    classes, and the many that fall below ``min_leaf_rows`` are dropped early. Numeric values then use running sums,
    which leave a category's single row unchanged. The windows run over aggregated counts, not raw examples.
    """
    partition_cols = [*NODE_KEY, "feature", "category"]
    summary_cols = ["row_count", "prediction", "correct_rows", "node_squares"]
    value_window = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY number)"
    class_window = (
        f"OVER (PARTITION BY {', '.join(partition_cols)}, label ORDER BY number)"
    )
    return (
        value_counts.repartition(*partition_cols)
        .groupBy(
            *partition_cols,
            *summary_cols,
            "number",
            F.expr("if(category IS NULL, label, NULL) AS label"),
        )
        .agg(
            F.expr("sum(rows) AS rows"),
            F.expr("sum(double(rows) * rows) AS own_squares"),
            F.expr("sum(double(rows) * class_rows) AS own_products"),
        )
        .filter(f"category IS NULL OR rows >= {min_leaf_rows:d}")
        .selectExpr("*", f"sum(double(rows)) {class_window} - rows AS lower_rows")
        .selectExpr(
            "*",
            f"lead(number) {value_window} AS next_number",
            f"sum(rows) {value_window} AS side_rows",
            f"sum(own_squares + 2 * rows * lower_rows) {value_window} AS squares",
            f"sum(own_products) {value_window} AS products",
        )
    )


def _grow_subtrees(
    examples: DataFrame, top: list[Row], features: FeatureSet, settings: TreeSettings
) -> DataFrame:
    """Grow a subtree from each child of the ``top`` nodes that is not itself in ``top``, each within a single task."""
    spark = examples.sparkSession
    top_keys = {(node.tree, node.node) for node in top}
    child_sizes = {
        (node.tree, 2 * node.node + side): row_count
        for node in top
        for side, row_count in enumerate(node.child_rows or ())
    }
    subtree_roots = sorted(
        child_sizes.keys() - top_keys, key=child_sizes.get, reverse=True
    )
    # Subtrees are few and expensive, so assign them round-robin by size; hashing could put the largest two in one task.
    task_count = max(
        spark.sparkContext.defaultParallelism,
        sum(map(child_sizes.get, subtree_roots)) // settings.max_task_rows,
    )
    task_count = max(1, min(task_count, len(subtree_roots)))
    assignments = [
        (*root, index % task_count) for index, root in enumerate(subtree_roots)
    ]
    assignments_df = broadcast_if_small(
        create_local_df(spark, assignments, "tree int, node long, task int"),
        len(assignments),
    )
    subtree_args = (
        input_names(features),
        len(features.numeric),
        settings.max_depth,
        settings.min_leaf_rows,
    )

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from grow_subtree(batches, *subtree_args).to_batches()

    partitioned_df = examples.join(assignments_df, NODE_KEY).repartitionById(
        task_count, "task"
    )
    return partitioned_df.groupBy("task", *NODE_KEY).applyInArrow(grow, NODE_SCHEMA)
