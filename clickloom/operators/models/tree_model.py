"""Prediction and inspection for fitted decision trees.

The root is node 1, and the children of node ``i`` are ``2 * i`` on the left and ``2 * i + 1`` on the right. A row
goes right if its categorical value equals the node's ``category`` or its numeric value exceeds the ``threshold``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickloom.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from clickloom.operators.models import subtree
from clickloom.operators.models.features import FeatureSet
from clickloom.session import create_local_df

NODE_SCHEMA = from_arrow_schema(subtree.NODE_SCHEMA)
NODE_KEY = ["tree", "node"]

_SPLIT_COLUMNS = ["feature", "category", "threshold"]


@dataclass(frozen=True)
class TreeModel:
    """One or more decision trees, materialized as a table with one :data:`NODE_SCHEMA` row per node.

    Models with at most ``max_broadcast_nodes`` nodes are broadcast and traversed in vectorized batches.
    Larger models are joined to the input level by level.
    """

    features: FeatureSet
    nodes: DataFrame
    max_broadcast_nodes: int = MAX_BROADCAST_ROWS

    def predict(
        self, df: DataFrame, output_col: str, tree: Column | None = None
    ) -> DataFrame:
        """Add the predicted class as ``output_col``. In a multi-tree model, ``tree`` selects the tree for each row."""
        return self._with_predictions(self._find_leaves(df, tree)).select(
            "row.*", F.col("prediction").alias(output_col)
        )

    def predict_at_depths(
        self, df: DataFrame, output_col: str, depths: Sequence[int]
    ) -> DataFrame:
        """Predict each row once per ``max_depth``. A shallower greedy tree is a truncation of a deeper one."""
        ancestor = F.expr(
            "shiftright(node, greatest(length(bin(node)) - 1 - max_depth, 0))"
        )
        per_depth_df = self._find_leaves(df).withColumn(
            "max_depth", F.explode(F.lit(list(depths)))
        )
        truncated_df = per_depth_df.withColumn("node", ancestor)
        return self._with_predictions(truncated_df).select(
            "row.*", "max_depth", F.col("prediction").alias(output_col)
        )

    def descend(self, df: DataFrame) -> DataFrame:
        """Route each row to the first ``node`` with no split. Requires the columns from :func:`root_columns`."""
        node_count, depth = self._extent
        if depth and node_count <= self.max_broadcast_nodes:
            # Keep node non-nullable, or a join's null check would evaluate the UDF again in a second Python worker.
            return df.withColumn(
                "node",
                F.coalesce(self._walk("tree", *input_names(self.features)), F.lit(1)),
            )
        splits = self.nodes.select(*NODE_KEY, *_SPLIT_COLUMNS)
        next_node = F.coalesce(child_node(self.features), "node")
        for _ in range(depth):
            df = (
                df.join(splits, NODE_KEY, "left")
                .withColumn("node", next_node)
                .drop(*_SPLIT_COLUMNS)
            )
        return df

    def rules(self) -> DataFrame:
        """Return the nodes as readable rules. Rows whose feature value is at most ``threshold`` go to child ``L``."""
        column_name = self._column_name()
        return self.nodes.select(
            "tree",
            F.expr("concat('T', translate(substr(bin(node), 2), '01', 'LR'))").alias(
                "node_path"
            ),
            F.coalesce(
                F.concat(column_name, F.lit("="), "category"), column_name
            ).alias("feature_name"),
            F.when(F.col("category").isNotNull(), 0.5)
            .otherwise(F.col("threshold"))
            .alias("threshold"),
            "row_count",
            "prediction",
            "correct_rows",
        )

    def importances(self) -> DataFrame:
        """Return each feature's number of ``splits`` and ``importance``, its share of the Gini impurity decrease."""
        split_gains = self.nodes.where("feature IS NOT NULL").select(
            self._column_name().alias("feature"), "gain"
        )
        all_features = create_local_df(
            split_gains.sparkSession,
            [(name,) for name in self.features.columns],
            "feature string",
        )
        # An unpartitioned window is safe here: there is only one row per feature.
        gain_window = Window.orderBy(F.desc("gain"), "feature")
        total_gain = F.sum("gain").over(
            gain_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        return (
            split_gains.unionByName(all_features, allowMissingColumns=True)
            .groupBy("feature")
            .agg(
                F.count("gain").alias("splits"),
                F.zeroifnull(F.sum("gain")).alias("gain"),
            )
            .select(
                F.row_number().over(gain_window).alias("place"),
                "feature",
                "splits",
                F.zeroifnull(F.try_divide("gain", total_gain)).alias("importance"),
            )
        )

    @cached_property
    def _extent(self) -> tuple[int, int]:
        """The node count and the number of levels that contain a split."""
        node_count, max_split_node = self.nodes.selectExpr(
            "count(*)", "max(node) FILTER (WHERE feature >= 0)"
        ).first()
        return node_count, (max_split_node or 0).bit_length()

    @cached_property
    def _walk(self) -> Callable[..., Column]:
        return _build_traversal_udf(self.nodes, len(self.features.numeric))

    def _column_name(self) -> Column:
        return F.get(F.lit(list(self.features.columns)), "feature")

    def _find_leaves(self, df: DataFrame, tree: Column | None = None) -> DataFrame:
        return self.descend(
            df.select(F.struct("*").alias("row"), *root_columns(self.features, tree))
        )

    def _with_predictions(self, routed_df: DataFrame) -> DataFrame:
        predictions = broadcast_if_small(
            self.nodes.select(*NODE_KEY, "prediction"), self._extent[0]
        )
        return routed_df.join(predictions, NODE_KEY, "left")


def input_names(features: FeatureSet) -> list[str]:
    """Return the feature aliases that :func:`root_columns` uses to avoid collisions with the tree's own columns."""
    return [f"input_{index}" for index in range(len(features.columns))]


def root_columns(features: FeatureSet, tree: Column | None) -> list[Column]:
    """Return the columns needed to start a traversal: the tree ID, the root node ID and the aliased features."""
    feature_cols = [
        features.value(column).alias(name)
        for column, name in zip(features.columns, input_names(features))
    ]
    return [
        (F.lit(0) if tree is None else tree.cast("int")).alias("tree"),
        F.expr("1L AS node"),
        *feature_cols,
    ]


def child_node(features: FeatureSet) -> Column:
    """Return the child node ID for a row joined to its node's split, or null if the node has no split."""
    when_clauses = [
        f"WHEN {index} THEN {name} {'> threshold' if index < len(features.numeric) else '<=> category'}"
        for index, name in enumerate(input_names(features))
    ]
    return F.expr(f"2 * node + int(CASE feature {' '.join(when_clauses)} END)")


def _build_traversal_udf(nodes: DataFrame, numeric_count: int) -> Callable[..., Column]:
    """Broadcast the splits and build a vectorized UDF that maps a row's tree ID and features to its leaf node."""
    splits = (
        nodes.where("feature IS NOT NULL").select(*NODE_KEY, *_SPLIT_COLUMNS).toArrow()
    )
    index_by_key = {
        key: index
        for index, key in enumerate(
            zip(splits["tree"].to_pylist(), splits["node"].to_pylist())
        )
    }
    children = [
        [index_by_key.get((tree, 2 * node + side), -1) for side in (0, 1)]
        for tree, node in index_by_key
    ]
    categories = pc.unique(splits["category"]).drop_null()
    category_codes = pc.index_in(splits["category"], categories).cast("double")
    broadcast_model = nodes.sparkSession.sparkContext.broadcast(
        {
            "roots": {
                tree: index for (tree, node), index in index_by_key.items() if node == 1
            },
            "codes": {
                category: code for code, category in enumerate(categories.to_pylist())
            },
            "children": np.array(children),
            "feature": splits["feature"].to_numpy(),
            "operand": pc.coalesce(splits["threshold"], category_codes).to_numpy(),
        }
    )

    def map_to_indices(values: pa.Array, mapping: dict) -> np.ndarray:
        encoded = values.dictionary_encode()
        lookup = [mapping.get(value, -1) for value in encoded.dictionary.to_pylist()]
        return np.array(lookup, np.int64)[encoded.indices.to_numpy()]

    @F.arrow_udf("long")
    def walk(*columns: pa.Array) -> pa.Array:
        model, (tree_ids, *inputs) = broadcast_model.value, columns
        numeric_values = [column.to_numpy() for column in inputs[:numeric_count]]
        feature_matrix = np.column_stack(
            numeric_values
            + [
                map_to_indices(column, model["codes"])
                for column in inputs[numeric_count:]
            ]
        )
        split_indices = map_to_indices(tree_ids, model["roots"])
        node_ids = np.ones(len(tree_ids), np.int64)
        while len(active := np.flatnonzero(split_indices >= 0)):
            feature = model["feature"][split_indices[active]]
            operand = model["operand"][split_indices[active]]
            value = feature_matrix[active, feature]
            side = np.where(
                feature < numeric_count, value > operand, value == operand
            ).astype(np.int64)
            split_indices[active], node_ids[active] = (
                model["children"][split_indices[active], side],
                2 * node_ids[active] + side,
            )
        return pa.array(node_ids)

    return walk
