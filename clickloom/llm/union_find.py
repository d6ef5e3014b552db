"""Local and distributed connected components using union-find."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.graph.components import link_islands
from clickloom.operators.graph.links import LinkGraph
from clickloom.scratch import materialize
from clickloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_LINKS_PER_TASK = 500_000


def find_connected_components(
    links: DataFrame, links_per_task: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Return one row per vertex of a materialized edge list, with its component's lowest vertex as the second column.

    Each task merges about ``links_per_task`` rows. With multiple tasks, graph contraction combines their forests.
    """

    def find_local_components(table: pa.Table) -> pa.Table:
        vertices, endpoints = np.unique(
            [table["src"].to_numpy(), table["dst"].to_numpy()], return_inverse=True
        )
        return pa.table(
            {
                "src": vertices,
                "dst": vertices[find_roots(len(vertices), *endpoints.reshape(2, -1))],
            }
        )

    num_tasks = 1 + links.count() // links_per_task
    bucketed = links.toDF("src", "dst").withColumn(
        "task", F.pmod(F.xxhash64("src"), num_tasks)
    )
    roots = materialize(
        bucketed.groupBy("task").applyInArrow(
            find_local_components, "src long, dst long"
        ),
        "forests",
    )
    if num_tasks > 1:
        graph = LinkGraph(roots.selectExpr("src AS page_id").distinct(), roots)
        roots = materialize(
            link_islands(graph).select("page_id", "island_id"), "classes"
        )
    return roots.toDF(*links.columns)


def find_roots(
    num_vertices: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the lowest vertex index in each vertex's connected component."""
    root = np.arange(num_vertices)
    while (is_unmerged := root[sources] != root[targets]).any():
        sources = root[sources[is_unmerged]]
        targets = root[targets[is_unmerged]]
        np.minimum.at(root, np.maximum(sources, targets), np.minimum(sources, targets))
        while (root != root[root]).any():
            root = root[root]
    return root
