"""Pre-partitioned edges for iterative message-passing algorithms."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.scratch import checkpoint, checkpoint_with_aggregates
from clickloom.session import estimate_partition_count, scoped_settings

MIN_EDGES_PER_SALT = 100_000
STEPS_PER_JOB = 6


@dataclass(frozen=True)
class PartitionedEdges:
    """Cached edges, plus one self-loop per page flagged with ``is_self``.

    Self-loops let a single grouping by ``dst`` see both a page's own state and its incoming messages,
    so each superstep is one join and one aggregation, and the plan grows linearly with the number of steps.
    """

    table: DataFrame
    hubs: DataFrame | None

    def advance(
        self,
        state: DataFrame,
        agg_exprs: Sequence[str],
        steps: int,
        sends: str = "true",
    ) -> DataFrame:
        """Run ``steps`` supersteps on a state with one row per ``page_id``.

        In each superstep, pages matching the ``sends`` predicate send their state along their edges. ``agg_exprs``
        lists the aggregates that compute a page's next state from its own row and its incoming messages.
        """
        salt_condition = "" if self.hubs is None else " AND lane = sender_lane"
        join_condition = F.expr(
            f"src = page_id AND (is_self OR {sends}){salt_condition}"
        )
        group_key = F.expr("dst AS page_id")
        aggregates = [F.expr(agg_expr) for agg_expr in agg_exprs]
        for _ in range(steps):
            if self.hubs is not None:
                state = _add_salt(
                    state,
                    self.hubs,
                    "page_id",
                    "explode(sequence(0, lanes - 1)) AS sender_lane",
                )
            state = (
                self.table.join(state.hint("shuffle_hash"), join_condition)
                .groupBy(group_key)
                .agg(*aggregates)
            )
        return state

    def settle(
        self, state: DataFrame, agg_exprs: Sequence[str], max_steps: float = math.inf
    ) -> tuple[DataFrame, bool]:
        """Iterate until no page is active (``has_news``) or ``max_steps`` is reached. Only active pages send messages.

        Returns the checkpointed state and whether it converged.
        """
        for steps in count(STEPS_PER_JOB, STEPS_PER_JOB):
            next_state = self.advance(state, agg_exprs, STEPS_PER_JOB, sends="has_news")
            state, (has_active_pages,) = checkpoint_with_aggregates(
                next_state, "max(has_news)"
            )
            if not has_active_pages or steps >= max_steps:
                return state, not has_active_pages


def _add_salt(
    df: DataFrame, hubs: DataFrame, join_key: str, salt_expr: str
) -> DataFrame:
    """Add the column defined by ``salt_expr``, which can reference ``lanes``, the key's number of salt buckets."""
    with_bucket_count = df.join(
        F.broadcast(hubs.toDF(join_key, "lanes")), join_key, "left"
    ).fillna({"lanes": 1})
    return with_bucket_count.selectExpr(*df.columns, salt_expr)


def get_iteration_settings(num_partitions: int) -> dict[str, object]:
    """Return SQL settings for iterating over a pre-partitioned table whose layout already handles skew.

    Adaptive query execution is disabled because it would hide the partitioning that each step reuses. The settings
    apply to the whole session, so run concurrent queries in a separate ``newSession()``.
    """
    return {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": num_partitions,
        # Let steps that differ only in their position in the plan share compiled code.
        "spark.sql.codegen.useIdInClassName": "false",
        # Detailed plan descriptions and filter inference are slow on long plans and bring no benefit here.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.constraintPropagation.enabled": "false",
    }


@contextmanager
def routes_over(
    edges: DataFrame,
    pages: DataFrame,
    size: int,
    min_lane_edges: int = MIN_EDGES_PER_SALT,
    sorted_parts: int = 0,
) -> Iterator[PartitionedEdges]:
    """Partition and cache the edges for iteration. ``size`` is the approximate combined row count of both inputs.

    Edges are partitioned by source to match the aggregated state, so a step shuffles only its
    pre-aggregated messages. A hub, meaning a source with more than half a partition of edges, is
    salted across several buckets that each get a copy of its state. There can be at most two hubs
    per partition, which bounds the size of their broadcast.

    If set, ``sorted_parts`` is the partition count, and each partition is sorted by destination so that large states
    can be merged in a streaming pass.

    The ``with`` block runs under :func:`get_iteration_settings`; results must be checkpointed before it exits.
    """
    spark = edges.sparkSession
    num_partitions = sorted_parts or estimate_partition_count(spark, size)
    self_loops = pages.withColumnRenamed("page_id", "src").withColumns(
        {"dst": F.col("src"), "is_self": F.lit(True)}
    )
    table = edges.withColumn("is_self", F.lit(False)).unionByName(
        self_loops, allowMissingColumns=True
    )
    keys = ["src"]
    hubs = _find_hubs(edges, size, max(min_lane_edges, size // num_partitions // 2))
    if hubs is not None:
        table = _add_salt(table, hubs, "src", "pmod(xxhash64(dst), lanes) AS lane")
        keys.append("lane")
    with scoped_settings(spark, get_iteration_settings(num_partitions)):
        table = table.repartition(num_partitions, *keys)
        table = checkpoint(
            table.sortWithinPartitions("dst") if sorted_parts else table
        ).persist()
        try:
            yield PartitionedEdges(table, hubs)
        finally:
            table.unpersist()


def _find_hubs(edges: DataFrame, size: int, edges_per_salt: int) -> DataFrame | None:
    if size <= edges_per_salt:
        return None
    hubs = (
        edges.groupBy("src")
        .agg(F.ceil(F.count("*") / edges_per_salt).alias("lanes"))
        .filter("lanes > 1")
    )
    return None if hubs.isEmpty() else checkpoint(hubs)
