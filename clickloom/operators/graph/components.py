"""Connected components of the link graph. Pass a materialized graph, since it is read more than once.

Both algorithms run in passes over a shrinking edge set. Each pass maps some nodes to a ``leader``, which
represents them in later passes. Composing the mappings of all passes gives each page's component.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.graph.degrees import explode_edge_endpoints
from clickloom.operators.graph.links import LinkGraph
from clickloom.operators.graph.routes import routes_over
from clickloom.operators.graph.shortcuts import add_shortcuts
from clickloom.operators.joins import hide_partitioning, join_summary
from clickloom.scratch import checkpoint, materialize

_MIN_LONG = -(2**63)
_MAX_LONG = 2**63 - 1


def link_islands(graph: LinkGraph) -> DataFrame:
    """Return the id (lowest ``page_id``) and size of each page's component, ignoring link direction.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). In each pass, every node selects the
    member of its neighbourhood with the lowest hash and takes that member's selection as its leader. The leaders
    become the next pass's nodes, so the graph shrinks by a constant factor regardless of its diameter.
    """
    links, passes = graph.edges_between_pages(), []
    while not links.isEmpty():
        candidates = links.selectExpr(
            "stack(4, src, src, src, dst, dst, src, dst, dst) AS (node, candidate)"
        )
        min_hash_node = F.min_by(
            "candidate", F.xxhash64(F.lit(len(passes)), "candidate")
        )
        leaders = hide_partitioning(
            candidates.groupBy("node").agg(min_hash_node.alias("leader")), "node"
        )
        passes.append(materialize(_compose_leaders(leaders, leaders), "leaders"))
        links = materialize(_contract_links(links, passes[-1]), "links")
    members = _resolve_final_leaders(graph, passes)
    components = members.groupBy("leader").agg(
        F.min("node").alias("island_id"), F.count("*").alias("island_size")
    )
    return join_summary(members, components, ["leader"]).selectExpr(
        "node AS page_id", "island_id", "island_size"
    )


def rank_traps(graph: LinkGraph, patience: int = 24) -> DataFrame:
    """Return the id (lowest ``page_id``), size and ``is_trap`` flag of each page's strongly connected component (SCC).

    A trap is an SCC with internal links but no outgoing ones. ``patience`` only affects speed; see :func:`_run_scc_passes`.
    """
    members = _resolve_final_leaders(
        graph, _run_scc_passes(graph.edges_between_pages(), patience)
    )
    links = _join_endpoint_labels(graph.edges, members).selectExpr(
        "src_label AS leader", "src_label = dst_label AS stays"
    )
    components = (
        members.unionByName(links, allowMissingColumns=True)
        .groupBy("leader")
        .agg(
            F.min("node").alias("group_id"),
            F.count("node").alias("group_size"),
            F.coalesce(F.every("stays"), F.lit(False)).alias("is_trap"),
        )
    )
    return join_summary(members, components, ["leader"]).selectExpr(
        "node AS page_id", "group_id", "group_size", "is_trap"
    )


def _run_scc_passes(links: DataFrame, patience: int) -> list[DataFrame]:
    """Return the per-pass leader mappings that together collapse each SCC into one node.

    Each pass labels every node with the minimum priority of its ancestors and of its descendants. If the two match,
    the node is in the same SCC as that priority's owner. Nodes with different label pairs cannot share an SCC,
    so the links between them are pruned, and the next pass processes all subgraphs at once with new priorities.

    The first pass propagates only the pivot's priority. This removes the largest SCC while updating each node
    just once per direction, instead of every time it receives a lower priority.

    Long chains can delay convergence after most of the graph is known to be one SCC, so a pass stops after ``patience``
    steps. The partial result is then contracted, shortcuts are added to the chains, and the step limit doubles.
    """
    passes = []
    while True:
        min_degree = F.least(F.sum("out_degree"), F.sum("in_degree"))
        out_degree = F.sum("out_degree")
        degrees = (
            explode_edge_endpoints(links, "1L")
            .groupBy("page_id")
            .agg(min_degree.alias("passing"), out_degree.alias("leaving"))
        )
        # A node with zero in-degree or out-degree cannot be on a cycle.
        core = checkpoint(degrees.filter("passing > 0"))
        pivot, num_rows = core.selectExpr(
            "max_by(page_id, passing)", "count(*) + 2 * sum(leaving)"
        ).first()
        if pivot is None:
            return passes
        priorities = _assign_priorities(core, len(passes), pivot)
        priorities = priorities.withColumn(
            "has_news", F.lit(True) if passes else F.col("page_id") == pivot
        )
        labels, converged = _propagate_min_priorities(
            links, priorities, num_rows, patience
        )
        same_scc = F.expr("above = priority AND below = priority")
        with_owners = labels.join(
            priorities.filter("has_news").selectExpr("page_id AS owner", "priority"),
            same_scc,
            "left",
        )
        leaders = with_owners.selectExpr(
            "page_id AS node", "coalesce(owner, page_id) AS leader"
        )
        passes.append(materialize(leaders, "leaders"))
        if converged:
            links = materialize(_prune_links(links, labels), "links")
        else:
            contracted = materialize(
                _contract_links(links, passes[-1]).withColumn("length", F.lit(1)),
                "links",
            )
            links = add_shortcuts(contracted).drop("length")
            patience = 2 * patience


def _assign_priorities(nodes: DataFrame, seed: int, pivot: int) -> DataFrame:
    """Assign each node a unique random priority, giving ``pivot`` the lowest possible value.

    Hashing a single 64-bit value and XOR are both one-to-one, so priorities cannot collide. A high-degree pivot
    is very likely in the largest SCC, which is then found in the first pass.
    """
    node_hash, pivot_hash = (
        F.xxhash64(F.lit(seed), node.cast("long"))
        for node in (F.col("page_id"), F.lit(pivot))
    )
    return nodes.select(
        "page_id",
        node_hash.bitwiseXOR(pivot_hash).bitwiseXOR(F.lit(_MIN_LONG)).alias("priority"),
    )


def _propagate_min_priorities(
    links: DataFrame, nodes: DataFrame, num_rows: int, patience: int
) -> tuple[DataFrame, bool]:
    """Label each node with the minimum priority of itself and its ancestors (``above``) or descendants (``below``).

    Only nodes with ``has_news`` contribute their priority. The others start with two different sentinel values higher
    than any priority, so they remain unassigned unless a priority reaches them from both directions.

    Returns the labels and whether they converged within ``patience`` steps.
    """
    bidirectional_links = links.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, is_forward)"
    )
    min_above = "min(if(is_self OR is_forward, above, NULL))"
    min_below = "min(if(is_self OR NOT is_forward, below, NULL))"
    # A receiver outside ``nodes`` has no state row, so its has_news is null and it sends no messages.
    changed = f"{min_above} < min(if(is_self, above, NULL)) OR {min_below} < min(if(is_self, below, NULL))"
    update_exprs = [
        f"{min_above} AS above",
        f"{min_below} AS below",
        f"{changed} AS has_news",
    ]
    init_exprs = [
        f"if(has_news, priority, {_MAX_LONG - i}) AS {name}"
        for i, name in enumerate(["above", "below"])
    ]
    initial_state = nodes.selectExpr("page_id", *init_exprs, "has_news")
    with routes_over(bidirectional_links, nodes.select("page_id"), num_rows) as routes:
        labels, converged = routes.settle(initial_state, update_exprs, patience)
    return labels.filter("has_news IS NOT NULL"), converged


def _join_endpoint_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``src_label`` and ``dst_label`` from a materialized (node, label) table, dropping unmatched links."""
    return links.join(labels.toDF("src", "src_label"), "src").join(
        labels.toDF("dst", "dst_label"), "dst"
    )


def _contract_links(links: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace link endpoints with their leaders, dropping self-loops and duplicates."""
    leader_links = _join_endpoint_labels(links, leaders).selectExpr(
        "src_label AS src", "dst_label AS dst"
    )
    return leader_links.filter("src != dst").distinct()


def _prune_links(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the links whose endpoints have the same label pair and are not yet assigned to an SCC."""
    unassigned = labels.filter("above != below").selectExpr(
        "page_id", "struct(above, below)"
    )
    return (
        _join_endpoint_labels(links, unassigned)
        .filter("src_label = dst_label")
        .select("src", "dst")
    )


def _compose_leaders(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Remap each leader in ``earlier`` to its own leader in ``later``, if it has one."""
    next_leaders = later.toDF("leader", "next_leader")
    return earlier.join(next_leaders, "leader", "left").selectExpr(
        "node", "coalesce(next_leader, leader) AS leader"
    )


def _resolve_final_leaders(graph: LinkGraph, passes: list[DataFrame]) -> DataFrame:
    """Return each page's final leader. Composing the passes in reverse keeps the early joins small."""
    identity_mapping = graph.pages.selectExpr("page_id AS node", "page_id AS leader")
    return materialize(
        reduce(_compose_leaders, [*reversed(passes), identity_mapping]), "members"
    )
