"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np


def solve_pagerank(pages, links, weights=None):
    """Solve the PageRank equations directly."""
    page_index = {page: i for i, page in enumerate(pages)}
    out_degree = Counter(src for src, _ in links)
    transition = np.zeros((len(pages), len(pages)))
    for src, dst in links:
        transition[page_index[dst], page_index[src]] += 0.85 / out_degree[src]
    teleport = np.array([weights[page] if weights else 1 for page in pages], float)
    return dict(
        zip(
            pages,
            np.linalg.solve(
                np.eye(len(pages)) - transition, 0.15 * teleport / teleport.sum()
            ),
        )
    )


def shortest_distances(start, links):
    """Return the hop count from ``start`` to each reachable page, using breadth-first search."""
    adjacency = defaultdict(set)
    for src, dst in links:
        adjacency[src].add(dst)
    distances, queue = {start: 0}, [start]
    for page in queue:
        for neighbor in adjacency[page] - distances.keys():
            distances[neighbor] = distances[page] + 1
            queue.append(neighbor)
    return distances


def connected_components(pages, links):
    undirected_links = [*links, *((dst, src) for src, dst in links)]
    return [
        (page, min(component), len(component))
        for page in pages
        for component in [shortest_distances(page, undirected_links)]
    ]


def find_rank_traps(pages, links):
    reachable = {page: shortest_distances(page, links) for page in pages}
    rows = []
    for page in pages:
        component = {other for other in reachable[page] if page in reachable[other]}
        targets = {dst for src, dst in links if src in component}
        rows.append(
            (
                page,
                min(component),
                len(component),
                bool(targets) and targets <= component,
            )
        )
    return rows


def feature_value(row, feature):
    column, is_indicator, value = feature.partition("=")
    return (
        float(row[column] == value)
        if is_indicator
        else float(-1 if row[column] is None else row[column])
    )


def purity(labels):
    """Return row count * (1 - Gini impurity). A better split has a higher sum over its child nodes."""
    return Fraction(
        sum(count * count for count in Counter(labels).values()), len(labels)
    )


def best_split_purity(rows, columns, target, min_leaf):
    """Return the purity of the best valid split, or None if there is none."""
    split_masks = []
    for column in columns:
        if isinstance(rows[0][column], str):
            values = [row[column] for row in rows]
            split_masks += [
                [x == category for x in values]
                for category, n in Counter(values).items()
                if n >= min_leaf
            ]
        else:
            values = [feature_value(row, column) for row in rows]
            split_masks += [
                [x <= threshold for x in values] for threshold in set(values)
            ]
    scores = [
        sum(
            purity(
                [row[target] for row, is_left in zip(rows, mask) if is_left == branch]
            )
            for branch in (True, False)
        )
        for mask in split_masks
        if min_leaf <= sum(mask) <= len(rows) - min_leaf
    ]
    return max(scores, default=None)


def assert_optimal_splits(rules, rows, columns, target, max_depth=20, min_leaf=10):
    """Route rows through the exported tree, asserting that each node has correct statistics and an optimal split."""
    nodes = {rule[0]: rule[1:] for rule in rules}
    queue = [("T", rows)]
    assert len(nodes) == len(rules)
    for path, node_rows in queue:
        feature, threshold, row_count, prediction, correct_rows = nodes.pop(path)
        counts = Counter(row[target] for row in node_rows)
        assert (row_count, correct_rows, counts[prediction]) == (
            len(node_rows),
            max(counts.values()),
            correct_rows,
        )
        can_split = len(counts) > 1 and len(path) <= max_depth
        best_purity = (
            best_split_purity(node_rows, columns, target, min_leaf)
            if can_split
            else None
        )
        assert (feature is None) == (best_purity is None), path
        if feature is not None:
            left = [
                row for row in node_rows if feature_value(row, feature) <= threshold
            ]
            right = [
                row for row in node_rows if feature_value(row, feature) > threshold
            ]
            assert min(len(left), len(right)) >= min_leaf
            assert (
                sum(purity([row[target] for row in child]) for child in (left, right))
                == best_purity
            ), path
            queue += [(path + "L", left), (path + "R", right)]
    assert not nodes


def predict_from_rules(rules, row, max_depth=20):
    """Predict the label of one row from the exported tree rules."""
    nodes = {rule[0]: rule[1:] for rule in rules}
    path = "T"
    while nodes[path][0] is not None and len(path) <= max_depth:
        path += "L" if feature_value(row, nodes[path][0]) <= nodes[path][1] else "R"
    return nodes[path][3]
