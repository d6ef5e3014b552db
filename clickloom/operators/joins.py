"""Join helpers that handle key skew and minimize shuffling."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.scratch import checkpoint, checkpoint_with_aggregates

MAX_BROADCAST_ROWS = 2**21
MAX_BROADCAST_TEXT_BYTES = 64 * 2**20

_MOST_LISTED_KEYS = 200


def hide_partitioning(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the same rows with their partitioning on ``keys`` hidden from the query planner.

    Adaptive query execution splits a skewed join key across tasks only if both sides come directly from a
    shuffle and no downstream step relies on the join's partitioning. Reusing a partitioning on either side of
    a join therefore leaves the skewed key in one task. Wrapping the keys in a no-op expression prevents the reuse.
    """
    return rows.withColumns({key: F.greatest(key, key) for key in keys})


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with a potentially skewed join key to a summary that was just aggregated by that key."""
    return rows.join(hide_partitioning(summary, *on), list(on), how)


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the broadcast limit. Assumes narrow rows."""
    return F.broadcast(table) if row_count <= MAX_BROADCAST_ROWS else table


def build_key_set(rows: DataFrame, key: str) -> DataFrame:
    """Checkpoint the distinct keys for semi and anti joins, and broadcast them if within the row and byte limits."""
    byte_count_expr = f"coalesce(sum(octet_length(string({key}))), 0)"
    keys, (row_count, byte_count) = checkpoint_with_aggregates(
        rows.select(key).distinct(), "count(*)", byte_count_expr
    )
    return (
        broadcast_if_small(keys, row_count)
        if byte_count <= MAX_BROADCAST_TEXT_BYTES
        else keys
    )


def prefilter_by_keys(
    table: DataFrame, table_key: str, rows: DataFrame, rows_key: str, table_count: int
) -> DataFrame:
    """Filter a large stored table to the keys in ``rows``, if there are few enough to broadcast.

    A left outer or anti join cannot broadcast its left side, so each small batch would otherwise shuffle the entire
    table. The key hashes are broadcast instead; the subsequent join removes any false positives from hash collisions.
    ``table_count`` is the table's row count, passed in so that a service only has to compute it once.
    """
    if table_count <= MAX_BROADCAST_ROWS:
        return table
    key_hashes = checkpoint(
        rows.select(F.xxhash64(rows_key).alias("wanted_hash")).distinct()
    )
    if key_hashes.count() > MAX_BROADCAST_ROWS:
        return table
    return table.join(
        F.broadcast(key_hashes),
        F.xxhash64(table_key) == F.col("wanted_hash"),
        "left_semi",
    )


def pruned_to(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Add a pushdown filter so that the table scan can skip files containing none of the keys in ``rows``.

    Uses an IN list for a few keys and a min/max range otherwise. The subsequent join removes any remaining non-matches.
    """
    keys = [value for (value,) in rows.select(key).take(_MOST_LISTED_KEYS + 1)]
    if len(keys) <= _MOST_LISTED_KEYS:
        return table.filter(F.col(key).isin(keys))
    return table.filter(F.col(key).between(*rows.agg(F.min(key), F.max(key)).first()))


def join_with_range_pruning(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: Literal["left", "left_anti"],
) -> DataFrame:
    """Join the inputs, shuffling only their overlapping range of ``on[0]``, which must be a non-null number or date.

    IDs and dates increase over time, so new rows overlap little with stored ones. Rows outside the overlap cannot
    match and bypass the join, and Parquet statistics let the scan of ``table`` skip out-of-range data. Both inputs are
    read more than once, so they should be cheap to scan.

    A few outlier keys can widen the overlap to the full range. For large inputs, the key columns are therefore
    semi-joined first, and if the shared keys are few enough to broadcast, all other rows bypass the join too.
    """
    key = on[0]
    key_stats = [df.agg(F.min(key), F.max(key), F.count(key)) for df in (rows, table)]
    min_keys, max_keys, (row_count, _) = zip(
        *key_stats[0].union(key_stats[1]).collect()
    )
    has_overlap = None not in min_keys and max(min_keys) <= min(max_keys)
    in_range = (
        F.col(key).between(max(min_keys), min(max_keys))
        if has_overlap
        else F.lit(False)
    )
    rows, table, unmatched = (
        rows.filter(in_range),
        table.filter(in_range),
        rows.filter(~in_range),
    )
    if has_overlap and row_count > MAX_BROADCAST_ROWS:
        key_intersection = (
            rows.select(key).join(table.select(key), key, "left_semi").distinct()
        )
        shared_keys, (shared_key_count,) = checkpoint_with_aggregates(
            key_intersection, "count(*)"
        )
        if shared_key_count <= MAX_BROADCAST_ROWS:
            unmatched = unmatched.unionByName(
                rows.join(F.broadcast(shared_keys), key, "left_anti")
            )
            rows, table = (
                df.join(F.broadcast(shared_keys), key, "left_semi")
                for df in (rows, table)
            )
    return rows.join(table, list(on), how).unionByName(
        unmatched, allowMissingColumns=True
    )
