"""Row numbers, running totals and as-of joins that avoid unbounded window partitions.

A window sends all rows of a partition to one task. These operators instead range-partition the
rows into similarly sized slices, process each slice independently, and then propagate one summary
row per slice to the following slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.times import seconds_interval, time_bucket
from clickloom.operators.joins import broadcast_if_small
from clickloom.scratch import checkpoint, materialize

SLICE = "slice"
POSITION = "position"

MAX_WINDOW_ROWS = 500_000

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_INDEX_MASK = (1 << 33) - 1
_HORIZONS_PER_SLOT = 4
_SAMPLED_ROWS_PER_FULL_WINDOW = 200


@dataclass(frozen=True)
class NumberedRows:
    """Rows with a 1-based ``position`` and a ``slice`` ID, plus the total row count."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class RangeBatches:
    """A DataFrame split into disjoint ``parts`` that together contain all ``row_count`` rows."""

    parts: list[DataFrame]
    row_count: int


def split_by_range(rows: DataFrame, column: Column | str, count: int) -> RangeBatches:
    """Split a DataFrame into ``count`` similarly sized batches by ascending ranges of a non-null integer column."""
    column = F.col(column) if isinstance(column, str) else column
    percentiles = [index / count for index in range(1, count + 1)]
    row_count, bounds = rows.agg(
        F.count("*"), F.percentile_approx(column, percentiles, 100)
    ).first()
    bound_filters = [
        F.lit(False),
        *(column <= bound for bound in (bounds or [0] * count)[:-1]),
        F.lit(True),
    ]
    return RangeBatches(
        [
            rows.filter(~previous & current)
            for previous, current in pairwise(bound_filters)
        ],
        row_count,
    )


def number_rows(rows: DataFrame, order: Sequence[Column | str]) -> NumberedRows:
    """Assign global row numbers starting at 1. ``order`` must have no ties."""
    sliced_df = _in_slices(rows, order)
    (slice_sizes,) = _collect_slice_totals(sliced_df, [F.lit(1)])
    position = _slice_offset(slice_sizes) + F.col("index_in_slice") + 1
    return NumberedRows(
        sliced_df.withColumn(POSITION, position).drop("index_in_slice"),
        sum(slice_sizes),
    )


def add_running_totals(
    sliced_df: DataFrame, order: Sequence[Column | str], weights: Mapping[str, str]
) -> DataFrame:
    """Add inclusive running totals to a materialized DataFrame that has a ``slice`` column.

    ``weights`` maps each output column to the numeric column to sum.
    """
    totals = _collect_slice_totals(
        sliced_df, [F.col(weight) for weight in weights.values()]
    )
    running_window = (
        Window.partitionBy(SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sliced_df.withColumns(
        {
            name: _slice_offset(slice_totals) + F.sum(weight).over(running_window)
            for (name, weight), slice_totals in zip(weights.items(), totals)
        }
    )


def add_global_running_total(
    rows: DataFrame, order: Sequence[str], weight: str, row_count: int
) -> DataFrame:
    """Add ``so_far``, the inclusive running total of ``weight``. Small inputs use a single window without slicing."""
    if row_count <= MAX_WINDOW_ROWS:
        return rows.withColumn("so_far", F.sum(weight).over(Window.orderBy(*order)))
    return add_running_totals(
        number_rows(rows, order).rows, [POSITION], {"so_far": weight}
    ).drop(POSITION, SLICE)


def add_group_running_total(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    weight: str,
    fits_task: bool = False,
) -> DataFrame:
    """Add the inclusive running total (``so_far``) and overall total (``group_total``) of ``weight`` per group.

    Set ``fits_task`` to skip slicing when every group is known to fit in a single task.
    """
    weight_sum = F.sum(weight)
    group_window = Window.partitionBy(*group)
    if fits_task:
        return rows.withColumns(
            {
                "so_far": weight_sum.over(group_window.orderBy(*order)),
                "group_total": weight_sum.over(group_window),
            }
        )
    sliced_df = _in_slices(rows, [*group, *order])
    slice_key = [*group, SLICE]
    offsets = sliced_df.groupBy(*slice_key).agg(
        (F.sum(weight_sum).over(group_window.orderBy(SLICE)) - weight_sum).alias(
            "before_slice"
        ),
        F.sum(weight_sum).over(group_window).alias("group_total"),
    )
    running_total = F.col("before_slice") + weight_sum.over(
        Window.partitionBy(*slice_key).orderBy(*order)
    )
    return sliced_df.join(offsets, slice_key).select(
        *rows.columns, running_total.alias("so_far"), "group_total"
    )


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with their rank in ``place``.

    Spark applies the limit in each task before the shuffle, so this is efficient even for large groups.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("place", rank).filter(F.col("place") <= count)


def asof_self_join(
    rows: DataFrame,
    *,
    key: str,
    time: str,
    tiebreak: str,
    within_seconds: int,
    where: Column,
    keep: Sequence[str],
    sized_like: DataFrame | None = None,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """As-of self-join: add ``recent``, the latest preceding row with the same key that satisfies ``where``.

    ``recent`` is a struct of ``time``, ``tiebreak`` and the ``keep`` columns. It is null if there is no such
    row or it is more than ``within_seconds`` old.

    Windows are partitioned by key and time bucket, and candidate matches near the end of a bucket are
    replicated into the next. Buckets that are still too large for a task, such as a burst of requests with the
    same timestamp, are processed in slices. They are detected by sampling ``sized_like``, a superset of the
    rows that is cheaper to scan. The sample only selects the execution strategy and never affects the result.
    """
    bucket_seconds = _HORIZONS_PER_SLOT * max(within_seconds, 1)
    group = [key, "slot"]
    order = [time, tiebreak]
    row_bucket = time_bucket(F.col(time), bucket_seconds)
    tolerance = seconds_interval(within_seconds)
    last_bucket = F.when(
        where, time_bucket(F.col(time) + tolerance, bucket_seconds)
    ).otherwise(row_bucket)
    bucketed_df = rows.select(
        "*",
        F.when(where, F.struct(time, tiebreak, *keep)).alias("offer"),
        F.posexplode(F.sequence(row_bucket, last_bucket)).alias("copy", "slot"),
    )
    sized_like = rows if sized_like is None else sized_like
    matched_df = forward_fill(
        bucketed_df,
        group,
        order,
        sized_like.select(key, row_bucket.alias("slot")),
        max_window_rows,
    )
    is_within_tolerance = F.col(time) - F.col("recent")[time] <= tolerance
    return matched_df.filter("copy = 0").select(
        *rows.columns, F.when(is_within_tolerance, F.col("recent")).alias("recent")
    )


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Add ``recent``, the latest version with the same key at or before each row (no age limit), or null if none.

    Both sides must have non-null ``key`` and ``order`` columns. ``recent`` is a struct of the order columns and the
    remaining version columns, whose highest values break ties. The two sides are unioned and sorted, which avoids a
    join explosion when a key has many rows and many versions.
    """
    value_cols = [name for name in versions.columns if name not in (key, *order)]
    candidates = versions.select(
        key, *order, F.struct(*order, *value_cols).alias("offer")
    )
    combined_df = rows.unionByName(candidates, allowMissingColumns=True).withColumn(
        "is_row", F.isnull("offer")
    )
    return (
        forward_fill(combined_df, [key], [*order, "is_row", "offer"])
        .filter("is_row")
        .select(*rows.columns, "recent")
    )


def forward_fill(
    rows: DataFrame,
    group: list[str],
    order: list[str],
    sized_like: DataFrame | None = None,
    max_window_rows: int | None = None,
) -> DataFrame:
    """Add ``recent``, the last non-null ``offer`` among the preceding rows of the group.

    ``offer`` values must sort in the same order as their rows. Groups that are too large for a task are
    detected by sampling ``sized_like`` (``rows`` by default) and processed in slices.
    """
    keys = (rows if sized_like is None else sized_like).select(*group)
    skewed_keys = find_skewed_keys(keys, max_window_rows or MAX_WINDOW_ROWS)
    if skewed_keys is None:
        return _forward_fill_in_window(rows, group, order)
    return _forward_fill_in_window(
        rows.join(skewed_keys, group, "left_anti"), group, order
    ).unionByName(
        _look_back_in_slices(rows.join(skewed_keys, group, "left_semi"), group, order)
    )


def find_skewed_keys(keys: DataFrame, max_rows: int) -> DataFrame | None:
    """Return the keys estimated by sampling to have more than ``max_rows`` rows, or None if there are none."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_FULL_WINDOW / max_rows)
    sample_counts = keys.sample(fraction, seed=0).groupBy(*keys.columns).count()
    skewed_keys = checkpoint(sample_counts.filter(F.col("count") > max_rows * fraction))
    skewed_count = skewed_keys.count()
    return broadcast_if_small(skewed_keys, skewed_count) if skewed_count else None


def _forward_fill_in_window(
    rows: DataFrame, group: list[str], order: list[str]
) -> DataFrame:
    preceding_rows = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumn(
        "recent", F.last("offer", ignorenulls=True).over(preceding_rows)
    )


def _look_back_in_slices(
    rows: DataFrame, group: list[str], order: list[str]
) -> DataFrame:
    """Forward-fill like :func:`_forward_fill_in_window`, but for groups that are too large for a single task."""
    sliced_df = _in_slices(rows, [*group, *order])
    group_key = F.struct(*group)
    last_value = F.max(
        F.when(F.col("offer").isNotNull(), F.struct(group_key.alias("group"), "offer"))
    )
    # One row per slice, so both the window and the broadcast are bounded by the task count.
    preceding_slices = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carryover_df = (
        sliced_df.groupBy(SLICE)
        .agg(last_value.alias("last_offer"))
        .select(
            SLICE,
            F.last("last_offer", ignorenulls=True)
            .over(preceding_slices)
            .alias("inherited"),
        )
    )
    carryover_value = F.when(
        F.col("inherited.group") == group_key, F.col("inherited.offer")
    )
    return (
        _forward_fill_in_window(sliced_df, [SLICE, *group], order)
        .join(F.broadcast(carryover_df), SLICE)
        .select(*rows.columns, F.coalesce("recent", carryover_value).alias("recent"))
    )


def _in_slices(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, then materialize them, as the sampled bounds could change on recomputation."""
    sliced_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    index = F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
    return materialize(
        sliced_df.withColumns({SLICE: F.spark_partition_id(), "index_in_slice": index}),
        "slices",
    )


def _collect_slice_totals(
    sliced_df: DataFrame, weights: list[Column]
) -> list[tuple[float, ...]]:
    """Return each weight's per-slice totals, indexed by slice ID. Collects one row per slice to the driver."""
    totals_df = sliced_df.groupBy(SLICE).agg(
        *(F.zeroifnull(F.sum(weight)) for weight in weights)
    )
    totals_by_slice = {slice_id: totals for slice_id, *totals in totals_df.collect()}
    dense_totals = [
        totals_by_slice.get(slice_id, [0] * len(weights))
        for slice_id in range(max(totals_by_slice, default=0) + 1)
    ]
    return list(zip(*dense_totals))


def _slice_offset(totals: Sequence[float]) -> Column:
    """Return the cumulative total of all slices before the row's slice, looked up in a constant array."""
    offsets = ",".join(map(repr, accumulate(totals[:-1], initial=0)))
    element_type = (
        "double" if any(isinstance(total, float) for total in totals) else "long"
    )
    return F.split(F.lit(offsets), ",").cast(f"array<{element_type}>")[F.col(SLICE)]
