"""Train/test splits with exact sizes.

Random sampling orders rows by a hash of the seed and their ``id``, so splits are deterministic
regardless of input order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.joins import broadcast_if_small
from clickloom.operators.ordering import (
    POSITION,
    SLICE,
    number_rows,
    add_global_running_total,
)
from clickloom.scratch import checkpoint, checkpoint_with_aggregates, materialize

SEED = 42
TEST_SHARE = Fraction(1, 5)
MIN_TRAINING_ROWS = 5

_BUCKETS_PER_TASK = 2


def profile_classes(counts: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return one row per target with its row and class counts and whether it supports training and stratification.

    Each row of ``counts`` holds a combination of target values and the ``count`` of training rows that have it.
    """

    def build_profile(target: str) -> Column:
        class_size = F.when(F.col("label_column") == target, F.col("count"))
        return F.struct(
            F.lit(target).alias("label_column"),
            F.sum(class_size).alias("row_count"),
            F.count(class_size).alias("class_count"),
            F.min(class_size).alias("smallest_class"),
            F.max(class_size).alias("largest_class"),
        )

    labels = counts.select(
        "count", *(F.col(target).cast("string") for target in targets)
    )
    has_multiple_classes = F.col("class_count") >= 2
    return (
        labels.unpivot("count", list(targets), "label_column", "label")
        .groupBy("label_column", "label")
        .agg(F.sum("count").alias("count"))
        .agg(F.array(*map(build_profile, targets)).alias("profiles"))
        .select(F.inline("profiles"))
        .fillna(0)
        .withColumn(
            "can_train",
            has_multiple_classes & (F.col("row_count") >= MIN_TRAINING_ROWS),
        )
        .withColumn(
            "can_stratify", has_multiple_classes & (F.col("smallest_class") >= 2)
        )
    )


def check_trainable(counts: DataFrame, targets: Sequence[str]) -> dict[str, bool]:
    """Return whether each target can be stratified. Raise ValueError if any has too few rows or classes to train on."""
    profiles = profile_classes(counts, targets).collect()
    for profile in profiles:
        if not profile.can_train:
            raise ValueError(
                f"A model of {profile.label_column} needs at least {MIN_TRAINING_ROWS} rows and 2 classes, "
                f"but there are {profile.row_count} rows and {profile.class_count} classes."
            )
    return {profile.label_column: profile.can_stratify for profile in profiles}


def random_split(
    rows: DataFrame,
    stratify_by: str | None,
    seed: int = SEED,
    test_share: Fraction = TEST_SHARE,
) -> DataFrame:
    """Flag exactly ``ceil(row_count * test_share)`` randomly sampled rows as ``is_test``.

    Each class gets a proportional quota, to within one row, filled by its rows with the lowest hashes. A histogram of
    the hashes locates each class's cutoff bucket, so only those buckets are sorted, avoiding a full shuffle.
    """
    materialized = materialize(rows, "split")
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = (_BUCKETS_PER_TASK * num_partitions).bit_length()
    # Hashing a single 64-bit integer is collision-free, so there are no ties. The struct makes the join key null-safe.
    row_hash = F.xxhash64(F.lit(seed), "id")
    stratum = F.struct(F.col(stratify_by) if stratify_by else F.lit(0))
    hashed = materialized.withColumns(
        {
            "stratum": stratum,
            "draw": row_hash,
            "bucket": F.shiftright(row_hash, 64 - bucket_bits),
        }
    )
    boundaries, (class_count,) = checkpoint_with_aggregates(
        _find_boundary_buckets(hashed, test_share), "count(*)"
    )
    rank = F.row_number().over(Window.partitionBy("stratum").orderBy("draw"))
    ranked = hashed.join(
        broadcast_if_small(boundaries, class_count), ["stratum", "bucket"]
    ).withColumn("place", rank)
    cutoffs = checkpoint(
        ranked.filter("place = still_needed").selectExpr("stratum", "draw AS last_draw")
    )
    with_cutoffs = hashed.join(
        broadcast_if_small(cutoffs, class_count), "stratum", "left"
    )
    return with_cutoffs.select(
        *rows.columns, F.expr("(draw <= last_draw) IS TRUE AS is_test")
    )


def _find_boundary_buckets(hashed: DataFrame, test_share: Fraction) -> DataFrame:
    """For each class with test rows, find its cutoff ``bucket`` and the number of rows ``still_needed`` from it.

    Rounding the cumulative quota instead of each class's quota ensures that they sum to the exact test set size.
    """
    keys = ["stratum", "bucket"]
    histogram, (bucket_count, total_rows) = checkpoint_with_aggregates(
        hashed.groupBy(*keys).count(), "count(*)", "sum(count)"
    )
    class_window = Window.partitionBy("stratum")
    bucket_start = F.col("so_far") - F.col("count")
    cumulative_counts = add_global_running_total(
        histogram, keys, "count", bucket_count
    ).withColumns(
        {
            "class_start": F.min(bucket_start).over(class_window),
            "class_end": F.max("so_far").over(class_window),
        }
    )

    def compute_quota(count_col: str) -> Column:
        test_size = math.ceil((total_rows or 0) * test_share)
        return F.expr(
            f"cast({count_col} AS decimal(19, 0)) * {test_size} div {total_rows or 1}"
        )

    remaining_quota = (
        compute_quota("class_end")
        - compute_quota("class_start")
        - (bucket_start - F.col("class_start"))
    )
    boundaries = cumulative_counts.filter(remaining_quota.between(1, F.col("count")))
    return boundaries.select("stratum", "bucket", remaining_quota.alias("still_needed"))


def temporal_split(rows: DataFrame, test_share: Fraction = TEST_SHARE) -> DataFrame:
    """Flag the last ``ceil(row_count * test_share)`` rows, ordered by ``request_time`` and ``id``, as ``is_test``."""
    numbered = number_rows(rows, ["request_time", "id"])
    is_test = F.col(POSITION) > numbered.count - math.ceil(numbered.count * test_share)
    return numbered.rows.withColumn("is_test", is_test).drop(POSITION, SLICE)


def assign_group_folds(
    rows: DataFrame, group_col: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column by distributing the distinct values of ``group_col`` randomly and evenly across folds."""
    groups = number_rows(
        rows.select(group_col).distinct(),
        [F.xxhash64(F.lit(seed), group_col), group_col],
    )
    if groups.count < num_folds:
        raise ValueError(
            f"{num_folds} folds need at least {num_folds} values of {group_col}, but there are {groups.count}."
        )
    return rows.join(
        groups.rows.select(
            group_col, ((F.col(POSITION) - 1) % num_folds).cast("int").alias("fold")
        ),
        group_col,
    )
