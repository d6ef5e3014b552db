"""Data drift between new traffic and the models' training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import join_summary
from clickloom.operators.models.features import FeatureSet


def compute_weekly_drift(
    train_rows: DataFrame, new_rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute ``new_rows``, ``unseen_rows`` and ``distance`` per ``week_start`` and ``column_name`` of the new data.

    Values are compared after feature preprocessing. ``distance`` is the total variation distance between the weekly
    and training distributions, from 0 to 1, or null if there are no training rows. Both distributions sum to 1, so it
    equals the sum of the increases in relative frequency, and values absent from the week can be ignored.
    """
    week_start = F.trunc(F.to_date("request_time"), "week")
    with_week = new_rows.withColumn("week_start", week_start)
    weekly_totals = with_week.groupBy("week_start").agg(F.count("*").alias("new_rows"))
    baseline = _value_counts(train_rows, columns).withColumnRenamed("count", "trained")
    counts = join_summary(
        _value_counts(with_week, columns, "week_start"),
        baseline,
        ["column_name", "value"],
        "left",
    )
    baseline_frequency = F.try_divide(
        F.zeroifnull("trained"), train_rows.agg(F.count("*")).scalar()
    )
    # Broadcast the totals: there are few weeks, and shuffling by week would send each week's values to a single task.
    with_totals = counts.join(F.broadcast(weekly_totals), "week_start")
    frequency_deltas = with_totals.withColumn(
        "gain", F.expr("count / new_rows") - baseline_frequency
    )
    return frequency_deltas.groupBy("week_start", "column_name").agg(
        F.max("new_rows").alias("new_rows"),
        F.sum(F.nvl2("trained", F.lit(0), "count")).alias("unseen_rows"),
        F.sum(F.when(F.col("gain") < 0, 0.0).otherwise(F.col("gain"))).alias(
            "distance"
        ),
    )


def _value_counts(rows: DataFrame, columns: Sequence[str], *by: str) -> DataFrame:
    features = FeatureSet.of(rows, columns)
    values = rows.select(
        *by, *(features.value(name).cast("string").alias(name) for name in columns)
    )
    return (
        values.unpivot(list(by), list(columns), "column_name", "value")
        .groupBy(*by, "column_name", "value")
        .count()
    )
