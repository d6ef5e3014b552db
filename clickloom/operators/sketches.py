"""Approximate aggregations over the request log using small, mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.text import null_if_blank, lower_or_blank

# Per-partition sketches are first merged into this many groups to avoid merging them all in one task.
_MERGE_GROUPS = 256


def build_daily_client_sketches(logs: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Return the exact ``requests`` count and a HyperLogLog sketch of ``clients`` per date and lowercased country.

    With 14 bits a sketch takes about 16 KB at most, and its standard error is 0.8%.
    """
    group_keys = [
        F.to_date("request_time").alias("request_date"),
        lower_or_blank("country").alias("country"),
    ]
    return logs.groupBy(*group_keys).agg(
        F.count("*").alias("requests"),
        F.hll_sketch_agg(null_if_blank("client_ip"), sketch_bits).alias("clients"),
    )


def estimate_clients_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into request counts and estimated distinct clients per day, week and month."""
    periods = F.expr(
        "stack(3, 'day', request_date, 'week', trunc(request_date, 'week'), 'month', trunc(request_date, 'month'))"
    )
    return (
        daily_sketches.select("*", periods.alias("grain", "period_start"))
        .groupBy("grain", "period_start", "country")
        .agg(
            F.sum("requests").alias("requests"),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("client_count"),
        )
    )


def find_heavy_hitters(
    logs: DataFrame,
    dimensions: Sequence[str] = ("client_ip", "requested_file"),
    min_share: float = 0.001,
) -> DataFrame:
    """Find the most frequent values of each dimension in one pass, without shuffling log rows.

    Every value with at least ``min_share`` of the rows is returned, and none with less than half of that.
    A frequent-items sketch with ``12 / min_share`` counters overcounts by less than a quarter of
    ``min_share``, so a threshold of ``0.75 * min_share`` satisfies both guarantees.
    """
    num_counters = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        logs.select(
            F.pmod(F.spark_partition_id(), _MERGE_GROUPS).alias("merge_group"),
            *dimensions,
        )
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("total_requests"),
            *(
                F.call_function(
                    "approx_top_k_accumulate", null_if_blank(name), F.lit(num_counters)
                ).alias(name)
                for name in dimensions
            ),
        )
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    return (
        partial_sketches.unpivot(
            "total_requests", list(dimensions), "dimension", "sketch"
        )
        .groupBy("dimension")
        .agg(
            F.sum("total_requests").alias("total_requests"),
            merged_sketch.alias("sketch"),
        )
        .select(
            "dimension", F.inline(estimates).alias("item", "requests"), "total_requests"
        )
        .filter(
            F.col("item").isNotNull()
            & (F.col("requests") >= F.col("total_requests") * min_share * 0.75)
        )
    )
