"""Request latency metrics by processing stage.

A skipped stage has a null duration. Averages divide by all requests, including those that skipped the
stage, so the four stage averages sum to the average request latency.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import join_with_range_pruning
from clickloom.operators.ordering import (
    POSITION,
    SLICE,
    add_group_running_total,
    number_rows,
    add_running_totals,
)
from clickloom.scratch import checkpoint

STAGES = (
    "header_extract_seconds",
    "gcs_read_seconds",
    "response_send_seconds",
    "db_insert_seconds",
)
SNAPSHOT_INTERVAL = 1_000
SLOW_STAGE_SECONDS = 0.5
EXACT_PERCENTILES = (50, 95, 99)
APPROXIMATE_PERCENTILES = (50, 90, 99)


def _stage_sums() -> list[Column]:
    return [
        F.count("*").alias("requests"),
        *(F.zeroifnull(F.sum(stage)).alias(stage) for stage in STAGES),
    ]


def compute_stage_totals(timings: DataFrame) -> DataFrame:
    """Return one row with the ``requests`` count and each stage's total duration. Supports streaming."""
    return timings.agg(*_stage_sums())


def unpivot_stages(totals: DataFrame) -> DataFrame:
    """Unpivot stage totals into one row per stage with its total and average duration."""
    id_cols = [name for name in totals.columns if name not in STAGES]
    return (
        totals.filter("requests > 0")
        .unpivot(id_cols, list(STAGES), "stage", "total_seconds")
        .withColumn("average_seconds", F.col("total_seconds") / F.col("requests"))
    )


def build_summary_struct() -> Column:
    """Build a struct of ``requests``, ``totals`` and ``averages`` for JSON output. Requires ``requests > 0``."""
    averages = F.struct(
        *((F.col(stage) / F.col("requests")).alias(stage) for stage in STAGES)
    )
    return F.struct(
        "requests", F.struct(*STAGES).alias("totals"), averages.alias("averages")
    )


def build_timing_snapshots(
    timings: DataFrame,
    interval: int = SNAPSHOT_INTERVAL,
    previous: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return cumulative :func:`compute_stage_totals` after every ``interval`` finished requests and after the last.

    Rows are pre-aggregated per interval and slice, which shrinks the input to the running totals by a
    factor of about ``interval``. An interval below 1 is treated as 1. ``previous`` is the last snapshot
    of earlier requests, from which the totals continue.
    """
    interval = max(interval, 1)
    offsets = {
        name: previous[name] if previous else 0 for name in ("requests", *STAGES)
    }
    ordered = number_rows(timings, ["finished_at", "request_id"])
    bucket = F.expr(
        f"({POSITION} - 1 + {offsets['requests']:d}) div {interval:d}"
    ).alias("stretch")
    bucket_totals = ordered.rows.groupBy(SLICE, bucket).agg(
        F.max_by("request_id", POSITION).alias("last_request_id"), *_stage_sums()
    )
    totals = add_running_totals(
        checkpoint(bucket_totals), ["stretch"], {name: name for name in offsets}
    )
    totals = totals.withColumns(
        {name: F.col(name) + offset for name, offset in offsets.items()}
    )
    bucket_end = F.least(
        (F.col("stretch") + 1) * interval, F.lit(offsets["requests"] + ordered.count)
    )
    return totals.filter(F.col("requests") == bucket_end).select(
        "requests", "last_request_id", *STAGES
    )


def latency_by_status(timings: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute average, exact nearest-rank percentile and maximum latencies per status and stage.

    Timings with no matching log row get status 0. Spark's exact ``percentile`` collects a group's values
    in one task, so this builds a histogram of durations with a distributed running total instead. Each
    percentile is the smallest duration whose cumulative count reaches that percentage of the group.
    """
    group_keys = ["status_code", "stage"]
    statuses = logs.select(F.col("id").alias("request_id"), "status_code")
    histogram = (
        join_with_range_pruning(timings, statuses, ["request_id"], "left")
        .fillna({"status_code": 0})
        .unpivot("status_code", list(STAGES), "stage", "seconds")
        .groupBy(*group_keys, "seconds")
        .agg(F.count("*").alias("requests"), F.count("seconds").alias("timed"))
    )
    return (
        add_group_running_total(histogram, group_keys, ["seconds"], "timed")
        .groupBy(*group_keys)
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("timed").alias("timed"),
            (
                F.zeroifnull(F.sum(F.col("seconds") * F.col("timed")))
                / F.sum("requests")
            ).alias("average_seconds"),
            *(
                F.expr(
                    f"min(if(so_far * 100 >= group_total * {percent}, seconds, NULL)) AS p{percent}"
                )
                for percent in EXACT_PERCENTILES
            ),
            F.max("seconds").alias("max_seconds"),
        )
    )


def approximate_daily_percentiles(
    timings: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate percentiles per date and stage, with a relative rank error of at most ``1 / accuracy``."""
    fractions = [percent / 100 for percent in APPROXIMATE_PERCENTILES]

    def summarize_stage(stage: str) -> Column:
        quantiles = F.percentile_approx(stage, fractions, accuracy)
        percentiles = [
            quantiles[index].alias(f"p{percent}")
            for index, percent in enumerate(APPROXIMATE_PERCENTILES)
        ]
        return F.struct(F.count(stage).alias("timed"), *percentiles).alias(stage)

    return (
        timings.groupBy(F.to_date("finished_at").alias("finish_date"))
        .agg(*map(summarize_stage, STAGES))
        .unpivot("finish_date", list(STAGES), "stage", "summary")
        .select("finish_date", "stage", "summary.*")
    )


def filter_slow_requests(
    timings: DataFrame, threshold_seconds: float = SLOW_STAGE_SECONDS
) -> DataFrame:
    """Return requests where any stage exceeds the threshold. Ties for slowest stage are broken alphabetically."""
    max_duration = F.greatest(*STAGES)
    return timings.filter(max_duration > threshold_seconds).select(
        "request_id",
        sum(F.zeroifnull(stage) for stage in STAGES).alias("total_seconds"),
        F.coalesce(
            *(F.when(F.col(stage) == max_duration, stage) for stage in sorted(STAGES))
        ).alias("slowest_stage"),
    )
