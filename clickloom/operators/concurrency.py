"""Concurrency metrics for in-flight requests and the database connections they hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.times import MICROS_PER_SECOND, from_micros, to_micros
from clickloom.operators.ordering import number_rows, add_running_totals
from clickloom.operators.timings import STAGES

_MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
# Exceeds the calendar range, so a capped stage still overlaps every hour, while the sum of four fits in 64 bits.
_MAX_STAGE_SECONDS = 1e12


def compute_hourly_peaks(timings: DataFrame) -> DataFrame:
    """Compute request count, peak requests and connections, and busy seconds for each hour with a finished request.

    A request is in flight for the sum of its stages and holds a connection during the last stage. Stages are rounded
    to microseconds, and both intervals end at ``finished_at``. Intervals are half-open, ``[start, end)``, and count in
    every clock hour they overlap. ``peak_at`` is the first timestamp in the hour with ``peak_requests`` in flight.

    Uses a sweep line over the start and end events. Running totals are computed per partition,
    so neither a busy hour nor a multi-year interval causes task skew.
    """
    end = to_micros(F.col("finished_at"))
    db_micros = _to_micros("db_insert_seconds")
    spans = timings.select(
        end.alias("end"),
        sum(map(_to_micros, STAGES)).alias("whole"),
        db_micros.alias("connected"),
    )
    events = spans.selectExpr(f"""stack(4,
            end - whole, 1, 0, 0,
            end - connected, 0, 1, 0,
            end, -1, -1, 1,
            end - pmod(end, {_MICROS_PER_HOUR}), 0, 0, 0
        ) AS (instant, opened, connecting, finished)""")
    deltas = events.groupBy("instant").agg(
        *(F.sum(name).alias(name) for name in events.columns[1:])
    )
    total_cols = {"in_flight": "opened", "connections": "connecting"}
    running_totals = add_running_totals(
        number_rows(deltas, ["instant"]).rows, ["instant"], total_cols
    )

    instant = F.col("instant")
    in_flight = F.col("in_flight")
    hour_offset = F.pmod(instant, _MICROS_PER_HOUR)
    # An idle-to-busy transition adds the rest of the hour, and busy-to-idle subtracts it. Each hour starts as idle.
    busy_delta = (in_flight > 0).cast("int") - (
        (in_flight > F.col("opened")) & (hour_offset > 0)
    ).cast("int")
    hourly = running_totals.groupBy((instant - hour_offset).alias("hour")).agg(
        F.sum("finished").alias("requests"),
        F.max(in_flight).alias("peak_requests"),
        F.min_by(instant, F.struct(-in_flight, instant)).alias("peak_at"),
        F.max("connections").alias("peak_connections"),
        (
            F.sum(busy_delta * (_MICROS_PER_HOUR - hour_offset)) / MICROS_PER_SECOND
        ).alias("busy_seconds"),
    )
    timestamp_cols = {name: from_micros(F.col(name)) for name in ("hour", "peak_at")}
    return (
        hourly.filter("requests > 0")
        .withColumns(timestamp_cols)
        .withColumnRenamed("hour", "hour_start")
    )


def _to_micros(stage: str) -> Column:
    return F.round(
        F.least(F.zeroifnull(stage), F.lit(_MAX_STAGE_SECONDS)) * MICROS_PER_SECOND
    ).cast("long")
