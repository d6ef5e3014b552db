"""Track each IP address's reported country over time as validity periods (SCD Type 2).

An *observation* is a log row with both an address and a country. Ordered by time and ID, an address's consecutive
observations with the same country form a *period*. Each period stores its first and last observation, so new data can
be merged incrementally. A period is only rebuilt when a late-arriving observation of another country falls inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import broadcast_if_small, join_summary, build_key_set
from clickloom.operators.ordering import (
    as_of_join,
    add_group_running_total,
    forward_fill,
)
from clickloom.scratch import checkpoint_with_aggregates, materialize
from clickloom.session import get_rows_per_small_task

PERIOD_COLUMNS = """client_ip string, period_no long, country string, valid_from timestamp_ntz,
    valid_to timestamp_ntz, requests long, first_id long, last_time timestamp_ntz, last_id long"""

_START = ["valid_from", "first_id"]
_LAST = ["last_time", "last_id"]
_IS_WITHIN = "(valid_from AS time, first_id AS id) <= (recent.last_time AS time, recent.last_id AS id)"
# Whether a new observation could fall inside a period. Null timestamps sort first.
_IS_EXPOSED = "last_time >= first_new OR valid_from IS NULL"


def sightings(logs: DataFrame) -> DataFrame:
    """Extract observations from log rows with a non-empty ``client_ip`` and ``country``, lowercasing the country."""
    valid_logs = logs.filter("client_ip != '' AND country != ''")
    return valid_logs.select(
        "id", "client_ip", "request_time", F.lower("country").alias("country")
    )


def arrivals(new: DataFrame) -> DataFrame:
    """Materialize the earliest time (``first_new``), ``row_count`` and ID range of the new observations per address."""
    summary_aggs = [
        F.min("request_time").alias("first_new"),
        F.count("*").alias("row_count"),
    ]
    id_bounds = [F.min("id").alias("lowest_id"), F.max("id").alias("highest_id")]
    return materialize(
        new.groupBy("client_ip").agg(*summary_aggs, *id_bounds), "arrivals"
    )


def merge_observations(
    periods: DataFrame,
    new: DataFrame,
    history: DataFrame,
    new_summary: DataFrame | None = None,
) -> DataFrame:
    """Merge materialized ``new`` observations into the stored periods, giving the same result as a full rebuild.

    ``periods`` must include every period that is open or ends at or after the first new observation. ``history``
    holds the observations they were built from, and is only used for periods that must be split. If :func:`arrivals`
    has already been computed for ``new``, pass it as ``new_summary``.
    """
    new_summary = arrivals(new) if new_summary is None else new_summary
    first_times = new_summary.select("client_ip", "first_new")
    row_counts = new_summary.select("client_ip", "row_count")
    is_affected = F.expr(
        "first_new IS NOT NULL AND (valid_to IS NULL OR valid_to >= first_new)"
    )
    flagged_df = join_summary(periods, first_times, ["client_ip"], "left")
    flagged_df = flagged_df.select(
        *periods.columns,
        is_affected.alias("reached"),
        F.expr(_IS_EXPOSED).alias("exposed"),
    )
    flagged_df = materialize(flagged_df, "periods")
    split_candidates = flagged_df.filter("reached AND exposed").drop(
        "reached", "exposed", "valid_to"
    )
    flagged_df = flagged_df.drop("exposed")
    affected_periods = flagged_df.filter("reached").drop("reached", "valid_to")
    runs = _observations_to_runs(new)
    if not affected_periods.isEmpty():
        existing_runs = _split_interrupted_periods(
            affected_periods, split_candidates, runs, history
        )
        runs = runs.unionByName(existing_runs)
        row_counts = row_counts.union(existing_runs.select("client_ip", F.lit(1)))
    return (
        flagged_df.filter("NOT reached")
        .drop("reached")
        .unionByName(_runs_to_periods(runs, row_counts))
    )


def _observations_to_runs(observations: DataFrame) -> DataFrame:
    """Convert each observation to a single-request run with no period number or ``valid_to``."""
    return observations.selectExpr(
        "client_ip",
        "bigint(NULL) AS period_no",
        "country",
        "request_time AS valid_from",
        "1L AS requests",
        "id AS first_id",
        "request_time AS last_time",
        "id AS last_id",
    )


def _split_interrupted_periods(
    periods: DataFrame, split_candidates: DataFrame, runs: DataFrame, history: DataFrame
) -> DataFrame:
    """Replace each period that is interrupted by a run of another country with its individual observations.

    Only ``split_candidates``, the periods that do not precede all runs for their address, are checked.
    """
    split_candidates, (candidate_count, max_last_time) = checkpoint_with_aggregates(
        split_candidates, "count(*)", "string(max(last_time))"
    )
    if not candidate_count:
        return periods
    max_last_time = F.lit(max_last_time).cast("timestamp_ntz")
    # A run that starts after every period cannot fall inside one. Null timestamps sort first.
    late_runs = materialize(
        runs.filter(F.isnull("valid_from") | (F.col("valid_from") <= max_last_time)),
        "late-runs",
    )
    conflicting_runs = as_of_join(
        late_runs, split_candidates, "client_ip", _START
    ).filter(f"country != recent.country AND {_IS_WITHIN}")
    periods_to_split = materialize(
        conflicting_runs.select("client_ip", "recent.*").distinct(), "split-periods"
    )
    time_range = periods_to_split.selectExpr(
        "string(min(valid_from))", "string(max(last_time))"
    ).first()
    if time_range[0] is None:
        return periods
    pruned_history = history.filter(
        F.col("request_time").between(
            *(F.lit(bound).cast("timestamp_ntz") for bound in time_range)
        )
    )
    pruned_history = materialize(
        pruned_history.join(
            build_key_set(periods_to_split, "client_ip"), "client_ip", "left_semi"
        ),
        "nearby-sightings",
    )
    split_runs = as_of_join(
        _observations_to_runs(pruned_history), periods_to_split, "client_ip", _START
    ).filter(f"recent IS NOT NULL AND {_IS_WITHIN}")
    split_runs = split_runs.withColumn("period_no", F.col("recent.period_no")).drop(
        "recent"
    )
    return materialize(
        periods.join(
            periods_to_split, ["client_ip", "period_no"], "left_anti"
        ).unionByName(split_runs),
        "runs",
    )


def _runs_to_periods(runs: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Merge runs into periods, slicing only skewed addresses whose total ``row_count`` exceeds the per-task limit."""
    totals = row_counts.groupBy("client_ip").agg(F.sum("row_count").alias("row_count"))
    skewed_keys = totals.filter(F.col("row_count") > get_rows_per_small_task()).select(
        "client_ip"
    )
    skewed_keys, (skewed_count,) = checkpoint_with_aggregates(skewed_keys, "count(*)")
    if not skewed_count:
        return _merge_consecutive_runs(runs, fits_task=True)
    skewed_keys = broadcast_if_small(skewed_keys, skewed_count)
    skewed_runs = materialize(
        runs.join(skewed_keys, "client_ip", "left_semi"), "crowded-runs"
    )
    non_skewed_runs = runs.join(skewed_keys, "client_ip", "left_anti")
    return _merge_consecutive_runs(non_skewed_runs, fits_task=True).unionByName(
        _merge_consecutive_runs(skewed_runs, fits_task=False)
    )


def _merge_consecutive_runs(runs: DataFrame, fits_task: bool) -> DataFrame:
    """Merge each address's consecutive same-country runs into periods, numbered from its first run's ``period_no``.

    Set ``fits_task`` when every address fits in one task: no skew sampling is needed and all steps share one shuffle.
    """
    fill_input_df = runs.withColumn("offer", F.struct(*_START, "country"))
    lagged_df = forward_fill(
        fill_input_df,
        ["client_ip"],
        _START,
        sized_like=runs.limit(0) if fits_task else runs,
    )
    period_increment = F.expr(
        "nvl2(recent, bigint(country != recent.country), coalesce(period_no, 1))"
    )
    increments_df = lagged_df.select(
        *runs.columns,
        period_increment.alias("step"),
        F.expr("country != recent.country").alias("closes"),
    )
    numbered_df = add_group_running_total(
        increments_df, ["client_ip"], _START, "step", fits_task
    )
    # A run that closes the previous period emits an extra row for that period, carrying only its valid_to.
    exploded_df = numbered_df.withColumn(
        "is_end", F.expr("explode(if(closes, array(false, true), array(false)))")
    ).selectExpr(
        "client_ip",
        "if(is_end, so_far - 1, so_far) AS period_no",
        "if(is_end, valid_from, NULL) AS valid_to",
        *(
            f"if(is_end, NULL, {name}) AS {name}"
            for name in ("country", "requests", *_START, *_LAST)
        ),
    )
    first_observation, last_observation = (
        F.when(F.isnull("valid_to"), F.struct(*cols)) for cols in (_START, _LAST)
    )
    periods = exploded_df.groupBy("client_ip", "period_no").agg(
        *(F.max(name).alias(name) for name in ("country", "valid_to")),
        F.sum("requests").alias("requests"),
        F.min(first_observation).alias("first"),
        F.max(last_observation).alias("last"),
    )
    return periods.select("*", "first.*", "last.*").drop("first", "last")
