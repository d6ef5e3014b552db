"""Reports on the request log and the error log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.http import DENIED, SERVED, has_status
from clickloom.functions.text import null_if_blank, lower_or_blank, collation_key
from clickloom.functions.times import floor_time, bucket_start, time_bucket
from clickloom.operators.ordering import POSITION, number_rows, top_per_group

AUDIENCE_DIMENSIONS = ("gender", "age_group", "income_group", "time_of_day")

_SECONDS_PER_HOUR = 3_600


def _count_requests() -> Column:
    return F.count("*").alias("requests")


def _count_successful() -> Column:
    return F.count_if(has_status(SERVED)).alias("successful")


def _count_banned() -> Column:
    return F.count_if("is_banned").alias("banned")


def count_outcomes(logs: DataFrame) -> DataFrame:
    """Return one row with ``successful``, ``unsuccessful`` and ``banned`` request counts.

    The first two are null for an empty log. ``banned`` counts requests from a restricted country
    regardless of status, so it can exceed the number of denials.
    """
    is_served = has_status(SERVED)
    return logs.agg(
        F.sum(is_served.cast("int")).alias("successful"),
        F.sum((~is_served).cast("int")).alias("unsuccessful"),
        _count_banned(),
    )


def count_exact_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per exact value (``label``) of each column (``report``) in one pass. Supports streaming."""
    unpivoted = df.unpivot([], list(columns), "report", "label")
    return unpivoted.groupBy("report", "label").agg(F.count("*").alias("request_count"))


def merge_label_variants(counts: DataFrame) -> DataFrame:
    """Sum the counts of labels that differ only in case or accents, keeping the label that sorts first.

    Collation keys are computed on pre-aggregated labels rather than on every log row.
    """
    return (
        counts.groupBy("report", collation_key("label"))
        .agg(
            F.min("label").alias("label"), F.sum("request_count").alias("request_count")
        )
        .select("report", "label", "request_count")
    )


def count_groups(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combine :func:`count_exact_labels` and :func:`merge_label_variants` in one aggregation for stateful streaming."""
    unpivoted = df.unpivot([], list(columns), "report", "label")
    return unpivoted.groupBy("report", collation_key("label").alias("group")).agg(
        F.min("label").alias("label"), F.count("*").alias("request_count")
    )


def _order_by_count_desc() -> list[Column]:
    return [F.desc("request_count"), F.asc_nulls_last("label")]


def get_top_groups(groups: DataFrame, top_n: int, *extra_cols: str) -> DataFrame:
    """Return each report's ``top_n`` largest groups with their rank (``place``), breaking ties by ascending label."""
    return top_per_group(groups, ["report"], _order_by_count_desc(), top_n).select(
        "report", "place", "label", "request_count", *extra_cols
    )


def rank_all_groups(groups: DataFrame) -> DataFrame:
    """Rank all groups of a single report in :func:`get_top_groups` order. Scales to any number of groups."""
    return number_rows(groups, _order_by_count_desc()).rows.select(
        "report", F.col(POSITION).cast("int").alias("place"), "label", "request_count"
    )


def summarize_country_traffic(logs: DataFrame) -> DataFrame:
    """Aggregate requests, outcomes, exact distinct clients and traffic share per lowercased country."""
    return (
        logs.groupBy(lower_or_blank("country").alias("country"))
        .agg(
            _count_requests(),
            _count_successful(),
            F.count_if(has_status(DENIED)).alias("denied"),
            _count_banned(),
            F.count_distinct(null_if_blank("client_ip")).alias("client_count"),
        )
        .withColumn("share", F.col("requests") / logs.agg(F.count("*")).scalar())
    )


def build_audience_cube(
    logs: DataFrame, dimensions: Sequence[str] = AUDIENCE_DIMENSIONS
) -> DataFrame:
    """Count requests for every combination of lowercased dimensions, including all subtotals.

    A rolled-up dimension shows ``(all)`` and sets its bit in ``rolled_up``; the last dimension is the
    least significant bit. ``cube`` multiplies its input rows, so the log is pre-aggregated first.
    """
    base_counts = logs.groupBy(
        *(lower_or_blank(name).alias(name) for name in dimensions)
    ).agg(_count_requests(), _count_successful(), _count_banned())
    measures = ["requests", "successful", "banned"]
    return (
        base_counts.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select("rolled_up", *dimensions, *measures)
        .fillna("(all)", list(dimensions))
    )


def top_files_per_country(logs: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most served files per lowercased country, with their share of its served requests."""
    served_counts = (
        logs.filter(has_status(SERVED))
        .groupBy(lower_or_blank("country").alias("country"), "requested_file")
        .agg(F.count("*").alias("served"))
    )
    country_totals = served_counts.groupBy("country").agg(
        F.sum("served").alias("total")
    )
    return (
        top_per_group(
            served_counts, ["country"], [F.desc("served"), "requested_file"], top_n
        )
        .join(country_totals, "country")
        .select(
            "country",
            "place",
            "requested_file",
            "served",
            (F.col("served") / F.col("total")).alias("share"),
        )
    )


def summarize_file_errors(error_logs: DataFrame, objects: DataFrame) -> DataFrame:
    """Aggregate errors per file and code, flag existing files and suggest case-insensitive matches for the rest."""
    errors = error_logs.groupBy("requested_file", "error_code").agg(
        F.count("*").alias("error_count"),
        F.min("request_time").alias("first_time"),
        F.max("request_time").alias("last_time"),
        F.count_distinct(F.to_date("request_time")).alias("day_count"),
    )
    names = objects.select("object_name")
    suggestions = names.groupBy(F.lower("object_name").alias("lowered")).agg(
        F.min("object_name").alias("lookalike")
    )
    exists_now = F.col("object_name").isNotNull()
    return (
        errors.join(names, F.col("requested_file") == F.col("object_name"), "left")
        .join(suggestions, F.lower("requested_file") == F.col("lowered"), "left")
        .select(
            *errors.columns,
            exists_now.alias("exists_now"),
            F.when(~exists_now, F.col("lookalike")).alias("suggestion"),
        )
    )


def summarize_object_usage(objects: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each object's served count and last served time. ``idle_days`` is as of the log's last date."""
    usage = (
        logs.filter(has_status(SERVED))
        .groupBy(F.col("requested_file").alias("object_name"))
        .agg(F.count("*").alias("served"), F.max("request_time").alias("last_served"))
    )
    last_date = logs.agg(F.to_date(F.max("request_time"))).scalar()
    sizes = objects.select(
        "object_name", F.octet_length("content_bytes").cast("long").alias("size_bytes")
    )
    return (
        sizes.join(usage, "object_name", "left")
        .fillna({"served": 0})
        .select(
            "object_name",
            "size_bytes",
            "served",
            (F.col("served") * F.col("size_bytes")).alias("bytes_served"),
            "last_served",
            F.datediff(last_date, F.to_date("last_served")).alias("idle_days"),
        )
    )


def detect_failure_spikes(
    logs: DataFrame, baseline_hours: int = 24, factor: int = 2, min_failures: int = 10
) -> DataFrame:
    """Compare each hour's failure rate with its trailing baseline and flag spikes.

    Each hour's counts are exploded to the later hours whose baseline includes it, avoiding an ordered window.
    """
    hourly = logs.groupBy(
        time_bucket(F.col("request_time"), _SECONDS_PER_HOUR).alias("hour")
    ).agg(_count_requests(), F.count_if(~has_status(SERVED)).alias("failures"))
    is_current = F.col("ahead") == 0
    # Cross-multiply to compare the two rates exactly; decimals cannot overflow here.
    is_elevated = F.expr(
        "cast(failures AS decimal(19)) * earlier_requests"
        f" > cast(earlier_failures AS decimal(19)) * requests * {factor:d}"
    )
    return (
        hourly.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(baseline_hours)))
        )
        .groupBy((F.col("hour") + F.col("ahead")).alias("hour"))
        .agg(
            *(
                F.sum(F.when(is_current, F.col(name))).alias(name)
                for name in ("requests", "failures")
            ),
            *(
                F.sum(F.when(~is_current, F.col(name))).alias(f"earlier_{name}")
                for name in ("requests", "failures")
            ),
        )
        .filter("requests IS NOT NULL")
        .select(
            bucket_start(F.col("hour"), _SECONDS_PER_HOUR).alias("hour_start"),
            "requests",
            "failures",
            F.try_divide("failures", "requests").alias("failure_rate"),
            F.try_divide("earlier_failures", "earlier_requests").alias("baseline_rate"),
            F.coalesce(
                (F.col("failures") >= min_failures) & is_elevated, F.lit(False)
            ).alias("is_spike"),
        )
    )


def count_hourly_statuses(logs: DataFrame) -> DataFrame:
    """Count total and banned requests per clock hour and status. Supports streaming."""
    hour_start = floor_time(F.col("request_time"), _SECONDS_PER_HOUR).alias(
        "hour_start"
    )
    return logs.groupBy(hour_start, "status_code").agg(
        _count_requests(), _count_banned()
    )


def build_daily_file_summary(logs: DataFrame) -> DataFrame:
    """Return total, successful and banned request counts and the latest request time per date and file."""
    return logs.groupBy(
        F.to_date("request_time").alias("request_date"), "requested_file"
    ).agg(
        _count_requests(),
        _count_successful(),
        _count_banned(),
        F.max("request_time").alias("last_time"),
    )


def combine_file_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two :func:`build_daily_file_summary` results into the summary of their combined log rows."""
    return (
        left.unionByName(right)
        .groupBy("request_date", "requested_file")
        .agg(
            *(F.sum(name).alias(name) for name in ("requests", "successful", "banned")),
            F.max("last_time").alias("last_time"),
        )
    )
