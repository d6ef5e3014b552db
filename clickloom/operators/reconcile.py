"""Reconciliation checks between independently written outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.http import DENIED, has_status
from clickloom.functions.text import lower_or_blank
from clickloom.operators.alerts import with_string_fields
from clickloom.operators.requests import build_error_rows


def find_count_mismatches(
    left: DataFrame, left_count_col: str, right: DataFrame, right_count_col: str
) -> DataFrame:
    """Return rows whose occurrence counts differ between two tables with the same columns, with both counts."""
    combined = left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False))
    )
    return (
        combined.groupBy(*left.columns)
        .agg(
            F.count_if("is_left").alias(left_count_col),
            F.count_if(~F.col("is_left")).alias(right_count_col),
        )
        .filter(F.col(left_count_col) != F.col(right_count_col))
    )


def reconcile_error_log(logs: DataFrame, error_logs: DataFrame) -> DataFrame:
    """Find missing (``lost``) and extra (``surplus``) error log rows. The two logs share no join key."""
    expected = build_error_rows(logs).drop("id")
    actual = error_logs.drop("id")
    mismatches = find_count_mismatches(
        expected, "in_request_log", actual, "in_error_log"
    )
    is_missing = F.col("in_error_log") < F.col("in_request_log")
    return mismatches.withColumn(
        "verdict", F.when(is_missing, "lost").otherwise("surplus")
    )


def reconcile_alerts(logs: DataFrame, messages: DataFrame) -> DataFrame:
    """Return (country, object) pairs whose denial count differs from their distinct alert count."""
    denials = logs.filter(has_status(DENIED)).select(
        lower_or_blank("country").alias("country"),
        F.col("requested_file").alias("object_name"),
    )
    alerts = (
        with_string_fields(messages, *denials.columns)
        .select("message_id", *denials.columns)
        .distinct()
    )
    return find_count_mismatches(
        denials, "denials", alerts.drop("message_id"), "alerts"
    )
