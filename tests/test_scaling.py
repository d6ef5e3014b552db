"""Tests for physical plan properties that small results cannot reveal, such as skew handling and scan pruning."""

import re

import pytest
from pyspark.sql import functions as F

from clickloom.operators import joins, visits
from clickloom.operators.models.lookup import fit_lookup, predict_country
from clickloom.operators.normalize import to_flat_facts, build_training_rows
from clickloom.plans.catalog import discover_queries
from clickloom.scratch import materialize
from clickloom.session import scoped_settings
from tests.support import assert_rows, log_row, table

# Simulate large data: disable automatic broadcast joins and lower the skewed partition threshold to a few kilobytes.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def hot_logs(spark):
    """Return skewed logs in which one IP address sends a third of all requests, all in the same second."""
    template = table(spark, "request_logs", [log_row(0)]).drop("id", "client_ip")
    logs = template.withColumn(
        "id", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(30_000)))
    ).repartition(8)
    return materialize(
        logs.withColumn("client_ip", F.expr("if(id % 3 = 0, 'hot', string(id % 997))")),
        "test-logs",
    )


def with_addresses(logs):
    ids = logs.sparkSession.range(997)
    addresses = ids.selectExpr(
        "if(id = 0, 'hot', string(id)) AS client_ip", "'Peru' AS country"
    )
    return build_training_rows(to_flat_facts(logs).drop("country"), addresses)


@pytest.mark.parametrize(
    "compute",
    [
        lambda logs: predict_country(logs, fit_lookup(logs)),
        lambda logs: with_addresses(logs).groupBy("client_ip").agg(F.max("id")),
        visits.visitor_sessions,
    ],
    ids=["join to a fresh summary", "join before a grouping", "sessions"],
)
def test_skewed_key_is_split_across_tasks(spark, hot_logs, compute):
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        result = compute(hot_logs)
        result.collect()
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "stored", [range(0), range(20, 30), range(7, 30), range(3, 6, 2)], ids=str
)
def test_range_pruning_preserves_join_result(spark, stored):
    left = spark.range(10)
    right = spark.range(stored.start, stored.stop, stored.step).withColumn(
        "found", F.lit(True)
    )
    joined = joins.join_with_range_pruning(left, right, ["id"], "left")
    assert_rows(joined, [(key, key in stored or None) for key in range(10)])
    assert ("Join" in get_executed_plan(joined)) == any(
        key in stored for key in range(10)
    )


@pytest.mark.parametrize(
    "stored", [range(0, 50, 49), range(5, 40)], ids=["stray keys", "many shared keys"]
)
def test_join_prefilters_by_matching_keys_only_within_broadcast_limit(
    spark, monkeypatch, stored
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    left = spark.range(50)
    right = spark.range(stored.start, stored.stop, stored.step).withColumn(
        "found", F.lit(True)
    )
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        joined, unmatched = (
            joins.join_with_range_pruning(left, right, ["id"], how)
            for how in ("left", "left_anti")
        )
        assert_rows(joined, [(key, key in stored or None) for key in range(50)])
        assert_rows(unmatched, [(key,) for key in range(50) if key not in stored])
    assert ("Broadcast" in get_executed_plan(unmatched)) == (len(stored) <= 10)


@pytest.mark.parametrize(
    ("limit", "kept"), [(100, range(50)), (10, range(45, 50)), (9, range(50))]
)
def test_prefilter_applies_only_to_large_table_with_small_key_set(
    spark, monkeypatch, limit, kept
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    assert_rows(
        joins.prefilter_by_keys(
            spark.range(50), "id", spark.range(45, 55).toDF("key"), "key", 50
        ),
        zip(kept),
    )


@pytest.mark.parametrize("length", [5, 500])
def test_key_set_over_byte_limit_is_not_broadcast(spark, monkeypatch, length):
    monkeypatch.setattr(joins, "MAX_BROADCAST_TEXT_BYTES", 1_000)
    df = spark.range(10).selectExpr(f"repeat(string(id), {length}) AS key")
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        assert (
            "Broadcast"
            in get_executed_plan(
                df.join(joins.build_key_set(df, "key"), "key", "left_semi")
            )
        ) == (length == 5)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("validate_requests", "content_bytes"),
        ("failing_files_report", "content_bytes"),
        ("top_countries", "client_ip"),
    ],
)
def test_unused_columns_are_pruned(spark, data_dirs, name, unread):
    scans = re.findall(
        "ReadSchema: (.*)",
        get_executed_plan(discover_queries()[name](spark, str(data_dirs["sample"]))),
    )
    assert scans and not any(unread in scan for scan in scans)


def test_top_n_query_pushes_down_filter_and_limits_before_shuffle(spark, data_dirs):
    plan = get_executed_plan(
        discover_queries()["top_files_per_country"](spark, str(data_dirs["sample"]))
    )
    assert "EqualTo(status_code,200)" in plan
    assert re.search("WindowGroupLimit .* Partial", plan)
