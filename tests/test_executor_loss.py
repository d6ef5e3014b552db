"""Queries return exact results despite repeated loss of shuffle output and cached blocks."""

import pytest

from clickloom.plans.catalog import discover_queries, get_query_sql
from clickloom.session import scoped_settings
from tests.executor_loss import losing_the_executor
from tests.support import assert_rows


@pytest.mark.parametrize(
    "name", ["pagerank_mass_stop", "latency_by_status", "request_ingest_stream"]
)
def test_result_is_unchanged_by_executor_loss(spark, data_dirs, run_sql, name):
    query = discover_queries()[name]
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with scoped_settings(spark, no_coalesce_conf), losing_the_executor(
        spark, pause=0.15
    ) as losses:
        rows = query(spark, str(data_dirs["sample"])).collect()
    assert losses
    assert_rows(rows, run_sql(get_query_sql(query)).rows)
