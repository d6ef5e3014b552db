"""Check that every catalog query with reference SQL returns the same result as that SQL."""

import pytest

from clickloom.plans.catalog import discover_queries, get_query_sql
from tests.support import assert_rows

CASES = [
    pytest.param(
        get_query_sql(query),
        data,
        marks=pytest.mark.query(name, data=data),
        id=f"{name}-{data}",
    )
    for data in ("sample", "empty")
    for name, query in discover_queries().items()
    if get_query_sql(query)
]


@pytest.mark.parametrize(("sql", "data"), CASES)
def test_query_matches_reference_sql(result, run_sql, sql, data):
    expected = run_sql(sql, data)
    assert result.columns == expected.columns
    assert_rows(result.rows, expected.rows)
    assert result.rows or data == "empty"
