"""Check report queries on small synthetic datasets against hand-computed results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from clickloom.plans.catalog import discover_queries
from tests.support import (
    arrow_table,
    assert_rows,
    fact_row,
    make_headers,
    log_row,
    request_row,
)

DAY = 86_400
# Test row timestamps are offsets from 02:00 on this date, a Sunday.
FIRST_DAY = date(2025, 3, 9)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name, **tables):
        for table_name, records in tables.items():
            pq.write_table(
                arrow_table(table_name, records), tmp_path / f"{table_name}.parquet"
            )
        return discover_queries()[query_name](spark, str(tmp_path))

    return run_query


def test_migration_precheck(answer):
    logs = [
        log_row(1, age_group="30"),
        log_row(2, age_group="65+", country="france"),
        log_row(3, age_group="about 30", client_ip=None, country=None),
        log_row(4, age_group="2147483648", client_ip=""),
        log_row(2**31 - 1, age_group=None, client_ip="new"),
        log_row(2**31, age_group="2147483647x", gender=None),
    ]
    addresses = [log_row(0), log_row(0, client_ip="", country="")]
    expected = [
        ("already_loaded", 1, 1),
        ("id_too_large", 1, 2**31),
        ("null_text", 2, 3),
        ("no_address", 2, 3),
        ("age_lost", 2, 3),
        ("age_cut", 2, 2),
        ("country_overruled", 2, 2),
    ]
    result_df = answer(
        "migration_precheck",
        request_logs=logs,
        request_facts=[fact_row(1), fact_row(9)],
        ip_addresses=addresses,
    )
    assert_rows(result_df, expected)


def test_header_quality_report(answer):
    padded_duplicate = request_row(
        1,
        headers=make_headers(
            ("X-Country", " Chad\t"), ("x-country", "Chad"), ("X-age", None)
        ),
    )
    conflicting = request_row(
        2, headers=make_headers(("X-COUNTRY", " "), None, ("X-country", "Mali"))
    )
    requests = [
        padded_duplicate,
        padded_duplicate,
        conflicting,
        request_row(3, headers=None),
    ]
    expected = [("x-country", 3, 1, 1, 2, 2, 1), ("x-age", 3, 2, 1, 0, 0, 0)]
    expected += [
        (name, 3, 3, 0, 0, 0, 0)
        for name in ("x-client-ip", "x-gender", "x-income", "x-time")
    ]
    assert_rows(
        answer("header_quality_report", raw_requests=requests),
        [(FIRST_DAY, *row) for row in expected],
    )


def test_client_clock_skew(answer):
    client_times = [
        "2025-03-09 02:01:00",
        "2025-3-9  1:59:0",
        "2025-03-09 02:01:01",
        "2025-03-09 01:00:00",
    ]
    client_times += [
        "2025-03-10 02:00:00",
        "2025-03-08 01:59:59",
        "2025-02-30 02:00:00",
        "2025-03-09T02:00:00",
    ]
    requests = [
        request_row(row_id, headers=make_headers(("X-time", ts)), seconds=0.9)
        for row_id, ts in enumerate(client_times)
    ]
    expected = [("minute", 2, -60, 60), ("hour", 2, -3_600, 61), ("day", 1, DAY, DAY)]
    expected += [("beyond", 1, -DAY - 1, -DAY - 1), ("unusable", 2, None, None)]
    assert_rows(
        answer("client_clock_skew", raw_requests=requests * 2),
        [(FIRST_DAY, *row) for row in expected],
    )


def test_weekly_retention(answer):
    visits = [
        ("a", 0),
        ("a", 1),
        ("a", 2),
        ("a", 15),
        ("b", -6),
        ("c", 1),
        ("c", 7),
        ("c", 8),
        ("", 0),
        (None, 0),
    ]
    logs = [
        log_row(row_id, day * DAY, client_ip=address)
        for row_id, (address, day) in enumerate(visits)
    ]
    expected = [
        (date(2025, 3, 3), *row)
        for row in ((0, 2, 2, 1.0), (1, 1, 2, 0.5), (3, 1, 2, 0.5))
    ]
    expected += [(date(2025, 3, 10), week_offset, 1, 1, 1.0) for week_offset in (0, 1)]
    assert_rows(answer("weekly_retention", request_logs=logs), expected)


def test_country_prefix_model(answer):
    country_by_ip = {
        "1.2.3.4": "Peru",
        "1.2.3.5": "CHAD",
        "1.2.9.9": "peru",
        "1.2.7.7": "",
        "::1": "Mali",
        "9.9.9.9": "Peru",
    }
    addresses = [
        log_row(0, client_ip=address, country=country)
        for address, country in country_by_ip.items()
    ]
    request_ips = [
        "1.2.3.6",
        "1.2.3.6",
        "1.2.7.8",
        "1.02.3.6",
        "1.2.3.6.7",
        "1.2.3.4",
        "",
        None,
    ]
    logs = [
        log_row(row_id, client_ip=address) for row_id, address in enumerate(request_ips)
    ]
    expected = [
        ("1.2.3.6", "net24", "chad", 1 / 2),
        ("1.2.7.8", "net16", "peru", 2 / 3),
    ]
    expected += [
        (address, "overall", "peru", 3 / 5) for address in ("1.02.3.6", "1.2.3.6.7")
    ]
    assert_rows(
        answer("country_prefix_model", request_logs=logs, ip_addresses=addresses),
        expected,
    )


@pytest.mark.parametrize(
    "groups",
    [
        [["Æ", "æ", "ǣ"], ["ae"], ["あ"], ["ア"], ["ＩＲＡＮ", "ｉｒａｎ"]],
        [
            ["Iran", "Irán", "IRA\u0301N", "İran"],
            ["ＩＲＡＮ"],
            ["Ir an"],
            ["ﬁji"],
            ["Fiji"],
        ],
        [
            ["Κύπρος", "ΚΥΠΡΟΣ"],
            ["Việt Nam", "viet nam"],
            ["か"],
            ["が"],
            ["Viet\u00a0Nam"],
        ],
    ],
)
def test_top_countries_merges_only_case_and_accent_variants(answer, groups):
    logs = [
        log_row(row_id, country=country)
        for row_id, country in enumerate(sum(groups, []))
    ]
    result_df = answer("top_countries", request_logs=logs).select(
        "country", "request_count"
    )
    assert_rows(result_df, [(min(spellings), len(spellings)) for spellings in groups])


@pytest.mark.parametrize("is_trained", [True, False])
def test_model_input_drift(answer, is_trained):
    facts = [
        fact_row(1, age=25),
        fact_row(2, age=25),
        fact_row(3, age=None),
        fact_row(4, age=40),
        fact_row(5, age=7, client_ip="nowhere"),
    ]
    sunday_logs = [
        log_row(5, age_group="99"),
        log_row(6, age_group="25-34"),
        log_row(7, age_group="7"),
    ]
    monday_logs = [
        log_row(8 + index, 22 * 3_600, age_group=age)
        for index, age in enumerate(["25", "025", "-1", "40+"])
    ]
    tables = {
        "request_facts": facts,
        "ip_addresses": [log_row(0)] * is_trained,
        "request_logs": sunday_logs + monday_logs,
    }
    result_df = (
        answer("model_input_drift", **tables)
        .filter("column_name = 'age'")
        .drop("column_name")
    )
    expected = [(date(2025, 3, 3), 2, 1, 0.5), (date(2025, 3, 10), 4, 0, 0.0)]
    assert_rows(
        result_df,
        (
            expected
            if is_trained
            else [
                (week, row_count, row_count, None) for week, row_count, *_ in expected
            ]
        ),
    )
