"""Edge-case tests for column expressions."""

from datetime import datetime

from pyspark.sql import functions as F

from clickloom.functions import html, http, json_text, text, times
from clickloom.session import create_local_df
from tests.awkward import NO_BREAK, TIMESTAMP_CASES, WIDE


def assert_function_results(spark, column_fn, cases, input_type="string"):
    input_df = create_local_df(
        spark, [(value,) for value in cases], f"value {input_type}"
    )
    assert dict(input_df.select("value", column_fn(F.col("value"))).collect()) == cases


def test_trim_space_strips_unicode_whitespace(spark):
    zero_width = "\N{ZERO WIDTH SPACE}"
    assert_function_results(
        spark,
        text.trim_space,
        {
            f"\t{NO_BREAK}a b{WIDE}\r\n": "a b",
            " ": "",
            f"{zero_width}a": f"{zero_width}a",
        },
    )


def test_leading_int_parses_age_prefix(spark):
    invalid_cases = dict.fromkeys(
        ["", None, "-1", "about 30", " 5", "2147483648", "\N{FULLWIDTH DIGIT FIVE}"]
    )
    assert_function_results(
        spark,
        text.leading_int,
        {"25": 25, "17-25": 17, "76+": 76, "034": 34, "2147483647": 2**31 - 1}
        | invalid_cases,
    )


def test_ipv4_network_requires_dotted_quad(spark):
    invalid_cases = dict.fromkeys(
        ["1.2.3", "1.2.3.4, 5.6.7.8", "1.2.3.4\n", "1.2.3.4444", "::1"]
    )
    assert_function_results(
        spark,
        lambda address: text.ipv4_network(address, 2),
        {"1.02.3.999": "1.02"} | invalid_cases,
    )


def test_parse_client_time(spark):
    assert_function_results(spark, times.parse_client_time, TIMESTAMP_CASES)


def test_time_of_day_buckets(spark):
    buckets = (
        ["night"] * 5
        + ["morning"] * 7
        + ["afternoon"] * 5
        + ["evening"] * 4
        + ["night"] * 3
    )
    cases = {
        datetime(2025, 3, 9, hour, minute): bucket
        for hour, bucket in enumerate(buckets)
        for minute in (0, 59)
    }
    assert_function_results(spark, times.time_of_day, cases, "timestamp_ntz")


def test_floor_time_handles_dst_gap_and_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 59, 59, 999_999),
        datetime(1969, 12, 31, 23, 0, 0, 1),
        datetime(1, 1, 1),
    ]
    cases = {ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps}
    assert_function_results(
        spark, lambda ts: times.floor_time(ts, 3600), cases, "timestamp_ntz"
    )


def test_iso_utc_omits_zero_fractional_seconds(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 5, 0, microsecond) for microsecond in (0, 1, 250_000)
    ]
    assert_function_results(
        spark,
        times.iso_utc,
        {ts: f"{ts.isoformat()}+00:00" for ts in timestamps},
        "timestamp_ntz",
    )


def test_requested_file(spark):
    cases = {
        "/a/b?c?d": "a/b",
        " //a%20b ?": "a%20b",
        "/ a": " a",
        "/": "(root)",
        "?x": "(root)",
        "h://x/a": "h://x/a",
    }
    assert_function_results(
        spark, lambda target: http.requested_file(http.request_path(target)), cases
    )


def test_href_targets(spark):
    cases = {
        b"""<a HREF="12.html"> href = '12' href=12.tar.gz data-href="12" <!-- href="12" -->""": [
            12
        ]
        * 5,
        b'href="007.html" href="+5" href="-3" href="1.5" href="3.html#top"': [
            7,
            5,
            -3,
            1,
            3,
        ],
        b'href="/3.html" href="./3.html" href="3#top" href="" href=1_0 href=href=4 href=3\x00': [],
        b"href=9223372036854775807 href=9223372036854775808": [2**63 - 1],
        b"\xff\xc3href\xc2\xa0=\xc2\xa06\xc2\xa0x href=7\xff": [6],
        b"": [],
    }
    assert_function_results(spark, html.href_targets, cases, "binary")


def test_href_targets_are_extracted_with_single_regex(spark):
    cases = {
        b"href=" + b"0" * 40 + b"12.html href=" + b"0" * 40: [12, 0],
        b"href=-9223372036854775808 href=-9223372036854775809 href="
        + b"7" * 20: [-(2**63)],
        b"href=1.href=2 href=3href=4 href=" + b"7" * 20 + b".href=5 href=6": [1, 6],
    }
    assert_function_results(spark, html.href_targets, cases, "binary")
    pages_df = spark.range(1).selectExpr("binary(string(id)) AS content")
    parsed_df = pages_df.select(html.href_targets(pages_df.content).alias("targets"))
    assert (
        parsed_df._jdf.queryExecution().optimizedPlan().toString().count("regexp") == 1
    )


def test_page_number_parses_only_valid_page_names(spark):
    invalid_names = [
        "web/a/1.html",
        "web/1.HTML",
        "web/-1.html",
        "web/1.html\n",
        "www/1.html",
        f"web/{'1' * 19}.html",
    ]
    assert_function_results(
        spark,
        lambda name: html.page_number(name, "web/"),
        {"web/0012.html": 12} | dict.fromkeys(invalid_names),
    )


def test_parse_members_requires_single_strict_json_value(spark):
    valid = ["{}", " null\n", '{"a": 1, "a": 2}', "[1e5]", '"x"']
    # These malformed payloads are synthetic test data.
    invalid = ["", " ", "{", "{} x", "{}{}", "1,2", '1,"x"]']
    invalid += ["{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": 1,}', '"\t"']
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_function_results(
        spark,
        lambda payload: json_text.parse_members(payload, ["a"])["kind"].isNotNull(),
        expected,
    )


def test_string_field_requires_string_value_and_uses_last_duplicate_key(spark):
    string_cases = {
        '{"a": 1, "a": "1"}': "1",
        '{"\\u0061": "\\n"}': "\n",
        '{"b": {"c": 1, "c": 2}, "a": ""}': "",
    }
    null_cases = dict.fromkeys(
        [
            '{"a": "1", "a": 1}',
            '{"A": "x"}',
            '{"a": null}',
            '{"b": {"a": "x"}}',
            '{"a": ["x"]}',
        ]
    )

    def extract_string_field(payload):
        member = json_text.parse_members(payload, ["a"])["members"][0]
        return F.when(member["is_string"], member["text"])

    assert_function_results(spark, extract_string_field, string_cases | null_cases)
