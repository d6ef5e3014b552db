"""Tests for request classification, responses and alerts."""

import hashlib
import json

import pytest

from clickloom.operators import alerts, reports, requests, sketches
from clickloom.session import scoped_settings
from tests.support import (
    assert_rows,
    log_row,
    message_row,
    request_row,
    site_object,
    table,
)

OBJECTS = [
    site_object("web/1.html", b"<p>\xff"),
    site_object("a..b.html"),
    site_object("web/bad.html", b"x", True),
]

# Each case is (request, expected status code, expected is_banned, expected response body).
OUTCOMES = [
    (request_row(1, "/web/1.html?x=.."), 200, False, b"<p>\xff"),
    (request_row(2, "/web/2.html", headers=None), 404, False, b"Not Found"),
    (request_row(3, "/a..b.html"), 404, False, b"Not Found"),
    (request_row(4, "/"), 404, False, b"Not Found"),
    (request_row(5, "/web/2.html", "\tIRAN "), 400, True, b"Permission denied"),
    (
        request_row(6, country="Iran", method="POST"),
        501,
        True,
        b"Method POST not implemented",
    ),
    (request_row(7, country="South Sudan"), 200, False, b"<p>\xff"),
    (request_row(8, "/web/bad.html"), 500, False, b"Internal Server Error"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return table(spark, "raw_requests", [request for request, *_ in OUTCOMES])


@pytest.fixture(scope="module")
def objects(spark):
    return table(spark, "site_objects", OBJECTS)


def test_first_matching_rule_decides_the_status(raw, objects):
    classified = requests.classify_requests(requests.enrich_requests(raw), objects)
    expected = [
        (request["id"], status, is_banned) for request, status, is_banned, _ in OUTCOMES
    ]
    assert_rows(classified.select("id", "status_code", "is_banned"), expected)
    assert_rows(reports.count_outcomes(classified), [(2, 6, 2)])


def test_deny_list_is_configurable(raw):
    denied = alerts.encode_alerts(requests.enrich_requests(raw, ["South Sudan"]))
    assert_rows(denied.select("message_id"), [(7,)])


def test_responses_include_bodies_when_enabled(raw, objects):
    responses = requests.resolve_responses(
        requests.enrich_requests(raw), objects, with_bodies=True
    )
    expected = [
        (request["id"], body, len(body), hashlib.md5(body).hexdigest())
        for request, *_, body in OUTCOMES
    ]
    assert_rows(responses.select("id", "body", "content_length", "body_md5"), expected)


def test_only_a_denied_get_raises_an_alert(raw):
    (alert,) = alerts.encode_alerts(requests.enrich_requests(raw)).collect()
    assert json.loads(alert.payload) == {
        "country": "iran",
        "path": "/web/2.html",
        "object_name": "web/2.html",
        "timestamp": "2025-03-09T02:00:00+00:00",
    }


def test_formats_log_lines_for_valid_and_malformed_payloads(spark):
    fallback_line = "Forbidden request from country=? path=? object_name=? at ?"
    # The malformed payloads are synthetic.
    cases = {
        b'{"country":"iran","path":"/a","object_name":"a","timestamp":"T \\t"}': (
            "ok",
            "Forbidden request from country=iran path=/a object_name=a at T",
        ),
        b'{"country":null,"path":[1, true]}': (
            "ok",
            "Forbidden request from country=None path=[1,true] object_name=? at ?",
        ),
        b"{}": ("ok", fallback_line),
        b'{"country":"iran",}': ("bad_json", fallback_line),
        b'{"country":NaN}': ("bad_json", fallback_line),
        b"\xef\xbb\xbf{}": ("bad_json", fallback_line),
        b"[\xff]": ("bad_utf8", fallback_line),
        b"[1]": ("not_object", None),
        b"null": ("not_object", None),
    }
    messages = table(
        spark, "alert_messages", [message_row(0, payload) for payload in cases]
    )
    lines = alerts.format_alerts(alerts.decode_alerts(messages))
    expected = [(payload, outcome, line) for payload, (outcome, line) in cases.items()]
    assert_rows(lines.select("payload", "outcome", "line"), expected)


def test_failure_rate_of_exactly_twice_the_baseline_is_not_a_spike(spark):
    def make_logs(hour, failures, total):
        return [
            log_row(0, hour * 3600, status_code=500 if index < failures else 200)
            for index in range(total)
        ]

    logs = table(
        spark,
        "request_logs",
        make_logs(0, 1, 6)
        + make_logs(24, 10, 30)
        + make_logs(25, 11, 16)
        + make_logs(50, 10, 10),
    )
    spikes = (
        reports.detect_failure_spikes(logs)
        .orderBy("hour_start")
        .select("baseline_rate", "is_spike")
        .collect()
    )
    assert list(map(tuple, spikes)) == [
        (None, False),
        (1 / 6, False),
        (1 / 3, True),
        (None, False),
    ]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    logs = spark.range(0, 60_000, numPartitions=3).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 250 = 1 THEN 'light' ELSE string(id) END AS client_ip",
        "'' AS requested_file",
    )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        (heavy_hitter,) = sketches.find_heavy_hitters(logs, min_share=0.01).collect()
    assert heavy_hitter.item == "heavy" and abs(heavy_hitter.requests - 600) <= 300
