"""Tests that run synthetic edge-case alert payloads through every query that decodes them."""

import pyarrow.parquet as pq
import pytest

from clickloom.plans import alerts
from clickloom.sources.versioned import read_snapshot
from tests.support import arrow_table, assert_rows, at, message_row

DEEP = "[" * 1_200 + "]" * 1_200
DEEPER = "[" * 99_999 + "]" * 99_999
LONG = "9" * 1_200
# Each case is (payload, outcome, country as text, country if it is a JSON string or "?" otherwise).
CASES = [
    *(
        (f'{{"country": {value}}}', "ok", value, "?")
        for value in ("1e999", "0.12345678901234567890123", DEEP, LONG)
    ),
    *(
        (f'{{"x": {value}, "country": "cuba"}}', "ok", "cuba", "cuba")
        for value in (DEEP, DEEPER, LONG)
    ),
    (f'{{"{"k" * 60_000}": "", "country": "cuba"}}', "ok", "cuba", "cuba"),
    ("{" + '"a":"\\n",' * 5_000 + '"country":"cuba"}', "ok", "cuba", "cuba"),
    (
        '{"country": {"a": [1.50, "\\u00e9"], "a": {}}}',
        "ok",
        '{"a":[1.50,"é"],"a":{}}',
        "?",
    ),
    ('{"country": "x\\ud800"}', "ok", "x?", "x?"),
    ('{"country": "x\\ud800", "n": 1}', "ok", "x?", "x?"),
    ('{"country": ' + "[" * 50_000 + "}", "bad_json", "?", "?"),
    (DEEP, "not_object", None, "?"),
]
ALERTS_PER_COUNTRY = [("?", 7), ("cuba", 5), ("x?", 2)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("extreme")
    messages = [
        message_row(message_id, case[0].encode())
        for message_id, case in enumerate(CASES)
    ]
    for name, records in {"alert_messages": messages, "request_logs": []}.items():
        pq.write_table(arrow_table(name, records), directory / f"{name}.parquet")
    return str(directory)


def test_decoding_preserves_raw_values_and_stores_rejected_messages(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(alerts, "new_folder", lambda *_: str(tmp_path))
    decoded_df = alerts.decode_alerts(spark, data_dir).select(
        "message_id", "outcome", "country"
    )
    assert_rows(
        decoded_df, [(message_id, *case[1:3]) for message_id, case in enumerate(CASES)]
    )
    rejects = [
        (message_id, at(0), case[1], case[0].encode())
        for message_id, case in enumerate(CASES)
        if case[1] != "ok"
    ]
    assert_rows(read_snapshot(spark, str(tmp_path)), rejects)


def test_alert_log_preserves_raw_values(spark, data_dir):
    template = "Forbidden request from country={} path=? object_name=? at ?"
    expected = [
        (message_id, template.format(case[2]), 1)
        for message_id, case in enumerate(CASES)
        if case[2]
    ]
    assert_rows(alerts.alert_log_stream(spark, data_dir), expected)


def test_valid_country_is_counted_regardless_of_other_fields(spark, data_dir):
    assert_rows(
        alerts.alert_reconciliation(spark, data_dir).select("country", "alerts"),
        ALERTS_PER_COUNTRY,
    )
    assert_rows(
        alerts.denial_windows_stream(spark, data_dir).select("country", "alerts"),
        ALERTS_PER_COUNTRY * 2,
    )
