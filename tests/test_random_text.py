"""Fuzz the text parsers against Python reference implementations with thousands of randomly mutated inputs."""

import json
import random
import re
from datetime import datetime

from pyspark.sql import functions as F

from clickloom.functions.html import href_targets
from clickloom.functions.times import parse_client_time
from clickloom.operators import alerts
from clickloom.session import create_local_df
from tests.awkward import NO_BREAK, WIDE
from tests.support import assert_rows, message_row, table


def generate_mutations(seed_inputs, tokens, count):
    rng, mutations = random.Random(3), set()
    for _ in range(count):
        text = rng.choice(seed_inputs)
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(text) + 1)
            text = text[:start] + rng.choice(tokens) + text[start + rng.randrange(3) :]
        mutations.add(text)
    return sorted(mutations)


def refuse(constant):
    raise ValueError(constant)


def decode_in_python(payload):
    """Return the decode outcome, the country rendered as text, and the country if it is a JSON string (else "?")."""
    try:
        value = json.loads(payload.decode(), parse_constant=refuse)
    except UnicodeDecodeError:
        return "bad_utf8", "?", "?"
    except ValueError:
        return "bad_json", "?", "?"
    if not isinstance(value, dict):
        return "not_object", None, "?"
    country = value.get("country", "?")
    if isinstance(country, str):
        return "ok", country, country
    return (
        "ok",
        (
            country
            if country is None
            else json.dumps(country, separators=",:", ensure_ascii=False)
        ),
        "?",
    )


def test_alert_decoding_matches_python(spark):
    seed_inputs = [
        b'{"country": "iran", "path": "/a"}',
        b'{"country":"a","country":[1,{"b":null}]}',
        b'{"x":{"country":7,"country":8},"country":null}',
        b'{"country":12,"country":"\\u00e9\\n"}',
        b'[{"country":true}]',
        b'"1"',
    ]
    tokens = [bytes([byte]) for byte in b"{}[]\",:\\'/ \t\n\f\x00\x7f\xff1+#"]
    tokens += [b"", b"null", b"NaN", b"/**/", b"\xc2\xa0"]
    payloads = generate_mutations(seed_inputs, tokens, 8_000)
    messages_df = table(
        spark,
        "alert_messages",
        [message_row(i, payload) for i, payload in enumerate(payloads)],
    )
    strings_df = alerts.with_string_fields(messages_df, "country").selectExpr(
        "message_id", "country AS string"
    )
    decoded_df = alerts.decode_alerts(messages_df).join(strings_df, "message_id")
    expected = [(payload, *decode_in_python(payload)) for payload in payloads]
    assert_rows(decoded_df.select("payload", "outcome", "country", "string"), expected)


def test_href_extraction_matches_python(spark):
    def extract_targets(text):
        hrefs = [
            url.split(".")[0]
            for url in re.findall(r"""(?i)href\s*=\s*["']?([^"'>\s]+)""", text)
        ]
        return [int(href) for href in hrefs if re.fullmatch("[+-]?[0-9]+", href)]

    seed_inputs = [
        """<a HREF="12.html">x</a><a href = '3'>""",
        "href=4 hReF=-05.html#y href=href=6",
    ]
    tokens = [
        *"\"'>=. \n+-/0é_\x85",
        "",
        NO_BREAK,
        WIDE,
        "href",
        "\N{ARABIC-INDIC DIGIT ONE}",
    ]
    pages = generate_mutations(seed_inputs, tokens, 4_000)
    pages_df = create_local_df(spark, list(zip(pages)), "html string")
    targets_df = pages_df.select("html", href_targets(F.col("html").cast("binary")))
    assert_rows(targets_df, [(page, extract_targets(page)) for page in pages])


def test_client_time_parsing_matches_python(spark):
    def parse_timestamp(text):
        match = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)\s+(\d\d?):(\d\d?):(\d\d?)", text)
        try:
            return match and datetime(*map(int, match.groups()))
        except ValueError:
            return None

    texts = generate_mutations(
        ["2025-04-17 08:49:54", "2024-2-29 23:5:0"],
        [*"0123469-: \tTZ.+", "", NO_BREAK],
        4_000,
    )
    parsed_df = create_local_df(spark, list(zip(texts)), "text string").select(
        "text", parse_client_time(F.col("text"))
    )
    assert_rows(parsed_df, [(text, parse_timestamp(text)) for text in texts])
