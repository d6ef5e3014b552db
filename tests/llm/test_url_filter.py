"""Tests for URL rule matching and precedence."""

import random

import pytest

from clickloom.llm.url_filter import apply_url_rules
from tests.llm.samples import (
    CLASHING_NAMES,
    assert_native_plan,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import assert_rows

RULE_COLUMNS = "host string, path string, verdict string"


def test_rule_matching_and_precedence(spark):
    rules = [
        ("net", "/", "block"),
        ("Example.net", "/en/", "allow"),
        ("a.org", "/abc", "block"),
        ("x.a.org", "/a", "allow"),
        ("both.io", None, "allow"),
        ("both.io", "", "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("com", "/", None),
    ]
    expected = [
        (
            "http://WWW.EXAMPLE.net/en/1?x#y",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "unlisted"),
        ("http://É.planet/", "É.planet", "/", None, "unlisted"),
        ("http://a.org/abcd", "a.org", "/abcd", "a.org/abc", "block"),
        ("http://x.a.org/abc", "x.a.org", "/abc", "x.a.org/a", "allow"),
        ("http://both.io", "both.io", "", "both.io", "block"),
        (
            "http://a.com/" + "b/" * 50_000,
            "a.com",
            "/" + "b/" * 50_000,
            None,
            "unlisted",
        ),
        ("example.net/", "", "", None, "unlisted"),
        (None, "", "", None, "unlisted"),
    ]
    pages_df = with_clashing_columns(
        make_documents_df(spark, [row[:1] for row in expected], "url string"),
        "host",
        "verdict",
    )
    result_df = apply_url_rules(
        pages_df, make_documents_df(spark, rules, RULE_COLUMNS), default="unlisted"
    )
    assert_rows(result_df, [(url, *CLASHING_NAMES, *rest) for url, *rest in expected])
    assert_native_plan(result_df)


@pytest.mark.parametrize("rule_count", [0, 300])
def test_full_digests_resolve_hash_prefix_collisions(spark, rule_count):
    rng = random.Random(0)

    def make_url_parts():
        host = ".".join(rng.choices("abcd", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    url_parts = [make_url_parts() for _ in range(400)]
    rules = [
        (*make_url_parts(), rng.choice(["allow", "block"])) for _ in range(rule_count)
    ]

    def find_best_match(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (best[0] + best[1], best[2]) if best else (None, "allow")

    pages_df = make_documents_df(
        spark, [(f"https://{host}{path}",) for host, path in url_parts], "url string"
    )
    result_df = apply_url_rules(
        pages_df, make_documents_df(spark, rules, RULE_COLUMNS), prefix_bytes=1
    )
    assert_rows(
        result_df.drop("url"),
        [(*parts, *find_best_match(*parts)) for parts in url_parts],
    )
