"""Corpus table fixtures: the smallest sample plus edge-case rows, and a dataset of empty tables."""

import os
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from clickloom.llm.tables import CORPUS_TABLES
from tests.llm.samples import make_prose

# Synthetic test data: nulls in every column, duplicate IDs and rows, and empty, very long and non-ASCII texts.
EDGE_CASE_ROWS = {
    "documents": [
        (None, None, None, None, None),
        (None, make_prose(60, seed=1), "en", "src1", 0),
        (-1, "", "en", None, 0),
        (-2, " \t\r\n\v\f", "en", "", 6),
        (-3, make_prose(30_000, seed=2), "en", "É", 0),
        (-4, "ÀB ÀB Ωmega\u00a0\U0001f600 two_Words\x00x", "fr", "src1", 0),
        (-5, make_prose(80, seed=3), "en", None, 0),
        (-5, make_prose(80, seed=3), "en", None, 0),
        (-5, make_prose(70, seed=4) + " Two, words!", "en", "src2", 0),
    ],
    "pages": [
        (None, None, None),
        (-1, "", ""),
        (-2, "no scheme.net/en/", "<p>\U0001f600\r\n\r\nWARC/1.1\r\n</p>"),
        (
            -3,
            "HTTP://Shop.Example.NET/en/é?next=http://a.org/fr/\r\nWARC-Type: x",
            "same",
        ),
        (-4, "https://example.net", "same"),
        (-4, "https://example.net", "same"),
        (-5, "https://notexample.com/de/", "x" * 300_000),
        (-5, "https://a.org:8080/fr/#top", None),
    ],
    "benchmark": [
        (None, "Ωmega\u00a0\U0001f600"),
        (-1, None),
        (-2, "?!"),
        (-3, "TWO words"),
        (-3, "two  words"),
    ],
    "labels": [(None, 1, 0), (-1, None, None), (-5, 0, 0), (-5, 1, 0), (-99, 0, 0)],
    "conversations": [
        (None, None, None, None),
        (-1, 0, "user", None),
        (-1, 0, "user", None),
        (-1, 1, "assistant", ""),
    ],
    "embeddings": [
        (None, None, None),
        (-50, [0.5] * 64, 1),
        (-50, [0.5] * 64, 1),
        (None, [0.4] * 63 + [0.1], 2),
        (-2, [0.4] * 64, 2),
        (-3, [0.4] * 64, None),
        (-100, [0.0] * 64, 1),
        (-4, [0.5] * 63 + [None], 1),
        (-5, [0.5] * 63 + [float("nan")], 1),
        (-6, [float("inf")] * 64, 2),
        (-150, [], 1),
        (-200, [0.5] * 63, 1),
    ],
}


@pytest.fixture(scope="session")
def corpus_dirs(tmp_path_factory):
    dirs = {
        "sample": tmp_path_factory.mktemp("corpus"),
        "empty": tmp_path_factory.mktemp("no-corpus"),
    }
    for name in CORPUS_TABLES:
        table = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"]) / "sf0.001" / f"{name}.parquet"
        )
        records = table.to_pylist() + [
            dict(zip(table.column_names, row)) for row in EDGE_CASE_ROWS[name]
        ]
        pq.write_table(
            table.from_pylist(records, table.schema), dirs["sample"] / f"{name}.parquet"
        )
        pq.write_table(table.schema.empty_table(), dirs["empty"] / f"{name}.parquet")
    return {dataset: str(path) for dataset, path in dirs.items()}


@pytest.fixture(scope="session")
def corpus_sql(corpus_dirs):
    """Yield a function that runs DuckDB SQL against the sample corpus."""
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.read_parquet(
                f"{corpus_dirs['sample']}/{name}.parquet"
            ).create_view(name)
        yield lambda sql: connection.execute(sql).fetchall()
