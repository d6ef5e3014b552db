"""Tests for deduplicating repeated runs of lines."""

import random

import pytest

from clickloom.llm.line_dedup import delete_repeated_runs
from tests.llm import brute_force
from tests.llm.samples import (
    CLASHING_NAMES,
    make_documents_df,
    make_prose,
    with_clashing_columns,
)
from tests.support import assert_rows


@pytest.mark.parametrize("min_lines, min_words", [(1, 50), (3, 6), (5, 9)])
def test_winnowing_finds_all_repeated_runs(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = ["", " ", "a", "b", "c", "d d", "e e", "f f f", "g g g g", "h " * 7]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(150)]
    cleaned_df = delete_repeated_runs(
        make_documents_df(spark, list(enumerate(texts))), min_lines, min_words
    )
    assert_rows(
        cleaned_df.drop("deleted_runs"),
        enumerate(brute_force.remove_repeated_runs(texts, min_lines, min_words)),
    )


def test_deletes_maximal_runs_and_keeps_first_occurrence(spark):
    passage = " ".join(make_prose(60).split())
    long_text = "\n".join(map(str, range(100_000)))
    expected = [
        (1, f"a\nb\nc\nd\n{passage}", f"a\nb\nc\nd\n{passage}", []),
        (2, f"x\na\n\nb\nc\nd\n\ny\n{passage}", "x\n\ny", [(1, 6), (8, 9)]),
        (3, "a\nb", "a\nb", []),
        (4, long_text, long_text, []),
        (4, long_text, long_text, []),
        (5, f"{long_text}\nend", "end", [(0, 100_000)]),
        (None, "b\nc\nd", "", [(0, 3)]),
        (6, None, None, []),
        (6, "", "", []),
    ]
    documents_df = with_clashing_columns(
        make_documents_df(spark, [row[:2] for row in expected]), "deleted_runs"
    )
    rows = [
        (*row[:-1], list(map(tuple, row.deleted_runs)))
        for row in delete_repeated_runs(documents_df).collect()
    ]
    assert_rows(
        rows,
        [(doc_id, text, *CLASHING_NAMES, runs) for doc_id, _, text, runs in expected],
    )
