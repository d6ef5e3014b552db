"""Tests for text quality metrics and unsupervised estimation of rule accuracies."""

import math
import random

import pytest
from pyspark.sql import functions as F

from clickloom.llm import label_model
from clickloom.llm.label_model import fit_label_model
from clickloom.llm.quality_rules import assess_quality, text_metrics
from tests.llm import brute_force
from tests.llm.samples import (
    assert_native_plan,
    make_documents_df,
    make_prose,
    with_clashing_columns,
)
from tests.support import assert_rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_metrics_match_brute_force_on_random_texts(spark):
    rng = random.Random(0)
    fragments = ["a", "B", "é#", "<\U0001f600>", *"\u00a0\x85   \n\n\t\r\v\f\x1c"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(200)]
    texts += [None, "", "a a a", "a a a a", "a b c " * 40_000, make_prose(40_000)]
    documents_df = with_clashing_columns(
        make_documents_df(spark, list(enumerate(texts))), "n_words", "votes", "kept"
    )
    expected = [
        (doc_id, *brute_force.base_quality_metrics(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        assess_quality(documents_df).verdicts.select("doc_id", *METRIC_COLUMNS),
        expected,
    )
    assert_native_plan(documents_df.select(text_metrics("text")))


def test_label_model_recovers_accuracies_and_outperforms_majority_vote(spark):
    rng = random.Random(0)
    accuracies = (0.95, 0.9, 0.6, 0.6, 0.55, 0.7)
    labels = [1 if rng.random() < 0.7 else -1 for _ in range(20_000)]
    rows = [
        (
            label,
            [
                (
                    0
                    if rng.random() < 0.3
                    else label if rng.random() < accuracy else -label
                )
                for accuracy in accuracies
            ],
        )
        for label in labels
    ]
    votes_df = make_documents_df(spark, rows, "truth int, votes array<int>")
    model = fit_label_model(votes_df, len(accuracies))
    assert model.accuracies == pytest.approx(accuracies, abs=0.025)
    assert model.good_share == pytest.approx(0.7, abs=0.025)
    correct_count = votes_df.filter(
        (model.posterior(F.col("votes")) >= 0.5) == (F.col("truth") == 1)
    ).count()
    assert (
        correct_count
        > sum((sum(votes) >= 0) == (label == 1) for label, votes in rows) + 500
    )


def test_distributed_fit_matches_in_memory_fit_for_twenty_rules(spark, monkeypatch):
    rng = random.Random(1)
    accuracies = [0.6 + 0.015 * rule_index for rule_index in range(20)]
    rows = [
        (
            [
                (
                    0
                    if rng.random() < 0.3
                    else label if rng.random() < accuracy else -label
                )
                for accuracy in accuracies
            ],
        )
        for label in rng.choices([1, -1], k=12_000)
    ]
    votes_df = make_documents_df(spark, rows, "votes array<int>")
    with monkeypatch.context() as patch:
        patch.delattr(label_model, "_tally")
        model = fit_label_model(votes_df, 20)
    assert model.accuracies == pytest.approx(accuracies, abs=0.025)
    monkeypatch.setattr(label_model, "_FETCHED_PATTERNS", 12_000)
    assert fit_label_model(votes_df, 20).accuracies == pytest.approx(model.accuracies)


def test_votes_match_metric_thresholds_and_posteriors_follow_bayes_rule(spark):
    def vote(is_bad, is_good=False):
        return -1 if is_bad else int(is_good)

    # Mix several kinds of synthetic low-quality text with unmodified prose.
    transforms = [
        str,
        str.upper,
        lambda text: text.replace(" ", "# "),
        lambda text: text * 3,
        lambda text: text[:99],
    ]
    texts = [
        transform(make_prose(80, seed))
        for seed in range(6)
        for transform in [*transforms, str, str]
    ]
    assessment = assess_quality(make_documents_df(spark, list(enumerate(texts))))
    model = assessment.model
    rows = assessment.verdicts.collect()
    for row in rows:
        assert row.votes == [
            vote(
                row.n_non_letters > row.n_words / 2,
                100 * row.n_non_letters <= 35 * row.n_words,
            ),
            vote(
                row.n_sentences <= row.n_stops / 2,
                4 * row.n_sentences >= 3 * row.n_stops,
            ),
            vote(
                10 * row.n_repeat_words > 3 * row.n_words,
                10 * row.n_repeat_words <= row.n_words,
            ),
            vote(10 * row.n_dup_lines > 3 * row.n_lines),
            vote(10 * row.n_symbols > row.n_words),
            vote(10 * row.n_capitals > 3 * row.word_chars),
            vote(not 3 <= row.word_chars / row.n_words <= 10),
        ]
        cast_votes = [
            (value, max(accuracy, 0.5))
            for value, accuracy in zip(row.votes, model.accuracies)
            if value
        ]
        p_good, p_bad = (
            math.prod(p if value == label else 1 - p for value, p in cast_votes)
            for label in (1, -1)
        )
        p_good = p_good * model.good_share
        p_bad = p_bad * (1 - model.good_share)
        assert row.p_good == pytest.approx(p_good / (p_good + p_bad))
        assert row.kept == (p_good >= p_bad and not row.base_failed)
    assert {row.kept for row in rows} == {True, False}


def test_keeps_documents_failing_one_rule_and_drops_those_failing_several(spark):
    texts = [make_prose(100, seed) for seed in range(100)]
    # Synthetic low-quality text: symbols after every word, and pipe-delimited word lists.
    texts += [make_prose(100, seed).replace(" ", "### ") for seed in range(10)]
    texts += [" | ".join(make_prose(100, seed).split()) for seed in range(10)]
    texts += [make_prose(100) + "\nMenu." * 4]
    verdicts = (
        assess_quality(make_documents_df(spark, list(enumerate(texts))))
        .verdicts.orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in verdicts] == [True] * 100 + [False] * 20 + [True]
    assert verdicts[-1].votes.count(-1) == 1
