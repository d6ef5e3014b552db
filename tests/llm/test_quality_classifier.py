"""Tests for the byte-level CNN and its training on labelled documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickloom.llm import byte_cnn, quality_classifier, queries
from clickloom.llm.byte_cnn import (
    TrainingSettings,
    compute_gradient,
    initialize_network,
    predict_probabilities,
)
from clickloom.llm.quality_classifier import (
    filter_by_quality,
    quality_score,
    train_classifier,
)
from tests.llm.samples import (
    CLASHING_NAMES,
    make_documents_df,
    make_prose,
    with_clashing_columns,
)
from tests.support import assert_rows

LABEL_COLUMNS = "doc_id long, quality int"


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    initial_network = initialize_network(
        TrainingSettings(filters=4, hidden_units=6), rng
    )
    return initial_network._replace(
        filters=initial_network.filters.astype(float), output=rng.normal(size=12)
    )


def make_synthetic_document(doc_id):
    """Return clean text for even IDs and one of three corruptions for odd IDs, sometimes after a long clean prefix."""
    text = make_prose(60 + doc_id % 50, doc_id)
    corrupted = [
        text.replace(" ", "$$$ "),
        text.upper(),
        " ".join(word for word in text.split()[:8] for _ in range(15)),
    ]
    return (make_prose(300, -doc_id) if doc_id % 8 < 2 else "") + (
        corrupted[doc_id % 3] if doc_id % 2 else text
    )


def test_scores_match_naive_reference_implementation(network):
    def compute_reference_score(text):
        data = list(text.encode())
        features = []
        prev_pooled = None
        for start in range(0, max(len(data) - 4, 1), 44):
            chunk = (data[start : start + 48] + [256] * 48)[:48]
            activations = [
                sum(network.filters[offset, chunk[i + offset]] for offset in range(5))
                for i in range(44)
            ]
            pooled = np.max(activations, axis=0)
            features.append(
                np.maximum(
                    [*pooled, np.sum(pooled == prev_pooled)] @ network.hidden
                    + network.hidden_bias,
                    0,
                )
            )
            prev_pooled = pooled
        doc_features = [*np.mean(features, axis=0), *np.max(features, axis=0)]
        return 1 / (
            1 + np.exp(-np.dot(doc_features, network.output) - network.output_bias[0])
        )

    texts = ["", "é", "x" * 48, "y" * 49, "ab" * 100, make_prose(200)]
    assert predict_probabilities(network, pa.array(texts)) == pytest.approx(
        list(map(compute_reference_score, texts))
    )


def test_balanced_batches_cover_every_text_in_large_sample():
    batches = byte_cnn._balanced_batches(
        [np.arange(900), np.arange(900, 8_000)],
        TrainingSettings(),
        np.random.default_rng(0),
    )
    assert (
        set(batches.ravel()) == set(range(8_000))
        and ((batches < 900).sum(axis=1) == 8).all()
    )


def test_held_out_labels_do_not_affect_weights(spark, tmp_path):
    documents_df = make_documents_df(
        spark, [(doc_id, make_synthetic_document(doc_id)[:99]) for doc_id in range(40)]
    )
    networks = []
    for is_flipped in (F.lit(False), queries.is_held_out()):
        labels_df = documents_df.select(
            "doc_id",
            ((F.col("doc_id") % 2 == 0) != is_flipped).cast("int").alias("quality"),
        )
        labels_df.write.parquet(f"{tmp_path}/{len(networks)}/labels.parquet")
        networks.append(
            queries.fit_quality_classifier(documents_df, f"{tmp_path}/{len(networks)}")
        )
    assert all(map(np.array_equal, *networks))


def test_gradient_matches_finite_differences(network):
    texts = pa.array([make_prose(30), "", "é", make_prose(12, seed=1)])
    labels = np.array([1, 0, 1, 0])

    def loss(perturbed_network):
        return -np.mean(
            np.log(np.abs(1 - labels - predict_probabilities(perturbed_network, texts)))
        )

    for name, gradient in compute_gradient(network, texts, labels)._asdict().items():
        step = 1e-8 * np.random.default_rng(1).normal(size=gradient.shape)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: getattr(network, name) + sign * step}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-4
        )


def test_score_uses_full_text_and_is_independent_of_batching(network, monkeypatch):
    texts = [make_prose(2000), make_prose(2000) + "####", "", None, "x" * 48, "x" * 49]
    unbatched = [
        predict_probabilities(network, pa.array([text], pa.string())).item()
        for text in texts
    ]
    assert (
        unbatched[0] != unbatched[1]
        and unbatched[2] == unbatched[3]
        and unbatched[4] != unbatched[5]
    )
    monkeypatch.setattr(byte_cnn, "_CHUNKS_IN_MEMORY", 7)
    assert predict_probabilities(network, pa.array(texts)) == pytest.approx(
        unbatched, rel=1e-12
    )


def test_classifies_unseen_documents_and_trains_deterministically(spark):
    rows = [(doc_id, make_synthetic_document(doc_id)) for doc_id in range(400)]
    documents_df = with_clashing_columns(make_documents_df(spark, rows), "quality")
    labels_df = make_documents_df(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(300)], LABEL_COLUMNS
    )
    network = train_classifier(documents_df, labels_df)
    filtered_df = filter_by_quality(documents_df.filter("doc_id >= 300"), network)
    assert_rows(
        filtered_df, [(*row, *CLASHING_NAMES, "quality") for row in rows[300::2]]
    )
    assert all(
        map(
            np.array_equal,
            network,
            train_classifier(documents_df.repartition(5), labels_df),
        )
    )


def test_training_sample_respects_size_limits_and_skips_invalid_labels(
    spark, monkeypatch
):
    rows = [(doc_id, f"{doc_id:010d}") for doc_id in range(100)] + [
        (0, "0" * 10),
        (100, "x" * 11),
        (None, "no id"),
    ]
    label_rows = [(doc_id, 1) for doc_id in range(2, 102)] + [
        (0, 0),
        (0, 0),
        (1, None),
        (2, 0),
        (None, 1),
    ]
    documents_df = make_documents_df(spark, rows)
    labels_df = make_documents_df(spark, label_rows, LABEL_COLUMNS)
    monkeypatch.setattr(
        quality_classifier,
        "fit",
        lambda texts, *_: sorted(texts.cast(pa.string()).to_pylist()),
    )
    assert train_classifier(documents_df, labels_df) == [
        text for _, text in (rows[0], *rows[3:100], rows[101])
    ]
    assert len(train_classifier(documents_df, labels_df, max_documents=7)) == 7
    assert (
        list(map(len, train_classifier(documents_df, labels_df, max_bytes=325)))
        == [10] * 32
    )


@pytest.mark.parametrize("marks, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_is_constant_when_a_class_is_missing(spark, marks, score):
    documents_df = make_documents_df(
        spark, [(1, None), (2, make_prose(50)), (None, "")]
    )
    network = train_classifier(
        documents_df, make_documents_df(spark, marks, LABEL_COLUMNS)
    )
    assert_rows(documents_df.select(quality_score(network)), [(score,)] * 3)
