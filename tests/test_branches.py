"""Tests that a single task grows a decision subtree with low memory usage."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from clickloom.operators.models import subtree
from clickloom.operators.models.subtree import (
    _dictionary_encode,
    _ordinal_encode,
    grow_subtree,
)


def test_grow_subtree_uses_bounded_memory_per_row():
    def generate_batches():
        for ids in np.arange(600_000).reshape(60, -1):
            text_columns = {
                f"text_{step}": pa.array(ids // step % 50).cast("string")
                for step in range(1, 6)
            }
            unique = pa.array(ids).cast("string")
            label = pa.array(ids % 7 > 2).cast("string")
            columns = {
                "tree": ids * 0,
                "node": ids * 0 + 1,
                "label": label,
                "age": ids % 7 * 1.0,
                "unique": unique,
            }
            yield pa.record_batch(columns | text_columns)

    feature_columns = next(generate_batches()).schema.names[3:]
    tracemalloc.start()
    try:
        nodes = grow_subtree(generate_batches(), feature_columns, 1, 20, 10)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert nodes["threshold"].to_pylist() == [2.5, None, None]
    assert peak_bytes < 100 * 600_000


def test_ordinal_encoding_does_not_copy_long_strings():
    batches = [
        [f"{row_id:0250}" for row_id in range(start, 20_000, 10)] + ["web", "about"]
        for start in range(10)
    ]
    chunks = [_dictionary_encode(pa.array(batch)) for batch in batches]
    pool = pa.default_memory_pool()
    baseline_bytes = pool.total_bytes_allocated()
    values, codes = _ordinal_encode(chunks, 10)
    assert pool.total_bytes_allocated() - baseline_bytes < 50 * 20_000
    assert values == ["about", "web", None]
    assert codes.tolist() == ([2] * 2_000 + [1, 0]) * 10


@pytest.mark.parametrize(
    "file_count",
    [2_000, 100_000],
    ids=["texts in every batch", "texts that never repeat"],
)
def test_grow_subtree_does_not_retain_input_strings(file_count):
    def generate_batches(batch_count):
        for ids in np.arange(2_000 * batch_count).reshape(batch_count, -1):
            files = [
                f"{row_id % file_count:0500}" if row_id % 10 else "about"
                for row_id in ids.tolist()
            ]
            label = pa.array(ids % 10 == 0).cast("string")
            yield pa.record_batch(
                {"tree": ids * 0, "node": ids * 0 + 1, "label": label, "file": files}
            )
            arrow_bytes.append(pa.total_allocated_bytes() - baseline_bytes)

    arrow_bytes = []
    baseline_bytes = pa.total_allocated_bytes()
    # Warm up first so that lazy imports do not count toward the subtree's memory usage.
    grow_subtree(generate_batches(1), ["file"], 0, 20, 10)
    tracemalloc.start()
    try:
        nodes = grow_subtree(generate_batches(50), ["file"], 0, 20, 10)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert nodes["category"].to_pylist() == ["about", None, None]
    assert nodes["row_count"].to_pylist() == [100_000, 10_000, 90_000]
    assert peak_bytes + max(arrow_bytes) < 150 * 100_000


@pytest.mark.parametrize("slots", [1, 3, 2**20])
def test_ordinal_encoding_is_exact_despite_hash_collisions(monkeypatch, slots):
    monkeypatch.setattr(subtree, "_HASH_SLOTS", slots)
    batches = [
        ["\U00010000", "once", "", "twice"],
        ["\uffff", "", "\U00010000"] * 2,
        ["twice", "\uffff"],
    ]
    values, codes = _ordinal_encode(
        [_dictionary_encode(pa.array(batch)) for batch in batches], 3
    )
    assert values == ["", "\uffff", "\U00010000", None]
    assert codes.tolist() == [2, 3, 0, 3, 1, 0, 2, 1, 0, 2, 3, 1]
