"""NumPy and Arrow helpers for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickloom.session import pickle_module_by_value

pickle_module_by_value(__name__)


class Tokens(NamedTuple):
    """The words of several texts as ``ids`` into a ``vocabulary``; text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive parts starts, and last where they end."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_sizes(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of some consecutive parts, the number of its part and its place in that part."""
    part = np.repeat(np.arange(len(sizes)), sizes)
    return part, np.arange(len(part)) - offsets_from_sizes(sizes)[part]


def chunk_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive ranges of items whose sizes fit the budget. A larger item is a range of its own."""
    bounds, start = offsets_from_sizes(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + budget, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values one after the other, and the bounds of each. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    if not len(values) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def binary_array(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """The inverse of :func:`bytes_of`."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that the column of each holds at most ``budget`` bytes, or a single value."""
    for batch in batches:
        for rows in chunk_slices(np.diff(flatten_bytes(batch[column])[1]), budget):
            yield batch[rows]


def build_translation_table(separators: Iterable[int]) -> bytes:
    """A table for :func:`tokenize` that lower-cases A to Z and ends words at spaces and at the given bytes."""
    ends_word = set(separators)
    return bytes(
        ord(" ") if byte in ends_word else byte for byte in bytes(range(256)).lower()
    )


def tokenize(texts: pa.Array, folding: bytes) -> Tokens:
    """Split whole texts into words without making a Python object for each."""
    data, text_bounds = flatten_bytes(texts)
    folded = data.tobytes().translate(folding)
    in_word = np.frombuffer(folded, np.uint8) != ord(" ")
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = in_word[1:] & in_word[:-1]
    continues[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues[:-1])
    ends = np.flatnonzero(in_word & ~continues[1:]) + 1
    words = binary_array(
        folded.translate(None, b" "), offsets_from_sizes(ends - starts)
    ).dictionary_encode()
    return Tokens(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, text_bounds)
    )
