"""Local training of a small decision subtree within a single task.

Selects the same splits as the distributed level-wise training in :mod:`clickloom.operators.models.tree`, which
documents the split statistics used here.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, closing
from functools import reduce
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa

NODE_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int64(),
        "row_count": pa.int64(),
        "prediction": pa.string(),
        "correct_rows": pa.int64(),
        "feature": pa.int32(),
        "category": pa.string(),
        "threshold": pa.float64(),
        "gain": pa.float64(),
    }
)

_ROWS_PER_COUNT = 2**16
_HASH_SLOTS = 2**20
_COLUMN_BYTES_IN_MEMORY = 2**18

# One dictionary-encoded batch of a column: its distinct values and each row's index into them.
_Chunk = tuple[pa.Array, np.ndarray]


class _SpillableColumn:
    """A re-iterable buffer of column chunks that spills to a temporary file once it exceeds the memory limit."""

    def __init__(self) -> None:
        self._file = SpooledTemporaryFile(_COLUMN_BYTES_IN_MEMORY)
        self._count = 0

    def append(self, chunk: _Chunk) -> None:
        pickle.dump(chunk, self._file)
        self._count += 1

    def __iter__(self) -> Iterator[_Chunk]:
        self._file.seek(0)
        return (pickle.load(self._file) for _ in range(self._count))

    def close(self) -> None:
        self._file.close()


def grow_subtree(
    batches: Iterable[pa.RecordBatch],
    features: list[str],
    numeric_count: int,
    max_depth: int,
    min_leaf: int,
) -> pa.Table:
    """Grow the subtree rooted at the node shared by all input rows and return its nodes. Numeric ``features`` come first.

    Memory holds one small integer per feature and row, plus one copy of each category with at least ``min_leaf`` rows.
    Those categories are known only after the last batch, so until then batches are spilled to the task's local disk.
    """
    with ExitStack() as stack:
        buffers = {
            name: stack.enter_context(closing(_SpillableColumn()))
            for name in ["label", *features]
        }
        for batch in filter(len, batches):
            tree, root = batch["tree"][0].as_py(), batch["node"][0].as_py()
            for name, buffer in buffers.items():
                buffer.append(_dictionary_encode(batch[name]))
        classes, labels = _ordinal_encode(buffers["label"], 1)
        min_counts = [
            1 if index < numeric_count else min_leaf for index in range(len(features))
        ]
        dictionaries, codes = zip(
            *(
                _ordinal_encode(buffers[name], min_count)
                for name, min_count in zip(features, min_counts)
            )
        )
    # Each histogram bin represents one value of one feature. Bins are indexed by feature, then by value.
    bins_per_feature = [len(values) for values in dictionaries]
    bin_features = np.repeat(np.arange(len(features)), bins_per_feature)
    bin_values = [value for values in dictionaries for value in values]
    can_split = np.array([value is not None for value in bin_values])
    pair_dtype = np.int32 if len(classes) * len(bin_values) < 2**31 else np.int64
    bin_offsets = np.cumsum([0, *bins_per_feature], dtype=pair_dtype)

    nodes = []
    pending = [(root, np.arange(len(labels), dtype=np.int32))]
    while pending:
        node, members = pending.pop()
        totals = np.bincount(labels[members])
        summary = {
            "row_count": len(members),
            "prediction": classes[totals.argmax()],
            "correct_rows": totals.max(),
        }
        nodes.append({"tree": tree, "node": node, **summary})
        if (
            node >> max_depth
            or len(members) < 2 * min_leaf
            or totals.max() == len(members)
        ):
            continue
        pairs, pair_counts = _count_pairs(codes, bin_offsets, labels, members)
        split = _find_best_split(
            pairs, pair_counts, totals, bin_features, can_split, numeric_count, min_leaf
        )
        if split is None:
            continue
        best_bin, gain = split
        feature = bin_features[best_bin]
        node_codes = codes[feature][members]
        split_code = int(best_bin - bin_offsets[feature])
        if feature < numeric_count:
            right_mask = node_codes > split_code
            nodes[-1]["threshold"] = (
                bin_values[best_bin]
                + dictionaries[feature][node_codes[right_mask].min()]
            ) / 2
        else:
            right_mask = node_codes == split_code
            nodes[-1]["category"] = bin_values[best_bin]
        nodes[-1].update(feature=feature, gain=gain)
        pending += [
            (2 * node, members[~right_mask]),
            (2 * node + 1, members[right_mask]),
        ]
    return pa.Table.from_pylist(nodes, NODE_SCHEMA)


def _dictionary_encode(column: pa.Array) -> _Chunk:
    encoded = column.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )


def _ordinal_encode(
    chunks: Iterable[_Chunk], min_count: int
) -> tuple[list, np.ndarray]:
    """Return the sorted distinct values and each row's code. Values rarer than ``min_count`` map to a trailing None.

    Streams the chunks in two passes. The first counts rows per hash slot, so that the second can skip most rare
    values without storing them. False positives from hash collisions are then removed by an exact count.
    """
    slot_counts = np.zeros(_HASH_SLOTS, np.int32)
    for _, slots, indices in _with_hash_slots(chunks):
        np.add.at(slot_counts, slots, np.bincount(indices).astype(np.int32))
    value_to_id, encoded_chunks = {None: 0}, []
    for values, slots, indices in _with_hash_slots(chunks):
        ids, is_candidate = (
            np.zeros(len(values), np.int32),
            slot_counts[slots] >= min_count,
        )
        ids[is_candidate] = [
            value_to_id.setdefault(value, len(value_to_id))
            for value in values[is_candidate].tolist()
        ]
        encoded_chunks.append(ids.astype(np.min_scalar_type(len(value_to_id)))[indices])
    counts = np.zeros(len(value_to_id), np.int64)
    for ids in encoded_chunks:
        np.add.at(counts, ids, 1)
    frequent_values = sorted(
        value
        for value, value_id in value_to_id.items()
        if value_id and counts[value_id] >= min_count
    )
    id_to_code = np.full(
        len(value_to_id), len(frequent_values), np.min_scalar_type(len(frequent_values))
    )
    id_to_code[[value_to_id[value] for value in frequent_values]] = np.arange(
        len(frequent_values)
    )
    return [*frequent_values, None], np.concatenate(
        [id_to_code[ids] for ids in encoded_chunks]
    )


def _with_hash_slots(
    chunks: Iterable[_Chunk],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for dictionary, indices in chunks:
        values = dictionary.to_numpy(zero_copy_only=False)
        yield values, np.fromiter(
            map(hash, values), np.int64, len(values)
        ) % _HASH_SLOTS, indices


def _count_pairs(
    codes: tuple[np.ndarray, ...],
    bin_offsets: np.ndarray,
    labels: np.ndarray,
    members: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, integer-encoded (class, bin) pairs and their counts for the row indices in ``members``."""

    def count_batch(start: int) -> tuple[np.ndarray, np.ndarray]:
        row_indices = members[start : start + _ROWS_PER_COUNT].astype(np.intp)
        bins = (
            np.stack([column[row_indices] for column in codes], dtype=bin_offsets.dtype)
            + bin_offsets[:-1, None]
        )
        return np.unique(
            labels[row_indices].astype(bins.dtype) * bin_offsets[-1] + bins,
            return_counts=True,
        )

    def merge_counts(
        *partial_counts: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs, counts = map(np.concatenate, zip(*partial_counts))
        order = pairs.argsort(kind="stable")
        run_starts = np.flatnonzero(np.diff(pairs[order], prepend=-1))
        return pairs[order[run_starts]], np.add.reduceat(counts[order], run_starts)

    return reduce(
        merge_counts, map(count_batch, range(0, len(members), _ROWS_PER_COUNT))
    )


def _find_best_split(
    pairs: np.ndarray,
    rows: np.ndarray,
    totals: np.ndarray,
    bin_features: np.ndarray,
    can_split: np.ndarray,
    numeric_count: int,
    min_leaf: int,
) -> tuple[int, float] | None:
    """Return the best valid split's bin and gain, or None, from sparse (class, bin) counts. Ties go to the first bin."""
    node_size = totals.sum()
    feature_count = bin_features[-1] + 1
    node_squares = float(totals @ totals)
    labels, bins = np.divmod(pairs, len(bin_features))
    # Every feature counts each row exactly once, so the offset of each (class, feature) run follows from the class totals.
    run_offsets = (totals.cumsum() - totals)[labels] * feature_count + totals[
        labels
    ] * bin_features[bins]
    child_class_counts = np.where(
        bin_features[bins] < numeric_count, rows.cumsum() - run_offsets, rows
    )

    candidates, candidate_indices = np.unique(bins, return_inverse=True)
    increments = (
        rows,
        child_class_counts**2 - (child_class_counts - rows) ** 2,
        rows * totals[labels],
    )
    bin_sums = np.stack(
        [np.bincount(candidate_indices, increment) for increment in increments]
    )
    features = bin_features[candidates]
    cumulative_sums = bin_sums.cumsum(axis=1) - np.outer(
        [node_size, node_squares, node_squares], features
    )
    child_sizes, squares, products = np.where(
        features < numeric_count, cumulative_sums, bin_sums
    )

    valid = np.flatnonzero(
        can_split[candidates]
        & (child_sizes >= min_leaf)
        & (node_size - child_sizes >= min_leaf)
    )
    if not len(valid):
        return None
    child_sizes = child_sizes[valid]
    squares = squares[valid]
    products = products[valid]
    gains = (
        squares / child_sizes
        + (node_squares - 2 * products + squares) / (node_size - child_sizes)
        - node_squares / node_size
    )
    return candidates[valid[gains.argmax()]], gains.max()
