"""Per-partition counting of each page's candidate partners, from the adjacency lists of its sources.

A page is serialized as an *entry*: its :data:`PAGE_COLUMNS` values as varints (seven data bits and a continuation bit
per byte). A list is a concatenation of entries. See :mod:`clickloom.operators.graph.similarity` for the columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PAGE_COLUMNS = ["page_id", "size", "broad", "marks"]
PAIR_COLUMNS = [
    *PAGE_COLUMNS,
    "related_id",
    "related_size",
    "related_broad",
    "related_marks",
]
PAIR_COUNT_COLUMNS = [*PAIR_COLUMNS, "ordinary", "shared_sources"]


def entries(*columns: pa.Array) -> pa.Array:
    """Varint-encode each page's :data:`PAGE_COLUMNS` values into one binary entry."""
    values = np.column_stack([column.to_numpy() for column in columns]).astype(
        np.uint64
    )
    shifted = values[:, :, None] >> np.arange(0, 64, 7, dtype=np.uint64)
    is_used = (shifted > 0) | (np.arange(shifted.shape[2]) == 0)
    data = np.where(shifted > 127, shifted | 128, shifted).astype(np.uint8)[is_used]
    offsets = np.append(0, is_used.sum(axis=(1, 2)).cumsum()).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def contenders(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs that could rank in a page's top ``count``. Input must be sorted by ``entry`` and ``part``.

    Each pair has :data:`PAIR_COUNT_COLUMNS` and ``floor``, the similarity threshold it must reach. Only the counts of
    a batch's last group are carried over, since that group may continue in the next batch.
    """
    carryover = None
    for batch in filter(len, batches):
        keys = np.vstack([_read(batch["entry"])[0], batch["part"].to_numpy()])
        partners, lengths = _read(batch["partners"])
        overlaps = np.vstack(
            [batch["ordinary"].to_numpy(), np.ones(len(batch), np.int64)]
        ).repeat(lengths, axis=1)
        if carryover:
            keys, lengths, partners, overlaps = map(
                np.hstack, zip(carryover, (keys, lengths, partners, overlaps))
            )
        is_group_start = _is_run_start(keys)
        keys = keys[:, is_group_start]
        group_ids = (is_group_start.cumsum() - 1).repeat(lengths)
        order = np.lexsort((partners[0], group_ids))
        starts = np.flatnonzero(
            _is_run_start(np.vstack([group_ids, partners[0, order]]))
        )
        group_ids = group_ids[starts]
        partners = partners.take(order[starts], axis=1)
        overlaps = np.add.reduceat(overlaps.take(order, axis=1), starts, axis=1)
        lengths = np.bincount(group_ids)
        split = np.searchsorted(group_ids, group_ids[-1])
        carryover = keys[:, -1:], lengths[-1:], partners[:, split:], overlaps[:, split:]
        if split:
            yield _prune_candidates(
                keys[:, :-1],
                lengths[:-1],
                partners[:, :split],
                overlaps[:, :split],
                count,
            )
    if carryover:
        yield _prune_candidates(*carryover, count)


def _read(encoded_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint-encoded lists, returning a matrix with one column per entry and the length of each list."""
    _, offsets, data = encoded_lists.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[encoded_lists.offset :][
        : len(encoded_lists) + 1
    ]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    widths = np.diff(ends, prepend=-1)
    pending = np.flatnonzero(widths > 1)
    bytes_read = 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[ends[pending] - bytes_read] & 127
        bytes_read += 1
        pending = pending[widths[pending] > bytes_read]
    return values.reshape(-1, len(PAGE_COLUMNS)).T, np.diff(
        np.searchsorted(ends, offsets - offsets[0])
    ) // len(PAGE_COLUMNS)


def _is_run_start(columns: np.ndarray) -> np.ndarray:
    return np.append(True, (columns[:, 1:] != columns[:, :-1]).any(axis=0))


def _prune_candidates(
    keys: np.ndarray,
    lengths: np.ndarray,
    partners: np.ndarray,
    overlaps: np.ndarray,
    count: int,
) -> pa.RecordBatch:
    """Keep each group's current top ``count`` partners and any that could still qualify via shared broad sources."""
    pages = keys[: len(PAGE_COLUMNS)].repeat(lengths, axis=1)
    (page, size, broad_count, bitmap), (
        partner,
        partner_size,
        partner_broad_count,
        partner_bitmap,
    ) = (pages, partners)
    (ordinary, shared), size_sums, starts = (
        overlaps,
        size + partner_size,
        lengths.cumsum() - lengths,
    )
    remaining_scores = np.where(page == partner, 0, shared / (size_sums - shared))
    for _ in range(count):
        threshold = np.maximum.reduceat(remaining_scores, starts).repeat(lengths)
        max_indices = np.flatnonzero(remaining_scores == threshold)
        kth = max_indices[np.searchsorted(max_indices, starts)]
        remaining_scores[kth] = 0
    page_max_broad = broad_count - _bit_count(bitmap & ~partner_bitmap)
    partner_max_broad = partner_broad_count - _bit_count(partner_bitmap & ~bitmap)
    max_overlap = ordinary + np.where(
        bitmap & partner_bitmap, np.minimum(page_max_broad, partner_max_broad), 0
    )
    bound = max_overlap / (size_sums - max_overlap)
    mask = (page != partner) & (
        (bound > threshold)
        | (bound == threshold) & (partner <= partner[kth].repeat(lengths))
    )
    return pa.record_batch(
        [column[mask] for column in (*pages, *partners, *overlaps, threshold)],
        [*PAIR_COUNT_COLUMNS, "floor"],
    )


def _bit_count(values: np.ndarray) -> np.ndarray:
    pair_counts = values - (values >> 1 & 0x5555555555555555)
    nibble_counts = (pair_counts & 0x3333333333333333) + (
        pair_counts >> 2 & 0x3333333333333333
    )
    return (
        nibble_counts + (nibble_counts >> 4) & 0x0F0F0F0F0F0F0F0F
    ) * 0x0101010101010101 >> 56
