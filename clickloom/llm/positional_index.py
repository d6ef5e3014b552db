"""Persistent positional inverted index for exact phrase and proximity search.

The index is partitioned by document. Each *segment* indexes a few megabytes of complete texts and has one posting
list per term, so even the most frequent term is spread across segments, and a search needs only one segment at a time.

A term is a sequence of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    binary_array,
    offsets_from_sizes,
    flatten_bytes,
    expand_sizes,
    split_batches,
    chunk_slices,
    tokenize,
    build_translation_table,
)
from clickloom.llm.documents import KEY, select_with_key
from clickloom.llm.expressions import lower_ascii, or_empty
from clickloom.scratch import materialize
from clickloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Each segment has one row per term, with its positions as 32-bit deltas, and one row listing the segment's documents.
_INDEX_SCHEMA = "segment long, term binary, gaps binary, documents array<struct<doc_id: long, text_hash: long, n_words: long>>"
_MATCHES_SCHEMA = "doc_id long, text_hash long, phrase_id string, start long, stop long"
_COVERAGE_SCHEMA = "doc_id long, text_hash long, spans array<struct<start: long, stop: long>>, passage_ids array<string>"
_TRANSLATION_TABLE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
_MAX_POSITIONS = 2**32
_CANDIDATES_IN_MEMORY = 2**19
_TERMS_IN_MEMORY = 2**20


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into an ordered array of index terms. Null text yields an empty array."""
    return F.regexp_extract_all(lower_ascii(or_empty(text)), F.lit(TERM_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """A positional index written by :func:`build_index`."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Return the ``doc_id``, ``text_hash`` and ``n_words`` of every indexed row."""
        return self._rows().select(F.inline("documents"))

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = 16 * 2**20
    ) -> DataFrame:
        """Find every occurrence of each phrase's ``terms`` array. Phrases may share a ``phrase_id``.

        Each match has the document key, the ``phrase_id`` as a string, and word positions ``start`` and ``stop``
        (exclusive). With ``slop``, terms must appear in order with at most that many intervening words in total, and
        matches that contain a shorter match are dropped. Phrases are deduplicated; an empty phrase or one with a null
        term matches nothing. Each indexed row yields its own matches.

        Phrases are broadcast in blocks of about ``block_bytes``, with one index scan per block.
        """
        _check_slop(slop)
        queries = phrases.select(
            F.col("phrase_id").cast("string"), F.col("terms").cast("array<binary>")
        )
        queries = queries.filter(
            "size(terms) > 0 AND size(array_compact(terms)) = size(terms)"
        )
        query_bytes = F.aggregate(
            "terms", F.lit(0).cast("long"), lambda acc, term: acc + 8 + F.length(term)
        )
        block_results = (
            self._scan(
                _encode_phrases(block.toArrow()),
                block,
                partial(_list_matches, slop=slop),
                _MATCHES_SCHEMA,
            )
            for block in _split_into_blocks(queries, query_bytes, block_bytes)
        )
        return reduce(DataFrame.union, block_results)

    def cover(
        self,
        passages: DataFrame,
        ngram_size: int,
        slop: int = 0,
        block_bytes: int = 8 * 2**20,
    ) -> DataFrame:
        """Find the document spans that match any n-gram of ``ngram_size`` terms from a passage's ``text``.

        Shorter passages must match in full. Each row has the document key, its merged ``spans`` (``start``, ``stop``)
        and the matching ``passage_ids`` as strings. An n-gram shared by several passages is searched only once.

        Passages are broadcast in blocks of about ``block_bytes`` (over a million words by default). Each block
        requires one index scan and emits a separate row for every indexed row that it matches.
        """
        _check_slop(slop)
        queries = passages.select(
            F.col("passage_id").cast("string"), or_empty("text").alias("text")
        )
        block_results = (
            self._scan(
                _encode_windows(
                    block.withColumn("text", F.col("text").cast("binary")).toArrow(),
                    ngram_size,
                ),
                block.withColumn("terms", extract_terms("text").cast("array<binary>")),
                partial(_merge_matches, slop=slop),
                _COVERAGE_SCHEMA,
            )
            for block in _split_into_blocks(
                queries, F.octet_length("text"), block_bytes
            )
        )
        return reduce(DataFrame.union, block_results)

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(self.folder)

    def _scan(
        self,
        phrases: _Phrases,
        queries: DataFrame,
        search_fn: Callable[[_Segment], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Scan the index once, applying ``search_fn`` to each segment's posting lists for the query ``terms``."""
        broadcast_phrases = self.spark.sparkContext.broadcast(tuple(phrases))

        def search_segment(rows: pa.Table) -> pa.Table:
            return search_fn(_Segment(rows, _Phrases(*broadcast_phrases.value)))

        terms = queries.select(F.explode("terms").alias("term")).distinct()
        postings = (
            self._rows().join(F.broadcast(terms), "term", "left_semi").drop("documents")
        )
        doc_lists = (
            self._rows().filter("documents IS NOT NULL").select("segment", "documents")
        )
        index_rows = postings.unionByName(doc_lists, allowMissingColumns=True)
        try:
            return materialize(
                index_rows.groupBy("segment").applyInArrow(search_segment, schema),
                "matches",
            )
        finally:
            broadcast_phrases.destroy()


def build_index(
    documents: DataFrame, folder: str, segment_bytes: int = 8 * 2**20
) -> PositionalIndex:
    """Index the ``text`` column into a new folder. Null texts are treated as empty; long texts are not truncated."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment = TaskContext.get().partitionId() << 32
        for segment, batch in enumerate(
            split_batches(batches, "text", segment_bytes), first_segment
        ):
            yield from _segment_rows(segment, batch).to_batches()

    rows = select_with_key(documents, F.col("text").cast("binary")).mapInArrow(
        index_partition, _INDEX_SCHEMA
    )
    rows.write.options(
        **{"compression": "zstd", "parquet.enable.dictionary": False}
    ).parquet(folder)
    return PositionalIndex(documents.sparkSession, folder)


def _segment_rows(segment: int, batch: pa.RecordBatch) -> pa.Table:
    vocabulary, term_ids, bounds = tokenize(batch["text"], _TRANSLATION_TABLE)
    positions = np.sort(
        term_ids.astype(np.int64) * _MAX_POSITIONS + np.arange(len(term_ids))
    ).astype("<u4")
    posting_offsets = offsets_from_sizes(
        np.bincount(term_ids, minlength=len(vocabulary))
    )
    gaps = np.diff(positions, prepend=positions[:1])
    gaps[posting_offsets[:-1]] = positions[posting_offsets[:-1]]
    postings = pa.table(
        {
            "term": vocabulary,
            "gaps": binary_array(gaps, gaps.itemsize * posting_offsets),
        }
    )
    documents = (
        batch.select(KEY)
        .append_column("n_words", pa.array(np.diff(bounds)))
        .to_struct_array()
    )
    doc_list = pa.table(
        {"documents": pa.ListArray.from_arrays([0, len(documents)], documents)}
    )
    rows = pa.concat_tables([postings, doc_list], promote_options="default")
    return rows.add_column(0, "segment", pa.array(np.full(len(rows), segment)))


def _check_slop(slop: int) -> None:
    if not 0 <= slop < _MAX_POSITIONS // 4:
        raise ValueError(f"A slop of {slop} is out of range.")


def _split_into_blocks(
    queries: DataFrame, query_bytes: Column, block_bytes: int
) -> Iterator[DataFrame]:
    """Deduplicate (id, query) rows and hash-partition them into one or more blocks of about ``block_bytes``."""
    deduped = materialize(queries.distinct(), "phrases")
    total_bytes = deduped.agg(
        F.sum(query_bytes + F.octet_length(or_empty(deduped.columns[0])))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    return (
        deduped.filter(F.pmod(F.xxhash64(*deduped.columns), num_blocks) == i)
        for i in range(num_blocks)
    )


class _Phrases(NamedTuple):
    """Dictionary-encoded phrases, stored as slices of a flat ``terms`` array of indices into ``vocabulary``.

    For each phrase, ``owner_starts`` and ``owner_counts`` select a slice of ``owners``, whose values index the ``ids``
    of the queries that contain the phrase.
    """

    vocabulary: pa.Array
    terms: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    ids: pa.Array
    owners: np.ndarray
    owner_starts: np.ndarray
    owner_counts: np.ndarray


def _encode_phrases(phrases: pa.Table) -> _Phrases:
    terms = phrases["terms"].combine_chunks()
    ids = phrases["phrase_id"].combine_chunks()
    encoded = terms.flatten().dictionary_encode()
    lengths = terms.value_lengths().to_numpy()
    owners = np.arange(len(ids))
    term_slices = encoded.indices.to_numpy(), offsets_from_sizes(lengths)[:-1], lengths
    return _Phrases(
        encoded.dictionary, *term_slices, ids, owners, owners, np.ones_like(owners)
    )


def _encode_windows(passages: pa.Table, ngram_size: int) -> _Phrases:
    """Encode the passages' distinct n-grams. N-grams that occur in the same set of passages share an owner list."""
    vocabulary, terms, bounds = tokenize(
        passages["text"].combine_chunks(), _TRANSLATION_TABLE
    )
    sizes = np.diff(bounds)
    passage_idx, positions = expand_sizes(np.maximum(sizes - ngram_size + 1, sizes > 0))
    starts = bounds[passage_idx] + positions
    lengths = np.minimum(sizes[passage_idx], ngram_size)
    ngram_ids = np.zeros(len(starts), np.int64)
    for offset in range(ngram_size):
        next_terms = np.where(
            offset < lengths, terms.take(starts + offset, mode="clip"), len(vocabulary)
        )
        ngram_ids = np.unique(
            ngram_ids * (len(vocabulary) + 1) + next_terms, return_inverse=True
        )[1]
    first_idx = np.unique(ngram_ids, return_index=True)[1]
    pair_ngram_ids, owners = np.divmod(
        np.unique(ngram_ids * len(sizes) + passage_idx), max(len(sizes), 1)
    )
    counts = np.bincount(pair_ngram_ids)
    owner_starts = offsets_from_sizes(counts)[:-1]
    # Deduplicate owner lists by hash, computed as the sum of a random 64-bit value per owner.
    hashes = np.add.reduceat(
        np.random.default_rng(0).integers(2**64, size=len(sizes), dtype=np.uint64)[
            owners
        ],
        owner_starts,
    )
    _, unique_idx, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    arrays = [
        arr.astype(np.int32)
        for arr in (
            starts[first_idx],
            lengths[first_idx],
            owners,
            owner_starts[unique_idx[inverse]],
            counts,
        )
    ]
    return _Phrases(
        vocabulary,
        terms,
        *arrays[:2],
        passages["passage_id"].combine_chunks(),
        *arrays[2:],
    )


class _Postings:
    """A segment's posting lists for the query terms, stored as one sorted array of packed (term id, position) keys."""

    def __init__(self, rows: pa.Table, vocabulary: pa.Array) -> None:
        rows = pa.table(
            {"number": pc.index_in(rows["term"], vocabulary), "gaps": rows["gaps"]}
        ).drop_null()
        rows = rows.sort_by("number")
        data, bounds = flatten_bytes(rows["gaps"].combine_chunks())
        self.counts = np.zeros(len(vocabulary), np.int64)
        self.counts[rows["number"].to_numpy()] = np.diff(bounds) // 4
        self._starts = offsets_from_sizes(self.counts)[:-1]
        gap_sums = offsets_from_sizes(data.view("<u4"))
        keys = gap_sums[1:] + np.repeat(
            np.arange(len(vocabulary)) * _MAX_POSITIONS - gap_sums[self._starts],
            self.counts,
        )
        self._keys = np.concatenate(
            [[-2 * _MAX_POSITIONS], keys, [(len(vocabulary) + 1) * _MAX_POSITIONS]]
        )

    def nth(self, terms: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the position at the given index of each term's posting list."""
        return self._keys[1 + self._starts[terms] + indices] - terms * _MAX_POSITIONS

    def first_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or an out-of-range sentinel if there is none."""
        base = terms * _MAX_POSITIONS
        return np.minimum(
            self._keys[np.searchsorted(self._keys, base + positions)] - base,
            _MAX_POSITIONS,
        )

    def last_before(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position before the given one, or a large negative sentinel if there is none."""
        base = terms * _MAX_POSITIONS
        return np.maximum(
            self._keys[np.searchsorted(self._keys, base + positions) - 1] - base,
            -_MAX_POSITIONS // 2,
        )


class _Segment:
    """An index segment with its ``documents``, their position ``bounds`` and the ``phrases`` to search for."""

    def __init__(self, rows: pa.Table, phrases: _Phrases) -> None:
        self.documents = pa.Table.from_struct_array(pc.list_flatten(rows["documents"]))
        self.phrases = phrases
        self.bounds = offsets_from_sizes(self.documents["n_words"].to_numpy())
        self._postings = _Postings(rows, phrases.vocabulary)

    def matches(self, slop: int) -> Iterator[np.ndarray]:
        """Yield at least one batch of matches as four rows: phrase, document, and segment-relative start and stop."""
        yield np.empty((4, 0), np.int64)
        for indices, terms in self._equally_long():
            for chunk in chunk_slices(
                self._postings.counts[terms].min(axis=1), _CANDIDATES_IN_MEMORY
            ):
                phrase_idx, start, stop = _intersect_postings(
                    self._postings, terms[chunk], slop
                )
                doc_idx = np.searchsorted(self.bounds, start, side="right") - 1
                yield np.stack([indices[chunk][phrase_idx], doc_idx, start, stop])[
                    :, stop <= self.bounds[doc_idx + 1]
                ]

    def _equally_long(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield phrase indices and terms, batched by phrase length. Skip phrases with a term not in the segment."""
        _, terms, starts, lengths, *_ = self.phrases
        cumulative_missing = offsets_from_sizes(self._postings.counts[terms] == 0)
        candidates = np.flatnonzero(
            cumulative_missing[starts + lengths] == cumulative_missing[starts]
        )
        for length in np.unique(lengths[candidates]):
            indices = candidates[lengths[candidates] == length]
            for chunk in chunk_slices(lengths[indices], _TERMS_IN_MEMORY):
                yield indices[chunk], terms[
                    starts[indices[chunk], None] + np.arange(length)
                ].astype(np.int64)


def _list_matches(segment: _Segment, slop: int) -> pa.Table:
    phrase_idx, doc_idx, start, stop = np.hstack(list(segment.matches(slop)))
    doc_start = segment.bounds[doc_idx]
    ids = segment.phrases.ids.take(phrase_idx)
    keys = {key: segment.documents[key].take(doc_idx) for key in KEY}
    return pa.table(
        keys | {"phrase_id": ids, "start": start - doc_start, "stop": stop - doc_start}
    )


def _merge_matches(segment: _Segment, slop: int) -> pa.Table:
    """Return one row per matched document, aggregating covered spans and passage ids one batch at a time."""
    phrases, bounds = segment.phrases, segment.bounds
    coverage_deltas = np.zeros(bounds[-1] + 1, np.int64)
    doc_owner_keys = np.empty(0, np.int64)
    for phrase_idx, doc_idx, start, stop in segment.matches(slop):
        np.add.at(coverage_deltas, start, 1)
        np.add.at(coverage_deltas, stop, -1)
        unique_idx = np.unique(
            doc_idx * _MAX_POSITIONS + phrases.owner_starts[phrase_idx],
            return_index=True,
        )[1]
        match_idx, owner_offset = expand_sizes(
            phrases.owner_counts[phrase_idx[unique_idx]]
        )
        owner = phrases.owners[
            phrases.owner_starts[phrase_idx[unique_idx]][match_idx] + owner_offset
        ]
        doc_owner_keys = np.union1d(
            doc_owner_keys, doc_idx[unique_idx][match_idx] * _MAX_POSITIONS + owner
        )
    matched_docs, id_counts = np.unique(
        doc_owner_keys // _MAX_POSITIONS, return_counts=True
    )

    is_covered = np.cumsum(coverage_deltas) > 0
    edges = np.union1d(np.flatnonzero(np.diff(is_covered, prepend=False)), bounds)
    start, stop = np.stack([edges[:-1], edges[1:]])[:, is_covered[edges[:-1]]]
    doc_start = bounds[np.searchsorted(bounds, start, side="right") - 1]
    spans = pa.StructArray.from_arrays(
        [start - doc_start, stop - doc_start], ["start", "stop"]
    )
    list_cols = {
        "spans": pa.ListArray.from_arrays(
            [*np.searchsorted(start, bounds[matched_docs]), len(start)], spans
        ),
        "passage_ids": pa.ListArray.from_arrays(
            offsets_from_sizes(id_counts),
            phrases.ids.take(doc_owner_keys % _MAX_POSITIONS),
        ),
    }
    return pa.table(
        {key: segment.documents[key].take(matched_docs) for key in KEY} | list_cols
    )


def _intersect_postings(
    postings: _Postings, terms: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the phrase index, start and stop of each match for a batch of equal-length phrases.

    Candidate starts come from each phrase's rarest term. The remaining terms are checked in ascending frequency
    order, keeping the candidates found in each term's posting list after shifting by its offset in the phrase.
    """
    freq_order = np.argsort(postings.counts[terms], axis=1, kind="stable")
    rarest = np.take_along_axis(terms, freq_order[:, :1], axis=1)[:, 0]
    phrase_idx, posting_idx = expand_sizes(postings.counts[rarest])
    start = postings.nth(rarest[phrase_idx], posting_idx) - freq_order[phrase_idx, 0]
    for offsets in freq_order.T[1:]:
        expected = start + offsets[phrase_idx]
        is_match = (
            postings.first_from(terms[phrase_idx, offsets[phrase_idx]], expected - slop)
            <= expected + slop
        )
        phrase_idx = phrase_idx[is_match]
        start = start[is_match]
    if slop == 0:
        return phrase_idx, start, start + terms.shape[1]
    return _find_minimal_spans(
        postings,
        terms,
        phrase_idx,
        freq_order[phrase_idx, 0],
        start + freq_order[phrase_idx, 0],
        slop,
    )


def _find_minimal_spans(
    postings: _Postings,
    terms: np.ndarray,
    phrase_idx: np.ndarray,
    anchor: np.ndarray,
    position: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find minimal spans by expanding from the term at index ``anchor`` to the other terms' nearest occurrences."""
    length = terms.shape[1]
    start = position
    stop = position + 1
    for offset in range(length):
        stop = np.where(
            offset > anchor,
            postings.first_from(terms[phrase_idx, offset], stop) + 1,
            stop,
        )
    for offset in reversed(range(length)):
        start = np.where(
            offset < anchor,
            postings.last_before(terms[phrase_idx, offset], start),
            start,
        )
    spans = np.unique(
        np.column_stack([phrase_idx, start, stop])[stop - start <= length + slop],
        axis=0,
    )
    # Both endpoints are monotonic in the anchor position, so a non-minimal span shares an endpoint with its neighbour.
    equals_previous = spans[1:] == spans[:-1]
    is_non_minimal = np.zeros(len(spans), bool)
    is_non_minimal[1:] |= equals_previous[:, 0] & equals_previous[:, 1]
    is_non_minimal[:-1] |= equals_previous[:, 0] & equals_previous[:, 2]
    return tuple(spans[~is_non_minimal].T)
