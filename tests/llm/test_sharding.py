"""Tests for document sharding with extendible hashing."""

from collections import Counter

from clickloom.llm.sharding import (
    assign_shards,
    build_directory,
    row_hash,
    write_shards,
)
from tests.llm.samples import (
    CLASHING_NAMES,
    assert_native_plan,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import assert_rows


def brute_force_shards(rows, max_bytes, prefix=""):
    """Return the expected (doc_id, shard) pair for each (doc_id, size, hash bits) row."""
    if sum(size for _, size, _ in rows) <= max_bytes or len(rows) == 1:
        return [(doc_id, f"h{prefix}") for doc_id, _, _ in rows]
    buckets = {bit: [row for row in rows if row[2][len(prefix)] == bit] for bit in "01"}
    return [
        pair
        for bit, bucket in buckets.items()
        for pair in brute_force_shards(bucket, max_bytes, prefix + bit)
    ]


def test_only_oversized_buckets_split(spark):
    documents_df = make_documents_df(
        spark,
        [(doc_id, "é" * (doc_id % 50)) for doc_id in range(1500)] + [(None, "x" * 900)],
    )
    hashed_rows = [
        (*row[:2], f"{row[2]:060b}")
        for row in documents_df.select("doc_id", "text", row_hash()).collect()
    ]
    expected = brute_force_shards(
        [(doc_id, len(text.encode()), bits) for doc_id, text, bits in hashed_rows], 120
    )
    sharded_df = assign_shards(documents_df, max_bytes=120)
    assert_rows(sharded_df.select("doc_id", "shard"), expected)
    assert_native_plan(sharded_df)
    directory = build_directory(documents_df, max_bytes=120)
    assert len(directory.levels) > 1
    assert_rows(
        directory.buckets().filter("bytes > 120").select("bytes", "rows"), [(900, 1)]
    )


def test_duplicate_rows_use_overflow_shards_and_each_shard_is_one_file(spark, tmp_path):
    rows = (
        [(7, "x" * 30)] * 40
        + [(doc_id, "y" * 20) for doc_id in range(20)]
        + [(None, None), (8, "")] * 2
    )
    documents_df = with_clashing_columns(make_documents_df(spark, rows), "shard")
    written_rows = write_shards(
        documents_df, str(tmp_path / "shards"), max_bytes=100
    ).collect()
    assert_rows(
        [row[:-1] for row in written_rows], [(*row, *CLASHING_NAMES) for row in rows]
    )
    shard_sizes = Counter()
    for row in written_rows:
        shard_sizes[row.shard] += len(row.text or "")
    assert (
        max(shard_sizes.values()) <= 100
        and sum("-" in shard for shard in shard_sizes) == 14
    )
    partition_dirs = [path.parent.name for path in tmp_path.glob("shards/*/*.parquet")]
    assert sorted(partition_dirs) == sorted(f"shard={name}" for name in shard_sizes)
