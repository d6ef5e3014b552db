"""Partition documents into size-bounded shards using extendible hashing (Fagin et al., 1979).

A shard holds the rows that share a hash prefix. All rows start in one bucket, and only an oversized bucket is
split on the next bit. When the corpus grows, rows move only within the shards that split.

The directory is indexed by hash prefix, in levels of ten bits. A deeper level exists only below buckets that are still
oversized, so a few skewed buckets do not double the whole directory. Everything runs as Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.documents import (
    join_annotations,
    materialize_lookup,
    unique_column_name,
)
from clickloom.llm.expressions import or_empty
from clickloom.operators.joins import join_summary
from clickloom.operators.ordering import (
    POSITION,
    add_group_running_total,
    add_global_running_total,
)
from clickloom.scratch import materialize

SHARD_BYTES = 32 * 2**20

_HASH_BITS = 60
_BITS_PER_LEVEL = 10
_MAX_TASKS = 2**18


@dataclass(frozen=True)
class ShardDirectory:
    """Per-level mapping from each observed hash prefix (``slot``) to its ``bucket``, or null if at a deeper level."""

    levels: list[DataFrame]
    max_bytes: int
    order: str | None

    def buckets(self) -> DataFrame:
        """Return each non-empty bucket's ``depth``, ``prefix``, total ``bytes`` and ``rows``, and ``largest`` row size."""
        leaf_buckets = (
            level.filter("bucket IS NOT NULL").select("bucket.*")
            for level in self.levels
        )
        return reduce(DataFrame.union, leaf_buckets).distinct()


def text_bytes() -> Column:
    """Return the row size that counts toward the shard limit: the UTF-8 byte length of ``text``, or 0 for null."""
    return F.octet_length(or_empty("text")).cast("long")


def row_hash(order: str | None = None) -> Column:
    """Hash ``doc_id``, ``text`` and any ``order`` column to 60 bits, so equal texts with different ids spread evenly."""
    return F.shiftrightunsigned(
        F.xxhash64("doc_id", "text", *filter(None, [order])), 64 - _HASH_BITS
    )


def with_stored_positions(documents: DataFrame) -> DataFrame:
    """Add or replace ``position``: the row's zero-based index across the Parquet files, in file name order.

    Input that is not read directly from Parquet is first materialized in its current order.
    """
    try:
        metadata = documents.metadataColumn("_metadata")
        locations = documents.select(
            metadata["file_path"].alias("file"), metadata["row_index"]
        )
    except AnalysisException:
        return with_stored_positions(materialize(documents, "ordered-rows"))
    row_counts = materialize(
        locations.groupBy("file", F.length("file").alias("name_length")).count(),
        "file-rows",
    )
    running_totals = add_global_running_total(
        row_counts, ["name_length", "file"], "count", row_counts.count()
    )
    offsets = materialize_lookup(
        running_totals.selectExpr("file", "so_far - count AS start"), "file-starts"
    )
    meta_col = unique_column_name(documents, "origin")
    joined = join_annotations(
        documents.withColumn(meta_col, metadata),
        offsets,
        "inner",
        {"file": F.col(meta_col)["file_path"]},
    )
    position = F.col(joined.columns[-1])["start"] + F.col(meta_col)["row_index"]
    return (
        joined.drop(POSITION)
        .withColumn(POSITION, position)
        .drop(meta_col, joined.columns[-1])
    )


def build_directory(
    documents: DataFrame, max_bytes: int = SHARD_BYTES, order: str | None = None
) -> ShardDirectory:
    """Split buckets until each fits ``max_bytes`` or holds a single hash. The texts are read once."""
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte.")
    pending = materialize(
        documents.select(row_hash(order).alias("hash"), text_bytes().alias("bytes")),
        "row-sizes",
    )
    levels = []
    for depth in range(_BITS_PER_LEVEL, _HASH_BITS + 1, _BITS_PER_LEVEL):
        pending = pending.withColumn("slot", _slot(depth))
        levels.append(
            materialize_lookup(_split_level(pending, depth, max_bytes), "directory")
        )
        oversized = levels[-1].filter("bucket IS NULL")
        if oversized.isEmpty():
            break
        pending = pending.join(oversized, "slot", "left_semi")
    return ShardDirectory(levels, max_bytes, order)


def assign_shards(documents: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add or replace the ``shard`` column: ``h`` followed by the binary hash prefix of the row's bucket.

    Rows with the same id and text share a hash, so no bit can split them. If together they exceed the limit, they go
    to overflow shards such as ``h01-0`` and ``h01-1``. A shard therefore exceeds ``max_bytes`` only if it holds a
    single oversized text. A null id or text is hashed like any other value. Empty input produces no shards.
    """
    return _look_up_shards(documents, build_directory(documents, max_bytes))


def repartition_by_shard(
    documents: DataFrame, max_bytes: int = SHARD_BYTES, order: str | None = None
) -> DataFrame:
    """Like :func:`assign_shards`, but co-locate each shard's rows. The partition count scales with the shard count.

    If given, the ``order`` column sorts each shard. It is also hashed, so repeats of a document spread across shards.
    """
    directory = build_directory(documents, max_bytes, order)
    shards_per_bucket = F.least(F.ceil(F.col("bytes") / max_bytes), "rows")
    num_partitions = min(
        directory.buckets().agg(F.sum(shards_per_bucket)).first()[0] or 1, _MAX_TASKS
    )
    # Hash partitioning on shard names would cause skew. Their prefixes, read as binary fractions, are evenly spread.
    bits, part = (
        F.concat(F.lit("0"), F.regexp_extract("shard", "h([01]*)-?(.*)", group))
        for group in (1, 2)
    )
    partition_id = F.floor(
        F.conv(bits, 2, 10).cast("double")
        / F.pow(2, F.length(bits) - 1)
        * num_partitions
    ) + part.cast("long")
    partitioned = _look_up_shards(documents, directory).repartitionById(
        num_partitions, partition_id.cast("int")
    )
    return partitioned.sortWithinPartitions("shard", *filter(None, [order]))


def write_shards(
    documents: DataFrame, output_dir: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write each shard as one Parquet file in ``shard=<name>`` under a new directory, and return the written table."""
    partitioned = repartition_by_shard(documents, max_bytes)
    partitioned.write.partitionBy("shard").parquet(output_dir)
    return documents.sparkSession.read.schema(partitioned.schema).parquet(output_dir)


def _slot(depth: int) -> Column:
    return F.shiftright("hash", _HASH_BITS - depth)


def _split_level(df: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """Map each slot to its bucket: the shortest prefix that needs no further split.

    All bucket sizes in a level are derived from one histogram, so ten splits take a single pass.
    """
    aggs = {
        "bytes": F.sum,
        "rows": F.sum,
        "largest": F.max,
        "lowest": F.min,
        "highest": F.max,
    }
    aggs = [agg_func(name).alias(name) for name, agg_func in aggs.items()]
    row_stats = df.selectExpr(
        "slot",
        "bytes",
        "1L AS rows",
        "bytes AS largest",
        "hash AS lowest",
        "hash AS highest",
    )
    histogram = materialize(row_stats.groupBy("slot").agg(*aggs), "histogram")
    ancestors = histogram.withColumn(
        "depth", F.explode(F.sequence(F.lit(depth - _BITS_PER_LEVEL), F.lit(depth)))
    )
    ancestors = ancestors.withColumn(
        "prefix", F.expr(f"shiftright(slot, {depth} - depth)")
    )
    keys = ["depth", "prefix"]
    resolved = (
        ancestors.groupBy(*keys)
        .agg(*aggs)
        .filter(f"bytes <= {max_bytes} OR lowest = highest")
    )
    buckets = resolved.select(
        *keys, F.struct(*keys, "bytes", "rows", "largest").alias("bucket")
    )
    candidates = join_summary(ancestors.select("slot", *keys), buckets, keys, "left")
    return candidates.groupBy("slot").agg(F.min("bucket").alias("bucket"))


def _look_up_shards(documents: DataFrame, directory: ShardDirectory) -> DataFrame:
    """Resolve each row's ``shard`` by joining the directory levels in order."""
    df = documents.drop("shard").select(
        F.struct("*").alias("row"), row_hash(directory.order).alias("hash")
    )
    df = df.withColumn("home", F.lit(None))
    max_bytes = directory.max_bytes
    for level_number, level in enumerate(directory.levels, 1):
        df = df.withColumn("slot", _slot(level_number * _BITS_PER_LEVEL)).join(
            level, "slot", "left"
        )
        df = df.select("row", "hash", F.coalesce("home", "bucket").alias("home"))
    df = df.withColumn(
        "shard",
        F.concat(F.lit("h"), F.lpad(F.bin("home.prefix"), F.col("home.depth"), "0")),
    )
    if (
        directory.buckets()
        .filter((F.col("bytes") > max_bytes) & (F.col("rows") > 1))
        .isEmpty()
    ):
        return df.select("row.*", "shard")
    is_overflow = (F.col("home.bytes") > max_bytes) & (F.col("home.rows") > 1)
    return (
        df.filter(~is_overflow)
        .select("row.*", "shard")
        .union(_split_overflow_buckets(df.filter(is_overflow), max_bytes))
    )


def _split_overflow_buckets(df: DataFrame, max_bytes: int) -> DataFrame:
    """Split each oversized single-hash bucket by row number into as many overflow shards as needed."""
    df = df.withColumns({"tiebreak": F.monotonically_increasing_id(), "one": F.lit(1)})
    part = F.expr(f"(so_far - 1) div greatest({max_bytes} div home.largest, 1)")
    numbered = add_group_running_total(
        materialize(df, "overflow"), ["shard"], ["tiebreak"], "one"
    )
    return numbered.select("row.*", F.concat_ws("-", "shard", part).alias("shard"))
