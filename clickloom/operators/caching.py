"""Simulate an LRU cache in front of the object store for all cache sizes at once.

A read is an LRU cache hit if the capacity is at least its *reuse distance*: the total size of the distinct files read
since the previous read of the same file, including the file itself (Mattson et al., 1970).

A single cache is modelled for the whole log, but each task replays only one *slice* (range partition). Repeated reads
within a slice, which are nearly all reads of a popular file, are resolved locally. That leaves one record per file
and slice, called a *stay*. Each file read between two consecutive stays of another file is counted once, at its first
stay in that interval, which is

1. in the source (earlier) stay's slice, after its last read;
2. in the target (later) stay's slice, before its first read;
3. in an intermediate slice, with its previous stay in the source slice; or
4. in an intermediate slice, with its previous stay before the source slice, or no previous stay.

The first three cases each need only one slice's worth of stays. The last uses totals per pair of slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.http import SERVED, has_status
from clickloom.operators.joins import join_summary
from clickloom.scratch import materialize
from clickloom.session import estimate_partition_count, pickle_module_by_value

pickle_module_by_value(__name__)

MIN_CAPACITY_BITS = 10

_REPLAY_SCHEMA = "id long, file long, size long, slice int, distance long, last_id long, bytes_after long"
_FILE_SLICE_SCHEMA = (
    "id long, size long, slice int, from_slice int, from_id long, distance long"
)


def get_served_reads(logs: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the ``id``, numeric ``file`` key and file ``size`` of each served request for a stored object."""
    sizes = objects.selectExpr(
        "object_name AS requested_file", "bigint(octet_length(content_bytes)) AS size"
    )
    files = materialize(
        sizes.withColumn("file", F.monotonically_increasing_id()), "file-sizes"
    )
    return (
        logs.filter(has_status(SERVED))
        .join(files, "requested_file")
        .select("id", "file", "size")
    )


def compute_reuse_distances(
    reads: DataFrame, num_slices: int | None = None
) -> DataFrame:
    """Return ``id``, ``size`` and exact reuse ``distance`` for :func:`get_served_reads` rows, replayed in id order.

    A file's first read has a null distance. ``num_slices`` only affects partitioning; its default scales with the input.
    """
    reads = materialize(reads, "reads")
    num_slices = num_slices or estimate_partition_count(
        reads.sparkSession, reads.count()
    )
    sorted_reads = reads.repartitionByRange(num_slices, "id").sortWithinPartitions("id")
    replayed = sorted_reads.withColumn("slice", F.spark_partition_id()).mapInArrow(
        _replay_slice, _REPLAY_SCHEMA
    )
    replayed = materialize(replayed, "replayed-reads")

    # The window size is bounded because it has at most one row per file and slice.
    file_window = Window.partitionBy("file").orderBy("slice")
    stays = replayed.filter("distance IS NULL").select(
        "id",
        "size",
        "slice",
        F.lag("slice", default=-1).over(file_window).alias("from_slice"),
        F.lag("last_id", default=0).over(file_window).alias("from_id"),
        (F.lag("bytes_after", default=0).over(file_window) + F.col("size")).alias(
            "distance"
        ),
    )
    stays = materialize(stays, "stays")
    reuses = (
        stays.groupBy("slice")
        .applyInArrow(_add_target_slice_distance, _FILE_SLICE_SCHEMA)
        .filter("from_slice >= 0")
    )
    reuses = reuses.groupBy("from_slice").applyInArrow(
        _add_source_slice_distance, _FILE_SLICE_SCHEMA
    )
    reuses = join_summary(
        reuses,
        _sum_intermediate_slice_bytes(stays, num_slices),
        ["slice", "from_slice"],
    )
    return (
        replayed.filter("distance IS NOT NULL")
        .select("id", "size", "distance")
        .union(reuses.selectExpr("id", "size", "distance + from_further_back"))
        .union(stays.filter("from_slice < 0").selectExpr("id", "size", "NULL"))
    )


def compute_hit_curve(distances: DataFrame) -> DataFrame:
    """Compute reads, hits and bytes saved for each capacity, doubling from 1 KiB until all files fit."""

    def capacity_bits_sql(size: str) -> str:
        return f"greatest({MIN_CAPACITY_BITS}, length(bin(greatest({size} - 1, 0))))"

    buckets = distances.groupBy(
        F.expr(f"nvl2(distance, {capacity_bits_sql('distance')}, NULL)").alias("bits")
    ).agg(F.count("*").alias("reads"), F.sum("size").alias("bytes"))
    # There is one bucket per power of two, plus one for cold misses, whose bytes equal the total size of all files.
    summary = buckets.selectExpr(
        "collect_list(struct(bits, reads, bytes)) AS levels",
        "sum(reads) AS read_count",
        f"{capacity_bits_sql('sum(nvl2(bits, 0, bytes))')} AS most_bits",
    )
    capacities = summary.filter("read_count > 0").withColumn(
        "capacity_bits", F.explode(F.sequence(F.lit(MIN_CAPACITY_BITS), "most_bits"))
    )
    hits, bytes_saved = (
        f"aggregate(levels, 0L, (total, level) -> total + if(level.bits <= capacity_bits, level.{metric}, 0))"
        for metric in ("reads", "bytes")
    )
    return capacities.selectExpr(
        "shiftleft(1L, capacity_bits) AS capacity_bytes",
        "read_count",
        f"{hits} AS hit_count",
        f"{hits} / read_count AS hit_rate",
        f"{bytes_saved} AS bytes_saved",
    )


def _replay_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each read's slice-local distance, its file's last read id, and the size of the distinct files read after that."""
    if not (non_empty_batches := list(filter(len, batches))):
        return
    reads = pa.Table.from_batches(non_empty_batches)
    file = reads["file"].to_numpy()
    size = reads["size"].to_numpy()
    file_order = np.argsort(file, kind="stable")
    prev_idx = np.full(len(file), -1)
    repeats = np.flatnonzero(file[file_order[1:]] == file[file_order[:-1]])
    prev_idx[file_order[repeats + 1]] = file_order[repeats]
    last_idx = file_order[np.searchsorted(file[file_order], file, side="right") - 1]
    # A read adds a distinct file to an interval if that file's previous read precedes the interval.
    distance = (
        _sum_preceding_lower_weights(np.argsort(prev_idx), size)
        - np.cumsum(size)[prev_idx]
        + size
    )
    cum_bytes = np.cumsum(np.where(last_idx == np.arange(len(file)), size, 0))
    new_cols = [
        pa.array(distance, mask=prev_idx < 0),
        reads["id"].take(last_idx),
        cum_bytes[-1] - cum_bytes[last_idx],
    ]
    names = [*reads.schema.names, "distance", "last_id", "bytes_after"]
    yield from pa.table([*reads.columns, *new_cols], names).to_batches()


def _add_target_slice_distance(stays: pa.Table) -> pa.Table:
    """Within one target slice, add the sizes of stays that start earlier and whose previous stay ended earlier."""
    stays = stays.sort_by("id")
    return _add_preceding_lower_weights(
        stays, np.lexsort([stays["from_id"].to_numpy(), stays["from_slice"].to_numpy()])
    )


def _add_source_slice_distance(stays: pa.Table) -> pa.Table:
    """For one source slice, add the sizes of stays in an earlier target slice whose previous stay ended earlier."""
    stays = stays.sort_by([("slice", "ascending"), ("from_id", "descending")])
    return _add_preceding_lower_weights(stays, np.argsort(stays["from_id"].to_numpy()))


def _add_preceding_lower_weights(stays: pa.Table, key_order: np.ndarray) -> pa.Table:
    distance = stays["distance"].to_numpy() + _sum_preceding_lower_weights(
        key_order, stays["size"].to_numpy()
    )
    return stays.drop_columns("distance").append_column("distance", pa.array(distance))


def _sum_preceding_lower_weights(
    key_order: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each entry, sum the weights of preceding entries with a lower key. ``key_order`` is the argsort of the keys.

    Each iteration splits groups of adjacent ranks in half and adds preceding lower-half weights to upper-half entries.
    """
    rank = np.empty(len(key_order), np.int64)
    rank[key_order] = order = np.arange(len(key_order))
    totals = np.zeros(len(key_order), np.int64)
    for bit in reversed(range((len(key_order) - 1).bit_length())):
        half = rank[order] >> bit
        is_upper = half % 2 == 1
        lower_sums = np.concatenate(
            [[0], np.cumsum(np.where(is_upper, 0, weights[order]))]
        )
        totals[order] += np.where(
            is_upper, lower_sums[:-1] - lower_sums[half >> 1 << (bit + 1)], 0
        )
        order = order[np.argsort(half, kind="stable")]
    return totals


def _sum_intermediate_slice_bytes(stays: DataFrame, num_slices: int) -> DataFrame:
    """For each pair of slices, sum the sizes of the stays between them whose file was last read before both, or never.

    A slice has millions of reads, so there are fewer slice pairs than reads and no window is larger than a slice.
    """
    pairs = stays.sparkSession.range(num_slices).selectExpr("int(id) AS slice")
    pairs = pairs.selectExpr(
        "slice", "explode(sequence(-1, slice - 1)) AS from_slice", "0L AS size"
    )
    totals = (
        pairs.union(stays.select(*pairs.columns))
        .groupBy("slice", "from_slice")
        .agg(F.sum("size").alias("bytes"))
    )
    for partition_col, order_col in (("slice", "from_slice"), ("from_slice", "slice")):
        running_total = F.sum("bytes").over(
            Window.partitionBy(partition_col).orderBy(order_col)
        )
        totals = totals.withColumn("bytes", running_total - F.col("bytes"))
    return totals.withColumnRenamed("bytes", "from_further_back")
