"""Hard negative mining: build training triples whose negative scores almost as high as their positive.

Vectors are quantized to integers and stored with segment summaries (:mod:`clickloom.llm.segment_bounds`). Positives
and negatives use the same exact search: anchors and rows are split into blocks, each pair of blocks (a tile) is
searched by one task using the summary bounds for pruning, and the top-k hits of each task are merged.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.arrays import expand_sizes
from clickloom.llm.segment_bounds import Scorer, Summaries, top_k_per_band, summarize
from clickloom.llm.vectors import (
    split_by_vector_length,
    is_finite,
    list_array,
    to_matrix,
)
from clickloom.operators.joins import hide_partitioning
from clickloom.operators.ordering import top_per_group
from clickloom.scratch import materialize, new_folder
from clickloom.session import pickle_module_by_value
from clickloom.sources import files

pickle_module_by_value(__name__)

# The inner product of two vectors with squared norms below this limit cannot overflow 64 bits.
_SCORE_LIMIT = 2**62
_METADATA_FILE = "_index.json"
_HITS_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("anchor", "band", "row", "vec_id", "score")}
)


@dataclass(frozen=True)
class MiningSettings:
    """The number of ``positives`` per anchor and ``negatives`` per positive, and the score range for negatives.

    A negative must score between ``lowest_percent`` and ``highest_percent`` of its positive; anything higher is likely
    a mislabeled positive. ``block_values`` is the approximate number of vector components per block, and only affects
    how the work is partitioned.
    """

    positives: int = 5
    negatives: int = 3
    lowest_percent: int = 50
    highest_percent: int = 95
    block_values: int = 2**19

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.lowest_percent <= self.highest_percent <= 100
        ):
            raise ValueError(
                "Mining needs a positive, a negative, and ascending percentages from 0 to 100."
            )


@dataclass(frozen=True)
class SummaryIndex:
    """Persisted ``rows`` with ``row``, ``vec_id``, ``label``, ``length``, ``codes``, ``means`` and ``deviations``."""

    rows: DataFrame
    widths: tuple[int, ...]
    scale: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> SummaryIndex:
        """Load a complete index written by :func:`build_summary_index`, in this run or an earlier one."""
        if not files.exists(spark, f"{folder}/{_METADATA_FILE}"):
            raise FileNotFoundError(f"There is no complete summary index in {folder}.")
        metadata = json.loads(files.read_text(spark, f"{folder}/{_METADATA_FILE}"))
        return cls(
            spark.read.schema(metadata["columns"]).parquet(folder),
            tuple(metadata["widths"]),
            metadata["scale"],
        )


def build_summary_index(
    embeddings: DataFrame,
    folder: str,
    scale: int = 256,
    widths: tuple[int, ...] = (32, 8, 2),
) -> SummaryIndex:
    """Write each ``embedding`` to a new folder as ``floor(scale * x)``, with segment summaries for all ``widths``.

    Rows with a null ``vec_id`` or ``label`` are dropped, as are vectors that are null or empty, have a null or
    non-finite component, or are so large that their scores could overflow 64 bits. Other columns are ignored.
    """
    if not widths or min(widths) < 1:
        raise ValueError(
            "An index needs at least one level of segments, each at least one component wide."
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_vector_length(batches, "embedding"):
            with np.errstate(over="ignore"):
                codes = np.floor(scale * to_matrix(batch["embedding"]))
                in_range = np.sum(codes**2, axis=1) < _SCORE_LIMIT
            summaries = summarize(codes[in_range].astype(np.int32), widths)
            keys = batch.drop_columns("embedding").filter(pa.array(in_range))
            yield pa.record_batch(
                [*keys.columns, *map(list_array, summaries)],
                [*keys.schema.names, *summary_types],
            )

    summary_types = dict(
        zip(Summaries._fields, ("array<int>", "array<float>", "array<float>"))
    )
    labeled = embeddings.select(
        F.col("vec_id").cast("long"), "label", "embedding"
    ).dropna()
    schema = ", ".join(map(" ".join, [*labeled.dtypes[:2], *summary_types.items()]))
    rows = labeled.filter(is_finite("embedding")).mapInArrow(encode, schema)
    rows = rows.withColumns(
        {"row": F.monotonically_increasing_id(), "length": F.size("codes")}
    )
    rows.write.parquet(folder)
    metadata = {"columns": rows.schema.toDDL(), "widths": widths, "scale": scale}
    files.create_text(
        embeddings.sparkSession, f"{folder}/{_METADATA_FILE}", json.dumps(metadata)
    )
    return SummaryIndex.open(embeddings.sparkSession, folder)


def mine_hard_negatives(
    index: SummaryIndex, is_anchor: Column, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``is_anchor`` is a predicate on ``vec_id`` and ``label``. A row's score is its integer inner product with the
    anchor; rows are ranked by descending score, with ties broken by the lower id. Positives are the top-ranked rows
    with the anchor's label, excluding the anchor itself. Each positive's negatives are the top-ranked rows with other
    labels that score within the configured percentages of it, so a positive that scores below zero gets none. The
    result is identical to a brute-force search.

    Vectors are never truncated and are only scored against those of the same dimension. Duplicate rows and ids are
    treated as separate rows. Empty input produces empty output.
    """
    return _mine_triples(index, index.rows.filter(is_anchor), settings)


def mine_for_queries(
    index: SummaryIndex, queries: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Run :func:`mine_hard_negatives` for anchors outside the index, such as questions against indexed passages.

    ``queries`` has ``vec_id``, ``embedding`` and the ``label`` of the rows that answer each query. Queries are
    quantized and filtered the same way as the index. They are never compared with each other and have a separate id
    space: an indexed row with the same id or vector is an ordinary candidate.
    """
    label = F.col("label").cast(index.rows.schema["label"].dataType)
    folder = new_folder(queries.sparkSession, "query-summaries")
    query_index = build_summary_index(
        queries.select("vec_id", "embedding", label), folder, index.scale, index.widths
    )
    # Indexed rows have non-negative row numbers, so negative query row numbers cannot collide with them.
    return _mine_triples(
        index, query_index.rows.withColumn("row", -1 - F.col("row")), settings
    )


def _mine_triples(
    index: SummaryIndex, anchors: DataFrame, settings: MiningSettings
) -> DataFrame:
    unbounded = F.array(
        F.struct(F.lit(-_SCORE_LIMIT).alias("low"), F.lit(_SCORE_LIMIT).alias("high"))
    )
    positives = _search(
        index,
        anchors.withColumn("bands", unbounded),
        True,
        settings.positives,
        settings.block_values,
    )
    positives = positives.selectExpr(
        "anchor",
        "place - 1 AS band",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    positives = materialize(
        positives.join(anchors.selectExpr("row AS anchor", "vec_id"), "anchor"),
        "positives",
    )

    percent = F.col("positive_score").cast("decimal(21, 2)") / 100
    limits = {
        "low": F.ceil(percent * settings.lowest_percent),
        "high": F.floor(percent * settings.highest_percent),
    }
    band = F.struct(
        "band", *(limit.cast("long").alias(name) for name, limit in limits.items())
    )
    bands = positives.groupBy(F.col("anchor").alias("row")).agg(
        F.sort_array(F.collect_list(band)).alias("bands")
    )
    negatives = _search(
        index,
        anchors.join(bands, "row"),
        False,
        settings.negatives,
        settings.block_values,
    )
    negatives = negatives.withColumnsRenamed(
        {"place": "rank", "vec_id": "negative_id", "score": "negative_score"}
    )
    return positives.join(negatives, ["anchor", "band"]).select(
        F.col("vec_id").alias("anchor_id"),
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _search(
    index: SummaryIndex, anchors: DataFrame, same_label: bool, k: int, block_values: int
) -> DataFrame:
    """Return the top ``k`` rows per anchor and band, with the same or a different label, ranked by ``place``."""
    widths = index.widths

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.append_column(
            "class", tile["label"].combine_chunks().dictionary_encode().indices
        )
        queries = tile.filter(tile["bands"].is_valid())
        rows = tile.filter(tile["bands"].is_null()).sort_by(
            [("vec_id", "ascending"), ("row", "ascending")]
        )
        if not len(queries) or not len(rows):
            return _HITS_SCHEMA.empty_table()
        query_keys, row_keys = (
            side["row" if same_label else "class"].to_numpy()
            for side in (queries, rows)
        )
        scorer = Scorer(_to_summaries(queries), _to_summaries(rows), widths)
        hits = top_k_per_band(
            scorer,
            *_band_limits(queries["bands"]),
            lambda i, j: query_keys[i, None] != row_keys[j],
            k,
        )
        hit_ids = rows.select(["row", "vec_id"]).take(hits.row)
        return pa.table(
            [queries["row"].take(hits.query), hits.band, *hit_ids.columns, hits.score],
            schema=_HITS_SCHEMA,
        )

    group_keys = ["length", "label"] if same_label else ["length"]
    tiles = _assign_tiles(
        anchors.unionByName(index.rows, allowMissingColumns=True),
        group_keys,
        block_values,
    )
    schema = ", ".join(f"{name} long" for name in _HITS_SCHEMA.names)
    hits = tiles.groupBy(*group_keys, "anchor_block", "row_block").applyInArrow(
        search_tile, schema
    )
    return top_per_group(
        hits, ["anchor", "band"], [F.desc("score"), "vec_id", "row"], k
    )


def _assign_tiles(df: DataFrame, keys: list[str], block_values: int) -> DataFrame:
    """Hash anchors (non-null ``bands``) and rows into blocks, and replicate each to every block of the other side."""
    is_anchor = F.col("bands").isNotNull()
    rows_per_block = F.greatest(F.lit(1), F.floor(block_values / F.col("length")))
    block_counts = df.groupBy(*keys).agg(
        F.ceil(F.count_if(is_anchor) / rows_per_block).alias("anchor_blocks"),
        F.ceil(F.count_if(~is_anchor) / rows_per_block).alias("row_blocks"),
    )

    def explode_block_ids(count_col: str, is_hashed: Column) -> Column:
        all_blocks = F.sequence(F.lit(0), F.col(count_col) - 1)
        return F.explode(
            F.when(is_hashed, F.array(F.pmod(F.xxhash64("row"), count_col))).otherwise(
                all_blocks
            )
        )

    # Reusing the partitioning on the join keys would send all tiles of a large label to a single task.
    return (
        hide_partitioning(
            df.join(
                materialize(block_counts.filter("anchor_blocks > 0"), "block-counts"),
                keys,
            ),
            *keys,
        )
        .withColumn("anchor_block", explode_block_ids("anchor_blocks", is_anchor))
        .withColumn("row_block", explode_block_ids("row_blocks", ~is_anchor))
        .drop("anchor_blocks", "row_blocks")
    )


def _to_summaries(rows: pa.Table) -> Summaries:
    return Summaries(
        to_matrix(rows["codes"], np.int64),
        to_matrix(rows["means"]),
        to_matrix(rows["deviations"]),
    )


def _band_limits(bands: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper bounds of each anchor's bands, padded to equal length with empty bands."""
    counts = pc.list_value_length(bands).to_numpy()
    flat = pc.list_flatten(bands)
    low, high = (
        np.full((len(counts), counts.max()), value, np.int64) for value in (1, 0)
    )
    low[expand_sizes(counts)], high[expand_sizes(counts)] = (
        pc.struct_field(flat, name).to_numpy() for name in ("low", "high")
    )
    return low, high
