"""Mix sources by target weight into shuffled shards, using only Spark SQL functions.

Each source's documents are concatenated in random order, once per epoch. The source's target word count is split
into fixed-size blocks, and each document is assigned to the block in which it starts. A splitting tree
(:mod:`clickloom.llm.splitting_tree`) assigns blocks to shards, and documents are shuffled within each shard.
Planning uses only word counts, so no text is shuffled until the plan is complete.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.documents import (
    KEY,
    join_annotations,
    key_columns,
    select_with_key,
    materialize_lookup,
    deduplicate_keys,
)
from clickloom.llm.expressions import BLANKS, split_words
from clickloom.llm.splitting_tree import deal_blocks
from clickloom.operators.ordering import POSITION, add_group_running_total, number_rows
from clickloom.scratch import materialize

_MOST_TASKS = 2**18


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``total_ratio`` times the corpus word count, using each source up to ``max_epochs`` times.

    By default, the last document sampled from a source is truncated to match the target word count exactly. With
    ``whole_documents``, it is either included in full or dropped, whichever is closer to the target.
    """

    total_ratio: float = 1.5
    max_epochs: int = 2
    whole_documents: bool = False
    block_words: int = 2048
    shard_blocks: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.total_ratio < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "A mix needs a ratio that is not negative, and at least one epoch, word and block."
            )


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing documents into ``shard_count`` shards.

    ``rows``     each input ``row`` with its key, ``source`` and ``size`` in words
    ``sources``  each ``source`` with its ``source_number``, ``source_size``, ``weight`` and ``target``
    ``spans``    each sampled occurrence of a ``row`` with its ``epoch``, ``words`` used, ``shard`` and ``position``
    """

    rows: DataFrame
    sources: DataFrame
    spans: DataFrame
    shard_count: int

    def usage(self) -> DataFrame:
        """Return each input row with its source statistics and the total words ``taken`` from it across epochs.

        ``shards`` and ``positions`` list the row's output locations in epoch order.
        """
        placements = F.sort_array(F.collect_list(F.struct("epoch", "shard", POSITION)))
        row_usage = self.spans.groupBy("row").agg(
            F.sum("words").alias("taken"),
            placements["shard"].alias("shards"),
            placements[POSITION].alias("positions"),
        )
        rows = (
            _with_sources(self.rows, self.sources)
            .join(row_usage, "row", "left")
            .fillna(0, "taken")
            .drop("row")
        )
        return rows.withColumns(
            {name: F.coalesce(name, F.array()) for name in ("shards", "positions")}
        )

    def apply(self, documents: DataFrame, with_places: bool = True) -> DataFrame:
        """Apply the plan to its input documents, returning rows sorted by shard and shuffled within each shard.

        ``with_places`` adds ``shard``, ``position`` and ``epoch``, replacing existing columns with those names. Rows
        with the same id, text and source all take their remaining columns from one of the duplicates.
        """
        placement_cols = ["shard", POSITION, "epoch"] if with_places else []
        join_keys = key_columns() | {"source": F.col("source")}
        deduped = deduplicate_keys(
            documents,
            self.rows.groupBy(*join_keys).count().filter("count > 1"),
            join_keys,
        )
        spans = materialize_lookup(self.spans.drop("row"), "mix-lookup")
        mixed = join_annotations(
            deduped.drop(*placement_cols), spans, "inner", join_keys
        )
        span_col_name = mixed.columns[-1]
        span = F.col(span_col_name)
        prefix_pattern = F.format_string(
            f"^(?:[{BLANKS}]*+[^{BLANKS}]++){{%d}}+", span["words"]
        )
        text = F.when(
            span["words"] < span["size"], F.regexp_substr("text", prefix_pattern)
        ).otherwise(F.col("text"))
        num_partitions = min(self.shard_count, _MOST_TASKS)
        partition_id = F.floor(span["shard"] * num_partitions / self.shard_count).cast(
            "int"
        )
        ordered = mixed.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions(span["shard"], span[POSITION])
        return ordered.withColumns(
            {"text": text} | {name: span[name] for name in placement_cols}
        ).drop(span_col_name)


def plan_mix(
    documents: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of rows with ``doc_id``, ``text`` and ``source``. The plan is independent of input row order.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_number``, the zero-based rank of the
    source in code point order with nulls last. The word budget is allocated by weight, and any excess over a source's
    ``max_epochs`` cap is redistributed to the others. Sources with a null or non-positive weight get no budget. Words
    are delimited by ASCII whitespace; a text that is null or has no words has size 0 and is never sampled. Duplicate
    rows are counted separately, long texts are counted in full, and empty input produces an empty mix.
    """
    word_counts = select_with_key(
        documents, "source", F.size(split_words("text")).cast("long").alias("size")
    )
    rows = materialize(
        word_counts.withColumn("row", F.monotonically_increasing_id()), "mix-rows"
    )
    sources = materialize_lookup(
        _allocate_targets(rows, weight, settings), "mix-sources"
    )
    quotas = sources.select(
        "source_number", F.ceil(_target_words() / settings.block_words).alias("quota")
    )
    shard_count = math.ceil(
        (quotas.agg(F.sum("quota")).first()[0] or 1) / settings.shard_blocks
    )
    # Force a sort-merge join: the planner would estimate the blocks' size from the few tree nodes that generate
    # them and choose a broadcast.
    blocks = deal_blocks(quotas, shard_count, settings.seed).hint("merge")
    assigned = _compute_spans(_with_sources(rows, sources), settings).join(
        blocks, ["source_number", "block"]
    )
    # Window partitions are bounded: a shard has a limited number of blocks, each with at most one document per word.
    span_key = ["source_number", "start"]
    window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(settings.seed), "shard", *span_key), *span_key
    )
    position = (F.row_number().over(window) - 1).alias(POSITION)
    spans = assigned.select(
        "row", *KEY, "source", "size", "epoch", "words", "shard", position
    )
    return MixPlan(rows, sources, materialize(spans, "mix-spans"), shard_count)


def _target_words() -> Column:
    return F.round("target").cast("long")


def _with_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return rows.join(
        sources.withColumnRenamed("source", "name"), F.expr("source <=> name")
    ).drop("name")


def _allocate_targets(
    rows: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess until no source exceeds its cap."""
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = number_rows(totals, [F.asc_nulls_last("source")]).rows
    sources = ranked.select(
        "source", (F.col(POSITION) - 1).alias("source_number"), "source_size"
    )
    sources = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    cap = settings.max_epochs * F.col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        remaining_budget = settings.total_ratio * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_rate = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_rate is None or next_rate <= words_per_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, cap)
            )
        words_per_weight = next_rate


def _compute_spans(rows: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each sampled occurrence of a row, with its ``start`` offset and ``block`` in the source's word budget."""
    with_sort_key = rows.filter("size > 0").withColumn(
        "draw", F.xxhash64(F.lit(settings.seed), *KEY)
    )
    running_totals = add_group_running_total(
        with_sort_key, ["source_number"], ["draw", "row"], "size"
    )
    epoch_rows = running_totals.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(settings.max_epochs - 1)))
    )
    size = F.col("size")
    start = F.col("epoch") * F.col("source_size") + F.col("so_far") - size
    remaining_words = _target_words() - start
    words = (
        F.when(2 * remaining_words >= size, size)
        if settings.whole_documents
        else F.least(size, remaining_words)
    )
    block = F.call_function("div", start, F.lit(settings.block_words))
    return epoch_rows.withColumns(
        {"start": start, "block": block, "words": words}
    ).filter("words > 0")
