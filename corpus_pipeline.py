"""From raw documents to training shards: filter by quality, deduplicate, decontaminate, mix and shard.

Each stage consumes the previous stage's output, which is materialized as Parquet under ``spark.checkpoint.dir``
so that executor loss recomputes at most part of one stage. A stage's intermediate tables are deleted once its
output is written. Every stage processes texts of any length without truncation, passes extra columns through
unchanged, and returns an empty corpus for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickloom.llm.decontamination import drop_contaminated
from clickloom.llm.jaccard_join import drop_near_duplicates
from clickloom.llm.mixing import plan_mix
from clickloom.llm.quality_classifier import filter_by_quality
from clickloom.llm.queries import SOURCE_MIX, source_weight, fit_quality_classifier
from clickloom.llm.sharding import (
    SHARD_BYTES,
    repartition_by_shard,
    with_stored_positions,
)
from clickloom.llm.tables import read_corpus_table
from clickloom.scratch import materialize_with_cleanup
from clickloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents accepted by the byte-level classifier, or all documents if there are no labels.

    Null text is scored as empty text. Duplicate rows and rows with a null ID are scored like any other.
    """
    return filter_by_quality(docs, fit_quality_classifier(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID (nulls last) in each cluster of exact and near duplicates.

    Duplicate rows collapse to one. Texts that are null or contain no words never match another text.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, at most twice each, to approximate the per-source targets. Return them in mix order.

    Texts that are null or contain no words are excluded. A null source is treated as its own source, and duplicate
    rows count separately.
    """
    return plan_mix(
        docs, source_weight(), replace(SOURCE_MIX, whole_documents=True)
    ).apply(docs, with_places=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's ``position`` in the stored mix and its ``shard``, replacing any columns with those names.

    Rows are partitioned by shard and sorted in mix order. Each occurrence of a document is assigned independently,
    and null text counts as zero bytes.
    """
    return repartition_by_shard(
        with_stored_positions(docs), SHARD_BYTES, order="position"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels`` and ``benchmark``."""

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 1:
            docs = read_corpus_table(spark, sf_dir, "documents")
        else:
            docs = materialize_with_cleanup(
                spark, partial(run_stages, num_stages - 1), STAGES[num_stages - 2][0]
            )
        return STAGES[num_stages - 1][1](spark, docs, sf_dir)

    return run_stages(len(STAGES))


def main() -> None:
    """Run the pipeline from the command line and write one file per shard."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds the input tables as <table>.parquet",
    )
    parser.add_argument(
        "--save", required=True, help="new folder to write the shards to, as Parquet"
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.partitionBy("shard").parquet(
        args.save
    )


if __name__ == "__main__":
    main()
