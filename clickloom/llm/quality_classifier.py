"""Document quality scoring with a byte-level convolutional network (:mod:`clickloom.llm.byte_cnn`)."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.byte_cnn import Network, TrainingSettings, fit, predict_probabilities
from clickloom.llm.expressions import or_empty
from clickloom.scratch import materialize

KEEP_FROM_SCORE = 0.3

# Maximum fraction of the sample's byte budget that a single text may use.
_LARGEST_SHARE = 1 / 32


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 8_000,
    max_bytes: int = 32 * 2**20,
    training: TrainingSettings = TrainingSettings(),
) -> Network:
    """Train the network on the ``quality`` column (0 or 1) of ``labels``, joined to the documents on ``doc_id``.

    Training uses a reproducible random sample of untruncated texts, limited to ``max_documents`` texts and
    ``max_bytes`` in total. Texts larger than 1/32 of ``max_bytes`` are excluded. Null, unmatched and conflicting
    labels are ignored, and rows are deduplicated. Unless both classes are present, every text gets the same score:
    the smoothed proportion of class 1, which is 0.5 if there are no labels.
    """
    sample = _sample_training_data(
        documents, labels, max_documents, max_bytes, training.seed
    )
    return fit(sample["text"].combine_chunks(), sample["quality"].to_numpy(), training)


def quality_score(network: Network, text: Column | str = "text") -> Column:
    """Return the probability that the full text is of good quality. Null is scored as an empty string."""

    @F.arrow_udf("double")
    def byte_network_score(texts: pa.Array) -> pa.Array:
        return pa.array(predict_probabilities(network, texts))

    return byte_network_score(or_empty(text).cast("binary"))


def filter_by_quality(
    documents: DataFrame, network: Network, min_score: float = KEEP_FROM_SCORE
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``min_score``, unchanged. Scoring is per row, with no shuffle."""
    return documents.filter(quality_score(network) >= min_score)


def _sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_bytes: int,
    seed: int,
) -> pa.Table:
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter("quality = highest")
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(sample_hash)
        .limit(max_documents)
    )
    texts = documents.select("doc_id", or_empty("text").cast("binary").alias("text"))
    size = F.octet_length("text")
    sort_keys = [sample_hash, F.xxhash64("text")]
    candidates = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .filter(size <= max_bytes * _LARGEST_SHARE)
        .distinct()
    )
    candidates = materialize(
        candidates.withColumn("place", F.struct(*sort_keys)), "training-texts"
    )
    # The limit bounds the size of both the unpartitioned window and the broadcast below.
    sizes = (
        candidates.select("place", size.alias("size"))
        .orderBy("place")
        .limit(max_documents)
    )
    running_totals = sizes.withColumn(
        "bytes", F.sum("size").over(Window.orderBy("place"))
    )
    sample = candidates.join(
        F.broadcast(running_totals.filter(F.col("bytes") <= max_bytes)),
        "place",
        "left_semi",
    )
    return sample.orderBy("place").select("text", "quality").toArrow()
