"""Detect benchmark contamination in training documents using a positional index of the documents.

A *window* is a word n-gram from a benchmark item. An item shorter than the window size is a single window, and an
item with no words has none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.documents import KEY, join_annotations, materialize_lookup
from clickloom.llm.positional_index import PositionalIndex, build_index
from clickloom.scratch import new_folder

WINDOW_WORDS = 10


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return the key, ``n_words``, ``n_hit`` and ``items`` for every indexed row.

    ``n_hit`` counts the words covered by any matching window. ``items`` holds the matched item ids, deduplicated and
    sorted as strings. An item with a null id counts toward ``n_hit`` but is not listed. Duplicate document rows each
    get the same result, and null or empty text has no words and no matches. Text is never truncated. An empty
    benchmark matches nothing, and an empty index returns no rows.
    """
    # The collected spans are bounded by the document length, and the ids by the number of matching items.
    hits = (
        _find_covered_spans(index, benchmark, window_words, slop)
        .groupBy(*KEY)
        .agg(
            _count_covered_words(F.flatten(F.collect_list("spans"))).alias("n_hit"),
            F.sort_array(
                F.array_distinct(
                    F.array_compact(F.flatten(F.collect_list("passage_ids")))
                )
            ).alias("items"),
        )
    )
    joined_df = join_annotations(
        index.documents(),
        materialize_lookup(hits, "hits"),
        "left",
        {key: F.col(key) for key in KEY},
    )
    return joined_df.select(
        *KEY,
        "n_words",
        F.zeroifnull("found.n_hit").alias("n_hit"),
        F.coalesce("found.items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows whose ``text`` contains any benchmark window, preserving all columns."""
    index = build_index(documents, new_folder(documents.sparkSession, "postings"))
    contaminated_keys = (
        _find_covered_spans(index, benchmark, window_words, slop)
        .select(*KEY)
        .distinct()
    )
    return join_annotations(
        documents, materialize_lookup(contaminated_keys, "contaminated"), "left_anti"
    )


def _find_covered_spans(
    index: PositionalIndex, benchmark: DataFrame, window_words: int, slop: int
) -> DataFrame:
    return index.cover(
        benchmark.select(F.col("item_id").alias("passage_id"), "text"),
        window_words,
        slop,
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc[1], span["stop"])
        return F.array(acc[0] + end - F.greatest(acc[1], span["start"]), end)

    return F.aggregate(
        F.sort_array(spans), F.lit([0, 0]).cast("array<long>"), merge_span
    )[0]
