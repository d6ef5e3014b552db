"""Deduplicate repeated runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A run *qualifies* if it has enough lines or enough words. A line is deleted if and only if it is part of a qualifying
run that also occurs earlier, in the same document or another one.

1. The minimum line hash of each shortest qualifying window is a fingerprint. Identical runs always share one.
2. Positions are joined on their fingerprint, keeping only fingerprints that occur more than once.
3. Each position is extended left and right, and compared with the earliest position that has the same extension. A
   line shared by millions of documents therefore costs one row per occurrence, with no pairwise comparisons.
4. Overlapping matches are merged into maximal runs, which are removed from the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.documents import (
    KEY,
    corpus_order,
    join_annotations,
    select_with_key,
    materialize_lookup,
)
from clickloom.llm.expressions import indices, let, or_empty, slice_array, split_words
from clickloom.operators.joins import join_summary
from clickloom.scratch import materialize

MIN_RUN_LINES = 3
MIN_RUN_WORDS = 50

_RUNS_TYPE = "array<struct<start: int, stop: int>>"


def delete_repeated_runs(
    documents: DataFrame, min_lines: int = MIN_RUN_LINES, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Remove repeated runs from each row's ``text``, and add or overwrite the ``deleted_runs`` column.

    A run has zero-based ``start`` and ``stop`` (exclusive) line numbers. Lines are split on line feeds and compared
    exactly. Lines without words neither count toward a run nor interrupt it, and are only removed from inside one.
    Occurrences are ordered by ``doc_id``, nulls last, then text hash, then line number. Rows with the same id and
    text count as one document and get the same result. A null or empty text is unchanged; a fully removed text becomes
    empty. Texts of any length are searched in full, other columns are preserved, and empty input produces empty output.
    """
    runs = materialize_lookup(
        find_repeated_runs(documents, min_lines, min_words), "repeated-runs"
    )
    joined = join_annotations(documents.drop("deleted_runs"), runs, "left")
    annotation_col = joined.columns[-1]
    runs = F.col(annotation_col)["runs"]
    cleaned = F.when(runs.isNull(), F.col("text")).otherwise(
        _remove_runs(F.col("text"), runs)
    )
    return joined.withColumns(
        {"text": cleaned, "deleted_runs": F.coalesce(runs, F.array().cast(_RUNS_TYPE))}
    ).drop(annotation_col)


def find_repeated_runs(
    documents: DataFrame, min_lines: int = MIN_RUN_LINES, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Return the key and the ascending ``runs`` of each document that :func:`delete_repeated_runs` would change."""
    if min_lines < 1 or min_words < 1:
        raise ValueError("A run needs at least one line and one word.")
    hashed = materialize(
        select_with_key(documents, _hash_lines(or_empty("text")).alias("lines")),
        "line-hashes",
    )
    positions = hashed.select(
        *KEY, F.inline(_winnow(F.col("lines"), min_lines, min_words))
    )
    shared_fingerprints = (
        positions.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    candidates = positions.join(
        materialize_lookup(shared_fingerprints, "fingerprints"),
        "fingerprint",
        "left_semi",
    )
    extended = candidates.select(
        *KEY, "fingerprint", F.inline(_extend_fingerprints(min_lines, min_words))
    )
    extended = materialize(extended, "extensions")
    join_keys = ["fingerprint", "content"]
    sort_key = corpus_order("first_line")
    earliest = extended.groupBy(*join_keys).agg(
        F.min(sort_key).alias("earliest"), F.count("*").alias("seen")
    )
    duplicates = join_summary(extended, earliest.filter("seen > 1"), join_keys).filter(
        sort_key > F.col("earliest")
    )
    lines = duplicates.select(
        *KEY, F.explode(F.sequence("first_line", "last_line")).alias("line")
    )
    # The size of the collected set is bounded by the document's line count.
    return lines.groupBy(*KEY).agg(
        let(F.sort_array(F.collect_set("line")), _merge_into_runs).alias("runs")
    )


def _hash_lines(text: Column) -> Column:
    """Hash the lines that contain words. A second, independent hash guards against collisions in the first."""

    def hash_line(line: Column, line_number: Column) -> Column:
        hashes = [F.xxhash64(line).alias("hash"), F.hash(line).alias("check")]
        return F.struct(
            *hashes,
            F.size(split_words(line)).alias("words"),
            line_number.alias("number"),
        )

    return F.filter(
        F.transform(F.split(text, "\n"), hash_line), lambda line: line["words"] > 0
    )


def _is_qualifying_run(run: Column, min_lines: int, min_words: int) -> Column:
    word_count = F.aggregate(run["words"], F.lit(0), lambda total, count: total + count)
    return (F.size(run) >= min_lines) | (word_count >= min_words)


def _max_extension_lines(min_lines: int) -> int:
    """Return a length at which extensions overlap, so together they cover any longer run and its blank lines."""
    return max(min_lines, 2)


def _winnow(lines: Column, min_lines: int, min_words: int) -> Column:
    """Return each selected ``fingerprint`` with its context lines (``around``) and its index in them (``anchor``)."""

    def window_argmin(start: Column) -> Column:
        windows = F.array(
            *(slice_array(lines, start, length) for length in range(1, min_lines + 1))
        )
        shortest = F.get(
            F.filter(
                windows, lambda run: _is_qualifying_run(run, min_lines, min_words)
            ),
            0,
        )
        min_position = let(
            shortest["hash"],
            lambda hashes: F.array_position(hashes, F.array_min(hashes)),
        )
        return start + min_position.cast("int") - 1

    def with_context(index: Column) -> Column:
        radius = _max_extension_lines(min_lines) - 1
        context = slice_array(lines, index - radius, 2 * radius + 1)
        offset = F.least(index, F.lit(radius))
        return F.struct(
            lines[index]["hash"].alias("fingerprint"),
            context.alias("around"),
            offset.alias("anchor"),
        )

    selected = F.array_distinct(
        F.array_compact(F.transform(indices(F.size(lines)), window_argmin))
    )
    return F.transform(selected, with_context)


def _extend_fingerprints(min_lines: int, min_words: int) -> Column:
    """Return every short qualifying run obtained by extending a fingerprint left and right."""
    anchor = F.col("anchor")
    context = F.col("around")
    size = F.size("around")
    max_lines = _max_extension_lines(min_lines)
    runs = [
        F.when(
            (anchor >= left) & (anchor + right < size),
            F.slice(context, anchor - left + 1, left + right + 1),
        )
        for left in range(max_lines)
        for right in range(max_lines - left)
    ]
    return F.transform(
        F.filter(
            F.array_compact(F.array(*runs)),
            lambda run: _is_qualifying_run(run, min_lines, min_words),
        ),
        lambda run: F.struct(
            F.xxhash64(run["hash"], run["check"]).alias("content"),
            F.array_min(run["number"]).alias("first_line"),
            F.array_max(run["number"]).alias("last_line"),
        ),
    )


def _merge_into_runs(lines: Column) -> Column:
    """Merge ascending line numbers into maximal contiguous ranges."""
    starts = F.filter(
        lines, lambda line, index: ~F.get(lines, index - 1).eqNullSafe(line - 1)
    )
    ends = F.filter(
        lines, lambda line, index: ~F.get(lines, index + 1).eqNullSafe(line + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("stop")),
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), runs["stop"])
        stops = F.concat(runs["start"], F.array(F.size(lines)))
        return F.flatten(
            F.zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(lines, start + 1, stop - start),
            )
        )

    return F.array_join(let(F.split(text, "\n"), get_remaining_lines), "\n")
