"""Build document keys and join annotations back to document rows.

Ids may be null or duplicated, so a document is identified by the composite key of ``doc_id`` and ``text_hash``.
Rows that match on both are the same document. Operators work on these narrow keys and read text as late as possible.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.scratch import materialize

KEY = ("doc_id", "text_hash")

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_HASHED_ROW = 48


def key_columns() -> dict[str, Column]:
    """Return the document key expressions, derived from ``doc_id`` and ``text``."""
    return {"doc_id": F.col("doc_id").cast("long"), "text_hash": F.xxhash64("text")}


def select_with_key(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the document key followed by the given columns."""
    return documents.select(
        *(expr.alias(name) for name, expr in key_columns().items()), *columns
    )


def corpus_order(*extra_cols: Column | str) -> Column:
    """Return a struct that sorts keyed rows by ascending id (nulls last), then by text hash and ``extra_cols``."""
    return F.struct(F.isnull("doc_id").alias("lacks_id"), *KEY, *extra_cols)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def materialize_lookup(df: DataFrame, label: str) -> DataFrame:
    """Materialize the right side of a join, and add a broadcast hint if its measured size is within the limit."""
    lookup_df = materialize(df, label)
    available_bytes = MAX_BROADCAST_BYTES - _BYTES_PER_HASHED_ROW * lookup_df.count()
    payload_bytes = F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    return (
        F.broadcast(lookup_df)
        if available_bytes > 0
        and lookup_df.agg(payload_bytes).first()[0] <= available_bytes
        else lookup_df
    )


def join_annotations(
    rows: DataFrame,
    annotations_df: DataFrame,
    how: Literal["inner", "left", "left_semi", "left_anti"],
    on: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Join rows of any schema to their annotations, which an inner or left join appends as one struct column.

    ``on`` maps the annotations' key columns to expressions over ``rows`` and defaults to the document key. The join
    is null-safe.
    """
    struct_name = unique_column_name(rows, "found")
    join_conditions = [
        expr.eqNullSafe(F.col(struct_name)[key])
        for key, expr in (on or key_columns()).items()
    ]
    return rows.join(
        annotations_df.select(F.struct("*").alias(struct_name)),
        reduce(lambda left, right: left & right, join_conditions),
        how,
    )


def deduplicate_keys(
    rows: DataFrame, repeated: DataFrame, on: Mapping[str, Column] | None = None
) -> DataFrame:
    """Keep one row per key in ``repeated``, plus all other rows. Only the duplicates are aggregated."""
    on = on or key_columns()
    repeated = materialize_lookup(repeated.select(*on), "repeats")
    if repeated.isEmpty():
        return rows
    duplicates_df = join_annotations(rows, repeated, "inner", on)
    key_col = duplicates_df.columns[-1]
    return join_annotations(rows, repeated, "left_anti", on).union(
        duplicates_df.dropDuplicates([key_col]).drop(key_col)
    )
