"""Column expressions shared across operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLANKS = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark inlines an expression into the lambda that uses it, so it would otherwise, for example, split a text again
    for every word.
    """
    return F.transform(F.array(value), body)[0]


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null returns an empty array."""
    # Splitting on a single literal character bypasses the regex engine.
    return F.array_remove(
        F.split(F.regexp_replace(or_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def indices(count: Column) -> Column:
    """Return the array 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.slice(
        F.sequence(F.lit(0), F.greatest(count, F.lit(0))),
        1,
        F.greatest(count, F.lit(0)).cast("int"),
    )


def slice_array(array: Column, start: Column, length: int) -> Column:
    """Take up to ``length`` elements from index ``start``, dropping nulls. Spark's ``slice`` copies the whole array."""
    return F.array_compact(
        F.array(*(F.get(array, start + offset) for offset in range(length)))
    )


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value strictly between 0 and 1 that is deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(2**52)


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Build a DataFrame from literals in the query plan, so no Python worker is needed. Requires at least one row."""
    fields = StructType.fromDDL(schema).fields
    records = [
        F.struct(
            *(
                F.lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(row, fields)
            )
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*records)))
