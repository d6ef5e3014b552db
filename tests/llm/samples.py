"""Helpers for generating synthetic texts and document DataFrames."""

import random

from pyspark.sql import functions as F

from clickloom.session import create_local_df

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = [
    "found",
    "text_hash",
    "row",
    "hash",
    "size",
    "words",
    "lines",
    "count",
    "slot",
    "digest",
    "a.b",
]


def make_prose(num_words, seed=0):
    """Generate text from random words, with ten words per sentence and three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_documents_df(spark, rows, schema="doc_id long, text string"):
    return create_local_df(spark, rows, schema).repartition(3)


def with_clashing_columns(df, *extra_names):
    return df.select(
        "*", *(F.lit(name).alias(name) for name in (*CLASHING_NAMES, *extra_names))
    )


def assert_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan
        for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD", "CartesianProduct")
    )
