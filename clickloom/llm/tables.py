"""Input table schemas and reader for the corpus queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.tables import table_path

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of :data:`CORPUS_TABLES` from ``data_dir``. All columns are nullable."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(table_path(data_dir, name))
