"""Input readers shared by several query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.graph.links import LinkGraph, build_graph, parse_page_files
from clickloom.sources.tables import read_table


def read_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the site's page files."""
    return parse_page_files(read_table(spark, data_dir, "site_objects"))


def load_site_graph(spark: SparkSession, data_dir: str) -> LinkGraph:
    """Build the site's link graph without materializing it."""
    return build_graph(read_page_files(spark, data_dir))


def read_normalized_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the request fact table and the IP address dimension table."""
    return read_table(spark, data_dir, "request_facts"), read_table(
        spark, data_dir, "ip_addresses"
    )
