"""Generate a synthetic site of randomly linked pages for testing link analysis at any scale."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LINKS_PER_TASK = 2_000_000


def generate_pages(
    spark: SparkSession, page_count: int = 10_000, max_refs: int = 250, seed: int = 0
) -> DataFrame:
    """Generate pages 0 to ``page_count - 1``, each with fewer than ``max_refs`` links to uniformly sampled pages.

    Each random value is a hash of the seed, page id and link index, so the result does not depend
    on partitioning or task retries.
    """
    if page_count < 0 or max_refs < 1:
        raise ValueError(
            "page_count must not be negative and max_refs must be at least 1."
        )

    def random_int(index: Column, upper_bound: int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed).cast("long"), "page_id", index), F.lit(upper_bound)
        )

    def build_anchor(_: Column, index: Column) -> Column:
        target = random_int(index, max(page_count, 1)).cast("string")
        return F.concat(
            F.lit('<li><a HREF="'), target, F.lit('.html">Read on</a></li>\n')
        )

    anchors = F.array_join(
        F.transform(F.array_repeat(F.lit(0), F.col("link_count")), build_anchor), ""
    )
    head = F.format_string(
        "<!DOCTYPE html>\n<html>\n<head><title>Page %d</title></head>\n<body>\n<ul>\n",
        "page_id",
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(page_count * max_refs / 2 / _LINKS_PER_TASK),
    )
    return (
        spark.range(0, page_count, numPartitions=num_partitions)
        .toDF("page_id")
        .withColumn("file_name", F.format_string("%d.html", "page_id"))
        .withColumn("link_count", random_int(F.lit(-1), max_refs).cast("int"))
        .withColumn("html", F.concat(head, anchors, F.lit("</ul>\n</body>\n</html>\n")))
    )


def to_site_objects(pages: DataFrame, prefix: str) -> DataFrame:
    """Replace the ``html`` column of generated pages with the columns of the ``site_objects`` table."""
    return pages.select(
        F.concat(F.lit(prefix), "file_name").alias("object_name"),
        F.col("html").cast("binary").alias("content_bytes"),
        F.lit(False).alias("read_error"),
        *pages.drop("html").columns,
    )
