"""Shortcut edges that let a search traverse long, low-degree chains, such as paginated archives, in few steps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.joins import join_summary
from clickloom.scratch import materialize

# Maximum out-degree of a page per level: enough for pagination that shows five pages in each direction.
LINK_BUDGET = 24


def add_shortcuts(links: DataFrame, budget: int = LINK_BUDGET) -> DataFrame:
    """Extend materialized links of ``length`` 1 with shortcuts of length 2, then 3 and 4, then 7 and 8, and so on.

    A shortcut has the length of the real path it represents, so distances and reachability are preserved, but a
    chain n clicks deep takes about log2(n) steps. Each level self-joins the previous one. Only pages with at most
    ``budget`` links in a level are included, which bounds its size and stops the doubling early where fan-out is high.
    """
    low_degree = links.groupBy("src").count().filter(F.col("count") <= budget)
    self_loops = low_degree.selectExpr("src", "src AS dst", "0 AS length")
    level = materialize(
        join_summary(links, low_degree, ["src"], "left_semi").unionByName(self_loops),
        "narrow-links",
    )
    levels, short_links, max_length = [links], [], 1
    # Path doubling would never terminate on a cycle, so stop once the path length reaches the level's link count.
    while max_length < level.count():
        max_length *= 2
        level = materialize(
            _double_paths(level, short_links, max_length, budget), "shortcuts"
        )
        levels.append(level.filter("length > 1"))
        short_links = short_links or [level]
    return reduce(DataFrame.unionByName, levels)


def _double_paths(
    links: DataFrame, short_links: list[DataFrame], max_length: int, budget: int
) -> DataFrame:
    """Return two-hop paths of length ``max_length`` or ``max_length - 1``, unless a shorter path is known.

    Keeping both lengths makes shorter paths detectable: a pair that the shorter links also connect is dropped.
    """
    first_hops = links.selectExpr("src", "dst AS middle", "length AS first_length")
    second_hops = links.selectExpr("src AS middle", "dst", "length AS second_length")
    paths = first_hops.join(second_hops, "middle").selectExpr(
        "src", "dst", "first_length + second_length AS length"
    )
    all_paths = reduce(DataFrame.unionByName, short_links, paths).filter("src != dst")
    shortcuts = (
        all_paths.groupBy("src", "dst")
        .agg(F.min("length").alias("length"))
        .filter(F.col("length") >= max_length - 1)
    )
    # A page has at most budget ** 2 paths, which bounds the window partition size.
    with_degree = shortcuts.withColumn(
        "links", F.count("*").over(Window.partitionBy("src"))
    )
    return with_degree.filter(F.col("links") <= budget).drop("links")
