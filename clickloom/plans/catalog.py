"""Discover predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickloom.plans import (
    alerts,
    links,
    models,
    ranking,
    requests,
    timings,
    traffic,
    upkeep,
    visits,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: member
        for module in (
            links,
            ranking,
            requests,
            alerts,
            traffic,
            visits,
            timings,
            warehouse,
            upkeep,
            models,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's reference SQL from its ``*_SQL`` constant, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
