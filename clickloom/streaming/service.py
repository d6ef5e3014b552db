"""Base class for streaming services."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickloom.jobs import upkeep
from clickloom.sources import files
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.versioned import vacuum_versions, is_versioned
from clickloom.streaming.runner import AVAILABLE_NOW, Trigger, start, await_queries


class Service(ABC):
    """One or more streaming queries that checkpoint under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the service's unstarted stream writers, keyed by checkpoint directory name."""

    def tables(self) -> Sequence[KeyedTable]:
        """Return the tables that the service appends to."""
        return ()

    def start(self, *streams: DataFrame, trigger: Trigger) -> list[StreamingQuery]:
        """Start the service, resuming from its checkpoints if they exist."""
        writers = self.writers(*streams)
        return [
            start(self.spark, writer, f"{self.root}/progress/{name}", trigger)
            for name, writer in writers.items()
        ]

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        await_queries(self.start(*streams, trigger=AVAILABLE_NOW))

    def compact(self) -> list[str]:
        """Compact tables and vacuum old versions from all previous runs, and return the paths pending deletion.

        A running service only does this for its own writes, so call this periodically if the service is restarted
        for every batch. The service must be stopped. Its checkpoints are not modified.
        """
        child_dirs = (
            f"{self.root}/{name}" for name in files.child_names(self.spark, self.root)
        )
        stale_paths = [
            vacuum_versions(self.spark, child_dir)
            for child_dir in child_dirs
            if is_versioned(self.spark, child_dir)
        ]
        return [
            path
            for paths in (*stale_paths, *map(upkeep.compact, self.tables()))
            for path in paths
        ]
