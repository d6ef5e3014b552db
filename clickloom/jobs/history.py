"""Persistent history of the countries reported by each IP address."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.functions.times import time_bucket
from clickloom.operators.ordering import split_by_range
from clickloom.operators.periods import (
    PERIOD_COLUMNS,
    arrivals,
    merge_observations,
    sightings,
)
from clickloom.scratch import short_lived
from clickloom.session import scoped_settings, get_small_task_settings
from clickloom.sources.keyed import KeyedTable, CompactingWriter
from clickloom.sources.versioned import Delivery, PartitionedTable

_MERGES = "merges"
_WEEK_SECONDS = 7 * 86_400
# Sentinel partition for open-ended periods; sorts after every real week.
_OPEN_PERIOD_WEEK = 10**9


class AddressHistory:
    """Incremental SCD Type 2 history of each IP address's country, supporting arbitrarily late data.

    Periods are partitioned by end week, so a load neither reads nor rewrites partitions that precede its earliest
    row. The underlying observations are kept in ``sightings`` to split periods and deduplicate replayed rows.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.sightings = KeyedTable(
            spark, f"{root}/sightings", schemas.ADDRESS_OBSERVATIONS, ("id",)
        ).create()
        end_week = F.coalesce(
            time_bucket(F.col("valid_to"), _WEEK_SECONDS), F.lit(_OPEN_PERIOD_WEEK)
        )
        self.periods = PartitionedTable(
            spark, f"{root}/periods", PERIOD_COLUMNS, end_week
        )

    def merge(self, logs: DataFrame) -> None:
        """Merge a batch of log rows, deduplicating against all previous loads.

        New observations are written with the next merge number, which is then committed to the periods table.
        If the job stops between these steps, the next merge processes the pending observations with its own batch.
        """
        merge_no = (self.periods.latest_number(_MERGES) or 0) + 1
        with short_lived():
            arrival_summary, totals = self._store(sightings(logs), merge_no)
            if totals.first_week is None:
                return
            observations = self.sightings.read()
            new_observations = observations.filter(F.col("merge_no") == merge_no)
            prior_observations = observations.filter(F.col("merge_no") < merge_no)
            affected_weeks = {
                week
                for week in self.periods.partitions()
                if int(week) >= totals.first_week
            }
            spark = observations.sparkSession
            existing_periods = self.periods.read(affected_weeks)
            with scoped_settings(
                spark,
                get_small_task_settings(
                    spark, totals.new_rows + existing_periods.count()
                ),
            ):
                merged_periods = merge_observations(
                    existing_periods,
                    new_observations,
                    prior_observations,
                    arrival_summary,
                )
                self.periods.replace(
                    affected_weeks, merged_periods, Delivery(_MERGES, merge_no)
                )

    def backfill(self, logs: DataFrame, loads: int = 3) -> None:
        """Merge a full log in batches of ascending ``id``. A rerun resumes with the unmerged batches."""
        for batch in split_by_range(logs, "id", loads).parts:
            self.merge(batch)

    def read(self) -> DataFrame:
        """Return all periods. ``valid_to`` is the next period's ``valid_from``, or null for an address's latest."""
        return self.periods.read().drop("first_id", "last_time", "last_id")

    def _store(self, observations: DataFrame, merge_no: int) -> tuple[DataFrame, Row]:
        """Insert missing observations tagged with ``merge_no``, and summarize all observations for that merge."""
        observations = observations.withColumn("merge_no", F.lit(merge_no).cast("long"))
        is_pending = F.col("merge_no") == merge_no
        writer = CompactingWriter(self.sightings)
        if (
            self.sightings.has_loads()
            and self.sightings.read().filter(is_pending).isEmpty()
        ):
            # A single pass yields the ID range to check for duplicates and, if there are none, the final summary.
            arrival_summary, totals = _summarize_observations(observations)
            if writer.insert_missing(observations, [totals.id_range]):
                return arrival_summary, totals
        else:
            writer.insert_missing(observations)
        return _summarize_observations(self.sightings.read().filter(is_pending))


def _summarize_observations(observations: DataFrame) -> tuple[DataFrame, Row]:
    """Return the arrival summary and its totals: earliest week, row count and ID range."""
    arrival_summary = arrivals(observations)
    totals = arrival_summary.agg(
        time_bucket(F.min("first_new"), _WEEK_SECONDS).alias("first_week"),
        F.sum("row_count").alias("new_rows"),
        F.array(F.min("lowest_id"), F.max("highest_id")).alias("id_range"),
    )
    return arrival_summary, totals.first()
