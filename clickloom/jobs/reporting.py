"""Jobs for the standard traffic reports, timing snapshots and stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators import reports, timings
from clickloom.operators.ordering import split_by_range
from clickloom.scratch import checkpoint
from clickloom.session import create_local_df
from clickloom.sources.versioned import Delivery, PartitionedTable, new_version

# Titles of the standard reports, in print order.
REPORT_TITLES = {
    "outcome": "Successful vs unsuccessful requests",
    "banned": "Requests from banned countries",
    "gender": "Requests by gender",
    "country": "Top 5 countries",
    "age_group": "Most frequent age group",
    "income_group": "Most frequent income group",
}


def build_traffic_report(logs: DataFrame) -> DataFrame:
    """Return the six standard reports as rows of ``report``, ``place``, ``label`` and ``request_count``."""
    totals = reports.count_outcomes(logs).selectExpr("""stack(3,
            'outcome', 1, 'successful', successful,
            'outcome', 2, 'unsuccessful', unsuccessful,
            'banned', 1, 'banned', banned
        ) AS (report, place, label, request_count)""")
    label_counts = reports.count_exact_labels(
        logs, ["gender", "country", "age_group", "income_group"]
    )
    groups = checkpoint(reports.merge_label_variants(label_counts))
    genders = reports.rank_all_groups(groups.filter("report = 'gender'"))
    top_groups = reports.get_top_groups(groups.filter("report != 'gender'"), 5).filter(
        "report = 'country' OR place = 1"
    )
    return checkpoint(totals.unionByName(genders).unionByName(top_groups))


def print_traffic_report(report: DataFrame) -> None:
    """Print the result of :func:`build_traffic_report` with section titles, fetching one partition at a time."""
    titles = create_local_df(
        report.sparkSession,
        [(name, 0) for name in REPORT_TITLES],
        "report string, place int",
    )
    report_order = F.array_position(F.lit(list(REPORT_TITLES)), F.col("report"))
    for row in (
        report.unionByName(titles, allowMissingColumns=True)
        .orderBy(report_order, "place")
        .toLocalIterator()
    ):
        print(
            f"  {row.place}. {row.label!r}: {row.request_count}"
            if row.place
            else REPORT_TITLES[row.report]
        )


def publish_timing_snapshots(
    df: DataFrame, output_path: str, interval: int = timings.SNAPSHOT_INTERVAL
) -> DataFrame:
    """Write cumulative timing snapshots as JSON Lines and return them with one row per snapshot and stage."""
    snapshots = checkpoint(timings.build_timing_snapshots(df, interval))
    with new_version(df.sparkSession, output_path) as folder:
        snapshots.select(timings.build_summary_struct().alias("document")).select(
            "document.*"
        ).write.json(folder)
    return timings.unpivot_stages(snapshots)


class DailyFileSummary:
    """A summary table of requests by date and file, updated incrementally from the request log."""

    _COLUMNS = """request_date date, requested_file string,
                  requests long, successful long, banned long, last_time timestamp_ntz"""
    _BACKFILL = "backfill up to id"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = PartitionedTable(
            spark, root, self._COLUMNS, F.col("request_date")
        )

    def merge(self, load_name: str, logs: DataFrame) -> bool:
        """Merge a load, rewriting only its date partitions. Return False if ``load_name`` was already merged."""
        merge_id = Delivery(load_name)
        if self._table.includes(merge_id):
            return False
        self._add(logs, merge_id)
        return True

    def backfill(self, logs: DataFrame, loads: int = 3) -> None:
        """Backfill the summary from a full log, in batches of ascending ``id``.

        Each batch commits its maximum ID with its rows as a high-water mark. A rerun only processes rows above
        that mark, so nothing is double-counted even if the batch boundaries change.
        """
        high_water_mark = self._table.latest_number(self._BACKFILL)
        remaining = (
            logs
            if high_water_mark is None
            else logs.filter(F.col("id") > high_water_mark)
        )
        for batch in split_by_range(remaining, "id", loads).parts:
            max_id = batch.agg(F.max("id")).first()[0]
            if max_id is not None:
                self._add(batch, Delivery(self._BACKFILL, max_id))

    def read(self) -> DataFrame:
        """Return the summary of all loads merged so far."""
        return self._table.read()

    def _add(self, logs: DataFrame, merge_id: Delivery) -> None:
        updates = checkpoint(reports.build_daily_file_summary(logs))
        dates = self._table.partitions_of(updates)
        self._table.replace(
            dates,
            reports.combine_file_summaries(self._table.read(dates), updates),
            merge_id,
        )
