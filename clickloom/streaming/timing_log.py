"""A persistent text log of the request service's per-stage timings."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from clickloom.operators.timings import (
    SNAPSHOT_INTERVAL,
    STAGES,
    build_summary_struct,
    build_timing_snapshots,
)
from clickloom.scratch import checkpoint
from clickloom.session import create_local_df
from clickloom.sources import files
from clickloom.sources.keyed import KeyedTable, CompactingWriter
from clickloom.sources.versioned import get_current_version, new_version
from clickloom.streaming.runner import foreach_batch
from clickloom.streaming.service import Service

# Labels for the interval and final summaries, and the final summary's placeholder when there are no requests.
INTERVAL_LABEL = "timing summary after %d requests"
FINAL_LABEL = "final timing summary"
NO_REQUESTS = "no requests processed"

_STAGE_COLUMNS_DDL = ", ".join(f"{stage} double" for stage in STAGES)
# Request count and summary type uniquely identify a line and define the log's sort order.
_LINE_SORT_KEY = (
    """coalesce(try_cast(regexp_extract(line, '"requests":([0-9]+)') AS long), 0)""",
    "line LIKE 'final%'",
)


class TimingLog(Service):
    """Logs the cumulative seconds per stage whenever the request count reaches a multiple of ``interval``.

    Requests are counted in batch order, then in completion order within a batch. Each summary is one line containing
    a label and a JSON object, appended by the batch that completes the interval and never updated. Intervals below 1
    are clamped to 1. The only metrics kept between batches are the request count and the four stage totals.
    """

    def __init__(
        self, spark: SparkSession, root: str, interval: int = SNAPSHOT_INTERVAL
    ) -> None:
        super().__init__(spark, root)
        schema = StructType.fromDDL("line string")
        self.log = KeyedTable(
            spark,
            f"{root}/log",
            schema,
            ("line",),
            file_format="text",
            sorted_by=_LINE_SORT_KEY,
        ).create()
        self._interval = max(interval, 1)

    def tables(self) -> tuple[KeyedTable, ...]:
        return (self.log,)

    def writers(self, request_timings: DataFrame) -> dict[str, DataStreamWriter]:
        writer, may_be_replayed = CompactingWriter(self.log), True

        def append_summaries(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal may_be_replayed
            prev_totals = self._totals()
            if prev_totals["batch"] >= batch_id:
                return
            snapshots_df = checkpoint(
                build_timing_snapshots(batch_df, self._interval, prev_totals)
            )
            if latest_snapshot := snapshots_df.orderBy(F.desc("requests")).first():
                full_intervals_df = snapshots_df.filter(
                    F.col("requests") % self._interval == 0
                )
                lines_df = full_intervals_df.select(
                    _format_line(F.format_string(INTERVAL_LABEL, "requests"))
                )
                writer.append(
                    self._not_logged(lines_df, prev_totals["requests"])
                    if may_be_replayed
                    else lines_df
                )
                self._save_totals(latest_snapshot.asDict() | {"batch": batch_id})
            may_be_replayed = False

        return {"summarize": foreach_batch(request_timings, append_summaries)}

    def close(self) -> None:
        """Log the final summary of all requests so far, unless already logged. The service must be stopped."""
        totals = self._totals()
        row = [totals[name] for name in ("requests", *STAGES)]
        line_df = create_local_df(
            self.spark, [row], f"requests long, {_STAGE_COLUMNS_DDL}"
        ).select(_format_line(F.lit(FINAL_LABEL)))
        self.log.append(self._not_logged(line_df, totals["requests"]))

    def read(self) -> DataFrame:
        """Parse the logged metrics into one row per summary and stage."""
        schema_ddl = f"requests long, totals struct<{_STAGE_COLUMNS_DDL}>, averages struct<{_STAGE_COLUMNS_DDL}>"
        label, payload = (F.split("line", ": ", 2)[i] for i in range(2))
        summaries_df = self.log.read().select(
            label.alias("label"), F.inline(F.array(F.from_json(payload, schema_ddl)))
        )
        stack_args = ", ".join(
            f"'{stage}', requests, totals.{stage}, averages.{stage}" for stage in STAGES
        )
        return summaries_df.filter("requests > 0").selectExpr(
            "label",
            f"stack({len(STAGES)}, {stack_args}) AS (stage, requests, total_seconds, average_seconds)",
        )

    def _not_logged(self, lines_df: DataFrame, min_requests: int) -> DataFrame:
        """Return lines not yet logged. Match on key, not text, as recomputed sums can differ in the last digit."""
        key_exprs = [
            f"{expression} AS {name}"
            for expression, name in zip(_LINE_SORT_KEY, ("requests", "is_final"))
        ]
        logged_df = (
            self.log.read()
            .selectExpr(*key_exprs)
            .filter(F.col("requests") >= min_requests)
        )
        return checkpoint(
            lines_df.selectExpr("line", *key_exprs).join(
                logged_df, logged_df.columns, "left_anti"
            )
        )

    def _totals(self) -> dict[str, float]:
        """Load the request count and stage totals as of the last non-empty batch, whose ID is stored as ``batch``."""
        if version_dir := get_current_version(self.spark, f"{self.root}/totals"):
            return json.loads(files.read_text(self.spark, f"{version_dir}/totals.json"))
        return {"batch": -1, "requests": 0} | dict.fromkeys(STAGES, 0.0)

    def _save_totals(self, totals: dict[str, float]) -> None:
        with new_version(self.spark, f"{self.root}/totals") as version_dir:
            files.create_text(
                self.spark, f"{version_dir}/totals.json", json.dumps(totals)
            )


def _format_line(label: Column) -> Column:
    payload = F.when(
        F.col("requests") > 0, F.to_json(build_summary_struct())
    ).otherwise(NO_REQUESTS)
    return F.concat(label, F.lit(": "), payload).alias("line")
