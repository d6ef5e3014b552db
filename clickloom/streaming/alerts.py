"""Alert publisher and subscriber services. They share only the queue, and start and stop independently."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickloom import schemas
from clickloom.functions.http import RESTRICTED_COUNTRIES
from clickloom.operators.alerts import decode_alerts, encode_alerts, format_alerts
from clickloom.operators.requests import enrich_requests
from clickloom.sources.queues import Queue
from clickloom.streaming.repeats import deduplicate_stream
from clickloom.streaming.service import Service

_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class AlertPublisher(Service):
    """Publishes one message to the queue per denied request, even if the request was captured more than once."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        queue: Queue,
        restricted: Collection[str] = RESTRICTED_COUNTRIES,
    ) -> None:
        super().__init__(spark, root)
        self._queue = queue
        self._restricted = restricted

    def writers(self, raw_requests: DataFrame) -> dict[str, DataStreamWriter]:
        messages = encode_alerts(enrich_requests(raw_requests, self._restricted))
        return {"publish": self._queue.sink(deduplicate_stream(messages, "message_id"))}


class AlertSubscriber(Service):
    """Appends a line to the UTF-8 text ``log`` for every message delivered from the queue.

    Log lines have no id and may contain line breaks, so ``entries`` stores the same lines as JSON with their message
    id for querying. Messages that cannot be formatted go to ``rejects``. All three are ``outputs/kind=<name>``
    partitions of one Spark file sink, so each payload is decoded once and each batch commits to all of them atomically.
    """

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        def build_record(kind: str, text: Column) -> Column:
            return F.struct(F.lit(kind).alias("kind"), text.alias("value"))

        logged = F.array(
            build_record("log", F.col("line")),
            build_record("entries", F.to_json(F.struct("message_id", "line"))),
        )
        rejected = F.array(
            build_record(
                "rejects",
                F.to_json(
                    F.struct(*schemas.ALERT_MESSAGES.names), _TIMESTAMP_FORMAT_OPTIONS
                ),
            )
        )
        output_df = format_alerts(decode_alerts(messages)).select(
            F.inline(F.nvl2("line", logged, rejected))
        )
        return {
            "log": output_df.writeStream.format("text")
            .partitionBy("kind")
            .option("path", f"{self.root}/outputs")
        }

    def log(self) -> DataFrame:
        """Read the committed text log, split on line feeds."""
        return self._read("log")

    def entries(self) -> DataFrame:
        """Return the ``message_id`` and ``line`` of every entry logged so far."""
        return self._read_json("entries", "message_id long, line string")

    def rejects(self) -> DataFrame:
        """Return the messages that could not be formatted as log lines."""
        return self._read_json("rejects", schemas.ALERT_MESSAGES.simpleString())

    def _read(self, kind: str) -> DataFrame:
        # Read from the sink root, whose metadata log tracks committed files. An empty sink has no partition column.
        outputs = self.spark.read.schema("value string").text(
            f"{self.root}/outputs", lineSep="\n"
        )
        return outputs.filter(
            F.col("kind") == kind if "kind" in outputs.columns else F.lit(False)
        ).select("value")

    def _read_json(self, kind: str, schema: str) -> DataFrame:
        return self._read(kind).select(
            F.inline(F.array(F.from_json("value", schema, _TIMESTAMP_FORMAT_OPTIONS)))
        )
