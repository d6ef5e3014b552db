"""Alert queues. All messages use the :data:`clickloom.schemas.ALERT_MESSAGES` schema."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickloom import schemas
from clickloom.sources.keyed import is_keyed_table
from clickloom.sources.tables import read_files, stream_files
from clickloom.streaming.repeats import stream_keyed_table


class Queue(Protocol):
    """A message queue with a streaming sink for publishers and a streaming source for subscribers."""

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Return an unstarted stream writer that publishes the messages."""

    def source(self, spark: SparkSession) -> DataFrame:
        """Return the messages as a streaming DataFrame."""


@dataclass(frozen=True)
class FolderQueue:
    """A queue backed by Parquet files. Spark's file sink provides exactly-once delivery.

    The folder can also be an ingest's alert table. Compaction rewrites its files, so messages are deduplicated by ID.
    """

    path: str

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        return (
            messages.select(*schemas.ALERT_MESSAGES.names)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def source(self, spark: SparkSession) -> DataFrame:
        if is_keyed_table(spark, self.path):
            return stream_keyed_table(
                spark, self.path, schemas.ALERT_MESSAGES, "message_id"
            )
        return stream_files(spark, self.path, schemas.ALERT_MESSAGES)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        return read_files(spark, self.path, schemas.ALERT_MESSAGES)


@dataclass(frozen=True)
class KafkaQueue:
    """A queue backed by a Kafka topic, with at-least-once delivery. Requires Spark's Kafka connector."""

    bootstrap_servers: str
    topic: str

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.topic,
        }
        return to_kafka_records(messages).writeStream.format("kafka").options(**options)

    def source(self, spark: SparkSession) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
        }
        return from_kafka_records(
            spark.readStream.load(format="kafka", startingOffsets="earliest", **options)
        )


def open_queue(location: str) -> Queue:
    """Return a :class:`KafkaQueue` for ``kafka://<servers>/<topic>``, or a :class:`FolderQueue` for any other path."""
    url = urlsplit(location)
    return (
        KafkaQueue(url.netloc, url.path.strip("/"))
        if url.scheme == "kafka"
        else FolderQueue(location)
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records keyed by message ID."""
    return messages.select(
        F.col("message_id").cast("string").alias("key"), F.col("payload").alias("value")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Without a numeric key, the ID is a hash of topic, partition and offset."""
    id_from_key = F.col("key").cast("string").try_cast("long")
    return records.select(
        F.coalesce(id_from_key, F.xxhash64("topic", "partition", "offset")).alias(
            "message_id"
        ),
        F.expr(
            "TIMESTAMP_NTZ '1970-01-01' + unix_micros(timestamp) * INTERVAL 1 MICROSECOND"
        ).alias("published_at"),
        F.coalesce("value", F.lit(b"")).alias("payload"),
    )
