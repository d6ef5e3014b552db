"""Queries on alerts raised by denied requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators import alerts
from clickloom.operators.reconcile import reconcile_alerts
from clickloom.plans.shared_sql import (
    PAYLOADS_CTE,
    REQUEST_CTES,
    WHITE_SPACE,
    payload_string_sql,
    payload_text_sql,
)
from clickloom.scratch import materialize, new_folder
from clickloom.sources.queues import FolderQueue
from clickloom.sources.tables import read_table
from clickloom.sources.versioned import write_snapshot
from clickloom.streaming.alerts import AlertPublisher, AlertSubscriber
from clickloom.streaming.monitors import DenialWindows
from clickloom.streaming.replay import replay

_DENIED = f"""{REQUEST_CTES}, denied AS (
    SELECT id, lower(country) AS country, path, requested_file AS object_name, received_text AS event_time
    FROM requests WHERE http_method = 'GET' AND is_banned
)"""
_LINE = """'Forbidden request from country=' || country || ' path=' || path
    || ' object_name=' || object_name || ' at ' || event_time"""


def decode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode queue messages into a typed table. Invalid messages are also saved as rejects with their raw payload."""
    messages = alerts.count_deliveries(read_table(spark, data_dir, "alert_messages"))
    decoded = materialize(alerts.decode_alerts(messages), "alerts")
    rejects = decoded.filter("outcome != 'ok'").select(
        "message_id", "published_at", "outcome", "payload"
    )
    write_snapshot(rejects, new_folder(spark, "rejects"))
    return decoded.select("message_id", "deliveries", "outcome", *alerts.PAYLOAD_KEYS)


DECODE_ALERTS_SQL = f"""WITH {PAYLOADS_CTE}
SELECT message_id, deliveries, outcome, {payload_text_sql("country")} AS country, {payload_text_sql("path")} AS path,
       {payload_text_sql("object_name")} AS object_name, {payload_text_sql("timestamp")} AS event_time
FROM payloads WHERE outcome <> 'not_object'
UNION ALL SELECT message_id, deliveries, outcome, NULL, NULL, NULL, NULL FROM payloads WHERE outcome = 'not_object'"""


def alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count mismatches between denials in the request log and alerts in the queue."""
    return reconcile_alerts(
        read_table(spark, data_dir, "request_logs"),
        read_table(spark, data_dir, "alert_messages"),
    )


ALERT_RECONCILIATION_SQL = f"""WITH {PAYLOADS_CTE}
SELECT country, object_name, coalesce(denied, 0) AS denials, coalesce(raised, 0) AS alerts
FROM (SELECT lower(coalesce(country, '')) AS country, requested_file AS object_name, count(*) AS denied
      FROM request_logs WHERE status_code = 400 GROUP BY ALL)
FULL JOIN (SELECT {payload_string_sql("country")} AS country, {payload_string_sql("object_name")} AS object_name,
                  count(*) AS raised
           FROM payloads GROUP BY ALL) USING (country, object_name)
WHERE denials <> alerts"""


def publish_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests through the publisher and return the queued messages with their decoded fields."""
    root = new_folder(spark, "publisher")
    queue = FolderQueue(f"{root}/queue")
    replay(
        AlertPublisher(spark, root, queue).catch_up,
        (read_table(spark, data_dir, "raw_requests"), "id"),
    )
    return alerts.decode_alerts(queue.read(spark)).select(
        F.col("message_id").alias("id"),
        *alerts.PAYLOAD_KEYS,
        F.col("payload").cast("string"),
    )


PUBLISH_ALERTS_STREAM_SQL = f"""WITH {_DENIED}
SELECT *, json_object('country', country, 'path', path, 'object_name', object_name,
                      'timestamp', event_time)::VARCHAR AS payload
FROM denied"""


def alert_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue through the subscriber and return each message's log line and occurrence count."""
    subscriber = AlertSubscriber(spark, new_folder(spark, "subscriber"))
    replay(
        subscriber.catch_up,
        (read_table(spark, data_dir, "alert_messages"), "message_id"),
    )
    return (
        subscriber.entries()
        .groupBy("message_id", "line")
        .agg(F.count("*").alias("copies"))
    )


ALERT_LOG_STREAM_SQL = f"""WITH {PAYLOADS_CTE}
SELECT message_id, regexp_replace({_LINE}, '[{WHITE_SPACE}]+$', '') AS line, deliveries AS copies
FROM (SELECT *, coalesce({payload_text_sql("country")}, 'None') AS country,
             coalesce({payload_text_sql("path")}, 'None') AS path,
             coalesce({payload_text_sql("object_name")}, 'None') AS object_name,
             coalesce({payload_text_sql("timestamp")}, 'None') AS event_time
      FROM payloads WHERE outcome <> 'not_object')"""


def denial_alert_chain_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publisher and subscriber end to end over the requests and count occurrences of each log line."""
    root = new_folder(spark, "alert-chain")
    queue = FolderQueue(f"{root}/queue")
    publisher = AlertPublisher(spark, f"{root}/publisher", queue)
    subscriber = AlertSubscriber(spark, f"{root}/subscriber")

    def publish_and_consume(raw_requests: DataFrame) -> None:
        publisher.catch_up(raw_requests)
        subscriber.catch_up(queue.source(spark))

    replay(publish_and_consume, (read_table(spark, data_dir, "raw_requests"), "id"))
    return subscriber.entries().groupBy("line").agg(F.count("*").alias("copies"))


DENIAL_ALERT_CHAIN_STREAM_SQL = f"WITH {_DENIED} SELECT {_LINE} AS line, count(*) AS copies FROM denied GROUP BY line"


def denial_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue and count alerts per country over ten-minute sliding windows."""
    service = DenialWindows(spark, new_folder(spark, "denial-windows"))
    replay(
        service.catch_up, (read_table(spark, data_dir, "alert_messages"), "message_id")
    )
    return service.read()


DENIAL_WINDOWS_STREAM_SQL = f"""WITH {PAYLOADS_CTE}
SELECT time_bucket(INTERVAL 5 MINUTES, published_at) - to_minutes(earlier) AS window_start, country, count(*) AS alerts
FROM (SELECT published_at, {payload_string_sql("country")} AS country, unnest([0, 5]) AS earlier FROM payloads)
GROUP BY ALL"""
