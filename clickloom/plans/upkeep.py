"""Queries that write the input tables, run maintenance jobs on them, and read back the results."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.jobs.history import AddressHistory
from clickloom.jobs.upkeep import erase_addresses, apply_log_retention
from clickloom.operators.ordering import split_by_range
from clickloom.scratch import new_folder
from clickloom.session import run_concurrently
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.tables import read_table

RETENTION_CUTOFF = datetime(2025, 3, 17)


def _create_stored_tables(
    spark: SparkSession, data_dir: str, *names: str, loads: int = 1
) -> dict[str, KeyedTable]:
    root = new_folder(spark, "tables")

    def create_table(name: str) -> KeyedTable:
        df = read_table(spark, data_dir, name)
        schema = schemas.INPUT_TABLES[name]
        table = KeyedTable(spark, f"{root}/{name}", schema, (schema.names[0],)).create()
        for batch in split_by_range(df, "id", loads).parts if loads > 1 else [df]:
            table.append(batch)
        return table

    return dict(
        zip(
            names,
            run_concurrently(spark, *(partial(create_table, name) for name in names)),
        )
    )


def log_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both logs in three batches, archive rows older than 17 March 2025, and return each row's archive status."""
    logs = _create_stored_tables(spark, data_dir, "request_logs", "error_logs", loads=3)
    archives = apply_log_retention(
        logs, new_folder(spark, "archive"), RETENTION_CUTOFF
    ).archives

    def read_with_archive_status(
        table: KeyedTable, name: str, is_archived: bool
    ) -> DataFrame:
        df = table.read().withColumns(
            {"log_name": F.lit(name), "is_archived": F.lit(is_archived)}
        )
        df = df.withColumnRenamed("error_code", "status_code")
        return df.select(
            "log_name",
            "id",
            "is_archived",
            "request_time",
            "requested_file",
            "status_code",
        )

    tagged_dfs = [
        read_with_archive_status(tables[name], name, tables is archives)
        for tables in (logs, archives)
        for name in logs
    ]
    return reduce(DataFrame.union, tagged_dfs)


LOG_RETENTION_JOB_SQL = f"""
SELECT log_name, id, request_time < TIMESTAMP '{RETENTION_CUTOFF}' AS is_archived, request_time, requested_file,
       coalesce(status_code, error_code) AS status_code
FROM (SELECT *, 'request_logs' AS log_name FROM request_logs
      UNION ALL BY NAME SELECT *, 'error_logs' AS log_name FROM error_logs)"""


def rows_after_erasure(
    spark: SparkSession, data_dir: str, listed: DataFrame
) -> DataFrame:
    """Load the log, fact and address tables, erase each ``client_ip`` in ``listed``, and return the remaining rows."""
    tables = _create_stored_tables(
        spark, data_dir, "request_logs", "request_facts", "ip_addresses"
    )
    erase_addresses(
        listed,
        [tables["request_logs"], tables["request_facts"]],
        tables["ip_addresses"],
    )
    tagged_dfs = [
        table.read().withColumns(
            {"table_name": F.lit(name), "row_key": F.col(table.key[0]).cast("string")}
        )
        for name, table in tables.items()
    ]
    remaining_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    return remaining_df.select(
        "table_name", "row_key", "client_ip", "country", "request_time"
    )


def address_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log in three batches into an SCD Type 2 history of each IP address's reported country."""
    history = AddressHistory(spark, new_folder(spark, "address-history"))
    history.backfill(read_table(spark, data_dir, "request_logs"))
    return history.read()


ADDRESS_HISTORY_JOB_SQL = """WITH sightings AS (
    SELECT client_ip, request_time, id, lower(country) AS stated,
           stated IS DISTINCT FROM lag(stated) OVER (PARTITION BY client_ip ORDER BY request_time, id) AS is_first
    FROM request_logs WHERE client_ip <> '' AND country <> ''
), periods AS (
    SELECT client_ip, period_no, stated AS country, min(request_time) AS valid_from, count(*) AS requests
    FROM (SELECT *, count(*) FILTER (is_first) OVER (PARTITION BY client_ip ORDER BY request_time, id) AS period_no
          FROM sightings)
    GROUP BY ALL
)
SELECT client_ip, period_no, country, valid_from,
       lead(valid_from) OVER (PARTITION BY client_ip ORDER BY period_no) AS valid_to, requests
FROM periods"""
