"""Queries that validate and load the normalized tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom import schemas
from clickloom.jobs.warehouse import Warehouse, load_captured_requests, mark_new
from clickloom.operators import normalize
from clickloom.plans.shared_sql import FLAT_FACTS_CTE, REQUEST_CTES, TRAINING_ROWS_CTE
from clickloom.scratch import new_folder
from clickloom.sources.database import DatabaseTable, get_database_url
from clickloom.sources.tables import read_table
from clickloom.streaming.ingest import LogNormalizer
from clickloom.streaming.replay import replay

_FACT_COLUMNS = "id, client_ip, gender, age, income, is_banned, time_of_day, requested_file, request_time"
_LOADED = f"""{FLAT_FACTS_CTE}, addresses AS (
    SELECT client_ip, country, false AS is_new FROM ip_addresses
    UNION ALL
    SELECT client_ip, arg_min(country, id), true FROM flat_facts ANTI JOIN ip_addresses USING (client_ip) GROUP BY 1
), facts AS (
    SELECT {_FACT_COLUMNS}, false AS is_new FROM request_facts
    UNION ALL SELECT {_FACT_COLUMNS}, true FROM flat_facts ANTI JOIN request_facts USING (id)
)"""


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_logs")


def _read_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_addresses")


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_facts")


def normalize_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log into the dimension and fact tables, and return all facts with their country."""
    warehouse = Warehouse(spark, new_folder(spark, "warehouse"))
    initial_load = warehouse.adopt(
        _read_addresses(spark, data_dir), _read_facts(spark, data_dir)
    )
    warehouse.load(_read_logs(spark, data_dir))
    facts = mark_new(warehouse.facts, initial_load).join(
        warehouse.addresses.read(), "client_ip", "left"
    )
    return facts.select(*normalize.TRAINING_COLUMNS, "is_new")


NORMALIZE_LOGS_JOB_SQL = f"""WITH {_LOADED}
SELECT id, client_ip, country, gender, age, income, is_banned, time_of_day, requested_file, request_time, facts.is_new
FROM facts LEFT JOIN addresses USING (client_ip)"""


def normalize_logs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the dimension and fact tables, and aggregate the facts by IP address."""
    service = LogNormalizer(spark, new_folder(spark, "warehouse"))
    initial_load = service.warehouse.adopt(
        _read_addresses(spark, data_dir), _read_facts(spark, data_dir)
    )
    replay(service.catch_up, (_read_logs(spark, data_dir), "id"))
    return service.warehouse.address_summary(initial_load).selectExpr(
        "client_ip",
        "country",
        "is_new",
        "stored_facts + added_facts AS fact_count",
        "max_age",
        "last_time",
    )


NORMALIZE_LOGS_STREAM_SQL = f"""WITH {_LOADED}
SELECT client_ip, country, addresses.is_new, count(id) AS fact_count, max(age) AS max_age,
       max(request_time) AS last_time
FROM addresses LEFT JOIN facts USING (client_ip) GROUP BY ALL"""


def capture_to_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load captured requests into the normalized tables via the request log, and aggregate by IP address."""
    root = new_folder(spark, "capture")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    initial_load = warehouse.adopt(
        _read_addresses(spark, data_dir), _read_facts(spark, data_dir)
    )
    raw_requests = read_table(spark, data_dir, "raw_requests")
    site_objects = read_table(spark, data_dir, "site_objects")
    load_captured_requests(raw_requests, site_objects, f"{root}/logs", warehouse)
    return warehouse.address_summary(initial_load).drop("last_time")


CAPTURE_TO_WAREHOUSE_JOB_SQL = f"""WITH {REQUEST_CTES}
SELECT client_ip, country, is_new, count(*) FILTER (NOT is_added) AS stored_facts,
       count(*) FILTER (is_added) AS added_facts, max(age) AS max_age
FROM (SELECT client_ip, country, false AS is_new FROM ip_addresses
      UNION ALL
      SELECT client_ip, arg_min(country, id), true FROM requests ANTI JOIN ip_addresses USING (client_ip) GROUP BY 1)
LEFT JOIN (SELECT client_ip, age, false AS is_added FROM request_facts
           UNION ALL
           SELECT client_ip, try_cast(regexp_extract(age_group, '^[0-9]+') AS INTEGER), true
           FROM requests ANTI JOIN request_facts USING (id)) USING (client_ip)
GROUP BY ALL"""


def ip_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new IP addresses from the log into the dimension table, each with its first reported country."""
    addresses = Warehouse(spark, new_folder(spark, "warehouse")).addresses
    initial_load = addresses.append(_read_addresses(spark, data_dir))
    addresses.insert_missing(
        normalize.get_first_country_per_address(
            normalize.to_flat_facts(_read_logs(spark, data_dir))
        )
    )
    return mark_new(addresses, [initial_load])


IP_DIMENSION_MERGE_SQL = f"WITH {_LOADED} SELECT * FROM addresses"


def request_facts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts without updating the dimension, and label each log row as kept, inserted or orphaned."""
    warehouse = Warehouse(spark, new_folder(spark, "warehouse"))
    warehouse.adopt(_read_addresses(spark, data_dir), _read_facts(spark, data_dir))
    return warehouse.load_known_addresses(_read_logs(spark, data_dir)).select(
        "id", "outcome", "client_ip", "age", "income"
    )


REQUEST_FACTS_LOAD_SQL = f"""WITH {FLAT_FACTS_CTE}
SELECT id, 'kept' AS outcome, client_ip, age, income FROM request_facts SEMI JOIN flat_facts USING (id)
UNION ALL
SELECT id, if(client_ip IN (SELECT client_ip FROM ip_addresses), 'inserted', 'orphan'), client_ip, age, income
FROM flat_facts ANTI JOIN request_facts USING (id)"""


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact and dimension tables into denormalized rows for model training."""
    return normalize.build_training_rows(
        _read_facts(spark, data_dir), _read_addresses(spark, data_dir)
    )


TRAINING_ROWS_SQL = f"""WITH {TRAINING_ROWS_CTE}
SELECT id, client_ip, country, gender, age, income, is_banned, time_of_day, requested_file, request_time
FROM training_rows"""


def migration_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log rows that a load would skip, alter or be unable to store, without running it."""
    return normalize.summarize_migration_findings(
        _read_logs(spark, data_dir),
        _read_facts(spark, data_dir),
        _read_addresses(spark, data_dir),
    )


_FINDINGS = {
    "already_loaded": "id IN (SELECT id FROM request_facts)",
    "id_too_large": "id > 2147483647",
    "null_text": "(logged.client_ip || logged.country || logged.gender || income_group) IS NULL",
    "no_address": "fact.client_ip = ''",
    "age_lost": "age_group <> '' AND age IS NULL",
    "age_cut": "age IS NOT NULL AND NOT regexp_full_match(age_group, '[0-9]+')",
    "country_overruled": "fact.country <> (SELECT country FROM ip_addresses WHERE client_ip = fact.client_ip)",
}
MIGRATION_PRECHECK_SQL = f"WITH {FLAT_FACTS_CTE}" + " UNION ALL ".join(
    f"""
SELECT '{finding}' AS finding, count(*) AS row_count, min(id) AS first_id
FROM request_logs AS logged JOIN flat_facts AS fact USING (id) WHERE {condition}"""
    for finding, condition in _FINDINGS.items()
)


def ip_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses that report multiple countries; the dimension can store only one per address."""
    return normalize.find_country_conflicts(
        _read_logs(spark, data_dir), _read_addresses(spark, data_dir)
    )


IP_COUNTRY_CONFLICTS_SQL = """
SELECT client_ip, list(stated ORDER BY stated) AS countries, sum(n)::BIGINT AS requests,
       first(stated ORDER BY n DESC, stated) AS main_country, max(n) / sum(n) AS main_share,
       bool_or(some_banned) AND NOT bool_and(all_banned) AS mixed_ban, any_value(country) AS stored_country
FROM (SELECT client_ip, lower(country) AS stated, count(*) AS n,
             bool_or(is_banned) AS some_banned, bool_and(is_banned) AS all_banned
      FROM request_logs WHERE client_ip <> '' AND country <> '' GROUP BY ALL)
LEFT JOIN ip_addresses USING (client_ip) GROUP BY client_ip HAVING count(*) > 1"""


def database_log_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the request log into a relational table and read it back.

    Uses the database at ``spark.clickloom.database.url``, or an embedded database if that setting is unset.
    """
    table = DatabaseTable(
        spark, get_database_url(spark), "request_logs", schemas.REQUEST_LOGS
    ).create()
    table.insert_missing(_read_logs(spark, data_dir))
    return table.read()


DATABASE_LOG_TRANSFER_SQL = "SELECT * FROM request_logs"
