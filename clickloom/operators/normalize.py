"""Normalize the flat request log into an IP address dimension and a fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.functions.text import null_if_blank, leading_int, or_blank
from clickloom.operators.joins import hide_partitioning, join_with_range_pruning

MAX_32_BIT_KEY = 2**31 - 1
TRAINING_COLUMNS = ("id", "client_ip", "country", *schemas.REQUEST_FACTS.names[2:])


def to_flat_facts(logs: DataFrame) -> DataFrame:
    """Conform log rows to the fact table schema, keeping their reported ``country``.

    Accepts either ``age_group`` and ``income_group`` or ``age`` and ``income`` as column names. Null
    strings become ``''``. A string age, such as ``25-34``, is parsed to its leading integer.
    """
    renamed_df = logs.withColumnsRenamed(
        {
            f"{name}_group": name
            for name in ("age", "income")
            if name not in logs.columns
        }
    )
    age = (
        leading_int("age")
        if dict(renamed_df.dtypes)["age"] == "string"
        else F.col("age").try_cast("int")
    )
    string_cols = {
        name: or_blank(name) for name in ("client_ip", "country", "gender", "income")
    }
    return renamed_df.withColumns({**string_cols, "age": age}).select(
        *schemas.REQUEST_FACTS.names, "country"
    )


def get_first_country_per_address(facts: DataFrame) -> DataFrame:
    """Return the country of the lowest-ID row for each address in the output of :func:`to_flat_facts`."""
    # Pre-aggregate by address and country so that the full scan uses a hash aggregate.
    min_ids = facts.groupBy("client_ip", "country").agg(F.min("id").alias("id"))
    return min_ids.groupBy("client_ip").agg(F.min_by("country", "id").alias("country"))


def build_training_rows(facts: DataFrame, addresses: DataFrame) -> DataFrame:
    """Enrich facts with the country from the address dimension, dropping facts with no matching address."""
    return hide_partitioning(facts.join(addresses, "client_ip"), "client_ip").select(
        *TRAINING_COLUMNS
    )


def count_training_rows(
    facts: DataFrame, addresses: DataFrame, *columns: str
) -> DataFrame:
    """Return the row ``count`` of :func:`build_training_rows` by address, country and ``columns``.

    Facts are aggregated before the join, so callers that only need counts avoid shuffling the fact rows.
    """
    fact_cols = [name for name in columns if name not in addresses.columns]
    return facts.groupBy("client_ip", *fact_cols).count().join(addresses, "client_ip")


def classify_load_outcomes(
    incoming: DataFrame, facts: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Classify each incoming fact against the fact table's primary and foreign keys.

    ``outcome`` is ``kept`` if the ID already exists, in which case the existing fact is returned; ``orphan`` if
    the address is missing from the dimension; and ``inserted`` otherwise.
    """
    fact = F.struct(*schemas.REQUEST_FACTS.names)
    outcome = (
        F.when(F.col("stored").isNotNull(), "kept")
        .when(F.col("is_known"), "inserted")
        .otherwise("orphan")
    )
    return (
        join_with_range_pruning(
            incoming, facts.select("id", fact.alias("stored")), ["id"], "left"
        )
        .join(
            addresses.select("client_ip", F.lit(True).alias("is_known")),
            "client_ip",
            "left",
        )
        .select(outcome.alias("outcome"), F.coalesce("stored", fact).alias("fact"))
        .select("outcome", "fact.*")
    )


def summarize_migration_findings(
    logs: DataFrame, facts: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return the affected row count and lowest ID for each condition that makes a load skip or alter log rows."""
    age = leading_int("age_group")
    raw_age = F.col("age_group")
    checks: dict[str, Column] = {
        "already_loaded": F.col("is_loaded"),
        "id_too_large": F.col("id") > MAX_32_BIT_KEY,
        "null_text": F.greatest(
            *map(F.isnull, ("client_ip", "country", "gender", "income_group"))
        ),
        "no_address": null_if_blank("client_ip").isNull(),
        "age_lost": (raw_age != "") & age.isNull(),
        "age_cut": age.isNotNull() & raw_age.rlike("[^0-9]"),
    }
    check_aggs = [
        F.struct(
            F.lit(name).alias("finding"),
            F.count(name).alias("row_count"),
            F.min(name).alias("first_id"),
        )
        for name in checks
    ]
    row_findings = (
        join_with_range_pruning(
            logs, facts.select("id", F.lit(True).alias("is_loaded")), ["id"], "left"
        )
        .select(
            *(
                F.when(condition, F.col("id")).alias(name)
                for name, condition in checks.items()
            )
        )
        .agg(F.array(*check_aggs).alias("tallies"))
        .select(F.inline("tallies"))
    )
    country_mismatches = (
        to_flat_facts(logs)
        .groupBy("client_ip", F.col("country").alias("stated"))
        .agg(F.count("*").alias("rows"), F.min("id").alias("id"))
        .join(addresses, "client_ip")
        .filter("stated != country")
        .selectExpr(
            "'country_overruled' AS finding",
            "coalesce(sum(rows), 0) AS row_count",
            "min(id) AS first_id",
        )
    )
    return row_findings.unionByName(country_mismatches)


def find_country_conflicts(logs: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return addresses that report multiple countries (case-insensitive), along with their stored country."""
    country_counts = (
        logs.filter((F.col("client_ip") != "") & (F.col("country") != ""))
        .groupBy("client_ip", F.lower("country").alias("country"))
        .agg(F.count("*").alias("rows"), F.count_if("is_banned").alias("banned"))
    )
    conflicts = (
        country_counts.groupBy("client_ip")
        .agg(
            F.sort_array(F.collect_list("country")).alias("countries"),
            F.sum("rows").alias("requests"),
            F.min_by("country", F.struct(-F.col("rows"), "country")).alias(
                "main_country"
            ),
            (F.max("rows") / F.sum("rows")).alias("main_share"),
            F.sum("banned").between(1, F.sum("rows") - 1).alias("mixed_ban"),
        )
        .filter(F.size("countries") > 1)
    )
    return conflicts.join(
        addresses.withColumnRenamed("country", "stored_country"), "client_ip", "left"
    )
