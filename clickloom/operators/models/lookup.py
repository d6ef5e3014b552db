"""Country prediction based on the countries observed for the same IP address or subnet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.text import ipv4_network
from clickloom.operators.joins import join_summary

# Prefix lengths, in octets, of the subnets used to match an unseen IP address, most specific first.
NETWORK_PREFIX_OCTETS = {"net24": 3, "net16": 2}


def _majority_vote_aggs() -> list[Column]:
    """Return aggregates over (country, count) rows: the top country (ties broken alphabetically), its support and the total."""
    return [
        F.min_by("country", F.struct(-F.col("count"), "country")).alias("country"),
        F.max("count").alias("support"),
        F.sum("count").alias("row_count"),
    ]


def fit_lookup(rows: DataFrame) -> DataFrame:
    """Return the most frequent country per IP address, plus one ``is_fallback`` row with the most frequent overall."""
    return fit_lookup_from_counts(rows.groupBy("client_ip", "country").count())


def fit_lookup_from_counts(counts: DataFrame) -> DataFrame:
    """Like :func:`fit_lookup`, but for input pre-aggregated to one ``count`` per IP address and country."""
    per_address = counts.groupBy("client_ip").agg(*_majority_vote_aggs())
    fallback = (
        counts.groupBy("country")
        .agg(F.sum("count").alias("count"))
        .agg(*_majority_vote_aggs())
        .filter("row_count > 0")
    )
    return per_address.select(F.lit(False).alias("is_fallback"), "*").unionByName(
        fallback.select(
            F.lit(True).alias("is_fallback"), F.lit("").alias("client_ip"), "*"
        )
    )


def predict_country(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``is_known`` and ``predicted_country``, using the fallback country for unknown IP addresses."""
    known_ips = lookup.filter("NOT is_fallback").select(
        "client_ip", F.col("country").alias("predicted_country")
    )
    fallback = lookup.filter("is_fallback").select("country").scalar()
    return join_summary(rows, known_ips, ["client_ip"], "left").select(
        *rows.columns,
        F.col("predicted_country").isNotNull().alias("is_known"),
        F.coalesce("predicted_country", fallback).alias("predicted_country"),
    )


def compute_daily_accuracy(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute the lookup's accuracy per request date, with counts of total, known-IP and correctly predicted rows."""
    daily_counts = rows.groupBy(
        F.to_date("request_time").alias("request_date"), "client_ip", "country"
    ).count()
    return (
        predict_country(daily_counts, lookup)
        .groupBy("request_date")
        .agg(
            F.expr("sum(count) AS test_rows"),
            F.expr("sum(if(is_known, count, 0)) AS known_rows"),
            F.expr("sum(if(country = predicted_country, count, 0)) AS correct_rows"),
        )
        .withColumn("accuracy", F.col("correct_rows") / F.col("test_rows"))
    )


def predict_by_network(logs: DataFrame, addresses: DataFrame) -> DataFrame:
    """Predict a country for each logged IP missing from ``addresses``, by majority vote of the known IPs in its subnet.

    ``basis`` is the most specific subnet in :data:`NETWORK_PREFIX_OCTETS` that has any votes, or ``overall`` if none
    does. ``confidence`` is the predicted country's share of the votes at that level.
    """

    def build_prediction(basis: str) -> Column:
        return F.struct(
            F.lit(basis).alias("basis"),
            F.col("country").alias("predicted_country"),
            F.try_divide("support", "row_count").alias("confidence"),
        ).alias(basis)

    labeled_ips = addresses.filter(F.col("country") != "").withColumn(
        "country", F.lower("country")
    )
    unseen_ips = logs.filter(F.col("client_ip") != "").select("client_ip").distinct()
    unseen_ips = unseen_ips.join(addresses, "client_ip", "left_anti")
    for basis, prefix_octets in NETWORK_PREFIX_OCTETS.items():
        network = ipv4_network("client_ip", prefix_octets).alias("network")
        top_countries = (
            labeled_ips.groupBy(network, "country")
            .count()
            .groupBy("network")
            .agg(*_majority_vote_aggs())
        )
        predictions = top_countries.select("network", build_prediction(basis))
        unseen_ips = join_summary(
            unseen_ips.select("*", network), predictions, ["network"], "left"
        ).drop("network")
    fallback = (
        labeled_ips.groupBy("country")
        .count()
        .agg(*_majority_vote_aggs())
        .select(build_prediction("overall"))
        .scalar()
    )
    return unseen_ips.select(
        "client_ip", F.coalesce(*NETWORK_PREFIX_OCTETS, fallback).alias("verdict")
    ).select("client_ip", "verdict.*")
