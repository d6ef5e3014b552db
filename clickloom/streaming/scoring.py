"""Streaming inference with the visitor models.

Each scorer fits its model once and saves it next to its checkpoints, so the same model is used after a restart.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from clickloom.functions.http import RESTRICTED_COUNTRIES, is_restricted
from clickloom.jobs.training import check_targets, load_tree, save_tree
from clickloom.operators.joins import prefilter_by_keys
from clickloom.operators.models.features import INCOME_FEATURES
from clickloom.operators.models.lookup import fit_lookup_from_counts, predict_country
from clickloom.operators.models.tree import fit_tree
from clickloom.operators.normalize import (
    to_flat_facts,
    count_training_rows,
    build_training_rows,
)
from clickloom.operators.requests import enrich_requests
from clickloom.sources.keyed import KeyedTable, CompactingWriter
from clickloom.sources.versioned import (
    get_current_version,
    read_snapshot,
    write_snapshot,
)
from clickloom.streaming.repeats import deduplicate_stream
from clickloom.streaming.runner import foreach_batch, make_exactly_once_handler
from clickloom.streaming.service import Service


class CountryScorer(Service):
    """Predicts the country of each incoming request from its client IP.

    A request is flagged ``is_suspect`` if its IP is known and maps to a restricted country, but the request
    does not state a restricted country.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        restricted: Collection[str] = RESTRICTED_COUNTRIES,
    ) -> None:
        super().__init__(spark, root)
        schema_ddl = """id long, client_ip string, stated_country string,
                     is_known boolean, predicted_country string, is_suspect boolean"""
        self.scores = KeyedTable(
            spark, f"{root}/scores", StructType.fromDDL(schema_ddl), ("id",)
        ).create()
        self._model = f"{root}/model"
        self._restricted = restricted

    def fit_once(self, facts: DataFrame, addresses: DataFrame) -> None:
        """Fit the lookup model on the normalized tables and save it, unless a saved model exists."""
        if get_current_version(self.spark, self._model) is None:
            write_snapshot(
                fit_lookup_from_counts(count_training_rows(facts, addresses)),
                self._model,
            )

    def tables(self) -> tuple[KeyedTable, ...]:
        return (self.scores,)

    def writers(self, raw_requests: DataFrame) -> dict[str, DataStreamWriter]:
        lookup_df = read_snapshot(self.spark, self._model)
        lookup_count = lookup_df.count()
        is_suspect = (
            F.col("is_known")
            & is_restricted("predicted_country", self._restricted)
            & ~F.col("is_banned")
        )

        def score_batch(batch_df: DataFrame) -> DataFrame:
            known_ips_df = prefilter_by_keys(
                lookup_df, "client_ip", batch_df, "client_ip", lookup_count
            ).filter("NOT is_fallback")
            return predict_country(
                batch_df, known_ips_df.union(lookup_df.filter("is_fallback"))
            ).withColumn("is_suspect", is_suspect)

        requests_df = enrich_requests(raw_requests, self._restricted).select(
            "id", "client_ip", F.col("country").alias("stated_country"), "is_banned"
        )
        write_batch = make_exactly_once_handler(CompactingWriter(self.scores))
        return {
            "score": foreach_batch(
                deduplicate_stream(requests_df, "id"), write_batch, prepare=score_batch
            )
        }


class IncomeScorer(Service):
    """Predicts income for each incoming log row and stores it alongside the stated income."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema_ddl = "id long, stated_income string, predicted_income string"
        self.scores = KeyedTable(
            spark, f"{root}/scores", StructType.fromDDL(schema_ddl), ("id",)
        ).create()
        self._model = f"{root}/model"

    def fit_once(self, facts: DataFrame, addresses: DataFrame) -> None:
        """Fit the decision tree on the normalized tables and save it, unless a saved model exists."""
        if get_current_version(self.spark, self._model) is None:
            check_targets(facts, addresses, "income")
            save_tree(
                fit_tree(
                    build_training_rows(facts, addresses), INCOME_FEATURES, "income"
                ),
                self._model,
            )

    def tables(self) -> tuple[KeyedTable, ...]:
        return (self.scores,)

    def writers(self, logs: DataFrame) -> dict[str, DataStreamWriter]:
        model = load_tree(self.spark, self._model)
        scores_writer = CompactingWriter(self.scores)

        def score_batch(batch_df: DataFrame) -> DataFrame:
            return model.predict(batch_df, "predicted_income").select(
                *self.scores.schema.names
            )

        features_df = to_flat_facts(logs).select(
            "id", F.col("income").alias("stated_income"), *model.features.columns
        )
        return {
            "score": foreach_batch(
                features_df,
                lambda batch_df, _: scores_writer.insert_missing(batch_df),
                prepare=score_batch,
            )
        }
