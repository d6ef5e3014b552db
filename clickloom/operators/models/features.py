"""Feature encoding: string columns are one-hot encoded, and all other columns are treated as numeric."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.text import or_blank
from clickloom.operators.joins import broadcast_if_small
from clickloom.operators.ordering import POSITION, find_skewed_keys, number_rows
from clickloom.scratch import checkpoint_with_aggregates
from clickloom.session import create_local_df

# Feature columns for the income model, and the sentinel for missing numeric values.
INCOME_FEATURES = (
    "client_ip",
    "country",
    "gender",
    "age",
    "is_banned",
    "time_of_day",
    "requested_file",
)
MISSING_NUMBER = -1

_MOST_SHUFFLED_CELLS = 20_000


@dataclass(frozen=True)
class FeatureSet:
    """A model's numeric and categorical feature columns."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> FeatureSet:
        """Classify the columns as numeric or categorical based on the schema of ``rows``."""
        dtypes = dict(rows.dtypes)
        categorical = tuple(name for name in columns if dtypes[name] == "string")
        return cls(
            tuple(name for name in columns if name not in categorical), categorical
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """All column names, with the numeric columns first."""
        return self.numeric + self.categorical

    def value(self, column: str) -> Column:
        """Return the column as a non-null string or double, with missing values filled."""
        if column in self.categorical:
            return or_blank(column)
        fill_value = F.lit(float(MISSING_NUMBER))
        return F.nanvl(F.coalesce(F.col(column).cast("double"), fill_value), fill_value)

    def entries(self) -> Column:
        """Return a generator column that unpivots a row into ``feature_name`` and ``feature_value`` pairs."""
        numeric_entries = [(F.lit(name), self.value(name)) for name in self.numeric]
        one_hot_entries = [
            (F.concat(F.lit(f"{name}="), self.value(name)), F.lit(1.0))
            for name in self.categorical
        ]
        stack_args = [
            expr for entry in numeric_entries + one_hot_entries for expr in entry
        ]
        return F.stack(F.lit(len(self.columns)), *stack_args).alias(
            "feature_name", "feature_value"
        )


def fit_vocabulary(rows: DataFrame, features: FeatureSet) -> DataFrame:
    """Assign a zero-based index to each numeric column and each observed ``<column>=<value>``, in code-point order."""
    numeric_names = create_local_df(
        rows.sparkSession, [(name,) for name in features.numeric], "feature_name string"
    )
    feature_names = (
        rows.select(features.entries())
        .select("feature_name")
        .unionByName(numeric_names)
        .distinct()
    )
    numbered = number_rows(feature_names, ["feature_name"]).rows
    return numbered.select("feature_name", (F.col(POSITION) - 1).alias("feature_index"))


def encode(rows: DataFrame, features: FeatureSet, vocabulary: DataFrame) -> DataFrame:
    """Return the non-zero cells of the sparse feature matrix, dropping out-of-vocabulary values.

    A few features, such as the numeric ones, account for most cells and would skew the join. These are detected
    by sampling and use a broadcast join instead; the sample never affects the result.
    """
    cells = rows.select("id", features.entries()).filter("feature_value != 0")
    hot_keys = find_skewed_keys(cells.select("feature_name"), _MOST_SHUFFLED_CELLS)
    if hot_keys is None:
        indexed = cells.join(vocabulary, "feature_name")
    else:
        hot_vocab, (hot_count,) = checkpoint_with_aggregates(
            vocabulary.join(hot_keys, "feature_name", "left_semi"), "count(*)"
        )
        # With a shuffle hash join, each task holds its vocabulary partition in memory instead of the far more numerous cells.
        non_skewed = cells.join(hot_keys, "feature_name", "left_anti").join(
            vocabulary.hint("shuffle_hash"), "feature_name"
        )
        indexed = cells.join(
            broadcast_if_small(hot_vocab, hot_count), "feature_name"
        ).unionByName(non_skewed)
    return indexed.select("id", "feature_name", "feature_index", "feature_value")
