"""Frequent features are encoded without skewing their values into a single partition."""

from pyspark.sql import functions as F

from clickloom.operators.models import features
from clickloom.session import scoped_settings
from tests.support import assert_rows


def test_encoding_frequent_features_avoids_partition_skew(spark, monkeypatch):
    monkeypatch.setattr(features, "_MOST_SHUFFLED_CELLS", 50)
    df = spark.range(400, numPartitions=4).selectExpr(
        "id", "if(id % 2 = 0, 'big', string(id)) AS town", "30 AS age"
    )
    feature_set = features.FeatureSet.of(df, ["town", "age"])
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        encoded_df = features.encode(
            df, feature_set, features.fit_vocabulary(df, feature_set)
        )
        entries = encoded_df.withColumn("task", F.spark_partition_id()).collect()
    expected = [
        (row.id, *entry)
        for row in df.collect()
        for entry in (("age", 30.0), (f"town={row.town}", 1.0))
    ]
    vocabulary = sorted({name for _, name, _ in expected})
    assert_rows(
        [entry[:4] for entry in entries],
        [
            (row_id, name, vocabulary.index(name), value)
            for row_id, name, value in expected
        ],
    )
    assert len({entry.task for entry in entries if entry.feature_name == "age"}) == 4
