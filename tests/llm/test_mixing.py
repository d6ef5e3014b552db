"""Tests for shard assignment with the splitting tree and the resulting data mix."""

import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickloom.llm.mixing import MixSettings, plan_mix
from clickloom.llm.splitting_tree import deal_blocks, sample_hypergeometric
from tests.llm.samples import (
    CLASHING_NAMES,
    assert_native_plan,
    make_documents_df,
    make_prose,
    with_clashing_columns,
)
from tests.support import assert_rows

COLUMNS = "doc_id long, text string, source string"


def collect_samples(spark, num_samples, *params):
    sample_column = sample_hypergeometric(
        *(F.lit(param).cast("long") for param in params), key=F.col("id")
    )
    return [row[0] for row in spark.range(num_samples).select(sample_column).collect()]


@pytest.mark.parametrize(
    "population, marked, draws", [(12, 8, 7), (200, 2, 30), (90, 85, 80), (100, 50, 50)]
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    counts = Counter(collect_samples(spark, 20_000, population, marked, draws))
    for outcome in range(draws + 1):
        ways = math.comb(marked, outcome) * math.comb(
            population - marked, draws - outcome
        )
        assert counts[outcome] / 20_000 == pytest.approx(
            ways / math.comb(population, draws), abs=0.01 if ways else 0
        )


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    samples = collect_samples(spark, 300, 4_000_000, 1_000_000, 2_000_000)
    assert statistics.mean(samples) == pytest.approx(500_000, abs=100)
    assert statistics.stdev(samples) == pytest.approx(433, rel=0.15)


def test_assigns_each_block_once_to_balanced_shards(spark):
    quotas = [(0, 3000), (1, 1), (2, 0), (3, 999)]
    assignments_df = deal_blocks(
        make_documents_df(spark, quotas, "source_number long, quota long"),
        shards=77,
        seed=0,
    )
    assert_native_plan(assignments_df)
    rows = assignments_df.collect()
    assert_rows(
        [row[:2] for row in rows],
        [(source, block) for source, quota in quotas for block in range(quota)],
    )
    shard_sizes = Counter(row.shard for row in rows)
    assert sorted(shard_sizes) == list(range(77)) and set(shard_sizes.values()) == {
        51,
        52,
    }
    source_rows = [row for row in rows if row.source_number == 0]
    assert statistics.stdev(
        Counter(row.shard for row in source_rows).values()
    ) == pytest.approx(3.1, rel=0.25)
    assert (
        abs(
            statistics.correlation(
                [row.block for row in source_rows], [row.shard for row in source_rows]
            )
        )
        < 0.06
    )


def test_many_sources_are_sharded_evenly_with_exact_quotas(spark):
    quotas = [(source, source % 7) for source in range(1500)]
    rows = deal_blocks(
        make_documents_df(spark, quotas, "source_number long, quota long"),
        shards=5,
        seed=1,
    ).collect()
    assert_rows(
        [row[:2] for row in rows],
        [(source, block) for source, quota in quotas for block in range(quota)],
    )
    assert set(Counter(row.shard for row in rows).values()) == {899}


def test_mix_meets_exact_word_targets_regardless_of_partitioning(spark):
    rows = [(doc_id, make_prose(10, doc_id), "big") for doc_id in range(100)] + [
        (100, make_prose(20_000), "long")
    ]
    rows += [(None, make_prose(50), None)] * 2 + [
        (1, make_prose(100), "unwanted"),
        (2, None, "big"),
        (3, " ", "blank"),
    ]
    weight = F.expr(
        "CASE source WHEN 'big' THEN 1 WHEN 'long' THEN 19 WHEN 'unwanted' THEN NULL ELSE 5 END"
    )
    settings = MixSettings(total_ratio=1.25, block_words=16, shard_blocks=100)
    documents_df = with_clashing_columns(
        make_documents_df(spark, rows, COLUMNS), "shard"
    )
    mix = plan_mix(documents_df, weight, settings)
    targets = {"big": 1315, "blank": 0, "long": 24_985, "unwanted": 0, None: 200}
    expected_sources = [
        (i, source, float(target)) for i, (source, target) in enumerate(targets.items())
    ]
    assert_rows(
        mix.sources.select("source_number", "source", "target"), expected_sources
    )
    assert_rows(mix.usage().groupBy("source").sum("taken"), targets.items())

    mixed_rows = mix.apply(documents_df).collect()
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += len(row.text.split())
        assert list(row[3:-3]) == CLASHING_NAMES
    assert word_counts == Counter(targets)
    for shard in {row.shard for row in mixed_rows}:
        positions = [row.position for row in mixed_rows if row.shard == shard]
        assert positions == list(range(len(positions)))
    shuffled_df = documents_df.orderBy(F.desc("text")).repartition(5)
    assert_rows(plan_mix(shuffled_df, weight, settings).apply(shuffled_df), mixed_rows)


def test_oversized_mix_is_capped_at_max_epochs(spark):
    documents_df = make_documents_df(spark, [(1, "a b c", "x"), (2, "d", "y")], COLUMNS)
    mix = plan_mix(
        documents_df,
        F.lit(1),
        MixSettings(total_ratio=9, max_epochs=3, whole_documents=True),
    )
    assert_rows(mix.apply(documents_df, with_places=False), documents_df.collect() * 3)
