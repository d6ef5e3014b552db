"""Tests for the built-in corpus queries and pipeline, on sample data with edge cases and on empty tables."""

import hashlib
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickloom.llm import documents, mixing, queries
from clickloom.llm.__main__ import main
from clickloom.llm.tables import read_corpus_table
from clickloom.scratch import materialize, get_shared_dir
from clickloom.session import scoped_settings
from tests.executor_loss import losing_the_executor
from tests.llm import brute_force
from tests.llm.samples import CLASHING_NAMES, with_clashing_columns
from tests.support import assert_rows

TEXTS = "SELECT doc_id, text FROM documents"


def chat_digests(spark, data_dir):
    return queries.chat_digests(read_corpus_table(spark, data_dir, "conversations"))


QUERIES = [
    corpus_pipeline.run,
    queries.near_duplicate_classes,
    queries.archive_round_trip,
    queries.url_verdicts,
    queries.rule_quality,
    queries.benchmark_overlap,
    queries.classifier_quality,
    queries.document_shards,
    queries.deduplicated_lines,
    queries.source_mix,
    chat_digests,
    queries.embedding_components,
    queries.hard_negative_triples,
    queries.manifest_proofs,
]
WITH_SQL = [
    query for query in QUERIES if hasattr(queries, f"{query.__name__.upper()}_SQL")
]


@pytest.fixture(scope="module")
def rows_of(spark, corpus_dirs):
    """Return a lookup for each query's rows. Queries run concurrently because a single one leaves most cores idle."""

    def run_query(query, dataset):
        return query(spark.newSession(), corpus_dirs[dataset]).collect()

    get_shared_dir(spark)
    with ThreadPoolExecutor(4) as pool:
        futures = {
            (query, dataset): pool.submit(run_query, query, dataset)
            for query in QUERIES
            for dataset in corpus_dirs
        }
    return lambda query, dataset="sample": futures[query, dataset].result()


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(rows_of, query):
    assert rows_of(query, "empty") == []


@pytest.mark.parametrize("query", WITH_SQL)
def test_query_matches_reference_sql(rows_of, corpus_sql, query):
    assert rows_of(query)
    assert_rows(
        rows_of(query), corpus_sql(getattr(queries, f"{query.__name__.upper()}_SQL"))
    )


def test_rule_quality_matches_brute_force_metrics_and_labels(rows_of, corpus_sql):
    rows = rows_of(queries.rule_quality)
    expected = [
        (doc_id, *brute_force.base_quality_metrics(text))
        for doc_id, text in corpus_sql(TEXTS)
    ]
    assert_rows([row[:7] for row in rows], expected)
    assert not any(row.kept for row in rows if row.base_failed)
    labels = dict(corpus_sql("SELECT doc_id, quality FROM labels WHERE doc_id >= 0"))
    outcomes = Counter(
        (labels[row.doc_id], row.kept)
        for row in rows
        if row.doc_id in labels and not row.base_failed
    )
    assert set(outcomes) == {(1, True), (0, False)}


def test_near_duplicate_classes_match_brute_force(rows_of, corpus_sql):
    expected = brute_force.jaccard_classes(corpus_sql(TEXTS))
    assert_rows(rows_of(queries.near_duplicate_classes), expected)


def test_classifier_scores_every_row_and_predicts_held_out_labels(rows_of, corpus_sql):
    rows = rows_of(queries.classifier_quality)
    assert_rows([row[:1] for row in rows], corpus_sql("SELECT doc_id FROM documents"))
    for row in rows:
        assert row.held_out == (
            row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 5 == 0
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = dict(corpus_sql("SELECT doc_id, quality FROM labels WHERE doc_id >= 0"))
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_sharding_preserves_all_rows(rows_of, corpus_sql):
    expected = corpus_sql(
        "SELECT doc_id, 'h', coalesce(strlen(text), 0) FROM documents"
    )
    assert_rows(rows_of(queries.document_shards), expected)


def test_shards_split_to_fit_lower_size_limit(spark, corpus_dirs, rows_of, monkeypatch):
    monkeypatch.setattr(queries, "SHARD_BYTES", 60_000)
    rows = queries.document_shards(spark, corpus_dirs["sample"]).collect()
    sizes_by_shard = defaultdict(list)
    assert_rows(
        [row[::2] for row in rows],
        [row[::2] for row in rows_of(queries.document_shards)],
    )
    for row in rows:
        sizes_by_shard[row.shard].append(row.n_bytes)
    assert len(sizes_by_shard) > 5 and all(
        sum(sizes) <= 60_000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )


def test_benchmark_overlap_matches_brute_force(rows_of, corpus_sql):
    items = corpus_sql("FROM benchmark")
    overlaps = [
        (doc_id, *brute_force.benchmark_overlap(text, items))
        for doc_id, text in corpus_sql(TEXTS)
    ]
    expected = [
        (*row, len(ids), brute_force.sha256(",".join(ids)), row[2] > 0)
        for *row, ids in overlaps
    ]
    assert_rows(rows_of(queries.benchmark_overlap), expected)


def test_deduplicated_lines_match_brute_force(rows_of, corpus_sql):
    ids, texts = zip(
        *corpus_sql(
            "SELECT DISTINCT doc_id, text FROM documents ORDER BY doc_id NULLS LAST"
        )
    )
    deduplicated = dict(
        zip(
            zip(ids, texts),
            brute_force.remove_repeated_runs(texts, min_lines=3, min_words=50),
        )
    )
    rows = rows_of(queries.deduplicated_lines)
    assert_rows(
        [row[:2] for row in rows],
        [(key[0], deduplicated[key]) for key in corpus_sql(TEXTS)],
    )
    assert (
        sum(row.n_deleted_lines for row in rows)
        > sum(row.n_deleted_runs for row in rows)
        > 0
    )


def test_source_mix_meets_every_target(rows_of, corpus_sql):
    input_rows = corpus_sql("SELECT doc_id, text, source FROM documents")
    rows = rows_of(queries.source_mix)
    targets = brute_force.source_targets([row[1:] for row in input_rows])
    source_sizes = Counter()
    doc_sizes = [
        (doc_id, len(brute_force.split_words(text)), source)
        for doc_id, text, source in input_rows
    ]
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    assert_rows(
        [row[:4] for row in rows],
        [(*key, source_sizes[source], targets[source]) for *key, source in doc_sizes],
    )
    source_by_doc = {(doc_id, size): source for doc_id, size, source in doc_sizes}
    sampled_words = defaultdict(int)
    for row in rows:
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[source_by_doc[row.doc_id, row.size]] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.501)


def test_source_mix_reports_splitting_tree_shard_and_position_per_occurrence(
    spark, corpus_dirs, monkeypatch
):
    def collect_assignments():
        rows = queries.source_mix(spark, corpus_dirs["sample"]).collect()
        assert all(len(row.shards) == -(-row.taken // max(row.size, 1)) for row in rows)
        return [
            assignment for row in rows for assignment in zip(row.shards, row.positions)
        ]

    monkeypatch.setattr(
        queries,
        "SOURCE_MIX",
        replace(queries.SOURCE_MIX, block_words=256, shard_blocks=64),
    )
    assignments = collect_assignments()
    deal_blocks = mixing.deal_blocks
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert len(shard_sizes) > 5
    assert_rows(
        assignments,
        [
            (shard, position)
            for shard, size in shard_sizes.items()
            for position in range(size)
        ],
    )
    monkeypatch.setattr(
        mixing,
        "deal_blocks",
        lambda *args: deal_blocks(*args).withColumn("shard", F.lit(0)),
    )
    assert {shard for shard, _ in collect_assignments()} == {0}


def test_chat_digests_match_original_turns(rows_of, corpus_sql):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    turns = corpus_sql(
        "SELECT conv_id, turn, ifnull(role, ''), ifnull(text, '') FROM conversations ORDER BY ALL"
    )
    expected = []
    for conv_id, rows in groupby(turns, itemgetter(0)):
        messages = [row[2:] for row in rows]
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (
                conv_id,
                len(messages),
                digest(transcript),
                len(assistant_text),
                digest(assistant_text),
            )
        )
    assert_rows([row[:5] for row in rows_of(chat_digests)], expected)


def test_manifest_proofs_match_in_memory_merkle_tree(rows_of, corpus_sql):
    actual = [
        (*row[:2], row.subroot, list(map(tuple, row.proof)), row.root)
        for row in rows_of(queries.manifest_proofs)
    ]
    assert_rows(actual, brute_force.manifest_proofs(corpus_sql("FROM documents")))


@pytest.mark.parametrize(
    "query",
    [
        queries.archive_round_trip,
        queries.source_mix,
        queries.embedding_components,
        queries.manifest_proofs,
    ],
)
def test_results_are_unchanged_by_repeated_executor_loss(
    spark, corpus_dirs, rows_of, query
):
    with losing_the_executor(spark, pause=0.15) as executor_losses:
        rows = query(spark, corpus_dirs["sample"]).collect()
    assert executor_losses
    assert_rows(rows, rows_of(query))


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.deduplicated_lines,
        queries.archive_round_trip,
        queries.near_duplicate_classes,
        queries.benchmark_overlap,
        queries.document_shards,
        queries.source_mix,
        corpus_pipeline.run,
    ],
)
def test_results_are_unchanged_when_broadcast_limit_is_exceeded(
    spark, corpus_dirs, rows_of, monkeypatch, query
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_BYTES", 0)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = query(spark, corpus_dirs["sample"])
        assert_rows(result_df, rows_of(query))
        assert (
            "Broadcast" not in result_df._jdf.queryExecution().executedPlan().toString()
        )


def test_cli_saves_query_result(spark, corpus_dirs, corpus_sql, tmp_path):
    main(
        [
            "formatted_chats",
            "--data",
            corpus_dirs["sample"],
            "--save",
            str(tmp_path / "chats"),
        ],
        spark,
    )
    saved_df = spark.read.parquet(str(tmp_path / "chats")).filter(
        "startswith(text, '<s>')"
    )
    assert_rows(
        saved_df.select("conv_id"),
        corpus_sql("SELECT DISTINCT conv_id FROM conversations"),
    )


def test_each_pipeline_stage_produces_expected_output(
    spark, corpus_dirs, corpus_sql, rows_of
):
    documents_df = with_clashing_columns(
        read_corpus_table(spark, corpus_dirs["sample"], "documents")
    )
    columns, stage_outputs = documents_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == columns
        documents_df = materialize(
            stage(spark, documents_df, corpus_dirs["sample"]), name
        )
        stage_outputs.append(documents_df.collect())
    filtered, deduped, decontaminated, mixed, sharded = stage_outputs

    assert_rows(
        [row[:1] for row in filtered],
        [row[:1] for row in rows_of(queries.classifier_quality) if row.predicted],
    )
    assert not any(
        links
        for _, _, links in brute_force.jaccard_classes([row[:2] for row in deduped])
    )
    assert {row.doc_id for row in deduped} == {
        row[1] for row in brute_force.jaccard_classes([row[:2] for row in filtered])
    }
    contaminated = {
        row[:2] for row in corpus_sql(queries.BENCHMARK_OVERLAP_SQL) if row[-1]
    }
    assert_rows(
        decontaminated,
        [
            row
            for row in deduped
            if (row.doc_id, len(brute_force.extract_terms(row.text)))
            not in contaminated
        ],
    )
    assert len(filtered) > len(deduped) > len(decontaminated)

    assert set(mixed) <= set(decontaminated) and max(Counter(mixed).values()) == 2
    for source, target in brute_force.source_targets(
        [(row.text, row.source) for row in decontaminated]
    ).items():
        input_sizes, sampled_sizes = (
            [
                len(brute_force.split_words(row.text))
                for row in rows
                if row.source == source
            ]
            for rows in (decontaminated, mixed)
        )
        assert abs(sum(sampled_sizes) - target) <= max(input_sizes) / 2 + 1
    assert_rows([row[:-2] for row in sharded], mixed)
    assert all(list(row[5:-2]) == CLASHING_NAMES for row in sharded)
    assert_rows([row[:5] + row[-2:] for row in sharded], rows_of(corpus_pipeline.run))


def test_shards_preserve_mix_order_under_any_partitioning_and_separate_epochs(
    spark, corpus_dirs, monkeypatch
):
    def collect_shards(mixed_df):
        rows = corpus_pipeline.shard(spark, mixed_df, data_dir).collect()
        return {
            shard: [(row.position, row[:2]) for row in group]
            for shard, group in groupby(rows, itemgetter("shard"))
        }

    settings = replace(
        queries.SOURCE_MIX, block_words=256, shard_blocks=32, whole_documents=True
    )
    monkeypatch.setattr(corpus_pipeline, "SOURCE_MIX", settings)
    monkeypatch.setattr(corpus_pipeline, "SHARD_BYTES", 200_000)
    data_dir = corpus_dirs["sample"]
    documents_df = read_corpus_table(spark, data_dir, "documents")
    planned_df = (
        mixing.plan_mix(documents_df, queries.source_weight(), settings)
        .apply(documents_df)
        .orderBy("shard", "position")
    )
    shards = collect_shards(
        materialize(corpus_pipeline.mix_sources(spark, documents_df, data_dir), "mixed")
    )
    assert len(shards) > 4 and all(
        rows == sorted(rows, key=itemgetter(0)) for rows in shards.values()
    )
    assert_rows(
        sum(shards.values(), []), enumerate(row[:2] for row in planned_df.collect())
    )
    shuffled_df = with_clashing_columns(
        documents_df.orderBy(F.desc("text")).repartition(5),
        "position",
        "shard",
        "_metadata",
    )
    assert (
        collect_shards(corpus_pipeline.mix_sources(spark, shuffled_df, data_dir))
        == shards
    )

    shards_by_doc = defaultdict(list)
    for shard, rows in shards.items():
        for _, document in rows:
            shards_by_doc[document].append(shard)
    in_distinct_shards = [
        len(set(doc_shards)) == 2
        for doc_shards in shards_by_doc.values()
        if len(doc_shards) == 2
    ]
    assert sum(in_distinct_shards) > 0.6 * len(in_distinct_shards)
