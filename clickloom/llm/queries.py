"""Predefined queries that run each operator on a directory of tables, with DuckDB reference SQL for exact results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.byte_cnn import Network
from clickloom.llm.capture_index import build_capture_index
from clickloom.llm.chat import format_chats, loss_text, assemble_conversations
from clickloom.llm.chat_template import INSTRUCTION_TEMPLATE
from clickloom.llm.decontamination import measure_contamination
from clickloom.llm.embedding_dedup import cluster_embeddings
from clickloom.llm.expressions import literal_rows
from clickloom.llm.hard_negatives import build_summary_index, mine_hard_negatives
from clickloom.llm.jaccard_join import jaccard_clusters
from clickloom.llm.line_dedup import delete_repeated_runs
from clickloom.llm.manifest import build_manifest, combine_digests, flatten_proof
from clickloom.llm.mixing import MixSettings, plan_mix
from clickloom.llm.positional_index import build_index
from clickloom.llm.quality_classifier import (
    KEEP_FROM_SCORE,
    quality_score,
    train_classifier,
)
from clickloom.llm.quality_rules import assess_quality
from clickloom.llm.sharding import SHARD_BYTES, text_bytes, write_shards
from clickloom.llm.tables import read_corpus_table
from clickloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from clickloom.llm.warc import read_records, write_archives
from clickloom.scratch import new_folder

# Each rule is (host, path, verdict).
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = [5, 2, 1]
SOURCE_MIX = MixSettings()

_FOLDS = 5
_ROWS_PER_ANCHOR = 50
_TO_LOWER_SQL = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, look up every URL, and return the metadata of each record read back."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive_dir = new_folder(spark, "crawl")
    write_archives(pages, archive_dir)
    records = read_records(
        build_capture_index(spark, archive_dir).find_urls(pages), archive_dir
    )
    payload_bytes = F.length("payload").cast("long").alias("payload_bytes")
    return records.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM pages
), ranked AS (
    SELECT *, row_number() OVER alike AS place, first_value(page_id) OVER alike AS first_id
    FROM payloads WINDOW alike AS (PARTITION BY payload ORDER BY page_id NULLS LAST)
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * digit + 1, 5))::INTEGER + 1] FOR digit IN range(32)
    ], '') AS payload_digest,
    if(place = 1, 'response', 'revisit') AS record_type, if(place = 1, NULL, first_id) AS refers_to
FROM ranked
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, the longest matching rule in :data:`URL_RULES`, and the verdict."""
    rules = literal_rows(spark, URL_RULES, "host string, path string, verdict string")
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH places AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_TO_LOWER_SQL}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(ruling, 'allow') AS verdict
FROM places LEFT JOIN LATERAL (
    SELECT domain || start AS rule, ruling
    FROM (VALUES {", ".join(map(repr, URL_RULES))}) AS rules(domain, start, ruling)
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, start)
    ORDER BY length(domain || start) DESC LIMIT 1
) ON true
"""


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is kept, and its rule-based probability of good quality."""
    verdicts = assess_quality(read_corpus_table(spark, data_dir, "documents")).verdicts
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return verdicts.select("doc_id", *count_columns, "base_failed", "kept", "p_good")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, at a Jaccard similarity of at least 0.8 on five-word shingles."""
    return jaccard_clusters(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    index = build_index(
        read_corpus_table(spark, data_dir, "documents"), new_folder(spark, "postings")
    )
    return measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


_TERMS_SQL = rf"regexp_extract_all(translate(coalesce(text, ''), {_TO_LOWER_SQL}), '(?:[0-9a-z]|[^\x00-\x7F])+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, {_TERMS_SQL} AS terms FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_TERMS_SQL} AS terms FROM benchmark
), windows AS (
    SELECT item, least(len(terms), 10) AS width,
        unnest([array_to_string(terms[i + 1:i + 10], ' ') FOR i IN range(greatest(len(terms) - 9, 1))]) AS phrase
    FROM items WHERE len(terms) > 0
), runs AS (
    SELECT number, width, start, string_agg(term, ' ') OVER (
        PARTITION BY number, width ORDER BY start ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS phrase
    FROM (SELECT number, unnest(range(len(terms))) AS start, unnest(terms) AS term FROM texts),
        (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT number, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT number, item, unnest(range(start, start + width)) AS word FROM runs JOIN windows USING (width, phrase))
    GROUP BY number
)
SELECT doc_id, len(terms) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.number IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON texts.number = hits.number
"""


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set. A null id has no label, so it is never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % _FOLDS).eqNullSafe(0)


def fit_quality_classifier(documents: DataFrame, data_dir: str) -> Network:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return train_classifier(documents, labels.filter(~is_held_out()))


def classifier_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score from the byte-level network and its predicted quality label."""
    documents = read_corpus_table(spark, data_dir, "documents")
    score = quality_score(fit_quality_classifier(documents, data_dir))
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= KEEP_FROM_SCORE).cast("int")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to size-bounded shards, then read back each document's shard and size in bytes."""
    shards = write_shards(
        read_corpus_table(spark, data_dir, "documents"),
        new_folder(spark, "shards"),
        SHARD_BYTES,
    )
    return shards.select("doc_id", "shard", text_bytes().alias("n_bytes"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of three lines or fifty words removed."""
    deduplicated = delete_repeated_runs(read_corpus_table(spark, data_dir, "documents"))
    line_count = F.aggregate(
        "deleted_runs",
        F.lit(0).cast("long"),
        lambda acc, run: acc + run["stop"] - run["start"],
    )
    run_count = F.size("deleted_runs").cast("long")
    return deduplicated.select(
        "doc_id",
        "text",
        run_count.alias("n_deleted_runs"),
        line_count.alias("n_deleted_lines"),
    )


def source_weight() -> Column:
    """Return the source's weight, assigned round-robin from :data:`SOURCE_WEIGHTS`."""
    return F.lit(SOURCE_WEIGHTS)[F.col("source_number") % len(SOURCE_WEIGHTS)]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and placement in a mix of 150% of the corpus and up to two epochs."""
    mix = plan_mix(
        read_corpus_table(spark, data_dir, "documents"), source_weight(), SOURCE_MIX
    )
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "shards", "positions"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with its loss segments and whether its turn order is valid."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns parsed back from the output and the text selected by the loss mask."""
    conversations = assemble_conversations(format_chats(turns))
    parsed = F.struct(
        INSTRUCTION_TEMPLATE.parse(F.col("text")).alias("turns"),
        loss_text(F.col("segments")).alias("learned"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return conversations.select("*", F.inline(F.array(parsed))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "is_valid",
        "is_complete",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at cosine similarity >= 0.9, its connected component, and whether it is kept."""
    components = cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    ).components
    return components.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
    )


_FINITE_SQL = (
    "len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)"
)

EMBEDDING_COMPONENTS_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS number, vec_id, embedding::DOUBLE[] AS embedding FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM numbered WHERE {_FINITE_SQL} AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.number, b.number AS other FROM usable a JOIN usable b ON a.number <> b.number
    WHERE if(len(a.embedding) = len(b.embedding), list_cosine_similarity(a.embedding, b.embedding), 0) >= 0.9
), reached AS (
    SELECT number, vec_id FROM numbered UNION SELECT other, vec_id FROM reached JOIN links USING (number)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.number = numbered.number) AS n_links, component_id,
    vec_id IS NOT DISTINCT FROM component_id AS kept
FROM numbered JOIN (SELECT number, min(vec_id) AS component_id FROM reached GROUP BY number) USING (number)
"""


def mine_standard_triples(embeddings: DataFrame) -> DataFrame:
    """Index labeled vectors and mine triples with the default settings for each anchor whose id is a multiple of 50."""
    index = build_summary_index(
        embeddings, new_folder(embeddings.sparkSession, "summaries")
    )
    return mine_hard_negatives(index, F.col("vec_id") % _ROWS_PER_ANCHOR == 0)


def hard_negative_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th id, mine five positives, each with three negatives at 50% to 95% of the positive's score."""
    return mine_standard_triples(read_corpus_table(spark, data_dir, "embeddings"))


HARD_NEGATIVE_TRIPLES_SQL = f"""
WITH usable AS MATERIALIZED (
    SELECT * FROM embeddings WHERE vec_id IS NOT NULL AND label IS NOT NULL AND {_FINITE_SQL}
), coded AS MATERIALIZED (
    SELECT row_number() OVER () AS number, vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS codes
    FROM usable
), scored AS MATERIALIZED (
    SELECT a.number AS anchor, a.vec_id AS anchor_id, b.number, b.vec_id, a.label = b.label AS is_positive,
        list_inner_product(a.codes, b.codes)::BIGINT AS score
    FROM coded a JOIN coded b ON len(a.codes) = len(b.codes) AND a.number <> b.number WHERE a.vec_id % 50 = 0
), positives AS (
    SELECT * FROM scored WHERE is_positive
    QUALIFY row_number() OVER (PARTITION BY anchor ORDER BY score DESC, vec_id) <= 5
)
SELECT p.anchor_id, p.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor, p.number ORDER BY n.score DESC, n.vec_id)::INTEGER AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor)
WHERE NOT n.is_positive AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
"""


def audit_copy(documents: DataFrame, copy: DataFrame) -> DataFrame:
    """Build a corpus manifest and verify each row of a copy against it. Proofs are returned as digests."""
    results = build_manifest(
        documents, new_folder(documents.sparkSession, "manifest")
    ).verify(copy)
    proof_digest = combine_digests(flatten_proof("proof")).alias("proof_sha256")
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leaf and inclusion proof in a Merkle manifest grouped by language."""
    manifest = build_manifest(
        read_corpus_table(spark, data_dir, "documents"), new_folder(spark, "manifest")
    )
    return manifest.proofs(manifest.entries()).withColumn(
        "root", F.lit(manifest.root).cast("string")
    )
