"""Tests for the Merkle manifest: tree construction, inclusion proofs and corpus copy verification."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from clickloom.llm import manifest as manifests
from clickloom.llm.manifest import Manifest, build_manifest, combine_digests
from clickloom.llm.queries import audit_copy
from clickloom.llm.tables import CORPUS_TABLES
from clickloom.session import scoped_settings
from tests.llm import brute_force
from tests.llm.samples import (
    CLASHING_NAMES,
    assert_native_plan,
    make_documents_df,
    make_prose,
    with_clashing_columns,
)
from tests.support import assert_rows

# U+FF5E sorts before U+1F600 in UTF-8, and after it in UTF-16.
LANGUAGES = {"en": 28, None: 3, "": 1, "de": 9, "～": 2, "\U0001f600": 4}
ROWS = [
    (i * 10 + lang_index - 50, f"Text {i}", lang, "web", i)
    for lang_index, (lang, count) in enumerate(LANGUAGES.items())
    for i in range(count)
]
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, "", "en", "", 0),
    (7, make_prose(40_000), "en", "é", -1),
]
EDGE_CASE_ROWS += [
    (7, "same id", "en", "web", 2**40),
    *[(8, "repeated", "fr", "web", 8)] * 9,
]


def make_corpus(spark, rows):
    return with_clashing_columns(
        make_documents_df(spark, rows, CORPUS_TABLES["documents"]),
        "leaf",
        "address",
        "group",
    )


def proof_to_tuples(proof):
    return list(map(tuple, proof))


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    manifest_dir = str(tmp_path_factory.mktemp("manifests") / "first")
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        build_manifest(
            make_corpus(spark, ROWS + EDGE_CASE_ROWS), manifest_dir, fan_out=3
        )
    return Manifest.open(spark, manifest_dir)


def test_proofs_match_in_memory_tree(manifest):
    proofs_df = manifest.proofs(manifest.entries())
    assert_native_plan(proofs_df)
    actual = [
        (row.doc_id, row.leaf, row.subroot, proof_to_tuples(row.proof), manifest.root)
        for row in proofs_df.collect()
    ]
    assert_rows(actual, brute_force.manifest_proofs(ROWS + EDGE_CASE_ROWS, fan_out=3))


def test_nodes_are_content_addressed_and_deduplicated(manifest):
    nodes_df = manifest.nodes()
    assert nodes_df.filter(F.col("digest") != combine_digests("children")).isEmpty()
    assert (
        nodes_df.filter(
            F.col("children")
            == F.lit([brute_force.leaf_digest(*EDGE_CASE_ROWS[-1])] * 3)
        ).count()
        == 1
    )


def test_small_proof_request_preserves_input_columns(manifest):
    requests_df = with_clashing_columns(
        manifest.entries().filter("doc_id = 0"), "path", "proof"
    )
    (row,) = manifest.proofs(requests_df).collect()
    assert list(row[3:-2]) == [*CLASHING_NAMES, "path"]
    assert brute_force.folded_root(row.leaf, row.proof) == manifest.root


def test_verify_detects_modified_rows(spark, manifest):
    modified = [
        (0, "text 5", "en", "web", 5),
        (10, "Text 6", "de", "web", 6),
        (20, "Text 7", "en", None, 7),
    ]
    modified += [(None, None, "en", "", 0), (999, "Text 5", "en", "web", 5)]
    unmodified = [ROWS[0], *EDGE_CASE_ROWS]
    rows = manifest.verify(make_corpus(spark, modified + unmodified)).collect()
    expected = [(row[0], row in unmodified) for row in modified + unmodified]
    assert_rows([(row.doc_id, row.verified) for row in rows], expected)
    by_id = {row.doc_id: row for row in rows}
    assert by_id[0].leaf == brute_force.leaf_digest(*ROWS[5])
    assert by_id[0].folded_root == brute_force.folded_root(
        brute_force.leaf_digest(*modified[0]), by_id[0].proof
    )
    assert by_id[999].leaf is by_id[999].proof is by_id[999].folded_root is None


@pytest.mark.parametrize("count", [1, 8, 9])
def test_single_leaf_is_root_and_trailing_single_child_is_hashed(spark, count):
    documents_df = make_corpus(spark, ROWS[:count])
    expected = [
        (
            doc_id,
            leaf,
            subroot,
            root,
            brute_force.sha256(*sum(sum(proof, ()), [])),
            root,
            True,
        )
        for doc_id, leaf, subroot, proof, root in brute_force.manifest_proofs(
            ROWS[:count]
        )
    ]
    assert_rows(audit_copy(documents_df, documents_df), expected)


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark, tmp_path):
    empty_manifest = build_manifest(make_corpus(spark, []), str(tmp_path / "empty"))
    assert empty_manifest.root is None
    assert_rows(
        empty_manifest.verify(make_corpus(spark, ROWS[:1])).select(
            "doc_id", "verified"
        ),
        [(-50, False)],
    )


def brute_force_changes(old_rows, new_rows):
    deltas = Counter(new_rows)
    deltas.subtract(old_rows)
    return [
        (row[0], brute_force.leaf_digest(*row), delta)
        for row, delta in deltas.items()
        if delta
    ]


def test_diff_matches_brute_force_when_tree_shapes_differ(spark, manifest, tmp_path):
    rows = [
        *ROWS[1:30],
        *ROWS[32:],
        *EDGE_CASE_ROWS[1:-4],
        (5, "new", "aa", None, 3),
        ROWS[3],
        (None, "", None, "", 0),
    ]
    new_manifest = build_manifest(make_corpus(spark, rows), str(tmp_path / "later"))
    assert_rows(
        new_manifest.changes_since(manifest),
        brute_force_changes(ROWS + EDGE_CASE_ROWS, rows),
    )


def test_diff_traverses_one_path_for_single_edit_and_reports_all_rows_deleted_for_empty_corpus(
    spark, tmp_path, monkeypatch
):
    def materialize_spy(df, purpose):
        materialized_df = original_materialize(df, purpose)
        row_counts[purpose] += materialized_df.count()
        return materialized_df

    versions = [ROWS[:28], [*ROWS[:5], (0, "edited", "en", "web", 5), *ROWS[6:28]], []]
    base, edited, empty = (
        build_manifest(make_corpus(spark, rows), f"{tmp_path}/{i}")
        for i, rows in enumerate(versions)
    )
    row_counts = Counter()
    original_materialize = manifests.materialize
    monkeypatch.setattr(manifests, "materialize", materialize_spy)
    assert_rows(edited.changes_since(base), brute_force_changes(*versions[:2]))
    assert row_counts["changed-nodes"] == base.height + 1
    assert_rows(empty.changes_since(edited), brute_force_changes(*versions[1:]))
    assert empty.changes_since(empty).isEmpty()
    with pytest.raises(ValueError, match="different columns"):
        base.changes_since(replace(base, columns=["text"]))
