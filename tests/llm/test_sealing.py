"""Tests for sealing a corpus and auditing copies against its manifest. All documents and corruptions are synthetic."""

import pytest

from clickloom.llm.sealing import main
from clickloom.llm.tables import CORPUS_TABLES
from tests.llm import brute_force
from tests.llm.samples import make_documents_df
from tests.support import assert_rows

ROWS = [(doc_id, f"Text {doc_id}", "en", "web", 6) for doc_id in range(4)] + [
    (None, None, "en", None, None)
]


@pytest.fixture
def run(spark, tmp_path, tmp_path_factory):
    def run_command(command, rows, *extra_args):
        data_dir = tmp_path_factory.mktemp("copy")
        make_documents_df(spark, rows, CORPUS_TABLES["documents"]).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        return main(
            [
                command,
                f"--data={data_dir}",
                f"--manifest={tmp_path}/manifest",
                *extra_args,
            ],
            spark,
        )

    return run_command


def test_audit_detects_modified_missing_and_duplicate_rows_and_ignores_order(
    spark, run, tmp_path, capsys
):
    assert run("seal", ROWS) == 0
    root_hash = capsys.readouterr().out.strip()
    assert root_hash == brute_force.sha256(
        *(brute_force.leaf_digest(*row) for row in ROWS)
    )
    assert run("audit", ROWS[::-1], f"--root={root_hash}") == 0

    modified_row = (0, "text 0", *ROWS[0][2:])
    assert (
        run(
            "audit",
            [modified_row, ROWS[1], *ROWS[1:4]],
            f"--save={tmp_path}/differences",
        )
        == 1
    )
    changes = [(ROWS[0], -1), (modified_row, 1), (ROWS[1], 1), (ROWS[4], -1)]
    expected = [
        (row[0], brute_force.leaf_digest(*row), count_delta)
        for row, count_delta in changes
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/differences"), expected)


def test_audit_rejects_manifest_that_does_not_match_published_root(run):
    run("seal", ROWS[:1])
    with pytest.raises(ValueError, match="published root"):
        run("audit", ROWS[:1], f"--root={brute_force.leaf_digest(*ROWS[1])}")


def test_empty_manifest_matches_only_empty_corpus(run):
    run("seal", [])
    assert (run("audit", [], "--root="), run("audit", ROWS[:1], "--root=")) == (0, 1)
