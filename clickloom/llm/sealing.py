"""Seal a corpus under one digest, and later check that a copy of it is whole and unchanged."""

from __future__ import annotations

import sys
from argparse import ArgumentParser
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickloom.llm.manifest import Manifest, build_manifest
from clickloom.llm.tables import read_corpus_table
from clickloom.scratch import new_folder
from clickloom.session import build_session


@dataclass(frozen=True)
class AuditResult:
    """Whether a copy ``is_intact``, and its ``differences`` as reported by :meth:`Manifest.changes_since`."""

    is_intact: bool
    differences: DataFrame


def audit_corpus(
    copy: DataFrame,
    manifest: Manifest,
    published_root: str | None = None,
    group: str = "lang",
) -> AuditResult:
    """Compare a full corpus copy against a manifest built with the same ``group``, reading each text once.

    Unlike :meth:`Manifest.verify`, this also detects missing and duplicated rows. Row order and extra columns are
    ignored. Anyone who can tamper with the copy may be able to tamper with the manifest too, so pass
    ``published_root`` when available: a manifest with a different root is rejected, and the result then depends only
    on that digest and the copy. The root of an empty corpus is the empty string.
    """
    if published_root is not None and published_root.strip().lower() != (
        manifest.root or ""
    ):
        raise ValueError(
            f"The manifest in {manifest.folder} does not have the published root."
        )
    actual = build_manifest(
        copy,
        new_folder(copy.sparkSession, "copy-manifest"),
        group,
        manifest.columns,
        manifest.fan_out,
    )
    return AuditResult(actual.root == manifest.root, actual.changes_since(manifest))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run ``seal``, which prints the Merkle root, or ``audit``, which exits with status 1 unless the copy is intact."""
    parser = ArgumentParser(prog="python -m clickloom.llm.sealing", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    seal_parser = subparsers.add_parser(
        "seal", help="write a manifest to a new folder and print its root"
    )
    audit_parser = subparsers.add_parser(
        "audit", help="list the documents that were changed, added or lost since"
    )
    for subparser in (seal_parser, audit_parser):
        subparser.add_argument(
            "--data", required=True, help="folder that holds documents.parquet"
        )
        subparser.add_argument(
            "--manifest", required=True, help="folder of the manifest"
        )
    audit_parser.add_argument(
        "--root", help="the root that sealing printed, kept apart from the manifest"
    )
    audit_parser.add_argument(
        "--save", help="new folder to write all differences to, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session()

    documents = read_corpus_table(spark, args.data, "documents")
    if args.command == "seal":
        print(build_manifest(documents, args.manifest).root or "")
        return 0
    result = audit_corpus(documents, Manifest.open(spark, args.manifest), args.root)
    if args.save:
        result.differences.write.parquet(args.save)
    elif not result.is_intact:
        result.differences.show(truncate=False)
    return 0 if result.is_intact else 1


if __name__ == "__main__":
    sys.exit(main())
