"""Run a ready-made corpus query on a folder of tables, and show its first rows or save all of them."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clickloom.llm import queries
from clickloom.session import build_session

_QUERIES = (
    queries.archive_round_trip,
    queries.url_verdicts,
    queries.rule_quality,
    queries.near_duplicate_classes,
    queries.benchmark_overlap,
    queries.classifier_quality,
    queries.document_shards,
    queries.deduplicated_lines,
    queries.source_mix,
    queries.formatted_chats,
    queries.embedding_components,
    queries.hard_negative_triples,
    queries.manifest_proofs,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="python -m clickloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data",
            required=True,
            help="folder that holds the input tables as <table>.parquet",
        )
        subparser.add_argument(
            "--save", help="new folder to write the whole result to, as Parquet"
        )
    args = parser.parse_args(argv)
    result = args.query(spark or build_session(), args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
