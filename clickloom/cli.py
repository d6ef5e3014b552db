"""Command-line interface. Paths can be local or any URI that Spark can read."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from clickloom import schemas
from clickloom.functions.http import RESTRICTED_COUNTRIES
from clickloom.jobs import (
    history,
    ingest,
    link_analysis,
    reporting,
    training,
    upkeep,
    warehouse,
)
from clickloom.operators.graph import corpus, links
from clickloom.operators.graph.pagerank import STOP_THRESHOLD
from clickloom.operators.models.splits import SEED
from clickloom.operators.timings import SNAPSHOT_INTERVAL
from clickloom.plans.catalog import discover_queries
from clickloom.session import build_session
from clickloom.sources.database import CONNECTIONS, DatabaseTable
from clickloom.sources.keyed import KeyedTable, is_keyed_table
from clickloom.sources.queues import open_queue
from clickloom.sources.site_folder import (
    list_object_tree,
    read_object_tree,
    write_object_files,
)
from clickloom.sources.tables import read_files, stream_files
from clickloom.sources.versioned import write_snapshot
from clickloom.streaming import monitors
from clickloom.streaming.alerts import AlertPublisher, AlertSubscriber
from clickloom.streaming.ingest import LogNormalizer, RequestIngest
from clickloom.streaming.live_store import LiveStoreIngest
from clickloom.streaming.repeats import stream_keyed_table
from clickloom.streaming.runner import AVAILABLE_NOW, await_queries
from clickloom.streaming.scoring import CountryScorer, IncomeScorer
from clickloom.streaming.service import Service
from clickloom.streaming.timing_log import TimingLog

Command = Callable[[SparkSession, Namespace], object]

# Maps each input option to the table whose schema it uses.
_INPUT_SCHEMAS = {
    "objects": "site_objects",
    "changes": "site_changes",
    "requests": "raw_requests",
    "log": "request_logs",
    "timings": "request_timings",
    "queue": "alert_messages",
    "addresses": "ip_addresses",
    "facts": "request_facts",
}

# Services that only require an output directory and their input streams.
_SIMPLE_SERVICES = {
    "log-alerts": (AlertSubscriber, ["queue"]),
    "stream-normalize": (LogNormalizer, ["log"]),
    "watch-status": (monitors.HourlyStatus, ["log"]),
    "watch-denials": (monitors.DenialWindows, ["queue"]),
    "watch-audience": (monitors.LiveAudience, ["requests"]),
    "watch-visits": (monitors.LiveVisits, ["requests"]),
    "watch-timings": (monitors.RunningTimings, ["timings"]),
    "watch-slow": (monitors.SlowRequests, ["timings", "log"]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(spark or build_session(), options)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as exc:
        print(f"clickloom: {exc}", file=sys.stderr)
        return 1
    return 0


def _read_input(spark: SparkSession, options: Namespace, name: str) -> DataFrame:
    """Read the named input from files or from a database table given as ``<JDBC URL>[#<table>]``."""
    location = getattr(options, name)
    schema = schemas.INPUT_TABLES[_INPUT_SCHEMAS[name]]
    if location.startswith("jdbc:"):
        url, _, table = location.partition("#")
        return DatabaseTable(
            spark,
            url,
            table or _INPUT_SCHEMAS[name],
            schema,
            schema.names[0],
            options.connections,
        ).read()
    return read_files(spark, location, schema, _file_format(options, name))


def _store(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the site objects used for request lookups from a table or a directory tree."""
    inventory = _read_inventory(spark, options, options.site)
    return (
        list_object_tree(spark, options.site, inventory)
        if options.site
        else _read_input(spark, options, "objects")
    )


def _read_inventory(
    spark: SparkSession, options: Namespace, directory: str | None
) -> DataFrame | None:
    """Read the optional inventory of object names, used instead of listing the directory."""
    if options.inventory and not directory:
        raise ValueError(
            "--inventory names the files of a folder, so it does not go with --objects."
        )
    return (
        read_files(spark, options.inventory, schema=None).select("object_name")
        if options.inventory
        else None
    )


def _stream(spark: SparkSession, options: Namespace, name: str) -> DataFrame:
    if name == "queue":
        return open_queue(options.queue).source(spark)
    schema = schemas.INPUT_TABLES[_INPUT_SCHEMAS[name]]
    if name == "log" and is_keyed_table(spark, options.log):
        return stream_keyed_table(
            spark, options.log, schema, "id", options.files_per_batch
        )
    return stream_files(
        spark,
        getattr(options, name),
        schema,
        _file_format(options, name),
        options.files_per_batch,
    )


def _file_format(options: Namespace, name: str) -> str:
    return options.request_format if name == "requests" else "parquet"


def _run_service(service: Service, options: Namespace, *inputs: str) -> None:
    if options.compact and options.every:
        raise ValueError(
            "--compact works once the service has caught up and stopped, so it does not go with --every."
        )
    streams = [_stream(service.spark, options, name) for name in inputs]
    await_queries(
        service.start(
            *streams,
            trigger=(
                {"processingTime": options.every} if options.every else AVAILABLE_NOW
            ),
        )
    )
    if options.compact:
        _print_paths(service.compact())


def _generate(spark: SparkSession, options: Namespace) -> None:
    """Generate a site of randomly linked pages as an object table or a directory of files."""
    pages = corpus.generate_pages(
        spark, options.page_count, options.max_refs, options.seed
    )
    if options.as_files:
        write_object_files(corpus.to_site_objects(pages, ""), options.output)
    else:
        corpus.to_site_objects(pages, links.PAGE_PREFIX).write.parquet(options.output)


def _manifest(spark: SparkSession, options: Namespace) -> None:
    """Write a manifest of a directory tree with each file's size, encoding and whether it is a page."""
    objects = read_object_tree(
        spark, options.root, _read_inventory(spark, options, options.root)
    )
    write_snapshot(links.build_object_manifest(objects), options.output)


def _links(spark: SparkSession, options: Namespace) -> None:
    """Print a site's degree statistics and its five highest PageRanks."""
    inventory = _read_inventory(spark, options, options.pages)
    if options.pages:
        link_analysis.analyze_folder(
            spark, options.pages, options.output, options.threshold, inventory
        )
    else:
        link_analysis.analyze_links(
            _read_input(spark, options, "objects"),
            options.output,
            threshold=options.threshold,
        )


def _rank(spark: SparkSession, options: Namespace) -> None:
    """Build or incrementally update a site's link tables, then write its converged PageRanks."""
    store = link_analysis.LinkStore(spark, options.output)
    if options.objects:
        store.build(_read_input(spark, options, "objects"))
    else:
        store.refresh(_read_input(spark, options, "changes"))
    store.rank()


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Write the request log, error log, audit records and alerts for captured requests."""
    raw_requests = _read_input(spark, options, "requests")
    objects = _store(spark, options)
    ingest.ingest_requests(raw_requests, objects, options.output, options.restricted)


def _report(spark: SparkSession, options: Namespace) -> None:
    """Print the six standard reports on a request log."""
    reporting.print_traffic_report(
        reporting.build_traffic_report(_read_input(spark, options, "log"))
    )


def _timings(spark: SparkSession, options: Namespace) -> None:
    """Write cumulative timing snapshots as JSON."""
    reporting.publish_timing_snapshots(
        _read_input(spark, options, "timings"), options.output, options.interval
    )


def _summarize(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch of log rows into the daily per-file summary; each input path is merged only once."""
    reporting.DailyFileSummary(spark, options.output).merge(
        options.log.rstrip("/"), _read_input(spark, options, "log")
    )


def _normalize(spark: SparkSession, options: Namespace) -> None:
    """Load a request log into the address dimension and the fact table."""
    # Infer the schema because the age and income columns each have two possible names.
    warehouse.Warehouse(spark, options.output).load(
        read_files(spark, options.log, schema=None)
    )


def _capture(spark: SparkSession, options: Namespace) -> None:
    """Ingest captured requests and load them into the normalized tables, all under one directory."""
    raw_requests = _read_input(spark, options, "requests")
    objects = _store(spark, options)
    warehouse.load_captured_requests(
        raw_requests,
        objects,
        options.output,
        warehouse.Warehouse(spark, options.output),
    )


def _history(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch of log rows into the history of countries reported by each IP address."""
    history.AddressHistory(spark, options.output).merge(
        _read_input(spark, options, "log")
    )


def _require_table_root(spark: SparkSession, root: str, table: str) -> str:
    """Return ``root`` after checking that it contains the table, so a mistyped path is not treated as empty."""
    if not is_keyed_table(spark, f"{root}/{table}"):
        raise FileNotFoundError(f"There is no table {table} in {root}.")
    return root


def _open_stored_logs(spark: SparkSession, options: Namespace) -> dict[str, KeyedTable]:
    return ingest.open_stored_logs(
        spark, _require_table_root(spark, options.logs, "request_logs")
    )


def _print_paths(paths: Sequence[str]) -> None:
    sys.stdout.writelines(f"{path}\n" for path in paths)


def _retain(spark: SparkSession, options: Namespace) -> None:
    """Archive expired request and error log rows, compact small files, and print the paths that can be deleted."""
    _print_paths(
        upkeep.apply_log_retention(
            _open_stored_logs(spark, options), options.archive, options.before
        ).unused_paths
    )


def _erase(spark: SparkSession, options: Namespace) -> None:
    """Erase the given IP addresses' rows from the log and warehouse, and print the paths that must be deleted."""
    target_warehouse = warehouse.Warehouse(
        spark, _require_table_root(spark, options.warehouse, "request_facts")
    )
    tables = [
        _open_stored_logs(spark, options)["request_logs"],
        target_warehouse.facts,
        target_warehouse.orphans,
    ]
    if options.archive:
        tables.append(
            upkeep.get_archive_table(
                tables[0],
                f"{_require_table_root(spark, options.archive, 'request_logs')}/request_logs",
            )
        )
    derived_tables = []
    if options.history:
        address_history = history.AddressHistory(
            spark, _require_table_root(spark, options.history, "sightings")
        )
        tables.append(address_history.sightings)
        derived_tables.append(address_history.periods)
    unused_paths = upkeep.erase_addresses(
        spark.read.text(options.list).toDF("client_ip"),
        tables,
        target_warehouse.addresses,
        derived_tables,
    )
    _print_paths(unused_paths)
    if unused_paths:
        raise FileExistsError(
            "The tables no longer show the addresses, but the printed paths must still be deleted."
        )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact small files in the ingest outputs or the warehouse, and print the paths that can be deleted."""
    if options.logs:
        tables = ingest.open_stored_outputs(
            spark, _require_table_root(spark, options.logs, "request_logs")
        ).tables
    else:
        target_warehouse = warehouse.Warehouse(
            spark, _require_table_root(spark, options.warehouse, "request_facts")
        )
        tables = (
            target_warehouse.addresses,
            target_warehouse.facts,
            target_warehouse.orphans,
        )
    for table in tables:
        _print_paths(upkeep.compact(table))


def _transfer(spark: SparkSession, options: Namespace) -> None:
    """Copy a request log into a relational database table."""
    table = DatabaseTable(
        spark,
        options.url,
        options.table,
        schemas.REQUEST_LOGS,
        connections=options.connections,
    )
    table.create().insert_missing(_read_input(spark, options, "log"))


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train and evaluate the country and income models, and publish predictions and metrics."""
    facts = _read_input(spark, options, "facts")
    addresses = _read_input(spark, options, "addresses")
    training.train_visitor_models(facts, addresses, options.output, options.seed)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a directory of input tables, and preview or save the result."""
    result = discover_queries()[options.name](spark, options.data)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def _stream_ingest(spark: SparkSession, options: Namespace) -> None:
    """Run ingest as a stream, processing request files as they arrive."""
    objects = (
        partial(_store, spark, options)
        if options.follow_uploads
        else _store(spark, options)
    )
    _run_service(
        RequestIngest(spark, options.output, objects, options.restricted),
        options,
        "requests",
    )


def _stream_live_store(spark: SparkSession, options: Namespace) -> None:
    """Like stream-ingest, with the store as it was when each request came; its changes are a second stream."""
    load_objects = partial(_store, spark, options)
    _run_service(
        LiveStoreIngest(spark, options.output, load_objects, options.restricted),
        options,
        "requests",
        "changes",
    )


def _publish_alerts(spark: SparkSession, options: Namespace) -> None:
    """Publish an alert to the queue for each denied request in the stream."""
    _run_service(
        AlertPublisher(
            spark, options.output, open_queue(options.queue), options.restricted
        ),
        options,
        "requests",
    )


def _stream_timings(spark: SparkSession, options: Namespace) -> None:
    """Append a cumulative summary to a text log after every N timing records in the stream."""
    service = TimingLog(spark, options.output, options.interval)
    _run_service(service, options, "timings")
    if options.close:
        service.close()


def _service_command(service_cls: type[Service], inputs: list[str]) -> Command:
    return lambda spark, options: _run_service(
        service_cls(spark, options.output), options, *inputs
    )


def _scorer_command(
    scorer_cls: type[CountryScorer | IncomeScorer], input_name: str
) -> Command:
    def score(spark: SparkSession, options: Namespace) -> None:
        scorer = scorer_cls(spark, options.output)
        scorer.fit_once(
            _read_input(spark, options, "facts"),
            _read_input(spark, options, "addresses"),
        )
        _run_service(scorer, options, input_name)

    return score


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="clickloom", description="Web analytics on PySpark.")
    parser.add_argument(
        "--connections",
        type=int,
        default=CONNECTIONS,
        help="most connections to a database at once",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        command: Command,
        *inputs: str,
        help_source: object = None,
        has_output: bool = True,
    ) -> ArgumentParser:
        summary = (help_source or command).__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option in inputs:
            subparser.add_argument(
                f"--{option}",
                required=True,
                help=f"file or folder of {_INPUT_SCHEMAS[option]} rows",
            )
        if "requests" in inputs:
            subparser.add_argument(
                "--request-format", choices=["parquet", "json"], default="parquet"
            )
        if has_output:
            subparser.add_argument(
                "--output",
                required=True,
                help="folder that the command keeps its results in",
            )
        return subparser

    def add_stream_command(
        name: str, command: Command, *inputs: str, help_source: object = None
    ) -> ArgumentParser:
        subparser = add_command(name, command, *inputs, help_source=help_source)
        subparser.add_argument(
            "--every",
            help="keep running at an interval such as '1 minute'; default: catch up and stop",
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="most new files that one batch takes in"
        )
        subparser.add_argument(
            "--compact",
            action="store_true",
            help="then merge all runs' files, and print what can go",
        )
        return subparser

    generate_parser = add_command("generate", _generate)
    generate_parser.add_argument("--page-count", type=int, default=10_000)
    generate_parser.add_argument(
        "--max-refs", type=int, default=250, help="every page has fewer links than this"
    )
    generate_parser.add_argument("--seed", type=int, default=0)
    generate_parser.add_argument(
        "--as-files", action="store_true", help="write one .html file per page"
    )
    manifest_parser = add_command("manifest", _manifest)
    manifest_parser.add_argument(
        "--root", required=True, help="folder that the site is served from"
    )

    links_parser = add_command("links", _links)
    links_parser.add_argument(
        "--threshold",
        type=float,
        default=STOP_THRESHOLD,
        help="change in total rank to stop at",
    )
    links_input_group = links_parser.add_mutually_exclusive_group(required=True)
    links_input_group.add_argument("--pages", help="folder of <number>.html files")
    links_input_group.add_argument(
        "--objects", help="file or folder of site_objects rows"
    )
    rank_input_group = add_command("rank", _rank).add_mutually_exclusive_group(
        required=True
    )
    rank_input_group.add_argument(
        "--objects", help="file or folder of site_objects rows"
    )
    rank_input_group.add_argument(
        "--changes", help="file or folder of site_changes rows"
    )

    ingest_parser = add_command("ingest", _ingest, "requests")
    stream_ingest_parser = add_stream_command(
        "stream-ingest", _stream_ingest, "requests"
    )
    stream_ingest_parser.add_argument(
        "--follow-uploads",
        action="store_true",
        help="list the store anew for every batch",
    )
    live_store_parser = add_stream_command(
        "stream-live-store", _stream_live_store, "requests", "changes"
    )
    capture_parser = add_command("capture", _capture, "requests")
    for subparser in (
        manifest_parser,
        links_parser,
        ingest_parser,
        stream_ingest_parser,
        live_store_parser,
        capture_parser,
    ):
        subparser.add_argument(
            "--inventory",
            help="Parquet table of each file's object_name, used instead of listing",
        )
    for subparser in (
        ingest_parser,
        stream_ingest_parser,
        live_store_parser,
        capture_parser,
    ):
        store_group = subparser.add_mutually_exclusive_group(required=True)
        store_group.add_argument(
            "--objects", help="file or folder of site_objects rows"
        )
        store_group.add_argument("--site", help="folder that the site is served from")
    for subparser in (
        ingest_parser,
        stream_ingest_parser,
        live_store_parser,
        add_stream_command("publish-alerts", _publish_alerts, "requests", "queue"),
    ):
        subparser.add_argument(
            "--restricted", nargs="*", default=RESTRICTED_COUNTRIES, metavar="COUNTRY"
        )
    add_command("report", _report, "log", has_output=False)
    stream_timings_parser = add_stream_command(
        "stream-timings", _stream_timings, "timings"
    )
    stream_timings_parser.add_argument(
        "--close",
        action="store_true",
        help="the input has ended: log the closing summary",
    )
    for subparser in (
        add_command("timings", _timings, "timings"),
        stream_timings_parser,
    ):
        subparser.add_argument(
            "--interval",
            type=int,
            default=SNAPSHOT_INTERVAL,
            help="requests between two snapshots",
        )
    add_command("summarize", _summarize, "log")
    add_command("normalize", _normalize, "log")
    add_command("history", _history, "log")
    transfer_parser = add_command("transfer", _transfer, "log", has_output=False)
    transfer_parser.add_argument(
        "--url", required=True, help="JDBC URL of the database"
    )
    transfer_parser.add_argument("--table", default="request_logs")
    add_command("train", _train, "facts", "addresses").add_argument(
        "--seed", type=int, default=SEED
    )

    retain_parser = add_command("retain", _retain, has_output=False)
    erase_parser = add_command("erase", _erase, has_output=False)
    retain_parser.add_argument(
        "--before",
        required=True,
        type=datetime.fromisoformat,
        help="cutoff, such as 2025-03-17",
    )
    erase_parser.add_argument(
        "--list", required=True, help="text file or folder with one address per line"
    )
    for subparser in (retain_parser, erase_parser):
        subparser.add_argument(
            "--logs", required=True, help="output folder of an ingest command"
        )
        subparser.add_argument(
            "--archive",
            required=subparser is retain_parser,
            help="folder of the logs' archives",
        )
    erase_parser.add_argument(
        "--warehouse", required=True, help="output folder of a normalize command"
    )
    erase_parser.add_argument("--history", help="output folder of a history command")
    compact_target_group = add_command(
        "compact", _compact, has_output=False
    ).add_mutually_exclusive_group(required=True)
    compact_target_group.add_argument(
        "--logs", help="output folder of an ingest command"
    )
    compact_target_group.add_argument(
        "--warehouse", help="output folder of a normalize command"
    )

    for name, (service_cls, inputs) in _SIMPLE_SERVICES.items():
        add_stream_command(
            name,
            _service_command(service_cls, inputs),
            *inputs,
            help_source=service_cls,
        )
    for name, scorer_cls, input_name in (
        ("score-country", CountryScorer, "requests"),
        ("score-income", IncomeScorer, "log"),
    ):
        add_stream_command(
            name,
            _scorer_command(scorer_cls, input_name),
            input_name,
            "facts",
            "addresses",
            help_source=scorer_cls,
        )

    query_parser = add_command("query", _query, has_output=False)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--data",
        required=True,
        help="folder that holds the input tables as <table>.parquet",
    )
    query_parser.add_argument(
        "--save", help="new folder to write the whole result to, as Parquet"
    )
    return parser
