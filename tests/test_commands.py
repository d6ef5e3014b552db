"""CLI tests for the batch jobs, including reruns and recovery after an interruption."""

import csv
import json
import random
from itertools import starmap
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickloom.cli import main
from clickloom.jobs.ingest import RequestOutputs
from clickloom.jobs.link_analysis import LinkStore
from clickloom.jobs.reporting import REPORT_TITLES, DailyFileSummary
from clickloom.jobs.warehouse import Warehouse
from clickloom.operators.graph.links import build_graph, parse_page_files
from clickloom.sources.database import get_database_url
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.versioned import read_snapshot, require_version
from tests.support import (
    Inbox,
    arrow_table,
    assert_rows,
    change_row,
    fact_row,
    html,
    log_row,
    request_row,
    site_object,
    table,
    timing_row,
)

REQUESTS = [
    request_row(1),
    request_row(2, "/gone"),
    request_row(3, country="Iran", ip="b"),
    request_row(3, country="Iran", ip="b"),
]


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def stored(tmp_path):
    """Provide a helper that writes records to a Parquet input file and returns its path."""

    def write_input(table_name, records, file_name=None):
        pq.write_table(
            arrow_table(table_name, records), tmp_path / (file_name or table_name)
        )
        return tmp_path / (file_name or table_name)

    return write_input


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def read_lines(directory, pattern):
    return [
        line
        for part_file in sorted(Path(directory).rglob(pattern))
        for line in part_file.read_text().splitlines()
    ]


def test_links_command_analyzes_page_directory(spark, run, tmp_path, out, capsys):
    pages = {"0.html": b"", "1.html": b"\xff" + html(0, 9)}
    pages |= {"01.html": html(1), "_draft.html": html(0), "sub/2.html": b"x"}
    for name, content in pages.items():
        (tmp_path / "web" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "web" / name).write_bytes(content)
    assert run("links", "--pages", tmp_path / "web", "--output", out) == 0
    stdout_lines = capsys.readouterr().out.splitlines()
    assert (
        stdout_lines[1]
        == stdout_lines[3]
        == "  avg=0.5  median=0.5  max=1  min=0  q1=-0.4  q2=0.2  q3=0.8  q4=1.4"
    )
    assert stdout_lines[5:] == ["  0  0.13875", "  1  0.075"]
    assert_rows(
        read_snapshot(spark, f"{out}/set_aside"),
        [("01.html", "repeated_id"), ("_draft.html", "bad_name")],
    )


@pytest.mark.parametrize("command", ["ingest", "stream-ingest", "capture"])
def test_requests_are_resolved_against_site_directory(
    spark, run, stored, tmp_path, out, command
):
    (tmp_path / "site" / "_next").mkdir(parents=True)
    (tmp_path / "site" / "_next" / "app.js").touch()
    (tmp_path / "captured").mkdir()
    stored(
        "raw_requests",
        [request_row(1, "/_next/app.js"), request_row(2, "/_next")],
        "captured/0.parquet",
    )
    assert (
        run(
            command,
            "--requests",
            tmp_path / "captured",
            "--site",
            tmp_path / "site",
            "--output",
            out,
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(f"{out}/request_logs").select("id", "status_code"),
        [(1, 200), (2, 404)],
    )


def test_missing_and_empty_directories_are_reported(run, tmp_path, out, capsys):
    assert run("links", "--pages", tmp_path / "web", "--output", out) == 1
    assert "No such folder" in capsys.readouterr().err
    (tmp_path / "web").mkdir()
    assert run("links", "--pages", tmp_path / "web", "--output", out) == 0
    assert capsys.readouterr().out == "No pages found.\n"


def test_manifest_classifies_generated_files_as_pages(spark, run, tmp_path, out):
    run(
        "generate",
        "--page-count",
        6,
        "--max-refs",
        4,
        "--as-files",
        "--output",
        tmp_path / "site" / "web",
    )
    run("manifest", "--root", tmp_path / "site", "--output", out)
    assert_rows(
        read_snapshot(spark, out).select("page_id", "kind"),
        [(page, "page") for page in range(6)],
    )


def test_site_changes_update_stored_ranks(spark, run, stored, tmp_path, out):
    run("generate", "--page-count", 3, "--max-refs", 1, "--output", tmp_path / "site")
    run("rank", "--objects", tmp_path / "site", "--output", out)
    changes_path = stored(
        "site_changes",
        [change_row(1, "web/2.html", None), change_row(2, "web/0.html", html(1))],
    )
    run("rank", "--changes", changes_path, "--output", out)
    assert_rows(read_snapshot(spark, f"{out}/ranks"), [(0, 0.075), (1, 0.13875)])
    assert run("generate", "--as-files", "--output", tmp_path / "site") == 1


def test_refresh_handles_duplicate_and_out_of_order_changes(spark, out):
    store = LinkStore(spark, out)
    store.build(
        table(
            spark,
            "site_objects",
            [site_object("web/1.html", html(2, 3, 3)), site_object("web/2.html")],
        )
    )
    newer_changes = [
        change_row(2, "web/2.html", None, seconds=9),
        change_row(3, "web/3.html", html(1)),
    ]
    for changes in (
        newer_changes,
        [newer_changes[1], change_row(4, "web/2.html", html(1), seconds=8)],
    ):
        graph = store.refresh(table(spark, "site_changes", changes))
        assert_rows(graph.pages, [(1, "web/1.html"), (3, "web/3.html")])
        assert_rows(graph.edges, [(1, 3, 2, 1.0), (3, 1, 1, 1.0)])


def test_incremental_refresh_matches_full_rebuild(spark, out):
    def make_random_page():
        return html(*(rng.randrange(12) for _ in range(rng.randrange(4))))

    rng = random.Random(5)
    names = [
        f"web/{padding}{page_id}.html" for page_id in range(12) for padding in ("", "0")
    ]
    site, store = {
        name: make_random_page() for name in rng.sample(names, 12)
    }, LinkStore(spark, out)
    store.build(table(spark, "site_objects", starmap(site_object, site.items())))
    for second in range(3):
        edits = {
            name: rng.choice([None, make_random_page()])
            for name in rng.sample(names, 6)
        }
        changes = [
            change_row(change_id, *edit, seconds=second)
            for change_id, edit in enumerate(edits.items())
        ]
        refreshed = store.refresh(table(spark, "site_changes", changes))
        site = {
            name: content
            for name, content in (site | edits).items()
            if content is not None
        }
        rebuilt = build_graph(
            parse_page_files(
                table(spark, "site_objects", starmap(site_object, site.items()))
            )
        )
        assert_rows(refreshed.pages, rebuilt.pages.collect())
        assert_rows(refreshed.edges, rebuilt.edges_with_shares().collect())


def test_json_ingest_writes_all_four_outputs_idempotently(
    spark, run, stored, tmp_path, out
):
    requests_path = tmp_path / "requests.json"
    requests_path.write_text(
        "".join(
            json.dumps(row, default=lambda ts: ts.isoformat()) + "\n"
            for row in REQUESTS
        )
    )
    objects_path = stored("site_objects", [site_object("web/1.html")])
    for _ in range(2):
        run(
            "ingest",
            "--requests",
            requests_path,
            "--request-format",
            "json",
            "--objects",
            objects_path,
            "--output",
            out,
        )
    expected = [
        (1, "web/1.html", 200, 1, 0, 0, 0),
        (2, "gone", 404, 1, 1, 1, 0),
        (3, "web/1.html", 400, 1, 1, 1, 1),
    ]
    assert_rows(RequestOutputs(spark, out).row_counts(), expected)
    record = {
        "id": 2,
        "severity": "WARNING",
        "message": "File not found",
        "status": 404,
        "path": "/gone",
    }
    assert record | {"object_name": "gone"} in map(
        json.loads, read_lines(f"{out}/audit_records", "*.json")
    )


@pytest.mark.parametrize("failing", ["error_logs", "request_facts"])
def test_rerun_completes_interrupted_load(
    spark, run, stored, out, monkeypatch, failing
):
    def append_or_fail(self, rows):
        if self.path.endswith(failing):
            raise InterruptedError
        return original_append(self, rows)

    original_append = KeyedTable.append
    objects_path = stored("site_objects", [site_object("web/1.html")])
    command = [
        "capture",
        "--requests",
        stored("raw_requests", REQUESTS),
        "--objects",
        objects_path,
        "--output",
        out,
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "append", append_or_fail)
        run(*command)
    run(*command)
    assert_rows(RequestOutputs(spark, out).error_log.read().select("id"), [(2,), (3,)])
    assert_rows(Warehouse(spark, out).facts.read().select("id"), [(1,), (2,), (3,)])
    assert_rows(
        Warehouse(spark, out).addresses.read(), [("10.0.0.1", "France"), ("b", "Iran")]
    )


def test_normalize_accepts_alternate_log_column_names(
    spark, run, stored, tmp_path, out
):
    logs = [log_row(2, country="Chad"), log_row(1, country="Peru", age_group="x")]
    logs_df = table(
        spark, "request_logs", [*logs, log_row(3, client_ip=None, income_group=None)]
    )
    logs_df.selectExpr(
        "* EXCEPT (age_group, income_group)", "40 AS age", "income_group AS income"
    ).write.parquet(str(tmp_path / "renamed"))
    for log_path in (stored("request_logs", logs), tmp_path / "renamed"):
        run("normalize", "--log", log_path, "--output", out)
    warehouse = Warehouse(spark, out)
    assert_rows(warehouse.addresses.read(), [("10.0.0.1", "Peru"), ("", "France")])
    assert_rows(
        warehouse.facts.read().select("id", "age", "income"),
        [(1, None, "low"), (2, 25, "low"), (3, 40, "")],
    )


def test_orphan_rows_are_quarantined_once(spark, out):
    warehouse = Warehouse(spark, out)
    warehouse.adopt(
        table(spark, "ip_addresses", [log_row(0)]),
        table(spark, "request_facts", [fact_row(1, age=99)]),
    )
    logs_df = table(
        spark, "request_logs", [log_row(1), log_row(2), log_row(3, client_ip="new")]
    )
    for expected_outcome in ("inserted", "kept"):
        outcomes_df = warehouse.load_known_addresses(logs_df).select("id", "outcome")
        assert_rows(outcomes_df, [(1, "kept"), (2, expected_outcome), (3, "orphan")])
    assert_rows(warehouse.facts.read().select("id", "age"), [(1, 99), (2, 25)])
    assert_rows(warehouse.orphans.read().select("id"), [(3,)])


def test_summarize_counts_replayed_batch_once(spark, run, stored, out):
    first_path = stored("request_logs", [log_row(1), log_row(2, 86_400)], "first")
    late_path = stored("request_logs", [log_row(3, 5, status_code=404)], "late")
    for batch_path in (first_path, late_path, first_path):
        run("summarize", "--log", batch_path, "--output", out)
    assert_rows(
        DailyFileSummary(spark, out).read().select("requests", "successful"),
        [(2, 1), (1, 1)],
    )


def test_report_from_database_prints_all_sections(spark, run, stored, capsys):
    logs = [
        log_row(row_id, country=country)
        for row_id, country in enumerate(["Irán", "iran", "Iran", ""])
    ]
    url = get_database_url(spark)
    run(
        "transfer",
        "--log",
        stored("request_logs", logs),
        "--url",
        url,
        "--table",
        "traffic",
    )
    run("report", "--log", f"{url}#traffic")
    stdout_lines = capsys.readouterr().out.splitlines()
    assert [line for line in stdout_lines if not line.startswith(" ")] == list(
        REPORT_TITLES.values()
    )
    assert "  1. 'Iran': 3" in stdout_lines


def test_timings_command_writes_json_snapshot(spark, run, stored, out):
    run(
        "timings",
        "--timings",
        stored("request_timings", [timing_row(1, read=0.4), timing_row(2, read=None)]),
        "--output",
        out,
    )
    (snapshot,) = map(json.loads, read_lines(require_version(spark, out), "*.json"))
    assert snapshot["requests"] == 2
    assert (
        snapshot["totals"]["gcs_read_seconds"],
        snapshot["averages"]["gcs_read_seconds"],
    ) == (0.4, 0.2)


def test_training_twice_publishes_the_same_results(spark, run, stored, out):
    profiles = [
        {"client_ip": "a", "age": None, "income": "1,000"},
        {"client_ip": "b", "age": 50, "income": "high"},
    ]
    facts_path = stored(
        "request_facts",
        [fact_row(row_id, **profiles[row_id % 2]) for row_id in range(50)],
    )
    addresses_path = stored(
        "ip_addresses",
        [{"client_ip": "a", "country": "Peru"}, {"client_ip": "b", "country": "Chad"}],
    )
    for _ in range(2):
        run(
            "train",
            "--facts",
            facts_path,
            "--addresses",
            addresses_path,
            "--output",
            out,
        )
        results_dir = Path(require_version(spark, out))
        assert (results_dir / "metrics.txt").read_text() == (
            "country_model_accuracy=1.0000\ncountry_model_rows=50\nincome_model_accuracy=1.0000\nincome_model_rows=50\n"
        )
        country_lines, income_lines = (
            read_lines(results_dir / f"{name}_predictions", "*.csv")
            for name in ("country", "income")
        )
        assert (
            country_lines[0] == "client_ip,actual_country,predicted_country"
            and country_lines.count("a,Peru,Peru") == 5
        )
        feature_header = (
            "client_ip,country,gender,age,is_banned,time_of_day,requested_file"
        )
        assert income_lines[0] == f"{feature_header},actual_income,predicted_income"
        missing_age_row = [
            "a",
            "Peru",
            "Female",
            "-1",
            "0",
            "night",
            "web/1.html",
            "1,000",
            "1,000",
        ]
        assert list(csv.reader(income_lines)).count(missing_age_row) == 5


@pytest.mark.parametrize(
    ("command", "inputs", "written"),
    [
        ("stream-ingest", ["requests", "objects"], "alert_messages"),
        ("watch-slow", ["timings", "log"], "slow"),
        ("score-country", ["requests", "facts", "addresses"], "scores"),
    ],
)
def test_streaming_commands_process_available_input(
    spark, run, tmp_path, out, command, inputs, written
):
    records_by_option = {
        "requests": ("raw_requests", REQUESTS[-1]),
        "objects": ("site_objects", site_object("web/1.html")),
        "timings": ("request_timings", timing_row(1, send=2)),
        "log": ("request_logs", log_row(1)),
        "facts": ("request_facts", fact_row(1)),
        "addresses": ("ip_addresses", log_row(1)),
    }
    for option in inputs:
        table_name, record = records_by_option[option]
        Inbox(spark, tmp_path / option, table_name).deliver(record)
    assert (
        run(
            command,
            *(f"--{option}={tmp_path / option}" for option in inputs),
            "--output",
            out,
        )
        == 0
    )
    assert spark.read.parquet(f"{out}/{written}").count() == 1


def test_catalog_query_result_can_be_saved(spark, run, data_dirs, out):
    run("query", "migration_precheck", "--data", data_dirs["sample"], "--save", out)
    assert spark.read.parquet(out).count() == 7
