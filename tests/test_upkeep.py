"""Tests for retention, erasure and compaction, covering failure recovery and which files may be deleted."""

from datetime import UTC, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.cli import main
from clickloom.jobs.ingest import RequestOutputs, ingest_requests
from clickloom.jobs.upkeep import (
    get_archive_table,
    compact,
    erase_addresses,
    apply_log_retention,
)
from clickloom.jobs.warehouse import Warehouse
from clickloom.session import create_local_df, scoped_settings
from clickloom.sources import keyed, ownership
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.tables import read_files
from tests.stops import (
    FaultInjector,
    simulate_restart,
    get_file_mtimes,
    list_data_files,
    delete,
    check_concurrently,
)
from tests.support import (
    arrow_table,
    assert_rows,
    at,
    fact_row,
    log_row,
    request_row,
    site_object,
    table,
)

DAY = 86_400
# The cutoff falls in the daylight saving time gap of the test session's time zone.
CUTOFF = at(1_800)
EXPIRED = [
    log_row(1, -DAY, country=None),
    log_row(2, -DAY, country=None),
    log_row(3, 1_799.999999, country=""),
]
LIVE = [
    log_row(4, 1_800, client_ip=""),
    log_row(5, 9_000 * DAY, client_ip=None),
    log_row(6, 2_000),
]
LOADS = [[EXPIRED[0], LIVE[0]], [LIVE[1]], EXPIRED[1:], [LIVE[2]]]


def create_stored_table(spark, base_dir, name, *batches):
    schema = schemas.INPUT_TABLES[name]
    stored_table = KeyedTable(
        spark, f"{base_dir}/{name}", schema, (schema.names[0],)
    ).create()
    for records in batches:
        stored_table.append(table(spark, name, records).coalesce(1))
    return stored_table


def values(name, records):
    return [row.values() for row in arrow_table(name, records).to_pylist()]


def read_rows_on_disk(stored_table):
    """Return the rows from all of a table's data files, including inactive files."""
    return [
        row.values()
        for path in list_data_files(stored_table.path)
        for row in pq.ParquetFile(path).read().to_pylist()
    ]


def test_retention_failure_at_any_step_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    def check_recovery(case):
        fail_after, is_new_run = case
        case_dir = tmp_path / f"{fail_after}-{is_new_run}"
        log_table = create_stored_table(spark, case_dir, "request_logs", *LOADS)
        archive_table = get_archive_table(log_table, f"{case_dir}/old/log")
        run_retention = lambda: apply_log_retention(
            {"log": log_table}, f"{case_dir}/old", CUTOFF
        )
        if fail_after is not None:
            fault_injector.allow(case_dir, fail_after)
            with pytest.raises(InterruptedError):
                run_retention()
            live_ids, archived_ids = (
                [row.id for row in stored_table.read().collect()]
                for stored_table in (
                    log_table,
                    get_archive_or_log(log_table, archive_table),
                )
            )
            assert sorted(live_ids) in ([1, 2, 3, 4, 5, 6], [4, 5, 6]) and {
                *live_ids,
                *archived_ids,
            } == {1, 2, 3, 4, 5, 6}
        fault_injector.allow(case_dir)
        if is_new_run:
            simulate_restart(case_dir)
        unused_paths = run_retention().unused_paths
        assert bool(unused_paths) == is_new_run
        while unused_paths:
            assert_rows(log_table.read(), values("request_logs", LIVE))
            delete(reversed(unused_paths))
            unused_paths = log_table.clear_out()
        for stored_table, records in ((log_table, LIVE), (archive_table, EXPIRED)):
            assert_rows(stored_table.read(), values("request_logs", records))
            assert_rows(
                read_rows_on_disk(stored_table), values("request_logs", records)
            )
            assert len(list_data_files(stored_table.path)) == 1 and not get_file_mtimes(
                f"{stored_table.path}/_swaps"
            )
        return fault_injector.changes[case_dir]

    def get_archive_or_log(log_table, archive_table):
        return archive_table if Path(archive_table.path).exists() else log_table

    fault_injector = FaultInjector(monkeypatch)
    num_steps = check_recovery((None, False))
    assert num_steps >= 10
    check_concurrently(
        check_recovery,
        [
            (fail_after, is_new_run)
            for fail_after in range(num_steps)
            for is_new_run in (False, True)
        ],
    )


def test_retention_is_idempotent_and_later_cutoffs_append_to_archive(spark, tmp_path):
    log_tables = {"log": create_stored_table(spark, tmp_path, "request_logs", *LOADS)}
    archive_root = f"{tmp_path}/old"
    apply_log_retention(log_tables, archive_root, CUTOFF)
    mtimes_before = get_file_mtimes(tmp_path)
    apply_log_retention(
        log_tables,
        archive_root,
        CUTOFF.replace(tzinfo=UTC).astimezone(timezone(timedelta(hours=9))),
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    archive_table = apply_log_retention(
        log_tables, archive_root, at(10_000 * DAY)
    ).archives["log"]
    assert_rows(archive_table.read(), values("request_logs", EXPIRED + LIVE))
    assert (
        len(list_data_files(archive_table.path)) == 1
        and not log_tables["log"].has_loads()
    )
    with pytest.raises(ValueError, match="share a folder"):
        apply_log_retention(
            {"request_logs": log_tables["log"]}, f"file:{tmp_path}/", CUTOFF
        )


def test_file_count_scales_with_data_size_and_next_cutoff_rewrites_few_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "FILE_BYTES", 200_000)
    monkeypatch.setattr(keyed, "_FILES_PER_SWAP", 40)
    log_table = create_stored_table(spark, tmp_path, "error_logs")
    time_expr = f"TIMESTAMP_NTZ '{at(0)}' + id * INTERVAL 1 SECOND AS request_time"
    for start in range(3):
        df = spark.range(start, 30_000, 3, numPartitions=20)
        log_table.append(
            df.selectExpr(
                "id",
                time_expr,
                "md5(string(id)) AS requested_file",
                "404 AS error_code",
            )
        )
    apply_log_retention({"log": log_table}, f"{tmp_path}/old", at(100))
    compacted_sizes = log_table.file_sizes()
    assert (
        4
        <= len(compacted_sizes)
        <= 2 * sum(compacted_sizes.values()) / keyed.FILE_BYTES + 1
    )
    apply_log_retention({"log": log_table}, f"{tmp_path}/old", at(200))
    assert len(compacted_sizes.keys() - log_table.file_sizes().keys()) <= 3
    assert_rows(log_table.read().select("id"), zip(range(200, 30_000)))


def test_files_from_previous_run_are_reported_but_not_deleted(spark, tmp_path):
    log_table = create_stored_table(spark, tmp_path, "request_logs", *LOADS)
    orphaned_dir = Path(log_table.path, "load=killed", "_temporary")
    orphaned_dir.mkdir(parents=True)
    simulate_restart(tmp_path)
    mtimes_before = get_file_mtimes(tmp_path)
    assert set(compact(log_table)) == {
        str(orphaned_dir),
        *(str(path.parent) for path in mtimes_before if path.suffix == ".parquet"),
    }
    assert get_file_mtimes(tmp_path).items() >= mtimes_before.items()
    assert_rows(
        read_files(spark, log_table.path, log_table.schema),
        values("request_logs", EXPIRED + LIVE),
    )


def test_only_paths_claimed_before_creation_can_be_removed(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError):
        ownership.claim_path(spark, str(tmp_path), "theirs")
    Path(ownership.claim_path(spark, str(tmp_path), "ours")).mkdir()
    removed = [
        ownership.remove_own(spark, str(tmp_path), path)
        for path in ("theirs", "ours/../theirs", "", "ours")
    ]
    assert removed == [False, False, False, True] and [
        path.name for path in tmp_path.iterdir()
    ] == ["theirs"]


# All addresses are synthetic test data.
ADDRESSES = ["gone", "GONE", "gone, proxy", " gone", "", "also gone"]
ERASED = ["gone", "also gone", "gone", "unknown", "", None]


def test_erasure_failure_at_any_step_preserves_referential_integrity(
    spark, tmp_path, monkeypatch
):
    records_by_table = {
        "request_logs": [
            log_row(i, client_ip=ip) for i, ip in enumerate([*ADDRESSES, None, "gone"])
        ],
        "request_facts": [
            fact_row(i, client_ip=ip, age=None) for i, ip in enumerate(ADDRESSES)
        ],
        "ip_addresses": [log_row(0, client_ip=ip) for ip in ADDRESSES],
    }

    def check_recovery(fail_after):
        case_dir = tmp_path / str(fail_after)
        tables = [
            create_stored_table(spark, case_dir, name, rows[:1] + rows[3:], rows[1:3])
            for name, rows in records_by_table.items()
        ]
        log_table, fact_table, dim_table = tables
        unaffected_files = {
            path
            for stored_table in tables
            for path in list_data_files(stored_table.path)
            if pq.read_metadata(path).num_rows == 2
        }
        if fail_after is not None:
            fault_injector.allow(case_dir, fail_after)
            with pytest.raises(InterruptedError):
                erase_addresses(erasure_df, [log_table, fact_table], dim_table)
            assert {row.client_ip for row in fact_table.read().collect()} <= {
                row[0] for row in dim_table.read().collect()
            }
        fault_injector.allow(case_dir)
        assert erase_addresses(erasure_df, [log_table, fact_table], dim_table) == []
        for stored_table, (name, rows) in zip(tables, records_by_table.items()):
            assert_rows(
                read_rows_on_disk(stored_table),
                values(
                    name, [row for row in rows if row["client_ip"] not in ERASED[:2]]
                ),
            )
            assert not get_file_mtimes(f"{stored_table.path}/_swaps")
        assert unaffected_files <= list_data_files(case_dir)
        return case_dir, tables

    fault_injector = FaultInjector(monkeypatch)
    erasure_df = create_local_df(spark, list(zip(ERASED)), "client_ip string")
    baseline_dir, tables = check_recovery(None)
    num_steps = fault_injector.changes[baseline_dir]
    mtimes_before = get_file_mtimes(baseline_dir)
    erase_addresses(erasure_df, tables[:2], tables[2])
    assert get_file_mtimes(baseline_dir) == mtimes_before
    check_concurrently(check_recovery, range(num_steps))


def test_short_erasure_list_avoids_shuffle_and_sort(spark, tmp_path, monkeypatch):
    def capture_plan_and_write(stored_table, df, load):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(stored_table, df, load)

    rows = [log_row(i, client_ip=ip) for i, ip in enumerate(ADDRESSES)]
    log_table = create_stored_table(spark, tmp_path, "request_logs", rows)
    plans = []
    original_write = KeyedTable._write
    monkeypatch.setattr(KeyedTable, "_write", capture_plan_and_write)
    erasure_df = create_local_df(spark, list(zip(ERASED)), "client_ip string")
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        erase_addresses(
            erasure_df,
            [log_table],
            create_stored_table(spark, tmp_path, "ip_addresses"),
        )
    (plan,) = plans
    assert "Sort" not in plan and "- Exchange" not in plan
    assert [row_id for row_id, *_ in read_rows_on_disk(log_table)] == [1, 2, 3, 4]


def test_long_erasure_list_sorts_remaining_rows_in_small_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("clickloom.jobs.upkeep._SHORT_LIST_BYTES", 0)
    monkeypatch.setattr(keyed, "_ROWS_PER_SORT", 20)
    rows = [log_row(i, client_ip=ip) for i, ip in enumerate(ADDRESSES * 20)]
    log_table = create_stored_table(spark, tmp_path, "request_logs", rows)
    erasure_df = create_local_df(spark, [("gone",)], "client_ip string")
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        erase_addresses(
            erasure_df,
            [log_table],
            create_stored_table(spark, tmp_path, "ip_addresses"),
        )
    ids_by_file = sorted(
        pq.ParquetFile(path).read()["id"].to_pylist()
        for path in list_data_files(log_table.path)
    )
    assert [row_id for ids in ids_by_file for row_id in ids] == [
        row["id"] for row in rows if row["client_ip"] != "gone"
    ]
    assert max(map(len, ids_by_file)) <= 20


@pytest.mark.parametrize("limit", [0, 1_000], ids=["long list", "short list"])
@pytest.mark.parametrize("erased", [ERASED, []], ids=["some", "none"])
def test_erasure_preserves_duplicate_ids_and_rows_without_an_address(
    spark, tmp_path, monkeypatch, limit, erased
):
    monkeypatch.setattr("clickloom.jobs.upkeep._SHORT_LIST_BYTES", limit)
    rows = [
        log_row(i, client_ip=ip, country=None)
        for i, ip in enumerate([*ADDRESSES, None])
    ] * 2
    log_table = create_stored_table(spark, tmp_path, "request_logs", rows, rows[:1])
    dim_table = create_stored_table(spark, tmp_path, "ip_addresses")
    assert (
        erase_addresses(
            create_local_df(spark, list(zip(erased)), "client_ip string"),
            [log_table],
            dim_table,
        )
        == []
    )
    expected = [row for row in rows + rows[:1] if row["client_ip"] not in erased[:2]]
    assert_rows(read_rows_on_disk(log_table), values("request_logs", expected))


@pytest.fixture
def site(spark, tmp_path):
    """Build logs and a warehouse with three days of requests from two addresses, and return a CLI runner for them."""
    for day in range(3):
        requests = [
            request_row(10 * day + i, "/gone", ip=ip, seconds=day * DAY)
            for i, ip in enumerate("ab")
        ]
        objects_df = table(spark, "site_objects", [site_object("web/1.html")])
        outputs = ingest_requests(
            table(spark, "raw_requests", requests), objects_df, f"{tmp_path}/logs"
        )
    Warehouse(spark, f"{tmp_path}/warehouse").load(outputs.request_log.read())
    simulate_restart(tmp_path)
    return lambda command, *dir_names, more=(): main(
        [command, *(f"--{name}={tmp_path}/{name}" for name in dir_names), *more], spark
    )


def test_maintenance_commands_print_paths_to_delete(spark, tmp_path, site, capsys):
    assert site("retain", "logs", "archive", more=["--before", "2025-03-10"]) == 0
    delete(capsys.readouterr().out.splitlines())
    assert_rows(
        spark.read.parquet(f"{tmp_path}/archive/error_logs").select("id"), [(0,), (1,)]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/logs/error_logs").select("id"),
        zip([10, 11, 20, 21]),
    )

    (tmp_path / "list").write_text("a\n\n")
    assert site("erase", "logs", "archive", "warehouse", "list") == 1
    assert_rows(
        RequestOutputs(spark, f"{tmp_path}/logs").request_log.read().select("id"),
        [(11,), (21,)],
    )
    delete(capsys.readouterr().out.splitlines())
    for table_dir in (
        "logs/request_logs",
        "archive/request_logs",
        "warehouse/request_facts",
        "warehouse/ip_addresses",
    ):
        assert_rows(
            spark.read.parquet(f"{tmp_path}/{table_dir}").agg(
                F.collect_set("client_ip")
            ),
            [(["b"],)],
        )
    assert site("compact", "warehouse") == 0
    assert main(["compact", "--warehouse", f"{tmp_path}/mistyped"], spark) == 1
