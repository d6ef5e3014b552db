"""Tests for vacuuming, erasure and compaction in services that restart for every batch."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickloom.cli import main
from clickloom.jobs.history import AddressHistory
from clickloom.jobs.ingest import RequestOutputs
from clickloom.jobs.warehouse import Warehouse
from clickloom.session import create_local_df
from clickloom.sources import files
from clickloom.sources.keyed import is_keyed_table
from clickloom.sources.versioned import (
    Delivery,
    PartitionedTable,
    vacuum_versions,
    get_current_version,
    new_version,
)
from clickloom.streaming.ingest import LogNormalizer, RequestIngest
from clickloom.streaming.live_store import LiveStoreIngest
from clickloom.streaming.monitors import SlowRequests
from clickloom.streaming.scoring import CountryScorer, IncomeScorer
from clickloom.streaming.timing_log import TimingLog
from tests.stops import simulate_restart, get_file_mtimes, list_data_files, delete
from tests.support import arrow_table, assert_rows, at, log_row, table

COLUMNS = "day int, name string"


def commit_version(spark, root):
    with new_version(spark, str(root)) as version_dir:
        files.create_text(spark, f"{version_dir}/result", "")


def read_values_on_disk(root, column):
    """Return a column's distinct values across all data files under root, including stale and uncommitted ones."""
    return {
        value
        for path in list_data_files(root)
        for value in pq.ParquetFile(path).read()[column].to_pylist()
    }


def test_vacuum_lists_previous_run_versions_without_deleting_and_repairs_stale_pointer(
    spark, tmp_path
):
    assert vacuum_versions(spark, str(tmp_path)) == []
    for version in range(1, 8):
        (
            (tmp_path / f"v{version:06d}").mkdir()
            if version in (5, 7)
            else commit_version(spark, tmp_path)
        )
        simulate_restart(tmp_path)
    files.write_hint_file(spark, f"{tmp_path}/_current", "v000004\n")
    unused_paths = vacuum_versions(spark, str(tmp_path))
    assert unused_paths == [f"{tmp_path}/v{version:06d}" for version in (5, 2, 1)]
    delete(unused_paths)
    assert get_current_version(spark, str(tmp_path)) == f"{tmp_path}/v000006"
    assert vacuum_versions(spark, str(tmp_path)) == []


def test_vacuum_lists_replaced_partitions_of_a_partially_live_version(spark, tmp_path):
    target = PartitionedTable(spark, str(tmp_path), COLUMNS, F.col("day"))
    for batch_id, rows in enumerate(
        [[(1, "kept"), (2, "a")], [(2, "b")], [(2, "c")], [(2, "d")]]
    ):
        assert vacuum_versions(spark, str(tmp_path)) == []
        target.replace(
            {"2"}, create_local_df(spark, rows, COLUMNS), Delivery("test", batch_id)
        )
        simulate_restart(tmp_path)
    assert (unused_paths := vacuum_versions(spark, str(tmp_path))) == [
        f"{tmp_path}/v000001/part=2"
    ]
    delete(unused_paths)
    assert_rows(target.read(), [(1, "kept"), (2, "d")])


@pytest.mark.parametrize("is_new_run", [False, True])
def test_erase_purges_rows_from_old_versions_and_aborted_writes(
    spark, tmp_path, is_new_run
):
    target = PartitionedTable(spark, str(tmp_path), COLUMNS, F.col("day"))
    target.replace(
        [],
        create_local_df(spark, [(1, "kept"), (2, "gone")], COLUMNS),
        Delivery("test", 0),
    )
    target.replace(
        ["2"], create_local_df(spark, [(2, "later")], COLUMNS), Delivery("test", 1)
    )
    with pytest.raises(ValueError, match="not being replaced"):
        target.replace(
            [], create_local_df(spark, [(1, "gone")], COLUMNS), Delivery("test", 2)
        )
    if is_new_run:
        simulate_restart(tmp_path)
    keys_to_erase = create_local_df(spark, [("gone",)], "name string")
    unused_paths = target.erase(keys_to_erase)
    assert bool(unused_paths) == is_new_run
    delete(unused_paths)
    assert (
        read_values_on_disk(tmp_path, "name") == {"kept", "later"}
        and target.latest_number("test") == 1
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        target.erase(keys_to_erase) == [] and get_file_mtimes(tmp_path) == mtimes_before
    )


def test_erase_command_purges_ips_from_address_history(spark, tmp_path, capsys):
    # The IP addresses are placeholders.
    rows = [
        log_row(index, index, client_ip=ip, country="Peru")
        for index, ip in enumerate(["gone", "kept"] * 2)
    ]
    RequestOutputs(spark, f"{tmp_path}/logs")
    Warehouse(spark, f"{tmp_path}/warehouse")
    history = AddressHistory(spark, f"{tmp_path}/history")
    history.merge(table(spark, "request_logs", rows[:3]))
    simulate_restart(tmp_path)
    (tmp_path / "list").write_text("gone\n")
    options = [
        f"--{name}={tmp_path}/{name}"
        for name in ("logs", "warehouse", "history", "list")
    ]
    assert main(["erase", *options], spark) == 1
    delete(capsys.readouterr().out.splitlines())
    assert read_values_on_disk(tmp_path / "history", "client_ip") == {"kept"}
    history.merge(table(spark, "request_logs", rows[3:]))
    assert_rows(history.read(), [("kept", 1, "peru", at(1), None, 2)])


def test_every_service_lists_all_of_its_tables(spark, tmp_path):
    service_classes = [
        LogNormalizer,
        SlowRequests,
        CountryScorer,
        IncomeScorer,
        TimingLog,
    ]
    services = [cls(spark, f"{tmp_path}/{cls.__name__}") for cls in service_classes]
    objects = table(spark, "site_objects", [])
    services += [
        cls(spark, f"{tmp_path}/{cls.__name__}", objects)
        for cls in (RequestIngest, LiveStoreIngest)
    ]
    for service in services:
        table_paths = {
            str(path)
            for path in Path(service.root).iterdir()
            if is_keyed_table(spark, str(path))
        }
        assert (
            table_paths
            and {keyed_table.path for keyed_table in service.tables()} == table_paths
        )


def test_service_restarted_per_batch_resumes_after_compaction(spark, tmp_path, capsys):
    def run(batch, *args):
        durations = dict.fromkeys(
            ["header_extract_seconds", "response_send_seconds", "db_insert_seconds"],
            1.0,
        )
        timing = {"request_id": batch, "finished_at": at(batch), **durations}
        pq.write_table(
            arrow_table("request_timings", [timing]),
            tmp_path / "in" / f"{batch}.parquet",
        )
        simulate_restart(tmp_path)
        return main(
            [
                "stream-timings",
                f"--timings={tmp_path}/in",
                f"--output={output}",
                "--interval=1",
                *args,
            ],
            spark,
        )

    output = tmp_path / "out"
    (tmp_path / "in").mkdir()
    assert [run(1), run(2), run(3), run(4, "--compact")] == [0] * 4
    delete(capsys.readouterr().out.splitlines())
    assert (
        len(list_data_files(output / "log")) == 1
        and len(list(output.glob("totals/v*"))) == 3
    )
    assert run(5) == 0
    assert_rows(
        TimingLog(spark, str(output)).read().groupBy("requests").count(),
        [(count, 4) for count in range(1, 6)],
    )
    assert run(6, "--compact", "--every=1 minute") == 1
