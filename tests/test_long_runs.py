"""Mechanisms that keep a service fast over many batches: compact deduplication state, compaction and version retention."""

import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.cli import main
from clickloom.jobs.ingest import ingest_requests
from clickloom.scratch import materialize, short_lived
from clickloom.session import create_local_df, run_concurrently, scoped_settings
from clickloom.sources import files, keyed, versioned
from clickloom.sources.keyed import KeyedTable, CompactingWriter
from clickloom.sources.queues import FolderQueue
from clickloom.sources.tables import stream_files
from clickloom.sources.versioned import RETAINED_VERSIONS, Delivery, PartitionedTable
from clickloom.streaming.alerts import AlertSubscriber
from clickloom.streaming.ingest import RequestIngest
from clickloom.streaming.monitors import HourlyStatus
from clickloom.streaming.repeats import (
    BLOCK_BITS_SETTING,
    deduplicate_stream,
    stream_keyed_table,
)
from clickloom.streaming.runner import AVAILABLE_NOW, start
from tests.stops import simulate_restart, list_data_files
from tests.support import (
    Inbox,
    assert_rows,
    at,
    log_row,
    message_row,
    request_row,
    table,
)


@pytest.fixture(autouse=True)
def little_state(spark):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def drain_stream(stream, base_dir):
    """Process all available input and return the cumulative output and the number of state store rows."""
    writer = stream.writeStream.format("parquet").option("path", f"{base_dir}/passed")
    query = start(stream.sparkSession, writer, f"{base_dir}/progress", AVAILABLE_NOW)
    query.awaitTermination()
    return (
        stream.sparkSession.read.parquet(f"{base_dir}/passed"),
        query.lastProgress.stateOperators[0].numRowsTotal,
    )


def test_deduplicating_100k_ids_uses_few_state_rows(spark, tmp_path):
    for first_id, step in [(0, 2), (-1, 1)]:
        ids = spark.range(first_id, 100_000, step)
        ids.union(spark.range(30_000).select(F.lit(7).cast("long"))).write.parquet(
            f"{tmp_path}/ids", mode="append"
        )
        output, state_rows = drain_stream(
            deduplicate_stream(
                stream_files(spark, f"{tmp_path}/ids", ids.schema), "id"
            ),
            tmp_path,
        )
    assert_rows(output.agg(F.count("*"), F.count_distinct("id")), [(100_001, 100_001)])
    assert state_rows == 8


def test_large_payloads_reach_python_in_small_batches(spark, tmp_path):
    def measure_batch_sizes(_, batches, state):
        for pdf in batches:
            yield pdf[["block"]].head(1).assign(size=pdf["rows"].map(len).sum())

    payloads_df = spark.range(40).selectExpr(
        "0L AS block", "binary(repeat(string(id % 10), 500000)) AS rows"
    )
    payloads_df.write.parquet(f"{tmp_path}/parcels")
    blocks = stream_files(spark, f"{tmp_path}/parcels", payloads_df.schema).groupBy(
        "block"
    )
    sizes_df = blocks.applyInPandasWithState(
        measure_batch_sizes,
        "block long, size long",
        "seen binary",
        "append",
        "NoTimeout",
    )
    sizes = [row.size for row in drain_stream(sizes_df, tmp_path)[0].collect()]
    assert sum(sizes) == 20_000_000 and max(sizes) <= 3_000_000


@pytest.mark.parametrize("block_bits", [14, 0])
def test_deduplicates_sparse_ids_and_preserves_edge_case_values(
    spark, tmp_path, block_bits
):
    rng = random.Random(0)
    queue = Inbox(spark, tmp_path / "queue", "alert_messages")
    ids = [
        -(2**63),
        2**63 - 1,
        -1,
        0,
        16_383,
        16_384,
        *(rng.getrandbits(63) for _ in range(50)),
    ]
    rows = [
        message_row(message_id, rng.randbytes(message_id % 3), 0.000001)
        for message_id in ids
    ]
    rows[0]["published_at"], rows[1]["published_at"], rows[2]["published_at"] = (
        datetime.min,
        datetime.max,
        None,
    )
    with scoped_settings(spark, {BLOCK_BITS_SETTING: block_bits}):
        for batch in (rows[::2] * 2, rows):
            output, _ = drain_stream(
                deduplicate_stream(queue.deliver(*batch), "message_id"), tmp_path
            )
    assert_rows(
        [row.values() for row in output.toArrow().to_pylist()],
        [row.values() for row in rows],
    )


def test_restart_after_200_batches_reads_few_directories(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), spark.range(0).schema, ("id",)
    ).create()
    writer = CompactingWriter(keyed_table)
    for batch in range(200):
        writer.append(spark.range(batch, batch + 1, numPartitions=1))
    assert len(list(tmp_path.glob("load=*"))) == len(list_data_files(tmp_path)) == 4
    simulate_restart(tmp_path)
    CompactingWriter(keyed_table).insert_missing(spark.range(150, 210))
    assert_rows(spark.read.parquet(str(tmp_path)).select("id"), zip(range(210)))


def test_compaction_skips_large_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "_PARTS_PER_MERGE", 2)
    monkeypatch.setattr(keyed, "FILE_BYTES", 10_000)
    writer = CompactingWriter(
        KeyedTable(spark, str(tmp_path), spark.range(0).schema, ("id",)).create()
    )
    writer.append(spark.range(5_000, numPartitions=1))
    large_files = list_data_files(tmp_path)
    for i in range(-3, 0):
        writer.append(spark.range(i, i + 1, numPartitions=1))
    assert (
        large_files < list_data_files(tmp_path)
        and len(list_data_files(tmp_path)) == 2
        and writer.read().count() == 5_003
    )


def test_ingest_compacts_all_outputs_and_subscriber_logs_each_alert_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "_PARTS_PER_MERGE", 2)
    requests = Inbox(spark, tmp_path / "requests", "raw_requests")
    root = f"{tmp_path}/service"
    service = RequestIngest(spark, root, table(spark, "site_objects", []))
    queue = FolderQueue(service.outputs.alerts.path)
    subscriber = AlertSubscriber(spark, f"{tmp_path}/subscriber")
    # The first alert is consumed before compaction, and the second only after it.
    for i in range(2):
        service.catch_up(requests.deliver(request_row(i, country="Cuba")))
        subscriber.catch_up(queue.source(spark))
    table_names = ("request_logs", "error_logs", "audit_records", "alert_messages")
    assert [len(list(Path(root, name).glob("load=*"))) for name in table_names] == [
        1,
        1,
        1,
        1,
    ]
    assert_rows(
        service.outputs.row_counts(),
        [(i, "web/1.html", 400, 1, 1, 1, 1) for i in (0, 1)],
    )
    assert_rows(subscriber.entries().select("message_id"), [(0,), (1,)])


def test_cli_compacts_outputs_of_previous_runs(spark, tmp_path, capsys):
    for i in range(2):
        denied_df = table(spark, "raw_requests", [request_row(i, country="Cuba")])
        outputs = ingest_requests(
            denied_df, table(spark, "site_objects", []), str(tmp_path)
        )
    simulate_restart(tmp_path)
    assert main(["compact", "--logs", str(tmp_path)], spark) == 0
    replaced_paths = capsys.readouterr().out.splitlines()
    assert len(replaced_paths) == 8 and all(
        Path(path).exists() for path in replaced_paths
    )
    assert [len(output_table.file_sizes()) for output_table in outputs.tables] == [
        1,
        1,
        1,
        1,
    ]
    assert_rows(
        outputs.row_counts(), [(i, "web/1.html", 400, 1, 1, 1, 1) for i in (0, 1)]
    )
    assert_rows(
        FolderQueue(outputs.alerts.path).read(spark).select("message_id"), [(0,), (1,)]
    )


def test_table_stream_counts_compacted_rows_once(spark, tmp_path):
    log = KeyedTable(spark, f"{tmp_path}/log", schemas.REQUEST_LOGS, ("id",)).create()
    service = HourlyStatus(spark, f"{tmp_path}/service")
    for i in range(2):
        log.append(table(spark, "request_logs", [log_row(i)]))
        log.merge_small_files()
        service.catch_up(stream_keyed_table(spark, log.path, log.schema, "id"))
    assert_rows(service.read(), [(at(0), 200, 2, 0)])


def commit_version(spark, root):
    with versioned.new_version(spark, str(root)) as version_dir:
        return version_dir


def test_1000_versions_need_no_directory_listing_and_old_versions_expire(
    spark, tmp_path, monkeypatch
):
    commit_version(spark, tmp_path)
    simulate_restart(tmp_path)
    monkeypatch.delattr(files, "child_names")
    for _ in range(999):
        commit_version(spark, tmp_path)
    assert versioned.get_current_version(spark, str(tmp_path)) == f"{tmp_path}/v001000"
    assert sorted(path.name for path in tmp_path.glob("v*")) == [
        "v000001",
        "v000998",
        "v000999",
        "v001000",
    ]


@pytest.mark.parametrize(
    "pointer",
    ["v000001\n", "", "v00000", "v000077\n"],
    ids=["stale", "empty", "cut", "wrong"],
)
def test_current_version_resolves_despite_stale_or_corrupt_pointer(
    spark, tmp_path, pointer
):
    latest = [commit_version(spark, tmp_path) for _ in range(3)][-1]
    (tmp_path / "v000004").mkdir()
    (tmp_path / "_current").write_text(pointer)
    assert versioned.get_current_version(spark, str(tmp_path)) == latest
    assert commit_version(spark, tmp_path) == f"{tmp_path}/v000005"


def test_superseded_partitions_expire_and_unchanged_partitions_are_retained(
    spark, tmp_path
):
    schema = "day int, name string, n long"
    partitioned_table = PartitionedTable(spark, str(tmp_path), schema, F.col("day"))
    for batch in range(7):
        rows = [(0, "busy", batch)] + [(1, "quiet", 0)] * (batch == 0)
        partitioned_table.upsert(
            create_local_df(spark, rows, schema),
            ["day", "name"],
            Delivery("test", batch),
        )
    assert_rows(partitioned_table.read(), [(0, "busy", 6), (1, "quiet", 0)])
    assert (
        len(list(tmp_path.glob("v*/part=0")))
        == RETAINED_VERSIONS
        == len(list(tmp_path.glob("v*"))) - 1
    )


def test_context_exit_deletes_only_its_own_scratch_directories(spark):
    def get_scratch_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    outer_df = materialize(spark.range(3), "test")
    with short_lived():
        scoped_dfs = [
            materialize(outer_df, "test"),
            *run_concurrently(spark, lambda: materialize(outer_df, "test")),
        ]
        scratch_dirs = list(map(get_scratch_dir, [outer_df, *scoped_dfs]))
    assert [path.exists() for path in scratch_dirs] == [True, False, False]
