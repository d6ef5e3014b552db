"""Tests for sources and sinks: round trips, idempotent writes and recovery from interrupted writes."""

import csv
import os
from dataclasses import replace
from datetime import date
from itertools import islice
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from clickloom import schemas, scratch
from clickloom.cli import main
from clickloom.session import create_local_df
from clickloom.sources import files, keyed, queues, site_folder, versioned
from clickloom.sources.database import DatabaseTable, get_database_url
from clickloom.sources.exports import write_csv
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.versioned import Delivery, PartitionedTable
from tests import awkward
from tests.support import arrow_table, assert_rows, at, message_row, site_object, table

FILES = {
    "0.html": b"",
    "1.html": b"\xff",
    "a b+c%20é.html": b"",
    "d e+f%20é": b"x",
    "sub/2.html": b"y",
    "k=v/3.html": b"",
    "_draft.html": b"d",
    "_next/app.js": b"js",
    ".well-known/deep/a.txt": b"",
    "2.html._COPYING_": b"z",
}


@pytest.fixture
def site(tmp_path):
    root = tmp_path / "my site"
    for name, content in FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return root


def test_object_tree_preserves_names_and_empty_files(spark, site):
    assert_rows(
        site_folder.read_object_tree(spark, f"file:{site}/").drop("read_error"),
        FILES.items(),
    )


def test_page_folder_excludes_subdirectories_and_non_html_files(spark, site):
    names = site_folder.read_page_folder(spark, str(site)).select("object_name")
    assert_rows(
        names, [("0.html",), ("1.html",), ("_draft.html",), ("a b+c%20é.html",)]
    )


@pytest.mark.skipif(
    not os.path.exists("/proc/self/mem"),
    reason="needs a file that not even root can read",
)
def test_unreadable_files_are_flagged_and_non_regular_files_are_skipped(
    spark, tmp_path
):
    (tmp_path / "1.html").write_bytes(b"x")
    (tmp_path / "2.html").symlink_to("/proc/self/mem")
    (tmp_path / "3.html").symlink_to(tmp_path / "3.html")
    (tmp_path / "4.html").symlink_to(tmp_path / "gone")
    os.mkfifo(tmp_path / "5.html")
    assert_rows(
        site_folder.list_object_tree(spark, str(tmp_path)),
        [("1.html", False), ("2.html", True)],
    )
    assert_rows(
        site_folder.read_page_folder(spark, str(tmp_path)),
        [("1.html", b"x", False), ("2.html", b"", True)],
    )


def test_inventory_replaces_listing_without_allowing_path_traversal(
    spark, site, monkeypatch
):
    (site.parent / "outside.html").write_bytes(b"x")
    invalid = [
        "gone.html",
        "sub",
        "sub/",
        "",
        None,
        "./1.html",
        "sub//2.html",
        "1.html\0",
        "../outside.html",
        "/1.html",
    ]
    inventory = spark.createDataFrame(
        [(1, name) for name in [*FILES, *FILES, *invalid]],
        "size int, object_name string",
    )
    monkeypatch.delattr(site_folder, "_walk")
    assert_rows(
        site_folder.read_object_tree(spark, str(site), inventory).drop("read_error"),
        FILES.items(),
    )
    names = site_folder.read_page_folder(spark, str(site), inventory).select(
        "object_name"
    )
    assert_rows(
        names, [("0.html",), ("1.html",), ("_draft.html",), ("a b+c%20é.html",)]
    )
    assert site_folder.list_object_tree(spark, str(site), inventory.limit(0)).isEmpty()


def test_commands_read_only_files_in_the_inventory(spark, site, tmp_path, capsys):
    spark.sql("SELECT 'sub/2.html' AS object_name").write.parquet(f"{tmp_path}/names")
    options = [f"--inventory={tmp_path}/names", f"--output={tmp_path}/result"]
    assert main(["manifest", f"--root={site}", *options], spark) == 0
    assert_rows(
        versioned.read_snapshot(spark, f"{tmp_path}/result").select("object_name"),
        [("sub/2.html",)],
    )
    assert main(["links", f"--objects={site}", *options], spark) == 1
    assert "does not go with --objects" in capsys.readouterr().err


def test_flat_directory_is_listed_in_batches_and_inspected_in_parallel(
    spark, tmp_path, monkeypatch
):
    for index in range(3_000):
        (tmp_path / f"{index}.html").touch()
    monkeypatch.setattr(site_folder, "_NAMES_PER_BATCH", 500)
    listing = site_folder.list_object_tree(spark, str(tmp_path))
    assert listing.count() == 3_000 and len(listing.inputFiles()) == 7

    names = site_folder._list_children(LocalFileSystem(), str(tmp_path))
    assert len(list(islice(names, 10))) == 10
    for path in tmp_path.iterdir():
        path.unlink()
    assert len(list(names)) < 2_000


def test_listing_is_consistent_across_filesystems(site):
    local_fs = LocalFileSystem()
    subtree_fs = SubTreeFileSystem(str(site), LocalFileSystem())
    assert set(site_folder._list_children(subtree_fs, "")) == set(
        site_folder._list_children(local_fs, str(site))
    )


def test_hadoop_s3_scheme_is_converted_for_arrow():
    assert [files.to_arrow_uri(f"{scheme}://a/s3a:b") for scheme in ("s3a", "gs")] == [
        "s3://a/s3a:b",
        "gs://a/s3a:b",
    ]


def test_object_files_round_trip(spark, tmp_path):
    objects = table(
        spark,
        "site_objects",
        [site_object("0.html", b"", False), site_object("1.gz", b"\x00\xff", False)],
    )
    assert site_folder.write_object_files(objects, str(tmp_path / "site")) == 2
    assert_rows(
        site_folder.read_object_tree(spark, str(tmp_path / "site")), objects.collect()
    )


@pytest.fixture
def addresses(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), schemas.IP_ADDRESSES, ("client_ip",)
    ).create()


def test_insert_preserves_existing_rows_and_table_is_queryable_with_sql(
    spark, addresses
):
    assert addresses.read().count() == 0
    for rows in ([("a", "Mali")], [("a", "Peru"), ("", "Chad")]):
        addresses.create().insert_missing(
            create_local_df(spark, rows, "client_ip string, country string")
        )
        addresses.register("stored_addresses")
    assert_rows(
        spark.sql("SELECT * FROM stored_addresses"), [("a", "Mali"), ("", "Chad")]
    )


def test_duplicate_or_empty_load_creates_no_directory(spark, addresses, tmp_path):
    df = create_local_df(spark, [("a", "Mali")], "client_ip string, country string")
    loads = [addresses.insert_missing(batch) for batch in (df.limit(0), df, df)]
    assert loads[0] is loads[2] is None and [
        path.name for path in tmp_path.glob("load=*")
    ] == [f"load={loads[1]}"]


def test_file_count_depends_on_data_not_shuffle_partitions(spark, tmp_path):
    df = (
        spark.range(3_000)
        .withColumn("day", F.expr("DATE '2025-03-01' + int(id % 3)"))
        .repartition(32, "id")
    )
    KeyedTable(
        spark, str(tmp_path), df.select("id").schema, ("id",), "day"
    ).create().append(df)
    assert len(list(tmp_path.glob("load=*/day=*/*.parquet"))) == 3


def test_compacting_writer_lists_once_and_reads_few_directories(
    spark, addresses, monkeypatch
):
    monkeypatch.setattr(keyed, "_PARTS_PER_MERGE", 2)
    writer = keyed.CompactingWriter(addresses)
    monkeypatch.delattr(KeyedTable, "has_loads")
    for keys in ("ab", "bc", "d", "ad", "ae"):
        writer.insert_missing(
            create_local_df(
                spark, list(zip(keys, keys)), "client_ip string, country string"
            )
        )
    assert_rows(addresses.read(), zip("abcde", "abcde"))
    assert len({path.rpartition("/")[0] for path in writer.read().inputFiles()}) == 1


def test_uncommitted_files_from_aborted_write_are_ignored(spark, addresses, tmp_path):
    rows = [{"client_ip": "a", "country": "Mali"}]
    uncommitted = tmp_path / "load=killed" / "_temporary" / "0" / "task_0"
    uncommitted.mkdir(parents=True)
    pq.write_table(arrow_table("ip_addresses", rows), uncommitted / "part-0.parquet")
    addresses.insert_missing(table(spark, "ip_addresses", rows))
    assert_rows(addresses.read(), [("a", "Mali")])


def test_create_rejects_schema_mismatch(addresses):
    with pytest.raises(ValueError, match="holds struct<client_ip"):
        replace(addresses, schema=schemas.ERROR_LOGS).create()


def test_failed_overwrite_preserves_previous_snapshot(spark, tmp_path):
    root = str(tmp_path)
    versioned.write_snapshot(spark.range(1), root)
    with pytest.raises(KeyboardInterrupt), versioned.new_version(
        spark, root
    ) as version_dir:
        spark.range(2).write.parquet(version_dir)
        raise KeyboardInterrupt
    assert versioned.read_snapshot(spark, root).count() == 1
    versioned.write_snapshot(spark.range(3), root)
    assert versioned.read_snapshot(spark, root).count() == 3


def test_upserts_rewrite_only_affected_partitions_and_are_idempotent(spark, tmp_path):
    schema, (monday, tuesday) = "day date, name string, n long", (
        date(2025, 3, 3),
        date(2025, 3, 4),
    )
    target = PartitionedTable(spark, str(tmp_path), schema, F.col("day"))
    batches = [
        (0, [(monday, "a", 1), (tuesday, "a", 1), (tuesday, "b", 1)]),
        (1, [(tuesday, "a", 2)]),
        (0, [(monday, "a", 99)]),
        (2, [(tuesday, "c", 3)]),
    ]
    for batch_id, rows in batches:
        target.upsert(
            create_local_df(spark, rows, schema),
            ["day", "name"],
            Delivery("test", batch_id),
        )
    assert_rows(
        target.read(),
        [(monday, "a", 1), (tuesday, "a", 2), (tuesday, "b", 1), (tuesday, "c", 3)],
    )
    assert target.unused_versions() == [f"{tmp_path}/v000002"]
    with pytest.raises(ValueError, match="not being replaced"):
        target.replace(
            [], create_local_df(spark, [(monday, "z", 1)], schema), Delivery("test", 3)
        )
    target.replace(
        [str(tuesday)], create_local_df(spark, [], schema), Delivery("test", 3)
    )
    assert_rows(target.read(), [(monday, "a", 1)])


def test_csv_round_trips_through_standard_reader(spark, tmp_path):
    df = create_local_df(
        spark, [(' a, "b" \\\n', True), ("", False)], "text string, flag boolean"
    )
    write_csv(df.coalesce(1), str(tmp_path / "out"))
    (part_path,) = (tmp_path / "out").glob("*.csv")
    with part_path.open(newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["text", "flag"],
            [' a, "b" \\\n', "1"],
            ["", "0"],
        ]


def test_database_insert_skips_existing_rows(spark):
    logs = table(spark, "request_logs", awkward.ROWS["request_logs"])
    db_table = DatabaseTable(
        spark, get_database_url(spark), "request_logs", schemas.REQUEST_LOGS
    )
    for batch in (logs.filter("id < -20"), logs):
        db_table.create().insert_missing(batch)
    assert db_table.read().dtypes == logs.dtypes
    assert_rows(db_table.read(), logs.collect())


def test_database_table_supports_string_key(spark):
    df = table(
        spark,
        "ip_addresses",
        [*awkward.ROWS["ip_addresses"], {"client_ip": "", "country": "Côte d'Ivoire"}],
    )
    db_table = DatabaseTable(
        spark,
        get_database_url(spark),
        "ip_addresses",
        schemas.IP_ADDRESSES,
        "client_ip",
    ).create()
    db_table.insert_missing(df.filter("country = 'Peru'"))
    db_table.insert_missing(df)
    assert_rows(db_table.read(), df.collect())


def test_long_string_keys_differing_only_in_suffix_are_distinct(spark):
    rows = [("k" * 4_000 + suffix, "Mali") for suffix in ("a", "A", "a ")]
    db_table = DatabaseTable(
        spark, get_database_url(spark), "long_keys", schemas.IP_ADDRESSES, "client_ip"
    ).create()
    for batch in (rows[:2], rows):
        db_table.insert_missing(
            create_local_df(spark, batch, "client_ip string, country string")
        )
    assert_rows(db_table.read(), rows)


def test_jdbc_read_partitions_are_balanced_for_sparse_keys(spark):
    df = create_local_df(spark, list(zip([-(2**63), *range(98), 2**62])), "id long")
    db_table = DatabaseTable(
        spark, get_database_url(spark), "sparse", df.schema, connections=4
    ).create()
    db_table.insert_missing(df)
    assert_rows(db_table.read(), df.collect())
    assert_rows(
        db_table.read().groupBy(F.spark_partition_id()).count(),
        [(partition, 25) for partition in range(4)],
    )


@pytest.mark.parametrize(
    "is_own", [True, False], ids=["by digest", "created elsewhere"]
)
def test_table_with_string_key_is_read_in_parallel(spark, is_own):
    keys = ["", *(f"it's \\ é {number}' OR '1' = '1" for number in range(399))]
    df = create_local_df(
        spark, [(key, "Mali") for key in keys], "client_ip string, country string"
    )
    url = get_database_url(spark)
    db_table = DatabaseTable(
        spark, url, "ip_addresses", schemas.IP_ADDRESSES, "client_ip", connections=4
    )
    if is_own:
        db_table.create().insert_missing(df)
    else:
        with db_table._connect() as connection:
            columns = "client_ip VARCHAR(64) PRIMARY KEY, country VARCHAR(128)"
            connection.createStatement().execute(
                f"CREATE TABLE ip_addresses ({columns})"
            )
        df.write.jdbc(url, "ip_addresses", "append")
    assert_rows(db_table.read(), df.collect())
    partition_sizes = [
        size
        for _, size in db_table.read().groupBy(F.spark_partition_id()).count().collect()
    ]
    assert partition_sizes == pytest.approx([100] * 4, abs=25 * is_own)


def test_database_write_retries_after_partial_failure(spark, monkeypatch):
    def fail_once_after_partial_write(writer, *args):
        monkeypatch.undo()
        db_table.insert_missing(logs.filter("id < -20"))
        writer.jdbc(*args)

    logs = table(spark, "request_logs", awkward.ROWS["request_logs"])
    db_table = DatabaseTable(
        spark, get_database_url(spark), "request_logs", schemas.REQUEST_LOGS
    ).create()
    monkeypatch.setattr(DataFrameWriter, "jdbc", fail_once_after_partial_write)
    db_table.insert_missing(logs)
    assert_rows(db_table.read(), logs.collect())


def test_messages_round_trip_through_kafka_records(spark):
    sent = queues.to_kafka_records(
        table(spark, "alert_messages", [message_row(2**62, b"\xff")])
    )
    records = sent.selectExpr(
        "*",
        "'t' topic",
        "0 partition",
        "5 offset",
        "TIMESTAMP '2025-03-09 02:00:00Z' timestamp",
    )
    assert_rows(queues.from_kafka_records(records), [(2**62, at(0), b"\xff")])


def test_open_queue_selects_folder_or_kafka_by_uri_scheme():
    assert queues.open_queue("hdfs:///alerts") == queues.FolderQueue("hdfs:///alerts")
    assert queues.open_queue("kafka://a:9092,b:9092/alerts") == queues.KafkaQueue(
        "a:9092,b:9092", "alerts"
    )


def make_stub_session(master, conf_value):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf=SimpleNamespace(get=lambda key, default: conf_value)
    )


def test_cluster_requires_explicit_shared_dir_and_database():
    assert (
        scratch.get_shared_dir(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(make_stub_session("yarn", None))
    with pytest.raises(RuntimeError, match="embedded database"):
        get_database_url(make_stub_session("yarn", None))
