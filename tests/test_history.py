"""Tests for the stored country history per IP address with late-arriving rows, replayed batches and interruptions."""

import random
from itertools import groupby

import pytest

from clickloom.cli import main
from clickloom.jobs.history import AddressHistory
from clickloom.operators import ordering, periods
from clickloom.session import create_local_df, scoped_settings
from clickloom.sources import keyed
from tests.stops import (
    FaultInjector,
    simulate_restart,
    get_file_mtimes,
    list_data_files,
)
from tests.support import assert_rows, at, log_row, table

WEEK = 7 * 86_400


def expected_history(rows):
    sorted_rows = sorted(
        (row["client_ip"], row["request_time"], row["id"], row["country"].lower())
        for row in rows
    )
    for address, address_rows in groupby(sorted_rows, lambda row: row[0]):
        runs = [
            (country, [row[1] for row in run])
            for country, run in groupby(address_rows, lambda row: row[3])
        ]
        end_times = [timestamps[0] for _, timestamps in runs[1:]] + [None]
        for period_no, ((country, timestamps), end_time) in enumerate(
            zip(runs, end_times), 1
        ):
            yield address, period_no, country, timestamps[0], end_time, len(timestamps)


def test_out_of_order_batches_match_full_rebuild(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 30)
    rng = random.Random(0)
    countries = ["Peru"] * 6 + ["PERU", "Perú", "Chad"]
    rows = [
        log_row(
            row_id,
            rng.randrange(40) * WEEK / 10,
            client_ip=address,
            country=rng.choice(countries),
        )
        for row_id, address in enumerate(rng.choices("gggaAbc", k=240))
    ]
    rng.shuffle(rows)
    rows[160:] = [
        row | {"request_time": max(row["request_time"], at(2 * WEEK))}
        for row in rows[160:]
    ]
    history = AddressHistory(spark, str(tmp_path))
    for end in (80, 160, 240):
        history.merge(table(spark, "request_logs", rows[max(0, end - 90) : end]))
        assert_rows(history.read(), expected_history(rows[:end]))


def test_late_row_splits_period_after_restart_without_rewriting_older_partitions(
    spark, tmp_path, monkeypatch
):
    observations = [
        (-9 * WEEK, "Mali"),
        (-8 * WEEK, "Peru"),
        (0, "Peru"),
        (20, "Peru"),
        (30, "Chad"),
        (40, ""),
        (50, None),
    ]
    first_batch = [
        log_row(row_id, seconds, country=country)
        for row_id, (seconds, country) in enumerate(observations)
    ]
    injector = FaultInjector(monkeypatch)
    root = tmp_path / "history"
    history = AddressHistory(spark, str(root))
    late_df = table(spark, "request_logs", [log_row(9, 0, country="Cuba")])
    history.merge(table(spark, "request_logs", first_batch))
    oldest_partition_file = min(
        list_data_files(root / "periods"),
        key=lambda path: int(path.parent.name.removeprefix("part=")),
    )
    injector.allow(root, 1)
    with pytest.raises(InterruptedError):
        history.merge(late_df)
    injector.allow(root)
    simulate_restart(root)
    history.merge(late_df)
    expected = [
        ("mali", -9 * WEEK, 1),
        ("peru", -8 * WEEK, 2),
        ("cuba", 0, 1),
        ("peru", 20, 1),
        ("chad", 30, 1),
    ]
    result_df = history.read().select("period_no", "country", "valid_from", "requests")
    assert_rows(
        result_df,
        [
            (period_no, row[0], at(row[1]), row[2])
            for period_no, row in enumerate(expected, 1)
        ],
    )
    assert any(
        path.endswith(str(oldest_partition_file)) for path in result_df.inputFiles()
    )

    mtimes_before = get_file_mtimes(root)
    late_df.write.parquet(f"{tmp_path}/again")
    assert main(["history", f"--log={tmp_path}/again", f"--output={root}"], spark) == 0
    assert get_file_mtimes(root) == mtimes_before


def test_large_batch_merge_is_split_across_tasks(spark, tmp_path, monkeypatch):
    def spy_in_slices(df, order):
        sliced_df = original_in_slices(df, order)
        max_slice_sizes.append(
            max(
                row["count"]
                for row in sliced_df.groupBy(ordering.SLICE).count().collect()
            )
        )
        return sliced_df

    max_slice_sizes = []
    original_in_slices = ordering._in_slices
    monkeypatch.setattr(ordering, "_in_slices", spy_in_slices)
    monkeypatch.setattr("clickloom.session._ROWS_PER_SMALL_TASK", 10)
    rows = [
        log_row(row_id, row_id, country=["Peru", "Chad"][row_id // 7 % 2])
        for row_id in range(240)
    ]
    history = AddressHistory(spark, str(tmp_path))
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        history.merge(table(spark, "request_logs", rows))
    assert_rows(history.read(), expected_history(rows))
    assert max(max_slice_sizes) <= 15


def test_only_skewed_addresses_are_sliced_and_only_late_rows_use_as_of_join(
    spark, tmp_path, monkeypatch
):
    def spy_in_slices(df, order):
        sliced_ips.update(row.client_ip for row in df.select("client_ip").collect())
        return original_in_slices(df, order)

    def spy_as_of_join(df, *args):
        joined_ids.update(row.first_id for row in df.select("first_id").collect())
        return original_as_of_join(df, *args)

    sliced_ips = set()
    joined_ids = set()
    original_in_slices = ordering._in_slices
    original_as_of_join = periods.as_of_join
    monkeypatch.setattr(ordering, "_in_slices", spy_in_slices)
    monkeypatch.setattr(periods, "as_of_join", spy_as_of_join)
    monkeypatch.setattr("clickloom.session._ROWS_PER_SMALL_TASK", 20)
    rows = [
        log_row(
            row_id,
            row_id,
            client_ip=address,
            country=["Peru", "Chad"][row_id // 25 % 2],
        )
        for row_id, address in enumerate("gggggabc" * 10)
    ]
    rows += [
        log_row(80, 10, client_ip="g", country="Cuba"),
        log_row(81, 10, client_ip="a", country="Cuba"),
    ]
    history = AddressHistory(spark, str(tmp_path))
    for batch in (rows[:40], rows[40:]):
        history.merge(table(spark, "request_logs", batch))
    assert_rows(history.read(), expected_history(rows))
    assert sliced_ips == {"g"}
    assert {row_id for row_id in joined_ids if row_id >= 40} == {80, 81}


def test_batch_without_duplicates_computes_aggregates_and_id_ranges_in_one_pass(
    spark, tmp_path, monkeypatch
):
    def spy_arrivals(observations_df):
        input_files.append(observations_df.inputFiles())
        return periods.arrivals(observations_df)

    def spy_not_among(df, keys, *ranges):
        id_ranges.extend(ranges)
        return original_not_among(df, keys, *ranges)

    rows = [log_row(row_id, row_id) for row_id in range(6)]
    input_files = []
    id_ranges = []
    original_not_among = keyed._not_among
    history = AddressHistory(spark, str(tmp_path))
    history.merge(table(spark, "request_logs", rows[:3]))
    monkeypatch.setattr("clickloom.jobs.history.arrivals", spy_arrivals)
    monkeypatch.setattr(keyed, "_not_among", spy_not_among)
    monkeypatch.setattr(
        periods,
        "as_of_join",
        lambda *_: pytest.fail("No period can be split by rows in order."),
    )
    history.merge(table(spark, "request_logs", rows[3:]))
    assert_rows(history.read(), expected_history(rows))
    assert input_files == [[]] and id_ranges == [[[3, 5]]]


def test_next_batch_merges_pending_rows_from_interrupted_batch(
    spark, tmp_path, monkeypatch
):
    rows = [
        log_row(row_id, row_id, country=country)
        for row_id, country in enumerate(["Peru", "Chad", "Peru"])
    ]
    rows[2]["client_ip"] = "10.0.0.2"
    injector = FaultInjector(monkeypatch)
    history = AddressHistory(spark, str(tmp_path))
    history.merge(table(spark, "request_logs", rows[:1]))
    injector.allow(tmp_path, 1)
    with pytest.raises(InterruptedError):
        history.merge(table(spark, "request_logs", rows[1:2]))
    injector.allow(tmp_path)
    history.merge(table(spark, "request_logs", rows[2:]))
    assert_rows(history.read(), expected_history(rows))


def test_later_batch_with_only_new_ids_keeps_duplicates_and_null_timestamps(
    spark, tmp_path
):
    first_batch = [(1, "a", at(10), "Peru"), (2, "a", at(30), "Peru")]
    second_batch = [(3, "a", at(20), "Chad")] * 2 + [
        (4, None, at(0), "Chad"),
        (5, "a", at(0), None),
        (6, "b", None, "Mali"),
    ]
    history = AddressHistory(spark, str(tmp_path))
    for batch in (first_batch, second_batch, []):
        history.merge(
            create_local_df(
                spark,
                batch,
                "id long, client_ip string, request_time timestamp_ntz, country string",
            )
        )
    split_periods = [
        ("a", 1, "peru", at(10), at(20), 1),
        ("a", 2, "chad", at(20), at(30), 2),
        ("a", 3, "peru", at(30), None, 1),
    ]
    assert_rows(history.read(), [*split_periods, ("b", 1, "mali", None, None, 1)])


@pytest.mark.parametrize("task_rows", [1, 100], ids=["sliced", "whole"])
def test_merge_handles_nulls_duplicate_ids_and_empty_batches(
    spark, tmp_path, monkeypatch, task_rows
):
    monkeypatch.setattr("clickloom.session._ROWS_PER_SMALL_TASK", task_rows)
    null_time_fields = {"request_time": None, "country": "Mali"}
    first_batch = [
        log_row(1, **null_time_fields),
        log_row(2, 10),
        log_row(2, 10),
        log_row(3, 30),
        log_row(4, client_ip=None),
    ]
    second_batch = [
        log_row(5, **null_time_fields),
        log_row(3, 30),
        log_row(6, 20, country="Chad"),
        log_row(7, country=None),
    ]
    second_batch.append(log_row(8, 5, country="Mali"))
    schema = "id long, client_ip string, request_time timestamp_ntz, country string"
    history = AddressHistory(spark, str(tmp_path))
    for batch in (first_batch, [], second_batch):
        rows = [
            (row["id"], row["client_ip"], row["request_time"], row["country"])
            for row in batch
        ]
        history.merge(create_local_df(spark, rows, schema))
    timestamped_periods = [
        (2, "france", at(10), at(20), 2),
        (3, "chad", at(20), at(30), 1),
        (4, "france", at(30), None, 1),
    ]
    assert_rows(
        history.read().drop("client_ip"),
        [(1, "mali", None, at(10), 3), *timestamped_periods],
    )
