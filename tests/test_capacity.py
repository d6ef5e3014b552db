"""Tests for cache sizing and peak concurrency, checked against an LRU simulation and hand-computed cases."""

import random
from itertools import count

import pytest

from clickloom.operators.caching import compute_hit_curve, compute_reuse_distances
from clickloom.operators.concurrency import compute_hourly_peaks
from clickloom.session import create_local_df, scoped_settings
from tests.support import assert_rows, at, table, timing_row

HOUR = 3_600


def replayed(reads):
    """Replay (id, file, size) reads through an LRU stack and yield (id, size, reuse distance) for each."""
    stack = []
    for read_id, file, size in sorted(reads):
        depth = stack.index((file, size)) if (file, size) in stack else None
        yield read_id, size, (
            None if depth is None else sum(size for _, size in stack[: depth + 1])
        )
        stack.insert(0, (file, size) if depth is None else stack.pop(depth))


def expected_hit_curve(distances):
    working_set_bytes = sum(size for _, size, distance in distances if distance is None)
    for capacity in (2**exponent for exponent in count(10)):
        hits = [
            size
            for _, size, distance in distances
            if distance is not None and distance <= capacity
        ]
        yield capacity, len(distances), len(hits), len(hits) / len(distances), sum(hits)
        if capacity >= working_set_bytes:
            return


@pytest.mark.parametrize("slices", [1, 7, 40])
def test_reuse_distances_match_lru_simulation_for_any_slice_count(spark, slices):
    rng = random.Random(slices)
    sizes = [rng.choice([0, 1, 700, 2**33 + file]) for file in range(150)]
    files = [rng.choice([0, rng.randrange(10), rng.randrange(150)]) for _ in range(900)]
    reads = [
        (read_id, file, sizes[file])
        for read_id, file in zip(rng.sample(range(-(10**12), 10**12), 900), files)
    ]
    assert_rows(
        compute_reuse_distances(
            create_local_df(spark, reads, "id long, file long, size long"), slices
        ),
        replayed(reads),
    )


@pytest.mark.parametrize(
    "sizes", [(0, 0), (1_000, 24), (1_000, 25), (4_096, 4_096)], ids=str
)
def test_hit_curve_counts_hits_at_exact_capacity_and_ends_when_working_set_fits(
    spark, sizes
):
    distances = list(
        replayed(
            (read_id, file, sizes[file]) for read_id, file in enumerate([0, 1, 0, 0])
        )
    )
    assert_rows(
        compute_hit_curve(
            create_local_df(spark, distances, "id long, size long, distance long")
        ),
        expected_hit_curve(distances),
    )


@pytest.mark.query("cache_hit_curve")
def test_cache_hit_curve(result, sample):
    sizes = {
        row["object_name"]: len(row["content_bytes"]) for row in sample["site_objects"]
    }
    served = [
        (row["id"], row["requested_file"])
        for row in sample["request_logs"]
        if row["status_code"] == 200
    ]
    assert_rows(
        result.rows,
        expected_hit_curve(
            list(
                replayed((*read, sizes[read[1]]) for read in served if read[1] in sizes)
            )
        ),
    )


@pytest.mark.query("cache_hit_curve", data="empty")
def test_hit_curve_is_empty_without_reads(result):
    assert result.rows == []


def test_hourly_peaks_count_spans_in_every_overlapping_hour_with_exclusive_end(spark):
    def make_span(request_id, start, end, db_seconds=0.0):
        return timing_row(
            request_id, end - start - db_seconds, None, 0.0, db_seconds, seconds=end
        )

    adjacent = [make_span(1, 10, 20, 4), make_span(2, 20, 30, 10), make_span(3, 25, 25)]
    identical = [make_span(4, 100, 101.5, 1), make_span(5, 100, 101.5, 1)]
    ending_on_the_hour = make_span(6, HOUR - 2, HOUR, 1)
    rounded_to_zero = timing_row(7, 4e-7, 4e-7, 4e-7, 4e-7, seconds=HOUR + 5)
    across_hours = [
        make_span(8, 3 * HOUR - 1, 5 * HOUR + 60, 2 * HOUR),
        make_span(9, 3 * HOUR + 7, 3 * HOUR + 8),
    ]
    rows = [*adjacent, *identical, ending_on_the_hour, rounded_to_zero, *across_hours]
    expected = [
        (at(0), 5, 2, at(100), 2, 23.5),
        (at(HOUR), 2, 0, at(HOUR), 0, 0.0),
        (at(3 * HOUR), 1, 2, at(3 * HOUR + 7), 1, 3_600.0),
        (at(5 * HOUR), 1, 1, at(5 * HOUR), 1, 60.0),
    ]
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows(
            compute_hourly_peaks(table(spark, "request_timings", rows)), expected
        )


def test_hourly_peaks_handle_spans_exceeding_timestamp_range(spark):
    rows = [
        timing_row(1, 1e300, 1e300, 1e300, 1e300, seconds=1),
        timing_row(2, 0.0, None, 0.0, 0.0, seconds=-(10**6) * HOUR),
    ]
    expected = [
        (at(0), 1, 1, at(0), 1, 1.0),
        (at(-(10**6) * HOUR), 1, 1, at(-(10**6) * HOUR), 1, 3_600.0),
    ]
    assert_rows(compute_hourly_peaks(table(spark, "request_timings", rows)), expected)
