"""Tests for the streaming text log of cumulative timings."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from clickloom.cli import main
from clickloom.operators.timings import STAGES
from clickloom.sources import keyed
from clickloom.streaming.timing_log import TimingLog
from tests.stops import FaultInjector, simulate_restart, list_data_files
from tests.support import Inbox, assert_rows, timing_row


@pytest.fixture
def timings(spark, tmp_path):
    return Inbox(spark, tmp_path / "timings", "request_timings")


@pytest.fixture
def root(tmp_path):
    return tmp_path / "service"


def make_timings(first, last):
    """Build timing rows where row i has a read time of i seconds. Higher i means a later finish and a lower ID."""
    return [
        timing_row(-i, 0.5, i, 0.0, 0.25, seconds=i) for i in range(last, first - 1, -1)
    ]


def read_log_lines(root):
    return [
        line
        for path in sorted(list_data_files(root / "log"))
        for line in path.read_text().splitlines()
    ]


def read_log_labels(root):
    return [line.partition(": ")[0] for line in read_log_lines(root)]


def after(*counts):
    return [f"timing summary after {count} requests" for count in counts]


def test_summaries_are_append_only_and_emitted_when_interval_completes(
    spark, timings, root, monkeypatch
):
    monkeypatch.setattr(keyed, "_PARTS_PER_MERGE", 2)
    service = TimingLog(spark, str(root), interval=3)
    lines = []
    for first, last in [(1, 2), (3, 3), (4, 13)]:
        service.catch_up(timings.deliver(*make_timings(first, last)))
        assert read_log_lines(root)[: len(lines)] == lines and read_log_labels(
            root
        ) == after(*range(3, last + 1, 3))
        lines = read_log_lines(root)
    assert len(list_data_files(root / "log")) == 1
    assert json.loads(lines[0].partition(": ")[2]) == {
        "requests": 3,
        "totals": dict(zip(STAGES, [1.5, 6.0, 0.0, 0.75])),
        "averages": dict(zip(STAGES, [0.5, 2.0, 0.0, 0.25])),
    }
    service.close()
    summaries = zip([*after(3, 6, 9, 12), "final timing summary"], [3, 6, 9, 12, 13])
    expected = [
        (label, count, count * (count + 1) / 2, (count + 1) / 2)
        for label, count in summaries
    ]
    assert_rows(
        service.read().filter("stage = 'gcs_read_seconds'").drop("stage"), expected
    )


@pytest.mark.parametrize(
    "allowed",
    [0, 1, 2],
    ids=["before the lines", "before the totals", "before their commit"],
)
def test_mid_batch_failure_does_not_lose_or_duplicate_summaries(
    spark, timings, root, monkeypatch, allowed
):
    fault_injector = FaultInjector(monkeypatch)
    service = TimingLog(spark, str(root), interval=2)
    fault_injector.allow(root, allowed)
    with pytest.raises(StreamingQueryException, match="stopped"):
        service.catch_up(timings.deliver(*make_timings(1, 5)))
    fault_injector.allow(root)
    simulate_restart(root)
    service.catch_up(timings.deliver(*make_timings(6, 6)))
    for _ in range(2):
        service.close()
    assert read_log_labels(root) == [*after(2, 4, 6), "final timing summary"]


def test_clamps_interval_to_one_and_reports_empty_input(spark, tmp_path, timings, root):
    command = [
        "stream-timings",
        f"--timings={tmp_path}/timings",
        f"--output={root}",
        "--interval=-5",
    ]
    timings.deliver()
    main([*command, "--close"], spark)
    assert read_log_lines(root) == ["final timing summary: no requests processed"]
    assert TimingLog(spark, str(root)).read().isEmpty()
    timings.deliver(timing_row(1, read=None), timing_row(2, read=None))
    main(command, spark)
    assert read_log_labels(root)[1:] == after(1, 2)
