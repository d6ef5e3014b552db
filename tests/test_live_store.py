"""Request ingestion against a changing object store: late changes, timestamp ties, restarts and crash recovery."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clickloom.cli import main
from clickloom.operators import joins, ordering
from clickloom.session import scoped_settings
from clickloom.streaming.live_store import LiveStoreIngest
from tests.stops import (
    FaultInjector,
    simulate_restart,
    list_data_files,
    check_concurrently,
)
from tests.support import (
    Inbox,
    assert_rows,
    change_row,
    request_row,
    site_object,
    table,
)

DAY = 86_400
SEVERITIES = {400: "CRITICAL", 404: "WARNING", 500: "ERROR", 501: "WARNING"}
OBJECTS = [
    site_object("hot"),
    site_object("flaky", read_error=True),
    site_object("a..b"),
    site_object("(root)"),
]


@pytest.fixture(autouse=True)
def little_state(spark):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def make_inboxes(spark, base_dir):
    base_dir.mkdir(exist_ok=True)
    return Inbox(spark, base_dir / "requests", "raw_requests"), Inbox(
        spark, base_dir / "changes", "site_changes"
    )


def brute_force_classify(requests, changes):
    initial_statuses = {
        row["object_name"]: 500 if row["read_error"] else 200 for row in OBJECTS
    }
    for row in {row["id"]: row for row in requests}.values():
        name = row["request_target"].lstrip("/") or "(root)"
        prior_changes = [
            c
            for c in changes
            if c["object_name"] == name and c["changed_at"] <= row["received_at"]
        ]
        latest = max(
            prior_changes, key=lambda c: (c["changed_at"], c["change_id"]), default=None
        )
        status = (
            initial_statuses.get(name, 404)
            if latest is None
            else 404 if latest["content_bytes"] is None else 200
        )
        status = (
            400
            if row["headers"][0]["header_value"] == "Cuba"
            else 404 if ".." in name else status
        )
        yield row["id"], name, (
            status if row["http_method"] == "GET" else 501
        ), latest and latest["change_id"]


def assert_outputs(service, expected):
    """Assert that the request log has the expected rows and the error, audit and alert outputs are consistent with it."""
    expected, outputs = list(expected), service.outputs
    failed = [row[:3] for row in expected if row[2] != 200]
    audit_rows = [
        (request_id, SEVERITIES[status], None if status == 500 else status)
        for request_id, _, status in failed
    ]
    assert_rows(service.read(), expected)
    assert_rows(
        outputs.error_log.read().select("id", "requested_file", "error_code"), failed
    )
    assert_rows(outputs.audit.read().select("id", "severity", "status"), audit_rows)
    assert_rows(
        outputs.alerts.read().select("message_id"),
        [row[:1] for row in failed if row[2] == 400],
    )


@pytest.mark.parametrize("is_large", [False, True], ids=["small", "as if large"])
def test_log_is_independent_of_arrival_order_and_restarts(
    spark, tmp_path, monkeypatch, is_large
):
    def look_back_spy(df, *args):
        sliced_keys.update(row.requested_file for row in df.collect())
        return original_look_back(df, *args)

    sliced_keys = set()
    original_look_back = ordering._look_back_in_slices
    if is_large:
        monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 40)
        monkeypatch.setattr(ordering, "_look_back_in_slices", look_back_spy)
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
    rng = random.Random(is_large)
    names = ["hot"] * 5 + ["flaky", "a..b", "(root)", "new", "HOT"]
    times = [day * DAY + second for day in range(2) for second in range(0, 3_600, 400)]
    requests = [
        request_row(
            i,
            "/" + rng.choice(names).replace("(root)", ""),
            seconds=rng.choice(times),
            **overrides,
        )
        for i, overrides in enumerate(
            [{}] * 270 + [{"country": "Cuba"}, {"method": "POST"}] * 15
        )
    ]
    changes = [
        change_row(i, rng.choice(names), rng.choice([None, b""]), rng.choice(times))
        for i in range(40)
    ]
    arrivals = [
        rng.sample(rows + rows[::4], len(rows + rows[::4]))
        for rows in (requests, changes)
    ]
    inboxes = make_inboxes(spark, tmp_path)
    for batch in range(3):
        service = LiveStoreIngest(
            spark, str(tmp_path / "service"), table(spark, "site_objects", OBJECTS)
        )
        service.catch_up(
            *(inbox.deliver(*rows[batch::3]) for inbox, rows in zip(inboxes, arrivals))
        )
        delivered = (
            [row for i, row in enumerate(rows) if i % 3 <= batch] for rows in arrivals
        )
        assert_outputs(service, brute_force_classify(*delivered))
        if is_large:
            simulate_restart(tmp_path)
    assert sliced_keys == ({"hot"} if is_large else set())


def test_late_changes_correct_running_service_and_rewrite_only_affected_partitions(
    spark, tmp_path
):
    def apply_changes(*new_changes):
        files_before = list_data_files(service.log.path)
        changes.deliver(*new_changes)
        query.processAllAvailable()
        rewritten_days = {
            path.parent.name[-2:]
            for path in files_before - list_data_files(service.log.path)
        }
        log_rows = spark.read.parquet(service.log.path).orderBy("id").collect()
        return [(row.status_code, row.change_id) for row in log_rows], rewritten_days

    requests, changes = make_inboxes(spark, tmp_path)
    service = LiveStoreIngest(
        spark, str(tmp_path / "service"), table(spark, "site_objects", OBJECTS)
    )
    rows = [
        request_row(day, name, seconds=day * DAY)
        for day, name in enumerate(["/new", "/new", "/hot", "/flaky"])
    ]
    (query,) = service.start(
        requests.deliver(*rows), changes.stream, trigger={"processingTime": "0 seconds"}
    )
    try:
        query.processAllAvailable()
        upload = change_row(5, "new", b"x", DAY)
        tied_deletion = change_row(4, "new", None, DAY)
        assert apply_changes(upload) == (
            [(404, None), (200, 5), (200, None), (500, None)],
            {"10"},
        )
        assert (
            apply_changes(
                tied_deletion, upload, change_row(9, "hot", None, 2 * DAY + 1e-6)
            )[1]
            == set()
        )
        deletion = change_row(6, "hot", None)
        repair = change_row(7, "flaky", b"")
        assert apply_changes(deletion, repair) == (
            [(404, None), (200, 5), (404, 6), (200, 7)],
            {"11", "12"},
        )
        errors_df = spark.read.parquet(service.outputs.error_log.path).select(
            "id", "error_code"
        )
        assert_rows(errors_df, [(0, 404), (2, 404)])
        audit_df = service.outputs.audit.read().select(
            "id", "message", "path", "object_name"
        )
        assert_rows(
            audit_df,
            [
                (0, "File not found", "/new", "new"),
                (2, "File not found", "/hot", "hot"),
            ],
        )
    finally:
        query.stop()


def test_crash_at_any_batch_write_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    def check_recovery(allowed_writes):
        requests, changes = make_inboxes(
            spark.newSession(), tmp_path / str(allowed_writes)
        )
        session = requests.stream.sparkSession
        root = tmp_path / str(allowed_writes) / "service"
        session.conf.set("spark.sql.shuffle.partitions", 1)
        service = LiveStoreIngest(
            session, str(root), table(session, "site_objects", OBJECTS)
        )
        service.catch_up(requests.deliver(*rows[:2]), changes.stream)
        injector.allow(root, allowed_writes)
        with pytest.raises(StreamingQueryException, match="stopped"):
            service.catch_up(requests.deliver(*rows), changes.deliver(*deletions))
        injector.allow(root)
        simulate_restart(root)
        service.catch_up(requests.stream, changes.stream)
        assert_outputs(
            service,
            [
                (0, "flaky", 404, 9),
                (1, "hot", 404, 8),
                (2, "hot", 404, 8),
                (3, "hot", 400, 8),
            ],
        )
        assert service.changes.read().count() == 2

    rows = [
        request_row(0, "/flaky"),
        request_row(1, "/hot"),
        request_row(2, "/hot"),
        request_row(3, "/hot", country="Cuba"),
    ]
    injector = FaultInjector(monkeypatch)
    deletions = [change_row(8, "hot", None), change_row(9, "flaky", None)]
    # Crash points: before the correction starts, while correcting the failure outputs, before the log correction commits,
    # before the old log file is deleted, before the new requests are appended, and after two of the four outputs have them.
    check_concurrently(check_recovery, [1, 9, 19, 21, 23, 25])


def test_site_directory_is_snapshotted_as_initial_store_on_first_start(spark, tmp_path):
    names = ["_next/app.js", ".well-known/deep/a.txt", "empty.html"]
    for name in names:
        (tmp_path / "site" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "site" / name).touch()
    requests, _ = make_inboxes(spark, tmp_path)
    options = ("requests", "changes", "site", "output")
    command = [
        "stream-live-store",
        *(f"--{name}={tmp_path / name}" for name in options),
    ]
    requests.deliver(
        *(request_row(i, name) for i, name in enumerate([*names, "_next"]))
    )
    assert main(command, spark) == 0
    Path(tmp_path, "site", "later.html").touch()
    requests.deliver(request_row(4, "later.html"))
    assert main(command, spark) == 0
    log_df = spark.read.parquet(f"{tmp_path}/output/request_logs").select(
        "id", "status_code"
    )
    assert_rows(log_df, enumerate([200, 200, 200, 404, 404]))
