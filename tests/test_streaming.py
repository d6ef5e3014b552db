"""Tests for streaming services with late data, duplicate deliveries, restarts and replayed batches."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clickloom.cli import main
from clickloom.operators import joins
from clickloom.plans import alerts as alert_queries
from clickloom.session import scoped_settings
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.queues import FolderQueue
from clickloom.sources.site_folder import list_object_tree
from clickloom.streaming import monitors
from clickloom.streaming.alerts import AlertPublisher, AlertSubscriber
from clickloom.streaming.ingest import LogNormalizer, RequestIngest
from clickloom.streaming.scoring import CountryScorer, IncomeScorer
from clickloom.streaming.timing_log import TimingLog
from tests.support import (
    Inbox,
    assert_rows,
    at,
    fact_row,
    log_row,
    message_row,
    request_row,
    site_object,
    table,
    timing_row,
)

DAY = 86_400


@pytest.fixture(autouse=True)
def little_state(spark):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def large_tables(monkeypatch):
    """Treat every table of more than three rows as too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda name: Inbox(spark, tmp_path / name, name)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "service")


def delete_last_commit(root):
    """Delete each checkpoint's latest commit to simulate a crash just after the last batch was written."""
    for commits_dir in Path(root).glob("progress/*/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def read_log_text(root):
    part_files = sorted(
        Path(root, "outputs", "kind=log").glob("part-*"),
        key=lambda path: path.stat().st_mtime,
    )
    return "".join(path.read_bytes().decode() for path in part_files)


@pytest.mark.usefixtures("large_tables")
def test_ingest_writes_each_output_exactly_once_after_failure(
    spark, inbox, root, monkeypatch
):
    def append_or_fail(self, df):
        if self.path.endswith("audit_records"):
            raise OSError("disk full")
        return original_append(self, df)

    original_append = KeyedTable.append
    requests = inbox("raw_requests")
    objects_df = table(
        spark, "site_objects", [site_object(f"web/{i}.html") for i in range(5)]
    )
    service = RequestIngest(spark, root, objects_df)
    denied_request = request_row(1, country="Cuba")
    (query,) = service.start(
        requests.deliver(denied_request), trigger={"processingTime": "0 seconds"}
    )
    query.processAllAvailable()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(KeyedTable, "append", append_or_fail)
        requests.deliver(
            denied_request, request_row(2, "/gone", seconds=-900 * DAY), request_row(3)
        )
        query.awaitTermination(120)
    service.catch_up(requests.stream)
    expected = [
        (1, "web/1.html", 400, 1, 1, 1, 1),
        (2, "gone", 404, 1, 1, 1, 0),
        (3, "web/1.html", 200, 1, 0, 0, 0),
    ]
    assert_rows(service.outputs.row_counts(), expected)

    main(
        [
            "log-alerts",
            "--queue",
            service.outputs.alerts.path,
            "--output",
            f"{root}/subscriber",
        ],
        spark,
    )
    assert read_log_text(f"{root}/subscriber").count("country=cuba") == 1


def test_alerts_are_delivered_unchanged_exactly_once(spark, inbox, root):
    requests = inbox("raw_requests")
    queue = FolderQueue(f"{root}/queue")
    publisher = AlertPublisher(spark, f"{root}/publisher", queue)
    subscriber = AlertSubscriber(spark, root)
    denied_request = request_row(1, '/é "a"\\b', "Iran", seconds=0.25)
    publisher.catch_up(requests.deliver(denied_request, request_row(2)))
    subscriber.catch_up(queue.source(spark))
    delete_last_commit(publisher.root)
    publisher.catch_up(requests.deliver(denied_request, request_row(3, "/", "Cuba")))
    subscriber.catch_up(queue.source(spark))
    assert read_log_text(root).splitlines() == [
        'Forbidden request from country=iran path=/é "a"\\b object_name=é "a"\\b at 2025-03-09T02:00:00.250000+00:00',
        "Forbidden request from country=cuba path=/ object_name=(root) at 2025-03-09T02:00:00+00:00",
    ]


def test_subscriber_logs_every_delivery_and_handles_malformed_payloads(
    spark, inbox, root
):
    queue = inbox("alert_messages")
    subscriber = AlertSubscriber(spark, root)
    # The malformed payloads are synthetic test data.
    multiline_msg = message_row(1, b'{"path": "a\\nb"}')
    invalid_utf8_msg = message_row(2, b"\xff")
    non_object_msg = message_row(3, b"[]")
    subscriber.catch_up(queue.deliver(multiline_msg, non_object_msg))
    delete_last_commit(root)
    subscriber.catch_up(queue.deliver(multiline_msg, invalid_utf8_msg))
    lines = [
        f"Forbidden request from country=? path={path} object_name=? at ?"
        for path in ("a\nb", "a\nb", "?")
    ]
    assert read_log_text(root) == "".join(f"{line}\n" for line in lines)
    assert_rows(subscriber.entries(), zip([1, 1, 2], lines))
    assert_rows(subscriber.rejects(), [non_object_msg.values()])


@pytest.mark.parametrize(
    ("query", "below"),
    [("alert_log_stream", ""), ("denial_alert_chain_stream", "subscriber")],
)
def test_text_log_matches_query_output(
    spark, data_dirs, root, monkeypatch, query, below
):
    monkeypatch.setattr(alert_queries, "new_folder", lambda *_: root)
    result_rows = getattr(alert_queries, query)(
        spark, str(data_dirs["sample"])
    ).collect()
    lines = [line for row in result_rows for line in row.line.split("\n") * row.copies]
    assert lines and sorted(
        read_log_text(f"{root}/{below}").split("\n")[:-1]
    ) == sorted(lines)
    assert_rows(AlertSubscriber(spark, f"{root}/{below}").log(), zip(lines))


def test_late_request_merges_two_visits_across_midnight(spark, inbox, root):
    requests = inbox("raw_requests")
    service = monitors.LiveVisits(spark, root)
    midnight = -7200
    first_batch = [
        request_row(0, seconds=-3 * DAY),
        request_row(1, seconds=midnight - 1700),
        request_row(2, seconds=midnight + 1900),
    ]
    service.catch_up(requests.deliver(*first_batch))
    assert service.read().count() == 3
    service.catch_up(
        requests.deliver(
            request_row(3, seconds=midnight + 100),
            first_batch[1],
            request_row(4, ip=""),
        )
    )
    delete_last_commit(root)
    service.catch_up(requests.stream)
    expected = [
        (at(-3 * DAY), at(-3 * DAY), 1),
        (at(midnight - 1700), at(midnight + 1900), 3),
    ]
    assert_rows(service.read().drop("client_ip"), expected)


def test_late_row_updates_hourly_aggregate(spark, inbox, root):
    logs = inbox("request_logs")
    service = monitors.HourlyStatus(spark, root)
    service.catch_up(logs.deliver(log_row(1), log_row(2, 400 * DAY)))
    delete_last_commit(root)
    service.catch_up(logs.deliver(log_row(3, 3599, is_banned=True)))
    assert_rows(service.read(), [(at(0), 200, 2, 1), (at(400 * DAY), 200, 1, 0)])


def test_denial_windows_deduplicate_messages_across_restarts(spark, inbox, root):
    queue = inbox("alert_messages")
    service = monitors.DenialWindows(spark, root)
    payload = json.dumps({"country": "cuba"}).encode()
    service.catch_up(queue.deliver(message_row(1, payload, 300)))
    service.catch_up(
        queue.deliver(message_row(1, payload, 300), message_row(2, payload, 299))
    )
    assert_rows(
        service.read(),
        [(at(-300), "cuba", 1), (at(0), "cuba", 2), (at(300), "cuba", 1)],
    )


def test_audience_merges_spelling_variants_across_batches(spark, inbox, root):
    requests = inbox("raw_requests")
    service = monitors.LiveAudience(spark, root)
    service.catch_up(requests.deliver(request_row(1, country="perú"), request_row(2)))
    service.catch_up(requests.deliver(request_row(2), request_row(3, country="Peru")))
    assert_rows(
        service.read().filter("report = 'country'").drop("report"),
        [(1, "Peru", 2), (2, "France", 1)],
    )


def test_small_batch_emits_only_updated_audience_groups(
    spark, inbox, root, monkeypatch
):
    requests = inbox("raw_requests")
    service = monitors.LiveAudience(spark, root)
    service.catch_up(
        requests.deliver(*(request_row(i, country=f"land {i:03d}") for i in range(500)))
    )
    batch_sizes = []
    original_refresh = service._refresh
    monkeypatch.setattr(
        service,
        "_refresh",
        lambda batch_df, batch_id: (
            batch_sizes.append(batch_df.count()),
            original_refresh(batch_df, batch_id),
        ),
    )
    service.catch_up(requests.deliver(request_row(500, country="LÄND 499")))
    delete_last_commit(root)
    service.catch_up(requests.stream)
    assert batch_sizes == [len(service.REPORTS)] * 2
    top_countries = [
        (1, "LÄND 499", 2),
        *((i + 2, f"land {i:03d}", 1) for i in range(4)),
    ]
    assert_rows(
        service.read().filter("report = 'country'").drop("report"), top_countries
    )


def test_late_request_rewrites_only_its_date_partition(spark, inbox, root):
    requests = inbox("raw_requests")
    service = monitors.LiveVisits(spark, root)
    service.catch_up(
        requests.deliver(
            *(request_row(i, ip=str(i % 2), seconds=i // 2 * DAY) for i in range(40))
        )
    )
    service.catch_up(requests.deliver(request_row(40, ip="0", seconds=60)))
    assert len(list(Path(root).glob("visits/v000002/part=*"))) == 1
    assert_rows(service.read().groupBy("requests").count(), [(1, 39), (2, 1)])


def test_slow_requests_use_no_state_store_and_prune_lookups_by_id(
    spark, inbox, root, monkeypatch
):
    def spy_pruned_to(*args):
        lookup_row_counts.append(joins.pruned_to(*args).count())
        return joins.pruned_to(*args)

    timings = inbox("request_timings")
    logs = inbox("request_logs")
    service = monitors.SlowRequests(spark, root)
    service.catch_up(
        timings.deliver(timing_row(-1, send=2)),
        logs.deliver(*map(log_row, range(5_000))),
    )
    lookup_row_counts = []
    monkeypatch.setattr(monitors, "pruned_to", spy_pruned_to)
    service.catch_up(timings.deliver(timing_row(7, send=2)), logs.stream)
    assert lookup_row_counts == [1, 0] and not list(Path(root).glob("progress/*/state"))
    assert_rows(
        service.read().select("request_id", "is_logged"), [(-1, False), (7, True)]
    )


def test_ingest_detects_new_site_files_while_running(spark, inbox, root, tmp_path):
    site_dir = tmp_path / "site"
    requests = inbox("raw_requests")
    (site_dir / "_next").mkdir(parents=True)
    service = RequestIngest(spark, root, lambda: list_object_tree(spark, str(site_dir)))
    (query,) = service.start(
        requests.deliver(request_row(1, "/_next/app.js")),
        trigger={"processingTime": "0 seconds"},
    )
    query.processAllAvailable()
    (site_dir / "_next" / "app.js").touch()
    requests.deliver(request_row(2, "/_next/app.js"))
    query.processAllAvailable()
    query.stop()
    assert_rows(
        service.outputs.request_log.read().select("id", "status_code"),
        [(1, 404), (2, 200)],
    )


def test_running_totals_are_idempotent_on_batch_replay(spark, inbox, root):
    timings = inbox("request_timings")
    service = monitors.RunningTimings(spark, root)
    service.catch_up(timings.deliver(timing_row(1, read=0.4)))
    delete_last_commit(root)
    service.catch_up(timings.deliver(timing_row(2, read=None)))
    assert_rows(
        service.read().filter("stage = 'gcs_read_seconds'").drop("stage"),
        [(2, 0.4, 0.2)],
    )


def test_snapshots_are_emitted_every_third_request_across_batches(spark, inbox, root):
    timings = inbox("request_timings")
    service = TimingLog(spark, root, interval=3)
    service.catch_up(timings.deliver(*(timing_row(i, read=i) for i in range(1, 5))))
    delete_last_commit(root)
    service.catch_up(timings.deliver(*(timing_row(i, read=i) for i in range(5, 11))))
    service.close()
    expected = [
        (count, count * (count + 1) / 2, (count + 1) / 2) for count in (3, 6, 9, 10)
    ]
    assert_rows(
        service.read().filter("stage = 'gcs_read_seconds'").drop("label", "stage"),
        expected,
    )


def test_slow_requests_join_timings_and_logs_in_any_arrival_order(spark, inbox, root):
    timings = inbox("request_timings")
    logs = inbox("request_logs")
    service = monitors.SlowRequests(spark, root)
    service.catch_up(
        timings.deliver(timing_row(1, send=2), timing_row(3, send=2)),
        logs.deliver(log_row(2, country=None)),
    )
    delete_last_commit(root)
    service.catch_up(
        timings.deliver(timing_row(2, send=2), timing_row(4)),
        logs.deliver(log_row(1), log_row(4)),
    )
    expected = [(1, True, "France"), (2, True, None), (3, False, None)]
    assert_rows(service.read().select("request_id", "is_logged", "country"), expected)


def test_batch_replay_does_not_duplicate_warehouse_keys(spark, inbox, root):
    logs = inbox("request_logs")
    service = LogNormalizer(spark, root)
    service.catch_up(logs.deliver(log_row(5)))
    delete_last_commit(root)
    service.catch_up(logs.deliver(log_row(4, country="Chad")))
    assert_rows(service.warehouse.addresses.read(), [("10.0.0.1", "France")])
    assert_rows(service.warehouse.facts.read().select("id"), [(4,), (5,)])


def make_training_tables(spark, country, young_income):
    fact_rows = [
        fact_row(age, age=age, income=young_income if age < 30 else "old")
        for age in range(20, 40)
    ]
    addresses_df = table(spark, "ip_addresses", [log_row(0, country=country)])
    return table(spark, "request_facts", fact_rows), addresses_df


def test_restarted_country_scorer_reuses_model_and_scores_exactly_once(
    spark, inbox, root
):
    requests = inbox("raw_requests")
    scorer = CountryScorer(spark, root)
    scorer.fit_once(*make_training_tables(spark, "Iran", "young"))
    scorer.catch_up(requests.deliver(request_row(1)))
    delete_last_commit(root)
    scorer.fit_once(*make_training_tables(spark, "Chad", "young"))
    scorer.catch_up(
        requests.deliver(
            request_row(1), request_row(2, country="CUBA"), request_row(3, ip="new")
        )
    )
    expected = [
        (1, True, "Iran", True),
        (2, True, "Iran", False),
        (3, False, "Iran", False),
    ]
    assert_rows(scorer.scores.read().drop("client_ip", "stated_country"), expected)


@pytest.mark.usefixtures("large_tables")
def test_small_batches_against_large_address_tables(spark, inbox, root):
    logs = inbox("request_logs")
    normalizer = LogNormalizer(spark, root)
    first_batch = [
        log_row(i, client_ip=ip, country=ip) for i, ip in enumerate("abcdee")
    ]
    normalizer.catch_up(logs.deliver(*first_batch))
    normalizer.catch_up(
        logs.deliver(log_row(8, client_ip="b"), log_row(9, client_ip="f", country="f"))
    )
    assert_rows(normalizer.warehouse.addresses.read(), zip("abcdef", "abcdef"))
    scorer = CountryScorer(spark, f"{root}/scorer")
    scorer.fit_once(
        normalizer.warehouse.facts.read(), normalizer.warehouse.addresses.read()
    )
    scorer.catch_up(
        inbox("raw_requests").deliver(request_row(1, ip="d"), request_row(2, ip="new"))
    )
    assert_rows(
        scorer.scores.read().select("is_known", "predicted_country"),
        [(True, "d"), (False, "b")],
    )


def test_restarted_income_scorer_reuses_model_and_scores_exactly_once(
    spark, inbox, root
):
    logs = inbox("request_logs")
    scorer = IncomeScorer(spark, root)
    scorer.fit_once(*make_training_tables(spark, "Iran", "young"))
    scorer.catch_up(logs.deliver(log_row(1, age_group="65+")))
    delete_last_commit(root)
    scorer.fit_once(*make_training_tables(spark, "Iran", "changed"))
    scorer.catch_up(
        logs.deliver(log_row(2, age_group=None, income_group=None, client_ip=None))
    )
    assert_rows(scorer.scores.read(), [(1, "low", "old"), (2, "", "young")])
