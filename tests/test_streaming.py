"""Test streaming jobs with late messages, crashes and restarts."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tests.support import (
    NOON,
    after,
    assert_matches_spec,
    export,
    create_df,
    date_time_fields,
    pages,
    make_payload,
    collect_sorted_rows,
    stored,
    topic,
)
from tillstream.functions.dates import epoch_micros
from tillstream.jobs.store import Report, backfill
from tillstream.operators.offsets import find_offset_gaps, latest_commits
from tillstream.operators.payments import with_exact_amount
from tillstream.schema import MESSAGE_KEY
from tillstream.session import temporary_setting
from tillstream.sources.folder import Folder
from tillstream.sources.formats import STORE_CSV, Parquet
from tillstream.sources.inputs import read_table, split_into_batches
from tillstream.sources.logs import MAX_UNCOMPACTED_BATCHES_KEY
from tillstream.sources.pages import append_page_log, read_pages
from tillstream.sources.tables import AppendTable, PaymentStore
from tillstream.sources.topics import FolderTopic
from tillstream.streaming import monitors, totals
from tillstream.streaming.consumers import ReplayJob, Subscriber
from tillstream.streaming.drill import run_and_fail_after_first_write
from tillstream.streaming.ingest import DeduplicatingIngestJob
from tillstream.streaming.ledger import LedgeredStorageJob, ReplayedStorageJob
from tillstream.streaming.sessions import SessionJob
from tillstream.streaming.storage import (
    ReconciliationJob,
    ConsoleJob,
    EventTimeRateJob,
    StorageJob,
)

DELIVERY_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp_ntz, content string"
)


def run_with_crashes(make_job, source: AppendTable, batches):
    """For each batch, crash a job after its write and recover with a new job; then restart once more."""
    for batch_id, batch_df in enumerate(batches):
        source.append(str(batch_id), batch_df)
        run_and_fail_after_first_write(make_job(), source.stream())
        make_job().drain(source.stream())
    return make_job().drain(source.stream())


def make_out_of_order_batches(spark, data_dir):
    """Split the topic into three batches by arrival time, delaying each message by up to three days."""
    delay_micros = F.pmod(F.xxhash64(*MESSAGE_KEY), F.lit(3 * 86_400_000_000))
    return split_into_batches(
        read_table(spark, str(data_dir), "topic_messages"),
        epoch_micros("arrived_at") + delay_micros,
    )


@pytest.fixture
def feed(spark, folder):
    """Return a function that appends messages to a topic as one batch and runs a job until it catches up."""
    source = FolderTopic(folder / "topic")
    sent_messages = []

    def append_and_drain(job, messages):
        source.append(
            str(len(sent_messages)),
            topic(spark, messages, first_offset=len(sent_messages)),
        )
        sent_messages.extend(messages)
        return job.drain(source.stream())

    return append_and_drain


LIVE_TABLES = {
    "stream_daily_totals": totals.DailyTotalsJob,
    "stream_daily_close": totals.DailyCloseJob,
    "stream_status_windows": totals.StatusWindowsJob,
    "stream_merchant_error_alerts": monitors.MerchantErrorMonitor,
    "stream_resend_flags": monitors.ResendMonitor,
    "stream_retry_match": monitors.RetryMonitor,
    "stream_post_fraud_use": monitors.PostFraudMonitor,
    "stream_card_sessions": SessionJob,
}


def test_store_and_ledger_handle_out_of_order_data_and_crashes(
    spark, folder, rough_dir
):
    store = PaymentStore(folder / "store")
    rate_pages_df = read_table(spark, str(rough_dir), "rate_pages")
    source = FolderTopic(folder / "topic")
    batches = make_out_of_order_batches(spark, rough_dir)
    job = run_with_crashes(
        lambda: LedgeredStorageJob(folder / "job", store, lambda _: rate_pages_df),
        source,
        batches,
    )
    payments_df = with_exact_amount(store.read())
    assert_matches_spec(payments_df, "stream_store_live_rate", rough_dir)

    ledger_df = job.ledger.read()
    ledger_totals = (
        ledger_df.groupBy()
        .sum("message_count", "stored_count", "pending_count", "total_vnd")
        .first()
    )
    assert tuple(ledger_totals) == (
        source.read().count(),
        payments_df.count(),
        job.pending().count(),
        *payments_df.groupBy().sum().first(),
    )
    assert ledger_df.filter(
        "message_count != stored_count + pending_count + rejected_count"
    ).isEmpty()
    assert collect_sorted_rows(job.backlog_alerts(), "batch_id", "message_count") == [
        (batch_id, batch_df.count()) for batch_id, batch_df in enumerate(batches)
    ]


def test_event_time_rates_handle_out_of_order_data_and_crashes(
    spark, folder, rough_dir
):
    rates_df = read_table(spark, str(rough_dir), "usd_vnd_rates")
    batches = make_out_of_order_batches(spark, rough_dir)
    job = run_with_crashes(
        lambda: EventTimeRateJob(folder / "job", lambda: rates_df),
        FolderTopic(folder / "topic"),
        batches,
    )
    result_df = job.priced.read().select(*MESSAGE_KEY, "txn_ts", "rate", "amount_vnd")
    assert_matches_spec(result_df, "stream_event_time_rate", rough_dir)


def test_replay_from_committed_offsets_does_not_redeliver_messages(
    spark, folder, rough_dir
):
    offsets_df = latest_commits(read_table(spark, str(rough_dir), "consumer_commits"))
    source = FolderTopic(folder / "topic")
    job = run_with_crashes(
        lambda: ReplayJob(folder / "job", offsets_df),
        source,
        make_out_of_order_batches(spark, rough_dir),
    )
    assert_matches_spec(job.delivered.read(), "topic_resume_from_commits", rough_dir)
    assert (
        ReplayJob(folder / "next", job.positions())
        .drain(source.stream())
        .delivered.read()
        .isEmpty()
    )


def test_refresh_does_not_double_count_or_rewrite_unaffected_months(
    spark, folder, tmp_path
):
    source = AppendTable(
        folder / "store", Parquet(f"stored_at timestamp_ntz, {STORE_CSV.schema}")
    )
    batches = [
        stored(spark, [{}, {"month": "2"}, {"year": "x"}]),
        stored(spark, [{"month": "01", "stored_at": after(days=90)}]),
    ]
    job = run_with_crashes(
        lambda: totals.StatisticsRefreshJob(folder / "job"), source, batches
    )
    monthly_rows = collect_sorted_rows(
        job.result().filter("level = 'month'"),
        "year",
        "month",
        "txn_count",
        "last_stored_at",
    )
    assert monthly_rows == [
        (None, 1, 1, NOON),
        (2024, 1, 2, after(days=90)),
        (2024, 2, 1, NOON),
    ]
    files = sorted(
        (tmp_path / "job" / "statistics").rglob("part-*"), key=os.path.getmtime
    )
    assert {path.parent.name for path in files[2:]} == {"period=2024", "period=2024-01"}


def test_refresh_matches_full_rebuild_after_backfills_and_appends(spark, folder):
    store = PaymentStore(folder / "store")
    for update_store in (
        lambda: backfill(
            export(spark, [{}, {"year": "2020"}]), store.folder, Decimal(1)
        ),
        lambda: store.append("live", stored(spark, [{}, {"month": "2"}])),
        lambda: backfill(export(spark, [{}, {"day": "x"}]), store.folder, Decimal(2)),
        lambda: None,
    ):
        update_store()
        refreshed_df = (
            totals.StatisticsRefreshJob(folder / "job")
            .refresh(store)
            .result()
            .drop("last_stored_at")
        )
        assert collect_sorted_rows(refreshed_df) == collect_sorted_rows(
            Report(folder / "report").rebuild(store.read())
        )


def test_offsets_are_contiguous_across_published_batches(spark, folder):
    source = FolderTopic(folder / "topic")
    messages_df = topic(spark, [(NOON, b"x")] * 3).coalesce(1)
    for label in "aabc":
        source.publish(label, messages_df)
    source.append("d", topic(spark, [(NOON, b"y")], first_offset=9))
    source.publish("e", messages_df)
    assert collect_sorted_rows(source.read(), *MESSAGE_KEY) == [
        (0, offset) for offset in range(13)
    ]
    assert find_offset_gaps(source.read()).isEmpty()


@pytest.mark.parametrize("kind", ["post-fraud", "sessions", "ingest", "storage"])
def test_paths_accessed_per_batch_do_not_grow_with_history(
    spark, folder, monkeypatch, kind
):
    job = {
        "post-fraud": monitors.PostFraudMonitor(folder),
        "sessions": SessionJob(folder),
        "ingest": DeduplicatingIngestJob(folder, buckets=1),
        "storage": StorageJob(
            folder,
            PaymentStore(folder / "store"),
            lambda time_range: read_pages(folder / "pages", time_range),
        ),
    }[kind]
    original_glob = Folder.glob
    original_load = Parquet.load
    path_counts = []

    def track_paths(paths):
        path_counts[-1] += len(paths) if isinstance(paths, list) else 1
        return paths

    monkeypatch.setattr(
        Folder, "glob", lambda self, pattern: track_paths(original_glob(self, pattern))
    )
    monkeypatch.setattr(
        Parquet,
        "load",
        lambda self, reader, paths: original_load(self, reader, track_paths(paths)),
    )
    with temporary_setting(spark, MAX_UNCOMPACTED_BATCHES_KEY, 1):
        for batch_id in range(6):
            now = after(days=40 * batch_id)
            path_counts.append(0)
            batch_df = topic(
                spark,
                [
                    (now, make_payload(is_fraud=label, **date_time_fields(now)))
                    for label in ("Yes", "No")
                ],
            )
            if kind == "storage":
                append_page_log(
                    folder / "pages",
                    str(batch_id),
                    pages(spark, [(now, "1")], batch_id),
                )
            if kind == "ingest":
                batch_df = create_df(
                    spark, [(batch_id, "a", now, f"User\n{batch_id}")], DELIVERY_SCHEMA
                )
            job.write_batch(batch_df, f"{batch_id}-test")
    assert max(path_counts[4:]) <= max(path_counts[:4])


def test_file_deliveries_are_deduplicated_across_crashes(spark, folder):
    batches = [
        [
            (2, "a", NOON, "User\n1\n1"),
            (1, "a", NOON, "User\n1\n1"),
            (3, "b", NOON, "User\n"),
        ],
        [
            (0, "a", after(days=1), "User\n1\n1"),
            (4, "a", after(days=1), "User\n2"),
            (5, "b", after(days=1), "User\n"),
        ],
    ]
    source = AppendTable(folder / "inbox", Parquet(DELIVERY_SCHEMA))
    delivery_dfs = [create_df(spark, rows, DELIVERY_SCHEMA) for rows in batches]
    job = run_with_crashes(
        lambda: DeduplicatingIngestJob(folder / "job"), source, delivery_dfs
    )
    assert collect_sorted_rows(job.outcomes()) == [
        (0, "duplicate", 1, 0),
        (1, "loaded", None, 2),
        (2, "duplicate", 1, 0),
        (3, "empty", None, 0),
        (4, "loaded", None, 1),
        (5, "empty", None, 0),
    ]


def test_card_is_counted_once_across_restarts(spark, folder):
    batches = [
        topic(
            spark,
            [(NOON, make_payload(user_id=user, merchant_city="")) for user in users],
        )
        for users in ("12", "23")
    ]
    job = run_with_crashes(
        lambda: totals.CityCardsJob(folder / "job"),
        FolderTopic(folder / "topic"),
        batches,
    )
    assert collect_sorted_rows(
        job.result(), "merchant_city", "txn_count", "card_estimate"
    ) == [("", 4, 3)]


def test_each_batch_reloads_rate_pages_and_pending_payments_are_released_once(
    spark, folder, feed
):
    rate_pages = [(after(minutes=-1), None)]
    job = StorageJob(
        folder / "job",
        PaymentStore(folder / "store"),
        lambda _: pages(spark, rate_pages),
    )
    feed(job, [(NOON, make_payload(amount="$1"))]).release()
    assert (job.store.read().count(), job.pending().count()) == (0, 1)

    rate_pages += [
        (after(minutes=1), "10"),
        (after(minutes=2), "20"),
        (after(minutes=3), None),
    ]
    feed(
        job,
        [
            (after(minutes=2), make_payload(amount="$2")),
            (after(minutes=3), make_payload(amount="$3")),
        ],
    )
    job.release()
    job.release()
    assert collect_sorted_rows(job.store.read(), "amount_vnd") == [
        ("10.00",),
        ("40.00",),
    ]
    assert collect_sorted_rows(job.pending(), "amount_usd") == [(3,)]


def test_rate_page_arriving_before_retry_does_not_duplicate_pending_payment(
    spark, folder, monkeypatch
):
    def fail_append(*_):
        raise OSError("made-up failure of the store")

    rate_pages = []
    source = FolderTopic(folder / "topic")
    source.append("0", topic(spark, [(NOON, make_payload(amount="$1"))]))
    job = StorageJob(
        folder / "job",
        PaymentStore(folder / "store"),
        lambda _: pages(spark, rate_pages),
    )
    for step in (lambda: job.drain(source.stream()), job.release):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up failure"
        ):
            patch.setattr(job.store, "append", fail_append)
            step()
        rate_pages[:] = [(after(minutes=-1), "5"), (after(minutes=1), "6")]
        step()
    assert collect_sorted_rows(job.store.read(), "amount_vnd") == [("6.00",)]


def test_two_jobs_can_share_a_store(spark, folder, feed):
    store = PaymentStore(folder / "store")
    for name in ("first", "second"):
        feed(
            StorageJob(folder / name, store, lambda _: pages(spark, [(NOON, "1")])),
            [(NOON, make_payload())],
        )
    assert store.read().count() == 1 + 2


def test_ledger_records_batch_metrics(spark, folder, feed):
    job = ReplayedStorageJob(
        folder / "job",
        PaymentStore(folder / "store"),
        lambda _: pages(spark, [(after(seconds=2), "3")]),
    )
    payload = make_payload(amount="$2", **date_time_fields(NOON))
    feed(
        job,
        [
            (after(seconds=1), payload),
            (after(seconds=2), payload),
            (after(seconds=5), None),
            (after(seconds=6), None),
        ],
    )
    feed(job, [(after(seconds=13), None)])
    assert collect_sorted_rows(job.ledger.read()) == [
        (0, after(seconds=12), 0, 0, 3, 4, 1, 1, 2, 3, 3, 6, 11.0, 2.0),
        (1, after(seconds=18), 0, 4, 4, 1, 0, 0, 1, None, None, 0, 5.0, None),
    ]
    assert collect_sorted_rows(job.backlog_alerts(seconds=6)) == [(0, 4, 11.0)]


def test_floats_are_stored_at_full_precision(spark, folder, feed):
    store = PaymentStore(folder / "store")
    rate_pages_df = pages(spark, [(NOON, "24,500")])
    amounts = ["$1234.56", "6.3753", "0.004f", "$NaN", "Infinity", "1e38", "-1", "n/a"]
    job = StorageJob(folder / "job", store, lambda _: rate_pages_df, floats=True)
    feed(job, [(NOON, make_payload(amount=amount)) for amount in amounts])
    assert collect_sorted_rows(store.read(), "amount_vnd") == [
        ("156194.84375",),
        ("30246722.0",),
        ("98.00000762939453",),
        ("inf",),
        ("inf",),
        ("nan",),
    ]


def test_default_trigger_interval_is_six_seconds(spark, folder, monkeypatch):
    monkeypatch.setattr(DataStreamWriter, "start", lambda writer: None)
    monkeypatch.setattr(
        DataStreamWriter,
        "trigger",
        lambda writer, **kwargs: trigger_calls.append(kwargs) or writer,
    )
    trigger_calls = []
    ReconciliationJob(folder / "job").start(FolderTopic(folder / "topic").stream())
    assert trigger_calls == [{"processingTime": "6 seconds"}]


def test_console_job_requires_rate_and_prints_converted_amounts(
    spark, folder, feed, capsys, caplog
):
    assert (
        ConsoleJob.at_first_rate(
            folder / "job", pages(spark, [(NOON, None), (NOON, "n/a")])
        )
        is None
    )
    assert "not started" in caplog.text
    job = ConsoleJob.at_first_rate(
        folder / "job", pages(spark, [(after(hours=1), "9"), (NOON, "2"), (NOON, "5")])
    )
    feed(job, [(NOON, make_payload())])
    assert "268.18" in capsys.readouterr().out


def test_running_job_processes_new_messages(spark, folder):
    source = FolderTopic(folder / "topic")
    job = ReconciliationJob(folder / "job", Decimal(1))
    query = job.start(source.stream(), seconds=0.2)
    try:
        for offset in range(2):
            source.append(str(offset), topic(spark, [(NOON, make_payload())], offset))
            query.processAllAvailable()
            assert job.stored.read().count() == offset + 1
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("starting", "expected"), [("latest", (1, 2, 2)), ("earliest", (None, 0, 4))]
)
def test_restarted_subscriber_keeps_original_starting_offsets(
    spark, folder, starting, expected
):
    source = FolderTopic(folder / "topic")
    for offset in (0, 2):
        source.append(str(offset), topic(spark, [(NOON, make_payload())] * 2, offset))
        job = Subscriber(folder / "job", source.read(), starting).drain(source.stream())
    assert collect_sorted_rows(
        job.summary(), "start_after", "skipped_count", "read_count"
    ) == [expected]


def test_late_payment_does_not_rewrite_closing_table(folder, feed):
    job = feed(
        totals.DailyCloseJob(folder / "job"),
        [(after(hours=18, microseconds=-1), make_payload())],
    )
    original_files = job.closing.read().inputFiles()
    feed(job, [(after(hours=18), make_payload())])
    assert job.closing.read().inputFiles() == original_files
    assert collect_sorted_rows(
        job.result(), "on_time_count", "late_count", "max_days_late"
    ) == [(1, 1, 1)]


def test_late_message_merges_sessions_across_year_boundary(folder, feed):
    def make_message(minute_offset: int):
        return NOON, make_payload(
            **date_time_fields(after(days=-4.5, minutes=minute_offset))
        )

    job = feed(
        SessionJob(folder / "job"),
        [make_message(-60), make_message(30), make_message(61)],
    )
    assert job.result().count() == 3
    feed(job, [make_message(-30)])
    feed(job, [make_message(0)])
    assert collect_sorted_rows(job.result(), "started_at", "txn_count") == [
        (after(days=-4.5, minutes=-60), 4),
        (after(days=-4.5, minutes=61), 1),
    ]


def test_late_duplicate_updates_previous_offset(folder, feed):
    messages = [
        (NOON, b"x"),
        (after(seconds=120), b"x"),
        (after(seconds=240, microseconds=1), b"x"),
        (NOON, b""),
        (NOON, b""),
    ]
    job = feed(monitors.ResendMonitor(folder / "job"), messages)
    assert collect_sorted_rows(job.result(), "offset_no", "previous_offset_no") == [
        (1, 0)
    ]
    feed(job, [(after(seconds=1), b"x")])
    assert collect_sorted_rows(job.result(), "offset_no", "previous_offset_no") == [
        (1, 5),
        (5, 0),
    ]


def test_retry_is_matched_across_batches(folder, feed):
    failures = [
        (after(microseconds=micros), make_payload(errors="Bad PIN"))
        for micros in (-1, 0, 600_000_000, 600_000_001)
    ]
    job = feed(monitors.RetryMonitor(folder / "job"), failures)
    feed(job, [(after(minutes=10), make_payload())] * 2)
    assert collect_sorted_rows(job.result(), "offset_no", "retry_offset_no") == [
        (0, None),
        (1, 4),
        (2, 4),
        (3, None),
    ]


def test_flagged_payment_is_written_once(spark, folder, feed):
    messages = [
        (arrived_at, make_payload())
        for arrived_at in (NOON, after(days=30), after(days=30, microseconds=1))
    ]
    job = feed(monitors.PostFraudMonitor(folder / "job"), messages)
    feed(job, [(NOON, make_payload(is_fraud="Yes"))])
    feed(
        job,
        [
            (NOON, make_payload(is_fraud="Yes", card="2")),
            (NOON, make_payload(is_fraud="Yes")),
        ],
    )
    findings_df = spark.read.parquet(job.findings.folder.path)
    assert collect_sorted_rows(
        findings_df, "offset_no", "last_fraud_at", "fraud_count"
    ) == [(1, NOON, 2)]


def test_later_successful_payments_clear_merchant_error_alerts(folder, feed):
    job = feed(
        monitors.MerchantErrorMonitor(folder / "job"),
        [(NOON, make_payload(errors="Glitch"))] * 3,
    )
    assert job.result().count() == 4
    feed(job, [(after(minutes=15), make_payload())] * 4)
    assert collect_sorted_rows(job.result()) == [
        ("Corner Shop", after(minutes=-45), 3, 3)
    ]
