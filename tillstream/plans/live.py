"""Streaming jobs, run against the recorded topic until all messages are consumed."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.dates import epoch_micros, timestamp_literal
from tillstream.functions.money import RATE_TYPE, VND_TYPE
from tillstream.functions.numbers import to_double
from tillstream.jobs.console import open_console
from tillstream.operators.offsets import split_into_backlogs
from tillstream.operators.payments import with_exact_amount
from tillstream.schema import MESSAGE_KEY, MESSAGE_KEY_SCHEMA
from tillstream.sources.formats import create_empty_df
from tillstream.sources.inputs import (
    estimate_batch_count,
    read_table,
    replay_table,
    split_into_batches,
    stream_table,
)
from tillstream.sources.logs import get_time_range
from tillstream.sources.scratch import allocate_scratch_folder
from tillstream.sources.tables import PaymentStore
from tillstream.sources.topics import FolderTopic
from tillstream.streaming import monitors, totals
from tillstream.streaming.consumers import Subscriber
from tillstream.streaming.drill import run_and_fail_after_first_write
from tillstream.streaming.ledger import ReplayedStorageJob
from tillstream.streaming.sessions import (
    DAY_PARTITION_FORMATS,
    MONTH_PARTITION_FORMATS,
    SessionJob,
)
from tillstream.streaming.storage import (
    PAYMENT_SCHEMA,
    ReconciliationJob,
    ConsoleJob,
    EventTimeRateJob,
    StorageJob,
)

SUBSCRIBED_AT = datetime(2024, 1, 22)
CONSOLE_STARTS = [datetime(2023, 10, 1), datetime(2023, 11, 1), datetime(2024, 2, 1)]


def _stream_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages")


def _stream_topic_in_order(
    spark: SparkSession, data_dir: str, min_batches: int = 1
) -> DataFrame:
    """Replay the topic in arrival order, for jobs that process each micro-batch's full time range."""
    return replay_table(
        spark, data_dir, "topic_messages", ["arrived_at", *MESSAGE_KEY], min_batches
    )


def _estimate_batch_span(spark: SparkSession, data_dir: str) -> timedelta:
    """Estimate the time span of one micro-batch when the topic is replayed in arrival order."""
    time_range = get_time_range(
        read_table(spark, data_dir, "topic_messages"), epoch_micros("arrived_at")
    )
    return timedelta(microseconds=len(time_range)) / estimate_batch_count(
        spark, data_dir, "topic_messages"
    )


def _run_monitor(
    spark: SparkSession, data_dir: str, kind: type[monitors.Monitor]
) -> DataFrame:
    monitor = kind(
        allocate_scratch_folder(spark),
        period=max(monitors.HOUR, _estimate_batch_span(spark, data_dir)),
    )
    return monitor.drain(_stream_topic_in_order(spark, data_dir)).result()


def _split_topic_by_arrival(
    spark: SparkSession, data_dir: str, count: int
) -> list[DataFrame]:
    return split_into_batches(
        read_table(spark, data_dir, "topic_messages"), epoch_micros("arrived_at"), count
    )


def _create_storage_job(
    spark: SparkSession, data_dir: str, kind: type[StorageJob] = StorageJob
) -> StorageJob:
    folder = allocate_scratch_folder(spark)
    return kind(
        folder / "job",
        PaymentStore(folder / "store"),
        lambda time_range: read_table(spark, data_dir, "rate_pages"),
    )


def console_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments printed by the console job at the default exchange rate."""
    return (
        ConsoleJob(allocate_scratch_folder(spark))
        .drain(_stream_topic(spark, data_dir))
        .shown.read()
        .drop(*MESSAGE_KEY)
    )


def stream_console_fixed_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the console job's payments at the earliest fetched rate, or no rows if no page contains a rate."""
    job = ConsoleJob.at_first_rate(
        allocate_scratch_folder(spark), read_table(spark, data_dir, "rate_pages")
    )
    return (
        job.drain(_stream_topic(spark, data_dir)).shown.read().drop(*MESSAGE_KEY)
        if job
        else create_empty_df(spark, PAYMENT_SCHEMA)
    )


def stream_console_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of three console job runs in two modes: from the latest or the consumer group's offsets."""
    folder = allocate_scratch_folder(spark)
    pages = read_table(spark, data_dir, "rate_pages")
    topic = FolderTopic(folder / "topic")
    modes = {
        "latest": {"starting": "latest"},
        "group": {"starting": "earliest", "group": "console"},
    }
    schema = f"mode string, {MESSAGE_KEY_SCHEMA}, started_at timestamp_ntz, rate {RATE_TYPE}, amount_vnd {VND_TYPE}"
    outputs = [create_empty_df(spark, schema)]

    backlog, *message_batches = split_into_backlogs(
        read_table(spark, data_dir, "topic_messages"), CONSOLE_STARTS
    )
    topic.append("backlog", backlog)
    for start, messages in zip(CONSOLE_STARTS, message_batches):
        runs = {
            mode: open_console(topic, pages, folder / mode, start, **options)
            for mode, options in modes.items()
        }
        topic.append(f"{start:%F}", messages)
        for mode, (job, source) in ((mode, run) for mode, run in runs.items() if run):
            previous_labels = job.shown.labels()
            run_output = job.shown.read_batch(
                *set(job.drain(source).shown.labels()).difference(previous_labels)
            )
            rate = F.lit(job.rate).cast(RATE_TYPE)
            outputs.append(
                run_output.select(
                    F.lit(mode),
                    *MESSAGE_KEY,
                    timestamp_literal(start),
                    rate,
                    "amount_vnd",
                )
            )
    return reduce(DataFrame.union, outputs)


def stream_fixed_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted messages converted at the default rate, keyed by partition and offset."""
    return (
        ReconciliationJob(allocate_scratch_folder(spark))
        .drain(_stream_topic(spark, data_dir))
        .stored.read()
    )


def stream_store_live_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the storage job, converting each payment at its arrival-time rate, and read back the CSV store."""
    return with_exact_amount(
        _create_storage_job(spark, data_dir)
        .drain(_stream_topic_in_order(spark, data_dir))
        .store.read()
    )


def store_float_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's payments to the legacy CSV store in its 32-bit float format and read it back."""
    folder = allocate_scratch_folder(spark)
    store = PaymentStore(folder / "store")
    store.append("inherited", read_table(spark, data_dir, "stored_payments"))
    job = StorageJob(
        folder / "job",
        store,
        lambda time_range: read_table(spark, data_dir, "rate_pages"),
        floats=True,
    )
    return (
        job.drain(_stream_topic_in_order(spark, data_dir))
        .store.read()
        .withColumn("amount_vnd", to_double("amount_vnd"))
    )


def stream_foreach_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted message's conversion state and the rate looked up in its storage job micro-batch."""
    job = _create_storage_job(spark, data_dir).drain(
        _stream_topic_in_order(spark, data_dir)
    )
    return job.priced.read().select(*MESSAGE_KEY, "state", "rate", "amount_vnd")


def stream_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the storage job on its six-second trigger until it catches up, then read back the CSV store."""
    job = _create_storage_job(spark, data_dir)
    query = job.start(_stream_topic_in_order(spark, data_dir))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return with_exact_amount(job.store.read())


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a job halfway through the topic, resume from its checkpoint and return the stored messages."""
    folder = allocate_scratch_folder(spark)
    topic = FolderTopic(folder / "topic")
    for batch_id, batch_df in enumerate(_split_topic_by_arrival(spark, data_dir, 2)):
        topic.append(str(batch_id), batch_df)
        ReconciliationJob(folder / "job").drain(topic.stream())
    return ReconciliationJob(folder / "job").stored.read()


def stream_store_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-partition reconciliation after a graceful stop and a crash between a write and its commit."""
    folder = allocate_scratch_folder(spark)
    topic = FolderTopic(folder / "topic")
    before_stop, during_stop, during_crash = _split_topic_by_arrival(spark, data_dir, 3)
    topic.append("0", before_stop)
    ReconciliationJob(folder / "job").drain(topic.stream())
    topic.append("1", during_stop)
    run_and_fail_after_first_write(ReconciliationJob(folder / "job"), topic.stream())
    topic.append("2", during_crash)
    ReconciliationJob(folder / "job").drain(topic.stream())
    # The final restart has no new messages and must be a no-op.
    return ReconciliationJob(folder / "job").drain(topic.stream()).accounts()


def stream_start_at_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the messages skipped and consumed per partition by a subscriber that joined on 22 January 2024."""
    backlog = read_table(spark, data_dir, "topic_messages").filter(
        F.col("arrived_at") < timestamp_literal(SUBSCRIBED_AT)
    )
    return (
        Subscriber(allocate_scratch_folder(spark), backlog)
        .drain(_stream_topic(spark, data_dir))
        .summary()
    )


def stream_event_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted message, stored or pending, with the book rate as of its event time."""
    job = EventTimeRateJob(
        allocate_scratch_folder(spark),
        lambda: read_table(spark, data_dir, "usd_vnd_rates"),
    )
    return (
        job.drain(_stream_topic(spark, data_dir))
        .priced.read()
        .select(*MESSAGE_KEY, "txn_ts", "rate", "amount_vnd")
    )


def stream_batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage job's audit log of offsets, counts, rates and wait times per micro-batch."""
    job = _create_storage_job(spark, data_dir, ReplayedStorageJob)
    return job.drain(
        _stream_topic_in_order(spark, data_dir, min_batches=4)
    ).ledger.read()


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into payment count and value per day."""
    return (
        totals.DailyTotalsJob(allocate_scratch_folder(spark))
        .drain(_stream_topic(spark, data_dir))
        .result()
    )


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's totals at its cutoff (06:00 the next day), along with late-arriving payments."""
    return (
        totals.DailyCloseJob(allocate_scratch_folder(spark))
        .drain(_stream_topic(spark, data_dir))
        .result()
    )


def stream_status_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by status in hourly windows."""
    return (
        totals.StatusWindowsJob(allocate_scratch_folder(spark))
        .drain(_stream_topic(spark, data_dir))
        .result()
    )


def stream_approx_city_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cards with payments per city and month."""
    return (
        totals.CityCardsJob(allocate_scratch_folder(spark))
        .drain(_stream_topic(spark, data_dir))
        .result()
    )


def stream_merchant_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-hour sliding windows in which at least half of a merchant's transactions failed."""
    return _run_monitor(spark, data_dir, monitors.MerchantErrorMonitor)


def stream_resend_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that duplicate an earlier payload within two minutes."""
    return _run_monitor(spark, data_dir, monitors.ResendMonitor)


def stream_retry_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed purchase to its successful retry within ten minutes, if any."""
    return _run_monitor(spark, data_dir, monitors.RetryMonitor)


def stream_post_fraud_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments accepted within 30 days after a fraudulent transaction on the same card."""
    return _run_monitor(spark, data_dir, monitors.PostFraudMonitor)


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each card's activity into sessions."""
    # Each replayed micro-batch contains nearly all cards and may span many days.
    partition_formats = (
        MONTH_PARTITION_FORMATS
        if _estimate_batch_span(spark, data_dir) > timedelta(days=7)
        else DAY_PARTITION_FORMATS
    )
    job = SessionJob(
        allocate_scratch_folder(spark), periods=partition_formats, buckets=1
    )
    return job.drain(_stream_topic_in_order(spark, data_dir)).result()
