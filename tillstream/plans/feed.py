"""Ingestion and data quality queries for the delivered files, the export and the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs import routing
from tillstream.operators import deliveries, messages, offsets, payments, quality
from tillstream.schema import FIELDS, MESSAGE_KEY
from tillstream.sources.inputs import read_table, replay_table, stream_table
from tillstream.sources.scratch import allocate_scratch_folder
from tillstream.sources.topics import FolderTopic
from tillstream.streaming.consumers import ArchiveJob, ReplayJob
from tillstream.streaming.ingest import DeduplicatingIngestJob, PublishJob


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header and per-record field counts before publishing."""
    return deliveries.audit_files(read_table(spark, data_dir, "txn_files"))


def csv_files_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each record of the delivered files as a message, then read the records back from the topic."""
    folder = allocate_scratch_folder(spark)
    topic = FolderTopic(folder / "topic")
    PublishJob(folder / "publisher", topic).drain(
        stream_table(spark, data_dir, "txn_files")
    )
    return messages.parse(topic.read()).select(FIELDS)


def stream_file_ingest_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files in arrival order and return each file's outcome: loaded, skipped as a duplicate, or empty."""
    file_stream = replay_table(
        spark, data_dir, "txn_files", ["received_at", "file_id"], min_batches=2
    )
    return (
        DeduplicatingIngestJob(allocate_scratch_folder(spark))
        .drain(file_stream)
        .outcomes()
    )


def calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date, time and amount of each export record into typed values."""
    return payments.calendar_keys(read_table(spark, data_dir, "card_txns"))


def classify_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route records by status, then read each record's rejection reason back from the outputs."""
    routed = routing.route_by_status(
        read_table(spark, data_dir, "card_txns"), allocate_scratch_folder(spark)
    )
    return routed.read().select("record_id", "status", "amount_usd")


def process_float_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the export's payments using 32-bit floats and report the drift from the exact amounts."""
    return payments.float_drift(read_table(spark, data_dir, "card_txns"))


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export field for nulls, empty strings, padding, cardinality and the most frequent value."""
    return quality.profile_fields(read_table(spark, data_dir, "card_txns"))


def filter_funnel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records remaining after each payment filter rule, per month."""
    return quality.filter_funnel(read_table(spark, data_dir, "card_txns"))


def error_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed transactions by month and individual error reason."""
    return quality.error_reasons(read_table(spark, data_dir, "card_txns"))


def message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message, then read its fields back from the parsed table and the quarantine."""
    table = routing.parse_topic(
        read_table(spark, data_dir, "topic_messages"), allocate_scratch_folder(spark)
    )
    return table.read().select(*MESSAGE_KEY, "readable", *FIELDS)


def dead_letter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed message, with its fields if it was repaired and sent to the retry topic."""
    folder = allocate_scratch_folder(spark)
    topic = read_table(spark, data_dir, "topic_messages")
    dead_letters = routing.recover_dead_letters(
        topic, folder / "letters", FolderTopic(folder / "retry"), "backlog"
    )
    return dead_letters.read().select(*MESSAGE_KEY, "recovered", *FIELDS)


def export_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic against the export, counting matched, missing and surplus records per date."""
    export = read_table(spark, data_dir, "card_txns")
    topic = read_table(spark, data_dir, "topic_messages")
    return routing.reconcile(export, topic, allocate_scratch_folder(spark))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's late-arriving payments by delay threshold (two minutes, an hour, a day and so on)."""
    return quality.arrival_delays(
        payments.accepted(messages.parse(read_table(spark, data_dir, "topic_messages")))
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the topic."""
    return offsets.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


def consumer_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag at its last commit of each day."""
    commits = read_table(spark, data_dir, "consumer_commits")
    return offsets.daily_lag(commits, read_table(spark, data_dir, "topic_messages"))


def topic_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition, offset, arrival time and payload size of every message consumed from the topic."""
    archive = (
        ArchiveJob(allocate_scratch_folder(spark))
        .drain(stream_table(spark, data_dir, "topic_messages"))
        .archive
    )
    return archive.read().select(
        *MESSAGE_KEY, "arrived_at", F.length("payload").alias("payload_bytes")
    )


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic from the earliest offset as a new consumer group and return the messages as text."""
    job = ReplayJob.from_earliest(allocate_scratch_folder(spark)).drain(
        stream_table(spark, data_dir, "topic_messages")
    )
    return job.delivered.read().drop("group_id")


def topic_resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each consumer group from its last committed offsets and return the delivered messages as text."""
    start_offsets = offsets.latest_commits(
        read_table(spark, data_dir, "consumer_commits")
    )
    job = ReplayJob(allocate_scratch_folder(spark), start_offsets).drain(
        stream_table(spark, data_dir, "topic_messages")
    )
    return job.delivered.read()
