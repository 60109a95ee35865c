"""Loading, publishing and maintaining the payment store."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.dates import epoch_micros, timestamp_literal
from tillstream.functions.money import DEFAULT_RATE
from tillstream.jobs.chain import run_chain
from tillstream.jobs.cutover import CutoverJob
from tillstream.jobs.store import (
    CompactStore,
    MonthlyStore,
    Report,
    backfill,
    publish_snapshot,
)
from tillstream.operators import quality
from tillstream.operators.payments import with_exact_amount
from tillstream.operators.skew import get_shuffle_partitions
from tillstream.schema import MESSAGE_KEY
from tillstream.sources.folder import Folder
from tillstream.sources.formats import STORE_CSV, Parquet
from tillstream.sources.inputs import (
    read_table,
    replay_table,
    split_into_batches,
    stream_table,
)
from tillstream.sources.scratch import allocate_scratch_folder
from tillstream.sources.tables import AppendTable, PaymentStore
from tillstream.streaming.totals import StatisticsRefreshJob

FIRST_PUBLICATION = datetime(2020, 1, 1)
RESTATED_QUARTER = (date(2023, 1, 1), date(2023, 3, 31))
CUTOVER_DATE = date(2023, 10, 1)
PROVISIONAL_RATE = Decimal(24000)
_MIN_APPENDS = 32


def _round_trip_csv_store(df: DataFrame, folder: Folder) -> DataFrame:
    store = PaymentStore(folder)
    store.append("history", df)
    return store.read()


def process_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store from the full export at the default rate and read it back."""
    return with_exact_amount(
        backfill(
            read_table(spark, data_dir, "card_txns"), allocate_scratch_folder(spark)
        ).read()
    )


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a snapshot of the store as of the end of 2019, republish from the full store and read it back."""
    folder = allocate_scratch_folder(spark)
    payments = read_table(spark, data_dir, "stored_payments")
    store = PaymentStore(folder / "store")
    in_first_snapshot = F.col("stored_at") < timestamp_literal(FIRST_PUBLICATION)
    store.append("early", payments.filter(in_first_snapshot))
    publish_snapshot(store, folder / "shared")
    store.append("late", payments.filter(~in_first_snapshot))
    return publish_snapshot(store, folder / "shared").read()


def stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up payment count and value by day, month and year from the store's CSV files."""
    folder = allocate_scratch_folder(spark)
    payments = _round_trip_csv_store(
        read_table(spark, data_dir, "stored_payments"), folder / "store"
    )
    return Report(folder / "report").rebuild(payments)


def stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three batches to the store, run a separate refresh after each and return the stored statistics."""
    folder = allocate_scratch_folder(spark)
    payments = read_table(spark, data_dir, "stored_payments")
    table = AppendTable(
        folder / "store", Parquet(f"stored_at timestamp_ntz, {STORE_CSV.schema}")
    )
    for batch_id, batch_df in enumerate(
        split_into_batches(payments, epoch_micros("stored_at"))
    ):
        table.append(str(batch_id), batch_df)
        StatisticsRefreshJob(folder / "refresh").drain(table.stream())
    return StatisticsRefreshJob(folder / "refresh").result()


def files_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline (delivered files, topic, stream, store and snapshot) and return the report."""
    txn_files = stream_table(spark, data_dir, "txn_files")
    return run_chain(
        txn_files,
        lambda time_range: read_table(spark, data_dir, "rate_pages"),
        allocate_scratch_folder(spark),
    )


def store_cutover_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored statistics after a backfill, the October 2023 streaming cutover and a corrected backfill."""
    folder = allocate_scratch_folder(spark)
    txns = read_table(spark, data_dir, "card_txns")
    pages = read_table(spark, data_dir, "rate_pages")
    job = CutoverJob(
        folder / "job",
        PaymentStore(folder / "store"),
        lambda time_range: pages,
        CUTOVER_DATE,
    )
    targets = folder / "shared", folder / "refresh"
    job.backfill(txns, PROVISIONAL_RATE)
    job.publish(*targets)
    job.drain(
        replay_table(spark, data_dir, "topic_messages", ["arrived_at", *MESSAGE_KEY])
    )
    job.publish(*targets)
    job.backfill(txns, DEFAULT_RATE)
    return job.publish(*targets).drop("last_stored_at")


def store_replayed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate batches written to the store by retries."""
    return quality.find_replayed_batches(read_table(spark, data_dir, "stored_payments"))


def stats_net_of_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly payment count and value, both as reported and excluding duplicate batches."""
    return quality.net_of_replays(read_table(spark, data_dir, "stored_payments"))


def store_misread_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches whose amounts are all abnormally low because they were converted at a misparsed rate."""
    return quality.find_misread_appends(read_table(spark, data_dir, "stored_payments"))


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store's CSV files into a typed table and a quarantine table, and return their inventory."""
    folder = allocate_scratch_folder(spark)
    payments = read_table(spark, data_dir, "stored_payments")
    compact_store = CompactStore(folder / "compact")
    compact_store.rebuild(
        _round_trip_csv_store(
            payments.repartition(max(get_shuffle_partitions(payments), _MIN_APPENDS)),
            folder / "store",
        )
    )
    return compact_store.inventory()


def store_restate_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate Q1 2023 at transaction-time rates and return the store's monthly totals."""
    store = MonthlyStore(allocate_scratch_folder(spark))
    store.fill(read_table(spark, data_dir, "card_txns"))
    store.restate(read_table(spark, data_dir, "usd_vnd_rates"), *RESTATED_QUARTER)
    return store.summary()
