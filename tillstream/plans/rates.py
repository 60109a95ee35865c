"""Exchange rate extraction, history and impact on payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs.master_data import RateHistory
from tillstream.operators import rate_checks, rates
from tillstream.operators.messages import parse
from tillstream.operators.payments import (
    accepted,
    convert_or_mark_pending,
    with_typed_columns,
)
from tillstream.schema import MESSAGE_KEY
from tillstream.sources.inputs import read_table, replay_table, split_into_batches
from tillstream.sources.scratch import materialize, allocate_scratch_folder
from tillstream.sources.tables import PaymentStore
from tillstream.streaming.storage import StorageJob


def _read_topic_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted(parse(read_table(spark, data_dir, "topic_messages")))


def _convert_export_at_book_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = with_typed_columns(
        accepted(read_table(spark, data_dir, "card_txns")), "txn_ts"
    )
    usd_amounts = payments.select("record_id", "txn_ts", "amount_usd")
    return convert_or_mark_pending(
        rates.with_book_rate(usd_amounts, read_table(spark, data_dir, "usd_vnd_rates"))
    )


def rate_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the exchange rate from each fetched page, or the reason it is missing."""
    return rates.extract_rates(read_table(spark, data_dir, "rate_pages"))


def rate_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each accepted export record to the book rate as of its transaction time."""
    payments = _convert_export_at_book_rates(spark, data_dir).withColumn(
        "pending", F.col("state") == "pending"
    )
    return payments.select(
        "record_id", "txn_ts", "valid_from", "rate", "amount_vnd", "pending"
    )


def missing_rate_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted records that have a book rate at their transaction time and can therefore be stored."""
    converted = _convert_export_at_book_rates(spark, data_dir).filter(
        F.col("state") == "converted"
    )
    return converted.select("record_id", "amount_usd", "rate", "amount_vnd")


def pending_rate_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments the storage job deferred because of a missing rate, with their release details if any."""
    folder = allocate_scratch_folder(spark)
    pages = read_table(spark, data_dir, "rate_pages")
    job = StorageJob(
        folder / "job", PaymentStore(folder / "store"), lambda time_range: pages
    )
    job.drain(
        replay_table(spark, data_dir, "topic_messages", ["arrived_at", *MESSAGE_KEY])
    ).release()
    deferred_payments = job.released.read().unionByName(
        job.pending(), allowMissingColumns=True
    )
    return deferred_payments.select(
        *MESSAGE_KEY, "arrived_at", "amount_usd", "released_at", "rate", "amount_vnd"
    )


def rate_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pages in three batches, each spanning the full time range, and return the stored rate intervals."""
    history = RateHistory(allocate_scratch_folder(spark))
    for batch_df in split_into_batches(
        read_table(spark, data_dir, "rate_pages"), F.hash("fetch_id")
    ):
        history.merge(batch_df)
    return history.read()


def rate_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's open, high, low, close and last known rate."""
    return rate_checks.daily_summary(rate_extract(spark, data_dir))


def rate_spike_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fetched rates that deviate sharply from their recent baseline, and the payments converted at them."""
    return rate_checks.find_rate_spikes(
        rate_extract(spark, data_dir), _read_topic_payments(spark, data_dir)
    )


def rate_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rate fetch outages and the payments that arrived during them."""
    history = rate_checks.intervals(
        materialize(rates.deduplicate_fetches(rate_extract(spark, data_dir)))
    )
    return rate_checks.find_rate_outages(history, _read_topic_payments(spark, data_dir))


def rate_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly payment value at the fixed, arrival-time and transaction-time rates."""
    return rate_checks.compare_policies(
        _read_topic_payments(spark, data_dir),
        read_table(spark, data_dir, "usd_vnd_rates"),
    )
