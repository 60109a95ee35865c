"""Dashboard tables: payments aggregated by period, merchant and city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs.master_data import OutletDirectory
from tillstream.operators import merchants, sketches, statistics
from tillstream.operators.payments import filter_parseable, process
from tillstream.operators.skew import get_shuffle_partitions
from tillstream.sources.inputs import read_table, split_into_batches
from tillstream.sources.scratch import allocate_scratch_folder


def _read_stored_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_parseable(read_table(spark, data_dir, "stored_payments"), "vnd")


def stats_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count and VND value of successful in-person payments in the export."""
    return statistics.aggregate_daily(
        process(read_table(spark, data_dir, "card_txns")).withColumnRenamed(
            "amount_vnd", "vnd"
        )
    )


def stats_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored payments by month, with month-over-month and year-over-year comparisons."""
    return statistics.aggregate_monthly(_read_stored_payments(spark, data_dir))


def stats_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored payments by year, with the mean payment, merchant count, trading days and peak day."""
    return statistics.aggregate_yearly(_read_stored_payments(spark, data_dir))


def daily_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored payments for every calendar day, with month-to-date, year-to-date and seven-day totals."""
    return statistics.running_totals(_read_stored_payments(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored payments by weekday and hour."""
    return statistics.weekday_hour_profile(_read_stored_payments(spark, data_dir))


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each month's stored payment amounts."""
    return sketches.payment_quantiles(_read_stored_payments(spark, data_dir))


def merchant_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each merchant's payments by day, month and year for dashboard drill-down."""
    return merchants.period_totals(_read_stored_payments(spark, data_dir))


def top_merchants_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten merchants by payment value, with their rank in the previous month."""
    return merchants.top_by_month(_read_stored_payments(spark, data_dir))


def city_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's share of monthly payments after normalising city names."""
    return merchants.city_shares(_read_stored_payments(spark, data_dir))


def merchant_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all merchants by payment value, with cumulative shares."""
    return merchants.concentration(_read_stored_payments(spark, data_dir))


def merchant_payment_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and 95th percentile of each merchant's payment amounts."""
    return merchants.payment_percentiles(_read_stored_payments(spark, data_dir))


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find heavy hitters: merchants with at least 0.5% of a year's transactions."""
    return sketches.heavy_merchants(read_table(spark, data_dir, "card_txns"))


def merchant_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a merchant's failures spiked above its recent baseline."""
    return merchants.error_spikes(read_table(spark, data_dir, "card_txns"))


def merchant_directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the outlet directory in three batches and read it back."""
    txns = read_table(spark, data_dir, "card_txns")
    directory = OutletDirectory(
        allocate_scratch_folder(spark), buckets=get_shuffle_partitions(txns)
    )
    for batch_id, batch_df in enumerate(split_into_batches(txns, F.col("record_id"))):
        directory.apply(f"load-{batch_id}", batch_df)
    return directory.read()


def merchant_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each merchant name variant in the export to its canonical name for reporting."""
    return merchants.resolve_names(read_table(spark, data_dir, "card_txns"))
