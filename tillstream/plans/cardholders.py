"""Queries on cardholders and their spending."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import cardholders, sketches
from tillstream.sources.formats import Parquet
from tillstream.sources.inputs import read_table
from tillstream.sources.scratch import allocate_scratch_folder
from tillstream.sources.tables import SnapshotTable


def card_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's monthly purchases, refunds and running net spend."""
    return cardholders.monthly_statements(read_table(spark, data_dir, "card_txns"))


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly user retention by first-payment cohort."""
    return cardholders.cohort_retention(read_table(spark, data_dir, "card_txns"))


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring monthly charges by card, merchant and amount."""
    return cardholders.recurring_charges(read_table(spark, data_dir, "card_txns"))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the purchase it reverses."""
    return cardholders.match_refunds(read_table(spark, data_dir, "card_txns"))


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active cards per day, month and year from stored daily sketches."""
    sketch_table = SnapshotTable(
        allocate_scratch_folder(spark),
        Parquet("txn_date date, txn_count bigint, cards binary"),
    )
    sketch_table.replace(
        sketches.daily_card_sketches(read_table(spark, data_dir, "card_txns"))
    )
    return sketches.active_cards(sketch_table.read())
