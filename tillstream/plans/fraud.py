"""Fraud detection and anomaly checks on the transaction export."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.review import prepare_review_txns, rule_quality, write_review_queue
from tillstream.operators import fraud_signals, graphs, outliers
from tillstream.sources.inputs import read_table
from tillstream.sources.scratch import allocate_scratch_folder


def fraud_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud counts, rates and USD amounts by channel, merchant category and state, with all subtotals."""
    return fraud_signals.rate_cube(read_table(spark, data_dir, "card_txns"))


def card_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions made while their card was used at least five times in 30 minutes."""
    return fraud_signals.velocity_alerts(read_table(spark, data_dir, "card_txns"))


def duplicate_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate charges: the same card, merchant and amount within five minutes."""
    return fraud_signals.duplicate_charges(read_table(spark, data_dir, "card_txns"))


def rapid_state_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards used in person in two different states within an hour."""
    return fraud_signals.rapid_state_changes(read_table(spark, data_dir, "card_txns"))


def failed_attempt_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more failed attempts on a card, with the next successful transaction."""
    return fraud_signals.find_failure_streaks(read_table(spark, data_dir, "card_txns"))


def user_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases far above the user's average purchase amount over the preceding 90 days."""
    return outliers.user_outliers(read_table(spark, data_dir, "card_txns"))


def fraud_alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives per year for each alert rule in the review queue."""
    txns = prepare_review_txns(read_table(spark, data_dir, "card_txns"))
    return rule_quality(
        txns, write_review_queue(txns, allocate_scratch_folder(spark)).read()
    )


def usual_amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant category's typical amount range by iteratively removing outliers until none remain."""
    return outliers.compute_inlier_limits(read_table(spark, data_dir, "card_txns"))


def fraud_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each card's fraudulent transactions into episodes, with the loss and payments accepted during each."""
    return fraud_signals.find_fraud_episodes(read_table(spark, data_dir, "card_txns"))


def common_point_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where several cards were used shortly before their first fraudulent transaction."""
    return fraud_signals.common_points_of_purchase(
        read_table(spark, data_dir, "card_txns")
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group compromised cards into fraud rings, linked by the merchants where the fraud occurred."""
    return graphs.fraud_rings(read_table(spark, data_dir, "card_txns"))


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score merchants by their proximity to compromised cards in the card-merchant graph."""
    return graphs.propagate_risk(read_table(spark, data_dir, "card_txns"))
