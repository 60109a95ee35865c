"""Machine learning models, trained on an earlier period and applied to a later one."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs.training import ModelFolder, split_by_date, write_features
from tillstream.models import anomalies, segments
from tillstream.models.forecast import forecast
from tillstream.models.risk import RiskModel, decline_label, fraud_label, explain_scores
from tillstream.operators.payments import filter_parseable
from tillstream.sources.inputs import read_table, stream_table
from tillstream.sources.scratch import allocate_scratch_folder
from tillstream.streaming.scoring import ScoringJob

BACKTEST_FROM = date(2023, 7, 1)
LIVE_FROM = date(2023, 10, 1)
FORECAST_FROM = date(2021, 3, 1)
# Minimum fraud probability at which a transaction warrants analyst review.
HIGH_SCORE_THRESHOLD = 0.2


def fraud_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each transaction's point-in-time card and merchant features to the feature table and read them back."""
    return write_features(
        read_table(spark, data_dir, "card_txns"), allocate_scratch_folder(spark)
    ).read()


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fraud probability of each transaction from July 2023 onward, training on earlier data."""
    txns = read_table(spark, data_dir, "card_txns")
    return ModelFolder(allocate_scratch_folder(spark)).backtest(
        txns, fraud_label(), BACKTEST_FROM
    )


def decline_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the decline probability of each transaction from July 2023 onward, training on earlier data."""
    txns = read_table(spark, data_dir, "card_txns")
    return ModelFolder(allocate_scratch_folder(spark)).backtest(
        txns, decline_label(), BACKTEST_FROM
    )


def fraud_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three features raising the fraud odds of each high-scoring transaction from July 2023 onward."""
    txns = read_table(spark, data_dir, "card_txns")
    model = RiskModel.fit(split_by_date(txns, fraud_label(), BACKTEST_FROM)[0])
    scored = model.score(
        filter_parseable(txns, "txn_date").filter(F.col("txn_date") >= BACKTEST_FROM)
    )
    explained = explain_scores(scored.filter(F.col("score") >= HIGH_SCORE_THRESHOLD))
    return explained.select(
        "record_id", "score", "reason_rank", "reason", "odds_factor"
    )


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each parseable message's fraud probability with a saved model trained on data predating the topic."""
    folder = allocate_scratch_folder(spark)
    model_folder = ModelFolder(folder / "fraud")
    model_folder.train_once(
        split_by_date(
            read_table(spark, data_dir, "card_txns"), fraud_label(), LIVE_FROM
        )[0]
    )
    return (
        ScoringJob(folder / "job", model_folder.load())
        .drain(stream_table(spark, data_dir, "topic_messages"))
        .scores.read()
    )


def unlabelled_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each purchase is for its user and flag the top 1%."""
    return anomalies.flag_top_scores(
        anomalies.score_anomalies(read_table(spark, data_dir, "card_txns"))
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by how much, where and when they spend."""
    return segments.segment(
        segments.build_user_features(read_table(spark, data_dir, "card_txns"))
    )


def daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily payment count and value for four weeks from March 2021, alongside the actuals."""
    return forecast(
        filter_parseable(read_table(spark, data_dir, "stored_payments"), "vnd"),
        FORECAST_FROM,
    )
