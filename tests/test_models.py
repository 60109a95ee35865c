"""Tests for the models on holdout periods and degenerate training data."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    after,
    query_duckdb,
    export,
    create_df,
    date_time_fields,
    make_payload,
    collect_sorted_rows,
    stored,
    topic,
)
from tillstream.functions.dates import txn_date
from tillstream.jobs.training import ModelFolder
from tillstream.models import anomalies, segments
from tillstream.models.forecast import forecast
from tillstream.models.risk import RiskModel, decline_label, fraud_label, explain_scores
from tillstream.operators.payments import filter_parseable
from tillstream.plans import learning
from tillstream.schema import FIELDS
from tillstream.sources.inputs import read_table
from tillstream.sources.topics import FolderTopic
from tillstream.streaming.scoring import ScoringJob


def to_sorted_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(collect_sorted_rows(df), columns=df.columns)


def roc_area(scored_pdf: pd.DataFrame) -> float:
    positives = int(scored_pdf.label.sum())
    rank_sum = scored_pdf.score.rank()[scored_pdf.label == 1].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(scored_pdf) - positives)
    )


@pytest.mark.parametrize(
    ("label", "truth", "least_area"),
    [
        (fraud_label, "CASE is_fraud WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END", 0.85),
        (decline_label, "(errors <> '')::INT", 0.62),
    ],
)
def test_risk_models_meet_quality_thresholds_on_holdout(
    spark, data_root, folder, label, truth, least_area
):
    data_dir = data_root / "sf0.01"
    model_folder = ModelFolder(folder)
    result_df = model_folder.backtest(
        read_table(spark, str(data_dir), "card_txns"), label(), learning.BACKTEST_FROM
    )
    expected_sql = f"SELECT record_id, {truth} AS label FROM v_txns WHERE txn_date >= '2023-07-01' AND label >= 0"
    assert collect_sorted_rows(result_df, "record_id", "label") == sorted(
        query_duckdb(data_dir, expected_sql).fetchall()
    )

    scored_pdf = to_sorted_pandas(result_df)
    assert scored_pdf.score.between(0, 1).all()
    assert roc_area(scored_pdf) >= least_area
    assert 0.5 < scored_pdf.score.mean() / scored_pdf.label.mean() < 2
    assert model_folder.quality.read().first().roc_area == pytest.approx(
        roc_area(scored_pdf), abs=1e-3
    )


def test_holdout_labels_do_not_leak_into_scores(spark, data_root, folder):
    txns_df = read_table(spark, str(data_root / "sf0.001"), "card_txns")
    flipped_label = F.when(
        txn_date() >= learning.BACKTEST_FROM, 1 - fraud_label()
    ).otherwise(fraud_label())
    original_rows, flipped_rows = (
        collect_sorted_rows(
            ModelFolder(folder / name).backtest(txns_df, label, learning.BACKTEST_FROM)
        )
        for name, label in {"true": fraud_label(), "swapped": flipped_label}.items()
    )
    assert original_rows == [
        (record_id, 1 - label, score) for record_id, label, score in flipped_rows
    ]


def test_streaming_scores_detect_fraud(spark, data_root):
    data_dir = data_root / "sf0.01"
    scored_pdf = to_sorted_pandas(learning.stream_fraud_scoring(spark, str(data_dir)))
    assert [(len(scored_pdf),)] == query_duckdb(
        data_dir, "SELECT count(*) FROM v_messages WHERE readable"
    ).fetchall()
    assert scored_pdf.score.between(0, 1).all()
    assert roc_area(scored_pdf.dropna()) >= 0.85


@pytest.fixture(scope="module")
def night_frauds(spark):
    txns_df = export(
        spark,
        [{}] * 60
        + [{"time": "03:00", "is_fraud": "Yes"}] * 20
        + [{"mcc": "1", "is_fraud": "Yes"}] * 4,
    )
    return txns_df.withColumn("label", fraud_label())


@pytest.mark.parametrize("labels", [[], ["No"] * 5, ["Yes"] * 5])
def test_scores_every_record_with_empty_or_single_class_training_data(spark, labels):
    model = RiskModel.fit(
        export(spark, [{"is_fraud": label} for label in labels]).withColumn(
            "label", fraud_label()
        )
    )
    scores = collect_sorted_rows(
        model.score(
            export(spark, [{}, dict.fromkeys(FIELDS), dict.fromkeys(FIELDS, "?" * 999)])
        ),
        "score",
    )
    assert len(scores) == 3 and all(0 < score < 1 for (score,) in scores)


def test_scores_ignore_labels_and_explanations_list_top_features(spark, night_frauds):
    model = RiskModel.fit(night_frauds)
    suspicious_txn = {"time": "03:15", "mcc": "1"}
    scored_df = model.score(
        export(
            spark,
            [suspicious_txn, suspicious_txn | {"is_fraud": "Yes", "errors": "Bad PIN"}],
        )
    )
    assert scored_df.select("score").distinct().count() == 1
    explanations = collect_sorted_rows(
        explain_scores(scored_df.where("record_id = 0")),
        "reason_rank",
        "reason",
        "odds_factor",
    )
    assert [rank for rank, _, _ in explanations] == [1, 2, 3]
    assert {reason for _, reason, _ in explanations} == {
        "hour=3",
        "mcc=1",
        "mcc_and_channel=1, swipe transaction",
    }
    assert (
        explanations[0][1] == "hour=3" and explanations[0][2] > explanations[2][2] > 1
    )


def test_feature_value_length_does_not_affect_weight(spark):
    frauds = [
        {"merchant_state": state, "is_fraud": "Yes"} for state in ("A", "B" * 5000)
    ]
    model = RiskModel.fit(
        export(spark, [{}] * 40 + frauds * 10).withColumn("label", fraud_label())
    )
    short_value_score, long_value_score = collect_sorted_rows(
        model.score(export(spark, frauds)), "score"
    )
    assert short_value_score == long_value_score > (0.5,)


def test_features_excluded_from_regression_still_get_weights(spark, night_frauds):
    weights_df = RiskModel.fit(night_frauds, regressed_facts=4).tiers["common"].table
    assert weights_df.where("weight IS NULL").isEmpty()
    assert weights_df.where("kind = 'hour' AND value = '3'").first().weight > 1


def test_rare_values_do_not_collide_with_common_values(spark):
    common_rows = [{"mcc": f"common {n}"} for n in range(1000)] * 2
    scored_df = anomalies.score_anomalies(
        export(spark, [{"mcc": f"rare {n}"} for n in range(500)] + common_rows)
    )
    assert [
        count for _, count in collect_sorted_rows(scored_df.groupBy("score").count())
    ] == [2000, 500]


def test_restarted_scoring_job_reuses_saved_model(spark, folder, night_frauds):
    source = FolderTopic(folder / "topic")
    for offset, train_df in enumerate(
        [night_frauds, night_frauds.withColumn("label", 1 - F.col("label"))]
    ):
        source.append(str(offset), topic(spark, [(NOON, make_payload())], offset))
        job = ScoringJob(
            folder / "job", ModelFolder(folder / "model").train_once(train_df)
        ).drain(source.stream())
    first_score, second_score = collect_sorted_rows(job.scores.read(), "score")
    assert first_score == second_score


def test_anomaly_scores_detect_fraud_without_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    scored_pdf = to_sorted_pandas(
        learning.unlabelled_anomaly_scores(spark, str(data_dir))
    )
    labels_sql = """
        SELECT record_id, coalesce(is_fraud = 'Yes', false) AS label FROM v_txns
        WHERE user_id <> '' AND txn_ts IS NOT NULL AND usd > 0 ORDER BY record_id
    """
    labels_pdf = query_duckdb(data_dir, labels_sql).df()
    assert list(scored_pdf.record_id) == list(labels_pdf.record_id)
    assert np.isfinite(scored_pdf.score).all()
    assert roc_area(scored_pdf.merge(labels_pdf)) >= 0.8

    top_scores_pdf = scored_pdf.sort_values(
        ["score", "record_id"], ascending=[False, True]
    ).head(math.ceil(len(scored_pdf) / 100))
    assert set(scored_pdf.record_id[scored_pdf.flagged]) == set(
        top_scores_pdf.record_id
    )


def test_flag_top_scores_breaks_ties_by_lowest_record_id(spark, at_scale):
    scored_df = create_df(
        spark,
        [(n, float(n == 150)) for n in range(201)],
        "record_id bigint, score double",
    )
    assert collect_sorted_rows(
        anomalies.flag_top_scores(scored_df).where("flagged"), "record_id"
    ) == [(0,), (1,), (150,)]


def test_segments_have_low_within_cluster_variance(spark, data_root):
    data_dir = data_root / "sf0.01"
    users_pdf = to_sorted_pandas(learning.user_segments(spark, str(data_dir)))
    expected_sql = """
        SELECT user_id, count(*) AS txn_count, avg(ln(usd)) AS mean_log_usd,
            count(*) FILTER (use_chip = 'Online Transaction') / count(*) AS online_share,
            count(*) FILTER (hour(txn_ts) >= 17) / count(*) AS evening_share
        FROM v_txns WHERE user_id <> '' AND txn_ts IS NOT NULL AND errors = '' AND is_fraud = 'No' AND usd > 0
        GROUP BY user_id HAVING count(*) >= 10 ORDER BY user_id
    """
    pd.testing.assert_frame_equal(
        users_pdf.drop(columns="segment"), query_duckdb(data_dir, expected_sql).df()
    )

    scaled_features = (
        users_pdf[segments.FEATURE_COLUMNS] - users_pdf[segments.FEATURE_COLUMNS].mean()
    ) / users_pdf[segments.FEATURE_COLUMNS].std()
    centroids = scaled_features.groupby(users_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(users_pdf)), users_pdf.segment].sum()
        <= (scaled_features**2).to_numpy().sum() / 2
    )


def test_identical_users_share_a_segment(spark):
    features_df = segments.build_user_features(
        export(spark, [{"user_id": user} for user in "ab" * 10])
    )
    assert collect_sorted_rows(segments.segment(features_df), "user_id", "segment") == [
        ("a", 0),
        ("b", 0),
    ]


def test_forecast_outperforms_mean_baseline(spark, data_root):
    data_dir = data_root / "sf0.1"
    forecast_df = learning.daily_forecast(spark, str(data_dir))
    actuals_sql = "SELECT txn_date, count(*), sum(vnd) FROM v_payments WHERE txn_date BETWEEN '{}' AND '{}' GROUP BY 1"
    march_actuals = query_duckdb(
        data_dir, actuals_sql.format("2021-03-01", "2021-03-28")
    ).fetchall()
    assert collect_sorted_rows(
        forecast_df, "txn_date", "actual_count", "actual_vnd"
    ) == sorted(march_actuals)

    forecast_pdf = to_sorted_pandas(forecast_df)
    baseline = (
        sum(
            count
            for _, count, _ in query_duckdb(
                data_dir, actuals_sql.format("2021-01-04", "2021-02-28")
            ).fetchall()
        )
        / 56
    )
    assert (
        forecast_pdf.forecast_count - forecast_pdf.actual_count
    ).abs().mean() <= 0.9 * (baseline - forecast_pdf.actual_count).abs().mean()
    assert forecast_pdf.forecast_count.sum() == pytest.approx(
        forecast_pdf.actual_count.sum(), rel=0.25
    )
    assert forecast_pdf.forecast_vnd.sum() == pytest.approx(
        float(forecast_pdf.actual_vnd.sum()), rel=0.25
    )


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark):
    history = [
        date_time_fields(after(days=day))
        for day in range(-56, 0)
        for _ in range(1 + day % 7)
    ]
    future = [date_time_fields(NOON) | {"amount_vnd": "1e9"}] * 50
    forecast_df = forecast(
        filter_parseable(stored(spark, history + future), "vnd"),
        date(2024, 1, 5),
        days=7,
    )
    expected = [
        (
            date(2024, 1, 5) + timedelta(day),
            50 * (day == 0),
            pytest.approx(1 + day),
            pytest.approx(100 * (1 + day)),
        )
        for day in range(7)
    ]
    assert collect_sorted_rows(forecast_df.drop("actual_vnd")) == expected


@pytest.mark.parametrize(("quiet_days", "busy_days"), [(280, 120), (60, 350)])
def test_forecast_tracks_level_shift_and_is_robust_to_single_outlier(
    spark, quiet_days, busy_days
):
    txn_ages = [
        days_ago
        for days_ago in range(1, quiet_days + busy_days + 1)
        for _ in range(20 if days_ago <= busy_days else 1)
    ]
    history = [date_time_fields(after(days=-days_ago)) for days_ago in txn_ages]
    history[0] |= {"amount_vnd": "1e12"}
    forecast_pdf = to_sorted_pandas(
        forecast(filter_parseable(stored(spark, history), "vnd"), NOON.date())
    )
    assert forecast_pdf.forecast_count.mean() == pytest.approx(20, rel=0.25)
    assert forecast_pdf.forecast_vnd.mean() == pytest.approx(2000, rel=0.25)
