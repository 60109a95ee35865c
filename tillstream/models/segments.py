"""Cardholder segmentation by purchase amount, channel and time of day."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import rules
from tillstream.functions.text import all_non_empty
from tillstream.operators.payments import filter_parseable
from tillstream.sources.scratch import materialize

FEATURE_COLUMNS = ["mean_log_usd", "online_share", "evening_share"]
_EVENING_START_HOUR = 17
# A standard deviation this small is rounding error, so the feature is treated as constant.
_CONSTANT_TOLERANCE = 1e-12


def build_user_features(txns: DataFrame, min_purchases: int = 10) -> DataFrame:
    """Compute features for each user with at least `min_purchases` successful, non-fraudulent purchases."""
    valid_txns = txns.filter(
        all_non_empty("user_id") & rules.is_error_free() & rules.is_not_fraud()
    )
    purchases = filter_parseable(valid_txns, "txn_ts", "amount_usd").filter(
        rules.has_positive_amount()
    )
    users = purchases.groupBy("user_id").agg(
        F.count("*").alias("txn_count"),
        F.avg(F.ln("amount_usd")).alias("mean_log_usd"),
        (F.count_if(~rules.is_in_person()) / F.count("*")).alias("online_share"),
        (F.count_if(F.hour("txn_ts") >= _EVENING_START_HOUR) / F.count("*")).alias(
            "evening_share"
        ),
    )
    return users.filter(F.col("txn_count") >= min_purchases)


def segment(users: DataFrame, num_segments: int = 5, seed: int = 7) -> DataFrame:
    """Add a `segment` column by running k-means on the standardised features."""
    users = materialize(users)
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))
    feature_stats = users.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in FEATURE_COLUMNS)
    ).first()
    standardised = (
        (F.col(feature) - mean) / stddev if stddev > _CONSTANT_TOLERANCE else F.lit(0.0)
        for feature, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
    )
    features_df = users.withColumn("features", array_to_vector(F.array(*standardised)))
    # Unlike the default solver, the row solver handles fewer distinct users than segments.
    model = KMeans(
        k=num_segments,
        seed=seed,
        solver="row",
        maxIter=40,
        tol=0.01,
        predictionCol="segment",
    ).fit(features_df)
    return model.transform(features_df).drop("features")
