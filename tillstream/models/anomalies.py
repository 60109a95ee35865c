"""Unsupervised anomaly detection that scores transactions against their cardholder's behavior."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import rules
from tillstream.functions.text import all_non_empty
from tillstream.models.facts import fact_expressions
from tillstream.operators.ordered import ordered
from tillstream.operators.payments import filter_parseable
from tillstream.operators.skew import Lookup
from tillstream.sources.scratch import materialize

_BEHAVIOR_FEATURES = ["amount", "hour", "channel", "mcc", "state"]
# Weight of the global prior in each user's distribution, as a pseudo-count of transactions.
_PRIOR_STRENGTH = 20.0


def score_anomalies(txns: DataFrame) -> DataFrame:
    """Score each purchase by how improbable its amount, hour, channel, merchant category and state are for its user.

    The score is the sum of -ln p over these features. p is the share of the user's other purchases with the same
    value, smoothed towards the global share so that a short history alone does not make a value look rare.
    """
    fact_exprs = fact_expressions()
    valid_txns = filter_parseable(
        txns.filter(all_non_empty("user_id")), "txn_ts", "amount_usd"
    ).filter(rules.has_positive_amount())
    # Wrapping values in a struct makes the joins null-safe, so null is treated as its own category.
    features = (
        F.struct(F.lit(i).alias("kind"), fact_exprs[name].alias("value"))
        for i, name in enumerate(_BEHAVIOR_FEATURES)
    )
    purchases = materialize(
        valid_txns.select("record_id", "user_id", F.array(*features).alias("habits"))
    )
    feature_rows = purchases.select(
        "record_id", "user_id", F.explode("habits").alias("habit")
    )

    counts = materialize(feature_rows.groupBy("user_id", "habit").count())
    count = F.col("count")
    priors = Lookup(
        counts.groupBy("habit").agg(
            (F.sum(count) / max(purchases.count(), 1)).alias("share")
        ),
        ["habit"],
    )
    user_totals = Lookup(
        counts.groupBy("user_id").agg(
            (F.sum(count) / len(_BEHAVIOR_FEATURES)).alias("purchases")
        ),
        ["user_id"],
    )
    probability = (count - 1 + _PRIOR_STRENGTH * F.col("share")) / (
        F.col("purchases") - 1 + _PRIOR_STRENGTH
    )
    # Decimal sums are order-independent, so identical purchases get identical scores.
    neg_log_prob = (-F.ln(probability)).cast("decimal(16,12)").alias("term")
    feature_scores = Lookup(
        user_totals.attach(priors.attach(counts)).select(
            "user_id", "habit", neg_log_prob
        ),
        ["user_id", "habit"],
    )
    return (
        feature_scores.attach(feature_rows)
        .groupBy("record_id")
        .agg(F.sum("term").cast("double").alias("score"))
    )


def flag_top_scores(scored: DataFrame, percent: int = 1) -> DataFrame:
    """Set `flagged` on exactly the top `percent` of rows, rounded up, by descending `score` then ascending `record_id`.

    An approximate quantile with a safety margin selects the candidates, and only those are ranked exactly.
    """
    scored = materialize(scored)
    score = F.col("score")
    row_count, threshold = scored.agg(
        F.count("*"),
        F.percentile_approx(score, max(0.0, 1 - (percent + 1) / 100), 1000),
    ).first()
    if not row_count:
        return scored.withColumn("flagged", F.lit(False))
    candidates = scored.filter(score >= threshold).withColumn("falling", -score)
    ranked = ordered(candidates, [], ["falling", "record_id"]).numbered("place").rows()
    cutoff_row = ranked.filter(F.col("place") == -(-row_count * percent // 100)).first()
    wins_tie = (score == cutoff_row.score) & (
        F.col("record_id") <= cutoff_row.record_id
    )
    return scored.withColumn("flagged", (score > cutoff_row.score) | wins_tie)
