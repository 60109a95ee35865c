"""Fraud and decline risk models. A transaction's log-odds is the intercept plus the sum of its feature weights.

Low-cardinality features, such as the hour, are fitted by logistic regression on counts per feature combination,
so the iterations never scan individual records. Merchants and cards have too many values for that. They are
fitted in that order, each with one aggregation that compares observed outcomes with the current predictions.
The rarest values of the other features are fitted the same way if they exceed the regression's vocabulary size.
Since every feature value has one weight, a score can be explained by its largest positive contributions.
"""

from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import rules
from tillstream.functions.numbers import safe_divide
from tillstream.models.facts import with_facts
from tillstream.operators.skew import Lookup
from tillstream.sources.folder import Folder
from tillstream.sources.formats import Parquet
from tillstream.sources.scratch import materialize

# Weight tables in fitting order, each mapped to the features it holds.
_TIERS = {
    "common": ["amount", "hour", "channel", "mcc", "mcc_and_channel", "state"],
    "merchant": ["merchant"],
    "card": ["card"],
}
_FACT_KEY = ["kind", "value"]
_WEIGHTS_FORMAT = Parquet("kind string, value string, weight double")
_BASELINE = "baseline"
# Pseudo-counts that shrink weights towards zero, which matters for rare feature values.
_PRIOR_STRENGTH = {"common": 3.0, "merchant": 3.0, "card": 10.0}
# Round weights so that scores do not depend on the floating-point summation order across tasks.
_DECIMALS = 5
_SCORE_BINS = 10_000


def fraud_label() -> Column:
    """Return 1 for fraud, 0 for non-fraud, and null for an invalid label."""
    return F.when(rules.is_fraud(), 1).when(rules.is_not_fraud(), 0)


def decline_label() -> Column:
    """Return 1 for a failed transaction, 0 for a successful one, and null where `errors` is missing."""
    return (~rules.is_error_free()).cast("int")


@dataclass(frozen=True)
class RiskModel:
    """An additive log-odds model with an intercept (`baseline`) and one weight table per tier."""

    baseline: float
    tiers: dict[str, Lookup]

    @classmethod
    def fit(cls, labelled_txns: DataFrame, regressed_facts: int = 2**18) -> Self:
        """Fit the model on transactions with a `label` of 0 or 1.

        The regression uses only the `regressed_facts` most frequent feature values, because their hashes are
        broadcast to every executor.
        """
        feature_cols = [
            f"fact_{feature}" for features in _TIERS.values() for feature in features
        ]
        train_df = materialize(with_facts(labelled_txns).select(*feature_cols, "label"))
        baseline, weights = _fit_regression(train_df, regressed_facts)
        model = cls(baseline, {"common": Lookup(weights, _FACT_KEY)})
        incomplete_features = (
            model.tiers["common"]
            .table.filter(F.isnull("weight"))
            .select("kind")
            .distinct()
        )
        for (feature,) in sorted(incomplete_features.collect()):
            effects = _estimate_effects(
                model._weigh(train_df), feature, "common"
            ).withColumnRenamed("weight", "effect")
            weights = model.tiers["common"].table.join(effects, _FACT_KEY, "left")
            filled_weights = weights.select(
                *_FACT_KEY, F.coalesce("weight", "effect").alias("weight")
            )
            model = cls(baseline, {"common": Lookup(filled_weights, _FACT_KEY)})
        for feature in ("merchant", "card"):
            effects = _estimate_effects(model._weigh(train_df), feature, tier=feature)
            model = cls(
                model.baseline, model.tiers | {feature: Lookup(effects, _FACT_KEY)}
            )
        return model

    @classmethod
    def load(cls, folder: Folder) -> Self:
        tables = {
            tier: _WEIGHTS_FORMAT.load(folder.spark.read, (folder / tier).path)
            for tier in _TIERS
        }
        baseline = tables["common"].filter(F.col("kind") == _BASELINE).first().weight
        return cls(
            baseline,
            {
                tier: Lookup(table, _FACT_KEY, stored=True)
                for tier, table in tables.items()
            },
        )

    def save(self, folder: Folder) -> None:
        for tier, weights in self.tiers.items():
            _WEIGHTS_FORMAT.write(weights.table, (folder / tier).path)

    def score(self, txns: DataFrame) -> DataFrame:
        """Add the probability `score` and the per-feature weights `evidence`. Unseen values have a weight of 0."""
        return self._weigh(with_facts(txns)).select(*txns.columns, "score", "evidence")

    def _weigh(self, df: DataFrame) -> DataFrame:
        weights = {}
        for tier, lookup in self.tiers.items():
            for feature in _TIERS[tier]:
                joined = lookup.attach(
                    df.withColumns(_fact_key_columns(feature)), "left"
                )
                df = joined.withColumnRenamed("weight", f"weight_{feature}")
                weights[feature] = F.coalesce(f"weight_{feature}", F.lit(0.0))
        evidence = (
            F.struct(weight.alias("weight"), _fact_label(feature).alias("fact"))
            for feature, weight in weights.items()
        )
        log_odds = sum(weights.values(), F.lit(self.baseline))
        return df.withColumns(
            {"score": 1 / (1 + F.exp(-log_odds)), "evidence": F.array(*evidence)}
        )


def _fact_key_columns(feature: str) -> dict[str, Column]:
    return {"kind": F.lit(feature), "value": F.col(f"fact_{feature}")}


def _fact_label(feature: str) -> Column:
    return F.concat(F.lit(f"{feature}="), f"fact_{feature}")


def _fit_regression(train_df: DataFrame, vocab_size: int) -> tuple[float, DataFrame]:
    """Return the intercept and the common tier's weight table, which includes a row for the intercept.

    Out-of-vocabulary feature values have a null weight.
    """
    spark = train_df.sparkSession
    counts = materialize(
        train_df.groupBy(
            *(f"fact_{feature}" for feature in _TIERS["common"]), "label"
        ).count()
    )
    digests = {
        feature: F.sha2(_fact_label(feature), 256) for feature in _TIERS["common"]
    }
    # One dummy example per class keeps the fit finite when the data has only one class, or no rows.
    dummy_examples = spark.range(2, numPartitions=1).select(
        F.lit(["neutral"]), "id", F.lit(1)
    )
    weighted_examples = counts.select(
        F.array(*digests.values()).alias("facts"), "label", "count"
    ).union(dummy_examples)

    encoder = CountVectorizer(
        inputCol="facts", outputCol="features", vocabSize=vocab_size
    ).fit(weighted_examples)
    reg_param = (
        _PRIOR_STRENGTH["common"] / weighted_examples.agg(F.sum("count")).first()[0]
    )
    regression = LogisticRegression(
        weightCol="count", regParam=reg_param, standardization=False, maxIter=30
    )
    model = regression.fit(encoder.transform(weighted_examples))

    *weights, baseline = (
        round(float(w), _DECIMALS)
        for w in [*model.coefficients.toArray(), model.intercept]
    )
    coefficients = spark.createDataFrame(
        pa.table({"digest": encoder.vocabulary, "weight": weights})
    )
    stack_args = (
        col
        for feature, digest in digests.items()
        for col in (*_fact_key_columns(feature).values(), digest)
    )
    feature_values = counts.select(
        F.stack(F.lit(len(digests)), *stack_args).alias(*_FACT_KEY, "digest")
    ).distinct()
    table = feature_values.join(F.broadcast(coefficients), "digest", "left").drop(
        "digest"
    )
    return baseline, table.union(
        spark.range(1, numPartitions=1).select(
            F.lit(_BASELINE), F.lit(""), F.lit(baseline)
        )
    )


def _estimate_effects(scored: DataFrame, feature: str, tier: str) -> DataFrame:
    """Return the log ratio of observed to expected odds for each value of `feature`, shrunk towards 0."""
    label = F.col("label")
    score = F.col("score")
    prior = _PRIOR_STRENGTH[tier]

    def smoothed_log_ratio(observed: Column, expected: Column) -> Column:
        return F.ln((F.sum(observed) + prior) / (F.sum(expected) + prior))

    weight = F.round(
        smoothed_log_ratio(label, score) - smoothed_log_ratio(1 - label, 1 - score),
        _DECIMALS,
    )
    return (
        scored.withColumns(_fact_key_columns(feature))
        .groupBy(_FACT_KEY)
        .agg(weight.alias("weight"))
    )


def explain_scores(scored: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each row's `top_n` positive feature contributions as `reason_rank`, `reason` and `odds_factor`."""
    positive_evidence = F.filter("evidence", lambda item: item["weight"] > 0)
    top_evidence = F.posexplode(
        F.slice(F.sort_array(positive_evidence, asc=False), 1, top_n)
    ).alias("place", "item")
    reason_cols = {
        "reason_rank": F.col("place") + 1,
        "reason": F.col("item.fact"),
        "odds_factor": F.exp("item.weight"),
    }
    return (
        scored.select("*", top_evidence)
        .withColumns(reason_cols)
        .drop("evidence", "place", "item")
    )


def quality(scored: DataFrame) -> DataFrame:
    """Evaluate `score` against `label`, returning one row with the count, means, Brier score and ROC AUC.

    To avoid a full sort, AUC is approximated from a histogram whose bins are finest near 0, where most scores lie.
    """
    label, score = F.col("label"), F.col("score")
    bins = scored.groupBy(F.floor(F.cbrt(score) * _SCORE_BINS).alias("bin")).agg(
        F.count_if(label == 1).alias("positives"),
        F.count_if(label == 0).alias("negatives"),
        F.sum(score).alias("scores"),
        F.sum(F.pow(score - label, 2)).alias("squared_errors"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("bin")) - F.col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return bins.withColumn("outscored", negatives_below).agg(
        (positives + negatives).alias("txn_count"),
        safe_divide(positives, positives + negatives).alias("mean_label"),
        safe_divide(F.sum("scores"), positives + negatives).alias("mean_score"),
        safe_divide(F.sum("squared_errors"), positives + negatives).alias(
            "brier_score"
        ),
        safe_divide(
            safe_divide(F.sum(F.col("positives") * F.col("outscored")), positives),
            negatives,
        ).alias("roc_area"),
    )
