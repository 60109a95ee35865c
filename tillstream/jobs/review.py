"""Build a single review queue from all card alerts and evaluate each alert rule."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import rules
from tillstream.functions.dates import txn_date
from tillstream.functions.money import positive_usd, total
from tillstream.functions.numbers import safe_divide
from tillstream.operators import fraud_signals, outliers
from tillstream.operators.payments import (
    with_columns_once,
    filter_parseable,
    with_typed_columns,
)
from tillstream.operators.skew import Lookup
from tillstream.schema import CARD_KEY
from tillstream.sources.folder import Folder
from tillstream.sources.formats import Parquet
from tillstream.sources.scratch import materialize
from tillstream.sources.tables import SnapshotTable

ALERTS = {
    "card_velocity_alerts": fraud_signals.velocity_alerts,
    "rapid_state_change": fraud_signals.rapid_state_changes,
    "duplicate_charge_suspects": fraud_signals.duplicate_charges,
    "user_amount_outliers": outliers.user_outliers,
}
ANY_ALERT = "any"
_REVIEW_COLUMNS = [
    "record_id",
    *CARD_KEY,
    "use_chip",
    "merchant_name",
    "merchant_state",
    "errors",
    "is_fraud",
]


def prepare_review_txns(txns: DataFrame) -> DataFrame:
    """Materialize the columns used by the alerts and `rule_quality`, so dates and amounts are parsed only once."""
    typed_df = with_typed_columns(with_typed_columns(txns, "txn_ts"), "amount_usd")
    dated_df = with_columns_once(
        typed_df, txn_date=F.coalesce(F.col("txn_ts").cast("date"), txn_date())
    )
    return materialize(
        dated_df.select(*_REVIEW_COLUMNS, "txn_ts", "amount_usd", "txn_date")
    )


def write_review_queue(txns: DataFrame, target: Folder) -> SnapshotTable:
    """Overwrite the review queue with one row per flagged record, listing the `rules` it triggered."""
    flag_dfs = (
        alert_fn(txns).select("record_id", F.lit(rule).alias("rule"))
        for rule, alert_fn in ALERTS.items()
    )
    flags_by_record = reduce(DataFrame.union, flag_dfs).groupBy("record_id")
    queue = SnapshotTable(target, Parquet("record_id bigint, rules array<string>"))
    queue.replace(
        flags_by_record.agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    )
    return queue


def rule_quality(txns: DataFrame, queue_df: DataFrame) -> DataFrame:
    """Compute precision and recall per rule and year, over records with a valid date and a fraud label.

    The rule 'any' combines all rules. `sole_count` is the number of frauds caught by exactly one rule.
    """
    labelled_df = with_typed_columns(
        filter_parseable(
            txns.filter(rules.is_fraud() | rules.is_not_fraud()), "txn_date"
        ),
        "amount_usd",
    )
    aggregated_df = (
        Lookup(queue_df, ["record_id"], stored=True)
        .attach(labelled_df, "left")
        .groupBy(
            F.year("txn_date").alias("year"), "rules", rules.is_fraud().alias("fraud")
        )
        .agg(F.count("*").alias("records"), F.sum(positive_usd()).alias("usd"))
    )
    flagged = F.array_contains(F.array_append("rules", ANY_ALERT), F.col("rule"))
    caught = flagged & F.col("fraud")
    conditions = {
        "fraud": F.col("fraud"),
        "flagged": flagged,
        "caught": caught,
        "sole": caught & (F.size("rules") == 1),
    }
    record_counts = {
        metric: F.when(cond, F.col("records")).otherwise(0)
        for metric, cond in conditions.items()
    }
    count_aggs = (
        F.sum(count).alias(f"{metric}_count") for metric, count in record_counts.items()
    )
    return (
        aggregated_df.withColumn("rule", F.explode(F.lit([*ALERTS, ANY_ALERT])))
        .groupBy("rule", "year")
        .agg(*count_aggs, total(F.when(caught, F.col("usd"))).alias("caught_usd"))
        .withColumn(
            "precision", safe_divide(F.col("caught_count"), F.col("flagged_count"))
        )
        .withColumn("recall", safe_divide(F.col("caught_count"), F.col("fraud_count")))
    )
