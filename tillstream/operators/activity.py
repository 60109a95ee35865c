"""Pattern detection for messages that arrive close together, applied to recent history by the streaming monitors.

The `at` column holds each event's arrival time in microseconds.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.dates import epoch_minutes, to_micros
from tillstream.functions.money import positive_usd, total
from tillstream.functions.text import all_non_empty
from tillstream.operators.ordered import ordered
from tillstream.operators.payments import filter_parseable, with_typed_columns
from tillstream.schema import CARD_KEY, MESSAGE_KEY


def find_resends(messages: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return messages that repeat a payload `digest` within `max_gap`, each with the previous message's key."""
    order_cols = ["at", *MESSAGE_KEY]
    with_previous = (
        ordered(messages, ["digest"], order_cols)
        .previous("before", F.struct(*order_cols))
        .rows()
    )
    gap = F.col("at") - F.col("before.at")
    previous_key = (
        F.col(f"before.{name}").alias(f"previous_{name}") for name in MESSAGE_KEY
    )
    return with_previous.filter(gap <= to_micros(max_gap)).select(
        *order_cols, *previous_key, gap.alias("gap_micros")
    )


def match_retries(attempts: DataFrame, max_gap: timedelta) -> DataFrame:
    """Match each failed attempt to the next success with the same card, merchant and amount.

    The retry columns are null if no such success arrives within `max_gap`.
    """
    succeeded = F.col("succeeded")
    purchase_key = [*CARD_KEY, "merchant_name", "amount_usd"]
    newest_first = ordered(
        attempts, purchase_key, ["at", "succeeded", *MESSAGE_KEY]
    ).reversed()
    with_success = newest_first.latest(
        "success", F.when(succeeded, F.struct(*MESSAGE_KEY, "arrived_at", "at"))
    ).rows()
    retry = F.when(
        F.col("success.at") - F.col("at") <= to_micros(max_gap), F.col("success")
    )
    return with_success.filter(~succeeded).select(
        "at",
        *MESSAGE_KEY,
        "amount_usd",
        *(retry[name].alias(f"retry_{name}") for name in MESSAGE_KEY),
        retry["arrived_at"].alias("retry_at"),
    )


def find_payments_after_fraud(
    payments: DataFrame, frauds: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return payments whose card had a strictly earlier fraud within `lookback`, with the fraud count and last time.

    Each fraud emits +1 on arrival and -1 on expiry. A running sum per card then gives the count, which avoids
    joining each payment to each fraud.
    """
    delta, event_time = F.col("change"), F.col("at")
    deltas = frauds.withColumn("change", F.explode(F.lit([1, -1]))).withColumns(
        {
            "at": F.when(delta < 0, event_time + to_micros(lookback)).otherwise(
                event_time
            ),
            "is_change": F.lit(True),
        }
    )
    events = payments.withColumn("is_change", F.lit(False)).unionByName(
        deltas, allowMissingColumns=True
    )
    with_fraud_stats = (
        ordered(events, CARD_KEY, ["at", "is_change", *MESSAGE_KEY])
        .running_sum("fraud_count", delta)
        .latest("last_fraud_at", F.when(delta > 0, F.col("arrived_at")))
        .rows()
    )
    flagged = with_fraud_stats.filter(~F.col("is_change") & (F.col("fraud_count") > 0))
    return flagged.select(*payments.columns, "last_fraud_at", "fraud_count")


def build_partial_sessions(txns: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate transactions per card and `gap_minutes` time bucket, within which they always share a session."""
    card_txns = with_typed_columns(
        filter_parseable(txns.filter(all_non_empty(*CARD_KEY)), "txn_ts"), "amount_usd"
    )
    bucket = F.floor(epoch_minutes("txn_ts") / gap_minutes).alias("stretch")
    partial_sessions = card_txns.groupBy(*CARD_KEY, bucket).agg(
        F.min("txn_ts").alias("started_at"),
        F.max("txn_ts").alias("ended_at"),
        F.count("*").alias("txn_count"),
        F.count_if(all_non_empty("errors")).alias("failed_count"),
        total(positive_usd()).alias("total_usd"),
    )
    return partial_sessions.drop("stretch")


def merge_sessions(sessions: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge a card's full or partial sessions that overlap or are at most `gap_minutes` apart.

    A card has at most one partial and one full session per time bucket of that length, regardless of its volume.
    """
    card_window = Window.partitionBy(CARD_KEY).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("started_at") <= max_previous_end + F.lit(
        timedelta(minutes=gap_minutes)
    )
    return (
        sessions.withColumn(
            "opening", F.when(is_same_session, None).otherwise(F.col("started_at"))
        )
        .withColumn("opening", F.max("opening").over(card_window))
        .groupBy(*CARD_KEY, F.col("opening").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("failed_count").alias("failed_count"),
            total("total_usd").alias("total_usd"),
        )
    )
