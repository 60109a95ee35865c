"""Point-in-time card and merchant features for fraud models.

All card features share a single shuffle by card. Hot cards are pre-aggregated by minute, and merchants by day, before
window functions run. Window partition size is therefore bounded by the time range, regardless of transaction volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import rules
from tillstream.functions.dates import epoch_minutes
from tillstream.functions.money import TOTAL_TYPE, positive_usd
from tillstream.functions.text import all_non_empty
from tillstream.operators.payments import filter_parseable, with_typed_columns
from tillstream.operators.skew import Lookup, find_hot_keys, repartition_by_row_count
from tillstream.schema import CARD_KEY
from tillstream.sources.scratch import materialize

FEATURE_SCHEMA = f"""
    record_id bigint, txn_ts timestamp_ntz, minutes_since_last bigint, count_24h bigint, count_30d bigint,
    usd_24h {TOTAL_TYPE}, usd_30d {TOTAL_TYPE}, new_merchant boolean, merchant_count bigint, merchant_frauds bigint
"""

_LOOKBACK_MINUTES = {"24h": 24 * 60, "30d": 30 * 24 * 60}


def point_in_time_features(
    txns: DataFrame, label_delay_days: int = 7, label_window_days: int = 30
) -> DataFrame:
    """Compute features for each record with a card key and a valid timestamp, using only strictly earlier records.

    Fraud labels take `label_delay_days` to arrive, so merchant features cover the `label_window_days` before that.
    """
    valid_txns = with_typed_columns(
        filter_parseable(txns.filter(all_non_empty(*CARD_KEY)), "txn_ts"), "amount_usd"
    )
    card_txns = materialize(
        valid_txns.select(
            "record_id",
            "txn_ts",
            *CARD_KEY,
            F.when(all_non_empty("merchant_name"), F.col("merchant_name")).alias(
                "merchant"
            ),
            positive_usd().alias("usd"),
            rules.is_fraud().alias("fraud"),
        )
    )
    dated_txns = card_txns.withColumn("day", _epoch_day())
    merchant_history = _build_merchant_history(
        dated_txns.filter(F.isnotnull("merchant")), label_delay_days, label_window_days
    )
    enriched_txns = (
        Lookup(merchant_history, ["merchant", "day"])
        .attach(dated_txns, "left")
        .drop("day")
    )
    if hot_keys := find_hot_keys(card_txns.select(CARD_KEY)):
        hot_txns, regular_txns = hot_keys.split(enriched_txns)
        features = _regular_card_features(regular_txns, card_txns.count()).unionByName(
            _hot_card_features(materialize(hot_txns))
        )
    else:
        features = _regular_card_features(enriched_txns, card_txns.count())
    return features.withColumns(
        {"day": _epoch_day(), "new_merchant": F.col("first_visit") == F.col("minute")}
    )


def _epoch_day() -> Column:
    return F.unix_date(F.col("txn_ts").cast("date"))


def _regular_card_features(txns: DataFrame, row_count: int) -> DataFrame:
    txns = repartition_by_row_count(txns, CARD_KEY, row_count).withColumn(
        "minute", epoch_minutes("txn_ts")
    )
    first_visit = F.when(
        F.isnotnull("merchant"),
        F.min("minute").over(Window.partitionBy(*CARD_KEY, "merchant")),
    )
    return txns.withColumn("first_visit", first_visit).select(
        "*", *_card_history_columns(F.lit(1))
    )


def _hot_card_features(txns: DataFrame) -> DataFrame:
    txns = txns.withColumn("minute", epoch_minutes("txn_ts"))
    minute_totals = txns.groupBy(*CARD_KEY, "minute").agg(
        F.count("*").alias("count"), F.sum("usd").alias("usd")
    )
    history = Lookup(
        minute_totals.select(
            *CARD_KEY, "minute", *_card_history_columns(F.col("count"))
        ),
        [*CARD_KEY, "minute"],
    )
    first_visits = txns.groupBy(*CARD_KEY, "merchant").agg(
        F.min("minute").alias("first_visit")
    )
    return Lookup(first_visits, [*CARD_KEY, "merchant"]).attach(
        history.attach(txns), "left"
    )


def _card_history_columns(txn_count: Column) -> list[Column]:
    """Return per-card recency and rolling totals before each row's `minute`. A row represents `txn_count` records."""
    card_window = Window.partitionBy(CARD_KEY).orderBy("minute")

    def running_agg(aggregate: Column, minutes_ago: int) -> Column:
        return aggregate.over(
            card_window.rangeBetween(Window.unboundedPreceding, -minutes_ago)
        )

    def running_sum(value: Column, minutes_ago: int) -> Column:
        return F.coalesce(running_agg(F.sum(value), minutes_ago), F.lit(0))

    # Subtract two running sums so that the cost does not depend on the number of rows in the lookback window.
    rolling_totals = (
        (running_sum(value, 1) - running_sum(value, minutes + 1)).alias(
            f"{name}_{lookback}"
        )
        for name, value in {"count": txn_count, "usd": F.col("usd")}.items()
        for lookback, minutes in _LOOKBACK_MINUTES.items()
    )
    return [
        (F.col("minute") - running_agg(F.max("minute"), 1)).alias("minutes_since_last"),
        *rolling_totals,
    ]


def _build_merchant_history(
    txns: DataFrame, label_delay_days: int, label_window_days: int
) -> DataFrame:
    daily_counts = txns.groupBy("merchant", "day").agg(
        F.count("*").alias("count"), F.count_if("fraud").alias("frauds")
    )
    merchant_window = Window.partitionBy("merchant").orderBy("day")
    label_window = merchant_window.rangeBetween(
        -label_delay_days - label_window_days, -label_delay_days - 1
    )
    rolling_totals = (
        F.sum(name).over(label_window).alias(f"merchant_{name}")
        for name in ("count", "frauds")
    )
    return daily_counts.select("merchant", "day", *rolling_totals).fillna(0)
