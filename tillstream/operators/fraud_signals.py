"""Patterns in a card's transaction history that indicate fraud or processing errors."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import rules
from tillstream.functions.dates import epoch_minutes, minutes_between
from tillstream.functions.money import positive_usd, total, usd
from tillstream.functions.numbers import safe_divide
from tillstream.functions.text import all_non_empty
from tillstream.operators.ordered import ordered
from tillstream.operators.payments import (
    with_columns_once,
    filter_parseable,
    with_typed_columns,
)
from tillstream.operators.skew import Lookup
from tillstream.schema import CARD_KEY
from tillstream.sources.scratch import materialize

_TIME_ORDER = ["txn_ts", "record_id"]
# Larger buckets replicate fewer rows across boundaries; smaller ones make the pre-filter more selective.
_WINDOWS_PER_BUCKET = 8


def _valid_card_txns(txns: DataFrame) -> DataFrame:
    """Return transactions with a non-empty card key and a parseable timestamp."""
    return filter_parseable(txns.filter(all_non_empty(*CARD_KEY)), "txn_ts")


def rate_cube(
    txns: DataFrame, dimensions: tuple[str, ...] = ("use_chip", "mcc", "merchant_state")
) -> DataFrame:
    """Compute fraud metrics for every subset of `dimensions`. Records are pre-aggregated before cube expansion."""
    labelled = txns.filter(rules.is_fraud() | rules.is_not_fraud())
    with_losses = with_columns_once(
        labelled, amount_usd=F.when(rules.is_fraud(), usd())
    )
    pre_aggregated = with_losses.groupBy(*dimensions).agg(
        F.count("*").alias("records"),
        F.count_if(rules.is_fraud()).alias("frauds"),
        F.sum(positive_usd()).alias("usd"),
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        F.concat_ws(
            ",", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
        ).alias("grouped_by"),
        F.sum("records").alias("txn_count"),
        F.sum("frauds").alias("fraud_count"),
        safe_divide(F.sum("frauds"), F.sum("records")).alias("fraud_rate"),
        total("usd").alias("fraud_usd"),
    )
    return cube.select("grouped_by", *cube.drop("grouped_by").columns)


def velocity_alerts(txns: DataFrame, minutes: int = 30, min_uses: int = 5) -> DataFrame:
    """Return transactions whose card was used at least `min_uses` times in the trailing window of `minutes`.

    Each card's transactions are assigned to time buckets a few windows long, and replicated to the next bucket if
    their window overlaps it. A count pre-filters to the few buckets with enough transactions, and only those are
    evaluated per minute.
    """
    minute = F.col("minute")
    bucket_key = [*CARD_KEY, "stretch"]
    bucket_minutes = _WINDOWS_PER_BUCKET * (minutes + 1)
    txn_bucket, last_bucket = (
        F.floor((minute + offset) / bucket_minutes) for offset in (0, minutes)
    )
    amount_col = "amount_usd" if "amount_usd" in txns.columns else "amount"
    bucketed_txns = (
        _valid_card_txns(txns)
        .select(
            "record_id",
            *CARD_KEY,
            "txn_ts",
            "merchant_name",
            amount_col,
            epoch_minutes("txn_ts").alias("minute"),
        )
        .withColumn("stretch", F.explode(F.sequence(txn_bucket, last_bucket)))
    )
    candidate_buckets = Lookup(
        bucketed_txns.groupBy(bucket_key)
        .count()
        .filter(F.col("count") >= min_uses)
        .drop("count"),
        bucket_key,
    )
    candidates = materialize(
        with_typed_columns(candidate_buckets.attach(bucketed_txns), "amount_usd")
    )

    windows = _trailing_windows(candidates, bucket_key, minutes)
    alert_windows = windows.filter(
        (F.col("window_count") >= min_uses) & (F.col("stretch") == txn_bucket)
    )
    alerts = Lookup(alert_windows, [*bucket_key, "minute"]).attach(candidates)
    return alerts.select(
        "record_id", *CARD_KEY, "txn_ts", "window_count", "merchant_count", "window_usd"
    )


def _trailing_windows(txns: DataFrame, keys: list[str], minutes: int) -> DataFrame:
    """Compute the transaction count, distinct merchant count and USD total over the trailing `minutes`.

    Returns one row per key and minute at which the window changes. Each metric is a running sum of deltas for rows
    entering and leaving the window. A merchant is decremented when its visit expires or is superseded by its next
    visit, which gives a distinct count without collecting sets.
    """
    minute = F.col("minute")
    metric_cols = ["window_count", "merchant_count", "window_usd"]
    visits = txns.groupBy(*keys, "merchant_name", minute).agg(
        F.count("*").alias("window_count"),
        F.least(F.count_if(all_non_empty("merchant_name")), F.lit(1)).alias(
            "merchant_count"
        ),
        total(positive_usd()).alias("window_usd"),
    )
    expiry = minute + minutes + 1
    next_visit = F.lead(minute).over(
        Window.partitionBy(*keys, "merchant_name").orderBy(minute)
    )

    def make_delta(event_minute: Column, signs: tuple[int, int, int]) -> Column:
        return F.struct(
            event_minute.alias("minute"),
            *(
                (F.col(name) * sign).alias(name)
                for name, sign in zip(metric_cols, signs)
            ),
        )

    deltas = F.array(
        make_delta(minute, (1, 1, 1)),
        make_delta(expiry, (-1, 0, -1)),
        make_delta(F.col("leaves"), (0, -1, 0)),
    )
    running_window = Window.partitionBy(keys).orderBy(minute)
    return (
        visits.withColumn("leaves", F.least(next_visit, expiry))
        .select(*keys, F.inline(deltas))
        .groupBy(*keys, minute)
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .withColumns({name: F.sum(name).over(running_window) for name in metric_cols})
    )


def duplicate_charges(txns: DataFrame, minutes: int = 5) -> DataFrame:
    """Find charges that repeat a card, merchant and amount within `minutes`, each with the first ID in its chain."""
    charge_key = [*CARD_KEY, "merchant_name", "amount_usd"]
    valid_txns = with_typed_columns(
        _valid_card_txns(
            txns.filter(all_non_empty("merchant_name") & rules.is_error_free())
        ),
        "amount_usd",
    )
    is_duplicate = F.col("gap_minutes") <= minutes
    chained = (
        ordered(
            valid_txns.filter(rules.has_positive_amount()).select(
                *charge_key, *_TIME_ORDER
            ),
            charge_key,
            _TIME_ORDER,
            txns.select(CARD_KEY),
        )
        .previous("before", F.struct(*_TIME_ORDER))
        .with_column("gap_minutes", minutes_between("before.txn_ts", "txn_ts"))
        .latest("first_id", F.when(is_duplicate, None).otherwise(F.col("record_id")))
        .rows()
    )
    previous_id = F.col("before.record_id").alias("previous_id")
    return chained.filter(is_duplicate).select(
        "record_id", previous_id, "first_id", "gap_minutes", "amount_usd"
    )


def rapid_state_changes(txns: DataFrame, minutes: int = 60) -> DataFrame:
    """Find consecutive in-person transactions on a card made in different states at most `minutes` apart."""
    in_person_txns = _valid_card_txns(
        txns.filter(all_non_empty("merchant_state") & rules.is_in_person())
    )
    with_state = in_person_txns.select(
        *CARD_KEY, *_TIME_ORDER, F.upper("merchant_state").alias("state")
    )
    with_previous = (
        ordered(with_state, CARD_KEY, _TIME_ORDER, txns.select(CARD_KEY))
        .previous("before", F.struct(*_TIME_ORDER, "state"))
        .rows()
    )
    transitions = with_previous.select(
        "record_id",
        F.col("before.record_id").alias("previous_id"),
        *CARD_KEY,
        "txn_ts",
        F.col("before.state").alias("from_state"),
        F.col("state").alias("to_state"),
        minutes_between("before.txn_ts", "txn_ts").alias("gap_minutes"),
    )
    return transitions.filter(
        (F.col("from_state") != F.col("to_state")) & (F.col("gap_minutes") <= minutes)
    )


def find_failure_streaks(txns: DataFrame, min_attempts: int = 3) -> DataFrame:
    """Find runs of at least `min_attempts` failures on a card, each with the success that ended it, if any."""
    failed = F.col("failed")
    card_txns = _valid_card_txns(txns.filter(F.isnotnull("errors")))
    attempts = card_txns.select(
        *CARD_KEY, *_TIME_ORDER, "is_fraud", (~rules.is_error_free()).alias("failed")
    )
    # Failures in one streak share the same next success, so it serves as the grouping key.
    newest_first = ordered(
        attempts, CARD_KEY, _TIME_ORDER, txns.select(CARD_KEY)
    ).reversed()
    with_success = newest_first.latest(
        "success", F.when(~failed, F.struct("record_id", "is_fraud"))
    ).rows()
    streaks = (
        with_success.filter(failed)
        .groupBy(*CARD_KEY, "success")
        .agg(
            F.min(F.struct(*_TIME_ORDER)).alias("first"),
            F.max("txn_ts").alias("ended_at"),
            F.count("*").alias("attempt_count"),
        )
    )
    return streaks.filter(F.col("attempt_count") >= min_attempts).select(
        F.col("first.record_id").alias("first_id"),
        *CARD_KEY,
        F.col("first.txn_ts").alias("started_at"),
        "ended_at",
        "attempt_count",
        F.col("success.record_id").alias("success_id"),
        F.col("success.is_fraud").alias("success_is_fraud"),
    )


def find_fraud_episodes(txns: DataFrame, gap_days: int = 7) -> DataFrame:
    """Group a card's frauds into episodes split by gaps over `gap_days`, and count the payments accepted in each."""
    relevant_txns = with_typed_columns(
        _valid_card_txns(txns.filter(rules.is_fraud() | rules.passes_label_rules())),
        "amount_usd",
    )
    dated_txns = relevant_txns.withColumn("date", F.col("txn_ts").cast("date"))
    episode_lookup = Lookup(
        _episode_days(dated_txns.filter(rules.is_fraud()), gap_days),
        [*CARD_KEY, "date"],
    )
    episode_txns = episode_lookup.attach(dated_txns).filter(
        F.col("txn_ts").between(F.col("started_at"), F.col("ended_at"))
    )
    fraud_merchant = F.when(
        rules.is_fraud() & all_non_empty("merchant_name"), F.col("merchant_name")
    )
    return episode_txns.groupBy(*CARD_KEY, "started_at", "ended_at").agg(
        F.count_if(rules.is_fraud()).alias("fraud_count"),
        F.count_distinct(fraud_merchant).alias("merchant_count"),
        total(F.when(rules.is_fraud() & rules.is_error_free(), positive_usd())).alias(
            "loss_usd"
        ),
        F.count_if(rules.is_accepted()).alias("accepted_count"),
    )


def _episode_days(frauds: DataFrame, gap_days: int) -> DataFrame:
    """Return one row per date of each episode, so that transactions can be matched to episodes with an equi-join.

    Frauds on the same date always share an episode, so a card's window partition needs only one row per date.
    """
    if gap_days < 1:
        raise ValueError("gap_days must be at least 1")
    daily_frauds = frauds.groupBy(*CARD_KEY, "date").agg(
        F.min("txn_ts").alias("first"), F.max("txn_ts").alias("last")
    )
    card_window = Window.partitionBy(CARD_KEY).orderBy("date")
    is_same_episode = F.col("first") <= F.lag("last").over(card_window) + F.lit(
        timedelta(days=gap_days)
    )
    episode_window = Window.partitionBy(*CARD_KEY, "started_at")
    return (
        daily_frauds.withColumn(
            "opening", F.when(is_same_episode, None).otherwise(F.col("first"))
        )
        .withColumn("started_at", F.max("opening").over(card_window))
        .withColumn("ended_at", F.max("last").over(episode_window))
        .withColumn(
            "until",
            F.coalesce(
                F.date_sub(F.lead("date").over(episode_window.orderBy("date")), 1),
                "date",
            ),
        )
        .select(
            *CARD_KEY,
            "started_at",
            "ended_at",
            F.explode(F.sequence("date", "until")).alias("date"),
        )
    )


def common_points_of_purchase(
    txns: DataFrame, days: int = 30, min_victims: int = 2
) -> DataFrame:
    """Find merchants where at least `min_victims` cards were used in the `days` before their first fraud."""
    card_txns = _valid_card_txns(txns)
    txn_ts = F.col("txn_ts")
    first_fraud_ts = F.col("onset")
    first_fraud_lookup = Lookup(
        card_txns.filter(rules.is_fraud())
        .groupBy(CARD_KEY)
        .agg(F.min(txn_ts).alias("onset")),
        CARD_KEY,
    )
    visits = first_fraud_lookup.attach(
        card_txns.filter(rules.is_not_fraud() & all_non_empty("merchant_name")), "left"
    )
    pre_fraud_ts = F.when(
        (txn_ts < first_fraud_ts)
        & (txn_ts >= first_fraud_ts - F.lit(timedelta(days=days))),
        txn_ts,
    )
    by_card = visits.groupBy("merchant_name", *CARD_KEY).agg(
        F.min(pre_fraud_ts).alias("first"), F.max(pre_fraud_ts).alias("last")
    )
    by_merchant = by_card.groupBy("merchant_name").agg(
        F.count("first").alias("victim_count"),
        F.count("*").alias("card_count"),
        safe_divide(F.count("first"), F.count("*")).alias("victim_share"),
        F.min("first").alias("first_visit"),
        F.max("last").alias("last_visit"),
    )
    return by_merchant.filter(F.col("victim_count") >= min_victims)
