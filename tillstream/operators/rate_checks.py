"""Exchange rate history, spikes and outages, and their impact on payments."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.dates import year_and_month
from tillstream.functions.money import (
    DEFAULT_RATE,
    convert_to_vnd,
    total_or_zero,
    total,
)
from tillstream.operators.asof import join_latest
from tillstream.operators.ordered import ordered
from tillstream.operators.payments import with_typed_columns
from tillstream.operators.rates import with_arrival_rate, with_book_rate
from tillstream.operators.statistics import fill_calendar
from tillstream.sources.scratch import materialize

_FETCHES_PER_BLOCK = 4096


def intervals(fetches: DataFrame) -> DataFrame:
    """Merge consecutive fetches with the same rate, including null, into intervals. `fetched_at` must be unique."""
    is_interval_start = F.isnull("before") | ~F.col("before.rate").eqNullSafe(
        F.col("rate")
    )
    with_intervals = (
        ordered(fetches, [], ["fetched_at"])
        .previous("before", F.struct("rate"))
        .latest("valid_from", F.when(is_interval_start, F.col("fetched_at")))
        .reversed()
        .previous("next_at", F.col("fetched_at"))
        .rows()
    )
    return with_intervals.groupBy("valid_from").agg(
        F.max_by("next_at", "fetched_at").alias("valid_to"),
        F.max("rate").alias("rate"),
        F.count("*").alias("fetch_count"),
    )


def daily_summary(fetches: DataFrame) -> DataFrame:
    """Return fetch counts and the open, close, low, high and forward-filled rate for each calendar day."""
    sort_key = F.when(F.isnotnull("rate"), F.struct("fetched_at", "fetch_id"))
    daily = fetches.groupBy(F.col("fetched_at").cast("date").alias("rate_date")).agg(
        F.count("*").alias("fetch_count"),
        F.count_if(F.isnull("rate")).alias("failed_count"),
        F.min_by("rate", sort_key).alias("open_rate"),
        F.max_by("rate", sort_key).alias("close_rate"),
        F.min("rate").alias("low_rate"),
        F.max("rate").alias("high_rate"),
    )
    all_days = fill_calendar(daily, "rate_date").fillna(
        0, ["fetch_count", "failed_count"]
    )
    # An unpartitioned window is safe here: there is one row per day, regardless of the number of fetches.
    running_window = Window.orderBy("rate_date")
    return all_days.withColumn(
        "carried_rate", F.last("close_rate", ignorenulls=True).over(running_window)
    )


def with_baseline(
    fetches: DataFrame, lookback: int = 9, block_size: int = _FETCHES_PER_BLOCK
) -> DataFrame:
    """Return the fetches that have a rate, with the lower median of up to `lookback` preceding rates as `baseline`.

    Blocks of consecutive fetches are processed in parallel; each gets a copy of the preceding rows its window needs.
    """
    pos = F.col("place")
    numbered = (
        ordered(fetches.filter(F.isnotnull("rate")), [], ["fetched_at", "fetch_id"])
        .numbered("place")
        .rows()
    )
    block_id = F.floor(pos / block_size)
    with_blocks = numbered.withColumn(
        "block", F.explode(F.sequence(block_id, F.floor((pos + lookback) / block_size)))
    )
    lookback_window = (
        Window.partitionBy("block").orderBy(pos).rowsBetween(-lookback, -1)
    )
    median = F.get(
        F.sort_array("recent"), F.floor((F.size("recent") - 1) / 2).cast("int")
    )
    return (
        with_blocks.withColumn("recent", F.collect_list("rate").over(lookback_window))
        .filter(F.col("block") == block_id)
        .select("fetch_id", "fetched_at", "rate", median.alias("baseline"))
    )


def find_rate_spikes(
    fetches: DataFrame, payments: DataFrame, tolerance: Decimal = Decimal("0.05")
) -> DataFrame:
    """Find fetches whose relative deviation from the baseline exceeds `tolerance`, with affected payment totals."""
    fetches = materialize(fetches)
    spikes = with_baseline(fetches).filter(
        F.abs(F.col("rate") - F.col("baseline")) > F.abs("baseline") * tolerance
    )
    return _with_affected_payments(
        spikes,
        with_arrival_rate(payments.select("arrived_at", "amount_usd"), fetches),
        "fetch_id",
    )


def find_rate_outages(rate_history: DataFrame, payments: DataFrame) -> DataFrame:
    """Find intervals without a rate, with the count and total of the payments that arrived during each."""
    outages = materialize(
        rate_history.filter(F.isnull("rate")).select(
            F.col("valid_from").alias("started_at"),
            F.col("valid_to").alias("ended_at"),
            F.col("fetch_count").alias("failed_fetches"),
        )
    )
    joined = join_latest(
        payments.select("arrived_at", "amount_usd"), "arrived_at", outages, "started_at"
    )
    affected_payments = joined.filter(
        F.isnull("ended_at") | (F.col("arrived_at") < F.col("ended_at"))
    )
    return _with_affected_payments(outages, affected_payments, "started_at")


def _with_affected_payments(
    incidents: DataFrame, payments: DataFrame, join_key: str
) -> DataFrame:
    affected = payments.groupBy(join_key).agg(
        F.count("*").alias("affected_count"), F.sum("amount_usd").alias("affected_usd")
    )
    joined = incidents.join(affected, join_key, "left")
    return joined.fillna(0, ["affected_count"]).withColumn(
        "affected_usd", total_or_zero("affected_usd")
    )


def compare_policies(
    payments: DataFrame, rate_book: DataFrame, fixed_rate: Decimal = DEFAULT_RATE
) -> DataFrame:
    """Compare monthly totals converted at a fixed rate, the arrival-time rate and the transaction-time rate.

    Only payments that have both book rates are summed, so that the three totals cover the same payments.
    """
    typed_payments = with_typed_columns(payments, "txn_ts").select(
        "arrived_at", "txn_ts", "amount_usd"
    )
    arrival_priced = with_book_rate(typed_payments, rate_book, "arrived_at").drop(
        "valid_from"
    )
    priced = with_book_rate(
        arrival_priced.withColumnRenamed("rate", "arrival_rate"), rate_book, "txn_ts"
    )
    has_both_rates = F.isnotnull("arrival_rate") & F.isnotnull("rate")
    policies = {
        "fixed_vnd": fixed_rate,
        "arrival_vnd": F.col("arrival_rate"),
        "event_vnd": F.col("rate"),
    }
    return priced.groupBy(year_and_month("arrived_at")).agg(
        F.count("*").alias("txn_count"),
        F.count_if(has_both_rates).alias("compared_count"),
        *(
            total(F.when(has_both_rates, convert_to_vnd(rate))).alias(name)
            for name, rate in policies.items()
        ),
    )
