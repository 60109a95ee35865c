"""Approximate aggregations using bounded-size sketches, where an exact result would require shuffling all keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import year_and_month
from tillstream.functions.money import VND_TYPE
from tillstream.functions.text import all_non_empty
from tillstream.operators.payments import accepted, filter_parseable
from tillstream.schema import CARD_KEY
from tillstream.sources.scratch import materialize

# 2^14 registers take at most 16 KB and have a standard error of 0.8%.
_REGISTER_BITS = 14
_SKETCH_SHARDS = 512
# Below this magnitude, a double can distinguish all amounts with two decimal places.
_DOUBLE_EXACT_LIMIT = 1e13


def card_sketch() -> Column:
    """Return an aggregate expression that builds a HyperLogLog sketch of distinct cards."""
    return F.hll_sketch_agg(F.xxhash64(*CARD_KEY), _REGISTER_BITS)


def daily_card_sketches(txns: DataFrame) -> DataFrame:
    """Return the accepted payment count and a sketch of the distinct `cards` for each date."""
    payments = filter_parseable(
        accepted(txns.filter(all_non_empty(*CARD_KEY))), "txn_date"
    )
    return payments.groupBy("txn_date").agg(
        F.count("*").alias("txn_count"), card_sketch().alias("cards")
    )


def active_cards(daily_sketches: DataFrame) -> DataFrame:
    """Roll up the daily sketches into payment counts and estimated distinct cards per day, month and year."""
    period_starts = [
        F.col("txn_date"),
        F.trunc("txn_date", "month"),
        F.trunc("txn_date", "year"),
    ]
    periods = F.explode(
        F.map_from_arrays(F.lit(["day", "month", "year"]), F.array(*period_starts))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("cards"))
    return (
        daily_sketches.select(
            periods.alias("level", "period_start"), "txn_count", "cards"
        )
        .groupBy("level", "period_start")
        .agg(F.sum("txn_count").alias("txn_count"), estimate.alias("card_estimate"))
    )


def payment_quantiles(
    payments: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Return each month's exact count, min and max, and percentiles with a rank error of at most n / `accuracy`."""
    month_keys = ["year", "month"]
    amounts = filter_parseable(payments, "txn_date").select(
        *year_and_month("txn_date"), "vnd"
    )
    vnd_double = F.col("vnd").cast("double")
    monthly = materialize(
        amounts.groupBy(month_keys).agg(
            F.count("*").alias("txn_count"),
            F.min("vnd").alias("min_vnd"),
            F.max("vnd").alias("max_vnd"),
            F.percentile_approx(
                vnd_double, [pct / 100 for pct in percentiles], accuracy
            ).alias("estimates"),
        )
    )
    estimates = {
        f"p{pct}_vnd": F.col("estimates")[index]
        for index, pct in enumerate(percentiles)
    }
    if monthly.filter(
        F.exists("estimates", lambda value: F.abs(value) >= _DOUBLE_EXACT_LIMIT)
    ).isEmpty():
        return monthly.withColumns(
            {name: value.cast(VND_TYPE) for name, value in estimates.items()}
        ).drop("estimates")

    # The sketch stores doubles, so very large estimates lose precision and must be matched back to an exact amount.
    # There are at most 2,400 months, so the broadcast is safe.
    exact_aggs = (
        F.min(F.when(vnd_double == value, F.col("vnd"))).alias(name)
        for name, value in estimates.items()
    )
    return (
        amounts.join(F.broadcast(monthly), month_keys)
        .groupBy(monthly.drop("estimates").columns)
        .agg(*exact_aggs)
    )


def heavy_merchants(txns: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find yearly heavy hitters: all merchants with at least `min_share` of the records, and none below half of that.

    A frequent-items sketch with 20 / `min_share` counters has an error below `min_share` / 4, regardless of record
    order, so the reporting threshold is 0.75 * `min_share`. Per-task sketches are merged in two stages because
    there are too few years to parallelize the merge.
    """
    num_counters = F.lit(int(20 / min_share))
    shard_sketches = (
        filter_parseable(txns.filter(all_non_empty("merchant_name")), "txn_date")
        .select(F.year("txn_date").alias("year"), "merchant_name")
        .withColumn("shard", F.spark_partition_id() % _SKETCH_SHARDS)
        .groupBy("year", "shard")
        .agg(
            F.count("*").alias("records"),
            F.call_function(
                "approx_top_k_accumulate", F.col("merchant_name"), num_counters
            ).alias("sketch"),
        )
    )
    yearly = (
        shard_sketches.groupBy("year")
        .agg(
            F.sum("records").alias("year_count"),
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), num_counters
            ).alias("sketch"),
        )
        .withColumn(
            "top",
            F.call_function(
                "approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / min_share))
            ),
        )
    )
    candidates = yearly.select(
        "year", "year_count", F.inline("top").alias("merchant_name", "count_estimate")
    )
    heavy_hitters = candidates.filter(
        F.col("count_estimate") >= F.col("year_count") * min_share * 0.75
    )
    return heavy_hitters.select("year", "merchant_name", "year_count", "count_estimate")
