"""Spending reports by merchant and city, and merchant master data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import rules
from tillstream.functions.dates import year_and_month
from tillstream.functions.numbers import safe_divide
from tillstream.functions.text import normalise_city_name, all_non_empty, merchant_key
from tillstream.operators.ordered import Ordered, ordered
from tillstream.operators.payments import with_columns_once, filter_parseable
from tillstream.operators.skew import Lookup
from tillstream.operators.statistics import (
    rollup_aggregates,
    payment_aggregates,
    aggregate_daily,
    roll_up,
)
from tillstream.sources.scratch import materialize

OUTLET_KEY = ["merchant_name", "merchant_city"]
OUTLET_DETAILS = ["merchant_state", "zip", "mcc"]


def _rank_by_value(totals: DataFrame, keys: list[str]) -> Ordered:
    """Add `merchant_rank` within each key, ordered by descending value and then by name."""
    df = materialize(totals).withColumn("falling", -F.col("total_vnd"))
    return ordered(df, keys, ["falling", "merchant_name"]).numbered("merchant_rank")


def period_totals(payments: DataFrame) -> DataFrame:
    """Aggregate each merchant's payment count and value by day, month and year."""
    group_keys = ("merchant_name",)
    return roll_up(
        aggregate_daily(payments.filter(all_non_empty(*group_keys)), by=group_keys),
        by=group_keys,
    )


def top_by_month(payments: DataFrame, top: int = 10) -> DataFrame:
    """Return each month's top merchants by value, with their rank among all merchants in the previous month."""
    dated = filter_parseable(
        payments.filter(all_non_empty("merchant_name")), "txn_date"
    )
    totals = dated.groupBy(*year_and_month("txn_date"), "merchant_name").agg(
        *payment_aggregates()
    )
    month_index = F.col("year") * 12 + F.col("month")
    rank = F.col("merchant_rank")
    ranked = materialize(
        _rank_by_value(totals, ["year", "month"]).rows().drop("falling")
    )
    # The lookup has at most `top` rows per calendar month, and previous ranks are joined only for those rows.
    join_keys = ["merchant_name", "month_before"]
    top_merchants = Lookup(
        ranked.filter(rank <= top).withColumn("month_before", month_index - 1),
        join_keys,
        stored=True,
    )
    previous_ranks = top_merchants.attach(
        ranked.select(
            "merchant_name",
            month_index.alias("month_before"),
            rank.alias("previous_rank"),
        )
    )
    return top_merchants.table.join(
        previous_ranks.select(*join_keys, "previous_rank"), join_keys, "left"
    ).select(
        "year",
        "month",
        "merchant_rank",
        "merchant_name",
        "txn_count",
        "total_vnd",
        "previous_rank",
    )


def concentration(payments: DataFrame) -> DataFrame:
    """Rank all merchants by value and compute their individual and cumulative shares of the total."""
    totals = (
        payments.filter(all_non_empty("merchant_name"))
        .groupBy("merchant_name")
        .agg(*payment_aggregates())
    )
    value = F.col("total_vnd")
    ranked = (
        _rank_by_value(totals, [])
        .running_sum("so_far", value)
        .key_sum("overall", value)
        .rows()
    )
    return ranked.select(
        *totals.columns,
        "merchant_rank",
        safe_divide(value, F.col("overall")).alias("value_share"),
        safe_divide(F.col("so_far"), F.col("overall")).alias("cumulative_share"),
    )


def payment_percentiles(
    payments: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 95)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of each merchant's payments from cumulative value counts."""
    merchant_payments = payments.filter(all_non_empty("merchant_name"))
    value_counts = merchant_payments.groupBy("merchant_name", "vnd").count()
    cumulative_counts = (
        ordered(
            value_counts,
            ["merchant_name"],
            ["vnd"],
            census=merchant_payments.select("merchant_name"),
        )
        .running_sum("reached", F.col("count"))
        .key_sum("txn_count", F.col("count"))
        .rows()
    )

    def build_percentile_agg(percentile: int):
        meets_rank = F.col("reached") * 100 >= F.col("txn_count") * percentile
        return F.min(F.when(meets_rank, F.col("vnd"))).alias(f"p{percentile}_vnd")

    return cumulative_counts.groupBy("merchant_name", "txn_count").agg(
        *map(build_percentile_agg, percentiles), F.max("vnd").alias("max_vnd")
    )


def city_shares(payments: DataFrame) -> DataFrame:
    """Compute each city's monthly count, value and value share. Names are normalised after pre-aggregation."""
    month_keys = ["year", "month"]
    dated = filter_parseable(payments, "txn_date")
    raw_city_totals = dated.groupBy(*year_and_month("txn_date"), "merchant_city").agg(
        *payment_aggregates()
    )
    city_totals = (
        raw_city_totals.withColumn("city", normalise_city_name(F.col("merchant_city")))
        .groupBy(*month_keys, "city")
        .agg(*rollup_aggregates())
    )
    with_totals = (
        ordered(materialize(city_totals), month_keys, ["city"])
        .key_sum("month_vnd", F.col("total_vnd"))
        .rows()
    )
    return with_totals.select(
        *city_totals.columns,
        safe_divide(F.col("total_vnd"), F.col("month_vnd")).alias("value_share"),
    )


def error_spikes(
    txns: DataFrame,
    days: int = 28,
    factor: int = 3,
    min_failed: int = 3,
    min_baseline: int = 5,
) -> DataFrame:
    """Find the days on which a merchant's failure rate exceeds `factor` times its rate over the preceding `days`."""
    attempts = filter_parseable(
        txns.filter(all_non_empty("merchant_name") & F.isnotnull("errors")), "txn_date"
    )
    daily_counts = attempts.groupBy("merchant_name", "txn_date").agg(
        F.count("*").alias("txn_count"),
        F.count_if(~rules.is_error_free()).alias("failed_count"),
    )
    baseline_window = (
        Window.partitionBy("merchant_name")
        .orderBy(F.unix_date("txn_date"))
        .rangeBetween(-days, -1)
    )
    with_baseline = daily_counts.withColumns(
        {
            "baseline_count": F.sum("txn_count").over(baseline_window),
            "baseline_failed": F.sum("failed_count").over(baseline_window),
        }
    )
    # Compare the rates by cross-multiplying. Use decimals because the products can overflow 64 bits.
    failed, baseline_failed = (
        F.col(name).cast("decimal(18,0)")
        for name in ("failed_count", "baseline_failed")
    )
    is_spike = (
        failed * F.col("baseline_count") > baseline_failed * F.col("txn_count") * factor
    )
    return with_baseline.filter(
        (failed >= min_failed) & (F.col("baseline_count") >= min_baseline) & is_spike
    )


def to_outlet_entries(txns: DataFrame) -> DataFrame:
    """Convert each record to an outlet directory entry, versioning each attribute by timestamp and record ID."""
    details = (
        F.when(
            all_non_empty(name),
            F.struct("txn_ts", "record_id", F.col(name).alias("value")),
        ).alias(name)
        for name in OUTLET_DETAILS
    )
    return filter_parseable(txns.filter(all_non_empty(*OUTLET_KEY)), "txn_ts").select(
        *OUTLET_KEY,
        F.col("txn_ts").alias("first_seen"),
        F.col("txn_ts").alias("last_seen"),
        F.lit(1).cast("bigint").alias("txn_count"),
        *details,
    )


def merge_outlets(entries: DataFrame) -> DataFrame:
    """Merge entries into one per outlet, keeping the latest attributes. The merge is commutative and associative."""
    return entries.groupBy(OUTLET_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("txn_count").alias("txn_count"),
        *(F.max(name).alias(name) for name in OUTLET_DETAILS),
    )


def resolve_names(txns: DataFrame) -> DataFrame:
    """Map each merchant name to `resolved_name`, the most frequent spelling with the same normalised key.

    Matching uses only the key, which avoids pairwise comparisons. Names that differ by a letter or a branch
    number are not merged, because they can belong to different merchants.
    """
    spellings = (
        txns.filter(all_non_empty("merchant_name"))
        .groupBy("merchant_name")
        .agg(F.count("*").alias("txn_count"))
    )
    name, key = F.col("merchant_name"), F.col("key")
    keyed = materialize(with_columns_once(spellings, key=merchant_key(name)))
    keyed = keyed.withColumn("key", F.when(key == "", name).otherwise(key))
    sort_key = F.struct(
        -F.col("txn_count"), F.length(name), name == F.upper(name), name
    )
    merchants = keyed.groupBy("key").agg(
        F.min_by(name, sort_key).alias("resolved_name"),
        F.count("*").alias("spelling_count"),
        F.sum("txn_count").alias("resolved_txn_count"),
    )
    resolved = Lookup(merchants, ["key"]).attach(keyed)
    return resolved.select(
        name, "resolved_name", "txn_count", "spelling_count", "resolved_txn_count"
    )
