"""Data quality checks: raw field profiles, filter rejections, and missing or duplicate records in the pipeline."""

from datetime import timedelta
from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import rules
from tillstream.functions.dates import (
    epoch_micros,
    to_micros,
    period_keys,
    seconds_between,
    txn_date,
    year_and_month,
)
from tillstream.functions.money import positive_usd, total
from tillstream.functions.numbers import safe_divide
from tillstream.functions.text import all_non_empty, trim_blanks
from tillstream.operators.ordered import ordered
from tillstream.operators.payments import (
    with_columns_once,
    filter_parseable,
    with_typed_columns,
)
from tillstream.operators.skew import Lookup, find_hot_keys, repartition_by_row_count
from tillstream.operators.statistics import payment_aggregates
from tillstream.schema import CARD_KEY, FIELDS, STORE_COLUMNS
from tillstream.sources.scratch import materialize

# Two and ten minutes, an hour, a day, a week and thirty days.
_DELAY_THRESHOLDS_MINUTES = (2, 10, 60, 1440, 10_080, 43_200)


def profile_fields(df: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """Profile each string field: null, empty, padded and distinct counts, maximum length and most frequent value."""
    value, count = F.col("value"), F.col("count")

    def count_rows_where(condition):
        return F.coalesce(F.sum(F.when(condition, count)), F.lit(0))

    value_counts = (
        df.unpivot([], fields, "field", "value").groupBy("field", "value").count()
    )
    all_fields = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(fields)).alias("field")
    )
    most_frequent = F.min(
        F.when(all_non_empty("value"), F.struct(-count, value, count))
    )
    return (
        value_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(value == "").alias("empty_count"),
            count_rows_where(value != trim_blanks(value)).alias("padded_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(most_frequent["count"], F.lit(0)).alias("top_count"),
        )
    )


def filter_funnel(txns: DataFrame) -> DataFrame:
    """Count the records remaining after each payment filter rule per month, with accepted and rejected USD totals."""
    steps = {
        "not_fraud_count": rules.is_not_fraud(),
        "in_person_count": rules.is_in_person(),
        "error_free_count": rules.is_error_free(),
        "readable_count": F.isnotnull("amount_usd"),
        "accepted_count": rules.has_positive_amount(),
    }
    cumulative_filters = zip(steps, accumulate(steps.values(), and_))
    return (
        with_typed_columns(txns, "amount_usd")
        .groupBy(period_keys("year", "month"))
        .agg(
            F.count("*").alias("record_count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in cumulative_filters
            ),
            total(F.when(rules.is_accepted(), F.col("amount_usd"))).alias(
                "accepted_usd"
            ),
            total(F.when(rules.is_accepted(), None).otherwise(positive_usd())).alias(
                "rejected_usd"
            ),
        )
    )


def error_reasons(txns: DataFrame) -> DataFrame:
    """Aggregate by month and reason in `errors`: record and card counts, USD total and share of the month's records."""
    month_keys = period_keys("year", "month")
    reasons = F.array_distinct(
        F.array_remove(F.transform(F.split("errors", ","), trim_blanks), "")
    )
    failed = with_columns_once(
        with_typed_columns(txns.filter(all_non_empty("errors")), "amount_usd"),
        reasons=reasons,
    )
    by_reason = (
        failed.withColumn("reason", F.explode("reasons"))
        .groupBy(F.struct(*month_keys).alias("period"), "reason")
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if(F.size("reasons") == 1).alias("sole_count"),
            F.count_distinct(
                *(F.when(all_non_empty(name), F.col(name)) for name in CARD_KEY)
            ).alias("card_count"),
            total(positive_usd()).alias("attempted_usd"),
        )
    )
    # A struct key makes the join null-safe, so unparseable years and months still match.
    by_month = (
        txns.groupBy(month_keys)
        .count()
        .select(F.struct("year", "month").alias("period"), "count")
    )
    share = safe_divide(F.col("txn_count"), F.col("count")).alias("record_share")
    return by_reason.join(by_month, "period").select(
        "period.*", *by_reason.drop("period").columns, share
    )


def find_count_mismatches(export: DataFrame, topic: DataFrame) -> DataFrame:
    """Return the combinations of the 15 fields whose counts differ between export and topic, with both counts."""
    combined = export.select(*FIELDS, F.lit(True).alias("exported")).union(
        topic.select(*FIELDS, F.lit(False))
    )
    count_aggs = F.count_if("exported").alias("export_count"), F.count_if(
        ~F.col("exported")
    ).alias("topic_count")
    hot_keys = find_hot_keys(combined.select(FIELDS))
    hot_df, non_hot_df = (
        hot_keys.split(combined) if hot_keys else (combined.limit(0), combined)
    )
    # Nearly all combinations are unique, so a partial aggregation would hold a task's entire input in memory.
    subsets = hot_df, repartition_by_row_count(non_hot_df, FIELDS, combined.count())
    counts = DataFrame.union(
        *(subset.groupBy(FIELDS).agg(*count_aggs) for subset in subsets)
    )
    return counts.filter(F.col("export_count") != F.col("topic_count"))


def reconcile_by_date(export: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Count the topic's matched, missing and surplus records per date, given the output of `find_count_mismatches`."""
    date = txn_date().alias("txn_date")
    shortfall = F.col("export_count") - F.col("topic_count")
    entries = export.select(
        date, F.lit(1).alias("exported"), F.lit(0).alias("shortfall")
    ).union(mismatches.select(date, F.lit(0), shortfall))
    exported = F.sum("exported")
    missing = F.sum(F.greatest("shortfall", F.lit(0)))
    surplus = F.sum(F.greatest(-F.col("shortfall"), F.lit(0)))
    return entries.groupBy("txn_date").agg(
        exported.alias("export_count"),
        (exported - missing + surplus).alias("topic_count"),
        (exported - missing).alias("matched_count"),
        missing.alias("missing_count"),
        surplus.alias("surplus_count"),
    )


def find_replayed_batches(
    store: DataFrame, lookback: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find batches that exactly duplicate one appended within `lookback`, with the amount they add to the reports.

    Each batch is fingerprinted by its row count and two sums of 64-bit row hashes. Sums are order-independent,
    account for duplicate rows and support partial aggregation, so no task has to hold an entire batch.
    """
    row_json = F.to_json(F.struct(*STORE_COLUMNS))
    hashes = {
        f"hash_{seed}": F.xxhash64(F.lit(seed), row_json).cast("decimal(28,0)")
        for seed in (1, 2)
    }
    batches = materialize(
        with_typed_columns(store, "vnd")
        .withColumns(hashes)
        .groupBy("stored_at")
        .agg(
            F.count("*").alias("row_count"),
            total("vnd").alias("excess_vnd"),
            *(F.sum(h).alias(h) for h in hashes),
        )
    )
    # Add a marker row at the start of each batch's lookback window. The next identical batch is the original.
    is_append = F.col("is_append")
    timeline = batches.withColumn(
        "is_append", F.explode(F.lit([False, True]))
    ).withColumn(
        "at",
        epoch_micros("stored_at") - F.when(is_append, 0).otherwise(to_micros(lookback)),
    )
    descending = ordered(
        timeline, ["row_count", *hashes], ["at", "is_append"]
    ).reversed()
    matched = descending.latest(
        "original_at", F.when(is_append, F.col("stored_at"))
    ).rows()
    replays = matched.filter(~is_append & (F.col("original_at") < F.col("stored_at")))
    return replays.select("stored_at", "original_at", "row_count", "excess_vnd")


def net_of_replays(store: DataFrame) -> DataFrame:
    """Return monthly payment counts and totals, both as reported and excluding replayed batches."""
    replays = Lookup(
        find_replayed_batches(store).select("stored_at", "original_at"), ["stored_at"]
    )
    net_vnd = F.when(F.isnull("original_at"), F.col("vnd"))
    return (
        replays.attach(filter_parseable(store, "vnd"), "left")
        .groupBy(period_keys("year", "month"))
        .agg(
            *payment_aggregates(),
            F.count(net_vnd).alias("net_count"),
            total(net_vnd).alias("net_vnd"),
        )
    )


def find_misread_appends(store: DataFrame, factor: int = 100) -> DataFrame:
    """Find batches whose typical payment is more than `factor` times smaller than that of the median batch.

    All payments in a batch are converted at the same rate, so a misparsed separator makes them all 1,000x too small.
    `level` is the batch's geometric mean divided by the median of those means, which is robust to bad batches.
    """
    payments = filter_parseable(store, "vnd").filter(F.col("vnd") > 0)
    batches = materialize(
        payments.groupBy("stored_at").agg(
            *payment_aggregates(), F.avg(F.ln("vnd")).alias("log")
        )
    )
    # Rounding leaves at most a few thousand distinct logarithms, which bounds the median's aggregation state.
    median_log = batches.agg(F.median(F.round("log", 2))).scalar()
    scored = batches.select(
        "stored_at",
        "txn_count",
        "total_vnd",
        F.exp(F.col("log") - median_log).alias("level"),
    )
    return scored.filter(F.col("level") < 1 / factor)


def arrival_delays(
    payments: DataFrame, thresholds: tuple[int, ...] = _DELAY_THRESHOLDS_MINUTES
) -> DataFrame:
    """Aggregate late payments by arrival month and delay threshold, in minutes after the transaction time.

    A stream that used the threshold as its allowed lateness would drop these payments.
    """
    delay_seconds = seconds_between(F.col("txn_ts"), F.col("arrived_at"))
    num_exceeded = sum(
        (delay_seconds > 60 * threshold).cast("int") for threshold in thresholds
    ).alias("exceeded")
    delay_buckets = (
        filter_parseable(payments, "txn_ts")
        .groupBy(*year_and_month("arrived_at"), num_exceeded)
        .agg(F.count("*").alias("payments"), F.sum("amount_usd").alias("usd"))
    )
    is_late = F.col("exceeded") > F.col("place")
    return (
        delay_buckets.select(
            "*", F.posexplode(F.lit(sorted(thresholds))).alias("place", "limit_minutes")
        )
        .groupBy("year", "month", "limit_minutes")
        .agg(
            F.sum("payments").alias("txn_count"),
            F.sum(F.when(is_late, F.col("payments")).otherwise(0)).alias("late_count"),
            total(F.when(is_late, F.col("usd"))).alias("late_usd"),
        )
    )
