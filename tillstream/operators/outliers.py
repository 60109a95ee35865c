"""Outlier detection for transaction amounts, by cardholder or merchant category code (MCC).

Counts, sums and sums of squares are computed on integer cents. They are exact in any aggregation order, so an
amount exactly on a threshold is classified deterministically.
"""

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate
from math import isqrt, sqrt
from operator import mul

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import rules
from tillstream.functions.money import USD_TYPE, usd_to_cents
from tillstream.functions.numbers import safe_divide
from tillstream.functions.text import all_non_empty
from tillstream.operators.ordered import ordered
from tillstream.operators.payments import accepted, filter_parseable
from tillstream.operators.skew import Lookup
from tillstream.sources.scratch import materialize

_MOMENT_COLUMNS = ["n", "sum", "squares"]


def _to_wide_decimal(value: Column) -> Column:
    return value.cast("decimal(38,0)")


def _moment_aggregates(weight: Column) -> list[Column]:
    """Return aggregates for the count, sum and sum of squares of `cents`, weighting each row by `weight`."""
    weighted = _to_wide_decimal(F.col("cents")) * weight
    return [
        F.sum(weight).alias("n"),
        F.sum(weighted).alias("sum"),
        F.sum(weighted * F.col("cents")).alias("squares"),
    ]


def _product(*factors: Column) -> Column:
    return reduce(mul, map(_to_wide_decimal, factors))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _is_outlier_candidate(deviations: int) -> Column:
    """Prefilter `cents` for outliers with a wide rounding tolerance. Doubles are much faster than exact decimals."""
    amount, mean, mean_square = F.col("cents").cast("double"), *(
        safe_divide(F.col(m), F.col("n")) for m in _MOMENT_COLUMNS[1:]
    )
    tolerance = 1e-9 * (amount * amount + mean_square)
    return (amount - mean) * (amount - mean) + tolerance >= deviations**2 * (
        mean_square - mean * mean - tolerance
    )


def user_outliers(
    txns: DataFrame, days: int = 90, min_history: int = 10, deviations: int = 4
) -> DataFrame:
    """Find purchases more than `deviations` standard deviations above the user's mean over the preceding `days`."""
    valid_txns = filter_parseable(
        txns.filter(all_non_empty("user_id") & rules.is_error_free()),
        "txn_date",
        "amount_usd",
    )
    purchases = valid_txns.filter(rules.has_positive_amount()).withColumn(
        "cents", usd_to_cents()
    )
    daily_stats = purchases.groupBy("user_id", "txn_date").agg(
        *_moment_aggregates(F.lit(1)), F.max("cents").alias("cents")
    )

    # Compute rolling sums as the difference of two running sums, so the cost is independent of the window length.
    user_window = Window.partitionBy("user_id").orderBy(F.unix_date("txn_date"))
    preceding_window, expired_window = (
        user_window.rangeBetween(Window.unboundedPreceding, end)
        for end in (-1, -days - 1)
    )
    history = daily_stats.withColumns(
        {
            name: F.sum(name).over(preceding_window)
            - F.coalesce(F.sum(name).over(expired_window), F.lit(0))
            for name in _MOMENT_COLUMNS
        }
    )

    n, total, sum_squares = map(F.col, _MOMENT_COLUMNS)
    # Centre amounts on the floor of the mean, where mean = `floor_mean` + `remainder` / n. This keeps every term
    # within 38 digits for a history of up to 10^12 purchases of any amount.
    floor_mean, remainder, centred_sum_squares = map(
        F.col, ["centre", "rest", "scatter"]
    )
    history = history.filter((n >= min_history) & _is_outlier_candidate(deviations))
    history = history.withColumns(
        {"centre": _integer_divide(total, n), "rest": total % n}
    )
    history = history.withColumn(
        "scatter", sum_squares - _product(floor_mean, total + remainder)
    ).filter(centred_sum_squares > 0)
    history = history.withColumn(
        "stddev",
        F.sqrt(
            (
                centred_sum_squares
                - remainder
                + safe_divide(_product(remainder, n - remainder), n)
            )
            / (n - 1)
        ),
    )

    delta = F.col("cents") - floor_mean
    threshold_sq = F.lit(deviations**2)
    z_score = safe_divide(delta - safe_divide(remainder, n), F.col("stddev"))
    # (n - 1) (delta - remainder / n)^2 - threshold_sq (centred_sum_squares - remainder^2 / n)
    # equals `integer_term` + `numerator` / n^2.
    integer_term = (
        _product(n - 1, delta, delta)
        - _product(2 * delta, remainder)
        - _product(threshold_sq, centred_sum_squares)
    )
    numerator = _product(2 * delta, remainder, n) + _product(
        remainder, remainder, n - 1 + threshold_sq * n
    )
    is_outlier = (delta > 0) & (
        integer_term + _integer_divide(numerator + _product(n, n) - 1, _product(n, n))
        > 0
    )

    # Only the few days whose largest purchase is an outlier are joined back to the purchases.
    outlier_days = Lookup(
        history.filter(is_outlier).drop("cents"), ["user_id", "txn_date"]
    )
    return (
        outlier_days.attach(purchases)
        .filter(is_outlier)
        .select(
            "record_id",
            "user_id",
            "amount_usd",
            n.alias("history_count"),
            (safe_divide(total, n) / 100).alias("mean_usd"),
            (F.col("stddev") / 100).alias("stddev_usd"),
            z_score.alias("z_score"),
        )
    )


def compute_inlier_limits(
    txns: DataFrame, deviations: int = 3, tail_values: int = 50_000
) -> DataFrame:
    """Compute inlier bounds and statistics per MCC by sigma-clipping accepted amounts until convergence.

    Clipping only affects the tails of the distribution, so each task iterates over an MCC's `tail_values` lowest
    and highest distinct amounts, with the rest aggregated into one middle bucket. If a bound falls inside that
    bucket, Spark applies it to the full data and recomputes the tails.
    """
    payments = accepted(txns.filter(all_non_empty("mcc")))
    amount_counts = materialize(
        payments.groupBy("mcc", usd_to_cents().alias("cents")).count()
    )
    iteration_results = []
    while True:
        iteration_results.append(
            materialize(
                _trim_outliers(
                    _summarize_tails_and_middle(amount_counts, tail_values), deviations
                )
            )
        )
        unconverged = (
            iteration_results[-1].filter(~F.col("settled")).select("mcc", "low", "high")
        )
        if unconverged.isEmpty():
            break
        within_bounds = (
            Lookup(unconverged, ["mcc"])
            .attach(amount_counts)
            .filter(F.col("cents").between(F.col("low"), F.col("high")))
        )
        amount_counts = materialize(within_bounds.drop("low", "high"))

    def get_converged_value(name: str) -> Column:
        return F.max_by(name, "settled")

    return (
        reduce(DataFrame.union, iteration_results)
        .groupBy("mcc")
        .agg(
            F.max("given").alias("txn_count"),
            F.sum("removals").cast("int").alias("rounds"),
            get_converged_value("kept").alias("kept_count"),
            (get_converged_value("mean") / 100).alias("mean_usd"),
            F.when(
                get_converged_value("kept") > 1, get_converged_value("stddev") / 100
            ).alias("stddev_usd"),
            (_to_wide_decimal(get_converged_value("low")) / 100)
            .cast(USD_TYPE)
            .alias("low_usd"),
            (_to_wide_decimal(get_converged_value("high")) / 100)
            .cast(USD_TYPE)
            .alias("high_usd"),
        )
    )


def _summarize_tails_and_middle(
    amount_counts: DataFrame, tail_values: int
) -> DataFrame:
    """Aggregate each MCC into at most 2 * `tail_values` + 1 buckets, each with its `low`, `high` and moments."""
    rank = F.col("place")
    ranked = (
        ordered(amount_counts, ["mcc"], ["cents"])
        .numbered("place")
        .key_sum("places", F.lit(1))
        .rows()
    )
    is_tail = (rank <= tail_values) | (rank > F.col("places") - tail_values)
    return ranked.groupBy("mcc", F.when(is_tail, rank).alias("piece")).agg(
        F.min("cents").alias("low"),
        F.max("cents").alias("high"),
        *_moment_aggregates(F.col("count")),
    )


def _trim_outliers(buckets: DataFrame, deviations: int) -> DataFrame:
    """Tighten each MCC's bounds until they converge (`settled`) or one falls inside the middle bucket."""

    def trim_group(group: pa.Table) -> pa.Table:
        columns = group.sort_by("low").to_pydict()
        lows, highs = columns["low"], columns["high"]
        prefix_sums = [
            list(accumulate(map(int, columns[name]), initial=0))
            for name in _MOMENT_COLUMNS
        ]
        low, high, start, stop, trim_rounds = lows[0], highs[-1], 0, len(lows), 0
        converged = False
        while not converged and low <= lows[start] and highs[stop - 1] <= high:
            n, total, sum_squares = (sums[stop] - sums[start] for sums in prefix_sums)
            variance_numerator = n * sum_squares - total**2
            degrees_of_freedom = max(n - 1, 1)
            # An amount x is an inlier if |n * x - total| <= `scaled_threshold`.
            scaled_threshold = isqrt(
                deviations**2 * n * variance_numerator // degrees_of_freedom
            )
            low = max(lows[start], -((scaled_threshold - total) // n))
            high = min(highs[stop - 1], (total + scaled_threshold) // n)
            converged = (low, high) == (lows[start], highs[stop - 1])
            trim_rounds += not converged
            start, stop = bisect_left(highs, low), bisect_right(lows, high)
        progress = {
            "mcc": columns["mcc"][0],
            "given": prefix_sums[0][-1],
            "removals": trim_rounds,
            "settled": converged,
        }
        stats = {
            "low": low,
            "high": high,
            "kept": n,
            "mean": total / n,
            "stddev": sqrt(variance_numerator / (n * degrees_of_freedom)),
        }
        return pa.Table.from_pylist([progress | stats])

    return buckets.groupBy("mcc").applyInArrow(
        trim_group,
        "mcc string, given bigint, removals bigint, settled boolean, "
        "low bigint, high bigint, kept bigint, mean double, stddev double",
    )
