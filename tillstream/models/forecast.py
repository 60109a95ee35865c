"""Multiplicative forecast of daily payment count and value: recent level * seasonal change * weekday factor."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.money import total_or_zero
from tillstream.functions.numbers import safe_divide
from tillstream.operators.payments import filter_parseable
from tillstream.operators.statistics import payment_aggregates
from tillstream.sources.scratch import materialize

_LEVEL_DAYS = 28
# 52 weeks, so that a day is compared with the same weekday a year earlier.
_YEAR_DAYS = 364
# Cap each day's mean payment at this multiple of the rolling median of daily means, so that a single outlier
# does not dominate the level. Counts are not capped.
_MAX_MEAN_TO_TYPICAL_RATIO = 5
_DAYS_AROUND = 7


def forecast(payments: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Forecast `days` days from `start` using only earlier payments, and return the forecast alongside the actuals."""
    if not 0 < days <= _YEAR_DAYS - _LEVEL_DAYS:
        raise ValueError(f"days must be between 1 and {_YEAR_DAYS - _LEVEL_DAYS}")
    daily = materialize(
        filter_parseable(payments, "txn_date")
        .groupBy("txn_date")
        .agg(*payment_aggregates())
    )
    history = _build_history(daily, start)
    predicted = F.col("level") * F.coalesce("step", F.lit(1.0)) * F.col("factor")
    by_weekday = (
        _estimate_weekday_factors(history)
        .join(_estimate_level(history), "measure")
        .join(_estimate_seasonal_change(history, days), "measure", "left")
        .groupBy("weekday")
        .pivot("measure", ["forecast_count", "forecast_vnd"])
        .agg(F.first(predicted))
    )
    horizon = daily.sparkSession.range(days, numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("txn_date")
    )
    return (
        horizon.join(daily, "txn_date", "left")
        .join(by_weekday, F.weekday("txn_date") == F.col("weekday"), "left")
        .select(
            "txn_date",
            F.col("txn_count").alias("actual_count"),
            total_or_zero("total_vnd").alias("actual_vnd"),
            "forecast_count",
            "forecast_vnd",
        )
        .fillna(0, ["actual_count", "forecast_count", "forecast_vnd"])
    )


def _build_history(daily: DataFrame, start: date) -> DataFrame:
    """Return one row per `measure` and past day with payments, where `age` 1 is the day before `start`."""
    past = daily.withColumn("age", F.datediff(F.lit(start), "txn_date")).filter(
        F.col("age") >= 1
    )
    daily_mean = safe_divide(F.col("total_vnd"), F.col("txn_count"))
    rolling_median = F.percentile_approx(daily_mean, 0.5).over(
        Window.orderBy("age").rowsBetween(-_DAYS_AROUND, _DAYS_AROUND)
    )
    measures = past.select(
        F.weekday("txn_date").alias("weekday"),
        "age",
        F.col("txn_count").cast("double").alias("forecast_count"),
        (
            F.col("txn_count")
            * F.least(daily_mean, rolling_median * _MAX_MEAN_TO_TYPICAL_RATIO)
        ).alias("forecast_vnd"),
    )
    return measures.unpivot(["weekday", "age"], None, "measure", "value").filter(
        F.col("value") > 0
    )


def _estimate_level(history: DataFrame) -> DataFrame:
    """Return the daily mean over the last four weeks, or over the full history if it is shorter."""
    recent_total = F.sum(F.when(F.col("age") <= _LEVEL_DAYS, F.col("value")))
    return history.groupBy("measure").agg(
        (recent_total / F.least(F.max("age"), F.lit(_LEVEL_DAYS))).alias("level")
    )


def _estimate_weekday_factors(history: DataFrame) -> DataFrame:
    """Return each weekday's total relative to the mean across all seven days of the week."""
    weekday_totals = history.groupBy("measure", "weekday").agg(
        F.sum("value").alias("value")
    )
    return weekday_totals.withColumn(
        "factor",
        7 * F.col("value") / F.sum("value").over(Window.partitionBy("measure")),
    )


def _estimate_seasonal_change(history: DataFrame, days: int) -> DataFrame:
    """Estimate the ratio of the forecast period to the four weeks before it, from prior years with data for both.

    Any part of a change that persisted a year later is treated as trend rather than seasonality, and is excluded.
    """
    shifted_age = F.col("age") + days - 1
    day_offset = shifted_age % _YEAR_DAYS

    def daily_mean(in_period: Column, period_days: int) -> Column:
        return F.when(
            F.count_if(in_period) > period_days / 2,
            F.sum(F.when(in_period, F.col("value"))) / period_days,
        )

    yearly_means = history.groupBy(
        "measure", F.floor(shifted_age / _YEAR_DAYS).alias("years_ago")
    ).agg(
        daily_mean(day_offset < days, days).alias("after"),
        daily_mean(day_offset.between(days, days + _LEVEL_DAYS - 1), _LEVEL_DAYS).alias(
            "before"
        ),
    )
    next_year_level = F.lag("before").over(
        Window.partitionBy("measure").orderBy("years_ago")
    )
    low = F.least("before", next_year_level)
    high = F.greatest("before", next_year_level)
    deseasonalized = F.greatest(low, F.least("after", high))
    with_baseline = yearly_means.withColumn("base", deseasonalized).dropna()
    return with_baseline.groupBy("measure").agg(
        safe_divide(F.sum("after"), F.sum("base")).alias("step")
    )
