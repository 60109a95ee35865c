"""Payment counts and totals by calendar period.

Payments have the store's string columns and their amount in `vnd`. Every report first reduces them to one row per
day or month using partial aggregation, so window inputs are bounded by the number of calendar periods.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.dates import period_keys
from tillstream.functions.money import total_or_zero, total
from tillstream.functions.numbers import safe_divide
from tillstream.functions.text import all_non_empty
from tillstream.operators.payments import filter_parseable, with_typed_columns

PERIOD_COLUMNS = ["year", "month", "day"]


def payment_aggregates() -> list[Column]:
    """Return the `txn_count` and `total_vnd` aggregate expressions for individual payments."""
    return [F.count("*").alias("txn_count"), total("vnd").alias("total_vnd")]


def rollup_aggregates() -> list[Column]:
    """Return the `txn_count` and `total_vnd` aggregate expressions for pre-aggregated rows."""
    return [
        F.sum("txn_count").alias("txn_count"),
        total("total_vnd").alias("total_vnd"),
    ]


def aggregate_daily(
    payments: DataFrame, *extra_aggs: Column, by: tuple[str, ...] = ()
) -> DataFrame:
    """Compute daily counts, totals and `extra_aggs`. Invalid (February 30) and unparseable days also get rows."""
    return payments.groupBy(*by, *period_keys(*PERIOD_COLUMNS)).agg(
        *payment_aggregates(), *extra_aggs
    )


def roll_up(
    daily: DataFrame, *extra_aggs: Column, by: tuple[str, ...] = ()
) -> DataFrame:
    """Add monthly and yearly subtotals to daily rows. `level` distinguishes a subtotal from an unparseable period."""
    level = (
        F.when(F.grouping("day") == 0, "day")
        .when(F.grouping("month") == 0, "month")
        .otherwise("year")
    )
    grouped = daily.groupingSets(
        [[*by, *PERIOD_COLUMNS[:depth]] for depth in (3, 2, 1)], *by, *PERIOD_COLUMNS
    )
    report = grouped.agg(level.alias("level"), *rollup_aggregates(), *extra_aggs)
    return report.select("level", *report.drop("level").columns)


def aggregate_monthly(payments: DataFrame) -> DataFrame:
    """Compute monthly counts and totals, with month-over-month and year-over-year ratios of the total."""
    monthly = payments.groupBy(period_keys("year", "month")).agg(*payment_aggregates())
    month_index = F.when(
        F.col("month").between(1, 12),
        F.col("year").cast("bigint") * 12 + F.col("month"),
    )
    report = monthly.withColumn("number", month_index)
    for name, lag_months in {"month_ratio": 1, "year_ratio": 12}.items():
        prior_total = F.max("total_vnd").over(
            Window.orderBy("number").rangeBetween(-lag_months, -lag_months)
        )
        report = report.withColumn(
            name,
            F.when(F.isnotnull("number"), safe_divide(F.col("total_vnd"), prior_total)),
        )
    return report.drop("number")


def aggregate_yearly(payments: DataFrame) -> DataFrame:
    """Compute yearly counts and totals, with the mean payment, merchant count, active day count and peak day."""
    merchant = F.when(all_non_empty("merchant_name"), F.col("merchant_name")).alias(
        "merchant"
    )
    df = with_typed_columns(payments, "txn_date").select(
        *period_keys("year"), "txn_date", merchant, "vnd"
    )
    # One scan produces a row per day and a row per merchant; only the daily rows contribute to the yearly totals.
    subtotals = df.groupingSets(
        [["year", "txn_date"], ["year", "merchant"]], "year", "txn_date", "merchant"
    ).agg(
        F.when(F.grouping("merchant") == 1, F.count("*")).alias("txn_count"),
        F.when(F.grouping("merchant") == 1, total("vnd")).alias("total_vnd"),
    )
    peak_sort_key = F.when(
        F.isnotnull("txn_date"), F.struct(-F.col("total_vnd"), "txn_date", "total_vnd")
    )
    return subtotals.groupBy("year").agg(
        *rollup_aggregates(),
        safe_divide(F.sum("total_vnd"), F.sum("txn_count")).alias("mean_vnd"),
        F.count("merchant").alias("merchant_count"),
        F.count("txn_date").alias("active_days"),
        F.min(peak_sort_key)["txn_date"].alias("peak_date"),
        F.min(peak_sort_key)["total_vnd"].alias("peak_vnd"),
    )


def fill_calendar(daily: DataFrame, date_col: str) -> DataFrame:
    """Add a row of nulls for each missing date between the first and last date. Expects one row per date."""
    gap_end = F.coalesce(
        F.date_sub(F.lead(date_col).over(Window.orderBy(date_col)), 1), date_col
    )
    filled = daily.withColumn("_until", gap_end).withColumn(
        "_day", F.explode(F.sequence(date_col, "_until"))
    )
    metrics = (
        F.when(F.col("_day") == F.col(date_col), F.col(c)).alias(c)
        for c in daily.drop(date_col).columns
    )
    return filled.select(F.col("_day").alias(date_col), *metrics)


def running_totals(payments: DataFrame) -> DataFrame:
    """Return a gap-filled daily series with month-to-date, year-to-date and rolling 7-day totals."""
    daily = fill_calendar(
        filter_parseable(payments, "txn_date")
        .groupBy("txn_date")
        .agg(*payment_aggregates()),
        "txn_date",
    )
    running_window = Window.orderBy("txn_date")
    windows = {
        "month_to_date_vnd": running_window.partitionBy(F.trunc("txn_date", "month")),
        "year_to_date_vnd": running_window.partitionBy(F.year("txn_date")),
        "last_7_days_vnd": running_window.rowsBetween(-6, 0),
    }
    series = daily.fillna(0, ["txn_count"]).withColumn(
        "total_vnd", total_or_zero("total_vnd")
    )
    return series.withColumns(
        {name: F.sum("total_vnd").over(window) for name, window in windows.items()}
    )


def weekday_hour_profile(payments: DataFrame) -> DataFrame:
    """Return the count, total, active day count and peak daily count for each of the 168 hours of the week."""
    hourly = (
        filter_parseable(payments, "txn_ts")
        .groupBy(
            F.col("txn_ts").cast("date").alias("date"), F.hour("txn_ts").alias("hour")
        )
        .agg(*payment_aggregates())
        .groupBy((F.weekday("date") + 1).alias("weekday"), "hour")
        .agg(
            *rollup_aggregates(),
            F.count("*").alias("active_days"),
            F.max("txn_count").alias("peak_count"),
        )
    )
    all_hours = payments.sparkSession.range(7 * 24, numPartitions=1).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"),
        (F.col("id") % 24).cast("int").alias("hour"),
    )
    profile = all_hours.join(hourly, ["weekday", "hour"], "left")
    return profile.fillna(0, ["txn_count", "active_days", "peak_count"]).withColumn(
        "total_vnd", total_or_zero("total_vnd")
    )
