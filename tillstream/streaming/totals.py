"""Streaming aggregates written to tables that a dashboard can query at any time.

These jobs set no watermark, because a payment must be counted no matter how late it arrives. State stays small
because it holds one row per period rather than per message. Each batch rewrites only the affected month partitions.
"""

from datetime import timedelta
from decimal import Decimal
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.dates import FIRST_YEAR, LAST_YEAR, format_year_month
from tillstream.functions.money import (
    DEFAULT_RATE,
    TOTAL_TYPE,
    VND_TYPE,
    convert_to_vnd,
    total_or_zero,
    total,
)
from tillstream.functions.text import all_non_empty
from tillstream.operators import statistics
from tillstream.operators.messages import parse
from tillstream.operators.payments import accepted, classify, filter_parseable
from tillstream.operators.sketches import card_sketch
from tillstream.operators.statistics import PERIOD_COLUMNS
from tillstream.schema import CARD_KEY, MESSAGE_KEY, MESSAGE_KEY_SCHEMA
from tillstream.session import temporary_setting
from tillstream.sources.folder import Folder
from tillstream.sources.formats import Parquet
from tillstream.sources.inputs import file_modification_time
from tillstream.sources.scratch import cached
from tillstream.sources.tables import AppendTable, PartitionedTable, PaymentStore
from tillstream.streaming.job import StreamJob

_PERIOD_TOTALS_SCHEMA = (
    f"year int, month int, day int, txn_count bigint, total_vnd {TOTAL_TYPE}"
)


def _open_period_table(folder: Folder, schema: str) -> PartitionedTable:
    return PartitionedTable(folder, Parquet(f"{schema}, period string", ("period",)))


def _period_partition_key() -> Column:
    """Build a key like '2023-07' from `year` and `month`: '2023' without a valid month, 'other' without a valid year."""
    year = F.col("year")
    month = F.when(
        F.col("month").between(1, 12), F.lpad(F.col("month").cast("string"), 2, "0")
    )
    return F.when(
        year.between(FIRST_YEAR, LAST_YEAR),
        F.concat_ws("-", year.cast("string"), month),
    ).otherwise("other")


class _StreamingAggregationJob(StreamJob):
    """Base job for streaming aggregations that upsert changed rows into a table by `keys`.

    Each state partition writes a file per batch, so keep `state_partitions` low when the state is small.
    If None, the session's shuffle partition count is used. The count cannot change after the first run.
    """

    keys: list[str]
    schema: str

    def __init__(self, folder: Folder, state_partitions: int | None = 4):
        super().__init__(folder)
        self.state_partitions = state_partitions
        self.table = _open_period_table(folder / "totals", self.schema)

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.table.upsert(label, batch, self.keys)

    def result(self) -> DataFrame:
        return self.table.read().drop("period")

    def _launch(self, source: DataFrame, **trigger) -> StreamingQuery:
        # There is no per-query option for this; the query copies the session config when it starts.
        conf_key = "spark.sql.shuffle.partitions"
        with temporary_setting(
            self.spark, conf_key, self.state_partitions or self.spark.conf.get(conf_key)
        ):
            return super()._launch(source, **trigger)


class DailyTotalsJob(_StreamingAggregationJob):
    """Aggregate the count and total amount of accepted payments by transaction date."""

    keys = PERIOD_COLUMNS
    schema = f"{_PERIOD_TOTALS_SCHEMA}, last_arrived_at timestamp_ntz"

    def __init__(
        self,
        folder: Folder,
        rate: Decimal = DEFAULT_RATE,
        state_partitions: int | None = 4,
    ):
        super().__init__(folder, state_partitions)
        self.rate = rate

    def transform(self, source: DataFrame) -> DataFrame:
        payments = accepted(parse(source)).withColumn("vnd", convert_to_vnd(self.rate))
        daily_totals = statistics.aggregate_daily(
            payments, F.max("arrived_at").alias("last_arrived_at")
        )
        return daily_totals.withColumn("period", _period_partition_key())


class StatusWindowsJob(_StreamingAggregationJob):
    """Aggregate message counts and USD totals by hourly arrival window and status."""

    keys = ["window_start", "status"]
    schema = f"window_start timestamp_ntz, status string, message_count bigint, total_usd {TOTAL_TYPE}"

    def transform(self, source: DataFrame) -> DataFrame:
        return (
            classify(parse(source))
            .withColumn("window_start", F.window("arrived_at", "1 hour")["start"])
            .groupBy(self.keys)
            .agg(
                F.count("*").alias("message_count"),
                total("amount_usd").alias("total_usd"),
            )
            .withColumn("period", format_year_month("window_start"))
        )


class CityCardsJob(_StreamingAggregationJob):
    """Count payments and estimate distinct cards by arrival month and city, keeping one HLL sketch per group."""

    keys = ["month_start", "merchant_city"]
    schema = (
        "month_start date, merchant_city string, txn_count bigint, card_estimate bigint"
    )

    def __init__(self, folder: Folder, state_partitions: int | None = None):
        super().__init__(folder, state_partitions)

    def transform(self, source: DataFrame) -> DataFrame:
        return (
            accepted(parse(source).filter(all_non_empty(*CARD_KEY)))
            .groupBy(
                F.trunc(F.col("arrived_at").cast("date"), "month").alias("month_start"),
                "merchant_city",
            )
            .agg(
                F.count("*").alias("txn_count"),
                F.hll_sketch_estimate(card_sketch()).alias("card_estimate"),
            )
            .withColumn("period", format_year_month("month_start"))
        )


class DailyCloseJob(StreamJob):
    """Aggregate payments that arrive before the daily cutoff into `closing`, and append late ones to `adjustments`."""

    def __init__(
        self,
        folder: Folder,
        closes_after: timedelta = timedelta(hours=30),
        rate: Decimal = DEFAULT_RATE,
    ):
        super().__init__(folder)
        self.closes_after = closes_after
        self.rate = rate
        self.closing = _open_period_table(
            folder / "closing",
            f"txn_date date, txn_count bigint, total_vnd {TOTAL_TYPE}",
        )
        self.adjustments = AppendTable(
            folder / "adjustments",
            Parquet(
                f"{MESSAGE_KEY_SCHEMA}, arrived_at timestamp_ntz, txn_date date, vnd {VND_TYPE}"
            ),
        )

    def transform(self, source: DataFrame) -> DataFrame:
        payments = filter_parseable(accepted(parse(source)), "txn_date")
        return payments.select(
            *MESSAGE_KEY,
            "arrived_at",
            "txn_date",
            convert_to_vnd(self.rate).alias("vnd"),
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        def merge_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
            return (
                stored.unionByName(new)
                .groupBy("period", "txn_date")
                .agg(*statistics.rollup_aggregates())
            )

        is_on_time = F.col("arrived_at") < F.col("txn_date").cast(
            "timestamp_ntz"
        ) + F.lit(self.closes_after)
        with cached(batch):
            self.adjustments.append(label, batch.filter(~is_on_time))
            daily_totals = (
                batch.filter(is_on_time)
                .groupBy("txn_date")
                .agg(*statistics.payment_aggregates())
            )
            self.closing.merge(
                label,
                daily_totals.withColumn("period", format_year_month("txn_date")),
                merge_totals,
            )

    def result(self) -> DataFrame:
        """Return on-time totals, late adjustments and the maximum lateness in days for each transaction date."""
        on_time_totals = self.closing.read().select(
            "txn_date",
            F.col("txn_count").alias("on_time_count"),
            F.col("total_vnd").alias("on_time_vnd"),
        )
        late_by_date = self.adjustments.read().groupBy("txn_date")
        late_totals = late_by_date.agg(
            F.count("*").alias("late_count"),
            total("vnd").alias("late_vnd"),
            F.max(F.datediff(F.col("arrived_at").cast("date"), "txn_date")).alias(
                "max_days_late"
            ),
        )
        daily_totals = on_time_totals.join(late_totals, "txn_date", "full").fillna(
            0, ["on_time_count", "late_count"]
        )
        return daily_totals.withColumns(
            {name: total_or_zero(name) for name in ("on_time_vnd", "late_vnd")}
        )


class StatisticsRefreshJob(StreamJob):
    """Keep daily, monthly and yearly statistics in sync with the payment store. A scheduler calls `refresh` daily.

    The source is the store's rows with a `stored_at` column. Only new files are read, and their aggregates are merged
    into the matching periods, so the cost of a run scales with the appended data rather than the store size. Each
    period also tracks its backfill totals separately, so that a new backfill can replace the previous one.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        stats_schema = f"{_PERIOD_TOTALS_SCHEMA}, last_stored_at timestamp_ntz, backfill_count bigint, backfill_vnd {TOTAL_TYPE}"
        self.table = _open_period_table(
            folder / "statistics", f"level string, {stats_schema}"
        )

    def refresh(self, store: PaymentStore) -> Self:
        """Ingest the store's newly appended files, and reprocess its backfill if it has changed."""
        self.drain(store.stream().withColumn("stored_at", file_modification_time()))
        if (backfill_version := store.backfill.stamp()) and not self.table.has(
            backfill_version
        ):
            backfill_count = F.col("backfill_count")
            backfill_vnd = F.col("backfill_vnd")
            retractions = (
                self.table.read()
                .filter(backfill_count > 0)
                .withColumns({"txn_count": -backfill_count, "total_vnd": -backfill_vnd})
            )
            backfill_stats = _compute_period_stats(
                store.backfill.read().withColumn("stored_at", file_modification_time())
            )
            changes = backfill_stats.union(retractions.select(backfill_stats.columns))
            backfill_columns = {
                "backfill_count": F.col("txn_count"),
                "backfill_vnd": F.col("total_vnd"),
            }
            self.table.merge(
                backfill_version,
                changes.withColumns(backfill_columns),
                _merge_period_stats,
            )
        return self

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.table.merge(label, _compute_period_stats(batch), _merge_period_stats)

    def result(self) -> DataFrame:
        return self.table.read().drop("period", "backfill_count", "backfill_vnd")


def _compute_period_stats(stored: DataFrame) -> DataFrame:
    daily_totals = statistics.aggregate_daily(
        filter_parseable(stored, "vnd"), F.max("stored_at").alias("last_stored_at")
    )
    rollups = statistics.roll_up(
        daily_totals, F.max("last_stored_at").alias("last_stored_at")
    )
    return rollups.withColumn("period", _period_partition_key())


def _merge_period_stats(stored: DataFrame, new: DataFrame) -> DataFrame:
    stats_by_period = stored.unionByName(new, allowMissingColumns=True).groupBy(
        "period", "level", *PERIOD_COLUMNS
    )
    backfill_aggregates = (
        F.sum(name).alias(name) for name in ("backfill_count", "backfill_vnd")
    )
    last_stored_at = F.max("last_stored_at").alias("last_stored_at")
    return stats_by_period.agg(
        *statistics.rollup_aggregates(), last_stored_at, *backfill_aggregates
    ).filter(F.col("txn_count") > 0)
