"""Payment store jobs: backfill, snapshot publishing, reporting, compaction and restatement."""

import uuid
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import year_and_month
from tillstream.functions.money import (
    DEFAULT_RATE,
    RATE_TYPE,
    TOTAL_TYPE,
    USD_TYPE,
    VND_TYPE,
    convert_to_vnd,
    total,
)
from tillstream.jobs.checks import expect_row_count
from tillstream.operators import statistics
from tillstream.operators.payments import (
    accepted,
    convert,
    filter_parseable,
    process,
    with_typed_columns,
)
from tillstream.operators.rates import with_book_rate
from tillstream.schema import FIELDS, STORE_COLUMNS, require_columns, string_schema
from tillstream.sources.folder import Folder
from tillstream.sources.formats import Parquet
from tillstream.sources.scratch import materialize, scratch_scope
from tillstream.sources.tables import (
    PartitionedTable,
    PaymentStore,
    SnapshotTable,
    open_payment_snapshot,
)


def backfill(
    export_df: DataFrame, target: Folder, rate: Decimal = DEFAULT_RATE
) -> PaymentStore:
    """Write the payments from a full export to the store, overwriting any previous backfill."""
    require_columns(export_df, FIELDS)
    store = PaymentStore(target)
    store.backfill.replace(process(export_df, rate))
    return store


def publish_snapshot(store: PaymentStore, target: Folder) -> SnapshotTable:
    """Overwrite the shared snapshot with the store's current contents. No-op if the store is missing or unchanged."""
    snapshot = open_payment_snapshot(target)
    stamp = store.stamp()
    if stamp != snapshot.stamp() and store.exists():
        snapshot.replace(store.read(), stamp=stamp)
    return snapshot


class Report:
    """Daily, monthly and yearly counts and totals in `table`. Rows with an unparseable amount go to `set_aside`."""

    def __init__(self, folder: Folder):
        schema = f"level string, year int, month int, day int, txn_count bigint, total_vnd {TOTAL_TYPE}"
        self.table = SnapshotTable(folder / "statistics", Parquet(schema))
        self.set_aside = open_payment_snapshot(folder / "set_aside")

    def rebuild(self, store_df: DataFrame, stamp: str = "") -> DataFrame:
        """Parse the store's rows once, overwrite both tables and return the new report."""
        invalid_row = F.when(F.isnull("vnd"), F.struct(*STORE_COLUMNS)).alias(
            "unreadable"
        )
        with scratch_scope(store_df.sparkSession):
            parsed_df = materialize(
                with_typed_columns(store_df, "vnd").select(
                    *statistics.PERIOD_COLUMNS, "vnd", invalid_row
                )
            )
            self.set_aside.replace(
                parsed_df.filter(F.isnull("vnd")).select("unreadable.*")
            )
            self.table.replace(
                statistics.roll_up(
                    statistics.aggregate_daily(parsed_df.filter(F.isnotnull("vnd")))
                ),
                stamp=stamp,
            )
        return self.table.read()

    def follow(self, snapshot: SnapshotTable) -> DataFrame:
        """Return the report for a snapshot, rebuilding it only if the snapshot was replaced since the last build."""
        stamp = snapshot.stamp() or ""
        return (
            self.table.read()
            if stamp == self.table.stamp()
            else self.rebuild(snapshot.read(), stamp)
        )


class CompactStore:
    """A typed Parquet copy of the store: `area=table` partitioned by year and month, invalid rows in `area=quarantine`.

    Both areas preserve the original string columns, with year and month renamed to `year_text` and `month_text`.
    """

    _TEXT_NAMES = {"year": "year_text", "month": "month_text"}

    def __init__(self, folder: Folder):
        raw_schema = string_schema(
            self._TEXT_NAMES.get(name, name) for name in STORE_COLUMNS
        )
        schema = f"{raw_schema}, txn_date date, txn_ts timestamp_ntz, vnd {VND_TYPE}, area string, year int, month int"
        self.table = SnapshotTable(folder, Parquet(schema, ("area", "year", "month")))

    def rebuild(self, store_df: DataFrame) -> None:
        """Rewrite the store's rows, publishing the result only if its row count matches the input."""
        is_valid = F.isnotnull("txn_date") & F.isnotnull("vnd")
        partition_cols = {
            "area": F.when(is_valid, "table").otherwise("quarantine"),
            "year": F.when(is_valid, F.year("txn_date")),
            "month": F.when(is_valid, F.month("txn_date")),
        }
        df = (
            with_typed_columns(store_df, "txn_date", "txn_ts", "vnd")
            .withColumnsRenamed(self._TEXT_NAMES)
            .withColumns(partition_cols)
        )
        # Rebalancing coalesces a small month into one file and splits a large month across tasks.
        self.table.replace(
            df.hint("rebalance", *partition_cols),
            check=expect_row_count(store_df.count()),
        )

    def inventory(self) -> DataFrame:
        """Return the row count, total and date range per month, plus one row with the quarantine count."""
        df = self.table.read()
        row_count = F.count("*").alias("row_count")
        monthly_df = (
            df.filter(F.col("area") == "table")
            .groupBy("area", "year", "month")
            .agg(
                row_count,
                total("vnd").alias("total_vnd"),
                F.min("txn_date").alias("first_date"),
                F.max("txn_date").alias("last_date"),
            )
        )
        quarantine_df = df.filter(F.col("area") == "quarantine").agg(
            F.lit("quarantine").alias("area"), row_count
        )
        return monthly_df.unionByName(quarantine_df, allowMissingColumns=True)


class MonthlyStore:
    """Payments partitioned by year and month. USD and original VND amounts are kept so months can be restated."""

    def __init__(self, folder: Folder):
        schema = f"""
            {string_schema(["card", "merchant_name", "merchant_city"])}, txn_date date, txn_ts timestamp_ntz,
            amount_usd {USD_TYPE}, original_vnd {VND_TYPE}, restated_rate {RATE_TYPE}, amount_vnd {VND_TYPE}, year int, month int
        """
        self.table = PartitionedTable(folder, Parquet(schema, ("year", "month")))

    def fill(self, export_df: DataFrame, rate: Decimal = DEFAULT_RATE) -> None:
        """Convert the export's payments with a valid date at a fixed rate and overwrite their month partitions."""
        payments_df = convert(
            with_typed_columns(
                filter_parseable(accepted(export_df), "txn_date"), "txn_ts"
            ),
            rate,
        ).drop("year", "month")
        initial_cols = {
            "original_vnd": F.col("amount_vnd"),
            "restated_rate": F.lit(None),
        }
        output_df = payments_df.select("*", *year_and_month("txn_date")).withColumns(
            initial_cols
        )
        self.table.replace_partitions(f"fill-{uuid.uuid4().hex}", output_df)

    def restate(self, rates_df: DataFrame, start: date, end: date) -> None:
        """Restate whole months from `start` to `end` inclusive, using the book rate as of each payment's timestamp.

        Payments with no matching rate keep their current amount. Other partitions are neither read nor written.
        """
        month_indices = range(
            start.year * 12 + start.month - 1, end.year * 12 + end.month
        )
        with_rate_df = with_book_rate(
            self.table.read([(idx // 12, idx % 12 + 1) for idx in month_indices]),
            rates_df,
        )
        restated_cols = {
            "amount_vnd": F.coalesce(convert_to_vnd(F.col("rate")), "amount_vnd"),
            "restated_rate": F.coalesce("rate", "restated_rate"),
        }
        self.table.replace_partitions(
            f"restate-{uuid.uuid4().hex}", with_rate_df.withColumns(restated_cols)
        )

    def summary(self) -> DataFrame:
        """Return the payment count, restated count, and original and current VND totals per month."""
        by_month = self.table.read().groupBy("year", "month")
        return by_month.agg(
            F.count("*").alias("txn_count"),
            F.count("restated_rate").alias("restated_count"),
            total("original_vnd").alias("old_total_vnd"),
            total("amount_vnd").alias("total_vnd"),
        )
