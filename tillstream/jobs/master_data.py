"""Incrementally loaded master data tables: the outlet directory and the exchange rate history."""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import format_year_month, timestamp_literal
from tillstream.functions.money import RATE_TYPE
from tillstream.operators import rates
from tillstream.operators.merchants import (
    OUTLET_KEY,
    OUTLET_DETAILS,
    merge_outlets,
    to_outlet_entries,
)
from tillstream.operators.rate_checks import intervals
from tillstream.schema import string_schema
from tillstream.sources.folder import Folder
from tillstream.sources.formats import Parquet
from tillstream.sources.scratch import cached, scratch_scope
from tillstream.sources.tables import PartitionedTable


class OutletDirectory:
    """One row per merchant and city, with its latest details. Late-arriving records never overwrite newer values.

    Each load rewrites the affected buckets. For a large directory, set `buckets` to several times the number of
    outlets per load. The bucket count must not change between loads.
    """

    def __init__(self, folder: Folder, buckets: int = 8):
        self.buckets = buckets
        detail_type = "struct<txn_ts timestamp_ntz, record_id bigint, value string>"
        schema = f"""
            {string_schema(OUTLET_KEY)}, first_seen timestamp_ntz, last_seen timestamp_ntz, txn_count bigint,
            {", ".join(f"{name} {detail_type}" for name in OUTLET_DETAILS)}, bucket int
        """
        self.table = PartitionedTable(folder, Parquet(schema, ("bucket",)))

    def apply(self, load_id: str, txns_df: DataFrame) -> None:
        """Upsert a load into the affected buckets. Reapplying the same `load_id` is a no-op."""

        def merge_and_bucket(df: DataFrame) -> DataFrame:
            return merge_outlets(df).withColumn(
                "bucket", F.pmod(F.xxhash64(*OUTLET_KEY), F.lit(self.buckets))
            )

        if not self.table.has(load_id):
            updates_df = merge_and_bucket(to_outlet_entries(txns_df))
            self.table.merge(
                load_id,
                updates_df,
                lambda stored, new: merge_and_bucket(stored.unionByName(new)),
            )

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .withColumns({name: F.col(name)["value"] for name in OUTLET_DETAILS})
            .drop("bucket")
        )


class RateHistory:
    """Exchange rate history, stored as validity intervals during which the rate was constant.

    The rate from every fetch is also stored, because a late-arriving page can split any interval. Both tables are
    partitioned by month, and a load recomputes only the intervals in its time range and the adjacent one on each side.
    """

    def __init__(self, folder: Folder):
        fetch_schema = (
            f"fetched_at timestamp_ntz, fetch_id bigint, rate {RATE_TYPE}, month string"
        )
        interval_schema = f"valid_from timestamp_ntz, valid_to timestamp_ntz, rate {RATE_TYPE}, fetch_count bigint, month string"
        self.fetches = PartitionedTable(
            folder / "fetches", Parquet(fetch_schema, ("month",))
        )
        self.intervals = PartitionedTable(
            folder / "intervals", Parquet(interval_schema, ("month",))
        )

    def merge(self, pages_df: DataFrame) -> None:
        """Merge rate pages, including late-arriving ones. Reloading is idempotent and completes an interrupted load."""

        def merge_fetches(stored: DataFrame, new: DataFrame) -> DataFrame:
            return rates.deduplicate_fetches(stored.unionByName(new)).withColumn(
                "month", format_year_month("fetched_at")
            )

        load_id = uuid.uuid4().hex
        fetches_df = (
            rates.extract_rates(pages_df)
            .drop("outcome")
            .withColumn("month", format_year_month("fetched_at"))
        )
        with scratch_scope(pages_df.sparkSession), cached(fetches_df):
            min_ts, max_ts = fetches_df.agg(
                F.min("fetched_at"), F.max("fetched_at")
            ).first()
            if min_ts is not None:
                self.fetches.merge(load_id, fetches_df, merge_fetches)
                self._rebuild_around(
                    load_id, timestamp_literal(min_ts), timestamp_literal(max_ts)
                )

    def read(self) -> DataFrame:
        return self.intervals.read().drop("month")

    def _rebuild_around(self, load_id: str, min_ts: Column, max_ts: Column) -> None:
        stored_df = self.intervals.read()
        valid_from = F.col("valid_from")
        start_expr = F.coalesce(F.max(F.when(valid_from < min_ts, valid_from)), min_ts)
        start, stop = stored_df.agg(
            start_expr, F.min(F.when(valid_from > max_ts, F.col("valid_to")))
        ).first()
        first_month, last_month = (
            ts.isoformat()[: len("yyyy-MM")] for ts in (start, stop or datetime.max)
        )
        months = [
            (month,)
            for (month,) in self.fetches.partitions()
            if first_month <= month <= last_month
        ]
        end_expr = (
            timestamp_literal(stop) if stop else F.lit(None).cast("timestamp_ntz")
        )

        def in_rebuild_range(ts: Column) -> Column:
            return (ts >= timestamp_literal(start)) & F.coalesce(
                ts < end_expr, F.lit(True)
            )

        rebuilt_df = intervals(
            self.fetches.read(months).filter(in_rebuild_range(F.col("fetched_at")))
        ).withColumns(
            {
                "valid_to": F.coalesce("valid_to", end_expr),
                "month": format_year_month("valid_from"),
            }
        )
        unchanged_df = self.intervals.read(months).filter(~in_rebuild_range(valid_from))
        self.intervals.replace_partitions(
            load_id, unchanged_df.unionByName(rebuilt_df), emptied=months
        )
