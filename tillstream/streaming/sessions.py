"""Incremental sessionization of card activity, with support for arbitrarily late messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import TOTAL_TYPE
from tillstream.operators.activity import merge_sessions, build_partial_sessions
from tillstream.operators.messages import parse
from tillstream.schema import CARD_KEY, string_schema
from tillstream.sources.folder import Folder
from tillstream.sources.formats import Parquet
from tillstream.sources.scratch import cached
from tillstream.sources.tables import PartitionedTable
from tillstream.streaming.job import StreamJob

# ISO date prefix patterns for the nested partition periods, from finest to coarsest.
DAY_PARTITION_FORMATS = ("yyyy-MM-dd", "yyyy-MM", "yyyy")
MONTH_PARTITION_FORMATS = DAY_PARTITION_FORMATS[1:]
_ALL_TIME_PARTITION = "all"

_SESSION_SCHEMA = f"""
    {string_schema(CARD_KEY)}, started_at timestamp_ntz, ended_at timestamp_ntz,
    txn_count bigint, failed_count bigint, total_usd {TOTAL_TYPE}, period string, bucket int
"""


class SessionJob(StreamJob):
    """Group each card's transactions into sessions, splitting on inactivity gaps longer than `gap_minutes`.

    Sessions are partitioned by the shortest period that contains the session plus the gap on either side, and by
    a hash of the card key into a fixed number of `buckets`. A message can therefore only merge with sessions in its
    card's bucket and in the periods containing its timestamp. Each batch merges and rewrites only those partitions,
    so no in-memory session state or watermark is needed.
    """

    def __init__(
        self,
        folder: Folder,
        gap_minutes: int = 30,
        periods: tuple[str, ...] = DAY_PARTITION_FORMATS,
        buckets: int = 16,
    ):
        if not 0 < gap_minutes <= 24 * 60:
            raise ValueError("gap_minutes must be between 1 and a day")
        super().__init__(folder)
        self.gap_minutes = gap_minutes
        self.periods = periods
        self.bucket = F.pmod(F.xxhash64(*CARD_KEY), F.lit(buckets))
        self.table = PartitionedTable(
            folder / "sessions", Parquet(_SESSION_SCHEMA, ("period", "bucket"))
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        with cached(
            build_partial_sessions(parse(batch), self.gap_minutes)
        ) as partial_sessions:
            candidate_periods = F.array(
                *self._periods_of(F.col("started_at")),
                *self._periods_of(F.col("ended_at")),
            )
            exploded = partial_sessions.withColumns(
                {"period": F.explode(candidate_periods), "bucket": self.bucket}
            )
            affected_partitions = self.table.partitions_of(exploded)
            sessions = merge_sessions(
                self.table.read(affected_partitions)
                .select(partial_sessions.columns)
                .union(partial_sessions),
                self.gap_minutes,
            )
            partitioned_sessions = sessions.withColumns(
                {"period": self._home(), "bucket": self.bucket}
            )
            self.table.replace_partitions(
                label, partitioned_sessions, emptied=affected_partitions
            )

    def result(self) -> DataFrame:
        return self.table.read().drop("period", "bucket")

    def _periods_of(self, timestamp: Column) -> list[Column]:
        iso_date = timestamp.cast("date").cast("string")
        return [
            *(F.substring(iso_date, 1, len(pattern)) for pattern in self.periods),
            F.lit(_ALL_TIME_PARTITION),
        ]

    def _home(self) -> Column:
        gap = F.lit(timedelta(minutes=self.gap_minutes))
        period_pairs = zip(
            self._periods_of(F.col("started_at") - gap),
            self._periods_of(F.col("ended_at") + gap),
        )
        return F.coalesce(
            *(
                F.when(start_period == end_period, start_period)
                for start_period, end_period in period_pairs
            )
        )
