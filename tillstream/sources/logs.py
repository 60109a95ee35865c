"""Append-only logs that a stream writes and queries in every batch, at a cost that does not grow with history."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import to_micros
from tillstream.sources.folder import Folder
from tillstream.sources.formats import Parquet
from tillstream.sources.tables import AppendTable, PartitionedTable

# Session config: number of batches a log accumulates before compacting them.
MAX_UNCOMPACTED_BATCHES_KEY = "spark.tillstream.looseBatches"

# Above this many periods, a single listing is faster than checking whether each partition exists.
_MAX_ENUMERATED_PERIODS = 64


class PartitionedLog:
    """A log whose per-batch directories (`loose`) are periodically compacted into `filed`, by integer key `part`."""

    def __init__(self, folder: Folder, schema: str, partition_expr: Column):
        self.loose = AppendTable(folder / "loose", Parquet(schema))
        self.filed = PartitionedTable(
            folder / "filed", Parquet(f"{schema}, part bigint", ("part",))
        )
        self.part = partition_expr

    def append(self, label: str, df: DataFrame) -> DataFrame:
        """Append a batch, unless it is a retry of the latest one, and return its stored rows."""
        if not self.loose.has(label):
            self._file_loose_batches()
            self.loose.append(label, df)
        return self.loose.read_batch(label)

    def read(self, partitions: Iterable[tuple] | None = None) -> DataFrame:
        """Read the whole log, or the given partitions plus all uncompacted batches."""
        labels = self.loose.labels()
        uncompacted_labels = [] if self._are_filed(labels) else labels
        return (
            self.filed.read(partitions)
            .drop("part")
            .union(self.loose.read_batch(*uncompacted_labels))
        )

    def _file_loose_batches(self) -> None:
        labels = self.loose.labels()
        if len(labels) >= int(
            self.loose.spark.conf.get(MAX_UNCOMPACTED_BATCHES_KEY, "30")
        ) or self._are_filed(labels):
            self.filed.merge(
                labels[-1],
                self.loose.read().withColumn("part", self.part),
                DataFrame.unionByName,
            )
            for label in labels:
                self.loose.withdraw(label)

    def _are_filed(self, labels: list[str]) -> bool:
        """Check if the batches are compacted. For crash safety, compaction commits under the label removed last."""
        return bool(labels) and self.filed.has(labels[-1])


class TimePartitionedLog(PartitionedLog):
    """A log queried by its `at` column (epoch microseconds) and partitioned into fixed-length periods."""

    def __init__(self, folder: Folder, schema: str, period: timedelta):
        super().__init__(folder, f"at bigint, {schema}", period_number(period))
        self.period = period
        # High-water mark: holds a single marker named after the end of the latest non-empty period.
        self._horizon = folder / "_horizon"

    def extend(self, label: str, df: DataFrame) -> range:
        """Append a batch, advance the high-water mark, and return the batch's time range."""
        time_range = get_time_range(self.append(label, df), F.col("at"))
        new_marker = self._horizon / str(
            time_range.stop + -time_range.stop % to_micros(self.period)
        )
        if not (markers := self._horizon.glob("*")):
            new_marker.create()
        elif time_range.stop > int(markers[0]):
            (self._horizon / markers[0]).rename_to(new_marker)
        return time_range

    def so_far(self, time_range: range) -> range:
        """Clamp the end of a time range to the high-water mark recorded by `extend`."""
        return range(
            time_range.start, min([time_range.stop, *map(int, self._horizon.glob("*"))])
        )

    def during(self, time_range: range) -> DataFrame:
        return self.read(
            get_partitions_in_range(self.so_far(time_range), self.period, self.filed)
        ).filter(in_time_range(time_range))


def period_number(period: timedelta) -> Column:
    return F.call_function(
        "div",
        F.col("at") - F.pmod("at", F.lit(to_micros(period))),
        F.lit(to_micros(period)),
    )


def get_partitions_in_range(
    time_range: range, period: timedelta, table: PartitionedTable
) -> list[tuple]:
    """Return the partitions that may contain rows in a time range, for a table partitioned by `period_number`."""
    period_numbers = range(
        time_range.start // to_micros(period),
        (time_range.stop - 1) // to_micros(period) + 1,
    )
    if len(period_numbers) > _MAX_ENUMERATED_PERIODS:
        return [
            partition
            for partition in table.partitions()
            if int(partition[0]) in period_numbers
        ]
    return [(number,) for number in period_numbers]


def get_time_range(df: DataFrame, time_col: Column) -> range:
    min_time, max_time = df.agg(F.min(time_col), F.max(time_col)).first()
    return range(0) if min_time is None else range(min_time, max_time + 1)


def in_time_range(time_range: range) -> Column:
    return F.col("at").between(time_range.start, time_range.stop - 1)
