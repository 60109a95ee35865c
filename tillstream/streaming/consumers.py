"""Topic consumers that start from the earliest, committed or latest offsets."""

from decimal import Decimal
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import DEFAULT_RATE, total_or_zero
from tillstream.functions.payloads import decode_payload
from tillstream.operators.offsets import CONSUMER_KEY, last_offsets, get_unread_messages
from tillstream.operators.skew import Lookup
from tillstream.schema import MESSAGE_KEY_SCHEMA
from tillstream.sources.folder import Folder
from tillstream.sources.formats import Parquet
from tillstream.sources.tables import AppendTable, SnapshotTable
from tillstream.sources.topics import LAST_OFFSETS_FORMAT, FolderTopic
from tillstream.streaming.job import StreamJob
from tillstream.streaming.storage import ReconciliationJob

_DELIVERED_FORMAT = Parquet(
    f"group_id string, {MESSAGE_KEY_SCHEMA}, message_text string"
)
_GROUP_OFFSETS_FORMAT = Parquet(
    "group_id string, partition_no bigint, next_offset bigint"
)


class ArchiveJob(StreamJob):
    """Copy a topic's raw messages to `archive`, a file-backed topic that other jobs can subscribe to instead."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.archive = FolderTopic(folder / "archive")

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self.archive.append(label, batch_df)


class ReplayJob(StreamJob):
    """Deliver decoded messages to each consumer group from its own starting offsets, and commit the new offsets."""

    def __init__(self, folder: Folder, positions: DataFrame):
        super().__init__(folder)
        self.starting_positions = positions
        self.delivered = AppendTable(folder / "delivered", _DELIVERED_FORMAT)
        self.commits = AppendTable(folder / "commits", _GROUP_OFFSETS_FORMAT)

    @classmethod
    def from_earliest(cls, folder: Folder, group_id: str = "replay") -> Self:
        """Create a job for a single consumer group with no committed offsets."""
        null_cols = (
            F.lit(None).cast("bigint").alias(name)
            for name in ("partition_no", "next_offset")
        )
        return cls(
            folder,
            folder.spark.range(1, numPartitions=1).select(
                F.lit(group_id).alias("group_id"), *null_cols
            ),
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        decoded_df = batch_df.withColumn(
            "message_text", decode_payload(F.col("payload"))
        )
        self.delivered.append(
            label, get_unread_messages(decoded_df, self.starting_positions)
        )
        offsets_df = (
            self.delivered.read_batch(label)
            .groupBy(CONSUMER_KEY)
            .agg((F.max("offset_no") + 1).alias("next_offset"))
        )
        self.commits.append(label, offsets_df)

    def positions(self) -> DataFrame:
        """Return each group's current offsets. A job that starts from them redelivers no messages."""
        offsets_df = self.commits.read().unionByName(
            self.starting_positions.select(*CONSUMER_KEY, "next_offset")
        )
        return offsets_df.groupBy(CONSUMER_KEY).agg(
            F.max("next_offset").alias("next_offset")
        )


class PrintingReplayJob(ReplayJob):
    """A replay job that also prints the first messages of each batch, for inspecting what the terminals send."""

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        super().write_batch(batch_df, label)
        self.delivered.read_batch(label).show(truncate=False)


class Subscriber(ReconciliationJob):
    """Reconcile a topic's messages, starting from the 'earliest' offsets or after the 'latest' ones.

    `backlog_df` holds the messages in the topic when the job is created. Starting offsets are persisted on the
    first run, so messages that arrive during downtime are not treated as backlog.
    """

    def __init__(
        self,
        folder: Folder,
        backlog_df: DataFrame,
        starting: str = "latest",
        rate: Decimal = DEFAULT_RATE,
    ):
        if starting not in ("latest", "earliest"):
            raise ValueError(
                f"starting must be 'latest' or 'earliest', got {starting!r}"
            )
        super().__init__(folder, rate)
        self.skipped = AppendTable(
            folder / "skipped", Parquet("partition_no bigint, count bigint")
        )
        self.starts = SnapshotTable(folder / "starts", LAST_OFFSETS_FORMAT)
        if not self.starts.exists():
            self.starts.replace(
                last_offsets(backlog_df).filter(F.lit(starting == "latest"))
            )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        joined_df = Lookup(self.starts.read(), ["partition_no"], stored=True).attach(
            batch_df, "left"
        )
        is_backlog = F.coalesce(
            F.col("offset_no") <= F.col("start_after"), F.lit(False)
        )
        self.skipped.append(
            label, joined_df.filter(is_backlog).groupBy("partition_no").count()
        )
        super().write_batch(joined_df.filter(~is_backlog), label)

    def summary(self) -> DataFrame:
        """Return each partition's starting offset, its skipped, read and accepted counts, and its total in VND."""
        skipped_df = (
            self.skipped.read()
            .groupBy("partition_no")
            .agg(F.sum("count").alias("skipped_count"))
        )
        partition_stats_df = (
            self.accounts().join(skipped_df, "partition_no", "full").fillna(0)
        )
        return partition_stats_df.join(
            self.starts.read(), "partition_no", "left"
        ).select(
            "partition_no",
            "start_after",
            "skipped_count",
            (F.col("stored_count") + F.col("rejected_count")).alias("read_count"),
            F.col("stored_count").alias("accepted_count"),
            total_or_zero("total_vnd").alias("total_vnd"),
        )
