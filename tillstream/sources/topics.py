"""The transaction topic, backed by files or Kafka. Both return partition_no, offset_no, arrived_at and payload."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.offsets import last_offsets
from tillstream.operators.skew import Lookup
from tillstream.schema import MESSAGE_KEY, MESSAGE_SCHEMA
from tillstream.sources.folder import Folder
from tillstream.sources.formats import Parquet
from tillstream.sources.tables import AppendTable, SnapshotTable

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1

LAST_OFFSETS_FORMAT = Parquet("partition_no bigint, start_after bigint")


class FolderTopic(AppendTable):
    """A topic backed by a directory of Parquet files. `append` expects messages that already have offsets."""

    def __init__(self, folder: Folder):
        super().__init__(folder, Parquet(MESSAGE_SCHEMA))
        # Last offsets before the batch named by the snapshot's stamp. Avoids rescanning older batches on publish.
        self._ends = SnapshotTable(self._work / "ends", LAST_OFFSETS_FORMAT)

    def publish(self, label: str, messages_df: DataFrame) -> None:
        """Publish rows of `payload` and `arrived_at` as keyless messages. Idempotent per label.

        Each task writes to its own topic partition, continuing from that partition's last offset.
        """
        if self.has(label):
            return
        row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        records_df = messages_df.withColumns(
            {
                "partition_no": F.spark_partition_id().cast("bigint"),
                "offset_no": row_index,
            }
        )
        if self.folder.exists():
            self._note_ends(label)
            records_df = Lookup(
                self._ends.read(), ["partition_no"], stored=True
            ).attach(records_df, "left")
            records_df = records_df.withColumn(
                "offset_no",
                F.col("offset_no") + F.coalesce(F.col("start_after") + 1, F.lit(0)),
            )
        super().append(label, records_df)

    def append(self, label: str, df: DataFrame) -> None:
        if self._ends.exists():
            self._note_ends(label)
        super().append(label, df)

    def subscribe(self, state_dir: Folder, starting: str = "earliest") -> DataFrame:
        """Stream from the 'earliest' message, or from after the 'latest' one as of the first use of `state_dir`."""
        starting_offsets = SnapshotTable(state_dir / "starts", LAST_OFFSETS_FORMAT)
        if not starting_offsets.exists():
            starting_offsets.replace(
                last_offsets(self.read()).filter(F.lit(starting == "latest"))
            )
        joined_df = self.stream().join(starting_offsets.read(), "partition_no", "left")
        return joined_df.filter("start_after IS NULL OR offset_no > start_after").drop(
            "start_after"
        )

    def _note_ends(self, label: str) -> None:
        previous_label = self._ends.stamp()
        if previous_label is None:
            self._ends.replace(last_offsets(self.read()), stamp=label)
        else:
            new_offsets_df = self.read_batch(
                *filter(self.has, [previous_label])
            ).select(MESSAGE_KEY)
            self._ends.replace(
                last_offsets(new_offsets_df.union(self._ends.read())), stamp=label
            )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package on the Spark classpath."""

    spark: SparkSession
    servers: str
    name: str
    batch_messages: int = 100_000_000

    def publish(self, label: str, messages_df: DataFrame) -> None:
        """Publish rows of `payload` and `arrived_at` as keyless messages. Retrying a label can produce duplicates."""
        records_df = messages_df.select(
            F.col("payload").alias("value"),
            F.to_timestamp("arrived_at").alias("timestamp"),
        )
        self._connect(records_df.write).option("topic", self.name).save()

    def read(self) -> DataFrame:
        return from_kafka_records(self._reader(self.spark.read).load())

    def stream(self, starting: str = "earliest") -> DataFrame:
        """Stream from the 'earliest' or 'latest' offsets. An existing checkpoint takes precedence."""
        reader = self._reader(self.spark.readStream)
        return from_kafka_records(
            reader.load(
                startingOffsets=starting, maxOffsetsPerTrigger=self.batch_messages
            )
        )

    def subscribe(self, state_dir: Folder, starting: str = "earliest") -> DataFrame:
        """Delegate to `stream`. Spark itself stores the starting offsets in the job's checkpoint under `state_dir`."""
        return self.stream(starting)

    def _reader(self, reader):
        # When minPartitions exceeds the topic's partition count, Spark splits large partitions into offset ranges.
        min_partitions = self.spark.sparkContext.defaultParallelism
        return self._connect(reader).options(
            subscribe=self.name, minPartitions=min_partitions
        )

    def _connect(self, reader_or_writer):
        return reader_or_writer.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )


Topic = FolderTopic | KafkaTopic


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map Kafka columns to the message schema. The session time zone should match that of the terminals."""
    return records_df.select(
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").cast("timestamp_ntz").alias("arrived_at"),
        F.col("value").alias("payload"),
    )


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open a `KafkaTopic` for a `kafka://host:port/name` address, or a `FolderTopic` for any other path."""
    if not address.startswith("kafka://"):
        return FolderTopic(Folder(spark, address))
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not (servers and name):
        raise ValueError(f"expected kafka://host:port/name, got {address}")
    return KafkaTopic(spark, servers, name)
