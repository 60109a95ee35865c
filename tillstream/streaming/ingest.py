"""Jobs that ingest delivered CSV files, given as rows of file_id, file_name, received_at and content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators import deliveries
from tillstream.operators.skew import Lookup
from tillstream.schema import FIELDS, string_schema
from tillstream.sources.folder import Folder
from tillstream.sources.formats import Parquet
from tillstream.sources.logs import PartitionedLog
from tillstream.sources.scratch import materialize
from tillstream.sources.tables import AppendTable
from tillstream.sources.topics import Topic
from tillstream.streaming.job import StreamJob

_LEDGER_SCHEMA = """
    file_id bigint, file_name string, received_at timestamp_ntz, digest string, outcome string, original_file_id bigint
"""


class PublishJob(StreamJob):
    """Publish each record of each delivered file to the topic as one message."""

    def __init__(self, folder: Folder, topic: Topic):
        super().__init__(folder)
        self.topic = topic

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self.topic.publish(label, deliveries.to_messages(batch_df))


class DeduplicatingIngestJob(StreamJob):
    """Load files into `landing`, deduplicated by name and content, and record each file's outcome in `ledger`.

    Contents are compared by SHA-256 digest, so only digests are shuffled and kept as state. The ledger is
    hash-partitioned by digest into a fixed number of `buckets`, and each batch reads only the buckets for its files.
    """

    def __init__(self, folder: Folder, buckets: int = 256):
        super().__init__(folder)
        self.landing = AppendTable(
            folder / "landing", Parquet(f"file_id bigint, {string_schema(FIELDS)}")
        )
        self.ledger = PartitionedLog(
            folder / "ledger",
            _LEDGER_SCHEMA,
            F.pmod(F.xxhash64("digest"), F.lit(buckets)),
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        outcomes_df = self.ledger.append(label, self._verdicts(batch_df))
        loaded_df = outcomes_df.filter(F.col("outcome") == "loaded").select("file_id")
        self.landing.append(
            label,
            deliveries.parse_records(
                Lookup(loaded_df, ["file_id"], stored=True).attach(batch_df)
            ),
        )

    def _verdicts(self, batch_df: DataFrame) -> DataFrame:
        dedup_keys = ["file_name", "digest"]
        order_cols = ["received_at", "file_id"]
        derived_cols = {
            "digest": F.sha2("content", 256),
            "is_empty": deliveries.record_count() == 0,
        }
        new_df = materialize(batch_df.withColumns(derived_cols).drop("content"))
        ledger_df = self.ledger.read(
            self.ledger.filed.partitions_of(new_df.withColumn("part", self.ledger.part))
        )
        loaded_df = ledger_df.filter(F.col("outcome") == "loaded").join(
            new_df.select(dedup_keys).distinct(), dedup_keys
        )
        # An already loaded file remains the original, even if an older copy is picked up later.
        candidates_df = new_df.select(
            *dedup_keys, *order_cols, F.lit(True).alias("is_new")
        ).union(loaded_df.select(*dedup_keys, *order_cols, F.lit(False)))
        originals_df = candidates_df.groupBy(dedup_keys).agg(
            F.min(F.struct("is_new", *order_cols))["file_id"].alias("original")
        )
        is_duplicate = ~F.col("is_empty") & (F.col("original") != F.col("file_id"))
        outcome = (
            F.when(F.col("is_empty"), "empty")
            .when(is_duplicate, "duplicate")
            .otherwise("loaded")
        )
        joined_df = Lookup(originals_df, dedup_keys).attach(new_df, "left")
        return joined_df.withColumns(
            {
                "outcome": outcome,
                "original_file_id": F.when(is_duplicate, F.col("original")),
            }
        )

    def outcomes(self) -> DataFrame:
        """Return each file's outcome and its record count in the landing table."""
        record_counts_df = (
            self.landing.read()
            .groupBy("file_id")
            .agg(F.count("*").alias("loaded_records"))
        )
        outcomes_df = self.ledger.read().select(
            "file_id", "outcome", "original_file_id"
        )
        return outcomes_df.join(record_counts_df, "file_id", "left").fillna(
            0, ["loaded_records"]
        )
