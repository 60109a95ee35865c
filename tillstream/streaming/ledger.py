"""The storage job with an audit trail."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import seconds_between
from tillstream.functions.money import RATE_TYPE, TOTAL_TYPE, VND_TYPE, total_or_zero
from tillstream.operators.payments import with_typed_columns
from tillstream.sources.folder import Folder
from tillstream.sources.formats import Parquet
from tillstream.sources.pages import PageSource
from tillstream.sources.tables import AppendTable, PaymentStore
from tillstream.streaming.job import BATCH_SECONDS, parse_batch_id
from tillstream.streaming.storage import StorageJob

_LEDGER_ENTRY_SCHEMA = f"""
    batch_id bigint, ended_at timestamp_ntz, partition_no bigint, first_offset bigint, last_offset bigint,
    message_count bigint, stored_count bigint, pending_count bigint, rejected_count bigint,
    low_rate {RATE_TYPE}, high_rate {RATE_TYPE}, total_vnd {TOTAL_TYPE}, max_wait_seconds double, max_delay_seconds double
"""


class LedgeredStorageJob(StorageJob):
    """Store payments and record audit metrics in `ledger` for each batch and partition.

    Wait is the time from a message's arrival to the end of its batch, so a wait longer than one trigger interval
    indicates a backlog. Delay is the time from the transaction to the message's arrival.
    """

    def __init__(
        self,
        folder: Folder,
        store: PaymentStore,
        read_pages: PageSource,
        floats: bool = False,
    ):
        super().__init__(folder, store, read_pages, floats)
        self.ledger = AppendTable(folder / "ledger", Parquet(_LEDGER_ENTRY_SCHEMA))

    def batch_end(self, batch_df: DataFrame) -> Column:
        """Return the batch's completion time: the current timestamp, taken after its payments are stored."""
        return F.localtimestamp()

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        super().write_batch(batch_df, label)
        input_stats_df = batch_df.groupBy("partition_no").agg(
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
            F.count("*").alias("message_count"),
            F.min("arrived_at").alias("first_arrival"),
        )
        priced_by_partition = with_typed_columns(
            self.priced.read_batch(label), "txn_ts"
        ).groupBy("partition_no")
        output_stats_df = priced_by_partition.agg(
            F.count_if(F.col("state") == "converted").alias("stored_count"),
            F.count_if(F.col("state") == "pending").alias("pending_count"),
            F.min("rate").alias("low_rate"),
            F.max("rate").alias("high_rate"),
            F.sum(F.col("amount_vnd").try_cast(VND_TYPE)).alias("total_vnd"),
            F.max(seconds_between(F.col("txn_ts"), F.col("arrived_at"))).alias(
                "max_delay_seconds"
            ),
        )
        entries_df = input_stats_df.join(
            output_stats_df, "partition_no", "left"
        ).fillna(0, ["stored_count", "pending_count"])
        derived_cols = {
            "batch_id": F.lit(parse_batch_id(label)),
            "rejected_count": F.col("message_count")
            - F.col("stored_count")
            - F.col("pending_count"),
            "total_vnd": total_or_zero("total_vnd"),
            "max_wait_seconds": seconds_between(
                F.col("first_arrival"), F.col("ended_at")
            ),
        }
        self.ledger.append(
            label,
            entries_df.withColumn("ended_at", self.batch_end(batch_df)).withColumns(
                derived_cols
            ),
        )

    def backlog_alerts(self, seconds: float = 10 * BATCH_SECONDS) -> DataFrame:
        """Return the batches in which a message waited longer than `seconds`."""
        max_wait = F.max("max_wait_seconds").alias("seconds_behind")
        batch_stats_df = (
            self.ledger.read()
            .groupBy("batch_id")
            .agg(F.sum("message_count").alias("message_count"), max_wait)
        )
        return batch_stats_df.filter(F.col("seconds_behind") > seconds)


class ReplayedStorageJob(LedgeredStorageJob):
    """Replay a recorded topic using arrival time as the clock: a batch ends at the trigger after its last message."""

    def batch_end(self, batch_df: DataFrame) -> Column:
        trigger_times_df = batch_df.select(
            F.window("arrived_at", f"{BATCH_SECONDS} seconds")["end"].alias("end")
        )
        return F.lit(trigger_times_df.agg(F.max("end").cast("string")).first()[0]).cast(
            "timestamp_ntz"
        )
