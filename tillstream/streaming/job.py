"""Base class for streaming jobs: job directory, checkpointing, triggers and idempotent batch writes."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.sources.folder import Folder
from tillstream.sources.scratch import scratch_scope

BATCH_SECONDS = 6


class StreamJob(ABC):
    """A streaming job with its checkpoint and tables in one directory, from which a new instance can resume.

    Spark retries a batch if the query stopped before committing it. The retry has the same rows and label as the
    original, and the tables skip labels they have already written.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark

    def transform(self, source_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan. Aggregations emit only updated rows."""
        return source_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch to the job's tables under its label."""

    def start(
        self, source_df: DataFrame, seconds: float = BATCH_SECONDS
    ) -> StreamingQuery:
        """Start the query with a trigger interval of `seconds`. It runs until stopped."""
        return self._launch(source_df, processingTime=f"{seconds} seconds")

    def drain(self, source_df: DataFrame) -> Self:
        """Process all currently available data, blocking until the query terminates."""
        self._launch(source_df, availableNow=True).awaitTermination()
        return self

    def _launch(self, source_df: DataFrame, **trigger_options) -> StreamingQuery:
        writer = (
            self.transform(source_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
        )
        return (
            writer.option("checkpointLocation", (self.folder / "progress").path)
            .trigger(**trigger_options)
            .start()
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is persisted in the checkpoint. It prevents label collisions between jobs that share a store.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(self.spark):
            self.write_batch(batch_df, f"{batch_id:010d}-{query_id}")


def parse_batch_id(label: str) -> int:
    """Extract the zero-based micro-batch ID from a batch label."""
    return int(label.partition("-")[0])
