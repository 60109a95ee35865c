"""Fault injection: fail a job between a batch's write and its commit, to verify that a restart adds no duplicates."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tillstream.streaming.job import StreamJob


class _FailAfterWriteJob(StreamJob):
    def __init__(self, job: StreamJob):
        super().__init__(job.folder)
        self.job = job
        self.written = False

    def transform(self, source_df: DataFrame) -> DataFrame:
        return self.job.transform(source_df)

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self.job.write_batch(batch_df, label)
        self.written = True
        raise RuntimeError(
            "recovery drill: stopping on purpose before the batch is recorded"
        )


def run_and_fail_after_first_write(job: StreamJob, source_df: DataFrame) -> None:
    """Write the job's next batch, then fail it before Spark commits the batch. Other failures are re-raised."""
    failing_job = _FailAfterWriteJob(job)
    try:
        failing_job.drain(source_df)
    except StreamingQueryException:
        if not failing_job.written:
            raise
