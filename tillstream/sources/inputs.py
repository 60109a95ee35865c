"""Readers for the input tables, each a Parquet file or directory named `<table>.parquet` in the data directory."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillstream.sources.folder import Folder
from tillstream.sources.scratch import allocate_scratch_folder

# Session config: maximum input bytes per micro-batch, so that a backlog is processed and committed incrementally.
BATCH_BYTES_KEY = "spark.tillstream.batchBytes"

# By default Spark ignores files more than a week older than the newest one. This effectively disables the limit.
_UNLIMITED_FILE_AGE = f"{2**62}ms"
_REPLAY_FILE_BYTES = 128 * 2**20
# Each row group is read by a single task, so small row groups let several tasks read one file in parallel.
_REPLAY_PARQUET_OPTIONS = {"parquet.block.size": 2**22}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def get_batch_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BATCH_BYTES_KEY, str(100 * 2**30)))


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader with a bounded micro-batch size and no file age limit."""
    return spark.readStream.options(
        maxBytesPerTrigger=get_batch_bytes(spark), maxFileAge=_UNLIMITED_FILE_AGE
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream the table's files in place, without copying them."""
    reader = create_file_stream_reader(spark).schema(
        read_table(spark, data_dir, table_name).schema
    )
    # The file source requires a directory or a glob; the braces form a glob that also matches a single file.
    return reader.parquet(table_path(data_dir, f"{{{table_name}}}"))


def estimate_batch_count(spark: SparkSession, data_dir: str, table_name: str) -> int:
    """Estimate the number of micro-batches needed to stream the table."""
    return max(
        1,
        math.ceil(
            Folder(spark, table_path(data_dir, table_name)).size()
            / get_batch_bytes(spark)
        ),
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    order_by: list[str],
    min_batches: int = 1,
) -> DataFrame:
    """Replay the table as a stream whose micro-batches are ordered by the `order_by` columns.

    A static table's files are unordered, so the table is range-partitioned into new files once. The file source
    processes files by modification time, so the new files get modification times one second apart.
    """
    df = read_table(spark, data_dir, table_name)
    replay_dir = allocate_scratch_folder(spark)
    num_batches = max(min_batches, estimate_batch_count(spark, data_dir, table_name))
    files_per_batch = (
        1
        + Folder(spark, table_path(data_dir, table_name)).size()
        // num_batches
        // _REPLAY_FILE_BYTES
    )
    if num_batches == 1:
        return stream_table(spark, data_dir, table_name)
    df.repartitionByRange(num_batches * files_per_batch, *order_by).write.options(
        **_REPLAY_PARQUET_OPTIONS
    ).parquet(replay_dir.path)
    for file_name in replay_dir.glob("part-*"):
        (replay_dir / file_name).set_time(1000 * (1 + int(file_name.split("-")[1])))
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.schema(df.schema).parquet(replay_dir.path)


def stream_inbox_files(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Stream the CSV files arriving in a directory, using the schema of the `txn_files` table."""
    return (
        create_file_stream_reader(spark)
        .text(inbox_dir, wholetext=True, recursiveFileLookup=True)
        .select(
            F.xxhash64("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_name").alias("file_name"),
            file_modification_time().alias("received_at"),
            F.col("value").alias("content"),
        )
    )


def file_modification_time() -> Column:
    """Return the modification time of each row's source file, in the session time zone."""
    return F.col("_metadata.file_modification_time").cast("timestamp_ntz")


def split_into_batches(
    df: DataFrame, order_col: Column, num_batches: int = 3
) -> list[DataFrame]:
    """Split a DataFrame into consecutive batches of similar size by a non-null numeric column.

    Each row belongs to exactly one batch. Used to replay a static table through an incremental job.
    """
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = df.select(order_col.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    ) or [0.0] * len(probabilities)
    bounds = [float("-inf"), *quantiles, float("inf")]
    return [
        df.filter((order_col > low) & (order_col <= high))
        for low, high in zip(bounds, bounds[1:])
    ]
