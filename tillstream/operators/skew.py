"""Joins that handle large lookup tables and heavy key skew, such as one key holding a third of all rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillstream.sources.scratch import materialize

# Session config keys: minimum row count of a hot key, maximum broadcast size in bytes, and target rows per task.
HOT_KEY_ROWS_CONF = "spark.tillstream.hotKeyRows"
BROADCAST_BYTES_CONF = "spark.tillstream.broadcastBytes"
TASK_ROWS_CONF = "spark.tillstream.taskRows"

_SAMPLED_ROWS_PER_HOT_KEY = 200
# A hot key must also exceed this fraction of all rows, which caps the hot key table at a million 12-byte rows.
_MIN_HOT_KEY_FRACTION = 2**-20


def get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, "50000"))


def get_broadcast_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(64 * 2**20)))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_row_count(
    df: DataFrame, keys: list[str], row_count: int
) -> DataFrame:
    """Repartition by non-skewed keys, scaling the partition count with the estimated `row_count` to bound task size."""
    rows_per_task = int(df.sparkSession.conf.get(TASK_ROWS_CONF, "500000"))
    return df.repartition(
        max(get_shuffle_partitions(df), 1 + row_count // rows_per_task), *keys
    )


@dataclass(frozen=True)
class HotKeys:
    """A materialized table of hot key hashes, with the number of `_parts` to split each key into."""

    columns: list[str]
    table: DataFrame

    def with_parts(self, df: DataFrame) -> DataFrame:
        """Add `_parts`, which is null for rows whose key is not hot."""
        return df.join(
            F.broadcast(self.table),
            _hash_columns(self.columns) == F.col("_digest"),
            "left",
        ).drop("_digest")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into hot key rows and remaining rows. With no key columns, all rows share a single hot key."""
        if not self.columns:
            return df, df.limit(0)
        tagged_df = self.with_parts(df)
        is_hot = F.isnotnull("_parts")
        return tagged_df.filter(is_hot).drop("_parts"), tagged_df.filter(~is_hot).drop(
            "_parts"
        )


def find_hot_keys(keys: DataFrame, threshold: int | None = None) -> HotKeys | None:
    """Find all hot keys in a DataFrame of key columns, or return None if there are none.

    Detection uses a sample. This only affects how work is distributed, never the results.
    """
    threshold = threshold or get_hot_key_threshold(keys)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    counts = (
        keys.sample(fraction, seed=0)
        .groupBy(_hash_columns(keys.columns).alias("_digest"))
        .count()
    )
    max_count, sample_size = counts.agg(F.max("count"), F.sum("count")).first()
    sample_threshold = max(
        threshold * fraction, (sample_size or 0) * _MIN_HOT_KEY_FRACTION
    )
    if (max_count or 0) < sample_threshold:
        return None
    num_parts = (
        F.ceil(2 * F.col("count") / sample_threshold).cast("int").alias("_parts")
    )
    return HotKeys(
        keys.columns,
        materialize(
            counts.filter(F.col("count") >= sample_threshold).select(
                "_digest", num_parts
            )
        ),
    )


def _hash_columns(columns: list[str]) -> Column:
    return F.xxhash64(F.lit(0), *columns)


def row_bytes(df: DataFrame) -> Column:
    """Estimate the uncompressed size of a row in bytes, including hash table overhead."""
    size = F.lit(48 + 16 * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` to check whether its size is within the broadcast threshold."""
    return (df.agg(F.sum(row_bytes(df))).first()[0] or 0) <= get_broadcast_threshold(df)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    hot_keys: HotKeys | None,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left shuffle join, salting each hot key across as many tasks as it needs.

    Only lookup rows with hot keys are replicated. The salt is derived from the input partition ID, so even
    identical rows are spread out and task retries are deterministic.
    """
    if hot_keys is None:
        return df.join(lookup_df, keys, how)
    num_salts = F.coalesce("_parts", F.lit(1))
    salted_df = (
        hot_keys.with_parts(df)
        .withColumn("salt", F.spark_partition_id() % num_salts)
        .drop("_parts")
    )
    # A key's hash depends on its type, so cast the lookup keys to make both sides agree on which keys are hot.
    cast_df = lookup_df.withColumns(
        {key: F.col(key).try_cast(df.schema[key].dataType) for key in keys}
    )
    replicated_df = (
        hot_keys.with_parts(cast_df)
        .withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .drop("_parts")
    )
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


class Lookup:
    """A materialized lookup table with few rows per key. Uses a broadcast join if it fits, otherwise a salted join."""

    def __init__(self, table: DataFrame, keys: list[str], stored: bool = False):
        """Set `stored` to skip materialization when the table is already cheap to re-read."""
        self.keys = keys
        self.table = table if stored else materialize(table)
        self.small = fits_broadcast(self.table)

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table to `df`, with `df` as the left side."""
        if self.small:
            return df.join(F.broadcast(self.table), self.keys, how)
        return salted_join(
            df, self.table, self.keys, find_hot_keys(df.select(self.keys)), how
        )
