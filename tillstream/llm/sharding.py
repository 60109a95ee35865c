"""Size-bounded sharding with extendible hashing, using built-in Spark functions.

A bucket holds the documents whose hash starts with its bit prefix. An oversized bucket splits on the next bit, and
other buckets are unaffected (Fagin et al., "Extendible hashing", 1979). As a corpus grows, documents therefore only
move from a shard to its two children.

A bucket's id is a 1 bit followed by its prefix: the root is 1, and the children of bucket n are 2n and 2n + 1.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.steps import (
    to_keyed_docs,
    build_lookup,
    restore_columns,
    settle,
    text_bytes,
)

SHARD_BYTES = 16 * 2**20

_HASH_BITS = 62


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add each document's `shard_id`, the shard's `depth` in hash bits, and its total size as `shard_bytes`.

    Document size is the UTF-8 length of the text; null text counts as 0. A shard exceeds `max_bytes` only if it holds
    a single oversized document. Duplicate rows are preserved, and share a shard if they fit in one.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    hashed_docs = _with_size_and_hash(docs, max_bytes)
    directory = build_lookup(
        _find_leaf_buckets(settle(hashed_docs.select("hash", "size")), max_bytes),
        "shard_id",
    )

    # Exactly one prefix of each hash matches the directory, which has at most 63 distinct depths.
    depths = [
        row.depth for row in directory.table.select("depth").distinct().collect()
    ] or [0]
    probes = hashed_docs.withColumn(
        "shard_id", F.explode(F.array(*(_bucket_id(F.lit(depth)) for depth in depths)))
    )
    return restore_columns(
        directory.attach(probes),
        docs,
        **{name: F.col(name) for name in directory.table.columns}
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per shard to the new directory `path`, partitioned by `shard_id`, and read them back."""
    sharded_docs = assign_shards(docs, max_bytes)
    sharded_docs.repartition("shard_id").write.partitionBy("shard_id").parquet(path)
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def _with_size_and_hash(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Add `size` and `hash`. Duplicates share a hash and cannot be split, so those that overflow a shard are salted."""
    hashed_docs = to_keyed_docs(docs).withColumns(
        {"hash": F.xxhash64("doc", "version"), "size": F.length(text_bytes())}
    )
    overflows = (F.sum("size") > max_bytes) & (F.count("*") > 1)
    hot_hashes = build_lookup(
        hashed_docs.groupBy("hash").agg(overflows.alias("crowded")).filter("crowded"),
        "hash",
    )
    if hot_hashes.table.isEmpty():
        return hashed_docs
    salted_hash = F.when(
        F.col("crowded"), F.xxhash64("hash", F.monotonically_increasing_id())
    ).otherwise(F.col("hash"))
    return settle(
        hot_hashes.attach(hashed_docs, "left").withColumn("hash", salted_hash)
    )


def _bucket_id(depth: Column) -> Column:
    full_depth_id = F.shiftrightunsigned("hash", 64 - _HASH_BITS) + 2**_HASH_BITS
    return F.call_function("shiftright", full_depth_id, _HASH_BITS - depth)


def _find_leaf_buckets(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Return the leaf buckets: those that need no split but whose parents did.

    Each pass aggregates several levels: as many as its largest bucket needs if it splits evenly, plus three.
    Only documents in buckets that are still oversized continue to the next pass.
    """
    needs_split = (
        (F.col("shard_bytes") > max_bytes)
        & (F.col("documents") > 1)
        & (F.col("depth") < _HASH_BITS)
    )
    leaves = []
    min_depth = 0
    largest_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    while largest_bytes is not None:
        max_depth = min(
            min_depth + (largest_bytes // max_bytes).bit_length() + 3, _HASH_BITS
        )
        buckets = settle(_aggregate_bucket_sizes(sizes, min_depth, max_depth))
        children = buckets.filter(needs_split).select(
            F.explode(F.array(2 * F.col("shard_id"), 2 * F.col("shard_id") + 1))
        )
        reachable = buckets.join(children.toDF("shard_id"), "shard_id").unionByName(
            buckets.filter(F.col("depth") == min_depth)
        )
        leaves.append(
            reachable.filter(~needs_split).select("shard_id", "depth", "shard_bytes")
        )

        oversized = buckets.filter(needs_split & (F.col("depth") == max_depth))
        largest_bytes = oversized.agg(F.max("shard_bytes")).first()[0]
        sizes = sizes.join(
            oversized, _bucket_id(F.lit(max_depth)) == F.col("shard_id"), "semi"
        )
        min_depth = max_depth + 1
    return reduce(DataFrame.union, leaves)


def _aggregate_bucket_sizes(
    sizes: DataFrame, min_depth: int, max_depth: int
) -> DataFrame:
    """Return byte and document counts for every bucket in the depth range, rolled up from the deepest level."""
    deepest = sizes.groupBy(_bucket_id(F.lit(max_depth))).agg(
        F.min("hash").alias("hash"),
        F.sum("size").alias("size"),
        F.count("*").alias("documents"),
    )
    levels = deepest.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    return levels.groupBy(_bucket_id(F.col("depth")).alias("shard_id"), "depth").agg(
        F.sum("size").alias("shard_bytes"), F.sum("documents").alias("documents")
    )
