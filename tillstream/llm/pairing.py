"""Generate candidate pairs for edit distance verification from the seeds that lines share.

Chance seed collisions grow with the size of the corpus. They are filtered by length and signature, using packed
records in bounded batches, so that no text is shuffled for them.

A large group of near duplicates would produce too many pairs, so it is emitted as a group and linked in tiles.
Such a group collides on most of its seeds, so groups with the same minimum node are merged, and groups contained
in the merged group are dropped.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    binary_array,
    iter_chunks,
    mix64,
    concat_ranges,
    run_bounds,
    slice_by_size,
)
from tillstream.llm.collisions import buffer_records
from tillstream.llm.seeds import NUM_BLOCKS, SIGNATURE_BYTES, Seeds
from tillstream.llm.steps import build_lookup, settle, workspace
from tillstream.operators.skew import get_hot_key_threshold

# Hashing uses arrays with one entry per n-gram, which are much faster while they fit in the CPU cache.
_HASHED_BYTES = 2**16
_SEEDS_PER_BUCKET = 2**18
_SIGNED_PER_BUCKET = 2**15
_NODES_PER_SHARD = 2**15
_PAIRS_PER_BATCH = 2**12
# Starting a Python task takes about as long as processing one bucket or shard.
_BUCKETS_PER_TASK = 8

# Average number of copies of a line's signature on disk at a time.
_COPIES_PER_PASS = 3
# A line with at least this many candidate matches for one seed belongs to a large group.
_LARGE_GROUP_THRESHOLD = 16

# The low bits of a key hold a length class, so that sorting puts potential matches next to each other. Class 0
# marks a hot seed, one that is too frequent for a single task.
_CLASS_BITS = 12
_CLASS_MASK = 2**_CLASS_BITS - 1
_CLASSES_PER_LOG = 180
_SLOT_MASK = 2**22 - 1
_TALLY_MASK = 2**17 - 1
_HOT = -1

_MEMBER_DTYPE = np.dtype([("key", "i8"), ("node", "i8")])
_MEMBER_SIGNATURE_DTYPE = np.dtype(
    [("key", "i8"), ("node", "i8"), ("signature", "u1", SIGNATURE_BYTES)]
)
_PACKED_SCHEMA = "address bigint, records binary"


def generate_candidates(lines: DataFrame, seeds: Seeds) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs (`a`, `b`) and large groups (`key`, `node`) for a materialised table of `node` and `text`.

    Any two lines that share a seed and pass `Seeds.plausible` either form a pair or are in the same large group.
    """
    with workspace(lines.sparkSession) as persist:
        collisions = _find_seed_collisions(lines, seeds)
        pairs, large_groups = (
            collisions.filter(condition).select("key", "node").distinct()
            for condition in ("paired", "NOT paired")
        )
        return persist(pairs.toDF("a", "b")), persist(
            _drop_subsumed_groups(settle(large_groups))
        )


def _find_seed_collisions(lines: DataFrame, seeds: Seeds) -> DataFrame:
    """Return the `_filter_candidates` rows for all seeds. Lines that share several seeds appear several times."""
    num_lines = lines.count()
    portions = min(8, 1 << (4 * num_lines // seeds.lines_at_once).bit_length())
    # Signatures take more space than seeds, so one pass over the texts finds the groups for two portions.
    num_passes = max(1, portions // 2)
    max_members = _COPIES_PER_PASS * max(num_lines, seeds.lines_at_once)
    results = []
    with workspace(lines.sparkSession) as persist:
        signatures = settle(_pack_signatures(lines, seeds))
        for pass_index in range(num_passes):
            with workspace(lines.sparkSession):
                shared = settle(
                    _shared_seeds(
                        lines,
                        seeds,
                        pass_index,
                        num_passes,
                        portions,
                        num_lines * NUM_BLOCKS / num_passes,
                    )
                )
                for portion, num_bytes in shared.groupBy("portion").agg(
                    F.sum(F.length("records"))
                ).collect() or [(0, 0)]:
                    groups, num_members = (
                        shared.filter(F.col("portion") == portion),
                        num_bytes // _MEMBER_DTYPE.itemsize,
                    )
                    num_splits = 1 + num_members // max_members
                    for split_index in range(num_splits):
                        results.append(
                            persist(
                                _filter_candidates(
                                    groups,
                                    signatures,
                                    seeds,
                                    split_index,
                                    num_splits,
                                    num_members,
                                    num_lines,
                                )
                            )
                        )
    return reduce(DataFrame.union, results)


def _drop_subsumed_groups(groups: DataFrame) -> DataFrame:
    """Drop each group whose lines all have the same other group as their minimum key, as that one covers its pairs."""
    with_min_key = groups.withColumn(
        "home", F.min("key").over(Window.partitionBy("node"))
    )
    is_needed = (F.min("home") != F.max("home")) | (F.min("home") == F.col("key"))
    return build_lookup(
        with_min_key.groupBy("key")
        .agg(is_needed.alias("needed"))
        .filter("needed")
        .select("key"),
        "key",
    ).attach(groups)


def _pack_signatures(lines: DataFrame, seeds: Seeds) -> DataFrame:
    """Compute the lines' signatures and pack them by node shard."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            records = np.zeros(len(batch), _MEMBER_SIGNATURE_DTYPE)
            records["node"] = batch["node"].to_numpy()
            records["signature"] = np.vstack(
                list(map(seeds.signatures, iter_chunks([batch["text"]], _HASHED_BYTES)))
            )
            yield _compress_signatures(
                _pack_records(records, records["node"] // _NODES_PER_SHARD)
            )

    return lines.mapInArrow(compute_signatures, _PACKED_SCHEMA)


def _shared_seeds(
    lines: DataFrame,
    seeds: Seeds,
    turn: int,
    turns: int,
    portions: int,
    expected: float,
) -> DataFrame:
    """Group lines of similar length that share a seed in pass `turn`, packed by `portion` and node shard."""
    buckets = 1 + int(expected / _SEEDS_PER_BUCKET)
    hot_key_threshold = get_hot_key_threshold(lines)
    max_class_gap = 1 + int(_CLASSES_PER_LOG * math.log(100 / seeds.percent))

    def extract_seed_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, np.ndarray]]:
        for batch in iter_chunks(batches, _HASHED_BYTES * turns):
            line_indices, lengths, seed_hashes = seeds.in_turn(
                batch["text"], turn, turns
            )
            length_classes = 1 + (_CLASSES_PER_LOG * np.log(lengths)).astype(np.int64)
            yield {
                "key": seed_hashes.view(np.int64) & ~_CLASS_MASK
                | length_classes[line_indices],
                "node": batch["node"].to_numpy()[line_indices],
            }

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in buffer_records(extract_seed_records(batches), _MEMBER_DTYPE):
            # For a seed projected to be hot, send one marker record to its bucket and salt the rest by node.
            address = records["key"] >> _CLASS_BITS
            hot_indices = _find_frequent_hash_indices(
                address,
                max(
                    _LARGE_GROUP_THRESHOLD,
                    math.ceil(hot_key_threshold * len(records) / expected),
                ),
            )
            salted_indices = np.delete(
                hot_indices, np.unique(address[hot_indices], return_index=True)[1]
            )
            records["key"][hot_indices] &= ~_CLASS_MASK
            address[salted_indices] += records["node"][salted_indices]
            yield _pack_records(records, _bucket(address, buckets))

    def group_by_seed(bucket: pa.Table) -> pa.Table:
        records = _unpack_records(bucket, _MEMBER_DTYPE)
        keys = records["key"].copy()
        hot_indices = _find_matching_indices(
            keys >> _CLASS_BITS, keys[keys & _CLASS_MASK == 0] >> _CLASS_BITS
        )
        hot_records = records[hot_indices]
        sorted_keys = np.sort(np.delete(keys, hot_indices))
        hot_records["key"] &= ~_CLASS_MASK

        # A bitmap filters out most seeds that have no collision, so that only the rest are sorted with their nodes.
        has_collision = np.zeros(_SLOT_MASK + 1, bool)
        has_collision[
            sorted_keys[1:][sorted_keys[1:] - max_class_gap <= sorted_keys[:-1]]
            >> _CLASS_BITS
            & _SLOT_MASK
        ] = True
        is_candidate = has_collision[keys >> _CLASS_BITS & _SLOT_MASK]
        is_candidate[hot_indices] = False
        indices = np.flatnonzero(is_candidate)
        records = records.take(indices[keys[indices].argsort()])
        gaps = np.diff(records["key"], prepend=records["key"][:1]).view(np.uint64)
        records["key"] = np.cumsum(gaps > max_class_gap)
        shared = _key_groups_by_members(records)
        packed = _pack_records(
            shared, shared["node"] // _NODES_PER_SHARD
        ), _pack_records(hot_records, np.full(len(hot_records), _HOT))
        portion = np.full(
            sum(map(len, packed)), bucket["address"][0].as_py() % (portions // turns)
        )
        return pa.Table.from_batches(packed).append_column("portion", pa.array(portion))

    return _group_by_address(
        lines.mapInArrow(assign_buckets, _PACKED_SCHEMA), buckets
    ).applyInArrow(group_by_seed, f"{_PACKED_SCHEMA}, portion bigint")


def _filter_candidates(
    shared: DataFrame,
    signatures: DataFrame,
    seeds: Seeds,
    split_index: int,
    num_splits: int,
    num_members: int,
    num_nodes: int,
) -> DataFrame:
    """Filter one split of the groups into rows of `key` and `node`. In `paired` rows, the key is the other node."""
    buckets = 1 + num_members // num_splits // _SIGNED_PER_BUCKET

    def filter_to_split(records: np.ndarray) -> np.ndarray:
        return records[(records["key"] >> _CLASS_BITS) % num_splits == split_index]

    def repack_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = filter_to_split(_unpack_records(batch, _MEMBER_DTYPE))
            yield _pack_records(records, records["node"] // _NODES_PER_SHARD)

    def attach_signatures(
        member_shard: pa.Table, signature_shard: pa.Table
    ) -> pa.Table:
        records = _unpack_records(member_shard, _MEMBER_DTYPE)
        signature_records = _decompress_signatures(signature_shard)
        records = records.take(
            np.unique(
                mix64(records["node"]).view(np.int64) ^ records["key"],
                return_index=True,
            )[1]
        )
        index_by_node = np.zeros(_NODES_PER_SHARD, np.int64)
        index_by_node[signature_records["node"] % _NODES_PER_SHARD] = np.arange(
            len(signature_records)
        )
        joined = signature_records.take(
            index_by_node[records["node"] % _NODES_PER_SHARD]
        )
        joined["key"] = records["key"]
        return pa.Table.from_batches(
            [
                _compress_signatures(
                    _pack_records(joined, _bucket(joined["key"], buckets))
                )
            ]
        )

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        pairs, large_groups = _find_candidate_pairs(
            _decompress_signatures(bucket), seeds
        )
        return pa.Table.from_batches(
            [_to_record_batch(pairs, True), _to_record_batch(large_groups, False)]
        )

    def unpack_hot_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _to_record_batch(
                filter_to_split(_unpack_records(batch, _MEMBER_DTYPE)), False
            )

    schema = "key bigint, node bigint, paired boolean"
    is_hot = F.col("address") == _HOT
    members = (
        shared.filter(~is_hot)
        if num_splits == 1
        else shared.filter(~is_hot).mapInArrow(repack_split, _PACKED_SCHEMA)
    )
    work_units = buckets + num_nodes // _NODES_PER_SHARD
    with_signatures = (
        _group_by_address(members, work_units)
        .cogroup(_group_by_address(signatures, work_units))
        .applyInArrow(attach_signatures, _PACKED_SCHEMA)
    )
    candidates = _group_by_address(with_signatures, buckets).applyInArrow(
        filter_bucket, schema
    )
    return candidates.union(shared.filter(is_hot).mapInArrow(unpack_hot_groups, schema))


def _find_candidate_pairs(
    records: np.ndarray, seeds: Seeds
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs and large groups in complete seed groups, omitting pairs within a large group.

    Each group's lines are sorted by length, and the search window doubles every round. A line stops searching once
    it is in the large group, so a group of near duplicates takes linear time.
    """
    lengths = (
        np.ascontiguousarray(records["signature"][:, :4])
        .view(np.int32)[:, 0]
        .astype(np.int64)
    )
    groups = np.unique(records["key"], return_inverse=True)[1] << 32
    order = (groups + lengths).argsort()
    records = records.take(order)
    groups = groups[order]
    lengths = lengths[order]
    signatures = np.ascontiguousarray(records["signature"])
    rows = np.arange(len(records))
    bounds = run_bounds(groups)
    window_starts = (groups + lengths).searchsorted(
        groups - (-seeds.percent * lengths // 100)
    )
    num_preceding = rows - window_starts
    num_following = window_starts.searchsorted(rows, "right") - 1 - rows

    match_counts = np.zeros(len(rows), np.int64)
    matches = [np.zeros((2, 0), np.int64)]
    searched_distance = 0
    while searched_distance < num_following.max(initial=0):
        in_large_group = match_counts >= _LARGE_GROUP_THRESHOLD
        max_distance = max(_LARGE_GROUP_THRESHOLD, 2 * searched_distance)
        has_large_group = np.logical_or.reduceat(in_large_group, bounds[:-1]).repeat(
            np.diff(bounds)
        )
        for direction, num_neighbours, is_searching in (
            (1, num_following, ~in_large_group),
            (-1, num_preceding, ~in_large_group & has_large_group),
        ):
            active = np.flatnonzero(is_searching & (num_neighbours > searched_distance))
            counts = (
                np.minimum(num_neighbours[active], max_distance) - searched_distance
            )
            for chunk in slice_by_size(
                counts * SIGNATURE_BYTES, _PAIRS_PER_BATCH * SIGNATURE_BYTES
            ):
                a = np.repeat(active[chunk], counts[chunk])
                b = direction * concat_ranges(
                    direction * active[chunk] + searched_distance + 1, counts[chunk]
                )
                if direction < 0:
                    a, b = a[in_large_group[b]], b[in_large_group[b]]
                hits = np.flatnonzero(
                    seeds.plausible(
                        signatures.take(a, axis=0), signatures.take(b, axis=0)
                    )
                )
                matches.append(np.stack([a[hits], b[hits]]))
                np.add.at(match_counts, matches[-1].reshape(-1), 1)
        searched_distance = max_distance

    pair_indices = np.hstack(matches)
    in_large_group = match_counts >= _LARGE_GROUP_THRESHOLD
    nodes = np.sort(
        records["node"][pair_indices[:, ~in_large_group[pair_indices].all(axis=0)]],
        axis=0,
    )
    pairs = np.ascontiguousarray(nodes.T).view(_MEMBER_DTYPE)[:, 0]
    return pairs, _key_groups_by_min_node(records[in_large_group])


def _key_groups_by_min_node(records: np.ndarray) -> np.ndarray:
    """Rekey each run of records with equal keys by its minimum node, and drop singletons."""
    bounds = run_bounds(records["key"])
    sizes = np.diff(bounds)
    records["key"] = np.repeat(np.minimum.reduceat(records["node"], bounds[:-1]), sizes)
    return records.compress(np.repeat(sizes > 1, sizes))


def _key_groups_by_members(records: np.ndarray) -> np.ndarray:
    """Rekey each run of equal keys by a hash of its nodes, so that identical groups share a key, and drop singletons."""
    bounds = run_bounds(records["key"])
    sizes = np.diff(bounds)
    records["key"] = np.repeat(
        np.add.reduceat(mix64(~records["node"]), bounds[:-1]), sizes
    ).view(np.int64)
    return records.compress(np.repeat(sizes > 1, sizes))


def _find_matching_indices(values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    targets = np.unique(targets)
    return np.flatnonzero(
        targets.take(targets.searchsorted(values), mode="clip") == values
        if len(targets)
        else []
    )


def _find_frequent_hash_indices(hashes: np.ndarray, least: int) -> np.ndarray:
    """Return the indices of hashes seen more than `least` times. Counting by low bits avoids sorting most hashes."""
    slots = hashes & _TALLY_MASK
    indices = np.flatnonzero((np.bincount(slots) > least).take(slots))
    sorted_hashes = np.sort(hashes[indices])
    return indices[
        _find_matching_indices(
            hashes[indices],
            sorted_hashes[least:][sorted_hashes[least:] == sorted_hashes[:-least]],
        )
    ]


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32
    return (hashes * buckets >> 32).astype(np.min_scalar_type(buckets))


def _group_by_address(packed: DataFrame, buckets: int) -> GroupedData:
    """Group by address. `buckets` sets the task count, as packed records take more work than their size suggests."""
    num_tasks = max(
        2 * packed.sparkSession.sparkContext.defaultParallelism,
        buckets // _BUCKETS_PER_TASK,
    )
    return packed.repartition(min(num_tasks, buckets), "address").groupBy("address")


def _pack_records(records: np.ndarray, addresses: np.ndarray) -> pa.RecordBatch:
    order = addresses.argsort(kind="stable")
    bounds = run_bounds(addresses[order])
    address = addresses[order[bounds[:-1]]].astype(np.int64)
    return pa.record_batch(
        {"address": address, "records": binary_array(records.take(order), bounds)}
    )


def _unpack_records(packed: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(bytearray().join(packed["records"].to_pylist()), dtype)


def _compress_signatures(packed: pa.RecordBatch) -> pa.RecordBatch:
    """Compress packed signatures with zstd. They are sparse bitsets, which Spark's fast codecs compress poorly."""
    codec = pa.Codec("zstd", 1)
    values = packed["records"].to_pylist()
    compressed = [
        len(value).to_bytes(8) + codec.compress(value, asbytes=True) for value in values
    ]
    return pa.record_batch(
        {"address": packed["address"], "records": pa.array(compressed, pa.binary())}
    )


def _decompress_signatures(compressed: pa.Table) -> np.ndarray:
    codec = pa.Codec("zstd")
    values = compressed["records"].to_pylist()
    chunks = [
        codec.decompress(memoryview(value)[8:], int.from_bytes(value[:8]), asbytes=True)
        for value in values
    ]
    return np.frombuffer(bytearray().join(chunks), _MEMBER_SIGNATURE_DTYPE)


def _to_record_batch(records: np.ndarray, paired: bool) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": records["key"],
            "node": records["node"],
            "paired": np.full(len(records), paired),
        }
    )
