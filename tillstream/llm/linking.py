"""Cluster similar texts into connected components, using blocking keys to select candidate pairs.

Texts with the same key in any block share a bucket. All pairs in a bucket are compared unless they are already known
to be connected. Pairs are generated only within a task, in tiles of bounded size, and each task emits one edge per
text.

The first pass compares texts that share an anchor (the `home` column): the first text in their largest bucket. This
resolves a near-duplicate cluster of any size in linear time. The second pass handles unresolved buckets: it compares
the largest anchor group in each bucket with the remaining texts, and the remaining texts with each other.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    byte_lengths,
    flat_bytes,
    run_bounds,
    salted_hashes,
    slice_by_size,
)
from tillstream.llm.collisions import find_shared_keys
from tillstream.llm.steps import build_lookup, settle
from tillstream.operators.graphs import connected_components
from tillstream.operators.skew import (
    Lookup,
    get_hot_key_threshold,
    get_shuffle_partitions,
)

# Target slice size in rows and bytes. Each tile compares one or two slices.
_SLICE_ROWS = 256
_SLICE_BYTES = 2**20

TextSource = Callable[[DataFrame], DataFrame]
# Maps (texts, text index of each tile entry, tile offsets) to the lowest index in each text's connected component.
Linker = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


class Similarity(Protocol):
    """Interface for filtering candidate pairs and verifying matches."""

    def plausible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a mask of the signature pairs whose texts need verification. Each signature is a row of bytes."""

    def prepare(self, text: bytes) -> object:
        """Preprocess a text for comparison."""

    def confirmed(self, a: object, b: object) -> bool:
        """Return whether two preprocessed texts match."""


@dataclass(frozen=True)
class _SignatureBlocks:
    """Derives bucket keys by splitting signatures into blocks of at most 8 bytes."""

    blocks: int
    block_bytes: int

    def keys(self, batch: pa.RecordBatch) -> np.ndarray:
        padded = np.zeros((len(batch), self.blocks, 8), np.uint8)
        padded[..., : self.block_bytes] = _signature_matrix(batch["signature"]).reshape(
            len(batch), self.blocks, -1
        )
        return salted_hashes(padded.view(np.uint64)[..., 0], np.arange(self.blocks))

    def members(self, signatures: DataFrame) -> DataFrame:
        """Return (`key`, `node`) rows for buckets that contain more than one text."""

        def emit_blocking_keys(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[dict[str, np.ndarray]]:
            for batch in batches:
                yield {
                    "key": self.keys(batch).reshape(-1),
                    "owner": np.repeat(batch["node"].to_numpy(), self.blocks),
                }

        shared = find_shared_keys(
            signatures.select("node", "signature"),
            emit_blocking_keys,
            signatures.count() * self.blocks,
        )
        return shared.toDF("key", "node")


def assign_components(
    distinct_texts: DataFrame, attach_texts: TextSource, similarity: Similarity
) -> DataFrame:
    """Set `first` to the minimum in each text's connected component, and flag texts that have a match as `linked`.

    `distinct_texts` is a materialised table with one row per text, holding its `signature` and `first`, a struct that
    identifies its first occurrence and has a unique `row` field. `attach_texts` adds `text` to rows that have the
    fields of `first`, and is called only for texts that share a bucket. Bucket keys come from splitting each
    signature into `similarity.blocks` blocks of `similarity.block_bytes` bytes.
    """
    blocking = _SignatureBlocks(similarity.blocks, similarity.block_bytes)
    nodes = distinct_texts.withColumn("node", F.col("first.row"))
    signatures = nodes.select("node", "signature", "first.*")

    def attach_features(anchors: DataFrame) -> DataFrame:
        return attach_texts(settle(build_lookup(anchors, "node").attach(signatures)))

    members = settle(blocking.members(signatures))
    edges = build_bucket_edges(
        members,
        attach_features,
        lambda texts, *_: _find_component_roots(texts, similarity, blocking),
    )
    components = connected_components(edges)
    matched = settle(
        Lookup(components, ["node"], stored=True).attach(nodes.select("node", "first"))
    )
    canonical = build_lookup(
        matched.groupBy("component").agg(F.min("first").alias("leader")), "component"
    )
    labelled = build_lookup(
        canonical.attach(matched).select("node", "leader"), "node"
    ).attach(nodes, "left")
    return labelled.withColumns(
        {"first": F.coalesce("leader", "first"), "linked": F.col("leader").isNotNull()}
    )


def build_bucket_edges(
    members: DataFrame, attach_features: TextSource, linker: Linker
) -> DataFrame:
    """Return enough edges (`a`, `b`) to connect the matching texts within each bucket.

    `members` is a materialised table of `key` and `node`. `attach_features` adds `signature` and `text` to rows that
    have a `node`.
    """
    buckets = build_lookup(
        members.groupBy("key").agg(
            F.count("*").alias("size"), F.min("node").alias("home")
        ),
        "key",
    )
    anchors = (
        buckets.attach(members)
        .groupBy("node")
        .agg(F.min(F.struct(-F.col("size"), "home"))["home"].alias("home"))
    )
    features = attach_features(anchors)
    texts = settle(
        features.select(
            "node", "home", "signature", F.col("text").cast("binary")
        ).dropDuplicates(["node"])
    )

    slice_counts = build_lookup(
        texts.groupBy("home").agg(
            _slice_count(texts, F.length("text")).alias("slices")
        ),
        "home",
    )
    first_pass = settle(
        _link_within_tiles(_build_home_tiles(texts, slice_counts), linker)
    )

    # Resolved texts with the same anchor need no further comparison: they shared a tile or both connect to the anchor.
    is_resolved = (F.col("at_home") | (F.col("slices") == 1)).alias("done")
    entries = _build_remaining_tiles(
        members,
        slice_counts.attach(first_pass.filter("own")).select(
            "node", "bytes", "home", is_resolved
        ),
    )
    second_pass = _link_within_tiles(
        entries.join(texts, "node").withColumn("own", F.lit(False)), linker
    )

    edges = first_pass.union(second_pass).filter(F.col("node") != F.col("root"))
    return edges.select(F.col("node").alias("a"), F.col("root").alias("b"))


def _slice_count(
    df: DataFrame, row_bytes: Column, condition: Column | bool = True
) -> Column:
    min_bytes = _SLICE_BYTES // min(_SLICE_ROWS, get_hot_key_threshold(df))
    return F.ceil(
        F.sum(
            F.when(F.lit(condition), F.greatest(row_bytes, F.lit(min_bytes))).otherwise(
                0
            )
        )
        / _SLICE_BYTES
    )


def _assign_slice(count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count_col))


def _explode_slices(n_slices: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), n_slices - 1))


def _build_home_tiles(texts: DataFrame, slice_counts: Lookup) -> DataFrame:
    """Assign each text to one slice of its anchor group (flagged `own`) and replicate the anchor to every slice."""
    assigned = slice_counts.attach(texts).withColumns(
        {"slice": _assign_slice("slices"), "own": F.lit(True)}
    )
    anchors = slice_counts.table.filter("slices > 1").join(
        texts.withColumn("home", F.col("node")), "home"
    )
    entries = assigned.unionByName(
        anchors.withColumn("slice", _explode_slices(F.col("slices"))).withColumn(
            "own", F.lit(False)
        )
    )
    return entries.withColumns(
        {"tile": F.xxhash64("home", "slice"), "side": F.xxhash64("node")}
    )


def _build_remaining_tiles(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Group unresolved buckets by their most frequent anchor (`host`) and build the tiles for each group.

    A text is pending if it is unresolved or has a different anchor. Each slice of pending texts (counted in `guests`)
    is paired with every other slice in the group.
    """
    bucketed = settle(members.join(nodes, "node"))
    is_unresolved = (F.min("home") != F.max("home")) | ~F.bool_and("done")
    buckets = bucketed.groupBy("key").agg(
        F.when(is_unresolved, F.mode("home", deterministic=True)).alias("host")
    )
    groups = settle(
        build_lookup(buckets.dropna(), "key").attach(bucketed).drop("key").distinct()
    )

    is_pending = ~F.col("done") | (F.col("home") != F.col("host"))
    size = F.col("bytes")
    slice_counts = groups.groupBy("host").agg(
        _slice_count(groups, size, is_pending).alias("guests"),
        _slice_count(groups, size, ~is_pending).alias("hosts"),
    )
    slice_id = F.when(is_pending, _assign_slice("guests")).otherwise(
        F.col("guests") + _assign_slice("hosts")
    )
    n_slices = F.col("guests") + F.col("hosts")
    paired_slice = _explode_slices(
        F.when(is_pending, n_slices).otherwise(F.col("guests"))
    )
    entries = (
        build_lookup(slice_counts, "host")
        .attach(groups)
        .withColumn("met", paired_slice)
        .filter((F.col("met") != slice_id) | (n_slices == 1))
    )
    tile = F.xxhash64("host", F.least(slice_id, "met"), F.greatest(slice_id, "met"))
    side = F.xxhash64(
        "done", F.when(F.col("done"), F.col("home")).otherwise(F.col("node"))
    )
    return entries.select("node", tile.alias("tile"), side.alias("side"))


def _link_within_tiles(entries: DataFrame, linker: Linker) -> DataFrame:
    """Match texts with different `side` values within each `tile`, and return each entry's component `root`."""

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_key(batches, "tile", "text"):
            nodes, first_idx, node_idx = np.unique(
                batch["node"].to_numpy(), return_index=True, return_inverse=True
            )
            roots = nodes[
                linker(
                    batch.take(first_idx),
                    node_idx,
                    run_bounds(batch["tile"].to_numpy()),
                )
            ]
            anchors = batch["home"].to_numpy()
            anchor_idx = np.minimum(nodes.searchsorted(anchors), len(nodes) - 1)
            linked_to_anchor = (nodes[anchor_idx] == anchors) & (
                roots[anchor_idx] == roots[node_idx]
            )
            result_cols = {
                "bytes": byte_lengths(batch["text"]),
                "root": roots[node_idx],
                "at_home": linked_to_anchor,
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("node", "home", "own")} | result_cols
            )

    tiles = entries.select("tile", "side", "node", "home", "own", "signature", "text")
    schema = (
        "node bigint, home bigint, own boolean, bytes int, root bigint, at_home boolean"
    )
    # Pin the partition count: near duplicates compress so well that Spark would coalesce their tiles into one task.
    return (
        tiles.repartition(get_shuffle_partitions(tiles), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(link_batches, schema)
    )


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str, payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key_col` so that no group spans batches. Most groups are small and share a batch."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        offsets = run_bounds(batch[key_col].to_numpy())
        *complete, last = slice_by_size(
            np.add.reduceat(byte_lengths(batch[payload_col]), offsets[:-1])
        )
        yield from (
            batch[offsets[groups.start] : offsets[groups.stop]] for groups in complete
        )
        remainder = [batch[offsets[last.start] :]]
    yield from remainder


def _find_component_roots(
    batch: pa.RecordBatch, similarity: Similarity, blocking: _SignatureBlocks
) -> np.ndarray:
    """Return the lowest row index in each row's connected component.

    Members are sorted by bucket key, and step n pairs each member with the one n positions ahead. A bucket is skipped
    once all its members are connected.
    """
    signatures = _signature_matrix(batch["signature"])
    side = batch["side"].to_numpy()
    keys = blocking.keys(batch)
    prepare_text = cache(lambda row: similarity.prepare(batch["text"][row].as_py()))
    root = np.arange(len(batch))

    order = keys.argsort(axis=None)
    key, (member, block) = keys.take(order), np.divmod(order, keys.shape[1])
    for step in range(1, len(batch)):
        offsets = run_bounds(key)
        sizes = np.diff(offsets)
        is_unresolved = np.repeat(
            (sizes > step)
            & _varies_within_group(root[member], offsets)
            & _varies_within_group(side[member], offsets),
            sizes,
        )
        key = key[is_unresolved]
        member = member[is_unresolved]
        block = block[is_unresolved]
        if not len(key):
            break
        a, b = member[:-step], member[step:]
        pairs = np.flatnonzero(
            (key[:-step] == key[step:]) & (root[a] != root[b]) & (side[a] != side[b])
        )
        # Compare each pair only in the first bucket the two texts share.
        pairs = pairs[(keys[a[pairs]] == keys[b[pairs]]).argmax(axis=1) == block[pairs]]
        pairs = pairs[similarity.plausible(signatures[a[pairs]], signatures[b[pairs]])]
        for left, right in zip(a[pairs].tolist(), b[pairs].tolist()):
            if root[left] != root[right] and similarity.confirmed(
                prepare_text(left), prepare_text(right)
            ):
                root[root == max(root[left], root[right])] = min(
                    root[left], root[right]
                )
    return root


def _varies_within_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(values, offsets[:-1]) != np.maximum.reduceat(
        values, offsets[:-1]
    )


def _signature_matrix(signatures: pa.Array) -> np.ndarray:
    return flat_bytes(signatures)[0].reshape(len(signatures), -1)
