"""Fuzzy line deduplication by edit similarity.

Lines are normalised and exact duplicates are collapsed. Lines that share a seed (a substring whose length depends on
the similarity threshold and the line length) match if their edit distance is small enough. Only the first occurrence
in each connected component is kept.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    binary_array,
    byte_lengths,
    iter_chunks,
    concat_ranges,
    slice_by_size,
    expand_group_indices,
)
from tillstream.llm.edits import EncodedTexts
from tillstream.llm.linking import build_bucket_edges
from tillstream.llm.pairing import generate_candidates
from tillstream.llm.seeds import Seeds
from tillstream.llm.steps import (
    DOC_KEY,
    pack_extra_columns,
    to_keyed_docs,
    build_lookup,
    valid_utf8_text,
    restore_columns,
    unique_row_id,
    settle,
    workspace,
)
from tillstream.llm.words import Words
from tillstream.operators.graphs import connected_components
from tillstream.operators.skew import Lookup, get_shuffle_partitions
from tillstream.session import temporary_setting

_LINE_KEY = ["doc", "line_no", "version"]
_COMPARED_BYTES = 2**23
_FILTER_BATCH_PAIRS = 2**12


def deduplicate_lines(docs: DataFrame, seeds: Seeds = Seeds()) -> DataFrame:
    """Remove lines from `text` that are exact or near duplicates of an earlier line in the corpus.

    Lines are split on line feeds and ordered by `doc_id`, then line number. Comparison uses their lowercased
    alphanumeric tokens, and lines with no tokens are always kept. Adds `n_removed`, the number of lines removed.
    Null texts remain null.
    """
    keyed_docs = to_keyed_docs(docs)
    with workspace(docs.sparkSession) as persist:
        removals = persist(
            _verdicts(
                keyed_docs.select(*DOC_KEY, valid_utf8_text().alias("text")), seeds
            )
        )
    n_removed = F.coalesce(F.array_size("removed"), F.lit(0)).cast("bigint")
    return restore_columns(
        Lookup(removals, DOC_KEY, stored=True).attach(keyed_docs, "left"),
        docs,
        text=F.when(
            n_removed > 0, _remove_lines(F.split("text", "\n"), F.col("removed"))
        ).otherwise(F.col("text")),
        n_removed=n_removed,
    )


def drop_repeated_lines(docs: DataFrame, seeds: Seeds = Seeds()) -> DataFrame:
    """Apply `deduplicate_lines` and drop documents in which every line containing a word was removed."""
    has_words = F.col("text").rlike(r"[\p{L}\p{M}\p{N}]")
    return restore_columns(
        deduplicate_lines(pack_extra_columns(docs), seeds).filter(
            (F.col("n_removed") == 0) | has_words
        ),
        docs,
    )


def _verdicts(texts: DataFrame, seeds: Seeds) -> DataFrame:
    """Return one row per document with lines to remove, listing their sorted line numbers in `removed`."""
    # The lines table stays on disk through all later steps, so stronger compression is worth the cost.
    with temporary_setting(
        texts.sparkSession, "spark.sql.parquet.compression.codec", "zstd"
    ):
        lines = settle(_build_line_nodes(texts))
    exact_duplicates = lines.filter("copy")
    distinct_lines = lines.filter("NOT copy")
    components = connected_components(
        _build_edges(distinct_lines.select("node", "text"), seeds)
    )
    matched = settle(
        Lookup(components, ["node"], stored=True).attach(
            distinct_lines.select("node", *_LINE_KEY)
        )
    )
    canonical = build_lookup(
        matched.groupBy("component").agg(F.min(F.struct(*_LINE_KEY)).alias("first")),
        "component",
    )
    near_duplicates = canonical.attach(matched).filter(
        F.struct(*_LINE_KEY) != F.col("first")
    )
    duplicates = exact_duplicates.select(_LINE_KEY).union(
        near_duplicates.select(_LINE_KEY)
    )
    return duplicates.groupBy(DOC_KEY).agg(
        F.sort_array(F.collect_set("line_no")).alias("removed")
    )


def _build_line_nodes(texts: DataFrame) -> DataFrame:
    """Assign a `node` id to each line that contains a word.

    Exact duplicates of an earlier line are flagged in `copy`. Only the other lines keep their normalised `text`.
    """

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            doc_lines = pc.split_pattern(batch["text"], "\n")
            words = Words.normalised(doc_lines.flatten())
            if len(nonempty := np.flatnonzero(words.counts)):
                row, line_no = (
                    idx[nonempty]
                    for idx in expand_group_indices(
                        pc.list_value_length(doc_lines).to_numpy()
                    )
                )
                keys = {name: batch[name].to_numpy()[row] for name in DOC_KEY} | {
                    "line_no": line_no.astype(np.int32)
                }
                text = words.joined().take(nonempty)
                # Null out the text of duplicates within the batch so that frequent lines do not cause partition skew.
                line_keys = np.stack([keys[name] for name in _LINE_KEY])
                order = np.lexsort(line_keys[::-1])
                text_ids = text.dictionary_encode().indices.to_numpy()
                first = order[np.unique(text_ids[order], return_index=True)[1]][
                    text_ids
                ]
                yield pa.record_batch(
                    keys
                    | {
                        "text": pc.if_else(
                            (line_keys == line_keys[:, first]).all(axis=0), text, None
                        )
                    }
                )

    lines = texts.mapInArrow(
        normalise, "doc bigint, version bigint, line_no int, text binary"
    )
    line_key = F.struct(*_LINE_KEY)
    is_batch_duplicate = F.isnull("text")
    hashed = lines.withColumn(
        "hash",
        F.when(is_batch_duplicate, F.xxhash64(line_key)).otherwise(F.xxhash64("text")),
    )
    lagged = hashed.withColumn(
        "before",
        F.lag(line_key).over(Window.partitionBy("hash", "text").orderBy(_LINE_KEY)),
    )
    # Deduplicate on the line key so that a repeated input row is not flagged as a duplicate of itself.
    deduped = lagged.filter(~line_key.eqNullSafe(F.col("before"))).withColumn(
        "copy", is_batch_duplicate | F.isnotnull("before")
    )
    text = F.when(~F.col("copy"), F.col("text")).alias("text")
    return deduped.select(*_LINE_KEY, "copy", text, unique_row_id().alias("node"))


def _build_edges(lines: DataFrame, seeds: Seeds) -> DataFrame:
    """Return enough edges (`a`, `b`) to connect the matching lines in a materialised table of `node` and `text`."""

    @F.arrow_udf("binary")
    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(batches):
            yield binary_array(seeds.signatures(chunk))

    def attach_features(nodes: DataFrame) -> DataFrame:
        return (
            build_lookup(nodes, "node")
            .attach(lines)
            .withColumn("signature", compute_signatures("text"))
        )

    pairs, large_buckets = generate_candidates(lines, seeds)
    # Each pair is shuffled with both texts, so split the pairs into chunks no larger than roughly the corpus size.
    n_chunks = 1 + 2 * pairs.count() // max(lines.count(), seeds.lines_at_once)
    edges = [
        _verify_pairs(
            pairs.filter(F.pmod(F.xxhash64("a"), n_chunks) == i), lines, seeds
        )
        for i in range(n_chunks)
    ]
    if not large_buckets.isEmpty():
        edges.append(
            build_bucket_edges(
                large_buckets, attach_features, partial(_find_component_roots, seeds)
            )
        )
    return reduce(DataFrame.union, edges)


def _verify_pairs(pairs: DataFrame, lines: DataFrame, seeds: Seeds) -> DataFrame:
    """Return the candidate pairs whose texts meet the edit similarity threshold."""

    def filter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(
                byte_lengths(batch["text_a"]) + byte_lengths(batch["text_b"]),
                _COMPARED_BYTES,
            ):
                chunk = batch[rows]
                yield chunk.select(["a", "b"]).filter(
                    seeds.all_confirmed(chunk["text_a"], chunk["text_b"])
                )

    with workspace(lines.sparkSession) as persist:
        candidate_nodes = pairs.select(
            F.explode(F.array("a", "b")).alias("node")
        ).distinct()
        texts = settle(build_lookup(candidate_nodes, "node").attach(lines))
        with_text_a = pairs.join(texts.toDF("a", "text_a"), "a").repartition(
            get_shuffle_partitions(pairs), "b"
        )
        # The longest pair determines a batch's iteration count, so sort to batch pairs of similar length together.
        text_pairs = with_text_a.join(
            texts.toDF("b", "text_b"), "b"
        ).sortWithinPartitions(F.length("text_a").desc())
        return persist(text_pairs.mapInArrow(filter_matches, "a bigint, b bigint"))


def _find_component_roots(
    seeds: Seeds, lines: pa.RecordBatch, seated: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the lowest index in each line's connected component, for a batch of tiles.

    `seated` maps tile entries to line indices, and `bounds` holds the tile offsets. Each round pairs an entry with
    four times as many subsequent entries as the previous round, skipping pairs that are already connected.
    """
    signatures = np.frombuffer(
        b"".join(lines["signature"].to_pylist()), np.uint8
    ).reshape(len(lines), -1)
    texts = EncodedTexts(lines["text"])
    side = lines["side"].to_numpy()
    root = np.arange(len(lines))
    entries, offset = np.arange(len(seated)), 0
    n_following = np.repeat(bounds[1:], np.diff(bounds)) - entries - 1
    while offset < n_following.max():
        counts = np.clip(n_following - offset, 0, 3 * offset + 1)
        candidate_chunks = []
        for chunk in slice_by_size(counts, _FILTER_BATCH_PAIRS):
            pairs = seated[
                np.stack(
                    [
                        entries[chunk].repeat(counts[chunk]),
                        concat_ranges(entries[chunk] + offset + 1, counts[chunk]),
                    ]
                )
            ]
            pairs = pairs[:, np.not_equal(*root[pairs]) & np.not_equal(*side[pairs])]
            pairs = pairs[:, texts.share_characters(pairs, seeds.percent)]
            candidate_chunks.append(
                pairs[:, seeds.plausible(*signatures.take(pairs, axis=0))]
            )
        candidates = np.hstack(candidate_chunks)
        for chunk in slice_by_size(
            texts.lengths[candidates].sum(axis=0), _COMPARED_BYTES
        ):
            pairs = candidates[:, chunk][:, np.not_equal(*root[candidates[:, chunk]])]
            pairs = pairs[:, texts.similar(pairs, seeds.percent)]
            for left, right in pairs[
                :, seeds.share_seed(lines["text"], pairs)
            ].T.tolist():
                if root[left] != root[right]:
                    root[root == max(root[left], root[right])] = min(
                        root[left], root[right]
                    )
        offset = 4 * offset + 1
    return root


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    """Drop the lines at the given sorted, zero-based line numbers and join the rest with line feeds."""
    starts = F.concat(
        F.array(F.lit(0)), F.transform(line_numbers, lambda line_no: line_no + 1)
    )
    ends = line_numbers

    def slice_retained_lines(arr: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.slice(
                arr, start + 1, F.coalesce(end, F.size(arr)) - start
            ),
        )

    return F.concat_ws(
        "\n", F.flatten(F.transform(F.array(lines), slice_retained_lines)[0])
    )
