"""Passage-level deduplication across documents, using the compacted de Bruijn graph of the corpus.

Every window of k words is an edge of the graph, and a text is a walk through it. A repeated edge is a junction if
its occurrences differ in the preceding or following word. Joining the junctions to the walks splits the walks into
nonbranching paths, which any walk that enters them traverses in full (Minkin, Pham and Medvedev, "TwoPaCo", 2017).
Edges are identified by hashes that may collide, so each path is then read from the source text, and is removed only
if its SHA-256 digest matches that of a path in an earlier document.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    binary_array,
    counts_to_offsets,
    iter_chunks,
    concat_ranges,
    expand_group_indices,
    struct_array,
    window_hashes,
)
from tillstream.llm.repeats import (
    SPANS_TYPE,
    Spans,
    group_spans_by_document,
    find_candidate_runs,
)
from tillstream.llm.steps import (
    DOC_KEY,
    to_keyed_docs,
    build_lookup,
    restore_columns,
    unique_row_id,
    settle,
    text_bytes,
    workspace,
)
from tillstream.llm.words import Words


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from each `text` every run of `window` consecutive words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. All windows are matched against the
    original input, and repeats within a document are preserved. A word is removed with its trailing whitespace. Adds
    `n_words`, `n_removed` and `removed_spans` (zero-based, end-exclusive word offsets). Null text stays null.
    """
    if window < 1:
        raise ValueError("window must be positive")

    @F.arrow_udf(
        f"text binary, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
    )
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            pa.record_batch(list(columns), ["text", "spans"]) for columns in batches
        ):
            words = Words.as_written(chunk["text"])
            spans = Spans(chunk["spans"])
            byte_starts = words.starts[words.bounds[spans.row] + spans.start]
            next_word_starts = np.append(words.starts, len(words.data))[
                words.bounds[spans.row] + spans.end
            ]
            sizes = (
                np.minimum(next_word_starts, words.byte_bounds[spans.row + 1] - 1)
                - byte_starts
            )
            deduped = spans.cut(
                chunk["text"], byte_starts - words.byte_bounds[spans.row], sizes
            )
            yield struct_array(
                text=deduped,
                n_words=words.counts,
                n_removed=spans.totals(),
                removed_spans=spans.lists(),
            )

    keyed_docs = to_keyed_docs(docs)
    with workspace(docs.sparkSession) as persist_result:
        walks = settle(_build_walks(keyed_docs, window))
        paths = settle(
            _split_into_paths(
                walks, _find_cut_points(_build_edges(walks, window)), window
            )
        )
        doc_ranges = paths.groupBy("spelling").agg(
            F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc")
        )
        first_docs = build_lookup(
            doc_ranges.filter("first_doc < last_doc").drop("last_doc"), "spelling"
        )
        spans = persist_result(
            group_spans_by_document(first_docs.attach(paths).filter("first_doc < doc"))
        )

    results = keyed_docs.join(spans, DOC_KEY, "left").withColumn(
        "cut", remove_spans(text_bytes(), "spans")
    )
    new_columns = {
        name: F.col("cut")[name] for name in ("n_words", "n_removed", "removed_spans")
    }
    return restore_columns(
        results,
        docs,
        text=F.when(F.col("text").isNotNull(), F.col("cut.text").cast("string")),
        **new_columns,
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.as_written(texts)
    return words.hashes(), words.bounds


def _build_walks(keyed_docs: DataFrame, window: int) -> DataFrame:
    """Return the whitespace-normalized text segments that may contain repeated edges, with their `start` word offset."""

    def extract_walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.as_written(chunk["text"])
            spans = Spans(chunk["spans"])
            end = np.minimum(spans.end, words.counts[spans.row])
            if len(valid_idx := np.flatnonzero(end - spans.start >= window)):
                row_idx, start, end = (
                    spans.row[valid_idx],
                    spans.start[valid_idx],
                    end[valid_idx],
                )
                byte_starts = words.starts[words.bounds[row_idx] + start]
                sizes = words.ends[words.bounds[row_idx] + end - 1] - byte_starts
                texts = Words.as_written(
                    binary_array(
                        words.data[concat_ranges(byte_starts, sizes)],
                        counts_to_offsets(sizes),
                    )
                ).joined()
                columns = {
                    "start": start,
                    "edges": (end - start - window + 1).astype(np.int32),
                    "text": texts,
                }
                yield pa.record_batch(
                    {name: chunk[name].take(row_idx) for name in DOC_KEY} | columns
                )

    def run_to_span(run: Column) -> Column:
        return F.struct(
            run["start"].alias("start"),
            (run["start"] + run["count"] + window - 1).alias("end"),
        )

    candidates = find_candidate_runs(
        keyed_docs, _hash_words, token_bytes=4, window=window, anchor=(window + 1) // 2
    )
    candidate_spans = candidates.select(
        *DOC_KEY, "text", F.transform("runs", run_to_span).alias("spans")
    )
    walks = candidate_spans.mapInArrow(
        extract_walks,
        "doc bigint, version bigint, start bigint, edges int, text binary",
    )
    return walks.select("*", unique_row_id())


def _build_edges(walks: DataFrame, window: int) -> DataFrame:
    """Return a row per walk `step`, with hashes of its `edge` and the words `before` and `after` (0 at walk ends)."""

    def extract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            hashes, bounds = _hash_words(chunk["text"])
            walk_idx, step = expand_group_indices(np.diff(bounds) - window + 1)
            word_idx = bounds[walk_idx] + step
            columns = {
                "step": step.astype(np.int32),
                "edge": window_hashes(hashes, window)[word_idx].view(np.int64),
                "before": hashes.view(np.int64)[word_idx - 1] * (step > 0),
                "after": hashes.view(np.int64).take(word_idx + window, mode="clip")
                * (word_idx + window < bounds[walk_idx + 1]),
            }
            yield pa.record_batch(
                {name: chunk[name].take(walk_idx) for name in ("row", "doc")} | columns
            )

    schema = (
        "row bigint, doc bigint, step int, edge bigint, before bigint, after bigint"
    )
    return walks.select("row", "doc", "text").mapInArrow(extract_edges, schema)


def _find_cut_points(steps: DataFrame) -> DataFrame:
    """Return the steps at which a new path begins, for each walk that passes through a junction."""
    varies = {name: (F.min(name) != F.max(name)) for name in ("doc", "before", "after")}
    edges = steps.groupBy("edge").agg(
        varies["doc"].alias("repeated"),
        varies["before"].alias("merges"),
        varies["after"].alias("forks"),
    )
    junctions = build_lookup(
        edges.filter("repeated AND (merges OR forks)").drop("repeated"), "edge"
    )
    junction_steps = junctions.attach(steps.select("row", "step", "edge"))
    cut_points = F.array(
        F.when(F.col("merges"), F.col("step")),
        F.when(F.col("forks"), F.col("step") + 1),
    )
    return (
        junction_steps.select("row", F.explode(cut_points).alias("cut"))
        .groupBy("row")
        .agg(F.collect_set("cut").alias("cuts"))
    )


def _split_into_paths(
    walks: DataFrame, cut_points: DataFrame, window: int
) -> DataFrame:
    """Split walks into nonbranching paths, with document word offsets `start` and `end` and a digest as `spelling`."""

    def hash_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words, steps = (
                Words.as_written(chunk["text"]),
                chunk["cuts"].flatten().to_numpy(),
            )
            walk_idx, cut_idx = expand_group_indices(
                pc.list_value_length(chunk["cuts"]).to_numpy()
            )
            end_idx = np.flatnonzero(cut_idx)
            walk_idx, start, end = (
                walk_idx[end_idx],
                steps[end_idx - 1],
                steps[end_idx] + window - 1,
            )
            byte_starts, byte_ends = (
                words.starts[words.bounds[walk_idx] + start],
                words.ends[words.bounds[walk_idx] + end - 1],
            )
            offset = chunk["start"].to_numpy()[walk_idx]
            columns = {
                "start": offset + start,
                "end": offset + end,
                "spelling": [
                    hashlib.sha256(words.data[low:high]).digest()
                    for low, high in zip(byte_starts, byte_ends)
                ],
            }
            yield pa.record_batch(
                {name: chunk[name].take(walk_idx) for name in DOC_KEY} | columns
            )

    endpoints = F.array(F.lit(0), F.col("edges"))
    walks_with_cuts = walks.join(cut_points, "row", "left").withColumn(
        "cuts", F.sort_array(F.array_union(F.coalesce("cuts", endpoints), endpoints))
    )
    return walks_with_cuts.mapInArrow(
        hash_paths,
        "doc bigint, version bigint, start bigint, end bigint, spelling binary",
    )
