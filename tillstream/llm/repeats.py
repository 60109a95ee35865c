"""The first and last stages of exact deduplication: prefiltering candidate text and removing duplicate spans.

A window's anchor is the minimum hash of the token n-grams within it (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Equal windows have equal anchors, so if an anchor occurs in no other document, neither does
its window. Adjacent windows usually share an anchor, which makes this cheap to check.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    binary_array,
    counts_to_offsets,
    flat_bytes,
    iter_chunks,
    list_array,
    merge_spans,
    concat_ranges,
    struct_array,
    window_hashes,
    window_minima,
)
from tillstream.llm.collisions import find_shared_keys
from tillstream.llm.steps import DOC_KEY, settle, text_bytes, workspace

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Maps texts to a flat array with one number per token, and the texts' offsets into that array.
Tokenizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def find_candidate_runs(
    docs: DataFrame, tokenize: Tokenizer, token_bytes: int, window: int, anchor: int
) -> DataFrame:
    """Return the `to_keyed_docs` documents that may share a window with another, with `text` as bytes and `runs`.

    A run is `count` consecutive windows, beginning at token `start`, with the same `anchor`. Every window that also
    occurs in another document is in a run. `token_bytes` is a low estimate of a token's size, to size the shuffle.

    To keep that shuffle small, a run identifies its text by the id and a `tag` of only 32 bits. A text may therefore
    also get the runs of another text with the same id. Those are harmless, but can extend past its end.
    """

    def extract_runs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[dict[str, np.ndarray]]:
        for batch in iter_chunks(_deduplicate_partition(batches)):
            tokens, bounds = tokenize(batch["text"])
            hashes = window_hashes(tokens, anchor)
            anchors = window_minima(hashes, window - anchor + 1)
            window_counts = np.maximum(np.diff(bounds) - window + 1, 0)

            is_boundary = np.zeros(len(tokens) + 1, bool)
            is_boundary[np.flatnonzero(anchors[1:] != anchors[:-1]) + 1] = True
            is_boundary[np.flatnonzero(anchors == hashes[: len(anchors)]) + 1] = True
            is_boundary[bounds] = is_boundary[bounds[:-1] + window_counts] = True
            run_offsets = np.flatnonzero(is_boundary)
            row = bounds.searchsorted(run_offsets[:-1], "right") - 1
            is_full_window = run_offsets[:-1] - bounds[row] < window_counts[row]
            starts, row = run_offsets[:-1][is_full_window], row[is_full_window]
            doc, tag = (batch[name].to_numpy()[row] for name in ("doc", "tag"))
            yield {
                "key": anchors[starts],
                "owner": doc ^ tag,
                "tag": tag,
                "start": starts - bounds[row],
                "count": np.diff(run_offsets)[is_full_window],
            }

    texts = docs.select(
        *DOC_KEY, F.hash("text").alias("tag"), text_bytes().alias("text")
    )
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    expected_runs = 2 * total_bytes / token_bytes / (window - anchor + 2)
    with workspace(docs.sparkSession) as persist:
        shared = settle(
            find_shared_keys(
                texts, extract_runs, expected_runs, tag="i4", start="i4", count="i4"
            )
        )
        run = F.struct("start", "count", F.col("key").alias("anchor"))
        runs_by_doc = shared.groupBy(
            F.col("owner").bitwiseXOR(F.col("tag")).alias("doc"), "tag"
        )
        return texts.join(
            persist(runs_by_doc.agg(F.collect_set(run).alias("runs"))), ["doc", "tag"]
        ).drop("tag")


def _deduplicate_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a partition by document key. A heavily duplicated row would otherwise skew its anchors' buckets."""
    seen = set()
    for batch in batches:
        keys = zip(*(batch[name].to_pylist() for name in DOC_KEY))
        unseen = {key: row for row, key in enumerate(keys) if key not in seen}
        seen.update(unseen)
        yield (
            batch
            if len(unseen) == len(batch)
            else batch.take(pa.array(unseen.values(), pa.int64()))
        )


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Aggregate rows of a document key, `start` and `end` into one row of `spans` per document."""

    def unpack_span(span: Column) -> Column:
        return F.struct(
            F.shiftright(span, 32).alias("start"),
            span.bitwiseAND(0xFFFFFFFF).alias("end"),
        )

    # A set of numbers is much cheaper to build than a set of structs.
    packed = F.shiftleft(F.col("start").cast("bigint"), 32) + F.col("end")
    return spans.groupBy(DOC_KEY).agg(
        F.transform(F.collect_set(packed), unpack_span).alias("spans")
    )


class Spans:
    """The spans of a batch of texts as `row`, `start` and `end` arrays, with overlapping or adjacent spans merged."""

    def __init__(self, span_lists: pa.ListArray):
        flat_spans = span_lists.flatten()
        row_offsets = np.repeat(
            np.arange(len(span_lists)) << 32,
            pc.list_value_length(span_lists).fill_null(0),
        )
        starts, ends = merge_spans(
            row_offsets + flat_spans.field("start").to_numpy(),
            row_offsets + flat_spans.field("end").to_numpy(),
        )
        self.row = starts >> 32
        self.start = starts & 0xFFFFFFFF
        self.end = ends & 0xFFFFFFFF
        self.bounds = self.row.searchsorted(np.arange(len(span_lists) + 1))

    def totals(self) -> np.ndarray:
        """Return the number of tokens covered by spans in each text."""
        return np.diff(counts_to_offsets(self.end - self.start)[self.bounds])

    def lists(self) -> pa.ListArray:
        return list_array(struct_array(start=self.start, end=self.end), self.bounds)

    def cut(
        self, texts: pa.Array, byte_offsets: np.ndarray, byte_lengths: np.ndarray
    ) -> pa.Array:
        """Return the texts with each span's byte range removed."""
        data, bounds = flat_bytes(texts)
        remaining = np.delete(
            data, concat_ranges(bounds[self.row] + byte_offsets, byte_lengths)
        )
        return binary_array(
            remaining, bounds - counts_to_offsets(byte_lengths)[self.bounds]
        )
