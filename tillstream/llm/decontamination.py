"""Benchmark decontamination: find exact and fuzzy matches of benchmark items in documents.

A CGK embedding is a random walk over a word sequence: at each step, a hash of the step and the current word decides
whether to advance. Walks over sequences a few edits apart quickly resynchronise, so their Hamming distance is small
(Chakraborty, Goldenberg and Koucký, 2016). Each locality-sensitive hashing (LSH) table keys a walk by a few sampled
steps. Item-sized windows are looked up in enough tables to reach the target recall, and every candidate match is
verified by edit distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.llm.arrays import (
    counts_to_offsets,
    iter_chunks,
    list_array,
    merge_spans,
    concat_ranges,
    run_bounds,
    salted_hashes,
    window_hashes,
)
from tillstream.llm.edits import substring_edit_distance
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
from tillstream.operators.skew import (
    Lookup,
    get_broadcast_threshold,
    get_shuffle_partitions,
)

# Longer items are split evenly into passages. If an item is within the allowed edit rate, so is one of its passages.
_PASSAGE_WORDS = 63

# Each item's word n-grams of this length are also searched, since a document may contain only part of the item.
_EXCERPT_WORDS = 13

_SAMPLED_STEPS = 4
_TABLES_PER_WALK = 8
_WALK_COUNT_CANDIDATES = (4, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256)
_CALIBRATION_TRIALS = 1000
_WALKS_PER_BATCH = 4096
_FILTER_BITS = 20

# Index size estimates: bytes per key, and maximum bytes per passage.
_KEY_BYTES = 12
_PASSAGE_BYTES = 1024

_PASSAGE_SCHEMA = (
    "item_id bigint, size int, words binary, whole binary, slots array<bigint>"
)
_HIT_SCHEMA = "doc bigint, version bigint, item_id bigint, excerpt boolean, edits int"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_percent: int = 15,
    target_recall: float = 0.99,
    min_words: int = 5,
    block_passages: int = 8192,
) -> DataFrame:
    """Add a `contaminated` flag, the matched `item_ids` and their minimum edit distance, `fewest_edits`.

    `benchmark` has an integer `item_id` and a `text`. Case, punctuation and whitespace are ignored. An item matches
    if a span of the document is within `max_edit_percent` word edits of the item or of an excerpt (any 13 consecutive
    words of it). Exact matches are always found. Matches at the edit limit are found with `target_recall`, as
    measured on simulated edits. There are no false positives. `fewest_edits` refers to an excerpt when only excerpts
    match.

    Items that are null or shorter than `min_words` words are skipped because they would match clean text. An item
    of over 63 words matches if any of its passages does. Documents with null text are clean. The hash tables are
    built on the executors, which generate passages in batches of `block_passages`. The tables are broadcast if they
    fit within the broadcast threshold, and joined otherwise.
    """
    if not 0 <= max_edit_percent <= 30:
        raise ValueError("max_edit_percent must be from 0 to 30")
    with workspace(docs.sparkSession) as persist:
        hits = persist(
            _find_hits(
                docs,
                _build_passage_table(benchmark, min_words, block_passages),
                max_edit_percent,
                target_recall,
            )
        )
    hits_by_doc = hits.groupBy(DOC_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.min(F.struct("excerpt", "edits"))["edits"].alias("edits"),
    )
    return restore_columns(
        build_lookup(hits_by_doc, *DOC_KEY).attach(to_keyed_docs(docs), "left"),
        docs,
        contaminated=F.col("edits").isNotNull(),
        item_ids=F.coalesce("item_ids", F.array()),
        fewest_edits=F.col("edits"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, forwarding `kwargs` to it."""
    return restore_columns(
        find_contamination(pack_extra_columns(docs), benchmark, **kwargs).where(
            ~F.col("contaminated")
        ),
        docs,
    )


def _find_hits(
    docs: DataFrame, passages: DataFrame, max_edit_percent: int, target_recall: float
) -> DataFrame:
    counts = dict(passages.groupBy("size").count().collect())
    if not counts:
        return docs.sparkSession.createDataFrame([], _HIT_SCHEMA)
    walk_counts = _walks_by_size(passages, set(counts), max_edit_percent, target_recall)

    def add_lsh_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                for rows in batched(
                    np.flatnonzero(sizes == size), _WALKS_PER_BATCH // walk_counts[size]
                ):
                    chunk = batch.take(list(rows))
                    keys = table_keys(
                        np.stack(_unpack_word_hashes(chunk["words"])), walk_counts[size]
                    ).reshape(len(chunk), -1)
                    offsets = np.arange(len(chunk) + 1) * keys.shape[1]
                    yield chunk.append_column(
                        "keys", list_array(keys.ravel().view(np.int64), offsets)
                    )

    repartitioned = passages.drop("slots").repartition(get_shuffle_partitions(passages))
    keyed_passages = settle(
        repartitioned.mapInArrow(
            add_lsh_keys, f"{repartitioned.schema.toDDL()}, keys array<bigint>"
        )
    )
    windows = _CandidateWindows(max_edit_percent, walk_counts, _sizes_by_slot(passages))
    texts = to_keyed_docs(docs).select(*DOC_KEY, valid_utf8_text().alias("text"))
    bytes_per_passage = {
        size: walk_counts[size] * _TABLES_PER_WALK * _KEY_BYTES + _PASSAGE_BYTES
        for size in counts
    }
    if sum(
        counts[size] * bytes_per_passage[size] for size in counts
    ) > get_broadcast_threshold(keyed_passages):
        return _find_hits_by_join(texts, keyed_passages, windows)
    index = docs.sparkSession.sparkContext.broadcast(
        PassageIndex(keyed_passages.toArrow(), windows)
    )
    return texts.mapInArrow(lambda batches: index.value.search(batches), _HIT_SCHEMA)


def _build_passage_table(
    benchmark: DataFrame, min_words: int, block_passages: int
) -> DataFrame:
    """Materialise a table of benchmark passages with their packed word hashes (`words`) and bigram filter `slots`."""

    def iter_passage_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in iter_chunks(batches):
            words = Words.normalised(batch["text"])
            for item_id, hashes in zip(
                batch["item_id"].to_pylist(),
                np.split(words.hashes(), words.bounds[1:-1]),
            ):
                if len(hashes) >= max(min_words, 2):
                    for passage, parent in _split_into_passages(hashes):
                        yield item_id, len(
                            passage
                        ), passage.tobytes(), parent, _pair_slots(passage)

    def iter_passage_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_passage_rows(batches), block_passages):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    schema = to_arrow_schema(StructType.fromDDL(_PASSAGE_SCHEMA))
    items = benchmark.select(
        F.col("item_id").cast("bigint"), valid_utf8_text().alias("text")
    )
    return settle(
        items.repartition(get_shuffle_partitions(items))
        .mapInArrow(iter_passage_batches, _PASSAGE_SCHEMA)
        .select("*", unique_row_id())
    )


def _split_into_passages(
    word_hashes: np.ndarray,
) -> Iterator[tuple[np.ndarray, bytes | None]]:
    """Yield an item's passages, then its excerpts, each excerpt with the packed passage containing its midpoint."""
    passages = np.array_split(word_hashes, -(-len(word_hashes) // _PASSAGE_WORDS))
    yield from ((passage, None) for passage in passages)
    if len(word_hashes) > _EXCERPT_WORDS:
        parents = [passage.tobytes() for passage in passages for _ in passage]
        yield from zip(
            sliding_window_view(word_hashes, _EXCERPT_WORDS),
            parents[_EXCERPT_WORDS // 2 :],
        )


def cgk_embed(windows: np.ndarray, num_walks: int) -> np.ndarray:
    """Return CGK embeddings of equal-sized windows, shaped (step, window, walk) and zero-padded past the end."""
    num_windows, size = windows.shape
    num_steps = 2 * size
    padded = np.zeros((num_windows, num_steps + 1), np.uint64)
    padded[:, :size] = windows
    multipliers = (
        salted_hashes(
            salted_hashes(np.uint64(0), np.arange(num_walks)),
            np.arange(num_steps)[:, None],
        )
        | 1
    )
    positions = np.repeat(np.arange(num_windows) * (num_steps + 1), num_walks).reshape(
        num_windows, num_walks
    )
    embedded = np.empty((num_steps, num_windows, num_walks), np.uint64)
    for step in range(num_steps):
        embedded[step] = padded.take(positions)
        positions += (embedded[step] * multipliers[step]).view(np.int64) < 0
    return embedded


def table_keys(windows: np.ndarray, num_walks: int) -> np.ndarray:
    """Return LSH keys shaped (window, walk, table). Adding walks does not change the keys of earlier walks."""
    size = windows.shape[1]
    hashes = salted_hashes(
        np.uint64(size), np.arange(num_walks * _TABLES_PER_WALK * _SAMPLED_STEPS)
    )
    hashes = hashes.reshape(num_walks, _TABLES_PER_WALK, _SAMPLED_STEPS)
    steps = ((hashes >> 32) % (2 * size)).astype(np.int64)
    walk_idx = np.arange(num_walks)[:, None, None]
    chunks = np.array_split(windows, -(-len(windows) * num_walks // _WALKS_PER_BATCH))
    keys = [
        (cgk_embed(chunk, num_walks)[steps, :, walk_idx] * (hashes[..., None] | 1)).sum(
            axis=2
        )
        for chunk in chunks
    ]
    return np.concatenate(keys, axis=-1).transpose(2, 0, 1)


@dataclass(frozen=True)
class _CandidateWindows:
    """Generates and verifies text windows that may match a passage. `walks` maps passage size to walk count."""

    percent: int
    walks: dict[int, int]
    sizes_by_slot: np.ndarray

    def allowed(self, size: int) -> int:
        return size * self.percent // 100

    def with_keys(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (document rows, start positions, LSH keys) for each batch of equal-sized candidate windows."""
        for size, starts in self._possible_windows(
            self.sizes_by_slot[_pair_slots(hashes)]
        ):
            rows = offsets.searchsorted(starts, "right") - 1
            positions = starts[:, None] + np.arange(size)
            windows = np.where(
                positions < offsets[rows + 1, None],
                hashes.take(positions, mode="clip"),
                0,
            )
            yield rows, starts, table_keys(windows, self.walks[size]).reshape(
                len(starts), -1
            ).view(np.int64)

    def hits(
        self, passage: dict, doc_hashes: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (item_id, is_excerpt, edits) if the passage matches the document near `starts`.

        When an excerpt matches, its parent passage is checked too, since the LSH lookup may have missed it.
        """
        if (
            edits := self._edits(
                np.frombuffer(passage["words"], np.uint64), doc_hashes, starts
            )
        ) is None:
            return
        if is_excerpt := passage["whole"] is not None:
            parent = np.frombuffer(passage["whole"], np.uint64)
            parent_starts = np.concatenate(
                [starts - len(parent), starts, starts + _EXCERPT_WORDS]
            )
            if (
                parent_edits := self._edits(parent, doc_hashes, parent_starts)
            ) is not None:
                is_excerpt, edits = False, parent_edits
        yield passage["item_id"], is_excerpt, edits

    def _edits(
        self, passage: np.ndarray, doc_hashes: np.ndarray, starts: np.ndarray
    ) -> int | None:
        """Return the passage's minimum edit distance near `starts`, or None if it exceeds the limit."""
        max_edits = self.allowed(len(passage))
        pattern = passage.tolist()
        spans = merge_spans(
            *np.clip(
                [starts - 2 * max_edits, starts + len(passage) + 2 * max_edits],
                0,
                len(doc_hashes),
            )
        )
        edits = min(
            substring_edit_distance(pattern, doc_hashes[low:high].tolist())
            for low, high in zip(*spans)
        )
        return edits if edits <= max_edits else None

    def _possible_windows(
        self, size_masks: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (size, start positions) for windows that pass the bigram count filter.

        An edit changes at most two of a passage's bigrams, so a match must share a minimum number of them. Windows
        below that minimum, counted against all passages of the same size, cannot match and are not embedded.
        """
        matched_positions = np.flatnonzero(size_masks)
        size_masks = size_masks[matched_positions]
        for size in sorted(self.walks):
            min_bigrams = size - 1 - 2 * self.allowed(size)
            max_span = size + self.allowed(size) - 2
            positions = matched_positions[size_masks & (1 << (size - 1)) != 0]
            span_ends = positions[min_bigrams - 1 :]
            dense_idx = np.flatnonzero(
                span_ends - positions[: len(span_ends)] <= max_span
            )
            if len(dense_idx):
                low, high = merge_spans(
                    np.maximum(span_ends[dense_idx] - max_span, 0),
                    positions[dense_idx] + 1,
                )
                starts = concat_ranges(low, high - low)
                yield from (
                    (size, chunk)
                    for chunk in np.array_split(
                        starts, -(-len(starts) // _WALKS_PER_BATCH)
                    )
                )


class PassageIndex:
    """In-memory LSH index for searching document batches, used when the passage table is small enough to broadcast."""

    def __init__(self, keyed_passages: pa.Table, windows: _CandidateWindows):
        self.windows = windows
        self.passages = keyed_passages.select(["item_id", "words", "whole"]).to_pylist()
        key_lists = keyed_passages["keys"].combine_chunks()
        keys = key_lists.flatten().to_numpy()
        order = keys.argsort()
        # Drop zero keys: they were sampled entirely from padding and carry no information.
        order = order[keys[order] != 0]
        self.keys = keys[order]
        self.key_passage = (
            key_lists.value_parent_indices().to_numpy().astype(np.int32)[order]
        )

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            words = Words.normalised(batch["text"])
            hashes = words.hashes()
            for windows in self.windows.with_keys(hashes, words.bounds):
                yield from _to_hit_batch(
                    batch, list(self._verified(hashes, words.bounds, *windows))
                )

    def _verified(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        rows: np.ndarray,
        starts: np.ndarray,
        keys: np.ndarray,
    ) -> Iterator[tuple]:
        """Look up window keys in the index and yield verified hits as (row, item_id, is_excerpt, edits)."""
        num_tables, keys = keys.shape[1], keys.reshape(-1)
        bucket_starts = self.keys.searchsorted(keys)
        matched = np.flatnonzero(self.keys.take(bucket_starts, mode="clip") == keys)
        bucket_sizes = (
            self.keys.searchsorted(keys[matched], "right") - bucket_starts[matched]
        )
        window_ids = np.repeat(matched // num_tables, bucket_sizes)
        passage_ids = self.key_passage[
            concat_ranges(bucket_starts[matched], bucket_sizes)
        ].astype(np.int64)
        passage_ids, window_ids = np.divmod(
            np.unique(passage_ids * len(starts) + window_ids), len(starts)
        )

        group_offsets = run_bounds(passage_ids * len(offsets) + rows[window_ids])
        for begin, end in zip(group_offsets, group_offsets[1:]):
            row, passage_id = rows[window_ids[begin]], passage_ids[begin]
            doc_hashes, local_starts = (
                hashes[offsets[row] : offsets[row + 1]],
                starts[window_ids[begin:end]] - offsets[row],
            )
            yield from (
                (row, *hit)
                for hit in self.windows.hits(
                    self.passages[passage_id], doc_hashes, local_starts
                )
            )


def _find_hits_by_join(
    texts: DataFrame, keyed_passages: DataFrame, windows: _CandidateWindows
) -> DataFrame:
    """Find the same hits as `PassageIndex` by joining passages to windows on LSH key, for tables of any size."""

    def compute_window_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            words = Words.normalised(batch["text"])
            for rows, starts, keys in windows.with_keys(words.hashes(), words.bounds):
                key_lists = list_array(
                    keys[keys != 0], counts_to_offsets(np.count_nonzero(keys, axis=1))
                )
                columns = {"start": starts - words.bounds[rows], "keys": key_lists}
                yield pa.record_batch(
                    {name: batch[name].take(rows) for name in DOC_KEY} | columns
                )

    def iter_verified_hits(batch: pa.RecordBatch) -> Iterator[tuple]:
        words = Words.normalised(batch["text"])
        for row, doc_hashes in enumerate(np.split(words.hashes(), words.bounds[1:-1])):
            for candidate in batch["met"][row].as_py():
                yield from (
                    (row, *hit)
                    for hit in windows.hits(
                        candidate, doc_hashes, np.array(candidate["starts"])
                    )
                )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            yield from _to_hit_batch(batch, list(iter_verified_hits(batch)))

    join_key = F.explode("keys").alias("key")
    keyed_windows = settle(
        texts.mapInArrow(
            compute_window_keys,
            "doc bigint, version bigint, start bigint, keys array<bigint>",
        )
    )
    key_matches = build_lookup(keyed_passages.select("row", join_key), "key").attach(
        keyed_windows.select(*DOC_KEY, "start", join_key)
    )
    candidate_starts = settle(
        key_matches.groupBy(*DOC_KEY, "row").agg(F.collect_set("start").alias("starts"))
    )
    candidates = Lookup(keyed_passages.drop("keys"), ["row"], stored=True).attach(
        candidate_starts
    )
    candidate_list = F.collect_list(
        F.struct("item_id", "words", "whole", "starts")
    ).alias("met")
    return (
        build_lookup(candidates.groupBy(DOC_KEY).agg(candidate_list), *DOC_KEY)
        .attach(texts)
        .mapInArrow(verify_candidates, _HIT_SCHEMA)
    )


def _to_hit_batch(docs: pa.RecordBatch, hits: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Yield one batch of deduplicated (row, item_id, is_excerpt, edits) hits, or nothing if there are none."""
    if hits:
        rows, item_ids, excerpt_flags, edits = map(list, zip(*set(hits)))
        columns = {
            "item_id": pa.array(item_ids, pa.int64()),
            "excerpt": pa.array(excerpt_flags),
            "edits": pa.array(edits, pa.int32()),
        }
        yield pa.record_batch(
            {name: docs[name].take(rows) for name in DOC_KEY} | columns
        )


def _sizes_by_slot(passages: DataFrame) -> np.ndarray:
    """Build the bigram filter: for each slot, a bitmask of the passage sizes with a bigram that hashes to it."""
    bigrams = passages.select(
        F.explode("slots").alias("slot"), F.expr("shiftleft(1L, size - 1)").alias("bit")
    )
    occupied_slots = (
        bigrams.groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()
    )
    size_masks = np.zeros(2**_FILTER_BITS, np.int64)
    size_masks[occupied_slots["slot"].to_numpy()] = occupied_slots["bits"].to_numpy()
    return size_masks


def _walks_by_size(
    passages: DataFrame, sizes: set[int], max_edit_percent: int, target_recall: float
) -> dict[int, int]:
    """Return the walk count per size. The excerpt size is calibrated separately, as excerpts far outnumber items."""
    walk_counts = {}
    for size_group in filter(
        None, (sizes & {_EXCERPT_WORDS}, sizes - {_EXCERPT_WORDS})
    ):
        sample = (
            passages.where(F.col("size").isin(size_group))
            .orderBy(F.xxhash64("words"))
            .select("words")
            .take(_CALIBRATION_TRIALS)
        )
        sample_passages = [np.frombuffer(row.words, np.uint64) for row in sample]
        walk_counts |= dict.fromkeys(
            size_group,
            _calibrate_walk_count(sample_passages, max_edit_percent, target_recall),
        )
    return walk_counts


def _calibrate_walk_count(
    passages: list[np.ndarray], max_edit_percent: int, target_recall: float
) -> int:
    """Return the smallest walk count that reaches the target recall on copies with the maximum allowed edits."""
    rng = np.random.default_rng(0)
    originals = [
        passages[i] for i in rng.integers(len(passages), size=_CALIBRATION_TRIALS)
    ]
    edited = [
        _apply_random_edits(passage, len(passage) * max_edit_percent // 100, rng)
        for passage in originals
    ]
    for num_walks in _WALK_COUNT_CANDIDATES:
        keys = _keys(originals, num_walks)
        missed = np.flatnonzero(
            ~((keys == _keys(edited, num_walks)) & (keys != 0)).any(axis=(1, 2))
        )
        if (recall := 1 - len(missed) / _CALIBRATION_TRIALS) >= target_recall:
            return num_walks
        originals, edited = [originals[trial] for trial in missed], [
            edited[trial] for trial in missed
        ]
    raise ValueError(
        f"{num_walks} walks reach a recall of only {recall}; allow fewer edits or lower the target"
    )


def _keys(passages: list[np.ndarray], num_walks: int) -> np.ndarray:
    sizes = np.array([len(passage) for passage in passages])
    keys = np.empty((len(passages), num_walks, _TABLES_PER_WALK), np.uint64)
    for size in np.unique(sizes):
        indices = np.flatnonzero(sizes == size)
        keys[indices] = table_keys(np.stack([passages[i] for i in indices]), num_walks)
    return keys


def _unpack_word_hashes(words: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint64) for packed in words.to_pylist()]


def _pair_slots(hashes: np.ndarray) -> np.ndarray:
    return (window_hashes(hashes, 2) >> (64 - _FILTER_BITS)).view(np.int64)


def _apply_random_edits(
    passage: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with random substitutions, insertions and deletions, padded or truncated to the original size."""
    words = passage.tolist()
    for pos in sorted(rng.choice(len(words), num_edits, replace=False), reverse=True):
        removed, added = ((1, 1), (0, 1), (1, 0))[rng.integers(3)]
        words[pos : pos + removed] = rng.integers(1, 2**63, added).tolist()
    return np.array(words + rng.integers(1, 2**63, num_edits).tolist(), np.uint64)[
        : len(passage)
    ]
