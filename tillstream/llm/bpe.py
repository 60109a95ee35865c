"""Byte-pair encoding and decoding that matches the output of the `tokenizers` library.

Each task applies merges to all words in its partition at once. An inverted index maps each pair of adjacent symbols
to its positions. The lowest-ranked pair is merged at every position, and the new pairs on either side are added to
the index. This repeats until no mergeable pairs remain.
"""

import heapq
import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstream.llm.arrays import (
    binary_array,
    counts_to_offsets,
    flat_bytes,
    iter_chunks,
    list_array,
    run_bounds,
    slice_by_size,
    expand_group_indices,
    struct_array,
)
from tillstream.llm.steps import valid_utf8_text

# Larger partitions are indexed in chunks of this many text bytes. Indexing uses about 20 times as much memory.
_INDEX_BYTES = 6 * 2**20
_NO_PAIR = -1

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points from U+0100 upward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Latin text is already in NFC, and its letter classes and case mappings are the same in every Unicode version.
_LATIN = r"^[\x21-\x7E\xA1-\x{24F}]*$"
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


class Vocabulary:
    """A byte-level BPE vocabulary with end-of-word suffixes. Encoding lowercases text and drops whitespace.

    The `tokenizers` file is read once, on construction. Its lookup tables are serialised with the task closure.
    """

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        if (
            not model.get("end_of_word_suffix")
            or (spec["normalizer"] or {}).get("normalizers") != _NORMALISERS
        ):
            raise ValueError(
                f"{path} is not a lower-casing BPE tokenizer with word ends"
            )
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocab = model["vocab"] | self.special
        id_to_token = {token_id: token for token, token_id in vocab.items()}
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        fallback_code_points = iter(range(0x100, 0x200))
        byte_chars = [
            chr(byte if byte in _PRINTABLE_BYTES else next(fallback_code_points))
            for byte in range(256)
        ]
        self.byte_ids = np.array([vocab[char] for char in byte_chars], np.int32)
        self.last_byte_ids = np.array(
            [vocab[char + model["end_of_word_suffix"]] for char in byte_chars], np.int32
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._pairs, ranks = np.unique(
            [vocab[left] << 32 | vocab[right] for left, right in merges],
            return_index=True,
        )
        self._ranks = ranks.astype(np.int32)

        split_spec = spec["pre_tokenizer"]["pretokenizers"][0]
        self._word = regex.compile(split_spec["pattern"]["Regex"])
        self._splitter = json.dumps(
            spec
            | {
                "pre_tokenizer": split_spec,
                "model": model | {"vocab": {}, "merges": []},
            }
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.minimum(self._pairs.searchsorted(pairs), len(self._pairs) - 1)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_PAIR)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Tokens never span whitespace, so each distinct segment is encoded once."""
        # Arrow's pool retains memory freed by the previous batch, and NumPy cannot reuse it until it is released.
        pa.default_memory_pool().release_unused()
        segments = pc.ascii_split_whitespace(texts)
        distinct_segments = segments.flatten().dictionary_encode()
        words = self._words(distinct_segments.dictionary)
        distinct_words = words.flatten().dictionary_encode()
        word_token_ids = _PairIndex(self, distinct_words.dictionary).merge_all()
        segment_token_ids = _concat_lists(
            word_token_ids.take(distinct_words.indices), words
        )
        return _concat_lists(
            segment_token_ids.take(distinct_segments.indices), segments
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to space-separated tokens, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        offsets = counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                counts_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        return pc.binary_join(list_array(tokens, offsets), " ")

    def _words(self, segments: pa.Array) -> pa.ListArray:
        """Split each whitespace-delimited segment into normalised words, leaving special tokens unchanged."""
        tokenizer = Tokenizer.from_str(self._splitter)
        special_pattern = (
            regex.compile(r"(\L<tokens>)", tokens=self.special)
            if self.special
            else None
        )

        def pre_tokenize(segment: str) -> list[str]:
            words = []
            for part in (
                special_pattern.split(segment) if special_pattern else [segment]
            ):
                pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
                    tokenizer.normalizer.normalize_str(part)
                )
                words += (
                    [part] if part in self.special else [word for word, _ in pre_tokens]
                )
            return words

        fast_path_mask = pc.match_substring_regex(segments, _LATIN)
        for token in self.special:
            fast_path_mask = pc.and_not(
                fast_path_mask, pc.match_substring(segments, token)
            )
        pairs = zip(
            segments.to_numpy(zero_copy_only=False),
            fast_path_mask.to_numpy(zero_copy_only=False),
        )
        words = (
            self._word.findall(segment.lower()) if fast_path else pre_tokenize(segment)
            for segment, fast_path in pairs
        )
        return pa.array(words, pa.list_(pa.string()), size=len(segments))


class _PairIndex:
    """A linked list of symbols for each word, with an index from merge rank to the pair's start positions."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, self.bounds = flat_bytes(words)
        self.vocabulary, self.end = vocabulary, len(data)
        first_pos = self.bounds[:-1]
        last_pos = self.bounds[1:] - 1

        # A sentinel position after the data means "no neighbour". Its symbol is -1, as for symbols removed by a merge.
        self.symbol = np.append(vocabulary.byte_ids[data], np.int32(-1))
        self.symbol[last_pos] = vocabulary.last_byte_ids[data[last_pos]]
        for token, token_id in vocabulary.special.items():
            if (word_idx := pc.index(words, token).as_py()) >= 0:
                (
                    self.symbol[first_pos[word_idx] : last_pos[word_idx]],
                    self.symbol[last_pos[word_idx]],
                ) = (-1, token_id)
        self.before = np.arange(-1, self.end, dtype=np.int32)
        self.after = self.before + 2
        self.before[first_pos] = self.after[last_pos] = self.after[self.end] = self.end

        self.rank = np.full(self.end + 1, _NO_PAIR, np.int32)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        for chunk in np.array_split(np.arange(self.end, dtype=np.int32), 16):
            self._index(chunk)

    def merge_all(self) -> pa.ListArray:
        """Apply pending merges in ascending rank order and return each word's token ids."""
        while self.active:
            rank = heapq.heappop(self.active)
            candidates = np.concatenate(self.positions.pop(rank))
            if len(valid_positions := candidates[self.rank[candidates] == rank]):
                self._merge(valid_positions, self.vocabulary.merged_ids[rank])
        remaining = np.flatnonzero(self.symbol >= 0)
        return list_array(self.symbol[remaining], remaining.searchsorted(self.bounds))

    def _merge(self, positions: np.ndarray, merged_id: int) -> None:
        if self.symbol[positions[0]] == self.symbol[self.after[positions[0]]]:
            # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
            positions = np.unique(positions)
            run_ids = np.cumsum(self.before[positions] != np.roll(positions, 1))
            positions = positions[
                expand_group_indices(np.diff(run_bounds(run_ids)))[1] % 2 == 0
            ]
        removed = self.after[positions]
        self.symbol[positions], self.symbol[removed], self.rank[removed] = (
            merged_id,
            -1,
            _NO_PAIR,
        )
        self.after[positions] = next_positions = self.after[removed]
        self.before[next_positions] = positions
        self._index(np.concatenate([self.before[positions], positions]))

    def _index(self, positions: np.ndarray) -> None:
        """Index the pairs that now start at `positions`. Stale entries are skipped later, in `merge_all`."""
        self.rank[positions] = ranks = self.vocabulary.ranks(
            self.symbol[positions], self.symbol[self.after[positions]]
        )
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        offsets = run_bounds(ranks).tolist()
        for rank, start, stop in zip(
            ranks[offsets[:-1]].tolist(), offsets, offsets[1:]
        ):
            if rank in self.positions:
                self.positions[rank].append(positions[start:stop])
            elif rank != _NO_PAIR:
                self.positions[rank] = [positions[start:stop]]
                heapq.heappush(self.active, rank)


def _concat_lists(sublists: pa.ListArray, groups: pa.ListArray) -> pa.ListArray:
    """Given one sublist per flattened element of `groups`, concatenate the sublists within each group."""
    return pa.ListArray.from_arrays(
        sublists.offsets.take(groups.offsets), sublists.values
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids` for each text, with no truncation or added tokens. Null or blank text gives an empty list."""

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(vocabulary.encode, iter_chunks(batches, _INDEX_BYTES))

    return docs.withColumn("token_ids", encode_udf(valid_utf8_text()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `decoded`: the space-separated tokens for `token_ids`, including special tokens. A null list gives ''."""

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from map(vocabulary.decode, _iter_id_chunks(ids))

    return df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass. Adds `n_tokens`, `token_bytes` and `decoded`.

    `token_bytes` holds the ids as little-endian unsigned 32-bit integers, the format that data loaders memory-map.
    """

    @F.arrow_udf("n_tokens bigint, token_bytes binary, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_chunks(batches, _INDEX_BYTES):
            for ids in _iter_id_chunks(vocabulary.encode(texts)):
                counts = pc.list_value_length(ids).to_numpy().astype(np.int64)
                packed = binary_array(
                    ids.flatten().to_numpy().astype("<u4"), counts_to_offsets(counts)
                )
                yield struct_array(
                    n_tokens=counts, token_bytes=packed, decoded=vocabulary.decode(ids)
                )

    result_df = docs.withColumn("n_tokens", round_trip_udf(valid_utf8_text()))
    return result_df.withColumns(
        {
            name: F.col("n_tokens")[name]
            for name in ("n_tokens", "token_bytes", "decoded")
        }
    )


def _iter_id_chunks(ids: pa.ListArray) -> Iterator[pa.ListArray]:
    return (
        ids[row_slice]
        for row_slice in slice_by_size(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
    )
