"""Word tokenization for Spark column expressions and for Arrow batches within a task."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    binary_array,
    counts_to_offsets,
    flat_bytes,
    concat_ranges,
    salted_hashes,
    expand_group_indices,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup tables marking which byte values can be part of a word.
_NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Word i is `data[starts[i]:ends[i]]`, and `bounds` holds each text's word offset.

    Every text in `data` is followed by a space, and `byte_bounds` holds each text's byte offset.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def as_written(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, without normalization."""
        return cls._split(texts, _NOT_WHITE_SPACE)

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase alphanumeric runs. In scripts without spaces, each character is a word."""
        spaced = pc.replace_substring_regex(
            texts, f"{_NON_ASCII_PUNCTUATION}|({_UNSPACED_SCRIPTS})", r" \1 "
        )
        return cls._split(pc.utf8_lower(spaced), _ALPHANUMERIC)

    @classmethod
    def _split(cls, texts: pa.Array, word_byte_table: bytes) -> "Words":
        data, byte_bounds = flat_bytes(
            pc.binary_join_element_wise(
                texts.cast(pa.binary()).fill_null(b""), b"", b" "
            )
        )
        is_word_byte = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, byte_bounds, starts, ends, starts.searchsorted(byte_bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def in_ascii_lower_case(self) -> "Words":
        return replace(self, data=np.frombuffer(self.data.tobytes().lower(), np.uint8))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        word_idx, block_idx = expand_group_indices((self.ends - self.starts + 7) >> 3)
        block_starts = self.starts[word_idx] + 8 * block_idx
        remaining = self.ends[word_idx] - block_starts
        excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
        word_hashes = np.zeros(len(self.starts), np.uint64)
        np.add.at(
            word_hashes,
            word_idx,
            salted_hashes(blocks[block_starts] << excess_bits, remaining),
        )
        return word_hashes

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces and return a binary array."""
        needs_space = np.ones(len(self.starts), bool)
        needs_space[self.bounds[1:][self.counts > 0] - 1] = False
        sizes = self.ends - self.starts + needs_space
        data = self.data[concat_ranges(self.starts, sizes)]
        offsets = counts_to_offsets(sizes)
        data[offsets[1:][needs_space] - 1] = ord(" ")
        return binary_array(data, offsets[self.bounds])
