"""Find lines that may meet an edit similarity threshold, using the character n-grams that they share.

If a fraction p of the characters is unedited, about p**n of the n-grams are intact, and more where the edits
cluster in words. A line's seeds are the longest n-grams of which enough stay intact at its length. Lines that share
a seed are candidates, and a signature of their shorter n-grams filters them before edit distance is computed.

Values that depend on a line's length or an n-gram's position are rounded up or down according to the n-gram's hash,
so there is no hard boundary at which two similar lines lose all their shared hashes.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from tillstream.llm.arrays import counts_to_offsets, code_points, mix64, salted_hashes
from tillstream.llm.edits import similar_pairs, within_edits

NUM_BLOCKS = 128
_SIGNATURE_BITS = 768
SIGNATURE_BYTES = 8 + _SIGNATURE_BITS // 8
_SIGNATURE_RUNS = 400
_LEAST_RUN, _MOST_RUN = 3, 23

# Equal n-grams match only within the same zone of their lines, and seeds only within the same log-length band.
_NUM_ZONES = 3
_LENGTH_BAND = 1.5

# The fraction of the expected intact n-grams that two signatures must have in common.
_MIN_SIGNATURE_OVERLAP = 0.6


@dataclass(frozen=True)
class Seeds:
    """Match criteria for two normalised lines: they share a seed, and `percent` of the longer one's characters are
    unedited.

    Seeds are shuffled in up to four passes, and signatures in as many as needed. This reduces disk usage without
    affecting the result. A corpus of fewer than `lines_at_once` lines takes fewer passes.
    """

    percent: int = 85
    lines_at_once: int = 2**18

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    def keys(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return each `text`'s seed for every block. An empty block gets a placeholder key that no other row has."""
        return self._keys(batch["text"])

    def share_seed(self, texts: pa.Array, pair_indices: np.ndarray) -> np.ndarray:
        """Check which pairs in a 2 x N array of text indices share a seed. One pass is enough for near duplicates."""
        has_shared_seed = np.zeros(pair_indices.shape[1], bool)
        for num_passes in (8, 1):
            if len(unmatched := np.flatnonzero(~has_shared_seed)):
                text_indices, inverse = np.unique(
                    pair_indices[:, unmatched], return_inverse=True
                )
                for block in self._keys(texts.take(text_indices), num_passes).T[
                    : NUM_BLOCKS // num_passes
                ]:
                    has_shared_seed[unmatched] |= np.equal(*block[inverse])
        return has_shared_seed

    def in_turn(
        self, texts: pa.Array, pass_index: int, num_passes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each seed's line index, each line's length, and the seeds, for one of 1, 2, 4 or 8 passes."""
        line_indices, seeds = self._seeds(
            ngrams := _Runs(texts), pass_index, num_passes
        )
        return line_indices, ngrams.lengths, seeds

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return a row of bytes per line: its length, its number of set bits, and a bitset of sampled short n-grams."""
        ngrams = _Runs(texts)
        counts, in_bounds, hashes = ngrams.hashes(
            None, _signature_ngram_size(ngrams.lengths)
        )
        thresholds = np.minimum(2**32 * _SIGNATURE_RUNS // ngrams.lengths, 2**32) - 1
        is_sampled = in_bounds & (
            hashes.astype(np.uint32) <= thresholds.astype(np.uint32).repeat(counts)
        )
        slots = ((hashes >> 32) * _SIGNATURE_BITS >> 32).view(np.int64)
        slots += (np.arange(len(texts)) * _SIGNATURE_BITS).repeat(counts)
        # Unsampled n-grams all set one dummy bit, which is faster than filtering them out.
        bits = np.zeros(len(texts) * _SIGNATURE_BITS + 1, bool)
        bits[slots | is_sampled.view(np.int8) - 1] = True
        bits = np.packbits(bits[:-1]).reshape(len(texts), _SIGNATURE_BITS // 8)
        counts = np.array(
            [ngrams.lengths, np.bitwise_count(bits.view(np.uint64)).sum(axis=1)],
            np.int32,
            order="F",
        )
        return np.hstack([counts.T.view(np.uint8), bits])

    def plausible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Check which signature pairs have similar lengths and share enough bits beyond those expected by chance."""
        (length_a, popcount_a), (length_b, popcount_b) = (
            side.view(np.int32)[:, :2].T.astype(int, order="C") for side in (a, b)
        )
        max_length = np.maximum(length_a, length_b)
        overlap = np.einsum(
            "ij->i",
            np.bitwise_count(a.view(np.uint64) & b.view(np.uint64)).astype(np.uint16)[
                :, 1:
            ],
        )
        chance_overlap = popcount_a * popcount_b / _SIGNATURE_BITS
        min_fraction = _min_overlap_by_length(self.percent).take(
            max_length - 1, mode="clip"
        )
        # Allow one bit of tolerance, as a single n-gram makes a large difference in a very short line.
        has_enough_overlap = overlap + 1 - chance_overlap >= min_fraction * (
            np.minimum(popcount_a, popcount_b) - chance_overlap
        )
        return has_enough_overlap & (
            100 * np.minimum(length_a, length_b) >= self.percent * max_length
        )

    def prepare(self, text: bytes) -> str:
        return text.decode()

    def confirmed(self, a: str, b: str) -> bool:
        return within_edits(a, b, max(len(a), len(b)) * (100 - self.percent) // 100)

    def all_confirmed(self, a: pa.Array, b: pa.Array) -> np.ndarray:
        """Run the `confirmed` check on a batch of text pairs."""
        return similar_pairs(a, b, self.percent)

    def _keys(self, texts: pa.Array, num_passes: int = 1) -> np.ndarray:
        """Compute `keys`, filling in seeds only for the blocks of the first pass."""
        keys = mix64(np.arange(len(texts) * NUM_BLOCKS)).reshape(len(texts), NUM_BLOCKS)
        line_indices, seeds = self._seeds(_Runs(texts), 0, num_passes)
        keys[line_indices, _get_block_ids(seeds)] = seeds
        return keys

    def _seeds(
        self, ngrams: "_Runs", pass_index: int = 0, num_passes: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum seed per line and block, as line indices and seeds. Each block belongs to one pass."""
        # The fraction of seeds that must stay intact for one to be the minimum of its block in both lines.
        intact_fraction = 0.09 + 9 / (ngrams.lengths + 7)
        ngram_sizes = np.log(intact_fraction) / np.log(min(self.percent, 99) / 100)
        starts = np.flatnonzero(
            ngrams.leads >> 33 - num_passes.bit_length() == pass_index
        )
        counts, in_bounds, hashes = ngrams.hashes(
            starts, ngram_sizes, np.log(ngrams.lengths) / _LENGTH_BAND
        )
        blocks_per_pass = NUM_BLOCKS // num_passes
        slots = _get_block_ids(hashes) + (
            (np.arange(len(counts)) - pass_index) * blocks_per_pass
        ).repeat(counts)
        min_hashes = np.full(
            len(counts) * blocks_per_pass, sentinel := np.uint64(2**64 - 1)
        )
        hashes[~in_bounds] = sentinel
        np.minimum.at(min_hashes, slots, hashes)
        slots = np.flatnonzero(min_hashes != sentinel)
        return slots >> blocks_per_pass.bit_length() - 1, min_hashes.take(slots)


def _get_block_ids(seeds: np.ndarray) -> np.ndarray:
    return (seeds >> 65 - NUM_BLOCKS.bit_length()).view(np.int64)


def _signature_ngram_size(lengths: np.ndarray) -> np.ndarray:
    """Return the signature n-gram size, which grows with length as longer lines share more short n-grams by chance."""
    return np.clip(1.2 * np.log(lengths) - 1.4, _LEAST_RUN, 9)


@cache
def _min_overlap_by_length(percent: int) -> np.ndarray:
    """Return the fraction of bits that signatures must share, from length 1 until the n-gram size stops growing."""
    return _MIN_SIGNATURE_OVERLAP * (percent / 100) ** _signature_ngram_size(
        np.arange(1, 2**13)
    )


def _to_fixed_point(values: np.ndarray) -> np.ndarray:
    """Convert to 8.8 fixed point. Adding a hash byte and truncating the fraction then gives stochastic rounding."""
    return (256 * values).astype(np.uint16)


class _Runs:
    """The character n-grams in a batch of non-empty lines. Each character is XOR-folded into a byte."""

    def __init__(self, texts: pa.Array):
        char_codes, self.lengths = code_points(texts)
        self.bounds = counts_to_offsets(self.lengths)
        char_codes, padded = char_codes.astype(np.uint16), np.zeros(
            len(char_codes) + _MOST_RUN + 8, np.uint8
        )
        padded[: len(char_codes)] = char_codes ^ char_codes >> 8
        # An aligned copy is several times faster to read from.
        self.cells = np.ndarray(
            len(char_codes) + _MOST_RUN, "<u8", padded, strides=(1,)
        ).copy()
        self.leads = self.cells[: len(char_codes)].astype(np.uint32)
        self.leads *= np.uint32(0x9E3779B1) << 8

    def hashes(
        self,
        starts: np.ndarray | None,
        ngram_sizes: np.ndarray,
        bands: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash the n-grams at `starts`, or at every position if None, given each line's n-gram size and length band.

        Returns the n-gram count per line, whether each n-gram fits within its line, and its hash. The top three bits
        come from the n-gram's prefix hash in `leads`, which covers its first three characters.
        """
        if starts is None:
            counts = self.lengths
            prefix_hashes = self.leads
            positions = np.arange(self.bounds[-1], dtype=np.uint32)
        else:
            counts = np.diff(starts.searchsorted(self.bounds))
            prefix_hashes = self.leads.take(starts)
            positions = starts.astype(np.uint32)
        # Sizes increase in steps of two, so that lines of slightly different lengths usually use the same size.
        steps = _to_fixed_point(
            (np.clip(ngram_sizes, _LEAST_RUN, _MOST_RUN) - _LEAST_RUN) / 2
        )
        size = _LEAST_RUN + 2 * (
            steps.repeat(counts) + (prefix_hashes >> 21).astype(np.uint8) >> 8
        ).astype(np.uint8)
        offset_in_line = positions - self.bounds[:-1].astype(np.uint32).repeat(counts)
        line_length = self.lengths.astype(np.uint32).repeat(counts)

        hashes = self._spelled(starts, size)
        zone = (256.0 * _NUM_ZONES * offset_in_line / line_length).astype(
            np.uint16
        ) + hashes.astype(np.uint8) >> 8
        if bands is not None:
            zone += (_NUM_ZONES + 1) * (
                _to_fixed_point(bands).repeat(counts) + (hashes.astype(np.uint16) >> 8)
                >> 8
            )
        hashes = salted_hashes(hashes, zone)
        hashes >>= 3
        hashes |= (prefix_hashes >> 29).astype(np.uint64) << 61
        return counts, offset_in_line + size <= line_length, hashes

    def _spelled(self, starts: np.ndarray | None, size: np.ndarray) -> np.ndarray:
        """Hash each n-gram's characters, reading them in 8-byte chunks."""

        def read_chunk(offset: int) -> np.ndarray:
            chunks = (
                self.cells[offset:][: len(size)]
                if starts is None
                else self.cells[offset:].take(starts)
            )
            return chunks << 8 * (offset + 8 - size) * (size < offset + 8).view(
                np.uint8
            )

        # An n-gram gets two mixing rounds, or three if longer than 16, regardless of what else is in the batch.
        max_size = size.max(initial=0)
        hashes = mix64(read_chunk(0))
        hashes = mix64(hashes + read_chunk(8) if max_size > 8 else hashes)
        return (
            np.where(size > 16, mix64(hashes + read_chunk(16)), hashes)
            if max_size > 16
            else hashes
        )
