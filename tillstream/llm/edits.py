"""Exact edit distances between sequences of characters or words."""

from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from functools import cached_property
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillstream.llm.arrays import counts_to_offsets, code_points

_PIECE_CHARS = 8
_DRIFT_CHARS = 24
# At this length and above, the 4-gram lower bound is much cheaper to compute than the edit distance.
_COUNTED_CHARS = 1024
_STRIP_COLUMNS = 128

# Pairs are compared individually if they need a wider diagonal band or are too few to amortise a vectorised step.
_BAND_WORDS = 8
_MIN_PAIRS = 32
# Number of columns to process before dropping resolved pairs.
_STRIDE = 16
_WINDOW = 64
_TALLIES = 64
# Padding: a stride may read this far past either end of a text.
_MARGIN = 64 * _BAND_WORDS + _STRIDE


def within_edits(a: str, b: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most `max_edits`.

    Cheap upper and lower bounds resolve most pairs; the distance is only computed for the rest.
    """
    if abs(len(a) - len(b)) > max_edits:
        return False
    if _distance_upper_bound(a, b) <= max_edits:
        return True
    if max(len(a), len(b)) - (Counter(a) & Counter(b)).total() > max_edits:
        return False
    a, b = _strip_common_affixes(a, b)
    if max(len(a), len(b)) <= max_edits:
        return True
    return _is_within_edit_limit(*sorted((a, b), key=len), max_edits)


def similar_pairs(a: pa.Array, b: pa.Array, percent: int) -> np.ndarray:
    """Return a mask of UTF-8 text pairs with at least `percent` edit similarity, relative to the longer text."""
    return EncodedTexts(pa.concat_arrays([a, b])).similar(
        np.arange(2 * len(a)).reshape(2, -1), percent
    )


class EncodedTexts:
    """UTF-8 texts stored as a flat array of integer symbols, so each is decoded once and reused across pairs."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        points, self.lengths = code_points(texts)
        symbols = points if points.max(initial=0) < 256 else _ranks(points)
        self.symbols = np.pad(
            symbols.astype(np.min_scalar_type(symbols.max(initial=0))), _MARGIN
        )
        self.starts = counts_to_offsets(self.lengths)[:-1] + _MARGIN

    def similar(self, text_ids: np.ndarray, percent: int) -> np.ndarray:
        """Return a mask of pairs with at least `percent` edit similarity, given a (2, n) array of text indices."""
        text_ids = np.where(
            np.less_equal(*self.lengths[text_ids]), text_ids, text_ids[::-1]
        )
        starts, lengths = self.starts[text_ids], self.lengths[text_ids]
        max_edits = lengths[1] * (100 - percent) // 100
        length_diff = lengths[1] - lengths[0]
        # Strip common suffixes and prefixes, which do not affect the distance.
        lengths -= _common_run_length(
            self.symbols, starts + lengths - _WINDOW, lengths[0], -1
        )
        prefix_lengths = _common_run_length(self.symbols, starts, lengths[0], 1)
        starts, lengths = starts + prefix_lengths, lengths - prefix_lengths

        is_similar = lengths[1] <= max_edits
        unresolved = ~is_similar & (length_diff <= max_edits)
        for pair in np.flatnonzero(
            unresolved & (lengths[0] >= _COUNTED_CHARS) & (lengths[1] > 4 * max_edits)
        ).tolist():
            a, b = (
                self.symbols[start:][:length]
                for start, length in zip(starts[:, pair], lengths[:, pair])
            )
            unresolved[pair] = _distance_lower_bound(a, b) <= max_edits[pair]
        for band_words in (1, 2, 4, _BAND_WORDS):
            # Near-duplicates usually align within the narrowest band, so also try it on pairs it cannot rule out.
            pairs = np.flatnonzero(
                unresolved
                & (
                    (max_edits < 64 * band_words)
                    | (band_words == 1) & (length_diff < 64)
                )
            )
            pairs = pairs[(-lengths[0, pairs]).argsort()]
            if len(pairs) > _MIN_PAIRS:
                # Exclude unusually long pairs, which would leave most steps running on a nearly empty batch.
                pairs = pairs[
                    4 * lengths[0, pairs] <= 5 * lengths[0, pairs[_MIN_PAIRS]]
                ]
                is_similar[pairs] = _within_band(
                    self.symbols,
                    starts[:, pairs],
                    lengths[:, pairs],
                    max_edits[pairs],
                    band_words,
                )
                unresolved[pairs] = ~is_similar[pairs] & (
                    max_edits[pairs] >= 64 * band_words
                )
        for pair in np.flatnonzero(unresolved).tolist():
            a, b = (
                self.texts[text_id].as_py().decode()
                for text_id in text_ids[:, pair].tolist()
            )
            a, b = (
                text[prefix_lengths[pair] :][:length]
                for text, length in zip((a, b), lengths[:, pair])
            )
            is_similar[pair] = within_edits(a, b, int(max_edits[pair]))
        return is_similar

    def share_characters(self, text_ids: np.ndarray, percent: int) -> np.ndarray:
        """Return a mask of pairs that share enough characters, ignoring order. Every `similar` pair passes."""
        max_lengths = np.maximum(*self.lengths[text_ids])
        overlap = np.einsum("ij->i", np.minimum(*self._tallies.take(text_ids, axis=0)))
        return max_lengths - overlap <= max_lengths * (100 - percent) // 100

    @cached_property
    def _tallies(self) -> np.ndarray:
        """Symbol histogram for each text. In a large alphabet, several symbols share a bucket."""
        buckets = _ranks(self.symbols[_MARGIN:-_MARGIN]) % _TALLIES
        buckets += np.repeat(np.arange(len(self.lengths)) * _TALLIES, self.lengths)
        return (
            np.bincount(buckets, minlength=len(self.lengths) * _TALLIES)
            .astype(np.int32)
            .reshape(-1, _TALLIES)
        )


def _ranks(symbols: np.ndarray) -> np.ndarray:
    """Return the dense rank of each symbol."""
    return np.cumsum(np.bincount(symbols) > 0).take(symbols)


def _pack_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """View each sliding window of `width` symbols as one scalar, which is much faster to index than a row."""
    return np.ndarray(
        len(symbols) - width,
        f"V{width * symbols.itemsize}",
        symbols,
        0,
        symbols.strides,
    )


def _common_run_length(
    symbols: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray, step: int
) -> np.ndarray:
    """Return common prefix (`step` 1) or suffix (-1) lengths from the windows at `starts`, capped at `max_lengths`."""
    windows, run_lengths, pairs = (
        _pack_windows(symbols, _WINDOW),
        np.zeros(len(max_lengths), np.int64),
        np.flatnonzero(max_lengths),
    )
    while len(pairs):
        a, b = (
            windows[offsets[pairs] + step * run_lengths[pairs]].view(symbols.dtype)
            for offsets in starts
        )
        mismatches = np.packbits((a != b)[::step].copy(), bitorder="little").view(
            "<u8"
        )[::step]
        run_lengths[pairs] += np.bitwise_count(~mismatches & mismatches - 1)
        pairs = pairs[(mismatches == 0) & (run_lengths[pairs] < max_lengths[pairs])]
    return np.minimum(run_lengths, max_lengths)


def _distance_lower_bound(a: np.ndarray, b: np.ndarray) -> int:
    """Return a lower bound on the distance: each non-overlapping 4-gram of `b` missing from `a` needs an edit.

    The 4-grams are looked up by hash; collisions can only lower the bound.
    """
    hash_bits = min(len(a).bit_length() + 4, 24)

    def hash_ngrams(symbols: np.ndarray, step: int) -> np.ndarray:
        ngrams = np.ndarray(
            len(symbols) - 3, "<u4", symbols.astype(np.uint8), strides=(1,)
        )[::step]
        return (ngrams * np.uint32(0x9E3779B1) >> 32 - hash_bits).astype(np.int64)

    missing = np.ones(2**hash_bits, bool)
    missing[hash_ngrams(a, 1)] = False
    return np.count_nonzero(missing.take(hash_ngrams(b, 4)))


def _within_band(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    max_edits: np.ndarray,
    band_words: int,
) -> np.ndarray:
    """Return a mask of pairs within `max_edits`. True is exact; False is exact if `max_edits < 64 * band_words`.

    The shorter text of each pair must come first. All pairs are processed together, one column at a time, within a
    diagonal band (Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003).
    Pairs are dropped from the batch once resolved. See `_last_dp_row` for the bit-vector notation.
    """

    def low_bits_mask(num_bits: np.ndarray) -> np.ndarray:
        return (
            np.uint64(1)
            << np.clip(num_bits - 64 * np.arange(band_words)[:, None], 0, 64).astype(
                np.uint64
            )
        ) - 1

    (col_starts, row_starts), remaining_cols, length_diff = (
        starts,
        lengths[0],
        lengths[1] - lengths[0],
    )
    band_offset = (64 * band_words - 1 - length_diff) // 2
    vn, final_diagonal = low_bits_mask(band_offset), low_bits_mask(
        band_offset + length_diff + 1
    ) ^ low_bits_mask(band_offset + length_diff)
    vp, row_starts = ~vn, row_starts - band_offset
    # Use NumPy constants to avoid converting Python integers on every iteration.
    one = np.array(1, np.uint64)
    top_bit = np.array(63, np.uint64)
    # Number of zero-cost steps still required along the final diagonal.
    required = lengths[1] - max_edits
    within_limit = np.zeros(len(max_edits), bool)
    pairs = np.arange(len(max_edits))
    while len(pairs):
        d0_masks = _match_bitmasks(symbols, col_starts, row_starts, band_words)
        for d0 in d0_masks:
            d0 |= vn
            d0 |= ((d0 & vp) + vp) ^ vp
            while band_words > 1 and np.count_nonzero(
                carry := (d0[:-1] & vp[:-1]) >> top_bit & ~d0[1:]
            ):
                d0[1:] |= carry
                d0 |= ((d0 & vp) + vp) ^ vp
            hp, d0_shifted = vn | ~(d0 | vp), d0 >> one
            if band_words > 1:
                d0_shifted[:-1] |= d0[1:] << top_bit
            vp, vn = d0 & vp | ~(d0_shifted | hp), d0_shifted & hp
        zero_cost = (d0_masks & final_diagonal).any(axis=1) & (
            np.arange(_STRIDE)[:, None] < remaining_cols
        )
        required = required - zero_cost.sum(axis=0)
        remaining_cols = remaining_cols - _STRIDE
        within_limit[pairs] = required <= 0
        active = np.flatnonzero((required > 0) & (required <= remaining_cols))
        pairs = pairs[active]
        required = required[active]
        remaining_cols = remaining_cols[active]
        col_starts = col_starts[active]
        row_starts = row_starts[active]
        vp, vn, final_diagonal = (
            mask.take(active, axis=1) for mask in (vp, vn, final_diagonal)
        )
        col_starts = col_starts + _STRIDE
        row_starts = row_starts + _STRIDE
    return within_limit


def _match_bitmasks(
    symbols: np.ndarray, col_starts: np.ndarray, row_starts: np.ndarray, band_words: int
) -> np.ndarray:
    """Return bitmasks of the rows matching each column's symbol in one stride, shaped (column, band word, pair)."""
    columns = (
        _pack_windows(symbols, _STRIDE)[col_starts]
        .view(symbols.dtype)
        .reshape(len(col_starts), _STRIDE, 1)
    )
    rows = (
        _pack_windows(symbols, 64 * band_words + _STRIDE - 1)[row_starts]
        .view(symbols.dtype)
        .reshape(len(row_starts), -1)
    )
    matches = np.equal(
        sliding_window_view(rows, 64 * band_words, axis=1), columns, order="C"
    )
    return (
        np.packbits(matches, bitorder="little")
        .view("<u8")
        .reshape(-1, _STRIDE, band_words)
        .transpose(1, 2, 0)
        .copy()
    )


def _is_within_edit_limit(shorter: str, longer: str, max_edits: int) -> bool:
    """Return whether two texts are within `max_edits`, which must be at least their length difference.

    Columns are computed as in `_last_dp_row`, but each strip covers only the rows reachable within `max_edits`.
    Distances never decrease along a diagonal, so checking the one that ends in the last cell often allows an early exit.
    """

    def vertical_delta(num_rows: int) -> int:
        return (vp & (1 << num_rows) - 1).bit_count() - (
            vn & (1 << num_rows) - 1
        ).bit_count()

    length_diff = len(longer) - len(shorter)
    band_radius, symbol_masks = (max_edits - length_diff) // 2, {}
    top = bottom = top_distance = vp = vn = 0
    for start in range(0, len(shorter), _STRIP_COLUMNS):
        end, shift = (
            min(start + _STRIP_COLUMNS, len(shorter)),
            max(start - band_radius, 0) - top,
        )
        top = top + shift
        top_distance = top_distance + vertical_delta(shift) + end - start
        symbol_masks = {
            symbol: shifted
            for symbol, mask in symbol_masks.items()
            if (shifted := mask >> shift)
        }
        for pos, symbol in enumerate(
            longer[bottom : end + length_diff + band_radius], bottom - top
        ):
            symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << pos
        full_mask = (1 << end + length_diff + band_radius - top) - 1
        vp, vn, bottom = (
            (vp >> shift | -1 << bottom - top) & full_mask,
            vn >> shift,
            end + length_diff + band_radius,
        )
        for symbol in shorter[start:end]:
            xv = symbol_masks.get(symbol, 0) | vn
            d0 = (((xv & vp) + vp) ^ vp | xv) & full_mask
            hp = (vn | full_mask ^ (d0 | vp)) << 1 | 1
            vp, vn = ((vp & d0) << 1 | full_mask ^ (d0 | hp)) & full_mask, hp & d0
        distance = top_distance + vertical_delta(end + length_diff - top)
        if distance > max_edits or distance + len(shorter) - end <= max_edits:
            return distance <= max_edits
    return True


def _strip_common_affixes(a: str, b: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which do not affect the distance. Each pass strips a prefix and reverses."""
    for _ in range(2):
        prefix_length = len(commonprefix([a, b]))
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
    return a, b


def _distance_upper_bound(a: str, b: str) -> int:
    """Return the cost of a greedy alignment that matches chunks of `a` to `b` in order and rewrites the gaps."""
    edits = aligned_a = aligned_b = start = 0
    while start < len(a):
        # Grow the chunk size and search range with the gap, to skip quickly past an insertion of any length.
        gap = start - aligned_a
        chunk = a[start : start + _PIECE_CHARS + gap // 8]
        start += len(chunk)
        if (
            match_pos := b.find(
                chunk, aligned_b, aligned_b + 2 * gap + len(chunk) + _DRIFT_CHARS
            )
        ) >= 0:
            if gap:
                edits += max(
                    map(
                        len,
                        _strip_common_affixes(
                            a[aligned_a : aligned_a + gap], b[aligned_b:match_pos]
                        ),
                    )
                )
            else:
                edits += match_pos - aligned_b
            aligned_a = start
            aligned_b = match_pos + len(chunk)
    return edits + max(len(a) - aligned_a, len(b) - aligned_b)


def substring_edit_distance(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`."""
    return min(_last_dp_row(pattern, text))


def _last_dp_row(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> Iterator[int]:
    """Yield the last row of the edit distance matrix for a non-empty pattern. A match may start anywhere in the text.

    Each column is stored as two bit vectors, `vp` and `vn`, marking its positive and negative vertical deltas (Myers,
    "A fast bit-vector algorithm for approximate string matching", 1999). `hp` and `hn` mark the horizontal deltas,
    `d0` the zero diagonal deltas, and `xv` the rows with a matching symbol or a negative vertical delta.
    """
    symbol_masks: dict[Hashable, int] = {}
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << pos
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    yield distance
    for symbol in text:
        xv = symbol_masks.get(symbol, 0) | vn
        d0 = (((xv & vp) + vp) ^ vp | xv) & full_mask
        hp, hn = vn | full_mask ^ (d0 | vp), vp & d0
        distance += (hp >> last_row) - (hn >> last_row)
        hp <<= 1
        vp = (hn << 1 | ~(d0 | hp)) & full_mask
        vn = hp & d0
        yield distance
