"""Vectorised helpers that process text batches as flat NumPy arrays, avoiding Python loops over bytes or words.

Texts are concatenated into one array. Its `offsets` hold the start of each text, followed by the end of the last.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Intermediate arrays can be up to 50 times the size of the input text.
CHUNK_BYTES = 2**19

_ROW_BYTES = 32
_HASH_BASE = 0x9E3779B97F4A7C15


def slice_by_size(sizes: np.ndarray, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most `max_bytes`. An oversized row gets its own slice, unsplit."""
    offsets = counts_to_offsets(sizes + _ROW_BYTES)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_chunks(batches: Iterable, max_bytes: int = CHUNK_BYTES) -> Iterator:
    """Split text arrays, or record batches with a `text` column, into chunks of bounded size."""
    for batch in batches:
        texts = batch if isinstance(batch, pa.Array) else batch["text"]
        for row_slice in slice_by_size(byte_lengths(texts), max_bytes):
            yield batch[row_slice]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and their count per text. `texts` must be UTF-8 with no nulls."""
    codes = np.frombuffer(
        str(flat_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return codes, pc.utf8_length(
        texts.cast(pa.binary()).view(pa.string())
    ).to_numpy().astype(np.int64)


def binary_array(data: np.ndarray, row_offsets: np.ndarray | None = None) -> pa.Array:
    """Pack the rows of `data` between consecutive offsets into binary values. Defaults to one value per row."""
    row_offsets = np.arange(len(data) + 1) if row_offsets is None else row_offsets
    byte_offsets = pa.array(row_offsets * data[:1].nbytes, pa.int32())
    values = np.ascontiguousarray(data).reshape(-1).view(np.uint8)
    return pa.Array.from_buffers(
        pa.binary(),
        len(row_offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every `i`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit values."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def salted_hashes(values: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Hash 64-bit values so that different salts give uncorrelated results."""
    return mix64(values + (salts.astype(np.uint64) + 1) * np.uint64(_HASH_BASE))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values. Each pass at most doubles the width covered."""
    hashes = values.astype(np.uint64)
    steps = _doubling_steps(width)
    for step, multiplier in zip(
        steps, salted_hashes(np.uint64(0), np.arange(len(steps))) | 1
    ):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return mix64(hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> list[int]:
    return [
        min(2**power, width - 2**power) for power in range((width - 1).bit_length())
    ]


def deduplicate_per_text(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate hashes within each text. Return the remaining hashes and their count per text."""
    text_ids = np.repeat(np.arange(len(counts)), counts)
    keys = salted_hashes(hashes, text_ids)
    order = keys.argsort()
    keep_mask = np.zeros(len(hashes), bool)
    keep_mask[order[run_bounds(keys[order])[:-1]]] = True
    return hashes[keep_mask], np.bincount(text_ids[keep_mask], minlength=len(counts))
