"""Find hashes shared by multiple owners in a large dataset where most hashes are not shared.

A corpus produces far more hashes than rows, so hashes are shuffled as packed binary records instead of one per row.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillstream.llm.arrays import binary_array, mix64, run_bounds, expand_group_indices

_RECORDS_PER_BUCKET = 2**18
_RECORDS_PER_FLUSH = 2**19
_LOW_BITS = 2**20 - 1


def find_shared_keys(
    df: DataFrame,
    extract_records: Callable[
        [Iterable[pa.RecordBatch]], Iterable[dict[str, np.ndarray]]
    ],
    expected: float,
    **extra_fields: str,
) -> DataFrame:
    """Return the records whose `key` also appears under a different `owner`.

    `extract_records` maps row batches to record columns: a 64-bit `key` and `owner`, plus the `extra_fields`,
    given as name and NumPy dtype. `expected` is the estimated record count, used only to choose the bucket count.

    To avoid skew, a hot key already known to be shared before the shuffle sends just one representative record to
    its bucket. Its other records are salted by owner and spread across buckets.
    """
    fields = {"key": "i8", "owner": "i8"} | extra_fields
    record_dtype = np.dtype([*fields.items(), ("shared", "?")])
    num_buckets = max(1, math.ceil(expected / _RECORDS_PER_BUCKET))

    def pack_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in buffer_records(extract_records(batches), record_dtype):
            shuffle_keys = records["key"].copy()
            indices_to_salt = _mark_shared(records, least=3)
            shuffle_keys[indices_to_salt] += records["owner"][indices_to_salt]
            bucket_ids = (mix64(shuffle_keys) % num_buckets).astype(np.int64)
            order = bucket_ids.astype(np.min_scalar_type(num_buckets)).argsort(
                kind="stable"
            )
            offsets = run_bounds(bucket_ids[order])
            packed = binary_array(records.take(order), offsets)
            yield pa.record_batch(
                {"bucket": bucket_ids[order[offsets[:-1]]], "records": packed}
            )

    def filter_shared(bucket: pa.Table) -> pa.Table:
        records = np.frombuffer(
            bytearray().join(bucket["records"].to_numpy()), record_dtype
        )
        _mark_shared(records, least=2)
        shared_indices = np.flatnonzero(records["shared"])
        return pa.table({name: records[name][shared_indices] for name in fields})

    schema = from_arrow_schema(
        pa.schema({name: pa.from_numpy_dtype(record_dtype[name]) for name in fields})
    )
    return (
        df.mapInArrow(pack_by_bucket, "bucket bigint, records binary")
        .groupBy("bucket")
        .applyInArrow(filter_shared, schema)
    )


def buffer_records(
    batches: Iterable[dict[str, np.ndarray]], record_dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Buffer columnar batches of records into structured arrays of bounded size."""
    buffer = bytearray()
    for columns in batches:
        records = np.zeros(len(columns["key"]), record_dtype)
        for name, values in columns.items():
            records[name] = values
        buffer += records.tobytes()
        if len(buffer) >= _RECORDS_PER_FLUSH * record_dtype.itemsize:
            yield np.frombuffer(buffer, record_dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, record_dtype)


def _mark_shared(records: np.ndarray, least: int) -> np.ndarray:
    """Set `shared` in place for keys with `least` or more records that have multiple owners or are already flagged.

    Returns the indices of those records, excluding one representative per key.
    """
    keys = records["key"].copy()
    sorted_keys = np.sort(keys)
    # A lookup table on the keys' low bits filters out most records, so only the remaining candidates need an argsort.
    maybe_frequent = np.zeros(_LOW_BITS + 1, bool)
    maybe_frequent[
        sorted_keys[least - 1 :][sorted_keys[least - 1 :] == sorted_keys[: 1 - least]]
        & _LOW_BITS
    ] = True
    indices = np.flatnonzero(maybe_frequent[keys & _LOW_BITS])
    indices = indices[keys[indices].argsort()]

    group_ids, pos_in_group = expand_group_indices(np.diff(run_bounds(keys[indices])))
    owners = records["owner"][indices]
    is_shared = np.zeros(len(indices), bool)
    is_shared[
        group_ids[
            records["shared"][indices]
            | (pos_in_group > 0) & (owners != np.roll(owners, 1))
        ]
    ] = True
    records["shared"][indices] = is_shared[group_ids]
    return indices[is_shared[group_ids] & (pos_in_group > 0)]
