"""Near-duplicate document detection with b-bit MinHash (Li and König, "b-bit minwise hashing", 2010).

A signature packs only the low bits of each minimum hash. Documents that match on an entire LSH band are candidate
pairs. A popcount estimates their Jaccard similarity, and pairs that may reach the threshold are verified against
their full shingle sets, so there are no false positive matches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    binary_array,
    counts_to_offsets,
    deduplicate_per_text,
    iter_chunks,
    concat_ranges,
    salted_hashes,
    struct_array,
    window_hashes,
)
from tillstream.llm.linking import assign_components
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
from tillstream.operators.skew import Lookup

# A candidate pair is pruned only if its estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class MinHash:
    """Jaccard similarity matching with MinHash LSH signatures.

    A document is represented as its set of `shingle_words`-word shingles, with ASCII letters lowercased. A shorter
    document is a single shingle. Two documents match if their Jaccard similarity is at least `percent` percent. Each
    band holds `band_rows` hashes of `bits` bits. The band count is chosen so that a pair exactly at the threshold
    shares no band with probability at most `miss`.
    """

    percent: int = 80
    shingle_words: int = 5
    bits: int = 8
    band_rows: int = 6
    miss: float = 1e-6

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.bits * self.band_rows not in range(
            8, 65, 8
        ):
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and a band must fill one to eight whole bytes"
            )
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    @property
    def blocks(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return math.ceil(math.log(self.miss, band_miss_prob)) if band_miss_prob else 1

    @property
    def block_bytes(self) -> int:
        return self.bits * self.band_rows // 8

    @property
    def minima(self) -> int:
        return self.blocks * self.band_rows

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and its signature as a row of bytes."""
        shingles, counts = self._shingles(texts)
        hashes = (shingles >> 32).astype(np.uint32)
        starts = counts_to_offsets(counts)[:-1][counts > 0]
        multipliers, increments = (
            salted_hashes(np.uint64(0), np.arange(self.minima))
            .view(np.uint32)
            .reshape(-1, 2)
            .T
        )
        min_hashes = np.zeros((self.minima, len(texts)), np.uint64)
        permuted = np.empty_like(hashes)
        for row, multiplier, increment in zip(min_hashes, multipliers | 1, increments):
            np.multiply(hashes, multiplier, out=permuted)
            permuted += increment
            row[counts > 0] = np.minimum.reduceat(permuted, starts)

        # The low bits of a product depend only on the low bits of its factors, so rehash the minima before truncating.
        low_bits = salted_hashes(min_hashes.T, np.arange(self.minima)).astype(
            np.uint8
        ) & (2**self.bits - 1)
        lanes = low_bits.reshape(len(texts), -1, 8 // self.bits) << np.arange(
            0, 8, self.bits, dtype=np.uint8
        )
        return counts, lanes.sum(axis=2, dtype=np.uint8)

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.as_written(texts).in_ascii_lower_case()
        # Zero-pad short texts to the length of one shingle.
        offsets = counts_to_offsets(np.maximum(words.counts, self.shingle_words))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        counts = (np.diff(offsets) - self.shingle_words + 1) * (words.counts > 0)
        return deduplicate_per_text(
            window_hashes(padded, self.shingle_words)[
                concat_ranges(offsets[:-1], counts)
            ],
            counts,
        )

    def estimate(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs, correcting for random b-bit collisions."""
        diff_bits = a ^ b
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> (1 << step)
        low_bit_mask = 0xFF // (2**self.bits - 1)
        match_rate = (
            1 - np.bitwise_count(diff_bits & low_bit_mask).sum(axis=1) / self.minima
        )
        return (match_rate - 0.5**self.bits) / (1 - 0.5**self.bits)

    def plausible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        mismatch_prob = (1 - self.percent / 100) * (1 - 0.5**self.bits)
        std_error = math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.minima) / (
            1 - 0.5**self.bits
        )
        return self.estimate(a, b) >= self.percent / 100 - _STANDARD_ERRORS * std_error

    def prepare(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def confirmed(self, a: set[bytes], b: set[bytes]) -> bool:
        n_only_a = len(a - b)
        return 100 * (len(a) - n_only_a) >= self.percent * (len(b) + n_only_a)


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the lowest id in its connected component) for each input row.

    Texts without words have no shingles and never match. Exact duplicates are collapsed before comparison.
    """
    return _group_near_duplicates(docs, minhash).select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group.

    All texts without words are kept, and identical rows are kept only once.
    """
    canonical_keys = (
        _group_near_duplicates(docs, minhash).filter("row = first.row").select(DOC_KEY)
    )
    return restore_columns(
        to_keyed_docs(docs)
        .dropDuplicates(DOC_KEY)
        .join(canonical_keys.distinct(), DOC_KEY),
        docs,
    )


def _group_near_duplicates(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Label each `row` with `first`, the canonical record of its near-duplicate group."""

    @F.arrow_udf("n_shingles bigint, signature binary")
    def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(batches):
            counts, signatures = minhash.sketch(chunk)
            yield struct_array(n_shingles=counts, signature=binary_array(signatures))

    texts = to_keyed_docs(docs).select(
        *DOC_KEY, "rest.doc_id", text_bytes().alias("text")
    )
    row_key = F.struct(*DOC_KEY, "row", "doc_id")
    with workspace(docs.sparkSession) as persist:
        sketched = texts.withColumns(
            {"digest": F.unhex(F.sha2("text", 256)), "sketch": compute_sketches("text")}
        )
        rows = settle(
            sketched.select(*DOC_KEY, "doc_id", "digest", "sketch.*", unique_row_id())
        )
        by_digest = rows.filter("n_shingles > 0").groupBy("digest")
        distinct_texts = settle(
            by_digest.agg(
                F.min(row_key).alias("first"), F.first("signature").alias("signature")
            )
        )
        components = assign_components(
            distinct_texts,
            lambda nodes: Lookup(nodes, DOC_KEY, stored=True).attach(texts),
            minhash,
        )
        labelled = build_lookup(components.select("digest", "first"), "digest").attach(
            rows.drop("signature"), "left"
        )
        return persist(
            labelled.drop("digest").withColumn("first", F.coalesce("first", row_key))
        )
