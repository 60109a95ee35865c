"""Byte-level substring deduplication across documents, using suffix ranking with prefix doubling.

A suffix's rank represents its first n bytes. Spark sorts pairs of a suffix's rank and the rank at a later offset,
which ranks about 2n bytes, and repeats up to the threshold (Manber and Myers, "Suffix arrays", 1993). A suffix is
dropped as soon as its rank is unique. Suffixes still tied at the end mark the starts of duplicate substrings.

One row per byte would be fifty times the size of the corpus, so three optimizations come first, none of which loses
a match. Text whose anchors occur in no other document is filtered out. The rest is split into pieces, one per
anchor, and identical pieces are ranked once. Finally, since identical substrings share an anchor, ranks are computed
within each anchor group, so all rounds reuse a single shuffle.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.arrays import flat_bytes, iter_chunks, struct_array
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
from tillstream.operators.skew import Lookup, get_hot_key_threshold
from tillstream.session import temporary_setting

_PIECES_PER_TASK = 20_000
# Up to this runtime partition size, AQE uses a shuffled hash join, which avoids sorting both sides.
_HASH_JOIN_BYTES = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, seed_bytes: int = 16
) -> DataFrame:
    """Find the UTF-8 bytes of each text covered by a `min_bytes` substring that also occurs under a smaller `doc_id`.

    Substrings are matched against the original input and never span documents. Repeats within a document are
    preserved. Adds `n_removed`, `removed_spans` (zero-based, end-exclusive byte offsets) and `kept_bytes`, which is
    binary because a span boundary may fall inside a character. Null text is treated as empty. Initial ranks are 64-bit
    hashes of up to `seed_bytes` bytes, which skips the first rounds: only ties matter, so seed order is irrelevant.
    """
    if min_bytes < 2 or seed_bytes < 1:
        raise ValueError("min_bytes must be at least 2, and seed_bytes at least 1")

    @F.arrow_udf(f"n_removed bigint, removed_spans {SPANS_TYPE}, kept_bytes binary")
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            pa.record_batch(list(columns), ["text", "spans"]) for columns in batches
        ):
            spans = Spans(chunk["spans"])
            deduped = spans.cut(chunk["text"], spans.start, spans.end - spans.start)
            yield struct_array(
                n_removed=spans.totals(),
                removed_spans=spans.lists(),
                kept_bytes=deduped,
            )

    keyed_docs = to_keyed_docs(docs)
    with workspace(docs.sparkSession) as persist_result:
        repeats = _find_repeats(keyed_docs, min_bytes, seed_bytes)
        spans = persist_result(
            group_spans_by_document(
                repeats.withColumn(
                    "end", F.col("start") + F.col("count") + min_bytes - 1
                )
            )
        )
    results = keyed_docs.join(spans, DOC_KEY, "left").withColumn(
        "cut", remove_spans(text_bytes(), "spans")
    )
    new_columns = {
        name: F.col("cut")[name]
        for name in ("n_removed", "removed_spans", "kept_bytes")
    }
    return restore_columns(results, docs, **new_columns)


def _find_repeats(keyed_docs: DataFrame, width: int, seed_bytes: int) -> DataFrame:
    """Return runs of `count` consecutive substrings, beginning at `start`, that also occur in an earlier document."""
    run_columns = [*DOC_KEY, "start", "count"]
    with workspace(keyed_docs.sparkSession) as persist_result, temporary_setting(
        keyed_docs.sparkSession, _HASH_JOIN_BYTES, "64m"
    ):
        pieces = persist_result(
            _classify_pieces(_build_candidate_pieces(keyed_docs, width))
        )
    repeats = pieces.filter("copy").select(run_columns)
    distinct_pieces = settle(_with_bytes(pieces.filter("NOT copy"), keyed_docs, width))

    # A boilerplate anchor has one piece per context, causing skew. Split those into substrings and regroup by hash.
    is_hot = F.col("rivals") > get_hot_key_threshold(keyed_docs)
    if not distinct_pieces.filter(is_hot).isEmpty():
        substrings = settle(
            _classify_pieces(
                settle(
                    _split_into_single_strings(distinct_pieces.filter(is_hot), width)
                )
            )
        )
        repeats = repeats.union(substrings.filter("copy").select(run_columns))
        distinct_pieces = distinct_pieces.filter(~is_hot).union(
            _with_bytes(substrings.filter("NOT copy"), keyed_docs, width)
        )
        distinct_pieces = settle(distinct_pieces.withColumn("row", unique_row_id()))

    duplicates = _find_duplicate_suffixes(distinct_pieces, width, seed_bytes)
    positions = (
        duplicates.groupBy("row")
        .agg(F.collect_list("position").alias("positions"))
        .join(distinct_pieces, "row")
    )
    occurrences = positions.withColumn("first", F.explode("starts")).withColumn(
        "position", F.explode("positions")
    )
    return repeats.union(
        occurrences.select(*DOC_KEY, F.col("first") + F.col("position"), F.lit(1))
    )


def _piece_substring(text_column: str, start: Column, width: int) -> Column:
    return F.substring(text_column, start + 1, F.col("count") + width - 1)


def _build_candidate_pieces(keyed_docs: DataFrame, width: int) -> DataFrame:
    """Materialize one row per run of candidate duplicates, with its anchor as `group` and a `content` hash."""
    with workspace(keyed_docs.sparkSession) as persist_result:
        candidates = find_candidate_runs(
            keyed_docs,
            flat_bytes,
            token_bytes=1,
            window=width,
            anchor=math.ceil(width * 3 / 5),
        )
        in_bounds = F.col("start") + F.col("count") + width - 1 <= F.length("text")
        runs = candidates.select(*DOC_KEY, "text", F.inline("runs")).filter(in_bounds)
        content_hash = F.xxhash64(
            _piece_substring("text", F.col("start"), width)
        ).alias("content")
        return persist_result(
            runs.select(
                *DOC_KEY, "start", "count", F.col("anchor").alias("group"), content_hash
            )
        )


def _classify_pieces(pieces: DataFrame) -> DataFrame:
    """Return pieces that duplicate an earlier document's (`copy`) or share a group with different pieces (`rivals`).

    A first occurrence with no other distinct piece in its group is dropped, as its suffixes are already unique.
    """
    with workspace(pieces.sparkSession) as persist_result:
        distinct_pieces = settle(
            pieces.groupBy("group", "content").agg(F.min("doc").alias("first_doc"))
        )
        groups = (
            distinct_pieces.groupBy("group")
            .agg((F.count("*") - 1).alias("rivals"))
            .filter("rivals > 0")
        )
        piece_stats = persist_result(
            build_lookup(groups, "group").attach(distinct_pieces, "left")
        )
    joined = Lookup(piece_stats, ["group", "content"], stored=True).attach(pieces)
    is_duplicate = F.col("first_doc") < F.col("doc")
    first_occurrence_columns = (
        F.when(~is_duplicate, F.col(name)).alias(name)
        for name in ("group", "content", "rivals")
    )
    candidates = joined.filter(is_duplicate | F.col("rivals").isNotNull())
    return candidates.select(
        *DOC_KEY,
        "start",
        "count",
        is_duplicate.alias("copy"),
        *first_occurrence_columns,
    )


def _with_bytes(pieces: DataFrame, keyed_docs: DataFrame, width: int) -> DataFrame:
    """Deduplicate pieces within each document, adding a row id, the piece's `bytes` and all its offsets as `starts`."""
    piece_key = ["group", "content", "count", "rivals"]
    distinct_pieces = (
        pieces.repartition(*DOC_KEY)
        .groupBy(*DOC_KEY, *piece_key)
        .agg(F.collect_set("start").alias("starts"))
    )
    by_doc = distinct_pieces.groupBy(DOC_KEY).agg(
        F.collect_list(F.struct(*piece_key, "starts")).alias("pieces")
    )
    texts = keyed_docs.select(*DOC_KEY, text_bytes().alias("text")).dropDuplicates(
        DOC_KEY
    )
    pieces_with_text = texts.join(by_doc, DOC_KEY).select(
        *DOC_KEY, "text", F.inline("pieces")
    )
    piece_bytes = _piece_substring("text", F.col("starts")[0], width).alias("bytes")
    return pieces_with_text.select(
        *DOC_KEY, "group", "count", "rivals", "starts", piece_bytes, unique_row_id()
    )


def _split_into_single_strings(pieces: DataFrame, width: int) -> DataFrame:
    """Explode pieces into single substrings and salt their groups to remove skew. Equal substrings share a group."""
    substrings = pieces.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
    )
    content_hash = F.xxhash64(F.substring("bytes", F.col("position") + 1, width))
    salted_group = F.xxhash64("group", F.pmod(content_hash, F.col("rivals")))
    start = (F.col("first") + F.col("position")).alias("start")
    return substrings.withColumn("first", F.explode("starts")).select(
        *DOC_KEY,
        start,
        F.lit(1).alias("count"),
        salted_group.alias("group"),
        content_hash.alias("content"),
    )


def _find_duplicate_suffixes(
    pieces: DataFrame, width: int, seed_bytes: int
) -> DataFrame:
    """Return the suffixes, keyed by `row` and `position`, whose first `width` bytes occur in an earlier document."""
    lengths = [math.ceil(width / 2), width]
    while lengths[0] > seed_bytes:
        lengths.insert(0, math.ceil(lengths[0] / 2))
    offsets = [longer - shorter for shorter, longer in pairwise(lengths)]

    num_partitions = math.ceil(pieces.count() / _PIECES_PER_TASK) or 1
    positions = F.explode(F.sequence(F.lit(0), F.length("bytes") - lengths[1])).alias(
        "position"
    )
    suffixes = pieces.repartition(num_partitions, "group").select(
        "group", "row", "doc", "count", "bytes", positions
    )
    seeds = (
        F.substring("bytes", F.col("position") + 1 + shift, lengths[0])
        for shift in (0, offsets[0])
    )
    rank, next_rank = map(F.xxhash64, seeds)

    # Spark sorts fastest on the first column, so put the most selective one first.
    piece_window = Window.partitionBy("row", "group").orderBy("position")
    rank_window = Window.partitionBy("group").orderBy("rank", "next_rank")
    tie_window = rank_window.rangeBetween(Window.currentRow, Window.currentRow)
    for round_idx, offset in enumerate(offsets):
        if round_idx:
            rank = F.col("rank")
            next_rank = F.first("rank").over(piece_window.rangeBetween(offset, offset))
        pairs = suffixes.select(
            "group",
            "row",
            "doc",
            "count",
            "position",
            rank.alias("rank"),
            next_rank.alias("next_rank"),
        ).filter(
            F.col("next_rank").isNotNull()
            & _is_required_position(offsets[round_idx + 1 :])
        )
        reranked = pairs.withColumns(
            {
                "rank": F.rank().over(rank_window),
                "last_tied": F.count("*").over(rank_window),
            }
        )
        suffixes = reranked.filter("rank < last_tied")
    return pairs.withColumn("first_doc", F.min("doc").over(tie_window)).filter(
        "first_doc < doc"
    )


def _is_required_position(offsets: list[int]) -> Column:
    """Return whether rounds with these offsets can reach `position` from the start of a substring in the piece."""
    shifts = reduce(
        lambda sums, offset: sums | {shift + offset for shift in sums}, offsets, {0}
    )
    return reduce(
        or_,
        (
            (F.col("position") - shift).between(0, F.col("count") - 1)
            for shift in sorted(shifts)
        ),
    )
