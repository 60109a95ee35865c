"""Test that extendible hashing keeps shards within the size limit and splits only oversized buckets."""

import re
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, table
from tests.support import get_query_plan, collect_sorted_rows
from tillstream.llm.sharding import assign_shards, write_shards

LIMIT = 2000
DOCS = [(n, "é" * (n * 37 % 500)) for n in range(300)]


@pytest.mark.parametrize("hot", [False, True])
def test_respects_size_limit_and_splits_only_oversized_buckets(spark, request, hot):
    if hot:
        request.getfixturevalue("at_scale")
    docs_df = table(
        spark, DOCS + EDGE_CASE_DOCS + [(7, "one row, many times")] * 400 * hot
    )
    sharded_df = assign_shards(docs_df, LIMIT)
    assert collect_sorted_rows(sharded_df, "doc_id", "text") == collect_sorted_rows(
        docs_df
    )
    assert not re.search("Python|Arrow", get_query_plan(sharded_df))

    rows = sharded_df.collect()
    bucket_bytes = Counter()
    row_counts = Counter()
    for row in rows:
        for bucket in (row.shard_id >> shift for shift in range(row.depth + 1)):
            bucket_bytes[bucket] += len((row.text or "").encode())
            row_counts[bucket] += 1
    for row in rows:
        assert row.shard_id.bit_length() == row.depth + 1
        assert row.shard_bytes == bucket_bytes[row.shard_id]
        assert row.shard_bytes <= LIMIT or row_counts[row.shard_id] == 1
        assert (
            bucket_bytes[row.shard_id >> 1] > LIMIT
            and row_counts[row.shard_id >> 1] > 1
        )


def test_corpus_growth_moves_documents_only_to_descendant_shards(spark):
    before, after = (
        collect_sorted_rows(
            assign_shards(table(spark, DOCS[:n]), LIMIT), "doc_id", "shard_id"
        )
        for n in (100, 300)
    )
    assert all(
        f"{new:b}".startswith(f"{old:b}") for (_, old), (_, new) in zip(before, after)
    )


def test_corpus_at_size_limit_fits_in_one_shard(spark):
    assert (
        collect_sorted_rows(
            assign_shards(table(spark, [(1, "ab"), (2, "é")]), 4),
            "shard_id",
            "shard_bytes",
        )
        == [(1, 4)] * 2
    )


def test_writes_one_file_per_shard(spark, tmp_path):
    written_df = write_shards(table(spark, DOCS), str(tmp_path / "shards"), 20 * LIMIT)
    assert collect_sorted_rows(written_df, "doc_id", "text") == DOCS
    assert (
        len(written_df.inputFiles())
        == written_df.select("shard_id").distinct().count()
        > 3
    )
