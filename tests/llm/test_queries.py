"""Tests for named queries against their reference SQL, and for operators on empty input and column name collisions."""

import hashlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import table, text
from tests.support import create_df, collect_sorted_rows
from tillstream.llm import (
    bpe,
    decontamination,
    language,
    lines,
    minhash,
    quality,
    queries,
)
from tillstream.llm.sharding import assign_shards
from tillstream.llm.substrings import remove_repeated_passages
from tillstream.llm.suffixes import remove_repeated_bytes
from tillstream.sources.inputs import read_table

# Intermediate and output column names used by the operators.
INTERNAL_COLUMNS = "doc version rest row hash size spans cut first node digest signature removed edits salt a.b".split()
RESULT_COLUMNS = (
    "n_words n_removed score shard_id contaminated n_tokens rejected_by".split()
)


def find_contamination(docs):
    benchmark_df = create_df(
        docs.sparkSession, [(1, text(2, 20))], "item_id int, text string"
    )
    return decontamination.find_contamination(docs, benchmark_df)


OPERATORS = [
    quality.judge_quality,
    lambda docs: language.identify_language(
        docs, language.train_network(docs.withColumn("lang", F.lit("x")), steps=2)
    ),
    remove_repeated_passages,
    find_contamination,
    minhash.drop_near_duplicates,
    assign_shards,
    lambda docs: bpe.round_trip(docs, queries.load_word_vocabulary()),
    remove_repeated_bytes,
    lines.deduplicate_lines,
]


def for_each_operator(spark, check) -> None:
    """Run `check` on all operators concurrently, each in its own Spark session."""
    with ThreadPoolExecutor(5) as pool:
        list(pool.map(lambda operator: check(spark.newSession(), operator), OPERATORS))


@pytest.mark.parametrize("name", ["quality_rules", "substring_dedup", "minhash_dedup"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    connection = duckdb.connect()
    connection.read_parquet(str(sample_dir / "documents.parquet")).create_view(
        "documents"
    )
    expected = connection.sql(queries.get_reference_sql(name))
    actual_df = getattr(queries, name)(spark, str(sample_dir))
    expected_types = [
        str(dtype).lower().replace("varchar", "string") for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    assert collect_sorted_rows(actual_df) == sorted(expected.fetchall())


def test_suffix_dedup_digests_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = [
        (doc_id, doc_text.encode())
        for doc_id, doc_text, *_ in collect_sorted_rows(
            read_table(spark, data_dir, "documents")
        )
    ]
    expected = []
    for (doc_id, doc_bytes), mask in zip(
        docs, brute_force.flag_repeated_tokens(docs, 50)
    ):
        deduplicated_hash = hashlib.sha256(
            bytes(byte for byte, removed in zip(doc_bytes, mask) if not removed)
        )
        expected.append(
            (
                doc_id,
                len(doc_bytes),
                sum(mask),
                len(brute_force.mask_to_spans(mask)),
                deduplicated_hash.hexdigest(),
            )
        )
    assert collect_sorted_rows(queries.suffix_dedup(spark, data_dir)) == expected


def test_extra_columns_pass_through_despite_name_collisions(spark):
    def check(session, operator):
        docs_df = table(session, [(1, text(1, 60)), (2, text(1, 60)), (3, text(2, 60))])
        baseline_df = operator(docs_df)
        result_df = operator(
            docs_df.select(
                "*",
                *(
                    F.lit("mine").alias(name)
                    for name in INTERNAL_COLUMNS + RESULT_COLUMNS
                )
            )
        )
        passthrough_columns = [
            name
            for name in INTERNAL_COLUMNS + RESULT_COLUMNS
            if name not in baseline_df.columns
        ]
        assert sorted(result_df.columns) == sorted(
            baseline_df.columns + passthrough_columns
        )
        assert collect_sorted_rows(
            result_df, *baseline_df.columns
        ) == collect_sorted_rows(baseline_df)
        assert {
            row[name] for row in result_df.collect() for name in passthrough_columns
        } == {"mine"}

    for_each_operator(spark, check)


def test_empty_input_returns_no_rows(spark):
    def check(session, operator):
        assert operator(table(session, [])).collect() == []

    for_each_operator(spark, check)
