"""Test that distinct texts sharing a document ID are processed separately, even when their 32-bit hashes collide."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import table, text
from tests.support import create_df, collect_sorted_rows
from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.lines import drop_repeated_lines
from tillstream.llm.minhash import drop_near_duplicates
from tillstream.llm.substrings import remove_repeated_passages
from tillstream.llm.suffixes import remove_repeated_bytes

ORIGINAL = text(1, 200)


@pytest.fixture(scope="module")
def twins(spark) -> tuple[str, str]:
    """Return a near-duplicate of `ORIGINAL` and a shorter, unrelated text with the same hash."""

    def hash_suffixed_variants(base_text: str):
        variants_df = spark.range(200_000).select(
            F.concat_ws(" ", F.lit(base_text), "id").alias("text"), "id"
        )
        return variants_df.select(F.hash("text").alias("hash"), "id")

    _, duplicate_suffix, clean_suffix = min(
        hash_suffixed_variants(ORIGINAL)
        .join(hash_suffixed_variants(text(2, 60)), "hash")
        .collect()
    )
    return f"{ORIGINAL} {duplicate_suffix}", f"{text(2, 60)} {clean_suffix}"


def drop_quotations(docs):
    return drop_contaminated(
        docs,
        create_df(docs.sparkSession, [(1, text(1, 20))], "item_id bigint, text string"),
    )


@pytest.mark.parametrize(
    "drop", [drop_repeated_lines, drop_near_duplicates, drop_quotations]
)
def test_hash_collision_does_not_drop_clean_text(spark, twins, drop):
    duplicate_text, clean_text = twins
    result_df = drop(
        table(spark, [(1, ORIGINAL), (None, duplicate_text), (None, clean_text)])
    )
    assert collect_sorted_rows(result_df.filter("doc_id IS NULL")) == [
        (None, clean_text)
    ]


@pytest.mark.parametrize(
    ("remove", "size"),
    [(remove_repeated_passages, 200), (remove_repeated_bytes, len(ORIGINAL.encode()))],
)
def test_hash_collision_does_not_remove_spans_from_clean_text(
    spark, twins, remove, size
):
    duplicate_text, clean_text = twins
    docs_df = table(
        spark, [(1, ORIGINAL), (2, duplicate_text), (2, clean_text)]
    ).withColumn("is_copy", F.col("text") == duplicate_text)
    assert collect_sorted_rows(remove(docs_df), "doc_id", "is_copy", "n_removed") == [
        (1, False, 0),
        (2, False, 0),
        (2, True, size),
    ]
