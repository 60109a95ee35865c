"""Named queries for the corpus operators. Each takes a Spark session and a directory of input tables."""

import os
from functools import reduce
from importlib.resources import files
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import bpe, quality
from tillstream.llm.decontamination import find_contamination
from tillstream.llm.extraction import extract_text
from tillstream.llm.language import identify_language, train_network
from tillstream.llm.lines import deduplicate_lines
from tillstream.llm.minhash import MinHash, near_duplicate_groups
from tillstream.llm.sharding import write_shards
from tillstream.llm.steps import text_bytes
from tillstream.llm.substrings import remove_repeated_passages
from tillstream.llm.suffixes import remove_repeated_bytes
from tillstream.llm.words import extract_words
from tillstream.sources.inputs import read_table
from tillstream.sources.scratch import allocate_scratch_folder


def load_word_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 49,408-token vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def get_reference_sql(name: str) -> str | None:
    """Return a query's equivalent DuckDB SQL over the input tables, or None if SQL cannot express it."""
    sql_file = files(__package__) / "sql" / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it fails on length or repetition, and whether it passes all rules."""
    return quality.judge_quality(_read_texts(spark, data_dir)).select(
        "doc_id",
        *quality.COUNT_COLUMNS,
        reduce(or_, map(quality.on_counts, quality.BASE_RULES.values())).alias(
            "base_failed"
        ),
        F.col("rejected_by").isNull().alias("kept"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents when training the network."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.coalesce(held_out, F.lit(False))
    )
    network = train_network(docs.filter(~held_out))
    return identify_language(docs, network).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document, and return counts and a digest of the remaining words."""
    kept_digest = F.sha2(F.concat_ws(" ", extract_words(F.col("text"))), 256).alias(
        "kept_sha256"
    )
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", kept_digest
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which ones."""
    return find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).drop("text")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85, and flag the one to keep in each group."""
    groups = near_duplicate_groups(_read_texts(spark, data_dir), MinHash(percent=85))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards, and return each document's shard as read back from the files."""
    shards = write_shards(
        read_table(spark, data_dir, "documents"),
        (allocate_scratch_folder(spark) / "shards").path,
    )
    num_bytes = F.length(text_bytes()).cast("bigint").alias("n_bytes")
    return shards.select("doc_id", num_bytes, "shard_id", "depth", "shard_bytes")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded text."""
    return bpe.round_trip(_read_texts(spark, data_dir), load_word_vocabulary()).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document, and return counts and a digest of the remaining bytes."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        (F.length("kept_bytes") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are exact or near duplicates of an earlier line."""
    return deduplicate_lines(_read_texts(spark, data_dir))
