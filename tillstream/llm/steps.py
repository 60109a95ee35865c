"""Shared helpers for the operators' Spark plans: document keys, and materialization that survives executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.skew import Lookup
from tillstream.session import temporary_setting
from tillstream.sources.scratch import materialize, scratch_scope

# `doc` orders the documents, and `version` distinguishes different texts with the same id.
DOC_KEY = ["doc", "version"]

_MAX_ID = 2**63 - 1


def to_keyed_docs(docs: DataFrame) -> DataFrame:
    """Project to `doc`, `version`, `text` and `rest`, a struct of the non-text columns that avoids name collisions."""
    extra_columns = F.struct(
        *(
            f"`{name.replace('`', '``')}`"
            for name in docs.columns
            if name.lower() != "text"
        )
    )
    return docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("doc"),
        F.xxhash64("text").alias("version"),
        F.col("text").cast("string").alias("text"),
        extra_columns.alias("rest"),
    )


def pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Project to `doc_id`, `text` and `rest`, for an operator whose added columns are only needed temporarily."""
    return to_keyed_docs(docs).select(F.col("doc").alias("doc_id"), "text", "rest")


def restore_columns(
    rows: DataFrame, docs: DataFrame, **new_columns: Column
) -> DataFrame:
    """Restore the columns of `docs` after `to_keyed_docs` or `pack_extra_columns`.

    Each of `new_columns` replaces the column of the same name, or is appended if there is none.
    """
    new_columns = {"text": F.col("text")} | new_columns
    doc_columns = [
        new_columns.pop(name.lower(), F.col("rest")[name]).alias(name)
        for name in docs.columns
    ]
    return rows.select(
        *doc_columns, *(column.alias(name) for name, column in new_columns.items())
    )


def valid_utf8_text(column: str = "text") -> Column:
    """Return text for code that needs valid Unicode: null becomes empty, and invalid UTF-8 bytes become U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def unique_row_id() -> Column:
    """Return a unique `row` id. It may change when a task is rerun, so materialize the rows before using it."""
    return F.monotonically_increasing_id().alias("row")


def settle(rows: DataFrame) -> DataFrame:
    """Materialize rows in the shared scratch directory and immediately clean up their upstream shuffle files."""
    with temporary_setting(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(rows)


def build_lookup(table: DataFrame, *keys: str) -> Lookup:
    """Materialize a lookup table for joins whose keys may be skewed on the other side."""
    return Lookup(settle(table), list(keys), stored=True)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope that is cleaned up on exit, yielding a function that materializes in the outer scope."""
    outer_context = copy_context()
    with scratch_scope(spark):
        yield lambda rows: outer_context.run(settle, rows)
