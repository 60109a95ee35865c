"""Parsing and auditing of delivered CSV files. Each row holds one file, with its own header, in `content`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.csv_text import (
    last_header_indices,
    split_cells,
    split_records,
)
from tillstream.operators.payments import with_columns_once
from tillstream.schema import FIELDS, HEADER_NAMES

_FILTER_FIELDS = ["amount", "use_chip", "errors", "is_fraud"]


def _header_names(fields: list[str]) -> Column:
    return F.lit([HEADER_NAMES[field] for field in fields])


def _split_header_and_body(files: DataFrame) -> DataFrame:
    """Replace `content` with `header`, an array of column names, and `body`, an array of records."""
    records = F.col("records")
    return with_columns_once(
        with_columns_once(files, records=split_records(F.col("content"))),
        header=F.coalesce(split_cells(F.get(records, 0)), F.array()),
        body=F.slice(records, 2, F.size(records)),
    ).drop("content", "records")


def _explode_records(files: DataFrame, names: Column) -> DataFrame:
    """Return one row per record with its `cells` and the header `positions` of `names`, resolved once per file."""
    with_positions = _split_header_and_body(files).withColumns(
        {"names": names, "positions": last_header_indices(F.col("header"), names)}
    )
    records = with_positions.withColumn("record", F.explode("body"))
    return with_columns_once(records, cells=split_cells(F.col("record"))).drop(
        "header", "body", "record"
    )


def parse_records(files: DataFrame) -> DataFrame:
    """Parse files into one row per record, with the 15 fields and the file's other columns.

    Empty cells become ''. Cells missing from the record or the header become null.
    """
    records = _explode_records(files, _header_names(FIELDS))
    fields = {
        field: F.get("cells", F.get("positions", index))
        for index, field in enumerate(FIELDS)
    }
    return records.withColumns(fields).drop("names", "positions", "cells")


def to_messages(files: DataFrame) -> DataFrame:
    """Convert each record to a JSON message keyed by its file's header, using `received_at` as the arrival time."""
    records = _explode_records(files, F.array_distinct("header"))
    cells_by_name = F.map_from_arrays(
        "names", F.transform("positions", lambda position: F.get("cells", position))
    )
    return records.select(
        F.col("received_at").alias("arrived_at"),
        F.to_json(cells_by_name).cast("binary").alias("payload"),
    )


def record_count() -> Column:
    """Count the records in `content`, excluding the header."""
    return F.greatest(F.size(split_records(F.col("content"))) - 1, F.lit(0)).cast(
        "bigint"
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's total, short and long record counts, and how its header differs from the expected one."""
    header = F.col("header")
    expected_header = _header_names(FIELDS)
    cell_count_diffs = F.transform(
        "body", lambda record: F.size(split_cells(record)) - F.size(header)
    )
    unknown_cols = F.filter(
        header, lambda name: ~F.array_contains(expected_header, name)
    )
    return with_columns_once(
        _split_header_and_body(files), surplus=cell_count_diffs
    ).select(
        "file_id",
        F.size("surplus").cast("bigint").alias("record_count"),
        F.size(F.filter("surplus", lambda diff: diff < 0))
        .cast("bigint")
        .alias("short_count"),
        F.size(F.filter("surplus", lambda diff: diff > 0))
        .cast("bigint")
        .alias("long_count"),
        F.array_join(F.array_except(expected_header, header), ",").alias(
            "missing_columns"
        ),
        F.array_join(unknown_cols, ",").alias("unknown_columns"),
        (
            F.array_intersect(header, expected_header)
            != F.array_intersect(expected_header, header)
        ).alias("reordered"),
        (F.size(F.array_except(_header_names(_FILTER_FIELDS), header)) == 0).alias(
            "usable"
        ),
    )
