"""Helpers for building small test DataFrames and comparing Spark results with DuckDB."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.operators.skew import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from tillstream.plans.catalog import get_reference_sql, with_views
from tillstream.schema import (
    FIELDS,
    HEADER_NAMES,
    MESSAGE_SCHEMA,
    STORE_COLUMNS,
    string_schema,
)

TABLES = [
    "card_txns",
    "txn_files",
    "topic_messages",
    "consumer_commits",
    "rate_pages",
    "usd_vnd_rates",
    "stored_payments",
]
NOON = datetime(2024, 1, 5, 12)

# An accepted transaction. It is synthetic, like every row the tests build.
PURCHASE = {
    "user_id": "7",
    "card": "1",
    "year": "2024",
    "month": "1",
    "day": "5",
    "time": "06:21",
    "amount": "$134.09",
    "use_chip": "Swipe Transaction",
    "merchant_name": "Corner Shop",
    "merchant_city": "Huế",
    "merchant_state": "XA",
    "zip": "10007",
    "mcc": "5403",
    "errors": "",
    "is_fraud": "No",
}

# Exercise the large-table code paths on small inputs by lowering the hot key threshold and disabling broadcasts.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_CONF: "20",
    BROADCAST_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow, which is much faster than going through Python workers."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def date_time_fields(timestamp: datetime) -> dict[str, str]:
    return {
        "year": str(timestamp.year),
        "month": str(timestamp.month),
        "day": str(timestamp.day),
        "time": f"{timestamp:%H:%M}",
    }


def after(**duration: float) -> datetime:
    return NOON + timedelta(**duration)


def export(spark: SparkSession, row_overrides: list[dict]) -> DataFrame:
    """Build one export record per dict of `PURCHASE` overrides, using its list index as `record_id`."""
    rows = [
        (record_id, *(PURCHASE | overrides).values())
        for record_id, overrides in enumerate(row_overrides)
    ]
    return create_df(spark, rows, f"record_id bigint, {string_schema(FIELDS)}")


def stored(spark: SparkSession, row_overrides: list[dict]) -> DataFrame:
    """Build one payment store row per dict of overrides, defaulting to `PURCHASE` stored at noon for 100 VND."""
    defaults = PURCHASE | {"stored_at": NOON, "amount_vnd": "100"}
    rows = [
        tuple((defaults | overrides)[name] for name in ["stored_at", *STORE_COLUMNS])
        for overrides in row_overrides
    ]
    return create_df(
        spark, rows, f"stored_at timestamp_ntz, {string_schema(STORE_COLUMNS)}"
    )


def make_payload(**overrides) -> bytes:
    """Serialize `PURCHASE` with the given overrides in the dict literal format that terminals send."""
    return str(
        {HEADER_NAMES[field]: value for field, value in (PURCHASE | overrides).items()}
    ).encode()


def topic(
    spark: SparkSession,
    messages: list[tuple[datetime, bytes | None]],
    first_offset: int = 0,
) -> DataFrame:
    return create_df(
        spark,
        [(0, first_offset + index, *message) for index, message in enumerate(messages)],
        MESSAGE_SCHEMA,
    )


def pages(
    spark: SparkSession, fetches: list[tuple[datetime, str | None]], first_id: int = 0
) -> DataFrame:
    """Build rate page rows from (fetched_at, rate) pairs. A rate of None represents a failed fetch."""
    rows = [
        (
            first_id + index,
            fetched_at,
            200 if rate else 503,
            f'<span class="text-success">{rate}</span>',
        )
        for index, (fetched_at, rate) in enumerate(fetches)
    ]
    return create_df(
        spark,
        rows,
        "fetch_id bigint, fetched_at timestamp_ntz, http_status int, html string",
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.select(*columns or "*").collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def _run_sql(data_dir: Path, statement: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
    return connection.sql(statement)


def query_duckdb(data_dir: Path, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB statement on the tables in `data_dir`, with the reference SQL views available."""
    return _run_sql(data_dir, with_views(statement))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_matches_spec(result_df: DataFrame, query_name: str, data_dir: Path) -> None:
    """Assert that the result has the same columns, types and rows as the reference SQL, ignoring row order."""
    relation = _run_sql(data_dir, get_reference_sql(query_name))
    types = [str(dtype).lower() for dtype in relation.types]
    assert result_df.dtypes == [
        (column, _SPARK_TYPES.get(dtype, dtype))
        for column, dtype in zip(relation.columns, types)
    ]

    def doubles_last_key(row: tuple) -> list:
        cells = sorted(zip(row, types), key=lambda cell: cell[1] == "double")
        return [(value is not None, value) for value, _ in cells]

    actual, expected = (
        sorted(map(tuple, rows), key=doubles_last_key)
        for rows in (result_df.collect(), relation.fetchall())
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-15)
    return ours == theirs
