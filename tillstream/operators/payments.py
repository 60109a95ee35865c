"""Transform raw transactions into payments: parse, filter, convert and project."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import rules
from tillstream.functions.dates import period_keys, txn_date, txn_moment
from tillstream.functions.money import (
    DEFAULT_RATE,
    format_float,
    float_usd,
    float_vnd,
    convert_to_vnd,
    stored_vnd,
    usd,
)
from tillstream.schema import STORE_COLUMNS

_TYPED_COLUMNS = {
    "txn_date": txn_date,
    "txn_ts": txn_moment,
    "amount_usd": usd,
    "vnd": stored_vnd,
}


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    With `withColumn`, Spark would inline the expression into every downstream filter on the column and reparse
    the same text each time. Wrapping the columns in a single-row generator blocks that predicate pushdown.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def with_columns_in_steps(df: DataFrame, steps: list[dict[str, Column]]) -> DataFrame:
    """Add expensive columns in sequence, so that each step can reference columns from earlier steps."""
    for columns in steps:
        df = with_columns_once(df, **columns)
    return df


def with_typed_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add any of `txn_date`, `txn_ts`, `amount_usd` and `vnd`, parsed from the raw text, or null if parsing fails.

    Columns that already exist are not parsed again.
    """
    missing = {name: _TYPED_COLUMNS[name]() for name in names if name not in df.columns}
    return with_columns_once(df, **missing) if missing else df


def filter_parseable(df: DataFrame, *names: str) -> DataFrame:
    """Apply `with_typed_columns` and drop rows where any requested column fails to parse."""
    return with_typed_columns(df, *names).dropna(subset=list(names))


def accepted(txns: DataFrame) -> DataFrame:
    """Return successful in-person payments with `amount_usd`. Duplicates may be separate purchases and are kept."""
    return with_typed_columns(
        txns.filter(rules.passes_label_rules()), "amount_usd"
    ).filter(rules.has_positive_amount())


def accepted_as_floats(txns: DataFrame) -> DataFrame:
    """Like `accepted`, but `amount_usd` is a 32-bit float. NaN passes because Spark orders it above every number."""
    return with_columns_once(
        txns.filter(rules.passes_label_rules()), amount_usd=float_usd()
    ).filter(rules.has_positive_amount())


def classify(txns: DataFrame) -> DataFrame:
    """Add `amount_usd` and a `status` that gives each transaction's rejection reason, if any."""
    return with_typed_columns(txns, "amount_usd").withColumn("status", rules.status())


def convert(txns: DataFrame, rate: Column | Decimal = DEFAULT_RATE) -> DataFrame:
    """Add `amount_vnd`, converted at a fixed or per-row exchange rate."""
    return txns.withColumn("amount_vnd", convert_to_vnd(rate))


def convert_as_floats(
    txns: DataFrame, rate: Column | Decimal = DEFAULT_RATE
) -> DataFrame:
    """Like `convert`, but use 32-bit floats and format `amount_vnd` as a string matching legacy stores."""
    return txns.withColumn(
        "amount_vnd", format_float(float_vnd(F.col("amount_usd"), rate))
    )


def process(txns: DataFrame, rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """Transform raw transactions into payment store rows at a fixed exchange rate."""
    return convert(accepted(txns), rate).select(STORE_COLUMNS)


def with_exact_amount(stored_payments: DataFrame) -> DataFrame:
    """Parse `amount_vnd` from the CSV store back into a numeric column."""
    return stored_payments.withColumn("amount_vnd", stored_vnd())


def convert_or_mark_pending(
    payments: DataFrame, convert_fn: Callable[[DataFrame, Column], DataFrame] = convert
) -> DataFrame:
    """Convert payments at their `rate` and add a `state`: 'converted', or 'pending' if the rate is null."""
    state = F.when(F.isnull("rate"), "pending").otherwise("converted")
    return convert_fn(payments, F.col("rate")).withColumn("state", state)


def calendar_keys(txns: DataFrame) -> DataFrame:
    """Return each record's calendar keys, date, timestamp and amount as typed columns."""
    typed_txns = with_typed_columns(txns, "txn_date", "txn_ts", "amount_usd")
    return typed_txns.select(
        "record_id",
        *period_keys("year", "month", "day"),
        "txn_date",
        "txn_ts",
        "amount_usd"
    )


def float_drift(txns: DataFrame, rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """Reproduce the legacy 32-bit float filter and conversion, and compare each result with the exact amount.

    Floats lose precision, and the filter accepts values such as 'NaN' and '0.004' that are not valid amounts in cents.
    """
    parsed = with_columns_once(
        txns.filter(rules.passes_label_rules()), amount_usd=usd(), as_float=float_usd()
    )
    approx_vnd = float_vnd(F.col("as_float"), rate)
    # Spark orders NaN above every number, so it passes the filter but fails the finiteness check.
    converted = parsed.filter(F.col("as_float") > 0).select(
        "record_id",
        F.when(approx_vnd < float("inf"), approx_vnd).alias("amount_vnd"),
        F.when(rules.has_positive_amount(), convert_to_vnd(rate)).alias("exact_vnd"),
    )
    return converted.withColumn(
        "drift_vnd",
        F.col("amount_vnd").cast("double") - F.col("exact_vnd").cast("double"),
    )
