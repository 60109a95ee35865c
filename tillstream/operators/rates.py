"""Parse exchange rates from fetched pages and join each payment to the applicable rate."""

from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import timestamp_literal
from tillstream.functions.html import (
    decode_entities,
    slice_from_first_span,
    extract_span_text,
)
from tillstream.functions.money import RATE_TYPE
from tillstream.functions.numbers import to_decimal
from tillstream.operators.asof import join_latest, join_next
from tillstream.operators.payments import with_columns_in_steps

# CSS class of the span that contains the rate.
RATE_CSS_CLASS = "text-success"
_COMMAS_AND_OUTER_SPACE = r"(?U)\A[\s,]++|(?<![\s,])[\s,]++\z|,"


@cache
def _parsing_steps(css_class: str) -> list[dict[str, Column]]:
    """Build the expressions that parse `html` into `rate`. Cached because streams need them in every micro-batch."""
    fetch_succeeded = F.coalesce(F.col("http_status") < 400, F.lit(False))
    outcome = (
        F.when(~fetch_succeeded, "fetch_failed")
        .when(F.isnull("shown"), "no_element")
        .when(F.isnull("rate"), "not_a_number")
        .otherwise("ok")
    )
    return [
        {
            "fragment": F.when(
                fetch_succeeded, slice_from_first_span(F.col("html"), css_class)
            )
        },
        {
            "shown": F.when(
                F.col("fragment") != "", extract_span_text(F.col("fragment"))
            )
        },
        {
            "figure": F.regexp_replace(
                decode_entities(F.col("shown")), _COMMAS_AND_OUTER_SPACE, ""
            )
        },
        {"rate": to_decimal(F.col("figure"), RATE_TYPE)},
        {"outcome": outcome},
    ]


def extract_rates(pages: DataFrame, css_class: str = RATE_CSS_CLASS) -> DataFrame:
    """Extract the `rate` from each fetched page, with an `outcome` that gives the reason for a missing rate.

    Commas are treated as thousands separators, so '24.500,50' parses as 24.5005. `rate_checks.find_rate_spikes`
    detects these cases.
    """
    return with_columns_in_steps(pages, _parsing_steps(css_class)).select(
        "fetch_id", "fetched_at", "outcome", "rate"
    )


def deduplicate_fetches(fetches: DataFrame) -> DataFrame:
    """Deduplicate fetches on `fetched_at`, keeping the highest `fetch_id`."""
    return fetches.groupBy("fetched_at").agg(
        F.max("fetch_id").alias("fetch_id"), F.max_by("rate", "fetch_id").alias("rate")
    )


def first_rate(pages: DataFrame) -> Decimal | None:
    """Return the earliest available rate. All pages are parsed only if the first 100 have no rate."""
    order_cols = ["fetched_at", "fetch_id"]
    for candidates in (pages.orderBy(order_cols).limit(100), pages):
        if (
            first := extract_rates(candidates)
            .filter(F.isnotnull("rate"))
            .orderBy(order_cols)
            .first()
        ):
            return first.rate
    return None


def rate_at(pages: DataFrame, as_of: datetime) -> Decimal | None:
    """Return the rate of the latest page fetched at or before `as_of`, with no fallback if that fetch failed."""
    latest = pages.filter(F.col("fetched_at") <= timestamp_literal(as_of)).orderBy(
        F.desc("fetched_at"), F.desc("fetch_id")
    )
    return next(
        (fetch.rate for fetch in extract_rates(latest.limit(1)).collect()), None
    )


def filter_effective_pages(pages: DataFrame, time_range: range) -> DataFrame:
    """Keep only the pages in effect at some point in `time_range` (epoch microseconds), to minimize parsing."""
    start, end = (
        timestamp_literal(datetime(1970, 1, 1) + timedelta(microseconds=ts))
        for ts in (time_range.start, time_range.stop - 1)
    )
    initial_fetch_ts = (
        pages.filter(F.col("fetched_at") <= start).agg(F.max("fetched_at")).scalar()
    )
    return pages.filter(
        F.col("fetched_at").between(F.coalesce(initial_fetch_ts, start), end)
    )


def with_arrival_rate(messages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add the `fetch_id` and `rate` of the latest fetch at or before `arrived_at`, with no fallback if it failed."""
    return join_latest(
        messages, "arrived_at", deduplicate_fetches(fetches), "fetched_at"
    ).drop("fetched_at")


def with_book_rate(
    df: DataFrame, rate_book: DataFrame, time_col: str = "txn_ts"
) -> DataFrame:
    """Add the `valid_from` and `rate` in effect at `time_col`, breaking ties by the highest rate."""
    return join_latest(
        df,
        time_col,
        rate_book.groupBy("valid_from").agg(F.max("rate").alias("rate")),
        "valid_from",
    )


def with_release(pending: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add `released_at` and `rate` from the first successful fetch after `arrived_at`, if there is one."""
    successful_fetches = deduplicate_fetches(fetches.filter(F.isnotnull("rate")))
    releases = successful_fetches.select(
        F.col("fetched_at").alias("released_at"), "rate"
    )
    return join_next(pending, "arrived_at", releases, "released_at")
