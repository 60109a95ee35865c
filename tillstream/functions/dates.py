"""Date and time expressions in the terminals' local time.

Timestamps have no time zone. Spark's `date_trunc`, `timestampdiff` and `unix_micros` would convert them through the
session time zone and give wrong results at daylight-saving transitions, so use this module for time arithmetic.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.numbers import to_int

# The valid year range, which limits any daily table to 73,049 rows per key.
FIRST_YEAR, LAST_YEAR = 1900, 2099
_TIME_OF_DAY = r"\A(?:[01]?[0-9]|2[0-3]):[0-5][0-9]\z"


def _make_txn_timestamp(hour: Column, minute: Column) -> Column:
    year = F.when(
        F.col("year").try_cast("int").between(FIRST_YEAR, LAST_YEAR), to_int("year")
    )
    return F.try_make_timestamp_ntz(
        year, to_int("month"), to_int("day"), hour, minute, F.lit(0)
    )


def txn_date() -> Column:
    """Build the transaction date from `year`, `month` and `day`; null if invalid or outside 1900 to 2099."""
    return _make_txn_timestamp(F.lit(0), F.lit(0)).cast("date")


def hour_of_day() -> Column:
    """Extract the hour from `time`; null unless the format is exactly H:mm or HH:mm."""
    return F.when(
        F.col("time").rlike(_TIME_OF_DAY),
        F.substring_index("time", ":", 1).try_cast("int"),
    )


def txn_moment() -> Column:
    """Build the transaction timestamp from the date columns and `time`; null if either is invalid."""
    return _make_txn_timestamp(
        hour_of_day(), F.substring_index("time", ":", -1).try_cast("int")
    )


def period_keys(*col_names: str) -> list[Column]:
    """Cast string columns to integer report keys, keeping their names. Ranges are not validated."""
    return [to_int(col_name).alias(col_name) for col_name in col_names]


def year_and_month(col_name: str) -> list[Column]:
    """Extract the `year` and `month` report keys from a date or timestamp column."""
    date_col = F.col(col_name).cast("date")
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def format_year_month(col_name: str) -> Column:
    """Format a date or timestamp as a monthly partition value, e.g. '2023-07'."""
    return F.substring(F.col(col_name).cast("date").cast("string"), 1, len("yyyy-MM"))


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _since_epoch(col_name: str) -> Column:
    return F.col(col_name) - timestamp_literal(datetime(1970, 1, 1))


def epoch_micros(col_name: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (_since_epoch(col_name).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def epoch_minutes(col_name: str) -> Column:
    """Convert a timestamp to whole minutes since the Unix epoch."""
    return F.floor(_since_epoch(col_name).cast("bigint") / 60)


def minutes_between(start_col: str, end_col: str) -> Column:
    return epoch_minutes(end_col) - epoch_minutes(start_col)


def seconds_between(start_ts: Column, end_ts: Column) -> Column:
    return (end_ts - start_ts).cast("decimal(18,6)").cast("double")
