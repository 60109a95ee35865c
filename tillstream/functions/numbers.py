"""Strict numeric parsing. Unlike Spark's casts, these functions reject non-ASCII digits, hex and control characters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.text import WHITESPACE, matches_trimmed

_DIGITS = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_EXPONENT = r"[eE][+-]?+[0-9]++"


def _has_only_numeric_chars(text: Column) -> Column:
    """Check that text has only digits, decimal points, signs and whitespace, for which Spark's casts are strict enough.

    Trimming these characters is several times faster than matching a regular expression.
    """
    return F.btrim(text, F.lit(f"0123456789.+-{WHITESPACE}")) == ""


def to_int(col_name: str) -> Column:
    """Parse a string column as a 32-bit integer: '07' and ' 7' give 7, '7.0' gives null."""
    text = F.col(col_name)
    return F.when(_has_only_numeric_chars(text), text.try_cast("int"))


def to_decimal(text: Column, decimal_type: str) -> Column:
    """Parse text as a decimal, rounding half up to the type's scale; null on invalid input or overflow."""
    parsed = text.try_cast(decimal_type)
    # Rounding '1e-999999999' digit by digit would stall the task, so check the magnitude first.
    magnitude = F.abs(text.try_cast("double"))
    scientific = F.when(magnitude < 1e-39, F.lit(0).cast(decimal_type)).when(
        magnitude < 1e38, parsed
    )
    return F.when(_has_only_numeric_chars(text), parsed).when(
        matches_trimmed(text, _DIGITS + _EXPONENT), scientific
    )


def to_float(text: Column) -> Column:
    """Parse text as the nearest 32-bit float. Also accepts '12f', 'NaN' and 'Infinity'."""
    pattern = rf"(?i:{_DIGITS}(?:{_EXPONENT})?+[fd]?|nan|[+-]?inf(?:inity)?)"
    return F.when(matches_trimmed(text, pattern), text.try_cast("float"))


def to_double(col_name: str) -> Column:
    """Parse a string column as a double; null unless it is a finite number."""
    value = F.when(
        matches_trimmed(F.col(col_name), rf"{_DIGITS}(?:{_EXPONENT})?+"),
        F.col(col_name).try_cast("double"),
    )
    return F.when(F.abs(value) < float("inf"), value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision; null if `denominator` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
