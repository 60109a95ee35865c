"""USD and VND amounts and currency conversion, using exact decimals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.numbers import to_decimal, to_float

USD_TYPE = "decimal(12,2)"
VND_TYPE = "decimal(20,2)"
RATE_TYPE = "decimal(12,4)"
TOTAL_TYPE = "decimal(38,2)"

# Exchange rate in VND per USD, used when a job does not specify one.
DEFAULT_RATE = Decimal(24500)


def strip_dollar_signs() -> Column:
    """Remove dollar signs from `amount`. Commas are kept, so '$1,234.50' will not parse."""
    return F.replace(F.col("amount"), F.lit("$"), F.lit(""))


def usd() -> Column:
    """Parse a transaction's `amount` as a USD decimal."""
    return to_decimal(strip_dollar_signs(), USD_TYPE)


def stored_vnd() -> Column:
    """Parse a stored payment's `amount_vnd` string as a decimal."""
    return to_decimal(F.col("amount_vnd"), VND_TYPE)


def convert_to_vnd(rate: Column | Decimal) -> Column:
    """Convert `amount_usd` to VND at the given rate, rounding half up to 2 decimal places."""
    return (F.col("amount_usd") * F.lit(rate).cast(RATE_TYPE)).cast(VND_TYPE)


def float_usd() -> Column:
    """Parse a transaction's `amount` as a 32-bit float, for compatibility with legacy stores."""
    return to_float(strip_dollar_signs())


def float_vnd(amount_usd: Column, rate: Column | Decimal) -> Column:
    """Convert a float USD amount to VND in double precision, then cast back to a 32-bit float."""
    return (amount_usd.cast("double") * F.lit(rate).cast("double")).cast("float")


def format_float(value: Column) -> Column:
    """A 32-bit float with enough digits to read back as the same double: '156194.390625', or 'nan' or 'inf'."""
    default_text = value.cast("double").cast("string")
    fixed_point = F.when(
        value.between(1e7, 1e16),
        value.cast("double").cast("decimal(18,1)").cast("string"),
    )
    return (
        F.when(F.isnan(value), "nan")
        .when(value == float("inf"), "inf")
        .otherwise(F.coalesce(fixed_point, default_text))
    )


def positive_usd() -> Column:
    """Return `amount_usd` for purchases; null for refunds and zero amounts."""
    return F.when(F.col("amount_usd") > 0, F.col("amount_usd"))


def usd_to_cents() -> Column:
    """Convert `amount_usd` to integer cents."""
    return (F.col("amount_usd") * 100).cast("bigint")


def total_or_zero(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used for report totals, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum an amount column, returning 0 if there are no non-null values."""
    return total_or_zero(F.sum(amount))
