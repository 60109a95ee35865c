"""Categorical transaction features ("facts") used by the models. Each has a kind and a value, such as hour 3.

No feature uses the record's id, errors or fraud label. Missing or unparseable values form their own category, so
every transaction can be scored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import hour_of_day
from tillstream.operators.payments import with_columns_once, with_typed_columns
from tillstream.schema import CARD_KEY


def _amount_band() -> Column:
    """Bucket the amount into power-of-two bands, such as '$64-128'."""
    amount = F.col("amount_usd")
    lower_bound = F.pow(2, F.floor(F.log2(amount))).cast("bigint")
    return (
        F.when(
            amount >= 1, F.concat(F.lit("$"), lower_bound, F.lit("-"), lower_bound * 2)
        )
        .when(amount >= 0, "under $1")
        .when(amount < 0, "refund")
    )


def fact_expressions() -> dict[str, Column]:
    """Return the expression for each categorical feature, derived from the raw fields and `amount_usd`."""
    channel = F.lower(F.trim("use_chip"))
    return {
        "amount": _amount_band(),
        "hour": hour_of_day().cast("string"),
        "channel": channel,
        "mcc": F.col("mcc"),
        "mcc_and_channel": F.concat_ws(", ", "mcc", channel),
        "state": F.upper("merchant_state"),
        "merchant": F.col("merchant_name"),
        "card": F.concat_ws("/", *CARD_KEY),
    }


def with_facts(txns: DataFrame) -> DataFrame:
    """Add a `fact_<kind>` column for each categorical feature, filling nulls with 'unknown'."""
    fact_columns = {
        f"fact_{kind}": F.coalesce(expr, F.lit("unknown"))
        for kind, expr in fact_expressions().items()
    }
    return with_columns_once(with_typed_columns(txns, "amount_usd"), **fact_columns)
