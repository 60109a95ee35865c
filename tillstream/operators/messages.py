"""Serialise transactions to message payloads and parse them back."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import payloads
from tillstream.operators.payments import with_columns_in_steps
from tillstream.schema import FIELDS, HEADER_NAMES


def encode(txns: DataFrame) -> DataFrame:
    """Replace the 15 transaction fields with a JSON `payload`."""
    return txns.withColumn("payload", payloads.to_json_payload()).drop(*FIELDS)


@cache
def _parsing_steps() -> list[dict[str, Column]]:
    """Build the expressions that parse `text` into `transaction`. Cached for reuse across micro-batches."""
    text = F.col("text")
    is_fast_path = F.col("lines") != text
    by_position = F.struct(
        *(
            F.get("values", index).alias(header)
            for index, header in enumerate(HEADER_NAMES.values())
        )
    )
    by_name = payloads.extract_single_object(F.col("envelope"), text)
    envelope = F.when(~is_fast_path, payloads.parse_envelope(text))
    return [
        {"lines": payloads.extract_values_fast_path(text)},
        {"values": F.when(is_fast_path, F.split("lines", "\n")), "envelope": envelope},
        {"transaction": F.when(F.isnotnull("values"), by_position).otherwise(by_name)},
    ]


def with_transaction(messages: DataFrame, text: Column) -> DataFrame:
    """Add a `transaction` struct with fields named by header, or null if `text` cannot be parsed."""
    return with_columns_in_steps(messages, [{"text": text}, *_parsing_steps()]).select(
        *messages.columns, "transaction"
    )


def flatten(messages: DataFrame) -> DataFrame:
    """Flatten the `transaction` struct into a `readable` flag and the 15 transaction fields."""
    transaction = F.col("transaction")
    fields = (
        transaction.getField(header).alias(field)
        for field, header in HEADER_NAMES.items()
    )
    return messages.select(
        "*", transaction.isNotNull().alias("readable"), *fields
    ).drop("transaction")


def parse(messages: DataFrame) -> DataFrame:
    """Parse each `payload`, adding a `readable` flag and the 15 fields. All fields are null if parsing fails."""
    return flatten(
        with_transaction(messages, payloads.decode_payload(F.col("payload")))
    )


def recover(unreadable: DataFrame) -> DataFrame:
    """Reparse payloads that `parse` rejected, accepting Python dict reprs, and add `recovered` and the 15 fields."""
    repaired = payloads.repair_dict_text(payloads.decode_payload(F.col("payload")))
    return flatten(with_transaction(unreadable, repaired)).withColumnRenamed(
        "readable", "recovered"
    )
