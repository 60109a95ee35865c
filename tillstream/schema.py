"""Column names and schemas shared by all jobs."""

from pyspark.sql import DataFrame

# The 15 transaction fields in canonical order, mapped to their names in CSV headers and messages.
HEADER_NAMES = {
    "user_id": "User",
    "card": "Card",
    "year": "Year",
    "month": "Month",
    "day": "Day",
    "time": "Time",
    "amount": "Amount",
    "use_chip": "Use Chip",
    "merchant_name": "Merchant Name",
    "merchant_city": "Merchant City",
    "merchant_state": "Merchant State",
    "zip": "Zip",
    "mcc": "MCC",
    "errors": "Errors?",
    "is_fraud": "Is Fraud?",
}
FIELDS = list(HEADER_NAMES)

# The fields persisted for each payment, and the header of the store's CSV files.
PAYMENT_FIELDS = [
    "card",
    "year",
    "month",
    "day",
    "time",
    "merchant_name",
    "merchant_city",
]
STORE_HEADER = {field: HEADER_NAMES[field] for field in PAYMENT_FIELDS} | {
    "amount_vnd": "Amount_VND"
}
STORE_COLUMNS = list(STORE_HEADER)

# `card` is only unique per user, so identifying a card requires a composite key.
CARD_KEY = ["user_id", "card"]
MESSAGE_KEY = ["partition_no", "offset_no"]
MESSAGE_KEY_SCHEMA = "partition_no bigint, offset_no bigint"
MESSAGE_SCHEMA = f"{MESSAGE_KEY_SCHEMA}, arrived_at timestamp_ntz, payload binary"


def string_schema(columns) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"`{name}` string" for name in columns)


def require_columns(df: DataFrame, columns) -> None:
    """Fail fast with a ValueError if `df` is missing any of the required columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"input lacks the columns: {', '.join(missing)}")
