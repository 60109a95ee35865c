"""Individual pipeline stages from the CSV files to the store, for inspecting each stage's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions import rules
from tillstream.functions.money import strip_dollar_signs
from tillstream.functions.payloads import decode_payload
from tillstream.jobs.store import backfill
from tillstream.operators import deliveries, messages, payments
from tillstream.schema import FIELDS, MESSAGE_KEY
from tillstream.sources.inputs import read_table, split_into_batches
from tillstream.sources.scratch import allocate_scratch_folder
from tillstream.sources.tables import PaymentStore
from tillstream.sources.topics import FolderTopic


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered CSV files into records of 15 string fields, with '' for empty values."""
    return deliveries.parse_records(read_table(spark, data_dir, "txn_files")).select(
        "file_id", *FIELDS
    )


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each export record as a JSON message string."""
    encoded = messages.encode(read_table(spark, data_dir, "card_txns"))
    return encoded.select(
        "record_id", decode_payload(F.col("payload")).alias("message_text")
    )


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export to a topic, one message per record, then read back and parse the messages."""
    topic = FolderTopic(allocate_scratch_folder(spark))
    encoded = messages.encode(read_table(spark, data_dir, "card_txns"))
    topic.publish("export", encoded.withColumn("arrived_at", F.localtimestamp()))
    return messages.parse(topic.read()).select(FIELDS)


def payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message payload to a string, or null if it is not valid UTF-8."""
    text = decode_payload(F.col("payload")).alias("message_text")
    return read_table(spark, data_dir, "topic_messages").select(*MESSAGE_KEY, text)


def json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload and re-encode it as strict JSON in canonical field order, or null if parsing fails."""
    parsed = messages.with_transaction(
        read_table(spark, data_dir, "topic_messages"), decode_payload(F.col("payload"))
    )
    return parsed.select(
        *MESSAGE_KEY,
        F.to_json("transaction", {"ignoreNullFields": "false"}).alias("parsed")
    )


def struct_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message's 15 fields into top-level columns."""
    return messages.parse(read_table(spark, data_dir, "topic_messages")).select(
        *MESSAGE_KEY, *FIELDS
    )


def amount_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip dollar signs from each transaction amount."""
    return read_table(spark, data_dir, "card_txns").select(
        "record_id", strip_dollar_signs().alias("amount")
    )


def amount_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each transaction amount to a decimal USD value, or null if it cannot be parsed."""
    return payments.with_typed_columns(
        read_table(spark, data_dir, "card_txns"), "amount_usd"
    ).select("record_id", "amount_usd")


def filter_not_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions labelled as non-fraudulent."""
    return read_table(spark, data_dir, "card_txns").filter(rules.is_not_fraud())


def filter_not_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions from all channels except online."""
    return read_table(spark, data_dir, "card_txns").filter(rules.is_in_person())


def filter_no_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that completed without errors."""
    return read_table(spark, data_dir, "card_txns").filter(rules.is_error_free())


def filter_positive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with a parseable, positive amount."""
    return payments.with_typed_columns(
        read_table(spark, data_dir, "card_txns"), "amount_usd"
    ).filter(rules.has_positive_amount())


def currency_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's USD amount and its VND equivalent at the default rate."""
    return payments.convert(amount_cast(spark, data_dir))


def project_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project accepted transactions to the store's eight columns without writing them."""
    return payments.process(read_table(spark, data_dir, "card_txns"))


def csv_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the export's payments to the CSV store in batches and read them back as strings."""
    store = PaymentStore(allocate_scratch_folder(spark))
    for batch_id, batch_df in enumerate(
        split_into_batches(read_table(spark, data_dir, "card_txns"), F.col("record_id"))
    ):
        store.append(str(batch_id), payments.process(batch_df))
    return store.read()


def processed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a store and read it as the reports do: raw string columns plus the parsed date and VND amount."""
    store = backfill(
        read_table(spark, data_dir, "card_txns"), allocate_scratch_folder(spark)
    )
    return payments.with_typed_columns(store.read(), "txn_date", "vnd")
