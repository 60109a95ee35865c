"""Jobs that route records and messages to outputs without silently dropping any."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import USD_TYPE
from tillstream.jobs.checks import expect_row_count
from tillstream.operators import messages, quality
from tillstream.operators.payments import classify
from tillstream.schema import FIELDS, MESSAGE_SCHEMA, require_columns, string_schema
from tillstream.sources.folder import Folder
from tillstream.sources.formats import Parquet
from tillstream.sources.scratch import materialize, scratch_scope
from tillstream.sources.tables import AppendTable, SnapshotTable
from tillstream.sources.topics import Topic


def route_by_status(export_df: DataFrame, target: Folder) -> SnapshotTable:
    """Write each record to its `status=<reason>` partition in a single pass, and validate the row count."""
    require_columns(export_df, ["record_id", *FIELDS])
    schema = f"record_id bigint, {string_schema(FIELDS)}, amount_usd {USD_TYPE}, status string"
    table = SnapshotTable(target, Parquet(schema, ("status",)))
    table.replace(classify(export_df), check=expect_row_count(export_df.count()))
    return table


def _area_partitioned_format(flag_col: str) -> Parquet:
    return Parquet(
        f"{MESSAGE_SCHEMA}, {flag_col} boolean, {string_schema(FIELDS)}, area string",
        ("area",),
    )


def _assign_areas(df: DataFrame, flag_col: str) -> DataFrame:
    """Assign valid rows to 'parsed' and the rest to 'quarantine'. Only quarantined rows keep their raw payload."""
    is_valid = F.col(flag_col)
    return df.withColumns(
        {
            "area": F.when(is_valid, "parsed").otherwise("quarantine"),
            "payload": F.when(~is_valid, F.col("payload")),
        }
    )


def parse_topic(topic_df: DataFrame, target: Folder) -> SnapshotTable:
    """Write parsed messages to `area=parsed` and malformed payloads, byte for byte, to `area=quarantine`."""
    table = SnapshotTable(target, _area_partitioned_format("readable"))
    table.replace(_assign_areas(messages.parse(topic_df), "readable"))
    return table


def recover_dead_letters(
    topic_df: DataFrame, target: Folder, retry_topic: Topic, batch_label: str
) -> AppendTable:
    """Repair malformed messages where possible and publish them to the retry topic as strict JSON.

    Unrecoverable payloads are kept unchanged in `area=quarantine`. `batch_label` identifies this batch of messages.
    """
    malformed_df = (
        messages.parse(topic_df).filter(~F.col("readable")).select(topic_df.columns)
    )
    table = AppendTable(target, _area_partitioned_format("recovered"))
    table.append(
        batch_label, _assign_areas(messages.recover(malformed_df), "recovered")
    )
    retry_topic.publish(
        batch_label,
        messages.encode(
            table.read_batch(batch_label).filter(F.col("area") == "parsed")
        ),
    )
    return table


def reconcile(export_df: DataFrame, topic_df: DataFrame, target: Folder) -> DataFrame:
    """Write the field combinations whose counts differ between export and topic, and return totals per date."""
    table = SnapshotTable(
        target,
        Parquet(f"{string_schema(FIELDS)}, export_count bigint, topic_count bigint"),
    )
    with scratch_scope(target.spark):
        parsed_df = materialize(
            messages.parse(topic_df).filter("readable").select(FIELDS)
        )
        table.replace(quality.find_count_mismatches(export_df, parsed_df))
    return quality.reconcile_by_date(export_df, table.read())
