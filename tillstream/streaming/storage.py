"""Streaming jobs that convert messages into payments. They differ in their exchange rate source and output sink."""

import logging
import uuid
from collections.abc import Callable
from datetime import datetime
from decimal import Decimal
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import epoch_micros
from tillstream.functions.money import (
    DEFAULT_RATE,
    RATE_TYPE,
    USD_TYPE,
    VND_TYPE,
    total,
)
from tillstream.operators import rates
from tillstream.operators.messages import parse
from tillstream.operators.payments import (
    accepted,
    accepted_as_floats,
    classify,
    convert,
    convert_as_floats,
    convert_or_mark_pending,
    with_typed_columns,
)
from tillstream.schema import (
    MESSAGE_KEY,
    MESSAGE_KEY_SCHEMA,
    MESSAGE_SCHEMA,
    PAYMENT_FIELDS,
    STORE_COLUMNS,
    string_schema,
)
from tillstream.sources.folder import Folder
from tillstream.sources.formats import Parquet
from tillstream.sources.logs import get_time_range
from tillstream.sources.pages import PageSource
from tillstream.sources.scratch import cached, materialize, scratch_scope
from tillstream.sources.tables import AppendTable, PaymentStore
from tillstream.streaming.job import StreamJob

log = logging.getLogger(__name__)

PAYMENT_SCHEMA = f"{string_schema(PAYMENT_FIELDS)}, amount_vnd {VND_TYPE}"
_ARRIVAL_SCHEMA = f"{MESSAGE_KEY_SCHEMA}, arrived_at timestamp_ntz"
_CONVERTED_SCHEMA = (
    f"{_ARRIVAL_SCHEMA}, {PAYMENT_SCHEMA}, amount_usd {USD_TYPE}, rate {RATE_TYPE}"
)
_CONVERTED_FLOAT_SCHEMA = f"{_ARRIVAL_SCHEMA}, {string_schema(PAYMENT_FIELDS)}, amount_vnd string, amount_usd float, rate {RATE_TYPE}"
_MAX_EPOCH_MICROS = 2**62
_MIN_ROWS_PER_PARSE_TASK = 5000


def _repartition_for_parsing(df: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition large inputs before parsing. A backlog may be one file, and parsing costs far more than a shuffle."""
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        df.count() // _MIN_ROWS_PER_PARSE_TASK,
    )
    return df.repartition(num_partitions, *keys) if num_partitions > 1 else df


class ConsoleJob(StreamJob):
    """Convert payments at a fixed rate, append them all to `shown`, and print the first rows of each batch."""

    def __init__(self, folder: Folder, rate: Decimal = DEFAULT_RATE):
        super().__init__(folder)
        self.rate = rate
        self.shown = AppendTable(
            folder / "shown", Parquet(f"{MESSAGE_KEY_SCHEMA}, {PAYMENT_SCHEMA}")
        )

    @classmethod
    def at_first_rate(cls, folder: Folder, pages: DataFrame) -> Self | None:
        """Create a job using the first rate found in `pages`, or return None if there is no rate."""
        return cls._at_rate(folder, rates.first_rate(pages))

    @classmethod
    def at_start(
        cls, folder: Folder, pages: DataFrame, start_time: datetime
    ) -> Self | None:
        """Create a job using the rate as of `start_time`, or return None if the latest page at that time has no rate."""
        return cls._at_rate(folder, rates.rate_at(pages, start_time))

    @classmethod
    def _at_rate(cls, folder: Folder, rate: Decimal | None) -> Self | None:
        if rate is None:
            log.warning("There is no exchange rate, so the console job is not started.")
            return None
        log.info("Converting at %s VND per USD.", rate)
        return cls(folder, rate)

    def transform(self, source: DataFrame) -> DataFrame:
        return convert(accepted(parse(source)), self.rate).select(
            *MESSAGE_KEY, *STORE_COLUMNS
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        # Spark's built-in console sink would collect the whole batch to the driver just to print 20 rows.
        self.shown.append(label, batch)
        self.shown.read_batch(label).select(STORE_COLUMNS).show()


class StorageJob(StreamJob):
    """Convert payments at the rate in effect at arrival time and append them to the CSV store.

    `read_pages` is called for every batch to pick up newly fetched pages, so a retry may see different rates than
    the first attempt. To keep retries idempotent, each batch is first written atomically to the `state=converted`
    and `state=pending` partitions of `priced`, and converted rows are copied from there to the store. `release`
    stores pending payments once a rate is available.

    With `floats`, amounts are parsed, converted and formatted as 32-bit floats, for compatibility with existing
    stores written that way.
    """

    def __init__(
        self,
        folder: Folder,
        store: PaymentStore,
        read_pages: PageSource,
        floats: bool = False,
    ):
        super().__init__(folder)
        self.store = store
        self.read_pages = read_pages
        self._accepted, self._convert, schema = (
            (accepted_as_floats, convert_as_floats, _CONVERTED_FLOAT_SCHEMA)
            if floats
            else (accepted, convert, _CONVERTED_SCHEMA)
        )
        self.priced = AppendTable(
            folder / "priced", Parquet(f"{schema}, state string", ("state",))
        )
        self.released = AppendTable(
            folder / "released", Parquet(f"{schema}, released_at timestamp_ntz")
        )

    def payments(self, batch: DataFrame) -> DataFrame:
        """Return the accepted payments to store, filtering out all other messages before the rate join."""
        return self._accepted(parse(batch)).select(
            *MESSAGE_KEY, "arrived_at", *PAYMENT_FIELDS, "amount_usd"
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        time_range = get_time_range(batch, epoch_micros("arrived_at"))
        fetched_rates = rates.extract_rates(
            _repartition_for_parsing(
                rates.filter_effective_pages(self.read_pages(time_range), time_range),
                ["fetch_id"],
            )
        )
        payments = self.payments(_repartition_for_parsing(batch, MESSAGE_KEY))
        self.priced.append(
            label,
            convert_or_mark_pending(
                rates.with_arrival_rate(payments, fetched_rates), self._convert
            ),
        )
        self.store.append(
            label, self.priced.read_batch(label).filter(F.col("state") == "converted")
        )

    def pending(self) -> DataFrame:
        """Return the payments that are still waiting for a rate."""
        pending_payments = (
            self.priced.read()
            .filter(F.col("state") == "pending")
            .drop("state", "rate", "amount_vnd")
        )
        return pending_payments.join(self.released.read(), MESSAGE_KEY, "left_anti")

    def release(self) -> None:
        """Convert and store each pending payment at the first rate fetched after its arrival.

        Each release is committed to `released` before it is copied to the store, and the next call retries any
        interrupted copy. A failure between the two writes therefore cannot duplicate or lose a payment.
        """
        with scratch_scope(self.spark):
            pending_payments = materialize(self.pending())
            if pending_range := get_time_range(
                pending_payments, epoch_micros("arrived_at")
            ):
                pages = self.read_pages(range(pending_range.start, _MAX_EPOCH_MICROS))
                fetched_rates = rates.extract_rates(
                    pages.filter(epoch_micros("fetched_at") > pending_range.start)
                )
                releasable = rates.with_release(pending_payments, fetched_rates).filter(
                    F.isnotnull("rate")
                )
                if not releasable.isEmpty():
                    self.released.append(
                        f"release-{uuid.uuid4().hex}",
                        self._convert(releasable, F.col("rate")),
                    )
        for label in set(self.released.labels()).difference(self.store.labels()):
            self.store.append(label, self.released.read_batch(label))


class EventTimeRateJob(StreamJob):
    """Convert payments at the book rate in effect at event time, regardless of how late their messages arrive.

    Converted and pending payments go to the `state=converted` and `state=pending` partitions of `priced`. Both are
    committed atomically, so a rate that arrives before a retry cannot leave a payment in both or in neither.
    """

    def __init__(self, folder: Folder, read_book: Callable[[], DataFrame]):
        super().__init__(folder)
        self.read_book = read_book
        schema = f"{_CONVERTED_SCHEMA}, txn_ts timestamp_ntz, state string"
        self.priced = AppendTable(folder / "priced", Parquet(schema, ("state",)))

    def write_batch(self, batch: DataFrame, label: str) -> None:
        payments = rates.with_book_rate(
            with_typed_columns(accepted(parse(batch).drop("payload")), "txn_ts"),
            self.read_book(),
        )
        self.priced.append(label, convert_or_mark_pending(payments))


class ReconciliationJob(StreamJob):
    """Track every message by partition and offset as either stored at a fixed rate or rejected with a reason."""

    def __init__(self, folder: Folder, rate: Decimal = DEFAULT_RATE):
        super().__init__(folder)
        self.rate = rate
        self.stored = AppendTable(
            folder / "stored", Parquet(f"{MESSAGE_KEY_SCHEMA}, {PAYMENT_SCHEMA}")
        )
        self.rejected = AppendTable(
            folder / "rejected", Parquet(f"{MESSAGE_SCHEMA}, status string")
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        is_accepted = F.col("status") == "accepted"
        rejected_payload = F.when(~is_accepted, F.col("payload")).alias("payload")
        messages = convert(classify(parse(batch)), self.rate)
        with cached(
            messages.select(
                *MESSAGE_KEY, "arrived_at", "status", rejected_payload, *STORE_COLUMNS
            )
        ) as classified:
            self.stored.append(label, classified.filter(is_accepted))
            self.rejected.append(label, classified.filter(~is_accepted))

    def accounts(self) -> DataFrame:
        """Return the processed offset range, stored and rejected counts, and total stored amount per partition."""
        processed = self.stored.read().unionByName(
            self.rejected.read(), allowMissingColumns=True
        )
        return processed.groupBy("partition_no").agg(
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
            F.count_if(F.isnull("status")).alias("stored_count"),
            F.count("status").alias("rejected_count"),
            total("amount_vnd").alias("total_vnd"),
        )
