"""Streaming monitors that correlate messages by arrival time.

Partitions are consumed at different speeds, so messages can be processed out of order. A watermark would drop
the late ones. Instead, each monitor keeps a time-partitioned event log, and each batch recomputes the time range
that its messages can affect. For in-order messages, that range is only slightly wider than the batch itself.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import rules
from tillstream.functions.dates import epoch_micros, to_micros
from tillstream.functions.money import USD_TYPE
from tillstream.functions.text import all_non_empty
from tillstream.operators import activity
from tillstream.operators.messages import parse
from tillstream.operators.payments import with_typed_columns
from tillstream.operators.skew import Lookup
from tillstream.schema import CARD_KEY, MESSAGE_KEY, MESSAGE_KEY_SCHEMA, string_schema
from tillstream.sources.folder import Folder
from tillstream.sources.formats import Parquet
from tillstream.sources.logs import (
    TimePartitionedLog,
    in_time_range,
    period_number,
    get_partitions_in_range,
)
from tillstream.sources.scratch import cached
from tillstream.sources.tables import PartitionedTable
from tillstream.streaming.job import StreamJob

HOUR = timedelta(hours=1)

_CARD_MESSAGE_SCHEMA = (
    f"{MESSAGE_KEY_SCHEMA}, {string_schema(CARD_KEY)}, arrived_at timestamp_ntz"
)


def _expand_time_range(
    time_range: range, back: timedelta = timedelta(0), ahead: timedelta = timedelta(0)
) -> range:
    return (
        range(time_range.start - to_micros(back), time_range.stop + to_micros(ahead))
        if time_range
        else time_range
    )


class Monitor(StreamJob):
    """Base job that upserts one row per finding into `findings`, updating it if a late message changes it.

    Events and findings are partitioned by `period`, which should not be much shorter than a batch's time range.
    """

    keys: list[str] = MESSAGE_KEY
    schema: str

    def __init__(self, folder: Folder, period: timedelta):
        super().__init__(folder)
        self.period = period
        findings_format = Parquet(f"{self.schema}, at bigint, part bigint", ("part",))
        self.findings = PartitionedTable(folder / "findings", findings_format)

    @abstractmethod
    def record(self, messages: DataFrame, label: str) -> range:
        """Append a batch's events to the log and return the time range in which findings may be added or changed."""

    @abstractmethod
    def find(self, time_range: range) -> DataFrame:
        """Compute findings from the event log, timestamped by `at`. Only those in `time_range` need to be correct."""

    def write_batch(self, batch: DataFrame, label: str) -> None:
        time_range = self.record(
            batch.withColumn("at", epoch_micros("arrived_at")), label
        )
        if time_range:
            existing = self.findings.read(
                get_partitions_in_range(time_range, self.period, self.findings)
            ).filter(in_time_range(time_range))
            recomputed = self.find(time_range).filter(in_time_range(time_range))
            changes = recomputed.join(
                existing,
                [
                    recomputed[name].eqNullSafe(existing[name])
                    for name in recomputed.columns
                ],
                "left_anti",
            )
            self.findings.upsert(
                label, changes.withColumn("part", period_number(self.period)), self.keys
            )

    def result(self) -> DataFrame:
        """Return the latest version of each finding."""
        return self.findings.read().drop("at", "part")

    def _log(self, name: str, schema: str) -> TimePartitionedLog:
        return TimePartitionedLog(self.folder / name, schema, self.period)


class ResendMonitor(Monitor):
    """Flag messages whose payload is byte-identical to that of a recent message. Duplicates are not removed."""

    schema = f"{MESSAGE_KEY_SCHEMA}, previous_partition_no bigint, previous_offset_no bigint, gap_micros bigint"

    def __init__(
        self,
        folder: Folder,
        within: timedelta = timedelta(seconds=120),
        period: timedelta = HOUR,
    ):
        super().__init__(folder, period)
        self.within = within
        self.sightings = self._log("sightings", f"{MESSAGE_KEY_SCHEMA}, digest binary")

    def record(self, messages: DataFrame, label: str) -> range:
        hashed_messages = messages.filter(F.length("payload") > 0).withColumn(
            "digest", F.unhex(F.sha2("payload", 256))
        )
        return _expand_time_range(
            self.sightings.extend(label, hashed_messages), ahead=self.within
        )

    def find(self, time_range: range) -> DataFrame:
        return activity.find_resends(
            self.sightings.during(_expand_time_range(time_range, back=self.within)),
            self.within,
        )


class RetryMonitor(Monitor):
    """Match each failed purchase to its successful retry. Failures are written immediately and updated once matched."""

    schema = f"""
        {MESSAGE_KEY_SCHEMA}, amount_usd {USD_TYPE}, retry_partition_no bigint, retry_offset_no bigint, retry_at timestamp_ntz
    """

    def __init__(
        self,
        folder: Folder,
        within: timedelta = timedelta(minutes=10),
        period: timedelta = HOUR,
    ):
        super().__init__(folder, period)
        self.within = within
        attempt_schema = f"{_CARD_MESSAGE_SCHEMA}, merchant_name string, amount_usd {USD_TYPE}, succeeded boolean"
        self.attempts = self._log("attempts", attempt_schema)

    def record(self, messages: DataFrame, label: str) -> range:
        valid_messages = with_typed_columns(
            parse(messages).filter(
                all_non_empty(*CARD_KEY, "merchant_name") & F.isnotnull("errors")
            ),
            "amount_usd",
        )
        attempts = valid_messages.filter(rules.has_positive_amount()).withColumn(
            "succeeded", rules.is_error_free()
        )
        return _expand_time_range(
            self.attempts.extend(label, attempts), back=self.within
        )

    def find(self, time_range: range) -> DataFrame:
        return activity.match_retries(
            self.attempts.during(_expand_time_range(time_range, ahead=self.within)),
            self.within,
        )


class PostFraudMonitor(Monitor):
    """Maintain a watch list of cards with recent fraud and flag subsequent accepted payments on those cards."""

    schema = f"{_CARD_MESSAGE_SCHEMA}, amount_usd {USD_TYPE}, last_fraud_at timestamp_ntz, fraud_count bigint"

    def __init__(
        self,
        folder: Folder,
        within: timedelta = timedelta(days=30),
        period: timedelta = HOUR,
    ):
        super().__init__(folder, period)
        self.within = within
        # Every batch scans the watch list's full lookback window, so use coarse partitions.
        self.watch_list = TimePartitionedLog(
            folder / "watch_list", _CARD_MESSAGE_SCHEMA, max(period, within / 15)
        )
        self.payments = self._log(
            "payments", f"{_CARD_MESSAGE_SCHEMA}, amount_usd {USD_TYPE}"
        )

    def record(self, messages: DataFrame, label: str) -> range:
        card_messages = with_typed_columns(
            parse(messages).filter(all_non_empty(*CARD_KEY)), "amount_usd"
        )
        fraud_or_accepted = card_messages.filter(rules.is_fraud() | rules.is_accepted())
        with cached(
            fraud_or_accepted.select(
                "at", *MESSAGE_KEY, *CARD_KEY, "arrived_at", "amount_usd", "is_fraud"
            )
        ) as events:
            watch_range = _expand_time_range(
                self.watch_list.extend(label, events.filter(rules.is_fraud())),
                ahead=self.within,
            )
            payment_range = self.payments.extend(
                label, events.filter(rules.is_not_fraud())
            )
        watch_range = self.payments.so_far(watch_range)
        if not (watch_range and payment_range):
            return watch_range or payment_range
        return range(
            min(watch_range.start, payment_range.start),
            max(watch_range.stop, payment_range.stop),
        )

    def find(self, time_range: range) -> DataFrame:
        payments = self.payments.during(time_range)
        # The watch list spans weeks but a live batch only seconds, so filter to the batch's cards before the shuffle.
        card_lookup = Lookup(payments.select(CARD_KEY).distinct(), CARD_KEY)
        fraud_events = card_lookup.attach(
            self.watch_list.during(_expand_time_range(time_range, back=self.within))
        )
        return activity.find_payments_after_fraud(payments, fraud_events, self.within)


class MerchantErrorMonitor(Monitor):
    """Alert on sliding windows where a merchant has at least `min_failed` failures and a failure rate of 50% or more.

    Later successes can clear an alert. The window then stays in `findings` with `raised` set to false.
    """

    keys = ["merchant_name", "window_start"]
    schema = """
        merchant_name string, window_start timestamp_ntz, message_count bigint, failed_count bigint, raised boolean
    """

    def __init__(
        self,
        folder: Folder,
        minutes: int = 60,
        slide_minutes: int = 15,
        min_failed: int = 3,
        period: timedelta = HOUR,
    ):
        if minutes % slide_minutes:
            raise ValueError("minutes must be a multiple of slide_minutes")
        super().__init__(folder, period)
        self.minutes = minutes
        self.slide_minutes = slide_minutes
        self.min_failed = min_failed
        counts_schema = (
            "merchant_name string, slot timestamp_ntz, messages bigint, failures bigint"
        )
        self.tallies = self._log("tallies", counts_schema)

    def record(self, messages: DataFrame, label: str) -> range:
        slot_counts = (
            parse(messages)
            .filter(all_non_empty("merchant_name") & F.isnotnull("errors"))
            .withColumn(
                "slot", F.window("arrived_at", f"{self.slide_minutes} minutes")["start"]
            )
            .groupBy("merchant_name", "slot")
            .agg(
                F.count("*").alias("messages"),
                F.count_if(~rules.is_error_free()).alias("failures"),
            )
            .withColumn("at", epoch_micros("slot"))
        )
        return _expand_time_range(
            self.tallies.extend(label, slot_counts),
            back=timedelta(minutes=self.minutes),
        )

    def find(self, time_range: range) -> DataFrame:
        window = F.window(
            "slot", f"{self.minutes} minutes", f"{self.slide_minutes} minutes"
        )
        return (
            self.tallies.during(
                _expand_time_range(time_range, ahead=timedelta(minutes=self.minutes))
            )
            .withColumn("window_start", window["start"])
            .groupBy(self.keys)
            .agg(
                F.sum("messages").alias("message_count"),
                F.sum("failures").alias("failed_count"),
            )
            .filter(F.col("failed_count") >= self.min_failed)
            .withColumn("raised", 2 * F.col("failed_count") >= F.col("message_count"))
            .withColumn("at", epoch_micros("window_start"))
        )

    def result(self) -> DataFrame:
        return super().result().filter("raised").drop("raised")
