"""Tests for batch job outputs and idempotency."""

import csv
import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    NOON,
    export,
    create_df,
    make_payload,
    collect_sorted_rows,
    stored,
    topic,
)
from tillstream.jobs import routing
from tillstream.jobs.master_data import OutletDirectory
from tillstream.jobs.store import (
    CompactStore,
    MonthlyStore,
    Report,
    backfill,
    publish_snapshot,
)
from tillstream.sources.tables import PaymentStore
from tillstream.sources.topics import FolderTopic


def test_backfill_overwrites_previous_output_and_preserves_appends(spark, folder):
    PaymentStore(folder).append("live", stored(spark, [{}]))
    for rate in (1, 2):
        store = backfill(
            export(spark, [{}, {"is_fraud": "Yes"}]), folder, Decimal(rate)
        )
    assert collect_sorted_rows(store.read(), "amount_vnd") == [("100",), ("268.18",)]
    assert collect_sorted_rows(
        spark.read.csv(folder.path, header=True), "Amount_VND"
    ) == [("100",), ("268.18",)]
    with pytest.raises(ValueError, match="zip, mcc"):
        backfill(export(spark, []).drop("zip", "mcc"), folder)


def test_snapshot_is_preserved_when_store_is_missing(spark, folder):
    store = PaymentStore(folder / "store")
    store.append("live", stored(spark, [{}]))
    publish_snapshot(store, folder / "shared")
    assert (
        publish_snapshot(PaymentStore(folder / "absent"), folder / "shared")
        .read()
        .count()
        == 1
    )


def test_snapshot_is_readable_as_plain_csv_and_not_rewritten_when_unchanged(
    spark, folder, tmp_path
):
    store = PaymentStore(folder / "store")
    for label in "ab":
        store.append(label, stored(spark, [{"card": label}]))
        files = publish_snapshot(store, folder / "shared").read().inputFiles()
    lines = (
        path.read_text(encoding="utf-8").splitlines()
        for path in (tmp_path / "shared").rglob("*.csv")
    )
    assert sorted(row["Card"] for part in lines for row in csv.DictReader(part)) == [
        "a",
        "b",
    ]
    assert publish_snapshot(store, folder / "shared").read().inputFiles() == files


def test_report_rebuild_overwrites_previous_output_and_quarantines_invalid_amounts(
    spark, folder
):
    report = Report(folder)
    report.rebuild(stored(spark, [{"year": "1999"}]))
    assert collect_sorted_rows(
        report.rebuild(
            stored(
                spark, [{"day": "x"}, {"day": "", "month": "01"}, {"amount_vnd": "nan"}]
            )
        )
    ) == [
        ("day", 2024, 1, None, 2, 200),
        ("month", 2024, 1, None, 2, 200),
        ("year", 2024, None, None, 2, 200),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(report.table.folder.path)
    ) == collect_sorted_rows(report.table.read())
    assert collect_sorted_rows(report.set_aside.read(), "amount_vnd") == [("nan",)]


def test_compaction_writes_one_file_per_month_and_preserves_raw_strings(spark, folder):
    store = CompactStore(folder)
    for _ in range(2):
        store.rebuild(
            stored(
                spark, [{"month": "01"}] * 20 + [{"month": "13"}, {"amount_vnd": "inf"}]
            ).repartition(8)
        )
    output_df = spark.read.parquet(folder.path)
    assert (
        len(
            [
                path
                for path in output_df.inputFiles()
                if "/area=table/year=2024/month=1/" in path
            ]
        )
        == 1
    )
    assert collect_sorted_rows(
        output_df.groupBy("area", "month_text", "amount_vnd").count()
    ) == [
        ("quarantine", "1", "inf", 1),
        ("quarantine", "13", "100", 1),
        ("table", "01", "100", 20),
    ]


def test_restatement_is_idempotent_and_rewrites_only_affected_partitions(spark, folder):
    store = MonthlyStore(folder)
    sales = [
        {"amount": "1"} | overrides
        for overrides in (
            {},
            {"time": ""},
            {"year": "2023", "month": "12"},
            {"month": "2"},
        )
    ]
    store.fill(export(spark, sales), Decimal(10))
    february_files = store.table.read([(2024, 2)]).inputFiles()
    rates_df = create_df(
        spark,
        [(datetime(2020, 1, 1), Decimal(30))],
        "valid_from timestamp_ntz, rate decimal(12,4)",
    )
    for _ in range(2):
        store.restate(rates_df, date(2023, 12, 1), date(2024, 1, 31))
        assert collect_sorted_rows(store.summary()) == [
            (2023, 12, 1, 1, 10, 30),
            (2024, 1, 2, 1, 20, 40),
            (2024, 2, 1, 0, 10, 10),
        ]
    assert store.table.read([(2024, 2)]).inputFiles() == february_files


def test_late_or_replayed_load_does_not_overwrite_outlet_attributes(spark, folder):
    directory = OutletDirectory(folder)
    directory.apply("new", export(spark, [{"zip": "2", "mcc": ""}]))
    for _ in range(2):
        directory.apply(
            "late", export(spark, [{"year": "2020", "zip": "1", "mcc": "1"}])
        )
    assert collect_sorted_rows(directory.read(), "txn_count", "zip", "mcc") == [
        (2, "2", "1")
    ]


def test_records_are_routed_by_status(spark, folder):
    routing.route_by_status(
        export(spark, [{}, {"is_fraud": "Yes"}, {"errors": "Bad PIN"}]), folder
    )
    assert [path.rpartition("=")[2] for path in folder.glob("status=*")] == [
        "accepted",
        "error",
        "fraud",
    ]


def test_malformed_payloads_are_quarantined_and_recoverable_ones_republished(
    spark, folder
):
    # The last two payloads are intentionally malformed.
    messages_df = topic(
        spark,
        [(NOON, make_payload()), (NOON, make_payload(zip=None)), (NOON, b"\xff\x00")],
    )
    quarantine_df = (
        routing.parse_topic(messages_df, folder / "parsed")
        .read()
        .filter("area = 'quarantine'")
    )
    assert collect_sorted_rows(quarantine_df, "offset_no", "payload") == [
        (1, make_payload(zip=None)),
        (2, b"\xff\x00"),
    ]

    retry_topic = FolderTopic(folder / "retry")
    for _ in range(2):
        dead_letters = routing.recover_dead_letters(
            messages_df, folder / "letters", retry_topic, "monday"
        )
    assert [
        json.loads(payload)["Zip"]
        for (payload,) in collect_sorted_rows(retry_topic.read(), "payload")
    ] == [None]
    assert collect_sorted_rows(
        dead_letters.read().filter("area = 'quarantine'"), "offset_no", "payload"
    ) == [(2, b"\xff\x00")]


def test_reconciliation_writes_count_mismatches(spark, folder):
    messages_df = topic(
        spark,
        [
            (NOON, make_payload()),
            (NOON, make_payload(zip="1")),
            (NOON, make_payload(zip="2")),
            (NOON, None),
        ],
    )
    totals_df = routing.reconcile(
        export(spark, [{}, {}, {"zip": "1"}]), messages_df, folder
    )
    assert collect_sorted_rows(totals_df) == [(date(2024, 1, 5), 3, 3, 2, 1, 1)]
    assert collect_sorted_rows(
        spark.read.parquet(folder.path), "zip", "export_count", "topic_count"
    ) == [("10007", 2, 1), ("2", 0, 1)]
