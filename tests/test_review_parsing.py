"""Tests that the export is parsed once and reused by all alert rules."""

from tests.support import (
    after,
    export,
    date_time_fields,
    get_query_plan,
    collect_sorted_rows,
)
from tillstream.jobs.review import ALERTS, prepare_review_txns


def test_alerts_flag_same_records_without_reparsing(spark):
    baseline_txns = [
        date_time_fields(after(days=-n)) | {"amount": f"${n}.00"} for n in range(1, 15)
    ]
    burst_txns = [
        date_time_fields(after(minutes=n)) | {"merchant_state": f"X{n}"}
        for n in range(6)
    ]
    txns_df = export(
        spark,
        [
            *baseline_txns,
            *burst_txns,
            {"time": "late"},
            {"day": "32"},
            {"amount": None},
        ],
    )
    parsed_df = prepare_review_txns(txns_df)
    for alert_rule in ALERTS.values():
        flagged_df = alert_rule(parsed_df)
        assert "make_timestamp" not in get_query_plan(flagged_df)
        assert (
            collect_sorted_rows(flagged_df)
            == collect_sorted_rows(alert_rule(txns_df))
            != []
        )
