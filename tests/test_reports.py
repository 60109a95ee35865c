"""Tests for reports and audits on small datasets with hand-calculated expected values."""

from datetime import date

import pytest

from tests.support import (
    NOON,
    after,
    export,
    create_df,
    date_time_fields,
    make_payload,
    collect_sorted_rows,
    stored,
    topic,
)
from tillstream.jobs.review import rule_quality, write_review_queue
from tillstream.models.features import point_in_time_features
from tillstream.operators import merchants, offsets, outliers, quality, statistics
from tillstream.operators.messages import parse
from tillstream.operators.payments import accepted, filter_parseable
from tillstream.schema import MESSAGE_SCHEMA


def payments(spark, sales: list[tuple[str, int, str]]):
    """Build a DataFrame of stored payments from (raw date string, VND amount, merchant) tuples."""
    rows = [
        dict(
            zip(statistics.PERIOD_COLUMNS, raw_date.split("-")),
            amount_vnd=str(amount),
            merchant_name=merchant,
        )
        for raw_date, amount, merchant in sales
    ]
    return filter_parseable(stored(spark, rows), "vnd")


def test_monthly_comparison_spans_year_boundary_but_not_gaps(spark):
    sales = [
        ("2023-1-1", 10),
        ("2023-12-1", 20),
        ("2023-13-1", 99),
        ("2024-01-1", 30),
        ("2024-3-1", 5),
    ]
    assert collect_sorted_rows(
        statistics.aggregate_monthly(payments(spark, [(*sale, "a") for sale in sales]))
    ) == [
        (2023, 1, 1, 10, None, None),
        (2023, 12, 1, 20, None, None),
        (2023, 13, 1, 99, None, None),
        (2024, 1, 1, 30, 1.5, 3.0),
        (2024, 3, 1, 5, None, None),
    ]


def test_invalid_date_counts_in_yearly_totals_but_not_as_peak_day(spark):
    sales = [
        ("2023-2-30", 80, ""),
        ("2023-3-2", 10, "a"),
        ("2023-3-1", 4, "a"),
        ("2023-03-01", 6, "b"),
    ]
    assert collect_sorted_rows(statistics.aggregate_yearly(payments(spark, sales))) == [
        (2023, 4, 100, 25.0, 2, 2, date(2023, 3, 1), 10)
    ]


def test_running_totals_fill_gaps_and_reset_each_year(spark):
    series = collect_sorted_rows(
        statistics.running_totals(
            payments(spark, [("2023-12-31", 5, "a"), ("2024-1-7", 2, "a")])
        )
    )
    assert series[0] == (date(2023, 12, 31), 1, 5, 5, 5, 5)
    assert series[1:7] == [(date(2024, 1, day), 0, 0, 0, 0, 5) for day in range(1, 7)]
    assert series[7:] == [(date(2024, 1, 7), 1, 2, 2, 2, 2)]


def test_top_merchant_keeps_previous_rank_outside_top_n(spark):
    sales = [
        ("2023-12-1", 5, "a"),
        ("2023-12-1", 5, "b"),
        ("2024-1-1", 9, "b"),
        ("2024-3-1", 9, "b"),
    ]
    top_merchants_df = merchants.top_by_month(payments(spark, sales), top=1)
    assert collect_sorted_rows(
        top_merchants_df, "month", "merchant_name", "previous_rank"
    ) == [(1, "b", 2), (3, "b", None), (12, "a", None)]


def test_merchant_totals_include_unparseable_days_and_exclude_unknown_merchants(spark):
    sales = [("2024-1-x", 1, "a"), ("2024-01-2", 2, "a"), ("2024-1-2", 4, "")]
    assert collect_sorted_rows(merchants.period_totals(payments(spark, sales))) == [
        ("day", "a", 2024, 1, None, 1, 1),
        ("day", "a", 2024, 1, 2, 1, 2),
        ("month", "a", 2024, 1, None, 2, 3),
        ("year", "a", 2024, None, None, 2, 3),
    ]


def test_error_spike_requires_over_three_times_trailing_four_week_rate(spark):
    def make_daily_txns(
        merchant: str, days_ago: int, error_count: int, txn_count: int
    ) -> list[dict]:
        sale = date_time_fields(after(days=-days_ago)) | {"merchant_name": merchant}
        return [
            sale | {"errors": "Bad PIN" * (n < error_count)} for n in range(txn_count)
        ]

    cases = {"above": (28, 4), "on the limit": (28, 3), "stale": (29, 4)}
    txns = [
        row
        for name, (days_ago, error_count) in cases.items()
        for row in make_daily_txns(name, days_ago, 1, 5)
        + make_daily_txns(name, 0, error_count, 5)
    ]
    assert collect_sorted_rows(merchants.error_spikes(export(spark, txns))) == [
        ("above", NOON.date(), 5, 4, 5, 1)
    ]


def test_finds_offset_gaps_within_and_between_blocks(spark):
    partition_offsets = [(0, 3), (0, 4), (0, 6), (0, 20), (1, 9)]
    messages_df = create_df(
        spark,
        [
            (*position, after(minutes=position[1]), None)
            for position in partition_offsets
        ],
        MESSAGE_SCHEMA,
    )
    assert collect_sorted_rows(offsets.find_offset_gaps(messages_df, block_bits=2)) == [
        (0, 5, 5, 1, after(minutes=4), after(minutes=6)),
        (0, 7, 19, 13, after(minutes=6), after(minutes=20)),
    ]


def test_daily_lag_uses_last_commit_and_flags_offset_rewind(spark):
    commits_df = create_df(
        spark,
        [
            ("g", 0, 9, after(hours=-1)),
            ("g", 0, 1, NOON),
            ("g", 0, 0, after(days=1)),
            ("g", 0, 7, after(days=2)),
        ],
        "group_id string, partition_no bigint, next_offset bigint, committed_at timestamp_ntz",
    )
    lag_df = offsets.daily_lag(
        commits_df,
        topic(spark, [(NOON, None), (NOON, None), (after(microseconds=1), None)]),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            lag_df, "commit_date", "end_offset", "offset_lag", "rewound"
        )
    ] == [
        (2, 1, False),
        (3, 3, True),
        (3, 0, False),
    ]


def test_replay_requires_identical_batch_within_ten_minutes(spark):
    batches = {0: "1 2", 10: "2 1", 11: "1 2 2", 21: "1 2"}
    rows = [
        {"stored_at": after(minutes=minute), "amount_vnd": vnd}
        for minute, amounts in batches.items()
        for vnd in amounts.split()
    ]
    assert collect_sorted_rows(quality.find_replayed_batches(stored(spark, rows))) == [
        (after(minutes=10), NOON, 2, 3)
    ]
    assert collect_sorted_rows(quality.net_of_replays(stored(spark, rows))) == [
        (2024, 1, 9, 14, 7, 11)
    ]


def test_detects_all_eight_misscaled_batches_out_of_twenty(spark):
    rows = [
        {"stored_at": after(hours=n), "amount_vnd": "200" if n < 8 else "200000"}
        for n in range(20)
    ]
    assert collect_sorted_rows(
        quality.find_misread_appends(stored(spark, rows * 2))
    ) == [(after(hours=n), 2, 400, pytest.approx(0.001, rel=0.01)) for n in range(8)]


def test_message_exactly_at_delay_threshold_is_not_late(spark):
    payload = make_payload(amount="$2", **date_time_fields(NOON))
    messages_df = topic(
        spark,
        [
            (after(minutes=2), payload),
            (after(minutes=2, seconds=1), payload),
            (after(hours=2), payload),
        ],
    )
    assert collect_sorted_rows(
        quality.arrival_delays(accepted(parse(messages_df)), (2, 60))
    ) == [
        (2024, 1, 2, 3, 2, 4),
        (2024, 1, 60, 3, 1, 2),
    ]


@pytest.mark.parametrize("unit", [1, 1_000_000_000])
def test_purchase_exactly_four_stddevs_above_mean_is_not_outlier_at_any_scale(
    spark, unit
):
    history = [
        date_time_fields(after(days=-1)) | {"amount": str(unit * multiplier)}
        for multiplier in [1, 3] * 3000 + [2]
    ]
    current_txns = [{"amount": f"{6 * unit}.00"}, {"amount": f"{6 * unit}.01"}]
    outliers_df = outliers.user_outliers(export(spark, current_txns + history))
    assert collect_sorted_rows(outliers_df, "record_id", "mean_usd", "stddev_usd") == [
        (1, 2 * unit, pytest.approx(unit))
    ]


def test_point_in_time_features_use_only_prior_rows_and_mature_labels(spark):
    txns = [
        {"amount": "$1", "is_fraud": "Yes"} | date_time_fields(after(days=day))
        for day in (0, 0, 1, 8, 38)
    ]
    features_df = point_in_time_features(export(spark, txns))
    columns = [
        "record_id",
        "minutes_since_last",
        "count_24h",
        "usd_30d",
        "new_merchant",
        "merchant_frauds",
    ]
    assert collect_sorted_rows(features_df, *columns) == [
        (0, None, 0, 0, True, 0),
        (1, None, 0, 0, True, 0),
        (2, 1440, 2, 2, False, 0),
        (3, 7 * 1440, 0, 3, False, 2),
        (4, 30 * 1440, 0, 1, False, 2),
    ]


def test_rule_quality_includes_rules_with_no_alerts(spark, folder):
    txns_df = export(spark, [{}, {"is_fraud": "Yes"}, {"card": "2", "is_fraud": "Yes"}])
    queue_df = write_review_queue(txns_df, folder).read()
    assert collect_sorted_rows(queue_df) == [(1, ["duplicate_charge_suspects"])]
    metrics_by_rule = {
        rule: metrics
        for rule, *metrics in collect_sorted_rows(
            rule_quality(txns_df, queue_df), "rule", "precision", "recall"
        )
    }
    assert (
        metrics_by_rule["any"]
        == metrics_by_rule["duplicate_charge_suspects"]
        == [1.0, 0.5]
    )
    assert metrics_by_rule["rapid_state_change"] == [None, 0.0]
