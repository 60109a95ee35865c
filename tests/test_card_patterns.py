"""Test card transaction pattern detection at boundary values and against pure Python references."""

import random
import statistics
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.support import (
    after,
    export,
    create_df,
    date_time_fields,
    collect_sorted_rows,
)
from tillstream.operators import cardholders, fraud_signals, graphs, merchants, outliers


def txn_at_minute(minute: float, **overrides) -> dict:
    return date_time_fields(after(minutes=minute)) | overrides


MINUTES_PER_DAY = 24 * 60


@pytest.mark.parametrize("large", [False, True])
def test_refunds_match_purchases_in_lifo_order(spark, request, large):
    if large:
        request.getfixturevalue("at_scale")
    rng = random.Random(8)
    entries = [
        (rng.randrange(200), rng.random() < 0.5, record_id) for record_id in range(400)
    ]
    unmatched_purchases, expected = [], []
    for minute, is_refund, record_id in sorted(entries):
        if not is_refund:
            unmatched_purchases.append((record_id, minute))
        elif unmatched_purchases:
            purchase_id, purchase_minute = unmatched_purchases.pop()
            expected.append((record_id, purchase_id, minute - purchase_minute))
        else:
            expected.append((record_id, None, None))
    txns_df = export(
        spark,
        [
            txn_at_minute(minute, amount="$-5" if is_refund else "5.00")
            for minute, is_refund, _ in entries
        ],
    )
    assert collect_sorted_rows(
        cardholders.match_refunds(txns_df),
        "refund_id",
        "purchase_id",
        "minutes_between",
    ) == sorted(expected)


def test_velocity_windows_span_midnight(spark):
    rng = random.Random(9)
    txns = [
        (rng.randrange(600, 840), rng.choice(["a", "b", "c", "d", "e", "", None]))
        for _ in range(40)
    ]
    windows = [
        [
            merchant
            for minute, merchant in txns
            if window_end - 30 <= minute <= window_end
        ]
        for window_end, _ in txns
    ]
    expected = [
        (n, len(window), len(set(window) - {"", None}))
        for n, window in enumerate(windows)
        if len(window) >= 5
    ]
    alerts_df = fraud_signals.velocity_alerts(
        export(
            spark,
            [
                txn_at_minute(minute, merchant_name=merchant)
                for minute, merchant in txns
            ],
        )
    )
    assert 0 < len(expected) < len(txns)
    assert (
        collect_sorted_rows(alerts_df, "record_id", "window_count", "merchant_count")
        == expected
    )


def test_duplicate_chain_ends_when_gap_exceeds_five_minutes(spark):
    duplicates_df = fraud_signals.duplicate_charges(
        export(spark, [txn_at_minute(minute) for minute in (0, 5, 10, 16, 16)])
    )
    assert collect_sorted_rows(duplicates_df.drop("amount_usd")) == [
        (1, 0, 0, 5),
        (2, 1, 0, 5),
        (4, 3, 3, 0),
    ]


def test_fraud_episode_ends_when_gap_exceeds_seven_days(spark):
    fraud_txns = [
        txn_at_minute(minute, is_fraud="Yes")
        for minute in (0, 7 * MINUTES_PER_DAY, 14 * MINUTES_PER_DAY + 1)
    ]
    accepted_txns = [
        txn_at_minute(minute)
        for minute in (
            -1,
            0,
            3 * MINUTES_PER_DAY,
            7 * MINUTES_PER_DAY,
            7 * MINUTES_PER_DAY + 1,
        )
    ]
    episodes_df = fraud_signals.find_fraud_episodes(
        export(spark, fraud_txns + accepted_txns)
    )
    assert collect_sorted_rows(episodes_df, "fraud_count", "accepted_count") == [
        (1, 0),
        (2, 3),
    ]


def test_common_points_of_purchase_use_thirty_day_lookback_excluding_fraud_onset(spark):
    visits = {
        "a": 0,
        "b": -1,
        "c": -30 * MINUTES_PER_DAY,
        "d": -30 * MINUTES_PER_DAY - 1,
    }
    txns = [txn_at_minute(minute, user_id=user) for user, minute in visits.items()] + [
        txn_at_minute(0, user_id=user, is_fraud="Yes") for user in visits
    ]
    assert collect_sorted_rows(
        fraud_signals.common_points_of_purchase(export(spark, txns)),
        "victim_count",
        "card_count",
    ) == [(2, 4)]


def test_amount_at_threshold_is_not_an_outlier(spark):
    # These 11 amounts have mean 0.20 and standard deviation 0.10, which doubles cannot represent exactly.
    history = [
        txn_at_minute(0, amount=amount)
        for amount in ["0.10"] * 5 + ["0.30"] * 5 + ["0.20"]
    ]
    later_txns = [
        txn_at_minute(90 * MINUTES_PER_DAY, amount="0.60"),
        txn_at_minute(90 * MINUTES_PER_DAY, amount="0.61"),
        txn_at_minute(91 * MINUTES_PER_DAY, amount="99"),
    ]
    zero_variance_case = [txn_at_minute(0, user_id="flat", amount="0.10")] * 10 + [
        txn_at_minute(MINUTES_PER_DAY, user_id="flat", amount="99")
    ]
    outliers_df = outliers.user_outliers(
        export(spark, history + later_txns + zero_variance_case)
    )
    assert collect_sorted_rows(
        outliers_df, "record_id", "history_count", "z_score"
    ) == [(12, 11, pytest.approx(4.1))]


def expected_trimmed_stats(amounts: list[Fraction]) -> tuple:
    remaining, trim_rounds = amounts, 0
    while len(remaining) > 1:
        mean, variance = statistics.mean(remaining), statistics.variance(remaining)
        inliers = [
            amount for amount in remaining if (amount - mean) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(remaining):
            break
        remaining, trim_rounds = inliers, trim_rounds + 1
    stddev = pytest.approx(statistics.stdev(remaining)) if len(remaining) > 1 else None
    return (
        len(amounts),
        trim_rounds,
        len(remaining),
        pytest.approx(float(statistics.mean(remaining))),
        stddev,
        min(remaining),
        max(remaining),
    )


@pytest.mark.parametrize("tail_values", [25, 50_000])
def test_inlier_limits_match_iterative_sigma_clipping(spark, tail_values):
    rng = random.Random(10)
    cents_by_mcc = {
        "skewed": [int(rng.lognormvariate(8, 1)) + 1 for _ in range(600)]
        + [999_999_999_999],
        "both ends": [
            1,
            2,
            20_000,
            *(rng.randrange(10_000, 10_100) for _ in range(200)),
        ],
        "on the limit": [100] * 17 + [70, 130],
        "flat": [500] * 20,
        "single": [7],
    }
    txns_df = export(
        spark,
        [
            {"mcc": mcc, "amount": str(Decimal(cents) / 100)}
            for mcc in cents_by_mcc
            for cents in cents_by_mcc[mcc]
        ],
    )
    expected = [
        (
            mcc,
            *expected_trimmed_stats(
                [Fraction(cents, 100) for cents in cents_by_mcc[mcc]]
            ),
        )
        for mcc in sorted(cents_by_mcc)
    ]
    assert (
        collect_sorted_rows(
            outliers.compute_inlier_limits(txns_df, tail_values=tail_values)
        )
        == expected
    )


@pytest.mark.parametrize("partitions", [1, 8])
def test_connected_components_handles_long_chain_and_large_star(
    spark, at_scale, partitions
):
    groups = [range(400), range(1000, 1300), range(2000, 2001)]
    edges = (
        [(n, n + 1) for n in groups[0][:-1]]
        + [(n, 1150) for n in groups[1]]
        + [(2000, 2000)]
    )
    edges_df = create_df(spark, edges, "a bigint, b bigint").repartition(partitions)
    nodes_by_component = {}
    for node, component in collect_sorted_rows(graphs.connected_components(edges_df)):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [list(group) for group in groups]


def test_risk_propagation_matches_personalized_pagerank(spark):
    rng = random.Random(11)
    records = [
        (f"user {rng.randrange(15)}", f"shop {rng.randrange(25)}", n < 3)
        for n in range(60)
    ]
    degree = Counter(node for user, merchant, _ in records for node in (user, merchant))
    victims = {user for user, _, is_fraud in records if is_fraud}
    scores = initial_scores = {
        node: (node in victims) / len(victims) for node in degree
    }
    for _ in range(20):
        contributions = Counter()
        for user, merchant, _ in records:
            contributions[merchant] += scores[user] / degree[user]
            contributions[user] += scores[merchant] / degree[merchant]
        scores = {
            node: 0.85 * contributions[node] + 0.15 * initial_scores[node]
            for node in degree
        }

    row_overrides = [
        {
            "user_id": user,
            "merchant_name": merchant,
            "is_fraud": "Yes" if is_fraud else "No",
        }
        for user, merchant, is_fraud in records
    ]
    expected = [
        (node, degree[node], pytest.approx(scores[node]))
        for node in sorted(degree)
        if node.startswith("shop")
    ]
    assert (
        collect_sorted_rows(
            graphs.propagate_risk(export(spark, row_overrides)),
            "merchant_name",
            "txn_count",
            "risk",
        )
        == expected
    )


def test_name_resolution_merges_variants_but_not_distinct_branches(spark):
    canonical = "Zoë's Cafe 12"
    variants = [
        canonical.upper(),
        f"{canonical}  ",
        canonical.replace(" ", "\xa0"),
        "Zoe\N{COMBINING DIAERESIS}s cafe 12",
        f"{canonical} 🛒",
    ]
    variants += [
        f"{canonical}\nTill 2",
        f"{canonical} \\ Annex\\",
        " / ".join(f"{canonical} desk {n}" for n in range(200)),
    ]
    distinct_names = [
        "Zoë's Cafe 13",
        "Zoë's Cafe",
        "Till 2",
        "The Annex Bar",
        "🛒",
        "!!!",
    ]
    txns_df = export(
        spark,
        [
            {"merchant_name": name}
            for name in [canonical, canonical, *variants, *distinct_names, "", None]
        ],
    )
    expected = [(name, canonical, 10) for name in [canonical, *variants]] + [
        (name, name, 1) for name in distinct_names
    ]
    assert collect_sorted_rows(
        merchants.resolve_names(txns_df),
        "merchant_name",
        "resolved_name",
        "resolved_txn_count",
    ) == sorted(expected)
