"""Test sketch accuracy against exact results, using tables large enough to force approximation."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import PURCHASE, query_duckdb, collect_sorted_rows, stored
from tillstream.operators import sketches
from tillstream.operators.payments import filter_parseable
from tillstream.plans import cardholders, live, reports


@pytest.fixture(params=["sample", "rough"])
def data_dir(request, data_root, rough_dir):
    return data_root / "sf0.1" if request.param == "sample" else rough_dir


def assert_card_estimates_close(result_df, exact_relation) -> None:
    estimates, exact_counts = (
        {row[:-1]: row[-1] for row in rows}
        for rows in (collect_sorted_rows(result_df), exact_relation.fetchall())
    )
    assert estimates.keys() == exact_counts.keys()
    for group, exact_count in exact_counts.items():
        assert estimates[group] >= 1 and abs(estimates[group] - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_active_cards(spark, data_dir):
    exact_sql = """
        SELECT level, CAST(date_trunc(level, txn_date) AS DATE), count(*), count(DISTINCT (user_id, card))
        FROM (SELECT *, unnest(['day', 'month', 'year']) AS level FROM v_txns)
        WHERE accepted AND has_card AND txn_date IS NOT NULL GROUP BY ALL
    """
    assert_card_estimates_close(
        cardholders.approx_active_cards(spark, str(data_dir)),
        query_duckdb(data_dir, exact_sql),
    )


def test_city_cards(spark, data_dir):
    exact_sql = """
        SELECT CAST(date_trunc('month', arrived_at) AS DATE), merchant_city, count(*), count(DISTINCT (user_id, card))
        FROM v_messages WHERE accepted AND has_card GROUP BY ALL
    """
    assert_card_estimates_close(
        live.stream_approx_city_cards(spark, str(data_dir)),
        query_duckdb(data_dir, exact_sql),
    )


def test_payment_quantiles(spark, data_dir):
    exact_sql = "SELECT y, m, list(vnd ORDER BY vnd) FROM v_payments WHERE txn_date IS NOT NULL GROUP BY ALL ORDER BY y, m"
    monthly_rows = collect_sorted_rows(
        reports.approx_payment_quantiles(spark, str(data_dir))
    )
    for actual, (year, month, values) in zip(
        monthly_rows, query_duckdb(data_dir, exact_sql).fetchall(), strict=True
    ):
        count = len(values)
        rank_tolerance = 1 + 0.002 * len(values)
        assert actual[:5] == (year, month, count, values[0], values[-1])
        for quantile, value in zip((0.5, 0.9, 0.99), actual[5:], strict=True):
            assert value in values
            assert (
                bisect_left(values, value) + 1 - rank_tolerance
                <= quantile * count
                <= bisect_right(values, value) + rank_tolerance
            )


def test_quantiles_preserve_precision_for_large_amounts(spark):
    large_amount = "999999999999999999.99"
    payments_df = filter_parseable(
        stored(
            spark, [{"amount_vnd": amount} for amount in ("0.07", "0.07", large_amount)]
        ),
        "vnd",
    )
    assert collect_sorted_rows(
        sketches.payment_quantiles(payments_df), "p50_vnd", "p99_vnd"
    ) == [(Decimal("0.07"), Decimal(large_amount))]


def assert_merchant_heavy_hitters(result_df, exact_counts: dict[tuple, tuple]) -> None:
    estimates = {row[:2]: row[2:] for row in collect_sorted_rows(result_df)}
    assert estimates.keys() <= exact_counts.keys()
    for merchant, (count, year_count) in exact_counts.items():
        if merchant in estimates:
            assert count >= 0.0025 * year_count
            assert estimates[merchant] == (
                year_count,
                pytest.approx(count, abs=0.0025 * year_count),
            )
        else:
            assert count < 0.005 * year_count


def test_heavy_merchants(spark, data_dir):
    exact_sql = """
        SELECT y, merchant_name, count(*), sum(count(*)) OVER (PARTITION BY y)
        FROM v_txns WHERE txn_date IS NOT NULL AND merchant_name <> '' GROUP BY y, merchant_name
    """
    exact_counts = {
        row[:2]: row[2:] for row in query_duckdb(data_dir, exact_sql).fetchall()
    }
    assert_merchant_heavy_hitters(
        reports.approx_heavy_merchants(spark, str(data_dir)), exact_counts
    )


def test_heavy_merchants_with_adversarial_input_order(spark):
    """Place a merchant exactly at the threshold first, then many unique names, then one just below half the threshold."""
    row_id = F.col("id")
    merchant_name = (
        F.when(row_id < 1000, "early")
        .when(row_id >= 199_501, "late")
        .otherwise(row_id.cast("string"))
    )
    txns_df = spark.range(200_000, numPartitions=3).withColumns(
        {field: F.lit(value) for field, value in PURCHASE.items()}
    )
    exact_counts = {(2024, "early"): (1000, 200_000), (2024, "late"): (499, 200_000)}
    assert_merchant_heavy_hitters(
        sketches.heavy_merchants(txns_df.withColumn("merchant_name", merchant_name)),
        exact_counts,
    )
