"""Tests that skew-aware operators match standard windows and joins while distributing work for hot keys."""

import random
import re
from bisect import bisect_right
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import after, create_df, get_query_plan, collect_sorted_rows
from tillstream.functions.dates import timestamp_literal
from tillstream.operators.asof import join_latest, join_next
from tillstream.operators.ordered import ordered
from tillstream.operators.skew import (
    BROADCAST_BYTES_CONF,
    Lookup,
    fits_broadcast,
    find_hot_keys,
)
from tillstream.session import temporary_setting


@pytest.fixture
def lopsided(spark):
    """Return a skewed 600-row DataFrame where one hot key and the null key each hold about a third of the rows."""
    rng = random.Random(6)
    rows = [
        (
            rng.choice(["hot", None, f"cold {n % 70}"]),
            n,
            rng.choice([None] * 9 + [n % 17 - 8]),
            rng.randrange(30),
        )
        for n in rng.sample(range(600), 600)
    ]
    return create_df(spark, rows, "key string, place int, value int, kind int")


def test_only_frequent_keys_are_hot(spark):
    df = spark.range(400_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 100).alias("key")
    )
    assert collect_sorted_rows(find_hot_keys(df).split(df)[0].distinct()) == [(-1,)]
    assert find_hot_keys(df.filter(F.col("key") >= 0)) is None


def test_thousands_of_hot_keys_are_all_split(spark, at_scale):
    df = spark.range(60_000).select((F.col("id") % 3000).alias("key"))
    assert [split_df.count() for split_df in find_hot_keys(df).split(df)] == [60_000, 0]


def test_independent_window_operations_share_one_slice_aggregation(lopsided, at_scale):
    value = F.col("value")
    result_df = (
        ordered(lopsided, [], ["place"])
        .numbered("nth")
        .running_sum("so_far", value)
        .key_sum("all", value)
        .rows()
    )
    assert (
        len(
            re.findall(
                r"^\(\d+\) Scan parquet", get_query_plan(result_df), re.MULTILINE
            )
        )
        == 2
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("backwards", [False, True])
def test_sliced_windows_match_standard_windows(lopsided, at_scale, keys, backwards):
    value = F.col("value")
    sliced_window = ordered(lopsided, keys, ["place"])
    assert (
        max(
            count
            for (count,) in collect_sorted_rows(
                sliced_window.sliced.groupBy("_slice").count(), "count"
            )
        )
        < 40
    )
    sliced_window = sliced_window.reversed() if backwards else sliced_window

    order = F.desc("place") if backwards else F.asc("place")
    window = Window.partitionBy(keys).orderBy(order)
    for actual, expected_col in [
        (sliced_window.previous("found", value), F.lag(value).over(window)),
        (
            sliced_window.previous("found", value, ("kind",)),
            F.lag(value).over(window.partitionBy(*keys, "kind")),
        ),
        (
            sliced_window.latest("found", value),
            F.last(value, ignorenulls=True).over(window),
        ),
        (sliced_window.running_sum("found", value), F.sum(value).over(window)),
        (sliced_window.running_max("found", value), F.max(value).over(window)),
        (sliced_window.numbered("found"), F.row_number().over(window)),
        (
            sliced_window.key_sum("found", value),
            F.sum(value).over(Window.partitionBy(keys)),
        ),
    ]:
        assert collect_sorted_rows(actual.rows()) == collect_sorted_rows(
            lopsided.withColumn("found", expected_col)
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_standard_join(spark, lopsided, at_scale, how):
    lookup_df = create_df(
        spark,
        [("hot", "a"), ("hot", "b"), ("cold 3", "c"), (None, "d"), ("unused", "e")],
        "key string, name string",
    )
    joined_df = Lookup(lookup_df, ["key"]).attach(lopsided.repartition(8), how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        lopsided.join(lookup_df, "key", how)
    )
    assert "salt" in get_query_plan(joined_df)


def test_broadcast_threshold_measures_bytes_not_rows(spark):
    with temporary_setting(spark, BROADCAST_BYTES_CONF, 10_000):
        assert fits_broadcast(spark.range(10).withColumn("name", F.lit("x")))
        assert not fits_broadcast(spark.range(10).withColumn("name", F.lit("x" * 1000)))
    assert BROADCAST_BYTES_CONF not in spark.conf.getAll


@pytest.mark.parametrize("large", [False, True])
@pytest.mark.parametrize("entries", [0, 1, 120])
def test_asof_joins_match_binary_search(spark, request, large, entries):
    if large:
        request.getfixturevalue("at_scale")
    rng = random.Random(7)
    timestamps = [after(microseconds=n) for n in range(80)] + [
        after(hours=n * n) for n in range(1, 80)
    ]
    timestamps += [datetime(1600, 1, 1), datetime(9999, 1, 1)]
    entry_times = sorted(rng.sample(timestamps, entries))
    timeline_df = create_df(
        spark, list(enumerate(entry_times)), "entry int, since timestamp_ntz"
    )
    events_df = create_df(
        spark,
        [(ts,) for ts in [*timestamps, *[timestamps[5]] * 100, None]],
        "at timestamp_ntz",
    )

    def get_expected_rows(offset: int) -> list[tuple]:
        matches = [
            (ts, bisect_right(entry_times, ts) + offset if ts else -1)
            for (ts,) in collect_sorted_rows(events_df)
        ]
        return [(ts, index if 0 <= index < entries else None) for ts, index in matches]

    assert collect_sorted_rows(
        join_latest(events_df, "at", timeline_df, "since"), "at", "entry"
    ) == get_expected_rows(-1)
    assert collect_sorted_rows(
        join_next(events_df, "at", timeline_df, "since"), "at", "entry"
    ) == get_expected_rows(0)


def test_asof_join_avoids_pairwise_comparison_on_skewed_timestamps(spark):
    """Pairwise comparison of 300,000 rows and 40,000 timeline entries in the same second would take minutes."""

    def offset_to_timestamp(microseconds):
        return timestamp_literal(after()) + F.make_dt_interval(
            secs=(microseconds / 1e6).cast("decimal(18,6)")
        )

    entry_id = F.col("id")
    timeline_df = spark.range(120_000).withColumn(
        "since",
        offset_to_timestamp(
            F.when(entry_id < 40_000, entry_id).otherwise(entry_id * 10**8)
        ),
    )
    joined_df = join_latest(
        spark.range(300_000).select(offset_to_timestamp(F.lit(777)).alias("at")),
        "at",
        timeline_df,
        "since",
    )
    assert not re.search(r"Join condition: .*_stop", get_query_plan(joined_df))
    assert collect_sorted_rows(joined_df.groupBy("id").count()) == [(777, 300_000)]
