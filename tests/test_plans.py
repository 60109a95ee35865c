"""Tests for the physical plans of performance-critical queries."""

import re

import pytest

from tests.support import get_query_plan
from tillstream.plans.catalog import queries


@pytest.fixture
def plan(spark, data_root):
    return lambda name: get_query_plan(
        queries()[name](spark, str(data_root / "sf0.001"))
    )


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_daily_stats_use_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("stats_daily")
    [pushed_filters], [read_schema] = re.findall(
        r"PushedFilters: (.*)", plan_text
    ), re.findall(r"ReadSchema: (.*)", plan_text)
    assert all(
        predicate in pushed_filters
        for predicate in (
            "EqualTo(is_fraud,No)",
            "EqualTo(errors,)",
            "Not(EqualTo(use_chip,",
        )
    )
    assert re.findall(r"(\w+):string", read_schema) == [
        "year",
        "month",
        "day",
        "amount",
        "use_chip",
        "errors",
        "is_fraud",
    ]
    assert count_shuffles(plan_text) == 1 and "partial_sum" in plan_text


def test_payload_is_parsed_once_regardless_of_downstream_filters(plan):
    assert plan("arrival_delay_profile").count("from_json") == 1


def test_rate_join_does_not_shuffle_transactions(plan):
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput .*", plan("rate_asof_join"), re.MULTILINE
    )
    assert not [exchange for exchange in exchanges if "record_id" in exchange]


@pytest.mark.parametrize(
    "name", ["refund_matching", "duplicate_charge_suspects", "failed_attempt_streaks"]
)
def test_pattern_queries_shuffle_once_without_hot_keys(plan, name):
    assert count_shuffles(plan(name)) == 1


@pytest.mark.parametrize(
    "name", ["project_output", "calendar_keys", "rate_extract", "csv_file_audit"]
)
def test_narrow_transformations_do_not_shuffle(plan, name):
    assert count_shuffles(plan(name)) == 0
