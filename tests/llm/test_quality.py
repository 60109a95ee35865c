"""Tests for quality rules: text statistics, rejection reasons and evaluation order."""

import random
import re

from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, random_words, table, text
from tests.support import get_query_plan, collect_sorted_rows
from tillstream.llm.quality import (
    COUNT_COLUMNS,
    RULES,
    estimate_rules,
    filter_quality,
    judge_quality,
)

LOW_QUALITY_TEXTS = {
    "too_short": text(1, 49),
    "repeated_phrases": f"{text(2, 26)} {text(3, 48)} {text(2, 26)}",
    "symbols": "# ".join(random_words(4, 80)),
    "word_length": " ".join(word * 4 for word in random_words(5, 80)),
    "repeated_lines": text(6, 200) + "\nmore" * 9,
    "shouting": text(7, 80).upper(),
    "few_letters": " ".join(str(number * 7919) for number in range(80)),
}


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    random_docs = [
        (n, "".join(rng.choices("ab#é  \n\r", k=rng.randrange(90)))) for n in range(200)
    ]
    result_rows = judge_quality(table(spark, random_docs + EDGE_CASE_DOCS)).collect()
    assert len(result_rows) == len(random_docs + EDGE_CASE_DOCS)
    for row in result_rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == brute_force.counts(
            row.text
        )


def test_rules_reject_low_quality_text_and_accept_boundary_cases(spark):
    valid_texts = [text(8, 50), f"{text(2, 25)} {text(3, 50)} {text(2, 25)}"]
    docs_df = table(
        spark, list(enumerate([*LOW_QUALITY_TEXTS.values(), *valid_texts, None]))
    )
    assert collect_sorted_rows(judge_quality(docs_df), "doc_id", "rejected_by") == list(
        enumerate([*LOW_QUALITY_TEXTS, None, None, "too_short"])
    )
    assert collect_sorted_rows(filter_quality(docs_df)) == list(
        enumerate(valid_texts, start=len(LOW_QUALITY_TEXTS))
    )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    docs_df = table(spark, [(n, text(n, 10 if n % 2 else 6000)) for n in range(100)])
    first, second = estimate_rules(
        docs_df, {name: RULES[name] for name in ("repeated_phrases", "too_short")}
    )
    assert (first.rule, first.rejected) == ("too_short", 0.5)
    assert second.rejected < 0.01


def test_rule_evaluation_short_circuits_on_rejection(spark):
    def fail_on_marker(doc):
        return F.assert_true(doc.text != "marker").isNotNull()

    docs_df = table(spark, [(0, "marker"), *((n, "short") for n in range(1, 40_000))])
    assert filter_quality(
        docs_df, {"costly": fail_on_marker, "too_short": RULES["too_short"]}, 2000
    ).isEmpty()


def test_query_plan_has_no_python_udfs_or_shuffles(spark):
    for operator in (judge_quality, filter_quality):
        assert not re.search(
            "Python|Arrow|Exchange",
            get_query_plan(operator(spark.range(9).selectExpr("string(id) text"))),
        )
