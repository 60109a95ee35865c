"""Quality rules evaluated as a short-circuit cascade, using Spark's built-in functions.

Each rule is profiled on a sample for its run time and rejection count. The rules then form one CASE expression,
ordered by rejections per second, so most low-quality documents never reach the expensive ones. The order affects
the job's run time and which rule is reported for a rejection. It never affects whether a document is kept.
"""

import time
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.words import WORD_PATTERN, extract_words
from tillstream.sources.scratch import cached


class TextMetrics(NamedTuple):
    """Column expressions for a text and its counts. Spark evaluates only those that a rule uses."""

    text: Column
    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column
    n_repeat_words: Column


class RuleEstimate(NamedTuple):
    """A rule's rejection rate on a sample, and its run time in seconds excluding the time to read the sample."""

    rule: str
    rejected: float
    seconds: float


# A rule is true for the documents that it rejects.
Rule = Callable[[TextMetrics], Column]

COUNT_COLUMNS = TextMetrics._fields[1:]

BASE_RULES: dict[str, Rule] = {
    "too_short": lambda doc: doc.n_words < 50,
    "repeated_phrases": lambda doc: 2 * doc.n_repeat_words > doc.n_words,
}
RULES: dict[str, Rule] = BASE_RULES | {
    "symbols": lambda doc: 5 * doc.n_symbols > doc.n_words,
    "word_length": lambda doc: ~doc.word_chars.between(
        2 * doc.n_words, 15 * doc.n_words
    ),
    "repeated_lines": lambda doc: 3 * doc.n_dup_lines
    > 2 * F.size(_non_blank_lines(doc.text)),
    "shouting": lambda doc: 2 * _count_characters(doc.text, r"\p{Lu}") > doc.word_chars,
    "few_letters": lambda doc: 2 * _count_characters(doc.text, r"[^\p{L}\s\p{M}]")
    > doc.word_chars,
}

# Differences in timing below this are noise.
_MIN_SECONDS = 0.005


def judge_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = 1000
) -> DataFrame:
    """Add each document's counts, and `rejected_by`: the first rule of the cascade to reject it, or null.

    `n_words` counts the words separated by ASCII whitespace, `word_chars` the characters in those words, and
    `n_symbols` the characters `#*$%&|<>`. `n_dup_lines` counts the non-blank lines that duplicate an earlier line.
    `n_repeat_words` counts the words in trigrams that occur more than once. All are 0 for a null or empty text,
    which the default rules reject. Each row is evaluated independently and in full, so equal rows get equal results.
    """
    estimates = _profile_rules(
        _with_counts(_sample_texts(docs, sample_rows)), rules, on_counts
    )
    return _with_counts(docs).withColumn(
        "rejected_by", on_counts(_build_cascade(rules, estimates))
    )


def filter_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = 1000
) -> DataFrame:
    """Return the documents that no rule rejects. Metrics are computed only for the rules that a document reaches."""
    cascade = _build_cascade(rules, estimate_rules(docs, rules, sample_rows))
    return docs.filter(_apply_to_metrics(cascade)[0].isNull())


def estimate_rules(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = 1000
) -> list[RuleEstimate]:
    """Return each rule's cost and selectivity on about `sample_rows` documents, in cascade order."""
    return _profile_rules(
        _sample_texts(docs, sample_rows), rules, lambda rule: _apply_to_metrics(rule)[0]
    )


def on_counts(rule: Rule) -> Column:
    """Apply a rule to rows that already have the count columns, such as the output of `judge_quality`."""
    return rule(TextMetrics(_text_or_empty(), *map(F.col, COUNT_COLUMNS)))


def _sample_texts(docs: DataFrame, sample_rows: int) -> DataFrame:
    """Sample about `sample_rows` texts into one partition, so that a job's run time reflects its rule's cost."""
    return (
        docs.select("text")
        .sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
        .repartition(1)
    )


def _profile_rules(
    sample: DataFrame, rules: Mapping[str, Rule], apply_rule: Callable[[Rule], Column]
) -> list[RuleEstimate]:
    with cached(sample):
        num_rows = sample.count()

        def time_rule(rule: Rule) -> tuple[int, float]:
            rejections = sample.agg(F.count_if(apply_rule(rule)))
            start_time = time.perf_counter()
            return rejections.collect()[0][0], time.perf_counter() - start_time

        baseline_seconds = min(
            time_rule(lambda doc: doc.n_words < 0)[1] for _ in range(2)
        )
        measurements = {name: time_rule(rule) for name, rule in rules.items()}

    # Smooth the counts by adding 0.5, so that rules which rejected nothing are still ordered by cost.
    estimates = [
        RuleEstimate(
            name,
            (rejections + 0.5) / (num_rows + 1),
            max(seconds - baseline_seconds, _MIN_SECONDS),
        )
        for name, (rejections, seconds) in measurements.items()
    ]
    return sorted(
        estimates,
        key=lambda estimate: estimate.rejected / estimate.seconds,
        reverse=True,
    )


def _build_cascade(
    rules: Mapping[str, Rule], estimates: list[RuleEstimate]
) -> Callable[[TextMetrics], Column]:
    def find_first_rejection(doc: TextMetrics) -> Column:
        case = F.when(F.lit(False), "")
        for estimate in estimates:
            case = case.when(rules[estimate.rule](doc), estimate.rule)
        return case

    return find_first_rejection


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _apply_to_metrics(func: Callable[[TextMetrics], Column]) -> Column:
    """Return `func` of the row's metrics as a one-element array. Binding the words in a lambda splits the text once."""
    text = _text_or_empty()

    def build_metrics(words: Column) -> TextMetrics:
        counts = [
            F.size(words),
            F.length(F.concat_ws("", words)),
            _count_characters(text, "[#*$%&|<>]"),
            F.transform(
                F.array(_non_blank_lines(text)),
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            )[0],
            _count_repeated_words(words),
        ]
        return TextMetrics(text, *(count.cast("bigint") for count in counts))

    return F.transform(
        F.array(extract_words(text)), lambda words: func(build_metrics(words))
    )


def _with_counts(docs: DataFrame) -> DataFrame:
    counts = _apply_to_metrics(
        lambda doc: F.struct(
            *(getattr(doc, name).alias(name) for name in COUNT_COLUMNS)
        )
    )
    return docs.drop(*COUNT_COLUMNS).select("*", F.inline_outer(counts))


def _count_characters(text: Column, char_class: str) -> Column:
    return (
        F.length(text) - F.length(F.regexp_replace(text, f"{char_class}+", ""))
    ).cast("bigint")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_repeated_words(words: Column) -> Column:
    """Count the word positions covered by repeated trigrams, found by sorting and comparing adjacent trigrams."""

    def count_covered_positions(trigrams: Column) -> Column:
        same_as_next = F.filter(
            trigrams,
            lambda trigram, i: trigram["phrase"] == F.get(trigrams, i + 1)["phrase"],
        )
        same_as_previous = F.filter(
            trigrams,
            lambda trigram, i: trigram["phrase"] == F.get(trigrams, i - 1)["phrase"],
        )
        positions = F.transform(
            F.concat(same_as_next["at"], same_as_previous["at"]),
            lambda pos: F.array(pos, pos + 1, pos + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    def build_trigram(word: Column, pos: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", word, words[pos + 1], words[pos + 2]).alias("phrase"),
            pos.alias("at"),
        )

    start_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.transform(
        F.array(F.sort_array(F.transform(start_words, build_trigram))),
        count_covered_positions,
    )[0]
