"""Test exact deduplication of word windows and byte strings against a brute-force reference."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, Docs, random_words, table, text
from tests.support import collect_sorted_rows
from tillstream.llm.collisions import find_shared_keys
from tillstream.llm.substrings import remove_repeated_passages
from tillstream.llm.suffixes import remove_repeated_bytes


def make_small_vocabulary_docs(vocabulary: list[str], separator: str) -> Docs:
    """Generate random documents from a small vocabulary to produce many overlapping repeats."""
    rng = random.Random(3)
    return [
        (n // 2, separator.join(rng.choices(vocabulary, k=rng.randrange(60))))
        for n in range(50)
    ]


def make_docs_with_repeats() -> Docs:
    """Build documents with near-threshold repeats, overlapping excerpts, periodic text and frequent boilerplate."""
    source = random_words(1, 300)
    boilerplate = text(2, 55)
    excerpts = [
        source[:49],
        source[60:110],
        source[100:200],
        source[150:],
        source,
        source[:60] * 2,
    ]
    texts = [
        " ".join(source),
        *(
            f"{text(n, 5)}\n{'  '.join(excerpt)}\t{text(-n, 3)}"
            for n, excerpt in enumerate(excerpts, start=10)
        ),
        *(f"{'ab ' * count}{'z' * count}" for count in (49, 200, 70)),
        " ".join(random_words(3, 60) * 2),
        *(f"{text(n, 12)} {boilerplate} {text(n + 99, 12)}" for n in range(100, 130)),
    ]
    return [*enumerate(texts), *EDGE_CASE_DOCS]


CASES = [
    ("planted", 50, False),
    ("planted", 50, True),
    ("tangled", 9, False),
    ("tangled", 2, True),
]


@pytest.mark.parametrize(("corpus", "window", "hot"), CASES)
def test_passage_deduplication_matches_brute_force(spark, request, corpus, window, hot):
    if hot:
        request.getfixturevalue("at_scale")
    docs = (
        make_docs_with_repeats()
        if corpus == "planted"
        else make_small_vocabulary_docs(["a", "A"], " ")
    )
    rows = remove_repeated_passages(
        table(spark, docs).selectExpr("*", "text AS original"), window
    ).collect()
    tokenized = [(row.doc_id, tuple(brute_force.words(row.original))) for row in rows]
    assert len(rows) == len(docs)
    for row, (_, words), mask in zip(
        rows, tokenized, brute_force.flag_repeated_tokens(tokenized, window)
    ):
        assert (row.n_words, row.n_removed, row.removed_spans) == (
            len(words),
            sum(mask),
            brute_force.mask_to_spans(mask),
        )
        assert brute_force.words(row.text) == [
            word for word, removed in zip(words, mask) if not removed
        ]
        assert any(mask) or row.text == row.original


@pytest.mark.parametrize(("corpus", "width", "hot"), CASES)
def test_byte_deduplication_matches_brute_force(spark, request, corpus, width, hot):
    if hot:
        request.getfixturevalue("at_scale")
    docs, seed_bytes = (
        (make_docs_with_repeats(), 16)
        if corpus == "planted"
        else (make_small_vocabulary_docs(["a", "é", "è"], ""), 1)
    )
    rows = remove_repeated_bytes(table(spark, docs), width, seed_bytes).collect()
    encoded = [(row.doc_id, (row.text or "").encode()) for row in rows]
    assert len(rows) == len(docs)
    for row, (_, data), mask in zip(
        rows, encoded, brute_force.flag_repeated_tokens(encoded, width)
    ):
        assert (row.n_removed, row.removed_spans) == (
            sum(mask),
            brute_force.mask_to_spans(mask),
        )
        assert row.kept_bytes == bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )


def test_finds_shared_keys_across_tasks_and_buckets(spark):
    def compute_keys(owners):
        return np.where(owners % 3 == 0, -1, owners % 2000)

    def generate_records(batches):
        for batch in batches:
            owners = np.repeat(batch["id"].to_numpy(), 2)
            yield {"key": compute_keys(owners), "owner": owners}

    keys = compute_keys(np.arange(3000)).tolist()
    expected = sorted(
        (key, owner)
        for owner, key in enumerate(keys)
        if keys.count(key) > 1
        for _ in range(2)
    )
    assert (
        collect_sorted_rows(
            find_shared_keys(
                spark.range(3000, numPartitions=4), generate_records, expected=5e6
            )
        )
        == expected
    )
