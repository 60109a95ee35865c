"""Tests for benchmark decontamination: recall on injected items and exact edit distances for all reported matches."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, replace_words, random_words, table, text
from tests.support import create_df, collect_sorted_rows
from tillstream.llm.decontamination import (
    drop_contaminated,
    cgk_embed,
    find_contamination,
)
from tillstream.llm.edits import substring_edit_distance, within_edits

BENCHMARK_ITEMS = [random_words(seed, 8 + seed) for seed in range(55)]


def make_benchmark_df(spark, items):
    return create_df(spark, items, "item_id bigint, text string")


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], ["new"], ["new", words[pos]]])
    return words


def excerpt_distance(item: list[str], doc: list[str]) -> int:
    excerpts = [item[start : start + 13] for start in range(len(item) - 12)]
    return min(
        (brute_force.edit_distance(excerpt, doc, inside=True) for excerpt in excerpts),
        default=13,
    )


@pytest.mark.parametrize("block_passages", [8192, 20])
def test_detects_edited_items_with_exact_edit_distance(spark, block_passages):
    rng = random.Random(2)
    injected = [
        (item_id, len(BENCHMARK_ITEMS[item_id]) * 15 // 100 + extra_edits)
        for item_id in range(55)
        for extra_edits in (0, 0, 0, 0, 2)
    ]
    docs = [
        random_words(1000 + n, n % 30)
        + apply_random_edits(BENCHMARK_ITEMS[item_id], num_edits, rng)
        + random_words(2000 + n, n % 7)
        for n, (item_id, num_edits) in enumerate(injected)
    ]
    distances = [
        brute_force.edit_distance(BENCHMARK_ITEMS[item_id], doc, inside=True)
        for doc, (item_id, _) in zip(docs, injected)
    ]
    full_matches = {
        (n, item_id, distance)
        for n, ((item_id, _), distance) in enumerate(zip(injected, distances))
        if 100 * distance <= 15 * len(BENCHMARK_ITEMS[item_id])
    }
    partial_matches = {
        (n, item_id, distance)
        for n, (item_id, _) in enumerate(injected)
        if (n, item_id, distances[n]) not in full_matches
        and (distance := excerpt_distance(BENCHMARK_ITEMS[item_id], docs[n])) <= 1
    }
    result_df = find_contamination(
        table(spark, list(enumerate(map(" ".join, docs)))),
        make_benchmark_df(spark, list(enumerate(map(" ".join, BENCHMARK_ITEMS)))),
        block_passages=block_passages,
    )
    actual = {
        (row.doc_id, *row.item_ids, row.fewest_edits)
        for row in result_df.filter("contaminated").collect()
    }
    assert actual <= full_matches | partial_matches
    assert len(actual & full_matches) >= 0.99 * len(full_matches)
    assert len(actual & partial_matches) >= 0.99 * len(partial_matches) > 0


def test_detects_any_13_gram_overlap(spark):
    item = random_words(1, 70)
    excerpts = [item[start : start + size] for size in (13, 11) for start in range(58)]
    docs = [
        (n, " ".join(random_words(100 + n, 20) + excerpt + random_words(300 + n, 20)))
        for n, excerpt in enumerate(excerpts)
    ]
    contaminated_df = find_contamination(
        table(spark, docs), make_benchmark_df(spark, [(7, " ".join(item))])
    ).filter("contaminated")
    assert collect_sorted_rows(
        contaminated_df, "doc_id", "item_ids", "fewest_edits"
    ) == [(n, [7], 0) for n in range(58)]


def test_detects_items_regardless_of_case_punctuation_length_and_position(spark):
    item = random_words(1, 20)
    long_item = random_words(2, 400)
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (2, " ".join(long_item)),
        (3, None),
        (4, "kalo"),
        (None, ""),
    ]
    docs = [
        (1, "“" + ",\n".join(item).upper() + "”"),
        (2, f"{text(3, 90_000)} {' '.join(item)}"),
        (3, replace_words(long_item, range(0, 400, 12))),
        (4, " ".join(item[:10])),
        (5, " ".join(item[10:])),
        (6, " ".join(reversed(item))),
        *EDGE_CASE_DOCS,
    ]
    result_df = find_contamination(
        table(spark, docs).coalesce(1), make_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(
        result_df.filter("contaminated"), "doc_id", "item_ids"
    ) == [(1, [1]), (2, [1]), (3, [2])]
    assert collect_sorted_rows(
        drop_contaminated(table(spark, docs), make_benchmark_df(spark, items))
    ) == collect_sorted_rows(table(spark, docs[3:]))


def test_joins_benchmark_too_large_to_broadcast_without_extra_scans(spark, request):
    rng = random.Random(3)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows = [
        (n, " ".join(random_words(100 + n, n) + apply_random_edits(item, n // 6, rng)))
        for n, item in enumerate(BENCHMARK_ITEMS)
    ] + EDGE_CASE_DOCS
    docs_df = table(spark, rows)
    benchmark_df = make_benchmark_df(
        spark, list(enumerate(map(" ".join, BENCHMARK_ITEMS)))
    )
    expected = collect_sorted_rows(
        find_contamination(docs_df, benchmark_df).filter("contaminated")
    )
    request.getfixturevalue("at_scale")
    joined_df = find_contamination(
        docs_df.mapInArrow(count_rows, docs_df.schema), benchmark_df, block_passages=5
    )
    assert collect_sorted_rows(joined_df.filter("contaminated")) == expected
    assert len(expected) > 45
    assert rows_read.value <= 5 * len(rows)


def test_empty_benchmark_drops_no_documents(spark):
    assert drop_contaminated(
        table(spark, EDGE_CASE_DOCS), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_DOCS)


def test_cgk_embeddings_realign_after_insertion():
    word_hashes = np.random.default_rng(0).integers(1, 2**63, 61).astype(np.uint64)
    embeddings = cgk_embed(np.stack([word_hashes[1:], word_hashes[:-1]]), 200)
    assert np.median((embeddings[:, 0] == embeddings[:, 1]).mean(axis=0)) > 0.8


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("abé", min_size=1), st.text("ab"), st.text("aé")),
        min_size=1,
        max_size=6,
    )
)
def test_edit_distances_match_brute_force(parts):
    a, b = ("".join(part[0] + part[side] for part in parts) for side in (1, 2))
    distance = brute_force.edit_distance(a, b)
    assert within_edits(a, b, distance)
    assert not within_edits(a, b, distance - 1)
    assert substring_edit_distance(a, b) == brute_force.edit_distance(a, b, inside=True)
