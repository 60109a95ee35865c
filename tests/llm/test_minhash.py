"""Tests for MinHash near-duplicate detection, checked against exact all-pairs Jaccard similarity."""

import random

import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Docs,
    replace_words,
    random_words,
    table,
    text,
)
from tests.support import create_df, collect_sorted_rows
from tillstream.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_groups


def shingles(doc_text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in brute_force.words(doc_text)]
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def make_corpus() -> Docs:
    """Build a corpus with a similarity chain, a large near-threshold group, exact duplicates and very short texts."""
    rng = random.Random(4)
    chain_words = random_words(1, 150)
    base_words = random_words(2, 120)
    edit_positions = [rng.sample(range(120), 3) for _ in range(30)]
    texts = [
        *(replace_words(chain_words, range(5, 5 + 7 * step, 7)) for step in range(20)),
        *(
            replace_words(
                base_words, [*rng.choice(edit_positions)[: rng.randrange(4)], n]
            )
            for n in range(120)
        ),
        *[text(3, 30)] * 50,
        *(text(4, num_words) for num_words in (89, 104)),
        *(text(5, num_words) for num_words in (88, 104)),
        *["One two", "one\tTWO ", "one two three", "É", "é"],
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_DOCS]


@pytest.mark.parametrize("hot", [False, True])
def test_groups_match_brute_force(spark, request, hot):
    if hot:
        request.getfixturevalue("at_scale")
    docs = sorted(make_corpus(), key=lambda doc: brute_force.rank(doc[0]))
    shingle_sets = [shingles(doc_text) for _, doc_text in docs]

    def is_near_duplicate(i: int, j: int) -> bool:
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and 100 * overlap >= 85 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    roots = brute_force.connected_components(len(docs), is_near_duplicate)
    expected = [
        (doc_id, len(shingle_set), docs[root][0])
        for (doc_id, _), shingle_set, root in zip(docs, shingle_sets, roots)
    ]
    groups_df = near_duplicate_groups(table(spark, docs[::-1]), MinHash(percent=85))
    assert collect_sorted_rows(groups_df) == collect_sorted_rows(
        create_df(spark, expected, "a bigint, b bigint, c bigint")
    )


def test_keeps_one_row_per_group(spark):
    words = random_words(1, 200)
    docs = [
        (3, replace_words(words, [9])),
        *[(2, replace_words(words, [90]))] * 2,
        (None, replace_words(words, [])),
        (4, ""),
        (5, None),
    ]
    assert collect_sorted_rows(drop_near_duplicates(table(spark, docs)), "doc_id") == [
        (2,),
        (4,),
        (5,),
    ]


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_jaccard_estimate_corrects_for_hash_collisions(bits):
    minhash = MinHash(percent=60, bits=bits, band_rows=8)
    words = random_words(1, 604)
    _, signatures = minhash.sketch(
        pa.array([" ".join(words), " ".join(words[:304]), text(2, 600)])
    )
    assert signatures.shape == (3, minhash.minima * bits // 8)
    assert minhash.estimate(signatures[[0, 0, 0]], signatures) == pytest.approx(
        [1, 0.5, 0], abs=0.04
    )
