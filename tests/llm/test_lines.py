"""Tests for fuzzy line deduplication, checked against all-pairs comparison."""

import random
import time

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, replace_words, random_words, table, text
from tests.support import create_df, collect_sorted_rows
from tillstream.llm import edits, pairing
from tillstream.llm.lines import deduplicate_lines, drop_repeated_lines
from tillstream.llm.pairing import generate_candidates
from tillstream.llm.seeds import Seeds
from tillstream.llm.steps import settle


def is_candidate_pair(left_lines: list[str], right_lines: list[str]) -> np.ndarray:
    """Return whether each pair of corresponding lines is a candidate for edit distance verification."""
    seeds = Seeds()
    texts = pa.array(left_lines + right_lines)
    shares_seed = np.equal(
        *np.split(seeds.keys(pa.record_batch({"text": texts})), 2)
    ).any(axis=1)
    return shares_seed & seeds.plausible(*np.split(seeds.signatures(texts), 2))


def add_typos(
    line: str, rng: random.Random, typo_templates: tuple[str, ...] = ("", "x", "x{}")
) -> str:
    """Return a copy of `line` with synthetic typos at 15% of its character positions."""
    positions = set(rng.sample(range(len(line)), len(line) * 15 // 100))
    return "".join(
        rng.choice(typo_templates).format(char) if pos in positions else char
        for pos, char in enumerate(line)
    )


@pytest.mark.parametrize("hot", [False, True])
def test_deduplicated_lines_match_brute_force(spark, request, hot):
    if hot:
        request.getfixturevalue("at_scale")
    rng = random.Random(5)
    base_lines = [random_words(seed, 15) for seed in (1, 1, 1, 2, 3)]
    lines = [
        replace_words(rng.choice(base_lines), rng.sample(range(15), rng.randrange(4)))
        for _ in range(150)
    ]
    # DuckDB counts edits in bytes, so replace the only multibyte character with an unused ASCII one.
    query_params = {"lines": [line.replace("é", "E") for line in lines]}
    distances = duckdb.execute(
        "SELECT [[levenshtein(a, b) FOR b IN $lines] FOR a IN $lines]", query_params
    ).fetchone()[0]

    def is_near_duplicate(i: int, j: int) -> bool:
        return 100 * distances[i][j] <= 15 * max(len(lines[i]), len(lines[j]))

    roots = brute_force.connected_components(len(lines), is_near_duplicate)
    assert len(set(roots)) < len(set(lines)) - 20
    docs = [(start, "\n".join(lines[start : start + 5])) for start in range(0, 150, 5)]
    expected = [
        (start, "\n".join(lines[n] for n in range(start, start + 5) if roots[n] == n))
        for start, _ in docs
    ]
    assert (
        collect_sorted_rows(
            deduplicate_lines(table(spark, docs[::-1])), "doc_id", "text"
        )
        == expected
    )


def test_compares_normalised_lines_and_keeps_lines_without_words(spark):
    reordered_line = " ".join(sorted(random_words(1, 30)))
    docs = [
        (1, f"Read more…\n\n---\n{text(1, 30)}\nread  MORE"),
        (2, f"\n---\n«READ, more»\r\n{reordered_line}\n"),
    ]
    assert collect_sorted_rows(deduplicate_lines(table(spark, docs))) == [
        (1, f"Read more…\n\n---\n{text(1, 30)}", 1),
        (2, f"\n---\n{reordered_line}\n", 1),
    ]


def test_drops_documents_only_when_all_lines_are_removed(spark):
    duplicates = [(906, text(905, 80)), (None, text(906, 80)), (2**62, text(907, 80))]
    expected = [doc for doc in EDGE_CASE_DOCS if doc not in duplicates]
    assert collect_sorted_rows(
        drop_repeated_lines(table(spark, EDGE_CASE_DOCS))
    ) == collect_sorted_rows(table(spark, expected))


@pytest.mark.parametrize("words", [13, 35, 70])
def test_candidate_recall_with_one_word_replaced(words):
    originals = [random_words(seed, words) for seed in range(300)]
    assert (
        is_candidate_pair(
            *(
                [replace_words(line, positions) for line in originals]
                for positions in ([], [3])
            )
        ).mean()
        >= 0.99
    )


@pytest.mark.parametrize("slips", [("", "x", "x{}"), ("",), ("x",), ("x{}",)])
@pytest.mark.parametrize("length", [7, 14, 20, 40, 60, 100, 200, 400, 1000, 3000])
def test_candidate_recall_at_similarity_threshold(length, slips):
    rng = random.Random(length)
    lines = [text(seed, length // 4 + 1)[:length] for seed in range(300)]
    assert (
        is_candidate_pair(lines, [add_typos(line, rng, slips) for line in lines]).mean()
        >= 0.9
    )


def test_removes_near_duplicates_regardless_of_seed_pass_count(spark):
    rng = random.Random(1)
    lines = [text(seed, 3 + seed // 2) for seed in range(200)]
    docs_df = table(
        spark,
        [
            (1, "\n".join(lines)),
            (2, "\n".join(add_typos(line, rng, ("x",)) for line in lines)),
        ],
    )
    original_row, duplicate_row = baseline = collect_sorted_rows(
        deduplicate_lines(docs_df)
    )
    assert original_row[2] == 0
    assert duplicate_row[2] >= 180
    assert (
        collect_sorted_rows(deduplicate_lines(docs_df, Seeds(lines_at_once=150)))
        == baseline
    )


def test_very_long_lines_with_inserted_passages_are_compared_quickly():
    parts = [text(seed, 30_000) for seed in range(4)]
    start_time = time.process_time()
    assert Seeds().confirmed(" ".join(parts), f" {text(9, 200)} ".join(parts))
    assert time.process_time() - start_time < 10


def test_seeds_and_signatures_are_independent_of_batching():
    single_line_batch, mixed_batch = (
        pa.record_batch({"text": lines})
        for lines in (["a short line"], ["a short line", text(1, 900)])
    )
    assert (
        Seeds().signatures(single_line_batch["text"])[0]
        == Seeds().signatures(mixed_batch["text"])[0]
    ).all()
    assert (Seeds().keys(single_line_batch)[0] == Seeds().keys(mixed_batch)[0]).all()


def test_frequent_phrase_causes_no_hot_buckets_or_missed_pairs(spark):
    rng = random.Random(2)
    seeds = Seeds(lines_at_once=6000)
    # Synthetic lines: random letters after a common prefix, plus a group of near-duplicates.
    lines = [
        "as we said before " + "".join(rng.choices("abcdefghijklmnop ", k=150))
        for _ in range(1200)
    ]
    lines += [replace_words(random_words(1, 60), [pos]) for pos in range(60)] + [
        add_typos(line, rng) for line in lines[:40]
    ]
    lines_df = settle(
        create_df(
            spark, list(enumerate(map(str.encode, lines))), "node bigint, text binary"
        )
    )
    pairs, hot_members = (
        set(collect_sorted_rows(df)) for df in generate_candidates(lines_df, seeds)
    )
    assert {node for _, node in hot_members} == set(range(1200, 1260))

    keys = seeds.keys(pa.record_batch({"text": lines}))
    signatures = seeds.signatures(pa.array(lines))
    a, b = np.nonzero(
        np.triu([(keys == line_keys).any(axis=1) for line_keys in keys], 1)
    )
    is_candidate = seeds.plausible(signatures[a], signatures[b])
    hot_pairs = {
        (left, right)
        for left_key, left in hot_members
        for right_key, right in hot_members
        if left_key == right_key and left < right
    }
    assert pairs | hot_pairs == set(
        zip(a[is_candidate].tolist(), b[is_candidate].tolist())
    )


@pytest.mark.parametrize("length", [7, 100, 420, 440, 900, 1500, 2000])
def test_batch_verification_matches_levenshtein_threshold(length):
    rng = random.Random(length)
    lines = [text(seed, length)[:length].replace("é", "e") for seed in range(150)]
    variants = [
        add_typos(line, rng, ("", "#", "#{}")) + "#" * rng.randrange(2 + length // 60)
        for line in lines
    ]
    distances = duckdb.execute(
        "SELECT levenshtein(unnest($1), unnest($2))", [lines, variants]
    ).fetchall()
    expected = [
        100 * distance <= 15 * max(len(a), len(b))
        for (distance,), a, b in zip(distances, lines, variants)
    ]
    assert 0 < sum(expected) < len(expected)
    assert (
        Seeds()
        .all_confirmed(*(pa.array(side, pa.binary()) for side in (lines, variants)))
        .tolist()
        == expected
    )


@pytest.mark.parametrize("copies", [300, 1200])
def test_near_duplicate_group_is_not_emitted_once_per_seed(spark, copies):
    lines = [
        replace_words(random_words(1, 80), [n % 80], n).encode() for n in range(copies)
    ]
    _, hot_buckets_df = generate_candidates(
        settle(create_df(spark, list(enumerate(lines)), "node bigint, text binary")),
        Seeds(),
    )
    members = set(collect_sorted_rows(hot_buckets_df))
    assert {node for _, node in members} == set(range(copies))
    assert len(members) <= 5 * copies


def test_short_line_signatures_have_small_shuffle_size(spark):
    lines_df = create_df(
        spark,
        [(seed, text(seed, 8).encode()) for seed in range(2000)],
        "node bigint, text binary",
    )
    shuffle_bytes = (
        pairing._pack_signatures(lines_df.coalesce(1), Seeds())
        .agg(F.sum(F.length("records")))
        .first()[0]
    )
    assert shuffle_bytes < 70 * 2000


def test_long_lines_with_single_insertion_skip_per_pair_comparison(monkeypatch):
    monkeypatch.setattr(
        edits, "within_edits", lambda *_: pytest.fail("a pair was compared on its own")
    )
    line = text(1, 600)
    variants = [
        f"{line[:pos]}{text(pos, 30)}{line[pos:]}" for pos in range(0, 4000, 100)
    ]
    assert (
        Seeds()
        .all_confirmed(
            *(pa.array(side, pa.binary()) for side in ([line] * 40, variants))
        )
        .all()
    )


@pytest.mark.parametrize("letters", [2, 30, 400])
def test_prefilters_do_not_change_similarity_results(letters):
    rng = random.Random(letters)
    alphabet = [chr(0x100 + offset) for offset in range(letters)]
    # Synthetic lines: a random base string with up to three spans replaced.
    base_line = "".join(rng.choices(alphabet, k=260))
    lines = []
    for _ in range(60):
        line = base_line
        for pos in rng.sample(range(260), rng.randrange(4)):
            line = (
                line[:pos]
                + "".join(rng.choices(alphabet, k=rng.randrange(40)))
                + line[pos + 20 :]
            )
        lines.append(line)
    pair_indices = np.stack(np.triu_indices(60))
    texts = edits.EncodedTexts(pa.array(lines, pa.binary()))
    expected = np.array(
        [Seeds().confirmed(lines[i], lines[j]) for i, j in pair_indices.T]
    )
    assert 0.1 < expected.mean() < 0.9
    assert (texts.similar(pair_indices, 85) == expected).all()
    assert texts.share_characters(pair_indices, 85)[expected].all()


def test_detects_shared_seed_in_any_block():
    rng = random.Random(3)
    lines = [text(seed, 5) for seed in range(100)]
    texts = pa.array(lines + [add_typos(add_typos(line, rng), rng) for line in lines])
    pair_indices = np.stack(np.triu_indices(200, 1))
    keys = Seeds().keys(pa.record_batch({"text": texts}))
    assert (
        Seeds().share_seed(texts, pair_indices)
        == np.equal(*keys[pair_indices]).any(axis=1)
    ).all()


def test_skips_edit_distance_for_long_lines_sharing_only_one_passage(monkeypatch):
    for name in ("within_edits", "_within_band"):
        monkeypatch.setattr(
            edits, name, lambda *_: pytest.fail("an edit distance was worked out")
        )
    rng = random.Random(4)
    # Synthetic lines: random letters around a shared passage.
    noise = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=2000)) for _ in range(160)
    ]
    lines = pa.array(
        [
            f"{prefix} {text(1, 100)} {suffix}"
            for prefix, suffix in zip(noise[:80], noise[80:])
        ],
        pa.binary(),
    )
    assert not Seeds().all_confirmed(lines[:40], lines[40:]).any()


@pytest.mark.parametrize("length", [130, 700, 2500])
@pytest.mark.parametrize("slips", [("", "#", "#{}"), ("",), ("#",)])
def test_single_pair_edit_distance_check_is_exact(length, slips):
    rng = random.Random(length)
    line = text(1, length)[:length].replace("é", "e")
    variants = [
        add_typos(line, rng, slips),
        line[length // 14 :] + "#" * (length // 14),
        line[::-1],
    ]
    for variant in variants + [add_typos(variant, rng, slips) for variant in variants]:
        (distance,) = duckdb.execute(
            "SELECT levenshtein($1, $2)", [line, variant]
        ).fetchone()
        assert edits.within_edits(line, variant, distance)
        assert not edits.within_edits(variant, line, distance - 1)
        is_match = Seeds().all_confirmed(
            *(pa.array([side], pa.binary()) for side in (line, variant))
        )
        assert is_match.tolist() == [
            100 * distance <= 15 * max(len(line), len(variant))
        ]


def test_multi_pass_candidates_match_single_pass(spark, monkeypatch):
    rng, lines = random.Random(6), [text(seed, 12) for seed in range(100)]
    lines += [add_typos(line, rng) for line in lines]
    lines_df = settle(
        create_df(
            spark, list(enumerate(map(str.encode, lines))), "node bigint, text binary"
        ).coalesce(1)
    )
    expected = collect_sorted_rows(generate_candidates(lines_df, Seeds())[0])
    calls = []
    original_shared_seeds = pairing._shared_seeds
    monkeypatch.setattr(
        pairing,
        "_shared_seeds",
        lambda *args: calls.append(args) or original_shared_seeds(*args),
    )
    assert len(set(expected)) >= 90
    assert set(
        collect_sorted_rows(generate_candidates(lines_df, Seeds(lines_at_once=200))[0])
    ) == set(expected)
    assert len(calls) == 4


def test_drops_only_subsumed_groups(spark):
    groups = {1: [1, 2, 3, 4], 2: [2, 3], 3: [3, 4, 5], 6: [6, 7]}
    members = [(key, node) for key, nodes in groups.items() for node in nodes]
    result_df = pairing._drop_subsumed_groups(
        create_df(spark, members, "key bigint, node bigint")
    )
    assert collect_sorted_rows(result_df) == [
        member for member in members if member[0] != 2
    ]
