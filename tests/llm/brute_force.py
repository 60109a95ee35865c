"""Brute-force reference implementations of the operators, for lists of (doc_id, text)."""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations, groupby


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines, and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def flag_repeated_tokens(
    docs: list[tuple[int | None, Sequence]], window_size: int
) -> list[list[bool]]:
    """Return a mask per document, flagging tokens in any window that also occurs in a document with a lower ID."""
    min_rank_by_window: dict[Sequence, float] = {}
    for doc_id, tokens in sorted(docs, key=lambda doc: rank(doc[0])):
        for start in range(len(tokens) - window_size + 1):
            min_rank_by_window.setdefault(
                tokens[start : start + window_size], rank(doc_id)
            )
    masks = [[False] * len(tokens) for _, tokens in docs]
    for (doc_id, tokens), mask in zip(docs, masks):
        for start in range(len(tokens) - window_size + 1):
            if min_rank_by_window[tokens[start : start + window_size]] < rank(doc_id):
                mask[start : start + window_size] = [True] * window_size
    return masks


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(positions)
        for flagged, positions in groupby(range(len(mask)), mask.__getitem__)
        if flagged
    )
    return [(positions[0], positions[-1] + 1) for positions in runs]


def edit_distance(a: Sequence, b: Sequence, inside: bool = False) -> int:
    """Return the Levenshtein distance from `a` to `b`, or to the closest substring of `b` if `inside` is true."""
    row = [0 if inside else j for j in range(len(b) + 1)]
    for i, token_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, token_b in enumerate(b):
            row.append(
                min(
                    prev_row[j + 1] + 1, row[-1] + 1, prev_row[j] + (token_a != token_b)
                )
            )
    return min(row) if inside else row[-1]


def connected_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the lowest node index in its connected component."""
    roots = list(range(num_nodes))
    for i, j in combinations(range(num_nodes), 2):
        if roots[i] != roots[j] and has_edge(i, j):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return roots
