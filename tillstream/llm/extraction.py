"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by its length, stop word density and link density. The second
resolves uncertain blocks from their nearest good or bad neighbours (Pomikálek, "Removing boilerplate and duplicate
content from web corpora", 2011). The first pass also uses semantic markup: menus and user comments are boilerplate
regardless of their text quality.
"""

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import iter_chunks
from tillstream.llm.page_blocks import HEADINGS, IN_ARTICLE, Block, parse_blocks
from tillstream.llm.steps import valid_utf8_text

# The most common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i if in is it not of on or she that the their
    they this to was we were which will with would you
    als auch auf aus bei das dem den der des die ein eine er es für hat im ist mit nach nicht sich sie sind und von zu
    au avec ce dans de du elle en est et il la le les ne par pas plus pour que qui se son sur un une
    al como con del el las lo los más no para por su una y
    """.split())

_GOOD = "good"
_BAD = "bad"
_LIKELY = "likely"
_SHORT = "short"


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters; densities are fractions of a block."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.4
    max_link_density_in_article: float = 0.8
    stop_words: Collection[str] = STOP_WORDS


def extract_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a `text` column with the main content of each page's full `html`, one line per block in document order.

    Character references are decoded, and whitespace within a block is collapsed to single spaces. Null, empty and
    boilerplate-only pages produce ''. Malformed HTML is parsed on a best-effort basis. Rows are processed independently.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(batches):
            yield pa.array(
                [extract_main_text(html, rules) for html in chunk.to_pylist()],
                pa.string(),
            )

    return pages.withColumn("text", extract(valid_utf8_text("html")))


def extract_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    blocks = _unmark_article_wrappers(parse_blocks(html), rules)
    article_blocks = _select_article_blocks(blocks)
    blocks, in_article = article_blocks or blocks, bool(article_blocks)
    labels = [_classify_block(block, rules, in_article) for block in blocks]
    if _GOOD not in labels and _LIKELY in labels:
        labels[
            max(
                range(len(blocks)),
                key=lambda i: (labels[i] == _LIKELY, len(blocks[i].text)),
            )
        ] = _GOOD

    labelled_blocks = list(zip(blocks, labels))
    prev_scores = _neighbour_scores(labelled_blocks, in_article)
    next_scores = _neighbour_scores(labelled_blocks[::-1], in_article)[::-1]
    return "\n".join(
        block.text
        for (block, label), prev_score, next_score in zip(
            labelled_blocks, prev_scores, next_scores
        )
        if label == _GOOD
        or label != _BAD
        and (
            prev_score + next_score >= 2 or next_score and block.scope.block in HEADINGS
        )
    )


def _unmark_article_wrappers(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Clear the boilerplate marker (`furniture`) on elements that wrap the article, such as a page-wide form.

    An element is a wrapper if it contains both a title and a long block, and there is no article candidate outside
    the boilerplate.
    """
    prose_elements = {
        block.scope.furniture
        for block in blocks
        if len(block.text) - block.link_chars >= rules.long_length
    }
    if 0 in prose_elements or any(
        block.scope.content and not block.scope.furniture for block in blocks
    ):
        return blocks
    wrappers = prose_elements & {
        block.scope.furniture for block in blocks if block.scope.block == "h1"
    }
    return [
        (
            block._replace(scope=block.scope._replace(furniture=0))
            if block.scope.furniture in wrappers
            else block
        )
        for block in blocks
    ]


def _select_article_blocks(blocks: list[Block]) -> list[Block]:
    """Return the non-boilerplate blocks with the strongest main-content markup plus their title, or an empty list.

    A marked region covering only a small part of the page is treated as a teaser, unless it is an `article` that
    does not rely on an outside title.
    """

    def count_non_link_chars(subset: list[Block]) -> int:
        return sum(len(block.text) - block.link_chars for block in subset)

    candidates = [block for block in blocks if not block.scope.furniture]
    for level in range(IN_ARTICLE, 0, -1):
        marked = [block for block in candidates if block.scope.content >= level]
        titles = [block for block in candidates if block.scope.block == "h1"]
        outside_title = (
            [] if any(block.scope.content >= level for block in titles) else titles[-1:]
        )
        if marked and (
            4 * count_non_link_chars(marked) >= count_non_link_chars(candidates)
            or level == IN_ARTICLE
            and not outside_title
        ):
            return [
                block
                for block in candidates
                if block.scope.content >= level or block in outside_title
            ]
    return []


def _classify_block(block: Block, rules: BlockRules, in_article: bool) -> str:
    length = len(block.text)
    link_density = block.link_chars / (length - block.text.count(" "))
    if block.scope.furniture:
        return _BAD
    if link_density > (
        rules.max_link_density_in_article if in_article else rules.max_link_density
    ):
        return _SHORT if in_article and block.scope.block == "h1" else _BAD
    if length < rules.short_length:
        return _SHORT

    words = re.findall(r"\w+", block.text.lower())
    stop_density = sum(word in rules.stop_words for word in words) / max(len(words), 1)
    if stop_density >= rules.high_stop_density and length >= rules.long_length:
        return _GOOD
    # A paragraph without stop words may be in a language the stop word list does not cover.
    return (
        _LIKELY
        if stop_density >= rules.low_stop_density
        or in_article
        or block.scope.block == "p"
        else _BAD
    )


def _neighbour_scores(
    labelled_blocks: list[tuple[Block, str]], in_article: bool
) -> list[int]:
    """Score each block by the nearest preceding good or bad block. A total of 2 across both directions keeps it.

    A bad neighbour scores 0 and a good one 1. A good neighbour scores 2 if the block is labelled likely or is in
    the same parent element or article. The boundaries of a marked article count as good neighbours.
    """
    scores = []
    prev_is_good = in_article
    prev_parent = None
    for block, label in labelled_blocks:
        is_related = (
            in_article or label == _LIKELY or block.scope.parent == prev_parent != 0
        )
        scores.append(prev_is_good * (1 + is_related))
        if label in (_GOOD, _BAD):
            prev_is_good = label == _GOOD
        if label != _SHORT:
            prev_parent = block.scope.parent
    return scores
