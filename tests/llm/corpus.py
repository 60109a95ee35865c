"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

Docs = list[tuple[int | None, str | None]]


def random_words(
    seed: int, num_words: int, syllables: str = "ka lo mi ten ra su vel on di pa nu shé"
) -> list[str]:
    """Generate random words with no long repeated sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def text(seed: int, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


def replace_words(words: list[str], positions, suffix: object = "") -> str:
    return " ".join(
        f"other{pos}x{suffix}" if pos in positions else word
        for pos, word in enumerate(words)
    )


def table(spark: SparkSession, docs: Docs) -> DataFrame:
    return create_df(spark, docs, "doc_id bigint, text string").coalesce(3)


# Nulls, blank and very long texts, a duplicate row, one ID with two texts, and duplicate texts with extreme IDs.
EDGE_CASE_DOCS: Docs = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "x" * 30_000),
    (904, text(904, 70_000)),
    (905, text(905, 80)),
    (905, text(905, 80)),
    (906, text(906, 80)),
    (906, text(905, 80)),
    (None, text(906, 80)),
    (None, None),
    (-(2**63), text(907, 80)),
    (2**62, text(907, 80)),
    (908, "naïve café \x00 \U0001f600 日本語"),
]
