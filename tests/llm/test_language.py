"""Tests for language identification: held-out accuracy and numerical correctness of the network."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_DOCS, random_words, table
from tests.support import create_df, collect_sorted_rows
from tillstream.llm.language import ByteNetwork, identify_language, train_network
from tillstream.llm.queries import language_id
from tillstream.sources.inputs import read_table

# Synthetic languages. The first two share an alphabet and differ only in character order.
SYLLABLES = {"ab": "abc cd da", "ba": "cba dc ad", "ru": "жи ло пу"}
LABELLED_SCHEMA = "text string, lang string"


def make_language_text(language: str, seed: int, num_words: int) -> str:
    return " ".join(random_words(seed, num_words, SYLLABLES[language]))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (make_language_text(lang, n, 40), lang)
        for lang, num_docs in zip(SYLLABLES, (300, 20, 3))
        for n in range(num_docs)
    ]
    return create_df(
        spark, [*rows, (None, "ab"), ("123", "xx"), ("abc", None)], LABELLED_SCHEMA
    )


@pytest.fixture(scope="module")
def network(labelled):
    return train_network(labelled, sample_rows=60, steps=200)


def test_held_out_accuracy_per_language(spark, sample_dir):
    predictions_df = language_id(spark, str(sample_dir)).join(
        read_table(spark, str(sample_dir), "documents"), "doc_id"
    )
    accuracy_df = (
        predictions_df.filter("held_out")
        .groupBy("lang")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    )
    assert min(accuracy for _, accuracy in accuracy_df.collect()) >= 0.98


def test_learns_rare_languages_and_classifies_on_full_text(spark, network):
    texts = [make_language_text(lang, 999, 8) for lang in SYLLABLES] + [
        f"{make_language_text('ab', 1, 500)} {make_language_text('ru', 1, 80_000)}"
    ]
    actual = collect_sorted_rows(
        identify_language(table(spark, list(enumerate(texts))), network),
        "doc_id",
        "lang_pred",
    )
    assert actual == list(enumerate([*SYLLABLES, "ru"]))


def test_text_without_letters_is_undetermined(spark, network):
    for row in identify_language(
        table(spark, [*EDGE_CASE_DOCS, (1, "12 + 3")]), network
    ).collect():
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in SYLLABLES and 0 < row.score <= 1)
            if has_letters
            else row[2:] == ("und", 0)
        )


def test_training_is_independent_of_partitioning(labelled, network):
    retrained_network = train_network(
        labelled.repartition(5), sample_rows=60, steps=200
    )
    assert all(map(np.array_equal, retrained_network.weights, network.weights))


def test_predicts_undetermined_without_training_labels(spark):
    untrained_network = train_network(
        create_df(spark, [("abc", None)], LABELLED_SCHEMA)
    )
    assert collect_sorted_rows(
        identify_language(table(spark, [(1, "abc")]), untrained_network)
    ) == [(1, "abc", "und", 0)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = [rng.normal(0, 0.3, shape) for shape in [(256, 8), (32, 6), 6, (6, 2), 2]]
    windows = rng.integers(256, size=(5, 128))
    labels = np.array([0, 1, 1, 0, 1])

    def compute_loss(layer: int, delta: np.ndarray) -> float:
        perturbed = ByteNetwork(
            ["a", "b"],
            *(
                weight + delta if n == layer else weight
                for n, weight in enumerate(weights)
            ),
        )
        return -np.log(
            perturbed.classify(perturbed.responses(windows).max(axis=0))[1][
                range(5), labels
            ]
        ).mean()

    for layer, gradient in enumerate(
        ByteNetwork(["a", "b"], *weights).gradients(windows, labels)
    ):
        delta = rng.normal(0, 1e-7, gradient.shape)
        assert compute_loss(layer, delta) - compute_loss(
            layer, -delta
        ) == pytest.approx(2 * (gradient * delta).sum(), rel=1e-4)
