"""Tests for byte-pair encoding and decoding, using the `tokenizers` library as the reference."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCS, table
from tests.support import create_df, collect_sorted_rows
from tillstream.llm.bpe import Vocabulary, decode, encode, round_trip

EDGE_CASE_TEXTS = [
    "It's they'RE we'll 'sup don't ''s",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ İstanbul STRAẞE é ́x Å ǅ ſ 'ſ",
    "1234 ½² a1b\x1cc\x85d​e　f­g",
    *(unit * count for unit in ("a", "!", "ha", "é") for count in range(1, 20)),
]


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


def test_token_ids_and_decoded_text_match_reference(spark, vocabulary, library):
    docs_df = table(spark, [*enumerate(EDGE_CASE_TEXTS), *EDGE_CASE_DOCS])
    decoded_rows = decode(encode(docs_df, vocabulary), vocabulary).collect()
    round_trip_rows = round_trip(docs_df, vocabulary).collect()
    assert len(decoded_rows) == len(EDGE_CASE_TEXTS + EDGE_CASE_DOCS)
    for row, round_trip_row in zip(decoded_rows, round_trip_rows, strict=True):
        expected_ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (
            row.token_ids
            == np.frombuffer(round_trip_row.token_bytes, "<u4").tolist()
            == expected_ids
        )
        assert (
            row.decoded
            == round_trip_row.decoded
            == library.decode(expected_ids, skip_special_tokens=False)
        )
        assert round_trip_row.n_tokens == len(expected_ids)


def test_encoding_matches_reference_on_random_input(vocabulary, library):
    rng = random.Random(8)
    alphabets = [
        [*map(chr, range(0x250)), *" " * 60],
        [*map(chr, range(0xD800)), *map(chr, range(0x10000, 0x20000))],
        [token.replace("</w>", " ") for token in sorted(library.get_vocab())],
    ]
    texts = [
        "".join(rng.choices(alphabet, k=60))
        for alphabet in alphabets
        for _ in range(400)
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    tokens_df = create_df(
        spark, [(0, None), (1, [0, None, -1, 10**6, 1])], "n int, token_ids array<int>"
    )
    assert collect_sorted_rows(decode(tokens_df, vocabulary), "n", "decoded") == [
        (0, ""),
        (1, '! "'),
    ]


def test_rejects_unsupported_tokenizer_type(path):
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(path.with_name("byte_bpe_50k.json"))
