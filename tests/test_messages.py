"""Tests for payloads in both wire formats. The malformed payloads are synthetic."""

import json
from collections import Counter
import random

from pyspark.sql import functions as F

from tests.support import (
    NOON,
    PURCHASE,
    export,
    create_df,
    make_payload,
    collect_sorted_rows,
    topic,
)
from tillstream.operators import messages
from tillstream.schema import FIELDS, HEADER_NAMES
from tillstream.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)

_EDGE_CASE_FRAGMENTS = [
    "'",
    '"',
    "\\",
    "None",
    "x41",
    "U0001F600",
    ":",
    ",",
    "{",
    "}",
    "[",
    " ",
    "\n",
    "\x00",
    "\xa0",
    "é",
    "🛒",
]
_EDGE_CASE_FRAGMENTS += ["\U000e0001", "'Amount': 1.50", "N"]


def make_edge_case_rows(count: int) -> list[dict]:
    rng = random.Random(2)

    def generate_value():
        return (
            None
            if rng.random() < 0.05
            else "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=rng.randint(0, 4)))
        )

    return [
        {field: generate_value() for field in rng.sample(FIELDS, 3)}
        for _ in range(count)
    ]


def read(spark, payloads: list, *columns: str, reader=messages.parse) -> list[tuple]:
    encoded = [
        (NOON, payload.encode() if isinstance(payload, str) else payload)
        for payload in payloads
    ]
    return [
        row[1:]
        for row in collect_sorted_rows(
            reader(topic(spark, encoded)), "offset_no", *columns
        )
    ]


def test_parses_valid_payloads(spark):
    expected = {
        "{}": None,
        " \n{'Amount': 'O\\'Neil'}\r\n": "O'Neil",
        """{'Amount': "it's"}""": "it's",
        '{"Amount": "a", "Amount": "b"}': "b",
        '{"Amount": "a", "Amount": null}': None,
        '{"amount": "a", "closed": 1, "flaw": [{}]}': None,
        '{"Amount": ""}': "",
        '{"\\u0041mount": "\\ud83d\\uded2\\n"}': "🛒\n",
        '{"Amount": 12}': "12",
        '{"Year": 2.50, "Amount": 12.50}': "12.50",
        '{"Amount":1E2}': "1E2",
        '{"Amount": -0}': "-0",
        '{"Amount": 123456789012345678901234567890}': "123456789012345678901234567890",
        '{"\\u0041mount": 12.50}': "12.50",
        '{"Amount": [1.50, 1E2, {"a": "]"}], "Zip": {}}': '[1.50, 1E2, {"a": "]"}]',
        '{"Amount": true}': "true",
        '{"Amount": [1,"a"]}': '[1,"a"]',
        """{"Amount": "'Year': 1.50", "Zip": 1.0}""": "'Year': 1.50",
    }
    assert read(spark, list(expected), "readable", "amount") == [
        (True, value) for value in expected.values()
    ]


def test_standard_format_payloads_follow_same_validation_rules(spark):
    standard_payload = make_payload().decode()
    expected_cities = {
        standard_payload: "Huế",
        standard_payload.replace("Huế", '$1 "a"'): '$1 "a"',
        standard_payload.replace("Huế", r"a\nb"): "a\nb",
        f"{standard_payload}\n": "Huế",
    }
    expected_cities |= dict.fromkeys(
        [
            f"{standard_payload} junk",
            standard_payload.replace("Huế", "a\nb"),
            standard_payload.replace("Huế", "a'b"),
            "a\n" * 14,
        ]
    )
    assert read(spark, list(expected_cities), "readable", "merchant_city") == [
        (bool(city), city) for city in expected_cities.values()
    ]


def test_malformed_payload_yields_null_for_all_fields(spark):
    valid = "{'User': '7'}"
    malformed = [
        None,
        "",
        " ",
        "null",
        "7",
        "'text'",
        f"[{valid}]",
        valid[:-1],
        f"{valid} junk",
        f"{valid}}}",
        f"{valid}]",
    ]
    malformed += [
        valid * 2,
        f"{valid},{valid}",
        f"{valid},null",
        b"{'User': '\xff'}",
        "{'User': 'a\nb'}",
        "{User: '7'}",
    ]
    malformed += [
        f"{{'User': '7', {fragment}}}"
        for fragment in ("'Zip': None", "'Zip': NaN", "'Zip': 01", "'Zip': 01.5", "")
    ]
    malformed += [
        r"{'User': '7', 'Zip': '\xa0'}",
        r"{'User': '7', 'Other': '\xa0'}",
        r"{'User': '7', 'Zip': '\x, 'a': 'b'}",
    ]
    malformed += [
        f"{valid}]}} junk",
        f"{valid}], 'other': [{{}}",
        f"{valid}, {{'User': ''}}]}}",
    ]
    assert read(spark, malformed, "readable", *FIELDS) == [(False, *[None] * 15)] * len(
        malformed
    )


def test_large_payload_is_not_truncated(spark):
    name = 'it\'s "long" \\ ' * 100_000
    payload = make_payload(merchant_name=name)[:-1] + b", 'Zip': 1.50, 'MCC': None}"
    assert read(spark, [payload], "merchant_name", "zip", reader=messages.recover) == [
        (name, "1.50")
    ]


def test_encode_produces_strict_json_that_round_trips(spark):
    txns_df = export(spark, make_edge_case_rows(500))
    encoded_df = messages.encode(txns_df)
    assert collect_sorted_rows(
        messages.parse(encoded_df), *txns_df.columns
    ) == collect_sorted_rows(txns_df)
    decoded = [
        (record_id, *json.loads(payload).items())
        for record_id, payload in collect_sorted_rows(encoded_df)
    ]
    assert decoded == [
        (record_id, *zip(HEADER_NAMES.values(), values))
        for record_id, *values in collect_sorted_rows(txns_df)
    ]


def test_recovers_python_dict_repr_payloads(spark):
    edge_cases = make_edge_case_rows(1500)
    payloads = [make_payload(**overrides) for overrides in edge_cases]
    payloads[::3] = [
        payload[:-1] + b", None: ['', 'None]']}" for payload in payloads[::3]
    ]
    expected = [(True, *(PURCHASE | overrides).values()) for overrides in edge_cases]
    assert (
        read(spark, payloads, "recovered", *FIELDS, reader=messages.recover) == expected
    )


def test_other_malformed_payloads_are_not_recovered(spark):
    unrecoverable = [
        None,
        "",
        "None",
        "{'User': None",
        "{None: 'a'}",
        "{'User': Nonesuch}",
        b"{'User': None, '\xff': ''}",
    ]
    unrecoverable += [r"{'User': '\U00110000'}", r"{'User': '\x4'}", "{'User': '\\"]
    assert read(
        spark, unrecoverable, "recovered", "user_id", reader=messages.recover
    ) == [(False, None)] * len(unrecoverable)


def test_folder_topic_assigns_unique_increasing_offsets_and_is_idempotent_per_label(
    spark, folder
):
    messages_df = (
        messages.encode(export(spark, [{}] * 10))
        .withColumn("arrived_at", F.localtimestamp())
        .repartition(2)
    )
    folder_topic = FolderTopic(folder)
    for label in ("a/1", "b", "a/1"):
        folder_topic.publish(label, messages_df)
    assert (
        len(set(collect_sorted_rows(folder_topic.read(), "partition_no", "offset_no")))
        == folder_topic.read().count()
        == 20
    )
    first_batch, second_batch = (
        collect_sorted_rows(folder_topic.read_batch(label), "partition_no", "offset_no")
        for label in ("a/1", "b")
    )
    partition_sizes = Counter(partition for partition, _ in first_batch)
    assert second_batch == [
        (partition, offset + partition_sizes[partition])
        for partition, offset in first_batch
    ]


def test_parses_topic_uris_and_maps_kafka_columns(spark, tmp_path):
    assert open_topic(spark, "kafka://one:9092,two:9092/cards") == KafkaTopic(
        spark, "one:9092,two:9092", "cards"
    )
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)
    kafka_df = create_df(
        spark,
        [(None, b"{}", 3, 41, NOON)],
        "key binary, value binary, partition int, offset bigint, at timestamp_ntz",
    )
    messages_df = from_kafka_records(
        kafka_df.withColumn("timestamp", F.col("at").cast("timestamp"))
    )
    assert messages_df.dtypes == topic(spark, []).dtypes
    assert collect_sorted_rows(messages_df) == [(3, 41, NOON, b"{}")]
