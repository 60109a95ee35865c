"""Test CSV reading and writing against Python's `csv` reader. The malformed files are synthetic."""

import csv
import io
import json
import random

import pytest

from tests.support import NOON, PURCHASE, create_df, collect_sorted_rows
from tillstream.operators import deliveries, messages
from tillstream.schema import FIELDS, HEADER_NAMES, STORE_COLUMNS, string_schema
from tillstream.sources.formats import read_csv
from tillstream.sources.tables import PaymentStore

HEADER = ",".join(HEADER_NAMES.values())


def delivered(spark, contents: list[str | None]):
    rows = [(file_id, NOON, content) for file_id, content in enumerate(contents)]
    return create_df(
        spark, rows, "file_id bigint, received_at timestamp_ntz, content string"
    )


def parse_with_python_csv(content: str) -> list[tuple]:
    header, *body = [
        record for record in csv.reader(io.StringIO(content, newline="")) if record
    ] or [[]]
    record_dicts = (dict(zip(header, record + [None] * len(header))) for record in body)
    return [tuple(map(record.get, HEADER_NAMES.values())) for record in record_dicts]


def test_parsing_matches_python_csv_on_random_files(spark):
    rng = random.Random(3)
    headers = [
        "User,Card,Zip\n",
        '\r\n"Zip",Other,User,Zip\r\n',
        "Card\n",
        "user, Card,,\n",
        "",
    ]
    tokens = [
        "a",
        "é",
        " ",
        ",",
        ",",
        '"',
        '"',
        '""',
        "\\",
        "\n",
        "\r\n",
        "#",
        "\x85",
        "User",
    ]
    contents = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randint(0, 25)))
        for _ in range(1500)
    ]
    expected_df = create_df(
        spark,
        [
            (file_id, *record)
            for file_id, content in enumerate(contents)
            for record in parse_with_python_csv(content)
        ],
        f"file_id bigint, {string_schema(FIELDS)}",
    )
    files_df = delivered(spark, [*contents, None])
    assert collect_sorted_rows(
        deliveries.parse_records(files_df), "file_id", *FIELDS
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(
        messages.parse(deliveries.to_messages(files_df)), *FIELDS
    ) == collect_sorted_rows(expected_df, *FIELDS)


def test_bare_carriage_return_is_not_a_line_terminator(spark):
    records_df = deliveries.parse_records(
        delivered(spark, ['User,Card\na\rb,c\r\r\n"d",\r'])
    )
    assert collect_sorted_rows(records_df, "user_id", "card") == [
        ("a\rb", "c\r"),
        ("d", "\r"),
    ]


def test_parses_large_file_with_large_field(spark):
    content = "User,Card\n" + "1,2\n" * 100_000 + '"' + 'x"",\n' * 100_000
    length_counts_df = (
        deliveries.parse_records(delivered(spark, [content]))
        .selectExpr("length(user_id) AS n")
        .groupBy("n")
        .count()
    )
    assert collect_sorted_rows(length_counts_df) == [(1, 100_000), (400_000, 1)]


def test_payload_keys_come_from_file_header(spark):
    [(payload,)] = collect_sorted_rows(
        deliveries.to_messages(delivered(spark, ["Terminal,User,Card\nT1,"])), "payload"
    )
    assert json.loads(payload) == {"Terminal": "T1", "User": "", "Card": None}


def test_audit_files(spark):
    contents = [
        None,
        f"{HEADER}\n",
        f'{HEADER},User,Extra,\n"a\nb"\n\n{"," * 17}\n{"," * 18}',
        "Is Fraud?,Errors?,Amount,Use Chip",
    ]
    missing_columns = "User,Card,Year,Month,Day,Time,Merchant Name,Merchant City,Merchant State,Zip,MCC"
    assert collect_sorted_rows(deliveries.audit_files(delivered(spark, contents))) == [
        (0, 0, 0, 0, HEADER, "", False, False),
        (1, 0, 0, 0, "", "", False, True),
        (2, 3, 1, 1, "", "Extra,", False, True),
        (3, 0, 0, 0, missing_columns, "", True, True),
    ]


def test_store_round_trips_arbitrary_text_with_spark_and_python_readers(
    spark, folder, tmp_path
):
    rng = random.Random(4)
    tokens = [
        "a",
        " ",
        "\t",
        ",",
        '"',
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "#",
        "\x00",
        "\xa0",
        "\N{BYTE ORDER MARK}",
        "🛒",
        "null",
    ]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in STORE_COLUMNS)
        for _ in range(3000)
    ]
    header = (
        "Card",
        "Year",
        "Month",
        "Day",
        "Time",
        "Merchant Name",
        "Merchant City",
        "Amount_VND",
    )
    rows += [header, ("",) * 8, ("x" * 100_000,) * 8]
    store = PaymentStore(folder)
    store.append(
        "all", create_df(spark, [*rows, (None,) * 8], string_schema(STORE_COLUMNS))
    )
    expected = sorted([*rows, ("",) * 8])
    assert collect_sorted_rows(store.read()) == expected
    assert collect_sorted_rows(store.read(), "time") == sorted(
        (row[4],) for row in expected
    )
    assert store.read().count() == len(expected)

    actual = []
    for path in tmp_path.glob("batch=all/*.csv"):
        file_header, *records = map(
            tuple, csv.reader(io.StringIO(path.read_bytes().decode(), newline=""))
        )
        assert file_header == header
        actual += records
    assert sorted(actual) == expected


def test_read_csv_maps_columns_by_name_and_preserves_empty_strings(spark, tmp_path):
    record = PURCHASE | {"merchant_name": ' say "hi",\nC:\\ '}
    with (tmp_path / "export.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [
                ["Till", *reversed(HEADER_NAMES.values())],
                ["9", *reversed(record.values())],
            ]
        )
    assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == [
        tuple(record.values())
    ]


def test_read_csv_rejects_export_with_missing_column(spark, tmp_path):
    (tmp_path / "export.csv").write_text(HEADER.replace(",Errors?", "") + "\n")
    with pytest.raises(ValueError, match="Errors"):
        read_csv(spark, str(tmp_path))
