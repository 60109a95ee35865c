"""Test number and date parsing and the payment filter against plain Python. Malformed inputs are synthetic."""

import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import export, create_df, collect_sorted_rows
from tillstream.functions.dates import epoch_micros, minutes_between
from tillstream.functions.text import normalise_city_name
from tillstream.operators import payments


def collect_parsed_column(spark, overrides: list[dict], column: str) -> list:
    return [
        value
        for _, value in collect_sorted_rows(
            payments.calendar_keys(export(spark, overrides)), "record_id", column
        )
    ]


def dollars(text: str) -> Decimal | None:
    numeric_text = text.replace("$", "").strip(" \t\r\n")
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", numeric_text
    ):
        return None
    if Decimal(numeric_text).copy_abs() >= Decimal("9999999999.995"):
        return None
    return Decimal(numeric_text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_amount_parsing_matches_python_decimal(spark):
    rng = random.Random(1)
    tokens = [
        "$",
        "-",
        "+",
        ".",
        ".",
        "e",
        "E",
        "0",
        "5",
        "5",
        "49",
        "995",
        "99999",
        " ",
        "\t",
        "\n",
        "\x0b",
        ",",
        "f",
        "٣",
    ]
    raw_amounts = [
        "".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(5000)
    ]
    raw_amounts += [
        "$9999999999.994",
        "$9999999999.995",
        "-0.005",
        "0e99",
        "1e-999999999",
        "1e2147483647",
        "NaN",
        "0x10",
    ]
    raw_amounts += ["0" * 60 + "7", "0." + "0" * 60 + "1e62", "1." + "9" * 80]
    assert collect_parsed_column(
        spark, [{"amount": text} for text in raw_amounts], "amount_usd"
    ) == list(map(dollars, raw_amounts))


def test_integer_parsing(spark):
    expected = {
        "07": 7,
        " 7\r\n": 7,
        "+7": 7,
        "-7": -7,
        "2147483647": 2**31 - 1,
        "0" * 20 + "13": 13,
    }
    expected |= dict.fromkeys(
        [
            "7.0",
            "7.",
            "7e0",
            "",
            " ",
            "+",
            "2147483648",
            "7\x0c",
            "\x007",
            "٧",
            "1 2",
            None,
        ]
    )
    assert collect_parsed_column(
        spark, [{"month": text} for text in expected], "month"
    ) == list(expected.values())


def test_date_parsing_rejects_invalid_and_out_of_range_dates(spark):
    expected = {
        ("2024", "2", "29"): date(2024, 2, 29),
        (" +01900", "01", "1 "): date(1900, 1, 1),
        ("2099", "12", "31"): date(2099, 12, 31),
        ("2023", "2", "29"): None,
        ("1900", "2", "29"): None,
        ("1899", "12", "31"): None,
        ("2100", "1", "1"): None,
        ("-2023", "1", "1"): None,
        ("23", "1", "1"): None,
        ("2023", "13", "1"): None,
        ("2023", "1", "0"): None,
        ("2023", None, "1"): None,
    }
    overrides = [dict(zip(["year", "month", "day"], fields)) for fields in expected]
    assert collect_parsed_column(spark, overrides, "txn_date") == list(
        expected.values()
    )


def test_time_parsing_is_strict_and_ignores_daylight_saving(spark):
    expected = {
        "2:30": datetime(2024, 3, 10, 2, 30),
        "00:00": datetime(2024, 3, 10),
        "23:59": datetime(2024, 3, 10, 23, 59),
    }
    expected |= dict.fromkeys(
        ["24:00", "06:21:00", "6:1", " 6:21", "06:21\n", "006:21", "6:60", "", None]
    )
    overrides = [{"month": "3", "day": "10", "time": text} for text in expected]
    assert collect_parsed_column(spark, overrides, "txn_ts") == list(expected.values())


def test_time_arithmetic_ignores_daylight_saving(spark):
    timestamps = (
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2024, 3, 10, 1, 30),
        datetime(2024, 3, 10, 2, 30),
    )
    df = create_df(
        spark,
        [timestamps],
        "old timestamp_ntz, early timestamp_ntz, late timestamp_ntz",
    )
    assert tuple(
        df.select(epoch_micros("old"), minutes_between("early", "late")).first()
    ) == (-1, 60)


STATUS_CASES = [
    ({}, "accepted"),
    ({"use_chip": ""}, "accepted"),
    ({"use_chip": "online transaction"}, "accepted"),
    ({"amount": "134.09"}, "accepted"),
    ({"amount": "$0.005"}, "accepted"),
    ({"month": "2", "day": "30", "time": "25:00", "card": None}, "accepted"),
    ({"errors": None, "is_fraud": "Yes"}, "malformed"),
    ({"amount": None}, "malformed"),
    ({"use_chip": None}, "malformed"),
    ({"is_fraud": None}, "malformed"),
    ({"is_fraud": "Yes", "errors": "Bad PIN"}, "fraud"),
    ({"is_fraud": "no"}, "fraud"),
    ({"is_fraud": ""}, "fraud"),
    ({"errors": " ", "use_chip": "Online Transaction"}, "error"),
    ({"use_chip": "Online Transaction", "amount": "n/a"}, "online"),
    ({"amount": "$1,234.50"}, "bad_amount"),
    ({"amount": "$NaN"}, "bad_amount"),
    ({"amount": "$0.004"}, "non_positive"),
    ({"amount": "$-77.00"}, "non_positive"),
]


def test_status_reports_first_rejection_reason_and_matches_filter(spark):
    txns_df = export(spark, [overrides for overrides, _ in STATUS_CASES])
    expected = [
        (record_id, status) for record_id, (_, status) in enumerate(STATUS_CASES)
    ]
    assert (
        collect_sorted_rows(payments.classify(txns_df), "record_id", "status")
        == expected
    )
    assert collect_sorted_rows(payments.accepted(txns_df), "record_id") == [
        (record_id,) for record_id, status in expected if status == "accepted"
    ]


@pytest.mark.parametrize(
    ("amount", "rate", "vnd"),
    [
        ("$134.09", "24500", "3285205.00"),
        ("$1.01", "24500.5", "24745.51"),
        ("9999999999.99", "99999999.9999", "999999999998000000.00"),
    ],
)
def test_currency_conversion_is_exact_and_preserves_duplicates(
    spark, amount, rate, vnd
):
    result_df = payments.process(export(spark, [{"amount": amount}] * 2), Decimal(rate))
    assert (
        collect_sorted_rows(result_df)
        == [("1", "2024", "1", "5", "06:21", "Corner Shop", "Huế", Decimal(vnd))] * 2
    )


def test_float_conversion_loses_precision_and_accepts_invalid_amounts(spark):
    amounts = [
        "$1234.56",
        "$nan",
        "+INF",
        "12F",
        "0.004",
        "1e38",
        "-NaN",
        "-Infinity",
        "0x1p3",
        "1e-60",
        "1,0",
    ]
    result_df = payments.float_drift(
        export(spark, [{"amount": amount} for amount in amounts])
    )
    assert collect_sorted_rows(result_df) == [
        (0, 30_246_722.0, Decimal(30_246_720), 2.0),
        (1, None, None, None),
        (2, None, None, None),
        (3, 294_000.0, None, None),
        (4, pytest.approx(98.0), None, None),
        (5, None, None, None),
    ]


def test_city_name_normalisation_ignores_case_padding_and_unicode_form_but_keeps_accents(
    spark,
):
    expected = {
        " huế\xa0": "HUẾ",
        "Huế": "HUẾ",
        "Hue": "HUE",
        "straße": "STRASSE",
        "\xa0 \t": None,
        None: None,
    }
    cities_df = create_df(
        spark, list(enumerate(expected)), "n int, city string"
    ).withColumn("city", normalise_city_name(F.col("city")))
    assert collect_sorted_rows(cities_df) == list(enumerate(expected.values()))
