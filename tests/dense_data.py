"""Random tables with low-cardinality cards, amounts and timestamps, so ties and boundary values are common.

All data is synthetic, including the malformed text.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import PURCHASE, date_time_fields, make_payload
from tillstream.schema import STORE_COLUMNS

# Day and minute offsets that fall on or next to the queries' window boundaries.
_DAY_OFFSETS = [0, 0, 0, 1, 7, 8, 28, 29, 30, 31, 59, 90, 91, 120, 365]
_MINUTE_OFFSETS = [-31, -30, -1, 0, 0, 2, 4, 5, 10, 11, 30, 60, 61, 360]


def write_dense_tables(output_dir: Path, seed: int = 0) -> Path:
    choice = random.Random(seed).choice

    def random_timestamp(origin: datetime = datetime(2023, 12, 23)) -> datetime:
        return origin + timedelta(
            days=choice(_DAY_OFFSETS), minutes=choice(_MINUTE_OFFSETS)
        )

    def jittered_timestamp() -> datetime:
        return random_timestamp() + timedelta(microseconds=choice([0, 0, 0, 1]))

    def make_transaction(event_time: datetime) -> dict:
        fields = {
            "user_id": choice(
                ["1", "1", "1", "2", "11", str(choice(range(3, 60))), "", None]
            ),
            "card": choice(["1", "1", "1", "11"]),
            "amount": choice(
                [
                    "$5.00",
                    "$5.00",
                    "5",
                    "$-5",
                    "$7.25",
                    "$0",
                    "n/a",
                    f"${choice([1] * 20 + [900])}.005",
                ]
            ),
            "use_chip": choice(["Chip Transaction"] * 4 + ["Online Transaction", ""]),
            "merchant_name": choice(
                ["Shop", "Shop", "shop", "Ｚ", "🛒", f"Stall {choice(range(40))}", ""]
            ),
            "merchant_city": choice(["Huế", " HUẾ\xa0", "Hue", ""]),
            "merchant_state": choice(["XA", "xa", "XB", ""]),
            "mcc": choice(["1", "2", ""]),
            "errors": choice(
                [""] * (1 if event_time.day == 31 else 20)
                + ["Bad PIN", " ", "Glitch, Bad PIN"]
            ),
            "is_fraud": choice(["No"] * 12 + ["Yes", "no"]),
        }
        return (
            PURCHASE
            | date_time_fields(event_time)
            | fields
            | choice([{}] * 30 + [{"month": "13"}, {"year": ""}, {"time": "24:00"}])
        )

    def make_payment_batch() -> list[dict]:
        rows = [
            choice(payments[: choice([1, 2, len(payments)])])
            for _ in range(choice([1, 1, 2, 4]))
        ]
        stored_at = jittered_timestamp()
        return [
            {"stored_at": stored_at} | {name: row[name] for name in STORE_COLUMNS}
            for row in rows
        ]

    payments = [
        make_transaction(random_timestamp())
        | {"amount_vnd": choice(["100", "100", "-100", "0.005", "nan"])}
        for _ in range(300)
    ]
    tables = {
        "card_txns": [
            {"record_id": n * 7919 % 2000}
            | make_transaction(random_timestamp(datetime(2022, 12, 31)))
            for n in range(2000)
        ],
        "txn_files": [
            {
                "file_id": 0,
                "file_name": "",
                "received_at": jittered_timestamp(),
                "content": "",
            }
        ],
        "topic_messages": [
            {
                "partition_no": n % 3,
                "offset_no": n // 3 * 200 + choice([0, 199]),
                "arrived_at": jittered_timestamp(),
            }
            | {
                "payload": make_payload(
                    **choice(
                        [make_transaction(random_timestamp())] * 4
                        + [{}, {"errors": "Glitch"}]
                    )
                )
            }
            for n in range(1500)
        ],
        "consumer_commits": [
            {"group_id": choice(["a", "b", ""]), "partition_no": choice([0, 1, 9])}
            | {
                "next_offset": choice([None, 0, 50_000, 99_800, 10**6]),
                "committed_at": jittered_timestamp(),
            }
            for _ in range(300)
        ],
        "rate_pages": [
            {
                "fetch_id": n,
                "fetched_at": jittered_timestamp(),
                "http_status": choice([200, 200, 500]),
            }
            | {
                "html": f'<span class="text-success">{choice([100, 100, 100, 105, 106, 95, 0, -100])}</span>'
            }
            for n in range(200)
        ],
        "usd_vnd_rates": [
            {
                "valid_from": random_timestamp(datetime(choice([2022, 2023]), 12, 23)),
                "rate": choice([None, Decimal(3), Decimal("0.001")]),
            }
            for _ in range(200)
        ],
        "stored_payments": [row for _ in range(250) for row in make_payment_batch()],
    }
    type_overrides = {"http_status": pa.int32(), "rate": pa.decimal128(12, 4)}
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows)
        schema = pa.schema(
            field.with_type(type_overrides.get(field.name, field.type))
            for field in table.schema
        )
        pq.write_table(table.cast(schema), output_dir / f"{name}.parquet")
    return output_dir
