"""A small synthetic shop dataset dense in edge cases. The corrupted text is synthetic too.

One customer accounts for a third of the rows, one row has hundreds of duplicates, some baskets
contain most of the catalog, and timestamps and amounts fall on the jobs' boundary values.
"""

import datetime
import json
import math
import random
from pathlib import Path

from tests.builders import at, transaction, write_shop

CUSTOMERS = ["", "c1", "C1 ", "Ünï", *(f"C{n}" for n in range(40))]
PRODUCTS = ["", "p1", "Ａ", "\U0001f381", *(f"P{n}" for n in range(70))]
CATEGORIES = ["Toys", "Toys", "Toys", "toys", "Caf\u00e9", "Cafe\u0301", "", None]
COUNTRIES = ["Peru", "Peru", "Peru ", "Chile", " ", None]
STATUSES = [
    *["completed"] * 12,
    *["failed"] * 5,
    *["pending"] * 3,
    "Completed",
    "",
    None,
]
AMOUNTS = [
    0.01,
    10.0,
    10.0,
    49.99,
    50.0,
    100.0,
    100.01,
    199.99,
    200.0,
    500.0,
    1000.0,
    99999.99,
]
EMAILS = [
    "zo\u00eb@a.example",
    " ZOE\u0308@a.example",
    "zoe@a.example",
    "-",
    "-",
    "-",
    " ",
    None,
]
EDGE_CASE_NUMBERS = [0.0, -0.0, -5.0, math.nan, None]
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "02/17/2024",
    "2024-02-30",
    "2024-01-01T24:00:00",
    "10:30:00",
]
MALFORMED_JSON = [
    "",
    "  ",
    "{}",
    "null",
    "7",
    "ping",
    '{"status": "completed"',
    "{'status': 'completed'}",
]
MISTYPED_VALUES = {
    "quantity": ["2", 2.0, 2**31, True, [1]],
    "unit_price": ["9.5", "NaN", {"amount": 1}],
    "total_amount": ["10.0", "Infinity", "", False],
    "is_flash_sale": ["yes", 1],
}


def write_edge_case_shop(directory: Path) -> str:
    rng = random.Random(7)
    return write_shop(
        directory,
        raw_transactions=_random_transaction_history(rng),
        txn_json_lines=_random_json_lines(rng),
        txn_messages=_random_topic_records(rng),
        shop_products=[
            {
                "product_id": product_id,
                "product_name": rng.choice([None, f'"{product_id}", boxed']),
                "category": rng.choice(CATEGORIES),
                "price": rng.choice(
                    [1.005, 0.125, 19.99, 250.0, math.nan, math.inf, None]
                ),
                "brand": rng.choice(["Acme", "acme", "Bolt", None]),
            }
            for product_id in [*PRODUCTS[:-10], "unsold"]
        ],
        shop_customers=[
            {
                "customer_id": customer_id,
                "name": rng.choice([None, "Pat Doe"]),
                "email": EMAILS[i % len(EMAILS)] if i % 3 else f"{i}@b.example",
                "country": rng.choice(COUNTRIES),
                "signup_date": rng.choice(
                    [
                        "2023-12-25",
                        "2024-01-01",
                        "2024-03-01",
                        "2024-1-1",
                        "2023-02-29",
                        "",
                        None,
                    ]
                ),
            }
            for i, customer_id in enumerate([*CUSTOMERS[:-5], "guest", "idle"])
        ],
    )


def _random_timestamp_string(rng: random.Random) -> str | None:
    if rng.random() < 0.05:
        return rng.choice(INVALID_TIMESTAMPS)
    # There are no sales in February, and day 69 is the start of daylight saving time in America.
    day = rng.choice(
        [0, 1, 2, 6, 7, 8, 13, 14, 29, 30, 60, 62, 69, 69, 78, 85, 86, 91, 92]
    )
    utc_time = at(
        day * 86_400 + rng.randrange(8) * 1800 + rng.choice([0, 0, 0, 1e-6, 75_600])
    )
    local_time = utc_time - datetime.timedelta(hours=5, minutes=30)
    variants = [
        utc_time.isoformat(),
        f"{utc_time}Z",
        f"{local_time.isoformat()}-05:30",
        str(utc_time.date()),
    ]
    return rng.choices(variants, [10, 3, 3, 1])[0]


def _random_transaction(rng: random.Random) -> dict:
    return {
        "transaction_id": None if rng.random() < 0.05 else f"T{rng.randrange(900)}",
        "customer_id": (
            "guest" if rng.random() < 0.33 else rng.choice([*CUSTOMERS, None])
        ),
        "product_id": rng.choice([*PRODUCTS[: rng.choice([8, 8, 74])], None]),
        "quantity": rng.choice([*[1, 2, 3] * 6, 0, -1, 120, None]),
        "unit_price": rng.choice([*[10.0, 12.5, 50.0] * 8, *EDGE_CASE_NUMBERS]),
        "total_amount": rng.choice(
            [*AMOUNTS[: rng.choice([4, 12])] * 5, *EDGE_CASE_NUMBERS]
        ),
        "transaction_date": _random_timestamp_string(rng),
        "payment_method": rng.choice(
            ["Card", "Card", "Wire", "wire", "x" * 2000, None]
        ),
        "status": rng.choice(STATUSES),
        "customer_country": rng.choice(COUNTRIES),
        "product_category": rng.choice(CATEGORIES),
    }


def _random_transaction_history(rng: random.Random) -> list[dict]:
    rows = [_random_transaction(rng) for _ in range(2500)]
    rows += rng.sample(rows, 100) + [transaction(transaction_id="copied")] * 400
    for day in range(1, 5):
        rows += [
            transaction(
                customer_id="guest", product_id=p, transaction_date=f"2024-01-2{day}"
            )
            for p in [*rng.sample(PRODUCTS, 24), *(f"rare{day}-{n}" for n in range(40))]
        ]
    for spend in (100.0, 100.01, 500.0, 500.01, 1000.0, 1000.01):
        rows += [transaction(customer_id=f"spent{spend}", total_amount=spend / 10)] * 10
    return [*rows, transaction(customer_id="undated", transaction_date=None)]


def _random_json_string(rng: random.Random, fields: dict) -> str:
    random_value = rng.random()
    if random_value < 0.04:
        return rng.choice(MALFORMED_JSON)
    if random_value < 0.12:
        name = rng.choice([name for name in MISTYPED_VALUES if name in fields])
        fields = {**fields, name: rng.choice(MISTYPED_VALUES[name])}
    elif random_value < 0.16:
        fields = {
            "device": {"status": "trusted", "quantity": 9},
            "Status": "completed",
            **fields,
        }
    elif random_value < 0.2:
        fields = dict(rng.sample(sorted(fields.items()), len(fields) - 1))
    text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    if random_value > 0.98:
        return text[: rng.randrange(len(text))]
    return text.replace("completed", r"c\u006fmpleted") if random_value > 0.95 else text


def _random_json_lines(rng: random.Random) -> list[dict]:
    lines = []
    for line_no in range(900):
        day = datetime.date(2024, 1, 1) + datetime.timedelta(
            rng.choice([0, 14, 85, 86, 92])
        )
        text = _random_json_string(rng, _random_transaction(rng))
        file_name = f"drop {day}=#{line_no % 2}.json"
        lines.append(
            {"file_name": file_name, "line_no": line_no, "drop_date": day, "line": text}
        )
    return lines


def _random_topic_records(rng: random.Random) -> list[dict]:
    records = []
    for i in range(1500):
        lateness = rng.choice([*[0] * 12, 30, 60, 90, 120, 600])
        fields = {
            **_random_transaction(rng),
            "event_timestamp": "2024-01-01T00:00:00",
            "source": "real-time",
            "is_flash_sale": rng.choice([False, False, True, None]),
            "platform": rng.choice(["web", "WEB", "app", None]),
        }
        if rng.random() < 0.5:
            fields["transaction_id"] = f"T{i // 400}{rng.randrange(60)}"
        if rng.random() < 0.08:
            fields.update(
                customer_id="C7", status=rng.choice(["failed", "failed", "completed"])
            )
        value = _random_json_string(rng, fields).encode()
        if rng.random() < 0.02:
            value = rng.choice(
                [None, b"\x80\xff", value.replace(b"real", b"re\xe4l"), b"\t"]
            )
        sent_at = at(i // 10 * 30 - 1800 - lateness + rng.choice([0, 0, 0.001, 7.5]))
        records += [{"timestamp": sent_at, "value": value}] * rng.choice(
            [*[1] * 20, 2, 5]
        )
    return [
        {
            "topic_partition": rng.choice([0, 0, 1, 5]),
            "record_offset": 1000 + 7 * i,
            **record,
        }
        for i, record in enumerate(records)
    ]
