"""Tests that file and message decoding both match a strict JSON parser."""

import json
import math
import random

import pytest
from pyspark.sql.types import DoubleType, IntegerType

from tests.builders import create_df, raw, transaction
from tests.comparison import assert_same_rows, collect_rows
from tillworks.functions.json_text import field_names, is_json_object
from tillworks.operators import messages
from tillworks.schemas import TRANSACTION
from tillworks.sources import jsonl


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Synthetic JSON lines: valid, wrongly typed, truncated, or with an extra character."""
    valid_json = json.dumps(
        {"device": {"status": "new", "tags": [1]}, **transaction(customer_id='é"\\')}
    )
    edge_values = [
        "3",
        "NaN",
        "Infinity",
        "",
        2.5,
        3,
        2**31,
        math.nan,
        True,
        None,
        [1],
        {"a": 1},
    ]
    rng = random.Random(1)
    positions = [rng.randrange(1, len(valid_json) - 1) for _ in range(400)]
    return [
        "{}",
        "null",
        f"  {valid_json}\t",
        valid_json.replace('"', "'"),
        *(valid_json[:length] for length in range(1, len(valid_json) + 1)),
        *(
            valid_json[:pos] + rng.choice('"\\,:{[\tx') + valid_json[pos:]
            for pos in positions
        ),
        *(
            json.dumps(transaction(**{name: value}))
            for name in ("quantity", "unit_price", "total_amount")
            for value in edge_values
        ),
        json.dumps(transaction(unit_price=math.nan, total_amount="NaN")),
    ]


def strictly_parsed(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def expected_row(text: str) -> tuple:
    def coerce_value(value, data_type):
        if data_type == IntegerType():
            return value if type(value) is int and -(2**31) <= value < 2**31 else None
        if data_type == DoubleType():
            return float(value) if type(value) in (int, float) else None
        return value

    fields = strictly_parsed(text) or {}
    return tuple(
        coerce_value(fields.get(field.name), field.dataType) for field in TRANSACTION
    )


def test_file_decoding_matches_strict_parser(spark, tmp_path, texts):
    path = tmp_path / "lines.json"
    path.write_text("\n".join(["", *texts, " \t"]), encoding="utf-8")
    assert_same_rows(
        jsonl.read_transactions(spark, str(path)), map(expected_row, texts)
    )


def test_message_decoding_matches_strict_parser(spark, texts):
    records_df = create_df(spark, [(text.encode(),) for text in texts], "value binary")
    assert_same_rows(
        messages.decode(records_df).select(TRANSACTION.names), map(expected_row, texts)
    )


def test_is_json_object_and_field_names_match_strict_parser(spark, texts):
    lines_df = create_df(spark, [(text,) for text in texts], "line string")
    expected = [
        (obj is not None, None if obj is None else list(obj))
        for obj in map(strictly_parsed, texts)
    ]
    assert (
        collect_rows(lines_df.select(is_json_object("line"), field_names("line")))
        == expected
    )


def test_completed_messages_are_filtered_by_status_only(spark):
    def encode_message(transaction_id: str, **overrides) -> bytes:
        return json.dumps(
            transaction(transaction_id=transaction_id, **overrides)
        ).encode()

    # The corrupt payloads are synthetic test data.
    payloads = [
        encode_message("negative", total_amount=-5.0, customer_id=None),
        encode_message("mistyped", quantity="two", coupon="unknown field"),
        encode_message("escaped").replace(b"completed", b"complete\\u%04x" % ord("d")),
        encode_message("completed", status="pending"),
        encode_message("not UTF-8").replace(b"Peru", b"Per\xfa"),
        b"completed",
        None,
    ]
    completed_df = messages.completed(
        create_df(spark, [(payload,) for payload in payloads], "value binary")
    )
    assert [row.transaction_id for row in completed_df.collect()] == [
        "negative",
        "mistyped",
        "escaped",
    ]


def test_jsonl_round_trip_preserves_rows(spark, tmp_path):
    df = raw(
        spark,
        [
            transaction(customer_id=' "\n\r\\é\U0001f381'),
            dict.fromkeys(TRANSACTION.names),
        ],
    )
    jsonl.write_transactions(df, str(tmp_path / "lines"))
    assert_same_rows(jsonl.read_transactions(spark, str(tmp_path / "lines")), df)
