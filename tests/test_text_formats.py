"""Compare the JSON and CSV expressions with Python reference parsers on generated valid and malformed input."""

import json
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.builders import frame, message
from tests.compare import assert_rows
from tidemill.functions.csv_cells import split_cells
from tidemill.operators import json_messages
from tidemill.runtime import create_small_df
from tidemill.schema import ORDER_ITEMS

VALUES = [
    *[
        "0",
        "-7",
        "2147483648",
        "9223372036854775808",
        "2.50",
        "1e2",
        "-1.5E-3",
        "1" + "0" * 45,
        "0." + "3" * 45,
    ],
    *[
        '"7"',
        '""',
        '"a\\"\\u00e9"',
        "null",
        "true",
        "[1, {}]",
        '{"id": 1}',
        '{"id": 1, "id": [2]}',
    ],
]
KINDS = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def reference_parse_object(text):
    try:
        parsed = json.loads(text)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def has_trailing_text(text):
    try:
        _, end = json.JSONDecoder().raw_decode(text.strip())
    except ValueError:
        return False
    return end < len(text.strip())


@pytest.fixture(scope="module")
def texts():
    rng, samples = random.Random(7), set()
    while len(samples) < 6000:
        names = rng.choices([*ORDER_ITEMS.columns, "ID", "note"], k=rng.randrange(6))
        text = "{" + ",".join(f'"{name}":{rng.choice(VALUES)}' for name in names) + "}"
        if rng.random() < 0.5:
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(['"', "", *"{}[],: \n\\0-e."])
                + text[pos + rng.randrange(3) :]
            )
        if text and not has_trailing_text(text):
            samples.add(text)
    return sorted(samples)


@pytest.fixture
def topic(spark, texts):
    return frame(
        spark,
        "topic_messages",
        [message(ORDER_ITEMS, 0, text.encode(), text.encode()) for text in texts],
    )


def reference_parse_field(value, data_type):
    if data_type == "double":
        return float(value) if type(value) in (int, float) else None
    limit = 2**31 if data_type == "int" else 2**63
    return value if type(value) is int and -limit <= value < limit else None


def test_decode_json_matches_python_json_parser(topic, texts):
    expected = []
    for text in texts:
        parsed = reference_parse_object(text) or {}
        row = {
            field.name: reference_parse_field(parsed.get(field.name), field.type)
            for field in ORDER_ITEMS.fields
        }
        has_type_mismatch = any(
            value is None and parsed.get(name) is not None
            for name, value in row.items()
        )
        status = (
            "not_object"
            if reference_parse_object(text) is None
            else "mistyped" if has_type_mismatch else "ok"
        )
        expected.append((text.encode(), row["id"], *row.values(), status))
    passthrough_columns = [
        "msg_value",
        json_messages.message_key(ORDER_ITEMS).alias("row_key"),
    ]
    assert_rows(
        json_messages.decode_json(
            topic, ORDER_ITEMS, passthrough_columns, with_status=True
        ),
        expected,
    )


def test_schema_drift_profile_matches_python_json_parser(topic, texts):
    fields = [
        field
        for text in texts
        for field in (reference_parse_object(text) or {}).items()
    ]
    expected = Counter((name, KINDS.get(type(value), "null")) for name, value in fields)
    drift = json_messages.profile_schema_drift(topic).select(
        "field_name", "value_kind", "message_count"
    )
    assert_rows(drift, [(*field, count) for field, count in expected.items()])


def reference_split_cells(line):
    cells, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            cells, state = [*cells, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            cells[-1] += character
            state = "bare" if state in ("start", "bare") else "quoted"
    return None if state == "quoted" else cells


def test_split_cells_matches_reference_parser_for_all_short_lines(spark):
    lines = [
        "".join(line) for length in range(8) for line in product('",😀', repeat=length)
    ]
    split_df = create_small_df(spark, zip(lines), "line string").select(
        "line", split_cells(F.col("line"))
    )
    assert_rows(split_df, [(line, reference_split_cells(line)) for line in lines])
