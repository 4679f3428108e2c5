import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import frame, message
from tests.compare import assert_rows, to_row_tuples
from tidemill.operators import json_messages, topic_state
from tidemill.plans import messages
from tidemill.schema import ORDERS, PRODUCTS, TABLES
from tidemill.sources.dataset import Dataset
from tidemill.sources.lake import Batch

NULL_ROW = (None,) * 5

# Product message cases: (payload, expected row, expected status). Most payloads are intentionally invalid.
CASES = [
    (
        b'{"stock":4,"x":[],"name":" \\u00e9","product_id":1,"price":2}',
        (1, " é", None, 2.0, 4),
        "ok",
    ),
    (
        b'{"product_id":1,"name":19389,"category":true,"price":null}',
        (1, "19389", "true", None, None),
        "ok",
    ),
    (b'{"product_id":"1","price":2.5}', (None, None, None, 2.5, None), "mistyped"),
    (b'{"product_id":1.0,"name":"a"}', (None, "a", None, None, None), "mistyped"),
    (b'{"product_id":1,"stock":2147483648}', (1, None, None, None, None), "mistyped"),
    (
        b'{"product_id":9223372036854775808,"stock":1}',
        (None, None, None, None, 1),
        "mistyped",
    ),
    (b'{"product_id":{"product_id":1},"price":"NaN"}', NULL_ROW, "mistyped"),
    (b'{"stock":1,"stock":2}', (None, None, None, None, 2), "ok"),
    (b'{"stock":1,"stock":"two"}', NULL_ROW, "mistyped"),
    (b'{"stock":"one","stock":2}', (None, None, None, None, 2), "ok"),
    (b'{"PRODUCT_ID":1}', NULL_ROW, "ok"),
    (b'{"payload":{"product_id":1}}', NULL_ROW, "ok"),
    (b'{"product_id":1,"_flagged_text":"x"}', (1, None, None, None, None), "ok"),
    (b'{"product_id":1,"name":"cut', NULL_ROW, "not_object"),
    (b'{"product_id":1,"name":"raw\n}', NULL_ROW, "not_object"),
    (b'[{"product_id":1}]', NULL_ROW, "not_object"),
    (b"null", NULL_ROW, "not_object"),
    (b"  ", NULL_ROW, "not_object"),
    (b"\xff\x00\x01", NULL_ROW, "not_object"),
    (b"", NULL_ROW, "empty"),
    (None, NULL_ROW, "tombstone"),
]


@pytest.fixture
def odd_messages(spark):
    return frame(
        spark,
        "topic_messages",
        [
            message(PRODUCTS, offset, 1, payload)
            for offset, (payload, _, _) in enumerate(CASES)
        ],
    )


def test_decode_json_returns_one_row_and_status_per_message(odd_messages):
    decoded_df = json_messages.decode_json(
        odd_messages, PRODUCTS, ["msg_value"], with_status=True
    )
    assert_rows(decoded_df, [(payload, *row, status) for payload, row, status in CASES])


def test_message_keys_use_same_parsing_rules_as_values(spark):
    expected = {
        b'{"order_id":7}': 7,
        b'{"order_id":-9223372036854775808}': -(2**63),
        b'{ "x": 1, "order_id" : 7 }': 7,
        b'{"order_id":07}': None,
        b'{"order_id":"7"}': None,
        b'{"order_id":9223372036854775808}': None,
        b'{"order_id":7': None,
        None: None,
    }
    messages_df = frame(
        spark, "topic_messages", [message(ORDERS, 0, key, None) for key in expected]
    )
    assert_rows(
        messages_df.select("msg_key", json_messages.message_key(ORDERS)),
        expected.items(),
    )


def test_dead_letter_routing_preserves_payloads_and_writes_exactly_once(
    odd_messages, lake
):
    for _ in range(2):
        json_messages.split_dead_letters(odd_messages, lake, batch=Batch("nightly", 0))
    is_valid = json_messages.VALID_STATUSES.__contains__
    assert_rows(
        lake.read(PRODUCTS.name).select(PRODUCTS.columns),
        [row for _, row, status in CASES if is_valid(status)],
    )
    assert_rows(
        lake.read(json_messages.DEAD_LETTER_TABLE).select("msg_value", "status"),
        [(payload, status) for payload, _, status in CASES if not is_valid(status)],
    )


def test_schema_drift_uses_last_occurrence_of_duplicate_field(spark):
    payloads = [
        b'{"order_id":"7","a":[1],"order_id":7,"b":null}',
        b'{"A":{},"a":false}',
        b"[]",
    ]
    drift_df = json_messages.profile_schema_drift(
        frame(
            spark,
            "topic_messages",
            [message(ORDERS, 0, 1, payload) for payload in payloads],
        )
    )
    assert_rows(
        drift_df.select("field_name", "value_kind", "message_count", "is_declared"),
        [
            ("order_id", "number", 1, True),
            ("a", "array", 1, False),
            ("b", "null", 1, False),
            ("A", "object", 1, False),
            ("a", "boolean", 1, False),
        ],
    )


def test_current_state_applies_updates_deletes_and_reinserts(spark):
    def make_upsert(key, stock):
        return key, {"product_id": key, "stock": stock}

    log = [
        make_upsert(1, 5),
        make_upsert(1, 6),
        make_upsert(2, 1),
        (2, None),
        make_upsert(3, 1),
        (3, None),
        make_upsert(3, 9),
        (1, {"product_id": 4}),
    ]
    messages_df = frame(
        spark,
        "topic_messages",
        [message(PRODUCTS, offset, *entry) for offset, entry in enumerate(log)],
    )
    assert_rows(
        topic_state.get_current_state(messages_df, PRODUCTS).select(
            "product_id", "stock"
        ),
        [(1, 6), (3, 9)],
    )


def test_json_round_trip_is_lossless(spark):
    rows = [
        (-(2**63), ' "a"\\\n😀 ', "", 0.1 + 0.2, -(2**31)),
        (2**63 - 1, "\x00", "null", 5e-324, 0),
    ]
    encoded_df = json_messages.encode_json(frame(spark, "db_products", rows), PRODUCTS)
    decoded_df = json_messages.decode_rows(
        encoded_df.select(F.col("value_json").cast("binary").alias("msg_value")),
        PRODUCTS,
    )
    assert sorted(to_row_tuples(decoded_df)) == rows


def test_encoded_snapshot_matches_source_rows(spark, data_root):
    dataset = Dataset(spark, str(data_root / "sf0.01"))
    encoded = {
        (topic, key): json_strings
        for topic, key, *json_strings in to_row_tuples(
            messages.json_encode(spark, dataset.folder)
        )
    }
    for table in TABLES:
        for row in to_row_tuples(dataset.stored(table)):
            key_json, value_json = encoded.pop((table.topic, row[0]))
            values = [
                value.isoformat() if isinstance(value, date) else value for value in row
            ]
            assert key_json == f'{{"{table.key}":{row[0]}}}'
            assert list(json.loads(value_json).items()) == list(
                zip(table.columns, values, strict=True)
            )
    assert not encoded
