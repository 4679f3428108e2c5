import json
import time
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import Inbox, event, frame, message
from tests.compare import assert_rows, to_row_tuples
from tests.odd_shop import write_edge_case_data
from tests.plain_avro import read_frame, write_frame
from tidemill.functions import avro
from tidemill.functions.avro import AvroField
from tidemill.operators import avro_messages
from tidemill.plans import messages, streams
from tidemill.schema import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    TABLES,
    TABLES_BY_NAME,
    column_types,
)
from tidemill.sources.dataset import Dataset
from tidemill.sources.registry import SchemaRegistry, parse_record
from tidemill.streaming import avro_topics
from tidemill.streaming.flows import await_flows

SCHEMAS = {
    1: (
        AvroField("n", "bigint"),
        AvroField("s", "string"),
        AvroField("x", "double"),
        AvroField("i", "int"),
    ),
    2**32
    - 1: (
        AvroField("x", "double", 1),
        AvroField("s", "string", 0),
        AvroField("i", "int", 0),
    ),
    3: (),
}
SELECTED_FIELDS = [("n", "bigint"), ("s", "string"), ("x", "double"), ("i", "int")]
ROW_SCHEMA = pa.schema(
    {"n": pa.int64(), "s": pa.string(), "x": pa.float64(), "i": pa.int32()}
)
TABLES_BY_TOPIC = {table.topic: table for table in TABLES}

schema_ids = st.sampled_from(sorted(SCHEMAS))
rows = st.fixed_dictionaries(
    {
        "n": st.integers(-(2**63), 2**63 - 1),
        "s": st.text() | st.just("😀" * 200) | st.none(),
        "x": st.floats(allow_nan=False) | st.none(),
        "i": st.integers(-(2**31), 2**31 - 1) | st.none(),
    }
)


@st.composite
def damaged_frames(draw):
    schema_id = draw(schema_ids)
    encoded = write_frame(schema_id, SCHEMAS[schema_id], draw(rows))
    if encoded is None or draw(st.booleans()):
        return encoded
    start, end = (draw(st.integers(0, len(encoded))) for _ in range(2))
    return (
        encoded[:start]
        + draw(st.binary(max_size=4) | st.just(b"\xff" * 9))
        + encoded[end:]
    )


@given(st.lists(st.tuples(schema_ids, rows)))
def test_batch_encoding_matches_reference_writer(records):
    batch = pa.RecordBatch.from_pylist([row for _, row in records], ROW_SCHEMA)
    ids = pa.array([schema_id for schema_id, _ in records], pa.int64())
    encoded = avro.encode_batch(
        ids, {name: batch[name] for name in ROW_SCHEMA.names}, SCHEMAS
    )
    assert encoded.to_pylist() == [
        write_frame(schema_id, SCHEMAS[schema_id], row) for schema_id, row in records
    ]


@given(st.lists(damaged_frames()))
def test_batch_decoding_matches_reference_reader(frames):
    decoded = avro.decode_batch(
        pa.array([b"sliced off", *frames], pa.binary())[1:], SCHEMAS, SELECTED_FIELDS
    )
    expected = [read_frame(encoded, SCHEMAS) for encoded in frames]
    assert [tuple(row.values()) for row in decoded.to_pylist()] == [
        (status.encode(), schema_id, *(fields.get(name) for name, _ in SELECTED_FIELDS))
        for status, schema_id, fields in expected
    ]


def test_encoded_record_is_readable_by_apache_avro(spark):
    types = {
        "n": "long",
        "s": ["null", "string"],
        "x": ["double", "null"],
        "i": {"type": "int", "logicalType": "date"},
    }
    schema_json = json.dumps(
        {
            "type": "record",
            "name": "R",
            "fields": [{"name": n, "type": t} for n, t in types.items()],
        }
    )
    row = {"n": -(2**63), "s": "Жé😀", "x": None, "i": 19389}
    batch = pa.RecordBatch.from_pylist([row], ROW_SCHEMA)
    (encoded,) = avro.encode_batch(
        pa.array([9]),
        {name: batch[name] for name in row},
        {9: parse_record(schema_json)},
    )

    jvm_avro = spark._jvm.org.apache.avro
    decoder = jvm_avro.io.DecoderFactory.get().binaryDecoder(
        encoded.as_py()[avro.HEADER_BYTES :], None
    )
    record = jvm_avro.generic.GenericDatumReader(
        jvm_avro.Schema.Parser().parse(schema_json)
    ).read(None, decoder)
    assert json.loads(record.toString()) == row
    assert decoder.isEnd()


def test_decodes_known_bytes_and_reports_error_statuses(spark):
    registry = SchemaRegistry(
        {1: tuple(map(AvroField, ORDERS.columns, ["int", "int", "int", "double"]))}, {}
    )
    valid = bytes.fromhex("00 00000001 d20f 02 faae02 52b81e85eb2f9140")
    # Two decodable frames, four deliberately corrupted frames and a tombstone.
    frames = [
        valid,
        valid + b"more",
        b"\1" + valid[1:],
        valid[:4],
        b"\0\xff\xff\xff\xff",
        valid[:-1],
        None,
    ]
    messages_df = frame(
        spark,
        "avro_messages",
        [
            message(ORDERS, offset, None, encoded)
            for offset, encoded in enumerate(frames)
        ],
    )
    order = (1001, 1, date(2023, 2, 1), 1099.98)
    null_fields = (None,) * 4
    assert_rows(
        avro_messages.decode_avro(
            messages_df, registry, column_types([ORDERS]), ["msg_offset"]
        ),
        [
            (0, "ok", 1, *order),
            (1, "ok", 1, *order),
            (2, "bad_header", None, *null_fields),
            (3, "bad_header", None, *null_fields),
            (4, "unknown_schema", 2**32 - 1, *null_fields),
            (5, "bad_body", 1, *null_fields),
            (6, "tombstone", None, *null_fields),
        ],
    )


@pytest.mark.parametrize(
    "kind",
    [
        "boolean",
        "null",
        ["int", "string"],
        ["null", "int", "long"],
        ["null"],
        {"type": "array"},
        [["null"]],
        7,
    ],
)
def test_parse_record_rejects_unsupported_field_types(kind):
    assert (
        parse_record(
            json.dumps({"type": "record", "fields": [{"name": "a", "type": kind}]})
        )
        is None
    )


@pytest.mark.parametrize(
    "text",
    ["", '"string"', "[]", '{"type": "enum", "fields": []}', '{"type": "record"}'],
)
def test_parse_record_rejects_non_record_schemas(text):
    assert parse_record(text) is None


@pytest.fixture(scope="module", params=["sample", "odd"])
def sample(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return Dataset(spark, str(data_root / "sf0.01"))
    input_dir = Inbox(spark, str(tmp_path_factory.mktemp("odd")))
    write_edge_case_data(input_dir, seed=4)
    return input_dir


def reference_decode(dataset):
    """Yield each message from the four topics with its table and its key and value decoded by `read_frame`."""
    schemas = SchemaRegistry.from_table(dataset.schemas()).schemas
    for row in dataset.read("avro_messages").collect():
        if row.topic in TABLES_BY_TOPIC:
            status, schema_id, fields = read_frame(row.msg_value, schemas)
            fields = {
                name: value.decode() if isinstance(value, bytes) else value
                for name, value in fields.items()
            }
            yield row, TABLES_BY_TOPIC[row.topic], read_frame(row.msg_key, schemas), (
                status,
                schema_id,
                fields,
            )


def with_dates(fields, table, epoch):
    date_columns = [name for name in table.date_columns if fields.get(name) is not None]
    return fields | {name: epoch + timedelta(fields[name]) for name in date_columns}


def test_topic_decoding_matches_reference_reader(spark, sample):
    expected = [
        (row.msg_partition, row.msg_offset, status, schema_id)
        + tuple(
            map(
                with_dates(fields, table, date(1970, 1, 1)).get,
                [*ORDERS.columns, "channel"],
            )
        )
        for row, table, _, (status, schema_id, fields) in reference_decode(sample)
        if table is ORDERS
    ]
    assert_rows(messages.avro_topic_decode(spark, sample.folder), expected)


def test_rendered_messages_match_reference_reader(spark, sample):
    expected = []
    for (
        row,
        table,
        (key_status, _, key),
        (status, schema_id, fields),
    ) in reference_decode(sample):
        is_decode_error = not {key_status, status} <= {"ok", "tombstone"}
        expected_values = (
            ("bad", None, None, [])
            if is_decode_error
            else (status, key.get(table.key), schema_id, list(fields.items()))
        )
        expected.append(
            (row.topic, row.msg_partition, row.msg_offset, *expected_values)
        )
    rendered = to_row_tuples(messages.consume_avro_topics(spark, sample.folder))
    assert_rows(
        [
            (*metadata, list(json.loads(value_json or "{}").items()))
            for *metadata, value_json in rendered
        ],
        expected,
    )


def test_ingested_topics_match_reference_reader(spark, sample):
    expected = []
    for row, table, _, (status, _, fields) in reference_decode(sample):
        if status in ("ok", "tombstone"):
            values = with_dates(fields, table, datetime(1970, 1, 1))
            column_values = [
                values.get(name) if name in table.columns else None
                for name in column_types()
            ]
            expected.append(
                (table.name, row.msg_partition, row.msg_offset, *column_values)
            )
    assert_rows(streams.ingest_avro_topics(spark, sample.folder), expected)


def test_published_topics_match_reference_writer(spark, sample):
    registry = SchemaRegistry.from_table(sample.schemas())
    expected = []

    def encode_hex(subject, row):
        schema_id = registry.first_ids[subject]
        encoded = write_frame(schema_id, registry.schemas[schema_id], row or {})
        return encoded and encoded.hex().upper()

    for change in (
        sample.read("change_events").where("source_schema = 'public'").collect()
    ):
        if (table := TABLES_BY_NAME.get(change.source_table)) and change.op in (
            "c",
            "r",
            "u",
            None,
        ):
            key = encode_hex(f"{table.topic}-key", {table.key: change.row_key})
            value = change.op and encode_hex(
                f"{table.topic}-value", change.asDict(recursive=True)["row_after"]
            )
            if value or not change.op:
                expected.append((change.change_seq, table.topic, key, value))
    assert_rows(messages.publish_change_topics(spark, sample.folder), expected)


def test_publish_orders_changes_per_key_and_quarantines_unencodable_rows(
    spark, sample, lake
):
    base_fields = {"name": "Lamp", "category": "Light", "price": 2.5}
    events = [
        event(5, PRODUCTS, 1, None),
        event(4, PRODUCTS, 1, "d"),
        event(3, PRODUCTS, 1, "u", **base_fields),
        event(2, PRODUCTS, 1, "u", **base_fields, stock=1),
        event(1, PRODUCTS, 1, "c", **base_fields, stock=2),
        event(6, CUSTOMERS, 1, None),
    ]
    registry = SchemaRegistry.from_table(
        sample.read("avro_schemas").where("subject LIKE '%products%'")
    )
    avro_messages.publish_changes(frame(spark, "change_events", events), registry, lake)
    topic_df = lake.read(PRODUCTS.topic)
    in_file_order = pa.concat_tables(map(pq.read_table, sorted(topic_df.inputFiles())))
    assert in_file_order["msg_offset"].to_pylist() == [1, 2, 5]
    assert topic_df.select("msg_partition").distinct().count() == 1
    assert_rows(
        lake.read(avro_messages.UNENCODABLE_TABLE).select("change_seq"), [(3,), (6,)]
    )


def register(input_dir, schema_id, *field_names):
    """Register a schema of `long` fields and return a function that encodes values with it."""
    schema_json = json.dumps(
        {
            "type": "record",
            "fields": [{"name": name, "type": "long"} for name in field_names],
        }
    )
    input_dir.deliver(
        "avro_schemas", [(schema_id, f"{ORDERS.topic}-value", 1, schema_json)]
    )
    return lambda *values: write_frame(
        schema_id,
        parse_record(schema_json),
        dict(zip(field_names, values, strict=True)),
    )


def test_registry_loads_only_referenced_schemas(spark, inbox):
    frames = [
        register(inbox, schema_id, f"field{schema_id}")(1)
        for schema_id in (1, 2, 2**32 - 1)
    ]
    rows = [message(ORDERS, 1, frames[0], frames[2]), message(ORDERS, 2, None, b"")]
    registry = SchemaRegistry.for_frames(
        inbox.schemas(), frame(spark, "avro_messages", rows), "msg_key", "msg_value"
    )
    assert registry.schemas.keys() == {1, 2**32 - 1}


def test_uses_schema_registered_mid_stream_and_replays_failed_frames_once(
    spark, inbox, lake, tmp_path
):
    def send_and_process(*orders):
        inbox.deliver(
            "avro_messages",
            [message(ORDERS, key, None, encode(key, 0)) for key, encode in orders],
        )
        for _ in range(2):
            query.processAllAvailable()

    encode_v1 = register(inbox.deliver("avro_messages"), 1, "order_id", "order_date")
    encode_v2 = register(
        Inbox(spark, str(tmp_path / "elsewhere")), 2, "order_id", "order_date"
    )
    query = avro_topics.start_avro_ingest(
        inbox.avro_topics(), inbox.schemas, lake, True, "100 milliseconds"
    )
    try:
        send_and_process((1, encode_v1), (2, encode_v2))
        register(inbox, 2, "order_id", "order_date")
        send_and_process((3, encode_v2))
    finally:
        query.stop()
    assert_rows(lake.read("orders").select("order_id", "schema_id"), [(1, 1), (3, 2)])
    assert lake.read("order_metrics").first().order_count == 2
    assert [avro_topics.replay_bad_frames(inbox.schemas, lake) for _ in range(2)] == [
        1,
        0,
    ]
    assert_rows(
        lake.read("orders").select("order_id", "schema_id"), [(1, 1), (2, 2), (3, 2)]
    )
    assert lake.read("order_metrics").first().order_count == 3


def test_watermarked_metrics_use_schema_registered_mid_stream(inbox, lake):
    def send_and_wait(key, encode):
        inbox.deliver("avro_messages", [message(ORDERS, key, None, encode(0, 0))])
        deadline = time.monotonic() + 60
        while (
            lake.read("order_metric_updates").count() < key
            and time.monotonic() < deadline
        ):
            query.awaitTermination(0.5)

    encode_v1 = register(inbox.deliver("avro_messages"), 1, "order_id", "order_date")
    query = avro_topics.start_avro_metrics(
        inbox.avro_topics(), inbox.schemas, lake, "updates", "100 milliseconds"
    )
    try:
        send_and_wait(1, encode_v1)
        send_and_wait(2, register(inbox, 2, "order_date", "order_id"))
    finally:
        query.stop()
    assert_rows(lake.read("order_metric_updates").select("order_count"), [(1,), (2,)])


def test_consumer_group_persists_all_messages_and_resumes(inbox, lake, capsys):
    encode = register(inbox, 1, "order_id")
    for values in ([encode(key) for key in range(30)], [None, b"junk"]):
        start_offset = 100 * (len(values) == 2)
        inbox.deliver(
            "avro_messages",
            [
                message(ORDERS, offset, None, value)
                for offset, value in enumerate(values, start_offset)
            ],
        )
        await_flows(
            avro_topics.start_consumer(
                inbox.avro_topics(), inbox.schemas, "audit", lake
            )
        )
    inbox.deliver("avro_messages", [message(ORDERS, 0, None, None, partition=1)])
    offsets_df = avro_topics.get_consumer_group_offsets(
        avro_topics.read_consumed_messages("audit", lake), inbox.avro_topics().read()
    )
    assert_rows(
        offsets_df.drop("topic"), [(0, 32, 1, 1, 102, 0), (1, 0, 0, 0, None, 1)]
    )
    assert "audit, batch 1" in capsys.readouterr().err


def test_ingest_recovers_from_crash_between_table_commits(
    inbox, lake, crash_after_commit
):
    encode = register(inbox, 1, "customer_id", "order_id")

    def make_message(table, key):
        return message(table, key, None, encode(key, key))

    def start_ingest():
        return avro_topics.start_avro_ingest(inbox.avro_topics(), inbox.schemas, lake)

    inbox.deliver(
        "avro_messages",
        [
            make_message(CUSTOMERS, 1),
            make_message(ORDERS, 2),
            message(ORDERS, 3, None, b"junk"),
        ],
    )
    crash_after_commit(CUSTOMERS.name, start_ingest)
    await_flows(start_ingest())
    assert_rows(lake.read(CUSTOMERS.name).select("customer_id"), [(1,)])
    assert_rows(lake.read(ORDERS.name).select("order_id"), [(2,)])
    quarantined_df = lake.read(avro_topics.BAD_FRAMES)
    assert_rows(
        quarantined_df.select("msg_offset", "msg_value", "status"),
        [(3, b"junk", "bad_header")],
    )
