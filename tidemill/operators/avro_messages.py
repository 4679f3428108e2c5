"""Encode and decode Avro messages in the schema registry wire format, for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions import avro, json_fields
from tidemill.functions.dates import from_epoch_days
from tidemill.functions.logic import prevent_pushdown, first_match
from tidemill.operators.changes import is_published, route_to_topics
from tidemill.schema import TABLES, Table, column_types
from tidemill.sources.lake import Batch, Lake
from tidemill.sources.registry import SchemaRegistry
from tidemill.sources.topics import MESSAGE_COLUMNS, POSITION_COLUMNS

UNENCODABLE_TABLE = "unencodable_changes"
TOPIC_PARTITIONS = 8

# Maps each reader type to the writer types it accepts.
_COMPATIBLE_WRITER_TYPES = {
    "bigint": ("bigint", "int"),
    "int": ("int", "bigint"),
    "date": ("int", "bigint"),
    "double": ("double", "bigint", "int"),
    "string": ("string",),
}


def decode_avro(
    messages: DataFrame,
    registry: SchemaRegistry,
    columns: Mapping[str, str],
    passthrough_columns: Sequence[str] = (),
    frame_column: str = "msg_value",
) -> DataFrame:
    """Decode each message to a row of `passthrough_columns`, `status`, `schema_id` and `columns` (name to type).

    Each frame is decoded with its own writer schema, so schema versions can be mixed. Fields missing
    from that schema are null, and all fields are null unless the status is ok.
    """
    read_fields = [
        (name, dtype)
        for name, dtype in registry.fields()
        if dtype in _COMPATIBLE_WRITER_TYPES.get(columns.get(name), ())
    ]

    def extract_column(name: str, dtype: str) -> Column:
        candidates = [
            F.col("_record")[f"v{i}"]
            for i, field in enumerate(read_fields)
            if field[0] == name
        ]
        value = F.coalesce(
            *[
                column.try_cast("int" if dtype == "date" else dtype)
                for column in candidates or [F.lit(None)]
            ]
        )
        converter = {"date": from_epoch_days, "string": F.make_valid_utf8}.get(dtype)
        return (converter(value) if converter else value).alias(name)

    record = prevent_pushdown(
        avro.decode_frames(F.col(frame_column), registry.schemas, read_fields)
    )
    return messages.select(*passthrough_columns, record.alias("_record")).select(
        *passthrough_columns,
        "_record.status",
        "_record.schema_id",
        *[extract_column(name, dtype) for name, dtype in columns.items()],
    )


def decode_avro_rows(
    messages: DataFrame, table: Table, registry: SchemaRegistry
) -> DataFrame:
    """Decode each message to a row of `table`. Tombstones and malformed frames produce nulls."""
    return decode_avro(messages, registry, column_types([table])).select(table.columns)


def is_decode_error(status_column: str = "status") -> Column:
    return ~F.col(status_column).isin(avro.OK, avro.TOMBSTONE)


def render_messages(
    messages: DataFrame, registry: SchemaRegistry, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Render messages for inspection, with a status (ok, tombstone or bad), the primary key and the value as JSON."""
    decoded_keys = decode_avro(
        messages,
        registry,
        {table.key: "bigint" for table in tables},
        ["topic", *POSITION_COLUMNS, "msg_value"],
        "msg_key",
    )
    fields = registry.fields()
    record = F.col("_record")

    def record_to_json(schema: avro.RecordSchema) -> Column:
        return json_fields.to_json_object(
            *[
                record[f"v{fields.index((f.name, f.type))}"].alias(f.name)
                for f in schema
            ]
        )

    status = F.col("status")
    row_key = first_match(
        (F.col("topic") == table.topic, F.col(table.key)) for table in tables
    )
    value_json = first_match(
        (record["schema_id"] == i, record_to_json(schema))
        for i, schema in registry.schemas.items()
    )
    return (
        decoded_keys.withColumn(
            "_record", avro.decode_frames(F.col("msg_value"), registry.schemas, fields)
        )
        .withColumn(
            "status",
            F.when(
                is_decode_error() | is_decode_error("_record.status"), "bad"
            ).otherwise(record["status"]),
        )
        .select(
            "topic",
            *POSITION_COLUMNS,
            status,
            F.when(status != "bad", row_key).alias("row_key"),
            F.when(status == avro.OK, record["schema_id"]).alias("schema_id"),
            F.when(status == avro.OK, value_json).cast("string").alias("value_json"),
        )
    )


def assign_topic_offsets(
    events: DataFrame,
    tables: Sequence[Table] = TABLES,
    num_partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Assign a topic, partition, offset and timestamp to each upsert and tombstone of `tables`.

    A key always maps to the same partition, and the offset is the position in the source log. This
    preserves per-key ordering regardless of which task or batch writes the messages.
    """
    return (
        route_to_topics(events, tables)
        .where(is_published())
        .withColumns(
            {
                "msg_partition": F.pmod(F.hash("row_key"), F.lit(num_partitions)),
                "msg_offset": F.col("change_seq"),
                "msg_time": F.col("commit_time"),
            }
        )
    )


def encode_changes(
    routed_events: DataFrame, registry: SchemaRegistry, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Add `msg_key`, `msg_value` and `is_encoded`, using the first schema of each subject."""

    def get_schema_id(subject_suffix: str) -> Column:
        ids = [
            (
                F.col("topic") == t.topic,
                registry.first_ids.get(f"{t.topic}-{subject_suffix}"),
            )
            for t in tables
        ]
        return first_match(ids).cast("bigint")

    has_value = F.col("op").isNotNull()
    key_fields = {table.key: F.col("row_key") for table in tables}
    value_fields = {
        name: F.col("row_after")[name]
        for name in routed_events.schema["row_after"].dataType.names
    }
    frames = {
        "msg_key": avro.encode_frames(
            get_schema_id("key"), key_fields, registry.schemas
        ),
        "msg_value": avro.encode_frames(
            F.when(has_value, get_schema_id("value")), value_fields, registry.schemas
        ),
    }
    is_encoded = F.col("msg_key").isNotNull() & (
        F.col("msg_value").isNotNull() | ~has_value
    )
    return routed_events.withColumns(frames).withColumn("is_encoded", is_encoded)


def publish_changes(
    events: DataFrame,
    registry: SchemaRegistry,
    lake: Lake,
    tables: Sequence[Table] = TABLES,
    batch: Batch | None = None,
) -> None:
    """Append change events to one message log per topic, routing encoding failures to `UNENCODABLE_TABLE`.

    Each file holds a sorted offset range, so a topic partition with a hot key is spread over many tasks.
    """
    # Duplicate events share a partition and offset, so the input Spark partition ID breaks ties between ranges.
    routed_events = assign_topic_offsets(events, tables).withColumn(
        "read_by", F.spark_partition_id()
    )
    segments = routed_events.repartitionByRange(
        "source_table", *POSITION_COLUMNS, "read_by"
    )
    lake.append_routed(
        encode_changes(segments, registry, tables),
        F.when(F.col("is_encoded"), F.col("topic")).otherwise(UNENCODABLE_TABLE),
        {
            **{table.topic: MESSAGE_COLUMNS for table in tables},
            UNENCODABLE_TABLE: ("change_seq", "topic", "row_key", "op", "row_after"),
        },
        batch,
        sort_by=POSITION_COLUMNS,
    )
