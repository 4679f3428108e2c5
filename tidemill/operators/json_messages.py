"""Conversion between JSON messages and rows. Decoding and encoding support streaming and batch DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions import json_fields
from tidemill.functions.dates import parse_message_date, utc_midnight
from tidemill.functions.logic import any_of, prevent_pushdown
from tidemill.runtime import union_all
from tidemill.schema import TABLES, Table
from tidemill.sources.lake import Batch, Lake
from tidemill.sources.topics import MESSAGE_COLUMNS, POSITION_COLUMNS

DEAD_LETTER_TABLE = "dead_letters"
VALID_STATUSES = ("ok", "tombstone")


def is_tombstone() -> Column:
    """Return whether a message has a null value, which marks its key as deleted."""
    return F.col("msg_value").isNull()


def message_key(table: Table) -> Column:
    """Return the primary key in `msg_key`, or null. Compact JSON keys, the common case, use a regex fast path."""
    key_fields = table.fields[:1]
    key_json = F.col("msg_key").cast("string")
    compact_key = F.regexp_extract(
        key_json, rf'\A\{{"{table.key}":(0|-?[1-9]\d*)\}}\z', 1
    ).try_cast("bigint")
    parsed = json_fields.parse(key_json, key_fields)
    return F.coalesce(
        compact_key,
        json_fields.value(
            parsed,
            json_fields.inspect_corrupt_record(parsed, key_fields),
            key_fields[0],
        ),
    )


def decode_json(
    messages: DataFrame,
    table: Table,
    keep: Sequence[str | Column] = (),
    with_status: bool = False,
) -> DataFrame:
    """Decode each message into the `keep` columns followed by its payload fields, leaving dates as strings.

    No message is dropped; tombstones and undecodable values produce nulls. `with_status` adds a
    `status` column: tombstone, empty, not_object, mistyped or ok.
    """
    passthrough_columns = messages.select(*keep).columns
    raw = F.col("msg_value")
    parsed = F.col("_parsed")
    inspected = F.col("_inspected")
    fields = [
        json_fields.value(parsed, inspected, field).alias(field.name)
        for field in table.fields
    ]
    if with_status:
        fields.append(
            F.when(F.col("_bytes").isNull(), "tombstone")
            .when(F.col("_bytes") == 0, "empty")
            .when(~json_fields.is_object(parsed, inspected), "not_object")
            .when(json_fields.has_type_mismatch(inspected, table.fields), "mistyped")
            .otherwise("ok")
            .alias("status")
        )
    return (
        messages.select(
            *keep,
            F.length(raw).alias("_bytes"),
            json_fields.parse(raw, table.fields).alias("_parsed"),
        )
        .withColumn(
            "_inspected", json_fields.inspect_corrupt_record(parsed, table.fields)
        )
        .select(*passthrough_columns, prevent_pushdown(F.struct(*fields)).alias("_row"))
        .select(*passthrough_columns, "_row.*")
    )


def decode_rows(
    messages: DataFrame, table: Table, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Apply `decode_json` and parse the date columns. Values that are not valid yyyy-MM-dd dates become null."""
    parsed_dates = {
        name: parse_message_date(F.col(name)) for name in table.date_columns
    }
    return decode_json(messages, table, keep).withColumns(parsed_dates)


def dates_as_timestamps(df: DataFrame, *tables: Table) -> DataFrame:
    """Convert the tables' date columns to midnight UTC timestamps, matching the lake's history tables."""
    return df.withColumns(
        {
            name: utc_midnight(F.col(name))
            for table in tables
            for name in table.date_columns
        }
    )


def encode_json(df: DataFrame, table: Table) -> DataFrame:
    """Encode each row as a keyed message with `topic`, `row_key`, `key_json` and `value_json`."""
    return df.select(
        F.lit(table.topic).alias("topic"),
        F.col(table.key).alias("row_key"),
        F.concat(F.lit(f'{{"{table.key}":'), table.key, F.lit("}")).alias("key_json"),
        json_fields.to_json_object(*table.columns).alias("value_json"),
    )


def split_dead_letters(
    messages: DataFrame,
    lake: Lake,
    tables: Sequence[Table] = TABLES,
    batch: Batch | None = None,
) -> None:
    """Decode and append valid messages to their tables, and append the rest unchanged to `DEAD_LETTER_TABLE`."""
    decoded_messages = union_all(
        decode_json(
            messages.where(F.col("topic") == table.topic),
            table,
            MESSAGE_COLUMNS,
            with_status=True,
        ).withColumn("table_name", F.lit(table.name))
        for table in tables
    )
    columns_by_table = {
        table.name: ["topic", *POSITION_COLUMNS, "msg_key", "status", *table.columns]
        for table in tables
    }
    destination = F.when(
        F.col("status").isin(*VALID_STATUSES), F.col("table_name")
    ).otherwise(DEAD_LETTER_TABLE)
    lake.append_routed(
        decoded_messages,
        destination,
        {**columns_by_table, DEAD_LETTER_TABLE: [*MESSAGE_COLUMNS, "status"]},
        batch,
    )


def profile_schema_drift(
    messages: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Count the top-level fields and JSON types observed in each table's topic.

    Messages are first grouped by shape (the payload with literals normalized), so only distinct shapes are parsed.
    """
    aggregations = [
        F.sum("message_count").alias("message_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    payload_shapes = (
        messages.where(F.col("topic").isin([table.topic for table in tables]))
        .withColumns(
            {
                "message_count": F.lit(1),
                "first_seen": F.col("msg_time"),
                "last_seen": F.col("msg_time"),
            }
        )
        .groupBy(
            "topic", json_fields.normalize_literals(F.col("msg_value")).alias("outline")
        )
        .agg(*aggregations)
    )

    entries = F.col("entries")
    names = F.col("entries.key")
    deduplicated_entries = F.when(
        F.size(F.array_distinct(names)) == F.size(names), entries
    ).otherwise(
        F.filter(
            entries,
            lambda entry, index: ~F.array_contains(
                F.slice(names, index + 2, F.size(names)), entry["key"]
            ),
        )
    )
    is_declared = any_of(
        (F.col("topic") == t.topic) & F.col("field_name").isin(t.columns)
        for t in tables
    )
    return (
        payload_shapes.withColumn("entries", json_fields.entries(F.col("outline")))
        .withColumn("entry", F.explode(deduplicated_entries))
        .withColumn("field_name", json_fields.strip_marker(F.col("entry.key")))
        .withColumn("value_kind", json_fields.get_json_type(F.col("entry.value")))
        .groupBy("topic", "field_name", "value_kind")
        .agg(*aggregations)
        .withColumn("is_declared", is_declared)
    )
