"""Streaming queries over Avro topics. Schemas are reloaded for each micro-batch, so new ones apply immediately."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.functions.avro import UNKNOWN_SCHEMA
from tidemill.functions.logic import first_match
from tidemill.operators.avro_messages import (
    decode_avro,
    decode_avro_rows,
    is_decode_error,
    render_messages,
)
from tidemill.operators.inspection import Show, preview_text, to_console
from tidemill.operators.json_messages import dates_as_timestamps
from tidemill.operators.metrics import (
    add_orders_to_metrics,
    order_metrics,
    with_corrections,
)
from tidemill.operators.topic_log import TOPIC_PARTITION_KEY
from tidemill.runtime import materialize, union_all
from tidemill.schema import ORDER_METRICS, ORDERS, TABLES, column_types
from tidemill.sources.lake import Batch, Lake
from tidemill.sources.registry import SchemaRegistry
from tidemill.sources.topics import MESSAGE_COLUMNS, POSITION_COLUMNS, Topics
from tidemill.streaming.flows import LakeSink, ReplannedFlow, start_flow
from tidemill.streaming.metrics import METRIC_FORMS, METRIC_INPUT

BAD_FRAMES = "bad_frames"
REPLAYED = "replayed"
_TOPICS = [table.topic for table in TABLES]
_INGESTED_COLUMNS = {
    table.name: [*POSITION_COLUMNS, "schema_id", *table.columns] for table in TABLES
}
_BAD_FRAME_COLUMNS = [*MESSAGE_COLUMNS, "status"]

# Loads the current contents of the schema registry table.
SchemaLoader = Callable[[], DataFrame]


def start_avro_ingest(
    source: Topics,
    load_schemas: SchemaLoader,
    lake: Lake,
    with_metrics: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest the four topics in a single pass, preserving each message's partition and offset.

    Messages that fail to decode are written unchanged to the `BAD_FRAMES` dead-letter table.
    Set `with_metrics` to also maintain running daily metrics for the ingested orders.
    """
    messages_df = source.stream(*_TOPICS)
    table_columns = _INGESTED_COLUMNS | {BAD_FRAMES: _BAD_FRAME_COLUMNS}
    lake.create(
        _decode_messages(messages_df, SchemaRegistry.for_tables()), table_columns
    )
    if with_metrics and not lake.table(ORDER_METRICS).exists():
        _rebuild_metrics(lake)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        registry = SchemaRegistry.for_frames(load_schemas(), batch_df, "msg_value")
        lake.append_routed(
            _decode_messages(batch_df, registry),
            _destination_table(),
            table_columns,
            batch,
        )
        if with_metrics:
            add_orders_to_metrics(
                lake.table(ORDER_METRICS),
                _decode_messages(
                    batch_df.where(F.col("topic") == ORDERS.topic), registry
                ),
                batch,
            )

    return start_flow(messages_df, lake, "avro_topics", write_batch, every=every)


def start_avro_metrics(
    source: Topics,
    load_schemas: SchemaLoader,
    lake: Lake,
    metric_form: str,
    every: str | None = None,
) -> ReplannedFlow:
    """Start a query that maintains one of the `METRIC_FORMS` from the orders topic.

    The aggregates live in Spark's state store, so decoding is part of the query plan and a new schema needs a restart.
    """

    def start_query(
        registry: SchemaRegistry, check_schemas: Callable[[], None]
    ) -> StreamingQuery:
        orders_df = decode_avro_rows(
            source.stream(ORDERS.topic), METRIC_INPUT, registry=registry
        )
        return METRIC_FORMS[metric_form](
            orders_df, LakeSink(lake, every, check_schemas)
        )

    return ReplannedFlow(lambda: SchemaRegistry.for_topics(load_schemas()), start_query)


def replay_bad_frames(load_schemas: SchemaLoader, lake: Lake) -> int:
    """Ingest dead-lettered messages whose schema is now registered, mark them `REPLAYED`, and return their count.

    Messages already in their target table are not appended again, so an interrupted replay is safe to retry.
    """
    dead_letter_table = lake.table(BAD_FRAMES)
    base_version = dead_letter_table.version()
    has_unknown_schema = F.col("status") == UNKNOWN_SCHEMA
    dead_letter_df = dead_letter_table.read()
    pending_df = dead_letter_df.where(has_unknown_schema)
    retried_df = materialize(
        _decode_messages(
            pending_df,
            SchemaRegistry.for_frames(load_schemas(), pending_df, "msg_value"),
        ),
        "replay",
    )
    if retried_df.where(~has_unknown_schema).isEmpty():
        return 0

    def get_missing_records(table_name: str) -> DataFrame:
        recovered_df = retried_df.where(_destination_table() == table_name)
        return recovered_df.join(
            lake.read(table_name), list(POSITION_COLUMNS), "anti"
        ).select(_INGESTED_COLUMNS[table_name])

    lake.append(
        {
            table_name: get_missing_records(table_name)
            for table_name in _INGESTED_COLUMNS
        }
    )
    if lake.table(ORDER_METRICS).exists():
        _rebuild_metrics(lake)
    updated_df = retried_df.withColumn(
        "status", F.when(is_decode_error(), F.col("status")).otherwise(REPLAYED)
    )
    dead_letter_table.replace(
        dead_letter_df.where(~has_unknown_schema).unionByName(
            updated_df.select(_BAD_FRAME_COLUMNS)
        ),
        based_on=base_version,
    )
    return retried_df.where(~is_decode_error()).count()


def start_consumer(
    source: Topics,
    load_schemas: SchemaLoader,
    group_id: str,
    lake: Lake,
    show: Show = to_console,
    every: str | None = None,
) -> StreamingQuery:
    """Append all messages from the four topics to a consumer group's table in readable form, and preview each batch.

    A new group starts from the earliest offsets; an existing group resumes from its checkpoint.
    """
    messages_df = source.stream(*_TOPICS)
    output_table = lake.table(_output_name(group_id))
    output_table.create(
        render_messages(messages_df, SchemaRegistry.for_tables()).schema
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not output_table.version().has(batch):
            staged = output_table.stage(
                render_messages(
                    batch_df,
                    SchemaRegistry.for_frames(
                        load_schemas(), batch_df, "msg_key", "msg_value"
                    ),
                )
            )
            output_table.commit(staged, batch)
            show(
                preview_text(
                    f"{group_id}, batch {batch.number}", output_table.scan(staged)
                )
            )

    return start_flow(
        messages_df, lake, _output_name(group_id), write_batch, every=every
    )


def read_consumed_messages(group_id: str, lake: Lake) -> DataFrame:
    """Read all messages that a consumer group has consumed so far."""
    return lake.read(_output_name(group_id))


def get_consumer_group_offsets(
    consumed_df: DataFrame, messages_df: DataFrame
) -> DataFrame:
    """Return a consumer group's message counts, `next_offset`, and lag behind `messages_df` per topic partition."""
    status = F.col("status")
    return (
        union_all(
            [
                consumed_df.select(*TOPIC_PARTITION_KEY, "msg_offset", status),
                messages_df.select(*TOPIC_PARTITION_KEY),
            ]
        )
        .groupBy(*TOPIC_PARTITION_KEY)
        .agg(
            F.count(status).alias("consumed"),
            F.count_if(status == "bad").alias("bad_messages"),
            F.count_if(status == "tombstone").alias("tombstones"),
            (F.max("msg_offset") + 1).alias("next_offset"),
            (F.count_if(status.isNull()) - F.count(status)).alias("lag_messages"),
        )
    )


def _decode_messages(messages_df: DataFrame, registry: SchemaRegistry) -> DataFrame:
    return dates_as_timestamps(
        decode_avro(messages_df, registry, column_types(), MESSAGE_COLUMNS), *TABLES
    )


def _destination_table() -> Column:
    return first_match(
        [
            (is_decode_error(), BAD_FRAMES),
            *[(F.col("topic") == table.topic, table.name) for table in TABLES],
        ]
    )


def _rebuild_metrics(lake: Lake) -> None:
    """Recompute the metrics from the ingested orders, marking their batches as committed to avoid double counting."""
    orders_table = lake.table(ORDERS.name)
    metrics_table = lake.table(ORDER_METRICS)
    orders_version = orders_table.version()
    base_version = metrics_table.version()
    staged = metrics_table.stage(
        with_corrections(
            order_metrics(orders_table.scan(orders_version)), metrics_table
        )
    )
    metrics_table.commit(
        staged,
        *[Batch(*batch) for batch in orders_version.batches.items()],
        drop=base_version.parts,
        based_on=base_version,
    )


def _output_name(group_id: str) -> str:
    return f"consumed_by_{group_id}"
