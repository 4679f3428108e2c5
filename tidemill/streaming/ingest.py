"""Ingest CDC topics into append-only history tables, optionally alongside the daily metrics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.operators.avro_messages import (
    UNENCODABLE_TABLE,
    assign_topic_offsets,
    decode_avro_rows,
    encode_changes,
    publish_changes,
)
from tidemill.operators.json_messages import (
    DEAD_LETTER_TABLE,
    dates_as_timestamps,
    decode_rows,
    split_dead_letters,
)
from tidemill.operators.maintenance import build_customer_history
from tidemill.operators.metrics import order_metrics
from tidemill.runtime import create_small_df
from tidemill.schema import CUSTOMERS, ORDER_METRICS, ORDERS, TABLES, Table
from tidemill.sources.lake import Lake
from tidemill.sources.registry import SchemaRegistry
from tidemill.sources.topics import MESSAGE_COLUMNS, ArchivedTopics, Topics
from tidemill.streaming.flows import FormatSink, LakeSink, Sink, await_flows, start_flow
from tidemill.streaming.metrics import METRIC_INPUT, start_running_metrics

CUSTOMER_HISTORY = "customer_history"
PUBLISHED_TOPICS = "topics"

# Decodes topic messages into table rows: `decode_rows` for JSON, or `avro_decoder(...)` for Avro.
Decoder = Callable[[DataFrame, Table], DataFrame]


def avro_decoder(registry: SchemaRegistry) -> Decoder:
    return partial(decode_avro_rows, registry=registry)


def build_history_rows(
    messages: DataFrame, table: Table, decode: Decoder = decode_rows
) -> DataFrame:
    """Return one row per message, with dates cast to timestamps. Updates add new rows; tombstones add null rows."""
    return dates_as_timestamps(decode(messages, table), table)


def start_ingest(
    topics: Topics, table: Table, sink: Sink, decode: Decoder = decode_rows
) -> StreamingQuery:
    """Append every message from a table's topic to the sink table of the same name."""
    return sink.start(
        build_history_rows(topics.stream(table.topic), table, decode), table.name
    )


def start_all(
    topics: Topics,
    *sinks: Sink,
    tables: Sequence[Table] = TABLES,
    decode: Decoder = decode_rows,
    metrics: Sequence[Callable[[DataFrame, Sink], StreamingQuery]] = (
        start_running_metrics,
    ),
) -> list[StreamingQuery]:
    """Start concurrent queries for table ingestion and daily metrics, each with its own checkpoint."""
    orders = decode(topics.stream(ORDERS.topic), METRIC_INPUT)
    start_fns = [
        partial(start_metrics, orders, sink)
        for sink in sinks
        for start_metrics in metrics
    ]
    start_fns += [
        partial(start_ingest, topics, table, sink, decode)
        for sink in sinks
        for table in tables
    ]
    queries = []
    with ExitStack() as on_failure:
        for start_fn in start_fns:
            queries.append(start_fn())
            on_failure.callback(queries[-1].stop)
        on_failure.pop_all()
    return queries


def rebuild_lake(topics: Topics, lake: Lake, decode: Decoder = decode_rows) -> None:
    """Rebuild the tables written by `start_all` in a single batch from the current topic contents.

    No checkpoints are written, so use this only for full refreshes, not for a lake that streaming queries will resume.
    """
    history_dfs = {
        table.name: build_history_rows(topics.read(table.topic), table, decode)
        for table in TABLES
    }
    lake.replace(history_dfs)
    lake.table(ORDER_METRICS).replace(order_metrics(lake.read(ORDERS.name)))


def start_customer_history(topics: Topics, sink: Sink) -> StreamingQuery:
    """Append the customers topic to `CUSTOMER_HISTORY`, including the message keys and offsets needed for erasure."""
    return sink.start(
        build_customer_history(topics.stream(CUSTOMERS.topic)), CUSTOMER_HISTORY
    )


def start_dead_letter_split(
    topics: Topics, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Decode and append valid JSON messages to their tables, routing the rest to the dead-letter table."""
    messages = topics.stream(*[table.topic for table in TABLES])
    return _start_routing(
        messages, lake, DEAD_LETTER_TABLE, partial(split_dead_letters, lake=lake), every
    )


def start_topic_logs(
    events: DataFrame, registry: SchemaRegistry, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append change events as Avro messages to one lake table per topic, quarantining those that match no schema."""
    return _start_routing(
        events,
        lake,
        UNENCODABLE_TABLE,
        partial(publish_changes, registry=registry, lake=lake),
        every,
    )


def _start_routing(
    df: DataFrame, lake: Lake, last_table: str, write_fn: Callable, every: str | None
) -> StreamingQuery:
    """Start a query that writes to multiple tables via `write_fn`. An initial empty write creates them up front."""
    if not lake.table(last_table).exists():
        write_fn(create_small_df(lake.spark, [], df.schema))
    return start_flow(
        df,
        lake,
        last_table,
        lambda batch_df, batch: write_fn(batch_df, batch=batch),
        every=every,
    )


def start_publishing(
    events: DataFrame, registry: SchemaRegistry, root: str, every: str | None = None
) -> StreamingQuery:
    """Publish a stream of change events as Avro messages to an archive partitioned by topic."""
    encoded_df = encode_changes(assign_topic_offsets(events), registry)
    encoding_error = F.raise_error(
        F.format_string("Change %d fits no schema of its topic.", "change_seq")
    )
    messages = encoded_df.withColumn(
        "msg_key",
        F.when(F.col("is_encoded"), F.col("msg_key")).otherwise(encoding_error),
    )
    archive_sink = FormatSink(root, every=every, partition_by=["topic"])
    return archive_sink.start(messages.select(*MESSAGE_COLUMNS), PUBLISHED_TOPICS)


def run_from_changes(
    events: DataFrame, topics_root: str, lake: Lake, every: str | None = None
) -> None:
    """Run the end-to-end pipeline: change events to topics, topics to history tables, and orders to metrics.

    Topics are stored under `topics_root`. Like a broker, it is external to the lake, so a lake
    restored from a backup can catch up by replaying the topics.
    """
    registry = SchemaRegistry.for_tables()
    archive_path = f"{topics_root}/{PUBLISHED_TOPICS}"
    publish_query = start_publishing(events, registry, topics_root, every)
    try:
        if every is None:
            await_flows(publish_query)
        ingest_queries = start_all(
            ArchivedTopics(lake.spark, archive_path),
            LakeSink(lake, every),
            decode=avro_decoder(registry),
        )
        await_flows(publish_query, *ingest_queries)
    finally:
        publish_query.stop()
