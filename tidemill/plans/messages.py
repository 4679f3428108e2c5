"""Jobs that encode and decode topic messages, rebuild table state from them, and audit topic logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.dates import parse_message_date, utc_midnight
from tidemill.operators import (
    avro_messages,
    constraints,
    flow_audits,
    json_messages,
    topic_log,
    topic_state,
)
from tidemill.operators.metrics import (
    flatten_window,
    compute_lateness_by_day,
    order_metrics,
)
from tidemill.runtime import union_all
from tidemill.schema import ORDERS, PRODUCTS, TABLES, TABLES_BY_NAME, column_types
from tidemill.sources.dataset import Dataset
from tidemill.sources.lake import Lake
from tidemill.sources.registry import SchemaRegistry
from tidemill.sources.topics import POSITION_COLUMNS
from tidemill.streaming import ingest
from tidemill.streaming.flows import await_flows

TOPICS = [table.topic for table in TABLES]
_ORDER_METRICS_PROJECTION = ORDERS.only("order_date", "total_amount")


def multi_topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw messages from all four table topics, with hex-encoded keys and values."""
    return topic_log.hex_encode_messages(
        Dataset(spark, data_dir).avro_topics().read(*TOPICS)
    )


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the orders topic into typed columns, keeping the key and position for deletes and ordering."""
    metadata_columns = [
        *POSITION_COLUMNS,
        "msg_time",
        json_messages.message_key(ORDERS).alias("row_key"),
        json_messages.is_tombstone().alias("is_tombstone"),
    ]
    return json_messages.decode_json(
        Dataset(spark, data_dir).json_topics().read(ORDERS.topic),
        ORDERS,
        metadata_columns,
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each source row as a keyed JSON message to backfill the topics from a snapshot."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        json_messages.encode_json(dataset.stored(table), table) for table in TABLES
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order message's raw date string and parsed event time (null if unparseable)."""
    messages = Dataset(spark, data_dir).json_topics().read(ORDERS.topic)
    decoded = json_messages.decode_json(
        messages, ORDERS.only("order_date"), POSITION_COLUMNS
    )
    date_text = F.col("order_date")
    event_time = utc_midnight(parse_message_date(date_text))
    return decoded.select(
        *POSITION_COLUMNS, date_text.alias("date_text"), event_time.alias("event_time")
    )


def decode_error_split(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Decode and write valid messages, route the rest to the dead-letter table, and return each message's status."""
    lake = Lake(spark, lake_dir)
    dataset = Dataset(spark, data_dir)
    await_flows(ingest.start_dead_letter_split(dataset.json_topics(), lake))
    return union_all(
        lake.read(name).select(
            "topic",
            *POSITION_COLUMNS,
            "status",
            F.lit(name in TABLES_BY_NAME).alias("is_good"),
        )
        for name in (*TABLES_BY_NAME, json_messages.DEAD_LETTER_TABLE)
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types observed in the JSON topics, including undeclared fields."""
    return json_messages.profile_schema_drift(
        Dataset(spark, data_dir).json_topics().read()
    )


def avro_topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the Avro orders topic across schema versions, with a failure reason for each invalid frame."""
    dataset = Dataset(spark, data_dir)
    messages = dataset.avro_topics().read(ORDERS.topic)
    columns = {**column_types([ORDERS]), "channel": "string"}
    registry = SchemaRegistry.for_frames(dataset.schemas(), messages, "msg_value")
    return avro_messages.decode_avro(messages, registry, columns, POSITION_COLUMNS)


def consume_avro_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render all messages from the four Avro topics in readable form, flagging those that fail to decode."""
    dataset = Dataset(spark, data_dir)
    messages = dataset.avro_topics().read(*TOPICS)
    registry = SchemaRegistry.for_frames(
        dataset.schemas(), messages, "msg_key", "msg_value"
    )
    return avro_messages.render_messages(messages, registry)


def publish_change_topics(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish change events as Avro messages to one log per topic, and return the messages hex-encoded."""
    lake = Lake(spark, lake_dir)
    dataset = Dataset(spark, data_dir)
    await_flows(
        ingest.start_topic_logs(
            dataset.stream("change_events"),
            SchemaRegistry.for_topics(dataset.schemas()),
            lake,
        )
    )
    published = topic_log.hex_encode_messages(
        union_all(lake.read(topic) for topic in TOPICS)
    )
    return published.select(
        F.col("msg_offset").alias("change_seq"), "topic", "key_hex", "value_hex"
    )


def cdc_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild current product state from the products topic, with the offset of each product's latest message."""
    messages = Dataset(spark, data_dir).json_topics().read(PRODUCTS.topic)
    return topic_state.get_current_state(messages, PRODUCTS).drop("msg_partition")


def current_daily_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics from each order's latest message to avoid double-counting updates and redeliveries."""
    messages = Dataset(spark, data_dir).json_topics().read(ORDERS.topic)
    return flatten_window(
        order_metrics(
            topic_state.get_current_state(messages, _ORDER_METRICS_PROJECTION)
        )
    )


def lake_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the tables rebuilt from topics, where referential integrity is not enforced."""
    return topic_state.find_orphans(Dataset(spark, data_dir).json_topics())


def lake_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all violations of source constraints in the tables rebuilt from topics."""
    topics = Dataset(spark, data_dir).json_topics()
    rebuilt_tables = {
        table.name: topic_state.get_current_state(topics.read(table.topic), table)
        for table in TABLES
    }
    return constraints.find_constraint_violations(rebuilt_tables)


def late_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orders and sales per day that a strictly enforced one-day watermark would drop."""
    messages = Dataset(spark, data_dir).json_topics().read(ORDERS.topic)
    return compute_lateness_by_day(
        json_messages.decode_rows(messages, _ORDER_METRICS_PROJECTION, ["msg_time"])
    )


def topic_compaction(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write a log compacted to the latest message per key, and list the retained messages."""
    compacted_table = Lake(spark, lake_dir).table("compacted_messages")
    compacted_table.replace(
        topic_log.compact(Dataset(spark, data_dir).json_topics().read())
    )
    value_bytes = F.length("msg_value").cast("bigint").alias("value_bytes")
    return compacted_table.read().select(
        "topic", *POSITION_COLUMNS, "msg_time", value_bytes, "superseded"
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the message count, offset gaps and duplicate messages for each topic partition."""
    return topic_log.audit_offsets(Dataset(spark, data_dir).json_topics().read())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot keys in each topic partition, with approximate message counts."""
    return topic_log.hot_keys(Dataset(spark, data_dir).json_topics().read())


def topic_silence_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a partition was idle for over a day, and report activity on the topic's other partitions."""
    return flow_audits.find_idle_periods(Dataset(spark, data_dir).json_topics().read())


def change_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose change events were lost, duplicated or altered between capture and the topics."""
    dataset = Dataset(spark, data_dir)
    events = dataset.read("change_events")
    topics = dataset.json_topics()
    return union_all(
        flow_audits.find_delivery_mismatches(events, topics.read(table.topic), table)
        for table in TABLES
    )
