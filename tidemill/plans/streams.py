"""Streaming jobs. Each processes all available input from the beginning and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.changes import unwrap_envelopes
from tidemill.operators.inspection import control_totals
from tidemill.operators.json_messages import decode_rows
from tidemill.operators.metrics import flatten_window
from tidemill.operators.topic_log import TOPIC_PARTITION_KEY, hex_encode_messages
from tidemill.runtime import scratch_path, union_all
from tidemill.schema import (
    CUSTOMERS,
    LAKE_TABLES,
    ORDER_ITEMS,
    ORDER_METRICS,
    ORDERS,
    PRODUCTS,
    TABLES_BY_NAME,
    Table,
    column_types,
)
from tidemill.sources.dataset import Dataset
from tidemill.sources.lake import Lake
from tidemill.sources.topics import POSITION_COLUMNS
from tidemill.streaming import avro_topics, changes, ingest, metrics, orders, stock
from tidemill.streaming.flows import (
    COMPLETE,
    FormatSink,
    LakeSink,
    PreviewSink,
    await_flows,
)


def ingest_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the customers topic into an append-only table, casting registration dates to timestamps."""
    return _ingest(spark, data_dir, CUSTOMERS, lake_dir)


def ingest_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the products topic into an append-only table, with a row for every stock or price change."""
    return _ingest(spark, data_dir, PRODUCTS, lake_dir)


def ingest_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the orders topic into an append-only table, casting order dates to timestamps."""
    return _ingest(spark, data_dir, ORDERS, lake_dir)


def ingest_order_items(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the order items topic into an append-only table."""
    return _ingest(spark, data_dir, ORDER_ITEMS, lake_dir)


def _ingest(
    spark: SparkSession, data_dir: str, table: Table, lake_dir: str | None
) -> DataFrame:
    lake = Lake(spark, lake_dir)
    await_flows(
        ingest.start_ingest(
            Dataset(spark, data_dir).json_topics(), table, LakeSink(lake)
        )
    )
    return lake.read(table.name)


def stream_order_metrics(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain daily order counts and sales from the orders topic. Messages are not deduplicated."""
    lake = Lake(spark, lake_dir)
    messages = Dataset(spark, data_dir).json_topics().stream(ORDERS.topic)
    await_flows(
        metrics.start_running_metrics(
            decode_rows(messages, metrics.METRIC_INPUT), LakeSink(lake)
        )
    )
    return flatten_window(lake.read(ORDER_METRICS))


def run_all_streams(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the four ingestion streams and the daily metrics concurrently, and return control totals per table."""
    lake = Lake(spark, lake_dir)
    await_flows(
        *ingest.start_all(Dataset(spark, data_dir).json_topics(), LakeSink(lake))
    )
    totals = control_totals({name: lake.read(name) for name in LAKE_TABLES})
    return totals.select("table_name", "row_count", "keyed_rows", "amount_sum")


def ingest_avro_topics(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the four Avro topics, quarantining invalid messages, and return the union of the four tables."""
    lake = Lake(spark, lake_dir)
    dataset = Dataset(spark, data_dir)
    await_flows(
        avro_topics.start_avro_ingest(dataset.avro_topics(), dataset.schemas, lake)
    )
    ingested = union_all(
        lake.read(name).withColumn("table_name", F.lit(name)) for name in TABLES_BY_NAME
    )
    return ingested.select("table_name", *POSITION_COLUMNS, *column_types())


def changes_to_order_metrics(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest change events into the lake via topics stored alongside it, and return the daily metrics."""
    lake = Lake(spark, lake_dir)
    ingest.run_from_changes(
        Dataset(spark, data_dir).stream("change_events"), f"{lake.root}-topics", lake
    )
    return flatten_window(lake.read(ORDER_METRICS))


def preview_stream_sink(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return every micro-batch of the five flows as JSON: new rows for the four tables, all totals for the metrics."""
    sink = PreviewSink(Lake(spark, lake_dir))
    await_flows(*ingest.start_all(Dataset(spark, data_dir).json_topics(), sink))
    return union_all(sink.read(name) for name in LAKE_TABLES)


def topic_stream_scan(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Archive raw messages from the products topic, starting at the earliest offset."""
    lake = Lake(spark, lake_dir)
    messages = Dataset(spark, data_dir).json_topics().stream(PRODUCTS.topic)
    await_flows(LakeSink(lake).start(messages, PRODUCTS.topic))
    return hex_encode_messages(lake.read(PRODUCTS.topic))


def append_stream_sink(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append unwrapped order change events to a plain Parquet directory for external consumers."""
    sink = FormatSink(lake_dir or scratch_path(spark, "export"))
    await_flows(
        sink.start(
            unwrap_envelopes(Dataset(spark, data_dir).stream("change_events"), ORDERS),
            ORDERS.name,
        )
    )
    return sink.read(spark, ORDERS.name)


def complete_stream_sink(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Track read progress per topic partition in complete mode, overwriting the table after each micro-batch."""
    lake = Lake(spark, lake_dir)
    messages = Dataset(spark, data_dir).json_topics().stream()
    progress = messages.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.count("*").alias("message_count"), F.max("msg_offset").alias("last_offset")
    )
    await_flows(
        metrics.start_small_aggregate(
            progress, LakeSink(lake), "topic_progress", COMPLETE
        )
    )
    return lake.read("topic_progress")


def stream_cdc_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge each micro-batch of change events into a lake table and return the current customers."""
    lake = Lake(spark, lake_dir)
    await_flows(
        changes.start_mirror(
            Dataset(spark, data_dir).stream("change_events"), CUSTOMERS, lake
        )
    )
    return changes.read_mirror(lake, CUSTOMERS)


def stream_dedup_changes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate the change stream into a log that contains each event exactly once."""
    lake = Lake(spark, lake_dir)
    await_flows(
        changes.start_change_log(Dataset(spark, data_dir).stream("change_events"), lake)
    )
    return lake.read(changes.CHANGE_LOG).drop("ts_ms", "row_before", "row_after")


def stream_net_order_metrics(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain daily order counts and sales in cents, net of order updates, date changes and cancellations."""
    lake = Lake(spark, lake_dir)
    await_flows(
        changes.start_net_metrics(
            Dataset(spark, data_dir).stream("change_events"), lake
        )
    )
    return flatten_window(lake.read(changes.NET_METRICS))


def stream_order_item_join(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Join the order and item streams on order ID, matching messages sent within an hour of each other."""
    lake = Lake(spark, lake_dir)
    await_flows(orders.start_order_lines(Dataset(spark, data_dir).json_topics(), lake))
    return lake.read(orders.ORDER_LINES)


def stream_price_order_items(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Enrich incoming cart lines with product prices, quarantining lines with unknown products."""
    lake = Lake(spark, lake_dir)
    dataset = Dataset(spark, data_dir)
    await_flows(
        orders.start_pricing(
            dataset.stream("cart_lines"), dataset.stored(PRODUCTS), lake
        )
    )
    return lake.read(orders.PRICED_LINES).drop("customer_id", "requested_at")


def stream_stock_levels(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply streamed stock adjustments exactly once and in order, and return each product's stock level."""
    lake = Lake(spark, lake_dir)
    dataset = Dataset(spark, data_dir)
    await_flows(
        stock.start_stock_levels(
            dataset.stream("stock_deltas"), dataset.stored(PRODUCTS), lake
        )
    )
    return stock.read_stock_levels(lake)


def stream_topic_throughput(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count messages, tombstones and bytes per topic in one-hour windows that slide every 15 minutes."""
    lake = Lake(spark, lake_dir)
    await_flows(
        metrics.start_throughput(Dataset(spark, data_dir).json_topics().stream(), lake)
    )
    return flatten_window(lake.read(metrics.TOPIC_THROUGHPUT))
