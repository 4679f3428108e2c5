"""Streaming joins for orders, order items and cart lines."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.operators.joins import look_up
from tidemill.operators.json_messages import decode_rows
from tidemill.operators.requests import price_lines
from tidemill.runtime import cached, union_all
from tidemill.schema import ORDER_ITEMS, ORDERS, Table
from tidemill.sources.keyed_log import KeyedLog
from tidemill.sources.lake import Batch, Lake
from tidemill.sources.topics import Topics
from tidemill.streaming.flows import start_flow

ORDER_LINES = "order_lines"
PRICED_LINES = "priced_lines"
UNPRICED_LINES = "unpriced_lines"
_SEEN_ORDERS = "order_lines_orders"
_SEEN_ITEMS = "order_lines_items"

_PAIR_COLUMNS = (
    *("order_partition", "order_offset", "item_partition", "item_offset"),
    *(
        "order_id",
        "customer_id",
        "order_date",
        "item_id",
        "product_id",
        "quantity",
        "unit_price",
    ),
)


def start_pricing(
    lines: DataFrame, products: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append cart lines to `PRICED_LINES`, or to `UNPRICED_LINES` if the product is unknown."""
    target_table = F.when(F.col("price").isNull(), UNPRICED_LINES).otherwise(
        PRICED_LINES
    )
    columns_by_table = {
        PRICED_LINES: [*lines.columns, "price", "line_amount"],
        UNPRICED_LINES: lines.columns,
    }
    lake.create(price_lines(lines, products), columns_by_table)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        lake.append_routed(
            price_lines(batch_df, products), target_table, columns_by_table, batch
        )

    return start_flow(lines, lake, PRICED_LINES, write_batch, every=every)


def start_order_lines(
    topics: Topics,
    lake: Lake,
    tolerance: timedelta = timedelta(hours=1),
    every: str | None = None,
) -> StreamingQuery:
    """Join order and item messages on `order_id` and append pairs at most `tolerance` apart to `ORDER_LINES`.

    Late data must never be dropped, so a state store would have to retain both topics indefinitely.
    Messages are buffered in lake tables instead. Each batch is joined with earlier messages for the
    same orders, and a pair is emitted once both sides have arrived.
    """
    orders = _read_timestamped_messages(
        topics, ORDERS.only("customer_id", "order_date"), "order"
    )
    items = _read_timestamped_messages(topics, ORDER_ITEMS, "item").withColumnsRenamed(
        {"id": "item_id", "price": "unit_price"}
    )
    combined_df = union_all([orders, items])
    tolerance_micros = tolerance // timedelta(microseconds=1)
    lake.create(combined_df, {ORDER_LINES: _PAIR_COLUMNS})
    seen_orders = KeyedLog(lake, _SEEN_ORDERS, "order_id", orders.schema)
    seen_items = KeyedLog(lake, _SEEN_ITEMS, "order_id", items.schema)

    def join_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            new_orders = batch_df.where(F.col("item_time").isNull()).select(
                orders.columns
            )
            new_items = batch_df.where(F.col("item_time").isNotNull()).select(
                items.columns
            )
            new_order_pairs = _join_orders_to_items(
                new_orders,
                new_items.union(seen_items.matching(new_orders)),
                tolerance_micros,
            )
            seen_order_pairs = _join_orders_to_items(
                seen_orders.matching(new_items), new_items, tolerance_micros
            )
            # Write the join output first, so a replayed batch never matches its own buffered messages.
            lake.table(ORDER_LINES).append(
                new_order_pairs.union(seen_order_pairs), batch
            )
            seen_orders.append(new_orders)
            seen_items.append(new_items)

    return start_flow(combined_df, lake, ORDER_LINES, join_batch, every=every)


def _read_timestamped_messages(topics: Topics, table: Table, prefix: str) -> DataFrame:
    metadata_columns = [
        F.col("msg_partition").alias(f"{prefix}_partition"),
        F.col("msg_offset").alias(f"{prefix}_offset"),
        F.unix_micros("msg_time").alias(f"{prefix}_time"),
    ]
    return decode_rows(topics.stream(table.topic), table, metadata_columns).where(
        F.col("order_id").isNotNull()
    )


def _join_orders_to_items(
    orders: DataFrame, items: DataFrame, tolerance_micros: int
) -> DataFrame:
    """Range join on `order_id` and a time bin, so a hot order key is only compared with items close in time."""

    def to_time_bin(timestamp: Column) -> Column:
        return F.floor(timestamp / (2 * tolerance_micros + 1))

    order_time = F.col("order_time")
    orders = orders.withColumn(
        "period",
        F.explode(
            F.sequence(
                to_time_bin(order_time - tolerance_micros),
                to_time_bin(order_time + tolerance_micros),
            )
        ),
    )
    items = items.withColumn("period", to_time_bin(F.col("item_time")))
    candidates = look_up(items, orders, ["order_id", "period"], "item_offset")
    return candidates.where(
        F.abs(order_time - F.col("item_time")) <= tolerance_micros
    ).select(*_PAIR_COLUMNS)
