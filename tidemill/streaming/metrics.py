"""Windowed streaming aggregations.

The order metrics have three variants, which differ in how they handle late data:

- running totals include every order, however late, and overwrite the table after each batch;
- final metrics append each window once, when the watermark passes its end;
- metric updates emit a window whenever a batch changes it, until the watermark passes its end.
"""

from __future__ import annotations

from datetime import date
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.functions.dates import SECONDS_PER_DAY, month_start, utc_day, utc_midnight
from tidemill.operators.merge import stage_merge
from tidemill.operators.metrics import ALLOWED_LATENESS_DAYS, order_metrics
from tidemill.operators.topic_log import add_up_throughput, compute_throughput
from tidemill.schema import ORDER_METRICS, ORDERS
from tidemill.session import SHUFFLE_PARTITIONS, overriding
from tidemill.sources.lake import Batch, Lake
from tidemill.streaming.flows import APPEND, COMPLETE, UPDATE, Sink, start_flow

FINAL_METRICS = "final_order_metrics"
METRIC_UPDATES = "order_metric_updates"
TOPIC_THROUGHPUT = "topic_throughput"

# Order columns required to compute the metrics.
METRIC_INPUT = ORDERS.only("order_date", "total_amount")

# Tasks pre-aggregate their orders, so the state is one row per day regardless of volume. More
# partitions would only add files to every commit. A checkpoint retains its initial partition count.
STATE_PARTITIONS = 2
_QUERY_START_LOCK = Lock()

# Spark's watermark starts at the Unix epoch and would silently drop older orders, so dates are shifted forward.
_EPOCH_SHIFT_DAYS = (date(1970, 1, 1) - date.min).days


def start_small_aggregate(
    agg_df: DataFrame, sink: Sink, name: str, output_mode: str
) -> StreamingQuery:
    """Start a low-cardinality streaming aggregation with `STATE_PARTITIONS` shuffle partitions."""
    with _QUERY_START_LOCK, overriding(
        agg_df.sparkSession, {SHUFFLE_PARTITIONS: STATE_PARTITIONS}
    ):
        return sink.start(agg_df, name, output_mode)


def start_running_metrics(orders: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain daily metrics for all orders received so far in `ORDER_METRICS`."""
    return start_small_aggregate(order_metrics(orders), sink, ORDER_METRICS, COMPLETE)


def start_final_metrics(
    orders: DataFrame, sink: Sink, lateness_days: int = ALLOWED_LATENESS_DAYS
) -> StreamingQuery:
    """Append each daily window to `FINAL_METRICS` once it closes, evicting its state and dropping later arrivals."""
    return start_small_aggregate(
        _watermarked_metrics(orders, lateness_days), sink, FINAL_METRICS, APPEND
    )


def start_metric_updates(
    orders: DataFrame, sink: Sink, lateness_days: int = ALLOWED_LATENESS_DAYS
) -> StreamingQuery:
    """Append updated totals to `METRIC_UPDATES` whenever a batch contains orders for an open daily window."""
    return start_small_aggregate(
        _watermarked_metrics(orders, lateness_days), sink, METRIC_UPDATES, UPDATE
    )


METRIC_FORMS = {
    "running": start_running_metrics,
    "final": start_final_metrics,
    "updates": start_metric_updates,
}


def start_throughput(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain `TOPIC_THROUGHPUT` by merging each batch's aggregates into the affected monthly partitions.

    Lateness is unbounded, so windows never close. The table itself holds the state, since a
    state store would grow indefinitely and be written out in full after every batch.
    """
    table = lake.table(TOPIC_THROUGHPUT)
    table.create(compute_throughput(messages).schema)

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not table.version().has(batch):
            stage_merge(
                table,
                compute_throughput(batch_df),
                month_start(utc_day("window.start")),
                add_up_throughput,
            ).commit(batch)

    return start_flow(
        messages.select("topic", "msg_time", "msg_value"),
        lake,
        TOPIC_THROUGHPUT,
        merge_batch,
        every=every,
    )


def _watermarked_metrics(orders: DataFrame, lateness_days: int) -> DataFrame:
    def undo_epoch_shift(bound: str) -> Column:
        return F.timestamp_seconds(
            F.unix_seconds(f"window.{bound}") - _EPOCH_SHIFT_DAYS * SECONDS_PER_DAY
        ).alias(bound)

    shifted_orders = orders.withColumn(
        "order_date", utc_midnight(F.date_add("order_date", _EPOCH_SHIFT_DAYS))
    )
    metrics = order_metrics(
        shifted_orders.withWatermark("order_date", f"{lateness_days} days")
    )
    return metrics.withColumn(
        "window", F.struct(undo_epoch_shift("start"), undo_epoch_shift("end"))
    )
