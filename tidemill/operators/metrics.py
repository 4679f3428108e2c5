"""Time-series metrics for order counts and sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.dates import utc_day, utc_midnight
from tidemill.operators.ordering import OrderedRows
from tidemill.runtime import materialize
from tidemill.sources.lake import Batch, LakeTable

# The duration of a metrics window, and how far an order may lag behind the latest order seen.
WINDOW_DURATION = "1 day"
ALLOWED_LATENESS_DAYS = 1


def order_metrics(orders: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """Compute `order_count` and `total_sales` per tumbling `window` of `order_date`, in batch or streaming.

    `order_date` may be a date or a timestamp; orders where it is null are excluded. An order with a
    null id is not counted, but its amount is included in the sum.
    """
    event_time = F.col("order_date")
    if dict(orders.dtypes)["order_date"] == "date":
        event_time = utc_midnight(event_time)
    return orders.groupBy(F.window(event_time, duration)).agg(
        F.count("order_id").alias("order_count"),
        F.sum("total_amount").alias("total_sales"),
    )


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the `window` struct with `window_start` and `window_end` columns."""
    bounds = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
    return df.select(
        [
            column
            for name in df.columns
            for column in (bounds if name == "window" else [name])
        ]
    )


def backfill(
    metrics: LakeTable, orders: DataFrame, start_date: date, end_date: date
) -> None:
    """Recompute stored daily metrics from `orders` for an inclusive date range, leaving other days unchanged.

    The results are also saved to a corrections table. Streams publish those instead of their own values, so
    a backfilled day changes only through another backfill.
    """
    version = metrics.version()
    current = metrics.read()
    corrections = _corrections_table(metrics)
    days = orders.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("day")
    )
    windows = days.where(F.col("day").between(start_date, end_date)).select(
        F.window(utc_midnight(F.col("day")), WINDOW_DURATION)
    )
    recomputed = order_metrics(
        orders.where(F.col("order_date").between(start_date, end_date))
    )
    corrected = windows.join(recomputed, "window", "left")
    if corrections.exists():
        corrected = corrected.union(
            corrections.read().where(
                ~utc_day("window.start").between(start_date, end_date)
            )
        )
    corrections.replace(corrected)
    metrics.replace(with_corrections(current, metrics), based_on=version)


def with_corrections(df: DataFrame, metrics: LakeTable) -> DataFrame:
    """Override days in `df` with the backfill corrections for `metrics`. Backfilled days with no orders are dropped."""
    if not _corrections_table(metrics).exists():
        return df
    corrections = _corrections_table(metrics).read()
    return df.join(corrections, "window", "anti").unionByName(
        corrections.where("order_count IS NOT NULL")
    )


def add_orders_to_metrics(metrics: LakeTable, orders: DataFrame, batch: Batch) -> None:
    """Idempotently add a batch of orders to the stored daily metrics."""
    if (version := metrics.version()).has(batch):
        return
    combined = metrics.scan(version).unionByName(order_metrics(orders))
    totals = combined.groupBy("window").agg(
        *[F.sum(name).alias(name) for name in ("order_count", "total_sales")]
    )
    metrics.commit(
        metrics.stage(with_corrections(totals, metrics)),
        batch,
        drop=version.parts,
        based_on=version,
    )


def _corrections_table(metrics: LakeTable) -> LakeTable:
    return metrics.sibling("corrections")


def compute_daily_totals(orders: DataFrame) -> DataFrame:
    """Compute `order_count` and `total_sales` for each `order_date` that has orders."""
    return orders.groupBy("order_date").agg(
        F.count("*").alias("order_count"), F.sum("total_amount").alias("total_sales")
    )


def compute_rolling_sales(orders: DataFrame, days: int = 7) -> DataFrame:
    """Compute gap-filled daily totals, their rolling sums over the last `days` days, and cumulative sales.

    The windows run over one row per day, so their size depends on the date range rather than order volume.
    """
    date_window = Window.orderBy("order_date")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("order_date").over(date_window), 1), F.col("order_date")
    )
    has_orders = F.col("day") == F.col("order_date")
    daily_totals = (
        compute_daily_totals(orders)
        .withColumn("until", fill_end_date)
        .withColumn("day", F.explode(F.sequence("order_date", "until")))
        .select(
            F.col("day").alias("order_date"),
            *[
                F.when(has_orders, F.col(name)).otherwise(0).alias(name)
                for name in ("order_count", "total_sales")
            ],
        )
    )
    rolling_window = date_window.rowsBetween(1 - days, Window.currentRow)
    return daily_totals.select(
        "*",
        F.sum("order_count").over(rolling_window).alias(f"orders_{days}d"),
        F.sum("total_sales").over(rolling_window).alias(f"sales_{days}d"),
        F.sum("total_sales").over(date_window).alias("running_sales"),
    )


def compute_lateness_by_day(
    orders: DataFrame, lateness_days: int = ALLOWED_LATENESS_DAYS
) -> DataFrame:
    """Compute, per `order_date`, the messages and sales that a strict lateness threshold would drop.

    `orders` contains decoded messages with their `msg_time`. A message's delay is the number of days
    its order date lags behind the latest order date of any message sent strictly before it.
    """
    arrivals = materialize(
        orders.where(F.col("order_date").isNotNull())
        .groupBy(F.unix_micros("msg_time").alias("sent"), "order_date")
        .agg(F.count("*").alias("messages"), F.sum("total_amount").alias("sales")),
        "arrivals",
    )
    with_latest_date = OrderedRows.of(arrivals, [], "sent").with_max_before(
        latest_date=F.col("order_date")
    )
    delay_days = F.greatest(F.datediff("latest_date", "order_date"), F.lit(0))
    is_late = delay_days > lateness_days
    return with_latest_date.rows.groupBy("order_date").agg(
        F.sum("messages").alias("message_count"),
        F.zeroifnull(F.sum(F.when(is_late, F.col("messages")))).alias("late_count"),
        F.zeroifnull(F.sum(F.when(is_late, F.col("sales")))).alias("late_sales"),
        F.max(delay_days).alias("max_delay_days"),
    )
