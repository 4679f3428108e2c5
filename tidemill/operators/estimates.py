"""Approximate reports built on mergeable sketches, which shuffle a small summary per group instead of raw rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.dates import month_start, utc_day
from tidemill.operators.changes import filter_row_changes

# 2**14 buckets keep the standard error of distinct counts under 1%.
HLL_LOG_BUCKETS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def estimate_active_buyers(orders: DataFrame, window_days: int = 30) -> DataFrame:
    """Return the order count and the estimated daily and rolling `window_days` distinct buyers per order date."""
    daily_sketches = orders.groupBy("order_date").agg(
        F.count("*").alias("order_count"),
        F.hll_sketch_agg("customer_id", HLL_LOG_BUCKETS).alias("buyers"),
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("order_date", "age").alias("order_date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("order_count"))).alias("order_count"),
            F.sum(F.when(is_same_day, F.hll_sketch_estimate("buyers"))).alias(
                "buyers_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias(
                f"buyers_{window_days}d"
            ),
        )
        .where(F.col("order_count").isNotNull())
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per month. The row with a null month covers all orders."""
    return (
        orders.withColumn("order_month", month_start("order_date"))
        .rollup("order_month")
        .agg(
            F.count("*").alias("order_count"),
            *_approx_quantiles("total_amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
        )
    )


def estimate_capture_lag(events: DataFrame) -> DataFrame:
    """Estimate the commit-to-capture lag in milliseconds per table and commit date."""
    lags = (
        filter_row_changes(events)
        .where(F.col("ts_ms").isNotNull())
        .select(
            "change_seq",
            F.col("source_table").alias("table_name"),
            utc_day("commit_time").alias("commit_date"),
            (F.col("ts_ms") - F.unix_millis("commit_time")).alias("lag_ms"),
        )
        .distinct()
    )
    return lags.groupBy("table_name", "commit_date").agg(
        F.count("*").alias("change_count"),
        F.max("lag_ms").alias("max_lag_ms"),
        *_approx_quantiles("lag_ms", {"p50_lag_ms": 0.5, "p99_lag_ms": 0.99}),
    )


def _approx_quantiles(column: str, probabilities: Mapping[str, float]) -> list[Column]:
    """Compute several quantiles from a single sketch so that they are monotonic."""
    quantiles = F.percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]
