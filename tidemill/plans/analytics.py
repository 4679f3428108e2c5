"""Sales analytics jobs: reports, approximate aggregations and ML models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemill.models.forecast import forecast_daily
from tidemill.models.recommendations import recommend
from tidemill.models.repeat_purchase import score_repeat_purchases
from tidemill.models.segments import segment_customers
from tidemill.operators import baskets, estimates, metrics, reports
from tidemill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tidemill.sources.dataset import Dataset

# Default training cutoffs (exclusive). Later orders are held out for evaluation.
MODEL_CUTOFF = date(2024, 10, 1)
FORECAST_START = date(2024, 11, 3)


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).stored(ORDERS)


def _read_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).stored(ORDER_ITEMS)


def daily_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count and sales per one-day window from the stored orders."""
    return metrics.flatten_window(metrics.order_metrics(_orders(spark, data_dir)))


def rolling_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily metrics with seven-day rolling and cumulative totals."""
    return metrics.compute_rolling_sales(_orders(spark, data_dir))


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers, units and revenue by month and category, with subtotals and a grand total."""
    products = Dataset(spark, data_dir).stored(PRODUCTS)
    return reports.build_category_rollup(
        _read_order_items(spark, data_dir), _orders(spark, data_dir), products
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products in each category."""
    return reports.rank_best_sellers(
        _read_order_items(spark, data_dir), Dataset(spark, data_dir).stored(PRODUCTS)
    )


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return reports.compute_rfm_scores(_orders(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly registration cohort that places an order in each subsequent month."""
    return reports.compute_cohort_retention(
        Dataset(spark, data_dir).stored(CUSTOMERS), _orders(spark, data_dir)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with confidence and lift."""
    return baskets.find_frequent_pairs(_read_order_items(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return baskets.compute_copurchase_pagerank(_read_order_items(spark, data_dir))


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per day and over the trailing 30 days."""
    return estimates.estimate_active_buyers(_orders(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value, per month and overall."""
    return estimates.estimate_order_value_quantiles(_orders(spark, data_dir))


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the CDC lag from commit to capture, per table and day."""
    return estimates.estimate_capture_lag(
        Dataset(spark, data_dir).read("change_events")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return segment_customers(_orders(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Recommend ten new products per customer, training on purchases before `cutoff`."""
    return recommend(
        _orders(spark, data_dir), _read_order_items(spark, data_dir), cutoff
    )


def daily_orders_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual daily orders and sales for the four weeks starting on `first_day`."""
    return forecast_daily(_orders(spark, data_dir), first_day)


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict the probability that each existing buyer orders again within 60 days of `cutoff`."""
    return score_repeat_purchases(_orders(spark, data_dir), cutoff)
