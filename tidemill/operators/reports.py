"""Sales and customer reports over the shop's tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.dates import month_start
from tidemill.functions.logic import first_match
from tidemill.functions.money import cents, line_amount
from tidemill.operators.ordering import OrderedRows
from tidemill.operators.relations import join_items_with_parents
from tidemill.runtime import materialize


def build_category_rollup(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate orders, buyers, units and revenue by month and category, with subtotals and a grand total.

    Items are pre-aggregated by order and then by buyer, so exact distinct counts become plain row counts.
    """
    sales = join_items_with_parents(
        items, orders, products.select("product_id", "category")
    ).withColumns(
        {
            "order_month": month_start("order_date"),
            "units": F.col("quantity"),
            "revenue": line_amount(),
        }
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("units", "revenue")]

    def aggregate_with_subtotals(
        df: DataFrame, keys: list[str], rollup_col: str, *agg_exprs: Column
    ) -> DataFrame:
        grouped = df.groupingSets([[*keys, rollup_col], keys], *keys, rollup_col)
        return grouped.agg(
            F.grouping(rollup_col).alias(f"any_{rollup_col}"), *agg_exprs
        )

    by_order = aggregate_with_subtotals(
        sales, ["order_id", "customer_id", "order_month"], "category", *sum_exprs
    )
    buyer_keys = ["customer_id", "category", "any_category"]
    by_buyer = aggregate_with_subtotals(
        by_order,
        buyer_keys,
        "order_month",
        F.count("*").alias("order_count"),
        *sum_exprs,
    )
    grains = F.array(*map(F.lit, ["month_category", "month", "category", "total"]))
    grain = grains[2 * F.col("any_order_month") + F.col("any_category")].alias("grain")
    return by_buyer.groupBy(grain, "order_month", "category").agg(
        F.sum("order_count").alias("order_count"),
        F.count("*").alias("buyer_count"),
        *sum_exprs,
    )


def rank_best_sellers(
    items: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` products per category by units sold, breaking ties by lowest `product_id`.

    Spark applies the rank limit in each task before the shuffle, so a skewed category adds no extra cost.
    """
    product_sales = items.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum(line_amount()).alias("revenue")
    )
    rank_window = Window.partitionBy("category").orderBy(F.desc("units"), "product_id")
    return (
        product_sales.join(products, "product_id")
        .select(
            "category",
            F.row_number().over(rank_window).alias("sales_rank"),
            "product_id",
            "name",
            "units",
            "revenue",
        )
        .where(F.col("sales_rank") <= top_n)
    )


def build_buyer_profiles(orders: DataFrame, spend_agg: Column) -> DataFrame:
    """Compute `recency_days` (relative to the latest order overall), `order_count` and `spend_agg` per buyer."""
    profiles = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("recency_days"),
        F.count("*").alias("order_count"),
        spend_agg,
    )
    return profiles.withColumn(
        "recency_days",
        F.datediff(orders.agg(F.max("order_date")).scalar(), "recency_days"),
    )


def compute_rfm_scores(orders: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Score buyers from 1 to `num_quantiles` on recency, frequency and spend. Ties get the same score."""
    spend_agg = F.sum(cents(F.col("total_amount"))).alias("spend_cents")
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("spend_cents"),
    }
    return with_quantile_scores(
        materialize(build_buyer_profiles(orders, spend_agg), "buyers"),
        metrics,
        num_quantiles,
    )


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], num_quantiles: int
) -> DataFrame:
    """Add a score per integer metric: 1 + floor(`num_quantiles` * fraction of rows with a strictly lower value).

    Only distinct values are ranked, to find the exact lower bound of each score. Rows are then
    compared against these few thresholds, which avoids sorting or joining the full DataFrame.
    """
    metric_values = F.posexplode(
        F.array(*[metric.cast("bigint") for metric in metrics.values()])
    ).alias("merit", "value")
    histogram = materialize(
        df.select(metric_values).groupBy("merit", "value").count(), "histogram"
    )
    ranked = OrderedRows.of(histogram, ["merit"], "value").with_sum_before(
        lower=F.col("count")
    )
    score = F.expr(f"1 + lower * {num_quantiles} div {max(df.count(), 1)}").alias(
        "score"
    )
    thresholds = sorted(
        ranked.rows.groupBy("merit", score).agg(F.min("value")).collect(), reverse=True
    )
    return df.withColumns(
        {
            name: first_match(
                (metric >= lower_bound, score)
                for metric_idx, score, lower_bound in thresholds
                if metric_idx == idx
            ).cast("int")
            for idx, (name, metric) in enumerate(metrics.items())
        }
    )


def compute_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and sales per cohort, starting from its registration month."""
    cohorts = customers.select(
        "customer_id", month_start("registration_date").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    customer_months = orders.groupBy(
        "customer_id", month_start("order_date").alias("order_month")
    ).agg(F.sum("total_amount").alias("sales"))
    return (
        customer_months.join(cohorts, "customer_id")
        .where(F.col("order_month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "order_month")
        .agg(
            F.count("*").alias("active_customers"), F.sum("sales").alias("total_sales")
        )
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            F.months_between("order_month", "cohort_month")
            .cast("int")
            .alias("month_offset"),
            "cohort_size",
            "active_customers",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
            "total_sales",
        )
    )
