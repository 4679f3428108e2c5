"""Next-product recommendations for each customer.

Products that a customer buys consecutively are treated as related. The number of these transitions is
linear in the number of purchases, regardless of basket or history size. A product pair that meets the
minimum confidence becomes an association rule. A candidate's score is the weighted confidence of the
rules linking the customer's purchases to it, plus a small popularity term.

Every candidate has a score, and the top-N result is exact. A candidate with no matching rule is scored on
popularity alone, so it can only qualify if fewer than `offers` unpurchased products are more popular.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.operators.hot_keys import HotKeys
from tidemill.operators.joins import look_up
from tidemill.operators.ordering import OrderedRows
from tidemill.runtime import materialize, union_all

MIN_CONFIDENCE = 0.02
# Smoothing term added to each product's transition count, so one transition of a rare product is weak evidence.
PRIOR_STEPS = 10


def recommend(
    orders: DataFrame, items: DataFrame, before: date, offers: int = 10
) -> DataFrame:
    """Return each customer's top `offers` unpurchased products, using orders dated earlier than `before`."""
    purchases = _build_purchase_history(
        orders.where(F.col("order_date") < before), items
    )
    purchase_counts = purchases.groupBy("customer_id", "product_id").agg(
        F.count("*").alias("times")
    )
    products = materialize(
        _rank_by_popularity(purchase_counts, max(purchases.count(), 1)), "popularity"
    )

    hot_products = HotKeys.of(purchases, ["product_id"], "customer_id")
    rule_candidates = hot_products.join(
        purchase_counts, _mine_association_rules(purchases, products)
    ).select(
        "customer_id",
        F.col("next_product").alias("product_id"),
        "popularity",
        (F.col("confidence") * F.sqrt("times")).alias("affinity"),
    )
    # Each purchase can exclude one popular product, so add one extra candidate per purchase.
    last_rank = F.col("place") + offers
    ranks = F.explode(
        F.sequence(F.when(F.col("place") == 0, 0).otherwise(last_rank), last_rank)
    )
    # Every customer joins to the top ranks, so the join key is skewed.
    candidate_ranks = purchases.select("customer_id", ranks.alias("rank"))
    popular_candidates = look_up(
        candidate_ranks, products, ["rank"], "customer_id"
    ).drop("rank")

    score_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    score = F.zeroifnull(F.sum("affinity")) + F.max("popularity")
    return (
        union_all([rule_candidates, popular_candidates, purchase_counts])
        .groupBy("customer_id", "product_id")
        .agg(score.alias("score"), F.count("times").alias("owned"))
        .where("owned = 0")
        .select(
            "customer_id",
            F.row_number().over(score_window).alias("offer_rank"),
            "product_id",
            "score",
        )
        .where(F.col("offer_rank") <= offers)
    )


def _build_purchase_history(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each purchase with its zero-based index in the customer's history (`place`) and `previous_product`."""
    purchases = look_up(items, orders, ["order_id"], "id").select(
        "customer_id", "id", "product_id"
    )
    histories = (
        OrderedRows.of(materialize(purchases, "purchases"), ["customer_id"], "id")
        .with_previous(previous_product=F.col("product_id"))
        .with_sum_before(place=F.lit(1))
    )
    return materialize(
        histories.rows.select("customer_id", "product_id", "previous_product", "place"),
        "histories",
    )


def _rank_by_popularity(purchase_counts: DataFrame, total_purchases: int) -> DataFrame:
    """Return each product's `purchases`, `popularity` and zero-based `rank`, breaking ties by lowest product ID."""
    counts = F.count("*").alias("buyers"), F.sum("times").alias("purchases")
    buyer_counts = materialize(
        purchase_counts.groupBy("product_id").agg(*counts), "buyers"
    )
    # Distinct buyer counts sum to at most the purchase count, so this global window has O(sqrt(purchases)) rows.
    rank_offset = F.sum("count").over(Window.orderBy(F.desc("buyers"))) - F.col("count")
    rank_offsets = (
        buyer_counts.groupBy("buyers")
        .count()
        .select("buyers", rank_offset.alias("more_popular"))
    )
    tie_ranks = OrderedRows.of(buyer_counts, ["buyers"], "product_id").with_sum_before(
        tied_before=F.lit(1)
    )
    return tie_ranks.hot_keys.join(tie_ranks.rows, rank_offsets).select(
        "product_id",
        "purchases",
        (F.col("buyers") / total_purchases).alias("popularity"),
        (F.col("more_popular") + F.col("tied_before")).alias("rank"),
    )


def _mine_association_rules(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Mine `product_id` -> `next_product` rules. A product's confidences sum to under 1, bounding its rule count."""
    both_directions = F.stack(
        F.lit(2), "product_id", "previous_product", "previous_product", "product_id"
    )
    transitions = purchases.where("product_id != previous_product").select(
        both_directions.alias("product_id", "next_product")
    )
    return (
        transitions.groupBy("product_id", "next_product")
        .count()
        .join(
            products.select("product_id", (2 * F.col("purchases")).alias("all_steps")),
            "product_id",
        )
        .withColumn("confidence", F.col("count") / (F.col("all_steps") + PRIOR_STEPS))
        .where(F.col("confidence") >= MIN_CONFIDENCE)
        .join(products.withColumnRenamed("product_id", "next_product"), "next_product")
    )
