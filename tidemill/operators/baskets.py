"""Market basket analysis. A basket is the set of distinct products in one order.

The number of pairs is quadratic in basket size, so only small baskets are exploded into pairs.
Large baskets are counted in aggregate by `LargeBaskets`, and the results are still exact.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.hot_keys import HotKeys
from tidemill.operators.joins import look_up
from tidemill.operators.large_baskets import LargeBaskets
from tidemill.runtime import materialize, union_all

MAX_SMALL_BASKET = 256
_JOINS_PER_CHECKPOINT = 10


def find_frequent_pairs(
    items: DataFrame, min_orders: int = 3, max_small: int = MAX_SMALL_BASKET
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` baskets, with lift and confidence in each direction."""
    small_baskets, large_baskets = _split_by_size(items, max_small)
    small_basket_items = small_baskets.select(
        "order_id", F.explode("products").alias("product_id")
    )
    basket_items = (
        union_all([small_basket_items, large_baskets.contents])
        if large_baskets
        else small_basket_items
    )
    support = materialize(
        basket_items.groupBy("product_id").count().where(F.col("count") >= min_orders),
        "support",
    )

    # A product below minimum support cannot be in a frequent pair, so prune it before generating pairs.
    frequent_items = look_up(
        small_basket_items, support, ["product_id"], "order_id", "left_semi"
    )
    candidate_pairs = _pairs(_collect_baskets(frequent_items)).withColumn(
        "in_small_basket", F.lit(True)
    )
    basket_count = small_baskets.count()
    if large_baskets:
        candidate_pairs = union_all(
            [candidate_pairs, large_baskets.frequent_pairs(min_orders)]
        )
        basket_count += large_baskets.members.select("order_id").distinct().count()

    pair_orders = F.col("pair_orders")
    orders_a = F.col("orders_a")
    orders_b = F.col("orders_b")
    pairs = candidate_pairs.groupBy("product_a", "product_b").agg(
        F.count("in_small_basket").alias("pair_orders")
    )
    if large_baskets:
        pairs = large_baskets.with_shared_orders(materialize(pairs, "pairs"))
        pairs = pairs.withColumn("pair_orders", pair_orders + F.col("large_orders"))
    return (
        pairs.where(pair_orders >= min_orders)
        .join(support.toDF("product_a", "orders_a"), "product_a")
        .join(support.toDF("product_b", "orders_b"), "product_b")
        .select(
            *("product_a", "product_b", pair_orders, orders_a, orders_b),
            (pair_orders / orders_a).alias("confidence_ab"),
            (pair_orders / orders_b).alias("confidence_ba"),
            (pair_orders / orders_a * basket_count / orders_b).alias("lift"),
        )
    )


def compute_copurchase_pagerank(
    items: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    max_small: int = MAX_SMALL_BASKET,
) -> DataFrame:
    """Compute each product's `neighbour_count` and PageRank `score`, with edges weighted by shared baskets.

    A large basket is modelled as a hub node: each product sends it a contribution and receives the total minus
    its own. This is equivalent to traversing all of the basket's edges, at the cost of one row per product.
    """
    small_baskets, large_baskets = _split_by_size(items, max_small)
    both_directions = F.stack(
        F.lit(2), "product_a", "product_b", "product_b", "product_a"
    ).alias("product_a", "product_b")
    pair_weights = (
        _pairs(small_baskets)
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("weight"))
    )
    edges = materialize(pair_weights.select(both_directions, "weight"), "links")
    nodes = materialize(_build_nodes(edges, large_baskets), "products")
    node_count = max(nodes.count(), 1)
    matrices = [
        _TransitionMatrix.of(transitions)
        for transitions in _build_transitions(edges, large_baskets, nodes)
    ]

    scores = nodes.select("product_id", F.lit(False), F.lit(1 / node_count)).toDF(
        "source", "from_hub", "amount"
    )
    for iteration in range(1, iterations + 1):
        for matrix in matrices:
            scores = matrix.pay(scores)
        scores = scores.withColumn(
            "amount", (1 - damping) / node_count + damping * F.col("amount")
        )
        if iteration * len(matrices) % _JOINS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "scores")
    scores = scores.select(
        F.col("source").alias("product_id"), F.col("amount").alias("score")
    )
    return nodes.join(scores, "product_id").select(
        "product_id", "neighbour_count", "score"
    )


class _TransitionMatrix(NamedTuple):
    """Sparse matrix of the `share` of each `source` node's score sent to each `target`. Nodes are products or hubs."""

    shares: DataFrame
    hot_sources: HotKeys

    @classmethod
    def of(cls, transitions: DataFrame) -> _TransitionMatrix:
        transitions = materialize(
            transitions.toDF("source", "from_hub", "target", "to_hub", "share"),
            "shares",
        )
        return cls(
            transitions, HotKeys.of(transitions, ["source", "from_hub"], "target")
        )

    def pay(self, scores: DataFrame) -> DataFrame:
        """Propagate scores to their targets, returning `source`, `from_hub` and `amount` for the next step."""
        contributions = self.hot_sources.join(self.shares, scores.hint("shuffle_hash"))
        target_scores = contributions.groupBy("target", "to_hub").agg(
            F.sum(F.col("amount") * F.col("share"))
        )
        return target_scores.toDF("source", "from_hub", "amount")


def _split_by_size(
    items: DataFrame, max_small: int
) -> tuple[DataFrame, LargeBaskets | None]:
    """Split orders into small baskets (up to `max_small` items, as sorted `products` arrays) and large ones, if any."""
    items = items.select("order_id", "product_id")
    large_orders = materialize(
        items.groupBy("order_id").count().where(F.col("count") > max_small),
        "large-orders",
    )
    small_baskets = _collect_baskets(items.join(large_orders, "order_id", "left_anti"))
    large_baskets = (
        None
        if large_orders.isEmpty()
        else LargeBaskets.of(items.join(large_orders, "order_id", "left_semi"))
    )
    return materialize(small_baskets, "baskets"), large_baskets


def _collect_baskets(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(
        F.sort_array(F.collect_set("product_id")).alias("products")
    )


def _pairs(small_baskets: DataFrame) -> DataFrame:
    """Explode each small basket into one row per product pair, with `product_a` < `product_b`."""
    remaining_products = F.slice("products", F.col("place") + 2, F.size("products"))
    exploded_df = small_baskets.select(
        "products", F.posexplode("products").alias("place", "product_a")
    )
    return exploded_df.select(
        "product_a", F.explode(remaining_products).alias("product_b")
    )


def _build_nodes(edges: DataFrame, large_baskets: LargeBaskets | None) -> DataFrame:
    """Return the products that have a neighbour, with their `neighbour_count` and the `total_weight` of their edges."""
    product_id = F.col("product_a").alias("product_id")
    if large_baskets:
        only_in_small = (F.col("large_orders") == 0).cast("int")
        partial_degrees = [
            large_baskets.with_shared_orders(edges).select(
                product_id, "weight", only_in_small.alias("neighbours")
            ),
            large_baskets.contents.select(
                "product_id", (F.col("size") - 1).alias("weight")
            ),
            large_baskets.neighbour_counts(),
        ]
    else:
        partial_degrees = [
            edges.select(product_id, "weight", F.lit(1).alias("neighbours"))
        ]
    return (
        union_all(partial_degrees)
        .groupBy("product_id")
        .agg(
            F.sum("neighbours").alias("neighbour_count"),
            F.sum("weight").alias("total_weight"),
        )
        .where("total_weight > 0")
    )


def _build_transitions(
    edges: DataFrame, large_baskets: LargeBaskets | None, nodes: DataFrame
) -> list[DataFrame]:
    """Build the transitions for one iteration: first from the products, then from the hubs if there are any."""
    product_flag, hub_flag = F.lit(False), F.lit(True)
    weighted_edges = [edges.select("product_a", "product_b", product_flag, "weight")]
    if large_baskets:
        weighted_edges.append(
            large_baskets.contents.select("product_id", "order_id", hub_flag, F.lit(1))
        )
        weighted_edges.append(
            large_baskets.contents.select(
                "product_id", "product_id", product_flag, F.lit(-1)
            )
        )
    product_transitions = (
        union_all(
            df.toDF("product_id", "target", "to_hub", "weight") for df in weighted_edges
        )
        .join(nodes, "product_id")
        .select(
            "product_id",
            product_flag,
            "target",
            "to_hub",
            F.col("weight") / F.col("total_weight"),
        )
    )
    if not large_baskets:
        return [product_transitions]
    self_loops = nodes.select(
        "product_id", product_flag, "product_id", product_flag, F.lit(1.0)
    )
    return [
        product_transitions,
        self_loops.union(
            large_baskets.contents.select(
                "order_id", hub_flag, "product_id", product_flag, F.lit(1.0)
            )
        ),
    ]
