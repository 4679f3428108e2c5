import random
from collections import Counter
from itertools import pairwise, permutations

import pytest
from pyspark.sql import functions as F

from tests.builders import event, frame
from tests.compare import assert_rows
from tidemill.operators import baskets, identity
from tidemill.runtime import create_small_df
from tidemill.schema import CUSTOMERS


def random_orders():
    """Generate orders of widely varying sizes with duplicate products, plus one that only repeats a single product."""
    rng = random.Random(4)
    return [
        rng.choices(range(-3, 25), k=size)
        for size in [*[1, 2, 3] * 15, 6, 9, 14, 20, 20, 40]
    ] + [[99] * 9]


def make_order_items_df(spark, orders):
    rows = [
        (order_id, product)
        for order_id, products in enumerate(orders)
        for product in products
    ]
    return create_small_df(spark, rows, "order_id bigint, product_id bigint")


def compute_edge_weights(orders):
    return Counter(
        pair for products in orders for pair in permutations(set(products), 2)
    )


@pytest.mark.parametrize(
    "max_small", [0, 5, 100], ids=["all large", "mixed", "all small"]
)
def test_frequent_pairs_match_brute_force_counts(spark, max_small):
    orders = random_orders()
    support = Counter(product for products in orders for product in set(products))
    expected = [
        (
            a,
            b,
            n,
            support[a],
            support[b],
            n / support[a],
            n / support[b],
            n * len(orders) / support[a] / support[b],
        )
        for (a, b), n in compute_edge_weights(orders).items()
        if a < b and n >= 3
    ]
    assert_rows(
        baskets.find_frequent_pairs(
            make_order_items_df(spark, orders), max_small=max_small
        ),
        expected,
    )


@pytest.mark.parametrize(
    "max_small", [0, 5, 100], ids=["all large", "mixed", "all small"]
)
def test_pagerank_matches_reference_implementation(spark, sliced, max_small):
    orders = random_orders()
    weights = compute_edge_weights(orders)
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(7):
        next_scores = dict.fromkeys(out_weights, 0.15 / len(out_weights))
        for (source, target), weight in weights.items():
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    degrees = Counter(source for source, _ in weights)
    pagerank_df = baskets.compute_copurchase_pagerank(
        make_order_items_df(spark, orders), iterations=7, max_small=max_small
    )
    assert_rows(
        pagerank_df,
        [(product, degrees[product], score) for product, score in scores.items()],
    )


def test_large_order_avoids_pair_explosion(spark):
    size = 200_000
    large_order_df = spark.range(size).select(
        F.lit(-1).cast("bigint").alias("order_id"), F.col("id").alias("product_id")
    )
    items_df = large_order_df.unionByName(
        make_order_items_df(spark, [[1, 2], [1, 2], [3, 4]])
    )
    assert_rows(
        baskets.find_frequent_pairs(items_df).select(
            "product_a", "product_b", "pair_orders"
        ),
        [(1, 2, 3)],
    )
    pagerank_df = baskets.compute_copurchase_pagerank(items_df, iterations=2)
    assert_rows(
        pagerank_df.groupBy("neighbour_count").agg(F.count("*"), F.sum("score")),
        [(size - 1, size, 1.0)],
    )


def test_overlapping_large_orders_avoid_pair_explosion(spark):
    size = 120_000
    overlapping_orders_expr = (
        f"explode(array(-1, id div 6, {size} + (id + 3) div 6)) AS order_id"
    )
    items_df = spark.range(size).selectExpr(overlapping_orders_expr, "id AS product_id")
    assert baskets.find_frequent_pairs(items_df, max_small=5).count() == size
    pagerank_df = baskets.compute_copurchase_pagerank(
        items_df, iterations=1, max_small=5
    )
    assert_rows(pagerank_df.groupBy("neighbour_count").count(), [(size - 1, size)])


@pytest.mark.parametrize("shuffled", [False, True])
def test_chain_and_star_graphs_each_form_one_connected_component(spark, shuffled):
    chain = random.Random(1).sample(range(500), 500) if shuffled else range(500)
    edges = [(max(edge), min(edge)) for edge in pairwise(chain)] + [
        (9999, leaf) for leaf in range(1000, 1300)
    ]
    components_df = identity.connected_components(
        create_small_df(spark, edges, "node bigint, parent bigint")
    )
    assert_rows(
        components_df,
        [(node, 0) for node in range(1, 500)]
        + [(node, 1000) for node in [*range(1001, 1300), 9999]],
    )


def test_email_matching_ignores_only_surrounding_spaces_and_ascii_case(spark):
    emails = [
        "a@example.com",
        " A@Example.COM ",
        "\ta@example.com",
        "é@example.com",
        "É@example.com",
        " ",
        "",
        None,
    ]
    events = [
        event(key, CUSTOMERS, key, "c", email=email) for key, email in enumerate(emails)
    ]
    identities_df = identity.resolve_identities(frame(spark, "change_events", events))
    assert_rows(
        identities_df, [(0, 0, 2), (1, 0, 2), *[(key, key, 1) for key in range(2, 8)]]
    )
