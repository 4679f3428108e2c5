"""Evaluate models on held-out orders and check that they produce valid output on sparse data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import frame
from tests.compare import assert_rows, to_row_tuples
from tidemill.models.forecast import forecast_daily
from tidemill.models.recommendations import recommend
from tidemill.models.repeat_purchase import score_repeat_purchases
from tidemill.models.segments import segment_customers
from tidemill.plans import analytics
from tidemill.plans.analytics import FORECAST_START, MODEL_CUTOFF
from tidemill.schema import ORDER_ITEMS, ORDERS
from tidemill.sources.dataset import Dataset

SPARSE_HISTORIES = {
    "no orders": [],
    "one order": [(1, 1, date(2024, 9, 1), -5.0)],
    "equal customers": [(n, n, date(2024, 6, 1), 0.1) for n in range(9)],
    "equal but for one return": [
        (n, n % 9, date(2024, 9 if n == 9 else 6, 1), 0.1) for n in range(10)
    ],
    "two customers": [
        (1, 1, date(2024, 1, 1), 0.0),
        (2, 2, date(2024, 7, 1), 9e9),
        (3, 2, date(2024, 9, 1), 1.0),
    ],
}


@pytest.fixture(scope="module")
def shop(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.1"))


@pytest.fixture(params=SPARSE_HISTORIES)
def few_orders(request, spark):
    return frame(spark, "db_orders", SPARSE_HISTORIES[request.param])


def unexplained_variance_ratio(segments_pdf):
    features = np.column_stack(
        [
            segments_pdf.recency_days,
            np.log1p(segments_pdf.order_count),
            np.log1p(segments_pdf.total_spend.clip(0)),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = [features[segments_pdf.segment == segment_id] for segment_id in range(5)]
    return (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        / (features**2).sum()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_variance_and_are_independent_of_partitioning(
    spark, data_root, scale
):
    dataset = Dataset(spark, str(data_root / scale))
    segments_df = analytics.customer_segments(spark, dataset.folder)
    assert unexplained_variance_ratio(segments_df.toPandas()) < 0.3
    assert_rows(
        segment_customers(dataset.stored(ORDERS).repartition(13)),
        to_row_tuples(segments_df),
    )


def test_all_segments_are_populated_despite_extreme_outlier(spark):
    orders = [(n, n, date(2024, 1, 1), 100 + n / 100) for n in range(120)] + [
        (-1, -1, date(1900, 1, 1), 1e12)
    ]
    assert_rows(
        segment_customers(frame(spark, "db_orders", orders))
        .select("segment")
        .distinct(),
        zip(range(5)),
    )


def test_customers_with_identical_features_share_a_segment(few_orders):
    rows = to_row_tuples(segment_customers(few_orders))
    assert len(rows) == few_orders.select("customer_id").distinct().count()
    assert all(row[-1] in range(5) for row in rows)
    assert len({row[1:] for row in rows}) == len({row[1:-1] for row in rows})


def test_forecast_beats_trailing_mean_baseline_without_data_leakage(spark, shop):
    forecast_df = analytics.daily_orders_forecast(spark, shop.folder)
    train_df = shop.stored(ORDERS).where(F.col("order_date") < FORECAST_START)
    recent_df = train_df.where(F.col("order_date") >= FORECAST_START - timedelta(28))
    forecast_pdf = forecast_df.toPandas()
    totals = recent_df.agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("sales")
    ).first()
    for metric, total in totals.asDict().items():
        actual = forecast_pdf[f"actual_{metric}"]
        assert (forecast_pdf[f"forecast_{metric}"] - actual).abs().mean() < 0.8 * (
            total / 28 - actual
        ).abs().mean()
    columns = ["order_date", "forecast_orders", "forecast_sales"]
    assert_rows(
        forecast_daily(train_df, FORECAST_START).select(columns),
        to_row_tuples(forecast_df.select(columns)),
    )


def test_old_orders_still_affect_forecast(spark):
    def forecast_first_day(ages_in_days):
        orders = [
            (n, 1, FORECAST_START - timedelta(age), 1.0)
            for n, age in enumerate(ages_in_days)
        ]
        return (
            forecast_daily(frame(spark, "db_orders", orders), FORECAST_START, days=1)
            .first()
            .forecast_orders
        )

    baseline_ages = 4 * list(range(1, 301))
    assert (
        forecast_first_day(baseline_ages)
        == pytest.approx(4)
        != forecast_first_day([*baseline_ages, 290])
    )


def test_forecast_is_finite_and_non_negative_on_sparse_history(few_orders):
    rows = to_row_tuples(forecast_daily(few_orders, FORECAST_START))
    assert sorted(row[:3] for row in rows) == [
        (FORECAST_START + timedelta(n), 0, 0.0) for n in range(28)
    ]
    assert all(0 <= value < math.inf for row in rows for value in row[3:])


def area_under_curve(scores, labels):
    positive_count = labels.sum()
    return (scores.rank()[labels].mean() - (positive_count + 1) / 2) / (
        len(labels) - positive_count
    )


def test_repeat_scores_beat_constant_and_recency_baselines_without_data_leakage(
    spark, shop
):
    scores_df = analytics.repeat_purchase_scores(spark, shop.folder)
    scores_pdf = scores_df.toPandas()
    labels = scores_pdf.ordered_again
    probabilities = scores_pdf.repeat_probability
    assert ((probabilities - labels) ** 2).mean() < 0.9 * labels.var(ddof=0)
    assert area_under_curve(probabilities, labels) > area_under_curve(
        -scores_pdf.recency_days, labels
    )
    train_df = shop.stored(ORDERS).where(F.col("order_date") < MODEL_CUTOFF)
    assert_rows(
        score_repeat_purchases(train_df, MODEL_CUTOFF).drop("ordered_again"),
        to_row_tuples(scores_df.drop("ordered_again")),
    )


def test_repeat_scores_are_valid_probabilities_on_sparse_history(few_orders):
    rows = score_repeat_purchases(few_orders, MODEL_CUTOFF).collect()
    assert len(rows) == few_orders.select("customer_id").distinct().count()
    assert all(0 <= row.repeat_probability <= 1 for row in rows)


def test_recommendations_are_ranked_exclude_past_purchases_and_beat_popularity_baseline(
    spark, shop
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in shop.stored(ORDER_ITEMS).join(shop.stored(ORDERS), "order_id").collect():
        (train if row.order_date < MODEL_CUTOFF else holdout)[row.customer_id].add(
            row.product_id
        )
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    products_by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(list)
    for customer, *recommendation in sorted(
        to_row_tuples(analytics.product_recommendations(spark, shop.folder))
    ):
        recommendations[customer].append(recommendation)
    assert recommendations.keys() == train.keys()
    hits = Counter()
    for customer, purchased in train.items():
        ranks, products, scores = zip(*recommendations[customer], strict=True)
        candidates = [
            product for product in products_by_popularity if product not in purchased
        ]
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(products).intersection(candidates)) == 10
        relevant = holdout[customer] - {products_by_popularity[0]}
        hits.update(
            model=int(not relevant.isdisjoint(products)),
            popular=int(not relevant.isdisjoint(candidates[:10])),
        )
    assert hits["model"] > 1.5 * hits["popular"]


def test_top_k_recommendations_match_exhaustive_scoring(spark):
    histories = {1: range(12), 2: [0, 1, 1, 5], 3: [5, 6, 5], 4: [11], 5: range(10)}
    purchases = [
        (customer, product)
        for customer, products in histories.items()
        for product in products
    ]
    orders_df = frame(
        spark,
        "db_orders",
        [(customer, customer, date(2024, 1, 1), 1.0) for customer in histories],
    )
    items_df = frame(
        spark,
        "db_order_items",
        [(n, *purchase, 1, 1.0) for n, purchase in enumerate(purchases)],
    )
    all_candidates = to_row_tuples(
        recommend(orders_df, items_df, MODEL_CUTOFF, offers=12)
    )
    assert len(all_candidates) == 12 * len(histories) - len(set(purchases))
    assert_rows(
        recommend(orders_df, items_df, MODEL_CUTOFF, offers=3),
        [row for row in all_candidates if row[1] <= 3],
    )
