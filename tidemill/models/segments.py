"""Customer segmentation using k-means on standardised recency, frequency and spend (RFM).

MLlib's k-means samples its initial centroids per partition, so its result depends on how the input is
partitioned, and a bad initialisation gives poor clusters. This module picks the best of several restarts
on a coarse grid of bounded size, then refines those centroids over all customers in Spark.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.reports import build_buyer_profiles
from tidemill.runtime import materialize

# Bins for each of the three features. Bounds the grid size regardless of the number of customers.
GRID_STEPS = 24
NUM_RESTARTS = 12
MAX_ITERATIONS = 30
# Refinement has converged when no centroid moves more than this many standard deviations.
TOLERANCE = 0.02
# Floating-point sums depend on summation order; round them so this noise cannot affect the clustering.
_ROUNDING_DIGITS = 8

_FEATURE_COLUMNS = ("x0", "x1", "x2")


def segment_customers(orders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each buyer's `recency_days`, `order_count`, `total_spend` and `segment`, numbered by ascending spend."""
    buyers = materialize(
        build_buyer_profiles(orders, F.sum("total_amount").alias("total_spend")),
        "buyers",
    )
    features = [
        F.col("recency_days"),
        F.log1p("order_count"),
        F.log1p(F.greatest("total_spend", F.lit(0))),
    ]
    points, grid_cell = _standardise(buyers, features)

    centroids = next_centroids = _initialise_centroids(points, grid_cell, num_segments)
    for _ in range(MAX_ITERATIONS):
        means, _sizes = _group_means(points, _nearest_centroid(next_centroids))
        if len(means) < len(next_centroids):
            # The last update produced an empty cluster, so keep the previous centroids.
            break
        centroids, next_centroids = next_centroids, means
        if np.abs(next_centroids - centroids).max(initial=0) <= TOLERANCE:
            break
    return points.select(
        *buyers.columns,
        _nearest_centroid(centroids[np.lexsort(centroids.T)]).alias("segment"),
    )


def _standardise(buyers: DataFrame, features: list[Column]) -> tuple[DataFrame, Column]:
    """Return `buyers` with features scaled to zero mean and unit variance, and an expression for the grid cell ID."""
    stats = buyers.agg(
        *[F.array(F.avg(x), F.stddev_pop(x), F.min(x), F.max(x)) for x in features]
    ).first()
    scaled_features, grid_cell = {}, F.lit(0)
    for name, feature, (mean, stddev, minimum, maximum) in zip(
        _FEATURE_COLUMNS, features, stats, strict=True
    ):
        scaled_features[name] = F.lit(0.0)
        if minimum != maximum:
            scaled_features[name] = (feature - mean) / stddev
            grid_cell = grid_cell * (GRID_STEPS + 1) + F.floor(
                (feature - minimum) / (maximum - minimum) * GRID_STEPS
            )
    return buyers.withColumns(scaled_features), grid_cell


def _group_means(points: DataFrame, group_key: Column) -> tuple[np.ndarray, np.ndarray]:
    """Collect each group's mean and size to the driver, sorted by key. The number of groups must be bounded."""
    groups = (
        points.withColumn("group", group_key)
        .groupBy("group")
        .agg(F.count("*"), *map(F.avg, _FEATURE_COLUMNS))
    )
    _, sizes, *means = (
        column.to_numpy() for column in groups.toArrow().sort_by("group").columns
    )
    return np.column_stack(means).round(_ROUNDING_DIGITS), sizes


def _nearest_centroid(centroids: np.ndarray) -> Column:
    if not len(centroids):
        return F.lit(0)
    offsets = [
        [
            F.col(name) - coord
            for name, coord in zip(_FEATURE_COLUMNS, centroid, strict=True)
        ]
        for centroid in centroids.tolist()
    ]
    distances = F.array(
        *[sum(offset * offset for offset in vector) for vector in offsets]
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _initialise_centroids(points: DataFrame, grid_cell: Column, k: int) -> np.ndarray:
    cells, weights = _group_means(points, grid_cell)
    if len(cells) < k:
        # Fewer than k cells are occupied, so use distinct data points for the remaining centroids.
        distinct_points = (
            points.select(*_FEATURE_COLUMNS)
            .distinct()
            .orderBy(*_FEATURE_COLUMNS)
            .take(k)
        )
        candidates = [
            point
            for point in np.round(distinct_points, _ROUNDING_DIGITS).tolist()
            if point not in cells.tolist()
        ]
        return np.array([*cells.tolist(), *candidates][:k]).reshape(
            -1, len(_FEATURE_COLUMNS)
        )
    rng = np.random.default_rng(0)
    return min(
        (_fit_weighted_kmeans(cells, weights, k, rng) for _ in range(NUM_RESTARTS)),
        key=lambda fit: fit[0],
    )[1]


def _fit_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once on the grid and return the within-cluster sum of squares and the centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    centroids = np.empty((0, cells.shape[1]))
    for _ in range(k):
        sampling_weights = (
            weights * squared_distances(centroids).min(axis=1)
            if len(centroids)
            else weights
        )
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )

    for _ in range(MAX_ITERATIONS):
        membership_weights = (
            np.eye(k)[squared_distances(centroids).argmin(axis=1)].T * weights
        )
        sizes = membership_weights.sum(axis=1, keepdims=True)
        if not sizes.all() or np.allclose(
            membership_weights @ cells / sizes, centroids
        ):
            break
        centroids = membership_weights @ cells / sizes
    return float(weights @ squared_distances(centroids).min(axis=1)), centroids
