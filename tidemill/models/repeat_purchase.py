"""Repeat-purchase prediction using logistic regression on each customer's order history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.runtime import materialize

# Light L2 regularization keeps the coefficients finite with few buyers or collinear features.
REGULARIZATION = 1e-3


def score_repeat_purchases(
    orders: DataFrame, cutoff: date, horizon_days: int = 60
) -> DataFrame:
    """Return each buyer's `repeat_probability` for the `horizon_days` from `cutoff`, with the actual outcome.

    The model is trained on the preceding horizon, whose labels are all known by `cutoff`. Orders on or
    after `cutoff` therefore affect only `ordered_again` and cannot leak into the prediction.
    """
    training_df = _aggregate_order_history(
        orders, cutoff - timedelta(horizon_days), horizon_days
    )
    probability = _fit(
        materialize(training_df.withColumns(_feature_columns()), "training")
    )
    return _aggregate_order_history(orders, cutoff, horizon_days).select(
        "customer_id",
        "past_orders",
        "recency_days",
        "ordered_again",
        probability.alias("repeat_probability"),
    )


def _aggregate_order_history(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    age_days = F.when(
        F.col("order_date") < cutoff, F.datediff(F.lit(cutoff), "order_date")
    )
    return (
        orders.where(F.col("order_date") < cutoff + timedelta(horizon_days))
        .groupBy("customer_id")
        .agg(
            F.count(age_days).alias("past_orders"),
            F.count_if(age_days <= horizon_days).alias("recent_orders"),
            F.min(age_days).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            F.bool_or(age_days.isNull()).alias("ordered_again"),
        )
        .where("past_orders > 0")
    )


def _feature_columns() -> dict[str, Column]:
    # Historical orders per day, used to estimate the orders expected since the buyer's last one.
    order_rate = F.col("past_orders") / (
        F.col("tenure_days") - F.col("recency_days") + 30
    )
    return {
        "log_recency": F.log1p("recency_days"),
        "root_recency": F.sqrt("recency_days"),
        "log_orders": F.log1p("past_orders"),
        "log_recent_orders": F.log1p("recent_orders"),
        "log_missed_orders": F.log1p(order_rate * F.col("recency_days")),
    }


def _fit(training_df: DataFrame) -> Column:
    """Fit the model and return its probability expression, or a constant if either class is missing."""
    num_buyers, num_repeat_buyers = training_df.agg(
        F.count("*"), F.count_if("ordered_again")
    ).first()
    if num_repeat_buyers in (0, num_buyers):
        return F.lit((num_repeat_buyers + 1) / (num_buyers + 2))

    features = _feature_columns()
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(training_df)
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARIZATION, tol=1e-3
    )
    model = regression.fit(
        assembled_df.withColumn("label", F.col("ordered_again").cast("double"))
    )
    terms = (
        float(weight) * value
        for weight, value in zip(model.coefficients, features.values(), strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
