"""Forecast daily orders and sales using day-of-week seasonality and a linear trend."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.operators.metrics import compute_daily_totals
from tidemill.runtime import materialize

# Days outside these multiples of their weekday's median are outliers (spikes or closures), excluded from the trend fit.
ORDINARY_RANGE = (0.5, 1.5)
# All history is used, with weights that decay exponentially at this half-life.
HALF_LIFE_DAYS = 63
_WEIGHT_SCALE = 2**40


def forecast_daily(orders: DataFrame, start_date: date, days: int = 28) -> DataFrame:
    """Return forecast and actual orders and sales for `days` days, trained on all orders before `start_date`.

    Weekday levels and the typical order value are weighted medians, so they are robust to one-off bulk orders
    and demand spikes. Orders are aggregated first, so the window functions process only one row per day.
    """
    daily_totals = materialize(
        compute_daily_totals(
            orders.where(F.col("order_date") < start_date + timedelta(days))
        ),
        "daily-totals",
    )
    first_step = daily_totals.agg(
        F.least(F.date_diff(F.min("order_date"), F.lit(start_date)), F.lit(-7))
    ).first()[0]
    calendar = orders.sparkSession.range(first_step, days, numPartitions=1).select(
        F.col("id").alias("step"),
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("order_date"),
    )
    series = calendar.join(daily_totals, "order_date", "left").fillna(0)

    step = F.col("step")
    order_count = F.col("order_count")
    sales = F.col("total_sales")
    is_past = step < 0
    global_window = Window.partitionBy()
    weight = F.pow(2.0, F.least(step, F.lit(0)) / HALF_LIFE_DAYS)
    deseasonalized = F.try_divide(order_count, "weekday_level")
    trend_weight = F.when(is_past & deseasonalized.between(*ORDINARY_RANGE), weight)

    def weighted_median(value: Column) -> Column:
        return F.percentile(F.when(is_past, value), 0.5, F.ceil(weight * _WEIGHT_SCALE))

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(
            F.sum(trend_weight * value).over(global_window),
            F.sum(trend_weight).over(global_window),
        )

    variance = weighted_mean(step * step) - weighted_mean(step) ** 2
    slope = F.when(
        variance > 1,
        (
            weighted_mean(step * deseasonalized)
            - weighted_mean(step) * weighted_mean(deseasonalized)
        )
        / variance,
    )
    trend = weighted_mean(deseasonalized) + slope * (step - weighted_mean(step))
    weekday_level = weighted_median(order_count).over(
        Window.partitionBy(F.weekday("order_date"))
    )
    order_value = weighted_median(F.try_divide(sales, order_count)).over(global_window)
    return (
        series.withColumn("weekday_level", weekday_level)
        .withColumn(
            "forecast_orders",
            F.greatest(F.col("weekday_level") * F.coalesce(trend, F.lit(1)), F.lit(0)),
        )
        .withColumn(
            "forecast_sales",
            F.greatest(F.col("forecast_orders") * order_value, F.lit(0)),
        )
        .where(~is_past)
        .select(
            "order_date",
            order_count.alias("actual_orders"),
            sales.alias("actual_sales"),
            "forecast_orders",
            "forecast_sales",
        )
    )
