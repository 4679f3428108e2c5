"""Apply stock adjustments, and derive stock-outs and inventory value from the change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.dates import utc_day
from tidemill.functions.money import cents
from tidemill.operators.changes import flatten_changes
from tidemill.operators.merge import latest_per_key
from tidemill.operators.ordering import OrderedRows
from tidemill.schema import PRODUCTS


def filter_valid_deltas(deltas: DataFrame) -> DataFrame:
    """Return adjustments with a non-null `product_id` and `stock_delta`."""
    return deltas.select("delta_id", "product_id", "stock_delta").where(
        F.col("product_id").isNotNull() & F.col("stock_delta").isNotNull()
    )


def apply_adjustments(products: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return a deduplicated ledger of adjustments to known products, with `old_stock` and `new_stock`.

    Adjustments are applied in `delta_id` order, and stock is floored at zero after each one. No iteration
    is needed: flooring only adds back the largest shortfall so far, so stock equals the running sum
    of the adjustments plus the greater of the opening stock and the negated minimum of that sum so far.
    """
    delta = F.col("stock_delta")
    net_before = F.col("net_before")
    running_totals = (
        OrderedRows.of(
            filter_valid_deltas(deltas), ["product_id"], "delta_id", drop_copies=True
        )
        .with_sum_before(net_before=delta)
        .with_max_before(deepest_dip=-(net_before + delta))
    )
    old_stock = net_before + F.greatest("stock", "deepest_dip")
    return running_totals.hot_keys.join(
        running_totals.rows, products.select("product_id", "stock")
    ).select(
        "delta_id",
        "product_id",
        "stock_delta",
        old_stock.alias("old_stock"),
        F.greatest(old_stock + delta, F.lit(0)).alias("new_stock"),
    )


def compute_closing_stock(ledger: DataFrame) -> DataFrame:
    """Return the final `stock`, `applied_count` and `last_delta_id` for each adjusted product."""
    return ledger.groupBy("product_id").agg(
        F.max_by("new_stock", "delta_id").alias("stock"),
        F.count("*").alias("applied_count"),
        F.max("delta_id").alias("last_delta_id"),
    )


def update_product_stock(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return products with the ledger's closing stock applied. Products without adjustments are unchanged."""
    closing_stock = compute_closing_stock(ledger).select(
        "product_id", F.col("stock").alias("closing_stock")
    )
    joined = products.join(closing_stock, "product_id", "left")
    return joined.withColumn("stock", F.coalesce("closing_stock", "stock")).select(
        products.columns
    )


def find_stockouts(events: DataFrame) -> DataFrame:
    """Find each product's periods of consecutive changes with stock <= 0, and the reason each one ended.

    This is a gaps-and-islands problem: the changes in a period and the change that ends it share the same
    preceding non-stock-out change, whose sequence number (`anchor`) serves as the grouping key.
    """
    is_deleted = F.col("is_deleted")
    is_stockout = F.col("is_out")
    changes = (
        flatten_changes(events, PRODUCTS.only("stock"))
        .where(is_deleted | F.col("stock").isNotNull())
        .withColumn("is_out", ~is_deleted & (F.col("stock") <= 0))
        .drop("stock")
    )
    ordered_changes = OrderedRows.of(
        changes, ["product_id"], "change_seq", drop_copies=True
    ).with_previous(
        anchor=F.when(~is_stockout, F.col("change_seq")), was_out=is_stockout
    )
    ended_by_delete = F.bool_or(F.when(~is_stockout, is_deleted))
    end_reason = (
        F.when(ended_by_delete, "deleted")
        .when(~ended_by_delete, "restocked")
        .otherwise("open")
    )
    return (
        ordered_changes.rows.where(is_stockout | F.col("was_out"))
        .groupBy("product_id", "anchor")
        .agg(
            F.min("change_seq").alias("start_seq"),
            F.min_by("commit_time", "change_seq").alias("started_at"),
            F.max(F.when(~is_stockout, F.col("commit_time"))).alias("ended_at"),
            F.count_if(is_stockout).alias("change_count"),
            end_reason.alias("end_reason"),
        )
        .drop("anchor")
    )


def compute_daily_inventory(events: DataFrame) -> DataFrame:
    """Compute end-of-day product count, stock-out count, units and value in cents per category.

    To avoid a product-by-day cross join, each product state is added to its category on its start date
    and subtracted on its end date, and only the category totals are forward-filled.
    Each window partition has at most one row per day, regardless of how often a product changes.
    """
    changes = flatten_changes(events, PRODUCTS.only("category", "price", "stock"))
    changes = changes.withColumn("day", utc_day("commit_time")).drop("commit_time")
    product_window = Window.partitionBy("product_id").orderBy("day")
    states = (
        latest_per_key(changes, ["product_id", "day"], ["change_seq"])
        .withColumn(
            "is_newest", F.col("change_seq") == F.max("change_seq").over(product_window)
        )
        .where("is_newest")
        .withColumn("next_day", F.lead("day").over(product_window))
        .where("NOT is_deleted")
    )

    stock = F.col("stock").cast("bigint")
    measures = {
        "product_count": F.lit(1),
        "out_of_stock": (stock <= 0).cast("int"),
        "units": stock,
        "value_cents": stock * cents(F.col("price")),
    }
    signed_boundaries = F.stack(F.lit(2), "day", F.lit(1), "next_day", F.lit(-1)).alias(
        "since", "sign"
    )
    daily_deltas = (
        states.withColumns(measures)
        .select("category", *measures, signed_boundaries)
        .where(F.col("since").isNotNull())
        .groupBy("category", "since")
        .agg(
            *[
                F.sum(F.col("sign") * F.zeroifnull(name)).alias(name)
                for name in measures
            ]
        )
    )

    category_window = Window.partitionBy("category").orderBy("since")
    end_date = F.coalesce(
        F.date_sub("next_movement", 1), changes.agg(F.max("day")).scalar()
    )
    return (
        daily_deltas.withColumns(
            {name: F.sum(name).over(category_window) for name in measures}
        )
        .withColumn("next_movement", F.lead("since").over(category_window))
        .where(F.col("product_count") > 0)
        .withColumn("until", end_date)
        .select(
            F.explode(F.sequence("since", "until")).alias("stock_date"),
            "category",
            *measures,
        )
    )
