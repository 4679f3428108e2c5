"""Joins between customers, orders, items and products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.money import HALF_CENT, line_amount
from tidemill.operators.hot_keys import HotKeys
from tidemill.operators.joins import look_up, left_join_children
from tidemill.operators.ordering import OrderedRows
from tidemill.runtime import run_concurrently

_ORDER_STRUCT_FIELDS = ("order_id", "order_date", "total_amount")
_ITEM_COLUMN_ALIASES = {"id": "item_id", "price": "unit_price"}


def join_customers_with_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join customers to their orders. A customer without orders gets one row with null order columns."""
    return left_join_children(customers, orders, "customer_id", "order_id")


def join_orders_with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Left join orders to their items. An order without items gets one row with null item columns."""
    return left_join_children(
        orders, items.withColumnsRenamed(_ITEM_COLUMN_ALIASES), "order_id", "item_id"
    )


def join_products_with_items(products: DataFrame, items: DataFrame) -> DataFrame:
    """Left join products to their items, with both `list_price` and the charged `unit_price`. Unsold products are kept."""
    catalogue = products.select(
        "product_id", "name", "category", F.col("price").alias("list_price")
    )
    return left_join_children(
        catalogue,
        items.withColumnsRenamed(_ITEM_COLUMN_ALIASES),
        "product_id",
        "item_id",
    )


def join_items_with_parents(
    items: DataFrame, orders: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each item to its order and its product."""
    hot_order_keys, hot_product_keys = run_concurrently(
        items.sparkSession,
        lambda key: HotKeys.of(items, [key], "id"),
        ["order_id", "product_id"],
    )
    return hot_product_keys.join(hot_order_keys.join(items, orders, how), products, how)


def nest_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per customer with all their orders in `order_list`, sorted by ascending `order_id`.

    The list must fit in one row, which Spark limits to 2 GB, or about 50 million orders. Use
    `paginate_orders` if a customer can have more.
    """
    orders_by_customer = orders.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct(*_ORDER_STRUCT_FIELDS))).alias("orders")
    )
    order_list = F.coalesce("orders", F.array())
    return customers.join(orders_by_customer, "customer_id", "left").select(
        "customer_id",
        "name",
        "email",
        F.size(order_list).cast("bigint").alias("order_count"),
        order_list.alias("order_list"),
    )


def paginate_orders(orders: DataFrame, page_size: int = 100) -> DataFrame:
    """Split each customer's orders into numbered pages of at most `page_size`, to keep row size bounded."""
    indexed_orders = OrderedRows.of(
        orders, ["customer_id"], "order_id"
    ).with_sum_before(place=F.lit(1))
    page_no = (F.floor(F.col("place") / page_size) + 1).alias("page_no")
    return indexed_orders.rows.groupBy("customer_id", page_no).agg(
        F.count("*").alias("order_count"),
        F.sort_array(F.collect_list(F.struct(*_ORDER_STRUCT_FIELDS))).alias(
            "order_list"
        ),
    )


def compute_order_totals(items: DataFrame) -> DataFrame:
    """Aggregate items into `line_count`, `units` and `order_total` per order."""
    return items.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum(line_amount()).alias("order_total"),
    )


def find_billing_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Reconcile orders with their item totals, returning mismatches as overbilled, underbilled, no_items or no_order."""
    totals = compute_order_totals(items).select(
        "order_id", F.col("order_total").alias("items_total"), "line_count"
    )
    amount_diff = F.col("total_amount") - F.col("items_total")
    finding = (
        F.when(F.col("line_count").isNull(), "no_items")
        .when(F.col("total_amount").isNull(), "no_order")
        .when(amount_diff > HALF_CENT, "overbilled")
        .when(amount_diff < -HALF_CENT, "underbilled")
    )
    return (
        orders.join(totals, "order_id", "full")
        .select(
            "order_id",
            finding.alias("finding"),
            "total_amount",
            "items_total",
            F.zeroifnull("line_count").alias("line_count"),
        )
        .where(F.col("finding").isNotNull())
    )


def build_sales_facts(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Build one denormalized fact row per item. Columns from a missing order, customer or product are null."""
    customer_dim = customers.select("customer_id", F.col("name").alias("customer_name"))
    product_dim = products.withColumnsRenamed(
        {"name": "product_name", "price": "list_price"}
    )
    enriched_orders = look_up(orders, customer_dim, ["customer_id"], "order_id", "left")
    return join_items_with_parents(items, enriched_orders, product_dim, "left").select(
        F.col("id").alias("item_id"),
        *("order_id", "order_date", "customer_id", "customer_name"),
        *("product_id", "product_name", "category", "list_price", "quantity"),
        F.col("price").alias("unit_price"),
        line_amount().alias("line_amount"),
    )
