"""Jobs that apply requests to the shop tables, join them, and load them into a database."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators import inspection, keys, relations, requests, stock
from tidemill.runtime import materialize
from tidemill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, TABLES
from tidemill.sources.dataset import Dataset
from tidemill.sources.jdbc import Database, embedded_database
from tidemill.sources.lake import Lake


def register_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Insert valid sign-up requests into the customers table and return the new customers."""
    lake = Lake(spark, lake_dir)
    dataset = Dataset(spark, data_dir)
    requests.seed_from_snapshot({CUSTOMERS.name: dataset.stored(CUSTOMERS)}, lake)
    requests.apply_signups(dataset.read("signup_requests"), lake)
    return lake.read(requests.ACCEPTED_SIGNUPS).drop("run_no")


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sign-up requests and assign each a customer ID, assuming none are rejected."""
    dataset = Dataset(spark, data_dir)
    pending_signups = dataset.read("signup_requests").distinct()
    return keys.assign_keys(
        pending_signups, dataset.stored(CUSTOMERS), "customer_id", "request_id"
    )


def customer_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add registration dates to the `assign_keys` output and derive missing names and emails from the customer ID."""
    return requests.with_customer_defaults(
        assign_keys(spark, data_dir), F.col("requested_at")
    )


def place_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write valid carts as orders and order items, and return the order lines."""
    lake = Lake(spark, lake_dir)
    dataset = Dataset(spark, data_dir)
    requests.apply_carts(dataset.read("cart_lines"), lake, dataset.stored_tables())
    return lake.read(requests.PLACED_LINES).drop("cart_id", "is_first_line", "run_no")


def price_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart lines for known products, with the current unit price and line amount."""
    dataset = Dataset(spark, data_dir)
    return requests.price_lines(
        dataset.read("cart_lines"), dataset.stored(PRODUCTS)
    ).where(F.col("price").isNotNull())


def apply_stock_adjustments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write products with updated stock levels, and return the stock before and after each adjustment."""
    lake = Lake(spark, lake_dir)
    dataset = Dataset(spark, data_dir)
    ledger = lake.table("stock_ledger")
    ledger.replace(
        stock.apply_adjustments(dataset.stored(PRODUCTS), dataset.read("stock_deltas"))
    )
    lake.table(PRODUCTS.name).replace(
        stock.update_product_stock(dataset.stored(PRODUCTS), ledger.read())
    )
    return ledger.read()


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customers to orders, keeping customers with no orders."""
    dataset = Dataset(spark, data_dir)
    return relations.join_customers_with_orders(
        dataset.stored(CUSTOMERS), dataset.stored(ORDERS)
    )


def customer_orders_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer, with all their orders nested in an array."""
    dataset = Dataset(spark, data_dir)
    return relations.nest_orders(dataset.stored(CUSTOMERS), dataset.stored(ORDERS))


def customer_order_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each customer's orders, 100 per page, for order histories too large for a single row."""
    return relations.paginate_orders(Dataset(spark, data_dir).stored(ORDERS))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to order items, keeping orders with no items."""
    dataset = Dataset(spark, data_dir)
    return relations.join_orders_with_items(
        dataset.stored(ORDERS), dataset.stored(ORDER_ITEMS)
    )


def product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join products to order items, keeping unsold products."""
    dataset = Dataset(spark, data_dir)
    return relations.join_products_with_items(
        dataset.stored(PRODUCTS), dataset.stored(ORDER_ITEMS)
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's total by summing unit price times quantity over its items."""
    return relations.compute_order_totals(Dataset(spark, data_dir).stored(ORDER_ITEMS))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between billed and item totals, orders with no items, and orphaned items."""
    dataset = Dataset(spark, data_dir)
    return relations.find_billing_mismatches(
        dataset.stored(ORDERS), dataset.stored(ORDER_ITEMS)
    )


def sales_fact_table(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write items, orders, customers and products as one denormalized fact table for reporting."""
    fact_table = Lake(spark, lake_dir).table("sales_facts")
    fact_table.replace(
        relations.build_sales_facts(*map(Dataset(spark, data_dir).stored, TABLES))
    )
    return fact_table.read()


def top_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order with the highest primary key, which determines the next key to assign."""
    return keys.top_by_key(Dataset(spark, data_dir).stored(ORDERS), ORDERS.key)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 customers, ordered by primary key."""
    return inspection.preview(
        Dataset(spark, data_dir).stored(CUSTOMERS), [CUSTOMERS.key]
    )


def jdbc_bulk_load(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Bulk load the four tables into a database (embedded by default) and read back control totals."""
    with nullcontext(database) if database else embedded_database(spark) as target:
        if widened_columns := target.load(
            Dataset(spark, data_dir).stored_tables(), widen=True
        ):
            inspection.log.warning(
                "Columns were widened so that no text is cut: %s", widened_columns
            )
        return materialize(
            inspection.control_totals(target.scan_all()).drop("keyed_rows"), "totals"
        )
