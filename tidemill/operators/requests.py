"""Process pending requests: create customers from sign-ups, and orders and order items from carts.

Retries produce exact duplicate rows, so requests are deduplicated. Each run first commits accepted
requests to a write-ahead ledger and then appends them to the shop's tables. If a run is interrupted between
the two steps, the next run completes those writes before assigning any new keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.dates import utc_day
from tidemill.functions.logic import any_of
from tidemill.functions.money import line_amount
from tidemill.operators.hot_keys import HotKeys
from tidemill.operators.keys import assign_keys, max_key
from tidemill.operators.ordering import OrderedRows
from tidemill.runtime import materialize, union_all
from tidemill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, TABLES, TABLES_BY_NAME
from tidemill.sources.lake import Batch, Lake

# Defaults for a missing name or email, formatted with the customer ID.
DEFAULT_NAME_FORMAT = "Customer%d"
DEFAULT_EMAIL_FORMAT = "customer%d@example.com"

ACCEPTED_SIGNUPS = "accepted_signups"
REFUSED_SIGNUPS = "refused_signups"
PLACED_LINES = "placed_lines"
REFUSED_CARTS = "refused_carts"


class RequestResult(NamedTuple):
    """Rows created from accepted requests, and rejected requests with a `reason` column."""

    accepted: DataFrame
    refused: DataFrame


def seed_from_snapshot(snapshot: Mapping[str, DataFrame], lake: Lake) -> None:
    """Append source snapshot rows whose keys are not yet in the corresponding lake tables."""
    missing_rows = {
        name: _anti_join_tables(df, TABLES_BY_NAME[name].key, lake, name)
        for name, df in snapshot.items()
    }
    lake.append(
        {
            name: df
            for name, df in missing_rows.items()
            if not (lake.table(name).exists() and df.isEmpty())
        }
    )


def apply_delivery(signups: DataFrame, cart_lines: DataFrame, lake: Lake) -> None:
    """Apply sign-ups, then carts, to the four lake tables initialized by `seed_from_snapshot`."""
    apply_signups(signups, lake)
    apply_carts(cart_lines, lake)


def apply_signups(requests: DataFrame, lake: Lake) -> None:
    """Append customers to the lake for sign-up requests not processed by an earlier run.

    `ACCEPTED_SIGNUPS` records each new customer with its request and `run_no`; `REFUSED_SIGNUPS` records rejections.
    """

    def process_pending() -> RequestResult:
        pending = _anti_join_tables(
            requests, "request_id", lake, ACCEPTED_SIGNUPS, REFUSED_SIGNUPS
        )
        return register(pending, lake.read(CUSTOMERS.name))

    _process_requests(
        process_pending,
        lake,
        ACCEPTED_SIGNUPS,
        REFUSED_SIGNUPS,
        lambda accepted: {CUSTOMERS.name: accepted.select(CUSTOMERS.columns)},
    )


def apply_carts(
    cart_lines: DataFrame, lake: Lake, snapshot: Mapping[str, DataFrame] | None = None
) -> None:
    """Append orders and order items to the lake for carts not processed by an earlier run.

    Existing rows are read from the lake, falling back to the source `snapshot` for missing keys.
    `PLACED_LINES` records each new item with its cart line and `run_no`. `REFUSED_CARTS` records rejected carts and
    placed carts with late-arriving lines. Items are written first, so readers never see an order without its items.
    """

    def read_existing(name: str) -> DataFrame:
        lake_dfs = (
            [lake.read(name)] if lake.table(name).exists() or not snapshot else []
        )
        return union_all(
            lake_dfs
            + (
                [
                    _anti_join_tables(
                        snapshot[name], TABLES_BY_NAME[name].key, lake, name
                    )
                ]
                if snapshot
                else []
            )
        )

    def process_pending() -> RequestResult:
        lines = _anti_join_tables(cart_lines, "cart_id", lake, REFUSED_CARTS)
        tables = [read_existing(table.name) for table in TABLES]
        accepted, rejected = build_orders(
            _anti_join_tables(lines, "cart_id", lake, PLACED_LINES), *tables
        )
        if lake.table(PLACED_LINES).exists():
            late_lines = _anti_join_tables(lines, "line_id", lake, PLACED_LINES).join(
                lake.read(PLACED_LINES), "cart_id", "semi"
            )
            late_carts = _validate_carts(
                price_lines(late_lines.distinct(), tables[1]), tables[0]
            )
            rejected = rejected.union(
                late_carts.withColumn("reason", F.lit("already_placed"))
            )
        return RequestResult(accepted, rejected)

    def build_target_rows(accepted: DataFrame) -> dict[str, DataFrame]:
        return {
            ORDER_ITEMS.name: accepted.withColumnRenamed("item_id", "id").select(
                ORDER_ITEMS.columns
            ),
            ORDERS.name: accepted.where("is_first_line").select(ORDERS.columns),
        }

    _process_requests(
        process_pending, lake, PLACED_LINES, REFUSED_CARTS, build_target_rows
    )


def with_customer_defaults(
    customers: DataFrame, registered_at: Column | None = None
) -> DataFrame:
    """Fill null names and emails with defaults and set `registration_date` (today by default).

    Non-null names and emails are preserved, including empty strings.
    """
    return customers.withColumns(
        {
            "name": F.coalesce(
                "name", F.format_string(DEFAULT_NAME_FORMAT, "customer_id")
            ),
            "email": F.coalesce(
                "email", F.format_string(DEFAULT_EMAIL_FORMAT, "customer_id")
            ),
            "registration_date": utc_day(
                F.current_timestamp() if registered_at is None else registered_at
            ),
        }
    )


def register(requests: DataFrame, customers: DataFrame) -> RequestResult:
    """Create customers from sign-up requests, assigning IDs in `request_id` order after the current maximum.

    A request is rejected if a field is too long, or if an existing customer or earlier request has the same email.
    """
    existing_emails = customers.select("email", F.lit(True).alias("is_taken"))
    all_emails = union_all([requests.select("email", "request_id"), existing_emails])
    duplicate_emails = (
        all_emails.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(
            F.min("request_id").alias("first_request"),
            F.bool_or("is_taken").alias("is_taken"),
            F.count("*").alias("claims"),
        )
        .where("claims > 1 AND first_request IS NOT NULL")
    )
    rejection_reason = (
        F.when(
            any_of(
                F.length(f.name) > f.max_length
                for f in CUSTOMERS.fields
                if f.max_length
            ),
            "too_long",
        )
        .when(F.col("is_taken"), "email_taken")
        .when(F.col("request_id") > F.col("first_request"), "email_requested_earlier")
    )
    joined = HotKeys.of(requests, ["email"], "request_id").join(
        requests.distinct(), duplicate_emails, "left"
    )
    validated = materialize(
        joined.select(*requests.columns, rejection_reason.alias("reason")), "signups"
    )

    accepted_with_ids = assign_keys(
        validated.where("reason IS NULL"), customers, "customer_id", "request_id"
    )
    new_customers = with_customer_defaults(accepted_with_ids, F.col("requested_at"))
    return RequestResult(
        new_customers.select("request_id", *CUSTOMERS.columns),
        validated.where("reason IS NOT NULL"),
    )


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the current unit `price` and `line_amount` to each line. Both are null for unknown products."""
    priced = lines.join(products.select("product_id", "price"), "product_id", "left")
    return priced.select(*lines.columns, "price", line_amount().alias("line_amount"))


def build_orders(
    cart_lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
) -> RequestResult:
    """Create orders from carts. `accepted` has one row per cart line, with both item and order columns.

    The customer and order date come from the cart's first line. The entire cart is rejected if the customer
    or any product is unknown, or any quantity is null. IDs continue from the current maximum, ordered by
    `cart_id` for orders and by `cart_id` and `line_id` for items.
    """
    ordered_lines = OrderedRows.of(
        cart_lines, ["cart_id"], "line_id", drop_copies=True
    ).with_sum_before(place=F.lit(1))
    lines = materialize(
        price_lines(ordered_lines.rows.select(*cart_lines.columns, "place"), products),
        "cart-lines",
    )
    carts = materialize(_validate_carts(lines, customers), "carts")

    carts_with_offsets = OrderedRows.of(
        carts.where("reason IS NULL"), [], "cart_id"
    ).with_sum_before(earlier_orders=F.lit(1), earlier_items=F.col("line_count"))
    new_orders = carts_with_offsets.rows.withColumns(
        {
            "order_id": max_key(orders, ORDERS.key) + F.col("earlier_orders") + 1,
            "first_item_id": max_key(items, ORDER_ITEMS.key)
            + F.col("earlier_items")
            + 1,
        }
    )
    placed_lines = ordered_lines.hot_keys.join(
        lines.drop("customer_id"), new_orders
    ).select(
        "cart_id",
        "line_id",
        (F.col("first_item_id") + F.col("place")).alias("item_id"),
        *(
            "order_id",
            "customer_id",
            "order_date",
            "product_id",
            "quantity",
            "price",
            "total_amount",
        ),
        (F.col("place") == 0).alias("is_first_line"),
    )
    return RequestResult(placed_lines, carts.where("reason IS NOT NULL"))


def _process_requests(
    process_pending: Callable[[], RequestResult],
    lake: Lake,
    ledger_table: str,
    rejected_table: str,
    build_target_rows: Callable[[DataFrame], Mapping[str, DataFrame]],
) -> None:
    """Complete the ledger's last run if it was interrupted, then commit and publish the next run."""

    def publish_run(run_no: int) -> None:
        lake.append(
            build_target_rows(lake.read(ledger_table).where(F.col("run_no") == run_no)),
            Batch(ledger_table, run_no),
        )

    if last_run := lake.table(ledger_table).version().batches.get(ledger_table, 0):
        publish_run(last_run)
    (accepted, rejected), run_no = process_pending(), last_run + 1
    lake.append(
        {
            ledger_table: accepted.withColumn("run_no", F.lit(run_no)),
            rejected_table: rejected,
        },
        Batch(ledger_table, run_no),
    )
    publish_run(run_no)


def _anti_join_tables(
    df: DataFrame, join_key: str, lake: Lake, *table_names: str
) -> DataFrame:
    """Return rows whose `join_key` is in none of the named tables, ignoring tables that do not exist."""
    existing_keys = [
        lake.read(name).select(join_key)
        for name in table_names
        if lake.table(name).exists()
    ]
    return (
        df.join(union_all(existing_keys).distinct(), join_key, "anti").select(
            df.columns
        )
        if existing_keys
        else df
    )


def _validate_carts(lines: DataFrame, customers: DataFrame) -> DataFrame:
    carts = lines.groupBy("cart_id").agg(
        F.min_by("customer_id", "line_id").alias("customer_id"),
        utc_day(F.min_by("requested_at", "line_id")).alias("order_date"),
        F.count("*").alias("line_count"),
        F.sum("line_amount").alias("total_amount"),
        F.count("price").alias("priced_lines"),
        F.count("quantity").alias("counted_lines"),
    )
    rejection_reason = (
        F.when(F.col("is_known").isNull(), "unknown_customer")
        .when(F.col("priced_lines") < F.col("line_count"), "unknown_product")
        .when(F.col("counted_lines") < F.col("line_count"), "missing_quantity")
    )
    known_customers = customers.select("customer_id", F.lit(True).alias("is_known"))
    return carts.join(known_customers, "customer_id", "left").select(
        "cart_id",
        "customer_id",
        "order_date",
        "line_count",
        "total_amount",
        rejection_reason.alias("reason"),
    )
