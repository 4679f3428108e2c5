"""Example-based tests for sign-ups, carts and constraint checks, including the tables they write."""

from datetime import UTC, date, datetime

import pytest

from tests.builders import START, frame
from tests.compare import assert_rows
from tidemill.operators import constraints, requests
from tidemill.runtime import create_small_df
from tidemill.sources.lake import LakeTable

DAY = START.date()


@pytest.fixture
def shop(spark):
    rows_by_table = {
        "customers": [(5, "Ann", "ann@example.com", DAY)],
        "products": [(7, "Lamp", "Light", 2.5, 1)],
        "orders": [(100, 5, DAY, 0.0)],
        "order_items": [],
    }
    return {
        name: frame(spark, f"db_{name}", rows) for name, rows in rows_by_table.items()
    }


@pytest.fixture
def cart_lines(spark):
    carts = [
        (30, [(5, 7, 2), (None, 7, 0)]),
        (10, [(5, 7, 1)]),
        (20, [(5, 7, 1), (5, 8, 1)]),
        (40, [(6, 7, 1), (5, 7, 1)]),
        (50, [(5, 7, None)]),
    ]
    lines = [(cart_id, *line) for cart_id, cart in carts for line in cart]
    return frame(
        spark,
        "cart_lines",
        [(line_id, *line, START) for line_id, line in enumerate(lines)] * 2,
    )


def test_signups_create_customers_or_are_rejected_with_reason(spark, shop, lake):
    signups = [
        (None, None),
        ("x" * 101, "b@example.com"),
        ("Bo", "b@example.com"),
        ("", "Ann@example.com"),
    ]
    signups.append(("Cy", "ann@example.com"))
    signups_df = frame(
        spark,
        "signup_requests",
        [(n, *request, START) for n, request in enumerate(signups)] * 2,
    )
    requests.seed_from_snapshot(shop, lake)
    requests.apply_signups(signups_df, lake)
    assert_rows(
        lake.read("customers").drop("registration_date"),
        [
            (5, "Ann", "ann@example.com"),
            (6, "Customer6", "customer6@example.com"),
            (7, "", "Ann@example.com"),
        ],
    )
    assert_rows(
        lake.read(requests.REFUSED_SIGNUPS).select("request_id", "reason"),
        [(1, "too_long"), (2, "email_requested_earlier"), (4, "email_taken")],
    )


def test_registration_defaults_to_today(spark):
    start_date = datetime.now(UTC).date()
    blank_df = create_small_df(
        spark, [(1, None, None)], "customer_id bigint, name string, email string"
    )
    assert (
        start_date
        <= requests.with_customer_defaults(blank_df).first().registration_date
        <= datetime.now(UTC).date()
    )


def test_carts_create_orders_or_are_rejected_entirely(cart_lines, shop, lake):
    requests.apply_carts(cart_lines, lake, shop)
    assert_rows(lake.read("orders"), [(101, 5, DAY, 2.5), (102, 5, DAY, 5.0)])
    assert_rows(
        lake.read("order_items"),
        [(1, 101, 7, 1, 2.5), (2, 102, 7, 2, 2.5), (3, 102, 7, 0, 2.5)],
    )
    assert_rows(
        lake.read(requests.REFUSED_CARTS).select("cart_id", "reason"),
        [(20, "unknown_product"), (40, "unknown_customer"), (50, "missing_quantity")],
    )


def test_orders_are_not_visible_if_order_items_commit_fails(
    cart_lines, shop, lake, monkeypatch
):
    original_commit = LakeTable.commit

    def fail_order_items_commit(table, *args):
        if table.path.endswith("order_items"):
            raise OSError("Failed for the test.")
        original_commit(table, *args)

    monkeypatch.setattr(LakeTable, "commit", fail_order_items_commit)
    with pytest.raises(OSError):
        requests.apply_carts(cart_lines, lake, shop)
    assert not lake.table("orders").exists()

    monkeypatch.undo()
    requests.apply_carts(cart_lines, lake, shop)
    assert_rows(lake.read("orders"), [(101, 5, DAY, 2.5), (102, 5, DAY, 5.0)])
    assert lake.read("order_items").count() == 3


def test_second_batch_resumes_from_persisted_state(spark, shop, lake):
    signups = [
        (1, "Bo", "bo@example.com", START),
        (2, "Cy", "bo@example.com", START),
        (3, "Di", None, START),
    ]
    lines = [(1, 10, 6, 7, 1, START), (2, 20, 7, 7, 2, START), (3, 10, 6, 7, 1, START)]
    for row_count in (1, 3):
        requests.seed_from_snapshot(shop, lake)
        batch_dfs = frame(spark, "signup_requests", signups[:row_count]), frame(
            spark, "cart_lines", lines[:row_count]
        )
        requests.apply_delivery(*batch_dfs, lake)
    assert_rows(
        lake.read("customers").select("customer_id", "name"),
        [(5, "Ann"), (6, "Bo"), (7, "Di")],
    )
    assert_rows(
        lake.read("orders"),
        [(100, 5, DAY, 0.0), (101, 6, DAY, 2.5), (102, 7, DAY, 5.0)],
    )
    assert_rows(lake.read("order_items").select("id", "order_id"), [(1, 101), (2, 102)])
    assert_rows(
        lake.read(requests.REFUSED_SIGNUPS).select("request_id", "reason"),
        [(2, "email_taken")],
    )
    assert_rows(
        lake.read(requests.REFUSED_CARTS).select("cart_id", "reason"),
        [(10, "already_placed")],
    )


def test_all_constraint_types_are_checked_on_plain_tables(spark, shop):
    assert constraints.find_constraint_violations(shop).isEmpty()
    extra_customers_df = frame(
        spark,
        "db_customers",
        [(6, "😀" * 101, "ann@example.com", None), (8, "😀" * 100, "ANN", date.min)],
    )
    invalid_tables = {
        "customers": shop["customers"].union(extra_customers_df),
        "orders": shop["orders"].union(shop["orders"]),
        "order_items": frame(spark, "db_order_items", [(1, 100, 9, 1, 1.0)]),
    }
    assert_rows(
        constraints.find_constraint_violations(shop | invalid_tables),
        [
            ("customers", 5, "unique", "email"),
            ("customers", 6, "unique", "email"),
            ("customers", 6, "max_length", "name"),
            ("customers", 6, "not_null", "registration_date"),
            *[("orders", 100, "primary_key", "order_id")] * 2,
            ("order_items", 1, "foreign_key", "product_id"),
        ],
    )
