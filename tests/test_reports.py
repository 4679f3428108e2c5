"""Example-based tests for sales metrics and customer reports."""

from datetime import date, datetime

from tests.builders import frame
from tests.compare import assert_rows
from tidemill.operators import metrics, relations, reports


def february_date(day):
    return date(2023, 2, day)


def test_metrics_skip_null_dates_and_include_amounts_with_null_order_id(spark):
    rows = [
        (1, 1, february_date(1), 1.0),
        (None, 1, february_date(1), 2.0),
        (3, 1, None, 4.0),
        (4, 1, february_date(2), None),
    ]
    assert_rows(
        metrics.flatten_window(metrics.order_metrics(frame(spark, "db_orders", rows))),
        [
            (datetime(2023, 2, 1), datetime(2023, 2, 2), 1, 3.0),
            (datetime(2023, 2, 2), datetime(2023, 2, 3), 1, None),
        ],
    )


def test_multi_day_windows_align_to_unix_epoch(spark):
    orders_df = frame(
        spark, "db_orders", [(day, 1, february_date(day), 1.0) for day in (1, 2, 8)]
    )
    weekly_df = metrics.order_metrics(orders_df, "7 days").select(
        "window.start", "order_count"
    )
    assert_rows(weekly_df, [(datetime(2023, 1, 26), 1), (datetime(2023, 2, 2), 2)])


def test_rolling_sales_include_days_without_orders(spark):
    orders_df = frame(
        spark,
        "db_orders",
        [(1, 1, february_date(1), 5.0), (2, 1, february_date(4), -2.0)],
    )
    expected = [
        (1, 5.0, 1, 5.0, 5.0),
        (0, 0.0, 1, 5.0, 5.0),
        (0, 0.0, 0, 0.0, 5.0),
        (1, -2.0, 1, -2.0, 3.0),
    ]
    assert_rows(
        metrics.compute_rolling_sales(orders_df, days=2),
        [(february_date(n), *row) for n, row in enumerate(expected, 1)],
    )


def test_rfm_spend_ties_get_the_lower_score(spark):
    orders_df = frame(
        spark,
        "db_orders",
        [
            (n, n, february_date(1), spend)
            for n, spend in enumerate([1, 2, 2, 2.001, 9])
        ],
    )
    assert_rows(
        reports.compute_rfm_scores(orders_df).select(
            "customer_id", "frequency_score", "spend_score"
        ),
        [(0, 1, 1), (1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 1, 5)],
    )


def test_cohort_retention_uses_calendar_months_and_includes_customers_without_orders(
    spark,
):
    customers_df = frame(
        spark, "db_customers", [(key, "", "", date(2023, 1, 31)) for key in (1, 2)]
    )
    order_rows = [
        (1, february_date(1)),
        (1, february_date(28)),
        (1, date(2022, 12, 31)),
        (3, february_date(1)),
    ]
    orders_df = frame(
        spark, "db_orders", [(n, *order, 1.0) for n, order in enumerate(order_rows)]
    )
    assert_rows(
        reports.compute_cohort_retention(customers_df, orders_df),
        [(date(2023, 1, 1), 1, 2, 1, 0.5, 2.0)],
    )


def test_pagination_fills_pages_in_order_for_hot_key(spark, sliced):
    orders_df = frame(
        spark,
        "db_orders",
        [(key, 1, february_date(1), 1.0) for key in reversed(range(50))],
    )
    pages_df = relations.paginate_orders(orders_df, page_size=20).select(
        "page_no", "order_list.order_id"
    )
    assert_rows(
        pages_df, [(1, [*range(20)]), (2, [*range(20, 40)]), (3, [*range(40, 50)])]
    )
