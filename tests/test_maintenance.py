from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import event, frame, message, make_order_message
from tests.compare import assert_rows, to_row_tuples
from tidemill.operators import maintenance, metrics
from tidemill.operators.changes import get_latest_changes
from tidemill.operators.merge import upsert_in_place
from tidemill.plans import streams
from tidemill.schema import CUSTOMERS, ORDERS
from tidemill.sources.lake import Lake
from tidemill.streaming.ingest import build_history_rows


@pytest.fixture
def orders(spark, lake):
    """Create an order history table by appending the same batch three times."""
    table = lake.table(ORDERS.name)
    messages = [
        make_order_message(1, "2024-01-31", 1),
        make_order_message(2, "2024-02-01", 2),
        message(ORDERS, 3, 1, None),
    ]
    for _ in range(3):
        table.append(
            build_history_rows(frame(spark, "topic_messages", messages), ORDERS)
        )
    return table


@pytest.fixture
def customers(spark, lake):
    """Create a history table with a deleted customer (1), a re-created customer (2) and a record with no ID."""
    change_log = [
        (1, {"name": "Gone", "email": "gone@example.com"}),
        (None, {"customer_id": 1, "name": "Gone"}),
        (1, None),
        (2, None),
        (2, {"name": "Back"}),
        (None, {"name": "Unknown"}),
        (None, None),
    ]
    table = lake.table("history")
    messages_df = frame(
        spark,
        "topic_messages",
        [message(CUSTOMERS, n, *entry) for n, entry in enumerate(change_log)],
    )
    table.append(maintenance.build_customer_history(messages_df))
    return table


def erase_deleted(history_table):
    return maintenance.erase_pii(
        history_table, maintenance.find_deleted_customers(history_table.read())
    )


def read_names_from_parquet(directory):
    return {
        name
        for file in Path(directory).rglob("*.parquet")
        for name in pq.read_table(file)["name"].to_pylist()
    }


def test_compaction_preserves_rows_and_writes_one_file_per_month(orders):
    original_rows = to_row_tuples(orders.read())
    maintenance.compact(orders, maintenance.utc_month("order_date"))
    assert_rows(orders.read(), original_rows)
    assert_rows(
        orders.read(maintenance.utc_month("order_date"), date(2024, 2, 1)).select(
            "order_id"
        ),
        [(2,)] * 3,
    )
    assert_rows(
        maintenance.summarise_orders_by_month(orders),
        [
            (date(2024, 1, 1), 3, 1, 3.0, 1),
            (date(2024, 2, 1), 3, 1, 6.0, 1),
            (None, 3, 0, None, 1),
        ],
    )


def test_compaction_does_not_commit_on_checksum_mismatch(orders, monkeypatch):
    version = orders.version()
    original_stage = orders.stage_partitions
    monkeypatch.setattr(
        orders,
        "stage_partitions",
        lambda df, *args: original_stage(df.fillna(0), *args),
    )
    with pytest.raises(maintenance.ChecksumMismatchError):
        maintenance.compact(orders, maintenance.utc_month("order_date"))
    assert orders.version() == version


def test_erasure_removes_pii_from_all_files_and_is_idempotent(customers):
    for _ in range(2):
        assert erase_deleted(customers) == []
        assert read_names_from_parquet(customers.path) == {"Back", "Unknown", None}
        assert_rows(
            customers.read().select("msg_offset", "is_erased"),
            [(n, n < 3) for n in range(7)],
        )


def test_erasure_reports_directories_from_previous_runs_that_still_contain_pii(
    spark, lake, customers
):
    (stale_dir,) = erase_deleted(Lake(spark, lake.root).table("history"))
    assert "Gone" in read_names_from_parquet(stale_dir)
    assert customers.read().where("name = 'Gone'").isEmpty()


def test_backfill_overwrites_only_its_date_range_and_is_idempotent(spark, lake):
    def make_orders(amount, *days):
        return frame(
            spark, "db_orders", [(day, 1, date(2024, 1, day), amount) for day in days]
        )

    metrics_table = lake.table("metrics")
    metrics_table.replace(metrics.order_metrics(make_orders(1.0, 1, 2, 3, 5)))
    for _ in range(2):
        metrics.backfill(
            metrics_table,
            make_orders(9.0, 1, 2, 4, 5),
            date(2024, 1, 2),
            date(2024, 1, 4),
        )
        expected = [
            (datetime(2024, 1, day), sales)
            for day, sales in {1: 1.0, 2: 9.0, 4: 9.0, 5: 1.0}.items()
        ]
        assert_rows(
            metrics_table.read().select("window.start", "total_sales"), expected
        )


def test_upsert_is_idempotent(spark, lake):
    target_table = lake.table(ORDERS.name)
    target_table.replace(
        frame(
            spark, "db_orders", [(key, 1, date(2024, 1, 1), 1.0) for key in (1, 2, 3)]
        )
    )
    events = [
        event(1, ORDERS, 1, "d"),
        event(2, ORDERS, 2, "u"),
        event(3, ORDERS, 4, "u", total_amount=4.0),
    ]
    for _ in range(2):
        upsert_in_place(
            target_table,
            get_latest_changes(frame(spark, "change_events", events), ORDERS),
            ORDERS,
        )
        assert_rows(
            target_table.read().select("order_id", "total_amount"),
            [(2, None), (3, 1.0), (4, 4.0)],
        )


def test_next_micro_batch_preserves_backfilled_metrics(spark, inbox, lake):
    def run_stream(*orders):
        inbox.deliver(
            "topic_messages", [make_order_message(*order) for order in orders]
        )
        return streams.stream_order_metrics(spark, inbox.folder, lake.root).select(
            "window_start", "total_sales"
        )

    run_stream((1, "2024-04-01", 1), (2, "2024-04-02", 2))
    source_df = frame(spark, "db_orders", [(1, 1, date(2024, 4, 1), 99.0)])
    metrics.backfill(
        lake.table("order_metrics"), source_df, date(2024, 4, 1), date(2024, 4, 30)
    )
    assert_rows(
        run_stream((3, "2024-12-01", 3)),
        [(datetime(2024, 4, 1), 99.0), (datetime(2024, 12, 1), 3.0)],
    )
