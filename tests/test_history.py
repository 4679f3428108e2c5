"""Tests for row history derived from CDC events. Each event's sequence number is also its commit hour."""

from datetime import UTC, date, datetime

from tests.builders import event, frame
from tests.compare import assert_rows
from tidemill.operators import changes, history, stock
from tidemill.schema import CUSTOMERS, ORDER_ITEMS, PRODUCTS


def timestamp_at_hour(hour):
    return datetime(2024, 1, 1, hour, tzinfo=UTC)


def duplicate_and_reverse(spark, events):
    return frame(spark, "change_events", events[::-1] * 2)


def make_row_events(table, key, column, operations):
    """Build CDC events for one row from `(op, column value)` pairs, with sequence numbers starting at 1."""
    return [
        event(seq, table, key, op, **{column: value})
        for seq, (op, value) in enumerate(operations, 1)
    ]


def test_unwrap_envelopes_drops_deletes_and_keeps_tombstones(spark):
    operations = [(op, 4) for op in ["c", "r", "u", "d", None]]
    events_df = frame(
        spark, "change_events", make_row_events(PRODUCTS, 1, "stock", operations)
    )
    upserts = [(seq, False, 4) for seq in (1, 2, 3)]
    columns = ["change_seq", "is_tombstone", "stock"]
    assert_rows(
        changes.unwrap_envelopes(events_df, PRODUCTS).select(columns),
        [*upserts, (5, True, None)],
    )
    assert_rows(
        changes.unwrap_envelopes(events_df, PRODUCTS, drop_tombstones=True).select(
            columns
        ),
        upserts,
    )


def test_scd2_skips_noop_updates_and_continues_numbering_after_delete(spark):
    operations = [
        ("c", "Ann"),
        ("u", "Ann"),
        ("u", None),
        ("u", None),
        ("d", None),
        ("d", None),
        ("c", None),
    ]
    history_df = history.build_scd2_history(
        duplicate_and_reverse(spark, make_row_events(CUSTOMERS, 1, "name", operations)),
        CUSTOMERS,
    )
    assert_rows(
        history_df.select("version_no", "name", "valid_from", "valid_to", "is_current"),
        [
            (1, "Ann", timestamp_at_hour(1), timestamp_at_hour(3), False),
            (2, None, timestamp_at_hour(3), timestamp_at_hour(5), False),
            (3, None, timestamp_at_hour(7), None, True),
        ],
    )


def test_net_changes_exclude_reverted_changes(spark):
    operations = [("c", "A"), ("u", "B"), ("u", "A"), ("d", None)]
    events_df = duplicate_and_reverse(
        spark, make_row_events(CUSTOMERS, 1, "name", operations)
    )

    def get_net_ops(start, end):
        return [
            row.net_op
            for row in changes.compute_net_changes(
                events_df, CUSTOMERS, timestamp_at_hour(start), timestamp_at_hour(end)
            ).collect()
        ]

    periods = [(1, 2), (2, 3), (2, 4), (2, 5), (1, 5)]
    assert [get_net_ops(*period) for period in periods] == [
        ["insert"],
        ["update"],
        [],
        ["delete"],
        [],
    ]


def test_sequence_anomalies_and_changed_columns_use_previous_event(spark):
    events = [
        event(1, PRODUCTS, 1, "u", stock=1),
        event(2, PRODUCTS, 1, "c", stock=2),
        event(3, PRODUCTS, 1, "u", before={"product_id": 1, "stock": 2}, stock=2),
        event(
            4,
            PRODUCTS,
            1,
            "u",
            before={"product_id": 1, "stock": 9},
            stock=3,
            name="Lamp",
        ),
        event(5, PRODUCTS, 1, "r", stock=7),
        event(6, CUSTOMERS, 1, "d"),
    ]
    events = duplicate_and_reverse(spark, events)
    assert_rows(
        history.find_sequence_anomalies(events).select(
            "change_seq", "finding", "previous_seq"
        ),
        [
            (1, "missing_create", None),
            (2, "missing_delete", 1),
            (4, "before_mismatch", 3),
            (6, "missing_create", None),
        ],
    )
    changed_columns_df = history.find_changed_columns(events).select(
        "change_seq", "changed_columns"
    )
    assert_rows(changed_columns_df, [(1, None), (3, ""), (4, "name,stock")])


def test_item_price_audit_uses_point_in_time_list_price(spark):
    price_changes = {
        2: ("c", 5.0),
        4: ("u", 9.004),
        6: ("u", None),
        8: ("u", 20.0),
        10: ("d", None),
    }
    events = [
        event(seq, PRODUCTS, 1, op, price=price)
        for seq, (op, price) in price_changes.items()
    ]
    events += [
        event(seq, ORDER_ITEMS, seq, "c", product_id=1, price=9.0)
        for seq in range(1, 12, 2)
    ]
    expected = ["unknown", "above_list", "match", "unknown", "below_list", "unknown"]
    audit_df = history.audit_item_prices(duplicate_and_reverse(spark, events))
    assert_rows(
        audit_df.select("item_id", "verdict"),
        zip(range(1, 12, 2), expected, strict=True),
    )


def test_stockouts_stay_open_until_restock_or_delete(spark):
    operations = [
        ("c", 0),
        ("u", None),
        ("u", -1),
        ("u", 5),
        ("u", 0),
        ("d", None),
        ("c", 0),
    ]
    assert_rows(
        stock.find_stockouts(
            duplicate_and_reverse(
                spark, make_row_events(PRODUCTS, 1, "stock", operations)
            )
        ).drop("product_id"),
        [
            (1, timestamp_at_hour(1), timestamp_at_hour(4), 2, "restocked"),
            (5, timestamp_at_hour(5), timestamp_at_hour(6), 1, "deleted"),
            (7, timestamp_at_hour(7), None, 1, "open"),
        ],
    )


def test_daily_inventory_forward_fills_and_tracks_category_changes(spark):
    events = [
        event(1, PRODUCTS, 1, "c", category="A", price=1.0, stock=9),
        event(2, PRODUCTS, 1, "u", category="A", price=0.125, stock=2),
        event(49, PRODUCTS, 1, "u", stock=0),
        event(73, PRODUCTS, 1, "d"),
    ]
    assert_rows(
        stock.compute_daily_inventory(duplicate_and_reverse(spark, events)),
        [
            *[(date(2024, 1, day), "A", 1, 0, 2, 26) for day in (1, 2)],
            (date(2024, 1, 3), None, 1, 1, 0, 0),
        ],
    )
