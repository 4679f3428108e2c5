"""Stateful streaming flows match the batch result regardless of micro-batch boundaries or crash points."""

from collections.abc import Callable
from typing import NamedTuple

import pytest

from tests.builders import START, Inbox, event, frame
from tests.compare import assert_matches_sql, assert_rows
from tests.odd_shop import write_edge_case_data
from tidemill.operators.maintenance import drop_superseded
from tidemill.operators.metrics import flatten_window
from tidemill.plans import streams_sql
from tidemill.schema import CUSTOMERS, PRODUCTS
from tidemill.sources.keyed_log import KeyedLog
from tidemill.sources.lake import Lake
from tidemill.streaming import changes, metrics, orders, stock
from tidemill.streaming.flows import await_flows


class Flow(NamedTuple):
    input: str
    start: Callable
    result: Callable
    sql: str
    tables: list[str]


FLOWS = [
    Flow(
        "change_events",
        lambda data, lake: changes.start_mirror(
            data.stream("change_events"), CUSTOMERS, lake
        ),
        lambda lake: changes.read_mirror(lake, CUSTOMERS),
        streams_sql.CURRENT_CUSTOMERS,
        ["current_customers"],
    ),
    Flow(
        "change_events",
        lambda data, lake: changes.start_change_log(data.stream("change_events"), lake),
        lambda lake: lake.read(changes.CHANGE_LOG).drop(
            "ts_ms", "row_before", "row_after"
        ),
        streams_sql.DISTINCT_EVENTS,
        [changes.CHANGE_LOG],
    ),
    Flow(
        "change_events",
        lambda data, lake: changes.start_net_metrics(
            data.stream("change_events"), lake
        ),
        lambda lake: flatten_window(lake.read(changes.NET_METRICS)),
        streams_sql.NET_METRICS,
        [changes.NET_METRICS, "net_order_metrics_orders"],
    ),
    Flow(
        "topic_messages",
        lambda data, lake: orders.start_order_lines(data.json_topics(), lake),
        lambda lake: lake.read(orders.ORDER_LINES),
        streams_sql.ORDER_ITEM_PAIRS,
        ["order_lines_orders", orders.ORDER_LINES],
    ),
    Flow(
        "cart_lines",
        lambda data, lake: orders.start_pricing(
            data.stream("cart_lines"), data.stored(PRODUCTS), lake
        ),
        lambda lake: lake.read(orders.PRICED_LINES).drop("customer_id", "requested_at"),
        streams_sql.PRICED_LINES,
        [orders.PRICED_LINES],
    ),
    Flow(
        "stock_deltas",
        lambda data, lake: stock.start_stock_levels(
            data.stream("stock_deltas"), data.stored(PRODUCTS), lake
        ),
        stock.read_stock_levels,
        streams_sql.STOCK_LEVELS,
        [stock.STOCK_ADJUSTMENTS, stock.STOCK_LEVELS],
    ),
    Flow(
        "topic_messages",
        lambda data, lake: metrics.start_throughput(data.json_topics().stream(), lake),
        lambda lake: flatten_window(lake.read(metrics.TOPIC_THROUGHPUT)),
        streams_sql.TOPIC_THROUGHPUT,
        [metrics.TOPIC_THROUGHPUT],
    ),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    input_dir = Inbox(spark, str(tmp_path_factory.mktemp("odd")))
    write_edge_case_data(input_dir, seed=2)
    return input_dir


def collect_rows(shop, table):
    return [tuple(row.values()) for row in shop.read(table).toArrow().to_pylist()]


@pytest.mark.parametrize(
    ("flow", "table"),
    [pytest.param(f, table, id=table) for f in FLOWS for table in f.tables],
)
def test_flow_matches_batch_result_after_crash_recovery(
    spark, shop, inbox, lake, crash_after_commit, flow, table
):
    def start_flow():
        return flow.start(inbox, Lake(spark, lake.root))

    inbox.deliver("db_products", collect_rows(shop, "db_products"))
    rows = collect_rows(shop, flow.input)
    for batch_index in range(3):
        inbox.deliver(flow.input, rows[batch_index::3])
        if batch_index == 1:
            crash_after_commit(table, start_flow)
        else:
            await_flows(start_flow())
            assert_matches_sql(flow.result(lake), flow.sql, inbox.folder)


def test_duplicate_key_lookup_reads_only_matching_bucket(spark, lake):
    log = KeyedLog(lake, "a log", "id", spark.range(1).schema, keys_per_bucket=10)
    log.append(spark.range(200))
    matched_df = log.matching(spark.range(200, 205).union(spark.range(3, 4)))
    assert_rows(matched_df, [(3,)])
    assert len(matched_df.inputFiles()) == 1
    log.append(spark.range(10))
    assert_rows(log.matching(spark.range(-1, 2)), [(0,), (1,)])


def test_sparse_updates_write_only_changed_rows(inbox, lake):
    def apply_updates(first_seq, keys, name):
        inbox.deliver(
            "change_events",
            [event(first_seq + key, CUSTOMERS, key, "u", name=name) for key in keys],
        )
        await_flows(
            changes.start_mirror(inbox.stream("change_events"), CUSTOMERS, lake)
        )
        return table.version()

    table = lake.table("current_customers")
    before = apply_updates(0, range(10_000), "Old")
    after = apply_updates(10_000, range(0, 10_000, 10), "New")
    assert table.scan(after, after.parts.keys() - before.parts.keys()).count() == 1_000
    drop_superseded(table, "customer_id", "change_seq")
    assert table.read().count() == 10_000
    assert_rows(
        changes.read_mirror(lake, CUSTOMERS).groupBy("name").count(),
        [("Old", 9_000), ("New", 1_000)],
    )


def test_change_log_preserves_before_and_after_images(shop, lake):
    await_flows(changes.start_change_log(shop.stream("change_events"), lake))
    assert_rows(
        lake.read(changes.CHANGE_LOG).collect(),
        set(shop.read("change_events").collect()),
    )


def test_pricing_quarantines_lines_with_unknown_products(spark, inbox, lake):
    inbox.deliver(
        "cart_lines",
        [
            (line_id, 1, 1, product_id, 2, START)
            for line_id, product_id in enumerate([7, 8, None])
        ],
    )
    products = frame(spark, "db_products", [(7, "Lamp", "Light", 2.5, 1)])
    await_flows(orders.start_pricing(inbox.stream("cart_lines"), products, lake))
    assert_rows(
        lake.read(orders.PRICED_LINES).select("line_id", "line_amount"), [(0, 5.0)]
    )
    assert_rows(
        lake.read(orders.UNPRICED_LINES).select("line_id", "product_id"),
        [(1, 8), (2, None)],
    )


def test_stock_levels_handle_in_order_duplicate_and_late_adjustments(
    spark, inbox, lake
):
    products = frame(spark, "db_products", [(1, "Lamp", "Light", 2.5, 5)])
    steps = [
        ([(20, 3)], (8, 1, 20)),
        ([(30, -1), (20, 3)], (7, 2, 30)),
        ([(10, -10)], (2, 3, 30)),
        ([], (2, 3, 30)),
    ]
    for deltas, expected in steps:
        inbox.deliver(
            "stock_deltas", [(delta_id, 1, delta, START) for delta_id, delta in deltas]
        )
        await_flows(
            stock.start_stock_levels(inbox.stream("stock_deltas"), products, lake)
        )
        assert_rows(
            stock.read_stock_levels(lake).select(
                "stock", "applied_count", "last_delta_id"
            ),
            [expected],
        )


def test_stock_reads_and_compacts_only_affected_buckets(
    spark, inbox, lake, monkeypatch
):
    monkeypatch.setattr(stock, "PRODUCTS_PER_BUCKET", 10)
    monkeypatch.setattr(stock, "BATCHES_PER_FOLD", 2)
    products = frame(
        spark, "db_products", [(key, "Lamp", "Light", 2.5, 5) for key in range(40)]
    )
    levels = lake.table(stock.STOCK_LEVELS)

    def apply_adjustment(delta_id, product_id, delta):
        inbox.deliver("stock_deltas", [(delta_id, product_id, delta, START)])
        await_flows(
            stock.start_stock_levels(inbox.stream("stock_deltas"), products, lake)
        )
        return levels.version().parts

    parts_before = apply_adjustment(2, 13, 1)
    assert (
        stock.prune_stock_levels(levels, products.where("product_id = 25")).count()
        == 10 + 1
    )
    parts_after = apply_adjustment(3, 25, 2)
    assert {
        name for name, path in parts_after.items() if parts_before[name] != path
    } == {"1", "2"}
    assert levels.read().count() == 40
    apply_adjustment(1, 13, -9)
    assert_rows(
        stock.read_stock_levels(lake).where("applied_count > 0"),
        [(13, 1, 2, 2), (25, 7, 1, 3)],
    )
