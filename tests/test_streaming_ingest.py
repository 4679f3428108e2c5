import json
import time
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import START, message, make_order_message
from tests.compare import assert_rows, to_row_tuples
from tidemill.operators.backup import create_backup, restore_backup
from tidemill.operators.json_messages import decode_rows
from tidemill.runtime import create_small_df
from tidemill.schema import CUSTOMERS, LAKE_TABLES, ORDER_METRICS, ORDERS, PRODUCTS
from tidemill.sources.lake import Lake
from tidemill.sources.topics import KafkaTopicSource, from_kafka_columns
from tidemill.streaming import ingest, metrics
from tidemill.streaming.flows import FormatSink, LakeSink, PreviewSink, await_flows

# Four batches of (order ID, day of February, amount). Order 5 arrives after its daily window has closed.
ORDER_BATCHES = [
    [(1, 1, 10), (2, 2, 20)],
    [(3, 5, 30)],
    [(4, 5, 5)],
    [(5, 1, 7), (6, 4, 3)],
]


def write_order_batch(inbox, orders):
    inbox.deliver(
        "topic_messages",
        [
            make_order_message(key, f"2023-02-{day:02d}", amount)
            for key, day, amount in orders
        ],
    )


def order_stream(inbox):
    return decode_rows(inbox.json_topics().stream(ORDERS.topic), metrics.METRIC_INPUT)


def to_daily_rows(metrics_df):
    return [
        (start.day, count, sales)
        for (start, _), count, sales, *_ in to_row_tuples(metrics_df)
    ]


def test_batch_replayed_after_crash_is_appended_exactly_once(
    inbox, lake, crash_after_commit
):
    def start_query():
        return ingest.start_ingest(inbox.json_topics(), ORDERS, LakeSink(lake))

    write_order_batch(inbox, ORDER_BATCHES[0])
    crash_after_commit(ORDERS.name, start_query)
    write_order_batch(inbox, ORDER_BATCHES[1])
    await_flows(start_query())
    assert_rows(lake.read(ORDERS.name).select("order_id"), [(1,), (2,), (3,)])


@pytest.mark.parametrize(
    ("start", "table", "expected"),
    [
        (
            metrics.start_running_metrics,
            ORDER_METRICS,
            [(1, 2, 17.0), (2, 1, 20.0), (4, 1, 3.0), (5, 2, 35.0)],
        ),
        (
            metrics.start_final_metrics,
            metrics.FINAL_METRICS,
            [(1, 1, 10.0), (2, 1, 20.0)],
        ),
        (
            metrics.start_metric_updates,
            metrics.METRIC_UPDATES,
            [(1, 1, 10.0), (2, 1, 20.0), (4, 1, 3.0), (5, 1, 30.0), (5, 2, 35.0)],
        ),
    ],
)
def test_metrics_handle_late_orders_in_each_output_mode(
    inbox, lake, crash_after_commit, start, table, expected
):
    for batch_index, orders in enumerate(ORDER_BATCHES):
        write_order_batch(inbox, orders)
        if batch_index == 1:
            crash_after_commit(
                table, lambda: start(order_stream(inbox), LakeSink(lake))
            )
        await_flows(start(order_stream(inbox), LakeSink(lake)))
    assert_rows(to_daily_rows(lake.read(table)), expected)


def test_closed_windows_are_evicted_from_state_and_first_batch_accepts_old_dates(
    inbox, lake
):
    days = ["0001-01-01", "1969-12-31", "2023-02-01", "2023-02-02", "2023-02-03"]
    inbox.deliver(
        "topic_messages",
        [make_order_message(key, day, 1) for key, day in enumerate(days)],
    )
    query = metrics.start_final_metrics(order_stream(inbox), LakeSink(lake))
    await_flows(query)
    closed_windows = [
        (start := datetime.fromisoformat(day), start + timedelta(1)) for day in days[:3]
    ]
    assert_rows(lake.read(metrics.FINAL_METRICS).select("window.*"), closed_windows)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_query_failure_propagates_and_stops_other_queries(spark, inbox, lake):
    def decode_or_fail(messages_df, table):
        decoded_df = decode_rows(messages_df, table)
        return (
            decoded_df.where(F.raise_error("Failed for the test.").isNull())
            if table is PRODUCTS
            else decoded_df
        )

    inbox.deliver("topic_messages", [message(PRODUCTS, 0, 1, {})])
    with pytest.raises(StreamingQueryException, match="Failed for the test"):
        await_flows(
            *ingest.start_all(
                inbox.json_topics(),
                LakeSink(lake, every="1 second"),
                decode=decode_or_fail,
            )
        )
    assert not spark.streams.active


def test_format_sink_resumes_and_is_readable_by_plain_spark(spark, inbox, tmp_path):
    sink = FormatSink(str(tmp_path / "export"), "orc")
    for orders in (ORDER_BATCHES[0], [], ORDER_BATCHES[1]):
        write_order_batch(inbox, orders)
        await_flows(ingest.start_ingest(inbox.json_topics(), ORDERS, sink))
    assert_rows(
        spark.read.orc(f"{sink.root}/orders").select("order_id"), [(1,), (2,), (3,)]
    )


def test_startup_failure_stops_already_started_queries(spark, inbox, lake, tmp_path):
    write_order_batch(inbox, ORDER_BATCHES[0])
    append_only_sink = FormatSink(str(tmp_path / "export"))
    with pytest.raises(
        AnalysisException, match="STREAMING_OUTPUT_MODE.UNSUPPORTED_DATASOURCE"
    ):
        ingest.start_all(
            inbox.json_topics(), LakeSink(lake, every="1 second"), append_only_sink
        )
    assert not spark.streams.active


def test_batch_rebuild_matches_streaming_ingest(spark, inbox, lake):
    for orders in ORDER_BATCHES:
        write_order_batch(inbox, orders)
    inbox.deliver(
        "topic_messages",
        [message(CUSTOMERS, 0, 1, None), make_order_message(9, "junk", 1)],
    )
    rebuilt_lake = Lake(spark)
    ingest.rebuild_lake(inbox.json_topics(), rebuilt_lake)
    await_flows(*ingest.start_all(inbox.json_topics(), LakeSink(lake)))
    for name in LAKE_TABLES:
        assert rebuilt_lake.read(name).schema == lake.read(name).schema
        assert_rows(rebuilt_lake.read(name), to_row_tuples(lake.read(name)))


def test_previews_show_new_rows_and_all_totals_untruncated(inbox, lake):
    previews, long_name = [], "n" * 500
    sink = PreviewSink(lake, previews.append)
    inbox.deliver("topic_messages", [message(CUSTOMERS, 0, 1, {"name": long_name})])
    for orders in ORDER_BATCHES[:2]:
        write_order_batch(inbox, orders)
        await_flows(*ingest.start_all(inbox.json_topics(), sink))

    def get_second_batch_values(name, field):
        return sorted(
            json.loads(row.row_json)[field]
            for row in sink.read(name).where("batch_no = 1").collect()
        )

    assert get_second_batch_values(ORDERS.name, "order_id") == [3]
    assert get_second_batch_values(ORDER_METRICS, "total_sales") == [10, 20, 30]
    assert any(
        text.startswith("customers, batch 0") and long_name in text for text in previews
    )


def test_kafka_source_reads_from_earliest_offsets_and_matches_archive_schema(
    spark, inbox
):
    source = KafkaTopicSource(spark, "broker:9092", {"minPartitions": "64"})
    assert source.subscription("a", "b") == {
        "kafka.bootstrap.servers": "broker:9092",
        "startingOffsets": "earliest",
        "subscribe": "a,b",
        "minPartitions": "64",
    }
    connector_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    renamed_df = from_kafka_columns(
        create_small_df(
            spark, [(b"k", b"v", ORDERS.topic, 3, 9, START)], connector_schema
        )
    )
    archived_df = (
        inbox.deliver("topic_messages", [message(ORDERS, 9, b"k", b"v", 3)])
        .json_topics()
        .read()
    )
    assert (renamed_df.dtypes, to_row_tuples(renamed_df)) == (
        archived_df.dtypes,
        to_row_tuples(archived_df),
    )
