"""Tests for topic log compaction and monitoring, using synthetic keys and values."""

from datetime import date, datetime, timedelta

from tests.builders import START, frame, message, make_order_message
from tests.compare import assert_rows
from tidemill.operators import topic_log
from tidemill.operators.json_messages import decode_rows
from tidemill.operators.metrics import compute_lateness_by_day
from tidemill.schema import ORDERS


def test_compaction_keeps_latest_value_per_key_and_is_idempotent(spark):
    superseded = [(0, b"a", b"1"), (1, b"b", b"1"), (2, b"b", None)]
    retained = [(3, b"a", b"\xff"), (4, b"a ", b""), (5, None, None), (6, None, None)]
    log = frame(
        spark,
        "topic_messages",
        [message(ORDERS, *entry) for entry in superseded + retained],
    )
    for _ in range(2):
        log = topic_log.compact(log).drop("superseded")
        assert_rows(log, [message(ORDERS, *entry) for entry in retained])


def test_offset_audit_counts_gaps_and_distinguishes_null_from_empty(spark):
    entries = [(3, b"a", None), (4, b"a", b""), (7, b"a", None), (2**40, None, None)]
    audit = topic_log.audit_offsets(
        frame(spark, "topic_messages", [message(ORDERS, *entry) for entry in entries])
    )
    assert_rows(audit, [(ORDERS.topic, 0, 4, 3, 3, 2**40, 2, 2**40 - 6, 2**40 - 8, 1)])


def test_throughput_window_start_is_inclusive_and_end_is_exclusive(spark):
    log = frame(
        spark,
        "topic_messages",
        [message(ORDERS, 0, 1, b"abc", at=START + timedelta(hours=1))],
    )
    starts = [
        datetime(2024, 1, 1) + timedelta(minutes=minutes)
        for minutes in (15, 30, 45, 60)
    ]
    assert_rows(
        topic_log.compute_throughput(log).select("window.start", "value_bytes"),
        [(start, 3) for start in starts],
    )


def test_lateness_considers_only_strictly_earlier_messages(spark):
    arrivals = [(0, 9), (0, 1), (1, 8), (1, 7), (2, 1)]
    log = [
        make_order_message(i, f"2024-01-0{day}", 10, START + timedelta(seconds=secs))
        for i, (secs, day) in enumerate(arrivals)
    ]
    audit = compute_lateness_by_day(
        decode_rows(frame(spark, "topic_messages", log), ORDERS, ["msg_time"])
    )
    expected = {
        1: (2, 1, 10.0, 8),
        7: (1, 1, 10.0, 2),
        8: (1, 0, 0.0, 1),
        9: (1, 0, 0.0, 0),
    }
    assert_rows(
        audit, [(date(2024, 1, day), *metrics) for day, metrics in expected.items()]
    )
