from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.builders import Inbox
from tests.compare import to_row_tuples, run_sql
from tests.odd_shop import write_edge_case_data
from tidemill.operators import topic_log
from tidemill.plans import analytics, messages


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    input_dir = Inbox(spark, str(tmp_path_factory.mktemp("odd")))
    write_edge_case_data(input_dir, seed=3)
    return input_dir.folder


def assert_is_quantile(estimate, sorted_values, probability):
    """Assert that the estimate is one of the n sorted values and its rank error is at most n / 1000 + 1."""
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = len(sorted_values) / 1000 + 1
    assert min_rank <= max_rank
    assert (
        min_rank - tolerance <= probability * len(sorted_values) <= max_rank + tolerance
    )


def test_buyer_counts_are_within_three_percent(spark, data_dir):
    exact_sql = """
        SELECT order_date, count(*), count(DISTINCT customer_id),
               (SELECT count(DISTINCT customer_id) FROM db_orders WHERE d.order_date - order_date BETWEEN 0 AND 29)
        FROM db_orders d GROUP BY order_date ORDER BY order_date"""
    actual = sorted(to_row_tuples(analytics.approx_active_buyers(spark, data_dir)))
    expected = to_row_tuples(run_sql(exact_sql, data_dir))
    for approx_row, exact_row in zip(actual, expected, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.03)


def test_order_value_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact_sql = """
        SELECT date_trunc('month', order_date)::DATE AS month, list(total_amount ORDER BY total_amount)
        FROM db_orders GROUP BY ROLLUP (month)"""
    groups = dict(to_row_tuples(run_sql(exact_sql, data_dir)))
    for month, count, *quantiles in to_row_tuples(
        analytics.approx_order_value_quantiles(spark, data_dir)
    ):
        amounts = groups.pop(month)
        assert count == len(amounts)
        for estimate, probability in zip(quantiles, [0.5, 0.9, 0.99], strict=True):
            assert_is_quantile(estimate, amounts, probability)
    assert not groups


def test_capture_lag_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact_sql = """
        SELECT (source_table, make_timestamp(epoch_us(commit_time))::DATE),
               list_sort(list(ts_ms - epoch_ms(commit_time)))
        FROM (SELECT DISTINCT * FROM change_events)
        WHERE source_schema = 'public' AND source_table IN ('customers', 'products', 'orders', 'order_items')
          AND op IN ('c', 'r', 'u', 'd') AND ts_ms IS NOT NULL
        GROUP BY ALL"""
    groups = dict(to_row_tuples(run_sql(exact_sql, data_dir)))
    for table, day, count, max_lag, median, p99 in to_row_tuples(
        analytics.approx_capture_lag(spark, data_dir)
    ):
        lags = groups.pop((table, day))
        assert (count, max_lag) == (len(lags), lags[-1])
        assert_is_quantile(median, lags, 0.5)
        assert_is_quantile(p99, lags, 0.99)
    assert not groups


def test_hot_keys_include_frequent_and_exclude_infrequent_keys(spark, data_dir):
    exact_sql = """
        SELECT topic, msg_partition, hex(msg_key), count(*),
               sum(count(*)) OVER (PARTITION BY topic, msg_partition)::BIGINT
        FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY topic, msg_partition, msg_key"""
    hot_keys = {
        row[:3]: row[3:]
        for row in to_row_tuples(messages.approx_hot_keys(spark, data_dir))
    }
    assert hot_keys
    for *key, count, total in to_row_tuples(run_sql(exact_sql, data_dir)):
        if reported_counts := hot_keys.pop(tuple(key), None):
            assert count >= max(0.01 * total, 5)
            assert reported_counts == (total, pytest.approx(count, abs=0.005 * total))
        else:
            assert count < max(0.02 * total, 10)
    assert not hot_keys


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    key = F.expr(
        "CASE WHEN id % 50 = 0 THEN 'hot' WHEN id % 125 = 1 THEN 'warm' ELSE string(id) END"
    ).cast("binary")
    messages_df = spark.range(500_000).select(
        key.alias("msg_key"), F.lit("t").alias("topic"), F.lit(0).alias("msg_partition")
    )
    assert to_row_tuples(topic_log.hot_keys(messages_df)) == [
        ("t", 0, b"hot".hex().upper(), 500_000, pytest.approx(10_000, abs=750))
    ]
