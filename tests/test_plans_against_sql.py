"""Compare every job expressible in SQL with its reference query on sample, edge-case and empty data."""

import pytest

from tests.builders import Inbox
from tests.compare import assert_matches_sql
from tests.odd_shop import write_edge_case_data
from tidemill.plans import (
    analytics,
    analytics_sql,
    changes,
    changes_sql,
    deliveries,
    deliveries_sql,
    messages,
    messages_sql,
    shop,
    shop_sql,
    streams,
    streams_sql,
)
from tidemill.sources.dataset import SCHEMAS

EXPECTED_SQL = {
    streams.ingest_customers: streams_sql.CUSTOMER_HISTORY,
    streams.ingest_products: streams_sql.PRODUCT_HISTORY,
    streams.ingest_orders: streams_sql.ORDER_HISTORY,
    streams.ingest_order_items: streams_sql.ORDER_ITEM_HISTORY,
    streams.stream_order_metrics: streams_sql.METRICS_FROM_TOPIC,
    streams.run_all_streams: streams_sql.LAKE_TOTALS,
    streams.changes_to_order_metrics: streams_sql.METRICS_FROM_CHANGES,
    streams.topic_stream_scan: streams_sql.PRODUCT_MESSAGES,
    streams.append_stream_sink: changes_sql.UNWRAPPED_ORDERS,
    streams.complete_stream_sink: streams_sql.TOPIC_PROGRESS,
    streams.stream_cdc_upsert: streams_sql.CURRENT_CUSTOMERS,
    streams.stream_dedup_changes: streams_sql.DISTINCT_EVENTS,
    streams.stream_net_order_metrics: streams_sql.NET_METRICS,
    streams.stream_order_item_join: streams_sql.ORDER_ITEM_PAIRS,
    streams.stream_price_order_items: streams_sql.PRICED_LINES,
    streams.stream_stock_levels: streams_sql.STOCK_LEVELS,
    streams.stream_topic_throughput: streams_sql.TOPIC_THROUGHPUT,
    messages.multi_topic_scan: messages_sql.AVRO_MESSAGES,
    messages.json_decode: messages_sql.DECODED_ORDERS,
    messages.parse_event_time: messages_sql.EVENT_TIMES,
    messages.decode_error_split: messages_sql.MESSAGE_STATUSES,
    messages.message_schema_drift: messages_sql.FIELD_TYPES,
    messages.cdc_current_state: messages_sql.CURRENT_PRODUCTS,
    messages.current_daily_order_metrics: messages_sql.CURRENT_ORDER_METRICS,
    messages.lake_orphan_audit: messages_sql.ORPHANS,
    messages.lake_constraint_audit: messages_sql.CONSTRAINT_VIOLATIONS,
    messages.late_order_audit: messages_sql.LATENESS_BY_DAY,
    messages.topic_compaction: messages_sql.COMPACTED_LOG,
    messages.topic_offset_audit: messages_sql.OFFSET_GAPS,
    messages.topic_silence_periods: messages_sql.IDLE_PERIODS,
    messages.change_delivery_audit: messages_sql.DELIVERY_VALIDATION_ERRORS,
    changes.cdc_initial_snapshot: changes_sql.SNAPSHOT_EVENTS,
    changes.cdc_table_route: changes_sql.ROUTED_EVENTS,
    changes.cdc_unwrap: changes_sql.UNWRAPPED_ORDERS,
    changes.epoch_days_to_date: changes_sql.REGISTRATION_DAYS,
    changes.cdc_merge_into_snapshot: changes_sql.MERGED_ORDERS,
    changes.customer_version_history: changes_sql.CUSTOMER_VERSIONS,
    changes.products_as_of: changes_sql.PRODUCTS_AT_MIDYEAR,
    changes.cdc_net_changes: changes_sql.NET_CUSTOMER_CHANGES,
    changes.cdc_column_changes: changes_sql.CHANGED_COLUMNS,
    changes.cdc_sequence_audit: changes_sql.SEQUENCE_ANOMALIES,
    changes.source_replay_reconciliation: changes_sql.REPLAY_MISMATCHES,
    changes.item_price_audit: changes_sql.ITEM_PRICE_AUDIT,
    changes.stockout_periods: changes_sql.STOCKOUTS,
    changes.daily_inventory_value: changes_sql.INVENTORY_BY_DAY,
    changes.customer_identity_groups: changes_sql.IDENTITY_GROUPS,
    deliveries.csv_scan: deliveries_sql.CUSTOMER_CELLS,
    deliveries.schema_conform: deliveries_sql.TYPED_RECORDS,
    deliveries.parse_seed_date: deliveries_sql.ORDER_DATES,
    deliveries.check_not_null: deliveries_sql.MISSING_VALUES,
    deliveries.check_max_length: deliveries_sql.OVERLONG_VALUES,
    deliveries.check_primary_key: deliveries_sql.DUPLICATE_KEYS,
    deliveries.check_unique: deliveries_sql.DUPLICATE_EMAILS,
    deliveries.check_foreign_key: deliveries_sql.FOREIGN_KEY_VIOLATIONS,
    deliveries.validated_load: deliveries_sql.LOAD_REPORT,
    deliveries.csv_quarantine_load: deliveries_sql.RECORD_VALIDATION_RESULTS,
    deliveries.csv_upsert_products: deliveries_sql.UPSERTED_PRODUCTS,
    shop.register_customers: shop_sql.NEW_CUSTOMERS,
    shop.assign_keys: shop_sql.REQUESTS_WITH_CUSTOMER_IDS,
    shop.customer_defaults: shop_sql.REQUESTS_WITH_DEFAULTS,
    shop.place_orders: shop_sql.PLACED_LINES,
    shop.price_order_items: shop_sql.PRICED_CART_LINES,
    shop.apply_stock_adjustments: shop_sql.STOCK_LEDGER,
    shop.customer_orders: shop_sql.CUSTOMERS_WITH_ORDERS,
    shop.customer_orders_nested: shop_sql.CUSTOMERS_WITH_ORDER_LISTS,
    shop.customer_order_pages: shop_sql.ORDER_PAGES,
    shop.order_lines: shop_sql.ORDERS_WITH_ITEMS,
    shop.product_lines: shop_sql.PRODUCTS_WITH_ITEMS,
    shop.order_totals: shop_sql.TOTALS_BY_ORDER,
    shop.order_total_reconciliation: shop_sql.BILLING_DISCREPANCIES,
    shop.sales_fact_table: shop_sql.SALES_FACTS,
    shop.top_by_key: shop_sql.ORDER_WITH_MAX_ID,
    shop.table_preview: shop_sql.FIRST_CUSTOMERS,
    shop.jdbc_bulk_load: shop_sql.SOURCE_TOTALS,
    analytics.daily_order_metrics: analytics_sql.DAILY_METRICS,
    analytics.rolling_daily_sales: analytics_sql.ROLLING_SALES,
    analytics.category_sales_rollup: analytics_sql.CATEGORY_ROLLUP,
    analytics.top_products_per_category: analytics_sql.BEST_SELLERS,
    analytics.customer_value_scores: analytics_sql.VALUE_SCORES,
    analytics.cohort_retention: analytics_sql.RETENTION_BY_COHORT,
    analytics.products_bought_together: analytics_sql.FREQUENT_PAIRS,
    analytics.product_copurchase_rank: analytics_sql.COPURCHASE_RANK,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", EXPECTED_SQL, ids=lambda job: job.__name__
)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    input_dir = Inbox(spark, str(tmp_path_factory.mktemp("odd")))
    write_edge_case_data(input_dir, seed=1)
    return input_dir.folder


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    input_dir = Inbox(spark, str(tmp_path_factory.mktemp("empty")))
    for table in SCHEMAS:
        input_dir.deliver(table)
    return input_dir.folder


@parametrize_jobs
def test_sample_data(spark, data_root, job):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(job(spark, data_dir), EXPECTED_SQL[job], data_dir)


@parametrize_jobs
def test_edge_case_data_with_hot_key_slicing(spark, odd_dir, sliced, job):
    assert_matches_sql(job(spark, odd_dir), EXPECTED_SQL[job], odd_dir)


@parametrize_jobs
def test_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), EXPECTED_SQL[job], empty_dir)


@pytest.mark.parametrize(
    "wrong",
    [
        "SELECT * REPLACE (total_amount + 0.001 AS total_amount) FROM ({0})",
        "SELECT * REPLACE (order_id::INT AS order_id) FROM ({0})",
        "({0}) UNION ALL ({0})",
    ],
)
def test_comparison_detects_value_mismatches_type_mismatches_and_duplicates(
    spark, data_root, wrong
):
    data_dir = str(data_root / "sf0.001")
    with pytest.raises(AssertionError):
        assert_matches_sql(
            shop.top_by_key(spark, data_dir),
            wrong.format(shop_sql.ORDER_WITH_MAX_ID),
            data_dir,
        )
