"""DuckDB reference queries that compute the expected results of the jobs in `streams`."""

from tidemill.plans.sql_parts import (
    TOPIC_METRICS,
    changes,
    day_window,
    decoded_messages,
    union_per_table,
    to_utc,
)
from tidemill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Table

CUSTOMER_HISTORY = f"""
SELECT customer_id, name, email, registration_date::TIMESTAMP AS registration_date FROM {decoded_messages(CUSTOMERS)}
"""

PRODUCT_HISTORY = (
    f"SELECT product_id, name, category, price, stock FROM {decoded_messages(PRODUCTS)}"
)

ORDER_HISTORY = f"""
SELECT order_id, customer_id, order_date::TIMESTAMP AS order_date, total_amount FROM {decoded_messages(ORDERS)}
"""

ORDER_ITEM_HISTORY = f"SELECT id, order_id, product_id, quantity, price FROM {decoded_messages(ORDER_ITEMS)}"

METRICS_FROM_TOPIC = (
    f"SELECT {day_window('order_date')}, order_count, total_sales FROM {TOPIC_METRICS}"
)


def _history_totals(table: Table) -> str:
    return f"""
        SELECT '{table.name}' AS table_name, count(*) AS row_count, count({table.key}) AS keyed_rows,
               sum({table.amount or "NULL::DOUBLE"}) AS amount_sum
        FROM {decoded_messages(table)}"""


LAKE_TOTALS = f"""
SELECT * FROM ({union_per_table(_history_totals)})
UNION ALL
SELECT 'order_metrics', count(*), coalesce(sum(order_count), 0)::BIGINT, sum(total_sales) FROM {TOPIC_METRICS}
"""

METRICS_FROM_CHANGES = f"""
SELECT {day_window("day")}, count(row_after.order_id) AS order_count, sum(row_after.total_amount) AS total_sales
FROM (SELECT *, DATE '1970-01-01' + row_after.order_date AS day FROM change_events)
WHERE source_schema = 'public' AND source_table = 'orders' AND op IN ('c', 'r', 'u') AND day IS NOT NULL
GROUP BY day
"""

PRODUCT_MESSAGES = f"""
SELECT topic, msg_partition, msg_offset, {to_utc("msg_time")} AS msg_time,
       hex(msg_key) AS key_hex, hex(msg_value) AS value_hex
FROM topic_messages WHERE topic = '{PRODUCTS.topic}'
"""

TOPIC_PROGRESS = """
SELECT topic, msg_partition, count(*) AS message_count, max(msg_offset) AS last_offset
FROM topic_messages GROUP BY ALL
"""

CURRENT_CUSTOMERS = f"""
SELECT row_key AS customer_id, name, email, registration_date, change_seq AS last_seq
FROM {changes(CUSTOMERS)}
QUALIFY change_seq = max(change_seq) OVER (PARTITION BY row_key) AND op <> 'd'
"""

DISTINCT_EVENTS = f"""
SELECT DISTINCT change_seq, source_schema, source_table, row_key, op, {to_utc("commit_time")} AS commit_time
FROM change_events
"""

NET_METRICS = f"""
SELECT {day_window("order_date")}, count(*) AS order_count,
       coalesce(sum(round(total_amount * 100)::BIGINT), 0)::BIGINT AS sales_cents
FROM (SELECT * FROM {changes(ORDERS)} QUALIFY change_seq = max(change_seq) OVER (PARTITION BY row_key))
WHERE op <> 'd' AND order_date IS NOT NULL
GROUP BY order_date
"""

ORDER_ITEM_PAIRS = f"""
SELECT o.msg_partition AS order_partition, o.msg_offset AS order_offset,
       i.msg_partition AS item_partition, i.msg_offset AS item_offset,
       order_id, customer_id, order_date, id AS item_id, product_id, quantity, price AS unit_price
FROM {decoded_messages(ORDERS)} o JOIN {decoded_messages(ORDER_ITEMS)} i USING (order_id)
WHERE i.msg_time BETWEEN o.msg_time - INTERVAL 1 HOUR AND o.msg_time + INTERVAL 1 HOUR
"""

PRICED_LINES = """
SELECT line_id, cart_id, product_id, quantity, price, price * quantity AS line_amount
FROM cart_lines JOIN db_products USING (product_id)
"""

STOCK_LEVELS = """
SELECT product_id,
       list_reduce([stock::BIGINT] || coalesce(deltas, []), lambda level, delta: greatest(0, level + delta)) AS stock,
       coalesce(len(deltas), 0) AS applied_count, last_delta_id
FROM db_products LEFT JOIN (
    SELECT product_id, list(stock_delta::BIGINT ORDER BY delta_id) AS deltas, max(delta_id) AS last_delta_id
    FROM (SELECT DISTINCT * FROM stock_deltas WHERE stock_delta IS NOT NULL) GROUP BY product_id
) USING (product_id)
"""

TOPIC_THROUGHPUT = f"""
SELECT topic, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS message_count,
       count(*) - count(msg_value) AS tombstones, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, {to_utc("msg_time")}) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM topic_messages
)
GROUP BY topic, window_start
"""
