"""DuckDB SQL reference queries for the jobs in `shop`."""

from tidemill.plans.sql_parts import union_per_table, to_utc
from tidemill.schema import Table

_NEXT_CUSTOMER_ID = "(SELECT coalesce(max(customer_id), 0) FROM db_customers) + row_number() OVER (ORDER BY request_id)"
_CUSTOMER_DEFAULTS = """
    coalesce(name, 'Customer' || customer_id) AS name,
    coalesce(email, 'customer' || customer_id || '@example.com') AS email"""

NEW_CUSTOMERS = f"""
SELECT request_id, customer_id, {_CUSTOMER_DEFAULTS}, {to_utc("requested_at")}::DATE AS registration_date
FROM (
    SELECT *, {_NEXT_CUSTOMER_ID} AS customer_id
    FROM (SELECT DISTINCT * FROM signup_requests) r
    WHERE coalesce(length(name), 0) <= 100 AND coalesce(length(email), 0) <= 100
      AND NOT EXISTS (FROM db_customers c WHERE c.email = r.email)
      AND NOT EXISTS (FROM signup_requests e WHERE e.email = r.email AND e.request_id < r.request_id)
)
"""

REQUESTS_WITH_CUSTOMER_IDS = f"""
SELECT * REPLACE ({to_utc("requested_at")} AS requested_at), {_NEXT_CUSTOMER_ID} AS customer_id
FROM (SELECT DISTINCT * FROM signup_requests)
"""

REQUESTS_WITH_DEFAULTS = f"""
SELECT * REPLACE ({_CUSTOMER_DEFAULTS}), requested_at::DATE AS registration_date FROM ({REQUESTS_WITH_CUSTOMER_IDS})
"""

PLACED_LINES = f"""
WITH lines AS (
    SELECT l.*, price FROM (SELECT DISTINCT * FROM cart_lines) l LEFT JOIN db_products USING (product_id)
), carts AS (
    SELECT cart_id, first(customer_id ORDER BY line_id) AS buyer, first(requested_at ORDER BY line_id) AS placed_at,
           sum(price * quantity) AS total_amount
    FROM lines GROUP BY cart_id HAVING count(price * quantity) = count(*)
)
SELECT line_id,
       (SELECT coalesce(max(id), 0) FROM db_order_items) + row_number() OVER (ORDER BY cart_id, line_id) AS item_id,
       (SELECT coalesce(max(order_id), 0) FROM db_orders) + dense_rank() OVER (ORDER BY cart_id) AS order_id,
       buyer AS customer_id, {to_utc("placed_at")}::DATE AS order_date, product_id, quantity, price, total_amount
FROM lines JOIN carts USING (cart_id) WHERE buyer IN (SELECT customer_id FROM db_customers)
"""

PRICED_CART_LINES = f"""
SELECT l.* REPLACE ({to_utc("requested_at")} AS requested_at), price, price * quantity AS line_amount
FROM cart_lines l JOIN db_products USING (product_id)
"""

STOCK_LEDGER = """
SELECT delta_id, product_id, stock_delta,
       list_reduce([stock::BIGINT] || so_far[:-2], lambda level, delta: greatest(0, level + delta)) AS old_stock,
       greatest(0, old_stock + stock_delta) AS new_stock
FROM db_products JOIN (
    SELECT *, list(stock_delta::BIGINT) OVER (PARTITION BY product_id ORDER BY delta_id) AS so_far
    FROM (SELECT DISTINCT * FROM stock_deltas WHERE stock_delta IS NOT NULL)
) USING (product_id)
"""

CUSTOMERS_WITH_ORDERS = (
    "SELECT * FROM db_customers LEFT JOIN db_orders USING (customer_id)"
)

_ORDER_LIST = "list(struct_pack(order_id, order_date, total_amount) ORDER BY order_id)"

CUSTOMERS_WITH_ORDER_LISTS = f"""
SELECT customer_id, name, email, count(order_id) AS order_count,
       coalesce({_ORDER_LIST} FILTER (order_id IS NOT NULL), []) AS order_list
FROM db_customers LEFT JOIN db_orders USING (customer_id) GROUP BY customer_id, name, email
"""

ORDER_PAGES = f"""
SELECT customer_id, page_no, count(*) AS order_count, {_ORDER_LIST} AS order_list
FROM (SELECT *, (row_number() OVER (PARTITION BY customer_id ORDER BY order_id) + 99) // 100 AS page_no FROM db_orders)
GROUP BY customer_id, page_no
"""

ORDERS_WITH_ITEMS = """
SELECT o.*, id AS item_id, product_id, quantity, price AS unit_price
FROM db_orders o LEFT JOIN db_order_items USING (order_id)
"""

PRODUCTS_WITH_ITEMS = """
SELECT product_id, name, category, p.price AS list_price, id AS item_id, order_id, quantity, i.price AS unit_price
FROM db_products p LEFT JOIN db_order_items i USING (product_id)
"""

TOTALS_BY_ORDER = """
SELECT order_id, count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(price * quantity) AS order_total
FROM db_order_items GROUP BY order_id
"""

BILLING_DISCREPANCIES = f"""
SELECT order_id,
       CASE WHEN t.order_id IS NULL THEN 'no_items' WHEN o.order_id IS NULL THEN 'no_order'
            WHEN total_amount - order_total > 0.005 THEN 'overbilled'
            WHEN order_total - total_amount > 0.005 THEN 'underbilled' END AS finding,
       total_amount, order_total AS items_total, coalesce(line_count, 0) AS line_count
FROM db_orders o FULL JOIN ({TOTALS_BY_ORDER}) t USING (order_id) WHERE finding IS NOT NULL
"""

SALES_FACTS = """
SELECT id AS item_id, order_id, order_date, customer_id, c.name AS customer_name, product_id, p.name AS product_name,
       category, p.price AS list_price, quantity, i.price AS unit_price, i.price * quantity AS line_amount
FROM db_order_items i LEFT JOIN db_orders USING (order_id) LEFT JOIN db_customers c USING (customer_id)
LEFT JOIN db_products p USING (product_id)
"""

ORDER_WITH_MAX_ID = "SELECT * FROM db_orders ORDER BY order_id DESC LIMIT 1"

FIRST_CUSTOMERS = "SELECT * FROM db_customers ORDER BY customer_id LIMIT 20"


def _table_totals(table: Table) -> str:
    return f"""
        SELECT '{table.name}' AS table_name, count(*) AS row_count,
               min({table.key}) AS min_key, max({table.key}) AS max_key,
               sum({table.amount or "NULL::DOUBLE"}) AS amount_sum,
               sum({"length(name)" if "name" in table.columns else "NULL"})::BIGINT AS name_chars
        FROM db_{table.name}"""


SOURCE_TOTALS = union_per_table(_table_totals)
