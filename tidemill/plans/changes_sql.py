"""DuckDB SQL reference queries for the jobs in `changes`."""

from tidemill.plans.sql_parts import changes, union_per_table, state_before
from tidemill.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TABLES,
    TABLES_BY_NAME,
    Table,
    column_types,
)

_KEY_WINDOW = "WINDOW by_key AS (PARTITION BY row_key ORDER BY change_seq)"


def _snapshot_rows_sql(table: Table) -> str:
    select_exprs = [
        f"({c} - DATE '1970-01-01')::INT AS {c}" if c in table.date_columns else c
        for c in table.columns
    ]
    return f"""
        SELECT {TABLES.index(table)} AS place, '{table.name}' AS source_table, {table.key} AS row_key,
               {", ".join(select_exprs)}
        FROM db_{table.name}"""


SNAPSHOT_EVENTS = f"""
SELECT row_number() OVER (ORDER BY place, row_key) AS change_seq, source_table, row_key, 'r' AS op,
       TIMESTAMP '2024-12-01' AS commit_time, {", ".join(column_types())}
FROM ({union_per_table(_snapshot_rows_sql)})
"""

ROUTED_EVENTS = f"""
SELECT change_seq, 'business.public.' || source_table AS topic, row_key, op
FROM change_events WHERE source_schema = 'public' AND source_table IN {tuple(TABLES_BY_NAME)}
"""

UNWRAPPED_ORDERS = """
SELECT change_seq, row_key, op IS NULL AS is_tombstone, image.order_id, image.customer_id,
       DATE '1970-01-01' + image.order_date AS order_date, image.total_amount
FROM (SELECT *, CASE WHEN op IS NOT NULL THEN row_after END AS image FROM change_events)
WHERE source_schema = 'public' AND source_table = 'orders' AND (op IS NULL OR op IN ('c', 'r', 'u'))
"""

REGISTRATION_DAYS = """
SELECT change_seq, row_after.registration_date AS day_number, DATE '1970-01-01' + day_number AS registration_date
FROM change_events WHERE source_schema = 'public' AND source_table = 'customers' AND op IN ('c', 'r', 'u', 'd')
"""

MERGED_ORDERS = f"""
WITH recent AS (
    SELECT * FROM {changes(ORDERS)} WHERE commit_time >= TIMESTAMP '2024-12-01'
    QUALIFY change_seq = max(change_seq) OVER (PARTITION BY row_key)
)
SELECT *, 'kept' AS merge_action FROM db_orders WHERE order_id NOT IN (SELECT row_key FROM recent)
UNION ALL
SELECT row_key, customer_id, order_date, total_amount,
       if(row_key IN (SELECT order_id FROM db_orders), 'updated', 'inserted')
FROM recent WHERE op <> 'd'
"""

CUSTOMER_VERSIONS = f"""
WITH boundaries AS (
    SELECT * FROM {changes(CUSTOMERS)} {_KEY_WINDOW}
    QUALIFY op = 'd' OR lag(op, 1, 'd') OVER by_key = 'd'
         OR name IS DISTINCT FROM lag(name) OVER by_key OR email IS DISTINCT FROM lag(email) OVER by_key
         OR registration_date IS DISTINCT FROM lag(registration_date) OVER by_key
)
SELECT row_key AS customer_id, row_number() OVER (PARTITION BY row_key ORDER BY change_seq) AS version_no,
       name, email, registration_date, commit_time AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM (SELECT *, lead(commit_time) OVER (PARTITION BY row_key ORDER BY change_seq) AS valid_to FROM boundaries)
WHERE op <> 'd'
"""

PRODUCTS_AT_MIDYEAR = f"""
SELECT row_key AS product_id, name, category, price, stock, commit_time AS changed_at
FROM {state_before(PRODUCTS, "2024-07-01")}
"""

NET_CUSTOMER_CHANGES = f"""
SELECT row_key AS customer_id,
       CASE WHEN a.op IS NULL THEN 'insert' WHEN b.op IS NULL THEN 'delete' ELSE 'update' END AS net_op,
       a.name AS old_name, a.email AS old_email, b.name AS new_name, b.email AS new_email
FROM {state_before(CUSTOMERS, "2024-07-01")} a FULL JOIN {state_before(CUSTOMERS, "2024-10-01")} b USING (row_key)
WHERE a.op IS NULL OR b.op IS NULL OR a.name IS DISTINCT FROM b.name OR a.email IS DISTINCT FROM b.email
   OR a.registration_date IS DISTINCT FROM b.registration_date
"""


def _column_diff_sql(left: str, right: str, columns: list[str]) -> str:
    cases = ", ".join(
        f"CASE WHEN {left}.{name} IS DISTINCT FROM {right}.{name} THEN '{name}' END"
        for name in columns
    )
    return f"concat_ws(',', {cases})"


def _with_previous_sql(table: Table) -> str:
    return f"""(
        SELECT *, lag(op, 1, 'd') OVER by_key <> 'd' AS was_live, lag(row_after) OVER by_key AS previous_row,
               lag(change_seq) OVER by_key AS previous_seq
        FROM {changes(table)} {_KEY_WINDOW}
    )"""


def _changed_columns_sql(table: Table) -> str:
    return f"""
        SELECT change_seq, source_table AS table_name, row_key, commit_time,
               CASE WHEN was_live THEN {_column_diff_sql("previous_row", "row_after", table.value_columns)} END
                   AS changed_columns
        FROM {_with_previous_sql(table)} WHERE op = 'u'"""


CHANGED_COLUMNS = union_per_table(_changed_columns_sql)


def _sequence_anomalies_sql(table: Table) -> str:
    return f"""
        SELECT change_seq, source_table AS table_name, row_key, op,
               CASE WHEN op IN ('u', 'd') AND NOT was_live THEN 'missing_create'
                    WHEN op = 'c' AND was_live THEN 'missing_delete'
                    WHEN op IN ('u', 'd') AND row_before IS NOT NULL
                         AND {_column_diff_sql("previous_row", "row_before", table.columns)} <> '' THEN 'before_mismatch'
               END AS finding, previous_seq
        FROM {_with_previous_sql(table)} WHERE finding IS NOT NULL"""


SEQUENCE_ANOMALIES = union_per_table(_sequence_anomalies_sql)


def _replay_mismatches_sql(table: Table) -> str:
    return f"""
        SELECT '{table.name}' AS table_name, coalesce(s.{table.key}, r.row_key) AS row_key,
               CASE WHEN r.row_key IS NULL THEN 'only_in_source' WHEN s.{table.key} IS NULL THEN 'only_in_replay'
                    ELSE 'different' END AS finding,
               CASE WHEN finding = 'different' THEN {_column_diff_sql("s", "r", table.value_columns)} END
                   AS differing_columns
        FROM db_{table.name} s FULL JOIN {state_before(table, "2024-12-01")} r ON r.row_key = s.{table.key}
        WHERE differing_columns IS DISTINCT FROM ''"""


REPLAY_MISMATCHES = union_per_table(_replay_mismatches_sql)

ITEM_PRICE_AUDIT = f"""
SELECT i.change_seq, i.row_key AS item_id, i.product_id, i.price AS charged_price,
       CASE WHEN p.op <> 'd' THEN p.price END AS list_price,
       CASE WHEN charged_price IS NULL OR list_price IS NULL THEN 'unknown'
            WHEN abs(charged_price - list_price) <= 0.005 THEN 'match'
            WHEN charged_price < list_price THEN 'below_list' ELSE 'above_list' END AS verdict
FROM {changes(ORDER_ITEMS)} i
ASOF LEFT JOIN {changes(PRODUCTS)} p ON p.row_key = i.product_id AND p.change_seq < i.change_seq
WHERE i.op = 'c'
"""

STOCKOUTS = f"""
WITH marked AS (
    SELECT *, op <> 'd' AND stock <= 0 AS is_out FROM {changes(PRODUCTS)} WHERE op = 'd' OR stock IS NOT NULL
), runs AS (
    SELECT *, sum((NOT is_out)::INT) OVER by_key AS run,
           lead(op) OVER by_key AS next_op, lead(commit_time) OVER by_key AS next_time
    FROM marked {_KEY_WINDOW}
)
SELECT row_key AS product_id, min(change_seq) AS start_seq, first(commit_time ORDER BY change_seq) AS started_at,
       last(next_time ORDER BY change_seq) AS ended_at, count(*) AS change_count,
       CASE coalesce(last(next_op ORDER BY change_seq), '') WHEN '' THEN 'open' WHEN 'd' THEN 'deleted'
            ELSE 'restocked' END AS end_reason
FROM runs WHERE is_out GROUP BY row_key, run
"""

INVENTORY_BY_DAY = f"""
WITH dated AS (SELECT *, commit_time::DATE AS day FROM {changes(PRODUCTS)}),
spans AS (
    SELECT *, coalesce(min(day) OVER later, (SELECT max(day) + 1 FROM dated)) AS until
    FROM dated
    WINDOW later AS (PARTITION BY row_key ORDER BY change_seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT stock_date, category, count(*) AS product_count, count(*) FILTER (stock <= 0) AS out_of_stock,
       coalesce(sum(stock), 0)::BIGINT AS units,
       coalesce(sum(stock * round(price * 100)::BIGINT), 0)::BIGINT AS value_cents
FROM (SELECT *, day + unnest(range(until - day))::INT AS stock_date FROM spans WHERE op <> 'd')
GROUP BY stock_date, category
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT row_key,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM {changes(CUSTOMERS)} WHERE op <> 'd'
), reach(customer_id, other) AS (
    SELECT row_key, row_key FROM uses
    UNION
    SELECT customer_id, b.row_key
    FROM reach JOIN uses a ON a.row_key = other JOIN uses b ON b.address = a.address AND b.address <> ''
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
"""
