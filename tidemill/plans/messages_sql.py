"""DuckDB SQL reference queries for the jobs in `messages`."""

from tidemill.plans.sql_parts import (
    changes,
    day_window,
    decoded_messages,
    union_per_table,
    latest_messages,
    to_utc,
)
from tidemill.schema import ORDER_ITEMS, ORDERS, PRODUCTS, TABLES, TABLES_BY_NAME, Table

AVRO_MESSAGES = f"""
SELECT topic, msg_partition, msg_offset, {to_utc("msg_time")} AS msg_time,
       hex(msg_key) AS key_hex, hex(msg_value) AS value_hex
FROM avro_messages WHERE topic IN {tuple(table.topic for table in TABLES)}
"""

DECODED_ORDERS = f"""
SELECT msg_partition, msg_offset, msg_time, row_key, msg_value IS NULL AS is_tombstone,
       order_id, customer_id, json_extract_string(doc, '$.order_date') AS order_date, total_amount
FROM {decoded_messages(ORDERS)}
"""

EVENT_TIMES = f"""
SELECT msg_partition, msg_offset, json_extract_string(doc, '$.order_date') AS date_text,
       order_date::TIMESTAMP AS event_time
FROM {decoded_messages(ORDERS)}
"""


def _message_statuses_sql(table: Table) -> str:
    numeric_columns = [field.name for field in table.fields if field.is_numeric]
    has_type_mismatch = " OR ".join(
        f"(json_type(doc, '$.{name}') <> 'NULL' AND {name} IS NULL)"
        for name in numeric_columns
    )
    return f"""
        SELECT topic, msg_partition, msg_offset,
               CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN octet_length(msg_value) = 0 THEN 'empty'
                    WHEN doc IS NULL THEN 'not_object' WHEN {has_type_mismatch} THEN 'mistyped' ELSE 'ok' END AS status
        FROM {decoded_messages(table)}"""


MESSAGE_STATUSES = f"SELECT *, status IN ('ok', 'tombstone') AS is_good FROM ({union_per_table(_message_statuses_sql)})"


def _field_types_sql(table: Table) -> str:
    return f"""
        SELECT topic, field_name,
               CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    ELSE lower(kind) END AS value_kind,
               count(*) AS message_count, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
               field_name IN {tuple(table.columns)} AS is_declared
        FROM (
            SELECT *, json_type(doc, '$."' || field_name || '"') AS kind
            FROM (SELECT topic, msg_time, doc, unnest(json_keys(doc)) AS field_name FROM {decoded_messages(table)})
        )
        GROUP BY ALL"""


FIELD_TYPES = union_per_table(_field_types_sql)

CURRENT_PRODUCTS = f"""
SELECT product_id, name, category, price, stock, msg_offset FROM {latest_messages(PRODUCTS)} WHERE msg_value IS NOT NULL
"""

CURRENT_ORDER_METRICS = f"""
SELECT {day_window("order_date")}, count(*) AS order_count, sum(total_amount) AS total_sales
FROM {latest_messages(ORDERS)} WHERE order_date IS NOT NULL GROUP BY order_date
"""


def _orphans_sql(table: Table) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT '{table.name}' AS table_name, c.row_key, '{key.name}' AS column_name, c.{key.name} AS missing_key,
               if(p.row_key IS NULL, 'never_seen', 'deleted') AS parent_state
        FROM {latest_messages(table)} c
        LEFT JOIN {latest_messages(TABLES_BY_NAME[key.parent])} p ON p.row_key = c.{key.name}
        WHERE c.{key.name} IS NOT NULL AND p.msg_value IS NULL"""
        for key in table.foreign_keys
    )


ORPHANS = union_per_table(_orphans_sql, [ORDERS, ORDER_ITEMS])


def _constraint_violations_sql(table: Table) -> str:
    conditions = []
    for field in table.fields:
        conditions.append(("not_null", field, f"{field.name} IS NULL"))
        if field.max_length:
            conditions.append(
                ("max_length", field, f"length({field.name}) > {field.max_length}")
            )
        if field.unique:
            duplicates_sql = f"SELECT {field.name} FROM live_{table.name} GROUP BY ALL HAVING count(*) > 1"
            conditions.append(("unique", field, f"{field.name} IN ({duplicates_sql})"))
        if field.parent:
            is_orphan = f"{field.name} IS NOT NULL AND {field.name} NOT IN (SELECT row_key FROM live_{field.parent})"
            conditions.append(("foreign_key", field, is_orphan))
    return " UNION ALL ".join(
        f"""SELECT '{table.name}' AS table_name, row_key, '{rule}' AS rule, '{field.name}' AS column_name
            FROM live_{table.name} WHERE {condition}"""
        for rule, field, condition in conditions
    )


CONSTRAINT_VIOLATIONS = f"""
WITH {", ".join(f"live_{t.name} AS MATERIALIZED (FROM {latest_messages(t)} WHERE msg_value IS NOT NULL)" for t in TABLES)}
{union_per_table(_constraint_violations_sql)}
"""

LATENESS_BY_DAY = f"""
WITH dated AS (SELECT * FROM {decoded_messages(ORDERS)} WHERE order_date IS NOT NULL), instants AS (
    SELECT msg_time, max(max(order_date)) OVER earlier AS latest_before
    FROM dated GROUP BY msg_time
    WINDOW earlier AS (ORDER BY msg_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT order_date, count(*) AS message_count, count(*) FILTER (delay >= 2) AS late_count,
       coalesce(sum(total_amount) FILTER (delay >= 2), 0) AS late_sales, max(delay)::INT AS max_delay_days
FROM (SELECT *, greatest(0, latest_before - order_date) AS delay FROM dated JOIN instants USING (msg_time))
GROUP BY order_date
"""

COMPACTED_LOG = f"""
SELECT topic, msg_partition, msg_offset, {to_utc("msg_time")} AS msg_time, octet_length(msg_value) AS value_bytes,
       if(msg_key IS NULL, 0, count(*) OVER same_key - 1) AS superseded
FROM topic_messages
WINDOW same_key AS (PARTITION BY topic, msg_partition, msg_key)
QUALIFY msg_key IS NULL OR (msg_offset = max(msg_offset) OVER same_key AND msg_value IS NOT NULL)
"""

OFFSET_GAPS = """
SELECT topic, msg_partition, count(*) AS message_count, count(*) - count(msg_value) AS tombstones,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) FILTER (gap > 0) AS gap_count,
       sum(gap)::BIGINT AS missing_offsets, max(gap) AS longest_gap,
       count(*) - count(DISTINCT (msg_key, msg_value)) AS repeated_messages
FROM (
    SELECT *, coalesce(msg_offset - 1 - lag(msg_offset) OVER in_log, 0) AS gap
    FROM topic_messages WINDOW in_log AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
GROUP BY topic, msg_partition
"""

IDLE_PERIODS = f"""
WITH timed AS (SELECT topic, msg_partition, {to_utc("msg_time")} AS sent FROM topic_messages),
gaps AS (
    SELECT topic, msg_partition, sent AS silent_from,
           coalesce(lead(sent) OVER in_order, (SELECT max(sent) FROM timed)) AS silent_until,
           lead(sent) OVER in_order IS NULL AS is_open
    FROM (SELECT DISTINCT * FROM timed) WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY sent)
)
SELECT g.*, count(t.sent) AS other_messages, count(DISTINCT t.msg_partition) AS active_partitions
FROM (FROM gaps WHERE epoch_us(silent_until) - epoch_us(silent_from) > 86400000000) g
LEFT JOIN timed t ON t.topic = g.topic AND silent_from < t.sent AND t.sent < silent_until
GROUP BY ALL
"""


def _delivery_mismatches_sql(table: Table) -> str:
    value_columns = ", ".join(table.value_columns)
    return f"""
        SELECT '{table.name}' AS table_name, row_key, sum(c)::BIGINT AS change_count, sum(m)::BIGINT AS message_count,
               sum(greatest(c - m, 0))::BIGINT AS missing, sum(if(c = 0, m, 0))::BIGINT AS unexplained,
               sum(if(c > 0, greatest(m - c, 0), 0))::BIGINT AS repeated
        FROM (
            SELECT row_key, count(*) FILTER (is_change) AS c, count(*) FILTER (NOT is_change) AS m
            FROM (
                SELECT row_key, if(op = 'd', NULL, row(row_after.{table.key}, {value_columns})) AS content, true AS is_change
                FROM {changes(table)}
                UNION ALL
                SELECT coalesce(row_key, {table.key}), if(msg_value IS NULL, NULL, row({table.key}, {value_columns})), false
                FROM {decoded_messages(table)}
            ) GROUP BY row_key, content
        ) GROUP BY row_key HAVING bool_or(c <> m)"""


DELIVERY_VALIDATION_ERRORS = union_per_table(_delivery_mismatches_sql)
