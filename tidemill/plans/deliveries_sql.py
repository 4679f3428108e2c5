"""DuckDB SQL reference queries for the jobs in `deliveries`."""

from tidemill.plans.sql_parts import union_per_table, csv_records
from tidemill.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TABLES,
    TABLES_BY_NAME,
    Field,
    Table,
    column_types,
)

_RECORDS_CTE = "WITH " + ", ".join(
    f"new_{table.name} AS MATERIALIZED {csv_records(table)}" for table in TABLES
)


def _has_null_sql(table: Table) -> str:
    return " OR ".join(f"r.{name} IS NULL" for name in table.columns)


def _exceeds_max_length_sql(table: Table) -> str:
    return " OR ".join(
        [
            "false",
            *(
                f"length(r.{f.name}) > {f.max_length}"
                for f in table.fields
                if f.max_length
            ),
        ]
    )


def _is_orphan_in_load_sql(key: Field) -> str:
    return f"""(
        r.{key.name} IS NOT NULL
        AND r.{key.name} NOT IN (SELECT {TABLES_BY_NAME[key.parent].key} FROM db_{key.parent})
        AND NOT EXISTS (FROM new_{key.parent} p WHERE p.load_id = r.load_id AND p.row_key = r.{key.name})
    )"""


def _has_conflict_sql(table: Table, column: str, partition_prefix: str) -> str:
    return f"count(*) OVER (PARTITION BY {partition_prefix}r.{column}) > 1 OR r.{column} IN (SELECT {column} FROM db_{table.name})"


CUSTOMER_CELLS = f"""
SELECT load_id, line_no, is_malformed, {", ".join(f"{name}_text AS {name}" for name in CUSTOMERS.columns)}
FROM {csv_records(CUSTOMERS)}
"""

TYPED_RECORDS = f"""
SELECT load_id, table_name, line_no, {", ".join(column_types())}
FROM ({union_per_table(lambda table: f"FROM {csv_records(table)}")})
"""

ORDER_DATES = f"SELECT load_id, line_no, order_date_text AS date_text, order_date FROM {csv_records(ORDERS)}"


def _missing_values_sql(table: Table) -> str:
    return " UNION ALL ".join(f"""
        SELECT load_id, table_name, line_no, '{name}' AS column_name,
               CASE WHEN is_malformed THEN 'malformed' WHEN {name}_text IS NULL THEN 'missing'
                    ELSE 'unconvertible' END AS reason, {name}_text AS cell_text
        FROM new_{table.name} WHERE {name} IS NULL""" for name in table.columns)


MISSING_VALUES = f"{_RECORDS_CTE} {union_per_table(_missing_values_sql)}"


def _overlong_values_sql(table: Table) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT load_id, table_name, line_no, '{field.name}' AS column_name,
               length({field.name})::INT AS char_count, {field.max_length} AS max_length
        FROM new_{table.name} WHERE char_count > max_length"""
        for field in table.fields
        if field.max_length
    )


OVERLONG_VALUES = (
    f"{_RECORDS_CTE} {union_per_table(_overlong_values_sql, [CUSTOMERS, PRODUCTS])}"
)


def _duplicate_keys_sql(table: Table) -> str:
    return f"""
        SELECT load_id, table_name, line_no, row_key, count(*) OVER (PARTITION BY load_id, row_key) AS copies,
               row_key IN (SELECT {table.key} FROM db_{table.name}) AS is_stored
        FROM new_{table.name} WHERE row_key IS NOT NULL"""


DUPLICATE_KEYS = f"{_RECORDS_CTE} FROM ({union_per_table(_duplicate_keys_sql)}) WHERE copies > 1 OR is_stored"

DUPLICATE_EMAILS = f"""
FROM (
    SELECT load_id, line_no, email, count(*) OVER (PARTITION BY load_id, email) AS copies,
           (SELECT min(c.customer_id) FROM db_customers c WHERE c.email = r.email) AS stored_customer_id
    FROM {csv_records(CUSTOMERS)} r WHERE email IS NOT NULL
)
WHERE copies > 1 OR stored_customer_id IS NOT NULL
"""


def _foreign_key_violations_sql(table: Table) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT load_id, table_name, line_no, '{key.name}' AS column_name, {key.name} AS missing_key
        FROM new_{table.name} r WHERE {_is_orphan_in_load_sql(key)}"""
        for key in table.foreign_keys
    )


FOREIGN_KEY_VIOLATIONS = f"{_RECORDS_CTE} {union_per_table(_foreign_key_violations_sql, [ORDERS, ORDER_ITEMS])}"


def _file_errors_sql(table: Table) -> str:
    error_conditions = [
        _has_null_sql(table),
        _exceeds_max_length_sql(table),
        *(
            _has_conflict_sql(table, f.name, "r.load_id, ")
            for f in table.fields
            if f.unique or f.name == table.key
        ),
        *map(_is_orphan_in_load_sql, table.foreign_keys),
    ]
    return f"""
        SELECT load_id, '{table.name}' AS table_name, {min(TABLES.index(table), 2)} AS stage,
               count(line_no) AS record_count, bool_or(is_faulty) AS is_faulty
        FROM (SELECT DISTINCT load_id FROM csv_lines)
        LEFT JOIN (SELECT load_id, line_no, {" OR ".join(error_conditions)} AS is_faulty FROM new_{table.name} r) USING (load_id)
        GROUP BY load_id"""


LOAD_REPORT = f"""
{_RECORDS_CTE}, files AS (
    SELECT *, bool_or(record_count = 0 AND table_name <> 'order_items') OVER same_load AS is_empty,
           min(CASE WHEN is_faulty THEN stage END) OVER same_load AS failed_stage
    FROM ({union_per_table(_file_errors_sql)}) WINDOW same_load AS (PARTITION BY load_id)
)
SELECT load_id, table_name, record_count,
       CASE WHEN is_empty THEN 'empty_input' WHEN stage = failed_stage THEN 'rejected'
            WHEN stage > failed_stage THEN 'skipped' ELSE 'loaded' END AS status,
       if(status = 'loaded', record_count, 0) AS loaded_rows
FROM files
"""


def _validation_cte_sql(table: Table) -> str:
    duplicate_cases = [
        f"WHEN {_has_conflict_sql(table, f.name, '')} THEN 'duplicate_{f.name}'"
        for f in table.fields
        if f.unique
    ]
    orphan_cases = [f"""WHEN r.{key.name} NOT IN (
                SELECT {TABLES_BY_NAME[key.parent].key} FROM db_{key.parent}
                UNION SELECT row_key FROM judged_{key.parent} WHERE verdict = 'loaded'
            ) THEN 'orphan'""" for key in table.foreign_keys]
    return f"""judged_{table.name} AS MATERIALIZED (
        SELECT load_id, table_name, line_no, row_key,
               CASE WHEN is_malformed THEN 'malformed' WHEN {_has_null_sql(table)} THEN 'null_value'
                    WHEN {_exceeds_max_length_sql(table)} THEN 'too_long'
                    WHEN {_has_conflict_sql(table, table.key, "")} THEN 'duplicate_key'
                    {" ".join(duplicate_cases + orphan_cases)} ELSE 'loaded' END AS verdict
        FROM new_{table.name} r
    )"""


RECORD_VALIDATION_RESULTS = f"""
{_RECORDS_CTE}, {", ".join(map(_validation_cte_sql, TABLES))}
{union_per_table(lambda table: f"FROM judged_{table.name}")}
"""

UPSERTED_PRODUCTS = f"""
WITH winners AS (
    SELECT product_id, name, category, price, stock FROM {csv_records(PRODUCTS)} r
    WHERE NOT ({_has_null_sql(PRODUCTS)} OR {_exceeds_max_length_sql(PRODUCTS)})
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_id DESC, line_no DESC) = 1
)
SELECT *, if(product_id IN (SELECT product_id FROM db_products), 'updated', 'inserted') AS merge_action FROM winners
UNION ALL
SELECT *, 'kept' FROM db_products WHERE product_id NOT IN (SELECT product_id FROM winners)
"""
