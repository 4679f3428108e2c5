"""DuckDB subqueries shared by the `*_sql` modules. Each input table is expected as a view of the same name."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from tidemill.schema import ORDERS, TABLES, Field, Table

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^,"]*)'


def union_per_table(
    build_query: Callable[[Table], str], tables: Iterable[Table] = TABLES
) -> str:
    """Build one query per table and union them by column name."""
    return "\nUNION ALL BY NAME\n".join(f"({build_query(table)})" for table in tables)


def day_window(date_expr: str) -> str:
    return f"{date_expr}::TIMESTAMP AS window_start, ({date_expr} + 1)::TIMESTAMP AS window_end"


def to_utc(timestamp_expr: str) -> str:
    """Convert a timestamp to a naive UTC timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def json_object(bytes_expr: str) -> str:
    """Decode UTF-8 bytes to text, or to null unless they contain a valid JSON object."""
    text = f"try(decode({bytes_expr}))"
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def json_field(document: str, field: Field) -> str:
    text = f"json_extract_string({document}, '$.{field.name}')"
    if field.type == "string":
        return text
    if field.type == "date":
        return rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST({text} AS DATE) END"
    json_types = "'BIGINT', 'UBIGINT'" + (
        ", 'DOUBLE'" if field.type == "double" else ""
    )
    return f"CASE WHEN json_type({document}, '$.{field.name}') IN ({json_types}) THEN TRY_CAST({text} AS {field.type}) END"


def decoded_messages(table: Table) -> str:
    """Decode the messages in a table's JSON topic, adding `doc`, `row_key` and the table's columns."""
    field_exprs = ", ".join(
        f"{json_field('doc', field)} AS {field.name}" for field in table.fields
    )
    return f"""(
        SELECT *, {json_field("key_doc", table.fields[0])} AS row_key, {field_exprs}
        FROM (
            SELECT * REPLACE ({to_utc("msg_time")} AS msg_time),
                   {json_object("msg_value")} AS doc, {json_object("msg_key")} AS key_doc
            FROM topic_messages WHERE topic = '{table.topic}'
        )
    )"""


def latest_messages(table: Table) -> str:
    """Select the latest valid message for each key in a table's JSON topic."""
    return f"""(
        SELECT * FROM {decoded_messages(table)}
        WHERE row_key IS NOT NULL AND (msg_value IS NULL OR row_key = {table.key})
        QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY msg_offset DESC, msg_partition DESC) = 1
    )"""


def changes(table: Table) -> str:
    """Select a table's deduplicated change events, flattening the non-key columns of `row_after`."""
    value_exprs = ", ".join(
        f"""{"DATE '1970-01-01' + " if name in table.date_columns else ""}row_after.{name} AS {name}"""
        for name in table.value_columns
    )
    return f"""(
        SELECT DISTINCT ON (change_seq) * REPLACE ({to_utc("commit_time")} AS commit_time), {value_exprs}
        FROM change_events
        WHERE source_schema = 'public' AND source_table = '{table.name}' AND op IN ('c', 'r', 'u', 'd')
    )"""


def state_before(table: Table, cutoff_date: str) -> str:
    """Select the latest change for each key before `cutoff_date`, excluding keys deleted as of then."""
    return f"""(
        SELECT * FROM {changes(table)} WHERE commit_time < TIMESTAMP '{cutoff_date}'
        QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY change_seq DESC) = 1 AND op <> 'd'
    )"""


def csv_records(table: Table) -> str:
    """Parse a table's CSV files into records, with raw values in `<column>_text` and typed values in `<column>`."""
    cells_expr = f"""
        CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN [
            nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)
        ] END"""
    text_exprs = ", ".join(
        f"CASE WHEN NOT is_malformed THEN r.cells[list_position(h.cells, '{name}')] END AS {name}_text"
        for name in table.columns
    )
    cast_exprs = ", ".join(
        f"{_cast_text(f'{field.name}_text', field.type)} AS {field.name}"
        for field in table.fields
    )
    return f"""(
        WITH split AS (SELECT *, {cells_expr} AS cells FROM csv_lines WHERE table_name = '{table.name}')
        SELECT *, {cast_exprs}, {table.key} AS row_key
        FROM (
            SELECT r.load_id, r.table_name, r.line_no,
                   coalesce(len(r.cells) <> len(h.cells), true) AS is_malformed, {text_exprs}
            FROM split r LEFT JOIN split h ON h.load_id = r.load_id AND h.line_no = 1
            WHERE r.line_no <> 1 AND r.line_text <> ''
        )
    )"""


def _cast_text(text: str, dtype: str) -> str:
    if dtype == "string":
        return text
    value = f"TRY_CAST(trim({text}) AS {dtype})"
    pattern = {
        "date": r"\d{4}-\d\d?-\d\d?",
        "double": r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *",
    }.get(dtype)
    finite_check = f" AND isfinite({value})" if dtype == "double" else ""
    return f"""CASE WHEN regexp_full_match({text}, '{pattern or " *[+-]?[0-9]+ *"}'){finite_check} THEN {value} END"""


TOPIC_METRICS = f"""(
    SELECT order_date, count(order_id) AS order_count, sum(total_amount) AS total_sales
    FROM {decoded_messages(ORDERS)} WHERE order_date IS NOT NULL GROUP BY order_date
)"""
