"""Table constraint checks for incoming records. Each check returns the violations.

`existing_tables` maps table names to their existing rows. `scope` lists the grouping columns for
duplicate detection: records are compared per load by default, or globally if it is empty.
Duplicates are counted by aggregation, which avoids skew even when one value fills a whole file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.csv_cells import convert
from tidemill.functions.logic import any_of, first_match
from tidemill.operators.joins import look_up
from tidemill.operators.records import (
    FILE_KEY,
    RECORD_KEY,
    belongs_to_tables,
    has_column,
    row_key,
    tables_to_records,
)
from tidemill.runtime import materialize, union_all
from tidemill.schema import TABLES, Table, column_types

LOAD_SCOPE = ("load_id",)
UNIQUE_COLUMNS = [
    (table, field.name) for table in TABLES for field in table.fields if field.unique
]


def has_missing_value(tables: Sequence[Table] = TABLES) -> Column:
    """Return whether a typed record has a null in any of its table's columns."""
    return first_match(
        (belongs_to_tables(t), any_of(F.col(name).isNull() for name in t.columns))
        for t in tables
    )


def exceeds_max_length(tables: Sequence[Table] = TABLES) -> Column:
    """Return true if a record has a string exceeding its column's max length, otherwise false or null."""
    return first_match(
        (
            belongs_to_tables(table),
            any_of(
                F.length(f.name) > f.max_length for f in table.fields if f.max_length
            ),
        )
        for table in tables
    )


def find_missing_values(
    text_records: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Return one row per missing required value, with the reason: malformed, missing or unconvertible."""
    missing_checks = [
        F.when(
            has_column(name, tables) & convert(F.col(name), data_type).isNull(),
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("cell_text")),
        )
        for name, data_type in column_types(tables).items()
    ]
    reason = (
        F.when(F.col("is_malformed"), "malformed")
        .when(F.col("cell_text").isNull(), "missing")
        .otherwise("unconvertible")
    )
    cells = _explode_findings(text_records, missing_checks, "is_malformed")
    return cells.select(*RECORD_KEY, "column_name", reason.alias("reason"), "cell_text")


def find_overlong_values(
    records: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Return one row per value that exceeds its column's max length, measured in code points."""
    length_checks = [
        F.when(
            belongs_to_tables(table) & (F.length(field.name) > field.max_length),
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.length(field.name).alias("char_count"),
                F.lit(field.max_length).alias("max_length"),
            ),
        )
        for table in tables
        for field in table.fields
        if field.max_length
    ]
    return _explode_findings(records, length_checks)


def find_primary_key_conflicts(
    records: DataFrame,
    existing_tables: Mapping[str, DataFrame],
    tables: Sequence[Table] = TABLES,
    scope: Sequence[str] = LOAD_SCOPE,
) -> DataFrame:
    """Return duplicate or already stored primary keys as scope, `table_name`, `row_key`, `copies`, `stored_key`."""
    existing_keys = get_stored_keys(existing_tables, tables).withColumn(
        "stored_key", F.col("row_key")
    )
    return _find_conflicts(
        records.withColumn("row_key", row_key(tables)),
        existing_keys,
        ["row_key", "table_name"],
        scope,
    )


def find_unique_conflicts(
    records: DataFrame,
    existing_rows: DataFrame,
    table: Table,
    column: str,
    scope: Sequence[str] = LOAD_SCOPE,
) -> DataFrame:
    """Return duplicate or already stored values of a unique column as scope, value, `copies`, `stored_key`."""
    existing_values = existing_rows.groupBy(column).agg(
        F.min(table.key).alias("stored_key")
    )
    return _find_conflicts(
        records.where(belongs_to_tables(table)), existing_values, [column], scope
    )


def find_duplicate_keys(
    records: DataFrame,
    existing_tables: Mapping[str, DataFrame],
    tables: Sequence[Table] = TABLES,
) -> DataFrame:
    """Return records whose primary key is duplicated in their file or already stored, with `copies` and `is_stored`."""
    records = _select_key_columns(records, tables)
    keyed_records = records.withColumn("row_key", row_key(tables))
    return look_up(
        keyed_records,
        find_primary_key_conflicts(records, existing_tables, tables),
        ["row_key", *FILE_KEY],
        "line_no",
    ).select(
        *RECORD_KEY,
        "row_key",
        "copies",
        F.col("stored_key").isNotNull().alias("is_stored"),
    )


def find_duplicate_values(
    records: DataFrame, existing_rows: DataFrame, table: Table, column: str
) -> DataFrame:
    """Return records whose unique column value is duplicated in their file or already used by a `stored_key`."""
    records = materialize(
        records.where(belongs_to_tables(table)).select(*RECORD_KEY, column), "values"
    )
    conflicts = look_up(
        records,
        find_unique_conflicts(records, existing_rows, table, column),
        [column, *LOAD_SCOPE],
        "line_no",
    )
    return conflicts.select(*RECORD_KEY, column, "copies", "stored_key")


def foreign_keys(records: DataFrame, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Return one row per record and non-null foreign key, with `column_name`, `parent` table and `parent_key`."""
    references = [
        F.when(
            belongs_to_tables(table) & F.col(key.name).isNotNull(),
            F.struct(
                F.lit(key.name).alias("column_name"),
                F.lit(key.parent).alias("parent"),
                F.col(key.name).alias("parent_key"),
            ),
        )
        for table in tables
        for key in table.foreign_keys
    ]
    return _explode_findings(records, references)


def find_missing_parent_keys(
    records: DataFrame,
    existing_tables: Mapping[str, DataFrame],
    tables: Sequence[Table] = TABLES,
) -> DataFrame:
    """Return each file's `parent` and `parent_key` references that are neither stored nor in the same load."""
    parent_tables = [
        table
        for table in tables
        if any(key.parent == table.name for t in tables for key in t.foreign_keys)
    ]
    parent_renames = {"row_key": "parent_key", "table_name": "parent"}
    join_keys = list(parent_renames.values())
    incoming_keys = (
        records.where(belongs_to_tables(*parent_tables))
        .select(*FILE_KEY, row_key(parent_tables).alias("row_key"))
        .distinct()
    )
    return (
        foreign_keys(records, tables)
        .select(*join_keys, *FILE_KEY)
        .distinct()
        .join(
            incoming_keys.withColumnsRenamed(parent_renames),
            [*join_keys, *LOAD_SCOPE],
            "left_anti",
        )
        .join(
            get_stored_keys(existing_tables, parent_tables).withColumnsRenamed(
                parent_renames
            ),
            join_keys,
            "left_anti",
        )
    )


def find_foreign_key_violations(
    records: DataFrame,
    existing_tables: Mapping[str, DataFrame],
    tables: Sequence[Table] = TABLES,
) -> DataFrame:
    """Return each record's foreign keys reported by `find_missing_parent_keys`, as `column_name` and `missing_key`."""
    records = _select_key_columns(records, tables)
    missing_parents = find_missing_parent_keys(records, existing_tables, tables)
    orphans = look_up(
        foreign_keys(records, tables),
        missing_parents,
        missing_parents.columns,
        "line_no",
    )
    return orphans.select(
        *RECORD_KEY, "column_name", F.col("parent_key").alias("missing_key")
    )


def find_constraint_violations(table_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Validate a snapshot of the four tables in isolation.

    Returns the `table_name`, `row_key`, `rule` and `column_name` of each violation.
    The rules are not_null, max_length, primary_key, unique and foreign_key.
    """
    records = materialize(tables_to_records(table_dfs), "records")
    empty_tables = {name: df.limit(0) for name, df in table_dfs.items()}
    null_checks = [
        F.when(
            has_column(name, TABLES) & F.col(name).isNull(),
            F.struct(F.lit(name).alias("column_name")),
        )
        for name in column_types()
    ]
    key_name = first_match((belongs_to_tables(table), table.key) for table in TABLES)
    violations = [
        ("not_null", _explode_findings(records, null_checks)),
        ("max_length", find_overlong_values(records)),
        (
            "primary_key",
            find_duplicate_keys(records, empty_tables).withColumn(
                "column_name", key_name
            ),
        ),
        ("foreign_key", find_foreign_key_violations(records, empty_tables)),
    ]
    for table, column in UNIQUE_COLUMNS:
        duplicates = find_duplicate_values(
            records, empty_tables[table.name], table, column
        )
        violations.append(
            ("unique", duplicates.withColumn("column_name", F.lit(column)))
        )
    return union_all(
        df.select(
            "table_name",
            F.col("line_no").alias("row_key"),
            F.lit(rule).alias("rule"),
            "column_name",
        )
        for rule, df in violations
    )


def get_stored_keys(
    existing_tables: Mapping[str, DataFrame], tables: Sequence[Table]
) -> DataFrame:
    """Return the `table_name` and `row_key` of every stored row."""
    return union_all(
        existing_tables[table.name].select(
            F.lit(table.name).alias("table_name"), F.col(table.key).alias("row_key")
        )
        for table in tables
    )


def _select_key_columns(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Materialize the primary and foreign key columns so that repeated reads do not parse them again."""
    keys = {
        field.name
        for table in tables
        for field in table.fields
        if field.parent or field.name == table.key
    }
    return materialize(records.select(*RECORD_KEY, *sorted(keys)), "keys")


def _find_conflicts(
    records: DataFrame,
    existing_values: DataFrame,
    join_keys: list[str],
    scope: Sequence[str],
) -> DataFrame:
    value_counts = (
        records.groupBy(*join_keys, *scope)
        .agg(F.count(join_keys[0]).alias("copies"))
        .where("copies > 0")
    )
    return value_counts.join(existing_values, join_keys, "left").where(
        "copies > 1 OR stored_key IS NOT NULL"
    )


def _explode_findings(
    records: DataFrame, findings: Sequence[Column], *extra_columns: str
) -> DataFrame:
    """Return one row per record and non-null finding struct."""
    exploded = records.select(
        *RECORD_KEY, *extra_columns, F.explode(F.array(*findings)).alias("finding")
    )
    return exploded.where(F.col("finding").isNotNull()).select(
        *RECORD_KEY, *extra_columns, "finding.*"
    )
