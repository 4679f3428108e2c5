"""Parse the lines of delivered CSV files into typed records.

A file is identified by `load_id` and `table_name`. Line 1 is its header, and every other non-empty
line is a record. Records of all tables share one DataFrame, with nulls in the columns that a
record's table lacks, so a delivery is parsed and validated in a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.csv_cells import convert, split_cells
from tidemill.functions.logic import prevent_pushdown, first_match
from tidemill.operators.joins import broadcast_if_small
from tidemill.runtime import union_all
from tidemill.schema import TABLES, TABLES_BY_NAME, Table, column_types

FILE_KEY = ("load_id", "table_name")
RECORD_KEY = (*FILE_KEY, "line_no")


def belongs_to_tables(*tables: Table) -> Column:
    return F.col("table_name").isin([table.name for table in tables])


def has_column(name: str, tables: Sequence[Table]) -> Column:
    """Return whether the record's table has a column called `name`."""
    return belongs_to_tables(*[table for table in tables if name in table.columns])


def row_key(tables: Sequence[Table] = TABLES) -> Column:
    """Return the record's primary key."""
    return first_match((belongs_to_tables(table), F.col(table.key)) for table in tables)


def parse_text_records(lines: DataFrame, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Parse lines into `RECORD_KEY`, `line_text`, `is_malformed`, and string cells mapped by header name.

    A record is malformed if it or its header has invalid quoting, the header is missing, or their
    cell counts differ. All of its cells are then null. Empty cells and columns not in the header are also null.
    """
    columns = column_types(tables)
    tokenized = lines.where(belongs_to_tables(*tables)).withColumn(
        "_cells", prevent_pushdown(split_cells(F.col("line_text")))
    )
    is_header = F.col("line_no") == 1
    cells = F.col("_cells")

    column_indexes = {
        name: F.when(has_column(name, tables), F.array_position(cells, name) - 1)
        for name in columns
    }
    headers = tokenized.where(is_header).select(
        *FILE_KEY,
        F.array_size(cells).alias("_width"),
        *[index.cast("int").alias(name) for name, index in column_indexes.items()],
    )
    is_well_formed = F.array_size(cells) == F.col("_width")
    return (
        tokenized.where(~is_header & (F.col("line_text") != ""))
        .join(
            broadcast_if_small(headers, lines.where(is_header).count()),
            list(FILE_KEY),
            "left",
        )
        .withColumns(
            {
                "is_malformed": ~F.coalesce(is_well_formed, F.lit(False)),
                "_cells": F.when(is_well_formed, cells),
            }
        )
        .select(
            *RECORD_KEY,
            "line_text",
            "is_malformed",
            *[
                F.nullif(F.get(cells, F.col(name)), F.lit("")).alias(name)
                for name in columns
            ],
        )
    )


def cast_to_schema(records: DataFrame, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Cast string cells to their declared types. Values that cannot be cast become null."""
    return records.withColumns(
        {
            name: convert(F.col(name), data_type)
            for name, data_type in column_types(tables).items()
        }
    )


def parse_typed_records(
    lines: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Parse `lines` with `parse_text_records` and cast the cells to their declared types."""
    return cast_to_schema(parse_text_records(lines, tables), tables)


def tables_to_records(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Convert typed tables from any source into the records of a single load, so they can be validated too.

    Each row's primary key is used as its line number, or 0 if the key is null.
    """
    return union_all(
        df.select(
            F.lit(0).cast("bigint").alias("load_id"),
            F.lit(name).alias("table_name"),
            F.zeroifnull(TABLES_BY_NAME[name].key).alias("line_no"),
            *TABLES_BY_NAME[name].columns,
        )
        for name, df in dfs_by_table.items()
    )
