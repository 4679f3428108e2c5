"""Parse single-line CSV records into cells.

A cell is either unquoted, with no commas or quotes, or fully double-quoted with quotes escaped as `""`.
Spark's CSV reader binds cells by position and silently repairs malformed quoting, so lines are split here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.dates import parse_csv_date

# Possessive quantifiers keep matching linear in the length of the line.
_CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_LINE_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cell values, or return null if its quoting is malformed."""
    raw_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CELL_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), F.transform(raw_cells, _unquote)
    )


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unescaped).otherwise(cell)


def convert(text: Column, data_type: str) -> Column:
    """Cast text to `data_type`, returning null if it is invalid. Numbers may have leading or trailing spaces."""
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_csv_date(text)
    number = text.try_cast(data_type)
    if data_type == "double":
        return F.when(
            text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    return F.when(text.rlike(_INTEGER_PATTERN), number)
