"""Extract typed fields from JSON objects.

Field names must match exactly, and duplicate keys use the last value. Integer fields require an in-range
JSON integer, doubles accept any JSON number, and strings accept any value. A missing field or type
mismatch yields null without affecting other fields. Input that is not a JSON object has no fields.

`parse` is sufficient for well-formed, correctly typed input. It cannot distinguish a type mismatch from
a syntax error, so the few records it flags as corrupt are parsed again by `inspect_corrupt_record`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.logic import any_of, first_match
from tidemill.schema import Field

_CORRUPT_RECORD_COLUMN = "_flagged_text"
_STRICT_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
_CORRUPT_RECORD_OPTIONS = {
    **_STRICT_OPTIONS,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_NORMALIZE_PATTERN = rf'{_STRING_PATTERN}(?:(: ?")[^"\\\x00-\x1f]*+(")|(: ?[1-9])\d*+(?:\.\d++)?(?=[,}}]))?'
_STRING_MARKER = "#"
_JSON_TYPES_BY_PREFIX = {
    _STRING_MARKER: "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def parse(raw: Column, fields: Sequence[Field]) -> Column:
    """Parse UTF-8 JSON bytes into a struct of the given fields. Dates remain strings."""
    field_ddls = [
        f"{field.name} {field.type if field.is_numeric else 'string'}"
        for field in fields
    ]
    return F.from_json(
        raw.cast("string"),
        ", ".join([*field_ddls, f"{_CORRUPT_RECORD_COLUMN} string"]),
        _CORRUPT_RECORD_OPTIONS,
    )


def inspect_corrupt_record(parsed: Column, fields: Sequence[Field]) -> Column:
    """Reparse a corrupt record's numeric fields as text with strings marked. Return null for other records."""
    field_ddls = [
        f"`{_STRING_MARKER}{field.name}` string" for field in fields if field.is_numeric
    ]
    return F.from_json(
        _mark_strings(parsed[_CORRUPT_RECORD_COLUMN]),
        ", ".join([*field_ddls, f"{_CORRUPT_RECORD_COLUMN} string"]),
        _CORRUPT_RECORD_OPTIONS,
    )


def value(parsed: Column, inspected: Column, field: Field) -> Column:
    """Return a field's parsed value, or null if the JSON is malformed or the field has the wrong type."""
    is_valid = inspected[_CORRUPT_RECORD_COLUMN].isNull()
    if field.is_numeric:
        is_valid = inspected.isNull() | (
            is_valid
            & _matches_field_type(inspected[_STRING_MARKER + field.name], field)
        )
    return F.when(is_valid, parsed[field.name])


def is_object(parsed: Column, inspected: Column) -> Column:
    return parsed.isNotNull() & inspected[_CORRUPT_RECORD_COLUMN].isNull()


def has_type_mismatch(inspected: Column, fields: Sequence[Field]) -> Column:
    """Return whether any numeric field has a non-null value that does not fit its declared type."""
    numeric_values = [
        (inspected[_STRING_MARKER + field.name], field)
        for field in fields
        if field.is_numeric
    ]
    return any_of(
        marked.isNotNull() & ~_matches_field_type(marked, field)
        for marked, field in numeric_values
    )


def normalize_literals(raw: Column) -> Column:
    """Replace simple string values with empty strings and truncate simple numbers to one digit.

    Field names, JSON types and syntax errors are preserved, while many messages normalize to the same text.
    """
    return F.regexp_replace(raw.cast("string"), _NORMALIZE_PATTERN, '"$1$2$3$4')


def entries(text: Column) -> Column:
    """Return an object's top-level `(key, value)` pairs in source order, or null if the text is not an object.

    Keys and string values are marked; use `strip_marker` on keys and `get_json_type` on values.
    """
    return F.map_entries(
        F.from_json(_mark_strings(text), "map<string, string>", _STRICT_OPTIONS)
    )


def strip_marker(marked: Column) -> Column:
    return F.substr(marked, F.lit(2))


def get_json_type(marked: Column) -> Column:
    """Return the JSON type of a marked value: null, string, boolean, array, object or number."""
    prefix_cases = [
        (marked.startswith(prefix), json_type)
        for prefix, json_type in _JSON_TYPES_BY_PREFIX.items()
    ]
    return first_match([(marked.isNull(), "null"), *prefix_cases], otherwise="number")


def to_json_object(*fields: Column | str) -> Column:
    """Serialize the columns as a single-line JSON object, including null fields."""
    return F.to_json(
        F.struct(*fields), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )


def _mark_strings(text: Column) -> Column:
    """Prefix every key and string with `_STRING_MARKER` so that "7" and 7 remain distinct when read as text."""
    return F.regexp_replace(text, _STRING_PATTERN, f'"{_STRING_MARKER}$1')


def _matches_field_type(marked: Column, field: Field) -> Column:
    return (
        get_json_type(marked) == "number"
        if field.type == "double"
        else marked.try_cast(field.type).isNotNull()
    )
