"""Conditions and choices built from lists, such as the fields of a table."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """True if one of the conditions is; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """The value of the first `(condition, value)` case that holds."""
    chosen = None
    for condition, value in cases:
        chosen = (
            F.when(condition, value)
            if chosen is None
            else chosen.when(condition, value)
        )
    return F.lit(otherwise) if chosen is None else chosen.otherwise(otherwise)


def differing_fields(left: Column, right: Column, names: Iterable[str]) -> Column:
    """The names, joined by commas, under which two structs differ. Null equals null."""
    return F.concat_ws(
        ",", *[F.when(~left[name].eqNullSafe(right[name]), name) for name in names]
    )


def prevent_pushdown(value: Column) -> Column:
    """Shields a costly expression from being copied into the filters above it.

    Filters are pushed through projections by repeating their expressions, but never through a
    generator, and exploding an array of one element leaves the rows as they are.
    """
    return F.explode(F.array(value))
