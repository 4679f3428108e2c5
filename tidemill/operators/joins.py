"""Skew-resistant joins for data where one key accounts for a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and never on
the null-supplying side of an outer join. It therefore also misses joins to an aggregate on the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.hot_keys import HotKeys

MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if `count`, an upper bound on the row count, is within the limit.

    Assumes narrow, fixed-width rows.
    """
    return F.broadcast(rows) if count <= MAX_BROADCAST_ROWS else rows


def look_up(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    position_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join materialized rows to a `lookup` with few rows per key, salting hot keys by `position_column`."""
    return HotKeys.of(rows, join_keys, position_column).join(rows, lookup, how)


def left_join_children(
    parents: DataFrame, children: DataFrame, key: str, child_key: str
) -> DataFrame:
    """Left-join parents to children. A hot parent always has children, so its unmatched replicas are dropped."""
    hot_keys = HotKeys.of(children, [key], child_key)
    joined = hot_keys.join(children, parents, "right").where(
        F.col(child_key).isNotNull() | ~hot_keys.is_hot
    )
    return joined.select(*parents.columns, *children.drop(key).columns)
