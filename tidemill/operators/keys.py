"""Primary key lookup and assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.ordering import OrderedRows


def top_by_key(df: DataFrame, key: str, limit: int = 1) -> DataFrame:
    """Return the `limit` rows with the highest keys. Each task emits only its local top N."""
    return df.orderBy(F.desc(key)).limit(limit)


def max_key(existing_rows: DataFrame, key: str) -> Column:
    """Return the maximum key, or 0 for an empty table, as a scalar subquery usable in any DataFrame."""
    return existing_rows.agg(F.coalesce(F.max(key), F.lit(0))).scalar()


def assign_keys(
    new_rows: DataFrame, existing_rows: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Assign sequential keys to `new_rows`, ordered by the unique column `order_by`.

    Numbering continues from the maximum key in `existing_rows`, so this is not safe for concurrent writers.
    """
    numbered_rows = (
        OrderedRows.of(new_rows, [], order_by)
        .with_sum_before(_earlier_rows=F.lit(1))
        .rows
    )
    return numbered_rows.select(
        *new_rows.columns,
        (max_key(existing_rows, key) + F.col("_earlier_rows") + 1).alias(key),
    )
