"""Skew-aware window functions over each key's ordered rows.

A window partitioned by key sorts all of a key's rows in one task. `OrderedRows` instead range-partitions
hot keys into slices on the order column. Windows run within each slice, and one aggregate row per slice
propagates results across slice boundaries. Other keys are not split and only incur the cost of one window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemill.operators.hot_keys import HotKeys
from tidemill.runtime import materialize

_SLICE_COLUMN = "_slice"
_UNSLICED = -1.0


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned by `keys` and sorted by the integer column `order`, which must not be null.

    The `with_*` methods add one column per keyword argument, and `rows` holds the result.
    Except for `with_max_before`, they require `order` to be unique within a key. Rows with a null key
    are kept but, as in a join, are not guaranteed to be treated as the same key.
    """

    rows: DataFrame
    hot_keys: HotKeys
    is_scanned: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: str, drop_copies: bool = False
    ) -> OrderedRows:
        """Detect hot keys in `df` and split them into slices. If `keys` is empty, all rows form one group.

        With `drop_copies`, rows are deduplicated on `keys` and `order`.
        """
        hot_keys = HotKeys.of(df, keys, order)
        # Deduplicating after the shuffle is free, but a heavily duplicated row must be deduplicated before it.
        dedupe_before_shuffle = drop_copies and hot_keys.has_hot_position
        if dedupe_before_shuffle:
            df = df.distinct()

        slice_id = F.lit(_UNSLICED)
        if hot_keys.marks:
            boundaries = sorted(set(map(float, hot_keys.marks)))
            df = Bucketizer(
                splits=[-inf, *boundaries, inf], inputCol=order, outputCol=_SLICE_COLUMN
            ).transform(df)
            slice_id = F.when(hot_keys.is_hot, F.col(_SLICE_COLUMN)).otherwise(
                _UNSLICED
            )
        ordered_rows = cls(df.withColumn(_SLICE_COLUMN, slice_id), hot_keys)
        return (
            ordered_rows._without_copies()
            if drop_copies and not dedupe_before_shuffle
            else ordered_rows
        )

    @property
    def keys(self) -> tuple[str, ...]:
        return self.hot_keys.keys

    @property
    def order(self) -> str:
        return self.hot_keys.position

    def where(self, condition: Column) -> OrderedRows:
        """Filter rows, so that later steps only see those matching `condition`."""
        return replace(self, rows=self.rows.where(condition))

    def with_previous(self, **columns: Column) -> OrderedRows:
        """Add the last non-null value among the preceding rows."""
        return self._scan(
            columns,
            along=lambda value, window: F.last(value, ignorenulls=True).over(
                _preceding_rows(window)
            ),
            summarize=lambda value: F.max_by(
                value, F.when(value.isNotNull(), F.col(self.order))
            ),
            combine=F.coalesce,
        )

    def with_next(self, **columns: Column) -> OrderedRows:
        """Add the value from the next row. Values must not be null, so wrap nullable ones in a struct."""
        return self._scan(
            columns,
            along=lambda value, window: F.lead(value).over(window),
            summarize=lambda value: F.min_by(value, self.order),
            combine=F.coalesce,
        )

    def with_sum_before(self, **columns: Column) -> OrderedRows:
        """Add the running sum of the preceding rows, which is 0 for the first row."""
        return self._scan(
            columns,
            along=lambda value, window: F.zeroifnull(
                F.sum(value).over(_preceding_rows(window))
            ),
            summarize=F.sum,
            combine=lambda local_sum, offset: local_sum + F.zeroifnull(offset),
        )

    def with_max_before(self, **columns: Column) -> OrderedRows:
        """Add the maximum value among rows with a strictly lower `order`, or null if there is none."""
        return self._scan(
            columns,
            along=lambda value, window: F.max(value).over(
                window.rangeBetween(Window.unboundedPreceding, -1)
            ),
            summarize=F.max,
            combine=F.greatest,
        )

    @property
    def _inside_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(self.order)

    def _without_copies(self) -> OrderedRows:
        is_duplicate = (
            F.lag(self.order).over(self._inside_slice).eqNullSafe(F.col(self.order))
        )
        return replace(
            self,
            rows=self.rows.withColumn("_is_copy", is_duplicate)
            .where("NOT _is_copy")
            .drop("_is_copy"),
        )

    def _scan(
        self,
        columns: Mapping[str, Column],
        along: Callable[[Column, WindowSpec], Column],
        summarize: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedRows:
        """Apply the window function `along` within each slice and across slice aggregates, then combine the results."""
        # A sliced scan reads its input twice, so materialize it to avoid recomputing every earlier scan.
        if self.is_scanned:
            materialized = OrderedRows(
                materialize(self.rows, "sequences"), self.hot_keys
            )
            return materialized._scan(columns, along, summarize, combine)
        df = self.rows.withColumns(
            {name: along(value, self._inside_slice) for name, value in columns.items()}
        )
        if not self.hot_keys.marks:
            return replace(self, rows=df)

        carry_aliases = {name: f"_carried_{name}" for name in columns}
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carry_values = (
            self.rows.where(F.col(_SLICE_COLUMN) != _UNSLICED)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(
                *[
                    summarize(value).alias(carry_aliases[name])
                    for name, value in columns.items()
                ]
            )
            .withColumns(
                {
                    alias: along(F.col(alias), cross_slice_window)
                    for alias in carry_aliases.values()
                }
            )
        )
        combined = df.join(
            carry_values, [*self.keys, _SLICE_COLUMN], "left"
        ).withColumns(
            {
                name: combine(F.col(name), F.col(alias))
                for name, alias in carry_aliases.items()
            }
        )
        return replace(
            self, rows=combined.drop(*carry_aliases.values()), is_scanned=True
        )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
