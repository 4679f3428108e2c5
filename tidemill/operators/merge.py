"""Deduplication, upserts and merges for DataFrames and lake tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.schema import Table
from tidemill.sources.lake import Batch, TableContents, LakeTable, TableVersion

KEYS_PER_RANGE = 2**20
KEY_RANGES = 256


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` for each key. Tied rows must be exact duplicates.

    This uses an aggregate rather than a ranking window, so partial aggregation reduces a hot key
    to one row per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # Aggregating each column separately lets numbers and dates use a hash aggregate, which avoids a sort.
        return (
            df.groupBy(*keys)
            .agg(*[F.max_by(name, *order_by).alias(name) for name in value_columns])
            .select(df.columns)
        )
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(df.columns)


def upsert(stored: DataFrame, updates: DataFrame, table: Table) -> DataFrame:
    """Upsert `updates` (at most one per key) into `stored`, adding `merge_action`: inserted, updated or kept.

    An update replaces the whole row, including with nulls. An update with `is_deleted` true deletes the row.
    """
    is_deleted = (
        F.col("is_deleted") if "is_deleted" in updates.columns else F.lit(False)
    )
    value_struct = F.struct(*table.value_columns)
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("updated")
    )
    return (
        stored.select(table.key, value_struct.alias("old"))
        .join(
            updates.select(
                table.key, value_struct.alias("new"), is_deleted.alias("is_deleted")
            ),
            table.key,
            "full",
        )
        .where("is_deleted IS NOT TRUE")
        .select(
            table.key, F.coalesce(new, old).alias("row"), action.alias("merge_action")
        )
        .select(table.key, "row.*", "merge_action")
    )


def upsert_in_place(target: LakeTable, updates: DataFrame, table: Table) -> None:
    """Overwrite `target` with the result of `upsert`. Reapplying the same updates keeps the same rows."""
    version = target.version()
    target.replace(upsert(target.read(), updates, table), based_on=version)


def key_range(
    key: str, keys_per_range: int = KEYS_PER_RANGE, num_ranges: int = KEY_RANGES
) -> Column:
    """Return a range partition expression for `key`, modulo `num_ranges` so sparse keys create few partitions.

    Keys are assigned sequentially and most changes affect recent rows, so a batch touches few ranges.
    """
    return F.pmod(F.floor(F.col(key) / keys_per_range), F.lit(num_ranges))


@dataclass(frozen=True)
class StagedMerge:
    """A merge whose files have been written but are not visible until `commit`."""

    target: LakeTable
    staged: TableContents
    replaced_parts: set[str]
    based_on: TableVersion

    def commit(self, batch: Batch | None = None) -> None:
        self.target.commit(
            self.staged, batch, drop=self.replaced_parts, based_on=self.based_on
        )


def stage_merge(
    target: LakeTable,
    updates: DataFrame,
    partition: Column,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> StagedMerge:
    """Stage a rewrite of only the partitions affected by `updates`. `merge_fn` reduces the union of old and new rows.

    `updates` is read twice unless the table is empty, so cache it if it is expensive to compute.
    """
    version = target.version()
    affected_parts = version.parts_for(updates, partition)
    stored = target.scan(version, affected_parts)
    return StagedMerge(
        target,
        target.stage_partitions(merge_fn(stored.unionByName(updates)), partition),
        affected_parts,
        version,
    )
