"""Maintain live stock levels from a stream of adjustments that may be duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.operators.merge import key_range, latest_per_key
from tidemill.operators.stock import (
    apply_adjustments,
    compute_closing_stock,
    filter_valid_deltas,
)
from tidemill.runtime import cached
from tidemill.sources.keyed_log import BUCKETS, KeyedLog
from tidemill.sources.lake import Batch, Lake, LakeTable
from tidemill.streaming.flows import start_flow

STOCK_LEVELS = "stock_levels"
STOCK_ADJUSTMENTS = "stock_adjustments"
PRODUCTS_PER_BUCKET = 4096
# Number of batches after which appended stock levels are compacted into their buckets.
BATCHES_PER_FOLD = 64


def start_stock_levels(
    deltas: DataFrame, products: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append updated levels for each batch's products to `STOCK_LEVELS`. Query them with `read_stock_levels`.

    In-order adjustments are applied incrementally to the stored level. Since stock is floored at every
    step, a late adjustment can change all subsequent levels. Products with late or duplicate adjustments
    are therefore recomputed from their `opening_stock` and the `STOCK_ADJUSTMENTS` log.

    Each batch reads only its products' buckets, plus the levels appended since the last compaction.
    """
    valid_deltas = filter_valid_deltas(deltas)
    levels_table = lake.table(STOCK_LEVELS)
    adjustment_log = KeyedLog(
        lake, STOCK_ADJUSTMENTS, "product_id", valid_deltas.schema, PRODUCTS_PER_BUCKET
    )
    if not levels_table.exists():
        levels_table.replace(_get_opening_levels(products), _bucket())

    def update_levels(rows: DataFrame, batch: Batch) -> None:
        if not levels_table.version().has(batch):
            with cached(
                _get_starting_levels(prune_stock_levels(levels_table, rows), rows)
            ) as starting_levels:
                deltas_to_apply = rows.unionByName(
                    adjustment_log.matching(starting_levels.where("starts_over"))
                )
                levels_table.append(
                    _apply_stock_deltas(starting_levels, deltas_to_apply), batch
                )
        adjustment_log.append(rows)
        _compact_if_due(levels_table)

    return start_flow(valid_deltas, lake, STOCK_LEVELS, update_levels, every=every)


def read_stock_levels(lake: Lake) -> DataFrame:
    """Return the latest `stock`, `applied_count` and `last_delta_id` for each product."""
    return _get_latest_levels(lake.read(STOCK_LEVELS)).drop("opening_stock")


def prune_stock_levels(levels_table: LakeTable, rows: DataFrame) -> DataFrame:
    """Read all stored levels for the products in `rows` using bucket pruning. May also return other products."""
    version = levels_table.version()
    return levels_table.scan(version, version.parts_holding(rows, _bucket()))


def _compact_if_due(levels_table: LakeTable) -> None:
    version = levels_table.version()
    if len(uncompacted_parts := version.loose_parts(_bucket())) >= BATCHES_PER_FOLD:
        affected_parts = version.parts_holding(
            levels_table.scan(version, uncompacted_parts), _bucket()
        )
        compacted_parts = levels_table.stage_partitions(
            _get_latest_levels(levels_table.scan(version, affected_parts)), _bucket()
        )
        levels_table.commit(compacted_parts, drop=affected_parts, based_on=version)


def _bucket() -> Column:
    return key_range("product_id", PRODUCTS_PER_BUCKET, BUCKETS)


def _get_latest_levels(levels: DataFrame) -> DataFrame:
    return latest_per_key(levels, ["product_id"], ["applied_count"])


def _get_opening_levels(products: DataFrame) -> DataFrame:
    stock = F.col("stock").cast("bigint")
    return products.select(
        "product_id",
        stock.alias("stock"),
        F.lit(0).cast("bigint").alias("applied_count"),
        F.lit(None).cast("bigint").alias("last_delta_id"),
        stock.alias("opening_stock"),
    )


def _get_starting_levels(levels: DataFrame, new_deltas: DataFrame) -> DataFrame:
    """Return the latest level for each product in `new_deltas`, or its opening stock if it must be recomputed."""
    needs_recompute = F.col("first_new_id") <= F.col("last_delta_id")
    affected_levels = levels.join(
        new_deltas.groupBy("product_id").agg(F.min("delta_id").alias("first_new_id")),
        "product_id",
    )
    return _get_latest_levels(affected_levels).select(
        "product_id",
        "opening_stock",
        needs_recompute.alias("starts_over"),
        F.when(needs_recompute, F.col("opening_stock"))
        .otherwise(F.col("stock"))
        .alias("stock"),
        F.when(needs_recompute, 0)
        .otherwise(F.col("applied_count"))
        .alias("applied_before"),
    )


def _apply_stock_deltas(starting_levels: DataFrame, deltas: DataFrame) -> DataFrame:
    applied_count = (F.col("applied_before") + F.col("applied_count")).alias(
        "applied_count"
    )
    closing_levels = compute_closing_stock(
        apply_adjustments(starting_levels, deltas)
    ).join(starting_levels.drop("stock"), "product_id")
    return closing_levels.select(
        "product_id", "stock", applied_count, "last_delta_id", "opening_stock"
    )
