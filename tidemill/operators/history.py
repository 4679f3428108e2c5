"""Row history from ordered change events: SCD Type 2 versions, changed columns and lost events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.logic import (
    any_of,
    differing_fields,
    prevent_pushdown,
    first_match,
)
from tidemill.functions.money import HALF_CENT
from tidemill.operators.changes import flatten_changes, is_delete, filter_row_changes
from tidemill.operators.ordering import OrderedRows
from tidemill.schema import ORDER_ITEMS, PRODUCTS, TABLES, Table, column_types


def build_scd2_history(events: DataFrame, table: Table) -> DataFrame:
    """Build a Type 2 slowly changing dimension: one row per version of a key, with its validity period.

    Every change except a delete or a no-op opens a version. The next version or a delete closes it,
    and `version_no` keeps incrementing when a deleted key is reinserted.
    """
    is_deleted = F.col("is_deleted")
    state = F.struct(is_deleted, *table.value_columns)
    boundaries = (
        OrderedRows.of(
            flatten_changes(events, table), [table.key], "change_seq", drop_copies=True
        )
        .with_previous(previous=state)
        .where(is_deleted | ~state.eqNullSafe(F.col("previous")))
        .with_sum_before(earlier_versions=(~is_deleted).cast("int"))
        .with_next(valid_to=F.col("commit_time"))
    )
    return boundaries.rows.where(~is_deleted).select(
        table.key,
        (F.col("earlier_versions") + 1).alias("version_no"),
        *table.value_columns,
        F.col("commit_time").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def find_changed_columns(
    events: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Return the columns changed by each update, using row history because sources may omit the before image.

    `changed_columns` is empty for a no-op update, and null if the previous change is missing or is a delete.
    """
    changed_columns = first_match(
        (
            _is_from_table(table),
            differing_fields(
                F.col("previous.row_after"), F.col("row_after"), table.value_columns
            ),
        )
        for table in tables
    )
    return (
        _with_previous_change(events, tables, "commit_time")
        .where(F.col("op") == "u")
        .select(
            "change_seq",
            F.col("source_table").alias("table_name"),
            "row_key",
            "commit_time",
            F.when(_previous_row_exists(), changed_columns).alias("changed_columns"),
        )
    )


def find_sequence_anomalies(
    events: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Return changes that are inconsistent with the row's previous change, which indicates lost events.

    The findings are missing_create, missing_delete and before_mismatch. Snapshot reads are exempt.
    """
    is_create = F.col("op") == "c"
    before_image = F.col("row_before")
    before_image_differs = any_of(
        ~before_image[name].eqNullSafe(F.col("previous.row_after")[name])
        & F.col("source_table").isin(
            [table.name for table in tables if name in table.columns]
        )
        for name in column_types(tables)
    )
    finding = (
        F.when(is_create, F.when(_previous_row_exists(), "missing_delete"))
        .when(~_previous_row_exists(), "missing_create")
        .when(before_image.isNotNull() & before_image_differs, "before_mismatch")
    )
    return (
        _with_previous_change(events, tables, "row_before")
        .where(F.col("op") != "r")
        .select(
            "change_seq",
            F.col("source_table").alias("table_name"),
            "row_key",
            "op",
            prevent_pushdown(finding).alias("finding"),
            F.col("previous.change_seq").alias("previous_seq"),
        )
        .where(F.col("finding").isNotNull())
    )


def audit_item_prices(events: DataFrame) -> DataFrame:
    """Compare the price of each new order item with its product's list price at that point in the log.

    This is an as-of join. Item and product changes are sorted together and the list price is
    forward-filled, which avoids joining each item to the product's full history.
    """
    is_item = _is_from_table(ORDER_ITEMS)
    timeline = (
        filter_row_changes(events, [PRODUCTS, ORDER_ITEMS])
        .where(~is_item | (F.col("op") == "c"))
        .select(
            "change_seq",
            F.when(is_item, F.col("row_key")).alias("item_id"),
            F.when(is_item, F.col("row_after.product_id"))
            .otherwise(F.col("row_key"))
            .alias("product_id"),
            F.when(~is_delete(), F.col("row_after.price")).alias("price"),
        )
    )
    # Wrap the price in a struct so that the forward fill does not skip a null price.
    list_price = F.when(F.col("item_id").isNull(), F.struct("price"))
    with_list_price = OrderedRows.of(
        timeline, ["product_id"], "change_seq", drop_copies=True
    ).with_previous(listed=list_price)

    price_diff = F.col("price") - F.col("listed.price")
    price_status = (
        F.when(price_diff.isNull(), "unknown")
        .when(F.abs(price_diff) <= HALF_CENT, "match")
        .when(price_diff < 0, "below_list")
        .otherwise("above_list")
    )
    return with_list_price.rows.where(F.col("item_id").isNotNull()).select(
        "change_seq",
        "item_id",
        "product_id",
        F.col("price").alias("charged_price"),
        F.col("listed.price").alias("list_price"),
        price_status.alias("verdict"),
    )


def _with_previous_change(
    events: DataFrame, tables: Sequence[Table], *extra_columns: str
) -> DataFrame:
    """Deduplicate changes and add the preceding change to the same row as the `previous` struct."""
    key_columns = ("row_key", "source_table")
    change_columns = ("change_seq", "op", "row_after")
    changes = filter_row_changes(events, tables).select(
        *key_columns, *change_columns, *extra_columns
    )
    ordered_changes = OrderedRows.of(
        changes, key_columns, "change_seq", drop_copies=True
    )
    return ordered_changes.with_previous(previous=F.struct(*change_columns)).rows


def _is_from_table(table: Table) -> Column:
    return F.col("source_table") == table.name


def _previous_row_exists() -> Column:
    return F.coalesce(F.col("previous.op") != "d", F.lit(False))
