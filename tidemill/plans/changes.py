"""Batch jobs that replay CDC events and analyze the change history."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.dates import from_epoch_days
from tidemill.operators import changes, history, identity, stock
from tidemill.operators.merge import upsert_in_place
from tidemill.runtime import union_all
from tidemill.schema import CUSTOMERS, ORDERS, PRODUCTS, TABLES
from tidemill.sources.dataset import Dataset
from tidemill.sources.lake import Lake

# Timestamp of the source snapshot, and the default reporting quarter.
SNAPSHOT_TIME = datetime(2024, 12, 1, tzinfo=UTC)
QUARTER_START = datetime(2024, 7, 1, tzinfo=UTC)
QUARTER_END = datetime(2024, 10, 1, tzinfo=UTC)


def _read_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("change_events")


def cdc_initial_snapshot(
    spark: SparkSession, data_dir: str, taken_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Convert the source tables to initial CDC snapshot events, with `row_after` flattened."""
    events = changes.build_snapshot_events(
        Dataset(spark, data_dir).stored_tables(), taken_at
    )
    return events.select(
        "change_seq", "source_table", "row_key", "op", "commit_time", "row_after.*"
    )


def cdc_table_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captured tables' events with their destination topics."""
    return changes.route_to_topics(_read_change_events(spark, data_dir)).select(
        "change_seq", "topic", "row_key", "op"
    )


def cdc_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap order envelopes to their after images, dropping delete events but keeping their tombstones."""
    return changes.unwrap_envelopes(_read_change_events(spark, data_dir), ORDERS)


def epoch_days_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registration date of each customer change as both raw epoch days and a date."""
    epoch_days = F.col("row_after.registration_date")
    return changes.filter_row_changes(
        _read_change_events(spark, data_dir), [CUSTOMERS]
    ).select(
        "change_seq",
        epoch_days.alias("day_number"),
        from_epoch_days(epoch_days).alias("registration_date"),
    )


def cdc_merge_into_snapshot(
    spark: SparkSession,
    data_dir: str,
    since: datetime = SNAPSHOT_TIME,
    lake_dir: str | None = None,
) -> DataFrame:
    """Merge changes from `since` onward into the lake's orders table, seeding it from the snapshot if missing."""
    orders = Lake(spark, lake_dir).table(ORDERS.name)
    if not orders.exists():
        orders.replace(Dataset(spark, data_dir).stored(ORDERS))
    recent_events = _read_change_events(spark, data_dir).where(
        F.col("commit_time") >= since
    )
    upsert_in_place(orders, changes.get_latest_changes(recent_events, ORDERS), ORDERS)
    return orders.read()


def customer_version_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer dimension, with one row per version and its validity period."""
    versions = Lake(spark, lake_dir).table("customer_versions")
    versions.replace(
        history.build_scd2_history(_read_change_events(spark, data_dir), CUSTOMERS)
    )
    return versions.read()


def products_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = QUARTER_START
) -> DataFrame:
    """Return the point-in-time state of the products table as of `moment`."""
    return changes.get_state_as_of(
        _read_change_events(spark, data_dir), PRODUCTS, moment
    )


def cdc_net_changes(
    spark: SparkSession,
    data_dir: str,
    start: datetime = QUARTER_START,
    end: datetime = QUARTER_END,
) -> DataFrame:
    """Compute net customer inserts, updates and deletes over a period, with old and new names and emails."""
    net_changes = changes.compute_net_changes(
        _read_change_events(spark, data_dir), CUSTOMERS, start, end
    )
    value_cols = [
        F.col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in ("name", "email")
    ]
    return net_changes.select("customer_id", "net_op", *value_cols)


def cdc_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of the columns whose values changed in each update."""
    return history.find_changed_columns(_read_change_events(spark, data_dir))


def cdc_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that are inconsistent with the row's previous event, which may indicate lost changes."""
    return history.find_sequence_anomalies(_read_change_events(spark, data_dir))


def source_replay_reconciliation(
    spark: SparkSession, data_dir: str, moment: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Reconcile the source snapshot taken at `moment` with the replayed change log and return mismatched keys."""
    dataset = Dataset(spark, data_dir)
    events = _read_change_events(spark, data_dir)
    return union_all(
        changes.reconcile(
            dataset.stored(table), changes.get_state_as_of(events, table, moment), table
        )
        for table in TABLES
    )


def item_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each new order item's price against the product price in effect at the time."""
    return history.audit_item_prices(_read_change_events(spark, data_dir))


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all periods in which a product was out of stock."""
    return stock.find_stockouts(_read_change_events(spark, data_dir))


def daily_inventory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day stock and inventory value per category."""
    return stock.compute_daily_inventory(_read_change_events(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that have ever shared an email address, directly or transitively."""
    return identity.resolve_identities(_read_change_events(spark, data_dir))
