"""Maintain tables from a change data capture (CDC) stream with duplicate and out-of-order events.

Duplicate or late events can arrive after any delay, so no watermark could safely expire state.
These queries append their state to tables instead, and each micro-batch reads only the buckets for
its own keys. The cost of a batch therefore scales with its size rather than with table history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.functions.dates import utc_midnight
from tidemill.functions.money import cents
from tidemill.operators.changes import flatten_changes
from tidemill.operators.merge import latest_per_key
from tidemill.operators.metrics import WINDOW_DURATION
from tidemill.runtime import union_all
from tidemill.schema import Table
from tidemill.sources.keyed_log import KeyedLog
from tidemill.sources.lake import Batch, Lake
from tidemill.streaming.flows import start_flow
from tidemill.streaming.metrics import METRIC_INPUT

CHANGE_LOG = "change_log"
NET_METRICS = "net_order_metrics"


def start_mirror(
    events_df: DataFrame, table: Table, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Replicate a table by appending each batch's latest change per key, which `read_mirror` merges on read.

    Deletes are retained as tombstones, so that an older, late-arriving change cannot restore a deleted row.
    Use `maintenance.drop_superseded` to compact the table.
    """
    changes_df = flatten_changes(events_df, table).drop("commit_time")
    mirror_table = lake.table(_mirror_name(table))
    mirror_table.create(changes_df.schema)

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        mirror_table.append(_get_latest_changes(batch_df, table), batch)

    return start_flow(changes_df, lake, _mirror_name(table), append_batch, every=every)


def read_mirror(lake: Lake, table: Table) -> DataFrame:
    """Return a mirror's current, non-deleted rows, each with its latest change sequence number as `last_seq`."""
    active_df = _get_latest_changes(lake.read(_mirror_name(table)), table).where(
        "NOT is_deleted"
    )
    return active_df.select(*table.columns, F.col("change_seq").alias("last_seq"))


def start_change_log(
    events_df: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Deduplicate change events and append each to `CHANGE_LOG` exactly once."""
    change_log = lake.table(CHANGE_LOG)
    change_log.create(events_df.schema)
    seen_sequences = KeyedLog(
        lake,
        f"{CHANGE_LOG}_positions",
        "change_seq",
        events_df.select("change_seq").schema,
    )

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        change_log.append(
            batch_df.distinct().join(
                seen_sequences.matching(batch_df), "change_seq", "anti"
            ),
            batch,
        )
        seen_sequences.append(batch_df.select("change_seq").distinct())

    return start_flow(events_df, lake, CHANGE_LOG, append_batch, every=every)


def start_net_metrics(
    events_df: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain `NET_METRICS`: `order_count` and `sales_cents` per daily `window`, from each order's latest state.

    Each batch retracts the previous contribution of the orders it changes and adds their new contribution.
    Summing in cents keeps the totals exact, however often an order is updated.
    """
    changes_df = flatten_changes(events_df, METRIC_INPUT).drop("commit_time")
    metrics_table = lake.table(NET_METRICS)
    metrics_table.create(_compute_metric_deltas(changes_df, 1).schema)
    order_state = KeyedLog(
        lake, f"{NET_METRICS}_orders", METRIC_INPUT.key, changes_df.schema
    )

    def update_metrics(batch_df: DataFrame, batch: Batch) -> None:
        if not (base_version := metrics_table.version()).has(batch):
            before_df = _get_latest_changes(
                order_state.matching(batch_df), METRIC_INPUT
            )
            after_df = _get_latest_changes(
                before_df.unionByName(batch_df), METRIC_INPUT
            )
            totals_df = (
                union_all(
                    [
                        metrics_table.scan(base_version),
                        _compute_metric_deltas(before_df, -1),
                        _compute_metric_deltas(after_df, 1),
                    ]
                )
                .groupBy("window")
                .agg(
                    F.sum("order_count").alias("order_count"),
                    F.sum("sales_cents").alias("sales_cents"),
                )
            )
            metrics_table.commit(
                metrics_table.stage(totals_df.where("order_count > 0")),
                batch,
                drop=base_version.parts,
                based_on=base_version,
            )
        # Write the order state last, so a replay after a crash between the writes still sees the previous state.
        order_state.append(_get_latest_changes(batch_df, METRIC_INPUT))

    return start_flow(changes_df, lake, NET_METRICS, update_metrics, every=every)


def _mirror_name(table: Table) -> str:
    return f"current_{table.name}"


def _get_latest_changes(changes_df: DataFrame, table: Table) -> DataFrame:
    return latest_per_key(changes_df, [table.key], ["change_seq"])


def _compute_metric_deltas(orders_df: DataFrame, sign: int) -> DataFrame:
    active_df = orders_df.where("NOT is_deleted")
    return active_df.groupBy(
        F.window(utc_midnight(F.col("order_date")), WINDOW_DURATION)
    ).agg(
        (sign * F.count("*")).alias("order_count"),
        (sign * F.sum(F.zeroifnull(cents(F.col("total_amount"))))).alias("sales_cents"),
    )
