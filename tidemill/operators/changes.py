"""Route and unwrap change data capture (CDC) envelopes, and reconstruct table state from them.

An envelope has `change_seq` (its position in the source log), `source_schema`, `source_table`,
`row_key`, `op`, `commit_time`, `row_before` and `row_after`. `op` is c (create), r (snapshot read),
u (update), d (delete), or null for the tombstone that follows a delete. Delivery is at-least-once,
so envelopes can be duplicated and can arrive out of order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.dates import from_epoch_days
from tidemill.functions.logic import differing_fields
from tidemill.operators.merge import latest_per_key
from tidemill.operators.ordering import OrderedRows
from tidemill.runtime import materialize, union_all
from tidemill.schema import SOURCE_SCHEMA, TABLES, TOPIC_PREFIX, Table, column_types

WRITE_OPS = ("c", "r", "u")
CHANGE_OPS = (*WRITE_OPS, "d")


def is_delete() -> Column:
    return F.col("op") == "d"


def is_published() -> Column:
    """Match upserts and tombstones. Delete events are not published, since the tombstone already signals the delete."""
    return F.col("op").isNull() | F.col("op").isin(*WRITE_OPS)


def build_snapshot_events(
    source_dfs: Mapping[str, DataFrame], snapshot_time: datetime
) -> DataFrame:
    """Build a snapshot read event for each source row, numbered from 1 in key order with parent tables first."""

    def build_row_image(table: Table) -> Column:
        values = []
        for name, dtype in column_types().items():
            value = (F.col(name) if name in table.columns else F.lit(None)).cast(dtype)
            values.append(
                (F.unix_date(value) if dtype == "date" else value).alias(name)
            )
        return F.struct(*values)

    envelopes, seq_offset = [], 0
    for table in (table for table in TABLES if table.name in source_dfs):
        # Row numbering scans the input more than once, and a live source could change between scans.
        snapshot_df = materialize(
            source_dfs[table.name].select(table.columns), "snapshot"
        )
        numbered = OrderedRows.of(snapshot_df, [], table.key).with_sum_before(
            earlier_rows=F.lit(1)
        )
        envelope = {
            "change_seq": F.col("earlier_rows") + seq_offset + 1,
            "source_schema": F.lit(SOURCE_SCHEMA),
            "source_table": F.lit(table.name),
            "row_key": F.col(table.key),
            "op": F.lit("r"),
            "commit_time": F.lit(snapshot_time),
            "ts_ms": F.unix_millis(F.lit(snapshot_time)),
            "row_before": F.when(F.lit(False), build_row_image(table)),
            "row_after": build_row_image(table),
        }
        envelopes.append(numbered.rows.select(*envelope.values()).toDF(*envelope))
        seq_offset += snapshot_df.count()
    return union_all(envelopes)


def filter_by_tables(events: DataFrame, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Return the events for the given tables."""
    names = [table.name for table in tables]
    return events.where(
        (F.col("source_schema") == SOURCE_SCHEMA) & F.col("source_table").isin(names)
    )


def filter_row_changes(
    events: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Return the upsert and delete events for the given tables, without deduplicating them."""
    return filter_by_tables(events, tables).where(F.col("op").isin(*CHANGE_OPS))


def route_to_topics(events: DataFrame, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Filter events to the given tables and add a `topic` column."""
    topic = F.concat_ws(".", F.lit(TOPIC_PREFIX), "source_schema", "source_table")
    return filter_by_tables(events, tables).withColumn("topic", topic)


def after_image_columns(table: Table, columns: Sequence[str]) -> dict[str, Column]:
    """Extract columns from `row_after`, converting epoch days to dates."""
    values = {name: F.col("row_after")[name] for name in columns}
    return {
        name: from_epoch_days(value) if name in table.date_columns else value
        for name, value in values.items()
    }


def unwrap_envelopes(
    events: DataFrame, table: Table, drop_tombstones: bool = False
) -> DataFrame:
    """Flatten a table's envelopes to their after images. Delete events are dropped; tombstones have null values."""
    is_tombstone = F.col("op").isNull()
    filtered_events = filter_by_tables(events, [table]).where(
        F.col("op").isin(*WRITE_OPS) if drop_tombstones else is_published()
    )
    values = [
        F.when(~is_tombstone, value).alias(name)
        for name, value in after_image_columns(table, table.columns).items()
    ]
    return filtered_events.select(
        "change_seq", "row_key", is_tombstone.alias("is_tombstone"), *values
    )


def flatten_changes(events: DataFrame, table: Table) -> DataFrame:
    """Flatten change events to the table's columns, followed by `change_seq`, `commit_time` and `is_deleted`."""
    return filter_row_changes(events, [table]).select(
        F.col("row_key").alias(table.key),
        *[
            value.alias(name)
            for name, value in after_image_columns(table, table.value_columns).items()
        ],
        "change_seq",
        "commit_time",
        is_delete().alias("is_deleted"),
    )


def get_latest_changes(events: DataFrame, table: Table) -> DataFrame:
    """Return the latest `flatten_changes` row per key. Deletes are kept, since they must supersede older rows."""
    return latest_per_key(flatten_changes(events, table), [table.key], ["change_seq"])


def get_state_as_of(events: DataFrame, table: Table, as_of: datetime) -> DataFrame:
    """Return the table state just before `as_of`, with the time each row last changed as `changed_at`."""
    latest_changes = get_latest_changes(
        events.where(F.col("commit_time") < as_of), table
    )
    return latest_changes.where("NOT is_deleted").select(
        *table.columns, F.col("commit_time").alias("changed_at")
    )


def compute_net_changes(
    events: DataFrame, table: Table, start: datetime, end: datetime
) -> DataFrame:
    """Return the net changes from `start` to `end` (exclusive): key, `net_op`, and `old` and `new` structs."""
    row = F.when(~F.col("is_deleted"), F.struct(*table.value_columns))
    seq_before_start = F.when(F.col("commit_time") < start, F.col("change_seq"))
    old, new = F.col("old"), F.col("new")
    net_op = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        flatten_changes(events.where(F.col("commit_time") < end), table)
        .groupBy(table.key)
        .agg(
            F.max_by(row, seq_before_start).alias("old"),
            F.max_by(row, "change_seq").alias("new"),
        )
        .where(~old.eqNullSafe(new))
        .select(table.key, net_op.alias("net_op"), old, new)
    )


def reconcile(source_df: DataFrame, replayed_df: DataFrame, table: Table) -> DataFrame:
    """Compare a source table with its replayed history and return the mismatched keys and differing columns."""

    def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(
            F.col(table.key).alias("row_key"),
            F.struct(*table.value_columns).alias(struct_name),
        )

    source_row = F.col("in_source")
    replayed_row = F.col("in_replay")
    mismatch_type = F.when(replayed_row.isNull(), "only_in_source").when(
        source_row.isNull(), "only_in_replay"
    )
    return (
        pack_values(source_df, "in_source")
        .join(pack_values(replayed_df, "in_replay"), "row_key", "full")
        .where(~source_row.eqNullSafe(replayed_row))
        .select(
            F.lit(table.name).alias("table_name"),
            "row_key",
            mismatch_type.otherwise("different").alias("finding"),
            F.when(
                mismatch_type.isNull(),
                differing_fields(source_row, replayed_row, table.value_columns),
            ).alias("differing_columns"),
        )
    )
