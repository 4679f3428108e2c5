"""Rebuild current table state from JSON topic messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.joins import look_up
from tidemill.operators.json_messages import decode_rows, is_tombstone, message_key
from tidemill.operators.merge import latest_per_key
from tidemill.runtime import run_concurrently, materialize, union_all
from tidemill.schema import TABLES, Field, Table
from tidemill.sources.topics import Topics

# A key normally stays in one partition. If it spans several, the partition is only a tiebreaker.
MESSAGE_ORDER = ("msg_offset", "msg_partition")


def get_latest_messages(messages: DataFrame, table: Table) -> DataFrame:
    """Return the latest valid message per key, with the table's columns, offset, partition and `is_deleted`.

    A message is valid if its key can be parsed and its value is a tombstone or a row with a matching key.
    """
    metadata_cols = [
        message_key(table).alias("row_key"),
        is_tombstone().alias("is_deleted"),
        *MESSAGE_ORDER,
    ]
    row_key = F.col("row_key")
    valid_messages = (
        decode_rows(messages, table, metadata_cols)
        .where(
            F.when(F.col("is_deleted"), row_key.isNotNull()).otherwise(
                row_key == F.col(table.key)
            )
        )
        .select(
            row_key.alias(table.key), *table.value_columns, *MESSAGE_ORDER, "is_deleted"
        )
    )
    return latest_per_key(valid_messages, [table.key], MESSAGE_ORDER)


def get_current_state(messages: DataFrame, table: Table) -> DataFrame:
    """Return the table's live rows. Tombstones are dropped after deduplication so deleted rows do not reappear."""
    return (
        get_latest_messages(messages, table).where("NOT is_deleted").drop("is_deleted")
    )


def find_orphans(topics: Topics, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Find live rows whose foreign key has no live parent, and report whether the parent was deleted or never seen."""

    def materialize_key_state(table: Table) -> tuple[str, DataFrame]:
        state = get_latest_messages(
            topics.read(table.topic),
            table.only(*[key.name for key in table.foreign_keys]),
        )
        return table.name, materialize(
            state.drop(*MESSAGE_ORDER).withColumnRenamed(table.key, "row_key"), "state"
        )

    def find_unmatched_rows(table: Table, foreign_key: Field) -> DataFrame:
        children = states[table.name].where(
            ~F.col("is_deleted") & F.col(foreign_key.name).isNotNull()
        )
        parents = states[foreign_key.parent].select(
            F.col("row_key").alias(foreign_key.name), "is_deleted"
        )
        return (
            look_up(
                children.select("row_key", foreign_key.name),
                parents,
                [foreign_key.name],
                "row_key",
                "left",
            )
            .where("is_deleted IS NOT FALSE")
            .select(
                F.lit(table.name).alias("table_name"),
                "row_key",
                F.lit(foreign_key.name).alias("column_name"),
                F.col(foreign_key.name).alias("missing_key"),
                F.when(F.col("is_deleted"), "deleted")
                .otherwise("never_seen")
                .alias("parent_state"),
            )
        )

    states = dict(run_concurrently(topics.spark, materialize_key_state, tables))
    return union_all(
        find_unmatched_rows(table, key)
        for table in tables
        for key in table.foreign_keys
    )
