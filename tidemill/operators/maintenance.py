"""Lake table maintenance: small-file compaction and PII erasure for deleted customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidemill.functions.dates import month_start, utc_day
from tidemill.functions.logic import any_of
from tidemill.operators.joins import broadcast_if_small, look_up
from tidemill.operators.json_messages import decode_rows, is_tombstone, message_key
from tidemill.operators.merge import latest_per_key
from tidemill.operators.topic_state import MESSAGE_ORDER
from tidemill.runtime import run_concurrently, materialize
from tidemill.schema import CUSTOMERS
from tidemill.sources.lake import LakeTable
from tidemill.sources.topics import POSITION_COLUMNS

PII_COLUMNS = ("name", "email")


class ChecksumMismatchError(RuntimeError):
    """Raised when a rewrite unexpectedly changes a table's rows. The rewrite is not committed."""


def compute_checksum(df: DataFrame) -> Row:
    """Return the row count and a checksum that is sensitive to duplicates but independent of row order."""
    null_flags = [F.col(name).isNull() for name in df.columns]
    row_hash = F.xxhash64(*df.columns, *null_flags).cast("decimal(28, 0)")
    return df.agg(
        F.count("*").alias("row_count"), F.sum(row_hash).alias("checksum")
    ).first()


def compact(table: LakeTable, partition: Column, sort_by: Sequence[str] = ()) -> None:
    """Compact a table into a few files per partition, committing only if its rows are unchanged."""
    version = table.version()
    staged = table.stage_partitions(table.scan(version), partition, sort_by)
    old_checksum, new_checksum = run_concurrently(
        table.spark,
        lambda contents: compute_checksum(table.scan(contents)),
        [version, staged],
    )
    if old_checksum != new_checksum:
        raise ChecksumMismatchError(
            f"Compacting {table.path} turned {old_checksum} into {new_checksum}."
        )
    table.commit(staged, drop=version.parts, based_on=version)


def drop_superseded(table: LakeTable, key: str, order_by: str) -> None:
    """Deduplicate a changelog table to the latest row per key, which is the only row its readers use."""
    version = table.version()
    table.replace(latest_per_key(table.read(), [key], [order_by]), based_on=version)


def utc_month(column: str) -> Column:
    """Return the UTC month of a timestamp column, for partitioning a history table."""
    return month_start(utc_day(column))


def summarise_orders_by_month(orders: LakeTable) -> DataFrame:
    """Return the row count, distinct orders, total sales and file count per month of the stored order history."""
    orders_with_file = orders.read().withColumn("file", F.input_file_name())
    return orders_with_file.groupBy(utc_month("order_date").alias("order_month")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.sum("total_amount").alias("total_sales"),
        F.count_distinct("file").alias("file_count"),
    )


def build_customer_history(messages: DataFrame) -> DataFrame:
    """Return one row per customer message, with the metadata that `find_deleted_customers` needs."""
    metadata_columns = [
        *POSITION_COLUMNS,
        message_key(CUSTOMERS).alias("row_key"),
        is_tombstone().alias("is_tombstone"),
    ]
    return decode_rows(messages, CUSTOMERS, metadata_columns).select(
        *POSITION_COLUMNS,
        F.coalesce("row_key", CUSTOMERS.key).alias(CUSTOMERS.key),
        *CUSTOMERS.value_columns,
        "is_tombstone",
        F.lit(False).alias("is_erased"),
    )


def find_deleted_customers(history: DataFrame) -> DataFrame:
    """Return the keys of customers whose latest message in `build_customer_history` output is a tombstone."""
    keyed_history = history.where(F.col(CUSTOMERS.key).isNotNull()).select(
        CUSTOMERS.key, *MESSAGE_ORDER, "is_tombstone"
    )
    return (
        latest_per_key(keyed_history, [CUSTOMERS.key], MESSAGE_ORDER)
        .where("is_tombstone")
        .select(CUSTOMERS.key)
    )


def erase_pii(
    table: LakeTable, customers: DataFrame, extra_rows: DataFrame | None = None
) -> list[str]:
    """Null out the PII columns in all rows belonging to `customers`, and set `is_erased` if the table has it.

    Rows that match `extra_rows` on the key and PII columns are erased too. If anything is left to erase,
    the table is rewritten, and replaced files written by this run are deleted immediately. Files from other
    runs are never deleted here: their folders are returned, and erasure is complete only once they are deleted.
    """
    version, df = table.version(), table.read()
    keys_to_erase = (
        customers.select(CUSTOMERS.key).distinct().withColumn("is_listed", F.lit(True))
    )
    flagged = look_up(
        df.withColumn("task", F.spark_partition_id()),
        keys_to_erase,
        [CUSTOMERS.key],
        "task",
        "left",
    )
    should_erase = F.col("is_listed").isNotNull()
    if extra_rows is not None:
        # Write only a hash to scratch space, where raw PII would outlive the erasure.
        identity_hash = F.sha2(
            F.to_json(F.struct(CUSTOMERS.key, *PII_COLUMNS)), 256
        ).alias("identity")
        extra_hashes = materialize(
            extra_rows.select(identity_hash, F.lit(True).alias("is_other")).distinct(),
            "identities",
        )
        flagged = flagged.select("*", identity_hash).join(
            broadcast_if_small(extra_hashes, extra_hashes.count()), "identity", "left"
        )
        should_erase |= F.col("is_other").isNotNull()

    erased_columns = {name: F.when(~should_erase, F.col(name)) for name in PII_COLUMNS}
    if "is_erased" in df.columns:
        erased_columns["is_erased"] = F.col("is_erased") | should_erase
    if not flagged.where(
        any_of(~value.eqNullSafe(F.col(name)) for name, value in erased_columns.items())
    ).isEmpty():
        table.replace(
            flagged.withColumns(erased_columns).select(df.columns), based_on=version
        )
    table.remove_replaced()
    return table.unused_folders()


def find_rows_linked_by_message_key(
    messages: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return PII rows linked to `customers` only by message key, as a table without message keys stores them."""
    decoded = decode_rows(
        messages, CUSTOMERS, [message_key(CUSTOMERS).alias("row_key")]
    )
    key_mismatches = decoded.where(
        ~F.col("row_key").eqNullSafe(F.col(CUSTOMERS.key)) & _has_pii()
    )
    return key_mismatches.join(customers.toDF("row_key"), "row_key", "semi")


def find_unattributed_pii(history: DataFrame) -> DataFrame:
    """Return the `build_customer_history` rows that have PII but no customer key, and so are never erased."""
    return history.where(F.col(CUSTOMERS.key).isNull() & _has_pii())


def _has_pii() -> Column:
    return any_of(F.col(name).isNotNull() for name in PII_COLUMNS)
