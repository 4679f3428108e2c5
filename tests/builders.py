"""Test data builders. All names, addresses and malformed messages here and in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemill.runtime import create_small_df
from tidemill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Table
from tidemill.sources.dataset import SCHEMAS, Dataset

START = datetime(2024, 1, 1, tzinfo=UTC)

# Records for a CSV batch that loads without errors.
VALID_CSV_ROWS = {
    CUSTOMERS: ["1,Ann,ann@example.com,2024-1-5"],
    PRODUCTS: ["7,Lamp,Light,9.5,3"],
    ORDERS: ["20,1,2024-02-01,19"],
    ORDER_ITEMS: ["300,20,7,2,9.5"],
}


def to_epoch_days(day: date) -> int:
    return (day - date(1970, 1, 1)).days


def frame(spark: SparkSession, table: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return create_small_df(spark, rows, SCHEMAS[table])


def event(
    seq: int,
    table: Table,
    key: int,
    op: str | None,
    before: dict | None = None,
    at: datetime | None = None,
    **after,
) -> tuple:
    """Build a CDC event. The commit time `at` defaults to `seq` hours after `START`."""
    after_image = {table.key: key, **after} if op in ("c", "r", "u") else None
    return (
        seq,
        "public",
        table.name,
        key,
        op,
        at or START + timedelta(hours=seq),
        None,
        before,
        after_image,
    )


def message(
    table: Table,
    offset: int,
    key: int | bytes | None,
    value: dict | bytes | None,
    partition: int = 0,
    at=START,
) -> tuple:
    """Build a message for a table's topic. Integer keys and dict values are serialized as JSON."""
    key_bytes = (
        json.dumps({table.key: key}, separators=(",", ":")).encode()
        if isinstance(key, int)
        else key
    )
    value_bytes = json.dumps(value).encode() if isinstance(value, dict) else value
    return (key_bytes, value_bytes, partition, offset, at, table.topic)


def make_order_message(
    order_id: int, order_date: str, amount: float | None, at: datetime = START
) -> tuple:
    row = {
        "order_id": order_id,
        "customer_id": 1,
        "order_date": order_date,
        "total_amount": amount,
    }
    return message(ORDERS, order_id, order_id, row, at=at)


def csv_file(
    load_id: int, table: Table, *records: str, header: str | None = None
) -> list[tuple]:
    """Build one row per line of an input CSV file. The header defaults to the table's column names."""
    lines = [",".join(table.columns) if header is None else header, *records]
    return [
        (load_id, table.name, line_number, text)
        for line_number, text in enumerate(lines, 1)
    ]


def write_csv_folder(folder: Path, records_by_table: dict[Table, list[str]]) -> str:
    """Write one CSV file with a header row per table and return the folder path."""
    folder.mkdir()
    for table, records in records_by_table.items():
        (folder / f"{table.name}.csv").write_text(
            "\n".join([",".join(table.columns), *records])
        )
    return str(folder)


class Inbox(Dataset):
    """A dataset directory where each `deliver` call appends one Parquet file to a table."""

    def deliver(self, table: str, rows: Iterable[Sequence] = ()) -> Inbox:
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        table_dir = Path(self.path(table))
        table_dir.mkdir(parents=True, exist_ok=True)
        file_name = f"{len(list(table_dir.iterdir()))}.parquet"
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_dir / f".{file_name}"
        )
        (table_dir / f".{file_name}").rename(table_dir / file_name)
        return self
