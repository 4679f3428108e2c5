"""Read a directory of Parquet input tables, each stored as a file or directory named `<name>.parquet`.

- `db_<table>`: a snapshot of each source table.
- `csv_lines`: incoming CSV files, one row per line.
- `signup_requests`, `cart_lines`, `stock_deltas`: pending requests that the shop has not applied yet.
- `change_events`: CDC event envelopes.
- `topic_messages`, `avro_messages`: archived topics in JSON and in framed Avro.
- `avro_schemas`: the schema registry.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemill.schema import TABLES, Table, column_types
from tidemill.sources.csv_files import LINE_SCHEMA
from tidemill.sources.registry import REGISTRY_SCHEMA
from tidemill.sources.topics import MESSAGE_SCHEMA, ArchivedTopics, parquet_stream

_ROW_IMAGE = "struct<{}>".format(
    ", ".join(
        f"{name}: {'int' if dtype == 'date' else dtype}"
        for name, dtype in column_types().items()
    )
)
CHANGE_SCHEMA = (
    "change_seq bigint, source_schema string, source_table string, row_key bigint, op string, "
    f"commit_time timestamp, ts_ms bigint, row_before {_ROW_IMAGE}, row_after {_ROW_IMAGE}"
)

SCHEMAS = {
    **{f"db_{table.name}": table.ddl for table in TABLES},
    "csv_lines": LINE_SCHEMA,
    "signup_requests": "request_id bigint, name string, email string, requested_at timestamp",
    "cart_lines": (
        "line_id bigint, cart_id bigint, customer_id bigint, product_id bigint, quantity int, "
        "requested_at timestamp"
    ),
    "stock_deltas": "delta_id bigint, product_id bigint, stock_delta int, requested_at timestamp",
    "change_events": CHANGE_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "avro_messages": MESSAGE_SCHEMA,
    "avro_schemas": REGISTRY_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the input tables. Explicit schemas avoid a schema inference job per table."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        return parquet_stream(self.spark, self.path(name), SCHEMAS[name])

    def stored(self, table: Table) -> DataFrame:
        return self.read(f"db_{table.name}")

    def stored_tables(self) -> dict[str, DataFrame]:
        return {table.name: self.stored(table) for table in TABLES}

    def json_topics(self) -> ArchivedTopics:
        return ArchivedTopics(self.spark, self.path("topic_messages"))

    def avro_topics(self) -> ArchivedTopics:
        return ArchivedTopics(self.spark, self.path("avro_messages"))

    def schemas(self) -> DataFrame:
        return self.read("avro_schemas")
