"""Broadcast, partitioning and Arrow conversion helpers for Python workers."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemill.session import task_count

ROWS_PER_BATCH = 256


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object together with its code. Each worker reuses its copy, and any cached state, across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def repartition_by_slot(df: DataFrame, n_slots: int) -> DataFrame:
    """Assign `slot` values to partitions round-robin. Slots are few and large, so hash partitioning would cause skew."""
    return df.repartitionById(min(n_slots, task_count(df.sparkSession)), "slot")


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of Arrow batches as dicts, converting one small slice at a time to limit memory use."""
    for batch in batches:
        for offset in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch.slice(offset, ROWS_PER_BATCH).to_pylist()


def to_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(chunk, schema)
        for chunk in batched(rows, ROWS_PER_BATCH)
    )


@dataclass(frozen=True)
class _PickleByValue:
    """Wrapper that unpickles as `value`. A plain broadcast pickles the class by reference, so workers must import it."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
