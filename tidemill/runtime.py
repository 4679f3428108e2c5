"""Helpers for multi-step jobs: scratch paths, materialization, caching and concurrent actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, reduce
from pathlib import Path
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 12

Item = TypeVar("Item")
Result = TypeVar("Result")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory configured by `spark.checkpoint.dir`.

    The checkpoint directory is optional only in local mode, which falls back to a temporary directory.
    """
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
            )
        root = _temporary_root()
    return f"{root.rstrip('/')}/tidemill-{label}-{uuid4().hex}"


@cache
def _temporary_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tidemill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()


def materialize(
    rows: DataFrame, label: str = "step", partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, to truncate lineage and survive executor loss."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Partitions cached on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
