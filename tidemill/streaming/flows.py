"""Streaming sinks, and helpers for starting and awaiting streaming queries (flows).

`every` sets the trigger: a processing-time interval such as "10 seconds" to keep running, or None to
process the available data and stop. In both cases, a restarted query resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemill.functions import json_fields
from tidemill.operators.inspection import Show, preview, to_console
from tidemill.operators.metrics import with_corrections
from tidemill.sources.files import HadoopFileSystem
from tidemill.sources.lake import Batch, Lake

APPEND = "append"
UPDATE = "update"
COMPLETE = "complete"
_POLL_SECONDS = 0.02


class Sink(Protocol):
    """Interface for writing a stream to a named table."""

    def start(
        self, stream_df: DataFrame, name: str, output_mode: str = APPEND
    ) -> StreamingQuery:
        """Start writing `stream_df` in the given Spark output mode."""


def start_flow(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    batch_handler: Callable[[DataFrame, Batch], None],
    output_mode: str = APPEND,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `batch_handler`, checkpointed in the lake under `name`.

    A micro-batch replayed after a crash has the same `Batch`, which lets tables skip duplicate writes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_handler(batch_df, Batch(query_id, batch_id))

    return _start(
        stream_df.writeStream.foreachBatch(process_batch),
        f"{lake.checkpoints}/{name}",
        output_mode,
        every,
    )


def await_flows(*queries: StreamingQuery | ReplannedFlow) -> None:
    """Wait for all queries to terminate. On the first failure, stop the others and raise the error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


class ReplannedFlow[Settings]:
    """A streaming query that restarts with a new plan when its settings, such as registered schemas, change.

    `start` receives the settings and a check to call before each batch. If the plan is stale, the check fails
    the batch before anything is computed. `awaitTermination` then restarts the query, which retries that batch.
    """

    def __init__(
        self,
        read_settings: Callable[[], Settings],
        start: Callable[[Settings, Callable[[], None]], StreamingQuery],
    ) -> None:
        self._read_settings = read_settings
        self._start = start
        self._plan()

    def awaitTermination(self, timeout: float) -> bool:
        try:
            return self._flow.awaitTermination(timeout)
        except StreamingQueryException:
            if not self._is_outdated:
                raise
        self._flow.stop()
        self._plan()
        return False

    def stop(self) -> None:
        self._flow.stop()

    def _plan(self) -> None:
        self._settings, self._is_outdated = self._read_settings(), False
        self._flow = self._start(self._settings, self._check)

    def _check(self) -> None:
        self._is_outdated = self._read_settings() != self._settings
        if self._is_outdated:
            raise RuntimeError(
                "The flow's settings have changed, so it must be planned anew."
            )


@dataclass(frozen=True)
class LakeSink:
    """A sink that writes to lake tables with exactly-once semantics.

    Append mode appends each batch. Complete mode overwrites the table, preserving days corrected by a
    backfill. Update mode appends a changelog of updated rows, each tagged with its `batch_no`.
    The `before_batch` hook can raise to fail a batch before it is computed.
    """

    lake: Lake
    every: str | None = None
    before_batch: Callable[[], None] | None = None

    def start(
        self, stream_df: DataFrame, name: str, output_mode: str = APPEND
    ) -> StreamingQuery:
        def prepare_output(batch_df: DataFrame, batch_id: int) -> DataFrame:
            return (
                batch_df.select("*", _batch_no(batch_id))
                if output_mode == UPDATE
                else batch_df
            )

        def write_batch(batch_df: DataFrame, batch: Batch) -> None:
            if self.before_batch:
                self.before_batch()
            if output_mode == COMPLETE:
                base_version = table.version()
                table.replace(with_corrections(batch_df, table), based_on=base_version)
            elif table.version().has(batch):
                # The batch is already written, but it must still be evaluated for Spark to commit the state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.append(prepare_output(batch_df, batch.number), batch)

        table = self.lake.table(name)
        table.create(prepare_output(stream_df, 0).schema)
        return start_flow(
            stream_df, self.lake, name, write_batch, output_mode, self.every
        )


@dataclass(frozen=True)
class FormatSink:
    """A sink that writes to `<root>/<name>` using the native streaming sink of a format such as Parquet or Delta.

    Plain file formats only support append mode, so they can store final metrics but not running metrics.
    """

    root: str
    format: str = "parquet"
    every: str | None = None
    partition_by: Sequence[str] = ()

    def start(
        self, stream_df: DataFrame, name: str, output_mode: str = APPEND
    ) -> StreamingQuery:
        # A file sink's metadata log would list only its own files, hiding the existing ones from readers.
        if HadoopFileSystem(stream_df.sparkSession).exists(
            f"{self.root}/{name}/_SUCCESS"
        ):
            raise FileExistsError(
                f"{self.root}/{name} was written in batch or restored; stream to a new folder."
            )
        writer = stream_df.writeStream.format(self.format).option(
            "path", f"{self.root}/{name}"
        )
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        return _start(
            writer, f"{self.root}/checkpoints/{name}", output_mode, self.every
        )

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the committed rows of a table."""
        return spark.read.load(f"{self.root}/{name}", self.format)


@dataclass(frozen=True)
class PreviewSink:
    """A debug sink that logs each full batch as JSON to `preview_<name>` and displays its first rows."""

    lake: Lake
    show: Show = to_console
    every: str | None = None

    def start(
        self, stream_df: DataFrame, name: str, output_mode: str = APPEND
    ) -> StreamingQuery:
        def serialize_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
            metadata_columns = (
                F.lit(name).alias("table_name"),
                F.lit(output_mode).alias("output_mode"),
                _batch_no(batch_id),
            )
            return batch_df.select(
                *metadata_columns, json_fields.to_json_object("*").alias("row_json")
            )

        def write_batch(batch_df: DataFrame, batch: Batch) -> None:
            staged = table.stage(serialize_batch(batch_df, batch.number))
            table.commit(staged, batch)
            lines = [
                f"  {row.row_json}" for row in preview(table.scan(staged)).collect()
            ]
            self.show("\n".join([f"{name}, batch {batch.number}", *lines]))

        table = self.lake.table(f"preview_{name}")
        table.create(serialize_batch(stream_df, 0).schema)
        return start_flow(
            stream_df,
            self.lake,
            f"preview_{name}",
            write_batch,
            output_mode,
            self.every,
        )

    def read(self, name: str) -> DataFrame:
        """Read all rows logged for a table."""
        return self.lake.read(f"preview_{name}")


def _batch_no(batch_id: int) -> Column:
    return F.lit(batch_id).cast("bigint").alias("batch_no")


def _start(
    writer: DataStreamWriter, checkpoint_path: str, output_mode: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.queryName(checkpoint_path)
        .outputMode(output_mode)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_path)
    )
