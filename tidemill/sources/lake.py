"""Parquet tables with atomic commits.

Plain Parquet cannot overwrite rows without exposing a partial write to readers. So every write
goes to a new directory under `<table>/data`, and a manifest under `<table>/versions` then lists the
directories that make up the table. The manifest also records each writer's last batch, which makes
batch replays idempotent. Paths are relative, so a lake still works after being moved or copied.

A table supports any number of readers. Rewrites use optimistic concurrency control: they fail if
another writer has committed since the table was read.
"""

from __future__ import annotations

import json
import time
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.runtime import run_concurrently, scratch_path, create_small_df
from tidemill.sources.files import HadoopFileSystem

# How long to retain replaced files, so that reads that started before the replacement can finish.
RETENTION_SECONDS = 6 * 3600
_PART = "lake_part"
_NULL_PART = "none"
_ROUTED, _CHECKPOINTS = "routed", "checkpoints"


class TableNotFound(LookupError):
    """Raised when no version has been committed at a table's path."""


class TableChanged(RuntimeError):
    """Raised when a rewrite cannot be committed because the table changed after it was read."""


@dataclass(frozen=True)
class Batch:
    """A writer ID and its monotonically increasing batch number, used to make writes idempotent."""

    writer: str
    number: int


@dataclass(frozen=True)
class TableContents:
    """Metadata for written data. `parts` maps part names to directories; `layout` is the partition expression."""

    schema: dict | None = None
    parts: dict[str, str] = field(default_factory=dict)
    layout: str | None = None

    def loose_parts(self, partition: Column) -> set[str]:
        """Return the parts that are not partitioned by `partition` and so may contain any of its values."""
        if self.layout != str(partition):
            return set(self.parts)
        return {name for name, directory in self.parts.items() if name == directory}

    def parts_for(self, rows: DataFrame, partition: Column) -> set[str]:
        """Return the parts that must be rewritten to merge in `rows`.

        Any part not partitioned by `partition` forces a full rewrite, as its rows may belong to any partition.
        """
        if not self.parts or self.loose_parts(partition):
            return set(self.parts)
        return self.parts_holding(rows, partition)

    def parts_holding(self, rows: DataFrame, partition: Column) -> set[str]:
        """Return the parts matching the partition values in `rows`, plus any not partitioned by `partition`."""
        part_names_df = rows.select(_part_name(partition).alias(_PART)).where(
            F.col(_PART).isin(*self.parts)
        )
        return {
            name for (name,) in part_names_df.distinct().collect()
        } | self.loose_parts(partition)


@dataclass(frozen=True)
class TableVersion(TableContents):
    """A committed snapshot of a table. Version 0 means the table does not exist."""

    number: int = 0
    batches: dict[str, int] = field(default_factory=dict)

    @property
    def file(self) -> str:
        return f"versions/{self.number:012d}.json"

    def has(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number <= self.batches.get(batch.writer, -1)


class LakeTable:
    """A versioned table made of named parts: one per append, or one per partition value."""

    def __init__(
        self, spark: SparkSession, path: str, fs: HadoopFileSystem | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = fs or HadoopFileSystem(spark)
        self._written: set[str] = set()
        self._replaced_at: dict[str, float] = {}
        self._committed: TableVersion | None = None

    def version(self) -> TableVersion:
        """Return the latest version, skipping the manifest listing if this instance made the last commit."""
        if self._committed and not self._files.exists(
            self._locate(TableVersion(number=self._committed.number + 1).file)
        ):
            return self._committed
        manifest_path = self._files.last_match(f"{self.path}/versions/*.json")
        return (
            TableVersion(**json.loads(self._files.read_text(manifest_path)))
            if manifest_path
            else TableVersion()
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def sibling(self, suffix: str) -> LakeTable:
        """Return the table at `<path>_<suffix>`."""
        return LakeTable(self.spark, f"{self.path}_{suffix}", self._files)

    def read(
        self, partition: Column | None = None, value: int | date | None = None
    ) -> DataFrame:
        """Read the committed rows, optionally filtered to `partition` = `value` with partition pruning."""
        version = self.version()
        if not version.number:
            raise TableNotFound(f"No table has been committed at {self.path}.")
        if partition is None:
            return self.scan(version)
        parts = {
            _NULL_PART if value is None else str(value),
            *version.loose_parts(partition),
        }
        return self.scan(version, parts).where(partition.eqNullSafe(value))

    def scan(
        self, contents: TableContents, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read a specific version or a staged write, optionally limited to `parts`."""
        schema = StructType.fromJson(contents.schema)
        directories = [
            directory
            for name, directory in contents.parts.items()
            if parts is None or name in parts
        ]
        if not directories:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self._locate, directories))

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.commit(self._staged(schema, {}))

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append `rows`, unless `batch` has already been committed."""
        if not self.version().has(batch):
            self.commit(self.stage(rows), batch)

    def replace(
        self,
        rows: DataFrame,
        partition: Column | None = None,
        based_on: TableVersion | None = None,
    ) -> None:
        """Overwrite the table with `rows`. If they derive from this table, pass the version read as `based_on`."""
        base_version = based_on or self.version()
        staged = (
            self.stage(rows)
            if partition is None
            else self.stage_partitions(rows, partition)
        )
        self.commit(staged, drop=base_version.parts, based_on=base_version)

    def stage(self, rows: DataFrame) -> TableContents:
        """Write `rows` as a single part without committing it."""
        directory = f"data/{uuid4().hex}"
        rows.write.parquet(f"{self.path}/{directory}")
        return self._staged(rows.schema, {directory: directory})

    def stage_partitions(
        self, rows: DataFrame, partition: Column, sort_by: Sequence[str] = ()
    ) -> TableContents:
        """Stage one part per value of `partition`, a number or date. Large parts are split into several files."""
        directory = f"data/{uuid4().hex}"
        rebalanced_df = rows.withColumn(_PART, _part_name(partition)).hint(
            "rebalance", _PART
        )
        rebalanced_df.sortWithinPartitions(_PART, *sort_by).write.parquet(
            f"{self.path}/{directory}", partitionBy=_PART
        )
        partition_dirs = _partition_folders(self._files, f"{self.path}/{directory}")
        parts = {
            name: f"{directory}/{partition_dir}"
            for name, partition_dir in partition_dirs.items()
        }
        return self._staged(rows.schema, parts, str(partition))

    def stage_folder(self, directory: str | None, schema: StructType) -> TableContents:
        """Stage a newly written directory in place, given its path relative to the table. None stages no rows."""
        return self._staged(schema, {directory: directory} if directory else {})

    def commit(
        self,
        staged: TableContents,
        *batches: Batch | None,
        drop: Collection[str] = (),
        based_on: TableVersion | None = None,
    ) -> None:
        """Atomically commit the staged parts, replacing parts with the same names and removing those in `drop`."""
        old_version = self.version()
        if (
            based_on and based_on.number != old_version.number
        ) or not old_version.parts.keys() >= set(drop):
            raise TableChanged(f"Another writer has changed {self.path} meanwhile.")
        retained_parts = {
            name: directory
            for name, directory in old_version.parts.items()
            if name not in drop
        }
        if retained_parts and staged.schema != old_version.schema:
            raise ValueError(
                f"The new rows do not have the columns of the table at {self.path}."
            )
        new_version = TableVersion(
            schema=staged.schema,
            parts=retained_parts | staged.parts,
            layout=staged.layout or old_version.layout,
            number=old_version.number + 1,
            batches=old_version.batches
            | {batch.writer: batch.number for batch in batches if batch},
        )
        self._files.publish_text(
            f"{self.path}/{new_version.file}", json.dumps(asdict(new_version))
        )
        # Never delete the first manifest after another writer's commit: that writer needs it to detect a stale cache.
        if old_version is self._committed:
            self._written.add(new_version.file)
        self._committed = new_version

        replaced_paths = {*old_version.parts.values(), old_version.file} - set(
            new_version.parts.values()
        )
        self._replaced_at.update(
            dict.fromkeys(replaced_paths & self._written, time.monotonic())
        )
        self.remove_replaced(RETENTION_SECONDS)

    def remove_replaced(self, min_age_seconds: float = 0) -> None:
        """Delete replaced files that this instance wrote. Files from other runs are never deleted."""
        now = time.monotonic()
        for path in [
            path
            for path, replaced_at in self._replaced_at.items()
            if now - replaced_at >= min_age_seconds
        ]:
            self._files.remove(self._locate(path))
            self._written.discard(path)
            del self._replaced_at[path]

    def unused_folders(self) -> list[str]:
        """List the data directories not referenced by the latest version, for a retention policy to delete."""
        directories = []
        for write_id in self._files.names(f"{self.path}/data"):
            entries = self._files.names(f"{self.path}/data/{write_id}")
            directories += [
                f"data/{write_id}/{entry}"
                for entry in entries
                if entry.startswith(_PART)
            ]
            if any(entry.startswith(("part-", "_temporary")) for entry in entries):
                directories.append(f"data/{write_id}")
        partition_dir = f"{_PART}={self.path.rpartition('/')[2]}"
        routed_dirs = (
            f"../{_ROUTED}/{write_id}/{partition_dir}"
            for write_id in self._files.names(self._locate(f"../{_ROUTED}"))
        )
        directories += [
            directory
            for directory in routed_dirs
            if self._files.exists(self._locate(directory))
        ]
        referenced_dirs = set(self.version().parts.values())
        return [
            self._locate(directory)
            for directory in directories
            if directory not in referenced_dirs
        ]

    def _locate(self, rel_path: str) -> str:
        return (
            f"{self.path.rpartition('/')[0]}/{rel_path[3:]}"
            if rel_path.startswith("../")
            else f"{self.path}/{rel_path}"
        )

    def _staged(
        self, schema: StructType, parts: dict[str, str], layout: str | None = None
    ) -> TableContents:
        self._written.update(parts.values())
        return TableContents(
            StructType.fromDDL(schema.toNullable().toDDL()).jsonValue(), parts, layout
        )


class Lake:
    """A directory of tables and the checkpoints of the streaming queries that write to them.

    Multi-table writes stage all their files first, then commit each table in the given order.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open the lake at `root`, or a new lake in the shared scratch directory if `root` is None."""
        self.spark = spark
        self.root = (
            scratch_path(spark, "lake") if root is None else str(root).rstrip("/")
        )
        self.files = HadoopFileSystem(spark)
        self._tables: dict[str, LakeTable] = {}

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/{_CHECKPOINTS}"

    def table(self, name: str) -> LakeTable:
        return self._tables.setdefault(
            name, LakeTable(self.spark, f"{self.root}/{name}", self.files)
        )

    def read(self, name: str) -> DataFrame:
        """Read the committed rows of a versioned table, falling back to a plain Parquet table at that path."""
        if not self.table(name).exists() and self._is_plain_table(name):
            return self.spark.read.parquet(f"{self.root}/{name}")
        return self.table(name).read()

    def table_names(self) -> list[str]:
        return [
            name for name in self.files.names(self.root) if self.table(name).exists()
        ]

    def plain_table_names(self, prefix: str = "") -> list[str]:
        """Recursively list the plain Parquet tables, as paths relative to the lake root."""
        table_paths = []
        for entry in self.files.names(f"{self.root}/{prefix}"):
            name = prefix + entry
            if (
                entry.startswith(("_", "."))
                or name in (_ROUTED, _CHECKPOINTS)
                or self.table(name).exists()
            ):
                continue
            if not self.files.is_file(f"{self.root}/{name}"):
                table_paths += (
                    [name]
                    if self._is_plain_table(name)
                    else self.plain_table_names(f"{name}/")
                )
        return table_paths

    def partition_columns(self, name: str) -> list[str]:
        """Infer a plain Parquet table's partition columns from its directory names."""
        partition_dir = next(
            (
                entry
                for entry in self.files.names(f"{self.root}/{name}")
                if "=" in entry
            ),
            None,
        )
        return (
            [
                unquote(partition_dir.partition("=")[0]),
                *self.partition_columns(f"{name}/{partition_dir}"),
            ]
            if partition_dir
            else []
        )

    def create(
        self, template_df: DataFrame, table_columns: Mapping[str, Sequence[str]]
    ) -> None:
        """Create each missing table in `table_columns` as an empty table, with column types from `template_df`."""
        for name, columns in table_columns.items():
            self.table(name).create(_project(template_df.schema, columns))

    def append(
        self, table_dfs: Mapping[str, DataFrame], batch: Batch | None = None
    ) -> None:
        """Append to multiple tables, skipping those that have already committed `batch`."""
        pending_dfs = {
            name: df
            for name, df in table_dfs.items()
            if not self.table(name).version().has(batch)
        }
        for table, staged in self._stage(pending_dfs):
            table.commit(staged, batch)

    def replace(self, table_dfs: Mapping[str, DataFrame]) -> None:
        """Overwrite multiple tables."""
        base_versions = [self.table(name).version() for name in table_dfs]
        for (table, staged), base_version in zip(
            self._stage(table_dfs), base_versions, strict=True
        ):
            table.commit(staged, drop=base_version.parts, based_on=base_version)

    def append_routed(
        self,
        rows: DataFrame,
        destination: Column,
        table_columns: Mapping[str, Sequence[str]],
        batch: Batch | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Append each row to the table named by `destination`, in a single pass over `rows`.

        `table_columns` maps table names to their columns. Every table is created even if it
        receives no rows. Tables that have already committed `batch` are skipped.
        """
        pending_tables = [
            name for name in table_columns if not self.table(name).version().has(batch)
        ]
        if not pending_tables:
            return
        columns = {
            column: None for name in pending_tables for column in table_columns[name]
        }
        routed_df = rows.withColumn(_PART, destination)
        if len(pending_tables) < len(table_columns):
            routed_df = routed_df.where(F.col(_PART).isin(pending_tables))

        def null_if_unused(column: str) -> Column:
            tables_with_column = [
                name for name in pending_tables if column in table_columns[name]
            ]
            return F.when(F.col(_PART).isin(tables_with_column), F.col(column)).alias(
                column
            )

        directory = f"{_ROUTED}/{uuid4().hex}"
        sorted_df = routed_df.select(
            _PART, *map(null_if_unused, columns)
        ).sortWithinPartitions(_PART, *sort_by)
        sorted_df.write.parquet(f"{self.root}/{directory}", partitionBy=_PART)
        partition_dirs = _partition_folders(self.files, f"{self.root}/{directory}")
        dirs_by_table = {
            unquote(name): f"../{directory}/{partition_dir}"
            for name, partition_dir in partition_dirs.items()
        }
        if not dirs_by_table.keys() <= table_columns.keys():
            raise ValueError(
                f"Some rows have a destination other than {', '.join(table_columns)}."
            )
        for name in pending_tables:
            table = self.table(name)
            schema = _project(rows.schema, table_columns[name])
            table.commit(table.stage_folder(dirs_by_table.get(name), schema), batch)

    def _is_plain_table(self, name: str) -> bool:
        entries = self.files.names(f"{self.root}/{name}")
        return any(entry.endswith(".parquet") or "=" in entry for entry in entries)

    def _stage(
        self, table_dfs: Mapping[str, DataFrame]
    ) -> Iterable[tuple[LakeTable, TableContents]]:
        staged = run_concurrently(
            self.spark, lambda name: self.table(name).stage(table_dfs[name]), table_dfs
        )
        return zip(map(self.table, table_dfs), staged, strict=True)


def _project(schema: StructType, columns: Sequence[str]) -> StructType:
    return StructType([schema[name] for name in columns])


def _part_name(partition: Column) -> Column:
    return F.coalesce(partition.cast("string"), F.lit(_NULL_PART))


def _partition_folders(fs: HadoopFileSystem, directory: str) -> dict[str, str]:
    """Return the subdirectories of a partitioned write, keyed by partition value."""
    return {
        name.partition("=")[2]: name
        for name in fs.names(directory)
        if name.startswith(f"{_PART}=")
    }
