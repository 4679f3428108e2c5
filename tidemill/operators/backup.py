"""Create and restore timestamped backups of the source tables and the lake.

A backup is a `<root>/<label>/` directory with one plain Parquet folder per table under `source/` and `lake/`,
the streaming checkpoints, and a manifest. The manifest is written last: a backup without one is incomplete.
Tables are copied by Spark tasks. Checkpoints hold only offsets and daily totals, and are copied as files.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemill.runtime import run_concurrently, create_small_df
from tidemill.sources.files import HadoopFileSystem
from tidemill.sources.lake import Batch, TableContents, Lake, TableNotFound

SOURCE, LAKE = "source", "lake"
LABEL_FORMAT = "%Y%m%d_%H%M%S"
_MANIFEST = "manifest.json"
_CHECKPOINTS = "checkpoints"


class BadBackup(RuntimeError):
    """Raised when a backup is missing, incomplete, or inconsistent with its manifest."""


@dataclass(frozen=True)
class ManifestEntry:
    """Metadata for one backed-up table. `batches` records the micro-batches already committed to it.

    Plain Parquet tables list their partition columns in `plain_layout` and are restored as plain Parquet.
    """

    area: str
    name: str
    row_count: int
    schema: dict
    batches: dict[str, int]
    plain_layout: list[str] | None = None


@dataclass(frozen=True)
class Backup:
    """A completed backup."""

    spark: SparkSession
    path: str
    label: str
    entries: list[ManifestEntry]
    has_checkpoints: bool

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Backup:
        fs = HadoopFileSystem(spark)
        if not fs.exists(f"{path}/{_MANIFEST}"):
            raise BadBackup(
                f"The backup at {path} is {'unfinished' if fs.exists(path) else 'missing'}."
            )
        manifest = json.loads(fs.read_text(f"{path}/{_MANIFEST}"))
        if manifest["has_checkpoints"] and not fs.exists(f"{path}/{_CHECKPOINTS}"):
            raise BadBackup(f"The backup at {path} has lost its checkpoints.")
        entries = [ManifestEntry(**entry) for entry in manifest["tables"]]
        return cls(spark, path, manifest["label"], entries, manifest["has_checkpoints"])

    def read(self, entry: ManifestEntry) -> DataFrame:
        schema = StructType.fromJson(entry.schema)
        return self.spark.read.schema(schema).parquet(
            f"{self.path}/{entry.area}/{entry.name}"
        )

    def manifest(self) -> DataFrame:
        rows = [
            (entry.area, entry.name, self.label, entry.row_count)
            for entry in self.entries
        ]
        return create_small_df(
            self.spark,
            rows,
            "area string, table_name string, snapshot_label string, row_count bigint",
        )


def create_backup(
    source_dfs: Mapping[str, DataFrame], lake: Lake, root: str, label: str | None = None
) -> Backup:
    """Back up the source tables, all lake tables and the checkpoints. The label defaults to the current UTC time.

    Parquet tables written by other programs are included, and only their committed rows are copied.
    Stop the lake's streams first, so that the tables and their checkpoints are consistent.
    If a versioned lake table changes during the copy, the backup fails and is left incomplete.
    """
    spark, fs = lake.spark, lake.files
    label = label or datetime.now(UTC).strftime(LABEL_FORMAT)
    path = f"{root.rstrip('/')}/{label}"
    if fs.exists(path):
        raise FileExistsError(path)
    versioned_names = lake.table_names()
    plain_names = lake.plain_table_names()
    if not versioned_names and not plain_names:
        raise TableNotFound(f"There are no tables to back up at {lake.root}.")

    versions = {name: lake.table(name).version() for name in versioned_names}
    table_specs = [(SOURCE, name, df, {}) for name, df in source_dfs.items()]
    table_specs += [
        (LAKE, name, lake.table(name).scan(version), version.batches)
        for name, version in versions.items()
    ]
    table_specs += [(LAKE, name, lake.read(name), {}) for name in plain_names]

    def copy_table(
        table_spec: tuple[str, str, DataFrame, dict[str, int]],
    ) -> ManifestEntry:
        area, name, df, batches = table_spec
        table_path = f"{path}/{area}/{name}"
        df.write.parquet(table_path)
        backup_df = spark.read.schema(df.schema).parquet(table_path)
        partition_columns = (
            lake.partition_columns(name)
            if area == LAKE and name in plain_names
            else None
        )
        return ManifestEntry(
            area,
            name,
            backup_df.count(),
            df.schema.jsonValue(),
            batches,
            partition_columns,
        )

    entries = run_concurrently(spark, copy_table, table_specs)
    has_checkpoints = fs.exists(lake.checkpoints)
    if has_checkpoints:
        fs.copy_folder(lake.checkpoints, f"{path}/{_CHECKPOINTS}")
    if changed_tables := [
        name
        for name, version in versions.items()
        if lake.table(name).version() != version
    ]:
        raise BadBackup(
            f"{', '.join(changed_tables)} changed during the backup; stop the lake's streams first."
        )
    manifest = {
        "label": label,
        "has_checkpoints": has_checkpoints,
        "tables": [asdict(entry) for entry in entries],
    }
    fs.publish_text(f"{path}/{_MANIFEST}", json.dumps(manifest, indent=2))
    return Backup(spark, path, label, entries, has_checkpoints)


def restore_backup(path: str, source: Lake, lake: Lake) -> Backup:
    """Restore a backup's source tables into `source`, and its lake tables and checkpoints into `lake`.

    No table is committed until all row counts are validated against the manifest. `lake` must not have
    existing checkpoints. Streams started on it afterwards resume from the point of the backup.
    Plain Parquet tables are restored to new folders that any reader can use; a file sink cannot resume them.
    """
    backup = Backup.open(lake.spark, path)
    plain_paths = [
        f"{lake.root}/{entry.name}"
        for entry in backup.entries
        if entry.plain_layout is not None
    ]
    if existing_paths := list(
        filter(lake.files.exists, [lake.checkpoints, *plain_paths])
    ):
        raise FileExistsError(existing_paths[0])
    lakes_by_area = {SOURCE: source, LAKE: lake}

    def validate_and_stage(entry: ManifestEntry) -> TableContents | None:
        if (actual_count := backup.read(entry).count()) != entry.row_count:
            raise BadBackup(
                f"{entry.area}/{entry.name} has {actual_count} rows, but the manifest says {entry.row_count}."
            )
        return (
            lakes_by_area[entry.area].table(entry.name).stage(backup.read(entry))
            if entry.plain_layout is None
            else None
        )

    for entry, staged in zip(
        backup.entries,
        run_concurrently(lake.spark, validate_and_stage, backup.entries),
        strict=True,
    ):
        table = lakes_by_area[entry.area].table(entry.name)
        if staged:
            table.commit(
                staged,
                *[Batch(*batch) for batch in entry.batches.items()],
                drop=table.version().parts,
            )
        else:
            backup.read(entry).write.parquet(table.path, partitionBy=entry.plain_layout)
    if backup.has_checkpoints:
        lake.files.copy_folder(f"{path}/{_CHECKPOINTS}", lake.checkpoints)
    return backup
