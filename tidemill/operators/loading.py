"""Load delivered CSV files into lake tables: all-or-nothing per stage, with a quarantine, or as upserts.

Loaded rows keep their `load_id` and `line_no`. These provide row-level lineage and let a rerun of
a load, whether unchanged or corrected, overwrite the rows it wrote previously.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.logic import any_of, first_match
from tidemill.operators.constraints import (
    UNIQUE_COLUMNS,
    find_missing_parent_keys,
    exceeds_max_length,
    find_primary_key_conflicts,
    has_missing_value,
    find_unique_conflicts,
)
from tidemill.operators.maintenance import compute_checksum
from tidemill.operators.merge import latest_per_key, upsert
from tidemill.operators.records import (
    FILE_KEY,
    RECORD_KEY,
    belongs_to_tables,
    row_key,
    parse_typed_records,
)
from tidemill.runtime import run_concurrently, materialize, create_small_df, union_all
from tidemill.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TABLES,
    TABLES_BY_NAME,
    Table,
)
from tidemill.sources.csv_files import LINE_SCHEMA, read_delivery
from tidemill.sources.jdbc import Database
from tidemill.sources.lake import Lake

QUARANTINE_TABLE = "quarantine"

# The tables of a stage load together or not at all. Order items are optional in a delivery.
STAGES = ((CUSTOMERS,), (PRODUCTS,), (ORDERS, ORDER_ITEMS))
REQUIRED_TABLES = (CUSTOMERS, PRODUCTS, ORDERS)

_LOADED_COLUMNS = {
    table.name: [*table.columns, "load_id", "line_no"] for table in TABLES
}
_QUARANTINE_COLUMNS = [*RECORD_KEY, "row_key", "verdict", "line_text"]


class LoadedRowsWithdrawn(RuntimeError):
    """Raised when a reload would drop previously loaded rows that other rows may now reference."""


def load_folder(
    folder: str,
    target: Lake,
    load_id: int,
    quarantine: bool = False,
    database: Database | None = None,
) -> DataFrame:
    """Load `<folder>/<table>.csv` into `target`, validating against its other loads, and return a report.

    If `database` is given, validate against its rows instead and also write the loaded rows to it.
    """
    # A blank line yields no record, but ensures the load appears in the report even if it has no files.
    placeholder = create_small_df(
        target.spark, [(load_id, CUSTOMERS.name, 0, "")], LINE_SCHEMA
    )
    lines = materialize(
        read_delivery(target.spark, folder, load_id).unionByName(placeholder), "lines"
    )
    target.create(parse_typed_records(placeholder), _LOADED_COLUMNS)

    def read_current_load(table: Table) -> DataFrame:
        return target.read(table.name).where(F.col("load_id") == load_id)

    if database:
        database.create_missing()
        stored = {
            t.name: database.scan(t).join(read_current_load(t), t.key, "left_anti")
            for t in TABLES
        }
    else:
        stored = {
            name: target.read(name).where(F.col("load_id") != load_id)
            for name in TABLES_BY_NAME
        }
    report = (load_with_quarantine if quarantine else load_validated)(
        lines, stored, target
    )
    if database:
        database.load({table.name: read_current_load(table) for table in TABLES})
    return report


def load_validated(
    lines: DataFrame, stored: Mapping[str, DataFrame], target: Lake
) -> DataFrame:
    """Load each delivery stage by stage, stopping at the first stage with an invalid record.

    Returns `record_count`, `status` and `loaded_rows` per load and table. The status is loaded,
    rejected, skipped, or empty_input if a required table has no records.
    """
    records = materialize(parse_typed_records(lines).drop("line_text"), "records")
    report = materialize(
        _validate_loads(lines.select("load_id"), records, stored), "load-report"
    )
    accepted = records.join(
        report.where(F.col("status") == "loaded"), list(FILE_KEY), "left_semi"
    )
    _overwrite_loads(accepted, F.col("table_name"), _LOADED_COLUMNS, report, target)
    return report


def load_with_quarantine(
    lines: DataFrame, stored: Mapping[str, DataFrame], target: Lake
) -> DataFrame:
    """Load all deliveries as one batch, routing invalid records and their dependants to `QUARANTINE_TABLE`.

    Returns `verdicts(target)`. The verdict is the first match among malformed, null_value,
    too_long, duplicate_key, duplicate_<unique column> and orphan, or loaded if none applies.
    """
    records = materialize(
        parse_typed_records(lines).withColumn("row_key", row_key()), "records"
    )
    validated = _flag_orphan_records(
        materialize(_flag_invalid_records(records, stored), "verdicts", "table_name"),
        stored,
    )
    destination = F.when(F.col("verdict").isNull(), F.col("table_name")).otherwise(
        QUARANTINE_TABLE
    )
    _overwrite_loads(
        validated,
        destination,
        {**_LOADED_COLUMNS, QUARANTINE_TABLE: _QUARANTINE_COLUMNS},
        lines,
        target,
    )
    return verdicts(target)


def verdicts(target: Lake) -> DataFrame:
    """Return the verdict for every loaded or quarantined record in `target`."""
    loaded_dfs = [
        target.read(table.name).withColumns(
            {
                "table_name": F.lit(table.name),
                "row_key": F.col(table.key),
                "verdict": F.lit("loaded"),
            }
        )
        for table in TABLES
    ]
    return union_all(
        df.select(*RECORD_KEY, "row_key", "verdict")
        for df in [*loaded_dfs, target.read(QUARANTINE_TABLE)]
    )


def load_updates(lines: DataFrame, table: Table, target: Lake) -> None:
    """Upsert delivered records into a stored table, keeping the latest per key by load and line number.

    Records with a missing or overlong value go to `<table>_unusable` and never supersede valid ones.
    """
    records = materialize(parse_typed_records(lines, [table]), "records")
    is_invalid = has_missing_value([table]) | exceeds_max_length([table])
    valid_records = records.where(~is_invalid).select(_LOADED_COLUMNS[table.name])
    latest_records = latest_per_key(valid_records, [table.key], ["load_id", "line_no"])
    target.replace(
        {
            f"{table.name}_unusable": records.where(is_invalid).select(
                *RECORD_KEY, "line_text"
            ),
            table.name: upsert(target.read(table.name), latest_records, table),
        }
    )


def _validate_loads(
    load_ids: DataFrame, records: DataFrame, stored: Mapping[str, DataFrame]
) -> DataFrame:
    violations = [
        find_primary_key_conflicts(records, stored),
        find_missing_parent_keys(records, stored),
        *[
            find_unique_conflicts(
                records, stored[table.name], table, column
            ).withColumn("table_name", F.lit(table.name))
            for table, column in UNIQUE_COLUMNS
        ],
    ]
    check_results = union_all(
        [
            records.select(
                *FILE_KEY,
                (has_missing_value() | exceeds_max_length()).alias("is_fault"),
                F.lit(True).alias("is_record"),
            ),
            *[df.select(*FILE_KEY, F.lit(True).alias("is_fault")) for df in violations],
            load_ids,
        ]
    )
    stage = first_match(
        (belongs_to_tables(*tables), stage_index)
        for stage_index, tables in enumerate(STAGES)
    )
    load_stats = check_results.groupBy("load_id").agg(
        F.min(F.when(F.col("is_fault"), stage)).alias("failed_stage"),
        *[
            F.count_if(F.col("is_record") & belongs_to_tables(table)).alias(table.name)
            for table in TABLES
        ],
    )

    def build_result(table: Table, stage_index: int) -> Column:
        status = (
            F.when(
                any_of(F.col(required.name) == 0 for required in REQUIRED_TABLES),
                "empty_input",
            )
            .when(F.col("failed_stage") == stage_index, "rejected")
            .when(F.col("failed_stage") < stage_index, "skipped")
            .otherwise("loaded")
        )
        return F.struct(
            F.lit(table.name).alias("table_name"),
            F.col(table.name).alias("record_count"),
            status.alias("status"),
        )

    table_results = F.array(
        *[
            build_result(table, stage_index)
            for stage_index, tables in enumerate(STAGES)
            for table in tables
        ]
    )
    loaded_rows = F.when(F.col("status") == "loaded", F.col("record_count")).otherwise(
        0
    )
    return load_stats.select("load_id", F.inline(table_results)).withColumn(
        "loaded_rows", loaded_rows
    )


def _flag_invalid_records(
    records: DataFrame, stored: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a `verdict` naming each record's first failed check, or null. Foreign keys are not checked here."""
    conflicts = {
        "duplicate_key": find_primary_key_conflicts(records, stored, scope=()).select(
            "row_key", "table_name"
        )
    }
    for table, column in UNIQUE_COLUMNS:
        duplicates = find_unique_conflicts(
            records, stored[table.name], table, column, scope=()
        )
        conflicts[f"duplicate_{column}"] = duplicates.select(
            column, F.lit(table.name).alias("table_name")
        )

    # Conflicts are usually few. Materializing gives Spark their size, so it can broadcast them and avoid a shuffle.
    flagged = records
    for verdict, duplicates in zip(
        conflicts,
        run_concurrently(records.sparkSession, materialize, conflicts.values()),
        strict=True,
    ):
        # Salt null join keys to avoid skew. Those records, such as all records of other tables, never match.
        is_null_key = F.col(duplicates.columns[0]).isNull().cast("long")
        flags = duplicates.withColumns({"spread": is_null_key, verdict: F.lit(True)})
        flagged = flagged.withColumn("spread", is_null_key * F.xxhash64(*RECORD_KEY))
        flagged = flagged.join(flags, [*duplicates.columns, "spread"], "left")
    cases = [
        (F.col("is_malformed"), "malformed"),
        (has_missing_value(), "null_value"),
        (exceeds_max_length(), "too_long"),
        *[(F.col(verdict), verdict) for verdict in conflicts],
    ]
    return flagged.select(*records.columns, first_match(cases).alias("verdict"))


def _flag_orphan_records(
    records: DataFrame, stored: Mapping[str, DataFrame]
) -> DataFrame:
    """Flag foreign key violations, checking parent tables first so that rejections cascade to descendants."""
    validated: dict[str, DataFrame] = {}
    for table in TABLES:
        df = records.where(belongs_to_tables(table)).select(
            *_QUARANTINE_COLUMNS, *table.columns
        )
        for fk in table.foreign_keys:
            parent_key = F.col(TABLES_BY_NAME[fk.parent].key).alias(fk.name)
            parents = union_all(
                parent_df.select(parent_key, F.lit(True).alias("has_parent"))
                for parent_df in (
                    stored[fk.parent],
                    validated[fk.parent].where("verdict IS NULL"),
                )
            )
            verdict = F.coalesce(
                "verdict", F.when(F.col("has_parent").isNull(), "orphan")
            )
            df = (
                df.join(parents, fk.name, "left")
                .withColumn("verdict", verdict)
                .drop("has_parent")
            )
        # Materialize a table that is both child and parent, or its children would recompute its validation.
        is_parent = any(
            fk.parent == table.name for child in TABLES for fk in child.foreign_keys
        )
        validated[table.name] = (
            materialize(df, "verdicts") if is_parent and table.foreign_keys else df
        )
    return union_all(validated.values())


def _overwrite_loads(
    records: DataFrame,
    destination: Column,
    tables: Mapping[str, list[str]],
    loads: DataFrame,
    target: Lake,
) -> None:
    """Replace the rows of `loads` in `tables` with `records`, rewriting only tables where those rows changed."""
    load_ids = loads.select("load_id").distinct()
    if has_rows := any(target.table(name).version().parts for name in tables):
        target.create(records, tables)
        previous = {
            name: target.read(name)
            .join(load_ids, "load_id", "semi")
            .select(tables[name])
            for name in tables
        }
    if (
        not has_rows
        or union_all(df.select("load_id") for df in previous.values()).isEmpty()
    ):
        target.append_routed(records, destination, tables)
        return

    routed = materialize(
        records.withColumn("destination", destination), "repeated-load", "destination"
    )
    incoming = {
        name: routed.where(F.col("destination") == name).select(columns)
        for name, columns in tables.items()
    }
    changed_tables = [
        name
        for name in tables
        if compute_checksum(incoming[name]) != compute_checksum(previous[name])
    ]
    for name in (name for name in changed_tables if name in TABLES_BY_NAME):
        if (
            missing_count := previous[name]
            .join(incoming[name], ["load_id", TABLES_BY_NAME[name].key], "anti")
            .count()
        ):
            raise LoadedRowsWithdrawn(
                f"{missing_count} rows of {name} were loaded before, but are now missing or refused."
            )
    other_loads = {
        name: target.read(name).join(load_ids, "load_id", "anti")
        for name in changed_tables
    }
    target.replace(
        {name: incoming[name].unionByName(other_loads[name]) for name in changed_tables}
    )
