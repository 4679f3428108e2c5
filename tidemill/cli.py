"""The command line: `python -m tidemill <command> --help`."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators import backup, inspection, loading, maintenance, metrics
from tidemill.operators.changes import build_snapshot_events
from tidemill.plans import analytics, changes, deliveries, messages, shop, streams
from tidemill.runtime import materialize
from tidemill.schema import (
    CUSTOMERS,
    LAKE_TABLES,
    ORDER_METRICS,
    ORDERS,
    TABLES_BY_NAME,
)
from tidemill.session import build_session
from tidemill.sources.dataset import CHANGE_SCHEMA
from tidemill.sources.jdbc import Database, LoadRefused
from tidemill.sources.lake import Lake, TableChanged, TableNotFound
from tidemill.sources.topics import (
    ArchivedTopics,
    KafkaTopicSource,
    Topics,
    parquet_stream,
)
from tidemill.streaming import avro_topics, ingest
from tidemill.streaming.flows import FormatSink, LakeSink, PreviewSink, await_flows
from tidemill.streaming.metrics import METRIC_FORMS

Options = argparse.Namespace
_EXPECTED_ERRORS = (
    backup.BadBackup,
    loading.LoadedRowsWithdrawn,
    LoadRefused,
    TableChanged,
    TableNotFound,
    FileExistsError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Runs one command. Returns 1 if it left something that needs attention, and 2 if it was refused."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in get_builtin_jobs().items():
            print(f"{name}: {job.__doc__}")
        return 0
    try:
        return int(bool(options.run(build_session(options.master), options)))
    except _EXPECTED_ERRORS as refusal:
        print(f"{type(refusal).__name__}: {refusal}", file=sys.stderr)
        return 2


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The jobs of `tidemill.plans` by name."""
    return {
        name: job
        for module in (streams, messages, changes, deliveries, shop, analytics)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _run(spark: SparkSession, options: Options) -> None:
    """Runs a ready-made job on a folder of input tables."""
    job = get_builtin_jobs()[options.job]
    if options.lake and "lake_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} writes no tables; use --output to keep its result."
        )
    result = job(
        spark, options.data_dir, **({"lake_dir": options.lake} if options.lake else {})
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        print(inspection.preview_text(options.job, result))


def _load(spark: SparkSession, options: Options) -> bool:
    """Validates a folder of CSV files and loads it, and with --jdbc-url inserts it into the database too."""
    lake = Lake(spark, options.lake)
    report = loading.load_folder(
        options.folder,
        lake,
        options.load_id,
        options.quarantine,
        _get_database(spark, options),
    )
    if options.quarantine:
        of_load = report.where(report["load_id"] == options.load_id)
        report = of_load.groupBy(
            "table_name", report["verdict"].alias("status")
        ).count()
    rows = sorted(report.collect())
    for row in rows:
        print(json.dumps(row.asDict()))
    return any(row.status != "loaded" for row in rows)


def _stream(spark: SparkSession, options: Options) -> None:
    """Lands the four change topics and keeps the daily metrics."""
    lake = Lake(spark, options.lake)
    every = options.every
    sinks = [
        (
            FormatSink(lake.root, options.format, every)
            if options.format
            else LakeSink(lake, every)
        )
    ]
    if options.preview:
        sinks.append(PreviewSink(Lake(spark), print, every))
    topics = _topics(spark, options)
    forms = {name: METRIC_FORMS[name] for name in options.metrics}
    if not options.registry:
        await_flows(*ingest.start_all(topics, *sinks, metrics=list(forms.values())))
        return
    if options.format or options.preview:
        raise SystemExit(
            "Avro topics are landed as lake tables; use `consume` to see their messages."
        )
    schemas = _make_schema_loader(spark, options)
    running = forms.pop("running", None)
    limited = [
        avro_topics.start_avro_metrics(topics, schemas, lake, form, every)
        for form in forms
    ]
    await_flows(
        avro_topics.start_avro_ingest(topics, schemas, lake, bool(running), every),
        *limited,
    )


def _replay(spark: SparkSession, options: Options) -> None:
    """Lands the Avro frames that were set aside before their schema was registered."""
    print(
        f"Landed {avro_topics.replay_bad_frames(_make_schema_loader(spark, options), Lake(spark, options.lake))} frames."
    )


def _snapshot(spark: SparkSession, options: Options) -> None:
    """Writes every source row as a change event to a new folder, which is how a change log begins."""
    build_snapshot_events(
        _read_source_tables(spark, options), datetime.now(UTC)
    ).write.parquet(options.changes)


def _capture(spark: SparkSession, options: Options) -> None:
    """Takes a folder of change events through topics to the lake tables and the daily metrics."""
    events = parquet_stream(spark, options.changes, CHANGE_SCHEMA)
    ingest.run_from_changes(
        events, options.topics, Lake(spark, options.lake), options.every
    )


def _consume(spark: SparkSession, options: Options) -> None:
    """Stores every message of the Avro topics decoded, from where its group stopped, and shows each batch's first."""
    topics = _topics(spark, options)
    lake = Lake(spark, options.lake)
    group = options.group
    await_flows(
        avro_topics.start_consumer(
            topics,
            _make_schema_loader(spark, options),
            group,
            lake,
            print,
            options.every,
        )
    )
    positions = avro_topics.get_consumer_group_offsets(
        avro_topics.read_consumed_messages(group, lake), topics.read(*messages.TOPICS)
    )
    for row in sorted(positions.collect()):
        print(json.dumps(row.asDict()))


def _profile(spark: SparkSession, options: Options) -> bool:
    """Shows each lake table's first rows, schema and row count."""
    lake = Lake(spark, options.lake)
    read = (
        partial(FormatSink(lake.root, options.format).read, spark)
        if options.format
        else lake.read
    )
    rows = inspection.profile_tables(
        spark, read, options.tables or LAKE_TABLES, print
    ).collect()
    for row in rows:
        print(json.dumps(row.asDict()))
    return any(row.status != "ok" for row in rows)


def _backup(spark: SparkSession, options: Options) -> None:
    """Backs up the source tables, the lake and its checkpoints. Stop the streams first."""
    print(
        backup.create_backup(
            _read_source_tables(spark, options),
            Lake(spark, options.lake),
            options.to,
            options.label,
        ).path
    )


def _restore(spark: SparkSession, options: Options) -> None:
    """Restores a backup, and with --jdbc-url inserts its source tables into the database too."""
    source = Lake(spark, options.source_lake)
    restored = backup.restore_backup(options.backup, source, Lake(spark, options.lake))
    if database := _get_database(spark, options):
        widths = database.load(
            {name: source.read(name) for name in source.table_names()}, options.widen
        )
        for column, width in widths.items():
            print(f"Widened {column} to {width} characters.")
    print(f"Restored {len(restored.entries)} tables from {restored.label}.")


def _compact(spark: SparkSession, options: Options) -> None:
    """Rewrites a history table into few files per month, or a mirror without superseded rows. Stop its stream first."""
    table = Lake(spark, options.lake).table(options.table)
    if options.latest:
        maintenance.drop_superseded(table, *options.latest)
    else:
        maintenance.compact(table, maintenance.utc_month(options.by), [options.by])


def _erase(spark: SparkSession, options: Options) -> bool:
    """Blanks deleted customers in the lake's histories, and lists old folders that must still be removed."""
    topics = _topics(spark, options)
    lake = Lake(spark, options.lake)
    await_flows(ingest.start_customer_history(topics, LakeSink(lake)))
    history = lake.table(ingest.CUSTOMER_HISTORY)
    streamed = lake.table(CUSTOMERS.name)
    deleted = materialize(
        maintenance.find_deleted_customers(history.read()), "deleted-customers"
    )
    left = maintenance.erase_pii(history, deleted)
    if streamed.exists():
        known_by_key = maintenance.find_rows_linked_by_message_key(
            topics.read(CUSTOMERS.topic), deleted
        )
        left += maintenance.erase_pii(streamed, deleted, known_by_key)
    for folder in left:
        print(folder)
    if count := maintenance.find_unattributed_pii(history.read()).count():
        print(
            f"{count} rows with personal values name no customer and were left as they are.",
            file=sys.stderr,
        )
    return bool(left or count)


def _backfill(spark: SparkSession, options: Options) -> None:
    """Recomputes a range of days of the stored metrics from the source's orders."""
    orders = _read_source_tables(spark, options)[ORDERS.name]
    metrics.backfill(
        Lake(spark, options.lake).table(ORDER_METRICS),
        orders,
        options.first_day,
        options.last_day,
    )


def _topics(spark: SparkSession, options: Options) -> Topics:
    settings = dict(option.split("=", 1) for option in options.option)
    if options.kafka:
        return KafkaTopicSource(spark, options.kafka, settings)
    return ArchivedTopics(spark, options.archive, settings)


def _make_schema_loader(
    spark: SparkSession, options: Options
) -> avro_topics.SchemaLoader:
    return lambda: spark.read.parquet(options.registry)


def _get_database(spark: SparkSession, options: Options) -> Database | None:
    if not options.jdbc_url:
        return None
    properties = (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )
    return Database(spark, options.jdbc_url, properties)


def _read_source_tables(spark: SparkSession, options: Options) -> dict[str, DataFrame]:
    if database := _get_database(spark, options):
        return database.scan_all()
    return (
        {name: Lake(spark, options.source_lake).read(name) for name in TABLES_BY_NAME}
        if options.source_lake
        else {}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidemill")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has chosen one"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="Lists the ready-made jobs.")

    def command(run: Callable, needs_lake: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        if needs_lake:
            added.add_argument("--lake", required=True, help="the lake's folder")
        return added

    run = command(_run, needs_lake=False)
    run.add_argument("job", choices=get_builtin_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--lake", help="where the job keeps its tables and checkpoints from run to run"
    )
    run.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )

    load = command(_load)
    load.add_argument("folder")
    load.add_argument("--load-id", type=int, required=True)
    load.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad records aside instead of refusing their table",
    )
    _add_database_args(load, load)

    stream = command(_stream)
    _add_topic_args(stream)
    _add_interval_args(stream)
    stream.add_argument(
        "--registry",
        help="the Parquet table of schemas, if the topics are Avro and not JSON",
    )
    stream.add_argument(
        "--metrics",
        nargs="+",
        choices=METRIC_FORMS,
        default=["running"],
        help="running totals of all orders; or each day's final figures, or its updates, under a lateness limit",
    )
    stream.add_argument(
        "--format",
        help="write with a format's own sink: delta, or parquet with --metrics final",
    )
    stream.add_argument("--preview", action="store_true", help="also show every batch")

    snapshot = command(_snapshot, needs_lake=False)
    snapshot.add_argument("changes")
    _add_source_args(snapshot, required=True)

    capture = command(_capture)
    capture.add_argument("changes")
    capture.add_argument(
        "--topics",
        required=True,
        help="the folder for the published topics, outside the lake",
    )
    _add_interval_args(capture)

    command(_replay).add_argument(
        "--registry", required=True, help="the Parquet table of schemas"
    )

    consume = command(_consume)
    consume.add_argument(
        "--group",
        default="default",
        help="the name under which output and position are kept",
    )
    _add_topic_args(consume)
    _add_interval_args(consume)
    consume.add_argument(
        "--registry", required=True, help="the Parquet table of schemas"
    )

    profile = command(_profile)
    profile.add_argument("tables", nargs="*")
    profile.add_argument(
        "--format", help="the Spark format that the tables were streamed with"
    )

    back_up = command(_backup)
    back_up.add_argument(
        "--to", required=True, help="the folder that holds the backups"
    )
    back_up.add_argument(
        "--label", help="the backup's name, by default the current time"
    )
    _add_source_args(back_up, required=False)

    restore = command(_restore)
    restore.add_argument("backup")
    restore.add_argument(
        "--source-lake", required=True, help="the folder for the source tables"
    )
    restore.add_argument(
        "--widen",
        action="store_true",
        help="widen the columns of new database tables to fit",
    )
    _add_database_args(restore, restore)

    compact = command(_compact)
    compact.add_argument("--table", default=ORDERS.name)
    compact.add_argument(
        "--by",
        default="order_date",
        help="the timestamp column whose month lays the table out",
    )
    compact.add_argument(
        "--latest",
        nargs=2,
        metavar=("KEY", "ORDER"),
        help="keep each key's latest row instead",
    )

    _add_topic_args(command(_erase))

    backfill = command(_backfill)
    backfill.add_argument("first_day", type=date.fromisoformat)
    backfill.add_argument("last_day", type=date.fromisoformat)
    _add_source_args(backfill, required=True)
    return parser


def _add_interval_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        help='keep running at this interval, such as "10 seconds", instead of stopping',
    )


def _add_topic_args(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--archive", help="a Parquet archive of messages")
    source.add_argument("--kafka", help="bootstrap servers")
    parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the source",
    )


def _add_source_args(parser: argparse.ArgumentParser, required: bool) -> None:
    source = parser.add_mutually_exclusive_group(required=required)
    source.add_argument("--source-lake", help="a lake that holds the source tables")
    _add_database_args(parser, source)


def _add_database_args(parser: argparse.ArgumentParser, url_group) -> None:
    url_group.add_argument("--jdbc-url", help="the source database")
    parser.add_argument(
        "--jdbc-properties",
        type=Path,
        help="a JSON file with the user, password and other properties",
    )
