import re
from datetime import date
from pathlib import Path

import pytest

from tests.builders import event, message, make_order_message
from tests.compare import assert_rows
from tidemill.operators.backup import BadBackup, create_backup, restore_backup
from tidemill.schema import CUSTOMERS, ORDERS
from tidemill.sources.lake import Lake
from tidemill.streaming import changes, ingest
from tidemill.streaming.flows import FormatSink, LakeSink, await_flows


def run_order_flows(inbox, lake):
    await_flows(*ingest.start_all(inbox.json_topics(), LakeSink(lake), tables=[ORDERS]))


@pytest.fixture
def targets(spark):
    return Lake(spark), Lake(spark)


@pytest.fixture
def small_backup(spark, lake, tmp_path):
    lake.table("t").append(spark.range(100))
    return create_backup({}, lake, str(tmp_path / "backups"), "label")


def test_restored_partitioned_table_supports_merge(inbox, lake, tmp_path, targets):
    def run_mirror(target_lake, *events):
        inbox.deliver("change_events", events)
        await_flows(
            changes.start_mirror(inbox.stream("change_events"), CUSTOMERS, target_lake)
        )

    run_mirror(
        lake,
        event(1, CUSTOMERS, 1, "c", name="Ann"),
        event(2, CUSTOMERS, 2**21, "c", name="Bo"),
    )
    restore_backup(create_backup({}, lake, str(tmp_path / "backups")).path, *targets)
    run_mirror(targets[1], event(3, CUSTOMERS, 1, "u", name="Anne"))
    assert_rows(
        changes.read_mirror(targets[1], CUSTOMERS).select("name"), [("Anne",), ("Bo",)]
    )


def test_restore_rejects_missing_or_incomplete_backup_before_writing(
    small_backup, targets
):
    with pytest.raises(BadBackup, match="missing"):
        restore_backup(f"{small_backup.path}-other", *targets)
    Path(small_backup.path, "manifest.json").unlink()
    with pytest.raises(BadBackup, match="unfinished"):
        restore_backup(small_backup.path, *targets)
    assert not any(target.files.exists(target.root) for target in targets)


def test_restore_creates_no_tables_on_row_count_mismatch(small_backup, targets):
    next(Path(small_backup.path, "lake", "t").glob("*.parquet")).unlink()
    with pytest.raises(BadBackup, match="the manifest says 100"):
        restore_backup(small_backup.path, *targets)
    assert targets[1].table_names() == []


def test_concurrent_write_leaves_backup_incomplete(
    spark, lake, tmp_path, monkeypatch, targets
):
    lake.table("t").append(spark.range(1))
    lake.files.make_folder(lake.checkpoints)
    monkeypatch.setattr(
        lake.files,
        "copy_folder",
        lambda source, target: lake.table("t").append(spark.range(1)),
    )
    with pytest.raises(BadBackup, match="t changed"):
        create_backup({}, lake, str(tmp_path), "label")
    with pytest.raises(BadBackup, match="unfinished"):
        restore_backup(str(tmp_path / "label"), *targets)


def test_backup_rejects_duplicate_label(small_backup, lake, tmp_path):
    with pytest.raises(FileExistsError):
        create_backup({}, lake, str(tmp_path / "backups"), small_backup.label)


def test_restore_rejects_target_with_existing_checkpoints(small_backup, targets):
    targets[1].files.make_folder(targets[1].checkpoints)
    with pytest.raises(FileExistsError):
        restore_backup(small_backup.path, *targets)


def test_plain_parquet_tables_are_restored_without_uncommitted_files(
    spark, inbox, lake, tmp_path, targets
):
    inbox.deliver("topic_messages", [make_order_message(1, "2024-01-01", 2)])
    await_flows(ingest.start_ingest(inbox.json_topics(), ORDERS, FormatSink(lake.root)))
    lake.read("orders").write.parquet(f"{lake.root}/orders", "append")
    spark.range(4).selectExpr("id", "id % 2 AS half").write.parquet(
        f"{lake.root}/more/halves", partitionBy="half"
    )
    restore_backup(create_backup({}, lake, str(tmp_path / "backups")).path, *targets)

    restored_lake = targets[1]
    assert restored_lake.plain_table_names() == ["more/halves", "orders"]
    assert_rows(
        spark.read.parquet(f"{restored_lake.root}/orders").select("order_id"), [(1,)]
    )
    assert_rows(
        spark.read.parquet(f"{restored_lake.root}/more/halves/half=1"), [(1,), (3,)]
    )
    with pytest.raises(FileExistsError):
        ingest.start_ingest(inbox.json_topics(), ORDERS, FormatSink(restored_lake.root))
