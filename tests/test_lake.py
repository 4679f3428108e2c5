import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tidemill.operators.merge import key_range, stage_merge
from tidemill.sources.lake import Batch, Lake, TableChanged, TableNotFound


def ids(df):
    return sorted(row.id for row in df.collect())


def test_staged_rows_are_invisible_until_committed(spark, lake):
    table = lake.table("t")
    staged = table.stage(spark.range(3))
    with pytest.raises(TableNotFound):
        table.read()
    table.commit(staged)
    assert ids(table.read()) == [0, 1, 2]


def test_failed_write_leaves_all_tables_unchanged(spark, lake):
    lake.append({"a": spark.range(2), "b": spark.range(2)})
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        lake.replace(
            {
                "a": spark.range(5),
                "b": spark.range(5).selectExpr("1 div (id - 4) AS id"),
            }
        )
    assert ids(lake.read("a")) == ids(lake.read("b")) == [0, 1]


def test_reader_keeps_snapshot_after_overwrite(spark, lake):
    table = lake.table("t")
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((F.col("id") + 10).alias("id")))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [10, 11])


def test_append_is_idempotent_per_writer_and_batch_after_overwrite(spark, lake):
    table = lake.table("t")
    table.append(spark.range(1), Batch("a", 0))
    table.replace(table.read())
    for batch in [Batch("a", 0), Batch("b", 0), Batch("a", 1), Batch("a", 1)]:
        table.append(spark.range(1), batch)
    assert ids(table.read()) == [0, 0, 0]


def test_copied_lake_reads_its_own_files(spark, lake, tmp_path):
    lake.table("t").append(spark.range(2))
    copied_lake = Lake(spark, shutil.copytree(lake.root, tmp_path / "a copy"))
    assert ids(copied_lake.read("t")) == [0, 1]
    assert all("copy" in file for file in copied_lake.read("t").inputFiles())


def test_cleanup_removes_only_files_from_current_run(spark, lake):
    Lake(spark, lake.root).table("t").append(spark.range(1))
    table = lake.table("t")
    (previous_run_dir,) = table.version().parts.values()
    table.replace(spark.range(2), partition=F.col("id"))
    table.replace(spark.range(3))
    assert len(table.unused_folders()) == 3
    table.remove_replaced()
    assert table.unused_folders() == [f"{table.path}/{previous_run_dir}"]
    assert ids(table.read()) == [0, 1, 2]


def test_publish_text_does_not_overwrite_existing_file(lake):
    lake.files.publish_text(f"{lake.root}/note", "first")
    with pytest.raises(FileExistsError):
        lake.files.publish_text(f"{lake.root}/note", "second")
    assert Path(lake.root, "note").read_text() == "first"


def test_append_routed_does_not_leak_data_into_other_tables_files(spark, lake):
    df = spark.range(4).selectExpr("id", "'private' AS note")
    destination = F.when(F.col("id") < 3, "plain").otherwise("noted")
    lake.append_routed(
        df, destination, {"plain": ["id"], "noted": ["note", "id"], "unused": ["id"]}
    )
    assert (ids(lake.read("plain")), ids(lake.read("unused"))) == ([0, 1, 2], [])
    assert_rows(lake.read("noted"), [("private", 3)])
    assert (
        spark.read.parquet(*lake.read("plain").inputFiles())
        .where("note IS NOT NULL")
        .isEmpty()
    )


def test_append_routed_rejects_null_destination(spark, lake):
    with pytest.raises(ValueError, match="destination"):
        lake.append_routed(spark.range(2), F.when(F.col("id") == 0, "t"), {"t": ["id"]})
    assert not lake.table("t").exists()


def test_merge_rewrites_only_affected_partitions(spark, lake):
    table = lake.table("t")
    partition_expr = key_range("id", keys_per_range=10)
    table.replace(spark.range(30), partition_expr)
    original_parts = table.version().parts
    stage_merge(
        table, spark.range(25, 35), partition_expr, lambda df: df.distinct()
    ).commit()
    assert ids(table.read()) == list(range(35))
    assert {
        name
        for name, folder in table.version().parts.items()
        if original_parts.get(name) != folder
    } == {"2", "3"}


def test_merge_includes_unpartitioned_appends(spark, lake):
    table = lake.table("t")
    partition_expr = key_range("id", keys_per_range=10)
    table.replace(spark.range(15), partition_expr)
    table.append(spark.range(15, 30))
    stage_merge(
        table, spark.range(25, 35), partition_expr, lambda df: df.distinct()
    ).commit()
    assert ids(table.read()) == list(range(35))
    assert ids(table.read(partition_expr, 1)) == list(range(10, 20))


def test_partition_read_includes_later_appends_and_prunes_other_partitions(spark, lake):
    table = lake.table("t")
    partition_expr = key_range("id", keys_per_range=10)
    table.replace(spark.range(15), partition_expr)
    table.append(spark.range(15, 30, numPartitions=1))
    assert ids(table.read(partition_expr, 1)) == list(range(10, 20))
    assert len(table.read(partition_expr, 1).inputFiles()) == 2


def test_schema_change_is_rejected_on_append_but_allowed_on_overwrite(spark, lake):
    table = lake.table("t")
    string_ids_df = spark.range(1).selectExpr("string(id)")
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="columns"):
        table.append(string_ids_df)
    table.replace(string_ids_df)
    assert ids(table.read()) == ["0"]


def test_stale_rewrite_raises_commit_conflict_and_preserves_rows(spark, lake):
    table = lake.table("t")
    other_writer = Lake(spark, lake.root).table("t")
    table.append(spark.range(10))
    version = table.version()
    staged = table.stage(table.read())
    other_writer.append(spark.range(10, 11))
    with pytest.raises(TableChanged):
        table.replace(table.scan(version), based_on=version)
    other_writer.replace(other_writer.read())
    with pytest.raises(TableChanged):
        table.commit(staged, drop=version.parts)
    assert ids(table.read()) == list(range(11))


def test_single_writer_does_not_relist_versions(spark, lake, monkeypatch):
    table = lake.table("t")
    table.append(spark.range(1))
    monkeypatch.setattr(lake.files, "last_match", pytest.fail)
    table.append(spark.range(1, 2), Batch("a", 0))
    assert ids(table.read()) == ids(Lake(spark, lake.root).read("t")) == [0, 1]


def test_writer_detects_concurrent_commits_after_version_cleanup(spark, lake):
    table = lake.table("t")
    other_writer = Lake(spark, lake.root).table("t")
    table.append(spark.range(1))
    for count in (2, 3, 4):
        other_writer.replace(spark.range(count))
    other_writer.remove_replaced()
    table.append(spark.range(4, 5))
    assert ids(table.read()) == ids(other_writer.read()) == list(range(5))


def test_routed_files_are_read_in_place_and_reported_unused_after_overwrite(
    spark, lake
):
    lake.append_routed(spark.range(2), F.lit("t"), {"t": ["id"]})
    (routed_dir,) = Path(lake.root).glob("routed/*/lake_part=t")
    assert all(routed_dir.name in file for file in lake.read("t").inputFiles())
    reopened_table = Lake(spark, lake.root).table("t")
    reopened_table.replace(spark.range(1))
    assert reopened_table.unused_folders() == [str(routed_dir)]
