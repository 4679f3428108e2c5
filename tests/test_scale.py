"""Test physical plan properties that affect execution on a cluster but not query results."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tidemill.operators import joins
from tidemill.operators.maintenance import compute_checksum
from tidemill.plans import analytics, changes, messages
from tidemill.runtime import CHECKPOINT_DIR, scratch_path
from tidemill.session import overriding


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(job):
        job(spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_nested_column_pruning(plan_of):
    plan = plan_of(changes.products_as_of)
    pushed_filters, read_schema = (
        re.search(f"{label}: .*", plan)[0] for label in ("PushedFilters", "ReadSchema")
    )
    assert (
        "EqualTo(source_table,products)" in pushed_filters
        and "LessThan(commit_time" in pushed_filters
    )
    assert (
        "stock" in read_schema
        and "email" not in read_schema
        and "row_before" not in read_schema
    )


def test_filter_on_decoded_fields_does_not_parse_values_twice(plan_of):
    plan = plan_of(messages.current_daily_order_metrics)
    assert len(re.findall(r"cast\(msg_value#\d+ as string\)", plan)) == 1
    assert "customer_id" not in plan and "Python" not in plan


def test_decode_udf_runs_once_per_avro_column(plan_of):
    assert len(re.findall(r"decode\(msg_", plan_of(messages.consume_avro_topics))) == 2


def test_partial_aggregation_and_group_limit_run_before_shuffle(plan_of):
    assert "partial_max_by" in plan_of(messages.cdc_current_state)
    assert re.search(
        r"row_number\(\), 5, Partial", plan_of(analytics.top_products_per_category)
    )


def test_rollup_uses_three_shuffles_and_no_distinct_aggregates(plan_of):
    plan = plan_of(analytics.category_sales_rollup)
    assert len(re.findall(r"\) Exchange", plan)) == 3 and "gid" not in plan


def test_chained_windows_over_sliced_keys_do_not_add_shuffles(plan_of, sliced):
    assert (
        len(re.findall(r"\) Exchange", plan_of(changes.customer_version_history))) <= 3
    )


def test_skewed_join_spreads_hot_key_across_tasks_without_aqe(spark):
    children_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 1, id) AS key", "id AS child"
    )
    parents_df = spark.range(290_000).toDF("key")
    with overriding(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        joined_df = joins.left_join_children(parents_df, children_df, "key", "child")
        partition_counts = (
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("child")).collect()
        )
    assert max(count for _, count in partition_counts) < 75_000
    assert compute_checksum(joined_df) == compute_checksum(
        parents_df.join(children_df, "key", "left")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join_with_hot_null_and_unmatched_keys(
    spark, sliced, how
):
    df = spark.range(900).selectExpr(
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN -1 WHEN 2 THEN id END AS key", "id"
    )
    lookup_df = spark.range(500).selectExpr("int(id) AS key", "-id AS value")
    assert compute_checksum(
        joins.look_up(df, lookup_df, ["key"], "id", how)
    ) == compute_checksum(df.join(lookup_df, "key", how))


def test_broadcast_hint_respects_row_threshold(spark):
    df = spark.range(1)
    assert joins.broadcast_if_small(df, joins.MAX_BROADCAST_ROWS + 1) is df
    assert joins.broadcast_if_small(df, joins.MAX_BROADCAST_ROWS) is not df


def make_mock_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_mock_session("yarn", {CHECKPOINT_DIR: "hdfs:///shared/"})
    first, second = (scratch_path(session, "step") for _ in range(2))
    assert first.startswith("hdfs:///shared/tidemill-step-") and first != second


def test_scratch_path_falls_back_to_temp_dir_only_in_local_mode():
    assert scratch_path(make_mock_session("local[2]", {}), "step").startswith("file:")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_path(make_mock_session("yarn", {}), "step")
