"""Data skew tests: check per-task row counts to verify that a key with a third of the rows is split across tasks."""

import pytest
from pyspark.sql import functions as F

from tests.builders import START, frame
from tidemill.models import recommendations
from tidemill.operators import baskets, joins, loading, records, requests
from tidemill.runtime import materialize
from tidemill.schema import TABLES
from tidemill.session import SHUFFLE_PARTITIONS, overriding

NUM_ROWS = 30_000
SKEWED_KEY_EXPR = "if(id % 3 = 0, 1, id)"
MAX_PARTITION_SHARE = 0.15

# Make Spark treat a few megabytes of test data like cluster-scale tables that are too large to broadcast.
LARGE_TABLE_CONF = {
    SHUFFLE_PARTITIONS: 24,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.files.minPartitionNum": 8,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with overriding(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def results_of(monkeypatch):
    """Provide a helper that spies on a module's function and captures every DataFrame it returns."""

    def spy_on(module, name):
        results, original_func = [], getattr(module, name)

        def wrapper(*args):
            results.append(original_func(*args))
            return results[-1]

        monkeypatch.setattr(module, name, wrapper)
        return results

    return spy_on


def make_range_df(spark, *exprs):
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(*exprs)


def max_partition_share(df):
    """Return the fraction of rows in the largest partition. All columns are hashed so no join is optimized away."""
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash("*"))
    )
    counts = [count for _, count, _ in partition_stats_df.collect()]
    return max(counts) / sum(counts)


def make_order_lines_df(spark, order_id_expr, customer_id_expr):
    record_expr = f"concat_ws(',', {order_id_expr}, {customer_id_expr}, '2024-1-5', id)"
    line_expr = f"if(id = 0, 'order_id,customer_id,order_date,total_amount', {record_expr}) AS line_text"
    return make_range_df(
        spark,
        "id DIV 1000000 AS load_id",
        "'orders' AS table_name",
        "id + 1 AS line_no",
        line_expr,
    )


def materialize_records(lines_df):
    return materialize(
        records.parse_typed_records(lines_df).withColumn("row_key", records.row_key())
    )


def make_empty_db_tables(spark):
    return {table.name: frame(spark, f"db_{table.name}", []) for table in TABLES}


def test_price_lookup_handles_skewed_product_id(spark):
    lines_df = make_range_df(
        spark, "id AS line_id", f"{SKEWED_KEY_EXPR} AS product_id", "2 AS quantity"
    )
    products_df = make_range_df(spark, "id AS product_id", "id / 4 AS price")
    assert (
        max_partition_share(requests.price_lines(lines_df, products_df))
        < MAX_PARTITION_SHARE
    )


def test_cart_validation_handles_skewed_customer_id(spark):
    numeric_exprs = (
        f"id AS {name}"
        for name in ("cart_id", "line_id", "quantity", "price", "line_amount")
    )
    lines_df = make_range_df(
        spark, f"{SKEWED_KEY_EXPR} AS customer_id", *numeric_exprs
    ).withColumn("requested_at", F.lit(START))
    assert (
        max_partition_share(
            requests._validate_carts(
                lines_df, make_range_df(spark, "id AS customer_id")
            )
        )
        < MAX_PARTITION_SHARE
    )


def test_header_join_distributes_large_file_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert (
        max_partition_share(
            records.parse_text_records(make_order_lines_df(spark, "id", "id"))
        )
        < MAX_PARTITION_SHARE
    )


def test_foreign_key_check_handles_skewed_customer_id(spark, results_of):
    materialized_dfs = results_of(loading, "materialize")
    unvalidated_df = materialize_records(
        make_order_lines_df(spark, "id", SKEWED_KEY_EXPR)
    ).withColumn("verdict", F.lit(None).cast("string"))
    loading._flag_orphan_records(
        unvalidated_df,
        make_empty_db_tables(spark)
        | {"customers": make_range_df(spark, "id AS customer_id")},
    )
    (orders_df,) = materialized_dfs
    assert (
        max(
            count
            for _, count in orders_df.groupBy(F.input_file_name()).count().collect()
        )
        < MAX_PARTITION_SHARE * NUM_ROWS
    )


def test_duplicate_key_check_handles_skewed_primary_key(spark, monkeypatch):
    monkeypatch.setattr(loading, "UNIQUE_COLUMNS", [])
    records_df = materialize_records(make_order_lines_df(spark, SKEWED_KEY_EXPR, "id"))
    assert (
        max_partition_share(
            loading._flag_invalid_records(records_df, make_empty_db_tables(spark))
        )
        < MAX_PARTITION_SHARE
    )


@pytest.mark.parametrize(
    "second_email", ["a@example.com", "b@example.com"], ids=["a clash", "no clash"]
)
def test_email_uniqueness_check_handles_null_key_skew(spark, second_email):
    lines = [
        "customer_id,name,email,registration_date",
        "1,A,a@example.com,2024-1-5",
        f"2,B,{second_email},2024-1-5",
    ]
    customer_lines_df = frame(
        spark, "csv_lines", [(0, "customers", *line) for line in enumerate(lines, 1)]
    )
    records_df = materialize_records(
        make_order_lines_df(spark, SKEWED_KEY_EXPR, "id").union(customer_lines_df)
    )
    assert (
        max_partition_share(
            loading._flag_invalid_records(records_df, make_empty_db_tables(spark))
        )
        < MAX_PARTITION_SHARE
    )


def test_best_seller_recommendation_lookup_avoids_skew(spark, sliced, results_of):
    lookup_results = results_of(recommendations, "look_up")
    orders_df = make_range_df(
        spark, "id AS order_id", "id AS customer_id", "DATE '2023-01-01' AS order_date"
    )
    recommendations.recommend(
        orders_df,
        make_range_df(spark, "id", "id AS order_id", "id % 50 AS product_id"),
        START.date(),
        1,
    )
    (rank_lookup_df,) = [df for df in lookup_results if "rank" in df.columns]
    assert max_partition_share(rank_lookup_df) < MAX_PARTITION_SHARE


def test_infrequent_products_are_pruned_before_pair_generation(spark, results_of):
    pair_dfs = results_of(baskets, "_pairs")
    baskets.find_frequent_pairs(
        make_range_df(
            spark,
            "id DIV 100 AS order_id",
            "if(id % 100 < 2, id % 100, id) AS product_id",
        )
    )
    assert [df.count() for df in pair_dfs] == [NUM_ROWS // 100]
