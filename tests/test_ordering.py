from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import START, frame
from tests.compare import assert_rows
from tidemill.operators import stock
from tidemill.operators.keys import assign_keys
from tidemill.operators.ordering import OrderedRows
from tidemill.runtime import create_small_df

# Slice boundaries are doubles, so adjacent sort values above 2**53 can compare as equal.
orders = st.integers(-50, 50) | st.integers(2**62, 2**62 + 9)
positions = st.tuples(st.sampled_from([1, 1, 1, 2, 3]), orders)
keyed_values = st.dictionaries(positions, st.integers(-9, 9) | st.none(), min_size=12)


@settings(max_examples=8)
@given(keyed_values, st.sampled_from([1, 2, 40]))
def test_sliced_window_functions_match_reference_implementation(
    spark, sliced, values, num_copies
):
    rows = sorted(
        (key, sort_value, value) for (key, sort_value), value in values.items()
    )
    expected = []
    for _, group in groupby(rows, lambda row: row[0]):
        group = list(group)
        for index, row in enumerate(group):
            preceding = [value for _, _, value in group[:index] if value is not None]
            following = group[index + 1][1] if index + 1 < len(group) else None
            previous = preceding[-1] if preceding else None
            expected.append(
                (
                    *row,
                    previous,
                    following,
                    sum(preceding),
                    max(preceding, default=None),
                )
            )

    input_df = create_small_df(
        spark, rows + rows[:1] * (num_copies - 1), "k bigint, o bigint, v int"
    )
    result = (
        OrderedRows.of(input_df, ["k"], "o", drop_copies=True)
        .with_previous(previous=F.col("v"))
        .with_next(following=F.col("o"))
        .with_sum_before(total=F.col("v"))
        .with_max_before(highest=F.col("v"))
    )
    assert_rows(
        result.rows.select("k", "o", "v", "previous", "following", "total", "highest"),
        expected,
    )


@pytest.mark.parametrize(
    "hot_order",
    ["id", "if(id = 3, 1e18, id)", "7"],
    ids=["even", "with outlier", "all copies"],
)
def test_window_partition_size_is_bounded_for_hot_keys(spark, hot_order):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS k", f"bigint(if(k = -1, {hot_order}, id)) AS o"
    )
    ordered = OrderedRows.of(df, ["k"], "o", drop_copies=True)
    (max_partition_size,) = (
        ordered.rows.groupBy("k", "_slice").count().agg(F.max("count")).first()
    )
    assert max_partition_size < 30_000


def test_uniformly_distributed_keys_are_not_sliced(spark):
    assert not OrderedRows.of(
        spark.range(200_000).selectExpr("id % 5000 AS k", "id"), ["k"], "id"
    ).hot_keys.marks


@pytest.mark.parametrize(
    ("existing", "first"), [([(1005,), (-2,)], 1006), ([], 1), ([(-7,)], -6)]
)
def test_surrogate_keys_continue_from_max_existing_key(spark, existing, first):
    new_df = (
        spark.range(300)
        .select((F.col("id") * F.col("id") - 99).alias("arrival"))
        .repartition(5)
    )
    keyed_df = assign_keys(
        new_df, create_small_df(spark, existing, "key bigint"), "key", "arrival"
    )
    assert_rows(keyed_df, [(n * n - 99, first + n) for n in range(300)])


@settings(max_examples=10)
@given(
    st.integers(-5, 20),
    st.lists(
        st.integers(-18, 12) | st.sampled_from([2**31 - 1, -(2**31)]), max_size=60
    ),
)
def test_stock_is_clamped_at_zero_after_each_adjustment(
    spark, sliced, initial_stock, deltas
):
    expected, level = [], initial_stock
    for delta_id, delta in enumerate(deltas):
        expected.append((delta_id, 1, delta, level, level := max(0, level + delta)))
    products_df = frame(
        spark,
        "db_products",
        [(1, "Lamp", "Light", 1.0, initial_stock), (2, "Rug", "Floor", 1.0, 4)],
    )
    ledger_df = stock.apply_adjustments(
        products_df,
        frame(spark, "stock_deltas", [(*row[:3], START) for row in expected]),
    )
    assert_rows(ledger_df, expected)
    assert_rows(
        stock.update_product_stock(products_df, ledger_df).select(
            "product_id", "stock"
        ),
        [(1, level), (2, 4)],
    )
