"""Tests for CSV parsing and loading. The data is synthetic, and many lines are intentionally invalid."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import VALID_CSV_ROWS, csv_file, frame, write_csv_folder
from tests.compare import assert_rows
from tidemill.functions.csv_cells import convert, split_cells
from tidemill.operators import loading
from tidemill.operators.records import parse_text_records
from tidemill.runtime import create_small_df
from tidemill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, TABLES
from tidemill.session import overriding
from tidemill.sources.csv_files import read_delivery


def counts(lake):
    return [lake.read(table.name).count() for table in TABLES]


def get_table_statuses(report_df):
    status_by_table = dict(report_df.select("table_name", "status").collect())
    return [status_by_table[table.name] for table in TABLES]


def test_split_cells_requires_unquoted_or_fully_quoted_fields(spark):
    long_field = 'a""b,' * 50_000
    expected = {
        "a,, b ,": ["a", "", " b ", ""],
        '"a,b","say ""hi""","",\\': ["a,b", 'say "hi"', "", "\\"],
        f'"{long_field}"': [long_field.replace('""', '"')],
        '"a",' * 20_000: ["a"] * 20_000 + [""],
        **dict.fromkeys(['"open,1', 'a"b', '"a"b', ' "a"', '"a""']),
    }
    split_df = create_small_df(spark, zip(expected), "line string").select(
        "line", split_cells(F.col("line"))
    )
    assert_rows(split_df, expected.items())


@pytest.mark.parametrize(
    ("kind", "converted", "junk"),
    [
        (
            "int",
            {" +007 ": 7, "-2147483648": -(2**31)},
            ["2.5", "2.", "1e2", "2147483648", "1 2", "\t1", "٣", "+"],
        ),
        (
            "double",
            {" 1e2 ": 100.0, "-.5": -0.5, "+3.": 3.0},
            ["NaN", "inf", "1e400", "1d", "0x10", ".", "1e", "$5"],
        ),
    ],
)
def test_numeric_casts_are_strict(spark, kind, converted, junk):
    expected = converted | dict.fromkeys(junk)
    cells_df = create_small_df(spark, zip(expected), "cell string")
    assert_rows(cells_df.select("cell", convert(F.col("cell"), kind)), expected.items())


def test_fields_map_to_columns_by_per_file_header(spark):
    lines = [
        *csv_file(
            1,
            CUSTOMERS,
            "x,Ann,1,Bo",
            "",
            "x,Ann",
            header='remark,"name",customer_id,name',
        ),
        *csv_file(2, CUSTOMERS, "2,Cy", header="customer_id,Name"),
        *csv_file(3, CUSTOMERS, "3", header='"customer_id'),
        *csv_file(4, CUSTOMERS, "4,Di,di@example.com,2024-01-01")[1:],
    ]
    records_df = parse_text_records(frame(spark, "csv_lines", lines))
    assert_rows(
        records_df.select("load_id", "line_no", "is_malformed", "customer_id", "name"),
        [
            (1, 2, False, "1", "Ann"),
            (1, 4, True, None, None),
            (2, 2, False, "2", None),
            (3, 2, True, None, None),
            (4, 2, True, None, None),
        ],
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    (tmp_path / "orders.csv").write_bytes(
        b"\xef\xbb\xbf" + b"".join(b"%d\r\n" % n for n in range(1, 2001))
    )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        lines_df = read_delivery(spark, str(tmp_path), 5)
        assert_rows(lines_df, [(5, "orders", n, str(n)) for n in range(1, 2001)])


def test_reload_is_idempotent_and_new_load_rejects_existing_keys(tmp_path, lake):
    input_dir = write_csv_folder(tmp_path / "in", VALID_CSV_ROWS)
    for _ in range(2):
        assert (
            get_table_statuses(loading.load_folder(input_dir, lake, 1))
            == ["loaded"] * 4
        )
    assert get_table_statuses(loading.load_folder(input_dir, lake, 2)) == [
        "rejected",
        "skipped",
        "skipped",
        "skipped",
    ]
    assert counts(lake) == [1, 1, 1, 1]
    assert_rows(
        lake.read("customers"), [(1, "Ann", "ann@example.com", date(2024, 1, 5), 1, 2)]
    )


@pytest.mark.parametrize(
    ("change", "expected", "written"),
    [
        (
            {PRODUCTS: VALID_CSV_ROWS[PRODUCTS] * 2},
            ["loaded", "rejected", "skipped", "skipped"],
            [1, 0, 0, 0],
        ),
        (
            {ORDER_ITEMS: ["300,20,8,2,9.5"]},
            ["loaded", "loaded", "rejected", "rejected"],
            [1, 1, 0, 0],
        ),
        ({ORDER_ITEMS: []}, ["loaded"] * 4, [1, 1, 1, 0]),
        ({ORDERS: []}, ["empty_input"] * 4, [0, 0, 0, 0]),
    ],
)
def test_validation_failure_aborts_stage_and_keeps_earlier_stages(
    tmp_path, lake, change, expected, written
):
    assert (
        get_table_statuses(
            loading.load_folder(
                write_csv_folder(tmp_path / "in", VALID_CSV_ROWS | change), lake, 1
            )
        )
        == expected
    )
    assert counts(lake) == written


def test_missing_and_unreadable_files_are_treated_as_empty(tmp_path, lake):
    input_dir = write_csv_folder(tmp_path / "in", VALID_CSV_ROWS)
    (tmp_path / "in" / "orders.csv").write_bytes(b"order_id\n\xff\xfe\x00\n1")
    assert (
        get_table_statuses(loading.load_folder(input_dir, lake, 1))
        == ["empty_input"] * 4
    )
    assert (
        get_table_statuses(loading.load_folder(str(tmp_path / "nowhere"), lake, 2))
        == ["empty_input"] * 4
    )


def test_quarantine_cascades_through_foreign_keys_and_is_idempotent(spark, lake):
    invalid_rows = {
        CUSTOMERS: ["2,Bo,bo@example.com,never"],
        ORDERS: ["21,2,2024-02-01,1"],
        ORDER_ITEMS: ["301,21,7,1,1"],
    }
    lines = [
        line
        for table in TABLES
        for line in csv_file(
            1, table, *VALID_CSV_ROWS[table], *invalid_rows.get(table, [])
        )
    ]
    empty_tables = {
        table.name: create_small_df(spark, [], table.ddl) for table in TABLES
    }
    for _ in range(2):
        loading.load_with_quarantine(
            frame(spark, "csv_lines", lines), empty_tables, lake
        )
    assert counts(lake) == [1, 1, 1, 1]
    assert_rows(
        lake.read(loading.QUARANTINE_TABLE).select("verdict", "line_text"),
        [
            ("null_value", *invalid_rows[CUSTOMERS]),
            ("orphan", *invalid_rows[ORDERS]),
            ("orphan", *invalid_rows[ORDER_ITEMS]),
        ],
    )


def test_upsert_keeps_latest_valid_record_and_is_idempotent(spark, lake):
    lake.table("products").replace(
        frame(spark, "db_products", [(1, "Old", "A", 1.0, 1), (2, "Kept", "A", 1.0, 1)])
    )
    lines = [
        *csv_file(1, PRODUCTS, "3,New,B,2,2", "1,Early,B,2,2"),
        *csv_file(2, PRODUCTS, "1,Late,B,3,3", "1,,B,4,4"),
    ]
    for _ in range(2):
        loading.load_updates(frame(spark, "csv_lines", lines), PRODUCTS, lake)
        assert_rows(
            lake.read("products").select("product_id", "name"),
            [(1, "Late"), (2, "Kept"), (3, "New")],
        )
        assert_rows(lake.read("products_unusable"), [(2, "products", 3, "1,,B,4,4")])


@pytest.mark.parametrize("quarantine", [False, True])
def test_corrected_reload_replaces_partially_failed_load(tmp_path, lake, quarantine):
    def run_load(dir_name, overrides):
        return loading.load_folder(
            write_csv_folder(tmp_path / dir_name, VALID_CSV_ROWS | overrides),
            lake,
            1,
            quarantine,
        )

    run_load("faulty", {PRODUCTS: ["7,Lamp,Light,free,3"]})
    report_df = run_load(
        "corrected",
        {CUSTOMERS: ["2,Bob,bob@example.com,2024-1-6", *VALID_CSV_ROWS[CUSTOMERS]]},
    )
    assert_rows(
        lake.read("customers").select("name", "line_no"), [("Bob", 2), ("Ann", 3)]
    )
    assert counts(lake) == [2, 1, 1, 1]
    if quarantine:
        assert_rows(report_df.select("verdict"), [("loaded",)] * 5)
    else:
        assert sorted(row.loaded_rows for row in report_df.collect()) == [1, 1, 1, 2]
        with pytest.raises(loading.LoadedRowsWithdrawn, match="1 rows of customers"):
            run_load("without Bob", {})
        assert counts(lake) == [2, 1, 1, 1]
