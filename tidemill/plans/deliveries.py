"""Jobs that parse, validate and load CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.dates import parse_csv_date
from tidemill.operators import constraints, loading
from tidemill.operators.records import (
    RECORD_KEY,
    parse_text_records,
    parse_typed_records,
)
from tidemill.schema import CUSTOMERS, ORDERS, PRODUCTS, column_types
from tidemill.sources.dataset import Dataset
from tidemill.sources.lake import Lake


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("csv_lines")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the customer files into string columns by header name, flagging malformed records."""
    records = parse_text_records(_read_csv_lines(spark, data_dir), [CUSTOMERS])
    return records.select("load_id", "line_no", "is_malformed", *CUSTOMERS.columns)


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each CSV record to its table's declared schema."""
    return parse_typed_records(_read_csv_lines(spark, data_dir)).select(
        *RECORD_KEY, *column_types()
    )


def parse_seed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV order's raw date string and parsed date (null if unparseable)."""
    date_text = F.col("order_date")
    return parse_text_records(_read_csv_lines(spark, data_dir), [ORDERS]).select(
        "load_id",
        "line_no",
        date_text.alias("date_text"),
        parse_csv_date(date_text).alias("order_date"),
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NOT NULL violations in the CSV records, with the reason for each."""
    return constraints.find_missing_values(
        parse_text_records(_read_csv_lines(spark, data_dir))
    )


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming names, emails and categories that exceed their column's maximum length."""
    text_tables = [CUSTOMERS, PRODUCTS]
    return constraints.find_overlong_values(
        parse_text_records(_read_csv_lines(spark, data_dir), text_tables), text_tables
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming records whose primary key is duplicated within their file or is already stored."""
    return constraints.find_duplicate_keys(
        parse_typed_records(_read_csv_lines(spark, data_dir)),
        Dataset(spark, data_dir).stored_tables(),
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming customers whose email is duplicated within their file or belongs to a stored customer."""
    records = parse_text_records(_read_csv_lines(spark, data_dir), [CUSTOMERS])
    stored_customers = Dataset(spark, data_dir).stored(CUSTOMERS)
    duplicates = constraints.find_duplicate_values(
        records, stored_customers, CUSTOMERS, "email"
    )
    return duplicates.drop("table_name").withColumnRenamed(
        "stored_key", "stored_customer_id"
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming orders and items that reference a nonexistent customer, order or product."""
    return constraints.find_foreign_key_violations(
        parse_typed_records(_read_csv_lines(spark, data_dir)),
        Dataset(spark, data_dir).stored_tables(),
    )


def validated_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load each delivery, parent tables first, and return a report. Any invalid record fails its whole stage."""
    stored_tables = Dataset(spark, data_dir).stored_tables()
    return loading.load_validated(
        _read_csv_lines(spark, data_dir), stored_tables, Lake(spark, lake_dir)
    )


def csv_quarantine_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load valid records from all deliveries, quarantine the rest, and return each record's validation result."""
    stored_tables = Dataset(spark, data_dir).stored_tables()
    return loading.load_with_quarantine(
        _read_csv_lines(spark, data_dir), stored_tables, Lake(spark, lake_dir)
    )


def csv_upsert_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert CSV records into the lake's products table, seeding it from the source if it does not exist."""
    lake = Lake(spark, lake_dir)
    if not lake.table(PRODUCTS.name).exists():
        lake.table(PRODUCTS.name).replace(Dataset(spark, data_dir).stored(PRODUCTS))
    loading.load_updates(_read_csv_lines(spark, data_dir), PRODUCTS, lake)
    return lake.read(PRODUCTS.name)
