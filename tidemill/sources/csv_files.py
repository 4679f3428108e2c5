"""Read incoming CSV files as numbered lines for `tidemill.operators.records` to parse."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.runtime import create_small_df
from tidemill.schema import TABLES, Table
from tidemill.sources.files import HadoopFileSystem

LINE_SCHEMA = "load_id bigint, table_name string, line_no bigint, line_text string"


def read_delivery(
    spark: SparkSession, csv_dir: str, load_id: int, tables: Iterable[Table] = TABLES
) -> DataFrame:
    """Read the lines of `<csv_dir>/<table>.csv` for each table into a DataFrame with `LINE_SCHEMA`.

    Missing, unreadable and non-UTF-8 files are treated as empty. Large files are read in blocks;
    lines are numbered within each block, then offset by the line count of the preceding blocks.
    """
    fs = HadoopFileSystem(spark)
    paths = [
        path
        for table in tables
        if fs.is_file(path := f"{csv_dir}/{table.name}.csv") and fs.can_open(path)
    ]
    if not paths:
        return create_small_df(spark, [], LINE_SCHEMA)

    lines = spark.read.text(paths).select(
        F.substring_index("_metadata.file_name", ".", 1).alias("table_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    file_window = Window.partitionBy("table_name")
    block_offsets = (
        lines.groupBy("table_name", "block")
        .agg(
            F.count("*").alias("lines"),
            F.bool_and(F.is_valid_utf8("line_text")).alias("is_text"),
        )
        .withColumn(
            "lines_before",
            F.sum("lines").over(file_window.orderBy("block")) - F.col("lines"),
        )
        .withColumn("is_readable", F.bool_and("is_text").over(file_window))
        .where("is_readable")
    )
    block_window = Window.partitionBy("table_name", "block").orderBy("position")
    return (
        lines.withColumn("line_in_block", F.row_number().over(block_window))
        .join(block_offsets, ["table_name", "block"])
        .select(
            F.lit(load_id).cast("bigint").alias("load_id"),
            "table_name",
            (F.col("lines_before") + F.col("line_in_block")).alias("line_no"),
            "line_text",
        )
    )
