from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from tests.compare import assert_rows
from tidemill.functions import dates
from tidemill.functions.money import cents
from tidemill.runtime import create_small_df


def assert_column_mapping(spark, transform, input_type, expected):
    input_df = create_small_df(
        spark, [(value,) for value in expected], f"x {input_type}"
    )
    assert_rows(
        input_df.select("x", transform(F.col("x")).alias("y")), expected.items()
    )


def test_parse_message_date_requires_valid_zero_padded_dates(spark):
    invalid_inputs = [
        "19389",
        "2023-2-1",
        "2023-02-29",
        "2023-02-01 10:00:00",
        "2023-02-01\n",
        " 2023-02-01",
        "0000-01-01",
        "",
    ]
    valid_cases = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
    }
    assert_column_mapping(
        spark,
        dates.parse_message_date,
        "string",
        dict.fromkeys([*invalid_inputs, None]) | valid_cases,
    )


def test_parse_csv_date_accepts_unpadded_dates(spark):
    invalid_cases = dict.fromkeys(
        ["2023-2", "23-2-1", "2023-13-1", "2023-2-1T", "1/2/2023", "２０２３-2-1"]
    )
    valid_cases = dict.fromkeys(["2023-2-1", "2023-02-01"], date(2023, 2, 1))
    assert_column_mapping(
        spark, dates.parse_csv_date, "string", invalid_cases | valid_cases
    )


def test_from_epoch_days_uses_unix_epoch(spark):
    assert_column_mapping(
        spark,
        dates.from_epoch_days,
        "int",
        {19389: date(2023, 2, 1), -1: date(1969, 12, 31), None: None},
    )


def test_date_and_timestamp_conversions_use_utc(spark):
    assert_column_mapping(
        spark, dates.utc_midnight, "date", {date(2024, 3, 10): datetime(2024, 3, 10)}
    )
    timestamps = [
        datetime(2024, 3, 10, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    assert_column_mapping(
        spark, dates.utc_day, "timestamp", {ts: ts.date() for ts in timestamps}
    )


def test_out_of_range_epoch_day_returns_null_timestamp(spark):
    assert_column_mapping(
        spark,
        lambda days: dates.utc_midnight(dates.from_epoch_days(days)),
        "int",
        {2**31 - 1: None},
    )


def test_half_cents_round_away_from_zero(spark):
    assert_column_mapping(
        spark,
        cents,
        "double",
        {0.125: 13, -0.125: -13, 0.1 + 0.2: 30, 1e12: 10**14, None: None},
    )
