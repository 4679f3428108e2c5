"""Date conversions that are independent of the session time zone. Invalid input yields null instead of an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_STRICT_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_LENIENT_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"


def parse_message_date(text: Column) -> Column:
    """Parse a date in the strict yyyy-MM-dd format used in messages."""
    return F.when(text.rlike(_STRICT_DATE_PATTERN), text.try_cast("date"))


def parse_csv_date(text: Column) -> Column:
    """Parse a date in the yyyy-M-d format used in CSV files, with optional zero padding."""
    return F.when(text.rlike(_LENIENT_DATE_PATTERN), text.try_cast("date"))


def from_epoch_days(days: Column) -> Column:
    """Convert days since 1970-01-01, the CDC date encoding, to a date."""
    return F.date_from_unix_date(days)


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on a date, or null if it is outside the timestamp range."""
    return F.timestamp_micros(
        F.try_multiply(F.unix_date(day), F.lit(SECONDS_PER_DAY * 1_000_000))
    )


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return from_epoch_days(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")
