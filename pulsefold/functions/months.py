"""UTC calendar month expressions, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, substring, unix_seconds

SECONDS_PER_DAY = 86_400


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``."""
    utc_date = date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
    return substring(utc_date.cast("string"), 1, 7)


def in_month(timestamp: Column, month: str) -> Column:
    """Return whether a timestamp falls in a ``yyyy-MM`` month, using a range check to allow predicate pushdown."""
    year, month_number = map(int, month.split("-"))
    start = datetime(year, month_number, 1, tzinfo=UTC)
    end = datetime(year + month_number // 12, month_number % 12 + 1, 1, tzinfo=UTC)
    return (timestamp >= start) & (timestamp < end)
