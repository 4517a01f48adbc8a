"""Timezone-naive timestamp arithmetic, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    make_date,
    make_dt_interval,
    month,
    substring,
    year,
)

SECONDS_PER_DAY = 86_400

# Match yyyy-MM-dd HH:mm:ss in ASCII digits. The subsequent cast rejects invalid dates and times.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time(text: str) -> Column:
    """Parse a string column strictly as ``yyyy-MM-dd HH:mm:ss``; invalid values become null."""
    return expr(
        f"IF({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({text} AS TIMESTAMP_NTZ), NULL)"
    )


def is_malformed_time(text: str) -> Column:
    """Flag strings that are not valid timestamps. Nulls are not considered malformed."""
    return isnotnull(text) & isnull(parse_time(text))


def time_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Return the signed seconds from ``start`` to ``end``, including fractional seconds."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)").cast("double")


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Count complete 24-hour periods from ``start`` to ``end``, rather than calendar days."""
    return floor(seconds_between(start, end) / SECONDS_PER_DAY)


def add_seconds(timestamp: str | Column, seconds: Column) -> Column:
    """Add seconds, which may be negative or fractional, to a timestamp."""
    return _to_column(timestamp) + make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def month_label(timestamp: str | Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return substring(_to_column(timestamp).cast("date").cast("string"), 1, 7)


def month_number(timestamp: str | Column) -> Column:
    """Return the number of months since year 0, for computing calendar-month differences."""
    return year(timestamp) * 12 + month(timestamp) - 1


def month_start(month_index: str | Column) -> Column:
    """Convert a ``month_number`` value to the first day of that month."""
    return make_date(
        floor(_to_column(month_index) / 12), _to_column(month_index) % 12 + 1, lit(1)
    )


def _to_column(value: str | Column) -> Column:
    return col(value) if isinstance(value, str) else value
