"""Date and time expressions. All dates are in UTC, regardless of the session time zone."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range. A bound of None leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def holds(self, column: str = "event_date") -> Column:
        """Return whether the date in a column is within the range. False for null dates."""
        date_col = F.col(column)
        in_range = date_col.isNotNull()
        if self.start is not None:
            in_range &= date_col >= self.start
        if self.end is not None:
            in_range &= date_col <= self.end
        return in_range


ALL_DAYS = DateRange()


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def step_to_timestamp(step: Column, anchor: datetime) -> Column:
    """Convert an hourly step to a timestamp, where step 1 is the anchor."""
    return timestamp_ntz_literal(anchor) + (step - 1) * F.expr("INTERVAL 1 HOUR")


def step_to_date(step: Column, anchor: datetime) -> Column:
    """Return the date of `step_to_timestamp` using integer arithmetic, since most reports need only the date."""
    return F.date_add(
        F.lit(anchor.date()), F.floor((step + (anchor.hour - 1)) / 24).cast("int")
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date_col: Column) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * _SECONDS_PER_DAY)


def utc_instant(timestamp_ntz: Column) -> Column:
    """Interpret a timestamp without a time zone as UTC."""
    return F.timestamp_seconds(
        (timestamp_ntz - timestamp_ntz_literal(datetime(1970, 1, 1))).cast(
            "decimal(18,6)"
        )
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds between two timestamps, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date_col, "week")


def month_label(date_col: Column) -> Column:
    """Format a date as YYYY-MM."""
    return F.date_format(date_col, "yyyy-MM")
