"""Strict timestamp parsing and date arithmetic.

Timestamps are ``timestamp_ntz`` values in UTC. They are never converted to a time-zone-aware type,
so results do not depend on the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    hour,
    left,
    length,
    lit,
    make_dt_interval,
    regexp_replace,
    substring,
    substring_index,
    translate,
    trunc,
    when,
)

from loadstone.functions.columns import ColumnOrName, as_column

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

_YEAR = r"(?!0000)\d{4}"
_ZONE = r"Z|[+-](?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME = rf"\A{_YEAR}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{{1,6}})?(?:{_ZONE})?\z"
_DAY_FIRST_TIME = rf"\A(\d\d?)-(\d\d?)-({_YEAR}) (\d\d?:\d\d?)\z"
_PADDED_DAY_FIRST_TIME = rf"\A\d\d-\d\d-{_YEAR} \d\d:\d\d\z"


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff][Z|+HH:MM|-HH:MM]`` to UTC; null for other input."""
    text = as_column(text)
    local_time = left(text, length(text) - 6).try_cast("timestamp_ntz")
    offset = substring(text, -6, 6).try_cast("interval hour to minute")
    return (
        when(~text.rlike(_ISO_TIME), None)
        .when(substring(text, -6, 1).isin("+", "-"), local_time - offset)
        .otherwise(substring_index(text, "Z", 1).try_cast("timestamp_ntz"))
    )


def parse_day_first_time(text: ColumnOrName) -> Column:
    """Parse ``day-month-year hour:minute`` with optional zero-padding; null for other input."""
    text = as_column(text)
    # Nearly all input is zero-padded, and fixed-offset substrings are much cheaper than a regex
    # replacement.
    swapped = concat(
        text.substr(7, 4), text.substr(3, 4), text.substr(1, 2), text.substr(11, 6)
    )
    year_first = when(text.rlike(_PADDED_DAY_FIRST_TIME), swapped).when(
        text.rlike(_DAY_FIRST_TIME),
        regexp_replace(text, _DAY_FIRST_TIME, "$3-$2-$1 $4"),
    )
    return year_first.try_cast("timestamp_ntz")


def format_iso_time(time: ColumnOrName) -> Column:
    """Format a timestamp as an ISO 8601 string with a ``Z`` suffix."""
    return concat(translate(as_column(time).cast("string"), " ", "T"), lit("Z"))


def time_literal(time: datetime | str | None) -> Column:
    """Create a timestamp literal. ``lit`` would interpret a ``datetime`` in the local time zone."""
    return lit(time and str(time)).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Create an interval literal that can be added to a timestamp."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta = SECOND) -> Column:
    """Return the signed, fractional duration from ``start`` to ``end`` in the given unit."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")
    return seconds / unit.total_seconds()


def elapsed_time(time: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(time).cast("date")


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return elapsed_time(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week as a date."""
    return trunc(elapsed_time(time), "week")
