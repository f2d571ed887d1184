"""Rounding rules, exact means and strict number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    isnan,
    lit,
    nullifzero,
    rint,
    when,
)

from loadstone.functions.columns import ColumnOrName, as_column


def round_half_even(value: ColumnOrName, places: int = 2) -> Column:
    """Scale, round half to even and scale back, all in double precision.

    This matches NumPy and pandas. ``round`` and ``bround`` use the decimal representation
    instead, so they round 1.015 to 1.02 whereas this returns 1.01.
    """
    scale = 10**places
    return rint(as_column(value) * scale) / scale


def to_hundredths(value: ColumnOrName, precision: int = 18) -> Column:
    """Cast to a scale-2 decimal, rounding half away from zero. NaN and infinities become null."""
    return as_column(value).try_cast(f"decimal({precision},2)")


def exact_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``total / count`` rounded half away from zero to two places; null if ``count`` is 0.

    The built-in decimal average rounds to six places first, which can cause double-rounding
    errors. Integer division avoids this.
    """
    total = as_column(total).cast("decimal(28,2)")
    count = as_column(count)
    hundredths = call_function("div", F.abs(total) * 200 + count, nullifzero(count) * 2)
    signed = when(total < 0, -hundredths).otherwise(hundredths)
    return (signed.cast("decimal(20,0)") / 100).cast("decimal(18,2)")


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for a group with no non-null values."""
    return coalesce(F.sum(value), lit(0))


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), as_column(value))


def parse_int(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer; null for other input."""
    text = as_column(text)
    return when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("int"))


def parse_quantity(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional fractional part as a double; null for other input."""
    text = as_column(text)
    return when(text.rlike(r"\A\d+(?:\.\d+)?\z"), text.try_cast("double"))
