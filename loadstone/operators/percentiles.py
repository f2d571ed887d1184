"""Exact, linearly interpolated percentiles.

The percentile ``q`` of ``n`` sorted values lies at position ``q * (n - 1)``. Spark's
``percentile`` gives the same result but holds all of a group's distinct values in one buffer.
These operators count each distinct value and locate the target positions in the cumulative counts.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from loadstone.functions.columns import ColumnOrName, as_column
from loadstone.functions.numbers import is_finite
from loadstone.operators.running import group_sum, sum_before, with_running_aggregates

TRIM_FRACTIONS = {"p5": 0.05, "p95": 0.95}
SMALL_HISTOGRAM = 4096


class Bounds(NamedTuple):
    """An inclusive range of values. Both bounds are None if the input had no values."""

    low: float | None
    high: float | None

    def contain(self, value: ColumnOrName) -> Column:
        """Check whether a value is within the bounds. Never true if the bounds are None."""
        return as_column(value).between(lit(self.low), lit(self.high))

    def columns(self, low: str = "p5", high: str = "p95") -> dict[str, Column]:
        """Return the bounds as named literal columns."""
        return {low: lit(self.low).cast("double"), high: lit(self.high).cast("double")}


def group_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
    *,
    weight: str | None = None,
    few_values: bool = False,
) -> DataFrame:
    """Compute ``value_count`` and one percentile per fraction for each group with finite values.

    ``weight`` names a column of frequency weights. Set ``few_values`` for a low-cardinality
    measure, such as whole degrees: each group's histogram then stays small regardless of its row
    count, and does not need to be distributed across tasks.
    """
    _validate_fractions(*fractions.values())
    counts = _value_counts(rows, keys, value, weight)
    if few_values:
        window = Window.partitionBy(*keys)
        running_count = F.sum("_copies").over(window.orderBy("_value"))
        cumulative_counts = counts.withColumns(
            {
                "_before": running_count - col("_copies"),
                "_total": F.sum("_copies").over(window),
            }
        )
    else:
        cumulative_counts = with_running_aggregates(
            counts,
            keys,
            ["_value"],
            _before=sum_before("_copies"),
            _total=group_sum("_copies"),
        )
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("_copies").alias("value_count"),
        *(_percentile(fraction).alias(name) for name, fraction in fractions.items()),
    )


def percentile_bounds(
    rows: DataFrame,
    value: str,
    low: float = TRIM_FRACTIONS["p5"],
    high: float = TRIM_FRACTIONS["p95"],
    *,
    weight: str | None = None,
) -> Bounds:
    """Return two percentiles of a whole column as constants, allowing predicate pushdown.

    A histogram of at most ``SMALL_HISTOGRAM`` values is evaluated on the driver; a larger one is
    searched in parallel.
    """
    _validate_fractions(low, high)
    histogram = (
        _value_counts(rows, [], value, weight)
        .orderBy("_value")
        .take(SMALL_HISTOGRAM + 1)
    )
    if not histogram:
        return Bounds(None, None)
    if len(histogram) <= SMALL_HISTOGRAM:
        return Bounds(
            _percentile_from_histogram(histogram, low),
            _percentile_from_histogram(histogram, high),
        )
    percentiles = group_percentiles(
        rows, [], value, {"low": low, "high": high}, weight=weight
    ).first()
    return Bounds(percentiles.low, percentiles.high)


def trim_outliers(rows: DataFrame, value: str) -> DataFrame:
    """Keep the rows from the 5th to the 95th percentile, inclusive, and add ``p5`` and ``p95``."""
    bounds = percentile_bounds(rows, value)
    return rows.where(bounds.contain(value)).withColumns(bounds.columns())


def _validate_fractions(*fractions: float) -> None:
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError(
            f"percentile fractions must lie between 0 and 1, got {fractions}"
        )


def _value_counts(
    rows: DataFrame, keys: Sequence[str], value: str, weight: str | None
) -> DataFrame:
    numeric_value = col(value).cast("double")
    frequency = F.sum(weight) if weight else count("*")
    finite_rows = rows.where(is_finite(numeric_value))
    return finite_rows.groupBy(*keys, numeric_value.alias("_value")).agg(
        frequency.alias("_copies")
    )


def _as_ratio(fraction: float) -> tuple[int, int]:
    """Convert a fraction to an integer ratio so that positions stay exact.

    With floating-point positions, a bound that should be exactly 26 can come out just below it.
    """
    return Fraction(fraction).limit_denominator().as_integer_ratio()


def _percentile(fraction: float) -> Column:
    numerator, denominator = _as_ratio(fraction)
    position = (col("_total") - 1) * numerator
    start_position = col("_before") * denominator
    lower = F.max(when(start_position <= position, col("_value")))
    upper = F.max(when(start_position < position + denominator, col("_value")))
    return lower + (upper - lower) * F.max(position % denominator) / denominator


def _percentile_from_histogram(histogram: list[Row], fraction: float) -> float:
    values, counts = zip(*histogram)
    cumulative_counts = list(accumulate(counts))
    numerator, denominator = _as_ratio(fraction)
    position, remainder = divmod((cumulative_counts[-1] - 1) * numerator, denominator)
    lower = values[bisect_right(cumulative_counts, position)]
    upper = (
        values[bisect_right(cumulative_counts, position + 1)] if remainder else lower
    )
    return lower + (upper - lower) * remainder / denominator
