"""Row filters for label matching, trailing date windows and range pruning."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, date_sub, lit, spark_partition_id

from loadstone.functions.text import matches_label

MAX_FILTER_RANGES = 16


class TrailingWindow(NamedTuple):
    """A table's latest date and the first date to reload; both None if it has no dates."""

    max_date: date | None
    cutoff: date | None


def filter_by_label(df: DataFrame, column: str, label: str) -> DataFrame:
    """Keep rows where ``column`` matches ``label``, ignoring case and padding.

    The column's values are left unchanged.
    """
    return df.where(matches_label(column, label))


def trailing_window(df: DataFrame, column: str, days: int) -> TrailingWindow:
    """Return the window ending at the latest date in the data, regardless of the current date.

    Both bounds are inclusive, so it covers ``days + 1`` calendar days.
    """
    if days < 0:
        raise ValueError(f"days must not be negative, got {days}")
    max_date = F.max(column)
    return TrailingWindow(*df.agg(max_date, date_sub(max_date, days)).first())


def where_trailing_days(df: DataFrame, column: str, days: int) -> DataFrame:
    """Keep rows in the :func:`trailing_window`. The literal cutoff allows predicate pushdown."""
    return df.where(col(column) >= lit(trailing_window(df, column, days).cutoff))


def prefilter_by_ranges(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Filter ``df`` to a few ranges of ``column`` that cover all its values in ``keys_df``.

    Use it before a join on that column. The bounds are literals that are pushed down to the scan,
    which skips the files, row groups and pages whose statistics fall outside the ranges.
    """
    key_col = col(column)
    data_type = df.schema[column].dataType
    # Cast to string so values of any type round-trip through the driver, regardless of time zone.
    range_aggs = (
        F.min(key_col).cast("string"),
        F.max(key_col).cast("string"),
        bool_or(key_col.isNull()),
    )
    partitioned_keys = keys_df.select(column).repartitionByRange(
        MAX_FILTER_RANGES, column
    )
    in_range = lit(False)
    for _, low, high, has_null in (
        partitioned_keys.groupBy(spark_partition_id()).agg(*range_aggs).collect()
    ):
        in_range |= key_col.between(lit(low).cast(data_type), lit(high).cast(data_type))
        in_range |= key_col.isNull() & lit(has_null)
    return df.where(in_range)
