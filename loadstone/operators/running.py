"""Running aggregates over ordered groups of any size.

A window function processes a whole group in one task. These operators range-partition the rows
into buckets instead, so a large group spans many tasks. Each bucket evaluates the window locally,
then merges in the totals from the group's other buckets. Only the first and last group in a bucket
can span other buckets, so there are at most two such totals per bucket.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from loadstone.functions.columns import ColumnOrName
from loadstone.session import materialize

BUCKET_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a window frame.

    ``merge`` combines the result within a bucket with the result across the group's buckets.
    """

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    frame: Callable[[WindowSpec, Sequence[str]], WindowSpec]
    merge: Callable[[Column, Column], Column]

    def over(
        self, value: ColumnOrName, keys: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Return this aggregate of ``value`` as a standard window expression."""
        return self.aggregate(value).over(self.frame(Window.partitionBy(*keys), order))


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Return the sum over the group's preceding rows, or 0 for its first row."""
    return RunningAggregate(
        value,
        F.sum,
        _preceding_window,
        lambda local, offset: zeroifnull(local) + zeroifnull(offset),
    )


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum over the group's preceding rows, or null if there is none."""
    return RunningAggregate(value, F.max, _preceding_window, greatest)


def min_after(value: ColumnOrName) -> RunningAggregate:
    """Return the minimum over the group's following rows, or null if there is none."""
    return RunningAggregate(value, F.min, _following_window, least)


def group_sum(value: ColumnOrName) -> RunningAggregate:
    """Return the sum over all rows in the group."""
    return RunningAggregate(
        value,
        F.sum,
        lambda group, _: group,
        lambda local, total: coalesce(total, local),
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates within each group of ``keys``, in ascending ``order``.

    Null keys are grouped like any other value. Rows that tie on ``order`` stay in one bucket in an
    undefined order, so pre-aggregate them or end ``order`` with a unique tiebreaker column.
    """
    return add_running(
        assign_range_buckets(rows, keys, order), keys, order, **columns
    ).drop(BUCKET_COLUMN)


def with_row_number(
    rows: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number by ``order``, without shuffling to a single partition."""
    indexed = with_running_aggregates(rows, [], order, _earlier=sum_before(lit(1)))
    return indexed.withColumn(output_col, col("_earlier") + 1).drop("_earlier")


def assign_range_buckets(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition rows into similarly sized buckets for one or more :func:`add_running` calls.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    partitioned = rows.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn(BUCKET_COLUMN, spark_partition_id()))


def add_running(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate
) -> DataFrame:
    """Like :func:`with_running_aggregates`, for rows bucketed by :func:`assign_range_buckets`."""
    bucket_keys = [*keys, BUCKET_COLUMN]
    bucket_totals = sliced.groupBy(*bucket_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
    )
    cross_bucket_exprs = (
        agg.over(name, keys, [BUCKET_COLUMN]).alias(name)
        for name, agg in columns.items()
    )
    cross_bucket_totals = bucket_totals.select(
        struct(*bucket_keys).alias("_part"),
        struct(*cross_bucket_exprs).alias("_carried"),
        count("*").over(Window.partitionBy(*keys)).alias("_slices"),
    ).where(col("_slices") > 1)

    local_exprs = {
        name: agg.over(agg.value, bucket_keys, order) for name, agg in columns.items()
    }
    merged_exprs = {
        name: agg.merge(col(name), col("_carried")[name])
        for name, agg in columns.items()
    }
    return (
        sliced.withColumns(local_exprs)
        .join(
            broadcast(cross_bucket_totals), struct(*bucket_keys) == col("_part"), "left"
        )
        .withColumns(merged_exprs)
        .drop("_part", "_carried", "_slices")
    )


def _preceding_window(group: WindowSpec, order: Sequence[str]) -> WindowSpec:
    return group.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _following_window(group: WindowSpec, order: Sequence[str]) -> WindowSpec:
    # Spark recomputes an unboundedFollowing frame for every row, so reverse the sort order instead.
    return group.orderBy(*map(desc, order)).rowsBetween(Window.unboundedPreceding, -1)
