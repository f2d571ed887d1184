"""Ordered per-key transforms, using range buckets for hot keys and a plain window for the rest."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from loadstone.operators.joins import with_join_hint
from loadstone.operators.running import (
    BUCKET_COLUMN,
    RunningAggregate,
    add_running,
    assign_range_buckets,
)
from loadstone.session import materialize_with_metrics

ROWS_PER_WINDOW = 1_000_000

AddRunning = Callable[..., DataFrame]


def apply_in_key_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, AddRunning], DataFrame],
) -> DataFrame:
    """Apply ``transform(rows, add_aggregates)`` with running aggregates computed per key.

    ``add_aggregates(rows, name=aggregate)`` adds aggregates from
    :mod:`~loadstone.operators.running`. The transform may filter rows and add columns. Keys with
    more than ``ROWS_PER_WINDOW`` rows are distributed across tasks, while the rest use a single
    shuffle. Both paths give the same result.
    """

    def add_window_aggregates(df: DataFrame, **columns: RunningAggregate) -> DataFrame:
        null = lit(None)
        return df.withColumns(
            {
                name: agg.merge(agg.over(agg.value, keys, order), null)
                for name, agg in columns.items()
            }
        )

    key_counts = rows.groupBy(struct(*keys).alias("_key")).count()
    hot_keys, metrics = materialize_with_metrics(
        key_counts.where(col("count") > ROWS_PER_WINDOW)
    )
    if not metrics["rows"]:
        return transform(rows, add_window_aggregates)
    hot_keys = with_join_hint(hot_keys)
    is_hot = struct(*keys) == col("_key")
    bucketed = assign_range_buckets(
        rows.join(hot_keys, is_hot, "left_semi"), keys, order
    )
    hot_result = transform(bucketed, partial(add_running, keys=keys, order=order)).drop(
        BUCKET_COLUMN
    )
    return transform(
        rows.join(hot_keys, is_hot, "left_anti"), add_window_aggregates
    ).unionByName(hot_result)
