"""Collect row counts and other metrics during a write, avoiding a second pass."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

Metrics = dict[str, Any]


def observe(rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count and ``aggregates`` on the next action."""
    observation = Observation()
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return rows.observe(observation, count("*").alias("rows"), *agg_exprs), observation


def write_with_metrics(
    rows: DataFrame, write_fn: Callable[[DataFrame], None], **aggregates: Column
) -> Metrics:
    """Run ``write_fn`` and return the number of ``rows`` written, plus any ``aggregates``."""
    observed_df, observation = observe(rows, **aggregates)
    write_fn(observed_df)
    return observation.get
