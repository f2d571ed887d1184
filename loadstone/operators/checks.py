"""Data quality checks for constraints that file-backed tables cannot enforce."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from loadstone.operators.reshape import union_by_name
from loadstone.sources.counting import observe


class PrimaryKeyViolation(ValueError):
    """Raised when rows being loaded have null or duplicate primary keys."""


def find_key_violations(rows: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Return each null or duplicate key with its ``problem``, ``copies`` and ``extra_aggs``."""
    violation_type = when(col(key).isNull(), "null").when(col("copies") > 1, "repeated")
    return (
        rows.groupBy(key)
        .agg(count("*").alias("copies"), *extra_aggs)
        .withColumn("problem", violation_type)
        .where(col("problem").isNotNull())
    )


@contextmanager
def primary_key_audit(rows: DataFrame, key: str | None) -> Iterator[DataFrame]:
    """Yield rows for one action, then raise :class:`PrimaryKeyViolation` on null or duplicate keys.

    Stage the rows inside the block and publish them after it. The check runs in the same pass as
    the action, and needs no extra shuffle for rows that were just deduplicated. Two rows per key
    are enough to detect a duplicate, so further rows are dropped before the shuffle.
    """
    if key is None:
        yield rows
        return
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    is_violation = col(key).isNull() | (col("_copy_no") > 1)
    observed_df, observation = observe(
        rows.withColumn("_copy_no", row_number).where(col("_copy_no") <= 2),
        unsound=count_if(is_violation),
        example=F.min(when(is_violation, col(key))),
    )
    yield observed_df.drop("_copy_no")
    if observation.get["unsound"]:
        example = observation.get["example"]
        raise PrimaryKeyViolation(
            f"{key} has null or repeated values, such as {example!r}"
        )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one ``(table_name, row_count)`` row per table, including empty tables."""
    return union_by_name(
        df.select(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
