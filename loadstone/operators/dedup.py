"""Deduplication with an explicit sort order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadstone.functions.columns import ColumnOrName
from loadstone.operators.filters import prefilter_by_ranges


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key by ``order``; ``dropDuplicates`` would keep an arbitrary one.

    Spark plans this as a window group limit on both sides of the shuffle, so each map task emits at
    most one row per key, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def drop_existing_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``. Keys must be unique on both sides.

    A plain anti join would scan and shuffle every existing key for each small batch. This scans
    only the batch's key ranges, and Spark can stream those keys if the batch is small.
    """
    candidate_keys = prefilter_by_ranges(existing_df.select(*keys), df, keys[0])
    matched_keys = candidate_keys.join(df.select(*keys), list(keys), "left_semi")
    return df.join(matched_keys, list(keys), "left_anti")
