"""Top-k and most-frequent-value operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, when

from loadstone.functions.columns import ColumnOrName, as_column


def top_k(
    rows: DataFrame, order: Sequence[ColumnOrName], k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows by ``order``, overall or ``per`` group, with a 1-based ``rank``.

    Each input task keeps only its local top ``k`` per group before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*per).orderBy(*order))
    return rows.withColumn("rank", rank).where(col("rank") <= k)


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return an aggregate that selects the non-null value with the highest ``count``.

    Expects one row per value. Ties go to the smallest value. Unlike ``mode``, this buffers one
    candidate per group rather than all of the group's values.
    """
    value = as_column(value)
    sort_key = struct((-as_column(count)).alias("rarity"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]
