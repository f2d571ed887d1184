"""Operators that split a stored table into batches for replay through an incremental job."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, pmod

REPLAY_BATCHES = 3


def split_by_range(
    rows: DataFrame, column: str, parts: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split rows into roughly equal batches by consecutive ranges of a non-null numeric column."""
    if parts == 1:
        return [rows]
    fractions = [i / parts for i in range(1, parts)]
    boundaries = rows.agg(percentile_approx(column, fractions, 100)).first()[0] or [
        0
    ] * (parts - 1)
    split_col = col(column)
    middle_batches = (
        rows.where((split_col > low) & (split_col <= high))
        for low, high in pairwise(boundaries)
    )
    return [
        rows.where(split_col <= boundaries[0]),
        *middle_batches,
        rows.where(split_col > boundaries[-1]),
    ]


def split_by_hash(
    rows: DataFrame, *by: Column, parts: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split rows into deterministic batches by hash, keeping equal ``by`` values together."""
    bucket = pmod(F.hash(*(by or rows.columns)), parts)
    return [rows.where(bucket == i) for i in range(parts)]
