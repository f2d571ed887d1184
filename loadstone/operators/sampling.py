"""Deterministic sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from loadstone.functions.columns import quoted
from loadstone.operators.running import group_sum, sum_before, with_running_aggregates


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], key: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(stratum_size / one_in)`` rows from each stratum.

    Rows are selected in order of a seeded hash of their unique ``key``, so the sample does not
    depend on storage layout or partitioning. Adds ``draw_no`` and ``stratum_size``.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, got {one_in}")
    ranked = with_running_aggregates(
        rows.withColumn("_lot", xxhash64(lit(seed), key)),
        strata,
        ["_lot", key],
        _earlier=sum_before(lit(1)),
        stratum_size=group_sum(lit(1)),
    )
    return (
        ranked.where(col("_earlier") * one_in < col("stratum_size"))
        .withColumn("draw_no", col("_earlier") + 1)
        .drop("_lot", "_earlier")
    )


def bounded_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample ``max_rows`` rows by a hash of their values, or return all rows if there are fewer.

    Rows whose hash makes selection very unlikely are filtered out before task results are merged.
    """
    normalized_hash = (
        shiftrightunsigned(xxhash64(*map(quoted, rows.columns)), 1) / 2.0**63
    )
    is_candidate = normalized_hash * rows.count() <= 2 * max_rows + 100
    return rows.where(is_candidate).orderBy(normalized_hash).limit(max_rows)
