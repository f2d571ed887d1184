"""Gap-based sessionization of time intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from loadstone.functions.times import interval
from loadstone.operators.ordered import AddRunning, apply_in_key_order
from loadstone.operators.running import max_before


def sessionize_intervals(
    rows: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Label each interval with the start time of its session, as ``chain_start``.

    Ordered by start time, an interval continues its key's current session if it starts at most
    ``max_gap`` after the latest preceding end time. That end time is added as ``reached``, which
    is null for a key's first row. Rows must be unique on the key, start, end and tiebreaker
    columns. Handles arbitrarily skewed keys and sessions.
    """
    continues_session = col(start_col) <= col("reached") + interval(max_gap)
    new_session_start = when(continues_session, None).otherwise(col(start_col))

    def assign_sessions(df: DataFrame, add_aggregates: AddRunning) -> DataFrame:
        return add_aggregates(
            add_aggregates(df, reached=max_before(end_col)),
            chain_start=max_before(new_session_start),
        )

    sessionized = apply_in_key_order(
        rows, keys, [start_col, end_col, *tiebreakers], assign_sessions
    )
    return sessionized.withColumn(
        "chain_start", coalesce(new_session_start, "chain_start")
    )
