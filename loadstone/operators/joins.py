"""Join operators that handle skewed keys."""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from loadstone.functions.columns import quoted
from loadstone.functions.numbers import sum_or_zero
from loadstone.functions.times import interval
from loadstone.operators.reshape import union_by_name
from loadstone.operators.running import (
    RunningAggregate,
    max_before,
    sum_before,
    with_running_aggregates,
)
from loadstone.session import cached, materialize_with_metrics, get_shuffle_partitions

ROWS_PER_PIECE = 50_000
MAX_SALT_BUCKETS = 250_000
MAX_BROADCAST_BYTES = 32 * 2**20


class SpreadRows:
    """The skewed side of a join, with each hot key salted into multiple buckets.

    A key with more rows than the bucket size is split into as many buckets as it needs. The bucket
    size is ``ROWS_PER_PIECE``, or the total row count of keys above that threshold divided by
    ``MAX_SALT_BUCKETS``, whichever is larger. This also bounds the hot-key table, which is the only
    data broadcast. Lookup rows are replicated only for hot keys.

    Rows are counted per key once, unless the caller passes precomputed ``counts`` (the keys and
    ``count``) or a row count bound ``at_most`` that is low enough to rule out hot keys.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        at_most: float = math.inf,
        counts: DataFrame | None = None,
    ) -> None:
        self._rows = rows
        self._keys = keys
        self._on = list(keys)
        if counts is None:
            counts = rows.groupBy(*keys).count()
        self._hot = _find_hot_keys(counts, keys) if at_most > ROWS_PER_PIECE else None
        if self._hot is not None:
            # The partition id separates exact duplicates; the salt is stable across task retries.
            salt = pmod(
                F.hash(spark_partition_id(), *_hashable_columns(rows)), "_pieces"
            )
            self._rows = self._with_salt(rows, zeroifnull(salt))
            self._on = [*keys, "_salt"]

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Return the same rows as ``rows.join(lookup, keys, how)``. Inner and left joins only."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would repeat the lookup rows of hot keys")
        if self._hot is not None:
            all_salts = explode(sequence(lit(0), zeroifnull(col("_pieces") - 1)))
            lookup = self._with_salt(lookup, all_salts)
        return self._rows.join(lookup, self._on, how).drop("_salt")

    @contextmanager
    def pinned(self) -> Iterator["SpreadRows"]:
        """Cache the rows partitioned and sorted, so repeated joins shuffle only the lookup side."""
        partitioned = self._rows.repartition(
            get_shuffle_partitions(self._rows.sparkSession), *self._on
        )
        with cached(partitioned.sortWithinPartitions(*self._on)) as rows:
            # The planner only uses a cache's partitioning once the cache is materialized.
            rows.count()
            cached_copy = copy(self)
            cached_copy._rows = rows.hint("merge")
            yield cached_copy

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        is_hot = struct(*self._keys) == col("_hot_key")
        joined = rows.join(broadcast(self._hot), is_hot, "left")
        return joined.withColumn("_salt", salt).drop("_hot_key", "_pieces")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    at_most: float = math.inf,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` that has few rows per key. See :class:`SpreadRows`."""
    return SpreadRows(rows, keys, at_most, counts).join(lookup, how)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Materialize the lookup, then use a broadcast join if it is small, else :func:`salted_join`.

    With a small lookup, ``rows`` is neither counted nor shuffled.
    """
    materialized, can_broadcast = _materialize_lookup(lookup)
    if can_broadcast:
        return rows.join(broadcast(materialized), list(keys), how)
    return salted_join(rows, materialized, keys, how, counts=counts)


def with_join_hint(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup and hint a broadcast join if it is small, else a sort-merge join.

    Use for joins with exploded rows, which the optimizer underestimates and would broadcast instead.
    """
    materialized, can_broadcast = _materialize_lookup(lookup)
    return materialized.hint("broadcast" if can_broadcast else "merge")


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes when broadcast."""
    return _estimate_value_bytes(struct("*"), rows.schema)


def asof_join(
    rows: DataFrame, history: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add ``match``, the latest ``history`` row with the same key at or before each row's time.

    Both sides must have ``keys`` and ``time_col``, and ``history`` must be unique on them.
    ``match`` is a struct of the non-key history columns, including the time, or null if no row
    matches. Null keys and times never match. To avoid a range join, the two sides are unioned
    and sorted, and the history is forward-filled.
    """
    payload = struct(
        time_col, *(name for name in history.columns if name not in (*keys, time_col))
    )
    valid_history = history.dropna(subset=[*keys, time_col]).select(
        *keys, time_col, payload.alias("_payload")
    )
    return _with_history_aggregates(
        rows, valid_history, keys, time_col, match=max_before("_payload")
    )


def trailing_counts(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    length: timedelta,
    counts: Mapping[str, Column],
) -> DataFrame:
    """Count ``history`` rows with the same key in each row's trailing window of ``length``.

    Both bounds are inclusive. Each entry in ``counts`` adds a column counting the history rows
    that match its condition, and ``latest`` is the latest time in the window. To avoid a range
    join, each history row adds +1 to a running sum at its own time and -1 when it expires.
    """
    counts_by_time = (
        history.dropna(subset=[*keys, time_col])
        .groupBy(*keys, time_col)
        .agg(*(count_if(condition).alias(name) for name, condition in counts.items()))
    )

    def build_delta_event(event_time: Column, sign: int) -> Column:
        deltas = struct(*((col(name) * sign).alias(name) for name in counts))
        return struct(
            event_time.alias(time_col),
            col(time_col).alias("_since"),
            deltas.alias("_deltas"),
        )

    expires_at = col(time_col) + interval(length + timedelta(microseconds=1))
    delta_events = counts_by_time.select(
        *keys,
        inline(
            array(
                build_delta_event(col(time_col), 1), build_delta_event(expires_at, -1)
            )
        ),
    )
    running_sums = {name: sum_before(col("_deltas")[name]) for name in counts}
    with_counts = _with_history_aggregates(
        rows, delta_events, keys, time_col, **running_sums, latest=max_before("_since")
    )
    in_window = col("latest") >= col(time_col) - interval(length)
    return with_counts.withColumn("latest", when(in_window, col("latest")))


def _hashable_columns(rows: DataFrame) -> list[str]:
    """Return the columns Spark can hash, excluding any that contain maps or variants."""
    return [
        quoted(name)
        for name, dtype in rows.dtypes
        if not re.search("map<|variant", dtype)
    ]


def _materialize_lookup(lookup: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized lookup and whether it is small enough to broadcast."""
    materialized, metrics = materialize_with_metrics(
        lookup.withColumn("_bytes", estimate_row_bytes(lookup)),
        bytes=sum_or_zero("_bytes"),
    )
    return materialized.drop("_bytes"), metrics["bytes"] <= MAX_BROADCAST_BYTES


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    slot_bytes = lit(8).cast("long")
    if isinstance(kind, StringType | BinaryType):
        return slot_bytes + zeroifnull(octet_length(value))
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            slot_bytes,
        )
    if isinstance(kind, ArrayType):
        total = aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return coalesce(total, slot_bytes)
    return slot_bytes


def _find_hot_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys with their salt bucket counts, or None if there are no hot keys."""
    hot_keys, metrics = materialize_with_metrics(
        counts.where(col("count") > ROWS_PER_PIECE), total=sum_or_zero("count")
    )
    if not metrics["rows"]:
        return None
    num_buckets = ceil(
        col("count") / max(ROWS_PER_PIECE, metrics["total"] / MAX_SALT_BUCKETS)
    )
    return hot_keys.where(num_buckets > 1).select(
        struct(*keys).alias("_hot_key"), num_buckets.cast("int").alias("_pieces")
    )


def _with_history_aggregates(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the history at or before each row's time."""
    # History rows have a null _turn, so they sort first. The hash spreads probe rows with the same
    # key and time across partitions.
    probes = rows.withColumn("_turn", F.hash(*rows.columns))
    aggregated = with_running_aggregates(
        union_by_name([probes, history]), keys, [time_col, "_turn"], **columns
    )
    return aggregated.where(col("_turn").isNotNull()).select(*rows.columns, *columns)
