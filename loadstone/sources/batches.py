"""Tables written in numbered batches, so that retrying a batch is idempotent.

Each batch is a partition. Compaction merges a range of batches into one partition, sorted by the
table's key, so that a lookup of a few keys skips most of its files. A compacted partition has a
negative ID that encodes its batch range, and it supersedes the partitions in that range as soon as
it exists. An interrupted compaction therefore does not affect query results.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, desc, lit, struct, when

from loadstone.operators.dedup import keep_first, drop_existing_keys
from loadstone.operators.filters import prefilter_by_ranges
from loadstone.sources.counting import Metrics
from loadstone.sources.warehouse import TableSpec, Warehouse

BATCH_ID_COLUMN = "batch_id"
TOMBSTONE_COLUMN = "is_removed"
BATCHES_PER_COMPACTION = 32

_MAX_BATCHES = 10**9


class BatchTable:
    """An append-only table with one partition per batch, looked up mostly by its first column."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec) -> None:
        batch_spec = replace(spec, columns=f"{spec.columns}, {BATCH_ID_COLUMN} bigint")
        self.table = warehouse.partitioned_table(batch_spec, by=BATCH_ID_COLUMN)

    def write(self, batch_id: int, df: DataFrame, **aggregates: Column) -> Metrics:
        """Write one batch, overwriting any previous attempt."""
        batch_df = df.withColumn(BATCH_ID_COLUMN, lit(batch_id))
        return self.table.overwrite_partitions(batch_df, **aggregates)

    def write_new(self, batch_id: int, df: DataFrame, key: str) -> Metrics:
        """Write only the rows whose ``key`` is not in an earlier batch."""
        return self.write(batch_id, self.unseen(df, key, before=batch_id))

    def unseen(self, df: DataFrame, key: str, before: int) -> DataFrame:
        """Return the rows whose ``key`` is not in any batch earlier than ``before``."""
        return drop_existing_keys(df, self.history(before), [key]) if before else df

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or the snapshot prior to batch ``before`` that a retry needs."""
        return self.history(before).drop(BATCH_ID_COLUMN)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one batch, unless it has been compacted."""
        return (
            self.table.read()
            .where(col(BATCH_ID_COLUMN) == batch_id)
            .drop(BATCH_ID_COLUMN)
        )

    def next_batch_id(self) -> int:
        """Return an ID greater than that of every stored batch."""
        return max(
            (batch_range.stop for batch_range in self._runs().values()), default=0
        )

    def history(self, before: int | None = None) -> DataFrame:
        """Return all stored rows with their ``batch_id``, optionally only prior to ``before``.

        Compacted rows take the ID of the last batch in their range.
        """
        if before == 0:
            return self.table.read().limit(0)
        ranges = self._runs()
        return self._rows_of(
            [x for x in ranges if before is None or ranges[x].stop <= before]
        )

    def compact(self) -> None:
        """Compact recent batches, excluding the latest so that it can still be retried.

        An earlier compacted partition is included only if its range is less than twice as long as
        the range being merged. This keeps both the rewrites per row and the number of compacted
        partitions logarithmic.
        """
        candidates = list(self._runs().items())[:-1]
        to_merge, merged_range = [], None
        for partition_id, batch_range in reversed(candidates):
            if merged_range and len(batch_range) >= 2 * len(merged_range):
                break
            to_merge.append(partition_id)
            merged_range = range(batch_range.start, (merged_range or batch_range).stop)
        if len(to_merge) > 1:
            df = self._folded(
                self._rows_of(to_merge), is_oldest=len(to_merge) == len(candidates)
            )
            key = df.columns[0]
            sorted_df = df.repartitionByRange(key).sortWithinPartitions(key)
            self.write(
                -(merged_range.stop * _MAX_BATCHES + merged_range.start), sorted_df
            )
        self.table.drop_where(~col(BATCH_ID_COLUMN).isin(list(self._runs())))

    def _folded(self, df: DataFrame, is_oldest: bool) -> DataFrame:
        return df

    def _runs(self) -> dict[int, range]:
        """Map each partition not superseded by compaction to its batch range, oldest first."""
        ranges = {
            partition_id: _decode_batch_range(partition_id)
            for (partition_id,) in self.table.partitions().collect()
        }
        active_ranges, max_stop = {}, 0
        for partition_id, batch_range in sorted(
            ranges.items(), key=lambda x: (x[1].start, -x[1].stop)
        ):
            if batch_range.stop > max_stop:
                active_ranges[partition_id], max_stop = batch_range, batch_range.stop
        return active_ranges

    def _rows_of(self, partition_ids: list[int]) -> DataFrame:
        partition_id = col(BATCH_ID_COLUMN)
        last_batch_id = when(
            partition_id < 0, call_function("div", -partition_id, lit(_MAX_BATCHES)) - 1
        )
        df = self.table.read().where(partition_id.isin(partition_ids))
        return df.withColumn(BATCH_ID_COLUMN, last_batch_id.otherwise(partition_id))


class UpsertTable(BatchTable):
    """A keyed, merge-on-read table in which each batch stores only the changed rows.

    Reads return the latest row per key, so upsert cost scales with batch size rather than table
    size. A row with ``is_removed`` set is a tombstone that deletes its key. Null is a valid key.
    """

    def __init__(
        self, warehouse: Warehouse, spec: TableSpec, keys: Sequence[str]
    ) -> None:
        super().__init__(
            warehouse,
            replace(spec, columns=f"{spec.columns}, {TOMBSTONE_COLUMN} boolean"),
        )
        self._keys = keys

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per non-deleted key, optionally prior to batch ``before``."""
        return _drop_tombstones(self._latest(self.history(before)))

    def lookup(
        self, keys_df: DataFrame, before: int, condition: Column | None = None
    ) -> DataFrame:
        """Return the rows of :meth:`read` that match ``keys_df`` and satisfy ``condition``.

        Filters are applied before deduplication, so the columns of ``keys_df`` must be immutable
        per key, and once a row satisfies ``condition``, all later rows for its key must too.
        """
        history_df = (
            self.history(before)
            if condition is None
            else self.history(before).where(condition)
        )
        if before:
            history_df = prefilter_by_ranges(history_df, keys_df, keys_df.columns[0])
        join_keys_df = keys_df.select(
            struct(*keys_df.columns).alias("_wanted")
        ).distinct()
        join_condition = struct(*keys_df.columns) == col("_wanted")
        return _drop_tombstones(
            self._latest(history_df.join(join_keys_df, join_condition, "left_semi"))
        )

    def _folded(self, df: DataFrame, is_oldest: bool) -> DataFrame:
        """Drop superseded rows, and also tombstones if no older partition remains."""
        return _drop_tombstones(self._latest(df)) if is_oldest else self._latest(df)

    def _latest(self, df: DataFrame) -> DataFrame:
        return keep_first(df, self._keys, [desc(BATCH_ID_COLUMN)])


def _decode_batch_range(partition_id: int) -> range:
    stop, start = (
        divmod(-partition_id, _MAX_BATCHES)
        if partition_id < 0
        else (partition_id + 1, partition_id)
    )
    return range(start, stop)


def _drop_tombstones(latest_df: DataFrame) -> DataFrame:
    return latest_df.where(~col(TOMBSTONE_COLUMN).eqNullSafe(True)).drop(
        BATCH_ID_COLUMN, TOMBSTONE_COLUMN
    )
