"""Shared streaming infrastructure: the landing zone, checkpointing and query startup."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadstone.sources.batches import BATCHES_PER_COMPACTION, BatchTable
from loadstone.sources.datasets import SCHEMAS
from loadstone.sources.folders import Folder
from loadstone.sources.warehouse import Warehouse

# Keep streaming state on disk and checkpoint only each micro-batch's changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Inbox:
    """A file source where fully written files land in ``<location>/<dataset>``.

    ``batch_bytes`` splits a backlog into micro-batches of roughly that size. A delivery may then
    span several batches, so only jobs that do not depend on input order support it.
    """

    spark: SparkSession
    location: str
    format: str = "parquet"
    batch_bytes: int | None = None

    def stream(self, dataset: str) -> DataFrame:
        """Read a dataset as a stream, using its declared schema."""
        folder = self._folder(dataset)
        folder.create()
        reader = self.spark.readStream.format(self.format).schema(SCHEMAS[dataset])
        size_options = (
            {"maxBytesPerTrigger": self.batch_bytes} if self.batch_bytes else {}
        )
        return reader.load(folder.uri, recursiveFileLookup=True, **size_options)

    def deliver(self, dataset: str, rows: DataFrame) -> None:
        """Append rows to a dataset atomically, so no batch sees only the later files."""
        self.release(dataset, self.pack(rows))

    def pack(self, rows: DataFrame) -> Folder:
        """Write rows to a staging directory that is not visible to streams."""
        staging_dir = self._folder(f"_packing/{uuid.uuid4().hex}")
        rows.write.format(self.format).save(staging_dir.uri)
        return staging_dir

    def release(self, dataset: str, staging_dir: Folder) -> None:
        """Publish staged files by moving them into the dataset's directory."""
        staging_dir.move_into(self._folder(dataset))

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.location}/{name}")


class StreamJob(ABC):
    """Base class for streaming jobs that update warehouse tables with exactly-once semantics.

    On restart, Spark replays the uncommitted batch with the same rows and batch ID. ``apply``
    therefore reads its tables as they were before that batch and overwrites that batch's partition.
    """

    name: str
    output_mode = "append"
    needs_arrival_order = False
    settings: Mapping[str, str] = {}

    def __init__(self, landing_zone: Inbox, warehouse: Warehouse) -> None:
        if self.needs_arrival_order and landing_zone.batch_bytes:
            raise ValueError(
                f"{self.name} needs whole deliveries, so its batches cannot be cut"
            )
        self.inbox = landing_zone
        self.warehouse = warehouse

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's stored result as of the latest batch."""

    def batch_tables(self) -> list[BatchTable]:
        """Return the tables that gain a partition per batch and need periodic compaction."""
        return []

    def start(self, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint with trigger interval ``every``, or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        spark = self.inbox.spark
        # State partitions are never coalesced, and each one writes files in every batch.
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        with _with_default_settings(spark, {**shuffle_settings, **self.settings}):
            return (
                self.stream()
                .writeStream.outputMode(self.output_mode)
                .option(
                    "checkpointLocation",
                    self.warehouse.path(f"_checkpoints/{self.name}"),
                )
                .trigger(**trigger)
                .foreachBatch(self._run_batch)
                .start()
            )

    def catch_up(self) -> None:
        """Process all available input, blocking until done."""
        self.start().awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in self.batch_tables():
                table.compact()


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set missing session configs so a streaming query inherits them at startup."""
    missing_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in missing_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in missing_keys:
            spark.conf.unset(name)
