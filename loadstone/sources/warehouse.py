"""Typed Parquet tables in the Spark catalog, with loads that are safe to retry.

The tables are external and share one root directory, so a session without a shared metastore can
recover them from that directory alone. Concurrent writes to a table are not supported.
"""

import atexit
import hashlib
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    nullif,
    substring_index,
)
from pyspark.sql.types import StructType

from loadstone.functions.columns import quoted
from loadstone.operators.checks import primary_key_audit
from loadstone.operators.dedup import drop_existing_keys
from loadstone.operators.reshape import conform_to_schema
from loadstone.session import create_scratch_dir
from loadstone.sources.counting import Metrics, write_with_metrics
from loadstone.sources.folders import Folder, safe_overwrite_writer

TARGET_FILE_BYTES = 128 * 2**20
SMALL_FILE_BYTES = 8 * 2**20
SPARE_FILES = 128

_VERSION_MARKER_PREFIX = "_version_"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema (as DDL) and optional primary key."""

    name: str
    columns: str
    key: str | None = None


class Warehouse:
    """A catalog database whose tables are stored under ``location``.

    The database is named after a hash of the location unless a name is given.
    """

    def __init__(
        self, spark: SparkSession, location: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.location = Folder(spark, location).uri
        digest = hashlib.sha256(self.location.encode()).hexdigest()[:12]
        self.database = quoted(database or f"loadstone_{digest}")
        managed_uri = self.path("_managed")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_sql_string_literal(managed_uri)}"
        )
        registered_uri = spark.catalog.getDatabase(self.database).locationUri
        if Folder(spark, unquote(registered_uri)).uri != managed_uri:
            raise ValueError(
                f"the database {self.database} belongs to another location"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared directory, removed on application exit."""
        warehouse = cls(spark, create_scratch_dir(spark))
        atexit.register(warehouse._unregister)
        return warehouse

    def path(self, name: str) -> str:
        """Return the location of a table or other output in the warehouse."""
        return f"{self.location}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether a table with this name has ever been created in the warehouse."""
        return Folder(self.spark, self.path(name)).exists()

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{self.database}.{quoted(name)}"

    def table(self, spec: TableSpec) -> "Table":
        """Get or create a table. An existing table is left unchanged."""
        return Table(self, spec)

    def partitioned_table(self, spec: TableSpec, by: str) -> "PartitionedTable":
        """Get or create a table partitioned by the date or numeric column ``by``."""
        return PartitionedTable(self, spec, by)

    def rebuild(self, name: str, rows: DataFrame) -> "Table":
        """Overwrite a table's schema and data with ``rows``. A failure preserves the old table."""
        slots = _BlueGreenSlots(self.spark, self.path(name))
        slots.stage(rows)
        slots.publish()
        table = self.table(TableSpec(name, rows.schema.toNullable().toDDL()))
        if table.read().dtypes != rows.dtypes:
            self.spark.sql(f"DROP TABLE {table.name}")
            table = self.table(table.spec)
        return table

    def read(self, name: str) -> DataFrame:
        """Read an unpartitioned table written by this or an earlier session."""
        if self.spark.catalog.tableExists(self.qualified(name)):
            return _refresh_and_read(self.spark, self.qualified(name))
        return self.spark.read.parquet(
            _BlueGreenSlots(self.spark, self.path(name)).live()
        )

    def _unregister(self) -> None:
        if self.spark.sparkContext._jsc is not None:
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.database} CASCADE")


class _CatalogTable:
    """Base class for partitioned and unpartitioned tables."""

    def __init__(
        self, warehouse: Warehouse, spec: TableSpec, location: str, layout: str
    ) -> None:
        self.spark = warehouse.spark
        self.spec = spec
        self.name = warehouse.qualified(spec.name)
        Folder(self.spark, location).create()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({spec.columns}) "
            f"USING parquet {layout} LOCATION {_sql_string_literal(location)}"
        )

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows written by other sessions."""
        return _refresh_and_read(self.spark, self.name)

    def add_columns(self, schema: StructType) -> None:
        """Add any columns in ``schema`` that the table lacks. Existing rows get null values."""
        existing_cols = set(self.read().columns)
        missing = StructType(
            [field for field in schema if field.name not in existing_cols]
        )
        if missing.fields:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({missing.toNullable().toDDL()})"
            )

    def _write(
        self,
        rows: DataFrame,
        write_fn: Callable[[DataFrame], None],
        aggregates: dict[str, Column],
    ) -> Metrics:
        schema = self.spark.table(self.name).schema
        return write_with_metrics(
            rows, lambda df: write_fn(conform_to_schema(df, schema)), **aggregates
        )


class Table(_CatalogTable):
    """An unpartitioned table with atomic overwrites."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec) -> None:
        self._slots = _BlueGreenSlots(warehouse.spark, warehouse.path(spec.name))
        super().__init__(warehouse, spec, self._slots.live(), layout="")
        if self._slots.version():
            self._point_at_live_slot()

    def replace(self, rows: DataFrame, **aggregates: Column) -> Metrics:
        """Overwrite all rows, keeping the schema. Readers see the old rows until this succeeds.

        If the table has a primary key, it is validated as non-null and unique before publishing.
        Returns the number of ``rows`` written, plus any ``aggregates``.
        """
        with primary_key_audit(rows, self.spec.key) as audited_df:
            metrics = self._write(audited_df, self._slots.stage, aggregates)
        self._slots.publish()
        self._point_at_live_slot()
        return metrics

    def append(self, rows: DataFrame, **aggregates: Column) -> Metrics:
        """Append rows, matching columns by name."""
        return self._write(rows, lambda df: df.write.insertInto(self.name), aggregates)

    def append_new(self, rows: DataFrame, *keys: str, **aggregates: Column) -> Metrics:
        """Append only rows whose ``keys`` are not in the table, so that retries are idempotent.

        The table is compacted first if earlier appends have left too many small files.
        """
        self._compact_if_scattered(keys)
        existing_df = self.read()
        new_df = (
            rows
            if existing_df.isEmpty()
            else drop_existing_keys(rows, existing_df, keys)
        )
        return self.append(new_df, **aggregates)

    def _compact_if_scattered(self, keys: Sequence[str]) -> None:
        """Compact excess small files into large ones, sorted by key for data skipping.

        The file count threshold grows with table size, which bounds the amortized rewrite cost per
        small file. Readers see the old files until the new ones are complete.
        """
        file_count, total_bytes = Folder(self.spark, self._slots.live()).usage()
        if file_count > SPARE_FILES + total_bytes / SMALL_FILE_BYTES:
            # Merge schemas to preserve any columns added by another session.
            existing_df = self.spark.read.parquet(self._slots.live(), mergeSchema=True)
            repartitioned_df = existing_df.repartitionByRange(
                math.ceil(total_bytes / TARGET_FILE_BYTES), *keys
            )
            self._slots.stage(repartitioned_df.sortWithinPartitions(*keys))
            self._slots.publish()
            self._point_at_live_slot()

    def _point_at_live_slot(self) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {_sql_string_literal(self._slots.live())}"
        )


class PartitionedTable(_CatalogTable):
    """A table updated by overwriting whole partitions, leaving other partitions untouched.

    Spark stages an overwrite and commits it only when every task has succeeded.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec, by: str) -> None:
        self.by = by
        location = warehouse.path(spec.name)
        location_exists = Folder(warehouse.spark, location).exists()
        is_registered = warehouse.spark.catalog.tableExists(
            warehouse.qualified(spec.name)
        )
        layout = (
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({quoted(by)})"
        )
        super().__init__(warehouse, spec, location, layout)
        if location_exists and not is_registered:
            self.spark.catalog.recoverPartitions(self.name)

    def partitions(self) -> DataFrame:
        """Return the partition values from the catalog, without scanning the data."""
        raw_value = nullif(substring_index("partition", "=", -1), lit(_NULL_PARTITION))
        value = raw_value.cast(self.spark.table(self.name).schema[self.by].dataType)
        return self.spark.sql(f"SHOW PARTITIONS {self.name}").select(
            value.alias(self.by)
        )

    def overwrite_partitions(self, rows: DataFrame, **aggregates: Column) -> Metrics:
        """Overwrite only the partitions present in ``rows``."""
        return self._write(
            rows, lambda df: df.write.insertInto(self.name, overwrite=True), aggregates
        )

    def replace_where(self, rows: DataFrame, condition: Column) -> int:
        """Replace all partitions matching ``condition`` with the ``rows`` that match it.

        A dynamic overwrite alone would keep partitions missing from ``rows``, so these are
        truncated and dropped afterwards. Returns the number of rows written.
        """
        existing_partitions = self._partition_names(condition)
        # Rebalancing produces few files per partition while still splitting skewed partitions.
        rebalanced_df = rows.where(condition).hint("rebalance", self.by)
        partition_names = collect_set(
            coalesce(col(self.by).cast("string"), lit(_NULL_PARTITION))
        )
        metrics = self.overwrite_partitions(rebalanced_df, names=partition_names)
        self._empty(
            name for name in existing_partitions if name not in metrics["names"]
        )
        return metrics["rows"]

    def delete_where(self, condition: Column) -> int:
        """Delete the partitions matching ``condition`` and return the number of rows deleted."""
        deleted_count = self.read().where(condition).count()
        self.drop_where(condition)
        return deleted_count

    def drop_where(self, condition: Column) -> None:
        """Like :meth:`delete_where`, but skip the row count to avoid a scan."""
        self._empty(self._partition_names(condition))

    def _partition_names(self, condition: Column) -> list[str]:
        """Return the names of partitions matching ``condition``, in ascending order of value."""
        matching_df = (
            self.partitions().where(condition).coalesce(1).sortWithinPartitions(self.by)
        )
        names = matching_df.select(col(self.by).cast("string")).collect()
        return [name or _NULL_PARTITION for (name,) in names]

    def _empty(self, names: Iterable[str]) -> None:
        values = (
            "NULL" if name == _NULL_PARTITION else _sql_string_literal(name)
            for name in names
        )
        partition_specs = [
            f"PARTITION ({quoted(self.by)} = {value})" for value in values
        ]
        if not partition_specs:
            return
        # Truncate first: dropped external partitions keep their files, which reappear if re-added.
        nulls = ", ".join("NULL" for _ in self.spark.table(self.name).columns[:-1])
        for partition_spec in partition_specs:
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {partition_spec} SELECT {nulls} WHERE false"
            )
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(partition_specs)}"
        )


class _BlueGreenSlots:
    """Two alternating data directories for a table, as in a blue-green deployment.

    New data is staged in the inactive directory. A marker file, written last, makes it live.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location

    def version(self) -> int:
        markers = Folder(self._spark, self._location).names(
            f"*/{_VERSION_MARKER_PREFIX}*"
        )
        return max(
            (int(marker.removeprefix(_VERSION_MARKER_PREFIX)) for marker in markers),
            default=0,
        )

    def live(self) -> str:
        return self._slot(self.version())

    def stage(self, rows: DataFrame) -> None:
        safe_overwrite_writer(rows, self._slot(self.version() + 1)).format(
            "parquet"
        ).save()

    def publish(self) -> None:
        version = self.version() + 1
        Folder(self._spark, self._slot(version)).touch(
            f"{_VERSION_MARKER_PREFIX}{version}"
        )

    def _slot(self, version: int) -> str:
        return f"{self._location}/{'green' if version % 2 else 'blue'}"


def _refresh_and_read(spark: SparkSession, table_name: str) -> DataFrame:
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def _sql_string_literal(value: str) -> str:
    """Escape and quote a SQL string literal for DDL clauses that cannot be parameterized."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
