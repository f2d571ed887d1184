"""Helpers for building test inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadstone.operators import baskets, graphs, joins, ordered
from loadstone.plans.models import recommender
from loadstone.sources.datasets import SCHEMAS
from loadstone.sources.warehouse import Warehouse

FOLDER_KINDS = ["sample", "odd", "empty"]

# Maps DuckDB type names to their Spark equivalents where the two differ.
_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing fields with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or a dataset name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_data_dir(data_dir: Path, **datasets: Iterable[tuple | dict]) -> str:
    """Write every dataset as Parquet and return the directory. Omitted datasets are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, datasets.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, dataset: str) -> list[dict]:
    """Read a dataset's rows with PyArrow, bypassing Spark."""
    return pq.read_table(f"{data_dir}/{dataset}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the datasets in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.execute(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result matches the DuckDB query's column names, types and rows."""
    columns = [
        (name, dtype.lower())
        for name, dtype, *_ in run_sql(data_dir, f"DESCRIBE {sql}")
    ]
    assert result_df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in columns
    ]
    assert_rows(result_df, run_sql(data_dir, sql))


def assert_rows(result_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing doubles with a 1e-9 tolerance."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_row_sort_key)
        for rows in (result_df.collect(), expected)
    )
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small inputs: many partitions, salted keys, shuffle joins."""
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with (
        settings(spark, shuffle_conf),
        mock.patch.object(joins, "ROWS_PER_PIECE", 5),
        mock.patch.object(joins, "MAX_BROADCAST_BYTES", 0),
        mock.patch.object(ordered, "ROWS_PER_WINDOW", 5),
        mock.patch.object(baskets, "FEW_MEETINGS", 0),
        mock.patch.object(graphs, "MIN_PINNED_PER_TASK", 0),
        mock.patch.object(graphs, "EDGES_PER_TASK", 10),
        mock.patch.object(recommender, "PLACES_PER_BLOCK", 4),
    ):
        yield


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse from its files alone, simulating a new process with no metastore."""
    warehouse.spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
    return Warehouse(warehouse.spark, warehouse.location)


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Return a DataFrame whose tasks fail when they evaluate ``column``."""
    error = raise_error(lit("simulated failure"))
    return df.repartition(1).withColumn(column, error.cast(df.schema[column].dataType))


class Stopped(Exception):
    """Simulates a process being terminated externally."""


@contextmanager
def stop_at(owner: object, step: str) -> Iterator[None]:
    """Patch the function ``step`` of a class or module to raise :class:`Stopped` after it runs."""
    original = getattr(owner, step)

    def run_then_stop(*args: object, **kwargs: object) -> None:
        original(*args, **kwargs)
        raise Stopped(step)

    with mock.patch.object(owner, step, run_then_stop):
        yield


def _row_sort_key(row: tuple) -> tuple[list[str], list[str]]:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
