"""End-to-end sensor jobs that read from a data directory and write to scratch space."""

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadstone.operators.joins import salted_join
from loadstone.plans.sensors import cleaning, loading, rooms
from loadstone.session import (
    ensure_min_parallelism,
    run_concurrently,
    create_scratch_dir,
)
from loadstone.sources.csv_files import write_csv
from loadstone.sources.datasets import read_dataset
from loadstone.sources.warehouse import Warehouse

Source = TypeVar("Source")


def read_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ``sensor_readings`` dataset."""
    return read_dataset(spark, data_dir, "sensor_readings")


def cleaned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned readings without writing them."""
    return cleaning.clean(read_raw_readings(spark, data_dir))


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with its readings table seeded from ``stored_readings``."""
    warehouse = Warehouse.scratch(spark)
    loading.load_full(read_dataset(spark, data_dir, "stored_readings"), warehouse)
    return warehouse


def sensor_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw readings in the CSV export format and read them back by header name."""
    readings = ensure_min_parallelism(read_raw_readings(spark, data_dir))
    csv_dir = create_scratch_dir(spark)
    write_csv(readings.withColumnsRenamed(cleaning.COLUMN_TO_HEADER), csv_dir)
    return cleaning.read_sensor_csv(spark, csv_dir)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the CSV export, write the result as CSV and read it back."""
    return _round_trip_cleaned_csv(sensor_export(spark, data_dir), parse_once=True)


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hottest and five coldest days by indoor temperature, excluding outliers."""
    return cleaning.write_extreme_days(
        read_raw_readings(spark, data_dir), create_scratch_dir(spark)
    )


def sensor_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics on the rows filtered, removed and retained at each cleaning stage."""
    return cleaning.compute_run_metrics(read_raw_readings(spark, data_dir))


def load_readings_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load from the cleaned CSV and return the target table."""
    cleaned, warehouse = _prepare_source_and_target(
        spark, data_dir, _round_trip_cleaned_csv
    )
    loading.load_full(cleaned, warehouse)
    return loading.get_or_create_readings_table(warehouse).read()


def load_readings_incremental(
    spark: SparkSession, data_dir: str, days: int = loading.RELOAD_DAYS
) -> DataFrame:
    """Reload the trailing window and return the target table."""
    clean = partial(cleaning.clean_with_window, days=days)
    (cleaned, window), warehouse = _prepare_source_and_target(spark, data_dir, clean)
    loading.load_window(cleaned, warehouse, window)
    return loading.get_or_create_readings_table(warehouse).read()


def resume_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a trailing load failing after its delete, resume it and return the run record."""
    clean = partial(cleaning.clean_with_window, days=loading.RELOAD_DAYS)
    (cleaned, window), warehouse = _prepare_source_and_target(spark, data_dir, clean)
    interrupted_run = loading.begin_trailing_load(window, warehouse, audit=True)
    loading.get_or_create_readings_table(warehouse).delete_where(
        interrupted_run.window()
    )

    reopened_warehouse = Warehouse(spark, warehouse.location)
    loading.load_window(cleaned, reopened_warehouse, window, audit=True)
    runs = reopened_warehouse.table(loading.LOAD_RUNS).read()
    return runs.where(col("rows_after").isNotNull()).drop("run_no")


def backfill_readings(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 2, 12),
    last: date = date(2024, 2, 18),
) -> DataFrame:
    """Backfill dates ``first`` to ``last`` inclusive and return the target table."""
    cleaned, warehouse = _prepare_source_and_target(spark, data_dir, cleaning.clean)
    loading.backfill(cleaned, warehouse, first, last)
    return loading.get_or_create_readings_table(warehouse).read()


def merge_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert readings by id and return the target table with each row's ``outcome``."""
    cleaned, warehouse = _prepare_source_and_target(spark, data_dir, cleaning.clean)
    outcomes = loading.merge(cleaned, warehouse).outcomes
    merged = loading.get_or_create_readings_table(warehouse).read()
    return salted_join(merged, outcomes, ["id"], "left").fillna({"outcome": "kept"})


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the target's missing and surplus rows per day, relative to the cleaned source."""
    target = read_dataset(spark, data_dir, "stored_readings")
    return loading.compute_drift(cleaned_readings(spark, data_dir), target)


def room_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data mart of daily indoor temperatures per room."""
    mart = rooms.compute_daily_temperature(cleaned_readings(spark, data_dir))
    return Warehouse.scratch(spark).rebuild("dm_room_daily_temperature", mart).read()


def room_extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hottest and five coldest days for each room."""
    return rooms.rank_extreme_days_per_room(cleaned_readings(spark, data_dir))


def trim_readings_per_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indoor readings within each room's percentile bounds."""
    return rooms.trim_outliers_per_room(read_raw_readings(spark, data_dir))


def indoor_outdoor_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room's daily indoor and outdoor median temperatures and their difference."""
    return rooms.compute_indoor_outdoor_gap(read_raw_readings(spark, data_dir))


def room_weather_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of each room's indoor temperature to the outdoor temperature."""
    return rooms.fit_weather_response(indoor_outdoor_gap(spark, data_dir))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than a day in each room's readings."""
    return rooms.detect_outages(read_raw_readings(spark, data_dir))


def resample_readings_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample indoor readings to an hourly series per room, filling short gaps."""
    return rooms.resample_hourly(cleaned_readings(spark, data_dir))


def room_normal_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room's indoor temperature range using iterative three-sigma clipping."""
    return rooms.compute_normal_ranges(read_raw_readings(spark, data_dir))


def _round_trip_cleaned_csv(
    readings: DataFrame, *, parse_once: bool = False
) -> DataFrame:
    csv_dir = create_scratch_dir(readings.sparkSession)
    cleaning.write_cleaned_csv(readings, csv_dir, parse_once=parse_once)
    return cleaning.read_cleaned_csv(readings.sparkSession, csv_dir)


def _prepare_source_and_target(
    spark: SparkSession, data_dir: str, prepare: Callable[[DataFrame], Source]
) -> tuple[Source, Warehouse]:
    """Concurrently prepare the load source from raw readings and seed the target warehouse."""
    source, warehouse = run_concurrently(
        spark,
        [
            lambda: prepare(read_raw_readings(spark, data_dir)),
            lambda: create_seeded_warehouse(spark, data_dir),
        ],
    )
    return source, warehouse
