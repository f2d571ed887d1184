"""Standalone queries for each source and sink. Sink queries read back and return their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, from_json, isnotnull, lit, to_json

from loadstone.functions.json_values import (
    json_field,
    json_items,
    json_type,
    with_parsed_json,
)
from loadstone.functions.xml_records import xml_fields
from loadstone.operators.filters import trailing_window
from loadstone.plans.documents.collections import EVENTS, REVIEWS, SESSIONS
from loadstone.plans.documents.queries import documents
from loadstone.plans.sensors import cleaning, loading
from loadstone.plans.sensors.queries import (
    cleaned_readings,
    read_raw_readings,
    sensor_export,
    create_seeded_warehouse,
)
from loadstone.session import ensure_min_parallelism, create_scratch_dir
from loadstone.sources.csv_files import read_csv, write_csv
from loadstone.sources.datasets import read_dataset
from loadstone.sources.documents import FileStore
from loadstone.sources.warehouse import Table, Warehouse


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sensor CSV export, resolving columns by header."""
    return sensor_export(spark, data_dir).withColumn("temp", col("temp").cast("int"))


def scan_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each nutrition file is well-formed and count the foods under its root."""
    files = ensure_min_parallelism(read_dataset(spark, data_dir, "nutrition_files"))
    food_count = array_size(xml_fields("body", "food", {"name": "name"}))
    counts_df = files.withColumn("foods", food_count)
    return counts_df.select("file_id", isnotnull("foods").alias("well_formed"), "foods")


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pet file's JSON type (null if invalid) and the size of its ``pets`` array."""
    files = with_parsed_json(
        read_dataset(spark, data_dir, "pet_files"), "body", "document"
    )
    pet_count = array_size(json_items(json_field("document", "pets")))
    return files.select(
        "file_id", json_type("document").alias("json_type"), pet_count.alias("pets")
    )


def scan_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the session collection to JSON Lines and read back the full documents."""
    store = FileStore(spark, create_scratch_dir(spark))
    store.replace(SESSIONS.name, documents(spark, data_dir, SESSIONS))
    return store.read(SESSIONS.name)


def sink_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a JSON Lines collection with the events and read them back flattened."""
    store = FileStore(spark, create_scratch_dir(spark))
    store.replace(EVENTS.name, documents(spark, data_dir, EVENTS))
    return store.read(EVENTS.name).select("*", "details.*").drop("details")


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the reviews through CSV, including text with quotes, commas and line breaks."""
    reviews = documents(spark, data_dir, REVIEWS)
    output_dir = create_scratch_dir(spark)
    serialized_df = reviews.withColumn("flags", to_json("flags"))
    write_csv(serialized_df, output_dir)
    flags = from_json("flags", reviews.schema["flags"].dataType)
    return read_csv(spark, output_dir, serialized_df.schema).withColumn("flags", flags)


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a populated table a second time and return its rows, which stay unchanged."""
    warehouse = Warehouse.scratch(spark)
    _create_stored_readings_table(warehouse, data_dir)
    return warehouse.table(loading.READINGS).read()


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cleaned readings to the stored readings, matching columns by name."""
    table = _create_stored_readings_table(Warehouse.scratch(spark), data_dir)
    table.append(cleaned_readings(spark, data_dir))
    return table.read()


def sink_truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an unpartitioned readings table with the cleaned readings."""
    table = _create_stored_readings_table(Warehouse.scratch(spark), data_dir)
    table.replace(cleaned_readings(spark, data_dir))
    return table.read()


def delete_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete stored readings dated on or after the cutoff of the source's trailing window."""
    table = loading.get_or_create_readings_table(
        create_seeded_warehouse(spark, data_dir)
    )
    window = trailing_window(
        cleaned_readings(spark, data_dir), "date", loading.RELOAD_DAYS
    )
    table.delete_where(col("date") >= lit(window.cutoff))
    return table.read()


def sink_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize indoor reading counts by date and temperature as a table."""
    counts = cleaning.temperature_counts(read_raw_readings(spark, data_dir))
    return Warehouse.scratch(spark).rebuild("temperature_counts", counts).read()


def _create_stored_readings_table(warehouse: Warehouse, data_dir: str) -> Table:
    table = warehouse.table(loading.READINGS)
    table.append(read_dataset(warehouse.spark, data_dir, "stored_readings"))
    return table
