"""Standalone queries for each column function."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrays_zip, date_sub, inline

from loadstone.functions.lists import join_entries, join_entries_or_empty
from loadstone.functions.numbers import to_hundredths
from loadstone.functions.text import normalize
from loadstone.functions.times import (
    HOUR,
    MINUTE,
    elapsed_time,
    elapsed,
    parse_day_first_time,
    parse_iso_time,
)
from loadstone.functions.xml_records import xml_fields
from loadstone.plans.documents.collections import (
    EVENTS,
    RECOMMENDATIONS,
    REVIEWS,
    SESSIONS,
    TICKETS,
)
from loadstone.plans.documents.queries import documents
from loadstone.plans.files import pets
from loadstone.plans.sensors.loading import RELOAD_DAYS
from loadstone.plans.sensors.queries import read_raw_readings
from loadstone.session import ensure_min_parallelism
from loadstone.sources.datasets import read_dataset


def str_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase each event's search query."""
    term = normalize("details.query").alias("term")
    return documents(spark, data_dir, EVENTS).select("doc_seq", term)


def xml_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the trimmed text of each food's name and vitamin A elements; ``''`` if missing."""
    return _extract_food_fields(
        spark, data_dir, {"name": "name", "vitamin_a": "vitamins/a"}
    )


def xml_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract two trimmed attributes from each food's child elements; ``''`` if missing."""
    paths = {"serving_units": "serving@units", "calories_fat": "calories@fat"}
    return _extract_food_fields(spark, data_dir, paths)


def json_field_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each pet's birth year and photo as strings; ``''`` if missing or null."""
    flattened_df = pets.flatten_files(read_dataset(spark, data_dir, "pet_files"))
    return flattened_df.select(
        "file_id", inline(arrays_zip("rows.birthYear", "rows.photo"))
    )


def array_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages in each ticket document; null for a null array."""
    count = array_size("messages").alias("message_count")
    return documents(spark, data_dir, TICKETS).select("doc_seq", count)


def array_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each recommendation document's products into a string; null for a null array."""
    products = join_entries("recommended_products").alias("products")
    return documents(spark, data_dir, RECOMMENDATIONS).select("doc_seq", products)


def array_to_text_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review document's flags into a string; ``''`` for a null or empty array."""
    flags = join_entries_or_empty("flags").alias("flags_list")
    return documents(spark, data_dir, REVIEWS).select("doc_seq", flags)


def parse_timestamp_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's day-first timestamp string and its parsed value (null if invalid)."""
    noted_at = parse_day_first_time("noted_date").alias("noted_at")
    return read_raw_readings(spark, data_dir).select("id", "noted_date", noted_at)


def parse_timestamp_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's ISO timestamp string and its parsed UTC value (null if invalid)."""
    utc = parse_iso_time("timestamp").alias("utc")
    return documents(spark, data_dir, EVENTS).select("doc_seq", "timestamp", utc)


def date_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date part of each stored reading's timestamp alongside its ``date`` column."""
    readings = read_dataset(spark, data_dir, "stored_readings")
    return readings.select("id", elapsed_time("noted_date").alias("noted_on"), "date")


def date_minus_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored date and the reload cutoff for each room."""
    max_date = F.max("date")
    by_room = read_dataset(spark, data_dir, "stored_readings").groupBy("room_id")
    return by_room.agg(
        max_date.alias("max_date"), date_sub(max_date, RELOAD_DAYS).alias("cutoff")
    )


def duration_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session document's signed, unrounded duration in minutes and hours."""
    start = parse_iso_time("start_time")
    end = parse_iso_time("end_time")
    durations = elapsed(start, end, MINUTE).alias("minutes"), elapsed(
        start, end, HOUR
    ).alias("hours")
    return documents(spark, data_dir, SESSIONS).select("doc_seq", *durations)


def round_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert session hours to a decimal with scale 2, rounding half away from zero."""
    hours = to_hundredths("hours").alias("hours")
    return duration_between(spark, data_dir).select("doc_seq", hours)


def _extract_food_fields(
    spark: SparkSession, data_dir: str, paths: dict[str, str]
) -> DataFrame:
    files = ensure_min_parallelism(read_dataset(spark, data_dir, "nutrition_files"))
    return files.select("file_id", inline(xml_fields("body", "food", paths)))
