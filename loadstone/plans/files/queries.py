"""Run the file jobs end to end on a data directory, writing outputs to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadstone.operators.reshape import union_by_name
from loadstone.operators.splitting import split_by_range
from loadstone.plans.files import event_export, nutrition, pets, sensor_uploads
from loadstone.plans.files.evolving_events import EvolvingEventsTable
from loadstone.plans.files.flat_output import read_flattened, write_flattened
from loadstone.session import create_scratch_dir
from loadstone.sources.datasets import read_dataset
from loadstone.sources.warehouse import TableSpec, Warehouse


def flatten_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nutrition XML files into a CSV of foods and read it back."""
    output_dir = create_scratch_dir(spark)
    write_flattened(
        nutrition.flatten_files(read_dataset(spark, data_dir, "nutrition_files")),
        output_dir,
    )
    return read_flattened(spark, output_dir, nutrition.FOOD_PATHS)


def flatten_pets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON files into a CSV of pets and read it back."""
    output_dir = create_scratch_dir(spark)
    write_flattened(
        pets.flatten_files(read_dataset(spark, data_dir, "pet_files")), output_dir
    )
    return read_flattened(spark, output_dir, pets.PET_COLUMNS)


def food_daily_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each food's nutrients as percentages of the daily values in its file."""
    return nutrition.compute_daily_value_percentages(
        read_dataset(spark, data_dir, "nutrition_files")
    )


def maker_nutrition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the foods by manufacturer."""
    foods = nutrition.extract_foods(read_dataset(spark, data_dir, "nutrition_files"))
    return nutrition.summarize_by_manufacturer(foods)


def pet_favourite_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five favourite foods of each species."""
    return pets.rank_favourite_foods(read_dataset(spark, data_dir, "pet_files"))


def ingest_sensor_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sensor uploads and return all loaded and quarantined lines."""
    warehouse = Warehouse.scratch(spark)
    sensor_uploads.ingest(read_dataset(spark, data_dir, "sensor_files"), warehouse)
    lines = _union_loaded_and_quarantined(
        warehouse, sensor_uploads.UPLOADS, sensor_uploads.QUARANTINE
    )
    return lines.select(
        "file_id", "line_no", "verdict", *sensor_uploads.READING_COLUMNS
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each sensor upload column, with the supporting value counts."""
    return sensor_uploads.infer_types(read_dataset(spark, data_dir, "sensor_files"))


def ingest_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event export and return all loaded and quarantined lines."""
    warehouse = Warehouse.scratch(spark)
    event_export.ingest(read_dataset(spark, data_dir, "event_lines"), warehouse)
    lines = _union_loaded_and_quarantined(
        warehouse, event_export.EXPORTED_EVENTS, event_export.QUARANTINE
    )
    return lines.select("line_id", "verdict", *event_export.DECLARED_FIELDS)


def export_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field paths and JSON types observed in the event export."""
    return event_export.profile_fields(read_dataset(spark, data_dir, "event_lines"))


def evolve_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event export in batches, evolving the schema to one column per key."""
    events = EvolvingEventsTable(Warehouse.scratch(spark))
    for batch in split_by_range(
        read_dataset(spark, data_dir, "event_lines"), "line_id"
    ):
        events.append(batch)
    return events.read()


def _union_loaded_and_quarantined(
    warehouse: Warehouse, target: TableSpec, quarantine: TableSpec
) -> DataFrame:
    valid_lines = warehouse.read(target.name).withColumn("verdict", lit("ok"))
    return union_by_name([valid_lines, warehouse.read(quarantine.name)])
