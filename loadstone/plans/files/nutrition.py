"""Flatten nutrition XML files to one row per food and compute nutrient reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from loadstone.functions.columns import evaluate_once
from loadstone.functions.numbers import parse_quantity
from loadstone.functions.xml_records import xml_records
from loadstone.session import ensure_min_parallelism

# Maps each output column to its XML path within a food element.
FOOD_PATHS = {
    "name": "name",
    "mfr": "mfr",
    "serving": "serving",
    "serving_units": "serving@units",
    "calories_total": "calories@total",
    "calories_fat": "calories@fat",
    "total_fat": "total-fat",
    "saturated_fat": "saturated-fat",
    "cholesterol": "cholesterol",
    "sodium": "sodium",
    "carb": "carb",
    "fiber": "fiber",
    "protein": "protein",
    "vitamin_a": "vitamins/a",
    "vitamin_c": "vitamins/c",
    "mineral_ca": "minerals/ca",
    "mineral_fe": "minerals/fe",
}
# Nutrient tags shared by the food and daily-values elements.
NUTRIENTS = [
    "total-fat",
    "saturated-fat",
    "cholesterol",
    "sodium",
    "carb",
    "fiber",
    "protein",
]


def flatten_files(files: DataFrame) -> DataFrame:
    """Add ``rows``: the food elements directly under each file's root, or null for malformed XML.

    Values are kept as trimmed strings, so ``1.50`` stays ``1.50``.
    """
    records = xml_records("body", ["food"], FOOD_PATHS)
    return ensure_min_parallelism(files).withColumn("rows", records["food"])


def extract_foods(files: DataFrame) -> DataFrame:
    """Return one row of string columns per food, skipping malformed files."""
    return ensure_min_parallelism(files).select(
        inline(xml_records("body", ["food"], FOOD_PATHS)["food"])
    )


def compute_daily_value_percentages(files: DataFrame) -> DataFrame:
    """Return each food's nutrient amounts and their percentages of the same file's daily values."""
    paths = {tag: tag for tag in ("name", *NUTRIENTS)}
    records = xml_records("body", ["daily-values", "food"], paths)
    nutrients = (
        struct(
            lit(nutrient).alias("nutrient"),
            parse_quantity(col("food")[nutrient]).alias("amount"),
            parse_quantity(col("daily")[nutrient]).alias("daily_value"),
        )
        for nutrient in NUTRIENTS
    )
    return (
        ensure_min_parallelism(files)
        .select("file_id", evaluate_once(records).alias("records"))
        .select(
            "file_id",
            get(col("records")["daily-values"], 0).alias("daily"),
            posexplode("records.food").alias("place", "food"),
        )
        .select("file_id", "place", "food.name", inline(array(*nutrients)))
        .select(
            "file_id",
            (col("place") + 1).alias("food_no"),
            "nutrient",
            "name",
            "amount",
            "daily_value",
            try_divide(100 * col("amount"), "daily_value").alias("daily_percent"),
        )
    )


def summarize_by_manufacturer(foods: DataFrame) -> DataFrame:
    """Return the food count, nutrient statistics and highest-calorie food per manufacturer."""
    calories = col("calories")
    calories_desc_key = when(calories.isNotNull(), struct(-calories, "name"))
    return (
        foods.withColumn("calories", parse_quantity("calories_total"))
        .groupBy("mfr")
        .agg(
            count("*").alias("foods"),
            avg(calories).alias("avg_calories"),
            F.max(calories).alias("max_calories"),
            avg(parse_quantity("sodium")).alias("avg_sodium"),
            avg(parse_quantity("protein")).alias("avg_protein"),
            F.min(calories_desc_key)["name"].alias("top_food"),
        )
    )
