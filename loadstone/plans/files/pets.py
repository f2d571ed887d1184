"""Flatten JSON files holding an array of pets, and rank favourite foods by species."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    struct,
    transform,
    when,
)

from loadstone.functions.json_values import (
    json_field,
    json_items,
    json_members,
    json_string,
    json_strings,
    quote_huge_integers,
    with_parsed_json,
)
from loadstone.functions.lists import join_entries_or_empty
from loadstone.functions.text import normalize, text_or_empty
from loadstone.operators.ranking import top_k
from loadstone.session import ensure_min_parallelism

TEXT_KEYS = ["name", "species", "birthYear", "photo"]
PET_COLUMNS = [*TEXT_KEYS, "favFoods"]


def flatten_files(files: DataFrame) -> DataFrame:
    """Add ``rows``: one struct of string fields per pet, or null if the file is not valid JSON.

    Missing values become ``''``. A field of an unexpected type does not affect other fields or pets.
    """

    def flatten_pet(pet: Column) -> Column:
        text_fields = (text_or_empty(pet[key]).alias(key) for key in TEXT_KEYS)
        foods = join_entries_or_empty(json_strings(pet["favFoods"]), ";")
        return struct(*text_fields, foods.alias("favFoods"))

    rows = when(
        col("document").isNotNull(),
        coalesce(transform(_extract_pets(), flatten_pet), array()),
    )
    return _parse(files).withColumn("rows", rows).drop("document")


def rank_favourite_foods(files: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` foods per species by pet count, ignoring case and surrounding whitespace."""
    foods = array_distinct(transform(json_strings(col("pet")["favFoods"]), normalize))
    species = normalize(json_string(col("pet")["species"]))
    food_counts = (
        _parse(files)
        .select(explode(_extract_pets()).alias("pet"))
        .select(inline(array(struct(species.alias("species"), foods.alias("foods")))))
        .select("species", explode("foods").alias("food"))
        .where((col("species") != "") & (col("food") != ""))
        .groupBy("species", "food")
        .agg(count("*").alias("pets"))
    )
    ranked = top_k(food_counts, [desc("pets"), "food"], top_n, per=["species"])
    return ranked.select("species", "rank", "food", "pets")


def _parse(files: DataFrame) -> DataFrame:
    quoted = ensure_min_parallelism(files).withColumn(
        "document", quote_huge_integers("body")
    )
    return with_parsed_json(quoted, "document", "document")


def _extract_pets() -> Column:
    """Return the objects in the document's ``pets`` array, each as a map of its members."""
    return array_compact(
        transform(json_items(json_field("document", "pets")), json_members)
    )
