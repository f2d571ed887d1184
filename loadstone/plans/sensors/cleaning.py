"""Clean the raw sensor export and rank the hottest and coldest days."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnull, lit, when

from loadstone.functions.columns import evaluate_once
from loadstone.functions.numbers import round_half_even, sum_or_zero
from loadstone.functions.text import matches_label, text_or_empty
from loadstone.functions.times import elapsed_time, parse_day_first_time
from loadstone.operators.filters import TrailingWindow, trailing_window, filter_by_label
from loadstone.operators.percentiles import Bounds, percentile_bounds
from loadstone.operators.ranking import top_k
from loadstone.session import ensure_min_parallelism, materialize, run_concurrently
from loadstone.sources.csv_files import read_csv, write_csv
from loadstone.sources.datasets import SCHEMAS

log = logging.getLogger(__name__)

RAW_SCHEMA = SCHEMAS["sensor_readings"]
CLEANED_SCHEMA = SCHEMAS["stored_readings"]
RANKED_DAYS = 5
REJECTED_DIR = "_rejected"

# Maps sensor CSV headers to column names where the two differ.
HEADER_TO_COLUMN = {"room_id/id": "room_id", "out/in": "out_in"}
COLUMN_TO_HEADER = {column: header for header, column in HEADER_TO_COLUMN.items()}


@dataclass(frozen=True)
class CleaningReport:
    """Summary of the cleaned output. ``undated_rows`` have a missing or unparseable timestamp."""

    bounds: Bounds
    kept_rows: int
    undated_rows: int
    first_date: date | None
    last_date: date | None


def read_sensor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw sensor CSV by header name, allowing fractional temperatures and multiline values.

    Lines that do not match the header or schema are dropped; see :func:`write_rejected_lines`.
    """
    return (
        _read_lines(spark, path, RAW_SCHEMA, "misfit")
        .where(isnull("misfit"))
        .drop("misfit")
    )


def write_rejected_lines(spark: SparkSession, path: str, output: str) -> int:
    """Write the malformed lines that :func:`read_sensor_csv` drops to ``<output>/_rejected``."""
    malformed_lines = (
        _read_lines(spark, path, RAW_SCHEMA, "misfit").select("misfit").dropna()
    )
    num_rejected = write_csv(malformed_lines, f"{output}/{REJECTED_DIR}")["rows"]
    if num_rejected:
        log.warning(
            "%d lines of %s do not fit; see %s/%s",
            num_rejected,
            path,
            output,
            REJECTED_DIR,
        )
    return num_rejected


def read_cleaned_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_cleaned_csv`, rounding temperatures to whole degrees."""
    readings = _read_lines(spark, path, CLEANED_SCHEMA)
    return readings.withColumn("temp", F.round("temp").cast("int"))


def filter_indoor(readings: DataFrame) -> DataFrame:
    """Return only the readings from indoor sensors."""
    return filter_by_label(readings, "out_in", "in")


def clean(readings: DataFrame, bounds: Bounds | None = None) -> DataFrame:
    """Filter to indoor readings within the bounds, parse timestamps and add a ``date`` column.

    The bounds default to the indoor 5th and 95th percentiles. Duplicates and rows with unparseable
    timestamps count towards the percentiles and are retained; the latter get a null timestamp
    and date.
    """
    indoor = filter_indoor(readings)
    bounds = bounds or percentile_bounds(indoor, "temp")
    return (
        indoor.where(bounds.contain("temp"))
        .withColumn("noted_date", evaluate_once(parse_day_first_time("noted_date")))
        .withColumn("date", elapsed_time("noted_date"))
    )


def clean_with_window(
    readings: DataFrame, days: int
) -> tuple[DataFrame, TrailingWindow]:
    """Return cleaned readings and their trailing window, computing bounds and window in one scan."""
    counts = materialize(temperature_counts(readings))
    bounds = percentile_bounds(counts, "temp", weight="readings")
    window = trailing_window(counts.where(bounds.contain("temp")), "date", days)
    return clean(readings, bounds), window


def write_cleaned_csv(
    readings: DataFrame, path: str, *, parse_once: bool = False
) -> CleaningReport:
    """Clean raw readings and write them as CSV with the export's headers, overwriting ``path``.

    Computing the bounds and writing the output each scan the input. Set ``parse_once`` for CSV
    input, where every scan fully parses each line, to materialize the indoor rows for both scans.
    """
    indoor = (
        materialize(filter_indoor(readings)) if parse_once else filter_indoor(readings)
    )
    bounds = percentile_bounds(indoor, "temp")
    temp_int = col("temp").try_cast("long")
    temp_str = when(temp_int == col("temp"), temp_int.cast("string")).otherwise(
        text_or_empty("temp")
    )
    cleaned = clean(ensure_min_parallelism(indoor), bounds).withColumn("temp", temp_str)
    metrics = write_csv(
        cleaned.withColumnsRenamed(COLUMN_TO_HEADER),
        path,
        undated_rows=count_if(col("date").isNull()),
        first_date=F.min("date"),
        last_date=F.max("date"),
    )
    report = CleaningReport(bounds, metrics.pop("rows"), **metrics)
    log.info("cleaned readings: %s", report)
    return report


def temperature_counts(readings: DataFrame) -> DataFrame:
    """Count indoor ``readings`` by date and temperature, including those with a null date.

    Both the percentile bounds and the daily means are derived from this small aggregate, so the
    raw readings are scanned only once, in batch or streaming mode.
    """
    day = elapsed_time(parse_day_first_time("noted_date"))
    return (
        filter_indoor(readings)
        .groupBy(day.alias("date"), "temp")
        .agg(count("*").alias("readings"))
    )


def extreme_days_from_counts(counts: DataFrame, days: int = RANKED_DAYS) -> DataFrame:
    """Rank the days from :func:`temperature_counts` by mean temperature, excluding outliers."""
    counts = materialize(counts)
    bounds = percentile_bounds(counts, "temp", weight="readings")
    weighted_mean = F.sum(col("temp") * col("readings")) / F.sum("readings")
    daily = (
        counts.where(bounds.contain("temp") & col("date").isNotNull())
        .groupBy("date")
        .agg(round_half_even(weighted_mean).alias("avg_temp"))
    )
    return rank_days(daily, days)


def rank_days(daily: DataFrame, days: int, per: Sequence[str] = ()) -> DataFrame:
    """Return the hottest and coldest ``days`` by ``avg_temp``, breaking ties by earliest date."""
    exploded = daily.withColumn("kind", explode(lit(["hottest", "coldest"])))
    sort_key = when(col("kind") == "hottest", -col("avg_temp")).otherwise(
        col("avg_temp")
    )
    ranked = top_k(exploded, [sort_key, "date"], days, per=[*per, "kind"])
    return ranked.select(*per, "kind", "rank", "date", "avg_temp")


def write_extreme_days(
    readings: DataFrame, output: str, days: int = RANKED_DAYS
) -> DataFrame:
    """Rank days from raw readings and write CSVs to ``<output>/{hottest,coldest}_days``."""
    ranking = materialize(
        extreme_days_from_counts(temperature_counts(readings), days).coalesce(1)
    )

    def write(kind: str) -> None:
        sorted_days = ranking.where(col("kind") == kind).sortWithinPartitions("rank")
        write_csv(sorted_days.select("date", "avg_temp"), f"{output}/{kind}_days")

    run_concurrently(
        readings.sparkSession, [partial(write, "hottest"), partial(write, "coldest")]
    )
    return ranking


def compute_run_metrics(readings: DataFrame) -> DataFrame:
    """Compute one row of metrics covering each stage of :func:`clean`, in a single scan."""
    is_indoor = matches_label("out_in", "in")
    day = when(is_indoor, elapsed_time(parse_day_first_time("noted_date")))
    grouped = readings.groupBy(is_indoor.alias("inside"), day.alias("date"), "temp")
    counts = materialize(grouped.count())
    bounds = percentile_bounds(counts.where("inside"), "temp", weight="count")
    is_retained = col("inside") & bounds.contain("temp")

    def count_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    return counts.agg(
        sum_or_zero("count").alias("input_rows"),
        count_where(col("inside")).alias("indoor_rows"),
        *(bound.alias(name) for name, bound in bounds.columns().items()),
        count_where(is_retained).alias("kept_rows"),
        (count_where(col("inside")) - count_where(is_retained)).alias("removed_rows"),
        count_where(is_retained & col("date").isNull()).alias("undated_rows"),
        F.min(when(is_retained, col("date"))).alias("first_date"),
        F.max(when(is_retained, col("date"))).alias("last_date"),
    )


def _read_lines(
    spark: SparkSession, path: str, schema: str, misfits: str | None = None
) -> DataFrame:
    read_schema = schema.replace("temp int", "temp double")
    return read_csv(spark, path, read_schema, renames=HEADER_TO_COLUMN, misfits=misfits)
