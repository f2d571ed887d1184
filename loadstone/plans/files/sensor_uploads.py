"""Validate and ingest sensor CSV uploads, whose headers may differ between files."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    array_size,
    arrays_zip,
    col,
    count_if,
    explode,
    get,
    inline,
    lit,
    nullif,
    posexplode,
    when,
)

from loadstone.functions.columns import evaluate_once
from loadstone.functions.csv_lines import split_fields, split_lines
from loadstone.functions.numbers import parse_int
from loadstone.operators.reshape import union_by_name
from loadstone.plans.sensors.cleaning import COLUMN_TO_HEADER, RAW_SCHEMA
from loadstone.session import cached, ensure_min_parallelism
from loadstone.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

READING_COLUMNS = ["id", "room_id", "noted_date", "temp", "out_in"]

UPLOADS = TableSpec("sensor_uploads", f"file_id bigint, line_no int, {RAW_SCHEMA}")
QUARANTINE = TableSpec(
    "sensor_uploads_quarantine",
    "file_id bigint, line_no int, verdict string, line string",
)


@dataclass(frozen=True)
class IngestReport:
    """Number of lines that one run appended to the typed table and the quarantine table."""

    loaded: int
    quarantined: int


def validate_lines(files: DataFrame) -> DataFrame:
    """Return every data line with its ``verdict`` and, for ``ok`` lines, the typed fields.

    ``bad_shape`` means an unclosed quote or a field count that differs from the header's.
    ``bad_temp`` means ``temp`` is not a 32-bit integer. Empty fields and missing columns are null.
    """
    raw_fields = {
        name: _get_field(COLUMN_TO_HEADER.get(name, name)) for name in READING_COLUMNS
    }
    verdict = (
        when(~_matches_header_length(), "bad_shape")
        .when(col("temp").isNotNull() & parse_int("temp").isNull(), "bad_temp")
        .otherwise("ok")
    )
    valid_fields = (
        when(col("verdict") == "ok", col(name)).alias(name) for name in raw_fields
    )
    return (
        _extract_data_lines(_with_header(files))
        .withColumns(raw_fields)
        .withColumns({"verdict": verdict, "temp": parse_int("temp")})
        .select("file_id", "line_no", "verdict", *valid_fields, "line")
    )


def ingest(files: DataFrame, warehouse: Warehouse) -> IngestReport:
    """Append valid lines to ``sensor_uploads`` and quarantine invalid lines as raw text.

    Lines are keyed by file and line number, so ingesting the same files again is idempotent.
    """
    is_valid = col("verdict") == "ok"
    key_columns = ("file_id", "line_no")
    with cached(
        validate_lines(files).withColumn("line", when(~is_valid, col("line")))
    ) as lines:
        report = IngestReport(
            warehouse.table(UPLOADS).append_new(lines.where(is_valid), *key_columns)[
                "rows"
            ],
            warehouse.table(QUARANTINE).append_new(
                lines.where(~is_valid), *key_columns
            )["rows"],
        )
    log.info("ingested sensor uploads: %s", report)
    return report


def infer_types(files: DataFrame) -> DataFrame:
    """Infer one type per column name across all files, with a count of each value type.

    Malformed lines and repeated header lines are ignored.
    """
    files_with_header = _with_header(files)
    value = col("fields")
    value_type = (
        when(value == "", "empty")
        .when(value.rlike(r"\A[+-]?\d{1,18}\z"), "integer")
        .when(value.rlike(r"\A[+-]?\d+\.\d+\z"), "decimal")
        .otherwise("text")
    )
    values = (
        _extract_data_lines(files_with_header)
        .where(_matches_header_length() & (col("line") != col("header_line")))
        .select(inline(arrays_zip("header", "fields")))
        .select(col("header").alias("column_name"), value_type.alias("kind"))
    )
    column_names = files_with_header.select(
        explode(array_distinct("header")).alias("column_name")
    )
    type_names = ("empty", "integer", "decimal", "text")
    inferred_type = (
        when(col("text_values") > 0, "string")
        .when(col("decimal_values") > 0, "double")
        .when(col("integer_values") > 0, "bigint")
        .otherwise("string")
    )
    return (
        union_by_name([values, column_names])
        .groupBy("column_name")
        .agg(
            count_if(col("kind").isNull()).alias("files"),
            *(
                count_if(col("kind") == name).alias(f"{name}_values")
                for name in type_names
            ),
        )
        .withColumn("inferred_type", inferred_type)
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Split each file into lines and parse the first non-empty line as its header."""
    return (
        ensure_min_parallelism(files)
        .select("file_id", evaluate_once(split_lines("body")).alias("lines"))
        .withColumn("header_line", get(array_remove("lines", ""), 0))
        .withColumn(
            "header_no", evaluate_once(array_position("lines", col("header_line")))
        )
        .withColumn("header", split_fields("header_line"))
    )


def _extract_data_lines(files_with_header: DataFrame) -> DataFrame:
    """Return the non-empty lines after the header. Each row includes its header to avoid a join."""
    return (
        files_with_header.select("*", posexplode("lines").alias("place", "line"))
        .withColumn("line_no", col("place") + 1)
        .where((col("line_no") > col("header_no")) & (col("line") != ""))
        .withColumn("fields", evaluate_once(split_fields("line")))
    )


def _matches_header_length() -> Column:
    return (array_size("fields") == array_size("header")).eqNullSafe(True)


def _get_field(name: str) -> Column:
    index = array_position("header", name).cast("int") - 1
    return nullif(get("fields", index), lit(""))
