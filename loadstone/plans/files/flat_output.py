"""Read and write flattening job output: a CSV of string columns, plus the rejected files."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, when

from loadstone.session import cached
from loadstone.sources.counting import write_with_metrics
from loadstone.sources.csv_files import read_csv, write_csv
from loadstone.sources.folders import safe_overwrite_writer

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FlatteningReport:
    """Counts of rows written and files rejected by a flattening job."""

    rows: int
    rejected_files: int


def write_flattened(flattened_df: DataFrame, output_dir: str) -> FlatteningReport:
    """Overwrite ``<output_dir>/rows`` with a CSV and ``<output_dir>/rejected`` with malformed files.

    ``flattened_df`` has one row per file, with a null ``rows`` array if the file failed to parse.
    """
    is_malformed = col("rows").isNull()
    # Cache so each file is parsed once for both outputs. Only rejected files keep their body.
    with cached(
        flattened_df.withColumn("body", when(is_malformed, col("body")))
    ) as files:
        csv_metrics = write_csv(
            files.select(inline("rows")), f"{output_dir}/rows", quote_empty=False
        )
        rejected_metrics = write_with_metrics(
            files.where(is_malformed).drop("rows"),
            lambda df: safe_overwrite_writer(df, f"{output_dir}/rejected")
            .format("parquet")
            .save(),
        )
    report = FlatteningReport(csv_metrics["rows"], rejected_metrics["rows"])
    log.info("flattened into %s: %s", output_dir, report)
    return report


def read_flattened(
    spark: SparkSession, output_dir: str, columns: Iterable[str]
) -> DataFrame:
    """Read the CSV written by :func:`write_flattened`. Empty fields are ``''``, never null."""
    schema = ", ".join(f"{column} string" for column in columns)
    return read_csv(spark, f"{output_dir}/rows", schema).fillna("")
