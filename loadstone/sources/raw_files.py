"""Read text files as one row per file or per line, for parallel parsing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from loadstone.operators.running import with_row_number


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``(file_id, path, body)`` row per UTF-8 file. The ID is a stable path hash."""
    file_path = col("_metadata.file_path")
    return spark.read.text(path, wholetext=True).select(
        xxhash64(file_path).alias("file_id"),
        file_path.alias("path"),
        col("value").alias("body"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``(line_id, line)`` row per line, numbered from 1 in file order."""
    numbered_df = with_file_order(spark.read.text(path), "line_id")
    return numbered_df.select("line_id", col("value").alias("line"))


def with_file_order(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number to a file scan, ordered by file path and position in the file."""
    sort_keys = {
        "_file": col("_metadata.file_path"),
        "_block": col("_metadata.file_block_start"),
        "_row": monotonically_increasing_id(),
    }
    return with_row_number(
        scan_df.withColumns(sort_keys), list(sort_keys), output_col
    ).drop(*sort_keys)
