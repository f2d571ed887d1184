"""Read and write RFC 4180 CSV directories so that values round-trip unchanged.

Spark's defaults are lossy: they trim values, escape quotes with a backslash and read an empty
string back as null.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, to_json, when
from pyspark.sql.types import StringType, StructField, StructType

from loadstone.functions.columns import quoted
from loadstone.operators.reshape import conform_to_schema
from loadstone.sources.counting import Metrics, write_with_metrics
from loadstone.sources.folders import safe_overwrite_writer

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}

# Unicode noncharacters, which do not occur in real text. With this as nullValue, the reader
# parses an unquoted empty field as null and a quoted one as an empty string.
_NULL_SENTINEL = "\ufdd0\ufdef"


def write_csv(
    rows: DataFrame,
    path: str,
    *,
    quote_empty: bool = True,
    line_end: str = "\n",
    **aggregates: Column,
) -> Metrics:
    """Overwrite a CSV directory, with a header in every file and quotes only where needed.

    With ``quote_empty``, an empty string is written as ``""`` to distinguish it from null. Returns
    the number of ``rows`` written, plus any ``aggregates``.
    """

    def write(observed_df: DataFrame) -> None:
        # Casting formats timestamps as ``2024-01-31 09:30:00`` and preserves fractional seconds.
        timestamp_cols = [
            name for name, dtype in observed_df.dtypes if dtype == "timestamp_ntz"
        ]
        formatted_df = observed_df.withColumns(
            {name: col(quoted(name)).cast("string") for name in timestamp_cols}
        )
        safe_overwrite_writer(formatted_df, path).format("csv").save(
            **_CSV_OPTIONS,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            emptyValue='""' if quote_empty else "",
            lineSep=line_end,
        )

    return write_with_metrics(rows, write, **aggregates)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    renames: Mapping[str, str] | None = None,
    multiline: bool = True,
    misfits: str | None = None,
) -> DataFrame:
    """Read CSV files that share one header, matching columns to ``schema`` by name.

    ``renames`` maps header names to column names. Columns missing from the header are null, and
    columns not in the schema are dropped. A file with a different header fails the read instead of
    being misread. Without a schema the types are inferred, which costs an extra pass.

    Disable ``multiline`` if no value contains a line break, so that large files are splittable.

    A value that cannot be parsed as its type becomes null. To identify these records, and those
    with too few or too many fields, set ``misfits`` to a corrupt-record column name. That column
    contains the raw text and the successfully parsed fields as JSON.
    """
    renames = dict(renames or {})
    options = {**_CSV_OPTIONS, "multiLine": multiline, "nullValue": _NULL_SENTINEL}
    if schema is None:
        inferred_df = spark.read.options(
            **options, inferSchema=True, enforceSchema=False
        ).csv(path)
        return inferred_df.withColumnsRenamed(renames)

    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    types = {field.name: field.dataType for field in target_schema}
    header = spark.read.options(**options).csv(path).columns
    read_schema = StructType(
        [
            StructField(name, types.get(renames.get(name, name), StringType()))
            for name in header
        ]
    )
    if misfits:
        read_schema.add(misfits, StringType())
        target_schema = StructType([*target_schema, read_schema[misfits]])
        options["columnNameOfCorruptRecord"] = misfits
    df = (
        spark.read.schema(read_schema).options(**options, enforceSchema=False).csv(path)
    )
    if misfits:
        # Spark validates only the fields a query uses. Reference all for consistent results.
        df = df.withColumn(misfits, when(isnotnull(misfits), to_json(struct("*"))))
    return conform_to_schema(df.withColumnsRenamed(renames), target_schema)
