"""Type-preserving JSON parsing built on Spark's ``variant`` type.

``from_json`` coerces numbers to strings and drops a whole record for one invalid field. A variant
allows each field to be validated against its original JSON type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    col,
    concat,
    create_map,
    element_at,
    flatten,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    sequence,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from loadstone.functions.columns import ColumnOrName, as_column

# Maps the three-letter prefix of each variant type name to its JSON type.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "integer",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
    "OBJ": "object",
    "ARR": "array",
}
_STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
_HUGE_INTEGER = r"-?[1-9]\d{38,}+(?=\s*+[,}])"


def with_parsed_json(df: DataFrame, text: ColumnOrName, output_col: str) -> DataFrame:
    """Parse ``text`` into the variant ``output_col``; null unless it is exactly one JSON value.

    Duplicate keys resolve to the last value, which Spark supports only through a session setting.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark stops parsing after the first value. To detect trailing content, wrap the text in an
    # array with its hash as a sentinel, which is the second element only if nothing else follows.
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    is_valid = try_variant_get(output_col, "$[1]", "string") == col("_seal")
    return (
        df.withColumns({output_col: wrapped, "_seal": sentinel})
        .withColumn(
            output_col, when(is_valid, try_variant_get(output_col, "$[0]", "variant"))
        )
        .drop("_seal")
    )


def json_field(value: ColumnOrName, path: str) -> Column:
    """Return the value at a dotted, case-sensitive path, or null if it is missing."""
    return try_variant_get(value, f"$.{path}", "variant")


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type: ``string``, ``integer`` (within 64 bits), ``number``, ``boolean``,
    ``null``, ``object`` or ``array``. A missing value yields SQL null."""
    type_map = create_map(*(lit(part) for pair in _JSON_TYPES.items() for part in pair))
    return try_element_at(type_map, substring(schema_of_variant(value), 1, 3))


def json_items(value: ColumnOrName) -> Column:
    """Return the elements of a JSON array as variants, or null for any other type."""
    return as_column(value).try_cast("array<variant>")


def json_members(value: ColumnOrName) -> Column:
    """Return the members of a JSON object as a map of variants, or null for any other type."""
    return as_column(value).try_cast("map<string,variant>")


def json_string(value: ColumnOrName) -> Column:
    """Return the decoded value of a JSON string, or null for any other type."""
    return when(
        schema_of_variant(value) == "STRING", as_column(value).try_cast("string")
    )


def json_strings(value: ColumnOrName) -> Column:
    """Return the string elements of a JSON array in order, or null for any other type."""
    return array_compact(transform(json_items(value), json_string))


def json_paths(value: ColumnOrName, max_depth: Column) -> Column:
    """Return all members of an object and its nested objects as ``(keys, value)`` structs.

    ``keys`` is the path from the root. Arrays are not traversed. ``max_depth`` is any upper
    bound on the nesting depth, such as the number of opening braces in the text.
    """

    def get_children(parent: Column) -> Column:
        return transform(
            map_entries(json_members(parent["value"])),
            lambda member: _member_struct(
                array_append(parent["keys"], member["key"]), member["value"]
            ),
        )

    def append_next_level(levels: Column, _: Column) -> Column:
        last_level = element_at(levels, -1)
        next_level = flatten(array_compact(transform(last_level, get_children)))
        return when(size(last_level) > 0, array_append(levels, next_level)).otherwise(
            levels
        )

    root = _member_struct(array().cast("array<string>"), as_column(value))
    initial = array(array(root)).cast(
        "array<array<struct<keys:array<string>,value:variant>>>"
    )
    levels = aggregate(sequence(lit(1), max_depth), initial, append_next_level)
    return flatten(F.slice(levels, 2, max_depth))


def shorten_numbers(text: ColumnOrName, max_digits: int = 18) -> Column:
    """Truncate digit sequences in JSON numbers, by default so that integers fit in 64 bits.

    Numeric values change, but strings, validity and number notation are preserved. Afterwards,
    :func:`json_type` returns ``integer`` if and only if a number has no fraction or exponent.
    """
    text = as_column(text)
    truncated = regexp_replace(
        text, rf"({_STRING_TOKEN})|(\d{{{max_digits}}})\d++", "$1$2"
    )
    return when(text.rlike(rf"\d{{{max_digits + 1}}}"), truncated).otherwise(text)


def quote_huge_integers(text: ColumnOrName) -> Column:
    """Convert JSON object members that are integers of more than 38 digits to strings.

    A variant would round them to doubles. The validity of the JSON is unaffected.
    """
    text = as_column(text)
    prefix_pattern = rf'\G((?:{_STRING_TOKEN}|[^":]++|:(?!\s*+{_HUGE_INTEGER}))*+:\s*+)'
    quoted = regexp_replace(text, f"{prefix_pattern}({_HUGE_INTEGER})", '$1"$2"')
    return when(text.rlike(r"\d{39}"), quoted).otherwise(text)


def _member_struct(keys: Column, value: Column) -> Column:
    return struct(keys.alias("keys"), value.alias("value"))
