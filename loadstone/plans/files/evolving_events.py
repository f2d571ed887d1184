"""An event table with schema evolution: it adds columns and widens types as the export changes.

Each path is stored in one column per observed JSON type. A new key or type therefore only adds a
column, and existing files are never rewritten. On read, a path's columns are coalesced to their
narrowest common type: integers mixed with other numbers become ``double``, and any other mix
becomes ``string``. Integers that exceed 64 bits are stored as strings of digits.

Table width is limited, and keys may contain data such as IDs. The most frequent fields get
dedicated columns, up to ``MAX_COLUMNS``. All other values go into the ``_other_values`` overflow
map, keyed by the JSON-encoded field, so no value is lost and no line fails a load.
"""

import hashlib
import json
import logging
import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    desc,
    from_json,
    inline,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    size,
    struct,
    to_json,
    transform,
    transform_keys,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from loadstone.functions.json_values import json_type, quote_huge_integers
from loadstone.plans.files.event_export import with_json_members
from loadstone.session import cached, run_concurrently
from loadstone.sources.warehouse import Table, TableSpec, Warehouse

log = logging.getLogger(__name__)

MAX_COLUMNS = 1000
OVERFLOW_COLUMN = "_other_values"

# The column type that stores each JSON type. Arrays are stored as JSON strings.
STORED_TYPES = {
    "boolean": "boolean",
    "integer": "bigint",
    "number": "double",
    "string": "string",
    "array": "string",
}

_FIELD_SCHEMA = "struct<keys: array<string>, json_type: string>"
_SNAKE_CASE_PATTERN = re.compile(r"[a-z][a-z0-9]*(_[a-z0-9]+)*")


class Field(NamedTuple):
    """A JSON key path and one of its observed JSON types."""

    keys: tuple[str, ...]
    json_type: str

    @property
    def name(self) -> str:
        """The path's column name: its keys joined by ``__``.

        Names that could collide in a case-insensitive catalog are sanitized and suffixed with a
        hash of the original path.
        """
        joined = "__".join(self.keys)
        if all(map(_SNAKE_CASE_PATTERN.fullmatch, self.keys)) and joined != "line_id":
            return joined
        digest = hashlib.sha256(json.dumps(self.keys).encode()).hexdigest()[:12]
        return f"_{re.sub('[^a-z0-9_]', '_', joined.lower())}_{digest}"

    @property
    def stored_name(self) -> str:
        """The physical column name for this path and JSON type."""
        return f"{self.json_type}_{self.name}"


# Sentinel added to a table's fields once ``OVERFLOW_COLUMN`` holds any values.
_OVERFLOW_FIELD = Field((), "other")


class EvolvingEventsTable:
    """The event table ``name`` and its companions, ``<name>_fields`` and ``<name>_quarantine``."""

    def __init__(self, warehouse: Warehouse, name: str = "evolving_events") -> None:
        self._warehouse = warehouse
        self._name = name
        self._seen = warehouse.table(
            TableSpec(f"{name}_fields", "keys array<string>, json_type string")
        )
        self.quarantine = warehouse.table(
            TableSpec(f"{name}_quarantine", "line_id bigint, line string")
        )

    def append(self, lines: DataFrame) -> list[Field]:
        """Append lines that are not already stored and return the fields added to the schema."""
        is_malformed = col("values").isNull()
        with cached(_with_field_values(lines)) as batch_df:
            known_fields = self._fields()
            new_fields = _discover_new_fields(batch_df, known_fields)
            fields = sorted([*known_fields, *new_fields])
            has_overflow = not batch_df.where(
                size(_get_overflow_values(fields)) > 0
            ).isEmpty()
            if has_overflow and _OVERFLOW_FIELD not in fields:
                fields.insert(0, _OVERFLOW_FIELD)
            if fields != known_fields:
                self._remember(fields)
                log.info(
                    "%s gains %s",
                    self._name,
                    [field.stored_name for field in new_fields],
                )
            overflow_map = transform_keys(
                _get_overflow_values(fields), lambda field, _: to_json(field)
            )
            valid_df = batch_df.where(~is_malformed).select(
                "line_id",
                overflow_map.alias(OVERFLOW_COLUMN),
                *map(_extract_field, _filter_storable_fields(fields)),
            )
            run_concurrently(
                self._warehouse.spark,
                [
                    lambda: self._table(fields).append_new(valid_df, "line_id"),
                    lambda: self.quarantine.append_new(
                        batch_df.where(is_malformed), "line_id"
                    ),
                ],
            )
        return new_fields

    def read(self) -> DataFrame:
        """Return one row per stored line and one column per path, in its widest observed type."""
        fields = self._fields()
        parent_paths = {field.keys[:-1] for field in fields}
        fields_by_path = defaultdict(list)
        for field in fields:
            fields_by_path[field.keys].append(field)
        columns = [
            _coalesce_to_widest_type(_filter_storable_fields(path_fields)).alias(
                path_fields[0].name
            )
            for keys, path_fields in fields_by_path.items()
            if _filter_storable_fields(path_fields) or keys not in parent_paths
        ]
        overflow_columns = [OVERFLOW_COLUMN] if _OVERFLOW_FIELD in fields else []
        return self._table(fields).read().select("line_id", *columns, *overflow_columns)

    def _fields(self) -> list[Field]:
        return _rows_to_fields(self._seen.read().collect())

    def _remember(self, fields: list[Field]) -> None:
        arrow_table = pa.Table.from_pylist([field._asdict() for field in fields])
        self._seen.replace(
            self._warehouse.spark.createDataFrame(arrow_table).coalesce(1)
        )

    def _table(self, fields: Iterable[Field]) -> Table:
        column_ddls = (
            f"{field.stored_name} {STORED_TYPES[field.json_type]}"
            for field in _filter_storable_fields(fields)
        )
        overflow_ddl = f"{OVERFLOW_COLUMN} map<string, string>"
        spec = TableSpec(
            self._name, ", ".join(["line_id bigint", overflow_ddl, *column_ddls])
        )
        table = self._warehouse.table(spec)
        table.add_columns(StructType.fromDDL(spec.columns))
        return table


def _with_field_values(lines: DataFrame) -> DataFrame:
    """Parse each line into a field-to-string ``values`` map, keeping raw text only if malformed."""

    def build_map_entry(member: Column) -> Column:
        value_type = json_type(member["value"])
        text = member["value"].try_cast("string")
        is_huge_integer = text.rlike(r"\A-?\d{19,}\z") & (value_type == "number")
        field = _build_field_struct(
            member["keys"], when(is_huge_integer, "string").otherwise(value_type)
        )
        return struct(field, text)

    values = map_from_entries(transform("members", build_map_entry))
    return (
        with_json_members(lines, quote_huge_integers("line"))
        .select("line_id", "line", values.alias("values"))
        .withColumn("line", when(col("values").isNull(), col("line")))
    )


def _build_field_struct(keys: Column, value_type: Column) -> Column:
    return struct(keys.alias("keys"), value_type.alias("json_type"))


def _discover_new_fields(batch_df: DataFrame, known_fields: list[Field]) -> list[Field]:
    """Return the most frequent new fields that fit within ``MAX_COLUMNS``.

    Lines with over half that many fields are ignored, so that columns remain for later keys.
    """
    eligible_df = batch_df.where(size("values") <= MAX_COLUMNS // 2)
    occurrences_df = eligible_df.select(
        inline(map_keys(_get_overflow_values(known_fields)))
    )
    ranked_df = (
        occurrences_df.groupBy(*Field._fields)
        .count()
        .orderBy(desc("count"), *Field._fields)
    )
    return _rows_to_fields(ranked_df.take(max(MAX_COLUMNS - len(known_fields), 0)))


def _rows_to_fields(rows: Iterable[Row]) -> list[Field]:
    return sorted(Field(tuple(row["keys"]), row["json_type"]) for row in rows)


def _get_overflow_values(fields: list[Field]) -> Column:
    """Return the entries of the ``values`` map whose key is not in ``fields``."""
    known_fields = from_json(
        lit(json.dumps([x._asdict() for x in fields])), f"array<{_FIELD_SCHEMA}>"
    )
    return map_filter("values", lambda field, _: ~array_contains(known_fields, field))


def _filter_storable_fields(fields: Iterable[Field]) -> list[Field]:
    return [field for field in fields if field.json_type in STORED_TYPES]


def _extract_field(field: Field) -> Column:
    text = try_element_at(
        "values", _build_field_struct(lit(list(field.keys)), lit(field.json_type))
    )
    return text.cast(STORED_TYPES[field.json_type]).alias(field.stored_name)


def _coalesce_to_widest_type(path_fields: list[Field]) -> Column:
    types = {STORED_TYPES[field.json_type] for field in path_fields}
    if types == {"bigint", "double"}:
        types = {"double"}
    widest_type = types.pop() if len(types) == 1 else "string"
    stored_columns = [col(field.stored_name) for field in path_fields] or [lit(None)]
    return coalesce(*(column.cast(widest_type) for column in stored_columns))
