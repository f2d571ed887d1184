"""Operators that reshape DataFrames without a shuffle."""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from loadstone.functions.columns import quoted


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to ``schema``, adding missing ones as null and dropping extras."""
    existing_cols = set(rows.columns)
    return rows.select(
        *(
            (col(quoted(field.name)) if field.name in existing_cols else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def select_paths(rows: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Select nested fields as top-level columns. ``paths`` maps output names to dotted paths."""
    return rows.select(*(col(path).alias(name) for name, path in paths.items()))


def flatten_struct(rows: DataFrame, column: str, separator: str = "_") -> DataFrame:
    """Replace a struct column with its fields. Nested fields are named ``outer_inner``."""

    def flatten_fields(
        parent: Column, schema: StructType, prefix: str
    ) -> Iterator[Column]:
        for field in schema:
            child = parent[field.name]
            name = prefix + field.name
            if isinstance(field.dataType, StructType):
                yield from flatten_fields(child, field.dataType, name + separator)
            else:
                yield child.alias(name)

    other_cols = (quoted(name) for name in rows.columns if name != column)
    return rows.select(
        *other_cols,
        *flatten_fields(col(quoted(column)), rows.schema[column].dataType, "")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
