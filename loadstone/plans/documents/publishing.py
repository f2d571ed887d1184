"""Publish collections to a document store and verify that their nested structure is preserved."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, col, lit, zeroifnull
from pyspark.sql.types import ArrayType, DataType, StructType

from loadstone.functions.numbers import sum_or_zero
from loadstone.session import run_concurrently
from loadstone.sources.documents import DocumentStore

log = logging.getLogger(__name__)


def publish(
    collections: Mapping[str, DataFrame], store: DocumentStore
) -> dict[str, int]:
    """Overwrite the given collections concurrently and return the document count for each."""
    jobs = [
        partial(store.replace, name, documents)
        for name, documents in collections.items()
    ]
    document_counts = dict(zip(collections, run_concurrently(store.spark, jobs)))
    log.info("published documents: %s", document_counts)
    return document_counts


def summarize_structure(collection_name: str, documents: DataFrame) -> DataFrame:
    """Return one row of counts over nested fields, used to detect data loss in a copy."""
    nested_types = {
        field.name: field.dataType
        for field in documents.schema
        if isinstance(field.dataType, ArrayType | StructType)
    }
    array_fields = [
        field
        for field, data_type in nested_types.items()
        if isinstance(data_type, ArrayType)
    ]

    def sum_counts(counts: list[Column]) -> Column:
        return sum_or_zero(
            sum((zeroifnull(count.cast("int")) for count in counts), lit(0))
        )

    return documents.select(
        lit(collection_name).alias("collection"),
        F.count("*").alias("documents"),
        sum_counts([col(field).isNull() for field in nested_types]).alias(
            "null_fields"
        ),
        sum_counts([array_size(field) == 0 for field in array_fields]).alias(
            "empty_lists"
        ),
        sum_counts(
            [
                _count_leaf_values(col(field), nested_types[field])
                for field in nested_types
            ]
        ).alias("leaf_values"),
    )


def _count_leaf_values(value: Column, data_type: DataType) -> Column:
    """Recursively count the non-null scalar values in a nested value."""
    if isinstance(data_type, StructType):
        return sum(
            _count_leaf_values(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return zeroifnull(
            aggregate(
                value,
                lit(0),
                lambda acc, x: acc + _count_leaf_values(x, data_type.elementType),
            )
        )
    return value.isNotNull().cast("int")
