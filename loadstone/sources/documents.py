"""Stores of nested documents, with one collection per dataset name.

Documents are read with ``doc_seq``, an arrival sequence number that determines which record is
kept when deduplicating by key.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, raise_error

from loadstone.operators.running import with_row_number
from loadstone.sources.counting import write_with_metrics
from loadstone.sources.datasets import SCHEMAS
from loadstone.sources.folders import safe_overwrite_writer
from loadstone.sources.raw_files import with_file_order


class DocumentStore(Protocol):
    """Interface for reading and overwriting entire collections."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame:
        """Read an entire collection with its declared schema."""

    def replace(self, name: str, documents_df: DataFrame) -> int:
        """Overwrite a collection and return the number of documents written."""


@dataclass(frozen=True)
class FileStore:
    """Collections stored as ``<location>/<name>.<format>``, by default in JSON Lines.

    ``collections`` overrides the file name per dataset. For an export without ``doc_seq``, set
    ``numbered`` to False to number documents in file order. If None, it is inferred from the first
    document: when that has a ``doc_seq``, any later document without one fails the read. A document
    that violates the schema also fails the read.
    """

    spark: SparkSession
    location: str
    format: str = "json"
    numbered: bool | None = True
    collections: Mapping[str, str] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read.format(self.format).schema(SCHEMAS[name])
        documents_df = reader.load(self._path(name), mode="FAILFAST")
        if self.numbered:
            return documents_df
        if (
            self.numbered is False
            or documents_df.limit(1).dropna(subset="doc_seq").isEmpty()
        ):
            return with_file_order(documents_df, "doc_seq")
        missing_seq_error = raise_error(
            lit(f"only some documents of {name} have a doc_seq")
        )
        return documents_df.withColumn(
            "doc_seq", coalesce("doc_seq", missing_seq_error)
        )

    def replace(self, name: str, documents_df: DataFrame) -> int:
        def write(observed_df: DataFrame) -> None:
            safe_overwrite_writer(observed_df, self._path(name)).format(
                self.format
            ).save()

        return write_with_metrics(documents_df, write)["rows"]

    def _path(self, name: str) -> str:
        return f"{self.location}/{self.collections.get(name, name)}.{self.format}"


@dataclass(frozen=True)
class MongoStore:
    """The MongoDB database at ``uri``. Requires the MongoDB Spark connector, 10 or later.

    ``collections`` overrides the collection name per dataset. Documents are numbered by their
    stored ``doc_seq`` if present, otherwise by ``_id``, which begins with a timestamp.
    """

    spark: SparkSession
    uri: str = field(repr=False)
    collections: Mapping[str, str] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read.format("mongodb").schema(
            f"{SCHEMAS[name]}, _id string"
        )
        documents_df = reader.options(**self._options(name)).load()
        return with_row_number(documents_df, ["doc_seq", "_id"], "doc_seq").drop("_id")

    def replace(self, name: str, documents_df: DataFrame) -> int:
        def write(observed_df: DataFrame) -> None:
            observed_df.write.format("mongodb").mode("overwrite").save(
                **self._options(name)
            )

        return write_with_metrics(documents_df, write)["rows"]

    def _options(self, name: str) -> dict[str, str]:
        return {
            "connection.uri": self.uri,
            "collection": self.collections.get(name, name),
        }
