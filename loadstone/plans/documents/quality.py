"""Data quality checks for the raw collections and their replicated tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    size,
    struct,
    when,
)

from loadstone.functions.lists import join_entries, matching_condition_names
from loadstone.functions.times import parse_iso_time
from loadstone.operators.checks import find_key_violations
from loadstone.operators.joins import lookup_join
from loadstone.operators.reshape import union_by_name
from loadstone.plans.documents.collections import CATEGORIES, Collection
from loadstone.plans.documents.replication import Replica
from loadstone.session import materialize, materialize_with_metrics
from loadstone.sources.counting import write_with_metrics
from loadstone.sources.datasets import SCHEMAS
from loadstone.sources.folders import safe_overwrite_writer
from loadstone.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

REQUIRED_LISTS = ("pages_visited", "actions", "messages", "recommended_products")


def find_primary_key_violations(
    collection: Collection, documents: DataFrame
) -> DataFrame:
    """Return one row per duplicate key, plus a single row covering any null keys."""
    seq_bounds = F.min("doc_seq").alias("first_seq"), F.max("doc_seq").alias("last_seq")
    return find_key_violations(documents, collection.key, *seq_bounds).select(
        lit(collection.name).alias("collection"),
        col(collection.key).alias("doc_key"),
        "problem",
        col("copies").alias("documents"),
        "first_seq",
        "last_seq",
    )


def load_if_keyed(
    collection: Collection, documents: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load raw documents into a table named after the collection if all primary keys are valid.

    Returns the result of :func:`find_primary_key_violations`. If there are any violations, the
    table is left unchanged.
    """
    violations, metrics = materialize_with_metrics(
        find_primary_key_violations(collection, documents)
    )
    if metrics["rows"]:
        log.warning(
            "refused to load %s: %d null or repeated keys",
            collection.name,
            metrics["rows"],
        )
    else:
        warehouse.table(TableSpec(collection.name, SCHEMAS[collection.name])).replace(
            documents
        )
    return violations


def reconcile(
    replica: Replica, documents: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Reconcile source and target row counts in one summary row. ``unexplained`` should be 0."""
    key = col(replica.collection.key)
    source_counts = documents.agg(
        count("*").alias("source_documents"),
        count_if(key.isNull()).alias("null_keys"),
        (count(key) - count_distinct(key)).alias("repeated_documents"),
    )
    counts = union_by_name(
        [source_counts, target_df.agg(count("*").alias("target_rows"))]
    )
    reconciled_count = col("null_keys") + col("repeated_documents") + col("target_rows")
    return counts.select(
        lit(replica.collection.name).alias("collection"),
        lit(replica.table.name).alias("table_name"),
        *(F.sum(name).alias(name) for name in counts.columns),
    ).withColumn("unexplained", col("source_documents") - reconciled_count)


def duplicate_conflicts(collection: Collection, documents: DataFrame) -> DataFrame:
    """Find keys whose duplicates differ from the first document, and list the conflicting fields.

    To avoid pairwise comparisons, identical documents are grouped and counted. A field has a
    conflict if and only if its minimum and maximum values for the key differ.
    """
    key = collection.key
    fields = sorted(set(documents.columns) - {key, "doc_seq"})
    keyed_df = documents.where(col(key).isNotNull())
    duplicate_keys = materialize(keyed_df.groupBy(key).count().where(col("count") > 1))
    distinct_versions = (
        lookup_join(
            keyed_df,
            duplicate_keys.select(key),
            [key],
            "left_semi",
            counts=duplicate_keys,
        )
        .groupBy(key, *fields)
        .agg(count("*").alias("copies"), F.min("doc_seq").alias("doc_seq"))
    )
    # Wrap each field in a struct so that min, max and the comparison are null-safe.
    conflict_conditions = {
        name: F.min(struct(name)) != F.max(struct(name)) for name in fields
    }
    return (
        distinct_versions.groupBy(
            lit(collection.name).alias("collection"), col(key).alias("doc_key")
        )
        .agg(
            F.min("doc_seq").alias("kept_seq"),
            F.sum("copies").alias("documents"),
            (F.sum("copies") - min_by("copies", "doc_seq")).alias(
                "differing_documents"
            ),
            join_entries(matching_condition_names(conflict_conditions)).alias(
                "changed_fields"
            ),
        )
        .where(col("differing_documents") > 0)
    )


def with_rule_violations(collection: Collection, documents: DataFrame) -> DataFrame:
    """Add a ``broken_rules`` column listing the validation rules that each raw document fails."""
    timestamps = array(*(parse_iso_time(name) for name in collection.time_fields))
    return (
        documents.withColumn("_times", timestamps)
        .withColumn(
            "broken_rules",
            matching_condition_names(
                _build_violation_conditions(collection, documents.columns)
            ),
        )
        .drop("_times")
    )


def validate(
    collection: Collection, documents: DataFrame, output_dir: str
) -> dict[str, int]:
    """Partition documents into ``verdict=passed`` and ``verdict=quarantined`` in a single write.

    Both partitions are under ``<output_dir>/<collection>``. Returns the violation count per rule.
    """
    verdict = when(size("broken_rules") > 0, "quarantined").otherwise("passed")
    validated_df = with_rule_violations(collection, documents).withColumn(
        "verdict", verdict
    )

    def write(observed_df: DataFrame) -> None:
        writer = safe_overwrite_writer(observed_df, f"{output_dir}/{collection.name}")
        writer.partitionBy("verdict").format("parquet").save()

    rules = _build_violation_conditions(collection, documents.columns)
    metrics = write_with_metrics(
        validated_df,
        write,
        **{rule: count_if(array_contains("broken_rules", rule)) for rule in rules},
    )
    log.info(
        "validated %d documents of %s: %s",
        metrics.pop("rows"),
        collection.name,
        metrics,
    )
    return metrics


def read_quarantine(
    spark: SparkSession, collection: Collection, output_dir: str
) -> DataFrame:
    """Read the documents quarantined by :func:`validate`, including their ``broken_rules``."""
    schema = f"{SCHEMAS[collection.name]}, broken_rules array<string>, verdict string"
    validated_df = spark.read.schema(schema).parquet(f"{output_dir}/{collection.name}")
    return validated_df.where(col("verdict") == "quarantined").drop("verdict")


def _build_violation_conditions(
    collection: Collection, fields: list[str]
) -> dict[str, Column]:
    """Map each rule that applies to ``fields`` to its violation condition.

    The conditions expect a ``_times`` column containing the parsed timestamps.
    """

    def any_of(conditions: list[Column]) -> Column:
        return array_contains(array(*conditions), True)

    timestamps = [col("_times")[i] for i in range(len(collection.time_fields))]
    rules = {
        "missing_key": col(collection.key).isNull(),
        "bad_time": any_of([ts.isNull() for ts in timestamps]),
    }
    if len(timestamps) > 1:
        rules["negative_duration"] = timestamps[-1] < timestamps[0]
    if array_fields := [name for name in REQUIRED_LISTS if name in fields]:
        rules["missing_list"] = any_of([col(name).isNull() for name in array_fields])
    if "rating" in fields:
        rules["bad_rating"] = ~col("rating").between(1, 5).eqNullSafe(True)
    if category_fields := [name for name in CATEGORIES if name in fields]:
        value_checks = [
            col(name).isin(CATEGORIES[name]).eqNullSafe(True)
            for name in category_fields
        ]
        rules["unknown_value"] = any_of([~is_allowed for is_allowed in value_checks])
    return rules
