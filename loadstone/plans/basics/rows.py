"""Standalone examples of filters, projections, aggregations and sorts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    posexplode,
)
from pyspark.sql.types import StructType

from loadstone.functions.json_values import (
    json_field,
    json_items,
    json_string,
    with_parsed_json,
)
from loadstone.functions.numbers import round_half_even, to_hundredths
from loadstone.operators.checks import row_counts
from loadstone.operators.dedup import keep_first
from loadstone.operators.filters import filter_by_label, where_trailing_days
from loadstone.operators.percentiles import group_percentiles, trim_outliers
from loadstone.operators.ranking import most_frequent, top_k
from loadstone.operators.reshape import conform_to_schema, flatten_struct, select_paths
from loadstone.plans.documents.collections import EVENTS, REVIEWS, SESSIONS, TICKETS
from loadstone.plans.documents.queries import documents, read_deduplicated_documents
from loadstone.plans.documents.replication import USER_SESSIONS
from loadstone.plans.files.sensor_uploads import UPLOADS
from loadstone.plans.sensors.cleaning import RANKED_DAYS
from loadstone.plans.sensors.loading import RELOAD_DAYS
from loadstone.plans.sensors.queries import cleaned_readings, read_raw_readings
from loadstone.sources.datasets import SCHEMAS, read_dataset


def filter_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings labelled ``in``, ignoring case and surrounding whitespace."""
    return filter_by_label(read_raw_readings(spark, data_dir), "out_in", "in")


def filter_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indoor readings between the 5th and 95th percentiles, with both bounds."""
    return trim_outliers(filter_normalized(spark, data_dir), "temp")


def filter_trailing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned readings within the trailing reload window."""
    return where_trailing_days(cleaned_readings(spark, data_dir), "date", RELOAD_DAYS)


def flatten_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the ``details`` struct of the event documents into top-level columns."""
    return flatten_struct(documents(spark, data_dir, EVENTS), "details")


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the flattened event details to match the target table's columns."""
    return flatten_details(spark, data_dir).withColumnsRenamed({"code": "error_code"})


def project_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the document store id and nested messages from the ticket documents."""
    return documents(spark, data_dir, TICKETS).drop("doc_seq", "messages")


def project_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the sensor export to the uploads table schema, filling missing columns with null."""
    return conform_to_schema(
        read_raw_readings(spark, data_dir), StructType.fromDDL(UPLOADS.columns)
    )


def project_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select nested fields of the event documents as top-level columns."""
    paths = {
        "event_id": "event_id",
        "page": "details.page",
        "error_code": "details.code",
    }
    return select_paths(documents(spark, data_dir, EVENTS), paths)


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each file's ``pets`` array into one row per pet, with its 0-based index and name."""
    files = with_parsed_json(
        read_dataset(spark, data_dir, "pet_files"), "body", "document"
    )
    items = posexplode(json_items(json_field("document", "pets"))).alias("place", "pet")
    name = json_string(json_field("pet", "name")).alias("name")
    return files.select("file_id", items).select("file_id", "place", name)


def agg_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 5th, 50th and 95th percentiles of the indoor temperatures."""
    fractions = {"p5": 0.05, "p50": 0.5, "p95": 0.95}
    return group_percentiles(filter_normalized(spark, data_dir), [], "temp", fractions)


def agg_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded daily mean temperature of the cleaned readings."""
    dated_readings = cleaned_readings(spark, data_dir).where(col("date").isNotNull())
    return dated_readings.groupBy("date").agg(avg("temp").alias("avg_temp"))


def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by status and issue type."""
    tickets = read_deduplicated_documents(spark, data_dir, TICKETS)
    return tickets.groupBy("status", "issue_type").agg(count("*").alias("tickets"))


def agg_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact totals of session minutes and pages visited per user."""
    sessions = USER_SESSIONS.first_rows(documents(spark, data_dir, SESSIONS))
    return sessions.groupBy("user_id").agg(
        F.sum(to_hundredths("session_duration_minutes", precision=38)).alias("minutes"),
        F.sum("pages_visited_count").alias("pages"),
    )


def agg_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start times of each user's first and last sessions."""
    agg_exprs = F.min("start_time").alias("first_session"), F.max("start_time").alias(
        "last_session"
    )
    return (
        read_deduplicated_documents(spark, data_dir, SESSIONS)
        .groupBy("user_id")
        .agg(*agg_exprs)
    )


def agg_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most frequent device, breaking ties by the smallest value."""
    counts = (
        read_deduplicated_documents(spark, data_dir, SESSIONS)
        .groupBy("user_id", "device")
        .count()
    )
    return counts.groupBy("user_id").agg(
        most_frequent("device", "count").alias("device")
    )


def agg_count_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open tickets per issue type, returning 0 for types with none."""
    open_tickets = count_if(col("status") == "open").alias("open_tickets")
    return (
        read_deduplicated_documents(spark, data_dir, TICKETS)
        .groupBy("issue_type")
        .agg(open_tickets)
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews by id, keeping the first document. Null ids are treated as equal."""
    return keep_first(documents(spark, data_dir, REVIEWS), ["review_id"], ["doc_seq"])


def hottest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five days with the highest rounded mean, breaking ties by earliest date."""
    return top_k(
        rounded_daily_means(spark, data_dir), [desc("avg_temp"), "date"], RANKED_DAYS
    )


def coldest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five days with the lowest rounded mean, breaking ties by earliest date."""
    return top_k(
        rounded_daily_means(spark, data_dir), ["avg_temp", "date"], RANKED_DAYS
    )


def rounded_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the daily means to two decimal places (half to even), in double precision."""
    return agg_mean(spark, data_dir).withColumn("avg_temp", round_half_even("avg_temp"))


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort ticket counts by status and issue type, with nulls last as in a relational database."""
    order = asc_nulls_last("status"), asc_nulls_last("issue_type")
    return agg_count(spark, data_dir).orderBy(*order)


def union_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each input dataset."""
    return row_counts({name: read_dataset(spark, data_dir, name) for name in SCHEMAS})
