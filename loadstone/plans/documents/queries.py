"""End-to-end document jobs that read a data directory and write to scratch directories."""

import uuid
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from loadstone.operators.reshape import union_by_name
from loadstone.operators.splitting import split_by_range
from loadstone.plans.documents import incremental, publishing, quality
from loadstone.plans.documents.collections import (
    COLLECTIONS,
    REVIEWS,
    TICKETS,
    Collection,
)
from loadstone.plans.documents.marts import SUPPORT_EFFICIENCY, USER_ACTIVITY, Mart
from loadstone.plans.documents.refresh import preview, refresh
from loadstone.plans.documents.replication import (
    EVENT_LOGS,
    MODERATION_QUEUE,
    REPLICAS,
    SUPPORT_TICKETS,
    USER_RECOMMENDATIONS,
    USER_SESSIONS,
    Replica,
)
from loadstone.session import run_concurrently, create_scratch_dir
from loadstone.sources.datasets import read_dataset
from loadstone.sources.documents import FileStore
from loadstone.sources.warehouse import Warehouse

JDBC_URL_SETTING = "spark.loadstone.jdbc.url"


def documents(spark: SparkSession, data_dir: str, collection: Collection) -> DataFrame:
    """Read a collection's raw documents."""
    return read_dataset(spark, data_dir, collection.name)


def read_deduplicated_documents(
    spark: SparkSession, data_dir: str, collection: Collection
) -> DataFrame:
    """Read the first document for each key, with timestamps parsed to UTC."""
    return collection.first(documents(spark, data_dir, collection))


def replicated(spark: SparkSession, data_dir: str, replica: Replica) -> Warehouse:
    """Replicate one collection into a scratch warehouse and return the warehouse."""
    warehouse = Warehouse.scratch(spark)
    replica.replicate(documents(spark, data_dir, replica.collection), warehouse)
    return warehouse


def replicate_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``user_sessions``, with durations, page counts and arrays joined into strings."""
    return replicated(spark, data_dir, USER_SESSIONS).read(USER_SESSIONS.table.name)


def replicate_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``event_logs``, with each event's details flattened into six columns."""
    return replicated(spark, data_dir, EVENT_LOGS).read(EVENT_LOGS.table.name)


def replicate_support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``support_tickets``, with message counts and hours to the last update."""
    return replicated(spark, data_dir, SUPPORT_TICKETS).read(SUPPORT_TICKETS.table.name)


def replicate_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``user_recommendations``, with each user's product count and list."""
    return replicated(spark, data_dir, USER_RECOMMENDATIONS).read(
        USER_RECOMMENDATIONS.table.name
    )


def replicate_moderation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``moderation_queue``, with each review's flags joined into a string."""
    return replicated(spark, data_dir, MODERATION_QUEUE).read(
        MODERATION_QUEUE.table.name
    )


def mart_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user activity mart, sorted by session count descending."""
    return _mart(spark, data_dir, USER_ACTIVITY)


def mart_support_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the support efficiency mart, sorted by status and issue type."""
    return _mart(spark, data_dir, SUPPORT_EFFICIENCY)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate all collections, build both marts and return the row count per table."""
    return refresh(_store(spark, data_dir), Warehouse.scratch(spark))


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview three rows each of sessions, tickets and events, and five of the activity mart."""
    warehouse = Warehouse.scratch(spark)
    replicas = [USER_SESSIONS, SUPPORT_TICKETS, EVENT_LOGS]
    refresh(_store(spark, data_dir), warehouse, replicas, [USER_ACTIVITY])
    previews = [
        preview(warehouse, replica.table.name, replica.table.key, 3)
        for replica in replicas
    ]
    return union_by_name(
        [*previews, preview(warehouse, USER_ACTIVITY.name, "user_id", 5)]
    )


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each collection's document count with its target table's row count."""
    store = _store(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh(store, warehouse, marts=[])
    return union_by_name(
        quality.reconcile(
            replica,
            store.read(replica.collection.name),
            warehouse.read(replica.table.name),
        )
        for replica in REPLICAS
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to load each raw collection and return the null and duplicate keys that block it."""
    warehouse = Warehouse.scratch(spark)
    load_jobs = [
        partial(
            quality.load_if_keyed,
            collection,
            documents(spark, data_dir, collection),
            warehouse,
        )
        for collection in COLLECTIONS
    ]
    return union_by_name(run_concurrently(spark, load_jobs))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conflicting duplicates that keep-first deduplication drops in all collections."""
    checks = [
        partial(
            quality.duplicate_conflicts,
            collection,
            documents(spark, data_dir, collection),
        )
        for collection in COLLECTIONS
    ]
    return union_by_name(run_concurrently(spark, checks))


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all collections and return one row per quarantined document and violated rule."""
    output_dir = create_scratch_dir(spark)

    def validate_collection(collection: Collection) -> DataFrame:
        quality.validate(collection, documents(spark, data_dir, collection), output_dir)
        return quality.read_quarantine(spark, collection, output_dir).select(
            lit(collection.name).alias("collection"),
            "doc_seq",
            explode("broken_rules").alias("rule"),
        )

    return union_by_name(
        run_concurrently(
            spark,
            [partial(validate_collection, collection) for collection in COLLECTIONS],
        )
    )


def publish_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all collections as JSON Lines, read them back and summarize their structure."""
    store = FileStore(spark, create_scratch_dir(spark))
    document_counts = publishing.publish(
        {
            collection.name: documents(spark, data_dir, collection)
            for collection in COLLECTIONS
        },
        store,
    )
    return union_by_name(
        publishing.summarize_structure(name, store.read(name))
        for name in document_counts
    )


def append_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the moderation table incrementally from cumulative snapshots of the reviews."""
    warehouse = Warehouse.scratch(spark)
    batches = split_by_range(documents(spark, data_dir, REVIEWS), "doc_seq")
    for snapshot in accumulate(batches, lambda acc, batch: acc.union(batch)):
        incremental.append_new_documents(MODERATION_QUEUE, snapshot, warehouse)
    return warehouse.table(incremental.get_append_table_spec(MODERATION_QUEUE)).read()


def upsert_support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ticket documents in batches and return each ticket's latest state."""
    tickets = incremental.LatestTicketsTable(Warehouse.scratch(spark))
    for batch in split_by_range(documents(spark, data_dir, TICKETS), "doc_seq"):
        tickets.upsert(batch)
    return tickets.table.read()


def _store(spark: SparkSession, data_dir: str) -> FileStore:
    return FileStore(spark, data_dir, format="parquet")


def _mart(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    warehouse = replicated(spark, data_dir, mart.source)
    mart.rebuild(warehouse)
    return mart.read_sorted(warehouse)
